"""Reference SQL (DuckDB dialect) stating what each sensor query returns.

Tables are views named after the Parquet files. These are independent
statements of the results, used by the tests to check the Spark plans.
"""

from rowsmith.sources.sensor import KEPT, LINE_RE, NON_LABEL_COLUMNS, VALUE_COLUMNS


def _cell(pos: int) -> str:
    return f"CASE WHEN lower(tk[{pos + 1}]) = 'nan' THEN NULL ELSE CAST(tk[{pos + 1}] AS DOUBLE) END"


_NULLS = " + ".join(f'("{c}" IS NULL)::INT' for c in VALUE_COLUMNS)

# Accepted sensor rows: distinct lines, trimmed, 54 tokens, whole activity code.
SENSOR_ROWS_SQL = f"""
WITH lines AS (
  SELECT DISTINCT file_name, line_no, value FROM sensor_lines
), t AS (
  SELECT file_name, line_no, regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS v FROM lines
), shaped AS (
  SELECT file_name, line_no, string_split(v, ' ') AS tk FROM t
  WHERE regexp_full_match(v, '{LINE_RE}')
    AND TRY_CAST(regexp_extract(v, '^\\S+ ([+-]?[0-9]+)', 1) AS INTEGER) IS NOT NULL
)
SELECT file_name, line_no, CAST(regexp_extract(tk[2], '^([+-]?[0-9]+)', 1) AS INTEGER) AS "activityId",
       {", ".join(f'{_cell(p)} AS "{n}"' for p, n in KEPT[1:])}
FROM shaped
"""

SENSOR_LOG_PARSE_SQL = SENSOR_ROWS_SQL

SENSOR_FILE_COUNTS_SQL = f"""
WITH ok AS ({SENSOR_ROWS_SQL}),
lines AS (SELECT DISTINCT file_name, line_no FROM sensor_lines)
SELECT l.file_name, count(*)::BIGINT AS n_lines, count(ok.line_no)::BIGINT AS n_valid,
       (count(*) - count(ok.line_no))::BIGINT AS n_invalid
FROM lines l LEFT JOIN ok USING (file_name, line_no)
GROUP BY l.file_name
"""

SENSOR_TABLE_SHAPE_SQL = f"""
SELECT count(*)::BIGINT AS n_rows, 41::INTEGER AS n_cols FROM ({SENSOR_ROWS_SQL})
"""

SENSOR_MISSING_PER_ROW_SQL = f"""
SELECT file_name, line_no, ({_NULLS})::INTEGER AS n_missing FROM ({SENSOR_ROWS_SQL})
"""

SENSOR_ROW_INDEX_SQL = f"""
SELECT file_name, line_no, (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS row_idx
FROM ({SENSOR_ROWS_SQL})
"""

SENSOR_BAD_ROWS_SQL = f"""
WITH r AS (
  SELECT *, ({_NULLS})::INTEGER AS n_missing,
         (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS row_idx
  FROM ({SENSOR_ROWS_SQL})
)
SELECT n_missing, row_idx, file_name, line_no,
       [{", ".join(f'CAST("{c}" AS DOUBLE)' for c in VALUE_COLUMNS)}] AS row_values
FROM r WHERE n_missing > 26 ORDER BY n_missing DESC, row_idx
"""

SENSOR_IMPUTED_ROWS_SQL = f"""
SELECT file_name, line_no, "activityId", coalesce(hr, 60.0) AS hr,
       {", ".join(f'coalesce("{c}", 0.0) AS "{c}"' for c in VALUE_COLUMNS[2:])}
FROM ({SENSOR_ROWS_SQL})
"""

ACTIVITY_DISTRIBUTION_SQL = f"""
SELECT r."activityId" AS activity_id, a.activity_name, count(*)::BIGINT AS n
FROM ({SENSOR_ROWS_SQL}) r LEFT JOIN activity_names a ON a.activity_id = r."activityId"
GROUP BY 1, 2 ORDER BY n DESC, activity_id
"""

SENSOR_MISSING_RATIO_SQL = f"""
SELECT count(*)::BIGINT AS n_rows, coalesce(sum({_NULLS}), 0)::BIGINT AS n_missing,
       (41 * count(*))::BIGINT AS n_cells,
       CASE WHEN count(*) > 0 THEN 100.0 * sum({_NULLS}) / (41 * count(*)) END AS pct
FROM ({SENSOR_ROWS_SQL})
"""

SENSOR_MISSING_HISTOGRAM_SQL = f"""
SELECT ({_NULLS})::INTEGER AS n_missing, count(*)::BIGINT AS n_rows
FROM ({SENSOR_ROWS_SQL}) GROUP BY 1 ORDER BY 1 DESC
"""

SENSOR_MISSING_PER_COLUMN_SQL = f"""
WITH r AS ({SENSOR_ROWS_SQL}),
n AS (SELECT count(*) AS n FROM r),
m AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL)::BIGINT AS n_missing FROM r" for c in VALUE_COLUMNS)}
)
SELECT column_name, n_missing, CASE WHEN n > 0 THEN 100.0 * n_missing / n END AS pct
FROM m, n ORDER BY n_missing DESC, column_name
"""

SENSOR_MISSING_BY_ACTIVITY_SQL = f"""
WITH r AS ({SENSOR_ROWS_SQL}),
g AS (
  SELECT "activityId" AS activity_id, count(*)::BIGINT AS n_rows,
         {", ".join(f'count(*) FILTER (WHERE "{c}" IS NULL)::BIGINT AS "{c}"' for c in NON_LABEL_COLUMNS)}
  FROM r GROUP BY 1
), l AS (
  UNPIVOT g ON {", ".join(f'"{c}"' for c in NON_LABEL_COLUMNS)} INTO NAME column_name VALUE n_missing
)
SELECT l.activity_id, a.activity_name, l.column_name, l.n_rows, l.n_missing::BIGINT AS n_missing
FROM l LEFT JOIN activity_names a USING (activity_id)
"""

SENSOR_MISSING_BY_FILE_SQL = f"""
WITH r AS (SELECT file_name, ({_NULLS}) AS m FROM ({SENSOR_ROWS_SQL}))
SELECT file_name, count(*)::BIGINT AS n_rows, sum(m)::BIGINT AS n_missing,
       100.0 * sum(m) / (41 * count(*)) AS pct, count(*) FILTER (WHERE m > 26)::BIGINT AS n_bad_rows
FROM r GROUP BY file_name
"""

HEART_RATE_CENTER_SQL = f"""
WITH v AS (SELECT trunc(hr)::BIGINT AS x FROM ({SENSOR_ROWS_SQL}) WHERE hr IS NOT NULL)
SELECT count(*)::BIGINT AS n_values,
       CASE WHEN count(*) > 0 THEN floor(sum(x) / count(*)) END::INTEGER AS mean_hr,
       CASE WHEN count(*) > 0 THEN list_sort(list(x))[count(*) // 2 + 1] END::INTEGER AS median_hr
FROM v
"""

SENSOR_MISSING_REPORT_SQL = SENSOR_MISSING_BY_ACTIVITY_SQL
