"""Reference SQL (DuckDB dialect) stating what the record-linkage queries
return. Fields are bound by the header name of their file, as in the
loader."""

from rowsmith.functions.columns import DECIMAL_RE, INTEGER_RE
from rowsmith.sources.linkage import COLUMNS, FIELDS, NUMERIC_COLUMNS

_TRIM = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"


def _check(name: str, kind: str) -> str:
    x = f"x_{name}"
    if kind == "double":
        return f"({x} = '?' OR regexp_full_match({x}, '{DECIMAL_RE}'))"
    if kind in ("bigint", "int"):
        sql_type = "BIGINT" if kind == "bigint" else "INTEGER"
        return f"({x} = '?' OR (regexp_full_match({x}, '{INTEGER_RE}') AND TRY_CAST({x} AS {sql_type}) IS NOT NULL))"
    return f"({x} = '?' OR lower({x}) IN ('true', 'false'))"


def _value(name: str, kind: str) -> str:
    x = f"x_{name}"
    if kind == "boolean":
        return f"CASE WHEN {x} = '?' THEN NULL ELSE lower({x}) = 'true' END AS {name}"
    sql_type = {"double": "DOUBLE", "bigint": "BIGINT", "int": "INTEGER"}[kind]
    return f"CASE WHEN {x} = '?' THEN NULL ELSE CAST({x} AS {sql_type}) END AS {name}"


# Loaded pairs: header-bound, 12 fields, '?' as null, every field parsing to its type.
PAIRS_SQL = f"""
WITH h AS (
  SELECT file_name,
         list_transform(string_split({_TRIM.format('value')}, ','),
                        lambda x: regexp_replace({_TRIM.format('x')}, '^"(.*)"$', '\\1')) AS names
  FROM linkage_lines WHERE line_no = 1
), d AS (
  SELECT l.file_name, l.line_no, h.names, string_split(l.value, ',') AS f
  FROM linkage_lines l LEFT JOIN h USING (file_name)
  WHERE l.line_no <> 1 AND {_TRIM.format('l.value')} <> ''
), x AS (
  SELECT file_name, line_no, len(f) = 12 AND len(names) = 12 AS shape,
         {", ".join(f"{_TRIM.format(f'f[list_position(names, {chr(39)}{n}{chr(39)})]')} AS x_{n}" for n in COLUMNS)}
  FROM d
)
SELECT file_name, line_no, {", ".join(_value(n, k) for n, k in FIELDS)}
FROM x
WHERE coalesce(shape AND {" AND ".join(_check(n, k) for n, k in FIELDS)}, false)
"""

LINKAGE_CSV_LOAD_SQL = PAIRS_SQL

LINKAGE_NAMED_FIELDS_SQL = f"SELECT file_name, line_no, is_match, id_1, id_2, cmp_fname_c1 FROM ({PAIRS_SQL})"

LINKAGE_PREVIEW_SQL = f"SELECT * FROM ({PAIRS_SQL}) ORDER BY file_name, line_no LIMIT 5"

LINKAGE_RAW_FIELDS_SQL = f"""
SELECT file_name, line_no,
       {", ".join(f"nullif(regexp_replace(f[{i + 1}], '^\"(.*)\"$', '\\1'), '') AS _c{i}" for i in range(12))}
FROM (SELECT file_name, line_no, string_split(value, ',') AS f FROM linkage_lines
      WHERE {_TRIM.format('value')} <> '')
"""


def _describe(cols: list[str]) -> str:
    stats = [
        ("count", "CAST(count({c}) AS DOUBLE)"),
        ("mean", "avg({c})"),
        ("stddev", "stddev_samp({c})"),
        ("min", "CAST(min({c}) AS DOUBLE)"),
        ("max", "CAST(max({c}) AS DOUBLE)"),
    ]
    return " UNION ALL ".join(
        f"SELECT '{s}' AS summary, " + ", ".join(f"{e.format(c=c)} AS {c}" for c in cols) + f" FROM ({PAIRS_SQL})"
        for s, e in stats
    )


LINKAGE_DESCRIBE_SQL = _describe(NUMERIC_COLUMNS)
LINKAGE_SUMMARY_REPORT_SQL = LINKAGE_DESCRIBE_SQL
LINKAGE_SUMMARY_SELECTED_SQL = _describe(["cmp_fname_c1", "cmp_fname_c2"])

LINKAGE_SUMMARY_LONG_SQL = f"""
WITH d AS ({LINKAGE_DESCRIBE_SQL})
SELECT summary AS metric, field, value
FROM d UNPIVOT INCLUDE NULLS (value FOR field IN ({", ".join(NUMERIC_COLUMNS)}))
"""

LINKAGE_MATCH_COUNTS_SQL = f"""
SELECT is_match, count(*)::BIGINT AS cnt FROM ({PAIRS_SQL}) GROUP BY is_match ORDER BY cnt DESC, is_match
"""

LINKAGE_FIELD_MISSING_SQL = f"""
WITH r AS ({PAIRS_SQL}), n AS (SELECT count(*) AS n FROM r),
m AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_missing FROM r" for c in COLUMNS)})
SELECT column_name, n_missing, CASE WHEN n > 0 THEN 100.0 * n_missing / n END AS pct
FROM m, n ORDER BY n_missing DESC, column_name
"""
