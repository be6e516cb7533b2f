"""Reference SQL (DuckDB dialect) stating what the collision queries return.

The models' own outputs (trees, forests, networks) have no SQL statement;
the split, the statistics and the metrics of the built-in scoring rule do.
"""

from rowsmith.sources.collision import LINE_RE

# Accepted rows: distinct lines of 29 finite numbers, first one truncating to 0 or 1.
COLLISION_ROWS_SQL = f"""
WITH lines AS (SELECT DISTINCT file_name, line_no, value FROM collision_lines),
ok AS (
  SELECT file_name, line_no,
         list_transform(string_split(value, ','),
                        lambda x: CAST(regexp_replace(x, '^\\s+|\\s+$', '', 'g') AS DOUBLE)) AS nums
  FROM lines WHERE regexp_full_match(value, '{LINE_RE}')
)
SELECT file_name, line_no, CAST(trunc(nums[1]) AS DOUBLE) AS label, nums[2:29] AS features
FROM ok
WHERE nums[1] > -1 AND nums[1] < 2 AND len(list_filter(nums, lambda x: NOT isfinite(x))) = 0
"""

COLLISION_CSV_PARSE_SQL = COLLISION_ROWS_SQL

COLLISION_FIRST_ROWS_SQL = f"""
SELECT * FROM ({COLLISION_ROWS_SQL}) ORDER BY file_name, line_no LIMIT 1000
"""

# Seeded split: first 52 bits of md5('42:file:line') as a fraction, below 0.8 is train.
SPLIT_SQL = f"""
SELECT *, CASE WHEN ('0x' || substr(md5(concat_ws(':', '42', file_name, CAST(line_no AS VARCHAR))), 1, 13))::BIGINT
                    / 4503599627370496.0 < 0.8 THEN 'train' ELSE 'test' END AS split
FROM ({COLLISION_ROWS_SQL})
"""

COLLISION_TRAIN_TEST_SPLIT_SQL = f"SELECT file_name, line_no, split FROM ({SPLIT_SQL})"

COLLISION_LABEL_INDEX_SQL = f"""
SELECT file_name, line_no, label,
       CAST(dense_rank() OVER (ORDER BY CAST(label AS VARCHAR)) - 1 AS DOUBLE) AS label_index
FROM ({COLLISION_ROWS_SQL})
"""

_CELLS = f"""
SELECT file_name, line_no, unnest(features) AS v, generate_subscripts(features, 1) - 1 AS pos
FROM ({COLLISION_ROWS_SQL})
"""

COLLISION_FEATURE_MOMENTS_SQL = f"""
SELECT CAST(r.pos AS INTEGER) AS pos, avg(c.v) AS mean, var_samp(c.v) AS variance
FROM range(28) r(pos) LEFT JOIN ({_CELLS}) c ON c.pos = r.pos
GROUP BY r.pos
"""

COLLISION_NONZERO_COUNTS_SQL = f"""
SELECT CAST(r.pos AS INTEGER) AS pos, count(c.v) FILTER (WHERE c.v <> 0)::BIGINT AS n_nonzero
FROM range(28) r(pos) LEFT JOIN ({_CELLS}) c ON c.pos = r.pos
GROUP BY r.pos
"""

COLLISION_ZERO_COLUMNS_SQL = f"""
SELECT CAST(pos AS INTEGER) AS pos, count(*) FILTER (WHERE v <> 0)::BIGINT AS n_nonzero,
       count(*) FILTER (WHERE v = 0)::BIGINT AS n_zero
FROM ({_CELLS}) GROUP BY pos HAVING count(*) FILTER (WHERE v = 0) > 0
"""

COLLISION_MATRIX_DENSITY_SQL = f"""
WITH r AS (SELECT count(*) AS n_rows FROM ({COLLISION_ROWS_SQL})),
z AS (SELECT count(*) FILTER (WHERE v <> 0) AS n_nonzero FROM ({_CELLS}))
SELECT n_rows::BIGINT AS n_rows, (28 * n_rows)::BIGINT AS n_cells, n_nonzero::BIGINT AS n_nonzero,
       CASE WHEN n_rows > 0 THEN n_nonzero / (28.0 * n_rows) END AS density,
       CASE WHEN n_rows > 0 THEN 1 - n_nonzero / (28.0 * n_rows) END AS sparsity
FROM r, z
"""

COLLISION_DISTINCT_LABELS_SQL = f"SELECT DISTINCT label FROM ({COLLISION_ROWS_SQL})"

COLLISION_LABEL_COUNTS_SQL = f"SELECT label, count(*)::BIGINT AS n FROM ({COLLISION_ROWS_SQL}) GROUP BY label"

COLLISION_FEATURE_TRANSPOSE_SQL = f"""
SELECT CAST(pos AS INTEGER) AS pos, list(v ORDER BY file_name, line_no) AS "values"
FROM ({_CELLS}) GROUP BY pos
"""

# The built-in scoring rule: predict 1 when feature 25 (0-based) is below 0.9.
_CELLS4 = f"""
SELECT count(*) FILTER (WHERE label = 0 AND p = 0) AS tn, count(*) FILTER (WHERE label = 0 AND p <> 0) AS fp,
       count(*) FILTER (WHERE label = 1 AND p = 0) AS fn, count(*) FILTER (WHERE label = 1 AND p <> 0) AS tp,
       count(*) AS n, count(*) FILTER (WHERE label <> p) AS n_wrong
FROM (SELECT label, CASE WHEN features[26] < 0.9 THEN 1.0 ELSE 0.0 END AS p FROM ({COLLISION_ROWS_SQL}))
"""

ERROR_RATE_SQL = f"""
SELECT n::BIGINT AS n, n_wrong::BIGINT AS n_wrong, CASE WHEN n > 0 THEN n_wrong / n END AS error
FROM ({_CELLS4})
"""

ROC_AUC_HARD_SQL = f"""
WITH c AS ({_CELLS4}), r AS (
  SELECT CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN tp / (tp + fn) END AS tpr,
         CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN tn / (tn + fp) END AS tnr
  FROM c
)
SELECT tpr, tnr, (tpr + tnr) / 2 AS auc FROM r
"""

CONFUSION_COUNTS_SQL = f"""
WITH c AS ({_CELLS4})
SELECT 0.0::DOUBLE AS label, tn::BIGINT AS pred_0, fp::BIGINT AS pred_1 FROM c
UNION ALL
SELECT 1.0::DOUBLE, fn::BIGINT, tp::BIGINT FROM c
"""

CONFUSION_REPORT_SQL = f"""
WITH c AS ({_CELLS4})
SELECT '0' AS actual, tn::BIGINT AS pred_0, fp::BIGINT AS pred_1, (tn + fp)::BIGINT AS total,
       CASE WHEN tn + fp > 0 THEN fp / (tn + fp) END AS error FROM c
UNION ALL
SELECT '1', fn::BIGINT, tp::BIGINT, (fn + tp)::BIGINT, CASE WHEN fn + tp > 0 THEN fn / (fn + tp) END FROM c
UNION ALL
SELECT 'total', (tn + fn)::BIGINT, (fp + tp)::BIGINT, n::BIGINT, CASE WHEN n > 0 THEN (fp + fn) / n END FROM c
"""
