"""Reference SQL (DuckDB dialect) stating what the loan triage queries
return. Identical rows count once; null, and NaN in double columns, are
missing."""

from rowsmith.plans.loans import ID_COLUMNS, PROGRESS_COLUMNS

# The loan table's columns and their types, in file order.
LOAN_SCHEMA = [
    ("id", "bigint"), ("member_id", "bigint"), ("loan_amnt", "double"), ("funded_amnt", "double"),
    ("funded_amnt_inv", "double"), ("term", "string"), ("int_rate", "string"), ("installment", "double"),
    ("grade", "string"), ("sub_grade", "string"), ("emp_title", "string"), ("emp_length", "string"),
    ("home_ownership", "string"), ("annual_inc", "double"), ("verification_status", "string"),
    ("issue_d", "string"), ("loan_status", "string"), ("pymnt_plan", "string"), ("url", "string"),
    ("desc", "string"), ("purpose", "string"), ("title", "string"), ("zip_code", "string"),
    ("addr_state", "string"), ("dti", "double"), ("delinq_2yrs", "double"), ("earliest_cr_line", "string"),
    ("inq_last_6mths", "double"), ("mths_since_last_delinq", "double"), ("open_acc", "double"),
    ("pub_rec", "double"), ("revol_bal", "double"), ("revol_util", "string"), ("total_acc", "double"),
    ("initial_list_status", "string"), ("out_prncp", "double"), ("out_prncp_inv", "double"),
    ("total_pymnt", "double"), ("total_pymnt_inv", "double"), ("total_rec_prncp", "double"),
    ("total_rec_int", "double"), ("total_rec_late_fee", "double"), ("recoveries", "double"),
    ("collection_recovery_fee", "double"), ("last_pymnt_d", "string"), ("last_pymnt_amnt", "double"),
    ("next_pymnt_d", "string"), ("last_credit_pull_d", "string"), ("policy_code", "double"),
    ("application_type", "string"), ("annual_inc_joint", "double"), ("dti_joint", "double"),
    ("verification_status_joint", "string"),
]
_STRINGS = [c for c, t in LOAN_SCHEMA if t == "string"]


def _val(c: str, t: str) -> str:
    q = f'"{c}"'
    return f"CASE WHEN NOT isnan({q}) THEN {q} END" if t == "double" else q


_DISTINCT = "(SELECT DISTINCT * FROM loan_records)"

LOAN_SCHEMA_REPORT_SQL = """
SELECT CAST(row_number() OVER () - 1 AS INTEGER) AS position, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END AS data_type,
       "null" = 'YES' AS nullable
FROM (DESCRIBE loan_records)
"""

LOAN_COLUMN_MISSING_SQL = f"""
WITH r AS {_DISTINCT}, n AS (SELECT count(*) AS n FROM r),
m AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_val(c, t)} IS NULL)::BIGINT AS n_missing FROM r" for c, t in LOAN_SCHEMA)})
SELECT column_name, n_missing, CASE WHEN n > 0 THEN 100.0 * n_missing / n END AS pct
FROM m, n ORDER BY n_missing DESC, column_name
"""

_PROFILE = f"""
WITH r AS {_DISTINCT}
{" UNION ALL ".join(f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({_val(c, t)}) AS n_values, count(DISTINCT {_val(c, t)}) AS n_levels FROM r" for c, t in LOAN_SCHEMA)}
"""

LOAN_CONSTANT_COLUMNS_SQL = f"""
SELECT column_name, CASE WHEN n_values = 0 THEN 'empty' ELSE 'constant' END AS reason
FROM ({_PROFILE}) WHERE n_levels <= 1
"""

LOAN_STRING_COLUMN_KINDS_SQL = f"""
SELECT column_name, n_levels::BIGINT AS n_levels, n_values::BIGINT AS n_values,
       CASE WHEN n_levels <= 10000 AND n_levels <= 0.95 * n_values THEN 'categorical' ELSE 'text' END AS kind
FROM ({_PROFILE}) WHERE data_type = 'string' AND n_values > 0
"""

LOAN_CATEGORICAL_CARDINALITY_SQL = f"""
SELECT column_name, n_levels FROM ({LOAN_STRING_COLUMN_KINDS_SQL}) WHERE kind = 'categorical'
ORDER BY n_levels DESC, column_name
"""

_IDS = ", ".join(f"'{c}'" for c in ID_COLUMNS)
_PROGRESS = ", ".join(f"'{c}'" for c in PROGRESS_COLUMNS)

LOAN_COLUMN_TRIAGE_SQL = f"""
SELECT column_name, kind, kind NOT IN ('categorical', 'kept') AS removed,
       CASE WHEN data_type = 'string' THEN n_levels::BIGINT END AS n_levels
FROM (
  SELECT *, CASE
    WHEN column_name IN ({_IDS}) THEN 'id'
    WHEN n_values = 0 THEN 'empty'
    WHEN n_levels = 1 THEN 'constant'
    WHEN data_type = 'string' AND (n_levels > 10000 OR n_levels > 0.95 * n_values) THEN 'text'
    WHEN column_name IN ({_PROGRESS}) THEN 'progress'
    WHEN data_type = 'string' THEN 'categorical'
    ELSE 'kept' END AS kind
  FROM ({_PROFILE})
)
"""
