"""Reference SQL (DuckDB dialect) stating the final results of the stream
queries, computed as a batch over the whole message table."""

from rowsmith.plans.clicks_sql import FREQUENT_SEQUENCES_SQL

# Distinct messages with their item lists (null unless valid).
MESSAGES_SQL = r"""
SELECT message_id, arrived_at, value,
       CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[0-9]+( +[0-9]+)*')
             AND len(list_filter(string_split_regex(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' +'),
                                 lambda t: TRY_CAST(t AS INTEGER) IS NULL OR TRY_CAST(t AS INTEGER) < 1)) = 0
            THEN list_transform(string_split_regex(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' +'),
                                lambda t: CAST(t AS INTEGER)) END AS items
FROM (SELECT DISTINCT message_id, arrived_at, value FROM stream_lines)
"""

STREAM_LINE_INTAKE_SQL = f"""
SELECT message_id, arrived_at, value, items IS NOT NULL AS is_valid FROM ({MESSAGES_SQL})
"""

STREAM_SEQUENCE_PARSE_SQL = f"""
SELECT message_id, items, list_transform(items, lambda x: [x]) AS sequence
FROM ({MESSAGES_SQL}) WHERE items IS NOT NULL
"""

_FLAGS = f"""
WITH p AS (SELECT DISTINCT flatten(sequence) AS items FROM ({FREQUENT_SEQUENCES_SQL}))
SELECT m.message_id, m.arrived_at, m.items, p.items IS NOT NULL AS is_frequent
FROM ({MESSAGES_SQL}) m LEFT JOIN p ON p.items = m.items
WHERE m.items IS NOT NULL
"""

STREAM_FREQUENT_FLAGS_SQL = f"SELECT message_id, is_frequent FROM ({_FLAGS})"

STREAM_SEQUENCE_FLAGGING_SQL = f"""
SELECT message_id, arrived_at,
       '[' || array_to_string(list_transform(items, lambda x: '[' || CAST(x AS VARCHAR) || ']'), ', ') || ']' AS sequence,
       is_frequent
FROM ({_FLAGS})
"""
