"""Reference SQL (DuckDB dialect) stating what the click-mining queries
return, mined independently of the Spark miners.

Itemsets enumerate every ascending subset of each basket. Sequential
patterns grow level by level: a visit's earliest match of a pattern ends at
some position, and the pattern extends by item ``i`` at the first ``i``
after that position (an ASOF join on the item's occurrences). Only patterns
frequent at one level are extended at the next, which is exact because
every prefix of a frequent pattern is frequent.
"""


# Valid visits: trimmed, runs of spaces, integers 1..2147483647.
VISITS_SQL = r"""
SELECT file_name, line_no,
       list_transform(string_split_regex(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' +'),
                      lambda t: CAST(t AS INTEGER)) AS items
FROM click_lines
WHERE regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[0-9]+( +[0-9]+)*')
  AND len(list_filter(string_split_regex(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' +'),
                      lambda t: TRY_CAST(t AS INTEGER) IS NULL OR TRY_CAST(t AS INTEGER) < 1)) = 0
"""

CLICK_SEQUENCE_PARSE_SQL = VISITS_SQL

CLICK_BASKETS_SQL = f"""
SELECT file_name, line_no, list_distinct_ordered AS basket FROM (
  SELECT file_name, line_no,
         list_filter(items, lambda x, i: list_position(items, x) = i) AS list_distinct_ordered
  FROM ({VISITS_SQL})
)
"""

CLICK_ITEMSET_SEQUENCES_SQL = f"""
SELECT file_name, line_no, list_transform(items, lambda x: [x]) AS sequence FROM ({VISITS_SQL})
"""

FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE v AS (SELECT list_distinct(items) AS items FROM ({VISITS_SQL})),
n AS (SELECT count(*) AS n FROM v),
w(pat, hi, items) AS (
  SELECT []::INTEGER[], 0, items FROM v
  UNION ALL
  SELECT list_append(pat, i), i, items
  FROM w, (SELECT DISTINCT unnest(items) AS i FROM v) u
  WHERE i > hi AND list_contains(items, i)
)
SELECT pat AS items, count(*)::BIGINT AS freq
FROM w WHERE len(pat) > 0 GROUP BY pat
HAVING count(*) >= ceil(0.01::DOUBLE * (SELECT n FROM n))
"""

LARGE_ITEMSET_SUPPORT_SQL = f"""
WITH f AS ({FREQUENT_ITEMSETS_SQL}), n AS (SELECT count(*) AS n FROM ({VISITS_SQL}))
SELECT items, freq / n AS support FROM f, n WHERE len(items) >= 3
"""

ASSOCIATION_RULES_SQL = f"""
WITH f AS ({FREQUENT_ITEMSETS_SQL}),
r AS (SELECT items, freq, unnest(items) AS y FROM f WHERE len(items) >= 2)
SELECT list_filter(r.items, lambda x: x <> r.y) AS antecedent, [r.y] AS consequent,
       r.freq / a.freq AS confidence
FROM r JOIN f a ON a.items = list_filter(r.items, lambda x: x <> r.y)
WHERE r.freq / a.freq >= 0.4
"""

FORMATTED_RULES_SQL = f"""
SELECT '[' || array_to_string(antecedent, ',') || '=>' || CAST(consequent[1] AS VARCHAR) || ']' AS rule,
       floor(100 * confidence + 0.5) / 100 AS confidence
FROM ({ASSOCIATION_RULES_SQL})
"""

FRONT_PAGE_RULE_COUNT_SQL = f"""
SELECT count(*)::BIGINT AS n_rules FROM ({ASSOCIATION_RULES_SQL}) WHERE consequent = [1]
"""

FRONT_PAGE_RULES_WITH_ITEM2_SQL = f"""
SELECT count(*)::BIGINT AS n_rules FROM ({ASSOCIATION_RULES_SQL})
WHERE consequent = [1] AND list_contains(antecedent, 2)
"""

RULES_WITH_ITEM7_SQL = f"""
SELECT count(*)::BIGINT AS n_rules FROM ({ASSOCIATION_RULES_SQL}) WHERE list_contains(antecedent, 7)
"""


def _sequence_levels(max_length: int = 15) -> str:
    parts = [
        f"v AS (SELECT row_number() OVER () AS vid, items FROM ({VISITS_SQL}))",
        "minc AS (SELECT ceil(0.005::DOUBLE * count(*)) AS c FROM v)",
        "occ AS (SELECT vid, unnest(items) AS item, generate_subscripts(items, 1) AS p FROM v)",
        "alph AS (SELECT DISTINCT item FROM occ)",
        "s1 AS (SELECT vid, [item] AS pat, min(p) AS pos FROM occ GROUP BY vid, item)",
        "f1 AS (SELECT pat, count(*) AS freq FROM s1 GROUP BY pat HAVING count(*) >= (SELECT c FROM minc))",
    ]
    for k in range(2, max_length + 1):
        parts.append(
            f"c{k} AS (SELECT s.vid, s.pat, s.pos, a.item FROM s{k - 1} s SEMI JOIN f{k - 1} USING (pat) "
            f"CROSS JOIN alph a)"
        )
        parts.append(
            f"s{k} AS (SELECT c.vid, list_append(c.pat, c.item) AS pat, o.p AS pos FROM c{k} c "
            f"ASOF JOIN occ o ON c.vid = o.vid AND c.item = o.item AND o.p > c.pos)"
        )
        parts.append(
            f"f{k} AS (SELECT pat, count(*) AS freq FROM s{k} GROUP BY pat HAVING count(*) >= (SELECT c FROM minc))"
        )
    union = " UNION ALL ".join(f"SELECT pat, freq FROM f{k}" for k in range(1, max_length + 1))
    return "WITH " + ",\n".join(parts) + f"\nSELECT list_transform(pat, lambda x: [x]) AS sequence, freq::BIGINT AS freq FROM ({union})"


# Frequent sequential patterns, support 0.005, at most 15 items.
FREQUENT_SEQUENCES_SQL = _sequence_levels(15)

_PATTERN_TEXT = "'[' || array_to_string(list_transform(sequence, lambda s: '[' || array_to_string(s, ', ') || ']'), ', ') || ']'"

FORMATTED_PATTERNS_SQL = f"SELECT {_PATTERN_TEXT} AS pattern, freq FROM ({FREQUENT_SEQUENCES_SQL})"

CLICK_PATTERN_MINING_SQL = FORMATTED_PATTERNS_SQL

PATTERN_TEXT_COUNTS_SQL = f"""
SELECT {_PATTERN_TEXT} AS pattern, count(*)::BIGINT AS n FROM ({FREQUENT_SEQUENCES_SQL}) GROUP BY 1
"""

PATTERN_LENGTH_HISTOGRAM_SQL = f"""
SELECT len(sequence)::INTEGER AS length, count(*)::BIGINT AS n_patterns
FROM ({FREQUENT_SEQUENCES_SQL}) GROUP BY 1 ORDER BY 1
"""

TOP_PATTERN_PER_LENGTH_SQL = f"""
SELECT length, pattern, freq FROM (
  SELECT len(sequence)::INTEGER AS length, {_PATTERN_TEXT} AS pattern, freq,
         row_number() OVER (PARTITION BY len(sequence) ORDER BY freq DESC, flatten(sequence)) AS r
  FROM ({FREQUENT_SEQUENCES_SQL})
) WHERE r = 1
"""
