"""Click-log mining queries: visit parsing, baskets, frequent page sets,
association rules and their counts, and frequent sequential visit patterns.

Each query takes ``(spark, data_dir)``; ``data_dir`` holds
``click_lines.parquet`` (``file_name, line_no, value``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.operators import patterns as P
from rowsmith.plans.common import INVALID, SKIPPED, VALID, JobOutput, ingest
from rowsmith.sources.clicks import KEY, parse_click_lines, tag_click_lines
from rowsmith.sources.tables import read_table

ITEMSET_SUPPORT, RULE_CONFIDENCE = 0.01, 0.4
SEQUENCE_SUPPORT, MAX_PATTERN_LENGTH = 0.005, 15
FRONT_PAGE, SECOND_ITEM, ANTECEDENT_ITEM = 1, 2, 7


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_click_lines(read_table(spark, data_dir, "click_lines"))


def _model(spark: SparkSession, data_dir: str):
    return P.fit_itemsets(P.to_baskets(visits(spark, data_dir)), "basket", ITEMSET_SUPPORT, RULE_CONFIDENCE)


def mined_sequences(v: DataFrame) -> DataFrame:
    return P.frequent_sequences(P.to_sequences(v), "sequence", SEQUENCE_SUPPORT, MAX_PATTERN_LENGTH)


def click_sequence_parse(spark: SparkSession, data_dir: str, out: JobOutput | None = None, source: DataFrame | None = None) -> DataFrame:
    """Valid visits; malformed non-comment lines are written to a
    quarantine table in the same pass."""
    return _ingest(out or JobOutput(spark, "click_sequence_parse"), read_table(spark, data_dir, "click_lines", source)).rows


def _ingest(out: JobOutput, lines: DataFrame):
    tagged = tag_click_lines(lines)
    status = (
        F.when(F.col("kind") == "valid", F.lit(VALID))
        .when(F.col("kind") == "invalid", F.lit(INVALID))
        .otherwise(F.lit(SKIPPED))
    )
    ing = ingest(out, "visits", tagged, status, KEY, ["items"])
    out.write("quarantine", ing.quarantine)
    return ing


def click_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.to_baskets(visits(spark, data_dir)).select(*KEY, "basket")


def click_itemset_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.to_sequences(visits(spark, data_dir)).select(*KEY, "sequence")


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.frequent_itemsets(_model(spark, data_dir))


def large_itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    v = visits(spark, data_dir)
    model = P.fit_itemsets(P.to_baskets(v), "basket", ITEMSET_SUPPORT, RULE_CONFIDENCE)
    return P.itemset_support(P.frequent_itemsets(model), v.agg(F.count(F.lit(1)).alias("n")), 3)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.association_rules(_model(spark, data_dir))


def formatted_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.format_rules(association_rules(spark, data_dir))


def front_page_rule_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.count_rows(P.rules_predicting(association_rules(spark, data_dir), FRONT_PAGE))


def front_page_rules_with_item2(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = P.rules_predicting(association_rules(spark, data_dir), FRONT_PAGE)
    return P.count_rows(P.rules_from(rules, SECOND_ITEM))


def rules_with_item7(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.count_rows(P.rules_from(association_rules(spark, data_dir), ANTECEDENT_ITEM))


def frequent_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return mined_sequences(visits(spark, data_dir))


def pattern_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pattern_length_histogram(frequent_sequences(spark, data_dir))


def top_pattern_per_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.top_pattern_per_length(frequent_sequences(spark, data_dir))


def pattern_text_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pattern_text_counts(frequent_sequences(spark, data_dir))


def formatted_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.format_patterns(frequent_sequences(spark, data_dir))


def click_pattern_mining(spark: SparkSession, data_dir: str, out: JobOutput | None = None, source: DataFrame | None = None) -> DataFrame:
    """The whole mining job.

    Parses once (visits and quarantine written together), then mines from
    the written visits: frequent page sets and rules (both written), the
    three rule counts (written as one row), and the frequent sequential
    patterns, stored for the stream job and returned as text.
    """
    out = out or JobOutput(spark, "click_pattern_mining")
    ing = _ingest(out, read_table(spark, data_dir, "click_lines", source))
    v = ing.rows
    model = P.fit_itemsets(P.to_baskets(v), "basket", ITEMSET_SUPPORT, RULE_CONFIDENCE)
    out.write("frequent_itemsets", P.frequent_itemsets(model))
    rules = out.write("association_rules", P.association_rules(model))
    front = P.rules_predicting(rules, FRONT_PAGE)
    counts = [
        P.count_rows(front, "front_page_rules"),
        P.count_rows(P.rules_from(front, SECOND_ITEM), "front_page_rules_with_item2"),
        P.count_rows(P.rules_from(rules, ANTECEDENT_ITEM), "rules_with_item7"),
    ]
    out.write("rule_counts", reduce(DataFrame.crossJoin, counts))  # one row each
    stored = out.write("sequence_patterns", mined_sequences(v))
    return P.format_patterns(stored)


def click_page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``from_page, to_page, n, pct``: steps between neighbouring pages of a
    visit; the share is of all steps that leave the first page."""
    items = F.col("items")
    steps = F.arrays_zip(F.slice(items, 1, F.size(items) - 1).alias("a"), F.slice(items, 2, F.size(items) - 1).alias("b"))
    pairs = visits(spark, data_dir).where(F.size(items) > 1).select(F.inline(steps).alias("from_page", "to_page"))
    counts = pairs.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("pct", 100 * F.col("n") / F.sum("n").over(Window.partitionBy("from_page")))


def click_page_recommendations(spark: SparkSession, data_dir: str, out: JobOutput | None = None, source: DataFrame | None = None) -> DataFrame:
    """The whole recommendation job: ``file_name, line_no, page, confidence``
    for pages that a visit has not seen but its rules predict. Writes the
    quarantine and the rules."""
    out = out or JobOutput(spark, "click_page_recommendations")
    ing = _ingest(out, read_table(spark, data_dir, "click_lines", source))
    baskets = P.to_baskets(ing.rows)
    rules = out.write("association_rules", P.association_rules(P.fit_itemsets(baskets, "basket", ITEMSET_SUPPORT, RULE_CONFIDENCE)))
    return P.recommended_items(baskets, rules, KEY).withColumnRenamed("item", "page")
