"""Frequent itemsets, association rules and sequential patterns.

Mining runs on ``pyspark.ml.fpm``: FP-Growth partitions conditional
transactions by item, and PrefixSpan grows prefixes with distributed
projections until a projected database fits ``max_local_db_items``, then
finishes each prefix locally. Thresholds are inclusive and the minimum count
is ceil(support x number of inputs), computed in double precision.

Everything around the miners (baskets, supports, rule filters, text
renderings, per-length summaries) is plain DataFrame code.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.columns import half_up_2, nested_text, one_item_sets


def to_baskets(df: DataFrame, items: str = "items", out: str = "basket") -> DataFrame:
    """Distinct items of each sequence, in order of first appearance."""
    return df.withColumn(out, F.array_distinct(F.col(items)))


def to_sequences(df: DataFrame, items: str = "items", out: str = "sequence") -> DataFrame:
    """Each item wrapped in its own one-item itemset, order and repeats kept."""
    return df.withColumn(out, one_item_sets(F.col(items)))


def fit_itemsets(baskets: DataFrame, basket: str = "basket", min_support: float = 0.01, min_confidence: float = 0.4):
    """Fit FP-Growth. The confidence threshold is set before fitting: it
    shapes the model's rules."""
    fp = FPGrowth(itemsCol=basket, minSupport=min_support, minConfidence=min_confidence)
    return fp.fit(baskets.select(basket))


def frequent_itemsets(model) -> DataFrame:
    """``items`` (ascending) and ``freq``."""
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


def association_rules(model) -> DataFrame:
    """``antecedent`` (ascending), ``consequent`` (one item) and
    ``confidence`` = freq(antecedent and consequent) / freq(antecedent)."""
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), "consequent", "confidence"
    )


def itemset_support(itemsets: DataFrame, n_inputs: DataFrame, min_size: int = 3) -> DataFrame:
    """Itemsets with at least ``min_size`` items and support = freq / n.

    ``n_inputs`` is a one-row table with column ``n``; it is joined on a
    constant key, so the plan broadcasts one row instead of a cross join.
    """
    return (
        itemsets.where(F.size("items") >= min_size)
        .withColumn("_k", F.lit(1))
        .join(F.broadcast(n_inputs.withColumn("_k", F.lit(1))), "_k")
        .select("items", (F.col("freq") / F.col("n")).alias("support"))
    )


def format_rules(rules: DataFrame) -> DataFrame:
    """``rule`` such as ``[2,3=>1]`` and confidence rounded half up to two
    places."""
    text = F.concat(
        F.lit("["),
        F.array_join(F.array_sort("antecedent"), ","),
        F.lit("=>"),
        F.array_join("consequent", ","),
        F.lit("]"),
    )
    return rules.select(text.alias("rule"), half_up_2("confidence").alias("confidence"))


def rules_predicting(rules: DataFrame, item: int) -> DataFrame:
    return rules.where(F.col("consequent") == F.array(F.lit(item)))


def rules_from(rules: DataFrame, item: int) -> DataFrame:
    return rules.where(F.array_contains("antecedent", item))


def count_rows(df: DataFrame, name: str = "n_rules") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def frequent_sequences(
    sequences: DataFrame,
    sequence: str = "sequence",
    min_support: float = 0.005,
    max_length: int = 15,
    max_local_db_items: int = 32_000_000,
) -> DataFrame:
    """``sequence`` (array of itemsets) and ``freq``: patterns of 1 to
    ``max_length`` items contained in at least ceil(support x n) inputs,
    gaps allowed; each input counts once per pattern."""
    ps = PrefixSpan(
        minSupport=min_support,
        maxPatternLength=max_length,
        maxLocalProjDBSize=max_local_db_items,
        sequenceCol=sequence,
    )
    return ps.findFrequentSequentialPatterns(sequences.select(sequence)).select(
        "sequence", F.col("freq").cast("bigint")
    )


def format_patterns(patterns: DataFrame) -> DataFrame:
    """``pattern`` text such as ``[[1], [2]]`` and ``freq``."""
    return patterns.select(nested_text("sequence").alias("pattern"), "freq")


def pattern_length_histogram(patterns: DataFrame) -> DataFrame:
    return (
        patterns.groupBy(F.size(F.flatten("sequence")).cast("int").alias("length"))
        .agg(F.count(F.lit(1)).alias("n_patterns"))
        .orderBy("length")
    )


def top_pattern_per_length(patterns: DataFrame) -> DataFrame:
    """The most frequent pattern of each length; ties go to the pattern
    whose item list is smaller, compared item by item as integers."""
    items = F.flatten("sequence")
    ranked = patterns.select(
        F.size(items).cast("int").alias("length"), items.alias("_items"), "sequence", "freq"
    ).withColumn(
        "_r", F.row_number().over(Window.partitionBy("length").orderBy(F.desc("freq"), "_items"))
    )
    return ranked.where(F.col("_r") == 1).select("length", nested_text("sequence").alias("pattern"), "freq")


def pattern_text_counts(patterns: DataFrame) -> DataFrame:
    return format_patterns(patterns).groupBy("pattern").agg(F.count(F.lit(1)).alias("n"))


def pattern_key(items_col: str = "items") -> "F.Column":
    """Text key of an item list (``1,2,3``), for equality joins."""
    return F.array_join(F.col(items_col), ",")


def recommended_items(baskets: DataFrame, rules: DataFrame, key: list[str], basket: str = "basket") -> DataFrame:
    """For each basket the items that rules predict and it doesn't have yet:
    ``key``, ``item`` and the highest ``confidence`` among the rules that apply.

    Rules meet a basket on the first item of their antecedent, so only rules
    that could apply are compared.
    """
    rules = rules.select("antecedent", F.get("consequent", F.lit(0)).alias("item"), "confidence", F.get("antecedent", F.lit(0)).alias("_first"))
    applies = (F.size(F.array_except("antecedent", basket)) == 0) & ~F.array_contains(F.col(basket), F.col("item"))
    met = baskets.select(*key, basket, F.explode(basket).alias("_first")).join(rules, "_first").where(applies)
    return met.groupBy(*key, "item").agg(F.max("confidence").alias("confidence"))


def pattern_counts(visits: DataFrame, patterns: list[list[int]], counts: list[str]) -> DataFrame:
    """How many visits contain each pattern: ``items`` (the pattern) and sums of
    the columns ``counts``, which tell how often each row's ``items`` occurred.

    A visit contains a pattern if its items occur there in that order, gaps
    allowed. Patterns that start alike are followed together, each item at its
    first place after the one before.
    """
    tree: dict = {}  # for each item, the patterns that end there and those that go on
    for number, pattern in enumerate(patterns):
        below = tree
        for item in pattern:
            numbers, below = below.setdefault(item, (set(), {}))
        numbers.add(number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(patterns), len(counts)), np.int64)
        for batch in batches:
            amounts = np.stack([c.to_numpy() for c in batch.columns[1:]], axis=1)
            for items, amount in zip(batch.column(0).to_pylist(), amounts):
                places: dict[int, list[int]] = {}
                for i, item in enumerate(items):
                    places.setdefault(item, []).append(i)
                todo = [(tree, 0)]
                while todo:
                    node, start = todo.pop()
                    for item in node.keys() & places.keys():
                        at = bisect_left(places[item], start)
                        if at < len(places[item]):
                            numbers, below = node[item]
                            for number in numbers:
                                total[number] += amount
                            todo.append((below, places[item][at] + 1))
        columns = {"items": pa.array(patterns, pa.list_(pa.int32()))} | {c: total[:, i] for i, c in enumerate(counts)}
        yield pa.RecordBatch.from_pydict(columns)

    sums = ", ".join(f"{c} long" for c in counts)
    found = visits.select("items", *counts).mapInArrow(run, f"items array<int>, {sums}")
    return found.groupBy("items").agg(*[F.sum(c).alias(c) for c in counts])
