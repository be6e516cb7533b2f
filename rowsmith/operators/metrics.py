"""Binary classification metrics on hard 0/1 predictions.

All metrics come from one aggregate of the four confusion cells, so scoring
a table costs one scan whatever the number of metrics. Label 1.0 is the
positive class; any non-zero prediction counts as 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.ordering import ranked_values
from rowsmith.operators.reshape import rows_of


def _ratio(n: Column, d: Column) -> Column:
    return F.when(d > 0, n.cast("double") / d)


def confusion_cells(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``tn, fp, fn, tp, n``."""
    pos = F.col(label) == 1.0
    neg = F.col(label) == 0.0
    p1 = F.col(prediction) != 0.0
    return scored.agg(
        F.count_if(neg & ~p1).alias("tn"),
        F.count_if(neg & p1).alias("fp"),
        F.count_if(pos & ~p1).alias("fn"),
        F.count_if(pos & p1).alias("tp"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) != F.col(prediction)).alias("n_wrong"),
    )


def error_rate(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``n, n_wrong, error``: share of rows whose prediction differs from
    the label (null without rows)."""
    c = confusion_cells(scored, label, prediction)
    return c.select("n", "n_wrong", _ratio(F.col("n_wrong"), F.col("n")).alias("error"))


def _auc_cols() -> list[Column]:
    both = ((F.col("tp") + F.col("fn")) > 0) & ((F.col("tn") + F.col("fp")) > 0)
    tpr = F.when(both, F.col("tp") / (F.col("tp") + F.col("fn")))
    tnr = F.when(both, F.col("tn") / (F.col("tn") + F.col("fp")))
    return [tpr.alias("tpr"), tnr.alias("tnr"), ((tpr + tnr) / 2).alias("auc")]


def roc_auc_hard(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``tpr, tnr, auc``: the area under the ROC curve of a 0/1 score,
    (TPR + TNR) / 2; null when either class is absent."""
    return confusion_cells(scored, label, prediction).select(*_auc_cols())


def quality(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``n, error, auc`` in one scan."""
    c = confusion_cells(scored, label, prediction)
    return c.select("n", _ratio(F.col("n_wrong"), F.col("n")).alias("error"), *_auc_cols()).drop("tpr", "tnr")


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``label, pred_0, pred_1`` for labels 0.0 and 1.0, both always present."""
    c = confusion_cells(scored, label, prediction)
    return rows_of(
        c,
        [
            [("label", F.lit(0.0)), ("pred_0", F.col("tn")), ("pred_1", F.col("fp"))],
            [("label", F.lit(1.0)), ("pred_0", F.col("fn")), ("pred_1", F.col("tp"))],
        ],
    )


def confusion_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``actual, pred_0, pred_1, total, error``: rows '0' (TN, FP), '1' (FN,
    TP) and 'total' (column sums). Errors are FP / (TN + FP), FN / (FN + TP)
    and (FP + FN) / N; null when the divisor is 0."""
    c = confusion_cells(scored, label, prediction)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    return rows_of(
        c,
        [
            [("actual", F.lit("0")), ("pred_0", tn), ("pred_1", fp), ("total", tn + fp), ("error", _ratio(fp, tn + fp))],
            [("actual", F.lit("1")), ("pred_0", fn), ("pred_1", tp), ("total", fn + tp), ("error", _ratio(fn, fn + tp))],
            [
                ("actual", F.lit("total")),
                ("pred_0", tn + fn),
                ("pred_1", fp + tp),
                ("total", tn + fp + fn + tp),
                ("error", _ratio(fp + fn, tn + fp + fn + tp)),
            ],
        ],
    )


def roc_auc(scored: DataFrame, group: str, score: str = "score", label: str = "label") -> DataFrame:
    """``group, n_pos, n_neg, auc`` of a score column: the share of pairs of a
    positive and a negative row in which the positive has the higher score, a
    tie counting one half; null when either class is absent.

    Rows with equal scores are counted together first, and distinct scores are
    ranked in as many tasks as they need.
    """
    positive = (F.col(label) == 1).cast("long")
    ranked = ranked_values(scored, group, score, {"positive": positive, "negative": 1 - positive})
    wins = F.sum(F.col("positive") * (F.col("negative_before") + F.col("negative") / 2))
    sums = ranked.groupBy(group).agg(F.sum("positive").alias("n_pos"), F.sum("negative").alias("n_neg"), wins.alias("_wins"))
    pairs = F.col("n_pos").cast("double") * F.col("n_neg")
    return sums.select(group, "n_pos", "n_neg", F.when(pairs > 0, F.col("_wins") / pairs).alias("auc"))
