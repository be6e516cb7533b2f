"""Random forests of deep trees on tables of any length.

``pyspark.ml`` keeps every node of the growing trees in the driver, and a deep
tree has more nodes the more rows it learns from. Here it grows only the upper
levels. These deal the rows out, tree by tree, to groups of a few thousand, and
each group finishes its branch in an executor with NumPy. Rows to predict take
the same way with a weight of zero, so no node ever leaves its task.

Branches draw their own bootstrap sample of the rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.session import stored

#: Rows that a branch has on average.
BRANCH_ROWS = 2048
#: Chances of 0, 1, 2, ... copies of a row in a bootstrap sample, added up.
COPIES = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


def binned(rows: DataFrame, vector: str, bins: int) -> DataFrame:
    """Adds ``bins``: for each feature, a byte with the number of its quantile
    among the rows that aren't ``held_out``."""
    x = vector_to_array(vector)
    size = len(rows.first()[vector])
    shares = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    cuts = rows.where(~F.col("held_out")).agg(*[F.percentile_approx(x[i], shares, 100 * bins).alias(f"c{i}") for i in range(size)]).first()
    cuts = [np.unique(c) for c in cuts]

    @F.pandas_udf("binary")
    def number(values: pd.Series) -> pd.Series:
        table = np.stack(values.to_numpy())
        found = np.stack([np.searchsorted(c, table[:, i]) for i, c in enumerate(cuts)], axis=1).astype(np.uint8)
        return pd.Series([row.tobytes() for row in found])

    return rows.withColumn("bins", number(x))


def _impurity(kind: str, ones: np.ndarray, total: np.ndarray) -> np.ndarray:
    p = ones / total
    if kind == "gini":
        return 2 * p * (1 - p)
    return -sum(q * np.log2(np.where(q > 0, q, 1.0)) for q in (p, 1 - p))


def grow(x: np.ndarray, y: np.ndarray, w: np.ndarray, depth: int, impurity: str, rng: np.random.Generator) -> np.ndarray:
    """The share of class 1 in the leaf of each row, in a tree of at most
    ``depth`` levels of splits that learns from rows by their weight ``w``.

    All nodes of a level are split together. Each tries the square root of the
    number of features.
    """
    tries = math.ceil(math.sqrt(x.shape[1]))
    share, live, node = np.zeros(len(y)), np.arange(len(y)), np.zeros(len(y), np.int64)
    for level in range(depth + 1):
        total, ones = np.bincount(node, w[live]), np.bincount(node, w[live] * y[live])
        share[live] = (ones / total)[node]
        mixed = (ones > 0) & (ones < total)
        live, node = live[mixed[node]], node[mixed[node]]
        if level == depth or not len(live):
            break
        tried = np.argsort(rng.random((len(total), x.shape[1])), axis=1)[:, :tries]
        seen = w[live] > 0
        rows, at = live[seen], node[seen]
        # A cell is one value of one tried feature in one node; cells are in this order.
        code = ((at[:, None] * tries + np.arange(tries)) << 8) + x[rows[:, None], tried[at]]
        cells, cell = np.unique(code, return_inverse=True)
        cell = cell.ravel()
        left = np.cumsum(np.bincount(cell, np.repeat(w[rows], tries)))
        left_ones = np.cumsum(np.bincount(cell, np.repeat(w[rows] * y[rows], tries)))
        first = np.searchsorted(cells, cells >> 8 << 8)
        left, left_ones = (c - np.where(first > 0, c[first - 1], 0) for c in (left, left_ones))
        owner = (cells >> 8) // tries
        right, right_ones = total[owner] - left, ones[owner] - left_ones
        inner = np.flatnonzero(right > 0)
        left, left_ones, right, right_ones, owner, cells = (a[inner] for a in (left, left_ones, right, right_ones, owner, cells))
        gain = total[owner] * _impurity(impurity, ones[owner], total[owner])
        gain = gain - left * _impurity(impurity, left_ones, left) - right * _impurity(impurity, right_ones, right)
        order = np.lexsort((-gain, owner))
        owners, best = np.unique(owner[order], return_index=True)
        best = order[best]
        useful = gain[best] > 1e-9
        owners, best = owners[useful], best[useful]
        place = np.full(len(total), -1)
        place[owners] = np.arange(len(owners))
        place = place[node]
        live, node, place = live[place >= 0], node[place >= 0], place[place >= 0]
        feature = tried[owners, (cells[best] >> 8) % tries]
        node = 2 * place + (x[live, feature[place]] > (cells[best] & 255)[place])
    return share


def predict_deep(estimator, rows: DataFrame, vector: str) -> DataFrame:
    """``label, prediction`` of the ``held_out`` rows by the random forest that
    ``estimator`` describes, grown on the others.

    ``rows`` are stored, and have ``row`` (a unique number), ``label`` 0/1,
    ``held_out``, the features as a vector and their ``bins``.
    """
    train = rows.where(~F.col("held_out"))
    depth, impurity, seed = estimator.getMaxDepth(), estimator.getImpurity(), estimator.getSeed()
    upper = min(depth, max(1, math.ceil(math.log2(max(2, train.count() / BRANCH_ROWS)))))
    model = estimator.copy().setParams(maxDepth=upper, leafCol="leaves").fit(train)

    def finish(key: tuple, branch: pd.DataFrame) -> pd.DataFrame:
        branch = branch.sort_values("row")
        held = branch["held_out"].to_numpy()
        if not held.any():
            return pd.DataFrame({"row": [], "label": [], "lead": []})
        x = np.frombuffer(b"".join(branch["bins"]), np.uint8).reshape(len(branch), -1)
        w = np.where(held, 0.0, np.searchsorted(COPIES, branch["draw"].to_numpy()))
        if not w.any():
            w = np.where(held, 0.0, 1.0)
        rng = np.random.default_rng([seed % (1 << 32), *map(int, key)])
        share = grow(x, branch["label"].to_numpy(), w, depth - upper, impurity, rng)
        return pd.DataFrame({"row": branch["row"][held], "label": branch["label"][held], "lead": 2 * share[held] - 1})

    dealt = model.transform(rows).select("row", "label", "held_out", "bins", F.posexplode(vector_to_array("leaves")).alias("tree", "leaf"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "tree", "row"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    votes = dealt.withColumn("draw", draw.cast("float")).groupBy("tree", "leaf").applyInPandas(finish, "row long, label double, lead double")
    lead = F.round(F.sum("lead"), 9)  # the same in any order of the trees
    return votes.groupBy("row", "label").agg((lead > 0).cast("double").alias("prediction"))


def numbered(train: DataFrame, test: DataFrame) -> DataFrame:
    """Both tables as one, stored, with ``held_out`` and a ``row`` number."""
    both = train.withColumn("held_out", F.lit(False)).unionByName(test.withColumn("held_out", F.lit(True)))
    return stored(both.withColumn("row", F.monotonically_increasing_id()), "forest_rows")
