"""Feed-forward classifier with rectifier units and dropout, trained
data-parallel on Spark.

Spark's built-in perceptron has neither rectifier activations nor dropout,
so training runs in ``mapInPandas`` tasks with NumPy, in rounds of model
averaging (McMahan et al., 2017):

1. Feature means and deviations are computed in one aggregate, and the
   training rows are stored once, dealt into rounds by a hash of their key. A
   round reads only its own part, so an epoch reads every row once however
   large the table is.
2. In each round every replica, one for each task slot, starts from the
   broadcast weights and runs mini-batch Adam over its rows as they arrive.
3. Replicas return their weights in parts, which are averaged by row count on
   the executors. The driver only ever holds one copy of the model.

Scoring is a ``mapInPandas`` forward pass with the final weights broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rowsmith.operators.models import split_unit
from rowsmith.session import job_dir

#: Numbers of the model that are averaged together.
PART = 1 << 13
#: Rows that are scored together: the units' outputs for them are held in memory.
SCORED = 1 << 10


@dataclass
class Network:
    layers: list[int]
    weights: list[np.ndarray]
    biases: list[np.ndarray]
    mean: np.ndarray
    scale: np.ndarray
    dropout: float
    epochs: float = 1.0
    history: list[dict] = field(default_factory=list)

    def layer_rows(self) -> list[tuple[int, int, str]]:
        """(layer, units, kind) for the input, hidden and output layers."""
        rows = [(0, self.layers[0], "input")]
        for i, units in enumerate(self.layers[1:-1], start=1):
            rows.append((i, units, "rectifier with dropout" if self.dropout > 0 else "rectifier"))
        rows.append((len(self.layers) - 1, self.layers[-1], "softmax"))
        return rows


def _init(layers: list[int], seed: int):
    rng = np.random.default_rng(seed)
    ws = [
        (rng.standard_normal((a, b)) * math.sqrt(2.0 / a)).astype(np.float32)
        for a, b in zip(layers[:-1], layers[1:])
    ]
    bs = [np.zeros(b, dtype=np.float32) for b in layers[1:]]
    return ws, bs


def _forward(x, ws, bs, dropout=0.0, rng=None):
    acts, masks = [x], []
    h = x
    for i, (w, b) in enumerate(zip(ws, bs)):
        z = h @ w + b
        if i < len(ws) - 1:
            h = np.maximum(z, 0.0)
            if dropout > 0 and rng is not None:
                m = (rng.random(h.shape) >= dropout).astype(np.float32) / (1.0 - dropout)
                h = h * m
                masks.append(m)
            else:
                masks.append(None)
        else:
            z = z - z.max(axis=1, keepdims=True)
            e = np.exp(z)
            h = e / e.sum(axis=1, keepdims=True)
        acts.append(h)
    return acts, masks


def _classes(x, ws, bs) -> np.ndarray:
    """The more probable class of each row."""
    parts = (_forward(x[i : i + SCORED], ws, bs)[0][-1] for i in range(0, len(x), SCORED))
    return np.concatenate([np.argmax(p, axis=1) for p in parts]).astype(np.float64)


def _grads(x, y, ws, bs, dropout, rng):
    acts, masks = _forward(x, ws, bs, dropout, rng)
    n = x.shape[0]
    delta = acts[-1].copy()
    delta[np.arange(n), y] -= 1.0
    delta /= n
    gw, gb = [None] * len(ws), [None] * len(ws)
    for i in range(len(ws) - 1, -1, -1):
        gw[i] = acts[i].T @ delta
        gb[i] = delta.sum(axis=0)
        if i > 0:
            delta = delta @ ws[i].T
            if masks[i - 1] is not None:
                delta = delta * masks[i - 1]
            delta = delta * (acts[i] > 0)
    return gw, gb


def _pack(arrays) -> bytes:
    return b"".join(np.ascontiguousarray(a, dtype=np.float32).tobytes() for a in arrays)


def _unpack(blob: bytes, shapes):
    flat = np.frombuffer(blob, dtype=np.float32)
    out, at = [], 0
    for s in shapes:
        size = int(np.prod(s))
        out.append(flat[at : at + size].reshape(s).copy())
        at += size
    return out


def _shapes(layers):
    ws = [(a, b) for a, b in zip(layers[:-1], layers[1:])]
    bs = [(b,) for b in layers[1:]]
    return ws + bs


def _load(net: Network, state: bytes) -> None:
    """Set the weights of ``net`` to those at the start of ``state``."""
    arrays = _unpack(state, _shapes(net.layers))
    net.weights, net.biases = arrays[: len(arrays) // 2], arrays[len(arrays) // 2 :]


def _adam(
    batches: Iterator[pd.DataFrame],
    state: bytes,
    net: Network,
    step: int,
    batch_size: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> tuple[bytes, int, int]:
    """Train on a replica's rows as they arrive. ``state`` holds the weights
    and both moments; returns the new one, the steps made and the rows seen."""
    shapes = _shapes(net.layers)
    k, half = len(shapes), len(shapes) // 2
    arrays = _unpack(state, shapes * 3)
    params, m, v = arrays[:k], arrays[k : 2 * k], arrays[2 * k :]
    t, n = step, 0
    b1, b2, eps = 0.9, 0.999, 1e-8
    for pdf in batches:
        if len(pdf) == 0:
            continue
        x = ((np.stack(pdf["features"].to_numpy()).astype(np.float32) - net.mean) / net.scale).astype(np.float32)
        y = pdf["label"].to_numpy().astype(np.int64)
        n += len(y)
        for start in range(0, len(y), batch_size):
            part = slice(start, start + batch_size)
            gw, gb = _grads(x[part], y[part], params[:half], params[half:], net.dropout, rng)
            t += 1
            for j, g in enumerate(gw + gb):
                m[j] = b1 * m[j] + (1 - b1) * g
                v[j] = b2 * v[j] + (1 - b2) * g * g
                params[j] = params[j] - learning_rate * (m[j] / (1 - b1**t)) / (np.sqrt(v[j] / (1 - b2**t)) + eps)
    return _pack(params + m + v), t - step, n


def _average(parts: pd.DataFrame) -> pd.DataFrame:
    """The mean of one part of the model over all replicas, by row count."""
    parts = parts.sort_values("replica")
    total = parts["n"].sum()
    mean = sum(n / total * np.frombuffer(v, np.float32) for n, v in zip(parts["n"], parts["numbers"]))
    return pd.DataFrame(
        {
            "part": parts["part"].iloc[:1],
            "replicas": [len(parts)],
            "n": [total],
            "steps": [parts["steps"].max()],
            "numbers": [mean.astype(np.float32).tobytes()],
        }
    )


def train_network(
    spark: SparkSession,
    train: DataFrame,
    key_cols: list[str],
    hidden: tuple[int, ...] = (500, 500, 500),
    dropout: float = 0.5,
    epochs: int = 1,
    batch_size: int = 32,
    learning_rate: float = 1e-3,
    rounds: int = 10,
    replica_rows: int = 2048,
    seed: int = 42,
    valid: DataFrame | None = None,
) -> Network:
    """Train on ``train`` (``label`` 0/1, ``features`` array<double>).

    Weights are averaged ``rounds`` times an epoch. A small table has fewer
    rounds and replicas, so that each replica still sees ``replica_rows`` rows.

    With ``valid``, rows of the same kind kept apart, the network's ``history``
    has the share of them that it gets wrong after each round. Training stops
    after the first epoch that doesn't lower it, and the network is as it was
    after the best one.
    """
    n_features = len(train.select("features").first()["features"])
    stats = train.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(n_features)],
        *[F.stddev_pop(F.col("features")[i]).alias(f"s{i}") for i in range(n_features)],
    ).collect()[0]
    mean = np.array([stats[f"m{i}"] or 0.0 for i in range(n_features)], dtype=np.float32)
    scale = np.array([stats[f"s{i}"] or 1.0 for i in range(n_features)], dtype=np.float32)
    layers = [n_features, *hidden, 2]
    net = Network(layers, *_init(layers, seed), mean, scale, dropout, 0.0)
    shapes = _shapes(layers)
    best = math.inf, b""
    state = _pack(net.weights + net.biases) + bytes(8 * sum(map(math.prod, shapes)))
    step = 0

    rounds = max(1, min(rounds, stats["n"] // replica_rows))
    replicas = max(1, min(spark.sparkContext.defaultParallelism, stats["n"] // (rounds * replica_rows)))
    path = job_dir(spark, "network_rounds")
    dealt = F.floor(split_unit(key_cols, seed + 1) * rounds).cast("int")
    train.select(*key_cols, "label", "features", dealt.alias("_round")).write.partitionBy("_round").parquet(path)
    staged = spark.read.parquet(path)

    for turn in range(epochs * rounds):
        sent = spark.sparkContext.broadcast((state, net.layers, mean, scale))

        def run(batches, sent=sent, step=step, turn=turn):
            blob, layers, mean, scale = sent.value
            replica = TaskContext.get().partitionId()
            rng = np.random.default_rng([seed, turn, replica])
            start = Network(layers, [], [], mean, scale, dropout)
            new, steps, n = _adam(batches, blob, start, step, batch_size, learning_rate, rng)
            if n:
                numbers = [new[i : i + 4 * PART] for i in range(0, len(new), 4 * PART)]
                yield pd.DataFrame({"part": range(len(numbers)), "replica": replica, "n": n, "steps": steps, "numbers": numbers})

        mixed = F.xxhash64(F.lit(seed + turn), *key_cols)
        rows = (
            staged.where(F.col("_round") == turn % rounds)
            .repartition(replicas, *key_cols)
            .sortWithinPartitions(mixed, *key_cols)
            .select("label", "features")
        )
        trained = rows.mapInPandas(run, "part int, replica int, n long, steps long, numbers binary")
        parts = trained.groupBy("part").applyInPandas(_average, "part int, replicas int, n long, steps long, numbers binary")
        found = sorted(parts.collect(), key=lambda r: r["part"])
        sent.unpersist()
        if found:
            state = b"".join(r["numbers"] for r in found)
            step += found[0]["steps"]
            _load(net, state)
        epoch, last = turn // rounds + 1, turn % rounds == rounds - 1
        net.history.append({"epoch": epoch, "round": turn, "rows": found[0]["n"] if found else 0, "replicas": found[0]["replicas"] if found else 0})
        if last:
            net.epochs = float(epoch)
        if valid is None:
            continue
        wrong = F.avg((F.col("label") != F.col("prediction")).cast("double"))
        error = predict_network(spark, net, valid.select("label", "features")).agg(wrong).first()[0]
        net.history[-1]["valid_error"] = error
        if last and (not best[1] or (error is not None and error < best[0])):
            best = (math.inf if error is None else error), state
        elif last:
            break
    if best[1]:
        _load(net, best[1])
    return net


def predict_network(spark: SparkSession, net: Network, df: DataFrame) -> DataFrame:
    """Adds ``prediction`` (0.0 or 1.0): the more probable class."""
    state = spark.sparkContext.broadcast((_pack(net.weights + net.biases), net.layers, net.mean, net.scale))
    out_schema = StructType([*df.schema.fields, StructField("prediction", DoubleType())])

    def score(batches, state=state):
        blob, lay, mu, sc = state.value
        params = _unpack(blob, _shapes(lay))
        k = len(lay) - 1
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = ((np.stack(pdf["features"].to_numpy()).astype(np.float32) - mu) / sc).astype(np.float32)
            pdf["prediction"] = _classes(x, params[:k], params[k:])
            yield pdf

    return df.mapInPandas(score, out_schema)
