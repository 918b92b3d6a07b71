"""Logistic regression over hashed features, trained by follow-the-regularised-leader updates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 18
SIZE = 1 << BITS


def train(examples: list[tuple[int, np.ndarray, np.ndarray]], alpha: float, beta: float, l1: float, l2: float,
          passes: int) -> np.ndarray:
    """Weights of SIZE features and, last, the bias.  An example is (label, features, values)."""
    z, n = np.zeros(SIZE + 1), np.zeros(SIZE + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        own = z[at]
        return np.where(np.abs(own) <= l1, 0.0, -(own - np.sign(own) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(passes):
        for label, features, values in examples:
            at, x = np.append(features, SIZE), np.append(values, 1.0)
            w = weights(at)
            p = 1 / (1 + np.exp(-np.clip(w @ x, -35, 35)))
            g = (p - label) * x
            n_new = n[at] + g * g
            z[at] += g - (np.sqrt(n_new) - np.sqrt(n[at])) / alpha * w
            n[at] = n_new
    return weights(slice(None))


def labelled_sample(labels: DataFrame, ids: str, label: str, learn: Column, limit: int) -> DataFrame:
    """At most ``limit`` labelled ids, spread evenly by a hash; an id with two different labels is left out."""
    return (labels.filter(F.col(label).isNotNull() & F.col(ids).isNotNull() & learn)
            .groupBy(F.col(ids).alias("_id")).agg(F.min(label).alias("_label"), F.max(label).alias("_high"))
            .filter("_label = _high").orderBy(F.xxhash64("_id"), "_id").limit(limit).select("_id", "_label"))


def fit(docs: DataFrame, ids: str, text: str, sample: DataFrame,
        features: Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray, np.ndarray]]], **settings: float) -> np.ndarray:
    """Train on the sampled documents.

    ``features`` yields (row, features, values) for a batch with a column
    ``text``.  They are computed in parallel; the updates, which depend on
    each other, run in one task over the sample, whose size is bounded.
    Without any sampled document all weights are 0.
    """
    schema = pa.schema([("id", pa.int64()), ("label", pa.int32()), ("features", pa.binary()), ("values", pa.binary())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, f.astype(np.int32).tobytes(), v.astype(np.float32).tobytes()) for i, f, v in features(batch)]
            rows = pa.array([i for i, _, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("label").take(rows),
                 pa.array([f for _, f, _ in found], pa.binary()), pa.array([v for _, _, v in found], pa.binary())], schema=schema)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True)]
        if rows:
            rows.sort(key=lambda r: (r[0] * 0x9E3779B97F4A7C15 & (1 << 64) - 1, r[2]))
            w = train([(label, np.frombuffer(f, np.int32), np.frombuffer(v, np.float32)) for _, label, f, v in rows], **settings)
            yield pa.RecordBatch.from_arrays([pa.array([w.astype(np.float32).tobytes()], pa.binary())], names=["weights"])

    known = (docs.select(F.col(ids).alias("_id"), F.col(text).alias("text")).join(F.broadcast(sample), "_id")
             .select(F.col("_id").cast("long").alias("id"), F.col("_label").cast("int").alias("label"), "text"))
    trained = (known.mapInArrow(extract, "id long, label int, features binary, values binary")
               .repartition(1).mapInArrow(learn, "weights binary").collect())
    return np.frombuffer(trained[0][0], np.float32) if trained else np.zeros(SIZE + 1, np.float32)


def probability(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -35, 35)))
