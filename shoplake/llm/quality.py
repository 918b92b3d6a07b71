"""Text quality from a logistic regression over hashed word n-grams.

A text becomes runs of letters, of digits and of punctuation.  Its features
are single words, pairs of neighbours, and runs of three "shapes", where a
word stands for itself only by its case and by whether it repeats the word
before it.  Their shares in the text are the values, so the score of a text is
a mean of weights: a sparse dot product taken for a whole chunk at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm import ftrl
from shoplake.llm.words import Texts, chunks, is_space, lower, span_hashes, window_hashes

SCALE = 20.0
SETTINGS = {"alpha": 0.5, "beta": 1.0, "l1": 0.01, "l2": 0.1, "passes": 3}


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers, three for each token in a row, and the first token of each text."""
    data = texts.data
    kind = np.where(is_space(data), 0, 3).astype(np.uint8)
    kind[((data | 32) - np.uint8(97) < 26) | (data >= 128)] = 1
    kind[data - np.uint8(48) < 10] = 2
    start = np.ones(len(data), bool)
    start[1:] = kind[1:] != kind[:-1]
    start[texts.offsets[:-1][texts.offsets[:-1] < len(data)]] = True
    edges = np.append(np.flatnonzero(start), len(data))
    solid = kind[edges[:-1]] > 0 if len(data) else np.zeros(0, bool)
    begin, end = edges[:-1][solid], edges[1:][solid]
    word = span_hashes(lower(data), begin, end)
    token = kind[begin]
    upper = np.concatenate([[0], np.cumsum(data - np.uint8(65) < 26)])
    capitals = upper[end] - upper[begin]
    shape = np.where(token == 1, 1 + np.minimum(capitals, 2), 0).astype(np.uint64)
    shape = np.where(token == 3, word, np.where(token == 2, np.uint64(9), shape))
    again = np.zeros(len(word), bool)
    again[1:] = word[1:] == word[:-1]
    again[2:] |= word[2:] == word[:-2]
    shape[again & (token == 1)] += np.uint64(4)
    hashed = np.zeros((len(word), 3), np.uint64)
    hashed[:, 0] = word
    for column, values, size in ((1, word, 2), (2, shape, 3)):
        runs = window_hashes(values, size)
        hashed[:len(runs), column] = runs + np.uint64(column)
    return (hashed >> np.uint64(64 - ftrl.BITS)).astype(np.int64), np.searchsorted(begin, texts.offsets)


def _examples(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, _, texts in chunks(batch):
        found, bounds = features(texts)
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            numbers, counts = np.unique(found[a:b], return_counts=True)
            yield first + i, numbers, counts * (SCALE / max(1, b - a))


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, ids: str = "doc_id", text: str = "text",
                  label: str = "quality", limit: int = 20_000) -> DataFrame:
    """Return ``id, score`` for every row of ``docs``: the chance that its text has label 1.

    The model learns from at most ``limit`` labelled ids for which ``learn``, a
    condition on ``labels``, holds.  Only texts are inputs of a score.  Null
    and empty texts get the score of the bias alone; repeated rows are scored
    each; without labels every score is 0.5; an empty table gives no rows.
    """
    sample = ftrl.labelled_sample(labels, ids, label, learn, limit)
    weights = ftrl.fit(docs, ids, text, sample, _examples, **SETTINGS)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(len(batch), float(weights[-1]))
            for first, last, texts in chunks(batch):
                found, bounds = features(texts)
                sums = np.concatenate([[0.0], np.cumsum(weights[found].sum(axis=1, dtype=np.float64))])
                scores[first:last] += SCALE * (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(1, np.diff(bounds))
            yield pa.RecordBatch.from_arrays([batch.column("id").cast(pa.int64()), pa.array(ftrl.probability(scores))], names=["id", "score"])

    return docs.select(F.col(ids).alias("id"), F.col(text).alias("text")).mapInArrow(score, "id long, score double")
