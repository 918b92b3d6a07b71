"""Toxicity of texts whose words may be disguised.

Writers hide a word by digits and symbols that look like letters, by spaces
between its letters and by repeated letters.  Each such token is a lattice of
the letters that it may stand for; the Viterbi path of highest probability
under a character trigram model, counted over all texts, restores the word.
The restored words and the plain ones are then scored by a logistic regression
over whole words and their first letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm import ftrl
from shoplake.llm.words import Texts, chunks, lower, span_hashes

# What a digit or symbol may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "+": "t", "|": "il"}
#: Lookalikes that often just end or open a word.
SIGNS = "!+|"
PREFIXES = (4, 5, 6)
SETTINGS = {"alpha": 0.5, "beta": 1.0, "l1": 0.7, "l2": 0.02, "passes": 6}
SYMBOL = np.zeros(256, bool)
SYMBOL[[ord(c) for c in LOOKALIKES]] = True
# Letters a to z are 1 to 26, other bytes above 127 are 27, and anything else ends a word.
LETTER = np.zeros(256, np.int64)
LETTER[97:123] = LETTER[65:91] = np.arange(1, 27)
LETTER[128:] = 27


def count_trigrams(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each run of three letters or word ends occurs over all texts: 28 * 28 * 28 counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(28 ** 3, np.int64)
        for batch in batches:
            for _, _, texts in chunks(batch):
                codes = LETTER[texts.data]
                total += np.bincount(codes[:-2] * 784 + codes[1:-1] * 28 + codes[2:], minlength=28 ** 3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["run", "n"])

    rows = (docs.select(F.col(text).alias("text")).mapInArrow(count, "run long, n long")
            .groupBy("run").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(28 ** 3, np.int64)
    counts[rows["run"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


class Restorer:
    """Finds the most probable plain spelling of a disguised token."""

    def __init__(self, counts: np.ndarray):
        runs = counts.reshape(28, 28, 28) + 0.1
        self.cost = -np.log(runs / runs.sum(axis=2, keepdims=True))
        self.restore = lru_cache(maxsize=200_000)(self.decode)

    def decode(self, token: str) -> str:
        """Viterbi over the lattice; a run of one letter may be read as one or as two of it.

        Between spaced letters a word may end, and the signs that often end a word are not read as letters there.
        """
        spaced = " " in token
        token = token.replace(" ", "") if spaced else token.strip(SIGNS)
        runs = [(m[0][0], len(m[0])) for m in re.finditer(r"(.)\1*", token.lower(), re.S)]
        paths = {(0, 0): (0.0, None)}
        for char, length in runs:
            options = LOOKALIKES.get(char) or (char if char.isascii() and char.isalpha() else "")
            if not options:
                continue
            if spaced:
                for (a, b), (cost, path) in list(paths.items()):
                    price = cost + self.cost[a, b, 0]
                    if b and ((b, 0) not in paths or price < paths[b, 0][0]):
                        paths[b, 0] = (price, (path, " "))
            longer: dict = {}
            for (a, b), (cost, path) in paths.items():
                for letter in options:
                    c = ord(letter) - 96
                    once = cost + self.cost[a, b, c]
                    ways = [((b, c), once, (path, letter))]
                    if length > 1:
                        ways.append(((c, c), once + self.cost[b, c, c], (path, letter * 2)))
                    for state, price, way in ways:
                        if state not in longer or price < longer[state][0]:
                            longer[state] = (price, way)
            paths = longer
        _, way = min(((cost + self.cost[a, b, 0], path) for (a, b), (cost, path) in paths.items()), key=lambda x: x[0])
        letters = []
        while way:
            way, letter = way
            letters.append(letter)
        return "".join(reversed(letters))


def disguised(texts: Texts) -> Iterator[tuple[int, str]]:
    """(text, token) for words that mix letters with lookalikes or repeat a letter three times, and for spaced letters.

    A run of single letters is one token with a space between the letters.
    """
    data, starts, ends = texts.data, texts.starts, texts.ends
    if not len(starts):
        return
    letter = LETTER[data] > 0
    letters, symbols, repeats = (np.zeros(len(data) + 1, np.int64) for _ in range(3))
    np.cumsum(letter, out=letters[1:])
    np.cumsum(SYMBOL[data], out=symbols[1:])
    if len(data) > 2:  # counted at the last of three
        np.cumsum(letter[:-2] & (data[:-2] == data[1:-1]) & (data[1:-1] == data[2:]), out=repeats[3:])
    owners = texts.owners()
    mixed = symbols[ends] > symbols[starts]
    repeated = repeats[ends] > repeats[np.minimum(starts + 2, ends)]
    for w in np.flatnonzero((mixed | repeated) & (letters[ends] > letters[starts])):
        yield int(owners[w]), bytes(data[starts[w]:ends[w]]).decode("utf-8", "replace")
    single = np.concatenate([[False], (ends - starts == 1) & (letter | SYMBOL[data])[starts], [False]])
    change = np.flatnonzero(single[1:] != single[:-1])
    for a, b in zip(change[::2], change[1::2], strict=True):
        if b - a > 1:
            for text in np.unique(owners[a:b]):
                own = np.flatnonzero(owners[a:b] == text) + a
                run = bytes(data[starts[own]]).decode("ascii", "replace")
                if len(run) < 2 or not any(c.isalpha() for c in run):
                    continue
                yield int(text), " ".join(run)


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) for every run of letters: the word, and its first 4, 5 and 6 bytes."""
    letter = LETTER[data] > 0
    start, end = letter.copy(), letter.copy()
    start[1:] &= ~letter[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    start[inner] = letter[inner]
    end[:-1] &= ~letter[1:] | start[1:]
    begin, stop = np.flatnonzero(start), np.flatnonzero(end) + 1
    plain, owner = lower(data), np.searchsorted(offsets, begin, "right") - 1
    owners, found = [owner], [span_hashes(plain, begin, stop)]
    for size in PREFIXES:
        long = stop - begin >= size
        owners.append(owner[long])
        found.append(span_hashes(plain, begin[long], begin[long] + size) + np.uint64(size))
    return np.concatenate(owners), (np.concatenate(found) >> np.uint64(64 - ftrl.BITS)).astype(np.int64)


def text_features(texts: Texts, restorer: Restorer) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of the plain words and of the restored ones."""
    owners, found = word_features(texts.data, texts.offsets)
    restored = [(text, restorer.restore(token)) for text, token in disguised(texts)]
    if restored:
        joined = [word.encode() for _, word in restored]
        which, more = word_features(np.frombuffer(b"".join(joined), np.uint8), np.cumsum([0, *map(len, joined)]))
        owners = np.concatenate([owners, np.array([text for text, _ in restored])[which]])
        found = np.concatenate([found, more])
    return owners, found


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, ids: str = "doc_id", text: str = "text",
                   label: str = "toxic", limit: int = 20_000) -> DataFrame:
    """Return ``id, score`` for every row of ``docs``: the chance that its text has label 1.

    The model learns from at most ``limit`` labelled ids for which ``learn``, a
    condition on ``labels``, holds.  Only texts are inputs of a score.  Null
    and empty texts get the score of the bias alone; repeated rows are scored
    each; without labels every score is 0.5; an empty table gives no rows.
    """
    restorer_counts = count_trigrams(docs, text)
    sample = ftrl.labelled_sample(labels, ids, label, learn, limit)

    def examples(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        restorer = Restorer(restorer_counts)
        for first, last, texts in chunks(batch):
            owners, found = text_features(texts, restorer)
            both = np.unique(owners * ftrl.SIZE + found)
            bounds = np.searchsorted(both, np.arange(last - first + 1) * ftrl.SIZE)
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                yield first + i, both[a:b] % ftrl.SIZE, np.ones(b - a)

    weights = ftrl.fit(docs, ids, text, sample, examples, **SETTINGS)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(restorer_counts)
        for batch in batches:
            scores = np.full(len(batch), float(weights[-1]))
            for first, last, texts in chunks(batch):
                owners, found = text_features(texts, restorer)
                counts = weights[found] != 0
                both = np.unique(owners[counts] * ftrl.SIZE + found[counts])
                scores[first:last] += np.bincount(both // ftrl.SIZE, weights[both % ftrl.SIZE], last - first)
            yield pa.RecordBatch.from_arrays([batch.column("id").cast(pa.int64()), pa.array(ftrl.probability(scores))], names=["id", "score"])

    return docs.select(F.col(ids).alias("id"), F.col(text).alias("text")).mapInArrow(score, "id long, score double")
