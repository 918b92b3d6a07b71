"""Scores of texts under a trigram model of words, counted over a whole corpus.

Every run of one, two and three words of the training texts is counted, however
rare its words are.  A word's probability mixes its share after the two words
before it with its share after one word and its share of all words; the more
often a context was seen, the more its own counts weigh.

No machine holds the model.  Texts are stored in portions; each portion sends
its distinct runs, as sorted hashes in Elias-Fano form (fixed low bytes, and
unary high bits), to parts of the hash range.  A part adds up the counts of all
portions and answers each with the totals of the runs it sent, in their order.
The number of parts grows with the corpus, and a run that is very common is one
entry of each portion, so no part holds much more than the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.words import BASE, Texts, chunks, mix
from shoplake.session import new_run_dir

ORDER = 3
#: Runs are told apart by so many bits of their hash.
BITS = 52
PORTION_BYTES = 1 << 23
PART_WORDS = 1 << 22
#: How many sightings of a context of one and of two words weigh as much as the shorter context.
STRENGTH = (100.0, 30.0)
#: The end of a text counts as a word with this hash.
END = np.uint64(0x656E64)


def pack_rising(values: np.ndarray) -> bytes:
    """Rising numbers in Elias-Fano form."""
    if not len(values):
        return b""
    first = int(values[0])
    rest = values - values[0]
    size = max(1, -(-((int(rest[-1]) // len(values)).bit_length() - 1) // 8))
    high = (rest >> np.uint64(8 * size)).astype(np.int64)
    bits = np.zeros(int(high[-1]) + len(values), np.uint8)
    bits[high + np.arange(len(values))] = 1
    low = rest.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size]
    return np.array([first, len(values), size], "<i8").tobytes() + low.tobytes() + np.packbits(bits).tobytes()


def unpack_rising(data: bytes) -> np.ndarray:
    if not data:
        return np.empty(0, np.uint64)
    first, count, size = (int(x) for x in np.frombuffer(data, "<i8", 3))
    low = np.zeros((count, 8), np.uint8)
    low[:, :size] = np.frombuffer(data, np.uint8, count * size, 24).reshape(count, size)
    high = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, offset=24 + count * size))) - np.arange(count)
    return low.view("<u8")[:, 0] + (high.astype(np.uint64) << np.uint64(8 * size)) + np.uint64(first)


def pack_counts(counts: np.ndarray) -> bytes:
    return pa.compress(counts.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpack_counts(data: bytes, size: int) -> np.ndarray:
    flat = np.frombuffer(pa.decompress(data, 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(flat.reshape(8, size).T).view("<i8")[:, 0]


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and the bounds of the texts among them."""
    return np.insert(texts.hashes(), texts.bounds[1:], END), texts.bounds + np.arange(len(texts.bounds))


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Portions of texts of bounded size, each with its own number."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for low, high, texts in chunks(batch, limit=PORTION_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(batch.slice(low, high - low))
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([len(texts.starts) + len(texts)]), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                             names=["portion", "n_words", "texts"])
            number += 1


class Portion:
    """The texts of a portion, their words and the hashes of all runs of words that end at each."""

    def __init__(self, data: bytes):
        with pa.ipc.open_stream(data) as reader:
            self.rows = reader.read_next_batch()
        parts = [tokens(texts) for _, _, texts in chunks(self.rows)]
        starts = np.cumsum([0, *(len(h) for h, _ in parts)])
        self.bounds = np.concatenate([*(b[:-1] + s for (_, b), s in zip(parts, starts[:-1], strict=True)), starts[-1:]])
        self.words = np.concatenate([h for h, _ in parts])

    def runs(self) -> Iterator[np.ndarray]:
        """For one word, two and so on; a text starts after ends."""
        total, before = mix(self.words), self.words
        yield total >> np.uint64(64 - BITS)
        for _ in range(1, ORDER):
            before = np.roll(before, 1)
            before[self.bounds[:-1]] = END
            total = mix(total * np.uint64(BASE) + before)
            yield total >> np.uint64(64 - BITS)


def _edges(parts: int) -> np.ndarray:
    return np.array([(i << BITS) // parts for i in range(1, parts)], np.uint64)


def _send(parts: int):
    """The distinct runs of each portion with their counts in training texts, cut by parts of the hash range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = _edges(parts)
        for batch in batches:
            for number, data in zip(batch.column("portion"), batch.column("texts"), strict=True):
                portion = Portion(data.as_py())
                learn = np.repeat(portion.rows.column("learn").to_numpy(zero_copy_only=False).astype(np.uint64), np.diff(portion.bounds))
                for size, own in enumerate(portion.runs(), 1):
                    own = np.sort(own << np.uint64(1) | learn)
                    runs = own >> np.uint64(1)
                    first = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
                    counts = np.add.reduceat((own & np.uint64(1)).astype(np.int64), first)
                    runs = runs[first]
                    cuts = [0, *np.searchsorted(runs, edges), len(runs)]
                    filled = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([size] * len(filled), pa.int32()), pa.array([i for i, _, _ in filled], pa.int32()), pa.array([number.as_py()] * len(filled)),
                         pa.array([pack_rising(runs[a:b]) for _, a, b in filled], pa.binary()), pa.array([pack_counts(counts[a:b]) for _, a, b in filled], pa.binary())],
                        names=["size", "part", "portion", "runs", "counts"])

    return run, "size int, part int, portion long, runs binary, counts binary"


ANSWER = "size int, part int, portion long, n int, counts binary, total long, distinct long, once long, twice long"


def _add_up(table: pa.Table) -> pa.Table:
    """Total counts of one part for each portion; the first row also has the sums over the part."""
    runs = [unpack_rising(r.as_py()) for r in table.column("runs")]
    counts = np.concatenate([unpack_counts(c.as_py(), len(r)) for c, r in zip(table.column("counts"), runs, strict=True)])
    bounds = np.cumsum([0, *map(len, runs)])
    distinct, place = np.unique(np.concatenate(runs), return_inverse=True)
    totals = np.bincount(place, counts, len(distinct)).astype(np.int64)
    answers = totals[place]
    rest = [0] * (len(runs) - 1)
    return pa.table({
        "size": table.column("size"), "part": table.column("part"), "portion": table.column("portion"), "n": pa.array(np.diff(bounds), pa.int32()),
        "counts": pa.array([pack_counts(answers[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
        **{name: pa.array([int(value), *rest], pa.int64()) for name, value in
           (("total", totals.sum()), ("distinct", (totals > 0).sum()), ("once", (totals == 1).sum()), ("twice", (totals == 2).sum()))}})


def chances(counts: list[np.ndarray], bounds: np.ndarray, total: int, distinct: int, discount: float) -> np.ndarray:
    """The probability of each word, from the counts of the runs that end there; all unknown words share one."""
    if not total:
        return np.ones(len(counts[0]))
    chance = np.where(counts[0] > 0, counts[0] - discount, discount * distinct) / total
    texts = counts[0][bounds[1] - 1]  # as many as there are ends
    for context, own, strength in zip(counts, counts[1:], STRENGTH, strict=False):
        before = np.roll(context, 1)
        before[bounds[:-1]] = texts
        chance = (own + strength * chance) / (before + strength)
    return chance


def score_texts(docs: DataFrame, learn: Column, ids: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model of those for which ``learn``, a condition on ``docs``, holds.

    Returns ``id, n_tokens, n_known, train_tokens, base_score, score`` for every
    row: the numbers of words plus one end, of those seen in training, and of
    training words; the log10 probability of the text by single words with one
    added to every count; and by the model.  A-Z count as a-z.  A null or blank
    text is its end alone; repeated rows are scored each; without training
    texts every word is unknown and both scores are 0; an empty table gives no
    rows.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "language-model")
    form = "portion long, n_words long, texts binary"
    (docs.select(F.col(ids).cast("long").alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).alias("text"))
     .mapInArrow(_pack_texts, form).write.parquet(f"{folder}/texts"))
    portions = spark.read.schema(form).parquet(f"{folder}/texts")
    parts = 1 + (portions.agg(F.sum("n_words")).first()[0] or 0) // PART_WORDS
    (portions.select("portion", "texts").mapInArrow(*_send(parts)).groupBy("size", "part").applyInArrow(_add_up, ANSWER)
     .write.parquet(f"{folder}/counts"))
    answers = spark.read.schema(ANSWER).parquet(f"{folder}/counts")
    total, distinct, once, twice = (x or 0 for x in answers.filter("size = 1").agg(*(F.sum(c) for c in ("total", "distinct", "once", "twice"))).first())
    discount = once / (once + 2 * twice) if once and twice else 0.5

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, replies in zip(batch.column("texts"), batch.column("replies"), strict=True):
                portion = Portion(data.as_py())
                held = sorted((r["size"], r["part"], r["n"], r["counts"]) for r in replies.as_py())
                counts = []
                for size, own in enumerate(portion.runs(), 1):
                    _, place = np.unique(own, return_inverse=True)
                    counts.append(np.concatenate([unpack_counts(c, n) for s, _, n, c in held if s == size])[place])
                first = portion.bounds[:-1]
                base = np.log10(counts[0] + 1.0) - np.log10(total + distinct + 1)
                chance = np.log10(chances(counts, portion.bounds, total, distinct, discount))
                yield pa.RecordBatch.from_arrays(
                    [portion.rows.column("id"), pa.array(np.diff(portion.bounds)), pa.array(np.add.reduceat((counts[0] > 0).astype(np.int64), first)),
                     pa.array(np.full(len(first), total, np.int64)), pa.array(np.add.reduceat(base, first)), pa.array(np.add.reduceat(chance, first))],
                    names=["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    replies = answers.groupBy("portion").agg(F.collect_list(F.struct("size", "part", "n", "counts")).alias("replies"))
    return (portions.join(replies, "portion").select("texts", "replies")
            .mapInArrow(score, "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
