"""Ranked search: the documents that fit each item of a query set best, by weighted matching terms.

A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z in
lower case.  The first pass over the texts stores, for every document, how often
it holds each term of the query set; document frequencies and mean length come
from that table.  The second pass ranks it batch by batch:

- each term of an item sets its bit in the presence mask of the documents that hold it;
- documents with equal masks form a group, whose best possible score is the sum
  over its terms of weight times the largest share that any document of the batch earns;
- groups are scored from the best possible score down, until no group left can
  reach the item's k-th best score so far.

The last step is exact, so the result is that of scoring every document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.words import HashTable, chunks, lower, span_hashes
from shoplake.session import new_run_dir

#: Items ranked in one pass over the documents; their terms go to every task.
ITEMS = 4096
#: Documents whose groups are scored at once at first; each further step takes twice as many.
FIRST_SCORED = 64


def _is_term(data: np.ndarray) -> np.ndarray:
    """True for letters, digits and all bytes of non-ASCII characters."""
    return (data >= 128) | ((data - np.uint8(48)) < 10) | ((lower(data) - np.uint8(97)) < 26)


def text_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the texts that ``data`` holds from offset to offset: each term's hash, and the text it is in."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _is_term(data)
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(~inside[1:] & inside[:-1])
    # A term that runs on from one text into the next one is two terms.
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return span_hashes(lower(data), starts, ends), np.searchsorted(offsets, starts, "right") - 1


def _read_terms(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, last, texts in chunks(batch):
        yield first, last, *text_terms(texts.data, texts.offsets)


def _count_terms(known: np.ndarray):
    """Count, in every document, its terms and those that are among ``known``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = HashTable(max(4, int(2 * len(known)).bit_length()))
        table.add(known, np.arange(len(known)))
        for batch in batches:
            for first, last, hashes, owners in _read_terms(batch):
                rows = last - first
                terms = table.find(hashes)
                found = terms >= 0
                held, counts = np.unique(owners[found] * len(known) + terms[found], return_counts=True)
                bounds = np.searchsorted(held, np.arange(rows + 1) * len(known)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id")[first:last], pa.array(np.bincount(owners, minlength=rows)),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array((held % max(1, len(known))).astype(np.int32))),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(counts.astype(np.int32)))],
                    ["id", "n", "terms", "counts"])
    return run


class _Batch:
    """The term counts of some documents, turned round: for each term, its documents and their shares."""

    def __init__(self, batch: pa.RecordBatch, documents: int, length: int, terms: int):
        n = batch.column("n").to_numpy()
        self.rows = len(n)
        norm = 10 + 90 * n * documents // length
        self.id_order = np.empty(self.rows, np.int64)
        self.id_order[pc.sort_indices(batch.column("id"), null_placement="at_start").to_numpy()] = np.arange(self.rows)
        lists = batch.column("terms")
        owners = np.repeat(np.arange(self.rows), lists.value_lengths().to_numpy())
        held, counts = lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)
        order = np.argsort(held, kind="stable")
        self.docs = owners[order]
        self.shares = (1_000_000_000 * counts // (1000 * counts + 8 * norm[owners]))[order]
        self.bounds = np.searchsorted(held[order], np.arange(terms + 1))

    def term(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.bounds[term], self.bounds[term + 1])
        return self.docs[own], self.shares[own]


def _masked_groups(batch: _Batch, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group documents by the terms they hold: (documents by falling bound, where each group starts, its bound)."""
    masks = np.zeros((batch.rows, (len(terms) + 63) // 64), np.uint64)
    best = np.zeros(len(terms), np.int64)
    for i, term in enumerate(terms):
        docs, shares = batch.term(term)
        if len(docs):
            masks[docs, i // 64] |= np.uint64(1 << i % 64)
            best[i] = weights[i] * shares.max()
    docs = np.flatnonzero(masks.any(axis=1))
    docs = docs[np.lexsort(masks[docs].T)]
    own = masks[docs]
    starts = np.flatnonzero(np.r_[True, (own[1:] != own[:-1]).any(axis=1)]) if len(docs) else np.empty(0, np.int64)
    bits = np.unpackbits(own[starts].astype("<u8").view(np.uint8), axis=1, bitorder="little")[:, :len(terms)]
    bounds = bits @ best
    order = np.argsort(-bounds, kind="stable")
    sizes = np.diff(np.r_[starts, len(docs)])[order]
    firsts = np.cumsum(sizes) - sizes
    return docs[np.repeat(starts[order] - firsts, sizes) + np.arange(len(docs))], firsts, bounds[order]


def _score(batch: _Batch, docs: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The scores of some documents for one item."""
    place = np.full(batch.rows, -1)
    place[docs] = np.arange(len(docs))
    scores = np.zeros(len(docs), np.int64)
    for term, weight in zip(terms, weights):
        held, shares = batch.term(term)
        at = place[held]
        scores[at[at >= 0]] += weight * shares[at >= 0]
    return scores


def _best(batch: _Batch, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """An item's k best documents of a batch and their scores, as far as they reach ``least``."""
    docs, firsts, bounds = _masked_groups(batch, terms, weights)
    found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    group, size = 0, FIRST_SCORED
    while group < len(firsts) and bounds[group] >= max(1, least):
        last = max(group + 1, int(np.searchsorted(firsts, firsts[group] + size)))
        own = docs[firsts[group]:firsts[last] if last < len(firsts) else len(docs)]
        found, scores = np.r_[found, own], np.r_[scores, _score(batch, own, terms, weights)]
        keep = np.lexsort((batch.id_order[found], -scores))[:k]
        keep = keep[scores[keep] >= max(1, least)]
        found, scores = found[keep], scores[keep]
        if len(scores) == k:
            least = int(scores[-1])
        group, size = last, 2 * size
    return found, scores


def _rank(items: list[tuple[int, np.ndarray, np.ndarray]], documents: int, length: int, terms: int, k: int):
    """Find each item's k best documents of every batch, leaving out those that earlier ones of the task beat."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = dict.fromkeys((i for i, _, _ in items), 0)
        top: dict[int, np.ndarray] = {i: np.empty(0, np.int64) for i in least}
        for raw in batches:
            batch, rows = _Batch(raw, documents, length, terms), []
            for item, own, weights in items:
                docs, scores = _best(batch, own, weights, k, least[item])
                if len(docs):
                    top[item] = np.sort(np.r_[top[item], scores])[-k:]
                    if len(top[item]) == k:
                        least[item] = int(top[item][0])
                    rows.append((np.full(len(docs), item), docs, scores))
            if rows:
                item, docs, scores = (np.concatenate(part) for part in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(item), raw.column("id").take(pa.array(docs)), pa.array(scores)], ["item", "id", "score"])
    return run


def _item_terms(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct terms of each text, as hashes."""
    data = [(t or "").encode() for t in texts]
    offsets = np.cumsum([0, *map(len, data)])
    hashes, owners = text_terms(np.frombuffer(b"".join(data), np.uint8), offsets)
    bounds = np.searchsorted(owners, np.arange(len(texts) + 1))
    return [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents of each item: item_id, rank (from 1), doc_id and score.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are ignored.  Items are taken
    4,096 at a time, each time with a pass over all texts.  A term's weight is 1000 times the logarithm of how
    rare it is among documents; a document's share of it grows with its count and falls with the document's
    length.  Equal scores rank by ascending doc_id.  Documents without a term of the item aren't returned, so a
    null or empty text gives no rows, on either side.  Items with equal id and text count once.
    """
    spark = docs.sparkSession
    found = None
    listed = items.select("item_id", "text").distinct()
    blocks = max(1, -(-listed.count() // ITEMS))
    listed = listed.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    for block in range(blocks):
        part = _rank_block(spark, docs, listed.filter(F.col("block") == block).drop("block"), k)
        found = part if found is None else found.unionByName(part)
    return found


def _rank_block(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    rows = items.collect()
    terms = _item_terms([r["text"] for r in rows])
    known = np.unique(np.concatenate([*terms, np.empty(0, np.uint64)]))
    id_field = docs.schema["doc_id"]
    path = new_run_dir(spark, "ranked-search")
    ints = T.ArrayType(T.IntegerType())
    counts = T.StructType().add("id", id_field.dataType).add("n", "long").add("terms", ints).add("counts", ints)
    docs.select(F.col("doc_id").alias("id"), "text").mapInArrow(_count_terms(known), counts).write.parquet(path)
    counted = spark.read.parquet(path)
    documents, length = counted.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = Counter({r["term"]: r["count"] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()})
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency[t] + 1))) for t in range(len(known))]
    places = [np.searchsorted(known, own) for own in terms]
    numbered = [(i, own, np.array([weight[t] for t in own], np.int64)) for i, own in enumerate(places) if len(own)]
    schema = T.StructType().add("item", "long").add("id", id_field.dataType).add("score", "long")
    scored = counted.filter("size(terms) > 0").mapInArrow(_rank(numbered, documents, max(1, length), len(known), k), schema)
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)],
                                  T.StructType().add("item", "long").add("item_id", items.schema["item_id"].dataType))
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "id")
    return (scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .join(F.broadcast(names), "item").select("item_id", "rank", F.col("id").alias("doc_id"), "score"))
