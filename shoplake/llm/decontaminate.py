"""Passages of documents that copy benchmark items, edited or paraphrased copies included.

A link is a pair of neighbouring words of an item that a document holds side by
side or with one word between.  Any copy above the wanted similarity must hold a
certain number of links within a short stretch, however common they are, so all
stretches that do are aligned with the item by Smith-Waterman local alignment,
which forgives changed, added and missing words; no copy is lost before that.

Documents are never shuffled: each block of items, of bounded size, goes to
every task, and a larger benchmark takes more passes over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.words import BASE, chunks, mix, window_hashes

SHORTEST = 3
ALIGNED = 100_000
MATCH, MISMATCH, GAP = 2, -1, -1


class Items:
    """The words and word pairs of a block of benchmark items."""

    def __init__(self, rows: list[tuple[int, str]]):
        self.ids = [i for i, _ in rows]
        batch = pa.RecordBatch.from_pydict({"text": pa.array([t for _, t in rows], pa.string())})
        self.words, seeds, owners = [], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for _, _, texts in chunks(batch):
            hashes = texts.hashes()
            for a, b in zip(texts.bounds[:-1], texts.bounds[1:], strict=True):
                own = hashes[a:b]
                pairs = np.unique(window_hashes(own, 2)) if len(own) >= SHORTEST else np.empty(0, np.uint64)
                seeds.append(pairs)
                owners.append(np.full(len(pairs), len(self.words)))
                self.words.append(own)
        seed, owner = np.concatenate(seeds), np.concatenate(owners)
        order = np.lexsort((owner, seed))
        self.pairs, self.first = np.unique(seed[order], return_index=True)
        self.last, self.owners = np.append(self.first[1:], len(order)), owner[order]
        self.sizes = np.array(list(map(len, self.words)), np.int64)


def align(text: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment of two word sequences: (score, first word, end word in ``text``).

    Rows run over the item's words, so each row is one numpy step over the text.
    A gap in the text's direction spreads along the row by a running maximum.
    """
    width = len(text)
    score, start = np.zeros(width + 1, np.int64), np.arange(width + 1)
    places = np.arange(width + 1)
    best = (0, 0, 0)
    for word in item:
        diagonal = score[:-1] + np.where(text == word, MATCH, MISMATCH)
        above = score[1:] + GAP
        new, origin = np.zeros(width + 1, np.int64), places.copy()
        take = diagonal >= above
        value = np.where(take, diagonal, above)
        new[1:] = np.maximum(value, 0)
        origin[1:] = np.where(value > 0, np.where(take, start[:-1], start[1:]), places[1:])
        # new[j] = max over i <= j of new[i] + GAP * (j - i)
        lifted = new - GAP * places
        source = np.maximum.accumulate(np.where(lifted == np.maximum.accumulate(lifted), places, 0))
        run = lifted[source] + GAP * places
        better = run > new
        score, start = np.where(better, run, new), np.where(better, origin[source], origin)
        top = int(score.argmax())
        if score[top] > best[0]:
            best = (int(score[top]), int(start[top]), top)
    return best


def _find(runs: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the runs that are among the sorted ``known`` ones, and their places there."""
    if not len(known) or not len(runs):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    table = np.zeros(1 << 20, bool)  # most runs are ruled out by their leading bits
    table[known >> np.uint64(44)] = True
    at = np.flatnonzero(table[runs >> np.uint64(44)])
    place = np.minimum(np.searchsorted(known, runs[at]), len(known) - 1)
    same = known[place] == runs[at]
    return at[same], place[same]


def _links(hashes: np.ndarray, bounds: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """(item, position) of every link, in ascending order."""
    side, place = _find(window_hashes(hashes, 2), items.pairs)
    apart, other = _find(mix(hashes[:-2] * np.uint64(BASE) + hashes[2:]), items.pairs)
    at, place = np.concatenate([side, apart]), np.concatenate([place, other])
    end = bounds[np.searchsorted(bounds, at, "right")]
    inside = at + np.where(np.arange(len(at)) < len(side), 1, 2) < end
    at, place = at[inside], place[inside]
    count = items.last[place] - items.first[place]
    stop = np.cumsum(count)
    owner = items.owners[np.repeat(items.first[place] - stop + count, count) + np.arange(stop[-1] if len(stop) else 0)]
    both = np.sort(owner * len(hashes) + np.repeat(at, count))
    both = both[np.diff(both, prepend=-1) > 0]
    return both // max(1, len(hashes)), both % max(1, len(hashes))


def _stretches(hashes: np.ndarray, bounds: np.ndarray, items: Items, similarity: float) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, first word, end word) of all stretches with enough links for a copy.

    Of an item of n words, let a copy match m with e errors, so 2m - e >= 2sn for
    similarity s.  A missing word breaks one link and costs one error; added words
    break one only by two errors.  At worst n(4s - 1)/3 - 1 links are left, within
    m + e <= n(3 - 2s) words.
    """
    item, at = _links(hashes, bounds, items)
    text = np.searchsorted(bounds, at, "right") - 1
    least = np.maximum(1, np.ceil(items.sizes * (4 * similarity - 1) / 3 - 1 - 1e-9)).astype(np.int64)[item]
    reach = np.ceil(items.sizes * (3 - 2 * similarity)).astype(np.int64)[item]
    last = np.arange(len(at)) + least - 1
    fits = np.flatnonzero(last < len(at))
    end = last[fits]
    fits = fits[(item[end] == item[fits]) & (text[end] == text[fits]) & (at[end] - at[fits] < reach[fits])]
    low = np.maximum(at[fits] - reach[fits], bounds[text[fits]])
    high = np.minimum(at[last[fits]] + reach[fits] + 1, bounds[text[fits] + 1])
    new = np.ones(len(fits), bool)
    new[1:] = (item[fits[1:]] != item[fits[:-1]]) | (text[fits[1:]] != text[fits[:-1]]) | (low[1:] > high[:-1])
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(fits)) - 1
    yield from zip(text[fits[starts]].tolist(), item[fits[starts]].tolist(), low[starts].tolist(), high[ends[:len(starts)]].tolist(), strict=True)


def passages(words: np.ndarray, item: np.ndarray, similarity: float) -> list[tuple[float, int, int]]:
    """(similarity, first word, end word) of all copies of an item in a stretch that don't overlap."""
    own, counts = np.unique(item, return_counts=True)
    place = np.minimum(np.searchsorted(own, words), len(own) - 1)
    known = own[place] == words
    found, rest = [], [(0, len(words))]
    while rest:
        low, high = rest.pop()
        shared = np.minimum(np.bincount(place[low:high][known[low:high]], minlength=len(own)), counts).sum()
        if shared < similarity * len(item):  # a copy matches so many words at least
            continue
        score, a, b = align(words[low:high], item)
        if score >= similarity * MATCH * len(item):
            found.append((score / (MATCH * len(item)), low + a, low + b))
            rest += [(low, low + a), (low + b, high)]
    return sorted(found, key=lambda copy: copy[1])


def _matches(items: Items, similarity: float):
    schema = pa.schema([("id", pa.int64()), ("item", pa.int64()), ("similarity", pa.float64()),
                        ("first_word", pa.int64()), ("end_word", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[int, bytes], list[tuple[float, int, int]]] = {}  # equal stretches are aligned once
        for batch in batches:
            rows = []
            ids = batch.column("id")
            for top, _, texts in chunks(batch):
                hashes = texts.hashes()
                for text, item, low, high in _stretches(hashes, texts.bounds, items, similarity):
                    key = item, hashes[low:high].tobytes()
                    if key not in known:
                        if len(known) >= ALIGNED:
                            known.clear()
                        known[key] = passages(hashes[low:high], items.words[item], similarity)
                    base = low - int(texts.bounds[text])
                    rows += [(ids[top + text].as_py(), items.ids[item], share, base + a, base + b) for share, a, b in known[key]]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return run, "id long, item long, similarity double, first_word long, end_word long"


def find_leaks(docs: DataFrame, benchmark: DataFrame, ids: str = "doc_id", text: str = "text", item_ids: str = "item_id",
               item_text: str = "text", similarity: float = 0.5, block: int = 20_000) -> DataFrame:
    """Return ``id, item, similarity, first_word, end_word`` for each passage that copies an item.

    ``similarity`` is the alignment score as a share of that of an exact copy.
    Items go out in blocks of ``block``, each with one pass over the documents.
    Null and blank texts and items match nothing, nor do items of under three
    words; repeated rows are reported each; empty tables give no rows.  A copy
    needs one link at least, which any has for items of four words or more and
    a ``similarity`` from 0.5.
    """
    source = docs.select(F.col(ids).alias("id"), F.col(text).alias("text"))
    items = benchmark.filter(F.col(item_text).isNotNull()).select(F.col(item_ids).alias("item"), F.col(item_text).alias("text"))
    found = None
    blocks = max(1, -(-items.count() // block))
    for part in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == part).orderBy("item", "text").collect()
        matches = source.mapInArrow(*_matches(Items([tuple(r) for r in rows]), similarity))
        found = matches if found is None else found.unionByName(matches)
    return found
