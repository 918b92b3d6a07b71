"""SentencePiece encoding and decoding, with the ids that the model itself gives.

A text is cut wherever no piece of the vocabulary holds the bytes on both sides,
so each unit is encoded alone.  All pieces found in a unit form a lattice.  For
a model made by merges, its characters are joined pair by pair, the earliest
merge first and of equal ones the leftmost; for a model of probabilities, the
encoding is the path of the highest total score.  Characters without a piece
fall back to byte pieces, so every text is restored exactly; the space mark
itself, if a text holds it, is written as bytes too, to tell it from a space.

The most frequent units make a table of bounded size, encoded by joins: their
substrings are exploded and joined to the piece table, the edges are grouped by
unit, and a fold over them gives the ids.  Every task gets that table.  Units
outside it, most of them seen once or twice, would need more rows than the
texts have bytes; tasks encode them where they occur, over arrays.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.piece_cache import PieceCache
from shoplake.llm.words import BASE, HashTable, Texts, chunks, mix, span_hashes

LONGEST_UNIT = 64
LISTED = 1 << 16
FLUSH = 1 << 22
BYTE_SCORE = -1e6
#: The rank of what is no merge, and the mark of a symbol that was joined to the one before it.
NEVER, GONE = 1 << 30, -2


def load_pieces(model: str) -> list[tuple[bytes, int, float]]:
    """(bytes, id, score) of all pieces of a model file; a space stands for the model's space mark."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=model)
    best: dict[bytes, tuple[int, float]] = {}
    for i in range(processor.get_piece_size()):
        name = processor.id_to_piece(i)
        if processor.is_byte(i):
            key, score = bytes([int(name[3:5], 16)]), BYTE_SCORE
        elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
            continue
        else:
            key, score = name.replace("▁", " ").encode(), processor.get_score(i)
        if key not in best or not processor.is_byte(i) and (best[key][1] == BYTE_SCORE or score > best[key][1]):
            best[key] = (i, score)
    if not all(bytes([b]) in best for b in range(256)):
        raise ValueError("the model must have a piece for every byte")
    return [(key, i, score) for key, (i, score) in best.items()]


def made_by_merges(pieces: list[tuple[bytes, int, float]]) -> bool:
    """A model made by merges scores its pieces by minus their rank."""
    return all(score == int(score) for _, _, score in pieces)


def spanned(pieces: list[tuple[bytes, int, float]]) -> np.ndarray:
    """For two bytes in a row, as one number: whether they may belong to one piece."""
    table = np.zeros((256, 256), bool)
    table[:, 0x80:0xC0] = True  # the inside of a character
    for piece, _, _ in pieces:
        for pair in zip(piece, piece[1:], strict=False):
            table[pair] = True
    return table.ravel()


def units(texts: Texts, joint: np.ndarray) -> tuple[Texts, np.ndarray]:
    """The texts with a space before each that isn't empty, and the places to cut them."""
    filled = np.diff(texts.offsets) > 0
    data = np.insert(texts.data, texts.offsets[:-1][filled], 32)
    offsets = texts.offsets + np.concatenate([[0], np.cumsum(filled)])
    start = np.ones(len(data), bool)
    start[1:] = ~joint[data[:-1].astype(np.int64) << 8 | data[1:]]
    start[offsets[:-1][filled]] = True
    prefixed = Texts.__new__(Texts)
    prefixed.data, prefixed.offsets = data, offsets
    return prefixed, np.flatnonzero(start)


#: Joins the two neighbours whose piece has the best score until no piece is left that joins any.
MERGES = """
    aggregate(
      sequence(1, length(unit)),
      filter(sequence(1, length(unit) + 1), i -> i > length(unit) or ascii(substring(unit, i, 1)) not between 128 and 191),
      (cuts, step) -> coalesce(array_remove(cuts, array_min(transform(
        filter(edges, e -> array_position(cuts, e.start) > 0 and array_position(cuts, e.start + e.size) = array_position(cuts, e.start) + 2),
        e -> named_struct('score', -e.score, 'start', e.start, 'middle', cuts[cast(array_position(cuts, e.start) as int)]))).middle), cuts),
      cuts -> flatten(transform(sequence(1, size(cuts) - 1), i -> if(
        exists(edges, e -> e.start = cuts[i - 1] and e.start + e.size = cuts[i]),
        transform(filter(edges, e -> e.start = cuts[i - 1] and e.start + e.size = cuts[i]), e -> e.id),
        transform(filter(edges, e -> e.size = 1 and e.start >= cuts[i - 1] and e.start < cuts[i]), e -> e.id)))))"""
#: The path of the highest total score.
BEST_PATH = """
    aggregate(
      edges,
      transform(sequence(0, length(unit)), i -> named_struct('score', if(i = 0, 0D, cast(null as double)), 'size', 0, 'id', 0)),
      (best, e) -> if(
        coalesce(best[e.start - 1].score + e.score > best[e.start - 1 + e.size].score, best[e.start - 1].score is not null),
        transform(best, (b, i) -> if(i = e.start - 1 + e.size,
          named_struct('score', best[e.start - 1].score + e.score, 'size', e.size, 'id', e.id), b)),
        best),
      best -> aggregate(
        sequence(1, length(unit)),
        named_struct('at', length(unit), 'ids', cast(array() as array<int>)),
        (path, i) -> if(path.at > 0,
          named_struct('at', path.at - best[path.at].size, 'ids', concat(array(best[path.at].id), path.ids)), path),
        path -> path.ids))"""


def encode_units(units_: DataFrame, pieces: DataFrame, longest: int, merges: bool) -> DataFrame:
    """Encode distinct units by joins: ``unit`` (one character per byte) in, ``unit, ids`` out.

    ``pieces`` has ``piece, id, score`` in the same form; its size is that of a vocabulary.
    """
    size = F.length("unit")
    edges = (units_.repartition("unit")
             .select("unit", F.explode(F.sequence(F.lit(1), size)).alias("start"))
             .select("unit", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), size - F.col("start") + 1))).alias("size"))
             .withColumn("piece", F.substring("unit", F.col("start"), F.col("size")))
             .join(F.broadcast(pieces), "piece"))
    lattice = edges.groupBy("unit").agg(F.sort_array(F.collect_list(F.struct("start", "size", "id", "score"))).alias("edges"))
    return lattice.select("unit", F.expr(MERGES if merges else BEST_PATH).alias("ids"))


class LatticeEncoder(PieceCache):
    """The paths of the highest total score for many units at once, over arrays."""

    def __init__(self, pieces: list[tuple[bytes, int, float]], known: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None):
        self.known, self.places, self.joint = known, np.empty(0, np.int64), spanned(pieces)
        names = [p for p, _, _ in pieces]
        ends = np.cumsum([0, *map(len, names)])
        self.longest = max(map(len, names))
        self.pieces = HashTable(18)
        self.pieces.add(span_hashes(np.frombuffer(b"".join(names), np.uint8), ends[:-1], ends[1:]), np.arange(len(pieces)))
        self.piece_ids = np.array([i for _, i, _ in pieces], np.int32)
        self.scores = np.array([s for _, _, s in pieces] + [-np.inf])
        super().__init__()

    def forget(self) -> None:
        super().forget()
        if self.known is not None:
            self.learn(*self.known)

    def cuts(self, texts: Texts) -> np.ndarray:
        return self.places

    def encode_texts(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        prefixed, self.places = units(texts, self.joint)
        return self.encode(prefixed)

    def encode_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        long = np.flatnonzero(ends - starts > LONGEST_UNIT)
        if len(long) and len(starts) > 1:  # each alone, as all units of a table take the width of the longest
            cuts = np.unique([0, *long, *(long + 1), len(starts)])
            parts = [self.encode_pieces(data, starts[a:b], ends[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            return np.concatenate([i for i, _ in parts]), np.concatenate([n for _, n in parts])
        order = np.argsort(starts - ends, kind="stable")  # longest first, so that units end from the back
        size = (ends - starts)[order]
        count, width = len(order), int(size.max())
        begin = np.cumsum(size) - size
        own = data[np.repeat(starts[order] - begin, size) + np.arange(int(size.sum()))]
        # matches[n][e]: the piece of n bytes that ends at e, or the last score, which is minus infinity
        every = np.arange(len(own) + 1)
        matches = [None, *(np.concatenate([np.full(n, -1), self.pieces.find(span_hashes(own, every[:-n], every[n:]))])
                           for n in range(1, min(width, self.longest) + 1))]
        score = np.full((width + 1, count), -np.inf)
        score[0] = 0
        back, piece = np.zeros((width + 1, count), np.int8), np.zeros((width + 1, count), np.int32)
        alive = count - np.searchsorted(size[::-1], np.arange(width + 1), "left")
        for end in range(1, width + 1):
            n = alive[end]
            for length in range(min(end, self.longest), 0, -1):
                found = matches[length][begin[:n] + end]
                total = score[end - length, :n] + self.scores[found]
                better = np.flatnonzero(total > score[end, :n])
                score[end, better], back[end, better], piece[end, better] = total[better], length, found[better]
        at, path, steps = size.copy(), [], []
        column = np.arange(count)
        while len(column):
            path.append(self.piece_ids[piece[at[column], column]])
            steps.append(column)
            at[column] -= back[at[column], column]
            column = column[at[column] > 0]
        owner = order[np.concatenate(steps)]
        number = np.repeat(-np.arange(len(steps)), list(map(len, steps)))
        return np.concatenate(path)[np.lexsort((number, owner))], np.bincount(owner, minlength=count)


class MergeEncoder(LatticeEncoder):
    """Replays the merges of a model in many units at once."""

    def __init__(self, pieces: list[tuple[bytes, int, float]], known: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None):
        whole = {p: (i, s) for p, i, s in pieces if s != BYTE_SCORE}
        # Symbols are the pieces and all characters in them, numbered from 0; a character without a piece has no id.
        chars = {c.encode() for p in whole for c in p.decode()}
        names = [*whole, *sorted(chars - whole.keys())]
        number = {p: k for k, p in enumerate(names)}
        self.byte_ids = np.array([i for _, i in sorted((p[0], i) for p, i, _ in pieces if len(p) == 1)], np.int32)
        self.symbol_ids = np.array([whole[p][0] if p in whole else -1 for p in names] + [-1], np.int32)
        levels = {s: k for k, s in enumerate(sorted({s for _, s in whole.values()}, reverse=True))}
        self.ranks = np.array([levels[whole[p][1]] if p in whole else NEVER for p in names] + [NEVER], np.int64)
        single = sorted(chars)
        ends = np.cumsum([0, *map(len, single)])
        self.chars = HashTable(18)
        self.chars.add(span_hashes(np.frombuffer(b"".join(single), np.uint8), ends[:-1], ends[1:]), np.array([number[c] for c in single], np.int64))
        self.joins = {(number[p[:k]], number[p[k:]]): number[p] for p in whole for k in range(1, len(p)) if p[:k] in number and p[k:] in number}
        pairs = np.array(list(self.joins), np.int64).reshape(-1, 2)
        self.merged = HashTable(21)
        self.merged.add(self.pair_hashes(pairs[:, 0], pairs[:, 1]), np.array(list(self.joins.values()), np.int64))
        super().__init__(pieces, known)

    @staticmethod
    def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return mix((((left + 1) << 32) + right + 1).astype(np.uint64) * np.uint64(BASE))

    def encode_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = ends - starts
        begin = np.cumsum(size) - size
        own = data[np.repeat(starts - begin, size) + np.arange(int(size.sum()))]
        first = np.flatnonzero((own & 0xC0) != 0x80)
        symbols = self.chars.find(span_hashes(own, first, np.append(first[1:], len(own))))
        bounds = np.append(np.searchsorted(first, begin), len(first))
        count = np.diff(bounds)
        low = 1
        for high in (4, 8, 12, 16, 24, 32, LONGEST_UNIT):
            rows = np.flatnonzero((count > low) & (count <= high))
            if len(rows):
                self.merge_table(symbols, bounds[rows], count[rows], high)
            low = high
        for i in np.flatnonzero(count > LONGEST_UNIT):
            symbols[bounds[i]:bounds[i + 1]] = self.merge_long(symbols[bounds[i]:bounds[i + 1]].tolist())
        kept = np.flatnonzero(symbols != GONE)
        ids = self.symbol_ids[symbols[kept]]
        # A character without a piece gives one id for each of its bytes.
        sizes = np.where(ids < 0, np.diff(np.append(first, len(own)))[kept], 1)
        stop = np.cumsum(sizes)
        at = np.repeat(first[kept] - stop + sizes, sizes) + np.arange(int(stop[-1]))
        ids = np.repeat(ids, sizes)
        return np.where(ids < 0, self.byte_ids[own[at]], ids), np.bincount(np.searchsorted(begin, at, "right") - 1, minlength=len(starts))

    def merge_table(self, symbols: np.ndarray, starts: np.ndarray, count: np.ndarray, width: int) -> None:
        """One merge in each unit at a time; ``symbols`` change in place, and those joined to the one before are gone."""
        place, column = np.arange(width)[:, None], np.arange(len(starts))
        table = np.where(place < count, symbols[np.minimum(starts + place, len(symbols) - 1)], GONE)
        after = np.where(place + 1 < count, place + 1, width)
        before = np.broadcast_to(place - 1, table.shape).copy()
        joined, order = np.full(table.shape, -1), np.full(table.shape, NEVER * width)

        def look(rows: np.ndarray, columns: np.ndarray) -> None:
            following = after[rows, columns]
            inside = following < width
            found = np.full(len(rows), -1)
            found[inside] = self.merged.find(self.pair_hashes(table[rows[inside], columns[inside]], table[following[inside], columns[inside]]))
            joined[rows, columns] = found
            order[rows, columns] = np.where(found < 0, NEVER * width, self.ranks[found] * width + rows)

        look(np.repeat(np.arange(width), len(column)), np.tile(column, width))
        while True:
            best = order.min(axis=0)
            columns = np.flatnonzero(best < NEVER * width)
            if not len(columns):
                break
            rows = best[columns] % width
            lost = after[rows, columns]
            table[rows, columns] = joined[rows, columns]
            table[lost, columns], order[lost, columns] = GONE, NEVER * width
            following = after[rows, columns] = after[lost, columns]
            inner = following < width
            before[following[inner], columns[inner]] = rows[inner]
            look(rows, columns)
            previous = before[rows, columns]
            look(previous[previous >= 0], columns[previous >= 0])
        held = place < count
        symbols[(starts + place)[held]] = table[held]

    def merge_long(self, symbols: list[int]) -> list[int]:
        """The same for one unit of any length, by a heap of possible merges."""
        size = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def look(i: int) -> None:
            if i >= 0 and after[i] < size:
                pair = symbols[i], symbols[after[i]]
                if pair in self.joins:
                    heapq.heappush(heap, (int(self.ranks[self.joins[pair]]), i, after[i], *pair))

        for i in range(size):
            look(i)
        while heap:
            _, i, j, left, right = heapq.heappop(heap)
            if after[i] != j or symbols[i] != left or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = self.joins[left, right], GONE, after[j]
            if after[i] < size:
                before[after[i]] = i
            look(i)
            look(before[i])
        return symbols


def frequent_units(docs: DataFrame, limit: int, joint: np.ndarray) -> DataFrame:
    """The most frequent units of bounded length, counted among those that occur three times or more in a portion of a task's texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            hashes = np.concatenate([h for h, _, _, _ in held])
            _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            often = counts > 2
            first, counts = np.sort(first[often]), counts[often][np.argsort(first[often])]
            bounds, found = np.cumsum([0, *(len(h) for h, _, _, _ in held)]), []
            for (_, whole, starts, ends), a, b in zip(held, bounds[:-1], bounds[1:], strict=True):
                found += [whole[starts[i]:ends[i]].decode("latin-1") for i in first[np.searchsorted(first, a):np.searchsorted(first, b)] - a]
            return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(counts)], names=["unit", "n"])

        for batch in batches:
            for _, _, texts in chunks(batch):
                prefixed, cuts = units(texts, joint)
                ends = np.append(cuts[1:], len(prefixed.data))
                short = ends - cuts <= LONGEST_UNIT
                cuts, ends = cuts[short], ends[short]
                held.append((span_hashes(prefixed.data, cuts, ends), prefixed.data.tobytes(), cuts, ends))
                size += len(cuts)
                if size >= FLUSH:
                    yield counted()
                    held, size = [], 0
        if size:
            yield counted()

    return (docs.mapInArrow(count, "unit string, n long").groupBy("unit").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "unit").limit(limit).select("unit"))


def encode_texts(docs: DataFrame, model: str, ids: str = "doc_id", text: str = "text", listed: int = LISTED) -> DataFrame:
    """Return ``id, tokens, n_tokens, restored`` for every row of ``docs``.

    ``tokens`` are piece ids of the model file ``model``; ``restored`` says
    that decoding them gave the text again, byte by byte.  A null or empty text
    has no tokens; repeated rows are encoded each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = load_pieces(model)
    merges = made_by_merges(pieces)
    table = spark.createDataFrame([(p.decode("latin-1"), i, s) for p, i, s in pieces], "piece string, id int, score double")
    source = docs.select(F.col(ids).alias("id"), F.col(text).alias("text"))
    known = encode_units(frequent_units(source.select("text"), listed, spanned(pieces)), table, max(len(p) for p, _, _ in pieces), merges).toPandas()
    names = [u.encode("latin-1") for u in known["unit"]]
    ends = np.cumsum([0, *map(len, names)])
    encoded = (span_hashes(np.frombuffer(b"".join(names), np.uint8), ends[:-1], ends[1:]),
               np.concatenate([np.empty(0, np.int32), *known["ids"]]).astype(np.int32), np.array([len(i) for i in known["ids"]], np.int64))
    shipped = spark.sparkContext.broadcast((pieces, encoded))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = (MergeEncoder if merges else LatticeEncoder)(*shipped.value), Decoder(shipped.value[0])
        for batch in batches:
            for low, high, texts in chunks(batch):
                found, bounds = encoder.encode_texts(texts)
                data, offsets = decoder.decode(found, bounds)
                same = np.diff(offsets) == np.diff(texts.offsets)
                if same.all():
                    wrong = np.flatnonzero(data != texts.data)
                    same[np.searchsorted(offsets, wrong, "right") - 1] = False
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(low, high - low).cast(pa.int64()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found)),
                     pa.array(np.diff(bounds)), pa.array(same)], names=["id", "tokens", "n_tokens", "restored"])

    return source.mapInArrow(run, "id long, tokens array<int>, n_tokens long, restored boolean")


class Decoder:
    """Turns piece ids back into bytes."""

    def __init__(self, pieces: list[tuple[bytes, int, float]]):
        top = max(i for _, i, _ in pieces) + 1
        names = [b""] * top
        for name, i, _ in pieces:
            names[i] = name
        self.data = np.frombuffer(b"".join(names), np.uint8)
        self.sizes = np.array(list(map(len, names)), np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts, without the space that encoding put before each, and their bounds."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        data = self.data[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(int(sizes.sum()))]
        offsets = np.concatenate([[0], ends])[bounds]
        filled = np.diff(offsets) > 0
        return np.delete(data, offsets[:-1][filled]), offsets - np.concatenate([[0], np.cumsum(filled)])


def decode_tokens(encoded: DataFrame, model: str) -> DataFrame:
    """Texts of ``encoded`` (id, tokens): ``id, text``.  Bytes that are not UTF-8 become the replacement character."""
    pieces = load_pieces(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(pieces)
        for batch in batches:
            rows = [np.array(t or [], np.int64) for t in batch.column("tokens").to_pylist()]
            data, offsets = decoder.decode(np.concatenate([np.empty(0, np.int64), *rows]), np.cumsum([0, *map(len, rows)]))
            whole = data.tobytes()
            texts = [whole[a:b].decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], names=["id", "text"])

    return encoded.select("id", "tokens").mapInArrow(run, "id long, text string")
