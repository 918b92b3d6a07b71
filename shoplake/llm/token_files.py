"""Token ids of a corpus in compact files: a canonical Huffman code, decoded many ids at a time.

Ids are coded by their counts over the whole corpus, with codes of bounded
length.  A document's ids are cut into lanes of 256; the bit length of each
lane is stored, so that decoding can start at any lane and runs over all
lanes of a block at once, one table lookup per id.

The files hold documents in ascending order of id.  A file's rows are blocks
of documents, written and read by Spark, so any storage that Spark reaches
will do.  ``code`` beside them holds the length of each id's code.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.piece_cache import PieceCache
from shoplake.llm.words import Texts, chunks

LANE = 256
BLOCK_TOKENS = 1 << 19
WIDTH = np.dtype("<u4")
# Marks that end a word; those that occur in special tokens or contractions are not among them.
MARKS = np.zeros(256, bool)
MARKS[list(b'!"#$%&()*+,./:;=?@')] = True

_encoders: dict[int, "Encoder"] = {}


def _ends_in_white_space(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True where the bytes before ``ends`` are a white space character beyond ASCII."""
    c, b, a = data[ends - 1], data[np.maximum(ends - 2, 0)], data[np.maximum(ends - 3, 0)]
    two = (b == 0xC2) & ((c == 0x85) | (c == 0xA0))
    general = (a == 0xE2) & (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))
    other = (((a == 0xE1) & (b == 0x9A)) | ((a == 0xE3) & (b == 0x80))) & (c == 0x80)
    return two | general | other | ((a == 0xE2) & (b == 0x81) & (c == 0x9F))


class Encoder(PieceCache):
    """Encodes texts by a tokenizer with a byte-level split.

    The tokenizer never joins text across white space that follows a visible
    character, nor a letter and a punctuation mark, so a text can be cut there.
    """

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)

    @classmethod
    def shared(cls, definition: str) -> "Encoder":
        """One encoder for all tasks of a worker process."""
        key = zlib.crc32(definition.encode())
        if key not in _encoders:
            _encoders[key] = cls(definition)
        return _encoders[key]

    def cuts(self, texts: Texts) -> np.ndarray:
        data = texts.data
        if not len(texts.ends):
            return texts.ends
        marks = np.flatnonzero(((data[:-1] | 32) - np.uint8(97) < 26) & MARKS[data[1:]]) + 1
        return np.concatenate([marks, texts.ends[~_ends_in_white_space(data, texts.ends)]])

    def encode_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        whole = data.tobytes()
        pieces = [whole[a:b].decode("utf-8") for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum())), sizes


def code_lengths(counts: np.ndarray, limit: int | None = None) -> np.ndarray:
    """Huffman code lengths of all ids with a count, of at most ``limit`` bits (two more than the ids need, if None)."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    limit = limit or max(12, int(len(used) - 1).bit_length() + 2)
    heap = [(int(counts[i]), n, n) for n, i in enumerate(used)]
    heapq.heapify(heap)
    parent, following = {}, len(used)
    while len(heap) > 1:
        (a, _, x), (b, _, y) = heapq.heappop(heap), heapq.heappop(heap)
        parent[x] = parent[y] = following
        heapq.heappush(heap, (a + b, following, following))
        following += 1
    depth = {following - 1: 0}
    for node in range(following - 2, -1, -1):
        depth[node] = depth[parent[node]] + 1
    own = np.minimum([depth[n] for n in range(len(used))], limit)
    # Cut codes may overfill the code space: lengthen the rarest shorter codes until all fit.
    order, room = np.argsort(counts[used], kind="stable"), (1 << limit) - int((1 << (limit - own)).sum())
    while room < 0:
        for n in order:
            if own[n] < limit:
                own[n] += 1
                room += 1 << int(limit - own[n])
                if room >= 0:
                    break
    lengths[used] = own
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes by id, and ids in the order of their codes: by length, then by id."""
    used = np.flatnonzero(lengths)
    order = used[np.argsort(lengths[used], kind="stable")]
    top = int(lengths.max(initial=1))
    room = 1 << (top - lengths[order])
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(room) - room) >> (top - lengths[order])
    return codes, order


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of ``ids`` as bytes, and the bit length of each lane."""
    size = lengths[ids]
    ends = np.cumsum(size)
    starts = ends - size
    bits = int(ends[-1]) if len(ends) else 0
    words = np.zeros(bits // 32 + 2, np.uint64)
    if bits:
        place = starts >> 5
        window = codes[ids] << (64 - (starts & 31) - size).astype(np.uint64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        joined, place = np.add.reduceat(window, first), place[first]
        words[place] |= joined >> np.uint64(32)
        words[place + 1] |= joined & np.uint64(0xFFFFFFFF)
    lanes = np.diff(np.append(starts[::LANE], bits))
    return words.astype(">u4").tobytes()[:(bits + 7) // 8], lanes.astype(np.uint16)


def unpack(data: np.ndarray, starts: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Decode lanes that start at the given bits and hold the given numbers of ids, all lanes in step."""
    _, order = canonical_codes(lengths)
    top = int(lengths.max(initial=1))
    table = np.repeat(order, 1 << (top - lengths[order]))
    table = np.append(table, np.zeros(max(0, (1 << top) - len(table)), table.dtype))
    size = lengths[table]
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.int64)
    window = (padded[:-3] << 24) | (padded[1:-2] << 16) | (padded[2:-1] << 8) | padded[3:]
    out = np.zeros(int(counts.sum()), np.int32)
    by_size = np.argsort(-counts, kind="stable")
    at, goal = starts[by_size].astype(np.int64), (np.cumsum(counts) - counts)[by_size]
    alive = len(counts) - np.searchsorted(np.sort(counts), np.arange(int(counts.max(initial=0))), "right")
    for step, lanes in enumerate(alive):
        here = at[:lanes]
        code = (window[here >> 3] >> (32 - top - (here & 7))) & ((1 << top) - 1)
        out[goal[:lanes] + step] = table[code]
        at[:lanes] += size[code]
    return out


def _as_binary(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The ids between each two bounds as one binary value."""
    ids = ids.astype(WIDTH)
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * ids.itemsize).astype(np.int32).tobytes()), pa.py_buffer(ids.tobytes())])


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int, ids: str = "doc_id", text: str = "text",
                 files: int | None = None) -> None:
    """Encode every text, append ``end_id`` and write all ids under ``path`` in ascending order of document id.

    ``definition`` is the tokenizer's JSON.  A null text is empty and a null id
    comes first; rows with the same id stay apart, in the order of their bits.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(definition)
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.col(ids).alias("id")).filter("id is not null").approxQuantile("id", [i / files for i in range(1, files)], 0.1 / files)
    cuts = np.array(sorted(set(map(int, cuts))), np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.shared(shipped.value)
        for batch in batches:
            for low, high, texts in chunks(batch):
                found, bounds = encoder.encode(texts)
                whole = np.insert(found, bounds[1:], end_id)
                own = bounds + np.arange(len(bounds))
                doc = batch.column("id").slice(low, high - low).cast(pa.int64())
                part = np.searchsorted(cuts, doc.fill_null(-(1 << 63)).to_numpy(), "right")
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), doc, _as_binary(whole, own)], names=["part", "id", "tokens"])

    # Texts are encoded once; their ids are kept here until the code is known.
    (docs.select(F.col(ids).alias("id"), F.col(text).alias("text")).mapInArrow(encode, "part int, id long, tokens binary")
     .write.option("compression", "zstd").parquet(f"{path}/ids"))
    stored = spark.read.schema("part int, id long, tokens binary").parquet(f"{path}/ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 17, np.int64)
        for batch in batches:
            found = [np.frombuffer(x.as_buffer(), WIDTH) for x in batch.column("tokens")]
            total += np.bincount(np.concatenate([np.empty(0, WIDTH), *found]), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["token", "n"])

    totals = stored.select("tokens").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(totals["token"].max()) + 1 if len(totals) else 1, np.int64)
    counts[totals["token"].to_numpy(np.int64)] = totals["n"].to_numpy(np.int64)
    lengths = code_lengths(counts)
    codes, _ = canonical_codes(lengths)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(x.as_buffer(), WIDTH) for x in batch.column("tokens")]
            packed = [pack(x, codes, lengths) for x in own]
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), batch.column("id"), pa.array(map(len, own), pa.int64()),
                 pa.array([x.tobytes() for _, x in packed], pa.binary()), pa.array([x for x, _ in packed], pa.binary())],
                names=["part", "id", "n_tokens", "lanes", "bits"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Join sorted documents to blocks of about BLOCK_TOKENS ids; ``first`` counts ids from the start of the part."""
        part, block, first, size, held = None, 0, 0, 0, []

        def joined() -> pa.RecordBatch:
            own = [[part], [block], [first], [[r[1] for r in held]], [[r[2] for r in held]],
                   [b"".join(r[3] for r in held)], [[len(r[4]) for r in held]], [b"".join(r[4] for r in held)]]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(own, BLOCK, strict=True)], schema=BLOCK)

        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if held and (row[0] != part or size + row[2] > BLOCK_TOKENS):
                    yield joined()
                    block, first, size, held = block + 1, first + size, 0, []
                if row[0] != part:
                    part, block, first = row[0], 0, 0
                size += row[2]
                held.append(row)
        if held:
            yield joined()

    spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths) if n], "token int, bits int").coalesce(1).write.parquet(f"{path}/code")
    (stored.mapInArrow(compress, "part int, id long, n_tokens long, lanes binary, bits binary")
     .repartition(files, "part").sortWithinPartitions("part", F.col("id").asc_nulls_first(), "bits")
     .mapInArrow(blocks, "part int, block int, first long, ids array<long>, counts array<long>, lanes binary, sizes array<long>, bits binary")
     .write.option("compression", "none").parquet(f"{path}/blocks"))


BLOCK = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("ids", pa.list_(pa.int64())),
                   ("counts", pa.list_(pa.int64())), ("lanes", pa.binary()), ("sizes", pa.list_(pa.int64())), ("bits", pa.binary())])


def decode_block(row: dict, lengths: np.ndarray) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(document id, ids before it in the part, its ids) for each document of a block."""
    counts, sizes = np.array(row["counts"], np.int64), np.array(row["sizes"], np.int64)
    lanes = np.frombuffer(row["lanes"], np.uint16).astype(np.int64)
    per_doc = -(-counts // LANE)
    document = np.repeat(np.arange(len(counts)), per_doc)
    last = np.cumsum(per_doc)
    held = np.full(len(lanes), LANE, np.int64)
    held[last - 1] = counts - (per_doc - 1) * LANE
    before = np.cumsum(lanes) - lanes
    starts = before - before[last - per_doc][document] + ((np.cumsum(sizes) - sizes) * 8)[document]
    ids = unpack(np.frombuffer(row["bits"], np.uint8), starts, held, lengths)
    end = np.cumsum(counts)
    for i, doc in enumerate(row["ids"]):
        yield doc, row["first"] + int(end[i] - counts[i]), ids[end[i] - counts[i]:end[i]]


def read_lengths(spark: SparkSession, path: str) -> np.ndarray:
    code = spark.read.parquet(f"{path}/code").toPandas()
    lengths = np.zeros(int(code["token"].max()) + 1 if len(code) else 1, np.int64)
    lengths[code["token"].to_numpy(np.int64)] = code["bits"].to_numpy(np.int64)
    return lengths


def read_tokens(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """Read the files back: ``id, start, n_tokens`` and ``tokens`` for each document.

    ``start`` is the number of ids of all documents before it.  With
    ``digest``, the last column is ``ids_crc32`` instead: the CRC-32 of the ids
    as little-endian 32-bit integers.
    """
    stored = spark.read.parquet(f"{path}/blocks")
    lengths = read_lengths(spark, path)
    sums = stored.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n")).toPandas()
    totals = np.zeros(int(sums["part"].max()) + 2 if len(sums) else 1, np.int64)
    totals[sums["part"].to_numpy(np.int64) + 1] = sums["n"].to_numpy(np.int64)
    offsets = np.cumsum(totals)
    last = ("ids_crc32", pa.int64()) if digest else ("tokens", pa.list_(pa.int32()))
    schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), last])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                found = [(doc, int(offsets[row["part"]]) + start, len(x), zlib.crc32(x.astype("<u4").tobytes()) if digest else x)
                         for doc, start, x in decode_block(row, lengths)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), schema, strict=True)], schema=schema)

    return stored.mapInArrow(decode, f"id long, start long, n_tokens long, {'ids_crc32 long' if digest else 'tokens array<int>'}")
