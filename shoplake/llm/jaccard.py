"""Documents linked by the Jaccard similarity of their word shingles, by prefix filtering.

A document's set holds its distinct runs of five words.  Two sets of similarity
t or more share a shingle among the first ``n - ceil(t * n) + 1`` of each, under
any one order of all shingles.  The order is rare first, so the joined prefixes
hold few shingles that many documents share.  Stages:

1. every text becomes a vertex named by a fingerprint of its set, so that equal
   sets are one vertex however often they occur;
2. shared shingles are counted in a table of fixed size, by which every set is
   ordered, the least spread ones first (it only orders, never drops);
3. prefixes are joined on their shingles; length, positional and suffix filters
   drop pairs that can't reach the threshold, and each remaining pair is
   verified once on the full sets;
4. verified links make groups by connected components.

Groups of thousands of near copies don't become all their pairs: each bucket
first tests its members against one pivot, and only members of groups that are
still apart are paired afterwards, so no link between groups is missed.  The
pivot is the member with the fewest rarer shingles before the shared one.  An
edit adds rare shingles, so this is mostly the text that the others copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.words import MIX, chunks, mix, signed, window_hashes
from shoplake.operators.graph import linked_groups
from shoplake.session import new_run_dir

SHINGLE = 5
FLUSH = 1 << 22
FILTER_BITS = 26
CELL_BITS = 22
# So many parts tell sets of up to 4,000 shingles apart that share few of them.
PARTS = 256
# Groups of up to so many vertices, 16 bytes each, go to every task; larger ones are joined by shuffles.
BROADCAST_ROWS = 1_000_000


def shingle_sets(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of each text of a batch."""
    for first, _, texts in chunks(batch, column):
        hashes = texts.hashes()
        windows = window_hashes(hashes, SHINGLE)
        for i, (a, b) in enumerate(zip(texts.bounds[:-1], texts.bounds[1:], strict=True)):
            if b - a >= SHINGLE:
                yield first + i, np.unique(windows[a:b - SHINGLE + 1])
            else:  # the whole text is one shingle, or there is none
                yield first + i, window_hashes(hashes[a:b], int(b - a)) if b > a else hashes[:0]


def fingerprint(shingles: np.ndarray) -> int:
    """One 64-bit name for a set, the same for equal sets."""
    return int(mix(np.array([mix(shingles ^ MIX).sum(dtype=np.uint64)]) + np.uint64(len(shingles))).view(np.int64)[0])


def prefix_length(size: int, percent: int) -> int:
    """How many leading shingles of a set of ``size`` must be joined."""
    return size - -(-size * percent // 100) + 1


def _describe(ids: str, text: str):
    schema = pa.schema([("row", pa.int64()), ("size", pa.int64()), ("vertex", pa.int64()),
                        ("parts", pa.list_(pa.int8())), ("shingle", pa.int64()), ("spread", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held, count = [], 0

        def shared() -> pa.RecordBatch:
            values, spread = np.unique(np.concatenate(held), return_counts=True)
            keep = spread > 1
            nothing = pa.nulls(int(keep.sum()), pa.int64())
            return pa.RecordBatch.from_arrays(
                [nothing, nothing, nothing, pa.nulls(len(nothing), pa.list_(pa.int8())),
                 pa.array(signed(values[keep])), pa.array(spread[keep])], schema=schema)

        for batch in batches:
            sizes, vertices = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            parts = np.zeros((len(batch), PARTS), np.int8)
            for row, shingles in shingle_sets(batch, text):
                sizes[row], vertices[row] = len(shingles), fingerprint(shingles)
                parts[row] = np.minimum(np.bincount((shingles % np.uint64(PARTS)).astype(np.int64), minlength=PARTS), 127)
                if len(shingles) and vertices[row] not in seen:
                    seen.add(int(vertices[row]))
                    held.append(shingles)
                    count += len(shingles)
                    if count >= FLUSH:
                        yield shared()
                        seen, held, count = set(), [], 0
            nothing = pa.nulls(len(batch), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(ids).cast(pa.int64()), pa.array(sizes), pa.array(vertices),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * PARTS), pa.array(parts.ravel())),
                 nothing, nothing], schema=schema)
        if held:
            yield shared()

    return run, "row long, size long, vertex long, parts array<tinyint>, shingle long, spread long"


def _prefixes(text: str, spread: np.ndarray, percent: int):
    """The leading shingles of each set, ordered by ``spread`` (how common the shingles of each cell are), then by hash."""
    schema = pa.schema([("shingle", pa.int64()), ("vertex", pa.int64()), ("size", pa.int32()), ("place", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found: list[tuple[np.ndarray, int, int]] = []
            for _, shingles in shingle_sets(batch, text):
                if not len(shingles) or (vertex := fingerprint(shingles)) in seen:
                    continue
                if len(seen) > 1_000_000:
                    seen.clear()
                seen.add(vertex)
                length = prefix_length(len(shingles), percent)
                shingles = shingles[np.argsort(spread[shingles >> np.uint64(64 - CELL_BITS)], kind="stable")]
                found.append((shingles[:length], vertex, len(shingles)))
            if found:
                lengths = [len(p) for p, _, _ in found]
                yield pa.RecordBatch.from_arrays([
                    pa.array(signed(np.concatenate([p for p, _, _ in found]))),
                    pa.array(np.repeat(np.array([v for _, v, _ in found], np.int64), lengths)),
                    pa.array(np.repeat(np.array([n for _, _, n in found], np.int32), lengths)),
                    pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in lengths])),
                ], schema=schema)

    return run, "shingle long, vertex long, size int, place int"


def _spread_table(described: DataFrame) -> np.ndarray:
    """For each cell of shingle hashes, eight times the binary logarithm of how many sets hold its shared shingles."""
    cell = F.call_function("shiftrightunsigned", F.col("shingle"), F.lit(64 - CELL_BITS))
    found = (described.filter("shingle is not null").groupBy(cell.cast("int").alias("cell"))
             .agg(F.least(F.floor(8 * F.log2(F.sum("spread"))), F.lit(255)).cast("short").alias("level")).toArrow())
    spread = np.zeros(1 << CELL_BITS, np.uint8)
    spread[found["cell"].to_numpy()] = found["level"].to_numpy()
    return spread


def _id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit for each id in the column ``id``; other ids may share a bit."""
    place = F.call_function("shiftrightunsigned", F.xxhash64("id"), F.lit(64 - FILTER_BITS))
    one = F.lit(1).cast("bigint")
    rows = (ids.select(place.alias("p"))
            .groupBy(F.call_function("shiftright", F.col("p"), F.lit(6)).alias("word"))
            .agg(F.bit_or(F.call_function("shiftleft", one, F.col("p").bitwiseAND(F.lit(63)).cast("int"))).alias("bits"))
            .toPandas())
    words = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    words[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return words


def _sets(text: str, wanted: np.ndarray):
    """Vertices and their sets, for rows whose ``place`` has a bit in ``wanted``."""
    schema = pa.schema([("vertex", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            batch = batch.filter(pa.array((wanted[place >> 6] >> (place & 63) & 1).astype(bool)))
            vertices, values = [], []
            for _, shingles in shingle_sets(batch, text):
                if len(shingles):
                    vertices.append(fingerprint(shingles))
                    values.append(signed(shingles))
            if vertices:
                ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(vertices, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values)))],
                    schema=schema)

    return run, "vertex long, shingles array<long>"


def could_match(a: str, b: str, percent: int) -> Column:
    """Length and positional filter on two rows of a bucket."""
    def of(side: str, name: str) -> Column:
        return F.col(f"{side}.{name}").cast("bigint")

    n, m = of(a, "size"), of(b, "size")
    # an overlap of o meets the threshold if o * (100 + percent) >= percent * (n + m)
    most = 1 + F.least(n - of(a, "place") - 1, m - of(b, "place") - 1)
    return (n * 100 >= m * percent) & (m * 100 >= n * percent) & (most * (100 + percent) >= (n + m) * percent)


def suffix_could_match(a: str, b: str, percent: int) -> Column:
    """Suffix filter: sets that differ too much in how many shingles fall into each part can't be similar."""
    n, m = F.col(f"{a}.size").cast("bigint"), F.col(f"{b}.size").cast("bigint")
    apart = F.aggregate(F.zip_with(F.col(f"{a}.parts"), F.col(f"{b}.parts"), lambda x, y: F.abs(x.cast("int") - y.cast("int"))),
                        F.lit(0), lambda s, x: s + x)
    return (n + m - apart) * (100 + percent) >= 2 * percent * (n + m)


def link_documents(docs: DataFrame, ids: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Return ``row, size, component`` for every row of ``docs``.

    ``row`` is the id, ``size`` the number of distinct shingles, and
    ``component`` the smallest id that can be reached over links, each between
    two sets with 100 * intersection >= percent * union.  A text of one to four
    words is one shingle; null and blank texts have none and no links.  Rows
    with the same id stay apart unless their texts are linked; a null id is
    never the smallest unless the whole group has none.  An empty table gives
    no rows.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "jaccard")
    source = docs.select(F.col(ids).alias("row"), F.col(text).alias("text"))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    described = stored(source.mapInArrow(*_describe("row", "text")), "described")
    texts = described.filter("vertex is not null").select("row", "size", "vertex", "parts")
    prefixes = source.select("text").mapInArrow(*_prefixes("text", _spread_table(described), percent))
    # Windows over a bucket find what its rows share without a second shuffle for a join.
    bucket = Window.partitionBy("shingle")
    shared = F.min("vertex").over(bucket) != F.max("vertex").over(bucket)
    buckets = stored(prefixes.withColumn("shared", shared).filter("shared").drop("shared").dropDuplicates(["shingle", "vertex"]), "buckets")
    first_ids = texts.filter("size > 0").groupBy("vertex").agg(F.min("row").alias("id"))
    placed = source.select("text", F.call_function("shiftrightunsigned", F.xxhash64("row"), F.lit(64 - FILTER_BITS)).alias("place"))

    parts = stored(texts.filter("size > 0").groupBy("vertex").agg(F.first("size").alias("size"), F.first("parts").alias("parts")), "parts")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        """Pairs (a, b) whose sets reach the threshold; only texts of pairs that pass the suffix filter are read again."""
        pairs = stored(pairs, f"tried-{name}")  # few enough to be sent to the parts
        pairs = (pairs.join(parts.alias("r"), F.col("a") == F.col("r.vertex")).join(parts.alias("s"), F.col("b") == F.col("s.vertex"))
                 .filter(suffix_could_match("r", "s", percent)).select("a", "b"))
        pairs = stored(pairs, f"pairs-{name}")
        members = pairs.select(F.explode(F.array("a", "b")).alias("vertex")).distinct()
        bits = _id_filter(first_ids.join(members, "vertex", "left_semi").select("id"))
        sets = stored(placed.mapInArrow(*_sets("text", bits)), f"sets-{name}")
        both = F.size(F.array_intersect("x", "y")).cast("bigint")
        # Sets have no bound on their size, so they are never broadcast.
        return stored(
            pairs.join(sets.select(F.col("vertex").alias("a"), F.col("shingles").alias("x")).hint("merge"), "a")
            .join(sets.select(F.col("vertex").alias("b"), F.col("shingles").alias("y")).hint("merge"), "b")
            .filter(both * (100 + percent) >= percent * (F.size("x") + F.size("y")).cast("bigint"))
            .select("a", "b").distinct(), f"links-{name}")

    links, groups = None, None
    for name, seeds in (("first", (0,)), ("more", (1, 2, 3))):
        member = F.struct("vertex", "size", "place", "component")
        pivots = [F.min_by(member, F.struct("place", F.xxhash64("vertex", F.lit(s)))).over(bucket) for s in seeds]
        rows = (_grouped(buckets, groups).withColumn("apart", F.min("component").over(bucket) != F.max("component").over(bucket))
                .withColumn("pivots", F.array(*pivots)).filter("apart").withColumn("p", F.explode("pivots")))
        pairs = (rows.alias("r").filter("r.component <> p.component").filter(could_match("r", "p", percent))
                 .select(F.least("r.vertex", "p.vertex").alias("a"), F.greatest("r.vertex", "p.vertex").alias("b")).distinct())
        if links is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        found = verified(pairs, name)
        done = spark.read.parquet(f"{folder}/pairs-{name}")
        links, tested = (found, done) if links is None else (links.unionByName(found), tested.unionByName(done))
        groups = linked_groups(links)
    # What is still apart: every pair of a bucket that the filters leave, but for pairs within one group.
    rows = (_grouped(buckets, groups).withColumn("apart", F.min("component").over(bucket) != F.max("component").over(bucket))
            .filter("apart"))
    pairs = (rows.alias("r").join(rows.alias("s"), (F.col("r.shingle") == F.col("s.shingle")) & (F.col("r.vertex") < F.col("s.vertex"))
                                  & (F.col("r.component") != F.col("s.component")) & could_match("r", "s", percent))
             .select(F.col("r.vertex").alias("a"), F.col("s.vertex").alias("b")).distinct()
             .join(tested, ["a", "b"], "left_anti"))
    groups = linked_groups(links.unionByName(verified(pairs, "rest")))
    named = _grouped(texts, groups)
    smallest = named.filter("size > 0").groupBy("component").agg(F.min("row").alias("least"))
    return (named.join(smallest, "component", "left")
            .select("row", "size", F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("row")).alias("component")))


def _grouped(rows: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Add the component of each row's vertex: the vertex itself where it has no link yet."""
    if groups is None:
        return rows.withColumn("component", F.col("vertex"))
    groups = groups.withColumnRenamed("node", "vertex")
    if groups.count() <= BROADCAST_ROWS:
        groups = F.broadcast(groups)
    return (rows.join(groups, "vertex", "left")
            .withColumn("component", F.coalesce("component", "vertex")))
