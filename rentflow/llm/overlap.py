"""Groups of documents that share most of their word shingles, by an exact set-similarity join over a token-group matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.components import connected_components
from rentflow.llm.staging import staged
from rentflow.llm.words import Words, chunks, hash_runs, mix, texts
from rentflow.sources.tables import read_table

SHINGLE_WORDS = 5
# Least Jaccard similarity of linked documents, in percent.
SIMILARITY = 80
# Sets per group, and shingles per group, on average at most.
GROUP_SETS, GROUP_SHINGLES = 256, 1 << 20
# The largest set of a group has at most so many times the shingles of its smallest: this tells how much they must share.
SIZE_BAND = 1.1
# Sets that are compared with a group at a time.
ASKING_SETS = 2048

# Shingles are counted by so many remainders of their hashes.
_BUCKETS = 1 << 18
# Sets are marked by so many remainders of their keys.
_MARKS = 1 << 20
_KEYS = ["key1", "key2"]


def _shingles(found: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, and the index of their text, which they are sorted by."""
    words = Words([t.lower() for t in found])  # bytes: A-Z only
    n = words.counts()
    per_text = np.where(n >= width, n - width + 1, n > 0)
    owner = np.repeat(np.arange(len(n)), per_text)
    starts = words.first[:-1][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    hashes = hash_runs(words.hashes(), starts, np.minimum(starts + width, words.first[1:][owner]))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (np.diff(owner) != 0) | (np.diff(hashes) != 0)
    return hashes[new], owner[new]


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(_BUCKETS - 1)).astype(np.int64)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))


def _bucket_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many shingles of all ``docs`` fall into each bucket: a measure of how common a shingle can be."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_BUCKETS, dtype=np.int64)
        for batch in batches:
            for part in chunks(batch, "text"):
                total += np.bincount(_bucket(_shingles(texts(part, "text"), width)[0]), minlength=_BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket BIGINT, n BIGINT").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_BUCKETS, dtype=np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def _keys(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of shingles of each text, and two keys that only equal sets share."""
    sizes = np.bincount(owner, minlength=n)
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(salt)))]) for salt in (1, 2)]
    ends = np.cumsum(sizes)
    return sizes, *((s[ends] - s[ends - sizes]).view(np.int64) for s in sums)


def _sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, key1, key2, size, prefix) for each row: its set of shingles by size, keys and rarest members.

    All sets order their shingles alike, from rare to common.  Two sets of the wanted similarity share one in their
    prefixes, which are longer than the part of a set that the other may lack.
    """
    counts = docs.sparkSession.sparkContext.broadcast(_bucket_counts(docs, width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                hashes, owner = _shingles(texts(part, "text"), width)
                sizes, key1, key2 = _keys(hashes, owner, part.num_rows)
                hashes = hashes[np.lexsort((hashes, counts.value[_bucket(hashes)], owner))]
                place = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
                reach = np.where(sizes > 0, sizes + (-percent * sizes // 100) + 1, 0)
                prefix = _lists(hashes[place < reach[owner]].view(np.int64), reach)
                columns = [part.column("doc_id"), pa.array(key1), pa.array(key2), pa.array(sizes), prefix]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *_KEYS, "size", "prefix"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id BIGINT, key1 BIGINT, key2 BIGINT, size BIGINT, prefix ARRAY<BIGINT>")


def _members(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``wanted`` (key1, key2, ...) with all ``shingles`` of its sets, taken from the texts again.

    A fixed number of marks tells most other sets apart before anything is shuffled.
    """
    marks = np.zeros(_MARKS, dtype=bool)
    marks[wanted.select(F.pmod("key1", F.lit(_MARKS)).alias("m")).distinct().toArrow().column("m").to_numpy()] = True
    marked = docs.sparkSession.sparkContext.broadcast(marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                hashes, owner = _shingles(texts(part, "text"), width)
                sizes, key1, key2 = _keys(hashes, owner, part.num_rows)
                keep = marked.value[key1 & (_MARKS - 1)] & (sizes > 0)
                columns = [pa.array(key1[keep]), pa.array(key2[keep]), _lists(hashes[keep[owner]].view(np.int64), sizes[keep])]
                yield pa.RecordBatch.from_arrays(columns, [*_KEYS, "shingles"])

    found = docs.select("text").mapInArrow(run, "key1 BIGINT, key2 BIGINT, shingles ARRAY<BIGINT>")
    return wanted.join(found.dropDuplicates(_KEYS), _KEYS).drop(*_KEYS)


def _shared_shingles(sets: DataFrame) -> DataFrame:
    """(shingle, set_id, size) for the rare shingles that several of ``sets`` have."""
    posts = sets.select(F.explode("prefix").alias("shingle"), "set_id", F.col("size").cast("int").alias("size"))
    repeated = staged(posts.groupBy("shingle").count().where(F.col("count") > 1).select("shingle"), "repeated-shingles")
    return staged(posts.join(repeated, "shingle"), "rare-shingles")


def _least_shared(size: Column, low: Column, high: Column, percent: int) -> Column:
    """How many rare shingles a set shares at least with a similar one that has ``low`` to ``high`` shingles.

    The set that is rarer up to the end of its prefix has all shingles there but those that the other may lack, and the
    other has these in its own prefix, because all sets order their shingles alike.
    """
    both = lambda other: percent * (size + other) / (100 + percent)
    return F.greatest(F.least(both(low) - percent * size / 100, both(high) - percent * high / 100), F.lit(1.0))


def _compare(percent: int):
    """Compares the asking sets of a group with its members.

    First with the union of the members' shingles: it bounds what a set can share with any of them.  Only where that
    suffices, the group is opened.
    """

    def run(group: pa.Table) -> pa.Table:
        asks = group.column("asks")
        members, asking = group.filter(pc.invert(asks)), group.filter(asks)
        links = []
        lists = members.column("shingles").combine_chunks()
        sizes, roots = (members.column(c).to_numpy() for c in ("size", "root"))
        flat = lists.flatten().to_numpy()
        order = np.argsort(flat, kind="stable")
        flat, owner = flat[order], np.repeat(np.arange(len(sizes)), sizes)[order]
        for root, size, shingles in zip(*(asking.column(c).to_numpy() for c in ("root", "size")), asking.column("shingles"), strict=True):
            shingles = shingles.values.to_numpy()
            first, last = np.searchsorted(flat, shingles), np.searchsorted(flat, shingles, side="right")
            n = last - first
            if 100 * np.count_nonzero(n) < percent * size:
                continue
            at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            shared = np.bincount(owner[at], minlength=len(sizes))
            similar = (100 * shared >= percent * (size + sizes - shared)) & (roots != root)
            links += [(root, other) for other in np.unique(roots[similar])]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _linked_sets(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """(set_id, root) for the sets among ``sets`` that similar sets link to others."""
    posts = _shared_shingles(sets)
    keys = sets.select(*_KEYS, "set_id")

    # Each set goes to the leader with which it shares most of its rare shingles.  If these are enough, the two are compared.
    leaders = posts.groupBy("shingle").agg(F.min(F.struct("set_id", "size")).alias("leader"))
    homes = posts.join(leaders, "shingle").groupBy("set_id", "size", "leader").agg(F.count(F.lit(1)).alias("n")).groupBy("set_id", "size").agg(F.max(F.struct("n", "leader")).alias("home"))
    homes = staged(homes.select("set_id", "size", F.col("home.leader.set_id").alias("leader"), F.col("home.leader.size").alias("leader_size"), F.col("home.n").alias("n")), "leaders")
    enough = 100 * F.least("size", "leader_size") >= percent * F.greatest("size", "leader_size")
    enough = enough & (F.col("n") >= _least_shared(F.col("size"), F.col("leader_size"), F.col("leader_size"), percent))
    stars = homes.where((F.col("leader") != F.col("set_id")) & enough).select("set_id", "leader")
    wanted = stars.select("set_id").union(stars.select("leader")).distinct()
    members = staged(_members(docs, keys.join(wanted, "set_id"), width), "members")
    others = members.select(F.col("set_id").alias("leader"), F.col("shingles").alias("leader_shingles"))
    common = F.size(F.array_intersect("shingles", "leader_shingles"))
    stars = stars.join(members, "set_id").join(others, "leader").where(100 * common >= percent * (F.size("shingles") + F.size("leader_shingles") - common))
    roots = connected_components(staged(stars.select(F.col("set_id").alias("a"), F.col("leader").alias("b")), "stars"))

    # Groups are pieces of these components, or of the sets around a leader that are not linked yet, by size.
    placed = homes.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    placed = placed.select("set_id", "size", F.coalesce("root", "set_id").alias("root"), F.coalesce("root", -1 - F.col("leader")).alias("home"))
    placed = placed.withColumn("band", F.floor(F.ln("size") / F.ln(F.lit(SIZE_BAND))))
    weight = placed.groupBy("home", "band").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("shingles"))
    pieces = F.greatest(F.ceil(F.col("n") / GROUP_SETS), F.ceil(F.col("shingles") / GROUP_SHINGLES))
    sizes = placed.groupBy("home").agg(F.count(F.lit(1)).alias("home_sets"))
    placed = placed.join(weight, ["home", "band"]).join(sizes, "home").withColumn("piece", F.xxhash64("band", F.pmod(F.xxhash64("set_id"), pieces)))
    placed = staged(placed.select("set_id", "size", "root", "home", "piece", "home_sets"), "groups")

    # The matrix: which groups hold which rare shingles.
    posts = posts.select("shingle", "set_id").join(placed, "set_id")
    matrix = posts.groupBy("shingle", F.col("home").alias("to"), F.col("piece").alias("to_piece"), F.col("home_sets").alias("to_sets")).agg(
        F.min("size").alias("low"), F.max("size").alias("high"), F.count(F.lit(1)).alias("n")
    )
    # Of two components the smaller asks the larger.  Sets without links ask all components, and of the other groups their
    # own and those before it, so that each pair meets once.  A shingle that only the set itself has in its group does not count.
    own, other = F.struct("home", "piece"), F.struct(F.col("to").alias("home"), F.col("to_piece").alias("piece"))
    earlier = (other < own) | ((other == own) & (F.col("n") > 1))
    smaller = F.when(F.col("home") < 0, (F.col("to") >= 0) | earlier).otherwise((F.col("to") >= 0) & (F.struct("home_sets", "home") < F.struct("to_sets", "to")))
    asked = posts.join(matrix, "shingle").where(smaller).groupBy("set_id", "size", "root", "to", "to_piece")
    asked = asked.agg(F.count(F.lit(1)).alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    low, high = F.greatest("low", percent * F.col("size") / 100), F.least("high", 100 * F.col("size") / percent)
    asked = asked.where((low <= high) & (F.col("n") >= _least_shared(F.col("size"), low, high, percent)))
    asked = staged(asked.select("set_id", "size", "root", "to", "to_piece"), "asked-groups")

    key = ["to", "to_piece", "slice"]
    slices = asked.groupBy("to", "to_piece").agg(F.ceil(F.count(F.lit(1)) / ASKING_SETS).alias("slices"))
    held = placed.select("set_id", "size", "root", F.col("home").alias("to"), F.col("piece").alias("to_piece")).join(slices, ["to", "to_piece"])
    held = held.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))).withColumn("asks", F.lit(False))
    asking = asked.join(slices, ["to", "to_piece"]).withColumn("slice", F.pmod(F.xxhash64("set_id"), F.col("slices"))).withColumn("asks", F.lit(True))
    columns = ["set_id", "size", "root", *key, "asks"]
    sent = staged(keys.join(held.select(*columns).union(asking.select(*columns)), "set_id"), "sent-sets")
    compared = _members(docs, sent, width).groupBy(*key).applyInArrow(_compare(percent), "a BIGINT, b BIGINT")
    merged = connected_components(staged(compared.distinct(), "links")).select(F.col("node").alias("root"), F.col("root").alias("top"))
    return placed.select("set_id", "root").join(merged, "root", "left").select("set_id", F.coalesce("top", "root").alias("root"))


def similar_groups(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    A document is the set of its distinct runs of ``width`` words, with A-Z in lower case and words split at ASCII white
    space; a shorter text is one run.  Documents link if their sets share at least ``percent`` of their union, and
    ``component_id`` is the smallest doc_id that links reach from a document, itself included.

    Equal sets count once.  Similar sets are put into groups, and a matrix tells which groups hold which rare shingles.
    A set asks only groups that it shares such a shingle with; there the union of all shingles bounds what it can share
    with any member, and only groups that qualify are opened and compared exactly.  Sets that are known to be linked are
    not compared again, so large clusters of near copies do not cost all their pairs.

    Texts that are null or have no words have no shingles and link with nothing.  Rows are returned as often as they occur.
    A null doc_id gets a component but never names one, unless all of its component are null.  Other columns are ignored;
    an empty table gives no rows.
    """
    rows = staged(_sets(docs, width, percent), "shingle-sets")
    full = rows.where(F.col("size") > 0)
    sets = full.groupBy(*_KEYS).agg(F.min("doc_id").alias("first"), F.first("size").alias("size"), F.first("prefix").alias("prefix"))
    sets = staged(sets.withColumn("set_id", F.monotonically_increasing_id()), "distinct-sets")
    linked = _linked_sets(docs, sets, width, percent)
    named = staged(sets.select(*_KEYS, "set_id", "first").join(linked, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")), "set-roots")
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    components = named.join(smallest, "root").select(*_KEYS, "component_id")
    alone = rows.where(F.col("size") == 0).select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return full.join(components, _KEYS).select("doc_id", F.col("size").alias("n_shingles"), "component_id").union(alone)


def document_overlap_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of shingles and group of similar documents of every document."""
    return similar_groups(read_table(spark, tables_dir, "documents"))
