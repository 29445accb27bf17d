"""Shards of nearly equal size: ranges of text keys between sampled splitters."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentflow.llm.staging import staged
from rentflow.sources.tables import read_table

SHARDS = 8
# Ranges for each shard, and sampled keys for each range.
RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 20
# Most rows, about, that are numbered together.
SLICE_ROWS = 1_000_000
LEAST_SLICES = 16


def _draw_splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Keys that cut ``rows`` (key, doc_id, size) into about ``ranges`` equal parts, from a sample weighted by size.

    A row's chance is its share of ``total``, so the sample's size depends on ``ranges`` alone.
    """
    draw = F.pmod(F.xxhash64("key", "doc_id", "size"), F.lit(1 << 31)) / float(1 << 31)
    chance = F.col("size") * (ranges * SAMPLES_PER_RANGE / max(total, 1))
    keys = sorted(r.key for r in rows.where(draw < chance).select("key").collect())
    return keys[:: max(1, len(keys) // ranges)]


def _range_of(splitters: list[int]) -> Column:
    """Even numbers for ranges between splitters; each splitter's key is a range of its own, with an odd number."""
    cuts = F.lit(splitters).cast("array<bigint>") if splitters else F.array().cast("array<bigint>")
    return F.size(F.filter(cuts, lambda s: s < F.col("key"))) + F.size(F.filter(cuts, lambda s: s <= F.col("key")))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs`` (doc_id, text).

    Size is the text's UTF-8 bytes plus one.  Rows are ordered by a hash of their text, cut into many ranges
    at quantiles of a sample weighted by size, and overfull ranges are cut again.  Whole ranges then go
    to the shard with least bytes, largest first.  So equal texts share a shard, and a common text
    has its own range; only a text whose copies outweigh a whole shard is dealt out by doc_id.  Slots number
    a shard's rows from 0 without gaps.

    Null and empty texts are equal.  Repeated rows get a slot each.  Other columns are ignored, and an
    empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    facts = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key"))
    facts = staged(facts, "document-sizes")
    total, n_rows = facts.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    ranges = shards * RANGES_PER_SHARD
    splitters = sorted(set(_draw_splitters(facts, total, ranges)))
    while True:
        found = facts.groupBy(_range_of(splitters).alias("range")).agg(F.sum("size").alias("size"), F.min("key").alias("lo"), F.max("key").alias("hi")).collect()
        overfull = [r for r in found if r.size > 2 * total / ranges and r.lo < r.hi]
        if not overfull:
            break
        inside = facts.where(_range_of(splitters).isin([r.range for r in overfull]))
        more = _draw_splitters(inside, sum(r.size for r in overfull), 4 * len(overfull))
        splitters = sorted({*splitters, *more, *(r.lo for r in overfull)})
    parts = [(-r.size / n, r.range, i) for r in found for n in [-(-r.size * shards // total)] for i in range(n)]
    lightest, shard_of = [(0.0, s) for s in range(shards)], [[0] for _ in range(2 * len(splitters) + 1)]
    for size, at, part in sorted(parts):
        held, shard = heapq.heappop(lightest)
        heapq.heappush(lightest, (held - size, shard))
        shard_of[at][part:] = [shard]
    choices = F.get(F.lit(shard_of).cast("array<array<int>>"), "range")
    slices = max(LEAST_SLICES, -(-n_rows // SLICE_ROWS))  # a range may hold most rows, if they are short
    part = lambda n, seed: F.pmod(F.xxhash64("doc_id", F.lit(seed)), n).cast("int")
    rows = facts.withColumn("range", _range_of(splitters))
    rows = rows.withColumn("shard", F.get(choices, part(F.size(choices), 1))).withColumn("slice", part(F.lit(slices), 2))
    place = ["shard", "range", "slice"]
    counts = rows.groupBy(*place).count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("range", "slice").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*place, F.coalesce(before, F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy(*place).orderBy("key", "doc_id")) - 1
    numbered = rows.withColumn("own", own).join(offsets, place)
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("own")).cast("long").alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    placed = assign_shards(read_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
