"""Benchmark passages inside training documents, by a prefix-filtered join on rare words."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.staging import staged
from rentflow.sources.tables import read_table

WINDOW_WORDS = 10
# Item windows that are sent to every task at a time, about 60 MB; more are joined in further blocks.
BLOCK_WINDOWS = 200_000

_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def folded_words(text: Column | str) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case; none for null."""
    plain = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(plain, _NOT_WORD), "")


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """(window, items): each distinct run of ``window`` words of an item, or all words of a shorter one."""
    words = items.select("item_id", folded_words("text").alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    runs = words.select("item_id", "words", F.explode(starts).alias("at"))
    return runs.groupBy(F.slice("words", F.col("at"), window).alias("window")).agg(F.collect_set("item_id").alias("items"))


def _occurrences(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(doc_id, key, start, length, items) of each place where one of a bounded number of windows stands.

    A document that holds a window holds the word of it that is rarest in the corpus.  So only that word is
    joined, with its place in the window; then the window must fit into the document there, and at
    last all its words are compared.
    """
    places = windows.select("window", "items", F.posexplode("window").alias("offset", "word"))
    words = docs.select("doc_id", "key", "words", F.posexplode("words").alias("at", "word"))
    seen = words.select("word").join(F.broadcast(places.select("word").distinct()), "word").groupBy("word").count()
    rarest = F.min(F.struct("count", "word", "offset")).alias("r")
    prefix = places.join(seen, "word").groupBy("window").agg(F.first("items").alias("items"), rarest)
    prefix = prefix.select("window", "items", "r.word", "r.offset")
    start, length = F.col("at") - F.col("offset"), F.size("window")
    found = words.join(F.broadcast(prefix), "word").where((start >= 0) & (start + length <= F.size("words")))
    found = found.where(F.slice("words", start + 1, length) == F.col("window"))
    return found.select("doc_id", "key", start.alias("start"), length.alias("length"), "items")


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, key, n_hit, items) of the rows of ``docs`` (doc_id, text) that hold a window of ``items`` (item_id, text).

    ``key`` is a hash of the text, which tells rows with the same doc_id apart.  n_hit counts the words inside
    any window, ``items`` lists the items whose windows occur, in the order of their ids as strings.
    """
    windows = staged(_item_windows(items, window), "item-windows")
    blocks = -(-windows.count() // BLOCK_WINDOWS) or 1
    rows = docs.select("doc_id", F.xxhash64("text").alias("key"), folded_words("text").alias("words"))
    block = F.pmod(F.xxhash64("window"), F.lit(blocks))
    found = reduce(DataFrame.union, [_occurrences(rows, windows.where(block == b)) for b in range(blocks)])
    per_doc = found.groupBy("doc_id", "key").agg(
        F.collect_set(F.struct("start", "length")).alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")
    )
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return per_doc.select("doc_id", "key", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), names.alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no window of ``items``; see ``find_contamination``."""
    hits = benchmark_hits(docs, items, window)
    same = docs.doc_id.eqNullSafe(hits.doc_id) & (F.xxhash64(docs.text) == hits.key)
    return docs.join(hits, same, "left_anti")


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_hit, items) for every row of ``docs`` (doc_id, text) against ``items`` (item_id, text).

    A document is hit where it repeats ``window`` words of an item in a row, or all words of a shorter item.
    A null or empty text has no words, and such items match nothing.  Repeated rows are reported as often as
    they occur.  Items without an id count for n_hit but are not listed.  Other columns are ignored.
    """
    hits = benchmark_hits(docs, items, window).select(F.col("doc_id").alias("id"), F.col("key").alias("k"), "n_hit", "items")
    rows = docs.select("doc_id", F.xxhash64("text").alias("key"), F.size(folded_words("text")).cast("long").alias("n_words"))
    joined = rows.join(hits, rows.doc_id.eqNullSafe(hits.id) & (rows.key == hits.k), "left")
    none = F.array().cast("array<string>")
    return joined.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat benchmark items, with the number and a checksum of these items."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
