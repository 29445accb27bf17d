"""Removal of long word passages that already occur earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentflow.llm.staging import staged
from rentflow.llm.words import Words, chunks, hash_runs, texts
from rentflow.sources.tables import read_table

WINDOW_WORDS = 20
# Words of the k-mers that windows are grouped by.
ANCHOR_WORDS = 8
# Text whose own repeats are found before anything is shuffled.
LOCAL_BYTES = 8 << 20
# Runs of windows that may share an anchor in one task; those of more frequent anchors are dealt out one by one.
CROWDED_RUNS = 200_000

# Anchors are counted by so many remainders of their hashes.
_BUCKETS = 1 << 18

_NO_ID = -(1 << 63)  # stands for a null doc_id and sorts first
_SPAN = "doc BIGINT, tag INT, start INT, length INT, source BIGINT, source_tag INT, source_start INT"
_SPAN_NAMES = [c.split()[0] for c in _SPAN.split(", ")]


def _anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` k-mer hashes, the index of its smallest, the leftmost of equals."""
    place = np.uint64((1 << 26) - 1)
    keys = (grams & ~place) | (np.arange(len(grams), dtype=np.uint64) & place)
    n, reach = len(grams) - width + 1, 1
    while 2 * reach <= width:
        keys = np.minimum(keys[:-reach], keys[reach:])
        reach *= 2
    keys = np.minimum(keys[:n], keys[width - reach : width - reach + n])
    at = (keys & place).astype(np.int64)
    base = np.arange(n, dtype=np.int64)
    return base + ((at - base) & int(place))


def _spans(doc, tag, start, source, source_tag, source_start) -> pa.RecordBatch:
    """Repeated windows, in order of place, joined into paths that follow the same source without a branch."""
    if len(doc):
        step = (np.diff(doc) != 0) | (np.diff(tag) != 0) | (np.diff(start) != 1) | (np.diff(source) != 0) | (np.diff(source_tag) != 0) | (np.diff(source_start) != 1)
        first = np.concatenate([[0], np.flatnonzero(step) + 1])
    else:
        first = np.zeros(0, dtype=np.int64)
    length = np.diff(np.append(first, len(doc)))
    columns = [doc[first], tag[first].astype(np.int32), start[first].astype(np.int32), length.astype(np.int32), source[first], source_tag[first].astype(np.int32), source_start[first].astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _SPAN_NAMES)


def _first_of_equals(order: np.ndarray, new: np.ndarray) -> np.ndarray:
    """For each row, the first row of its group; ``order`` sorts the rows and ``new`` marks where groups begin."""
    first = np.empty(len(order), dtype=np.int64)
    first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    return first


def _follow(source: np.ndarray, again: np.ndarray, windows: np.ndarray, run: np.ndarray) -> np.ndarray:
    """``source``, but a repeated window follows that of the window before it wherever this goes on with equal words.

    ``windows`` has the hashes of neighbouring windows, and ``run`` tells which belong together.  A passage then has few
    sources, although each of its windows may have occurred first in another document.
    """
    source, ends = source.copy(), np.searchsorted(run, run, side="right")
    turns = np.flatnonzero(again[1:] & again[:-1] & (run[1:] == run[:-1]) & (source[1:] != source[:-1] + 1)) + 1
    for i in turns.tolist():
        at = int(source[i - 1]) + 1
        if source[i] == at or at >= ends[at - 1]:
            continue
        most = int(min(ends[i] - i, ends[at] - at))
        n = 0
        while n < most:
            step = min(most - n, max(16, n))
            differ = np.flatnonzero(windows[i + n : i + n + step] != windows[at + n : at + n + step])
            n += int(differ[0]) if len(differ) else step
            if len(differ):
                break
        source[i : i + n] = np.arange(at, at + n)
    return source


def _windows(words: Words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words, and the first word of each window that lies in one text and of its anchor."""
    codes, n = words.hashes(), len(words.starts)
    at = np.arange(n - window + 1)
    inside = np.repeat(words.first[1:], words.counts())[: len(at)] - at >= window
    near = _anchors(hash_runs(codes, np.arange(n - anchor + 1), np.arange(anchor, n + 1)), window - anchor + 1)
    return codes, at[inside], near[inside]


def _bucket(anchors: np.ndarray) -> np.ndarray:
    return (anchors & np.uint64(_BUCKETS - 1)).astype(np.int64)  # anchors are least hashes, but only in their upper bits


def _crowded_buckets(docs: DataFrame, window: int, anchor: int, most: int) -> np.ndarray:
    """Buckets whose anchors have more than ``most`` runs of windows in ``docs``.  No anchor outside them has more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = np.zeros(_BUCKETS, dtype=np.int64)
        for batch in batches:
            for few in chunks(batch, "text"):
                words = Words(texts(few, "text"))
                if len(words.starts) >= window:
                    codes, _, near = _windows(words, window, anchor)
                    near = near[np.diff(near, prepend=-1) != 0]
                    runs += np.bincount(_bucket(hash_runs(codes, near, near + anchor)), minlength=_BUCKETS)
        used = np.flatnonzero(runs)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(runs[used])], ["bucket", "runs"])

    counts = docs.select("text").mapInArrow(count, "bucket BIGINT, runs BIGINT").groupBy("bucket").agg(F.sum("runs").alias("runs"))
    return np.array([r.bucket for r in counts.where(F.col("runs") > most).select("bucket").collect()], dtype=np.int64)


def _found_locally(batches: Iterator[pa.RecordBatch], window: int, anchor: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Windows of each stretch of text, grouped by anchor, without those that it repeats itself.

    A window whose anchor is in a ``crowded`` bucket has its own hash as its anchor.

    Rows with an anchor are runs of neighbouring windows around it: ``windows`` has the 64-bit hash of
    each.  Rows without one are spans whose source lies in the same stretch.
    """
    names = ["anchor", *_SPAN_NAMES, "windows"]
    alone = np.zeros(_BUCKETS, dtype=bool)
    alone[crowded] = True
    for batch in batches:
        for part in chunks(batch, "text", LOCAL_BYTES):
            grams, full, docs, starts = [], [], [], []
            seen = 0
            for few in chunks(part, "text"):
                words = Words(texts(few, "text"))
                if len(words.starts) >= window:
                    codes, at, near = _windows(words, window, anchor)
                    grams.append(hash_runs(codes, near, near + anchor))
                    full.append(hash_runs(codes, at, at + window))
                    owner = words.owner()[at]
                    docs.append(owner + seen)
                    starts.append(at - words.first[owner])
                seen += few.num_rows
            if not full:
                continue
            grams, full, docs, starts = map(np.concatenate, (grams, full, docs, starts))
            ids, tags = part.column("doc").to_numpy()[docs], part.column("tag").to_numpy()[docs]
            by_doc = np.argsort(part.column("doc").to_numpy(), kind="stable")
            rank = np.empty(len(by_doc), dtype=np.int64)
            rank[by_doc] = np.arange(len(by_doc))
            place = np.argsort(rank[docs], kind="stable")  # in order of doc and start, up to repeated ids
            order = place[np.argsort(full[place], kind="stable")]
            source = _first_of_equals(order, np.diff(full[order], prepend=~full[order[:1]]) != 0)
            again = (ids[source] < ids) | ((ids[source] == ids) & (starts[source] < starts))
            source = _follow(source, again, full, docs)
            spans = _spans(ids[again], tags[again], starts[again], ids[source[again]], tags[source[again]], starts[source[again]])
            none = [pa.nulls(spans.num_rows, t) for t in (pa.int64(), pa.binary())]
            yield pa.RecordBatch.from_arrays([none[0], *spans.columns, none[1]], names)
            fresh = np.flatnonzero(~again)
            g, d, s = grams[fresh], docs[fresh], starts[fresh]
            g = np.where(alone[_bucket(g)], full[fresh], g)
            first = np.concatenate([[0], np.flatnonzero((np.diff(g) != 0) | (np.diff(d) != 0) | (np.diff(s) != 1)) + 1])
            length = np.diff(np.append(first, len(g)))
            offsets = np.append(first, len(g)).astype(np.int32) * 8
            hashes = pa.Array.from_buffers(
                pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(full[fresh].astype("<u8"))]
            )
            ids, tags = ids[fresh[first]], tags[fresh[first]]
            columns = [g[first].view(np.int64), ids, tags, s[first].astype(np.int32), length.astype(np.int32)]
            gone = [pa.nulls(len(first), t) for t in (pa.int64(), pa.int32(), pa.int32())]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *gone, hashes], names)


def _found_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated windows among rows that are sorted by anchor, document and start."""
    held: pa.Table | None = None

    def resolve(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        doc, tag, start, length = (rows.column(c).to_numpy() for c in ("doc", "tag", "start", "length"))
        windows = np.frombuffer(b"".join(rows.column("windows").to_pylist()), dtype="<u8")
        row = np.repeat(np.arange(len(doc)), length)
        at = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
        order = np.argsort(windows, kind="stable")  # equal windows have the same anchor
        source = _first_of_equals(order, np.diff(windows[order], prepend=~windows[order[:1]]) != 0)
        ids, tags = doc[row], tag[row]
        again = (ids[source] < ids) | ((ids[source] == ids) & (at[source] < at))
        source = _follow(source, again, windows, row)
        return _spans(ids[again], tags[again], at[again], ids[source[again]], tags[source[again]], at[source[again]])

    for batch in batches:
        local = batch.filter(batch.column("anchor").is_null())
        if local.num_rows:
            yield local.select(_SPAN_NAMES)
        new = pa.Table.from_batches([batch.filter(batch.column("anchor").is_valid())])
        held = new if held is None else pa.concat_tables([held, new])
        if not held.num_rows:
            continue
        anchors = held.column("anchor").to_numpy()
        cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on in the next batch
        if cut:
            yield resolve(held.slice(0, cut))
            held = held.slice(cut).combine_chunks()
        elif held.num_rows > CROWDED_RUNS and anchors[0] == np.frombuffer(held.column("windows")[0].as_py(), dtype="<i8")[0]:
            yield resolve(held)  # copies of one window: later ones need only the first
            held = held.slice(0, 1).take([0])
    if held is not None and held.num_rows:
        yield resolve(held)


def window_runs(docs: DataFrame, window: int = WINDOW_WORDS, crowded_runs: int = CROWDED_RUNS) -> DataFrame:
    """Runs of neighbouring windows of ``docs`` (doc, tag, text) by anchor, and spans that repeat text close by.

    Equal windows have the same anchor.  A phrase that very many documents share would bring all windows around it
    into one task, so windows of anchors with more than ``crowded_runs`` runs have their own hash as anchor.
    """
    anchor = min(ANCHOR_WORDS, window)
    crowded = _crowded_buckets(docs, window, anchor, crowded_runs)
    return docs.select("doc", "tag", "text").mapInArrow(lambda b: _found_locally(b, window, anchor, crowded), f"anchor BIGINT, {_SPAN}, windows BINARY")


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS, crowded_runs: int = CROWDED_RUNS) -> DataFrame:
    """Passages of ``docs`` (doc, tag, text) whose every ``window`` words also start earlier.

    The corpus is a De Bruijn graph whose edges are its windows of words.  An edge is found by its
    anchor, the k-mer of least hash in it, so neighbouring edges travel together and only once.  Edges
    that repeat earlier ones and follow each other along the same source compact into one path.  Returns
    for each path its document, the first window's start, the number of windows, and the coordinates of the
    earliest copy known.  Windows count as equal if their 64-bit hashes are; ``remove_repeats`` compares the words.
    """
    runs = window_runs(docs, window, crowded_runs)
    dealt = F.coalesce("anchor", F.xxhash64("doc", "start"))  # spans that are done go anywhere
    runs = runs.withColumn("to", dealt).repartition("to").drop("to").sortWithinPartitions("anchor", "doc", "start")
    spans = runs.mapInArrow(_found_by_anchor, _SPAN)
    path = Window.partitionBy("doc", "tag").orderBy("start", "length")
    end = F.col("start") + F.col("length")
    follows = (F.lag("source").over(path) == F.col("source")) & (F.lag("source_tag").over(path) == F.col("source_tag")) & (F.lag(end).over(path) == F.col("start")) & (
        F.lag(F.col("source_start") + F.col("length")).over(path) == F.col("source_start")
    )
    numbered = spans.withColumn("new", F.when(follows, 0).otherwise(1)).withColumn("path", F.sum("new").over(path))
    return numbered.groupBy("doc", "tag", "path").agg(
        F.min("start").alias("start"), F.sum("length").alias("length"), F.first("source").alias("source"), F.first("source_tag").alias("source_tag"),
        F.min("source_start").alias("source_start"),
    )


def _settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` staged, after which Spark's shuffle files behind it are no longer needed and go at once."""
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key, "false")
    conf.set(key, "true")
    try:
        return staged(df, name)
    finally:
        conf.set(key, before)


def _with_source_words(paths: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """``paths`` with the ``words`` that stand at their source in ``docs`` (doc, tag, text), joined by one space."""
    place = ["source", "source_tag", "source_start", "length"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                rows = []
                for doc, tag, text, ranges in zip(*(part.column(c).to_pylist() for c in ("doc", "tag")), texts(part, "text"), part.column("ranges").to_pylist(), strict=True):
                    words = text.split()
                    rows += [(doc, tag, r["source_start"], r["length"], b" ".join(words[r["source_start"] : r["source_start"] + r["length"] + window - 1])) for r in ranges]
                types = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary())
                columns = zip(*rows, strict=True) if rows else [[]] * len(types)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [*place, "words"])

    ranges = paths.groupBy(F.col("source").alias("doc"), F.col("source_tag").alias("tag")).agg(F.collect_set(F.struct("source_start", "length")).alias("ranges"))
    schema = "source BIGINT, source_tag INT, source_start INT, length BIGINT, words BINARY"
    passages = docs.select("doc", "tag", "text").join(ranges, ["doc", "tag"]).mapInArrow(cut, schema)
    # Exact repeats of a row give the same passage.  Read back, a passage with very many copies can be joined in several tasks.
    return paths.join(_settled(passages.dropDuplicates(place), "source-passages"), place)


def _equal_windows(words: list[bytes], copy: list[bytes], window: int) -> np.ndarray:
    """Which windows of ``words`` have the same words as those at the same place in ``copy``."""
    n = len(words) - window + 1
    if words == copy:
        return np.arange(n)
    differ = np.cumsum([0, *(a != b for a, b in zip(words, copy, strict=True))])
    return np.flatnonzero(differ[window:] == differ[:n])


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, crowded_runs: int = CROWDED_RUNS) -> DataFrame:
    """Columns ``row`` (all columns of ``docs``), ``kept``, ``n_words`` and ``n_removed`` for each row.

    Removes each word covered by a run of ``window`` words that also starts earlier: in a document with a
    smaller doc_id, or further up in the same one.  Words are split at ASCII white space and otherwise
    unchanged; ``kept`` has the others joined by one space.  Windows are judged on the input, so the
    first copy of a passage always stays whole.  Copies are found by hashes and removed only where their words
    equal those of the earlier passage.

    A null text has no words.  A null doc_id counts as the smallest.  Rows with the same doc_id are parts
    of one document that start at the same place: exact repeats of a row do not remove each other.
    """
    keyed = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"),
        F.pmod(F.xxhash64("text"), F.lit(1 << 31)).cast("int").alias("tag"),  # tells rows with the same doc_id apart
        F.coalesce("text", F.lit("")).alias("text"),
    )
    paths = _settled(repeated_spans(keyed, window, crowded_runs), "repeated-passages")
    spans = _with_source_words(paths, keyed, window).groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "length", "words")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                kept, n_words, n_removed = [], [], []
                for text, spans in zip(texts(part, "text"), part.column("spans").to_pylist(), strict=True):
                    words = text.split()
                    n_words.append(len(words))
                    if spans:
                        depth = np.zeros(len(words) + 1, dtype=np.int64)
                        for s in spans:
                            own = words[s["start"] : s["start"] + s["length"] + window - 1]
                            again = s["start"] + _equal_windows(own, s["words"].split(), window)
                            depth[again] += 1
                            depth[again + window] -= 1
                        words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                    kept.append(b" ".join(words))
                    n_removed.append(n_words[-1] - len(words))
                columns = [part.column("row"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["row", "kept", "n_words", "n_removed"])

    joined = keyed.drop("text").join(spans, ["doc", "tag"], "left").select("row", F.coalesce("row.text", F.lit("")).alias("text"), "spans")
    schema = f"row {docs.select(F.struct('*').alias('row')).schema['row'].dataType.simpleString()}, kept STRING, n_words BIGINT, n_removed BIGINT"
    return joined.mapInArrow(run, schema)


def document_repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of words and of removed words of every document, and the SHA-256 of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = remove_repeats(docs)
    return kept.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
