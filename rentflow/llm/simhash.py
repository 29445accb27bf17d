"""Near-duplicate groups by SimHash fingerprints, linked by a self-join over a binary trie."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.components import connected_components
from rentflow.llm.staging import staged
from rentflow.llm.words import chunks, texts
from rentflow.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
BITS = 64
HASH_SEED = 42
# Node pairs that are traversed together.
MOST_PAIRS = 1 << 20


def _shingle_hashes(text: bytes, shingle_words: int) -> list[int]:
    """XXH64 of every shingle of a text; one for all its words if they are fewer."""
    words = text.lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return []
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    k = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - k + 1].tolist()
    view, digest = memoryview(joined), xxhash.xxh64_intdigest
    return [digest(view[s:e], HASH_SEED) for s, e in zip(starts, ends[k - 1 :].tolist(), strict=True)]


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, row_key, fp): a 64-bit SimHash of each whole text of ``docs``, as a signed long.

    ``row_key`` is a hash of doc_id and text, which tells rows with the same doc_id apart.

    A bit is 1 if it is set in over half of the shingle hashes, repeats included.  Texts without words
    (null, empty, white space) get 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                hashes = [_shingle_hashes(t, shingle_words) for t in texts(part, "text")]
                fps = np.zeros(len(hashes), dtype=np.uint64)
                full = np.array([i for i, h in enumerate(hashes) if h], dtype=np.int64)
                if len(full):
                    sizes = np.array([len(hashes[i]) for i in full])
                    flat = np.fromiter((x for h in hashes for x in h), dtype=np.uint64, count=sizes.sum())
                    bits = np.unpackbits(flat.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
                    set_bits = np.add.reduceat(bits, np.cumsum(sizes) - sizes, axis=0, dtype=np.int32)
                    fps[full] = np.packbits(2 * set_bits > sizes[:, None], axis=1).view(">u8").ravel()
                columns = [part.column("doc_id").cast(pa.int64()), part.column("row_key"), pa.array(fps.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "fp"])

    return docs.select("doc_id", "text", _row_key().alias("row_key")).mapInArrow(run, "doc_id BIGINT, row_key BIGINT, fp BIGINT")


def _trie_links(codes: np.ndarray, groups: np.ndarray, depth: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of codes of one group that differ in at most ``budget`` of their last ``depth`` bits.

    ``codes`` are sorted within each run of equal ``groups``, distinct there, and agree above the last
    ``depth`` bits.  A run is the root of a binary trie whose nodes are ranges of codes.  Pairs of nodes
    are followed down together, counting differing bits; a pair over the budget is dropped with all below it.
    """
    edges = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1, append=groups[-1:] + 1))
    lo, hi = edges[:-1], edges[1:]
    lo, hi = lo[hi - lo > 1], hi[hi - lo > 1]
    stack = [(depth, lo, hi, lo, hi, np.zeros(len(lo), dtype=np.int8))]
    while stack:
        level, a0, a1, b0, b1, bits = stack.pop()
        if not len(a0):
            continue
        if not level:
            yield a0, b0
            continue
        if len(a0) > MOST_PAIRS:  # depth first from here, for bounded memory
            half = len(a0) // 2
            stack += [(level, *(x[s] for x in (a0, a1, b0, b1, bits))) for s in (slice(half), slice(half, None))]
            continue
        level -= 1
        ones = np.concatenate([[0], np.cumsum((codes >> np.uint64(level)) & np.uint64(1), dtype=np.int64)])
        a, b = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])  # where the codes with a 1 begin
        own = a0 == b0
        children = [(a0, a, b0, b, bits), (a, a1, b, b1, bits), (a0, a, b, b1, bits + 1)]
        kept = [[], [], [], [], []]
        for k, child in enumerate([*children, (a, a1, b0, b, bits + 1)]):
            c0, c1, d0, d1, n = child
            keep = (c1 > c0) & (d1 > d0) & (n <= budget)
            keep &= ~own | ((c1 - c0 > 1) if k < 2 else k == 2)  # a node with itself: its halves once, no lone code
            for into, x in zip(kept, child, strict=True):
                into.append(x[keep])
        stack.append((level, *map(np.concatenate, kept)))


def fingerprint_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the distinct fingerprints ``fp`` of ``fps`` that differ in at most ``max_bits`` bits.

    Two such fingerprints agree in one of ``max_bits + 1`` blocks of bits.  So the trie is built once for
    each block, with that block's bits on top, where no difference is allowed: those subtries are spread
    over the tasks, and each is traversed against itself.  A fingerprint has a bounded number of others
    within the distance, whatever the number of documents, and copies share one.
    """
    widths = [BITS // (max_bits + 1) + (i < BITS % (max_bits + 1)) for i in range(max_bits + 1)]
    shifts = np.cumsum([0, *widths])[:-1].tolist()
    turned = [  # rotated left, so that the block is on top
        F.struct(
            F.lit(i).alias("block"),
            (F.shiftleft("fp", s).bitwiseOR(F.shiftrightunsigned("fp", BITS - s)) if s else F.col("fp")).alias("code"),
        )
        for i, s in enumerate(shifts)
    ]
    rows = fps.select("fp").distinct().select(F.explode(F.array(*turned)).alias("r")).select("r.*")
    top = F.shiftrightunsigned("code", BITS - min(widths)).alias("top")
    rows = rows.select("block", top, "code")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(block: np.ndarray, top: np.ndarray, code: np.ndarray) -> Iterator[pa.RecordBatch]:
            groups = (block.astype(np.int64) << 32) | top
            codes = code.view(np.uint64)
            order = np.lexsort((codes, groups))
            groups, codes, block = groups[order], codes[order], block[order]
            back = np.array(shifts, dtype=np.uint64)[block]
            fp = np.where(back > 0, (codes >> back) | (codes << ((np.uint64(BITS) - back) % np.uint64(BITS))), codes).view(np.int64)
            for a, b in _trie_links(codes, groups, BITS - min(widths), max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(fp[a]), pa.array(fp[b])], ["a", "b"])

        held: list[np.ndarray] | None = None
        for batch in batches:
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            held = new if held is None else [np.concatenate(x) for x in zip(held, new, strict=True)]
            if not len(held[0]):
                continue
            last = (held[0] == held[0][-1]) & (held[1] == held[1][-1])  # its subtrie may go on in the next batch
            cut = int(np.flatnonzero(last)[0])
            if cut:
                yield from links(*(x[:cut] for x in held))
                held = [x[cut:] for x in held]
        if held is not None and len(held[0]):
            yield from links(*held)

    sorted_rows = rows.repartition("block", "top").sortWithinPartitions("block", "top")
    return sorted_rows.mapInArrow(run, "a BIGINT, b BIGINT").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, row_key, fp, root, component_id) for each row of ``docs`` (doc_id, text).

    ``root`` is the fingerprint that names the group, ``component_id`` its smallest doc_id.
    Fingerprints link at ``max_bits`` or fewer differing bits; component_id is the smallest doc_id that
    links reach from the row, itself included.  Texts without words share fingerprint 0 and link like any
    other.  Repeated rows are returned as often as they occur; a null doc_id gets a component but never
    names one, unless all of its group are null.  Other columns are ignored; an empty table gives no rows.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    first = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "first-documents")
    roots = connected_components(fingerprint_links(first, max_bits)).withColumnRenamed("node", "fp")
    joined = first.join(roots, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    named = joined.join(smallest, "root").select("fp", "root", "component_id")
    return prints.join(named, "fp").select("doc_id", "row_key", "fp", "root", "component_id")


def keep_one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """One row of ``docs`` for each of its ``groups``: the one with the smallest doc_id.

    Among rows that share this doc_id, the text with the least hash stays.  A null doc_id comes last.
    """
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("r"))
    kept = first.select(F.col("r.row_key").alias("row_key"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", _row_key().alias("row_key"))  # so that no column of docs clashes
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key", "doc_id"]).select("row.*")


def document_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
