"""Merkle manifest of a table of documents: a digest of everything, one per source, and a proof for every row.

The rows of a source are the leaves of a tree, in order of doc_id; the roots of these trees are the leaves of one
more tree.  Every run of sixteen neighbouring nodes hashes to their parent.  Whoever knows the root can check a
single row with its proof, the siblings on its way up, without reading any other row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentflow.llm.staging import staged
from rentflow.sources.tables import read_table

# Nodes with the same parent.
RUN = 16
# Levels of a tree within one leaf partition, which has RUN ** PART_LEVELS leaves.
PART_LEVELS = 3
PART = RUN**PART_LEVELS
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TAMPER_STEP = 5

_HEX = 64  # characters of a digest
_FIRST_ID_BITS = 33  # of monotonically_increasing_id, for the row within its partition


def row_digest(*values: Column) -> Column:
    """SHA-256 over the byte count and the bytes of each value, so that no two rows run into the same text."""
    texts = [v.cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def _numbered(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` (from 0) in ``order`` among the ``count`` rows with equal ``keys``.

    The rows are sorted in ranges, and a small table has the rows before each range, so a key may have any number.
    """
    ids = F.monotonically_increasing_id().alias("_id")
    ordered = staged(rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order).select("*", ids), "ordered-rows")
    ordered = ordered.withColumn("_part", F.shiftright("_id", _FIRST_ID_BITS))
    parts = ordered.groupBy(*keys, "_part").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*keys)
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(*keys, "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("count"))
    return ordered.join(parts, [*keys, "_part"]).withColumn("place", F.col("_id") + F.col("_shift")).drop("_id", "_part", "_shift")


def _nodes(leaves: DataFrame) -> DataFrame:
    """All nodes (tree, level, place, count, digest) over ``leaves`` (tree, place, count, digest) of any number of trees.

    ``count`` is the number of nodes of the tree on that level; the root is alone on its level.
    """
    below = leaves.select("tree", F.lit(0).alias("level"), "place", "count", "digest")
    nodes, most = below, below.agg(F.max("count")).first()[0] or 0
    while most > 1:
        run = F.array_sort(F.collect_list(F.struct("place", "digest")))
        up = [F.floor(F.col("place") / RUN).alias("place"), F.ceil(F.col("count") / RUN).alias("count")]
        parents = below.where(F.col("count") > 1).groupBy("tree", (F.col("level") + 1).alias("level"), *up)
        below = staged(parents.agg(F.sha2(F.array_join(run["digest"], ""), 256).alias("digest")), "tree-level")
        nodes, most = nodes.union(below), -(-most // RUN)
    return nodes


def _way_up(place: int, count: int) -> Iterator[tuple[int, int, int]]:
    """For each level up to the root: the first node of the run that holds ``place``, the run's size and the place in it."""
    while count > 1:
        first = place - place % RUN
        yield first, min(RUN, count - first), place - first
        place, count = place // RUN, -(-count // RUN)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(digest: str, siblings: str, way: Iterator[tuple[int, int, int]]) -> str:
    """The node that ``digest`` and its ``siblings``, level by level, hash to at the end of its ``way`` up."""
    at = 0
    for _, size, own in way:
        run = siblings[at : at + _HEX * (size - 1)]
        digest = _hash(run[: _HEX * own] + digest + run[_HEX * own :])
        at += len(run)
    return digest


def _missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coordinates of the nodes that each leaf partition cannot derive itself: those beside its way up, each once."""
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            known = [r[c] for c in ("source", "part", "source_place", "sources")]
            rows.append((*known, {"dataset": None, "source": None}, None, None))  # also partitions that miss nothing have a row
            trees = (({"dataset": False, "source": r["source"]}, PART_LEVELS, r["part"], -(-r["count"] // PART)),
                     ({"dataset": True, "source": None}, 0, r["source_place"], r["sources"]))
            for tree, lowest, place, count in trees:
                for level, (first, size, own) in enumerate(_way_up(place, count), lowest):
                    rows += [(*known, tree, level, first + i) for i in range(size) if i != own]
        tree_type = pa.struct([("dataset", pa.bool_()), ("source", pa.string())])
        types = (pa.string(), pa.int64(), pa.int64(), pa.int64(), tree_type, pa.int32(), pa.int64())
        columns = zip(*rows, strict=True) if rows else [[]] * len(types)
        names = ["source", "part", "source_place", "sources", "tree", "level", "place"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _proofs(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """The leaves of one partition with their proofs, from the nodes ``fetched`` for all of them."""
    leaves = leaves.sort_by("place")
    part, count = leaves.column("part")[0].as_py(), leaves.column("count")[0].as_py()
    source_place, sources = (fetched.column(c)[0].as_py() for c in ("source_place", "sources"))
    beside = [[], []]
    for r in fetched.select(["tree", "level", "place", "digest"]).to_pylist():
        if r["digest"] is not None:
            beside[r["tree"]["dataset"]].append((r["level"], r["place"], r["digest"]))
    in_source, in_dataset = ("".join(d for *_, d in sorted(nodes)) for nodes in beside)
    levels = [leaves.column("digest").to_pylist()]
    while len(levels) <= PART_LEVELS and count > RUN ** (len(levels) - 1):  # the interiors that all these leaves share
        levels.append([_hash("".join(levels[-1][i : i + RUN])) for i in range(0, len(levels[-1]), RUN)])
    subroot = fold(levels[-1][0], in_source, _way_up(part, -(-count // PART)))
    root = fold(subroot, in_dataset, _way_up(source_place, sources))
    proofs = [in_source + in_dataset]
    for nodes in reversed(levels[:-1]):
        runs = ((i, nodes[i - i % RUN : i], nodes[i + 1 : i - i % RUN + RUN]) for i in range(len(nodes)))
        proofs = ["".join(left) + "".join(right) + proofs[i // RUN] for i, left, right in runs]
    n = leaves.num_rows
    added = {"source_place": [source_place] * n, "sources": [sources] * n, "proof": proofs, "subroot": [subroot] * n, "root": [root] * n}
    leaves = leaves.drop_columns(["part"])
    for name, values in added.items():
        leaves = leaves.append_column(name, pa.array(values, pa.int64() if name.startswith("source") else pa.string()))
    return leaves


def membership_proofs(leaves: DataFrame) -> DataFrame:
    """``leaves`` (doc_id, source, digest, ...) with their ``proof`` and the coordinates that it needs.

    ``place`` and ``count`` tell where the leaf stands among those of its source, ``source_place`` and ``sources``
    where the source stands among all.  ``proof`` joins the siblings' digests, level by level up to ``root``, through
    ``subroot``, the root of the source.  A partition of neighbouring leaves works out once which nodes its proofs need
    and it lacks, fetches them with one join, derives the interiors below and expands every proof locally.

    A null source is a source of its own and the first.  Rows with the same doc_id stand in order of their digests; null
    ids come first.  A lone row has an empty proof.  An empty table gives no rows.
    """
    others = [c for c in leaves.columns if c not in ("source", "doc_id", "digest")]
    placed = _numbered(leaves.select("source", "doc_id", "digest", *others).withColumn("tree", _tree("source")), ["tree"], ["doc_id", "digest", *others])
    nodes = _nodes(placed)
    roots = nodes.where(F.col("count") == 1).select("tree.source", "digest").withColumn("tree", F.struct(F.lit(True).alias("dataset"), F.lit(None).cast("string").alias("source")))
    roots = _numbered(roots, ["tree"], ["source"])
    top = _nodes(roots)
    placed = placed.withColumn("part", F.floor(F.col("place") / PART))
    where = roots.select(_tree("source").alias("tree"), F.col("place").alias("source_place"), F.col("count").alias("sources"))
    parts = placed.groupBy("tree", "part", "count").agg(F.lit(1)).join(where, "tree")
    parts = parts.select("tree.source", "part", "count", "source_place", "sources")
    coordinates = parts.mapInArrow(_missing, "source STRING, part BIGINT, source_place BIGINT, sources BIGINT, tree STRUCT<dataset: BOOLEAN, source: STRING>, level INT, place BIGINT")
    above = nodes.where(F.col("level") >= PART_LEVELS).union(top).select("tree", "level", "place", "digest")
    fetched = coordinates.join(above, ["tree", "level", "place"], "left")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.drop("tree", "part").schema)
    schema += ", source_place BIGINT, sources BIGINT, proof STRING, subroot STRING, root STRING"
    return placed.drop("tree").groupBy("source", "part").cogroup(fetched.groupBy("source", "part")).applyInArrow(_proofs, schema)


def _tree(source: str) -> Column:
    return F.struct(F.lit(False).alias("dataset"), F.col(source).alias("source"))


def folded_roots(proofs: DataFrame, digest: str) -> DataFrame:
    """``proofs`` with ``folded_root`` in place of ``proof``: what column ``digest`` and the proof hash to.

    It equals the root exactly if the digest is that of the row which the proof was made for.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in (digest, "proof", "place", "count", "source_place", "sources")), strict=True)
            roots = [fold(leaf, proof, [*_way_up(i, n), *_way_up(j, m)]) for leaf, proof, i, n, j, m in rows]
            yield batch.drop_columns(["proof"]).append_column("folded_root", pa.array(roots, pa.string()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in proofs.drop("proof").schema)
    return proofs.mapInArrow(run, f"{schema}, folded_root STRING")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf, roots and proof of every document, and whether a copy passes the check in which some texts lost their capitals."""
    docs = read_table(spark, tables_dir, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string")) % TAMPER_STEP == 0
    other = row_digest(*[F.translate("text", UPPER, LOWER) if c == "text" else F.col(c) for c in LEAF_COLUMNS])
    digest = row_digest(*map(F.col, LEAF_COLUMNS))
    leaves = docs.select("doc_id", "source", digest.alias("digest"), F.when(tampered, other).alias("changed"))
    proofs = membership_proofs(leaves).withColumn("proof_sha256", F.sha2("proof", 256))
    checked = folded_roots(proofs.withColumn("shown", F.coalesce("changed", "digest")), "shown")
    return checked.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
