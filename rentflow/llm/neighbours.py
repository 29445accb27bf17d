"""Approximate nearest neighbours by inner product: multi-index hashing of learned binary codes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentflow.llm.staging import staged
from rentflow.sources.tables import read_table

NEIGHBOURS = 20
QUERY_STEP = 20
# Vectors that the codes are learned from.
SAMPLE_ROWS = 8_000
ROTATIONS = 2
# Share of true neighbours in the sample that the search radius covers.
COVERED = 0.98
BLOCK_ROWS, BLOCK_QUERIES = 8192, 2048
# Relative error of a matrix product, generously.
ROUNDING = 1e-9

_BITS_SET = np.bitwise_count(np.arange(256, dtype=np.uint8))
_NEAR = _BITS_SET[np.arange(256)[:, None] ^ np.arange(256)]  # distance between any two bytes


def _codes(model: dict, x: np.ndarray) -> np.ndarray:
    """Binary codes as rows of bytes: the signs of the rotated vectors."""
    return np.packbits((x - model["mean"]) @ model["rotation"] > 0, axis=1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hamming distances between two sets of codes."""
    out = np.zeros((len(a), len(b)), dtype=np.uint16)
    for i in range(a.shape[1]):
        out += _NEAR[a[:, i]][:, b[:, i]]
    return out


def _learn(x: np.ndarray, k: int) -> dict:
    """Rotations under which signs lose least, and the radius that holds nearly all true neighbours in the sample."""
    rng, mean = np.random.default_rng(1), x.mean(axis=0)
    rotations = []
    for _ in range(ROTATIONS):
        r = np.linalg.qr(rng.normal(size=(x.shape[1],) * 2))[0]
        for _ in range(20):
            u, _, vt = np.linalg.svd((x - mean).T @ np.where((x - mean) @ r > 0, 1.0, -1.0))
            r = u @ vt
        rotations.append(r)
    model = {"mean": mean, "rotation": np.concatenate(rotations, axis=1)}
    some = x[:256]
    scores = some @ x.T
    scores[np.arange(len(some)), np.arange(len(some))] = -np.inf
    best = np.argsort(-scores, axis=1)[:, : min(k, len(x) - 1)]
    codes = _codes(model, x)
    apart = np.take_along_axis(_distances(codes[: len(some)], codes), best, axis=1)
    return model | {"radius": int(np.quantile(apart, COVERED)) if apart.size else 0}


def _probe(codes: np.ndarray, queries: np.ndarray, radius: int) -> np.ndarray:
    """Which codes can lie within ``radius`` of each query, by an index for each byte of the codes.

    By the pigeonhole principle, a code within the radius is close to the query in at least one byte.
    """
    n = codes.shape[1]
    least, more = divmod(radius, n)
    found = np.zeros((len(queries), len(codes)), dtype=bool)
    for i in range(n):
        within = _NEAR <= (least if i <= more else least - 1)
        found |= within[queries[:, i]][:, codes[:, i]]
    return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` with largest inner product for each of ``queries``.

    Both have vec_id and embedding.  Vectors become binary codes under rotations learned from a sample; codes
    within a learned Hamming radius of the query's are found through indexes of their bytes and ranked by their
    original vectors in double precision.  A query that finds fewer than ``k`` is compared with all vectors.  Blocks
    of queries meet blocks of vectors, so no task holds more than one of each.

    Ranks start at 1, ties go to the smaller vec_id, and a query is not its own neighbour.  Vectors that are
    null, zero, of an unusual length, or hold null or non-finite numbers take no part, nor do rows without
    vec_id.  Of rows with the same vec_id the least vector counts.  Empty tables give no rows.
    """
    bad = lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    right = ~F.exists("embedding", bad) & F.exists("embedding", lambda v: v != 0)
    clean = lambda df: df.where(F.col("vec_id").isNotNull() & right).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    rows = staged(clean(vectors), "vectors")
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    if not lengths:
        return rows.sparkSession.createDataFrame([], "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE")
    rows, asked = (df.where(F.size("embedding") == lengths.n) for df in (rows, clean(queries)))
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("embedding").toArrow().column(0)
    model = _learn(np.array(sample.to_pylist(), dtype=np.float64), k)

    def search(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id").combine_chunks()
        own = group.column("is_query").to_numpy()
        ids = group.column("vec_id").to_numpy()
        x = group.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
        query_ids, q, ids, x = ids[own], x[own], ids[~own], x[~own]
        out = [[], [], []]
        query_codes, codes = _codes(model, q), _codes(model, x)
        for first in range(0, len(q), 256):
            some = slice(first, first + 256)
            close = _probe(codes, query_codes[some], model["radius"])
            close &= _distances(query_codes[some], codes) <= model["radius"]
            for query_id, vector, near in zip(query_ids[some], q[some], close, strict=True):
                near = near & (ids != query_id)
                at = np.flatnonzero(near if near.sum() >= k else ids != query_id)
                if len(at) > k:
                    rough = x[at] @ vector
                    at = at[rough >= np.partition(rough, -k)[-k] - ROUNDING * (1 + np.abs(rough).max())]
                scores = (x[at] * vector).sum(axis=1)  # unlike a matrix product, the same for equal vectors wherever they stand
                best = np.lexsort((ids[at], -scores))[:k]
                for column, values in zip(out, (np.full(len(best), query_id), ids[at[best]], scores[best]), strict=True):
                    column.append(values)
        types = (pa.int64(), pa.int64(), pa.float64())
        arrays = [pa.array(np.concatenate(c) if c else [], t) for c, t in zip(out, types, strict=True)]
        return pa.table(arrays, names=["query_id", "vec_id", "score"])

    n_blocks, n_asked = -(-rows.count() // BLOCK_ROWS), -(-asked.count() // BLOCK_QUERIES)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(max(n, 1)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    columns = ["vec_id", "embedding"]
    blocks = rows.select(*columns, F.lit(False).alias("is_query"), block(n_blocks).cast("int").alias("rows"), every(n_asked).alias("queries")).union(
        asked.select(*columns, F.lit(True).alias("is_query"), every(n_blocks).alias("rows"), block(n_asked).cast("int").alias("queries"))
    )
    found = blocks.groupBy("rows", "queries").applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors for each whose vec_id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
