"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentflow.llm.staging import staged
from rentflow.sources.tables import read_table

POSITIVES, NEGATIVES = 5, 10
# Percent of a positive's score that its negatives reach, at least and at most.
LEAST_PERCENT, MOST_PERCENT = 30, 90
ANCHOR_STEP, RELABEL_STEP, LABELS = 100, 7, 10
# Vector components are counted in steps of 1 / SCALE.
SCALE = 256
# Vectors that the reference directions are chosen from, and their number.
SAMPLE_ROWS, DIRECTIONS = 4096, 16
# Neighbouring rows whose angles share one interval.
SEGMENT_ROWS = 256
# Anchors that are sent to every task at once.
ANCHOR_ROWS = 16_384

# Longer vectors could have scores that do not fit a long when taken in percent.
_LONGEST_SQUARED = 2.0**55
_EXACT = 2.0**53  # products below are exact in double precision
_ANGLE_ERROR, _SCORE_ERROR = 1e-6, 1e-9
_LOWEST = np.iinfo(np.int64).min
_SORT = ("label", "nearest", "angle", "vec_id")


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _directions(x: np.ndarray) -> np.ndarray:
    """Reference directions that lie far apart: each is the sampled vector with the largest angle to those before."""
    norms = np.linalg.norm(x, axis=1)
    x = x[norms > 0] / norms[norms > 0, None]
    if not len(x):
        return np.zeros((0, x.shape[1]))
    chosen, nearest = [x[0]], np.full(len(x), -1.0)
    for _ in range(DIRECTIONS - 1):
        nearest = np.maximum(nearest, x @ chosen[-1])
        chosen.append(x[np.argmin(nearest)])
    return np.array(chosen)


def _angles(x: np.ndarray, norms: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of each vector to each direction; that of a zero vector does not matter, as its norm bounds its scores."""
    return np.arccos(np.clip(x @ directions.T / np.where(norms > 0, norms, 1)[:, None], -1, 1))


def _score_bounds(angles: np.ndarray, norms: np.ndarray, rows_angles: np.ndarray, rows_norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor, least and greatest score that any of some rows can have.

    On the sphere, the angle between two vectors is at least the difference of their angles to a third, and at most
    their sum (or what is left of the full circle).  Times both norms, its cosine is the score.
    """
    low, high = rows_angles.min(axis=0), rows_angles.max(axis=0)
    apart = np.maximum(np.maximum(low - angles, angles - high), 0).max(axis=1, initial=0)
    least, most = angles + low, angles + high
    around = np.where(most <= np.pi, most, np.where(least >= np.pi, 2 * np.pi - least, np.pi)).min(axis=1, initial=np.pi)
    cosines = np.cos(np.minimum(around + _ANGLE_ERROR, np.pi)), np.cos(np.maximum(apart - _ANGLE_ERROR, 0))
    short, long = norms * rows_norms.min(), norms * rows_norms.max()
    slack = 1 + _SCORE_ERROR * long
    return cosines[0] * np.where(cosines[0] < 0, long, short) - slack, cosines[1] * np.where(cosines[1] < 0, short, long) + slack


class _Best:
    """The first ``k`` rows of each of some lists: higher scores first, ties by smaller id."""

    def __init__(self, lists: int, k: int):
        self.k, self.least = k, np.full(lists, _LOWEST)
        self.rows = np.zeros((3, 0), dtype=np.int64)  # list, score, id

    def add(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.stack([lists, scores, ids])], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        first = np.searchsorted(rows[0], rows[0])
        rank = np.arange(rows.shape[1]) - first
        self.rows = rows[:, rank < self.k]
        full = rows[:, rank == self.k - 1]
        self.least[full[0]] = full[1]


def _best_in_windows(rows: DataFrame, anchors: pa.Table, windows: np.ndarray, same_label: bool, k: int, directions: np.ndarray) -> DataFrame:
    """(anchor, window, score, vec_id): the best ``k`` of ``rows`` in each window of scores of each anchor.

    ``windows`` has least and greatest score by anchor and window.  Rows come in segments of neighbours, by label and by
    angle to a reference direction.  A segment is scored against those anchors only whose window its bounds overlap.
    """
    table = {c: anchors.column(c).combine_chunks() for c in ("vec_id", "label", "vector")}
    ids, labels, x = table["vec_id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"])
    norms = np.linalg.norm(x, axis=1)
    sent = rows.sparkSession.sparkContext.broadcast((ids, labels, x, norms, _angles(x, norms, directions), windows))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, x, norms, angles, windows = sent.value
        n, width = windows.shape[:2]
        best = _Best(n * width, k)
        for batch in batches:
            row_ids, row_labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
            vectors, row_angles = _matrix(batch.column("vector")), _matrix(batch.column("angles"))
            row_norms = np.linalg.norm(vectors, axis=1)
            cuts = np.union1d(np.arange(0, len(row_ids), SEGMENT_ROWS), np.flatnonzero(np.diff(row_labels)) + 1)
            for first, last in zip(cuts, [*cuts[1:], len(row_ids)], strict=True):
                low, high = _score_bounds(angles, norms, row_angles[first:last], row_norms[first:last])
                floor = np.maximum(windows[:, :, 0], best.least.reshape(n, width))
                open_ = ((low[:, None] <= windows[:, :, 1]) & (high[:, None] >= floor)).any(axis=1) & ((labels == row_labels[first]) == same_label)
                asked = np.flatnonzero(open_)
                if not len(asked):
                    continue
                exact = norms[asked].max() * row_norms[first:last].max() < _EXACT
                a, b = (v if exact else v.astype(np.int64) for v in (x[asked], vectors[first:last]))
                scores = (a @ b.T).astype(np.int64)
                for w in range(width):
                    hit = (scores >= floor[asked, w][:, None]) & (scores <= windows[asked, w, 1][:, None])
                    hit &= ids[asked][:, None] != row_ids[first:last]
                    at, row = np.nonzero(hit)
                    if len(at):
                        best.add(asked[at] * width + w, scores[at, row], row_ids[first:last][row])
        lists, scores, found = best.rows
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[lists // width], lists % width, scores, found)], ["anchor_id", "window", "score", "vec_id"])

    found = rows.select("vec_id", "label", "vector", "angles").mapInArrow(search, "anchor_id BIGINT, window BIGINT, score BIGINT, vec_id BIGINT")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _usable(df: DataFrame) -> DataFrame:
    """Rows that take part, with whole-number components, one row for each vec_id."""
    bad = lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    rows = df.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~F.exists("embedding", bad))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("embedding", F.col("label").cast("long").alias("label"))).alias("r"))
    whole = F.transform("r.embedding", lambda v: F.floor(v.cast("double") * SCALE).cast("double"))
    rows = rows.select("vec_id", "r.label", whole.alias("vector"))
    return rows.where(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v) <= _LONGEST_SQUARED)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors among ``vectors``.

    ``vectors`` has vec_id, embedding and label.  Components are rounded down to steps of 1/256, and a score is the inner
    product of two such vectors in whole steps.  The positives of an anchor are the ``positives`` rows of its label with the
    highest scores; its hard negatives for one of them are the ``negatives`` best rows of other labels that score from
    ``least_percent`` to ``most_percent`` of the positive.  Ties go to the smaller vec_id.

    Rows store their angles to some reference directions, which give cosine intervals and, times the norms, bounds for
    scores.  Only segments of rows whose bounds overlap a wanted window are scored.  The bounds are rounded outwards, so
    every result is exact.  Anchors are sent to the tasks in blocks of bounded size, each block meeting all rows.

    Rows with a null vec_id, label or vector, or with null or non-finite components take no part; nor do vectors longer
    than 2^27 steps, whose scores would not fit a long, or of an unusual number of components.  Of rows with the same vec_id
    the least vector counts.  Anchors without positives or negatives give no rows, and so does an empty table.
    """
    spark = vectors.sparkSession
    schema = "anchor_id BIGINT, positive_id BIGINT, rank INT, negative_id BIGINT, positive_score BIGINT, negative_score BIGINT"
    rows = staged(_usable(vectors), "vectors")
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if not usual or not usual.n:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == usual.n)
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vector").toArrow().column(0).combine_chunks()
    directions = _directions(_matrix(sample))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"))
            angles = _angles(x, np.linalg.norm(x, axis=1), directions)
            nearest = angles.argmin(axis=1) if angles.size else np.zeros(len(x), dtype=np.int64)
            least = angles.min(axis=1, initial=np.pi)
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * angles.shape[1])
            added = [pa.ListArray.from_arrays(offsets, pa.array(angles.ravel())), pa.array(nearest), pa.array(least)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "angles", "nearest", "angle"])

    rows = rows.mapInArrow(measured, "vec_id BIGINT, label BIGINT, vector ARRAY<DOUBLE>, angles ARRAY<DOUBLE>, nearest BIGINT, angle DOUBLE")
    rows = staged(rows.repartitionByRange(*_SORT).sortWithinPartitions(*_SORT), "measured-vectors")
    asked = staged(rows.where(is_anchor).select("vec_id", "label", "vector"), "anchors")
    n_blocks = -(-asked.count() // ANCHOR_ROWS)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(2 * n_blocks or 1))  # half full on average, so that chance fills none beyond its bound
    out = None
    for i in range(2 * n_blocks):
        anchors = asked.where(block == i).toArrow()
        if not anchors.num_rows:
            continue
        everything = np.broadcast_to(np.array([_LOWEST, np.iinfo(np.int64).max]), (anchors.num_rows, 1, 2))
        near = _best_in_windows(rows, anchors, everything, True, positives, directions).toArrow()
        anchor_at = {v: j for j, v in enumerate(anchors.column("vec_id").to_pylist())}
        windows = np.tile(np.array([1, 0]), (anchors.num_rows, positives, 1))  # holds nothing
        at, rank = np.array([anchor_at[v] for v in near.column("anchor_id").to_pylist()], dtype=np.int64), near.column("rank").to_numpy() - 1
        scores = near.column("score").to_numpy()
        windows[at, rank, 0], windows[at, rank, 1] = -(-least_percent * scores // 100), most_percent * scores // 100
        hard = _best_in_windows(rows, anchors, windows, False, negatives, directions)
        pairs = spark.createDataFrame(near.select(["anchor_id", "rank", "vec_id", "score"]).rename_columns(["anchor_id", "position", "positive_id", "positive_score"]))
        hard = hard.withColumn("position", F.col("window") + 1).join(pairs, ["anchor_id", "position"])
        columns = ["anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")]
        part = staged(hard.select(*columns), "hard-negatives")
        out = part if out is None else out.union(part)
    return spark.createDataFrame([], schema) if out is None else out


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh row has its label moved on, as noise to be mined."""
    moved = F.when(F.col("vec_id") % RELABEL_STEP == 0, (F.col("label") + 1) % LABELS).otherwise(F.col("label"))
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", moved.alias("label"))
    return hard_negatives(vectors, F.col("vec_id") % ANCHOR_STEP == 0)
