"""Text classifiers: a bounded sample to learn from, and scores for every document."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentflow.llm.words import chunks, texts

SAMPLE_ROWS = 12_000


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept for tests: a third of them, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1 if isinstance(doc_id, str) else F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_and_score(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    fit: Callable[[list[bytes], np.ndarray], object],
    score: Callable[[object, list[bytes]], np.ndarray],
    sample_rows: int,
) -> DataFrame:
    """(row, held_out, score) for each row of ``docs`` (doc_id, text, ...); ``row`` has its columns.

    ``fit`` gets the texts and labels of at most ``sample_rows`` documents that are not held out, drawn
    by a hash of doc_id, in one task.  ``score`` gets its model and every whole text.  Without both
    labels in the sample there is no model and the score is the share of ones there, or 0.5.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
        .groupBy("doc_id").agg(F.max(label).alias("y"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, y = [], [], []
        for batch in batches:
            ids += batch.column("doc_id").to_pylist()
            found += texts(batch, "text")
            y += batch.column("y").to_pylist()
        order = sorted(range(len(y)), key=lambda i: (hash(ids[i]), found[i]))  # the same whatever the partitions
        y = np.array(y, dtype=np.float64)[order]
        model = fit([found[i] for i in order], y) if 0 < y.sum() < len(y) else float(y.mean()) if len(y) else 0.5
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], ["model"])

    fitted = sample.select("doc_id", "text", F.col("y").cast("int").alias("y")).repartition(1).mapInArrow(learn, "model BINARY").first()
    model = docs.sparkSession.sparkContext.broadcast(bytes(fitted.model) if fitted else pickle.dumps(0.5))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pickle.loads(model.value)
        for batch in batches:
            for part in chunks(batch, "text"):
                found = texts(part, "text")
                scores = np.full(len(found), known) if isinstance(known, float) else score(known, found)
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("held_out"), pa.array(scores, pa.float64())], ["row", "held_out", "score"])

    rows = docs.select(F.struct("*").alias("row"), held_out("doc_id").alias("held_out"), "text")
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, held_out BOOLEAN, score DOUBLE")
