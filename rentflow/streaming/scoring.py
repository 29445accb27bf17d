"""Scoring incoming listing upserts with a saved rent model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentflow.operators import price_model as pm
from rentflow.streaming import with_trigger
from rentflow.streaming.landing import dedupe_replays

SCORE_SCHEMA = "seq BIGINT, listing_id BIGINT, prediction DOUBLE"


def scored_upserts(events: DataFrame, model: PipelineModel, horizon: str | None = None) -> DataFrame:
    """``seq, listing_id, prediction`` for each distinct upsert that has every feature."""
    ups = dedupe_replays(events, horizon).where(F.col("op") == "upsert")
    return pm.predict(model, pm.model_rows(ups, label=None)).select("seq", "listing_id", "prediction")


def start_scoring(
    events: DataFrame, model: PipelineModel, output_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Appends a score per distinct upsert to a parquet folder, exactly once across restarts.

    The model is loaded once by the caller and travels with the query plan.
    """
    writer = scored_upserts(events, model).writeStream.format("parquet").option("path", output_dir)
    writer = writer.option("checkpointLocation", checkpoint_dir).outputMode("append")
    return with_trigger(writer, trigger).start()
