"""Rent model: quality against an ordinary least-squares fit, save/reload, batch and stream scoring."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rentflow.operators import price_model as pm
from rentflow.plans import live_reports, model_reports
from tests.conftest import data_dir


def ols(train):
    x = np.column_stack([np.ones(len(train)), train[["sqfeet", "beds", "baths"]].to_numpy(float)])
    coef, *_ = np.linalg.lstsq(x, train["price"].to_numpy(float), rcond=None)
    return lambda df: np.column_stack([np.ones(len(df)), df[["sqfeet", "beds", "baths"]].to_numpy(float)]) @ coef


def rmse(pred, actual):
    return float(np.sqrt(np.mean((np.asarray(pred) - np.asarray(actual)) ** 2)))


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    tables = data_dir("sf0.01")
    path = str(tmp_path_factory.mktemp("model") / "rent-model")
    result = model_reports.train_price_regression(spark, tables, model_path=path).first()
    data = model_reports.training_data(spark, tables).toPandas()
    return tables, path, result, data


def test_training_beats_the_quality_bar(trained):
    _, _, result, data = trained
    train, test = data[data.split == "train"], data[data.split == "test"]
    assert (result["n_train"], result["n_test"]) == (len(train), len(test))
    assert result["rmse"] <= 1.10 * rmse(ols(train)(test), test["price"])


def test_saved_model_is_never_overwritten_and_reloads_identically(spark, trained):
    tables, path, _, _ = trained
    data = model_reports.training_data(spark, tables)
    with pytest.raises(Exception):
        model_reports.train_model(spark, tables, path)
    first = pm.predict(pm.load_model(path), data).select("listing_id", "prediction").orderBy("listing_id").collect()
    again = pm.predict(pm.load_model(path), data).select("listing_id", "prediction").orderBy("listing_id").collect()
    assert first == again


def test_scoring_current_listings_meets_the_bar(spark, trained):
    tables, path, _, data = trained
    scored = model_reports.score_current_listings(spark, tables, path).toPandas()
    current = spark.read.parquet(os.path.join(tables, "listing_events.parquet"))
    from rentflow.operators.change_feed import current_listings

    cur = pm.model_rows(current_listings(current), label=None).toPandas()
    merged = cur.merge(scored, on="listing_id")
    assert len(merged) == len(cur) == len(scored)
    priced = merged[merged.price.notna()]
    baseline = ols(data[data.split == "train"])(priced)
    assert rmse(priced.prediction, priced.price) <= 1.10 * rmse(baseline, priced.price)
    assert np.allclose(priced.gap, priced.price - priced.prediction)


def test_stream_scores_each_upsert_once_like_batch(spark, trained):
    tables, path, _, _ = trained
    streamed = live_reports.stream_score_listing_events(spark, tables, path)
    events = spark.read.parquet(os.path.join(tables, "listing_events.parquet")).distinct()
    ups = pm.model_rows(events.where(F.col("op") == "upsert"), label=None)
    batch = pm.predict(pm.load_model(path), ups).select("seq", "listing_id", "prediction")
    assert streamed.count() == streamed.select("seq").distinct().count() == batch.count()
    diff = streamed.join(batch.withColumnRenamed("prediction", "p"), ["seq", "listing_id"]).where(F.abs(F.col("p") - F.col("prediction")) > 1e-6)
    assert diff.count() == 0


def test_training_from_a_header_csv(spark, tmp_path):
    rng = np.random.default_rng(5)
    n = 400
    sq = rng.integers(300, 3000, n)
    beds = rng.integers(0, 5, n)
    baths = rng.integers(1, 4, n) / 1.0
    price = 400 + 0.9 * sq + 120 * beds + 80 * baths + rng.normal(0, 50, n)
    frame = pd.DataFrame({"listing_id": np.arange(7_000_000_000, 7_000_000_000 + n), "sqfeet": sq, "beds": beds, "baths": baths, "price": price})
    path = tmp_path / "train.csv"
    frame.to_csv(path, index=False)
    result = model_reports.train_from_csv(spark, str(path), str(tmp_path / "m")).first()
    assert result["n_train"] + result["n_test"] == n
    assert result["rmse"] < 80


def test_stream_scoring_restart_scores_nothing_twice(spark, trained, tmp_path):
    from rentflow.sources import stream_table
    from rentflow.streaming import DRAIN_TRIGGER, scoring
    from tests.staging import stage

    tables, path, _, _ = trained
    model = pm.load_model(path)
    staged = str(tmp_path / "in")
    out, ckpt = str(tmp_path / "scores"), str(tmp_path / "ckpt")
    for first, last in ((0, 2), (2, 4)):
        stage(tables, "listing_events", staged, 4, first, last)
        query = scoring.start_scoring(stream_table(spark, staged, "listing_events", max_files_per_trigger=1), model, out, ckpt, DRAIN_TRIGGER)
        query.awaitTermination()
    scored = spark.read.parquet(out)
    events = spark.read.parquet(os.path.join(tables, "listing_events.parquet")).distinct()
    expected = pm.model_rows(events.where(F.col("op") == "upsert"), label=None).count()
    assert scored.count() == scored.select("seq").distinct().count() == expected


def test_random_split_covers_every_row(spark, trained):
    _, _, _, data = trained
    df = spark.createDataFrame(data[["listing_id", "price"]])
    counts = {r["split"]: r["count"] for r in pm.random_split(df, 0.7, seed=3).groupBy("split").count().collect()}
    assert sum(counts.values()) == len(data) and counts["train"] > counts["test"]


def test_load_or_train_trains_once_then_loads(spark, tmp_path):
    tables = data_dir("sf0.01")
    path = str(tmp_path / "model")
    first = model_reports.load_or_train(spark, tables, path)
    again = model_reports.load_or_train(spark, tables, path)  # saving again would refuse the existing path
    assert first.stages[-1].coefficients == again.stages[-1].coefficients
