"""Training, evaluating and applying the rent model."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.operators import change_feed as cf
from rentflow.operators import price_model as pm
from rentflow.operators.export_listings import export_listings
from rentflow.operators.snapshots import snapshot_rows
from rentflow.plans.workspace import fresh_dir
from rentflow.sources import read_numbered_lines, read_table

TRAINING_SNAPSHOT = "2025-06-30"


def training_data(spark: SparkSession, tables_dir: str, snapshot_date: str = TRAINING_SNAPSHOT) -> DataFrame:
    """Snapshot listings with price and all features, split train/test by a hash of the id."""
    rows = snapshot_rows(read_table(spark, tables_dir, "listing_snapshots"), snapshot_date, [pm.LABEL, *pm.FEATURES])
    return pm.split_rows(pm.model_rows(rows))


def train_model(spark: SparkSession, tables_dir: str, model_path: str, snapshot_date: str = TRAINING_SNAPSHOT) -> DataFrame:
    """Fits the model on the training split, saves it to ``model_path`` (never overwriting) and
    returns every row of the data with its prediction."""
    data = training_data(spark, tables_dir, snapshot_date)
    model = pm.fit_price_model(data.where(F.col("split") == "train"))
    pm.save_model(model, model_path)
    return pm.predict(model, data)


def train_price_regression(
    spark: SparkSession, tables_dir: str, snapshot_date: str = TRAINING_SNAPSHOT, model_path: str | None = None
) -> DataFrame:
    """Trains and saves the rent model; one row with train and test sizes and the test RMSE."""
    path = model_path or fresh_dir(spark, "rent-model")
    return pm.evaluation(train_model(spark, tables_dir, path, snapshot_date))


def _train_on_lines(lines: DataFrame, model_path: str) -> DataFrame:
    data = pm.split_rows(pm.model_rows(export_listings(lines)))
    model = pm.fit_price_model(data.where(F.col("split") == "train"))
    pm.save_model(model, model_path)
    return pm.evaluation(pm.predict(model, data))


def train_from_export(spark: SparkSession, input_path: str, model_path: str) -> DataFrame:
    """Job: trains the rent model on the wide export files under ``input_path`` as they are, saves it to ``model_path``
    (never overwriting) and returns the evaluation.  A listing counts once, however often it was exported."""
    return _train_on_lines(read_numbered_lines(spark, input_path), model_path)


def train_price_model_from_export(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Trains and saves the rent model from the wide export lines; one row with train and test sizes and the test RMSE."""
    lines = read_table(spark, tables_dir, "listing_lines").select("file_name", "line_no", "value")
    return _train_on_lines(lines, model_path or fresh_dir(spark, "rent-model"))


def load_or_train(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> PipelineModel:
    """The saved model at ``model_path``; trained and saved there first when absent (or when no path
    is given, into a new folder under the work root)."""
    path = model_path or fresh_dir(spark, "rent-model")
    if model_path is None or not _saved(spark, path):
        train_model(spark, tables_dir, path)
    return pm.load_model(path)


def _saved(spark: SparkSession, path: str) -> bool:
    """Whether a model has been saved at ``path`` (its metadata folder exists)."""
    try:
        spark.read.text(f"{path.rstrip('/')}/metadata")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def score_current_listings(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Predicted rent of every current listing with all features, and the gap to its asking price."""
    model = load_or_train(spark, tables_dir, model_path)
    current = pm.model_rows(cf.current_listings(read_table(spark, tables_dir, "listing_events")), label=None)
    scored = pm.predict(model, current)
    return scored.select("listing_id", "prediction", (F.col("price") - F.col("prediction")).alias("gap"))


def train_from_csv(
    spark: SparkSession,
    csv_path: str,
    model_path: str,
    features: tuple[str, ...] = pm.FEATURES,
    label: str = pm.LABEL,
    key: str = "listing_id",
) -> DataFrame:
    """Trains the model from a header CSV file with inferred types, saves it, and returns the evaluation.

    Rows are split by the same hash of ``key`` as the snapshot training data.
    """
    from rentflow.sources import read_csv_inferred

    data = pm.split_rows(pm.model_rows(read_csv_inferred(spark, csv_path), features, label), key)
    model = pm.fit_price_model(data.where(F.col("split") == "train"), features=features, label=label)
    pm.save_model(model, model_path)
    return pm.evaluation(pm.predict(model, data), label)
