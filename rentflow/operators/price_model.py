"""Rent model: elastic-net linear regression of price on size, beds and baths (Spark ML).

The assembler and the regression form one pipeline, so a saved model scores raw listing rows in batch
and in streams alike.  Fitting is Spark's distributed L-BFGS/OWL-QN over cached training rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.operators.snapshots import hash_split

FEATURES = ("sqfeet", "beds", "baths")
LABEL = "price"
# Elastic net: penalty weight 0.3, of which 0.8 L1 and 0.2 L2, on standardised features; 10 iterations.
REG_PARAM = 0.3
ELASTIC_NET = 0.8
MAX_ITER = 10


def model_rows(rows: DataFrame, features: Sequence[str] = FEATURES, label: str | None = LABEL) -> DataFrame:
    """Rows whose features (and label, if given) are all non-null, features cast to double."""
    usable = rows
    for c in (*features, *([label] if label else [])):
        usable = usable.where(F.col(c).isNotNull())
    for c in features:
        usable = usable.withColumn(c, F.col(c).cast("double"))
    return usable


def price_pipeline(
    features: Sequence[str] = FEATURES, label: str = LABEL, max_iter: int = MAX_ITER,
    reg_param: float = REG_PARAM, elastic_net: float = ELASTIC_NET,
) -> Pipeline:
    """Unfitted pipeline: assemble ``features`` into a vector, then the elastic-net regression."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    regression = LinearRegression(
        featuresCol="features", labelCol=label, predictionCol="prediction", maxIter=max_iter,
        regParam=reg_param, elasticNetParam=elastic_net, standardization=True, fitIntercept=True,
    )
    return Pipeline(stages=[assembler, regression])


def split_rows(rows: DataFrame, key: str = "listing_id", train_below: int = 70) -> DataFrame:
    """Adds the repeatable ``split`` column (``train``/``test``) from a hash of ``key``."""
    return hash_split(rows, key, train_below)


def random_split(rows: DataFrame, train: float = 0.7, seed: int | None = None) -> DataFrame:
    """Adds ``split`` by a random draw per row (not repeatable across partitionings; prefer ``split_rows``)."""
    draw = F.rand(seed) if seed is not None else F.rand()
    return rows.withColumn("split", F.when(draw < train, "train").otherwise("test"))


def fit_price_model(train: DataFrame, **params) -> PipelineModel:
    """Fits the pipeline on training rows."""
    return price_pipeline(**params).fit(train)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``prediction``; the assembled vector is dropped."""
    return model.transform(rows).drop("features")


def evaluation(predicted: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: training and test row counts and the RMSE on test rows, in one pass."""
    is_test = F.col("split") == "test"
    sq_err = F.pow(F.col("prediction") - F.col(label), 2)
    return predicted.agg(
        F.count(F.when(~is_test, 1)).alias("n_train"),
        F.count(F.when(is_test, 1)).alias("n_test"),
        F.sqrt(F.avg(F.when(is_test, sq_err))).alias("rmse"),
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Saves the model; refuses to overwrite an existing path."""
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    """Loads a saved model."""
    return PipelineModel.load(path)
