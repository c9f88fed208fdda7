"""Late-delivery model steps over a Parquet snapshot folder.

The lazy steps (features, imputation, readiness, split, scaling, baseline)
are plain DataFrame plans. Fitting, scoring and evaluation go through the
training job in ``plans.training``, which persists the model and scaler in
the shared workspace; scoring reads them back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import risk
from marketlens.plans import training
from marketlens.sources.tables import ParquetCatalog


def delivery_features(spark: SparkSession, folder: str) -> DataFrame:
    """Line-level late-delivery features of assessable orders."""
    t = ParquetCatalog(spark, folder)
    return risk.delivery_features(
        t["orders"], t["order_items"], t["sellers"], t["products"], t["customers"]
    )


def impute_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature rows with every feature a number, missing values 0."""
    return training.feature_rows(ParquetCatalog(spark, folder))


def training_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the model may be trained, and whether to stratify."""
    return risk.training_readiness(training.feature_rows(ParquetCatalog(spark, folder)))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """The feature rows with a seeded, stratified train/test mark."""
    return risk.stratified_split(training.feature_rows(ParquetCatalog(spark, folder)))


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Split feature rows z-scored with training statistics."""
    return risk.standardize_features(stratified_split(spark, folder))


def majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy of always predicting the training majority."""
    return risk.planned_baseline(training.feature_rows(ParquetCatalog(spark, folder)))


def late_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole training job on a snapshot and return its result row."""
    features = training.feature_rows(ParquetCatalog(spark, folder))
    out = training.model_dir(spark, folder)
    return training.train_late_model(spark, features, out, input_id=training.input_identity(spark, folder))


def trained_model_dir(spark: SparkSession, folder: str) -> str:
    """Job folder whose newest committed run was trained on the snapshot as it is now.

    Trains only if there is no such run: none was committed, or the files changed since.
    """
    out = training.model_dir(spark, folder)
    if training.committed_input(spark, out) != training.input_identity(spark, folder):
        late_model_training(spark, folder)
    return out


def fit_late_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train, persist, and return the saved (feature, coefficient) rows.

    Empty when training was refused or the train split held one class.
    """
    late_model_training(spark, folder)
    out = training.model_dir(spark, folder)
    status = training.training_result(spark, out).first()["status"]
    if status != risk.OK:
        return spark.createDataFrame([], training.COEFFICIENT_SCHEMA)
    _, coefs = training.saved_model(spark, out)
    ordered = [(name, coefs[name]) for name in risk.FEATURES + ["intercept"]]
    return spark.createDataFrame(ordered, training.COEFFICIENT_SCHEMA).coalesce(1)


def predict_late(spark: SparkSession, folder: str) -> DataFrame:
    """Score both splits with the saved scaler and model."""
    out = trained_model_dir(spark, folder)
    if training.training_result(spark, out).first()["status"] != risk.OK:
        return spark.createDataFrame([], "order_id string, order_item_id int, product_id string, "
                                     "seller_id string, split string, is_late int, "
                                     "probability double, prediction int")
    stats, coefs = training.saved_model(spark, out)
    split = training.saved_split(spark, out)
    scaled = risk.apply_scaler(split, stats)
    return risk.predict_late(
        scaled, coefs, keep=risk.IDS + ["split", risk.LABEL, "probability", "prediction"]
    )


def model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, late recall, baseline and late rate of the saved model."""
    out = trained_model_dir(spark, folder)
    return training.training_result(spark, out).select(
        "accuracy", "recall_late", "baseline_accuracy", "late_rate"
    )


SCORE_COLUMNS = ("order_id string, order_item_id int, product_id string, seller_id string, "
                 "probability double, prediction int")


def model_trained(spark: SparkSession, out: str) -> bool:
    return training.training_result(spark, out).first()["status"] == risk.OK


def score_checkout_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Late-risk scores of undelivered order lines, from the saved model.

    Empty when the training job refused to fit a model.
    """
    t = ParquetCatalog(spark, folder)
    out = trained_model_dir(spark, folder)
    if not model_trained(spark, out):
        return spark.createDataFrame([], SCORE_COLUMNS)
    stats, coefs = training.saved_model(spark, out)
    pending = risk.pending_features(
        t["orders"], t["order_items"], t["sellers"], t["products"], t["customers"]
    )
    return training.score_rows(pending, stats, coefs)
