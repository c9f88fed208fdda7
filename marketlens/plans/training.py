"""The late-delivery model as a job: train, evaluate, persist, score.

``train_late_model`` writes everything one run produces to a new folder
``<job folder>/run=<id>`` in the shared workspace (see
``marketlens.workspace``), and last a marker ``<job folder>/commits/run=<id>``;
readers take the newest committed run, so a run stopped part-way is never
read and nothing earlier is overwritten:

- ``features``: the imputed feature rows, written once so the five-way join
  runs a single time;
- ``split``: the feature rows with their train/test mark, written once so
  the fit, the scaler and the scores all read the same split and the plan's
  lineage stays short;
- ``scaler``: per-feature training mean and scale;
- ``model``: the fitted MLlib ``LogisticRegressionModel``;
- ``coefficients``: feature, coefficient rows;
- ``metrics``: the one-row result.

Scoring jobs read ``scaler`` and ``model`` back, so they use exactly the
saved model.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators import risk
from marketlens.sources.tables import table_path
from marketlens.workspace import job_dir, new_run_id

JOB = "late_model"

RESULT_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("recall_late", T.DoubleType()),
    T.StructField("baseline_accuracy", T.DoubleType()),
    T.StructField("late_rate", T.DoubleType()),
])

COMMIT_SCHEMA = "run_id string, input_id string"

COEFFICIENT_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
])


def feature_rows(t) -> DataFrame:
    """Imputed line-level feature rows of a table catalog."""
    f = risk.delivery_features(
        t["orders"], t["order_items"], t["sellers"], t["products"], t["customers"]
    )
    return risk.impute_features(f)


def _write(df: DataFrame, path: str) -> DataFrame:
    # Most bytes are ids in hexadecimal digits, which zstd halves.
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def train_late_model(spark: SparkSession, features: DataFrame, job_folder: str,
                     test_size: float = 0.2, seed: int = 42, min_rows: int = 10,
                     max_iter: int = 5000, tol: float = 1e-9, input_id: str = "") -> DataFrame:
    """Guard, split, scale, fit, evaluate and persist; return the result row.

    The result row holds status (``ok``, ``too_few_rows`` or
    ``single_class``, the last also when the train split ends up with one
    class), n_train, n_test, accuracy, recall_late, baseline_accuracy and
    late_rate. When training is refused the counts are 0, the figures NULL,
    and no model is saved. ``input_id`` is kept with the committed run.
    """
    run_id = new_run_id()
    out_dir = f"{job_folder}/run={run_id}"
    features = _write(features, f"{out_dir}/features")
    ready = risk.readiness_of(risk.class_counts(features), min_rows).first()
    status = ready["status"]
    result = None
    if status == risk.OK:
        split = _write(
            risk.stratified_split(features, test_size, seed, min_rows), f"{out_dir}/split"
        )
        counts = split.agg(
            F.count_if(F.col("split") == "train").alias("n_train"),
            F.count_if(F.col("split") == "test").alias("n_test"),
            F.count_if((F.col("split") == "train") & (F.col(risk.LABEL) == 1)).alias("train_late"),
        ).first()
        n_train, n_test = counts["n_train"], counts["n_test"]
        if counts["train_late"] in (0, n_train):
            status = risk.SINGLE_CLASS
        else:
            stats_df = _write(risk.scaler_stats(split), f"{out_dir}/scaler")
            stats = risk.collect_stats(stats_df)
            scaled = risk.apply_scaler(split, stats)
            train = scaled.where(F.col("split") == "train").persist()
            try:
                model = risk.fit_logistic(train, n_train, max_iter=max_iter, tol=tol)
            finally:
                train.unpersist()
            model.write().save(f"{out_dir}/model")
            coefs = risk.coefficient_rows(model)
            _write(spark.createDataFrame(coefs, COEFFICIENT_SCHEMA), f"{out_dir}/coefficients")
            scored = risk.predict_late(scaled, dict(coefs))
            metrics = risk.model_metrics(scored, risk.majority_baseline(split), split).first()
            result = (risk.OK, n_train, n_test, metrics["accuracy"], metrics["recall_late"],
                      metrics["baseline_accuracy"], metrics["late_rate"])
    if result is None:
        result = (status, 0, 0, None, None, None, None)
    metrics = _write(spark.createDataFrame([result], RESULT_SCHEMA).coalesce(1), f"{out_dir}/metrics")
    commit = spark.createDataFrame([(run_id, input_id)], COMMIT_SCHEMA).coalesce(1)
    commit.write.mode("errorifexists").parquet(f"{job_folder}/commits/run={run_id}")
    return metrics


def input_identity(spark: SparkSession, folder: str) -> str:
    """Digest of the names, sizes and change times of the files that the features come from."""
    tables = ("orders", "order_items", "sellers", "products", "customers")
    files = spark.read.format("binaryFile").load([table_path(folder, name) for name in tables])
    total = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return str(files.select("path", "length", "modificationTime").agg(total).first()[0])


def committed_input(spark: SparkSession, job_folder: str) -> str | None:
    """The input that the newest committed run was trained on; None without a run."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{job_folder}/commits")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return commits.agg(F.max_by("input_id", "run_id")).first()[0]


def committed_run(spark: SparkSession, job_folder: str) -> str:
    """Folder of the newest committed training run; raises when none."""
    newest = spark.read.parquet(f"{job_folder}/commits").agg(F.max("run_id")).first()[0]
    if newest is None:
        raise FileNotFoundError(f"no committed training run under {job_folder}")
    return f"{job_folder}/run={newest}"


def saved_model(spark: SparkSession, job_folder: str):
    """(scaler statistics, coefficients by name) of the newest committed run.

    Reads the persisted MLlib model and scaler table; raises when that run
    did not produce a model.
    """
    from pyspark.ml.classification import LogisticRegressionModel

    out_dir = committed_run(spark, job_folder)
    model = LogisticRegressionModel.load(f"{out_dir}/model")
    stats = risk.collect_stats(spark.read.parquet(f"{out_dir}/scaler"))
    coefs = dict(risk.coefficient_rows(model))
    return stats, coefs


def training_result(spark: SparkSession, job_folder: str) -> DataFrame:
    """The result row of the newest committed training run."""
    return spark.read.parquet(f"{committed_run(spark, job_folder)}/metrics")


def saved_features(spark: SparkSession, job_folder: str) -> DataFrame:
    """The imputed feature rows of the newest committed training run."""
    return spark.read.parquet(f"{committed_run(spark, job_folder)}/features")


def saved_split(spark: SparkSession, job_folder: str) -> DataFrame:
    """The split rows of the newest committed training run."""
    return spark.read.parquet(f"{committed_run(spark, job_folder)}/split")


def model_dir(spark: SparkSession, folder: str) -> str:
    return job_dir(spark, JOB, folder)


def score_rows(rows: DataFrame, stats, coefs: dict[str, float]) -> DataFrame:
    """Impute, z-score with saved statistics and score pending feature rows."""
    scaled = risk.apply_scaler(risk.impute_features(rows), stats)
    return risk.predict_late(scaled, coefs, keep=risk.IDS + ["probability", "prediction"])
