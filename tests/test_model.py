"""Late-delivery model: guards, exact split, scaling laws and the fit.

The fit is checked against an independent Newton solver of the same
objective: 1/2 |w|^2 + sum_i c(y_i) logloss_i with balanced class weights
and a free intercept.
"""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import risk
from marketlens.plans import model as model_plans
from marketlens.plans import training


def newton_fit(x: np.ndarray, y: np.ndarray, iters: int = 100) -> np.ndarray:
    n = len(y)
    n1 = y.sum()
    c = np.where(y == 1, n / (2.0 * n1), n / (2.0 * (n - n1)))
    a = np.hstack([x, np.ones((n, 1))])
    w = np.zeros(a.shape[1])
    reg = np.eye(a.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-(a @ w)))
        grad = a.T @ (c * (p - y)) + reg @ w
        hess = (a * (c * p * (1 - p))[:, None]).T @ a + reg
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def _rows(spark, values, label):
    cols = risk.FEATURES
    data = [tuple(float(v) for v in row) + (int(y), "train") for row, y in zip(values, label)]
    return spark.createDataFrame(data, ", ".join(f"{c} double" for c in cols) + ", is_late int, split string")


def test_fit_matches_newton_on_a_small_sample(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(40, 8))
    y = (x[:, 0] + 0.5 * rng.normal(size=40) > 0.8).astype(int)
    model = risk.fit_logistic(_rows(spark, x, y), len(y))
    got = np.append(model.coefficients.toArray(), model.intercept)
    np.testing.assert_allclose(got, newton_fit(x, y), atol=1e-5)


def test_fit_matches_newton_on_snapshot(spark, medium):
    model_plans.late_model_training(spark, medium)
    out = training.model_dir(spark, medium)
    stats, coefs = training.saved_model(spark, out)
    split = training.saved_split(spark, out)
    train = risk.apply_scaler(split, stats).where(F.col("split") == "train").toPandas()
    x = train[risk.FEATURES].to_numpy()
    y = train["is_late"].to_numpy()
    want = newton_fit(x, y)
    got = np.array([coefs[c] for c in risk.FEATURES] + [coefs["intercept"]])
    np.testing.assert_allclose(got, want, atol=1e-5)
    listed = model_plans.fit_late_model(spark, medium).collect()
    assert [r["feature"] for r in listed] == risk.FEATURES + ["intercept"]


def test_predict_arithmetic_is_exact(spark):
    coefs = {c: 0.1 * (i + 1) for i, c in enumerate(risk.FEATURES)}
    coefs["intercept"] = -0.5
    df = _rows(spark, [[1, 0, 0, 0, 0, 0, 0, 0], [0, 0, 0, 0, 0, 0, 0, 10]], [0, 1])
    out = risk.predict_late(df, coefs).collect()
    assert out[0]["probability"] == pytest.approx(1 / (1 + np.exp(-(-0.5 + 0.1))))
    assert out[0]["prediction"] == 0 and out[1]["prediction"] == 1


def _labels(spark, labels):
    return spark.createDataFrame([(f"o{i}", i, float(i % 7), y) for i, y in enumerate(labels)],
                                 "order_id string, order_item_id int, freight_value double, is_late int")


@pytest.mark.parametrize("labels,status,stratify", [
    ([], "single_class", False),
    ([0] * 5, "single_class", True),
    ([0] * 7 + [1] * 2, "too_few_rows", True),
    ([0] * 8 + [1] * 2, "ok", True),
    ([0] * 9 + [1], "ok", False),
])
def test_readiness_guards(spark, labels, status, stratify):
    r = risk.training_readiness(_labels(spark, labels)).first()
    assert r["status"] == status
    assert r["can_stratify"] == stratify
    assert r["min_class_count"] == (min(labels.count(0), labels.count(1)) if 0 < sum(labels) < len(labels)
                                    else len(labels))


def test_split_counts_are_exact_and_complete(spark):
    df = _labels(spark, [1 if i % 10 == 0 else 0 for i in range(100)])
    split = risk.stratified_split(df)
    counts = {(r["split"], r["is_late"]): r["count"] for r in split.groupBy("split", "is_late").count().collect()}
    assert counts == {("test", 1): 2, ("test", 0): 18, ("train", 1): 8, ("train", 0): 72}
    assert split.select("order_id").distinct().count() == 100
    # One late row: not stratified, still ceil(0.2 n) test rows.
    one = risk.stratified_split(_labels(spark, [1] + [0] * 99))
    assert one.where(F.col("split") == "test").count() == 20
    assert one.where(F.col("is_late") == 1).first()["split"] == "train"


def test_split_repeats_under_repartitioning(spark):
    df = _labels(spark, [int(i % 3 == 0) for i in range(60)])
    a = risk.stratified_split(df).where(F.col("split") == "test").select("order_id")
    b = risk.stratified_split(df.repartition(5)).where(F.col("split") == "test").select("order_id")
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())


def test_no_split_when_refused(spark):
    assert risk.stratified_split(_labels(spark, [0] * 20)).count() == 0


def test_standardize_laws(spark, medium):
    scaled = model_plans.standardize_features(spark, medium)
    train = scaled.where(F.col("split") == "train")
    aggs = train.agg(*[F.avg(c).alias(f"m_{c}") for c in risk.FEATURES],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in risk.FEATURES]).first()
    for c in risk.FEATURES:
        assert abs(aggs[f"m_{c}"]) < 1e-9
        assert abs(aggs[f"s_{c}"] - 1.0) < 1e-9
    assert scaled.count() == model_plans.impute_features(spark, medium).count()


def test_constant_feature_scales_to_zero(spark):
    df = _labels(spark, [0, 1] * 10).withColumn("freight_value", F.lit(3.0)).withColumn(
        "split", F.lit("train"))
    z = risk.standardize_features(df, ["freight_value"])
    assert {r[0] for r in z.select("freight_value").collect()} == {0.0}


def test_imputation_turns_bad_values_into_zero(spark):
    df = spark.createDataFrame([("1.5",), (None,), ("abc",), ("NaN",)], "freight_value string")
    got = [r[0] for r in risk.impute_features(df, ["freight_value"]).collect()]
    assert got == [1.5, 0.0, 0.0, 0.0]


def test_metrics_and_baseline(spark):
    rows = [("test", 1, 1), ("test", 1, 0), ("test", 0, 0), ("train", 0, 0), ("train", 0, 1), ("train", 1, 1)]
    df = spark.createDataFrame(rows, "split string, is_late int, prediction int")
    base = risk.majority_baseline(df).first()
    assert base["majority_class"] == 0 and base["baseline_accuracy"] == pytest.approx(1 / 3)
    m = risk.model_metrics(df, risk.majority_baseline(df), df).first()
    assert m["accuracy"] == pytest.approx(2 / 3)
    assert m["recall_late"] == pytest.approx(0.5)
    assert m["late_rate"] == pytest.approx(0.5)
    no_late = df.where(F.col("is_late") == 0)
    assert risk.model_metrics(no_late, risk.majority_baseline(no_late), no_late).first()["recall_late"] == 0.0


def test_scoring_uses_saved_model(spark, medium):
    scores = model_plans.score_checkout_risk(spark, medium)
    assert scores.columns == ["order_id", "order_item_id", "product_id", "seller_id", "probability", "prediction"]
    bad = scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count()
    assert bad == 0 and scores.count() > 0


def test_split_with_a_huge_group_of_copies(spark):
    # Made-up rows: one row copied 250 times among 50 distinct rows.
    base = [(f"o{i}", i, float(i % 7), int(i % 5 == 0)) for i in range(50)]
    rows = base + [("hot", 0, 1.0, 0)] * 250
    df = spark.createDataFrame(rows, "order_id string, order_item_id int, freight_value double, is_late int")
    split = risk.stratified_split(df, chunk_rows=7)
    assert split.count() == 300
    counts = {(r["split"], r["is_late"]): r["count"] for r in split.groupBy("split", "is_late").count().collect()}
    n_test = 60
    test_late = (2 * n_test * 10 + 300) // 600
    assert counts[("test", 1)] == test_late and counts[("test", 0)] == n_test - test_late
    assert split.where(F.col("order_id") == "hot").count() == 250
    again = risk.stratified_split(df.repartition(3), chunk_rows=7)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_split_marks_rows_where_they_are(spark):
    rows = spark.range(0, 40_000, 1, 4).select(
        F.col("id").cast("string").alias("order_id"), (F.col("id") % 5 == 0).cast("int").alias("is_late"), F.spark_partition_id().alias("home")
    )
    moved = risk.stratified_split(rows).where(F.spark_partition_id() != F.col("home")).count()
    assert moved < 400


def test_lines_do_not_move_to_their_customers(spark, small):
    plan = model_plans.delivery_features(spark, small)._jdf.queryExecution().optimizedPlan().toString().split("\n")
    depth = {key: next(line.index("Join") for line in plan if "Join Inner" in line and f"({key}#" in line) for key in ("order_id", "customer_id")}
    assert depth["order_id"] < depth["customer_id"]


def test_feature_files_are_compressed_well(spark, medium):
    model_plans.model_metrics(spark, medium)
    files = training.saved_features(spark, training.model_dir(spark, medium)).inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)
