"""Headline figures: KPIs and the one-row summary behind the recommendation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.money import to_amount
from marketlens.operators.revenue import monthly_revenue_cents
from marketlens.operators.risk import OK, class_counts, readiness_of


def total_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row: revenue of all orders with a purchase time (0 when none)."""
    m = monthly_revenue_cents(orders, items)
    return m.agg(to_amount(F.coalesce(F.sum("revenue_cents"), F.lit(0))).alias("total_revenue"))


def late_rate(features: DataFrame, min_rows: int = 10) -> DataFrame:
    """One row: item-weighted mean of is_late, NULL unless training may run."""
    counts = class_counts(features)
    ready = readiness_of(counts, min_rows)
    return ready.select(
        F.when(F.col("status") == OK,
               F.col("n_late").cast("double") / F.col("n_rows").cast("double"))
        .alias("late_rate")
    )


def average_review(reviews: DataFrame) -> DataFrame:
    """One row: mean of the non-NULL review scores over all review rows."""
    score = F.col("review_score").cast("long")
    return reviews.agg(
        F.try_divide(F.sum(score).cast("double"), F.count(score).cast("double")).alias("avg_review")
    )


def kpis(orders: DataFrame, items: DataFrame, reviews: DataFrame, features: DataFrame,
         min_rows: int = 10) -> DataFrame:
    """total_revenue, total_orders, late_rate, avg_review, each over its own rows.

    Revenue counts orders with a purchase time; orders counts distinct ids in
    the whole table; the late rate is over model feature rows (line grain)
    and is withheld when the model may not be trained; the review average
    spans all reviews.
    """
    orders_n = orders.agg(F.count_distinct("order_id").cast("long").alias("total_orders"))
    return (
        total_revenue(orders, items)
        .crossJoin(orders_n)
        .crossJoin(late_rate(features, min_rows))
        .crossJoin(average_review(reviews))
    )


def approx_kpis(orders: DataFrame, items: DataFrame, reviews: DataFrame, features: DataFrame,
                min_rows: int = 10, lg_k: int = 16) -> DataFrame:
    """KPIs with the distinct order count estimated by a HyperLogLog sketch.

    The sketch (Apache DataSketches, 2^``lg_k`` buckets) is built per task
    and merged, instead of shuffling every order id; 16 gives about 0.4%
    relative error, far inside 2%, in a 32 KB sketch.
    """
    orders_n = orders.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_k)).cast("long").alias("approx_total_orders")
    )
    return (
        total_revenue(orders, items)
        .crossJoin(orders_n)
        .crossJoin(late_rate(features, min_rows))
        .crossJoin(average_review(reviews))
    )


def summary_facts(kpi_row: DataFrame, tiers_summary: DataFrame, training: DataFrame) -> DataFrame:
    """The figures behind the written recommendation, as one row.

    ``training`` is the one-row result of the training job (status,
    baseline_accuracy, recall_late); its figures are NULL unless the status
    is ``ok``. ``tier1_avg`` is NULL when there are no tiers.
    """
    tier1 = tiers_summary.agg(
        F.max(F.when(F.col("quartile") == 1, F.col("avg_spent"))).alias("tier1_avg")
    )
    ok = F.col("status") == OK
    model = training.select("status", "baseline_accuracy", "recall_late")
    return kpi_row.crossJoin(tier1).crossJoin(model).select(
        "total_revenue", "total_orders", "tier1_avg", "late_rate",
        F.when(ok, F.col("baseline_accuracy")).alias("baseline_accuracy"),
        F.when(ok, F.col("recall_late")).alias("recall_late"),
        F.col("status").alias("model_status"),
    )

