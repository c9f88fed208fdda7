"""Streaming marts over a Parquet snapshot folder.

Each job streams one table of the folder (every file it holds arrives as
input), reads the others whole, runs until the available input is
processed, and returns the mart it keeps. Each call works in a fresh run
folder of the shared workspace; a long-running deployment instead keeps one
``out_dir`` and restarts from its checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import model
from marketlens.plans.training import saved_model
from marketlens.sources.tables import ParquetCatalog
from marketlens.streaming import jobs
from marketlens.streaming.sources import snapshot_table_stream
from marketlens.workspace import job_dir


def _run_dir(spark: SparkSession, name: str, folder: str) -> str:
    return f"{job_dir(spark, 'streams', folder)}/{name}/run-{uuid.uuid4().hex[:12]}"


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue and distinct orders, kept current as order lines arrive."""
    t, out = ParquetCatalog(spark, folder), _run_dir(spark, "monthly_revenue", folder)
    lines = snapshot_table_stream(spark, folder, "order_items")
    _finish(jobs.start_monthly_revenue(spark, lines, t["orders"], out))
    return jobs.current_monthly_revenue(spark, out)


def stream_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The headline trend, republished whole after each batch of order lines."""
    t, out = ParquetCatalog(spark, folder), _run_dir(spark, "revenue_trend", folder)
    lines = snapshot_table_stream(spark, folder, "order_items")
    _finish(jobs.start_revenue_trend(spark, lines, t["orders"], out))
    return jobs.current_revenue_trend(spark, out)


def stream_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category, kept current as order lines arrive."""
    t, out = ParquetCatalog(spark, folder), _run_dir(spark, "category_revenue", folder)
    lines = snapshot_table_stream(spark, folder, "order_items")
    _finish(jobs.start_category_revenue(spark, lines, t["products"], out))
    return jobs.current_category_revenue(spark, out)


def stream_seller_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Seller ranks per category; changed categories are re-ranked whole."""
    t, out = ParquetCatalog(spark, folder), _run_dir(spark, "seller_ranking", folder)
    lines = snapshot_table_stream(spark, folder, "order_items")
    _finish(jobs.start_seller_ranking(spark, lines, t["products"], out))
    return jobs.current_seller_ranking(spark, out)


def stream_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime spend per person, kept current as order lines arrive."""
    t, out = ParquetCatalog(spark, folder), _run_dir(spark, "customer_spend", folder)
    lines = snapshot_table_stream(spark, folder, "order_items")
    _finish(jobs.start_customer_spend(spark, lines, t["orders"], t["customers"], out))
    return jobs.current_customer_spend(spark, out)


def stream_review_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per delivery status and score, as reviews arrive."""
    t, out = ParquetCatalog(spark, folder), _run_dir(spark, "review_distribution", folder)
    reviews = snapshot_table_stream(spark, folder, "order_reviews")
    _finish(jobs.start_review_distribution(spark, reviews, t["orders"], out))
    return jobs.current_review_distribution(spark, out)


def stream_order_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Order row and non-NULL date counts, as the orders export arrives."""
    out = _run_dir(spark, "order_diagnostics", folder)
    orders = snapshot_table_stream(spark, folder, "orders")
    _finish(jobs.start_order_diagnostics(spark, orders, out))
    return jobs.current_order_diagnostics(spark, out)


def stream_health_check(spark: SparkSession, folder: str) -> DataFrame:
    """The unhealthy flag, kept current as the orders export arrives."""
    t, out = ParquetCatalog(spark, folder), _run_dir(spark, "health_check", folder)
    orders = snapshot_table_stream(spark, folder, "orders")
    _finish(jobs.start_order_diagnostics(spark, orders, out, items=t["order_items"]))
    return jobs.current_health_check(spark, out)


def stream_late_risk_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score streamed undelivered orders with the model the training job saved."""
    t, out = ParquetCatalog(spark, folder), _run_dir(spark, "late_risk_scoring", folder)
    trained = model.trained_model_dir(spark, folder)
    if not model.model_trained(spark, trained):
        return spark.createDataFrame([], model.SCORE_COLUMNS)
    stats, coefs = saved_model(spark, trained)
    orders = snapshot_table_stream(spark, folder, "orders")
    _finish(jobs.start_late_risk_scoring(
        spark, orders, t["order_items"], t["sellers"], t["products"], t["customers"],
        stats, coefs, out,
    ))
    return jobs.current_late_risk_scores(spark, out)
