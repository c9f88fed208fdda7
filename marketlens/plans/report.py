"""Headline figures over a Parquet snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import customers, report
from marketlens.plans import model
from marketlens.plans.training import feature_rows, model_dir, saved_features, training_result
from marketlens.sources.tables import ParquetCatalog


def kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue, total orders, late rate and average review, as one row."""
    t = ParquetCatalog(spark, folder)
    return report.kpis(t["orders"], t["order_items"], t["order_reviews"], feature_rows(t))


def approx_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The KPIs with a sketch-estimated total order count."""
    t = ParquetCatalog(spark, folder)
    return report.approx_kpis(t["orders"], t["order_items"], t["order_reviews"], feature_rows(t))


def summary_facts(spark: SparkSession, folder: str) -> DataFrame:
    """KPIs, tier 1 average spend and the model figures, as one row.

    Trains the late-delivery model first (persisting it) so the figures are
    those of the saved model.
    """
    model.late_model_training(spark, folder)
    t = ParquetCatalog(spark, folder)
    features = saved_features(spark, model_dir(spark, folder))  # joined once, by the training job
    k = report.kpis(t["orders"], t["order_items"], t["order_reviews"], features)
    tiers = customers.tier_summary(
        customers.spend_tiers(customers.customer_spend(t["customers"], t["orders"], t["order_items"]))
    )
    return report.summary_facts(k, tiers, training_result(spark, model_dir(spark, folder)))
