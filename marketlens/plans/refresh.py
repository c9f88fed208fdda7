"""Entry job: refresh the whole dashboard from a folder of CSV exports.

Steps, all written under one output root:

1. load the export folder as a typed catalog, failing with the list of
   missing required tables;
2. land every table as Parquet (``landing/run=<id>/<table>``), the one
   snapshot every later step reads;
3. write the marts (``marts``, committed by manifest);
4. write the health-check row (``health/run=<id>``);
5. train and evaluate the late-delivery model, persisting model, scaler
   statistics and metrics (``model``);
6. write and return the summary row (``summary/run=<id>``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import customers, quality, report, risk
from marketlens.plans.marts import read_mart, write_marts
from marketlens.workspace import new_run_id
from marketlens.plans.training import train_late_model
from marketlens.sources.catalog import load_catalog


def land_tables(spark: SparkSession, catalog, landing: str) -> dict[str, DataFrame]:
    """Write each loaded table as Parquet and reopen it from there."""
    landed = {}
    for name in catalog.keys():
        path = f"{landing}/{name}"
        catalog[name].write.mode("errorifexists").parquet(path)
        landed[name] = spark.read.parquet(path)
    return landed


def dashboard_refresh(spark: SparkSession, export_folder: str, out_root: str,
                      override_folder: str | None = None, vendor_prefixes=()) -> DataFrame:
    """Load, validate, build marts, check health, train, and summarise."""
    run_id = new_run_id()
    catalog = load_catalog(spark, export_folder, override_folder,
                           vendor_prefixes=vendor_prefixes, register=False)
    t = land_tables(spark, catalog, f"{out_root}/landing/run={run_id}")
    write_marts(spark, t, f"{out_root}/marts")

    health = quality.health_check(t["orders"], t["order_items"])
    health.coalesce(1).write.mode("errorifexists").parquet(f"{out_root}/health/run={run_id}")

    # The marts hold the joined rows and the ranked customers; nothing is joined or ranked again.
    features = risk.impute_features(read_mart(spark, f"{out_root}/marts", "delivery_features"))
    training = train_late_model(spark, features, f"{out_root}/model")

    kpi = report.kpis(t["orders"], t["order_items"], t["order_reviews"], features)
    tiers = customers.tier_summary(read_mart(spark, f"{out_root}/marts", "spend_tiers"))
    summary_path = f"{out_root}/summary/run={run_id}"
    report.summary_facts(kpi, tiers, training).coalesce(1).write.mode("errorifexists").parquet(summary_path)
    return spark.read.parquet(summary_path)
