"""Batch job: compute the dashboard marts and write each as a table.

Each run writes every mart to a new folder ``<root>/<mart>/run=<id>`` and,
only after all of them are complete, commits a manifest
``<root>/manifests/run=<id>`` naming them. Readers take the newest
committed manifest, so a rerun replaces every mart whole, and a run stopped
part-way leaves no partial mart behind: its folders are never referenced.
All marts are built from one catalog object, whose Parquet scans fixed
their file listings when opened, so they share one input snapshot.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators import customers, delivery, quality, revenue, risk
from marketlens.sources.tables import ParquetCatalog
from marketlens.workspace import job_dir, new_run_id

MART_NAMES = [
    "revenue_trend", "category_revenue", "seller_ranking", "spend_tiers",
    "review_distribution", "delivery_features", "order_diagnostics",
]

MANIFEST_SCHEMA = T.StructType([
    T.StructField("mart", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("path", T.StringType()),
])


REQUIRED = ["orders", "order_items", "order_reviews", "customers", "products", "sellers"]


def mart_builders(t: Mapping[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """How to compute each mart from a catalog (built when called)."""
    return {
        "revenue_trend": lambda: revenue.revenue_trend(t["orders"], t["order_items"]),
        "category_revenue": lambda: revenue.category_revenue(t["order_items"], t["products"]),
        "seller_ranking": lambda: revenue.seller_ranking(t["order_items"], t["products"]),
        "spend_tiers": lambda: customers.spend_tiers(
            customers.customer_spend(t["customers"], t["orders"], t["order_items"])
        ),
        "review_distribution": lambda: delivery.review_distribution(t["orders"], t["order_reviews"]),
        "delivery_features": lambda: risk.delivery_features(
            t["orders"], t["order_items"], t["sellers"], t["products"], t["customers"]
        ),
        "order_diagnostics": lambda: quality.order_diagnostics(t["orders"]),
    }


def write_marts(spark: SparkSession, t: Mapping[str, DataFrame], root: str,
                names: list[str] | None = None) -> DataFrame:
    """Write the marts of one run and commit them; return (mart, row_count)."""
    run_id = new_run_id()
    # Open all tables first: their files are listed once, so every mart sees the same input.
    t = {name: t[name] for name in REQUIRED}
    builders = mart_builders(t)
    rows = []
    for name in names or MART_NAMES:
        path = f"{root}/{name}/run={run_id}"
        builders[name]().write.mode("errorifexists").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{root}/manifests/run={run_id}")
    return manifest.select("mart", "row_count")


def committed_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed manifest: mart, row_count, path."""
    all_runs = spark.read.parquet(f"{root}/manifests")
    newest = all_runs.agg(F.max("run").alias("_newest"))
    return all_runs.join(newest, F.col("run") == F.col("_newest")).select(
        "mart", "row_count", "path"
    )


def read_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The committed version of one mart."""
    row = committed_manifest(spark, root).where(F.col("mart") == name).first()
    if row is None:
        raise KeyError(f"no committed mart {name} under {root}")
    return spark.read.parquet(row["path"])


def marts_root(spark: SparkSession, folder: str) -> str:
    return f"{job_dir(spark, 'marts', folder)}"


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the seven dashboard marts of a Parquet snapshot."""
    return write_marts(spark, ParquetCatalog(spark, folder), marts_root(spark, folder))
