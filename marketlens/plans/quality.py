"""Data-health reports over a Parquet snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import quality as ops
from marketlens.plans.training import feature_rows
from marketlens.sources.tables import ParquetCatalog


def order_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the orders table and non-NULL counts of its key dates."""
    return ops.order_diagnostics(ParquetCatalog(spark, folder)["orders"])


def health_check(spark: SparkSession, folder: str) -> DataFrame:
    """Order diagnostics with missing-date fractions and the unhealthy flag."""
    t = ParquetCatalog(spark, folder)
    return ops.health_check(t["orders"], t["order_items"])


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Model feature rows per late/on-time class, with the total."""
    return ops.label_balance(feature_rows(ParquetCatalog(spark, folder)))


# Reference SQL over the snapshot tables, used by the tests.

ORDER_DIAGNOSTICS_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total_orders,
       CAST(COUNT(order_purchase_timestamp) AS BIGINT) AS non_null_purchase_ts,
       CAST(COUNT(order_delivered_customer_date) AS BIGINT) AS non_null_delivered,
       CAST(COUNT(order_estimated_delivery_date) AS BIGINT) AS non_null_estimated
FROM shop_orders
"""

HEALTH_CHECK_SQL = f"""
WITH d AS ({ORDER_DIAGNOSTICS_SQL}),
r AS (SELECT COUNT(*) AS n FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
      WHERE o.order_purchase_timestamp IS NOT NULL),
p AS (SELECT d.*,
             CASE WHEN total_orders > 0 THEN 1 - non_null_estimated / total_orders END AS pct_missing_est,
             CASE WHEN total_orders > 0 THEN 1 - non_null_delivered / total_orders END AS pct_missing_delivered
      FROM d)
SELECT p.*,
       (COALESCE(pct_missing_est > 0.5, FALSE) OR COALESCE(pct_missing_delivered > 0.9, FALSE)
        OR r.n = 0 OR total_orders = 0) AS unhealthy
FROM p, r
"""
