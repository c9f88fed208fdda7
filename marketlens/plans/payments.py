"""Payment marts over a Parquet snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import payments as ops
from marketlens.sources.tables import ParquetCatalog


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Payments, value, value share and instalments per month and payment type."""
    t = ParquetCatalog(spark, folder)
    return ops.payment_mix(t["orders"], t["order_payments"])


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose payments differ from the value of their lines, for finance to settle."""
    t = ParquetCatalog(spark, folder)
    return ops.payment_reconciliation(t["order_items"], t["order_payments"])


# Reference SQL over the snapshot tables, used by the tests.

PAYMENT_MIX_SQL = """
WITH pairs AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS month,
         p.payment_type, CAST(p.payment_value AS DECIMAL(18,2)) AS v, p.payment_installments AS k
  FROM shop_orders o JOIN order_payments p ON o.order_id = p.order_id
  WHERE o.order_purchase_timestamp IS NOT NULL),
m AS (
  SELECT month, payment_type, CAST(COUNT(*) AS BIGINT) AS payments, SUM(v) AS value,
         SUM(CAST(k AS BIGINT)) AS ks, COUNT(k) AS nk
  FROM pairs GROUP BY 1, 2)
SELECT month, payment_type, payments, CAST(value AS DOUBLE) AS payment_value,
       ROUND(CAST(value * 10000 AS DOUBLE)
             / NULLIF(CAST(SUM(value) OVER (PARTITION BY month) * 100 AS DOUBLE), 0), 2) AS value_share_pct,
       CAST(ks AS DOUBLE) / nk AS avg_installments
FROM m ORDER BY month, payment_type
"""

PAYMENT_RECONCILIATION_SQL = """
WITH line AS (SELECT DISTINCT order_id, order_item_id, CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2)) AS v
              FROM order_items),
payment AS (SELECT DISTINCT order_id, payment_sequential, CAST(payment_value AS DECIMAL(18,2)) AS v FROM order_payments),
entry AS (SELECT order_id, v AS billed, NULL AS paid, v IS NULL AS unpriced FROM line
          UNION ALL SELECT order_id, NULL, v, FALSE FROM payment)
SELECT order_id, CAST(SUM(billed) AS DOUBLE) AS billed, CAST(SUM(paid) AS DOUBLE) AS paid,
       CAST(COALESCE(SUM(paid), 0) - COALESCE(SUM(billed), 0) AS DOUBLE) AS difference, COUNT(*) FILTER (unpriced) AS unpriced_lines
FROM entry GROUP BY order_id HAVING COALESCE(SUM(paid), 0) <> COALESCE(SUM(billed), 0)
"""
