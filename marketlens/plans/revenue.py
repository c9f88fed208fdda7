"""Revenue, category and seller marts over a Parquet snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import revenue as ops
from marketlens.sources.tables import ParquetCatalog


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and distinct order count per purchase month."""
    t = ParquetCatalog(spark, folder)
    return ops.monthly_revenue(t["orders"], t["order_items"])


def approx_monthly_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue with a sketch-estimated distinct order count."""
    t = ParquetCatalog(spark, folder)
    return ops.approx_monthly_orders(t["orders"], t["order_items"])


def running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue with the cumulative total in month order."""
    t = ParquetCatalog(spark, folder)
    return ops.running_revenue(ops.monthly_revenue(t["orders"], t["order_items"]))


def revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue with month-over-month growth, withheld for thin months."""
    t = ParquetCatalog(spark, folder)
    monthly = ops.monthly_revenue(t["orders"], t["order_items"])
    return ops.revenue_growth(monthly)


def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The headline series: YYYY-MM month, revenue, orders, running total, growth."""
    t = ParquetCatalog(spark, folder)
    return ops.revenue_trend(t["orders"], t["order_items"])


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Line value per product category, highest first; unknown category kept."""
    t = ParquetCatalog(spark, folder)
    return ops.category_revenue(t["order_items"], t["products"])


def category_revenue_english(spark: SparkSession, folder: str) -> DataFrame:
    """Category revenue with the English category names."""
    t = ParquetCatalog(spark, folder)
    return ops.category_revenue_english(
        t["order_items"], t["products"], t["product_category_name_translation"]
    )


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The ten named categories with the highest revenue."""
    t = ParquetCatalog(spark, folder)
    return ops.top_categories(ops.category_revenue(t["order_items"], t["products"]))


def seller_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every seller ranked inside each category by line value."""
    t = ParquetCatalog(spark, folder)
    return ops.seller_ranking(t["order_items"], t["products"])


def top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten ranked sellers of every named category, with labels."""
    t = ParquetCatalog(spark, folder)
    return ops.top_sellers(ops.leading_sellers(ops.seller_category_revenue(t["order_items"], t["products"])))


def category_list(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted named categories that have sales."""
    t = ParquetCatalog(spark, folder)
    return ops.category_list(t["order_items"], t["products"])


def seller_ranking_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every seller ranked within each seller state and category, for regional reviews."""
    t = ParquetCatalog(spark, folder)
    return ops.seller_ranking_by_state(t["order_items"], t["products"], t["sellers"])


# Reference SQL over the snapshot tables (registered under their file
# names), used by the tests to check the plans above. Money is summed as
# DECIMAL(18,2) so the totals are exact.

_LINE_VALUE = "CAST(i.price AS DECIMAL(18,2)) + CAST(i.freight_value AS DECIMAL(18,2))"

CATEGORY_REVENUE_SQL = f"""
SELECT p.product_category_name, CAST(SUM({_LINE_VALUE}) AS DOUBLE) AS revenue
FROM order_items i JOIN products p ON i.product_id = p.product_id
GROUP BY 1 ORDER BY revenue DESC NULLS LAST
"""

CATEGORY_REVENUE_ENGLISH_SQL = f"""
SELECT c.product_category_name, n.product_category_name_english, c.revenue
FROM ({CATEGORY_REVENUE_SQL}) c
LEFT JOIN category_names n ON c.product_category_name = n.product_category_name
ORDER BY c.revenue DESC NULLS LAST
"""

TOP_CATEGORIES_SQL = f"""
SELECT * FROM ({CATEGORY_REVENUE_SQL}) c
WHERE product_category_name IS NOT NULL
ORDER BY revenue DESC NULLS LAST, product_category_name LIMIT 10
"""

SELLER_RANKING_SQL = f"""
WITH t AS (
  SELECT p.product_category_name, i.seller_id, CAST(SUM({_LINE_VALUE}) AS DOUBLE) AS total_revenue
  FROM order_items i JOIN products p ON i.product_id = p.product_id
  GROUP BY 1, 2)
SELECT product_category_name, seller_id, total_revenue,
       CAST(RANK() OVER (PARTITION BY product_category_name ORDER BY total_revenue DESC NULLS LAST) AS BIGINT) AS seller_rank
FROM t
"""

TOP_SELLERS_SQL = f"""
WITH r AS ({SELLER_RANKING_SQL}),
n AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_category_name ORDER BY seller_rank, seller_id) AS rn
      FROM r WHERE product_category_name IS NOT NULL)
SELECT product_category_name, seller_id, total_revenue, seller_rank,
       '#' || CAST(seller_rank AS VARCHAR) || ' ' || substr(seller_id, 1, 8) AS label
FROM n WHERE rn <= 10
"""

CATEGORY_LIST_SQL = """
SELECT DISTINCT p.product_category_name
FROM order_items i JOIN products p ON i.product_id = p.product_id
WHERE p.product_category_name IS NOT NULL
ORDER BY 1
"""

SELLER_RANKING_BY_STATE_SQL = """
WITH s AS (SELECT upper(trim(seller_state)) AS seller_state, product_category_name, seller_id,
                  SUM(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS v
           FROM order_items JOIN products USING (product_id) JOIN sellers USING (seller_id) GROUP BY ALL)
SELECT seller_state, product_category_name,
       CAST(SUM(v) OVER (PARTITION BY seller_state, product_category_name) AS DOUBLE) AS category_revenue,
       seller_id, CAST(v AS DOUBLE) AS total_revenue,
       RANK() OVER (PARTITION BY seller_state, product_category_name ORDER BY v DESC NULLS LAST) AS seller_rank
FROM s
"""
