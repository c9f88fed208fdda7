"""Data-health figures: timestamp coverage, the unhealthy flag, class balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.delivery import DELIVERED, ESTIMATED
from marketlens.operators.revenue import PURCHASE

DIAGNOSTIC_COLUMNS = [
    "total_orders", "non_null_purchase_ts", "non_null_delivered", "non_null_estimated",
]


def order_diagnostics(orders: DataFrame) -> DataFrame:
    """Rows of the orders table and non-NULL counts of its three key dates.

    Repeated rows count; an empty table gives one row of zeros.
    """
    return orders.agg(
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        F.count(PURCHASE).cast("long").alias("non_null_purchase_ts"),
        F.count(DELIVERED).cast("long").alias("non_null_delivered"),
        F.count(ESTIMATED).cast("long").alias("non_null_estimated"),
    )


def has_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row, ``has_revenue``: some order with a purchase time has a line.

    Equivalent to the monthly revenue series being non-empty.
    """
    dated = orders.where(F.col(PURCHASE).isNotNull()).select("order_id").distinct()
    sold = items.select("order_id").distinct()
    return dated.join(sold, "order_id", "left_semi").agg(
        (F.count(F.lit(1)) > 0).alias("has_revenue")
    )


def health_flags(
    diagnostics: DataFrame,
    revenue_present: DataFrame,
    max_missing_estimated: float = 0.5,
    max_missing_delivered: float = 0.9,
) -> DataFrame:
    """Add missing fractions and ``unhealthy`` to a diagnostics row.

    Unhealthy when more than ``max_missing_estimated`` of the orders lack an
    estimate, more than ``max_missing_delivered`` lack a delivery date, no
    monthly revenue exists, or there are no orders. Exactly at a limit is
    healthy.
    """
    total = F.col("total_orders").cast("double")
    pct_est = F.lit(1.0) - F.try_divide(F.col("non_null_estimated").cast("double"), total)
    pct_del = F.lit(1.0) - F.try_divide(F.col("non_null_delivered").cast("double"), total)
    d = diagnostics.crossJoin(revenue_present).select(
        *DIAGNOSTIC_COLUMNS,
        F.when(total > 0, pct_est).alias("pct_missing_est"),
        F.when(total > 0, pct_del).alias("pct_missing_delivered"),
        "has_revenue",
    )
    unhealthy = (
        F.coalesce(F.col("pct_missing_est") > max_missing_estimated, F.lit(False))
        | F.coalesce(F.col("pct_missing_delivered") > max_missing_delivered, F.lit(False))
        | ~F.col("has_revenue")
        | (F.col("total_orders") == 0)
    )
    return d.select(*DIAGNOSTIC_COLUMNS, "pct_missing_est", "pct_missing_delivered",
                    unhealthy.alias("unhealthy"))


def health_check(
    orders: DataFrame,
    items: DataFrame,
    max_missing_estimated: float = 0.5,
    max_missing_delivered: float = 0.9,
) -> DataFrame:
    """Order diagnostics plus the unhealthy flag, as one row."""
    return health_flags(
        order_diagnostics(orders), has_revenue(orders, items),
        max_missing_estimated, max_missing_delivered,
    )


def label_balance(features: DataFrame) -> DataFrame:
    """Feature rows per ``is_late`` class, with the overall row count.

    The window runs over the aggregate: at most two rows.
    """
    counts = features.groupBy("is_late").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(
        "is_late", "n_rows", F.sum("n_rows").over(Window.partitionBy()).alias("total_rows")
    ).orderBy("is_late")
