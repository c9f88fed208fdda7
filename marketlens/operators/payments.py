"""How orders were paid: the payment mix per month, and payments that do not match their order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.money import cents, line_value_cents, to_amount
from marketlens.functions.rounding import round_half_away
from marketlens.operators.revenue import order_months


def payment_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per purchase month and payment type: payments, value, share, instalments.

    Payments join orders with a purchase time inner on ``order_id`` (every
    pair counts, as for revenue). ``payment_value`` is summed exactly in
    cents; ``value_share_pct`` is the type's share of the month's payment
    value, in percent to 2 places (NULL when the month's value is 0);
    ``avg_installments`` is the mean instalment count. Both sides are
    aggregated per order before the join, so hot orders combine map-side;
    the share window spans one month's few payment types.
    """
    per_order = payments.groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(cents(F.col("payment_value"))).alias("value_cents"),
        F.sum(F.col("payment_installments").cast("long")).alias("installments"),
        F.count("payment_installments").alias("n_installments"),
    )
    joined = order_months(orders).join(per_order, "order_id")
    monthly = joined.groupBy("month", "payment_type").agg(
        F.sum(F.col("n") * F.col("copies")).alias("payments"),
        F.sum(F.col("value_cents") * F.col("copies")).alias("value_cents"),
        F.sum(F.col("installments") * F.col("copies")).alias("installments"),
        F.sum(F.col("n_installments") * F.col("copies")).alias("n_installments"),
    )
    month_total = F.sum("value_cents").over(Window.partitionBy("month"))
    return monthly.select(
        "month",
        "payment_type",
        "payments",
        to_amount(F.col("value_cents")).alias("payment_value"),
        round_half_away(
            F.try_divide(F.col("value_cents") * F.lit(100), month_total.cast("double")), 2
        ).alias("value_share_pct"),
        F.try_divide(F.col("installments").cast("double"), F.col("n_installments").cast("double"))
        .alias("avg_installments"),
    ).orderBy("month", "payment_type")


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from the value of their lines.

    ``billed`` sums price and freight over the order's lines, ``paid`` its payments;
    either is NULL without a value to add. ``difference`` is paid minus billed,
    negative when too little was paid. ``unpriced_lines`` counts lines that lack price
    or freight, which may explain it. Orders known to one side only are listed too.

    A line or payment that was exported twice counts once. Rows are dealt by order
    first, so removing copies, both sums and the join all happen in place.
    """
    lines = (
        items.select("order_id", "order_item_id", line_value_cents(F.col("price"), F.col("freight_value")).alias("cents"))
        .repartition("order_id").groupBy("order_id", "order_item_id").agg(F.max("cents").alias("cents"))
        .groupBy("order_id").agg(F.sum("cents").alias("billed"), F.count_if(F.col("cents").isNull()).alias("unpriced_lines"))
    )
    paid = (
        payments.select("order_id", "payment_sequential", cents(F.col("payment_value")).alias("cents"))
        .repartition("order_id").groupBy("order_id", "payment_sequential").agg(F.max("cents").alias("cents"))
        .groupBy("order_id").agg(F.sum("cents").alias("paid"))
    )
    zero = F.lit(0).cast("long")
    gap = F.coalesce("paid", zero) - F.coalesce("billed", zero)
    return lines.join(paid, "order_id", "full").where(gap != 0).select(
        "order_id", to_amount(F.col("billed")).alias("billed"), to_amount(F.col("paid")).alias("paid"),
        to_amount(gap).alias("difference"), F.coalesce("unpriced_lines", zero).alias("unpriced_lines"),
    )
