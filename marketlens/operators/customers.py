"""Customer spend per person, equal-count spend tiers, returning buyers and retention offers.

A person (``customer_unique_id``) may own several customer records; spend is
summed over all of them. Tiers are numbered without a global window: see
``operators.ranking``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.money import cents, to_amount
from marketlens.operators.delivery import DELIVERED, ESTIMATED
from marketlens.operators.ranking import POSITION, TOTAL, number_rows, tile_of
from marketlens.operators.revenue import PURCHASE, order_values


def order_customers(orders: DataFrame) -> DataFrame:
    """One row per order: its customer record and how many copies it has.

    Repeated order rows are exact copies, so they share one customer.
    """
    return orders.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.count(F.lit(1)).alias("copies")
    )


def customer_spend_cents(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """customer_unique_id, spent_cents over customers, orders and lines.

    Lines are summed per order and orders per customer record before the
    record joins its person, so every join sees one row per key.
    """
    per_order = order_customers(orders).join(order_values(items), "order_id")
    per_record = per_order.groupBy("customer_id").agg(
        F.sum(F.col("value_cents") * F.col("copies")).alias("spent_cents")
    )
    people = customers.select("customer_id", "customer_unique_id")
    return (
        per_record.join(people, "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.sum("spent_cents").alias("spent_cents"))
    )


def customer_spend(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Lifetime line value per person.

    customers, orders and lines are joined inner (orders of unknown customers
    and people without lines drop out; repeated rows count again). Purchase
    time and status do not filter. Columns: customer_unique_id, total_spent.
    """
    s = customer_spend_cents(customers, orders, items)
    return s.select("customer_unique_id", to_amount(F.col("spent_cents")).alias("total_spent"))


def spend_tiers(spend: DataFrame, tiles: int = 4, ranges: int | None = None) -> DataFrame:
    """Add ``quartile``: equal-count spend tier, tier 1 spending most.

    People are ordered by total_spent descending (NULL last), ties by
    customer_unique_id, and cut by count as NTILE does: the first
    ``n mod tiles`` tiers hold one person more, and equal spenders may land
    in different tiers.
    """
    order = [F.col("total_spent").desc_nulls_last(), F.col("customer_unique_id").asc()]
    numbered = number_rows(spend, order, ranges)
    return numbered.select(
        "customer_unique_id",
        "total_spent",
        tile_of(F.col(POSITION), F.col(TOTAL), tiles).alias("quartile"),
    )


def tier_summary(tiers: DataFrame) -> DataFrame:
    """Average spend per tier, labelled ``Tier <n>``, in tier order."""
    spent = cents(F.col("total_spent"))
    return (
        tiers.groupBy("quartile")
        .agg(F.sum(spent).alias("_cents"), F.count(spent).alias("_n"))
        .select(
            "quartile",
            F.concat(F.lit("Tier "), F.col("quartile").cast("string")).alias("tier"),
            F.try_divide(to_amount(F.col("_cents")), F.col("_n").cast("double")).alias("avg_spent"),
        )
        .orderBy("quartile")
    )


def approx_spend_tiers(spend: DataFrame, tiles: int = 4, accuracy: int = 10_000) -> DataFrame:
    """Approximate spend at the cut between consecutive tiers.

    One row per cut k = 1 .. tiles-1 (only while k <= n): ``cut_spent`` is the
    spend of a person near the last place of tier k, found with one
    ``percentile_approx`` sketch instead of ordering everyone. The rank error
    is about n / ``accuracy`` places. NULL totals are ignored.
    """
    fractions = [1.0 - k / tiles for k in range(1, tiles)]
    stats = spend.where(F.col("total_spent").isNotNull()).agg(
        F.percentile_approx("total_spent", fractions, accuracy).alias("_cuts"),
        F.count(F.lit(1)).alias("_n"),
    )
    return (
        stats.select(F.posexplode("_cuts").alias("_k", "cut_spent"), "_n")
        .select((F.col("_k") + F.lit(1)).cast("long").alias("quartile"), "cut_spent", "_n")
        .where(F.col("quartile") <= F.col("_n"))
        .drop("_n")
    )


def repeat_purchase_cohorts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Of the people who first bought in a month, how many bought in each month since.

    Every order of a known customer with a purchase time is a purchase, whatever
    its status. Columns: ``cohort_month``, ``months_since`` (calendar months),
    ``cohort_size``, ``buyers`` and ``buyer_share``; months without buyers are absent.

    A person is reduced to the set of months they bought in, so neither a person with
    very many orders nor repeated rows matter, and no window over people is needed.
    """
    bought = orders.where(F.col(PURCHASE).isNotNull()).select(
        "customer_id", (F.year(PURCHASE) * 12 + F.month(PURCHASE) - 1).alias("month")
    )
    people = (
        bought.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id").agg(F.collect_set("month").alias("months"))
    )
    first = F.array_min("months")
    buyers = (
        people.select(first.alias("first"), F.explode(F.transform("months", lambda m: m - first)).alias("months_since"))
        .groupBy("first", "months_since").agg(F.count(F.lit(1)).alias("buyers"))
    )
    # One row per month; everybody bought in their first month.
    sizes = buyers.where(F.col("months_since") == 0).select("first", F.col("buyers").alias("cohort_size"))
    month = F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1))
    return buyers.join(sizes, "first").select(
        month.cast("timestamp_ntz").alias("cohort_month"), "months_since", "cohort_size", "buyers",
        (F.col("buyers") / F.col("cohort_size")).alias("buyer_share"),
    )


def retention_offers(tiers: DataFrame, customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """The people of tier 1 with what a retention offer should know about them.

    ``tiers`` comes from ``spend_tiers``. Adds to ``total_spent`` its share of everybody's
    spend, and, over the person's orders that have lines, ``order_count``, ``last_purchase``
    and ``late_orders`` (delivered after the estimate). Repeated rows change none of these.

    Only customer records of tier 1 reach the orders, and only their orders reach the
    lines, so both large tables are cut down before they are grouped.
    """
    everybody = tiers.agg(F.sum(cents(F.col("total_spent"))).alias("all_cents"))
    top = tiers.where(F.col("quartile") == 1).select("customer_unique_id", "total_spent")
    records = customers.join(top, "customer_unique_id", "left_semi").select("customer_id", "customer_unique_id")
    late = F.coalesce(F.col(DELIVERED) > F.col(ESTIMATED), F.lit(False))
    theirs = orders.select("order_id", "customer_id", PURCHASE, late.alias("late")).join(records, "customer_id")
    figures = (
        theirs.join(items.select("order_id"), "order_id", "left_semi")
        .groupBy("customer_unique_id", "order_id").agg(F.max(PURCHASE).alias(PURCHASE), F.max("late").alias("late"))
        .groupBy("customer_unique_id").agg(
            F.count(F.lit(1)).alias("order_count"), F.max(PURCHASE).alias("last_purchase"), F.count_if("late").alias("late_orders")
        )
    )
    share = F.try_divide(cents(F.col("total_spent")).cast("double"), F.col("all_cents").cast("double"))
    return top.join(figures, "customer_unique_id").crossJoin(F.broadcast(everybody)).select(
        "customer_unique_id", "total_spent", share.alias("spend_share"), "order_count", "last_purchase", "late_orders"
    )
