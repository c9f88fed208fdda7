"""Streaming marts: each job reads one table as a stream, joins the others
as static lookup tables, and keeps its mart current.

Every job checkpoints its progress and state under ``<out_dir>/checkpoint``.
Aggregating jobs write changed keys to a ``ChangeLog`` (see ``sinks``) in
update mode, so a late row simply updates the group it belongs to, however
old. Exact distinct counts keep one state entry per order in the state store
(partitioned across executors; use the RocksDB provider for large state).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.money import line_value_cents, to_amount
from marketlens.operators import customers as customer_ops
from marketlens.operators import quality as quality_ops
from marketlens.operators import revenue as revenue_ops
from marketlens.operators import risk
from marketlens.operators.delivery import is_assessable, late_flag, status_of
from marketlens.operators.revenue import CATEGORY, PURCHASE
from marketlens.streaming.sinks import BATCH, ChangeLog, latest_batch
from marketlens.workspace import new_run_id


def _values(lines: DataFrame) -> DataFrame:
    return lines.select(
        "order_id", "product_id", "seller_id",
        line_value_cents(F.col("price"), F.col("freight_value")).alias("value_cents"),
    )


def lookup(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write a static lookup table once per query start and read it back.

    Spark re-evaluates the static side of a stream-static join in every
    micro-batch; an aggregated lookup (one row per order) would otherwise be
    recomputed from the whole table each time. The copy reflects the tables
    when the query starts, as the static side's file listing would anyway.
    """
    path = f"{out_dir}/lookups/start={new_run_id()}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def run(query: DataFrame, out_dir: str, on_batch: Callable[[DataFrame, int], None],
        mode: str = "update", available_now: bool = True,
        processing_time: str | None = None) -> StreamingQuery:
    """Start a streaming aggregation whose micro-batches go to ``on_batch``."""
    writer = (
        query.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(on_batch)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Monthly revenue and the headline trend -------------------------------------

MONTHLY_SCHEMA = T.StructType([
    T.StructField("month", T.TimestampNTZType()),
    T.StructField("revenue_cents", T.LongType()),
    T.StructField("order_count", T.LongType()),
])


def monthly_changes(lines: DataFrame, orders: DataFrame, out_dir: str) -> DataFrame:
    """Streaming month totals from arriving lines and static orders.

    Revenue adds every pair's value; the order count adds one for the first
    line seen of each order (a deduplication keyed by order, kept in state).
    """
    per_order = lookup(revenue_ops.order_months(orders), out_dir, "order_months")
    pairs = _values(lines).join(per_order, "order_id")
    every = pairs.select(
        "month", (F.col("value_cents") * F.col("copies")).alias("cents"),
        F.lit(0).cast("long").alias("new_order"),
    )
    first = pairs.dropDuplicates(["order_id"]).select(
        "month", F.lit(None).cast("long").alias("cents"), F.lit(1).cast("long").alias("new_order"),
    )
    return every.unionByName(first).groupBy("month").agg(
        F.sum("cents").alias("revenue_cents"), F.sum("new_order").cast("long").alias("order_count"),
    )


def monthly_log(out_dir: str) -> ChangeLog:
    return ChangeLog(f"{out_dir}/monthly", ["month"], MONTHLY_SCHEMA)


def current_monthly_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    m = monthly_log(out_dir).current(spark, MONTHLY_SCHEMA)
    return m.select("month", to_amount(F.col("revenue_cents")).alias("revenue"), "order_count")


def start_monthly_revenue(spark: SparkSession, lines: DataFrame, orders: DataFrame,
                          out_dir: str, **trigger) -> StreamingQuery:
    log = monthly_log(out_dir)
    return run(monthly_changes(lines, orders, out_dir), out_dir, log.write, **trigger)


def _trend_log(out_dir: str) -> ChangeLog:
    return ChangeLog(f"{out_dir}/trend", [])


def start_revenue_trend(spark: SparkSession, lines: DataFrame, orders: DataFrame,
                        out_dir: str, min_orders: int = 10, **trigger) -> StreamingQuery:
    """Keep month totals, and republish the whole trend after each batch.

    A late line changes its month and every later running total and growth,
    so the series (one row per month) is recomputed whole each time.
    """
    log = monthly_log(out_dir)
    published = _trend_log(out_dir)

    def on_batch(changes: DataFrame, batch_id: int) -> None:
        log.write(changes, batch_id)
        monthly = current_monthly_revenue(spark, out_dir)
        series = revenue_ops.revenue_growth(revenue_ops.running_revenue(monthly), min_orders)
        trend = series.select(
            F.date_format("month", "yyyy-MM").alias("month"), "revenue", "order_count",
            "running_total", "mom_growth_pct",
        )
        published.write(trend.coalesce(1), batch_id)

    return run(monthly_changes(lines, orders, out_dir), out_dir, on_batch, **trigger)


TREND_SCHEMA = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("order_count", T.LongType()),
    T.StructField("running_total", T.DoubleType()),
    T.StructField("mom_growth_pct", T.DoubleType()),
])


def current_revenue_trend(spark: SparkSession, out_dir: str) -> DataFrame:
    log = _trend_log(out_dir).read(spark, TREND_SCHEMA)
    return latest_batch(log).orderBy("month")


# Category revenue and seller ranking ---------------------------------------

CATEGORY_SCHEMA = T.StructType([
    T.StructField(CATEGORY, T.StringType()),
    T.StructField("revenue_cents", T.LongType()),
])


def category_changes(lines: DataFrame, products: DataFrame) -> DataFrame:
    cats = products.select("product_id", CATEGORY)
    return _values(lines).join(cats, "product_id").groupBy(CATEGORY).agg(
        F.sum("value_cents").alias("revenue_cents")
    )


def start_category_revenue(spark: SparkSession, lines: DataFrame, products: DataFrame,
                           out_dir: str, **trigger) -> StreamingQuery:
    log = ChangeLog(f"{out_dir}/categories", [CATEGORY], CATEGORY_SCHEMA)
    return run(category_changes(lines, products), out_dir, log.write, **trigger)


def current_category_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    c = ChangeLog(f"{out_dir}/categories", [CATEGORY]).current(spark, CATEGORY_SCHEMA)
    return c.select(CATEGORY, to_amount(F.col("revenue_cents")).alias("revenue")).orderBy(
        F.col("revenue").desc_nulls_last(), F.col(CATEGORY).asc_nulls_last()
    )


PAIR_SCHEMA = T.StructType([
    T.StructField(CATEGORY, T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("total_cents", T.LongType()),
])

RANK_SCHEMA = T.StructType([
    T.StructField(CATEGORY, T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("seller_rank", T.LongType()),
])


def seller_changes(lines: DataFrame, products: DataFrame) -> DataFrame:
    cats = products.select("product_id", CATEGORY)
    return _values(lines).join(cats, "product_id").groupBy(CATEGORY, "seller_id").agg(
        F.sum("value_cents").alias("total_cents")
    )


def start_seller_ranking(spark: SparkSession, lines: DataFrame, products: DataFrame,
                         out_dir: str, **trigger) -> StreamingQuery:
    """Keep (category, seller) totals; re-rank whole categories that changed."""
    totals = ChangeLog(f"{out_dir}/seller_totals", [CATEGORY, "seller_id"], PAIR_SCHEMA)
    ranks = _ranks_log(out_dir)

    def on_batch(changes: DataFrame, batch_id: int) -> None:
        totals.write(changes, batch_id)
        # From the rows just written: the batch itself is computed once.
        touched = totals.read(spark, PAIR_SCHEMA).where(F.col(BATCH) == batch_id).select(CATEGORY).distinct()
        current = totals.current(spark, PAIR_SCHEMA)
        in_touched = current.join(touched, current[CATEGORY].eqNullSafe(touched[CATEGORY]), "left_semi")
        pairs = in_touched.select(CATEGORY, "seller_id",
                                  to_amount(F.col("total_cents")).alias("total_revenue"))
        ranks.write(revenue_ops.rank_sellers(pairs), batch_id)

    return run(seller_changes(lines, products), out_dir, on_batch, **trigger)


def _ranks_log(out_dir: str) -> ChangeLog:
    return ChangeLog(f"{out_dir}/seller_ranks", [CATEGORY, "seller_id"], RANK_SCHEMA)


def current_seller_ranking(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest ranking of every category.

    A category is always republished whole and never loses a seller, so the
    latest row of each (category, seller) comes from the category's latest
    republication.
    """
    return _ranks_log(out_dir).current(spark, RANK_SCHEMA)


# Customer spend -------------------------------------------------------------

SPEND_SCHEMA = T.StructType([
    T.StructField("customer_unique_id", T.StringType()),
    T.StructField("spent_cents", T.LongType()),
])


def spend_changes(lines: DataFrame, orders: DataFrame, customers: DataFrame, out_dir: str) -> DataFrame:
    people = customers.select("customer_id", "customer_unique_id")
    per_order = lookup(customer_ops.order_customers(orders).join(people, "customer_id"),
                       out_dir, "order_people")
    return _values(lines).join(per_order, "order_id").groupBy("customer_unique_id").agg(
        F.sum(F.col("value_cents") * F.col("copies")).alias("spent_cents")
    )


def start_customer_spend(spark: SparkSession, lines: DataFrame, orders: DataFrame,
                         customers: DataFrame, out_dir: str, **trigger) -> StreamingQuery:
    log = ChangeLog(f"{out_dir}/spend", ["customer_unique_id"], SPEND_SCHEMA)
    return run(spend_changes(lines, orders, customers, out_dir), out_dir, log.write, **trigger)


def current_customer_spend(spark: SparkSession, out_dir: str) -> DataFrame:
    s = ChangeLog(f"{out_dir}/spend", ["customer_unique_id"]).current(spark, SPEND_SCHEMA)
    return s.select("customer_unique_id", to_amount(F.col("spent_cents")).alias("total_spent"))


# Reviews by delivery outcome -------------------------------------------------

REVIEW_SCHEMA = T.StructType([
    T.StructField("delivery_status", T.StringType()),
    T.StructField("review_score", T.IntegerType()),
    T.StructField("reviews", T.LongType()),
])


def review_changes(reviews: DataFrame, orders: DataFrame, out_dir: str) -> DataFrame:
    assessed = lookup(
        orders.where(is_assessable())
        .select("order_id", late_flag().alias("is_late"))
        .groupBy("order_id")
        .agg(F.min("is_late").alias("is_late"), F.count(F.lit(1)).alias("copies")),
        out_dir, "assessed_orders",
    )
    pairs = reviews.select("order_id", "review_score").join(assessed, "order_id")
    return pairs.groupBy(status_of(F.col("is_late")).alias("delivery_status"), "review_score").agg(
        F.sum("copies").cast("long").alias("reviews")
    )


def start_review_distribution(spark: SparkSession, reviews: DataFrame, orders: DataFrame,
                              out_dir: str, **trigger) -> StreamingQuery:
    log = ChangeLog(f"{out_dir}/reviews", ["delivery_status", "review_score"], REVIEW_SCHEMA)
    return run(review_changes(reviews, orders, out_dir), out_dir, log.write, **trigger)


def current_review_distribution(spark: SparkSession, out_dir: str) -> DataFrame:
    log = ChangeLog(f"{out_dir}/reviews", ["delivery_status", "review_score"])
    return log.current(spark, REVIEW_SCHEMA).orderBy(
        "delivery_status", F.col("review_score").asc_nulls_last()
    )


# Order diagnostics and health ------------------------------------------------

DIAGNOSTICS_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in quality_ops.DIAGNOSTIC_COLUMNS]
    + [T.StructField("dated_with_lines", T.LongType())]
)


def diagnostics_changes(orders: DataFrame, items: DataFrame | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Running order counts; with ``items``, also orders that have a line."""
    counts = [
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        F.count(PURCHASE).cast("long").alias("non_null_purchase_ts"),
        F.count("order_delivered_customer_date").cast("long").alias("non_null_delivered"),
        F.count("order_estimated_delivery_date").cast("long").alias("non_null_estimated"),
    ]
    if items is None:
        return orders.agg(*counts, F.lit(0).cast("long").alias("dated_with_lines"))
    sold = lookup(items.select("order_id").distinct(), out_dir, "sold_orders").withColumn("_sold", F.lit(True))
    flagged = orders.join(sold, "order_id", "left_outer")
    return flagged.agg(
        *counts,
        F.count_if(F.col(PURCHASE).isNotNull() & F.col("_sold").isNotNull())
        .cast("long").alias("dated_with_lines"),
    )


def _diag_log(out_dir: str) -> ChangeLog:
    return ChangeLog(f"{out_dir}/diagnostics", [])


def start_order_diagnostics(spark: SparkSession, orders: DataFrame, out_dir: str,
                            items: DataFrame | None = None, **trigger) -> StreamingQuery:
    log = _diag_log(out_dir)
    return run(diagnostics_changes(orders, items, out_dir), out_dir, log.write, mode="complete", **trigger)


def _current_diagnostics(spark: SparkSession, out_dir: str) -> DataFrame:
    log = _diag_log(out_dir).read(spark, DIAGNOSTICS_SCHEMA)
    current = latest_batch(log)
    zero = spark.createDataFrame([(0, 0, 0, 0, 0)], DIAGNOSTICS_SCHEMA)
    # Before any batch the table is empty: report zeros, as for an empty table.
    return current.unionByName(zero).orderBy(F.col("total_orders").desc()).limit(1)


def current_order_diagnostics(spark: SparkSession, out_dir: str) -> DataFrame:
    return _current_diagnostics(spark, out_dir).select(*quality_ops.DIAGNOSTIC_COLUMNS)


def current_health_check(spark: SparkSession, out_dir: str, max_missing_estimated: float = 0.5,
                         max_missing_delivered: float = 0.9) -> DataFrame:
    d = _current_diagnostics(spark, out_dir)
    present = d.select((F.col("dated_with_lines") > 0).alias("has_revenue"))
    return quality_ops.health_flags(
        d.select(*quality_ops.DIAGNOSTIC_COLUMNS), present,
        max_missing_estimated, max_missing_delivered,
    )


# Late-risk scoring -------------------------------------------------------------

def start_late_risk_scoring(spark: SparkSession, orders: DataFrame, items: DataFrame,
                            sellers: DataFrame, products: DataFrame, customers: DataFrame,
                            stats: risk.ScalerStats, coefficients: dict[str, float],
                            out_dir: str, **trigger) -> StreamingQuery:
    """Score arriving undelivered orders with a fixed saved model.

    Scored lines are appended through the file sink, whose commit log keeps
    every micro-batch in the output exactly once across restarts. The pending
    orders of a batch pick their lines before anything else is joined.
    """
    pending = risk.pending_features(orders, items, sellers, products, customers)
    scaled = risk.apply_scaler(risk.impute_features(pending), stats)
    scored = risk.predict_late(scaled, coefficients, keep=risk.IDS + ["probability", "prediction"])
    writer = (
        scored.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{out_dir}/scores")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    )
    if trigger.get("processing_time"):
        writer = writer.trigger(processingTime=trigger["processing_time"])
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


SCORE_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_item_id", T.IntegerType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("prediction", T.IntegerType()),
])


def current_late_risk_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """Committed scored lines (the sink's log hides files of failed batches)."""
    return spark.read.schema(SCORE_SCHEMA).parquet(f"{out_dir}/scores")
