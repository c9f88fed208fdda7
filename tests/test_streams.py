"""Streaming marts: restart from a checkpoint, late rows, and equality with
the batch marts once the whole input has arrived.

Input files are written by the tests: the snapshot's table split into parts
that arrive over two runs of the same query.
"""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators import customers, delivery, quality, revenue, risk
from marketlens.plans import model, streams
from marketlens.sources.tables import ParquetCatalog
from marketlens.streaming import jobs
from marketlens.streaming.sources import table_stream


def _same(a, b):
    a = a.select(*b.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _parts(spark, df, folder, n_parts, order_col):
    """Write ``df`` as ``n_parts`` files, oldest rows last (they arrive late)."""
    ranked = df.withColumn("_part", F.ntile(n_parts).over(Window.orderBy(F.col(order_col).desc_nulls_first())))
    paths = []
    for p in range(1, n_parts + 1):
        path = os.path.join(folder, f"part-{p}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(paths, inbox, upto):
    os.makedirs(inbox, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(inbox, f"{i:03d}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(path, name), target)


@pytest.fixture(autouse=True)
def snapshot_every_batch(monkeypatch):
    """Snapshot the change logs after every batch, to exercise that path."""
    from marketlens.streaming import sinks

    original = sinks.ChangeLog.__init__

    def init(self, path, keys, schema=None, snapshot_every=50):
        original(self, path, keys, schema, 1)

    monkeypatch.setattr(sinks.ChangeLog, "__init__", init)


@pytest.fixture()
def setting(spark, medium, scratch_dir):
    t = ParquetCatalog(spark, medium)
    return spark, t, scratch_dir


def _two_runs(start, spark, schema, parts, scratch, out):
    inbox = os.path.join(scratch, "inbox")
    _arrive(parts, inbox, len(parts) // 2)
    q = start(table_stream(spark, inbox, "*.parquet", schema, max_files_per_trigger=1), out)
    q.awaitTermination()
    _arrive(parts, inbox, len(parts))
    q = start(table_stream(spark, inbox, "*.parquet", schema, max_files_per_trigger=1), out)
    q.awaitTermination()
    # A third run with nothing new must change nothing.
    q = start(table_stream(spark, inbox, "*.parquet", schema, max_files_per_trigger=1), out)
    q.awaitTermination()


def test_monthly_revenue_and_trend_restart(setting):
    spark, t, scratch = setting
    items = t["order_items"]
    # Lines carry their order's purchase time only to order the parts.
    when = t["orders"].select("order_id", "order_purchase_timestamp").dropDuplicates(["order_id"])
    parts = _parts(spark, items.join(when, "order_id", "left").select(*items.columns, "order_purchase_timestamp"),
                   os.path.join(scratch, "parts"), 4, "order_purchase_timestamp")
    schema = items.schema
    out = os.path.join(scratch, "out")

    def start(stream, out_dir):
        return jobs.start_revenue_trend(spark, stream.select(*items.columns), t["orders"], out_dir)

    _two_runs(start, spark, schema, parts, scratch, out)
    _same(jobs.current_monthly_revenue(spark, out), revenue.monthly_revenue(t["orders"], items))
    _same(jobs.current_revenue_trend(spark, out), revenue.revenue_trend(t["orders"], items))


def test_seller_ranking_and_spend_restart(setting):
    spark, t, scratch = setting
    items = t["order_items"]
    parts = _parts(spark, items, os.path.join(scratch, "parts"), 4, "shipping_limit_date")
    out_rank, out_spend = os.path.join(scratch, "rank"), os.path.join(scratch, "spend")
    _two_runs(lambda s, o: jobs.start_seller_ranking(spark, s, t["products"], o),
              spark, items.schema, parts, os.path.join(scratch, "a"), out_rank)
    _same(jobs.current_seller_ranking(spark, out_rank), revenue.seller_ranking(items, t["products"]))
    _two_runs(lambda s, o: jobs.start_customer_spend(spark, s, t["orders"], t["customers"], o),
              spark, items.schema, parts, os.path.join(scratch, "b"), out_spend)
    _same(jobs.current_customer_spend(spark, out_spend),
          customers.customer_spend(t["customers"], t["orders"], items))


def test_reviews_and_health_restart(setting):
    spark, t, scratch = setting
    reviews, orders = t["order_reviews"], t["orders"]
    parts = _parts(spark, reviews, os.path.join(scratch, "rparts"), 3, "review_id")
    out = os.path.join(scratch, "reviews")
    _two_runs(lambda s, o: jobs.start_review_distribution(spark, s, orders, o),
              spark, reviews.schema, parts, os.path.join(scratch, "r"), out)
    _same(jobs.current_review_distribution(spark, out), delivery.review_distribution(orders, reviews))

    oparts = _parts(spark, orders, os.path.join(scratch, "oparts"), 3, "order_id")
    out = os.path.join(scratch, "health")
    _two_runs(lambda s, o: jobs.start_order_diagnostics(spark, s, o, items=t["order_items"]),
              spark, orders.schema, oparts, os.path.join(scratch, "o"), out)
    _same(jobs.current_health_check(spark, out), quality.health_check(orders, t["order_items"]))
    _same(jobs.current_order_diagnostics(spark, out), quality.order_diagnostics(orders))


def test_empty_stream_reports_zero_orders(spark, scratch_dir, medium):
    orders = ParquetCatalog(spark, medium)["orders"]
    inbox = os.path.join(scratch_dir, "empty")
    os.makedirs(inbox)
    out = os.path.join(scratch_dir, "out")
    jobs.start_order_diagnostics(spark, table_stream(spark, inbox, "*.parquet", orders.schema), out).awaitTermination()
    assert tuple(jobs.current_order_diagnostics(spark, out).first()) == (0, 0, 0, 0)


def test_tables_stored_as_folders_stream_too(spark, medium, scratch_dir):
    from marketlens.sources.tables import PARQUET_FILES, read_table

    # The snapshot rewritten with every table as a folder of part files.
    for name, stem in PARQUET_FILES.items():
        read_table(spark, medium, name).repartition(3).write.parquet(os.path.join(scratch_dir, f"{stem}.parquet"))
    _same(streams.stream_category_revenue(spark, scratch_dir), revenue.category_revenue(
        read_table(spark, scratch_dir, "order_items"), read_table(spark, scratch_dir, "products")))


def test_streamed_risk_scores_equal_the_batch_scores(spark, small):
    batch = model.score_checkout_risk(spark, small)
    assert batch.count() > 0
    _same(streams.stream_late_risk_scoring(spark, small), batch)


def test_pending_orders_pick_their_lines_first(spark, small):
    t = ParquetCatalog(spark, small)
    pending = risk.pending_features(t["orders"], t["order_items"], t["sellers"], t["products"], t["customers"])
    tree = pending._jdf.queryExecution().optimizedPlan().toString()
    # The deepest join comes last in the printed tree.
    assert [line for line in tree.split("\n") if "Join Inner" in line][-1].count("order_id") == 2
