"""The summary row and the whole refresh job, with figures worked out from the snapshot."""

import os

import pytest

from marketlens.plans import report
from marketlens.plans.customers import TIER_SUMMARY_SQL
from marketlens.operators import risk
from marketlens.plans.refresh import dashboard_refresh
from marketlens.sources.export import write_export
from marketlens.sources.tables import ParquetCatalog
from tests import expected
from tests.compare import duck_rows


def check(row, folder):
    figures, baseline = expected.kpis(folder)[0], expected.majority_baseline(folder)[0]
    assert (row["total_revenue"], row["total_orders"], row["model_status"]) == (figures["total_revenue"], figures["total_orders"], "ok")
    assert row["late_rate"] == pytest.approx(figures["late_rate"])
    assert row["tier1_avg"] == pytest.approx(duck_rows(folder, TIER_SUMMARY_SQL).avg_spent[0])
    assert row["baseline_accuracy"] == pytest.approx(baseline["baseline_accuracy"]) and 0 <= row["recall_late"] <= 1


def test_summary_of_a_snapshot(spark, small):
    check(report.summary_facts(spark, small).first(), small)


def test_refresh_from_an_export_gives_the_same_summary(spark, small, scratch_dir):
    write_export(ParquetCatalog(spark, small), os.path.join(scratch_dir, "export"))
    check(dashboard_refresh(spark, os.path.join(scratch_dir, "export"), os.path.join(scratch_dir, "out")).first(), small)


def test_summary_when_training_is_refused(spark, small, scratch_dir):
    for name in ("customers", "order_items", "order_reviews", "products", "sellers"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    orders = spark.read.parquet(f"{small}/shop_orders.parquet")
    orders.where("order_delivered_customer_date is null").write.parquet(f"{scratch_dir}/shop_orders.parquet")
    row = report.summary_facts(spark, scratch_dir).first()
    assert row["model_status"] == "single_class" and row["baseline_accuracy"] is row["recall_late"] is row["late_rate"] is None
    assert row["total_orders"] == orders.where("order_delivered_customer_date is null").select("order_id").distinct().count()


def test_refresh_joins_the_features_once(spark, small, scratch_dir, monkeypatch):
    joins, join = [], risk.delivery_features
    monkeypatch.setattr(risk, "delivery_features", lambda *tables: joins.append(1) or join(*tables))
    write_export(ParquetCatalog(spark, small), os.path.join(scratch_dir, "export"))
    dashboard_refresh(spark, os.path.join(scratch_dir, "export"), os.path.join(scratch_dir, "out"))
    assert len(joins) == 1
