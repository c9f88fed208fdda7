"""Loading, splitting and restarting at the edges: odd files, huge counts, stops at bad moments."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from marketlens.functions.money import cents
from marketlens.functions.timestamps import lenient_timestamp, parse_mixed_timestamp
from marketlens.operators import risk
from marketlens.plans import model, revenue, training
from marketlens.sources.catalog import discover_tables, load_csv_table
from marketlens.streaming.sinks import ChangeLog


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
        out.write(text)


def test_quoted_breaks_part_files_separators_and_unknown_types(spark, scratch_dir):
    _write(scratch_dir, "customers_dataset.csv", 'customer_id,customer_city\na,"two\nlines"\nb,one\n')
    _write(scratch_dir, "sellers_dataset.csv/part-0.csv", "seller_id;seller_city\ns1;x\n")
    _write(scratch_dir, "sellers_dataset.csv/part-1.csv", "seller_id;seller_city\ns2;y\n")
    _write(scratch_dir, "places.csv", "zip,lat\n1,2.5\n2,3.5\n")
    paths = discover_tables(spark, scratch_dir)
    assert sorted(paths) == ["customers", "places", "sellers"]
    rows = load_csv_table(spark, "customers", paths["customers"]).orderBy("customer_id").collect()
    assert [r["customer_city"] for r in rows] == ["two\nlines", "one"]
    assert load_csv_table(spark, "sellers", paths["sellers"], sep=";").count() == 2
    assert dict(load_csv_table(spark, "places", paths["places"]).dtypes) == {"zip": "int", "lat": "double"}


@pytest.mark.parametrize("n", [10, 1000, 20_000_000_000, 1_000_000_000_003])
def test_test_quotas_are_exact_for_huge_tables(spark, n):
    late = n // 10 + 1
    ready = spark.createDataFrame([(n, late, True)], "n_rows long, n_late long, can_stratify boolean")
    row = risk.split_quotas(ready).first()
    n_test = -(-n // 5)
    assert (row["n_test"], row["test_late"]) == (n_test, (2 * n_test * late + n) // (2 * n))


def test_planned_baseline_equals_the_baseline_of_the_split(spark, medium):
    planned = model.majority_baseline(spark, medium).collect()
    assert planned == risk.majority_baseline(model.stratified_split(spark, medium)).collect()


def test_scoring_reuses_the_saved_model(spark, small):
    out = model.trained_model_dir(spark, small)
    run = training.committed_run(spark, out)
    model.score_checkout_risk(spark, small).collect()
    assert training.committed_run(spark, out) == run


def test_replayed_snapshot_batch_and_lost_marker(spark, scratch_dir):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    log = ChangeLog(f"{scratch_dir}/log", ["k"], schema, snapshot_every=2)
    for batch, rows in enumerate([[("a", 1)], [("b", 1)], [("a", 2)], [("c", 1)], [("b", 5)]]):
        log.write(spark.createDataFrame(rows, schema), batch)
    log.write(spark.createDataFrame([("b", 5)], schema), 4)  # the same batch again, after a restart
    # A stop between a snapshot's data and its marker leaves a folder that nothing names.
    spark.createDataFrame([("x", 9, 6)], "k string, v long, batch long").write.parquet(f"{scratch_dir}/log/snapshots/data/left")
    assert sorted(map(tuple, log.current(spark, schema).collect())) == [("a", 2), ("b", 5), ("c", 1)]


def test_leading_sellers_are_the_first_of_the_full_ranking(spark, medium):
    from marketlens.operators import revenue as ops

    full = ops.top_sellers(revenue.seller_ranking(spark, medium))
    quick = revenue.top_sellers(spark, medium).select(full.columns)
    assert sorted(map(str, quick.collect())) == sorted(map(str, full.collect()))


def test_odd_dates_and_amounts(spark):
    texts = ["2022-3-4", "2022-03-04 10:00:00.5", "2022-03-04T10:00", "12345", "+2022", "2022-03-04 10:00:00+02:00", "2022"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    mixed = [r[0] is not None for r in rows.select(parse_mixed_timestamp(rows["t"])).collect()]
    iso = [r[0] is not None for r in rows.select(lenient_timestamp(rows["t"])).collect()]
    assert mixed == [False, False, True, False, False, False, False]
    assert iso == [False, True, True, False, False, False, True]
    amounts = spark.createDataFrame([(float("nan"),), (1.25,), (None,)], "x double")
    assert [r[0] for r in amounts.select(cents(amounts["x"])).collect()] == [None, 125, None]
