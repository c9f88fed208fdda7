"""The quarterly backtest against an independent fit on the same rows, and its guards on made-up rows."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import risk
from marketlens.plans import backtest
from marketlens.sources.tables import ParquetCatalog
from tests.test_model import newton_fit


def test_each_quarter_learns_only_from_what_was_known(spark, medium):
    t = ParquetCatalog(spark, medium)
    bought, came = "order_purchase_timestamp", "order_delivered_customer_date"
    lines = risk.impute_features(risk.delivery_features(
        t["orders"], t["order_items"], t["sellers"], t["products"], t["customers"], keep=[bought, came]
    )).where(F.col(bought).isNotNull()).toPandas()
    got = {r["quarter"]: r for r in backtest.late_model_backtest(spark, medium).collect()}
    quarters = lines[bought].dt.to_period("Q").dt.start_time
    assert sorted(got) == sorted(q.to_pydatetime() for q in quarters.unique())
    for quarter, r in got.items():
        train, test = lines[(lines[bought] < quarter) & (lines[came] < quarter)], lines[quarters == quarter]
        late = test.is_late.to_numpy()
        assert (r["n_train"], r["n_test"]) == (len(train), len(test)) and r["late_rate"] == pytest.approx(late.mean())
        if train.is_late.nunique() < 2 or len(train) < 10:
            assert r["status"] != "ok" and r["accuracy"] is r["recall_late"] is r["baseline_accuracy"] is None
            continue
        x = train[risk.FEATURES].to_numpy()
        spread = np.where(x.std(axis=0) == 0, 1, x.std(axis=0))
        weights = newton_fit((x - x.mean(axis=0)) / spread, train.is_late.to_numpy())
        margin = (test[risk.FEATURES].to_numpy() - x.mean(axis=0)) / spread @ weights[:-1] + weights[-1]
        clear = np.abs(margin) > 1e-4  # the two fits may disagree about rows on the edge
        guess, unsure = margin > 0, (~clear).sum() / len(test)
        assert r["accuracy"] == pytest.approx((guess == late).mean(), abs=unsure + 1e-9)
        assert r["recall_late"] == pytest.approx(guess[late == 1].mean() if late.any() else 0, abs=1e-9 + (~clear).sum() / max(1, late.sum()))
        usual = int(train.is_late.mean() > 0.5)
        assert r["baseline_accuracy"] == pytest.approx((late == usual).mean())


def test_quarters_without_enough_history(spark, scratch_dir):
    start = dt.datetime(2021, 1, 5)
    rows = [(float(i % 3), *[1.5] * 7, int(i % 24 == 0), start + dt.timedelta(days=i), start + dt.timedelta(days=i + 3)) for i in range(0, 200, 12)]
    # Delivered in the very instant a quarter starts: not known before it. And one without a purchase time.
    rows += [(9.0, *[1.5] * 7, 1, start, dt.datetime(2021, 4, 1)), (9.0, *[1.5] * 7, 1, None, start)]
    columns = ", ".join(f"{c} double" for c in risk.FEATURES)
    times = "order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz"
    table = spark.createDataFrame(rows, f"{columns}, is_late int, {times}")
    got = backtest.backtest(table, os.path.join(scratch_dir, "features")).orderBy("quarter").collect()
    assert [(r["quarter"].month, r["status"], r["n_train"], r["n_test"]) for r in got] == [
        (1, "single_class", 0, 9), (4, "too_few_rows", 7, 7), (7, "ok", 16, 2)
    ]
    assert backtest.backtest(table.limit(0), os.path.join(scratch_dir, "none")).count() == 0
