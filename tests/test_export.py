"""CSV exports: exact text of every value, and round trips through Python's csv module and the catalog.

All texts are made up for the tests.
"""

import csv
import datetime as dt
import glob
import io
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators.profile import column_profile
from marketlens.sources import export
from marketlens.sources.catalog import load_catalog
from marketlens.sources.tables import ParquetCatalog


def test_numbers_are_short_and_read_back(spark):
    known = {5.0: "5", 0.85: "0.85", 1.2e7: "12000000", 1e-5: "0.00001", -0.001: "-0.001", 1234567.891: "1234567.891", 100.0: "100", 0.0: "0",
             2e23: "2" + "0" * 23, 2.0e-3: "0.002", 1.0e23: "1" + "0" * 23}
    dice = np.random.default_rng(1)
    values = [*known, *(dice.normal(size=300) * 10.0 ** dice.integers(-20, 20, 300)).tolist(), *np.round(dice.uniform(0, 9999, 300), 2).tolist()]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", export.plain_number(F.col("v")).alias("t")).collect()
    for value, text in rows:
        assert float(text) == value and "e" not in text.lower()
        assert text == known.get(value, format(Decimal(repr(value)).normalize(), "f"))


def test_amounts_do_not_repeat_their_own_conversion(spark):
    # The plan of a number grew with every place that used its text, and so did the time for each value.
    plan = spark.range(1).select(export.plain_number(F.col("id").cast("double")).alias("n"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract") <= 4 and plan.count("format_string") <= 6


def test_long_tables_become_several_headed_files(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t.csv")
    export.write_csv(spark.range(0, 25, 1, 2), path, file_rows=5)
    files = [open(name, encoding="utf-8").read().split() for name in glob.glob(f"{path}/part-*")]
    assert [lines[0] for lines in files] == ['"id"'] * 6 and max(map(len, files)) == 6
    assert sorted(int(n) for lines in files for n in lines[1:]) == list(range(25))


def test_records_keep_every_value_apart(spark):
    rows = [("a,b", 1, 2.5, dt.datetime(2021, 1, 2, 3, 4, 5)), ('say "hi"\r\nbye \n', None, float("nan"), dt.datetime(2021, 1, 2, 0, 0, 0, 120000)), ("", -3, None, None), (None, 0, 0.0, None), (" é🙂 ", 7, 1e9, None)]
    df = spark.createDataFrame(rows, "`x.y` string, n int, v double, t timestamp_ntz")
    assert [r[0] for r in export.csv_records(df).collect()] == [
        '"a,b",1,2.5,2021-01-02 03:04:05', '"say ""hi""\r\nbye \n",,,2021-01-02 00:00:00.12', '"",-3,,', ",0,0,", '" é🙂 ",7,1000000000,'
    ]


@pytest.mark.parametrize("n", [0, 1, 40])
def test_every_file_has_a_header(spark, scratch_dir, n):
    path = os.path.join(scratch_dir, "t.csv")
    export.write_csv(spark.range(n).select("id", F.lit("x;\ny").alias('odd "name"')).repartition(3), path, sep=";", line_end="\r\n")
    read = []
    for name in glob.glob(f"{path}/part-*"):
        with open(name, encoding="utf-8", newline="") as lines:
            content = lines.read()
        if content:
            header, *records = csv.reader(io.StringIO(content, newline=""), delimiter=";")
            assert header == ["id", 'odd "name"'] and content.endswith("\r\n")
            read += records
    assert sorted(read, key=lambda r: int(r[0])) == [[str(i), "x;\ny"] for i in range(n)]


def test_an_export_loads_unchanged(spark, data_root, scratch_dir):
    source = ParquetCatalog(spark, os.path.join(data_root, "odd"))
    folder = os.path.join(scratch_dir, "export")
    records = export.write_export(source, folder)
    loaded = load_catalog(spark, folder, register=False)
    for name in export.EXPORT_FILES:
        want, got = source[name], loaded[name]
        assert got.columns == want.columns
        assert records.where(F.col("table_name") == name).count() == want.count()
        columns = [c for c in want.columns if not (name == "order_reviews" and "_date" in c or "answer" in c)]
        # NaN has no text of its own and comes back as NULL.
        want = want.select(*[F.nanvl(c, F.lit(None)).alias(c) if t == "double" else F.col(c) for c, t in want.select(columns).dtypes])
        assert want.exceptAll(got.select(columns)).count() == 0 and got.count() == want.count(), name


def test_profile_finds_the_narrowest_kind(spark):
    rows = [("1", "1", "2021-01-02", "x", None, 1, 2.0, dt.datetime(2021, 1, 1)), (" -2", "2.5", "03/31/2021", "1", "", None, None, None), ("", None, None, None, None, 3, 1.5, None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, `e.f` string, g int, h double, i timestamp_ntz")
    got = {r["column_name"]: tuple(r)[2:] for r in column_profile({"t": df}).collect()}
    assert got == {"a": ("whole", 3, 2), "b": ("fraction", 3, 2), "c": ("timestamp", 3, 2), "d": ("text", 3, 2), "e.f": (None, 3, 0),
                   "g": ("whole", 3, 2), "h": ("fraction", 3, 2), "i": ("timestamp", 3, 1)}
