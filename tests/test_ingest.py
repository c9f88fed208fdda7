"""CSV reading, timestamp parsing, date coercion and catalog loading.

The CSV files here are small inputs written by the tests themselves.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens.functions.timestamps import parse_mixed_timestamp
from marketlens.operators.cleaning import coerce_date_columns
from marketlens.plans import ingest
from marketlens.sources import catalog
from marketlens.sources.csv import read_review_export, read_table
from tests.compare import assert_same_rows

T = dt.datetime

PARSE_CASES = [
    ("2017-10-02", T(2017, 10, 2)),
    ("2017-10-02 10:56:33", T(2017, 10, 2, 10, 56, 33)),
    ("2017-10-02T10:56:33", T(2017, 10, 2, 10, 56, 33)),
    ("2017/10/04", T(2017, 10, 4)),
    ("2017/10/04 08:30", T(2017, 10, 4, 8, 30)),
    ("03/04/2018", T(2018, 3, 4)),
    ("13/04/2018", T(2018, 4, 13)),
    ("25/04/2022", T(2022, 4, 25)),
    ("2018/03/11 02:30", T(2018, 3, 11, 2, 30)),
    ("  2017-10-02  ", T(2017, 10, 2)),
    ("2017-02-30", None),
    ("junk", None),
    ("", None),
    (None, None),
    ("2017", None),
    ("20171004", None),
    ("Oct 4, 2017", None),
    ("31/02/2018", None),
]


def test_parse_mixed_timestamp_formats(spark):
    df = spark.createDataFrame([(v,) for v, _ in PARSE_CASES], "v string")
    got = [r["t"] for r in df.select(parse_mixed_timestamp(F.col("v")).alias("t")).collect()]
    assert got == [e for _, e in PARSE_CASES]


def test_parse_is_independent_of_session_time_zone(spark):
    df = spark.createDataFrame([("2018/03/11 02:30",), ("2017-10-02",)], "v string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(parse_mixed_timestamp(F.col("v"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [T(2018, 3, 11, 2, 30), T(2017, 10, 2)]


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_parse_timestamps_matches_reference_sql(spark, data_root, snapshot):
    folder = os.path.join(data_root, snapshot)
    assert_same_rows(ingest.parse_timestamps(spark, folder), folder, ingest.PARSE_TIMESTAMPS_SQL)


def test_coerce_date_columns(spark):
    df = spark.createDataFrame(
        [("2017-10-02", "x", "2017-10-02", 5, T(2020, 1, 1)),
         ("2022/03/04", "y", "junk", 6, None)],
        "ship_date string, updated_by string, approved_at string, update_count int, created_ts timestamp_ntz",
    )
    out = coerce_date_columns(df)
    types = dict(out.dtypes)
    assert types["ship_date"] == "timestamp_ntz"
    assert types["updated_by"] == "timestamp_ntz"
    assert types["approved_at"] == "string"
    # "update_count" mentions "date" too: it goes through text and becomes NULL.
    assert types["update_count"] == "timestamp_ntz"
    assert types["created_ts"] == "timestamp_ntz"
    rows = out.collect()
    assert rows[0]["update_count"] is None
    assert rows[0]["ship_date"] == T(2017, 10, 2) and rows[1]["ship_date"] is None
    assert rows[0]["updated_by"] is None
    kept = coerce_date_columns(df, exclude=["updated_by"])
    assert dict(kept.dtypes)["updated_by"] == "string"


def _write(path, text, bom=False, newline="\n"):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        if bom:
            fh.write("\ufeff")
        fh.write(text.replace("\n", newline))


def test_read_table_binds_by_header_name(spark, scratch_dir):
    clean = os.path.join(scratch_dir, "clean.csv")
    shuffled = os.path.join(scratch_dir, "shuffled.csv")
    _write(clean, 'order_id,price,review_score,note\n"o1",10.005,4.0,"a, b"\no2,,5,\n')
    _write(shuffled, 'note,review_score,order_id,price\n"a, b",4.0,"o1",10.005\n,5,o2,\n',
           bom=True, newline="\r\n")
    schema = {"order_id": "string", "price": "decimal(18,2)", "review_score": "int"}
    order = ["order_id", "price", "review_score", "note"]
    a = read_table(spark, clean, schema, column_order=order).collect()
    b = read_table(spark, shuffled, schema, column_order=order).collect()
    assert a == b
    assert str(a[0]["price"]) == "10.01" and a[0]["review_score"] == 4 and a[0]["note"] == "a, b"
    assert a[1]["price"] is None and a[1]["note"] is None


def test_read_review_export_keeps_text_byte_for_byte(spark, scratch_dir):
    path = os.path.join(scratch_dir, "reviews.csv")
    # Made-up review rows for the test: quotes, CR LF inside text, emoji.
    body = ('"review_id","order_id","review_score","review_comment_title","review_comment_message",'
            '"review_creation_date","review_answer_timestamp"\r\n'
            '"r1","o1","5",,"linha 1\r\nlinha 2 ""ótimo"" 😀","2022-01-02 00:00:00","junk"\r\n'
            '"r2","o2",,"","  spaced  ",,"2022/01/03 10:00"\r\n')
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\ufeff" + body)
    df = read_review_export(spark, path)
    assert df.columns[0] == "review_id"
    rows = {r["review_id"]: r for r in df.collect()}
    assert rows["r1"]["review_comment_message"] == 'linha 1\r\nlinha 2 "ótimo" 😀'
    assert rows["r1"]["review_comment_title"] is None
    assert rows["r2"]["review_comment_title"] == ""
    assert rows["r2"]["review_comment_message"] == "  spaced  "
    assert rows["r2"]["review_score"] is None and rows["r1"]["review_score"] == 5
    assert rows["r1"]["review_answer_timestamp"] == "junk"


def test_table_names_from_files():
    assert catalog.table_name_from_file("orders_dataset.csv") == "orders"
    assert catalog.table_name_from_file("acme_orders_dataset.csv", vendor_prefixes=["acme_"]) == "orders"
    assert catalog.table_name_from_file("sellers_dataset.CSV") == "sellers"
    assert catalog.table_name_from_file("a.b_dataset.csv") == "a.b"


def _export(folder, names):
    os.makedirs(folder, exist_ok=True)
    for file_name, header, rows in names:
        _write(os.path.join(folder, file_name), header + "\n" + "".join(r + "\n" for r in rows))


MINI = [
    ("customers_dataset.csv", "customer_id,customer_unique_id,customer_zip_code_prefix", ["c1,u1,1037"]),
    ("orders_dataset.csv", "order_id,customer_id,order_purchase_timestamp,order_estimated_delivery_date,updated_by",
     ["o1,c1,2017/01/25,2017-02-05,x", "o2,c1,junk,,y"]),
    ("order_items_dataset.csv", "order_id,product_id,seller_id,price,freight_value", ["o1,p1,s1,10,1"]),
    ("order_payments_dataset.csv", "order_id,payment_value", ["o1,11"]),
    ("order_reviews_dataset.csv", "order_id,review_score", ["o1,4.0"]),
    ("products_dataset.csv", "product_id,product_category_name", ["p1,audio"]),
    ("sellers_dataset.CSV", "seller_id,seller_zip_code_prefix", ["s1,11000"]),
    ("product_category_name_translation.csv", "product_category_name,product_category_name_english",
     ["audio,audio"]),
]


def test_load_catalog_types_and_counts(spark, scratch_dir):
    base = os.path.join(scratch_dir, "base")
    _export(base, MINI)
    cat = catalog.load_catalog(spark, base)
    orders = cat["orders"]
    types = dict(orders.dtypes)
    assert types["order_purchase_timestamp"] == "timestamp_ntz"
    assert types["updated_by"] == "timestamp_ntz"
    got = sorted((r["order_id"], r["order_purchase_timestamp"]) for r in orders.collect())
    assert got == [("o1", T(2017, 1, 25)), ("o2", None)]
    assert cat["order_reviews"].collect()[0]["review_score"] == 4
    summary = {r["table_name"]: (r["row_count"], r["column_count"])
               for r in catalog.catalog_summary(cat).collect()}
    assert summary["orders"] == (2, 5) and summary["sellers"] == (1, 2) and len(summary) == 8


def test_missing_tables_fail_naming_all(spark, scratch_dir):
    base = os.path.join(scratch_dir, "partial")
    _export(base, [m for m in MINI if not m[0].startswith(("order_payments", "sellers"))])
    with pytest.raises(catalog.MissingTablesError) as err:
        catalog.load_catalog(spark, base)
    assert err.value.missing == ["order_payments", "sellers"]
    report = {r["table_name"]: (r["present"], r["file_name"])
              for r in ingest.export_report(spark, base).collect()}
    assert report["sellers"] == (False, None)
    assert report["orders"] == (True, "orders_dataset.csv")


def test_override_replaces_whole_tables(spark, scratch_dir):
    base = os.path.join(scratch_dir, "base")
    over = os.path.join(scratch_dir, "over")
    _export(base, MINI)
    _export(over, [("orders_dataset.csv", "order_id,customer_id", ["o9,c1"])])
    cat = catalog.load_catalog(spark, base, over)
    assert [r["order_id"] for r in cat["orders"].collect()] == ["o9"]
    assert cat.sources["orders"] == "override" and cat.sources["customers"] == "base"
    # Overrides may complete a partial base folder.
    partial = os.path.join(scratch_dir, "partial")
    _export(partial, [m for m in MINI if not m[0].startswith("sellers")])
    fill = os.path.join(scratch_dir, "fill")
    _export(fill, [m for m in MINI if m[0].startswith("sellers")])
    assert "sellers" in catalog.load_catalog(spark, partial, fill)


def test_two_files_for_one_table_fail(spark, scratch_dir):
    base = os.path.join(scratch_dir, "dupes")
    _export(base, MINI + [("orders.csv", "order_id", ["o1"])])
    with pytest.raises(catalog.DuplicateTableError) as err:
        catalog.discover_tables(spark, base)
    assert "orders.csv" in str(err.value) and "orders_dataset.csv" in str(err.value)


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_coerce_date_columns_matches_reference_sql(spark, data_root, snapshot):
    folder = os.path.join(data_root, snapshot)
    assert_same_rows(ingest.coerce_date_columns(spark, folder), folder, ingest.COERCE_DATE_COLUMNS_SQL)


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_review_response_time_matches_reference_sql(spark, data_root, snapshot):
    folder = os.path.join(data_root, snapshot)
    assert_same_rows(ingest.review_response_time(spark, folder), folder, ingest.REVIEW_RESPONSE_TIME_SQL)
