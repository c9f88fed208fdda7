"""A folder of marketplace CSV exports loaded as a catalog of named tables.

Discovery lists ``*.csv`` files (any case of the extension) directly in a
folder through Spark's file listing, so the folder may live on any file
system Spark reads. A table's name is its file name minus the last
extension, minus every ``_dataset`` and every configured vendor prefix. An
override folder replaces whole tables of the same name; rows are never
merged. Loading fails with one error naming every missing required table.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.cleaning import coerce_date_columns
from marketlens.sources.csv import read_table

# The eight tables every export must hold, under their catalog names.
REQUIRED_TABLES = [
    "customers", "orders", "order_items", "order_payments",
    "order_reviews", "products", "sellers", "product_category_name_translation",
]

# Column types of the known tables. Columns bind by header name; a file's
# other columns pass through as text.
TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "customers": {
        "customer_id": "string", "customer_unique_id": "string",
        "customer_zip_code_prefix": "int", "customer_city": "string", "customer_state": "string",
    },
    "orders": {
        "order_id": "string", "customer_id": "string", "order_status": "string",
        "order_purchase_timestamp": "timestamp", "order_approved_at": "timestamp",
        "order_delivered_carrier_date": "timestamp", "order_delivered_customer_date": "timestamp",
        "order_estimated_delivery_date": "timestamp",
    },
    "order_items": {
        "order_id": "string", "order_item_id": "int", "product_id": "string", "seller_id": "string",
        "shipping_limit_date": "timestamp", "price": "double", "freight_value": "double",
    },
    "order_payments": {
        "order_id": "string", "payment_sequential": "int", "payment_type": "string",
        "payment_installments": "int", "payment_value": "double",
    },
    "order_reviews": {
        "review_id": "string", "order_id": "string", "review_score": "int",
        "review_comment_title": "string", "review_comment_message": "string",
        "review_creation_date": "timestamp", "review_answer_timestamp": "timestamp",
    },
    "products": {
        "product_id": "string", "product_category_name": "string",
        "product_name_lenght": "int", "product_description_lenght": "int", "product_photos_qty": "int",
        "product_weight_g": "double", "product_length_cm": "double",
        "product_height_cm": "double", "product_width_cm": "double",
    },
    "sellers": {
        "seller_id": "string", "seller_zip_code_prefix": "int",
        "seller_city": "string", "seller_state": "string",
    },
    "product_category_name_translation": {
        "product_category_name": "string", "product_category_name_english": "string",
    },
}

class MissingTablesError(ValueError):
    """Raised when required tables are absent; ``missing`` lists them all."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__(f"The export has no file for: {', '.join(self.missing)}")


class DuplicateTableError(ValueError):
    """Raised when two files of one folder give the same table name."""


def table_name_from_file(file_name: str, strip_tokens: Iterable[str] = ("_dataset",),
                         vendor_prefixes: Iterable[str] = ()) -> str:
    """The table that an export file holds: its name without extension, vendor and dataset marks.

    ``<vendor>_orders_dataset.csv`` is ``orders`` once the vendor prefix is configured.
    Marks are matched by case and dropped wherever they stand.
    """
    name, dot, _ = file_name.rpartition(".")
    name = name if dot else file_name
    for mark in filter(None, (*vendor_prefixes, *strip_tokens)):
        name = name.replace(mark, "")
    return name


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the ``.csv`` entries directly inside ``folder``, any case.

    An entry is a file, or a folder that holds one table's part files.

    Uses Spark's file listing (only the path column is read, never the
    bytes), so any Hadoop-compatible file system works. Not recursive.
    """
    pattern = f"{folder.rstrip('/')}/*.[cC][sS][vV]"
    try:
        listing = spark.read.format("binaryFile").load(pattern).select("path")
        depth = folder.rstrip("/").rsplit("/", 1)[-1]
        entry = F.regexp_extract("path", "^(.*/" + re.escape(depth) + r"/[^/]*\.[cC][sS][vV])(/|$)", 1)
        return sorted(r["entry"] for r in listing.select(entry.alias("entry")).distinct().collect())
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise


def discover_tables(spark: SparkSession, folder: str, strip_tokens: Iterable[str] = ("_dataset",),
                    vendor_prefixes: Iterable[str] = ()) -> dict[str, str]:
    """``{table name: path}`` for one folder; two files for one name fail."""
    found: dict[str, str] = {}
    for path in list_csv_files(spark, folder):
        file_name = path.rstrip("/").rsplit("/", 1)[-1]
        name = table_name_from_file(file_name, strip_tokens, vendor_prefixes)
        if name in found:
            raise DuplicateTableError(
                f"Files {found[name].rsplit('/', 1)[-1]} and {file_name} both give table {name}"
            )
        found[name] = path
    return found


def missing_tables_report(spark: SparkSession, paths: Mapping[str, str],
                          required: Sequence[str] = REQUIRED_TABLES) -> DataFrame:
    """One row per required table: table_name, present, file_name."""
    rows = [
        (name, name in paths, paths[name].rstrip("/").rsplit("/", 1)[-1] if name in paths else None)
        for name in required
    ]
    schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("present", T.BooleanType()),
        T.StructField("file_name", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema)


def check_required(paths: Mapping[str, str], required: Sequence[str] = REQUIRED_TABLES) -> None:
    missing = [t for t in required if t not in paths]
    if missing:
        raise MissingTablesError(missing)


def load_csv_table(spark: SparkSession, name: str, path: str, sep: str = ",", multiline: bool = True) -> DataFrame:
    """Read one export file, or a folder of part files, as table ``name`` and repair its date types.

    Known tables get their declared types (dates parsed in mixed formats). Other
    tables get the types their values show, and columns whose name mentions a
    date are cast leniently. Turn ``multiline`` off only for a table known to
    have no line breaks inside quotes: its files can then be split over tasks.
    """
    schema = TABLE_SCHEMAS.get(name)
    df = read_table(spark, path, schema, multiline=multiline, sep=sep, infer_types=schema is None)
    return coerce_date_columns(df)


@dataclass
class CsvCatalog:
    """Loaded tables by name, with the file and folder each came from."""

    tables: dict[str, DataFrame]
    paths: dict[str, str]
    sources: dict[str, str] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def keys(self):
        return self.tables.keys()

    def register_views(self) -> None:
        """Register every table as a temporary view under its name."""
        for name, df in self.tables.items():
            df.createOrReplaceTempView(name)


def resolve_paths(spark: SparkSession, base: str, overrides: str | None = None,
                  strip_tokens: Iterable[str] = ("_dataset",),
                  vendor_prefixes: Iterable[str] = ()) -> tuple[dict[str, str], dict[str, str]]:
    """Merge a base folder with an override folder: whole tables by name."""
    paths = discover_tables(spark, base, strip_tokens, vendor_prefixes)
    sources = {name: "base" for name in paths}
    if overrides:
        for name, path in discover_tables(spark, overrides, strip_tokens, vendor_prefixes).items():
            paths[name] = path
            sources[name] = "override"
    return paths, sources


def load_catalog(spark: SparkSession, base: str, overrides: str | None = None,
                 required: Sequence[str] = REQUIRED_TABLES,
                 strip_tokens: Iterable[str] = ("_dataset",),
                 vendor_prefixes: Iterable[str] = (), register: bool = True, sep: str = ",",
                 single_line_tables: Iterable[str] = ()) -> CsvCatalog:
    """Load an export folder (and optional override folder) as a catalog.

    Validates the required tables after the merge and fails naming every
    missing one. Extra files load as tables too. Scans are lazy. Quoted line
    breaks are kept in every table but those named in ``single_line_tables``.
    """
    paths, sources = resolve_paths(spark, base, overrides, strip_tokens, vendor_prefixes)
    check_required(paths, required)
    flat = set(single_line_tables)
    tables = {name: load_csv_table(spark, name, path, sep, name not in flat) for name, path in sorted(paths.items())}
    catalog = CsvCatalog(tables=tables, paths=paths, sources=sources)
    if register:
        catalog.register_views()
    return catalog


def catalog_summary(catalog: CsvCatalog, with_source: bool = False) -> DataFrame:
    """One row per loaded table: table_name, row_count, column_count (or source).

    The per-table counts run as one Spark job over a union of one-row
    aggregates.
    """
    parts = []
    for name, df in sorted(catalog.tables.items()):
        extra = (F.lit(catalog.sources.get(name, "base")).alias("source") if with_source
                 else F.lit(len(df.columns)).cast("int").alias("column_count"))
        parts.append(df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count", extra))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
