"""Parquet table folders.

A marketplace snapshot stored as Parquet keeps one table per ``<file>.parquet``
(a file or a folder of part files) under one root folder. Operators refer to
tables by their catalog names, the names the CSV export uses; two of them are
stored under other file names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Catalog name -> Parquet file stem inside a snapshot folder.
PARQUET_FILES = {
    "customers": "customers",
    "orders": "shop_orders",
    "order_items": "order_items",
    "order_payments": "order_payments",
    "order_reviews": "order_reviews",
    "products": "products",
    "sellers": "sellers",
    "product_category_name_translation": "category_names",
}


def table_path(folder: str, name: str) -> str:
    """Path of one catalog table inside a Parquet snapshot folder."""
    return f"{folder.rstrip('/')}/{PARQUET_FILES[name]}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one catalog table of a Parquet snapshot folder (lazy scan)."""
    return spark.read.parquet(table_path(folder, name))


class ParquetCatalog:
    """Catalog over a Parquet snapshot folder; tables are scanned on first use.

    Indexing by catalog name returns a lazy DataFrame, so only the tables a
    plan touches are opened, and Spark prunes their columns and pushes
    filters into each scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.folder, name)
        return self._tables[name]

    def __contains__(self, name: str) -> bool:
        return name in PARQUET_FILES

    def keys(self):
        return PARQUET_FILES.keys()
