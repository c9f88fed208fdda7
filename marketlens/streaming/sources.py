"""Unbounded reads of a snapshot's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.tables import PARQUET_FILES, read_table, table_path


def table_stream(spark: SparkSession, source_dir: str, file_glob: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``source_dir`` matching ``file_glob``.

    New files are picked up as they land; progress is kept by the query's
    checkpoint, so each file is read once across restarts.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder of files rather than one file.

    Uses Spark's file listing (paths only, no bytes read), so it works on any
    file system Spark reads: a file lists as itself, a folder as its files.
    """
    listed = spark.read.format("binaryFile").load(path).select("path").limit(1).collect()
    return bool(listed) and not listed[0]["path"].rstrip("/").endswith(path.rstrip("/"))


def snapshot_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream one catalog table of a snapshot folder (its file or part files)."""
    schema = read_table(spark, folder, name).schema
    path = table_path(folder, name)
    if _is_folder(spark, path):
        return table_stream(spark, path, "*.parquet", schema)
    return table_stream(spark, folder, f"{PARQUET_FILES[name]}.parquet", schema)
