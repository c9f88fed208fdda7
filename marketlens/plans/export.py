"""Write a snapshot as CSV exports for tools that read nothing else."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.export import write_export as write_folder
from marketlens.sources.tables import ParquetCatalog
from marketlens.workspace import job_dir, new_run_id


def write_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the eight tables as an export folder in the workspace and return their records."""
    return write_folder(ParquetCatalog(spark, folder), f"{job_dir(spark, 'export', folder)}/run={new_run_id()}")
