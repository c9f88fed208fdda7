"""Key audit of a snapshot: count the rows that joins would drop and set them aside."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.keys import RELATIONS, key_figures, unmatched_rows
from marketlens.sources.tables import PARQUET_FILES, ParquetCatalog
from marketlens.workspace import job_dir, new_run_id

COLUMNS = ["child_table", "key_column", "parent_table", "child_rows", "null_rows", "unmatched_rows", "unmatched_keys",
           "childless_keys"]


def audit_keys(tables: Mapping[str, DataFrame], root: str, names: Mapping[str, str]) -> DataFrame:
    """Write the unmatched rows of every relation, then the figures; return the figures.

    The rows of a relation go to ``<root>/<child>.<key>/run=<id>``. The figures under
    ``<root>/audits`` are written last, so a run that has them is complete.
    ``names`` gives the name that the report uses for each table.
    """
    run, figures = new_run_id(), None
    for r in RELATIONS:
        child, parent = tables[r.child], tables[r.parent]
        unmatched_rows(child, parent, r.key).write.mode("errorifexists").parquet(f"{root}/{names[r.child]}.{r.key}/run={run}")
        row = key_figures(child, parent, r.key).select(
            F.lit(names[r.child]).alias("child_table"), F.lit(r.key).alias("key_column"), F.lit(names[r.parent]).alias("parent_table"), "*"
        )
        figures = row if figures is None else figures.unionByName(row)
    path = f"{root}/audits/run={run}"
    figures.coalesce(1).write.mode("errorifexists").parquet(path)
    return figures.sparkSession.read.parquet(path).select(COLUMNS)


def audit_root(spark: SparkSession, folder: str) -> str:
    """Where the audits of a snapshot folder are kept."""
    return job_dir(spark, "unmatched_rows", folder)


def unmatched_rows_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per relation of the snapshot's tables, the rows and keys without a partner; the rows are written as tables."""
    return audit_keys(ParquetCatalog(spark, folder), audit_root(spark, folder), PARQUET_FILES)


# Reference SQL over the snapshot tables, used by the tests.

UNMATCHED_ROWS_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{PARQUET_FILES[r.child]}' AS child_table, '{r.key}' AS key_column, '{PARQUET_FILES[r.parent]}' AS parent_table,
       (SELECT COUNT(*) FROM {PARQUET_FILES[r.child]}) AS child_rows,
       (SELECT COUNT(*) FROM {PARQUET_FILES[r.child]} WHERE {r.key} IS NULL) AS null_rows,
       (SELECT COUNT(*) FROM {PARQUET_FILES[r.child]} c WHERE {r.key} IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM {PARQUET_FILES[r.parent]} p WHERE p.{r.key} = c.{r.key})) AS unmatched_rows,
       (SELECT COUNT(*) FROM (SELECT {r.key} FROM {PARQUET_FILES[r.child]} WHERE {r.key} IS NOT NULL
          EXCEPT SELECT {r.key} FROM {PARQUET_FILES[r.parent]}) u) AS unmatched_keys,
       (SELECT COUNT(*) FROM (SELECT {r.key} FROM {PARQUET_FILES[r.parent]} WHERE {r.key} IS NOT NULL
          EXCEPT SELECT {r.key} FROM {PARQUET_FILES[r.child]}) v) AS childless_keys"""
    for r in RELATIONS
)
