"""Rows whose key has no partner in the table it refers to.

Inner joins drop such rows without a word. The audit counts them per relation,
and ``unmatched_rows`` gives them back whole, to be repaired and loaded again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Relation:
    """Column ``key`` of table ``child`` names rows of table ``parent``, in a column of the same name."""

    child: str
    key: str
    parent: str


# The relations of the marketplace tables, by catalog name.
RELATIONS = [
    Relation("orders", "customer_id", "customers"),
    Relation("order_items", "order_id", "orders"),
    Relation("order_payments", "order_id", "orders"),
    Relation("order_reviews", "order_id", "orders"),
    Relation("order_items", "product_id", "products"),
    Relation("order_items", "seller_id", "sellers"),
    Relation("products", "product_category_name", "product_category_name_translation"),
]


def key_figures(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """One row that says how well the child's keys match the parent's.

    ``child_rows`` and ``null_rows`` (without a key), ``unmatched_rows`` and
    ``unmatched_keys`` (a key that the parent lacks), ``childless_keys`` (parent keys
    that no child row has). Keys are compared as stored, and repeated parent rows
    change nothing. Both sides are reduced to distinct keys first, so one full
    join of keys answers everything and a hot key is one row.
    """
    uses = child.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
    known = parent.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.lit(True).alias("known")).distinct()
    both = uses.join(known, "key", "full")
    lost = F.col("key").isNotNull() & F.col("known").isNull()
    zero = F.lit(0).cast("long")
    return both.agg(
        F.coalesce(F.sum("rows"), zero).alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("rows"))), zero).alias("null_rows"),
        F.coalesce(F.sum(F.when(lost, F.col("rows"))), zero).alias("unmatched_rows"),
        F.count_if(lost).alias("unmatched_keys"),
        F.count_if(F.col("known") & F.col("rows").isNull()).alias("childless_keys"),
    )


def unmatched_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """The child's rows, repeats included, with a key that the parent lacks."""
    return child.where(F.col(key).isNotNull()).join(parent.select(key).distinct(), key, "left_anti").select(child.columns)
