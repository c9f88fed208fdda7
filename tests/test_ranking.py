"""Distributed numbering, tiles and ranks equal Spark's window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.customers import spend_tiers
from marketlens.operators.ranking import POSITION, TOTAL, number_rows, rank_within, tile_of


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 7, 9, 13, 59])
def test_tile_formula_equals_ntile(spark, n):
    df = spark.range(1, n + 1).withColumnRenamed("id", "p")
    got = df.select("p", tile_of(F.col("p"), F.lit(n), 4).alias("t"),
                    F.ntile(4).over(Window.orderBy("p")).alias("want"))
    assert all(r["t"] == r["want"] for r in got.collect())


def test_positions_are_a_permutation(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("k"))
    numbered = number_rows(df, [F.col("k")], ranges=6)
    rows = numbered.select("k", POSITION, TOTAL).collect()
    assert sorted(r[POSITION] for r in rows) == list(range(1, 501))
    assert all(r[POSITION] == r["k"] + 1 and r[TOTAL] == 500 for r in rows)


def test_spend_tiers_equal_ntile_with_ties_and_nulls(spark):
    rnd = random.Random(3)
    # Made-up people: heavy ties and some unknown spend.
    people = [(f"u{i:03d}", None if i % 17 == 0 else float(rnd.choice([5, 10, 10, 10, 20, 35])))
              for i in range(203)]
    df = spark.createDataFrame(people, "customer_unique_id string, total_spent double")
    got = {r[0]: r[2] for r in spend_tiers(df, ranges=5).collect()}
    w = Window.orderBy(F.col("total_spent").desc_nulls_last(), "customer_unique_id")
    want = {r[0]: r[1] for r in df.select("customer_unique_id", F.ntile(4).over(w)).collect()}
    assert got == want


def test_few_people_give_fewer_tiers(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", 2.0), ("c", 1.0)], "customer_unique_id string, total_spent double")
    assert [r["quartile"] for r in spend_tiers(df).orderBy("customer_unique_id").collect()] == [1, 2, 3]


def test_rank_within_equals_window_rank(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["a", "b", None]), f"s{i}", rnd.choice([None, 1.0, 2.0, 2.0, 3.0]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "cat string, seller string, total double")
    got = {(r["cat"], r["seller"]): r["_rank"] for r in rank_within(df, ["cat"], "total", ["seller"], 7).collect()}
    w = Window.partitionBy("cat").orderBy(F.col("total").desc_nulls_last())
    want = {(r["cat"], r["seller"]): r["rk"] for r in df.select("cat", "seller", F.rank().over(w).alias("rk")).collect()}
    assert got == want
