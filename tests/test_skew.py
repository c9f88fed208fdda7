"""Hot keys: one seller with a third of all lines, one order copied many
times, one category holding most products. Results must stay exact.

The skewed tables are derived by the test from the sf0.01 snapshot and
written to a scratch folder; the reference SQL reads the same files.
"""

import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans import customers, delivery, revenue
from marketlens.sources.tables import PARQUET_FILES, read_table
from tests import expected
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark, data_root, tmp_path_factory):
    src = os.path.join(data_root, "sf0.01")
    out = str(tmp_path_factory.mktemp("skewed"))
    for name, stem in PARQUET_FILES.items():
        df = read_table(spark, src, name)
        if name == "order_items":
            df = df.withColumn("seller_id", F.when(F.xxhash64("order_id", "order_item_id") % 3 == 0, F.lit("hot-seller"))
                               .otherwise(F.col("seller_id")))
        if name == "orders":
            one = df.where(F.col("order_purchase_timestamp").isNotNull()).orderBy("order_id").limit(1)
            df = df.unionByName(one.crossJoin(spark.range(2000)).drop("id"))
        if name == "products":
            df = df.withColumn("product_category_name",
                               F.when(F.xxhash64("product_id") % 4 != 0, F.lit("hot_category"))
                               .otherwise(F.col("product_category_name")))
        df.write.parquet(os.path.join(out, f"{stem}.parquet"))
    return out


CASES = [
    (revenue, "seller_ranking", revenue.SELLER_RANKING_SQL),
    (revenue, "top_sellers", revenue.TOP_SELLERS_SQL),
    (revenue, "category_revenue", revenue.CATEGORY_REVENUE_SQL),
    (customers, "spend_tiers", customers.SPEND_TIERS_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_hot_keys_stay_exact(spark, skewed, module, name, sql):
    assert_same_rows(getattr(module, name)(spark, skewed), skewed, sql)


def test_a_hot_order_counts_every_copy(spark, skewed):
    expected.assert_rows(revenue.monthly_revenue(spark, skewed), expected.revenue_trend(skewed))
    expected.assert_rows(delivery.review_distribution(spark, skewed), expected.review_distribution(skewed))
