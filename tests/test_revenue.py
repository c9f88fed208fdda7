"""Revenue, category and seller marts against reference SQL and row-by-row expectations."""

import os

import pytest

from marketlens.plans import revenue as plans
from tests import expected
from tests.compare import assert_same_rows

CASES = [
    ("category_revenue", plans.CATEGORY_REVENUE_SQL),
    ("category_revenue_english", plans.CATEGORY_REVENUE_ENGLISH_SQL),
    ("top_categories", plans.TOP_CATEGORIES_SQL),
    ("seller_ranking", plans.SELLER_RANKING_SQL),
    ("top_sellers", plans.TOP_SELLERS_SQL),
    ("category_list", plans.CATEGORY_LIST_SQL),
]


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, snapshot, name, sql):
    folder = os.path.join(data_root, snapshot)
    assert_same_rows(getattr(plans, name)(spark, folder), folder, sql)


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["monthly_revenue", "running_revenue", "revenue_growth", "revenue_trend"])
def test_monthly_series_row_by_row(spark, data_root, snapshot, name):
    folder = os.path.join(data_root, snapshot)
    rows = expected.revenue_trend(folder)
    if name == "revenue_trend":
        rows = [row | {"month": row["month"].strftime("%Y-%m")} for row in rows]
    expected.assert_rows(getattr(plans, name)(spark, folder), rows)
