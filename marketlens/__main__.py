"""Command line: run one job on a Parquet snapshot folder.

    python -m marketlens revenue_trend /data/snapshot
    python -m marketlens build_marts /data/snapshot
    python -m marketlens seller_ranking /data/snapshot --output /data/out/seller_ranking

Without ``--output`` the first rows are shown; with it the result is
written as Parquet to that new path (an existing path is refused). Pass Spark settings with ``--conf key=value``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from marketlens.plans import (
    audit, backtest, customers, delivery, export, ingest, marts, model, payments, quality, report, revenue, streams,
)

JOBS = {
    name: getattr(module, name)
    for module, names in [
        (revenue, ["monthly_revenue", "running_revenue", "revenue_growth", "revenue_trend",
                   "approx_monthly_orders", "category_revenue", "category_revenue_english",
                   "top_categories", "seller_ranking", "seller_ranking_by_state", "top_sellers",
                   "category_list"]),
        (customers, ["customer_spend", "spend_tiers", "tier_summary", "approx_spend_tiers",
                     "repeat_purchase_cohorts", "retention_offer_list"]),
        (delivery, ["delivery_status", "review_distribution", "review_pivot", "review_share",
                    "seller_late_rate", "fulfilment_review"]),
        (quality, ["order_diagnostics", "health_check", "label_balance"]),
        (payments, ["payment_mix", "payment_reconciliation"]),
        (audit, ["unmatched_rows_audit"]),
        (backtest, ["late_model_backtest"]),
        (model, ["delivery_features", "impute_features", "training_readiness", "stratified_split",
                 "standardize_features", "fit_late_model", "predict_late", "majority_baseline",
                 "model_metrics", "late_model_training", "score_checkout_risk"]),
        (report, ["kpis", "approx_kpis", "summary_facts"]),
        (ingest, ["parse_timestamps", "coerce_date_columns", "review_response_time"]),
        (marts, ["build_marts"]),
        (export, ["write_export"]),
        (streams, ["stream_monthly_revenue", "stream_revenue_trend", "stream_category_revenue",
                   "stream_seller_ranking", "stream_customer_spend", "stream_review_distribution",
                   "stream_order_diagnostics", "stream_health_check", "stream_late_risk_scoring"]),
    ]
    for name in names
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="Parquet snapshot folder")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"marketlens-{args.job}")
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = JOBS[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
