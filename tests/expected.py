"""What the marts must hold, worked out row by row in plain Python from the snapshot files."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from fractions import Fraction

import pandas as pd
import pyarrow.parquet as pq

from marketlens.operators.risk import FEATURES, IDS
from tests.compare import rows_of


def read(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def grouped(rows: list[dict], key: str) -> dict:
    found = defaultdict(list)
    for row in rows:
        found[row[key]].append(row)
    return found


def rounded(value: Fraction, places: int, how: str) -> float:
    return float((Decimal(value.numerator) / Decimal(value.denominator)).quantize(Decimal(1).scaleb(-places), how))


def line_cents(line: dict) -> int | None:
    parts = [line["price"], line["freight_value"]]
    return None if any(p is None or p != p for p in parts) else sum(round(100 * p) for p in parts)


def outcome(order: dict) -> int | None:
    """1 for late, 0 for on time, None if it cannot be told."""
    came, due = order["order_delivered_customer_date"], order["order_estimated_delivery_date"]
    return None if came is None or due is None else int(came > due)


def revenue_trend(folder: str) -> list[dict]:
    """The monthly series with everything that any of its marts shows."""
    lines, cents, orders = grouped(read(folder, "order_items"), "order_id"), defaultdict(list), defaultdict(set)
    for order in read(folder, "shop_orders"):
        bought = order["order_purchase_timestamp"]
        if bought and lines[order["order_id"]]:
            month = dt.datetime(bought.year, bought.month, 1)
            orders[month].add(order["order_id"])
            cents[month] += [c for c in map(line_cents, lines[order["order_id"]]) if c is not None]
    rows, total = [], 0
    for month in sorted(orders):
        own, before = sum(cents[month]), rows[-1] if rows else None
        total += own
        growth = None
        if before and min(len(orders[month]), before["order_count"]) >= 10 and before["cents"]:
            growth = rounded(Fraction(100 * (own - before["cents"]), before["cents"]), 2, ROUND_HALF_UP)
        rows.append({"month": month, "revenue": own / 100, "order_count": len(orders[month]), "running_total": total / 100,
                     "mom_growth_pct": growth, "cents": own})
    return rows


def review_counts(folder: str) -> Counter:
    """Reviews by (late, score)."""
    reviews = grouped(read(folder, "order_reviews"), "order_id")
    return Counter(
        (outcome(order), review["review_score"])
        for order in read(folder, "shop_orders") if outcome(order) is not None for review in reviews[order["order_id"]]
    )


def review_distribution(folder: str) -> list[dict]:
    return [{"delivery_status": ("On Time", "Late")[late], "review_score": score, "reviews": n} for (late, score), n in review_counts(folder).items()]


def review_pivot(folder: str) -> list[dict]:
    counts = review_counts(folder)
    return [{"review_score": s, "late": counts[1, s], "on_time": counts[0, s]} for s in {score for _, score in counts}]


def review_share(folder: str) -> list[dict]:
    table = review_pivot(folder)
    total = {c: sum(row[c] for row in table) for c in ("late", "on_time")}
    return [{"review_score": row["review_score"]} | {
        f"{c}_pct": rounded(Fraction(100 * row[c], total[c]), 1, ROUND_HALF_EVEN) if total[c] else None for c in total
    } for row in table]


def delivery_features(folder: str) -> list[dict]:
    lines = grouped(read(folder, "order_items"), "order_id")
    products, sellers, people = (
        {row[key]: row for row in read(folder, name)}
        for name, key in (("products", "product_id"), ("sellers", "seller_id"), ("customers", "customer_id"))
    )
    rows = []
    for order in read(folder, "shop_orders"):
        if outcome(order) is None or order["customer_id"] not in people:
            continue
        bought = order["order_purchase_timestamp"]
        days = bought and (order["order_estimated_delivery_date"].date() - bought.date()).days
        for line in lines[order["order_id"]]:
            if line["product_id"] in products and line["seller_id"] in sellers:
                known = people[order["customer_id"]] | products[line["product_id"]] | sellers[line["seller_id"]] | line
                known |= {"estimated_delivery_days": days, "is_late": outcome(order)}
                rows.append({c: known[c] for c in [*IDS, *FEATURES, "is_late"]})
    return rows


def impute_features(folder: str) -> list[dict]:
    return [row | {c: 0.0 if row[c] is None or row[c] != row[c] else float(row[c]) for c in FEATURES} for row in delivery_features(folder)]


def seller_late_rate(folder: str) -> list[dict]:
    late = {seller: [row["is_late"] for row in rows] for seller, rows in grouped(delivery_features(folder), "seller_id").items()}
    return [{"seller_id": s, "lines": len(x), "late_lines": sum(x), "late_rate": sum(x) / len(x)} for s, x in late.items()]


def classes(folder: str) -> Counter:
    return Counter(row["is_late"] for row in delivery_features(folder))


def label_balance(folder: str) -> list[dict]:
    found = classes(folder)
    return [{"is_late": k, "n_rows": n, "total_rows": found.total()} for k, n in found.items()]


def training_readiness(folder: str) -> list[dict]:
    found = classes(folder)
    rarest = min(found.values(), default=0)
    status = "single_class" if len(found) < 2 else "too_few_rows" if found.total() < 10 else "ok"
    return [{"n_rows": found.total(), "n_classes": len(found), "min_class_count": rarest, "can_stratify": rarest >= 2, "status": status}]


def majority_baseline(folder: str) -> list[dict]:
    found = classes(folder)
    tests = -(-found.total() // 5)
    test = {1: int(Fraction(tests * found[1], found.total()) + Fraction(1, 2))}
    test[0] = tests - test[1]
    usual = int(found[1] - test[1] > found[0] - test[0])
    return [{"majority_class": usual, "baseline_accuracy": test[usual] / tests}]


def kpis(folder: str) -> list[dict]:
    found, scores = classes(folder), [r["review_score"] for r in read(folder, "order_reviews") if r["review_score"] is not None]
    return [{
        "total_revenue": revenue_trend(folder)[-1]["running_total"], "total_orders": len({o["order_id"] for o in read(folder, "shop_orders")}),
        "late_rate": found[1] / found.total(), "avg_review": sum(scores) / len(scores),
    }]


def assert_rows(df, rows: list[dict]) -> None:
    """The result has exactly these rows, in any order; further keys of the rows are ignored."""
    got, want = df.toPandas(), pd.DataFrame(rows, dtype=object)
    assert set(got.columns) <= set(want.columns)
    assert rows_of(got, list(got.columns)) == rows_of(want, list(got.columns))
