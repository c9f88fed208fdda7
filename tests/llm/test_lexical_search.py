"""Ranked search against scores computed in plain Python, on small made-up texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from marketlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, query int, score string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, queries, k):
    counts = [(row[0], Counter(terms(row[1]))) for row in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    found = set()
    for item, text in set(queries):
        scores = []
        for doc, c in counts:
            norm = 25 + 75 * c.total() * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
                for t in terms(text)
            )
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found |= {(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:k])}
    return found


@pytest.fixture(scope="module")
def docs():
    dice = np.random.default_rng(8)
    words = [f"w{i}" for i in range(300)] + ["The", "fähre", "好", "don't"]
    odds = 1 / np.arange(1, len(words) + 1)
    made = [(i, " ".join(dice.choice(words, int(dice.pareto(1) * 8) % 3000, p=odds / odds.sum())), 0, "x") for i in range(500)]
    same = [(1000 + i, "the fog lifted over w7 and w250", 0, "x") for i in range(40)]
    return made + same + [(2000, None, 0, "x"), (2001, "", 0, "x"), (2002, "...", 0, "x"), (None, "w7 w250", 0, "x"), (1000, "w9 w9 w9", 0, "x")]


def test_best_documents_equal_scores_of_every_document(spark, docs):
    queries = [(0, "W7 fog w250, w7!"), (1, "nothing-known"), (2, None), (3, "w0 w1 w2 w3 w299"), (3, "w0 w1 w2 w3 w299"), (4, "Fähre 好"), (5, "w9 " * 150)]
    table = spark.createDataFrame(docs, DOCS)
    got = lexical_search.rank_documents(table, spark.createDataFrame(queries, "item_id long, text string"), k=7).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == expected(docs, queries, 7)


def test_queries_in_several_groups(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 40)
    queries = [(i, f"w{i} w{2 * i} fog") for i in range(12)]
    got = lexical_search.rank_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(queries, "item_id long, text string"), k=3)
    assert set(map(tuple, got.collect())) == expected(docs, queries, 3)


def test_empty_tables(spark, docs):
    table, queries = spark.createDataFrame(docs, DOCS), spark.createDataFrame([(1, "fog")], "item_id long, text string")
    assert lexical_search.rank_documents(table.limit(0), queries).count() == 0
    assert lexical_search.rank_documents(table, queries.limit(0)).count() == 0
