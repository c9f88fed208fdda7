"""Source divergences against plain Python on small made-up tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, term string, rank int"


def expected(rows, min_docs, top):
    uses, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        words = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        uses[lang, source].update(words)
        docs[lang].update(set(words))
        groups[lang].add(source)
    found = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        whole = shares(sum((uses[lang, s] for s in sources), Counter()))
        own = {s: shares(uses[lang, s]) for s in sources}
        for s in sources:
            pairs = [(o, sum(gap(own[s][t], own[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, gap(own[s][t], whole[t])) for t in kept if uses[lang, s][t] and own[s][t] > whole[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:limit]
                found |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    return found


@pytest.fixture(scope="module")
def rows():
    dice = np.random.default_rng(2)
    words = ["The", "fog", "fähre", "ship", "Öl", "42", "don't", "x9y", "好", "rain", "bay", "ISLE"]
    made = [
        (i, " ".join(dice.choice(words, dice.integers(0, 12))), str(dice.choice(["en", "de"])), f"s{dice.integers(7)}", "t", 1)
        for i in range(150)
    ]
    odd = [(200, None, None, None, "t", 1), (201, "", "fr", "s1", "t", 1), (202, "seul", "fr", "s2", "t", 1), (203, "fog fog", None, "s1", "t", 1)]
    return made + odd + made[:5]


@pytest.mark.parametrize("blocks", [(64, 4096), (2, 3)])
def test_all_values_and_ranks(spark, rows, blocks, monkeypatch):
    monkeypatch.setattr(source_audit, "BLOCK_SOURCES", blocks[0])
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", blocks[1])
    got = source_audit.source_divergence(spark.createDataFrame(rows, SCHEMA), min_docs=3, top_terms=4).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == expected(rows, 3, 4)


def test_an_empty_table_has_no_sources(spark, rows):
    assert source_audit.source_divergence(spark.createDataFrame(rows, SCHEMA).limit(0)).count() == 0


def test_shares_stay_exact_for_very_large_counts(spark):
    uses, total, terms = 7 * 10**13 + 3, 9 * 10**13 + 1, 10**6 + 7
    share = source_audit._share(F.lit(uses), F.lit(total), F.lit(terms))
    assert spark.range(1).select(share).first()[0] == 1 + 10**9 * (uses + 2) // (total + 2 * terms)
