"""Corpus operators against brute force and round trips, on small tables with odd rows.

All texts, vectors and pages here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import (
    byte_pairs, corpus_scores, language, main_text, near_duplicates, packing, page_tree, quality, repeated_text, subword_lattice,
    vector_search, web_archive,
)

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LINE = "The ferry left the old harbour before the fog had lifted from the quiet bay and nobody waved. "
TEXTS = [
    LINE * 3, LINE * 3, LINE.upper(), None, "", "   ", "short", "ü" * 60, "x" * 3000, LINE + "Then it rained all week.\n" + LINE,
    "a b\tc\nd\x0be  f", "Äpfel und Öl, 12 Stück! “quoted” — done", "line\nline\nother\nline", "don't we'll   go  \n\n on ", "short",
    " ".join(f"w{i}" for i in range(5000)),
]
SCHEMA = "doc_id long, text string, lang string, kept string, length long, n_words string"


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with nulls, copies and columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "en", None, None, "x") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def raw(text: str | None) -> bytes:
    return (text or "").encode()


def test_repeated_strings_match_a_search_of_every_position(docs, none):
    got = {r["doc_id"]: r for r in repeated_text.repeat_summary(docs).collect()}
    first: dict[bytes, int] = {}
    for i, text in enumerate(map(raw, TEXTS)):
        covered = np.zeros(len(text), bool)
        for at in range(len(text) - 49):
            if first.setdefault(text[at:at + 50], i) < i:
                covered[at:at + 50] = True
        left = bytes(b for b, c in zip(text, covered) if not c)
        spans = int((covered & ~np.append(False, covered[:-1])[:len(covered)]).sum())
        row = got[i]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(text), len(text) - len(left), spans)
        assert row["kept_sha256"] == hashlib.sha256(left).hexdigest()
    assert repeated_text.repeat_summary(none).count() == 0
    cleaned = repeated_text.remove_repeats(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == len(TEXTS)


def test_fingerprints_and_groups(spark, docs, none):
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    prints = {}
    for i, text in enumerate(map(raw, TEXTS)):
        words = WORD.findall(text.lower())
        n = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[a:a + n]), 42) for a in range(len(words) - n + 1)] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert int(got[i]["fingerprint"], 16) == prints[i]
    assert got[1]["component_id"] == 0 and got[5]["component_id"] == 3
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({r["component_id"] for r in got.values()})


def test_one_row_of_a_group_stays_whatever_its_id(spark):
    texts = [(None, LINE), (None, LINE), (7, TEXTS[10]), (7, TEXTS[10]), (None, TEXTS[10]), (8, TEXTS[11])]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, LINE), (7, TEXTS[10]), (8, TEXTS[11])], key=str)


def test_links_join_chains_of_close_fingerprints(spark):
    dice = np.random.default_rng(3)
    values = dice.integers(-2**63, 2**63, 60).tolist()
    for value in values[:20]:
        for _ in range(3):
            value ^= sum(1 << int(b) for b in dice.choice(62, 3, replace=False))
            values.append(value)
    links = near_duplicates.fingerprint_links(spark.createDataFrame([(v,) for v in set(values)], "print long"))
    from marketlens.llm.components import connected_components

    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    group = {v: v for v in values}
    for _ in range(5):
        for a in values:
            near = [b for b in values if ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
            low = min(group[b] for b in near)
            group.update(dict.fromkeys(near, low))
    assert {v: roots.get(v, v) for v in values} == group


def test_packing_keeps_every_token_once(docs, none):
    pieces = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), 256).toPandas()
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    library.encode_special_tokens = True
    for i, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = pieces[pieces.doc_id == i].sort_values("start")
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in own.itertuples())
    placed = pieces.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 256
    assert packing.pack_documents(none, tokenizer("word_bpe_49k.json")).count() == 0


def test_byte_pairs_equal_the_library_and_decode_back(docs, none):
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = docs.select("doc_id", byte_pairs.encode(F.col("text"), path).alias("ids"))
    rows = ids.withColumn("back", byte_pairs.decode(F.col("ids"), path)).collect()
    for row in rows:
        assert row["ids"] == library.encode_ordinary(TEXTS[row["doc_id"]] or "")
        assert bytes(row["back"]) == raw(TEXTS[row["doc_id"]])
    assert byte_pairs.encoding_digests(none, path).count() == 0


def test_quality_figures_and_columns(docs, none):
    got = {r["doc_id"]: r for r in quality.quality_report(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = WORD.findall(raw(text))
        windows: dict[tuple, list[int]] = {}
        for a in range(len(words) - 4):
            windows.setdefault(tuple(words[a:a + 5]), []).append(a)
        covered = {a + k for places in windows.values() if len(places) > 1 for a in places for k in range(5)}
        lines = [line for line in raw(text).split(b"\n") if WORD.search(line)]
        want = (len(words), sum(len(w.decode()) for w in words), len(lines) - len(set(lines)), len(covered))
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == want
        assert row["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (row["base_failed"] and row["kept"])
    assert quality.keep_good_documents(docs).columns == docs.columns
    assert quality.quality_report(none).count() == 0


def prose(common: str, letters: str, n_words: int, seed: int) -> str:
    """Made-up text: every third word is common, the others are random letters."""
    dice = np.random.default_rng(seed)
    other = ["".join(dice.choice(list(letters), 5)) for _ in range(n_words)]
    return " ".join(dice.choice(common.split()) if common and i % 3 == 0 else word for i, word in enumerate(other))


ENGLISH = "the of and to in a is that for it"
LATIN = "abcdefghijklmnopqrstuvwxyz"


def test_texts_without_common_words_are_rejected_at_any_length(spark):
    rows = [(i, prose(ENGLISH, LATIN, 90 + 10 * i, i), "en") for i in range(40)]
    rows += [(100 + n, prose("", LATIN, n, n), "en") for n in (90, 400, 3000)]
    kept = quality.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == list(range(40))


def test_texts_are_compared_with_their_own_language_only(spark):
    cyrillic = "абвгдежзиклмнопрстуфхцчшэюя"
    rows = [(i, prose(ENGLISH, LATIN, 200, i), "en") for i in range(40)]
    rows += [(100 + i, prose("и в не на что", cyrillic, 200, i), "ru") for i in range(30)]
    rows += [(200, prose("και το", "αβγδεζηθικλμνξοπρστυφχψω", 300, 1), "el"), (201, prose("и в не на что", cyrillic, 300, 99), None)]
    rows += [(300, prose("", LATIN, 300, 2), "ru")]
    report = quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert [r["doc_id"] for r in report if not r["kept"]] == [300]
    assert [r["doc_id"] for r in report if r["word_distance"] is None] == [200, 201]


def test_distance_is_zero_for_equal_and_one_for_separate_histograms():
    p, q = np.array([[0.5, 0.5, 0.0]]), np.array([[0.0, 0.0, 1.0]])
    assert quality.jensen_shannon(p, p)[0] == 0 and quality.jensen_shannon(p, q)[0] == pytest.approx(1)


def test_languages_of_held_out_documents_and_mixed_spans(spark, medium):
    table = spark.read.parquet(f"{medium}/documents.parquet")
    found = language.held_out_languages(table).where("held_out").join(table.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    model = language.fit_language_model(table)
    rows = spark.createDataFrame([(None,), ("",), ("12 34 --",)], "text string")
    assert {tuple(r["f"]) for r in rows.select(language.identify_language(F.col("text"), model).alias("f")).collect()} == {("und", 0.0)}
    assert language.held_out_languages(table.limit(0)).count() == 0


def test_texts_in_no_learned_language_are_dropped(spark):
    dice = np.random.default_rng(4)
    german = "Die Fähre verließ den alten Hafen bevor sich der Nebel über der stillen Bucht gehoben hatte und niemand winkte".split()
    rows = [(i, " ".join(dice.choice(words, 80)), lang) for i in range(60) for lang, words in [("de", german) if i % 2 else ("en", LINE.split())]]
    finnish = "Lautta lähti vanhasta satamasta ennen kuin sumu oli hälvennyt hiljaisen lahden yltä eikä kukaan vilkuttanut "
    rows += [(100, finnish * 3, None), (101, prose("", LATIN, 80, 1), None), (102, LINE * 3, None), (103, "12 34", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in language.keep_known_languages(table).select("doc_id").collect()}
    assert kept == {*range(60), 102}
    rare = table.where("lang = 'en' or doc_id = 1")
    assert "de" in language.fit_language_model(rare, sample_docs=4).languages


def test_languages_are_learned_from_every_document(spark):
    # Made-up texts of one letter, so that each document adds one triple.
    table = spark.range(60_000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'a', 'b') AS text", "'xx' AS lang")
    model = language.fit_language_model(table)
    counts = np.sort(np.exp(model.triples[:, 0]))[::-1] * (60_000 + language.SLOTS / 2)
    assert counts[:3] == pytest.approx([40_000.5, 20_000.5, 0.5], rel=1e-5)


def test_best_labels_equal_an_exhaustive_search():
    scores = np.random.default_rng(1).normal(0, 3, (7, 3)).astype(np.float32)
    labels = language.best_labels(scores, np.array([0, 7]), 2.0)

    def value(path):
        return sum(float(scores[i, k]) for i, k in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))

    assert value(labels.tolist()) == pytest.approx(max(value(p) for p in np.ndindex(*[3] * 7)), abs=1e-4)


def test_word_probability_sums_over_all_segmentations():
    lattice = subword_lattice.Lattice([b" a", b"b", b"ab", b" ab", b"a", b" "])
    p = dict(zip(lattice.pieces, np.exp(lattice.log_p)))

    def total(word: bytes) -> float:
        return 1.0 if not word else sum(p[word[:n]] * total(word[n:]) for n in range(1, len(word) + 1) if word[:n] in p)

    data = np.frombuffer(b"abab b", np.uint8)
    got = subword_lattice.word_log_probabilities(data, np.array([0, 5]), np.array([4, 6]), lattice)
    assert got == pytest.approx([math.log(total(b" abab")), math.log(total(b" b"))])


def test_base_scores_follow_the_word_counts(docs, none):
    held_out = F.col("doc_id") % 3 == 0
    pieces = subword_lattice.read_vocabulary(tokenizer("piece_bpe_32k.model"))
    tokens = [[*WORD.findall(raw(t).lower()), b"\n"] for t in TEXTS]
    counts = Counter(w for i, words in enumerate(tokens) if i % 3 for w in words)
    total = sum(counts.values())
    for row in corpus_scores.score_documents(docs, held_out, pieces).collect():
        words = tokens[row["doc_id"]]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
    assert corpus_scores.score_documents(none, held_out, pieces).count() == 0


def test_search_equals_all_inner_products(spark):
    dice = np.random.default_rng(5)
    vectors = [dice.normal(0, 0.2, 16).tolist() for _ in range(400)] + [[0.1] * 16] * 30 + [None, [float("nan")] * 16, [None] * 16, [0.0] * 16]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    steps = table.select("vec_id", vector_search.whole_steps(F.col("embedding")).alias("steps"))
    got = vector_search.nearest_by_inner_product(steps, steps.where("vec_id % 50 = 0"), 7).collect()
    valid = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all()}
    want = set()
    for q in (i for i in valid if i % 50 == 0):
        best = sorted((-int(valid[q] @ v), i) for i, v in valid.items() if i != q)[:7]
        want |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    assert set(map(tuple, got)) == want


def test_archives_give_back_every_page(spark):
    html = ["<p>one</p>", "<p>two</p>", None, "<p>one</p>", "", "é" * 5000]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://x.example/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    rows = {r["page_id"]: r for r in web_archive.read_archive(*web_archive.write_archive(pages)).collect()}
    assert [rows[i]["refers_to"] for i in range(6)] == [3, None, 4, None, None, None]
    assert all(bytes(r["payload"]) == raw(html[i]) for i, r in rows.items() if r["record_type"] == "response")
    assert all(r["payload_digest"] == web_archive.payload_digest(raw(html[i])) for i, r in rows.items())
    assert web_archive.read_archive(*web_archive.write_archive(pages.limit(0))).count() == 0


def test_pages_without_an_id_are_archived(spark):
    pages = spark.createDataFrame([(None, "a", "<p>one</p>"), (4, "b", "<p>one</p>"), (None, "c", "<p>two</p>")], "page_id long, url string, html string")
    rows = web_archive.read_archive(*web_archive.write_archive(pages)).collect()
    got = [(r["page_id"], r["refers_to"], r["payload"] and bytes(r["payload"])) for r in rows]
    assert sorted(got, key=str) == sorted([(None, 4, None), (4, None, b"<p>one</p>"), (None, None, b"<p>two</p>")], key=str)


def test_main_text_leaves_out_what_surrounds_the_article(spark, medium):
    trees = main_text.fit_element_trees(spark.read.parquet(f"{medium}/pages.parquet"))
    page = (f"<body><nav><a>Home</a></nav><div class='post'><h1>Fog &amp; ferry</h1><p>{LINE}<p>{LINE} End.</div>"
            f"<div id='comments'><p>I was there. {LINE}</p></div><footer>Imprint</footer>")
    rows = spark.createDataFrame([(0, page), (1, None), (2, "")], "page_id long, html string")
    text = [r["t"] for r in rows.orderBy("page_id").select(main_text.extract_main_text(F.col("html"), trees).alias("t")).collect()]
    assert text == [f"Fog & ferry\n{LINE.strip()}\n{LINE} End.".replace("  ", " "), "", ""]


def test_main_text_of_tables_where_few_or_no_pages_mark_it(spark, medium):
    page = f"<body><nav><a href='/'>Home</a> <a href='/a'>All</a></nav><div class='post'><p>{LINE}<p>{LINE} End.</div><footer>Imprint</footer>"
    plain = spark.range(300).select(F.col("id").alias("page_id"), F.concat(F.lit(page), F.col("id").cast("string")).alias("html"))
    marked = spark.read.parquet(f"{medium}/pages.parquet").select("page_id", "html").limit(20)
    for table in (plain, plain.union(marked)):
        trees = main_text.fit_element_trees(table, sample_pages=20)
        texts = plain.limit(3).select(main_text.extract_main_text(F.col("html"), trees).alias("t")).collect()
        assert all(LINE.strip() in r["t"] and "Home" not in r["t"] for r in texts)


def test_main_text_keeps_lists_tables_captions_and_bare_text(spark, medium):
    trees = main_text.fit_element_trees(spark.read.parquet(f"{medium}/pages.parquet"))
    text, menu, foot = LINE.strip(), "<nav><a href='/'>Home</a> <a href='/a'>All</a></nav>", "<footer>Imprint</footer>"
    start, end = f"<body>{menu}<article><h1>Fog</h1><p>{text}</p>", f"<p>{text}</p></article>{foot}"
    cases = {
        f"{start}<ul><li>{text}</li><li>Bring a coat.</li></ul>{end}": ["Fog", text, text, "Bring a coat.", text],
        f"{start}<table><tr><td>Ferry</td><td>{text}</td></tr></table>{end}": ["Fog", text, "Ferry", text, text],
        f"{start}<figure><img src='a'><figcaption>The old harbour.</figcaption></figure>{end}": ["Fog", text, "The old harbour.", text],
        f"{start}<p>One <svg viewBox='0'/> two <script>x()</script> three.</p>{end}": ["Fog", text, "One two three.", text],
        f"<body>{menu}{text} <b>Really.</b>{foot}": [f"{text} Really."],
        f"{text} {text}": [f"{text} {text}"],
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "page_id long, html string").orderBy("page_id")
    found = rows.select(main_text.extract_main_text(F.col("html"), trees).alias("t")).collect()
    assert [r["t"].split("\n") for r in found] == [[" ".join(x.split()) for x in lines] for lines in cases.values()]


def test_tree_decoding_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(5)
    allowed = {(0, 0), (0, 1), (1, 1), (1, 2), (2, 2)}
    for _ in range(60):
        parents = [-1] + [int(rng.integers(0, i)) for i in range(1, 7)]
        nodes = [page_tree.Node("div", frozenset(), p) for p in parents]
        margins = rng.normal(size=7)
        worth = lambda main: -np.log1p(np.exp(np.where(main, -2, 2) * margins))[1:].sum()
        labellings = (s for s in itertools.product(range(3), repeat=7) if s[0] == 0 and all((s[p], s[i]) in allowed for i, p in enumerate(parents) if i))
        best = max(worth(np.array(s) == 1) for s in labellings)
        assert np.isclose(worth(main_text.decode_tree(nodes, margins)), best)


def test_common_words_are_counted_in_every_document(spark):
    # Made-up texts: each of ten words stands in exactly a tenth of the documents.
    docs = spark.range(12_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("All w"), F.col("id") % 10).alias("text"), F.lit("xx").alias("lang")
    )
    assert quality.common_words(docs) == {"xx": ["all", *(f"w{i}" for i in range(10))]}
