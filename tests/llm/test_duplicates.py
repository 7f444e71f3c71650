"""Exact copies and similar texts, against plain-Python results on small rows."""

import hashlib
import itertools
import random
import re

import pytest

from salesflow.llm import exact_dedup, ngram_join, quality_rules
from salesflow.llm.common import read_corpus

SCHEMA = "doc_id long, text string, kept string"
# Made up for the tests; "kept" clashes with a result column.
ODD_TEXTS = [None, "", " \n", "a", "A", "a b", "ab", "a\tb", "b a", "é x", "é x", "a b " * 30_000, "a b" * 9]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)


def test_exact_copies_match_plain_python(spark):
    texts = ODD_TEXTS + ["same text"] * 40 + ["same  text", "sametext"]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    expected = {
        i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(content.encode()).hexdigest())
        for content, g in groups.items() for _, i in g
    }
    got = exact_dedup.find_copies(_docs(spark, texts), salts=3).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected
    kept = exact_dedup.keep_first_copies(_docs(spark, texts))
    assert kept.columns == ["doc_id", "text", "kept"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, e in expected.items() if e[2])


def _components(texts, n, percent):
    sets = []
    for t in texts:
        words = (t or "").encode().lower().split()
        sets.append({tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set())
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("block_docs", "percent", "exact"), [(1024, 85, False), (4, 85, False), (1024, 40, True), (4, 85, True)])
def test_similar_texts_match_all_pairs(spark, block_docs, percent, exact):
    draw = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    texts = list(ODD_TEXTS)
    for _ in range(6):  # families whose members drift away from the first
        text = draw.choices(words, k=draw.randrange(20, 120))
        for _ in range(9):
            texts.append(" ".join(text))
            text = list(text)
            text[draw.randrange(len(text))] = draw.choice(words)
    got = ngram_join.link_similar(_docs(spark, texts), n=4, percent=percent, block_docs=block_docs, exact=exact).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _components(texts, 4, percent)


def test_bands_miss_no_pair_of_the_corpus(spark, sf001):
    docs = read_corpus(spark, sf001, "documents")
    by_bands, by_ngrams = (ngram_join.link_similar(docs, n=4, percent=85, exact=exact) for exact in (False, True))
    assert by_bands.filter("doc_id != component_id").count() > 0
    assert by_bands.exceptAll(by_ngrams).isEmpty() and by_ngrams.exceptAll(by_bands).isEmpty()


def test_a_common_passage_does_not_multiply_the_work(spark, monkeypatch):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(5_000)]
    passage = draw.choices(words, k=70)
    texts = [" ".join(passage + draw.choices(words, k=60)) for _ in range(300)]
    texts += [f"{t} end" for t in texts[::10]]
    link, dealt = ngram_join._link_blocks, []

    def counted(rows, *options):
        place = [c for c in rows.columns if c in ("family", "block", "part")]
        dealt.extend(r["count"] for r in rows.groupBy(*place).count().collect())
        return link(rows, *options)

    monkeypatch.setattr(ngram_join, "_link_blocks", counted)
    got = ngram_join.link_similar(_docs(spark, texts), n=4, percent=80, block_docs=8).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _components(texts, 4, 80)
    assert max(dealt) < 50 and sum(dealt) < 5 * len(texts)


def test_empty_tables(spark):
    empty = _docs(spark, [])
    assert exact_dedup.find_copies(empty).count() == 0
    assert ngram_join.link_similar(empty).count() == 0


def test_rows_go_for_their_own_text_only(spark):
    # Ids are shared by different texts, repeated or missing.
    base = " ".join(f"word{i}" for i in range(80))
    unique, copy, near = f"{base} alpha", "b " + " ".join(f"x{i}" for i in range(90)), "b " + " ".join(f"x{i}" for i in range(91))
    rows = [(1, unique), (1, copy), (0, copy), (0, copy), (None, "only " * 3), (None, "only " * 3), (None, near), (5, None), (6, "")]
    docs = spark.createDataFrame([(*r, "k") for r in rows], "doc_id long, text string, text_sha256 string")
    kept = exact_dedup.keep_first_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == sorted(
        [("1", unique), ("0", copy), ("None", "only " * 3), ("None", near), ("6", "") if kept.filter("doc_id = 6").count() else ("5", None)],
        key=lambda r: (r[0], r[1]))
    left = ngram_join.keep_one_of_similar(docs)
    assert left.columns == docs.columns
    texts = [(r.doc_id, r.text) for r in left.collect()]
    assert (1, unique) in texts and (1, copy) not in texts and (None, near) not in texts and (0, copy) in texts
    assert (5, None) in texts and (6, "") in texts
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    good = quality_rules.keep_good_documents(docs, labels).collect()
    assert len(good) == 5 and {r.text for r in good} == {unique, copy, near}
