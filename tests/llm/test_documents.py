"""Personal data, quality, toxicity, mixing and packing on small made-up rows."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesflow.llm import mixing, packing, personal_data, quality_rules, toxicity
from salesflow.llm.queries import tokenizer_file

# Invented addresses and numbers; the card number is the usual test number.
PERSONAL = [
    (0, None), (1, ""), (2, "\U0001F600 write x@y.zz or +1 (555) 010-9999."),
    (3, "4111 1111 1111 1111, not 4111 1111 1111 1112"), (4, "10.0.0.255 10.0.0.256 1.2.3.4.5.6.7.8"),
    (5, "a@b.c_d@e.f"), (6, "a" * 100_000), (7, "1.1." * 3_000),
]


def test_personal_values(spark):
    docs = spark.createDataFrame(PERSONAL, "doc_id long, text string")
    found = personal_data.find_personal_data(docs)
    spans = {r[0]: r[1] for r in found.select("doc_id", personal_data.span_text(F.col("values"))).collect()}
    assert spans[2] == "email:8:14,phone:18:35"
    assert spans[3] == "card:0:19"
    assert spans[4] == "ip:0:10,ip:22:29,ip:30:37"
    assert spans[5] == "email:0:5,email:5:11"
    assert spans[0] == spans[1] == spans[6] == ""
    assert spans[7].count("ip") == 1_500
    text = {r.doc_id: r.text for r in personal_data.redact(docs, found).collect()}
    assert text[2] == "\U0001F600 write [EMAIL] or [PHONE]."
    assert text[0] is None


def test_terms_that_disclose_a_value_are_found(spark):
    rows = [(i, f"{w} asked the zorblax desk, ann@corp.example, about {w}") for i, w in enumerate(
        ["rain", "snow", "wind", "hail"])]
    rows += [(10 + i, f"the desk number {i} asked about rain and snow " * 20) for i in range(30)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    terms = Counter(t.value for r in found.collect() for t in r.terms)
    assert terms == {"zorblax": 4}


def test_terms_beside_many_rare_values_are_found(spark):
    # Made-up addresses that each occur once, with one word beside all of them; rows repeat and share ids.
    places = "harbour station market library museum bakery".split()
    rows = [(i, f"{p} people reach zorblax user{i}@corp.example for {p} things") for i, p in enumerate(places)]
    rows += [(0, "zorblax"), rows[1], rows[1], (None, "zorblax")]
    rows += [(10 + i, f"people reach the {p} for things {i} " * 20) for i, p in enumerate(places * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.find_personal_data(docs).collect()
    assert len(found) == len(rows)
    assert Counter(t.value for r in found for t in r.terms) == {"zorblax": 10}
    assert sorted(t.start for r in found if r.doc_id == 0 for t in r.terms) == [0, 21]


def test_text_statistics_match_plain_python(spark):
    texts = [None, "", " ", "a", "a b c d a b c", "x x x x x", "l1 #\nl1 #\n\n \nL1 #", "a b c " * 500, "one two three four"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality_rules.text_statistics(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))


def test_learned_rules_reject_junk_only(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(i, f"{good} {i}" if i % 4 else f"{good} {i} ".replace(" ", "## ")) for i in range(400)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, rule string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400, 1)], "doc_id long, quality int")
    kept = quality_rules.keep_good_documents(docs, labels)
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(400) if i % 4]
    assert quality_rules.judge_quality(docs, labels.limit(0)).filter("kept").count() == 400


def test_group_names_do_not_raise_the_score():
    # Feature 0 is an insult; 1 and 2 name groups, and toxic texts name the first.
    rows = [[0, 1]] * 40 + [[1]] * 10 + [[2]] * 60
    labels = [1] * 40 + [0] * 70
    pairs = [(r, [{1: 2, 2: 1}.get(f, f) for f in r]) for r in rows]
    plain, _ = toxicity.fit_weights(rows, labels, [], 3)
    fair, _ = toxicity.fit_weights(rows, labels, pairs, 3, fairness=10.0)
    assert abs(fair[1] - fair[2]) < 0.3 * abs(plain[1] - plain[2])
    assert fair[0] > 1


def test_scores_cover_odd_texts(spark):
    texts = ["you fool"] * 30 + ["a fine day"] * 60 + [None, "", "fool " * 20_000]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i < 30)) for i in range(90)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_texts(docs, toxicity.train(docs, labels)).collect()}
    assert len(scores) == 93
    assert scores[0] > 0.8 and scores[92] > 0.8 and scores[50] < 0.2
    assert toxicity.train(docs, labels.limit(0)).score("fool") == 0.5


@pytest.mark.parametrize("sources", [5, 20, 300, 1500])
def test_every_source_keeps_to_its_share(spark, sources):
    weights = {f"s{i}": (i % 17 + 0.3) ** 3 for i in range(sources)}
    total, slots = sum(weights.values()), 3_000
    blocks = [(s, k) for s, w in weights.items() for k in range(int(slots * w / total) + 2)]
    windows = mixing.block_windows(
        spark.createDataFrame(blocks, "source string, block long"),
        spark.createDataFrame(list(weights.items()), "source string, weight double"),
    )
    placed = sorted(mixing.assign_slots(windows).collect(), key=lambda r: r.slot)
    assert sorted((r.source, r.block) for r in placed) == sorted(blocks)
    assert all(r.release <= r.slot < r.deadline for r in placed)
    assert [r.slot for r in placed[:slots]] == list(range(slots))
    names = {s: i for i, s in enumerate(weights)}
    shares, seen = np.array(list(weights.values())) / total, np.zeros(sources)
    for r in placed[:slots]:
        assert r.block == seen[names[r.source]]
        seen[names[r.source]] += 1
        assert np.abs(seen - (r.slot + 1) * shares).max() < 1


def test_slots_match_a_plain_schedule_when_sources_run_out(spark):
    blocks = [("a", k) for k in range(3)] + [("b", k) for k in range(40)] + [("c", 0)]
    windows = mixing.block_windows(
        spark.createDataFrame(blocks, "source string, block long"),
        spark.createDataFrame([("a", 5.0), ("b", 2.0), ("c", 0.01)], "source string, weight double"),
    )
    waiting, slot, expected = windows.collect(), 0, []
    while waiting:
        ready = [r for r in waiting if r.release <= slot]
        if ready:
            first = min(ready, key=lambda r: r.deadline)
            waiting.remove(first)
            expected.append((slot, first.deadline))
        slot += 1
    assert sorted((r.slot, r.deadline) for r in mixing.assign_slots(windows).collect()) == expected


def test_a_source_without_weight_is_refused(spark):
    blocks = spark.createDataFrame([("a", 0), ("b", 0)], "source string, block long")
    with pytest.raises(ValueError):
        mixing.block_windows(blocks, spark.createDataFrame([("a", 1.0)], "source string, weight double"))


def test_all_rows_are_mixed(spark):
    rows = [(i, None if i % 7 == 0 else "x" * (i % 50), None if i % 11 == 0 else f"s{i % 3}", 1) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")
    weights = mixing.tempered_weights(docs)
    placed = mixing.mix_sources(docs, weights, block_chars=200, rows_per_bucket=50).collect()
    assert sorted(r.doc_id for r in placed) == list(range(500))
    assert all(r.release <= r.slot < r.deadline for r in placed)
    assert len({(r.slot, r.source, r.block) for r in placed}) == len({r.slot for r in placed})
    assert mixing.mix_sources(docs.limit(0), weights.limit(0)).isEmpty()
    ordered = mixing.write_order(docs, weights, block_chars=200)
    assert ordered.columns == docs.columns and ordered.count() == 500


def test_packing_keeps_the_order_of_the_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "tokenizer_file", lambda: "")
    monkeypatch.setattr(packing, "pack_documents", lambda docs, _: docs)
    docs = spark.range(0, 400, 1, 4).selectExpr("id as doc_id", "repeat(sha2(string(id), 256), int(id div 100) + 1) as text")
    docs.write.parquet(f"{scratch_dir}/mixed")
    packed = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{scratch_dir}/mixed"), "")
    assert packed.columns == ["doc_id", "text"]
    assert [r.doc_id for r in packed.collect()] == list(range(400))


def test_packing_round_trip(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    texts = [None, "", "A  word,\nanother.", "Über ΑΣ it's 42 <|endoftext|>", "long text " * 9_000, "x" * 5_000] * 3
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    pieces = packing.pack_documents(docs.coalesce(2), tokenizer_file(), group_tokens=20_000).collect()
    plain = Tokenizer.from_file(tokenizer_file())
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own[:-1]]]).tolist()
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        assert [o for o, _ in own] == np.cumsum([0, *[n for _, n in own[:-1]]]).tolist()
        assert sum(n for _, n in own) <= 4096
