"""The corpus queries and the whole pipeline, run as registered on a small made-up corpus."""

import os
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from salesflow.llm import queries

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def words(seed, n=90):
    draw = np.random.default_rng(seed)
    return [f"w{i}" for i in draw.integers(0, 3_000, n)]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Distinct texts, exact and near copies, short and empty texts, and ids that repeat."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = [" ".join(words(i)) for i in range(60)]
    texts += [t.replace(" ", "  ", 3) for t in texts[:10]]
    texts += [" ".join([*t.split()[:-1], "changed"]) for t in texts[10:20]]
    texts += ["too short", "", None]
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, i, 0) for i, t in enumerate(texts)]
    rows.append((0, " ".join(words(999)), "en", "s0", 1, 0))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, slot int").repartition(3).write.parquet(
        f"{folder}/documents.parquet")
    labels = [(i, int(i % 10 > 0), int(i % 7 == 0)) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, rows


def test_pipeline_keeps_each_text_once(spark, corpus):
    folder, rows = corpus
    packed = corpus_pipeline.run(spark, folder).collect()
    whole = {}
    for p in packed:
        whole.setdefault((p.doc_id, p.doc_tokens), []).append(p.length)
    assert all(sum(lengths) == tokens for (_, tokens), lengths in whole.items())
    # Every distinct text is there once, one of them under an id that another text has too.
    texts = {}
    for doc_id, text, *_ in rows:
        texts.setdefault(doc_id, []).append(text)
    left = [p.doc_id for p in packed]
    assert len(left) == 61 and left.count(0) + left.count(60) == 2 and not {80, 81, 82} & set(left)
    for i in range(1, 10):
        assert left.count(i) + left.count(60 + i) == 1
    for i in range(10, 20):
        assert left.count(i) + left.count(60 + i) == 1
    assert all(left.count(i) == 1 for i in range(20, 60))


def test_registered_queries_cover_every_row(spark, corpus):
    folder, rows = corpus
    columns = {
        queries.personal_data_spans: ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"],
        queries.exact_copies: ["doc_id", "keep_id", "group_size", "kept", "text_sha256"],
        queries.quality_verdicts: ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
        queries.toxicity_scores: ["doc_id", "held_out", "score", "predicted"],
        queries.mixed_sequence: ["doc_id", "source", "block", "release", "deadline", "slot", "start"],
        queries.similar_documents: ["doc_id", "n_shingles", "component_id"],
    }
    for query, names in columns.items():
        got = query(spark, folder)
        assert got.columns[: len(names)] == names
        assert sorted(r.doc_id for r in got.select("doc_id").collect()) == sorted(r[0] for r in rows), query.__name__


def test_quality_query_counts_words(spark, corpus):
    folder, rows = corpus
    expected = sorted((r[0], len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))) for r in rows)
    assert sorted((r.doc_id, r.n_words) for r in queries.quality_verdicts(spark, folder).collect()) == expected


def test_packing_query_covers_every_token(spark, corpus):
    folder, rows = corpus
    pieces = queries.packed_pieces(spark, folder).collect()
    assert len(pieces) == len(rows) and all(p.length == p.doc_tokens for p in pieces)
    empty = {p.ids_crc32 for p in pieces if p.doc_tokens == 1}
    assert empty == {zlib.crc32((2).to_bytes(4, "little"))}
