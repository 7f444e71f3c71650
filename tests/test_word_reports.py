"""Word counts against a plain-Python count over the same lines."""

from __future__ import annotations

import os
import re
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest

from salesflow.functions.text import NOTE_SEPARATORS
from salesflow.operators import words as ops
from salesflow.plans import word_reports as r

from helpers import canonical_rows, spark_rows

TRIM = "".join(chr(c) for c in range(0x21))


def _py_words(lines, seps, stops):
    pat = "[" + "".join(re.escape(c) for c in seps) + "]"
    out = Counter()
    for line in lines:
        for piece in re.split(pat, line):
            w = piece.strip(TRIM).lower()
            if w and w not in stops:
                out[w] += 1
    return out


def _stops(tables):
    raw = pq.read_table(os.path.join(tables, "stop_words.parquet")).column("word").to_pylist()
    return {s.strip(TRIM).lower() for s in raw} - {""}


def _lines(tables):
    return pq.read_table(os.path.join(tables, "note_lines.parquet")).column("value").to_pylist()


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, sf001):
    d = sf001 if request.param == "sf0.01" else os.path.join(os.path.dirname(sf001), "odd")
    if not os.path.isdir(d):
        pytest.skip("no odd tables")
    return d


def _same(df, counter):
    exp = pd.DataFrame(list(counter.items()), columns=["word", "count"])
    assert canonical_rows(spark_rows(df)) == canonical_rows(exp)


def test_note_word_count(spark, tables):
    _same(r.note_word_count(spark, tables), _py_words(_lines(tables), NOTE_SEPARATORS, _stops(tables)))


def test_note_word_count_fails_if_target_exists(spark, tables, scratch_dir):
    with pytest.raises(Exception):
        r.write_word_counts(r.count_note_words(spark, tables), scratch_dir)


def test_defaults(spark, tables):
    _same(r.note_word_count_defaults(spark, tables), _py_words(_lines(tables), " ", {"the"}))


def test_top_words(spark, tables):
    c = _py_words(_lines(tables), NOTE_SEPARATORS, _stops(tables))
    ranked = sorted(c.items(), key=lambda kv: (-kv[1], [ord(ch) for ch in kv[0]]))[:20]
    got = [(x.word, x["count"], x["rank"]) for x in r.top_words(spark, tables).orderBy("rank").collect()]
    assert got == [(w, n, i + 1) for i, (w, n) in enumerate(ranked)]


def test_stop_word_hits(spark, tables):
    c = _py_words(_lines(tables), NOTE_SEPARATORS, set())
    exp = Counter({s: c.get(s, 0) for s in _stops(tables)})
    _same(r.stop_word_hits(spark, tables), exp)


def test_approx_distinct_words(spark, tables):
    exact = len(_py_words(_lines(tables), NOTE_SEPARATORS, _stops(tables)))
    est = r.approx_distinct_words(spark, tables).first()["distinct_words"]
    assert abs(est - exact) <= 0.05 * exact


def test_made_up_lines(spark):
    # Made-up lines: tab inside a piece, NFC and NFD spellings, no-break space.
    lines = ["The panda\tis happy#PANDA!", "café café .. ", "", "  \x01x\x02 "]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    stops = spark.createDataFrame([(" the ",), ("",)], "word string")
    got = {x.word: x["count"] for x in ops.count_words(df, stops, NOTE_SEPARATORS).collect()}
    assert got == {"panda\tis happy": 1, "panda": 1, "café": 1, "café": 1, "x": 1}


def test_word_count_job_on_text_files(spark, scratch_dir):
    # Made-up input lines with the default separators (spaces) and stop word.
    src = os.path.join(scratch_dir, "in.txt")
    with open(src, "w", encoding="utf-8") as f:
        f.write("The panda is happy\nthe PANDA, the end\n\n")
    out = os.path.join(scratch_dir, "out")
    r.word_count_job(spark, src, out)
    lines = sorted(x.value for x in spark.read.text(out).collect())
    assert lines == sorted(["(panda,1)", "(is,1)", "(happy,1)", "(panda,,1)", "(end,1)"])
    with pytest.raises(Exception):
        r.word_count_job(spark, src, out)
