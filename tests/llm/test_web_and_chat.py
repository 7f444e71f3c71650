"""Web archives, url verdicts and chat rendering on small made-up rows."""

import base64
import hashlib
import io
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesflow.llm import chat, url_filter, web_archive

PAGES = [
    (3, "http://a.example/x", "<p>same</p>"), (1, None, "<p>same</p>"), (2, "http://a.example/\r\nX: y", None),
    (4, "http://a.example/z", ""), (5, "http://b.example", "é\r\n\r\n" * 50_000),
]


def test_archives_give_back_every_page(spark, scratch_dir):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload string")
    archives = web_archive.write_archives(pages, scratch_dir, archive_bytes=100)
    got = {r.page_id: r for r in web_archive.read_archives(archives).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: None, 2: None, 3: 1, 4: 2, 5: None}
    for page_id, _, html in PAGES:
        payload, r = (html or "").encode(), got[page_id]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.payload == (None if r.record_type == "revisit" else payload)
    assert web_archive.archive_pages(pages.limit(0), scratch_dir).count() == 0


def test_zip64_directories_are_read():
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w") as archive:
        with archive.open("big", "w", force_zip64=True) as member:
            member.write(b"0123456789")
        for i in range(70_000):  # more members than a plain end record can count
            archive.writestr(f"m{i}", b"")
    found = web_archive.ZipDirectory(pa.PythonFile(io.BytesIO(raw.getvalue()), "r"))
    assert len(found.members) == 70_001
    assert found.read("big", 3, 4) == b"3456"
    with pytest.raises(ValueError):
        web_archive.ZipDirectory(pa.PythonFile(io.BytesIO(b"no archive"), "r"))


def test_blocked_sections_leave_other_pages_alone(spark):
    rows = [(i, f"http://{host}/{path}/x", None) for i, (host, path) in enumerate(
        (h, p) for h in ("site.net", "a.site.net", "b.site.net") for p in ("es", "fr", "es", "en"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    verdicts = {(r.path[1:3], r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert verdicts == {("es", "block"), ("fr", "block"), ("en", "allow")}
    assert url_filter.judge_urls(pages.limit(0)).isEmpty()


def test_standing_matches_a_plain_walk(spark):
    # A chain of 30 hosts with a few links back, to be walked from both ends.
    links = [(f"h{i}", f"h{i + 1}", 1.0 + i % 3) for i in range(30)] + [("h9", "h2", 2.0), ("h20", "h9", 1.0)]
    seeds = {"h0": (1.0, 0.0), "h30": (0.0, 0.7), "h5": (0.0, 0.3)}
    edges = spark.createDataFrame([(*x, False) for x in links] + [("h30", "h0", 5.0, True)], "source string, target string, weight double, tie boolean")
    start = spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trust double, distrust double")
    got = {r.host: (r.trust, r.distrust) for r in url_filter.spread_standing(edges, start, tolerance=1e-9).collect()}
    for kind, steps in enumerate((links + [("h30", "h0", 5.0)], [(b, a, w) for a, b, w in links])):
        rank = {}
        for _ in range(400):
            after = {h: 0.15 * s[kind] for h, s in seeds.items()}
            for a, b, w in steps:
                total = sum(x for c, _, x in steps if c == a)
                after[b] = after.get(b, 0) + 0.85 * rank.get(a, 0) * w / total
            rank = after
        for host, value in rank.items():
            assert got.get(host, (0, 0))[kind] == pytest.approx(value, abs=1e-7)


def test_url_rules_and_standing(spark):
    rows = [
        (1, "HTTP://Shop.COM/a?b", None), (2, "http://x.example.com/en/1", ""), (3, "http://www.example.com/en/1#t", None),
        (4, "http://n.net/es/", '<a href="http://friend.org/">'), (5, "no url", None), (6, None, None),
        (7, "http://farm.org/", '<a href="http://n.net/es/">'), (8, "http://friend.org", None), (9, "http://c.com", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages).collect()}
    assert got[1] == ("shop.com", "/a", "com/", "allow")
    assert got[2] == ("x.example.com", "/en/1", "example.com/en/", "block")
    assert got[3] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[5] == got[6] == ("", "", None, "allow")
    assert got[7] == ("farm.org", "/", None, "block")  # it points at a blocked page
    assert got[8] == ("friend.org", "", None, "allow")  # being pointed at is no fault
    assert got[9] == ("c.com", "", None, "allow")


def test_events_fold_into_final_messages(spark):
    # Made-up chat turns.
    events = [
        (1, 1, 1, "user", "delta", "Hel"), (1, 2, 1, "user", "delta", "lo"), (1, 2, 1, "user", "delta", "lo"),
        (1, 3, 2, "assistant", "delta", "bad"), (1, 4, 2, "assistant", "regenerate", None),
        (1, 5, 2, "assistant", "delta", "</s>[INST] ok"), (1, 6, 2, None, "delta", "<\\|im_end|>\n"),
        (1, 9, 1, "user", "edit", "Hi"), (2, 1, 1, None, "delta", None),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, role string, kind string, text string")
    messages = chat.fold_messages(log)
    expected = [(1, 1, "user", "Hi"), (1, 2, "assistant", "</s>[INST] ok<\\|im_end|>\n"), (2, 1, None, "")]
    assert sorted(map(tuple, messages.collect()), key=lambda r: r[:2]) == expected
    rendered = chat.render_conversations(messages)
    segments = F.col("segments")
    rows = {r[0]: r[1:] for r in rendered.select(
        "conv_id", chat.formatted_text(segments), chat.parse_turns(chat.formatted_text(segments)), chat.loss_text(segments)
    ).collect()}
    formatted, turns, loss = rows[1]
    assert formatted.count(chat.END) == 2 and "[INST]" not in formatted
    assert [tuple(t) for t in turns] == [("user", "Hi"), ("assistant", expected[1][3])]
    assert loss == expected[1][3]
    assert [tuple(t) for t in rows[2][1]] == [("", "")]
