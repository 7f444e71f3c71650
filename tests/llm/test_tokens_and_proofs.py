"""Dataset proofs, token alignment and language prediction, against plain Python on small made-up tables."""

import os
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from salesflow.llm import alignment, language, manifest, queries

NEEDS_TOKENIZERS = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

# Made-up texts: control and byte-fallback characters, token names and runs that the two tokenizers cut differently.
TEXTS = [
    None, "", " ", "a", "The cat, the  hat.\n\n\tThe end", "naïve Straße ΑΣ 中文字 \U0001F600\U0001F469‍\U0001F467",
    "<|endoftext|> and </s> are words", "x" * 3_000, "ab" * 500 + " 1234567890", "▁marked▁", " " * 300 + "z", "one\n two\n\n\n  three ", "one \ntwo\x1c three\u00a0four\u2028five \u0085x",
    "the cat", "the cat", "The cat sat. " * 400, "\r\n\x00\x07 odd", "é é",
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string, batch long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, TEXTS[i % len(TEXTS)], [None, "en", "de", "", "fr"][i * i % 7 % 5], f"s{i % 3}", None if i % 5 == 0 else i, "", 0)
            for i in range(700)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    return folder, rows


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def reduce_to_root(nodes):
    """The root over ``nodes`` and, for each, its siblings with their side."""
    paths = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            other = i ^ 1
            paths[leaf].append((other < i, nodes[other]) if other < len(nodes) else None)
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], paths


def test_proofs_match_a_plain_tree(spark, tables):
    folder, rows = tables
    leaf_of = lambda *values: h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))
    by_lang = {}
    for doc_id, text, lang, source, n, *_ in rows:
        by_lang.setdefault(lang, []).append((doc_id, leaf_of(doc_id, source, lang, n, text), leaf_of(doc_id, source, lang, n and n + 1, text)))
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: reduce_to_root([leaf for _, leaf, _ in by_lang[lang]]) for lang in langs}
    root, tops = reduce_to_root([trees[lang][0] for lang in langs])
    expected = {}
    for lang, top in zip(langs, tops, strict=True):
        for (doc_id, leaf, changed), path in zip(by_lang[lang], trees[lang][1], strict=True):
            node = changed if zlib.crc32(str(doc_id).encode()) % 7 == 0 else leaf
            steps = path + top
            for step in steps:
                node = h(node) if step is None else h(step[1], node) if step[0] else h(node, step[1])
            expected[doc_id] = (leaf, trees[lang][0], root, h(*(s[1] for s in steps if s)), node, node == root)
    got = {r[0]: tuple(r)[1:] for r in queries.tampered_rows(spark, folder).collect()}
    assert got == expected
    assert {v[-1] for v in got.values()} == {True, False}


def test_positions_in_the_log_follow_from_subtree_sizes():
    for size in (1, 2, 3, 5, 8, 100, 256):
        levels = (size - 1).bit_length()
        level = [bytes([i]) * 32 for i in range(size)]
        log = manifest.append_log(level, levels)
        for depth in range(levels + 1):
            assert [log[manifest.position(size, depth, i)] for i in range(len(level))] == level
            level = [manifest.node_digest(*level[i : i + 2]) for i in range(0, len(level), 2)]


def test_proofs_of_no_rows_equal_rows_and_null_keys(spark):
    rows = [(None, None, b"a" * 32), (None, None, b"a" * 32), ("x", 1, b"b" * 32)]
    frame = spark.createDataFrame(rows, "group string, key long, digest binary").selectExpr("*", "struct(key, 5 as root) as row")
    proofs, root = manifest.prove_rows(frame)
    assert [manifest.fold(bytes(r.digest), bytes(r.proof)) for r in proofs.collect()] == [root] * 3
    assert manifest.prove_rows(frame.limit(0))[0].isEmpty()


def plain_groups(kit, text):
    groups, open_a, open_b, gap = [], [], [], 0
    a = kit.a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
    b = kit.b.encode(text or "")
    if b"".join(kit.bytes_a[i] for i in a) != b"".join(kit.bytes_b[i] for i in b):
        return 0, 0, []
    n_a, n_b = len(a), len(b)
    while a or b:
        # ``gap`` is how many bytes the first sequence is ahead.
        if gap <= 0 and a:
            open_a.append(a.pop(0))
            gap += len(kit.bytes_a[open_a[-1]])
        else:
            open_b.append(b.pop(0))
            gap -= len(kit.bytes_b[open_b[-1]])
        if gap == 0:
            groups.append((open_a, open_b))
            open_a, open_b = [], []
    return n_a, n_b, groups


@NEEDS_TOKENIZERS
def test_alignment_matches_plain_python(spark, tables, monkeypatch):
    folder, rows = tables
    plain = alignment.align_tokens
    monkeypatch.setattr(alignment, "align_tokens", lambda *a: plain(*a, batch_chars=20_000))
    kit = alignment.Tokenizers(*(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    known = {text: plain_groups(kit, text) for text in TEXTS}
    assert known["▁marked▁"] == (0, 0, []) and known["<|endoftext|> and </s> are words"][0] > 8
    links = {t: Counter((a, b) for x, y in g for a in x for b in y) for t, (_, _, g) in known.items()}
    count = Counter(pair for r in rows for pair in links[r[1]])
    most = {}
    for (a, _), n in count.items():
        most[a] = max(n, most.get(a, 0))
    for r in queries.token_alignment(spark, folder).collect():
        text = rows[r.doc_id][1]
        n_a, n_b, groups = known[text]
        own = links[text]
        line = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert tuple(r)[1:] == (
            n_a, n_b, len(groups), own.total(), sum(n for p, n in own.items() if count[p] == most[p[0]]),
            sum(n * count[p] for p, n in own.items()), h(line) if line else "")


@NEEDS_TOKENIZERS
def test_large_groups_are_linked_in_full(monkeypatch):
    import numpy as np

    one = alignment.Groups(*(np.array([x]) for x in (0, 0, 90, 0, 70)))
    ids_a, ids_b = np.arange(90) % 7, np.arange(70) % 5
    sums = []
    for large in (10, 10**6):
        monkeypatch.setattr(alignment, "_LARGE_GROUP", large)
        total = Counter()
        for _, pairs, times in alignment._links(ids_a, ids_b, one, 100):
            for pair, n in zip(pairs.tolist(), times.tolist(), strict=True):
                total[pair] += n
        sums.append(total)
    assert sums[0] == sums[1] and sums[0].total() == 90 * 70


def all_ways(word, probability):
    """The summed probability of all segmentations of ``word``, one by one."""
    if not word:
        return 1.0
    return sum(probability[word[:i]] * all_ways(word[i:], probability) for i in range(1, len(word) + 1) if word[:i] in probability)


@NEEDS_TOKENIZERS
def test_word_probability_sums_all_segmentations():
    import numpy as np

    vocabulary = language.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    random = np.random.default_rng(1)
    table = random.random((len(vocabulary.number), 2)) / 100
    words = ["other", "straße", "a", "中x", "theother"]
    parts = [p for w in words for p in vocabulary.parts(w)]
    got = language.part_log_probabilities(vocabulary, parts, table)
    for lang in (0, 1):
        probability = {piece: table[i, lang] for piece, i in vocabulary.number.items()}
        assert np.allclose(np.exp(got[:, lang]), [all_ways(p, probability) for p in parts])
    # Each segmentation's pieces have the letters of the word between them.
    counts = language.expected_counts(vocabulary, ["▁other"], np.array([[2.0, 3.0]]), table)
    letters = np.array([len(p) for p in vocabulary.number])
    assert np.allclose(letters @ counts, [12, 18])


@NEEDS_TOKENIZERS
def test_languages_of_held_out_texts(spark, tmp_path):
    # Made-up sentences of two languages, in changing order.
    english = "the weather was fine and they walked along the river with their children before night".split()
    german = "das wetter war schön und sie gingen mit ihren kindern vor der nacht am fluss entlang".split()
    rows = []
    for i in range(300):
        words = english if i % 3 else german
        rows.append((i, " ".join(words[(i * k) % len(words)] for k in range(1, 9)), "en" if i % 3 else "de", ""))
    odd = {1000: None, 1001: "", 1002: "12 ½ ² _!", 1003: "DAS WETTER " * 30_000, 1004: "中文" * 50, 1005: "x" * 5_000}
    rows += [(i, t, None, "") for i, t in odd.items()]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").write.parquet(f"{folder}/documents.parquet")
    got = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    held = [r for r in got.values() if r.held_out and r.doc_id < 1000]
    assert len(held) > 50 and all(r.lang_pred == rows[r.doc_id][2] for r in held)
    assert [got[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "de"]
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == len(rows)
    piece_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    frame = spark.read.parquet(f"{folder}/documents.parquet")
    assert language.identify(frame, language.train(frame.limit(0), piece_file)).filter("lang_pred = 'und'").count() == len(rows)
