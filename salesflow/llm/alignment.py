"""Align the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes.  Wherever a token of each ends
at the same byte, the text is cut, and the tokens between two cuts belong
together: every one of the first tokenizer is linked with every one of the
second.  How many documents hold a pair of ids linked tells how firmly the
two ids correspond.

The documents of a batch are merged in lockstep.  One vector holds the
place reached in each document's two sequences; each step moves all of them
by one token end, emits the cuts found, and drops the documents that are
done.  A long document takes part as several stretches of whole words, so
that no batch waits for it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import stored

# Pairs of tokens written out at a time; larger groups are counted by distinct ids.
_PAIRS = 1 << 21
_LARGE_GROUP = 1 << 12

ALIGNED_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "batch long, places binary, times binary, pairs array<long>, documents array<long>"
)
_ARROW = pa.schema(
    [(c, pa.int64()) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
    + [("groups", pa.string()), ("batch", pa.int64()), ("places", pa.binary()), ("times", pa.binary())]
    + [("pairs", pa.list_(pa.int64())), ("documents", pa.list_(pa.int64()))]
)


def _byte_values() -> dict[str, int]:
    """The byte that each printable character of a byte-level vocabulary stands for."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {chr(b if b in printable else next(others)): b for b in range(256)}


# A word with the spaces and line feeds before it.  No token reaches from one into the next.
_WORD = re.compile(r"[ \n]*[^ \n]+|[ \n]+$")
# How byte-level vocabularies of this kind split a text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_OTHER_SPACE = re.compile(r"[^\S \n]|[\x1C-\x1F\x85]")


class Tokenizers:
    """A byte-level tokenizer and a SentencePiece model, with the bytes of all their tokens.

    Words that were seen before are not encoded again.
    """

    # When so many words are kept, those not seen since the last time go.
    KEPT_WORDS = 120_000
    LONGEST_KEPT = 64
    # New words that are encoded in one go.
    TOGETHER = 1024
    # Words that are merged as one stretch.
    STRETCH = 1024

    def __init__(self, byte_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True
        self.encode_a = lambda text: self.a.encode(text, add_special_tokens=False).ids
        self.b = SentencePieceProcessor(model_file=piece_file)
        values = _byte_values()
        size_a, size_b = self.a.get_vocab_size(), self.b.get_piece_size()
        self.bytes_a = [bytes([values[c] for c in self.a.id_to_token(i)]) for i in range(size_a)]
        self.bytes_b = [
            bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(self.b.id_to_piece(list(range(size_b))))
        ]
        self.length_a, self.length_b = (np.array([len(x) for x in t]) for t in (self.bytes_a, self.bytes_b))
        # The text of an id after each sign that can come before it.
        self.text = {s: np.array([f"{s}{i}" for i in range(max(size_a, size_b))], object) for s in ",;|"}
        # Where ids follow the order of merges, they alone describe the tokenizer to a faster library.
        with open(byte_file, encoding="utf-8") as file:
            merges = json.load(file)["model"]["merges"]
        merged = [self.a.token_to_id("".join(m.split(" ") if isinstance(m, str) else m)) for m in merges]
        if merged == list(range(256, 256 + len(merges))):
            ranks = {self.bytes_a[i]: i for i in range(256 + len(merges))}
            self.encode_a = Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.by_words = not any(re.search(r"\S[ \n]", x.decode(errors="replace")) for x in self.bytes_a + self.bytes_b)
        self.known: dict[str, tuple[bytes, bytes] | None] = {}
        self.older: dict[str, tuple[bytes, bytes] | None] = {}

    def _ids(self, spaced: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both tokenizers for a text that starts with a space; None unless both spell exactly that."""
        a = self.encode_a(spaced)
        b = self.b.encode(spaced[1:], num_threads=1)
        same = b"".join([self.bytes_a[i] for i in a]) == b"".join([self.bytes_b[i] for i in b]) == spaced.encode()
        return (np.array(a, "<u4"), np.array(b, "<u4")) if same else None

    def _learn(self, words: list[str]) -> None:
        """Encode ``words`` in one go, behind another word, as a text can't start with a line feed."""
        words = [" a", *words]
        ids = self._ids("".join(words))
        if ids is None and len(words) > 2:
            for word in words[1:]:
                self._learn([word])
        elif ids is None:
            self.known[words[1]] = None
        else:
            ends = np.cumsum([len(w.encode()) for w in words])
            bounds = [4 * (np.searchsorted(np.cumsum(n[i]), ends) + 1) for n, i in zip((self.length_a, self.length_b), ids, strict=True)]
            (a, b), (ends_a, ends_b) = (i.tobytes() for i in ids), (x.tolist() for x in bounds)
            coded = zip([a[s:e] for s, e in pairwise(ends_a)], [b[s:e] for s, e in pairwise(ends_b)], strict=True)
            self.known.update(zip(words[1:], coded, strict=True))

    def _split(self, text: str | None) -> list[str] | None:
        """The words of a text behind a space; None if it must be encoded whole."""
        if not text:
            return []
        spaced = " " + text
        whole = not self.by_words or _OTHER_SPACE.search(text) or spaced[-1] in " \n"
        return None if whole else _WORD.findall(spaced)

    def encode(self, texts: list[str | None]) -> list[list[tuple[bytes, bytes]]]:
        """Ids of both tokenizers as unsigned 32-bit numbers, for each text in stretches that end at the same byte.

        There are none if the text is empty or a tokenizer doesn't spell
        exactly the text after a space.
        """
        split = [self._split(t) for t in texts]
        if len(self.known) > self.KEPT_WORDS:
            self.older, self.known = self.known, {}
        new = set().union(*filter(None, split)).difference(self.known)
        seen = {w: self.older[w] for w in new if w in self.older}
        self.known.update(seen)
        rest = list(new.difference(seen))
        for at in range(0, len(rest), self.TOGETHER):
            self._learn(rest[at : at + self.TOGETHER])
        out = []
        for text, words in zip(texts, split, strict=True):
            if words is None:
                ids = self._ids(" " + text)
                out.append([] if ids is None else [(ids[0].tobytes(), ids[1].tobytes())])
                continue
            coded = list(map(self.known.get, words))
            if None in coded:
                out.append([])
                continue
            parts = (coded[i : i + self.STRETCH] for i in range(0, len(coded), self.STRETCH))
            out.append([(b"".join([c[0] for c in part]), b"".join([c[1] for c in part])) for part in parts])
        for word in rest:
            if len(word) > self.LONGEST_KEPT:
                del self.known[word]
        return out


@lru_cache(maxsize=1)
def _tokenizers(byte_file: str, piece_file: str) -> Tokenizers:
    return Tokenizers(byte_file, piece_file)


def vocabulary_size(piece_file: str) -> int:
    """The number of ids of a SentencePiece model."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=piece_file).get_piece_size()


@dataclass
class Groups:
    """Tokens between two cuts: document, and the first and the end of each sequence's tokens."""

    document: np.ndarray
    a: np.ndarray
    a_end: np.ndarray
    b: np.ndarray
    b_end: np.ndarray


def merge_in_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> Groups:
    """Cut all documents where tokens of both sequences end together.

    ``ends_a`` and ``ends_b`` hold the byte ends of the tokens of all
    documents, or stretches of them, which start at ``first_a`` and
    ``first_b``; both have the total as an extra last entry.  Documents without tokens have no group.
    """
    document = np.flatnonzero(first_a[:-1] < first_a[1:])
    at_a, at_b, stop = first_a[document], first_b[document], first_a[document + 1]
    open_a, open_b = at_a.copy(), at_b.copy()
    cuts = []
    while document.size:
        end_a, end_b = ends_a[at_a], ends_b[at_b]
        at_a = at_a + (end_a <= end_b)
        at_b = at_b + (end_b <= end_a)
        cut = np.flatnonzero(end_a == end_b)
        if cut.size:
            cuts.append((document[cut], open_a[cut], at_a[cut], open_b[cut], at_b[cut]))
            open_a[cut], open_b[cut] = at_a[cut], at_b[cut]
            going = at_a < stop
            if not going.all():
                document, at_a, at_b, stop, open_a, open_b = (
                    x[going] for x in (document, at_a, at_b, stop, open_a, open_b)
                )
    columns = [np.concatenate(c) for c in zip(*cuts, strict=True)] if cuts else [np.zeros(0, np.int64)] * 5
    order = np.argsort(columns[1], kind="stable")
    return Groups(*(c[order] for c in columns))


def _group_texts(kit: Tokenizers, ids_a: np.ndarray, ids_b: np.ndarray, g: Groups, documents: int) -> list[str]:
    """Per document its groups as text: ``a1,a2|b1;a3|b2,b3``."""
    text = np.empty(len(ids_a) + len(ids_b), object)
    # A group's tokens of the first sequence stand before those of the second.
    size_a, size_b = g.a_end - g.a, g.b_end - g.b
    text[np.arange(len(ids_a)) + np.repeat(g.b, size_a)] = kit.text[","][ids_a]
    text[np.arange(len(ids_b)) + np.repeat(g.a_end, size_b)] = kit.text[","][ids_b]
    text[g.a + g.b] = kit.text[";"][ids_a[g.a]]
    text[g.a_end + g.b] = kit.text["|"][ids_b[g.b]]
    bounds = np.searchsorted(g.document, np.arange(documents + 1))
    starts = np.append(g.a + g.b, len(text))[bounds]
    return ["".join(text[s:e])[1:] for s, e in zip(starts[:-1], starts[1:], strict=True)]


def _links(ids_a: np.ndarray, ids_b: np.ndarray, g: Groups, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document, pair of ids, times) of all links; a pair may come several times."""
    size_b = g.b_end - g.b
    count = (g.a_end - g.a) * size_b
    for i in np.flatnonzero(count > _LARGE_GROUP):
        a, times_a = np.unique(ids_a[g.a[i] : g.a_end[i]], return_counts=True)
        b, times_b = np.unique(ids_b[g.b[i] : g.b_end[i]], return_counts=True)
        for one, n in zip(a, times_a, strict=True):
            yield np.full(len(b), g.document[i]), one * width + b, n * times_b
    rest = np.flatnonzero(count <= _LARGE_GROUP)
    for part in np.split(rest, np.searchsorted(np.cumsum(count[rest]), np.arange(_PAIRS, count[rest].sum(), _PAIRS))):
        group = np.repeat(part, count[part])
        within = np.arange(len(group)) - np.repeat(np.cumsum(count[part]) - count[part], count[part])
        a, b = ids_a[g.a[group] + within // size_b[group]], ids_b[g.b[group] + within % size_b[group]]
        yield g.document[group], a * width + b, np.ones(len(group), np.int64)


def _aligned(kit: Tokenizers, doc_ids: list[int | None], texts: list[str | None], batch: int) -> Iterator[pa.RecordBatch]:
    coded = kit.encode(texts)
    of = np.repeat(np.arange(len(texts)), [len(c) for c in coded])
    ids_a, ids_b = (np.frombuffer(b"".join([s[k] for c in coded for s in c]), "<u4").astype(np.int64) for k in (0, 1))
    size_a, size_b = (np.array([len(s[k]) // 4 for c in coded for s in c], np.int64) for k in (0, 1))
    n_a, n_b = (np.bincount(of, n, len(texts)).astype(np.int64) for n in (size_a, size_b))
    first_a, first_b = (np.append(0, np.cumsum(n)) for n in (size_a, size_b))
    g = merge_in_lockstep(np.cumsum(kit.length_a[ids_a]), np.cumsum(kit.length_b[ids_b]), first_a, first_b)
    g.document = of[g.document]
    links = (g.a_end - g.a) * (g.b_end - g.b)
    n_groups, n_links = np.bincount(g.document, minlength=len(texts)), np.bincount(g.document, links, len(texts))

    width = len(kit.bytes_b)
    found = list(_links(ids_a, ids_b, g, width))
    document, pair, times = (np.concatenate(c) for c in zip(*found, strict=True))
    # Each document's distinct pairs, then the batch's.
    keys = document << 32 | pair
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    times = np.add.reduceat(times[order], first) if len(first) else first
    document = keys[first] >> 32
    pairs, place = np.unique(keys[first] & 0xFFFFFFFF, return_inverse=True)
    bounds = np.searchsorted(document, np.arange(len(texts) + 1))
    place, times = place.astype("<u4"), times.astype("<u4")
    slices = list(zip(bounds[:-1], bounds[1:], strict=True))
    none = [None] * len(texts)
    columns = [
        doc_ids, n_a, n_b, n_groups, n_links.astype(np.int64), _group_texts(kit, ids_a, ids_b, g, len(texts)),
        [batch] * len(texts), [place[s:e].tobytes() for s, e in slices], [times[s:e].tobytes() for s, e in slices], none, none,
    ]
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW, strict=True)], schema=_ARROW)
    counted = {"batch": [batch], "pairs": [pairs], "documents": [np.bincount(place, minlength=len(pairs))]}
    yield pa.RecordBatch.from_arrays([pa.array(counted.get(f.name, [None]), f.type) for f in _ARROW], schema=_ARROW)


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, batch_chars: int = 1 << 21) -> DataFrame:
    """Align the tokens of every whole ``text`` of ``docs``.

    Texts are encoded without special tokens, after a space.  Returns one
    row per document: the numbers of its tokens, groups and links, its
    ``groups`` as text (``a1,a2|b1;a3|b2,b3``), and the distinct pairs of ids
    linked in it, as numbers in the dictionary of its ``batch`` (``places``,
    with ``times``, both little-endian unsigned 32-bit).  That dictionary
    comes as a row without these numbers: ``pairs`` (first id times the
    size of the second vocabulary, plus second id) and the ``documents`` of
    the batch that hold each.

    A text that is null or empty, or that either tokenizer can't give back
    byte by byte, has no tokens.  Repeated rows are documents of their own.
    Write the result before using it twice.
    """

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kit, number = _tokenizers(byte_file, piece_file), TaskContext.get().partitionId() << 32
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(doc_id)
                texts.append(text.as_py())
                held += len(texts[-1] or "") + 1
                if held >= batch_chars:
                    yield from _aligned(kit, ids, texts, number)
                    ids, texts, held, number = [], [], 0, number + 1
        if ids:
            yield from _aligned(kit, ids, texts, number)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, ALIGNED_SCHEMA)


def support_of_links(aligned: DataFrame, second_size: int) -> DataFrame:
    """Weigh each document's links by how many documents of the corpus hold the same pair of ids.

    ``aligned`` comes from ``align_tokens``, by way of files.  Adds
    ``n_best``, the links whose pair is the most frequent of their first id
    (ties included), and ``count_sum``, the sum of their pairs' counts.

    Only the dictionaries of batches are shuffled by pair, where even the
    most common pair comes once per batch.
    """
    is_dictionary = F.col("pairs").isNotNull()
    entries = aligned.filter(is_dictionary).select(
        "batch", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "entry")
    ).select("batch", "place", F.col("entry.pairs").alias("pair"), F.col("entry.documents").alias("documents"))
    counts = stored(entries.groupBy("pair").agg(F.sum("documents").alias("count")), "link-counts")
    first = F.expr(f"pair div {int(second_size)}")
    most = counts.groupBy(first.alias("first")).agg(F.max("count").alias("most"))
    counts = counts.withColumn("first", first).join(most, "first").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    weighed = entries.join(counts, "pair").select(F.col("batch").alias("of_batch"), "place", "count", "best")

    def weigh(documents: pa.Table, dictionary: pa.Table) -> pa.Table:
        order = np.argsort(dictionary["place"].to_numpy())
        count, best = dictionary["count"].to_numpy()[order], dictionary["best"].to_numpy()[order]
        n_best, count_sum = [], []
        for places, times in zip(documents["places"], documents["times"], strict=True):
            place, n = np.frombuffer(places.as_py(), "<u4"), np.frombuffer(times.as_py(), "<u4").astype(np.int64)
            n_best.append(int(n[best[place]].sum()))
            count_sum.append(int((n * count[place]).sum()))
        kept = documents.drop_columns(["batch", "places", "times"])
        return kept.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))

    own = aligned.filter(~is_dictionary).drop("pairs", "documents")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema if f.name not in ("batch", "places", "times"))
    return own.groupBy("batch").cogroup(weighed.groupBy("of_batch")).applyInArrow(weigh, f"{kept}, n_best long, count_sum long")
