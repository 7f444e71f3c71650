"""Pack tokenised documents into fixed windows by best-fit decreasing.

A document longer than a window is first cut into full windows; what is
left of it is placed, longest first, into the open window that it fills
most tightly.  A segment tree indexed by remaining capacity finds that
window.  Each task packs the rows it reads, a bounded group at a time, so
nothing is shuffled and rows that lie together stay together.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
_ARROW = pa.schema(
    [(c, pa.int64()) for c in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")]
    + [("ids", pa.binary())]
)
# Rows of an output batch, about 16 MB of ids at most.
_BATCH = 1000


class OpenWindows:
    """Windows with room left, found by the least sufficient capacity."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(self.size)]

    def _count(self, capacity: int, by: int) -> None:
        node = capacity + self.size
        while node:
            self.counts[node] += by
            node >>= 1

    def put(self, capacity: int, window: int) -> None:
        self.windows[capacity].append(window)
        self._count(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (capacity, window) of the tightest fit, if any."""
        node = length + self.size
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node *= 2
                if not self.counts[node]:
                    node += 1
        capacity = node - self.size
        self._count(capacity, -1)
        return capacity, self.windows[capacity].pop()


def best_fit_decreasing(lengths: list[int], window: int) -> list[tuple[int, int]]:
    """(window number, offset) of each piece; no piece is longer than ``window``."""
    placed = [(0, 0)] * len(lengths)
    open_windows, count = OpenWindows(window), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = open_windows.take(lengths[i])
        if found is None:
            found = window, count
            count += 1
        room, number = found
        placed[i] = number, window - room
        if room > lengths[i]:
            open_windows.put(room - lengths[i], number)
    return placed


# Letters that NFC leaves alone and whose lower case is one letter.
_PLAIN_WORD = re.compile(r"([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+)([.,]?)")


def _byte_letters() -> list[str]:
    """The printable character that byte-level tokenizers write for each byte."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordEncoder:
    """Token ids of whole texts, encoding each distinct word once.

    Valid for tokenizers that never join characters across a space or line
    feed and drop both, such as a BPE with word-end marks.  Ids come as
    little-endian unsigned 32-bit bytes.
    """

    KEPT_WORDS = 500_000
    LONGEST_KEPT = 64
    PROBES = ("Word", "\u00dcber", "\u00e9t\u00e9", "stra\u00dfe", "ma\u00f1ana", "unthinkingly")

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.letters = dict(enumerate(_byte_letters()))
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.known: dict[str, bytes] = {"": b""}
        self.marks = {mark: self._ids(mark) for mark in ("", ".", ",")}
        # Words of letters can go straight to the model if this tokenizer
        # lower-cases them and keeps a sentence mark as a token of its own.
        self.direct = all(
            self._letter_ids(w) + self.marks[m] == self._ids(w + m) for w in self.PROBES for m in self.marks
        )

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letter_ids(self, word: str) -> bytes:
        spelled = word.lower()
        if not spelled.isascii():
            spelled = spelled.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.id_bytes[t.id] for t in self.model.tokenize(spelled)])

    def _word(self, word: str) -> bytes:
        plain = self.direct and _PLAIN_WORD.fullmatch(word)
        if not plain:
            return self._ids(word)
        letters, mark = plain.groups()
        ids = self.known.get(letters) if mark else None
        return (ids or self._letter_ids(letters)) + self.marks[mark]

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        known = self.known
        coded = list(map(known.get, words))
        if None in coded:
            if len(known) > self.KEPT_WORDS:
                known.clear()
                known[""] = b""
            for i, ids in enumerate(coded):
                if ids is None:
                    word = words[i]
                    coded[i] = ids = known.get(word) or self._word(word)
                    if len(word) <= self.LONGEST_KEPT:
                        known[word] = ids
        return b"".join(coded)


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def _packed(group: list[tuple], window: int, first_sequence: int) -> tuple[list[pa.RecordBatch], int]:
    """Batches of the pieces of ``group`` and the number of windows they fill."""
    pieces = []
    for doc_id, ids in group:
        total = len(ids) // 4
        for start in range(0, total, window):
            pieces.append((doc_id, start, min(window, total - start), total, ids))
    placed = best_fit_decreasing([p[2] for p in pieces], window)
    batches = []
    for at in range(0, len(pieces), _BATCH):
        part = pieces[at : at + _BATCH]
        where = placed[at : at + _BATCH]
        columns = [
            [p[0] for p in part],
            [p[1] for p in part],
            [p[2] for p in part],
            [p[3] for p in part],
            [first_sequence + number for number, _ in where],
            [offset for _, offset in where],
            [p[4][4 * p[1] : 4 * (p[1] + p[2])] for p in part],
        ]
        arrays = [pa.array(c, f.type) for c, f in zip(columns, _ARROW, strict=True)]
        batches.append(pa.RecordBatch.from_arrays(arrays, schema=_ARROW))
    return batches, 1 + max((number for number, _ in placed), default=-1)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = 2,
    window: int = 4096,
    group_tokens: int = 1 << 23,
) -> DataFrame:
    """Pack every document of ``docs`` into sequences of at most ``window`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; a null or empty text is the
    single token ``end_id``, which ends every document.  Returns one row
    per piece: its document, the document's tokens before it (``start``),
    its ``length``, the document's ``doc_tokens``, its ``sequence_id`` and
    ``offset`` there, and its ``ids`` as little-endian unsigned 32-bit
    numbers.  Pieces of a sequence follow each other without gaps.

    A task packs ``group_tokens`` tokens at a time, which bounds its memory;
    only the last windows of such a group can have room left.  The task's
    number makes sequence ids unique.  Rows with a null id or repeated rows
    are packed like any other.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        group, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                group.append((doc_id, ids))
                held += len(ids) // 4
                if held >= group_tokens:
                    packed, used = _packed(group, window, sequence)
                    yield from packed
                    group, held, sequence = [], 0, sequence + used
        if group:
            yield from _packed(group, window, sequence)[0]

    ids = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return ids.mapInArrow(pack, PIECES_SCHEMA)
