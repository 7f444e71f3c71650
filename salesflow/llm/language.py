"""Tell the language of texts by unigrams of word pieces, over all ways to cut a word.

Each language has a probability for every piece of a fixed public
vocabulary.  A word's probability is the sum over all its segmentations
into pieces, which a forward pass over its letters adds up; a text's is
the product over its words.  Expectation maximisation learns the piece
probabilities from word counts, where each segmentation counts in
proportion to its probability.

Words are runs of letters, lower-cased.  A letter that the vocabulary
lacks is spelled in byte pieces.  Runs of over 32 letters are taken 32 at
a time, so that long ones lose no precision.
"""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import stored

UNDETERMINED = "und"
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_LONGEST_PART = 32
# What a string may be: a piece, the beginning of a longer one, or both.
_ENDS, _GOES_ON = 1, 2
# Bytes are letters of the private use area while a word is looked up.
_BYTES = 0xE000
_HASH = np.uint64(0x9E3779B97F4A7C15)
# Latin-1, which has no combining marks, with a space for all that is no letter.
_LATIN_LETTERS = bytes([c if _WORD.fullmatch(chr(c)) else 0x20 for c in range(256)])


def words_in(text: str | None) -> list[str]:
    """The words of ``text`` in lower case; accents are joined to their letters first."""
    text = unicodedata.normalize("NFC", text or "").lower()
    try:
        latin = text.encode("latin-1")
    except UnicodeEncodeError:
        return _WORD.findall(text)
    return latin.translate(_LATIN_LETTERS).decode("latin-1").split()


class Vocabulary:
    """The letter and byte pieces of a SentencePiece model, by their text."""

    def __init__(self, piece_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=piece_file)
        self.number: dict[str, int] = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.number[chr(_BYTES + int(piece[3:-1], 16))] = len(self.number)
            elif _WORD.fullmatch(piece.removeprefix("▁") or "a") and piece == piece.lower():
                self.number[piece] = len(self.number)
        self.longest = max(map(len, self.number))
        self.letters = frozenset(p for p in self.number if len(p) == 1)
        # Pieces are looked up by hash, after a table has ruled out nearly all other strings.
        self.possible = np.zeros(1 << 20, np.uint8)
        hashes = np.zeros(len(self.number), np.uint64)
        for place in range(self.longest):
            longer = np.array([i for piece, i in self.number.items() if len(piece) > place])
            letters = np.array([ord(piece[place]) for piece in self.number if len(piece) > place], np.uint64)
            self.possible[self._slot(hashes[longer])] |= _GOES_ON
            hashes[longer] = hashes[longer] * _HASH + letters
        # Pieces lie in the order of their slots; the few that share one are tried in turn.
        slots = self._slot(hashes)
        self.possible[slots] |= _ENDS
        self.by_slot = np.argsort(slots, kind="stable")
        self.hashes = hashes[self.by_slot]
        self.first = np.searchsorted(slots[self.by_slot], np.arange(len(self.possible))).astype(np.int32)
        self.in_a_slot = int(np.bincount(slots.astype(np.int64)).max())

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes * _HASH) >> np.uint64(44)

    def _lookup(self, slots: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are those of pieces, and the numbers of these."""
        at = self.first[slots]
        for _ in range(self.in_a_slot - 1):
            at = np.minimum(at + (self.hashes[at] != hashes), len(self.hashes) - 1)
        found = np.flatnonzero(self.hashes[at] == hashes)
        return found, self.by_slot[at[found]]

    def parts(self, word: str) -> list[str]:
        """``word`` with its start marked, unknown letters spelled in bytes, in parts of bounded length."""
        marked = "▁" + word
        if not self.letters.issuperset(marked):
            marked = "".join([
                c if c in self.letters else "".join([chr(_BYTES + b) for b in c.encode()]) for c in marked
            ])
        return [marked[i : i + _LONGEST_PART] for i in range(0, len(marked), _LONGEST_PART)]

    def lattices(self, parts: list[str]) -> Iterator[tuple[int, np.ndarray, list[tuple[int, int, np.ndarray, np.ndarray]]]]:
        """Parts of equal length together: the length, their places in the list, and the pieces found in them.

        Pieces come by start and end, in the order of their ends, as the
        parts that have one there and its numbers.
        """
        lengths = np.array([len(p) for p in parts])
        for length in np.unique(lengths).tolist():
            places = np.flatnonzero(lengths == length)
            letters = np.frombuffer("".join([parts[i] for i in places]).encode("utf-32-le"), "<u4")
            letters = letters.reshape(-1, length).T.astype(np.uint64)
            edges = []
            for start in range(length):
                rows, value = np.arange(len(places)), np.zeros(len(places), np.uint64)
                for end in range(start + 1, min(length, start + self.longest) + 1):
                    value = value * _HASH + letters[end - 1][rows]
                    slots = self._slot(value)
                    possible = self.possible[slots]
                    ending = np.flatnonzero(possible & _ENDS)
                    found, pieces = self._lookup(slots[ending], value[ending])
                    if len(found):
                        edges.append((start, end, rows[ending[found]], pieces))
                    onward = np.flatnonzero(possible & _GOES_ON)
                    if not len(onward):
                        break
                    rows, value = rows[onward], value[onward]
            yield length, places, sorted(edges, key=lambda e: e[1])


@lru_cache(maxsize=1)
def _vocabulary(piece_file: str) -> Vocabulary:
    return Vocabulary(piece_file)


def _forward(length: int, count: int, edges: list, probabilities: np.ndarray) -> np.ndarray:
    """By letters read, the summed probability of all segmentations up to there, per part and language."""
    sums = np.zeros((length + 1, count, probabilities.shape[1]))
    sums[0] = 1
    for start, end, rows, pieces in edges:
        sums[end][rows] += sums[start][rows] * probabilities[pieces]
    return sums


def part_log_probabilities(vocabulary: Vocabulary, parts: list[str], probabilities: np.ndarray) -> np.ndarray:
    """The log-probability of each part in each language."""
    out = np.zeros((len(parts), probabilities.shape[1]))
    for length, places, edges in vocabulary.lattices(parts):
        out[places] = np.log(_forward(length, len(places), edges, probabilities)[-1])
    return out


def expected_counts(
    vocabulary: Vocabulary, parts: list[str], times: np.ndarray, probabilities: np.ndarray
) -> np.ndarray:
    """How often each piece occurs in ``parts``, each seen ``times`` in each language, on average over segmentations."""
    counts = np.zeros_like(probabilities)
    for length, places, edges in vocabulary.lattices(parts):
        before = _forward(length, len(places), edges, probabilities)
        after = np.zeros_like(before)
        after[length] = times[places] / before[length]
        for start, end, rows, pieces in reversed(edges):
            onward = probabilities[pieces] * after[end][rows]
            after[start][rows] += onward
            onward *= before[start][rows]
            for lang in range(counts.shape[1]):
                counts[:, lang] += np.bincount(pieces, onward[:, lang], len(counts))
    return counts


@dataclass(eq=False)
class LanguageModel:
    """Piece probabilities, one row per piece, and the log of each language's share of texts."""

    piece_file: str
    languages: list[str]
    prior: np.ndarray
    probabilities: np.ndarray
    key: str = field(default_factory=lambda: uuid4().hex)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, LanguageModel) and self.key == other.key

    def __hash__(self) -> int:
        return hash(self.key)


class Scorer:
    """Log-probabilities of texts, working out each distinct word once."""

    KEPT_WORDS = 500_000

    def __init__(self, model: LanguageModel):
        self.model = model
        self.vocabulary = _vocabulary(model.piece_file)
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.scores = np.zeros((1 << 12, len(self.model.languages)))

    def learn(self, words: set[str]) -> None:
        if len(self.known) + len(words) > self.KEPT_WORDS:
            self._clear()
        new = [w for w in words if w not in self.known]
        parts = [self.vocabulary.parts(w) for w in new]
        scores = part_log_probabilities(self.vocabulary, [p for word in parts for p in word], self.model.probabilities)
        firsts = np.cumsum([0] + [len(p) for p in parts[:-1]])
        first = len(self.known)
        while first + len(new) > len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        if new:
            self.scores[first : first + len(new)] = np.add.reduceat(scores, firsts)
        self.known.update(zip(new, range(first, first + len(new)), strict=True))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its probability."""
        words = [words_in(t) for t in texts]
        self.learn(set().union(*words))
        out = []
        for own in words:
            if not own or not self.model.languages:
                out.append((UNDETERMINED, 0.0))
                continue
            total = self.model.prior + self.scores[[self.known[w] for w in own]].sum(0)
            best = int(total.argmax())
            out.append((self.model.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return out


@lru_cache(maxsize=1)
def _scorer(model: LanguageModel) -> Scorer:
    """The scorer of a Python worker, which keeps its words from task to task."""
    return Scorer(model)


# Texts scored together, so that new words are worked out side by side.
_TOGETHER = 500


def _count_words(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``lang, part, times`` over the whole texts of ``docs``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(vocabulary_file)
        for batch in batches:
            words: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words[lang].update(words_in(text.as_py()))
            rows = [(lang, part, n) for lang, own in words.items() for w, n in own.items() for part in vocabulary.parts(w)]
            columns = list(zip(*rows, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64())],
                names=["lang", "part", "times"],
            )

    counted = docs.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    return counted.mapInArrow(count, "lang string, part string, times long").groupBy("lang", "part").agg(
        F.sum("times").alias("times")
    )


def train(docs: DataFrame, piece_file: str, rounds: int = 4, background: float = 2_000.0) -> LanguageModel:
    """Learn a model from all rows of ``docs`` that have a ``lang``, by their whole ``text``.

    Each language's counts are joined by ``background`` pieces in the
    proportions of all languages, which gives unseen pieces a probability.
    Repeated rows count each time; null and empty texts teach nothing but
    how common their language is.  The driver receives one number per piece
    and language.  Without any row the model knows no language.
    """
    docs = docs.filter("lang is not null")
    shares = docs.groupBy(F.col("lang").cast("string").alias("lang")).count().orderBy("lang").collect()
    languages = [r["lang"] for r in shares]
    size = len(_vocabulary(piece_file).number)
    prior = np.log(np.array([r["count"] for r in shares], float) / max(sum(r["count"] for r in shares), 1))
    probabilities = np.full((size, len(languages)), 1 / size)
    if not languages:
        return LanguageModel(piece_file, languages, prior, probabilities)
    own_times = [F.sum(F.when(F.col("lang") == lang, F.col("times")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)]
    words = stored(_count_words(docs, piece_file).groupBy("part").agg(*own_times), "language-words")

    for _ in range(rounds):

        def expect(batches: Iterable[pa.RecordBatch], current: np.ndarray = probabilities) -> Iterator[pa.RecordBatch]:
            vocabulary, counts = _vocabulary(piece_file), np.zeros_like(current)
            for batch in batches:
                times = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]], axis=1)
                counts += expected_counts(vocabulary, batch.column(0).to_pylist(), times, current)
            pieces, of = np.nonzero(counts)
            yield pa.RecordBatch.from_pydict({"piece": pieces, "language": of, "times": counts[pieces, of]})

        found = words.mapInArrow(expect, "piece long, language long, times double")
        sums = found.groupBy("piece", "language").agg(F.sum("times").alias("times")).toArrow().to_pydict()
        counts = np.zeros_like(probabilities)
        counts[sums["piece"], sums["language"]] = sums["times"]
        common = counts.sum(1, keepdims=True) + 0.01
        probabilities = (counts + background * common / common.sum()) / (counts.sum(0) + background)
    return LanguageModel(piece_file, languages, prior, probabilities)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, by its whole text.

    ``score`` is the predicted language's probability among those learned.
    A text that is null or has no letter is ``und`` with score 0.
    """

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(model)
        for batch in batches:
            for at in range(0, len(batch), _TOGETHER):
                part = batch.slice(at, _TOGETHER)
                found = scorer.predict(part.column(1).to_pylist())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column(0),
                    "lang_pred": pa.array([f[0] for f in found], pa.string()),
                    "score": pa.array([f[1] for f in found], pa.float64()),
                })

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )
