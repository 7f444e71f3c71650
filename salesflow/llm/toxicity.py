"""A toxicity classifier that does not hold group names against a text.

Toxic texts mention some groups more often than neutral ones do, and a
plain classifier learns to distrust the mention itself.  Here every
training text that names a group also appears with the name of another
group in its place, and training penalises the change in score between
the two.  The model is a logistic regression over words and word stems,
fitted on a bounded sample of labelled texts and applied to all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import rows_with_ids, stored

# Words that name groups of people, with what they can be swapped for.
IDENTITY_GROUPS = (
    ("women", "men"),
    ("woman", "man"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "refugees", "locals"),
    ("old", "young"),
)
_MARKS = ".,;:!?\"'()[]{}<>*#$%&|-_"
_STEMS = (4, 6)


def text_features(text: str | None) -> set[str]:
    """Distinct words in lower case without marks at their ends, and their stems.

    The stems of a longer word are its first four and first six letters,
    with a caret; they recognise inflected and compounded forms.
    """
    words = {w.strip(_MARKS) for w in set((text or "").lower().split())}
    words.discard("")
    return words | {f"^{w[:n]}" for n in _STEMS for w in words if len(w) > n}


def swap_identities(text: str | None, groups: tuple[tuple[str, ...], ...] = IDENTITY_GROUPS) -> str | None:
    """``text`` with every group named replaced by the next of its kind; None if there is none."""
    following = {g[i]: g[(i + 1) % len(g)] for g in groups for i in range(len(g))}
    words = (text or "").lower().split()
    swapped = [following.get(w.strip(_MARKS), w) for w in words]
    return " ".join(swapped) if swapped != words else None


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        total = self.bias + sum(self.weights.get(f, 0.0) for f in text_features(text))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


class _Rows:
    """Binary rows over a numbered vocabulary, as parallel row and column numbers."""

    def __init__(self, rows: list[list[int]], width: int):
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.column = np.array([c for r in rows for c in r], np.int64)
        self.height, self.width = len(rows), width

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.height)

    def transposed_dot(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, values[self.row], self.width)


def fit_weights(
    rows: list[list[int]],
    labels: list[int],
    pairs: list[tuple[list[int], list[int]]],
    width: int,
    fairness: float = 1.0,
    decay: float = 1e-3,
    steps: int = 200,
) -> tuple[np.ndarray, float]:
    """Weights and bias of the regularised logistic regression.

    ``pairs`` holds the features of texts and of their swapped versions;
    ``fairness`` times the mean squared difference of their scores is added
    to the loss.
    """
    x, y = _Rows(rows, width), np.array(labels, float)
    one, other = (_Rows([p[k] for p in pairs], width) for k in (0, 1))
    weights, bias = np.zeros(width), float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    mean, spread = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-np.clip(x.dot(weights) + bias, -30, 30))) - y) / max(len(y), 1)
        slope = x.transposed_dot(error) + decay * weights
        if pairs:
            change = 2 * fairness / len(pairs) * (one.dot(weights) - other.dot(weights))
            slope += one.transposed_dot(change) - other.transposed_dot(change)
        slope = np.append(slope, error.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, bias


def train(
    docs: DataFrame, labels: DataFrame, max_texts: int = 20_000, vocabulary: int = 4_000, fairness: float = 1.0
) -> ToxicityModel:
    """Fit a model on about ``max_texts`` labelled texts, drawn by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null is ignored).  The
    ``vocabulary`` features whose frequencies differ most between toxic and
    other texts take part, and so do all names of groups.  The driver
    receives their numbers only, never texts.  Without labels every text
    scores one half.
    """
    known = labels.filter("toxic is not null").select(F.col("doc_id").alias("label_id"), "toxic").distinct()
    part = min(1.0, max_texts / max(known.count(), 1))
    drawn = stored(known.filter(F.pmod(F.xxhash64("label_id"), F.lit(1 << 20)) < int(part * (1 << 20))), "toxicity-labels")
    texts = rows_with_ids(docs.select("doc_id", "text"), "doc_id", drawn.select("label_id"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(toxic, text_features(t), swap_identities(t)) for toxic, t in zip(*batch.to_pydict().values(), strict=True)]
            yield pa.RecordBatch.from_pydict({
                "toxic": pa.array([int(r[0]) for r in rows], pa.int32()),
                "own": pa.array([sorted(r[1]) for r in rows], pa.list_(pa.string())),
                "swapped": pa.array([r[2] and sorted(text_features(r[2])) for r in rows], pa.list_(pa.string())),
            })

    sample = stored(
        texts.join(drawn, F.col("doc_id") == F.col("label_id")).select("toxic", "text").mapInArrow(
            read, "toxic int, own array<string>, swapped array<string>"
        ),
        "toxicity-sample",
    )
    toxic, others = sample.agg(F.count(F.when(F.col("toxic") == 1, 1)), F.count(F.when(F.col("toxic") != 1, 1))).first()
    if not toxic + others:
        return ToxicityModel({}, 0.0)
    counts = sample.select("toxic", F.explode("own").alias("feature")).groupBy("feature").agg(
        F.count(F.when(F.col("toxic") == 1, 1)).alias("p"), F.count(F.when(F.col("toxic") != 1, 1)).alias("n")
    )
    p, n = (F.col("p") + 0.5) / (toxic + 1), (F.col("n") + 0.5) / (others + 1)
    told = F.abs(p - n) / F.sqrt(p + n)
    chosen = counts.filter("p + n > 1").orderBy(told.desc(), "feature").limit(vocabulary).collect()
    names = sorted({r["feature"] for r in chosen} | {w for g in IDENTITY_GROUPS for w in g})
    number = {name: i for i, name in enumerate(names)}

    def to_numbers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"toxic": batch.column(0)} | {
                name: pa.array(
                    [None if r is None else [number[f] for f in r if f in number] for r in column.to_pylist()],
                    pa.list_(pa.int32()),
                )
                for name, column in zip(("own", "swapped"), batch.columns[1:], strict=True)
            })

    rows = sample.mapInArrow(to_numbers, "toxic int, own array<int>, swapped array<int>").toArrow().to_pydict()
    pairs = [(a, b) for a, b in zip(rows["own"], rows["swapped"], strict=True) if b is not None]
    weights, bias = fit_weights(rows["own"], [int(t == 1) for t in rows["toxic"]], pairs, len(names), fairness)
    return ToxicityModel({n: float(w) for n, w in zip(names, weights, strict=True) if abs(w) > 1e-4}, float(bias))


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row: how likely its whole text is toxic, from 0 to 1.

    A null or empty text gets the score that no words at all give.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "score": pa.array(scores, pa.float64())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double"
    )
