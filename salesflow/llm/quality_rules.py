"""Learn readable quality rules from labelled documents and apply them to all.

Sequential covering builds an ordered list of rules, each a conjunction of
thresholds on text statistics.  A rule grows on two thirds of the labelled
documents, one condition at a time by information gain, and is pruned on
the last third.  Every count comes from one aggregation over the labelled
rows, so only a few hundred numbers reach the driver, and the list becomes
one conditional expression that runs in the same plan as the statistics.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import WHITESPACE, let, remove_characters, rows_without, stored, text_key, words_of

SYMBOLS = "#*$%&|<>"

# What the rules may test: shares and averages, so that length alone decides little.
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "exclamation_share": "n_exclamations / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
}
QUANTILES = (0.01, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.85, 0.9, 0.93, 0.95, 0.97, 0.98, 0.99)


def _repeated_words(words: Column) -> Column:
    """Words inside a three-word window that occurs at least twice in ``words``."""

    def covered(windows: Column) -> Column:
        numbered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

        def positions(s: Column) -> Column:
            last = F.size(s) - 1
            same = F.filter(
                s,
                lambda x, k: ((k > 0) & (x["w"] == F.get(s, k - 1)["w"]))
                | ((k < last) & (x["w"] == F.get(s, k + 1)["w"])),
            )
            return F.size(F.array_distinct(F.flatten(F.transform(
                same, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(numbered, positions))

    hashed = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    return F.when(F.size(words) < 4, 0).otherwise(let(hashed, covered))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over every whole text of ``docs`` (``doc_id, text``), one row per row.

    Words are runs of characters other than white space; a null text has
    none.  ``n_dup_lines`` counts lines with a word that equal an earlier
    line, ``n_repeat_words`` the words in three-word windows found twice or
    more, the first time included.  All counts are long.  ``text_key``
    tells rows of one id with different texts apart.
    """
    text = F.coalesce("text", F.lit(""))
    dense = remove_characters(text, WHITESPACE)
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(WHITESPACE))) > 0)
    counts = {
        "words": let(words_of(text), lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated"))),
        "lines": let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))),
        "word_chars": F.char_length(dense),
        "n_symbols": F.octet_length(text) - F.octet_length(remove_characters(text, SYMBOLS)),
        "n_exclamations": F.octet_length(text) - F.octet_length(remove_characters(text, "!")),
        "n_capitals": F.octet_length(F.regexp_replace(text, "[^A-Z]+", "")),
    }
    wide = docs.select("doc_id", text_key().alias("text_key"), *[c.alias(name) for name, c in counts.items()])
    return wide.select(
        "doc_id",
        "text_key",
        *[
            F.expr(e).cast("long").alias(name)
            for name, e in {
                "n_words": "words.n",
                "word_chars": "word_chars",
                "n_symbols": "n_symbols",
                "n_dup_lines": "lines.n - lines.distinct",
                "n_repeat_words": "words.repeated",
                "n_lines": "lines.n",
                "n_exclamations": "n_exclamations",
                "n_capitals": "n_capitals",
            }.items()
        ],
    )


def fails_base(min_words: int = 50, max_repeated_percent: int = 50) -> Column:
    """Too short, or too many words in repeated passages."""
    return (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")
    )


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def _gain(p0: float, n0: float, p1: float, n1: float) -> float:
    """Information gained about the positives when (p0, n0) shrinks to (p1, n1)."""
    if p1 <= 0:
        return -math.inf
    return p1 * (math.log2(p1 / (p1 + n1)) - math.log2(p0 / (p0 + n0)))


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> Condition | None:
    """The condition that gains most over ``rows`` (``low_quality`` 0 or 1)."""
    binned = [
        F.struct(
            F.lit(name).alias("feature"),
            sum((F.expr(FEATURES[name]) > F.lit(t)).cast("int") for t in cuts).alias("bin"),
        )
        for name, cuts in thresholds.items()
    ]
    counted = (
        rows.select("low_quality", F.explode(F.array(*binned)).alias("x"))
        .groupBy("x.feature", "x.bin")
        .agg(F.sum("low_quality").alias("p"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    best, most = None, 0.0
    for name, cuts in thresholds.items():
        own = [(r["bin"], r["p"], r["n"] - r["p"]) for r in counted if r["feature"] == name]
        p0, n0 = sum(p for _, p, _ in own), sum(n for _, _, n in own)
        if not p0 or not n0:
            return None
        for k, cut in enumerate(cuts):
            p1, n1 = (sum(r[j] for r in own if r[0] > k) for j in (1, 2))
            for above, p, n in ((True, p1, n1), (False, p0 - p1, n0 - n1)):
                if (gain := _gain(p0, n0, p, n)) > most:
                    best, most = Condition(name, above, cut), gain
    return best


def _centred(rule: Rule, rows: DataFrame) -> Rule:
    """``rule`` with each threshold moved half way towards the low-quality rows.

    Good documents often all lie at one end, such as no symbol at all; a
    threshold there would reject the first good text that has one.
    """
    low = rows.filter(_holds(rule) & (F.col("low_quality") == 1))
    edges = low.agg(*[
        F.percentile_approx(F.expr(FEATURES[c.feature]), 0.02 if c.above else 0.98, 10000).alias(str(k))
        for k, c in enumerate(rule)
    ]).first()
    return tuple(Condition(c.feature, c.above, (c.threshold + edge) / 2) for c, edge in zip(rule, edges, strict=True))


def learn_rules(
    labelled: DataFrame,
    max_rules: int = 8,
    max_conditions: int = 3,
    min_precision: float = 0.95,
    min_covered: int = 5,
) -> list[Rule]:
    """Ordered rules that recognise low quality.

    ``labelled`` holds the columns of ``text_statistics`` and ``quality``
    (0 low, 1 good); rows with a null label are ignored.  All other rows
    count.  A rule is taken if, on the documents kept for pruning, at least
    ``min_covered`` fall under it and ``min_precision`` of those are of low
    quality; learning ends at the first rule that fails this.  Without
    labels of both kinds there are no rules.
    """
    known = labelled.filter(F.col("quality").isNotNull()).withColumn(
        "low_quality", (F.col("quality") == 0).cast("long")
    )
    cuts = known.agg(*[
        F.percentile_approx(F.expr(e), list(QUANTILES), 10000).alias(name) for name, e in FEATURES.items()
    ]).first()
    thresholds = {name: sorted(set(cuts[name])) for name in FEATURES if cuts[name]}
    to_prune = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    rules: list[Rule] = []
    while thresholds and len(rules) < max_rules:
        rest = known
        for rule in rules:
            rest = rest.filter(~_holds(rule))
        rule: Rule = ()
        while len(rule) < max_conditions:
            condition = _best_condition(rest.filter(~to_prune & _holds(rule)), thresholds)
            if condition is None:
                break
            rule = (*rule, condition)
        if not rule:
            break
        counts = rest.filter(to_prune).agg(*[
            F.struct(
                F.coalesce(F.sum(F.when(_holds(rule[:k]), F.col("low_quality"))), F.lit(0)).alias("p"),
                F.count(F.when(_holds(rule[:k]), 1)).alias("n"),
            ).alias(str(k))
            for k in range(1, len(rule) + 1)
        ]).first()
        # The shortest prefix with the best share of right verdicts, one error assumed.
        worth = {k: (counts[k - 1]["p"] + 1) / (counts[k - 1]["n"] + 2) for k in range(1, len(rule) + 1)}
        length = max(worth, key=lambda k: (worth[k], -k))
        p, n = counts[length - 1]["p"], counts[length - 1]["n"]
        if n < min_covered or p < min_precision * n:
            break
        rules.append(_centred(rule[:length], rest))
    return rules


def matching_rule(rules: list[Rule]) -> Column:
    """The first rule that a row falls under, as text; null if there is none."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(_holds(rule), F.lit(" and ".join(map(str, rule)))).otherwise(out)
    return out


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics, base verdict, rule and final verdict for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality``.  Rows that fail the base thresholds are not kept and not
    learned from; the others are kept unless a learned rule names them.
    The statistics are written once to the shared work folder, which both
    learning and judging read.  Repeated rows are judged alike, each on
    its own.

    Columns: those of ``text_statistics``, then ``base_failed``, ``rule``
    and ``kept``.
    """
    statistics = stored(text_statistics(docs), "text-statistics")
    quality = labels.select(F.col("doc_id").alias("label_id"), "quality")
    labelled = stored(
        statistics.filter(~fails_base()).join(quality, F.col("doc_id") == F.col("label_id")).drop("label_id"),
        "labelled-statistics",
    )
    rules = learn_rules(labelled)
    judged = statistics.withColumn("base_failed", fails_base()).withColumn("rule", matching_rule(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns.

    Each row is judged by its own text: rows that share an id stay or go by
    themselves, rows without an id too, and repeated rows alike.  A null or
    empty text does not pass.
    """
    failed = stored(judge_quality(docs, labels).filter(~F.col("kept")).select("doc_id", "text_key").distinct(), "failed-rows")
    return rows_without(docs, failed)
