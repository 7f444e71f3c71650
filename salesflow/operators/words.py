"""Word counts over text lines, batch or streaming.

``count_words`` is a map-side ``explode`` followed by a partial aggregate,
so a very frequent word costs one row per map task before the shuffle.
Stop words are anti-joined; Spark sends a short list to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.text import normalize_word, separator_pattern


def tokens(lines: DataFrame, separators: str, column: str = "value") -> DataFrame:
    """One row per piece of every line: split, trimmed and lower-cased; empties kept."""
    piece = F.explode(F.split(F.col(column), separator_pattern(separators), -1))
    return lines.select(piece.alias("piece")).select(normalize_word(F.col("piece")).alias("word"))


def words(lines: DataFrame, separators: str, column: str = "value") -> DataFrame:
    """Non-empty normalized pieces of every line."""
    return tokens(lines, separators, column).where(F.length("word") > 0)


def normalized_stop_words(stop_words: DataFrame, column: str = "word") -> DataFrame:
    """Stop words trimmed and lower-cased like words; the empty string dropped, repeats collapsed."""
    w = normalize_word(F.col(column)).alias("word")
    return stop_words.select(w).where(F.length("word") > 0).distinct()


def drop_stop_words(word_rows: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove rows whose ``word`` is a stop word; works on streams too."""
    return word_rows.join(normalized_stop_words(stop_words), "word", "left_anti")


def count_words(
    lines: DataFrame, stop_words: DataFrame, separators: str, column: str = "value"
) -> DataFrame:
    """Occurrences of each word over all lines, stop words removed: ``word``, ``count``."""
    kept = drop_stop_words(words(lines, separators, column), stop_words)
    return kept.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def stop_word_hits(lines: DataFrame, stop_words: DataFrame, separators: str) -> DataFrame:
    """Tokens each stop word removed; 0 for a stop word that never occurs."""
    stops = normalized_stop_words(stop_words)
    hits = words(lines, separators).join(stops, "word", "left_semi")
    counts = hits.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return stops.join(counts, "word", "left_outer").select(
        "word", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def format_counts(counts: DataFrame) -> DataFrame:
    """One text line ``(word,count)`` per word."""
    return counts.select(F.format_string("(%s,%d)", "word", "count").alias("value"))


def parse_counts(lines: DataFrame) -> DataFrame:
    """Read ``(word,count)`` lines back; a word may itself hold commas."""
    pattern = r"(?s)^\((.*),(-?\d+)\)\z"
    return lines.select(
        F.regexp_extract("value", pattern, 1).alias("word"),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias("count"),
    )
