"""Word counts over the note lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.functions.text import DEFAULT_SEPARATORS, DEFAULT_STOP_WORDS, NOTE_SEPARATORS
from salesflow.operators import words as ops
from salesflow.session import work_dir
from salesflow.sources import files
from salesflow.sources.tables import Tables


def count_note_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.count_words(t.note_lines, t.stop_words, NOTE_SEPARATORS)


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Write one ``(word,count)`` text line per word; fails if ``path`` exists."""
    files.write_text_lines(ops.format_counts(counts), path)


def word_count_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    stop_words: list[str] | tuple[str, ...] = DEFAULT_STOP_WORDS,
    separators: str = DEFAULT_SEPARATORS,
) -> None:
    """Count words in text files (one row per line) and write ``(word,count)`` lines.

    The defaults split on spaces only and drop only ``the``; the target
    must not exist.
    """
    lines = files.read_text_lines(spark, input_path)
    stops = spark.createDataFrame([(w,) for w in stop_words], "word string")
    write_word_counts(ops.count_words(lines, stops, separators), output_path)


def note_word_count(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Word count of the note lines, written as ``(word,count)`` lines and read back."""
    path = out_path or work_dir(spark, "note-word-count")
    write_word_counts(count_note_words(spark, tables_dir), path)
    return ops.parse_counts(files.read_text_lines(spark, path))


def note_word_count_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count with the default parameters: split on spaces, drop only 'the'."""
    lines = Tables(spark, tables_dir).note_lines
    stops = spark.createDataFrame([(w,) for w in DEFAULT_STOP_WORDS], "word string")
    return ops.count_words(lines, stops, DEFAULT_SEPARATORS)


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order, ranked from 1."""
    counts = count_note_words(spark, tables_dir)
    order = [F.desc("count"), F.asc("word")]
    top = counts.orderBy(*order).limit(k)
    return top.select("word", "count", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def stop_word_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens each stop word removed from the count (0 when none)."""
    t = Tables(spark, tables_dir)
    return ops.stop_word_hits(t.note_lines, t.stop_words, NOTE_SEPARATORS)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++, 1% relative error)."""
    t = Tables(spark, tables_dir)
    kept = ops.drop_stop_words(ops.words(t.note_lines, NOTE_SEPARATORS), t.stop_words)
    return kept.agg(F.approx_count_distinct("word", rsd=0.01).alias("distinct_words"))
