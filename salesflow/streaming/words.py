"""Continuous word count over text lines arriving as a stream.

Counts live in the streaming aggregation's checkpointed state; each
micro-batch writes the counts of the words that occurred in it, so a restart with the same checkpoint resumes without counting a line twice
and the result does not depend on where micro-batches begin and end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesflow.operators import words as ops
from salesflow.streaming.orders import Queries, Trigger, start_changes

COUNTS_SCHEMA = "word string, count bigint"


def count_words_stream(
    lines: DataFrame,
    stop_words: DataFrame,
    separators: str,
    output_path: str,
    checkpoint_root: str,
    trigger: Trigger | None = None,
) -> Queries:
    counts = ops.count_words(lines, stop_words, separators)
    return Queries({"changes": start_changes(counts, output_path, f"{checkpoint_root}/state", trigger or Trigger())})
