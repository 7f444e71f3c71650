"""The most frequent words of an endless stream, in state that doesn't grow with the vocabulary.

Each micro-batch is summed up in a frequent-items sketch of fixed size and
merged into the sketch of all earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.operators import words as ops
from salesflow.sources.files import file_system
from salesflow.streaming.orders import Queries, Trigger
from salesflow.streaming.snapshots import latest_version

# Words that a sketch tracks.  Its counts are off by less than 3 / WORDS_TRACKED of all words.
WORDS_TRACKED = 20_000


def follow_words(
    lines: DataFrame,
    stop_words: DataFrame,
    separators: str,
    path: str,
    checkpoint_root: str,
    trigger: Trigger | None = None,
    tracked: int = WORDS_TRACKED,
) -> Queries:
    """Keep a sketch of the words of ``lines`` without stop words; ``read_frequent`` reads it.

    Micro-batch n merges its sketch with that of n - 1 into one of its own,
    so one that runs again after a failure counts nothing twice.  Two
    versions are kept.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        found = ops.drop_stop_words(ops.words(batch, separators), stop_words)
        sketch = found.agg(F.expr(f"approx_top_k_accumulate(word, {int(tracked)})").alias("words"))
        version = latest_version(spark, path, before=batch_id)
        if version is not None:
            both = sketch.unionByName(spark.read.schema(sketch.schema).parquet(f"{path}/v={version:012d}"))
            sketch = both.agg(F.expr(f"approx_top_k_combine(words, {int(tracked)})").alias("words"))
        sketch.write.mode("overwrite").parquet(f"{path}/v={batch_id:012d}")
        fs, older = file_system(spark, f"{path}/v={batch_id - 2:012d}")
        fs.delete(older, True)

    w = lines.writeStream.foreachBatch(merge).option("checkpointLocation", f"{checkpoint_root}/words")
    return Queries({"words": (trigger or Trigger()).apply(w).start()})


def read_frequent(spark: SparkSession, path: str, most: int = 20) -> DataFrame:
    """The ``most`` most frequent words so far: ``word, count, rank``; ties go by word."""
    version = latest_version(spark, path)
    if version is None:
        return spark.createDataFrame([], "word string, count long, rank int")
    sketch = spark.read.parquet(f"{path}/v={version:012d}")
    # All tracked words are compared, so that ties at the end don't depend on the sketch.
    tracked = sketch.select("words.maxItemsTracked").first()[0]
    items = sketch.select(F.explode(F.expr(f"approx_top_k_estimate(words, {tracked})")).alias("i"))
    order = Window.orderBy(F.col("count").desc(), "word")
    ranked = items.select(F.col("i.item").alias("word"), F.col("i.count").alias("count"))
    return ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
