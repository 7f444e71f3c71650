"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it left and the folder
of tables.  All stages but the last return documents with their columns;
every result is written as Parquet and read back, so that a stage never
depends on the executors of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.llm import exact_dedup, mixing, ngram_join, packing, quality_rules
from salesflow.llm.common import in_file_order, read_corpus, stored
from salesflow.llm.queries import tokenizer_file


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base thresholds or a learned quality rule."""
    return quality_rules.keep_good_documents(docs, read_corpus(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents that are equal but for white space."""
    return exact_dedup.keep_first_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents that share 80 % of their five-word n-grams."""
    return ngram_join.keep_one_of_similar(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order that holds every source at its target share."""
    return mixing.write_order(docs, mixing.tempered_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training windows, ids included.

    Sequence ids follow the mixed order, which only the files of ``docs`` hold.
    """
    return packing.pack_documents(in_file_order(docs), tokenizer_file())


STAGES = [
    ("quality rules", reject_low_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram join", drop_similar),
    ("source mixing", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
