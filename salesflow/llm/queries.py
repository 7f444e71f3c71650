"""The corpus operators applied to the tables of a folder, with the settings used in production.

Each function takes ``(spark, tables_dir)``.  Where an operator returns
texts, ids or files, the query reports sizes and digests of them, which
is enough to compare two runs or two versions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import (
    alignment,
    exact_dedup,
    language,
    manifest,
    mixing,
    ngram_join,
    packing,
    personal_data,
    quality_rules,
    toxicity,
    url_filter,
    web_archive,
)
from salesflow.llm.common import read_corpus, stored


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer that packing uses, in ``folder`` or else in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal values and terms that disclose them."""
    found = personal_data.find_personal_data(read_corpus(spark, tables_dir, "documents"))
    values = personal_data.span_text(F.col("values"))
    kinds = F.transform("values", lambda v: v["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in personal_data.PATTERNS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(values, 256).alias("base_sha256"),
        personal_data.span_text(F.concat("values", "terms")).alias("spans"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list the records read back from the archives."""
    records = web_archive.archive_pages(read_corpus(spark, tables_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of equal texts, and whether it stays."""
    return exact_dedup.find_copies(read_corpus(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return quality_rules.judge_quality(
        read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "labels")
    ).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by the standing of its host."""
    return url_filter.judge_urls(read_corpus(spark, tables_dir, "pages"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a quarter of the labels is held out, to test the scores on."""
    docs = read_corpus(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_corpus(spark, tables_dir, "labels").filter(~held_out)
    scored = toxicity.score_texts(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def mixed_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place when sources are mixed with small ones raised."""
    docs = read_corpus(spark, tables_dir, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies among the training sequences."""
    pieces = packing.pack_documents(read_corpus(spark, tables_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's component of texts that share 85 % of their four-word n-grams."""
    return ngram_join.link_similar(read_corpus(spark, tables_dir, "documents"), n=4, percent=85)


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how common their links are."""
    folder = os.environ["TOKENIZER_DIR"]
    byte_file, piece_file = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    aligned = alignment.align_tokens(read_corpus(spark, tables_dir, "documents"), byte_file, piece_file)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    return alignment.support_of_links(aligned, alignment.vocabulary_size(piece_file)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a third of them is held out, to test the predictions on."""
    docs = read_corpus(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.train(docs.filter(~held_out), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def tampered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document against the dataset's root, after changing the length of every seventh or so.

    The proofs of changed rows must fail and all others hold.
    """
    docs = read_corpus(spark, tables_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    length = F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    received = [length if c is columns[3] else c for c in columns]
    proofs, root = manifest.prove_rows(docs.select(
        F.col("lang").alias("group"),
        F.col("doc_id").alias("key"),
        manifest.row_digest(*columns).alias("digest"),
        F.struct("doc_id", manifest.row_digest(*received).alias("received")).alias("row"),
    ))
    checked = proofs.withColumn("check", manifest.check_proof("row.received", "proof"))
    text = lambda digest: F.lower(F.hex(digest))
    return checked.select(
        "row.doc_id",
        text("digest").alias("leaf"),
        text("root").alias("subroot"),
        F.lit(root.hex()).alias("root"),
        "check.proof_sha256",
        text("check.folded").alias("folded_root"),
        (F.col("check.folded") == F.lit(root)).alias("verified"),
    )
