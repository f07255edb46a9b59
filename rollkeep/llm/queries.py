"""The operators applied to the stored tables, with their production settings.

Each function takes (spark, tables_dir), where tables_dir holds the input
tables as <name>.parquet. Tokenizer files are read from the folder that
TOKENIZER_DIR names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollkeep.llm import (
    byte_bpe,
    contamination,
    host_quality,
    language_id,
    language_model,
    line_dedup,
    main_text,
    near_dedup,
    repeated_text,
    token_counts,
)
from rollkeep.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts_of_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4,096."""
    return token_counts.count_tokens(
        read_table(spark, tables_dir, "documents"), model_file or tokenizer_file("piece_bpe_32k.model"))


def host_quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, with its source as the host."""
    return host_quality.judge_by_host(read_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    found = contamination.find_contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "items")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, definition: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = byte_bpe.round_trip(
        read_table(spark, tables_dir, "documents"), definition or tokenizer_file("byte_bpe_50k.json"))
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def line_dedup_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's lines, those dropped as shared, and a digest of what stays."""
    kept = line_dedup.drop_shared_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select(
        "doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.col("lines.kept").cast("binary"), 256).alias("kept_sha256"))


def languages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, and whether training could have seen it."""
    docs = read_table(spark, tables_dir, "documents")
    found = language_id.identify_languages(docs.select("doc_id", "text"), language_id.train_on(docs))
    return found.select("doc_id", language_id.held_out().alias("held_out"), "language.lang_pred", "language.score")


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    return main_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_dedup.group_near_duplicates(read_table(spark, tables_dir, "documents"), width=2, percent=80)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability under a model of nine tenths of the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = docs.where(language_model.held_out())
    model = language_model.train(docs.where(~language_model.held_out()))
    return language_model.score_texts(docs, model, held_out).select(
        "doc_id", language_model.held_out().alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def repeated_text_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when strings of 200 bytes that occur again are removed."""
    cut = repeated_text.remove_repeated_text(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
