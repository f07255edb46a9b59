"""Turn the stored documents into token ids for training.

Each stage takes (spark, docs, tables_dir) and returns a table that the next
one reads as its docs. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollkeep.llm import byte_bpe, contamination, language_id, line_dedup, near_dedup
from rollkeep.llm.queries import tokenizer_file
from rollkeep.llm.stored import stored
from rollkeep.sources.tables import read_table

# Short clean texts score above this; text in none of the known languages tends to fall below.
LEAST_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter or in no recognised language."""
    found = language_id.identify_languages(docs.select(F.struct("*").alias("row"), "text"), language_id.train_on(docs))
    return found.where((F.col("language.lang_pred") != language_id.UNKNOWN)
                       & (F.col("language.score") >= LEAST_LANGUAGE_SCORE)).select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that stand in three or more documents from all but one of them."""
    cut = line_dedup.drop_shared_lines(docs.select(F.struct("*").alias("row"), "doc_id", "text"))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)}
    return cut.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows that share a doc_id stay or go together, and rows without one all stay.
    """
    dropped = near_dedup.group_near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    # The verdict depends on the text alone, so the text names it, also for rows without an id.
    named = docs.select(F.struct("*").alias("row"), "text", F.xxhash64("text").alias("text_id"))
    found = contamination.find_contamination(
        named.select(F.col("text_id").alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    dropped = found.where("contaminated").select(F.col("doc_id").alias("text_id")).distinct()
    return named.join(dropped, "text_id", "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian 32-bit integers, and whether they decode to its text."""
    definition = tokenizer_file("byte_bpe_50k.json")
    return docs.select(
        "doc_id", "text", byte_bpe.encoded(F.col("text"), definition).alias("ids"),
    ).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids",
        (byte_bpe.decoded(F.col("ids"), definition) == F.coalesce("text", F.lit(""))).alias("decodes"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one keeps."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
