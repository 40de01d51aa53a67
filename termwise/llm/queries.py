"""Queries that run each corpus operator with its production settings on the tables in a directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic) and ``conversations``
(conv_id, turn, role, text), each as ``<name>.parquet``. Large output values are reported as digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from termwise.llm import bpe
from termwise.llm.chat import format_chats
from termwise.llm.exact_dedup import mark_exact_duplicates
from termwise.llm.frames import text_or_empty
from termwise.llm.language import fit_language_model, identify_languages
from termwise.llm.mixing import mix_sources
from termwise.llm.quality import assess_quality
from termwise.llm.sharding import assign_shards
from termwise.llm.simhash import near_duplicate_groups
from termwise.llm.substring_dedup import remove_repeated_passages
from termwise.llm.toxicity import fit_toxicity, score_toxicity

TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level vocabulary from ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return bpe.Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def token_digests() -> list[Column]:
    """Return the token count and SHA-256 columns used to audit a document's encode/decode round trip."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    ]


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split of the labels and score every document."""
    docs = read_table(spark, data_dir)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir), temperature=2.0, epochs=1.0)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules for its language and source."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assess_quality(read_table(spark, data_dir)).select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_rules"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing passages of 50 or more bytes that occur in an earlier document."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeated_passages(read_table(spark, data_dir), min_length=50).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document kept from that group."""
    marked = mark_exact_duplicates(read_table(spark, data_dir).select("doc_id", "text"))
    return marked.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        sha2(text_or_empty(), 256).alias("text_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language identification model on the training split and predict every document's language."""
    docs = read_table(spark, data_dir)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return bpe.round_trip(docs, load_standard_vocabulary(tokenizer_dir)).select(
        "doc_id", *token_digests()
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of nearly equal byte size."""
    return assign_shards(read_table(spark, data_dir), shards=16).select(
        "doc_id",
        "size",
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with their training spans, dropping any that are a prefix of another."""
    return format_chats(read_table(spark, data_dir, "conversations"))
