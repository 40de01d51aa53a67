"""Build a tokenized training corpus: language filtering, exact and near deduplication, source mixing and BPE encoding.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input schema, including extra columns. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from termwise.llm import bpe
from termwise.llm.exact_dedup import drop_exact_duplicates
from termwise.llm.frames import stored
from termwise.llm.language import drop_unidentified, fit_language_model
from termwise.llm.mixing import mix_sources
from termwise.llm.queries import read_table, load_standard_vocabulary, token_digests
from termwise.llm.simhash import drop_near_duplicates


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in the ``lang`` column.

    Rows are classified by text only, so a row with a null ``lang`` can be kept and duplicates get the same result.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping the largest ``doc_id``. Null text counts as empty; null ids sort lowest."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping one row with the smallest ``doc_id`` per cluster.

    Null and blank texts form a single cluster. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Upsampled rows keep their ``doc_id``. Null is a separate source, and duplicate rows get the same number of copies.
    """
    return mix_sources(docs, temperature=2.0, epochs=1.0, annotate=False)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's id, language, source and token ids, plus digests of the token ids and decoded text.

    Duplicate rows are preserved. Null and empty texts produce no tokens.
    """
    tokenized = bpe.round_trip(
        docs.select("doc_id", "lang", "source", "text"), load_standard_vocabulary()
    )
    return tokenized.select("doc_id", "lang", "source", "token_ids", *token_digests())


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_of_equal_texts),
    ("simhash_near_dedup", keep_one_of_similar_texts),
    ("source_mixing", balance_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
