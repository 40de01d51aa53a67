"""Helpers for building small test corpora. All text in this module is synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from termwise.session import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": "ka lo mi nu sa te vi ro pa ke".split(),
    "bb": "schu berg keit zwi tsch ung öf dra hl äu".split(),
    "cc": "qué ción ja ye ñu cho gü xi zo fé".split(),
}
# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """
    row count size key kept score features label fold part shard slot fingerprint component_id keep_id group_size
    suspect_id stays identity copy_no verdict rejected token_ids removed_spans start end words lines group prediction
""".split()


def generate_text(seed: int, num_words: int = 80, lang: str = "aa") -> str:
    """Generate deterministic lines of text in a synthetic language."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, *("aa", "web")[len(row) - 2 :]) for row in rows]
    return create_local_df(spark, padded_rows, DOCUMENT_SCHEMA).coalesce(num_partitions)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long text, unusual characters and duplicates."""
    duplicate_row = (7, generate_text(7), "aa", "web")
    return [
        (1, None, "aa", "web"),
        (2, "", None, "web"),
        (3, " \t\n\x0b\x0c\r", "aa", None),
        (4, generate_text(4, 70_000), "aa", "web"),
        (5, "Ünï cødé 漢字 😀 \x00 nul   İ " * 5, None, None),
        (-6, generate_text(6, lang="bb"), "bb", "books"),
        duplicate_row,
        duplicate_row,
        (None, generate_text(8), "aa", "web"),
        (None, None, None, None),
    ]


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with or break an operator, each set to the literal ``mine``."""
    return docs_df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def read_sample_table(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def to_sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
