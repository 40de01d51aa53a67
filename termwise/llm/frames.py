"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    coalesce,
    col,
    getbit,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from termwise.session import materialized, setting

MAX_BROADCAST_BYTES = 32 << 20
_BITMAP_ROW_BYTES = 32


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def stored_size(column: str = "text") -> Column:
    """Return the text size in UTF-8 bytes, plus one for the trailing document separator."""
    return octet_length(text_or_empty(column)).cast("long") + 1


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a uniform value in [0, 1), so that task retries produce the same result."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def pack_row_struct(rows: DataFrame, *excluded_columns: str) -> DataFrame:
    """Pack all columns except ``excluded_columns`` into a ``row`` struct to avoid collisions with temporary columns."""
    return rows.drop(*excluded_columns).select(struct("*").alias("row"))


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory, clean up upstream shuffle files, and read the result back."""
    with setting(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialized(rows)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize the small side of a join and add a broadcast hint if it fits within ``MAX_BROADCAST_BYTES``.

    Larger tables use a shuffle join. Since the result is a plain scan, adaptive query execution can split that join's
    skewed partitions.
    """
    stored_df = stored(rows)
    estimated_bytes = (
        stored_df.agg(
            F.sum(_estimate_memory_size(struct("*"), stored_df.schema))
        ).first()[0]
        or 0
    )
    return broadcast(stored_df) if estimated_bytes <= MAX_BROADCAST_BYTES else stored_df


def _estimate_memory_size(value: Column, kind: DataType) -> Column:
    word_size = lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_memory_size(value[field.name], field.dataType)
                for field in kind
            ),
            2 * word_size,
        )
    if isinstance(kind, ArrayType):
        total = aggregate(
            value,
            3 * word_size,
            lambda acc, item: acc + _estimate_memory_size(item, kind.elementType),
        )
        return coalesce(total, word_size)
    if isinstance(kind, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0)) + 2 * word_size
    return word_size


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``doc_id`` is in the single-column ``ids`` and the rest. Null IDs never match.

    The IDs are broadcast as a bitmap, with 64 consecutive IDs per row, if it fits within ``MAX_BROADCAST_BYTES``.
    Otherwise ``doc_id`` is the join key, which still avoids shuffling text if the table is bucketed by that column.
    """
    id_bits_df = (
        ids.toDF("id")
        .dropna()
        .selectExpr("shiftright(id, 6) AS word", "shiftleft(1L, int(id & 63)) AS bit")
    )
    bitmap_df = stored(id_bits_df.groupBy("word").agg(bit_or("bit").alias("bits")))
    if bitmap_df.count() * _BITMAP_ROW_BYTES <= MAX_BROADCAST_BYTES:
        lookup_df = broadcast(bitmap_df)
        is_set = (
            getbit(lookup_df["bits"], docs["doc_id"].bitwiseAND(63).cast("int")) == 1
        )
        join_condition = (shiftright(docs["doc_id"], 6) == lookup_df["word"]) & is_set
    else:
        set_bits_df = bitmap_df.selectExpr(
            "word", "explode(filter(sequence(0, 63), at -> getbit(bits, at) = 1)) AS at"
        )
        lookup_df = set_bits_df.selectExpr("shiftleft(word, 6) + at AS id")
        join_condition = docs["doc_id"] == lookup_df["id"]
    return docs.join(lookup_df, join_condition, "left_semi"), docs.join(
        lookup_df, join_condition, "left_anti"
    )


def bounded_sample(rows: DataFrame, limit: int, per: Sequence[str] = ()) -> DataFrame:
    """Sample at most ``limit`` distinct rows per stratum by row hash, stratified by the non-null columns ``per``.

    Each stratum is pre-filtered to slightly more than ``limit`` rows before the shuffle, so a large stratum costs no
    more than a small one.
    """
    stratified_df = rows.select(
        struct("*").alias("row"), xxhash64(lit(0), *per).alias("stratum")
    )
    if per:
        counted_df = stratified_df.join(
            broadcast_if_small(stratified_df.groupBy("stratum").count()), "stratum"
        )
    else:
        counted_df = stratified_df.withColumn("count", lit(rows.count()))
    sample_key = deterministic_uniform("row")
    candidates_df = (
        counted_df.filter(sample_key * col("count") < limit + 6 * limit**0.5)
        .select("row", "stratum")
        .distinct()
    )
    if not per:
        return candidates_df.orderBy(sample_key).limit(limit).select("row.*")
    row_number = F.row_number().over(Window.partitionBy("stratum").orderBy(sample_key))
    return (
        candidates_df.withColumn("place", row_number)
        .filter(col("place") <= limit)
        .select("row.*")
    )
