"""Skew-resistant deduplication, upserts, joins and top-k."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from termwise.functions.expressions import aliased_columns, is_in
from termwise.session import materialized, get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 2**20

# Spark sizes tasks by compressed bytes. Enrollments compress so well that a task would get millions of them.
ROWS_PER_TASK = 400_000

# Estimated size of one value in a broadcast hash table, excluding string contents.
_BYTES_PER_VALUE = 32

# Minimum support accepted by Spark's freqItems.
_MIN_HOT_SHARE = 1e-4

# Number of salt buckets used to compute a partial top-k before each group is ranked in a single task.
_TOP_K_SALT_BUCKETS = 256

# Maximum number of 64-bit words in a Bloom filter, regardless of the number of keys.
SIEVE_WORDS = 2**20

KeyFilter = Callable[[DataFrame], DataFrame]


def estimate_num_partitions(df: DataFrame) -> int | None:
    """Estimate the partitions needed to sort or group ``df``; None if default parallelism suffices. Runs a count."""
    num_partitions = math.ceil(df.count() / ROWS_PER_TASK)
    return (
        num_partitions
        if num_partitions > df.sparkSession.sparkContext.defaultParallelism
        else None
    )


def repartition_by_key(
    df: DataFrame, key: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by ``key`` if ``num_partitions`` is set. A subsequent step on that key needs no further shuffle."""
    return df.repartition(num_partitions, *key) if num_partitions else df


def latest_per_key(
    df: DataFrame, key: Sequence[str], precedence: str = "line_id"
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``precedence``. Tied rows must be identical.

    Using an aggregate reduces hot keys within each input partition before the shuffle and lets Spark prune
    unused columns.
    """
    aggs = {
        name: f"max_by({name}, {precedence})" for name in df.columns if name not in key
    }
    return df.groupBy(*key).agg(*aliased_columns(**aggs)).selectExpr(*df.columns)


def latest_per_key_repartitioned(
    df: DataFrame,
    key: Sequence[str],
    partition_cols: Sequence[str],
    num_partitions: int,
    is_hot: str,
) -> DataFrame:
    """Deduplicate like :func:`latest_per_key`, using one full shuffle on ``partition_cols``, a subset of the key.

    An aggregate would hold all keys of an input partition in memory, and Spark would choose its partition count.
    So only hot keys (see :func:`hot_key_predicate`) are pre-aggregated; the rest are ranked after the shuffle.
    """
    pre_aggregated = df.filter(f"NOT ({is_hot})").unionByName(
        latest_per_key(df.filter(is_hot), key)
    )
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY line_id DESC)"
    )
    return (
        repartition_by_key(pre_aggregated, partition_cols, num_partitions)
        .selectExpr("*", f"{row_number} AS place")
        .filter("place = 1")
        .drop("place")
    )


def hot_key_predicate(df: DataFrame, key: Sequence[str], num_partitions: int) -> str:
    """Return a SQL predicate, never null, matching keys that may fill more than half of an average partition.

    Hot keys are found in one pass over the key columns; there are at most ``2 * num_partitions`` of them.
    """
    key_hash = f"xxhash64({', '.join(key)})"
    frequent_keys = df.selectExpr(f"{key_hash} AS key").freqItems(
        ["key"], max(_MIN_HOT_SHARE, 0.5 / num_partitions)
    )
    return is_in(key_hash, sorted(frequent_keys.first()[0]))


def apply_changes(base: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply upserts and deletes to ``base``, scanning it once. Key matching is null-safe.

    ``changes`` has the columns of ``base`` plus ``is_deleted`` and ``change_no``. The highest ``change_no`` per key wins.
    """
    changed_keys = changes.selectExpr(*(f"{name} AS other_{name}" for name in key))
    upserts = (
        latest_per_key(changes, key, "change_no")
        .filter("NOT is_deleted")
        .selectExpr(*base.columns)
    )
    return base.join(
        changed_keys, _null_safe_join_condition(key), "left_anti"
    ).unionByName(upserts)


def filter_new_or_superseding(
    df: DataFrame, existing: DataFrame, key: Sequence[str], precedence: str
) -> DataFrame:
    """Return rows whose key is absent from ``existing`` or has a lower ``precedence`` there."""
    existing_ranks = existing.selectExpr(
        *(f"{name} AS other_{name}" for name in key), f"{precedence} AS other_rank"
    )
    return df.join(
        existing_ranks,
        _null_safe_join_condition(key) & expr(f"other_rank >= {precedence}"),
        "left_anti",
    )


def _null_safe_join_condition(key: Sequence[str]) -> Column:
    return expr(" AND ".join(f"{name} <=> other_{name}" for name in key))


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df``, which may be large and skewed, to a ``lookup`` table with one row per key.

    The lookup is materialized first to estimate its size. A small lookup is broadcast to avoid shuffling ``df``;
    otherwise the join is salted.
    """
    lookup = materialized(lookup)
    string_bytes = [
        f"coalesce(octet_length({name}), 0)"
        for name, data_type in lookup.dtypes
        if data_type == "string"
    ]
    row_bytes = " + ".join(
        [f"{_BYTES_PER_VALUE * len(lookup.columns)}L", *string_bytes]
    )
    if (
        lookup.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    ):
        return df.join(broadcast(lookup), list(key), how)
    return salted_join(df, lookup, key, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join with hot keys salted. This is the fallback for :func:`lookup_join`.

    Rows matching :func:`hot_key_predicate` are salted by input partition, and their lookup rows are replicated per salt.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    is_hot = hot_key_predicate(df, key, num_salts)
    salted = df.selectExpr(
        "*", f"if({is_hot}, spark_partition_id() % {num_salts}, 0) AS salt"
    )
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0))) AS salt"
    )
    return salted.join(replicated_lookup, [*key, "salt"], how).drop("salt")


def build_bloom_filter(keys: DataFrame) -> KeyFilter:
    """Build a Bloom filter over ``keys`` and return a function that applies it without a shuffle.

    Each key sets three bits of one word, and the words are broadcast. There are no false negatives, but the false
    positive rate grows with the number of keys, so an exact join must follow.
    """
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = f"pmod(shiftright({key_hash}, 18), {SIEVE_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in (0, 6, 12)
    )
    words = materialized(
        keys.groupBy(*aliased_columns(word_no=word_index)).agg(
            *aliased_columns(word=f"bit_or({bitmask})")
        )
    )
    might_contain = f"word_no = {word_index} AND (~word & ({bitmask})) = 0"
    return lambda df: df.join(broadcast(words), expr(might_contain), "left_semi")


def join_aggregates(df: DataFrame, aggregates: DataFrame, key: str) -> DataFrame:
    """Left join a small DataFrame to ``aggregates`` on ``key``.

    ``aggregates`` is broadcast, so it must be grouped by a key with a fixed set of values. The join is null-safe
    because a plain one would push a null check on the key, and the expression that computes it, below the aggregate.
    """
    broadcast_aggregates = broadcast(aggregates.withColumnRenamed(key, "figures_key"))
    return df.join(broadcast_aggregates, expr(f"{key} <=> figures_key"), "left").drop(
        "figures_key"
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, with a 1-based rank in ``rank_col``.

    A partial top-k is computed per salt bucket first, so no task receives a whole group.
    """
    partition_by = ", ".join(group_cols)
    candidates = (
        df.selectExpr("*", f"spark_partition_id() % {_TOP_K_SALT_BUCKETS} AS lane")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {partition_by}, lane ORDER BY {order_by}) AS lane_rank",
        )
        .filter(f"lane_rank <= {k}")
        .drop("lane", "lane_rank")
    )
    ranked = candidates.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS {rank_col}",
    )
    return ranked.filter(f"{rank_col} <= {k}")


def top_rows(
    df: DataFrame, sort_expr: str, k: int, rank_col: str, descending: bool = False
) -> DataFrame:
    """Return the first ``k`` rows by ``sort_expr``, with a 1-based rank in ``rank_col``."""
    top_k = (
        df.selectExpr("*", f"{sort_expr} AS sort_key")
        .orderBy("sort_key", ascending=not descending)
        .limit(k)
    )
    entry = f"struct(sort_key, struct({', '.join(df.columns)}) AS entry)"
    collected = top_k.selectExpr(
        f"sort_array(collect_list({entry}), {not descending}) AS entries"
    )
    return collected.selectExpr("posexplode(entries)").selectExpr(
        f"pos + 1 AS {rank_col}", "col.entry.*"
    )
