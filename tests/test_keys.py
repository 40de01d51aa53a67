"""Tests for deduplication, salted joins and top-k on skewed data."""

import pytest

from termwise.operators import keys
from termwise.operators.keys import (
    latest_per_key,
    lookup_join,
    salted_join,
    top_per_group,
    top_rows,
)
from termwise.session import create_local_df
from tests.support.compare import assert_same_rows
from tests.support.rows import values


@pytest.fixture
def without_shortcuts(spark):
    """Return a session with auto-broadcast joins and adaptive query execution disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def skewed(spark):
    return spark.range(0, 6_000, 1, 16).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 0 END AS k"
    )


def test_latest_per_key_preserves_nulls(spark):
    df = create_local_df(
        spark,
        [("a", 1, 5), ("a", 2, None), ("a", 2, None), (None, 3, 7)],
        "k string, line_id int, v int",
    )
    assert values(latest_per_key(df, ["k"]), "k", "line_id", "v") == [
        (None, 3, 7),
        ("a", 2, None),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "limit, strategy",
    [(keys.MAX_BROADCAST_BYTES, "BroadcastHashJoin"), (1_000, "SortMergeJoin")],
)
def test_lookup_join_broadcasts_only_within_size_limit(
    without_shortcuts, monkeypatch, capsys, how, limit, strategy
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", limit)
    df = skewed(without_shortcuts)
    lookup_df = without_shortcuts.range(100).selectExpr(
        "id AS k", "string(id) AS found"
    )
    joined_df = lookup_join(df, lookup_df, ["k"], how)
    assert_same_rows(joined_df, df.join(lookup_df, "k", how))
    joined_df.explain()
    assert strategy in capsys.readouterr().out


def test_salted_join_spreads_hot_key_across_partitions(without_shortcuts):
    joined_df = salted_join(
        skewed(without_shortcuts), without_shortcuts.range(100).toDF("k"), ["k"], "left"
    )
    partition_counts_df = (
        joined_df.selectExpr("k", "spark_partition_id() AS task")
        .filter("k = 0")
        .groupBy("task")
        .count()
    )
    assert max(values(partition_counts_df, "count")) <= 1_500


def test_top_per_group_matches_full_sort(spark):
    df = skewed(spark)
    ranked_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY k ORDER BY hash(id), id) AS place"
    )
    assert_same_rows(
        top_per_group(df, ["k"], "hash(id), id", 3, "place"),
        ranked_df.filter("place <= 3"),
    )


def test_top_rows_are_ranked_in_sort_order(spark):
    assert values(
        top_rows(skewed(spark), "id", 2, "place", descending=True), "place", "id"
    ) == [(1, 5_999), (2, 5_998)]
