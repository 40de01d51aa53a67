import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from termwise.llm import mixing, queries
from termwise.llm.mixing import mix_sources, poisson_quantile, repetition_rates
from termwise.session import create_local_df
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    get_executed_plan,
    read_sample_table,
    with_conflicting_columns,
)


def reference_quantile(probability, mean):
    count, cdf = 0, math.exp(-mean)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


def skewed_rows():
    sources = ["hot"] * 3600 + ["warm"] * 900 + [None] * 400 + ["unwanted"] * 100
    return [(i, f"{i:09}", "aa", source) for i, source in enumerate(sources)]


def test_poisson_quantile_matches_reference(spark):
    cases = [
        (p, mean)
        for p in (1e-9, 0.2, 0.5, 0.9, 0.999999)
        for mean in (0.0, 1e-4, 0.3, 1.0, 7.5, 2000.0)
    ]
    quantiles_df = create_local_df(spark, cases, "p double, mean double").select(
        poisson_quantile(col("p"), col("mean"))
    )
    assert [row[0] for row in quantiles_df.collect()] == [
        reference_quantile(*case) for case in cases
    ]


@pytest.mark.usefixtures("nothing_broadcast")
def test_source_shares_match_weights_in_full_output_and_prefix(spark, runs_python):
    mixed_df = mix_sources(
        make_documents_df(spark, skewed_rows()),
        {"hot": 2, "warm": 5, None: 3, "absent": 9},
        epochs=2,
    )
    sources = [row.source for row in mixed_df.collect()]
    assert Counter(sources) == pytest.approx(
        {"hot": 2000, "warm": 5000, None: 3000}, rel=0.07
    )
    assert Counter(sources[:2000]) == pytest.approx(
        {"hot": 400, "warm": 1000, None: 600}, rel=0.15
    )
    assert not runs_python(mixed_df)


def test_temperature_flattens_source_distribution(spark):
    rates = repetition_rates(
        make_documents_df(spark, skewed_rows()), temperature=2
    ).collect()
    assert {row.source: row.target_share for row in rates} == pytest.approx(
        {"hot": 6 / 12, "warm": 3 / 12, None: 2 / 12, "unwanted": 1 / 12}
    )
    assert sum(row.size * row.repetition_rate for row in rates) == pytest.approx(50_000)


def test_output_depends_on_seed_but_not_partitioning(spark):
    rows = skewed_rows()[::10]
    mixed_rows = mix_sources(make_documents_df(spark, rows, 1)).collect()
    assert mixed_rows == mix_sources(make_documents_df(spark, rows[::-1], 5)).collect()
    assert mixed_rows != mix_sources(make_documents_df(spark, rows), seed=1).collect()


def test_output_is_globally_sorted_and_balanced_without_range_partitioning(spark):
    mixed_df = mix_sources(make_documents_df(spark, skewed_rows()))
    keys, partition_ids = zip(
        *mixed_df.select("shuffle_key", spark_partition_id()).collect()
    )
    assert list(keys) == sorted(keys)
    assert Counter(partition_ids) == pytest.approx(
        dict.fromkeys(range(8), len(keys) / 8), rel=0.2
    )
    assert "rangepartitioning" not in get_executed_plan(mixed_df)


def test_upsampling_small_source_is_spread_across_partitions(spark, monkeypatch):
    docs_df = make_documents_df(spark, [*skewed_rows(), (-1, "rare", "aa", "tiny")], 1)
    weights = {"hot": 1, "tiny": 1}
    monkeypatch.setattr(mixing, "RUN_BYTES", 200)
    repartitioned_rows = mix_sources(docs_df, weights).collect()
    with monkeypatch.context() as patch:
        patch.setattr(mixing, "MAX_RATE_IN_PLACE", math.inf)
        assert repartitioned_rows == mix_sources(docs_df, weights).collect()

    monkeypatch.setattr(mixing, "_in_key_order", lambda df: df)
    unsorted_rows = (
        mix_sources(docs_df, weights).select("source", spark_partition_id()).collect()
    )
    partition_counts = Counter(
        partition_id for source, partition_id in unsorted_rows if source == "tiny"
    )
    assert max(partition_counts.values()) < partition_counts.total() / 4


def test_report_preserves_text_and_numbers_copies_sequentially(spark, small_sample):
    text_by_id = {doc["doc_id"]: doc["text"] for doc in read_sample_table(small_sample)}
    mixed_rows = queries.source_mix(spark, small_sample).collect()
    assert all(row.text == text_by_id[row.doc_id] for row in mixed_rows)
    counts = Counter(row.doc_id for row in mixed_rows)
    assert {(row.doc_id, row.copy_no) for row in mixed_rows} == {
        (doc_id, i) for doc_id in counts for i in range(counts[doc_id])
    }


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    mixed_df = mix_sources(docs_df, temperature=1, epochs=12, annotate=False)
    assert mixed_df.columns == docs_df.columns
    counts = Counter(mixed_df.collect())
    assert set(counts) == set(docs_df.collect())
    assert [count % 2 for row, count in counts.items() if row.doc_id == 7] == [0]


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(make_documents_df(spark, []), {"web": -1})


def test_empty_input(spark):
    assert mix_sources(make_documents_df(spark, [])).count() == 0
