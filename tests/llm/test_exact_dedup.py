from collections import defaultdict

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termwise.llm import exact_dedup, queries
from termwise.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from termwise.llm.golomb import decode_set, encode_set
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    get_executed_plan,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        yield from ((doc_id, ids[0], len(ids), i == 0) for i, doc_id in enumerate(ids))


def collect_dedup_results(marked_df):
    return to_sorted_tuples(marked_df.select("doc_id", "keep_id", "group_size", "kept"))


@settings(database=None, deadline=None)
@given(st.sets(st.integers(0, 1 << 62)))
def test_golomb_code_round_trip(values):
    assert decode_set(
        encode_set(np.array(sorted(values), np.int64))
    ).tolist() == sorted(values)


def test_golomb_code_size_is_near_entropy_bound():
    values = np.unique(np.random.default_rng(0).integers(0, 10_000 << 12, 10_000))
    assert 8 * len(encode_set(values)) / len(values) < 12 + 1.7


def test_report_matches_sql(spark, small_sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_sample}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(queries.exact_duplicates(spark, small_sample), expected)


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [
        *edge_case_rows(),
        (9, generate_text(8)),
        (10, generate_text(8) + " "),
        (11, generate_text(4, 70_000)),
        (None, "alone"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    marked_df = mark_exact_duplicates(docs_df)
    assert collect_dedup_results(marked_df) == to_sorted_tuples(
        reference_exact_dedup(rows)
    )
    assert sorted(marked_df.columns) == sorted(docs_df.columns)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (doc_id, "mine")
        for doc_id, *_, is_kept in reference_exact_dedup(rows)
        if is_kept
    ]
    assert to_sorted_tuples(deduped_df.select("doc_id", "kept")) == to_sorted_tuples(
        expected
    )


@pytest.mark.usefixtures("nothing_broadcast")
def test_byte_comparison_resolves_fingerprint_collisions_with_hot_key(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"text {i % 500}") for i in range(1500)]
    assert collect_dedup_results(
        mark_exact_duplicates(make_documents_df(spark, rows), false_suspect_rate=1)
    ) == to_sorted_tuples(reference_exact_dedup(rows))


@pytest.mark.parametrize("doc_id", [None, 5])
def test_splits_skewed_group_with_identical_doc_ids(spark, monkeypatch, doc_id):
    stored_dfs = []
    original_stored = exact_dedup.stored
    monkeypatch.setattr(
        exact_dedup,
        "stored",
        lambda df: stored_dfs.append(original_stored(df)) or stored_dfs[-1],
    )
    rows = [(doc_id, "hot", "aa", f"site {i}") for i in range(800)]
    marked_df = mark_exact_duplicates(
        make_documents_df(spark, rows).repartition(16, "source")
    )
    assert collect_dedup_results(marked_df) == to_sorted_tuples(
        reference_exact_dedup(rows)
    )
    assert max(row.part_size for row in stored_dfs[-1].collect()) < len(rows) / 2


def test_duplicate_candidates_have_few_false_positives(spark):
    rows = [(i, f"text {i % 2990}") for i in range(3000)]
    candidate_ids = {
        row.suspect_id
        for row in exact_dedup._find_candidate_ids(
            make_documents_df(spark, rows), 0.001
        ).collect()
    }
    assert {*range(10), *range(2990, 3000)} <= candidate_ids and len(candidate_ids) < 40


def test_empty_input(spark):
    assert mark_exact_duplicates(make_documents_df(spark, [])).count() == 0


@pytest.mark.usefixtures("nothing_broadcast")
def test_bucketed_corpus_avoids_shuffling_unique_texts_without_broadcast(
    spark, tmp_path
):
    rows = [(37 * i - 2000, f"text {i % 90}") for i in range(100)]
    make_documents_df(spark, rows).write.bucketBy(8, "doc_id").saveAsTable(
        "bucketed_corpus", path=str(tmp_path / "corpus")
    )
    deduped_df = drop_exact_duplicates(spark.table("bucketed_corpus"))
    assert "Bucketed: true" in get_executed_plan(
        deduped_df
    ) and "hashpartitioning(doc_id" not in get_executed_plan(deduped_df)
    assert to_sorted_tuples(deduped_df.select("doc_id", "text")) == to_sorted_tuples(
        rows[10:]
    )
