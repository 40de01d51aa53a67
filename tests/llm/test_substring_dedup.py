import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id

from termwise.llm import queries, substring_dedup
from termwise.llm.substring_dedup import IndexLayout, remove_repeated_passages
from termwise.llm.suffix_levels import SuffixLevels, first_occurrences
from termwise.session import setting
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_table,
    to_sorted_tuples,
    with_conflicting_columns,
)


def reference_substring_dedup(rows, length=50):
    """Deduplicate substrings by brute force, yielding (doc_id, removed spans, kept bytes) for each row."""
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(doc for doc in texts if doc[0] is not None):
        for offset in range(len(text) - length + 1):
            first_doc_ids.setdefault(text[offset : offset + length], doc_id)
    for doc_id, text in texts:
        removed_mask = bytearray(len(text))
        for offset in range(len(text) - length + 1 if doc_id is not None else 0):
            if first_doc_ids[text[offset : offset + length]] < doc_id:
                removed_mask[offset : offset + length] = b"\1" * length
        spans = [run.span() for run in re.finditer(b"\1+", removed_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )


def collect_dedup_results(deduped_df):
    return to_sorted_tuples(
        (row.doc_id, list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in deduped_df.collect()
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.sampled_from([0, 32, 200]), max_size=120).map(bytes),
    st.integers(1, 6),
    st.integers(1, 9),
)
def test_suffix_levels_find_first_occurrence(text, depth, batch_size):
    offsets = np.arange(max(len(text) - depth + 1, 0))
    actual = first_occurrences(
        np.frombuffer(text, np.uint8), offsets, depth, batch_size
    )
    assert actual.tolist() == [
        text.index(text[offset : offset + depth]) for offset in offsets
    ]


def test_suffix_levels_merge_in_powers_of_two_and_stay_sorted():
    text = generate_text(1, 300).encode()
    index = SuffixLevels(np.frombuffer(text, np.uint8), 8)
    for batch in np.array_split(np.arange(len(text) - 7), 13):
        index.add(batch)
    assert [level.batches for level in index.levels] == [8, 4, 1]
    prefixes_by_level = [
        [text[offset : offset + 8] for offset in level.suffix_array]
        for level in index.levels
    ]
    assert all(level == sorted(level) for level in prefixes_by_level)
    assert sorted(sum(prefixes_by_level, [])) == sorted(
        {text[offset : offset + 8] for offset in range(len(text) - 7)}
    )


def test_report_matches_brute_force(spark, small_sample):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_sample_table(small_sample)]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, reference_substring_dedup(rows)
        )
    ]
    assert to_sorted_tuples(
        queries.repeated_passages(spark, small_sample)
    ) == to_sorted_tuples(expected)


def test_handles_edge_cases_and_conflicting_columns(spark):
    passage = generate_text(30)
    rows = [
        *edge_case_rows(),
        (30, passage + passage),
        (31, f"<{passage[:49]}><{passage[100:150]}>"),
        (32, passage[200:250] + passage[300:350]),
        (33, "<" + passage[400:425]),
        (34, passage[425:450] + ">"),
        (35, generate_text(4, 70_000)[-60:]),
        (36, "é" * 30),
        (37, "©" + "é" * 25 + "è"),
        (38, "\x00" * 5000),
        (39, "\x00" * 49 + "a" + "\x00" * 50),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduped_df = remove_repeated_passages(docs_df)
    assert collect_dedup_results(deduped_df) == to_sorted_tuples(
        reference_substring_dedup(rows)
    )
    assert set(deduped_df.columns) == {*docs_df.columns, "kept_bytes"}


@pytest.mark.usefixtures("nothing_broadcast")
@pytest.mark.parametrize("length", [7, 50])
def test_small_shards_and_skewed_anchors_do_not_change_result(spark, length):
    rng = Random(length)
    shared_text = generate_text(0, 15)

    def join_random_fragments():
        source_texts = [generate_text(rng.randrange(12), 60) for _ in range(3)]
        return "".join(
            text[(offset := rng.randrange(250)) : offset + rng.randrange(120)]
            for text in source_texts
        )

    rows = [
        (
            doc_id,
            join_random_fragments()
            + shared_text * (doc_id % 3)
            + join_random_fragments(),
        )
        for doc_id in rng.sample(range(999), 150)
    ]
    layout = IndexLayout(
        shard_bytes=400, batch_size=5, fan_out=6, probe_share=0.5, crowded_segments=12
    )
    assert collect_dedup_results(
        remove_repeated_passages(make_documents_df(spark, rows), length, layout)
    ) == to_sorted_tuples(reference_substring_dedup(rows, length))


def test_large_duplicate_group_is_spread_across_partitions(spark, monkeypatch):
    def record_partition_counts(matches_df):
        partition_counts.extend(
            row["count"]
            for row in matches_df.groupBy(spark_partition_id()).count().collect()
        )
        return matches_df

    partition_counts = []
    monkeypatch.setattr(substring_dedup, "stored", record_partition_counts)
    docs_df = spark.range(0, 60_000, 1, 2).select(
        col("id").alias("doc_id"), lit(generate_text(1, 20)[:50]).alias("text")
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        non_empty_df = remove_repeated_passages(docs_df).filter(
            "length(kept_bytes) > 0"
        )
        assert [row.doc_id for row in non_empty_df.collect()] == [0]
    assert max(partition_counts) < sum(partition_counts) / 2


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0
