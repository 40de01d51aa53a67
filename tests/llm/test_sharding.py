from collections import defaultdict
from itertools import accumulate
from zlib import crc32

import pyarrow.parquet as pq

from termwise.llm import queries, sharding
from termwise.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    get_executed_plan,
    generate_text,
    read_sample_table,
    to_sorted_tuples,
    with_conflicting_columns,
)


def assert_balanced_and_gapless(rows, num_shards, tolerance=0.001):
    rows_by_shard = [
        [row for row in rows if row.shard == shard] for shard in range(num_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(rows)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard
    )
    target_size = sum(row.size for row in rows) / num_shards
    max_deviation = max(tolerance * target_size, max(row.size for row in rows) / 2)
    for count, cumulative_size in enumerate(
        accumulate(sum(row.size for row in shard_rows) for shard_rows in rows_by_shard),
        1,
    ):
        assert abs(cumulative_size - count * target_size) <= max_deviation


def test_report_assigns_each_document_to_one_shard(spark, medium_sample, runs_python):
    text_by_id = {
        doc["doc_id"]: doc["text"].encode() for doc in read_sample_table(medium_sample)
    }
    report_df = queries.balanced_shards(spark, medium_sample)
    assert get_executed_plan(report_df).count("Exchange") == 1 and not runs_python(
        report_df
    )
    rows = report_df.collect()
    assert_balanced_and_gapless(rows, 16)
    assert to_sorted_tuples(row[:4] for row in rows) == to_sorted_tuples(
        (doc_id, len(text) + 1, crc32(text), "bytes")
        for doc_id, text in text_by_id.items()
    )
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[text_by_id[row.doc_id]].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_splits_skewed_duplicate_group_to_balance_shards_with_few_probes(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "MAX_PROBES", 64)
    rows = [(i, generate_text(i if i % 2 else 0, 10)) for i in range(4000)]
    assert_balanced_and_gapless(
        assign_shards(make_documents_df(spark, rows), 3, 0).collect(), 3, 0
    )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        make_documents_df(spark, [(i, generate_text(i, 10)) for i in range(300)]),
        str(tmp_path / "out"),
        2,
    )
    files_by_shard = [
        sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        for shard in range(2)
    ]
    slots_by_shard = [
        [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
        for files in files_by_shard
    ]
    assert (
        all(slots == list(range(len(slots))) for slots in slots_by_shard)
        and sum(map(len, slots_by_shard)) == 300
    )
    assert all(len(files) > 1 for files in files_by_shard)


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    for num_shards in (1, 20):
        rows = assign_shards(docs_df, num_shards).collect()
        assert_balanced_and_gapless(rows, num_shards)
        assert to_sorted_tuples(
            (*row[:4], row.key) for row in rows
        ) == to_sorted_tuples((*row, "mine") for row in edge_case_rows())


def test_empty_input(spark):
    assert assign_shards(make_documents_df(spark, [])).collect() == []
