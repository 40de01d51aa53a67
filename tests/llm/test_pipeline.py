from hashlib import sha256

import corpus_pipeline
from termwise.llm.frames import stored
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_table,
    to_sorted_tuples,
    with_conflicting_columns,
)


def test_each_stage_drops_expected_rows_with_edge_cases_and_conflicting_columns(spark):
    clean_rows = [
        (doc_id, generate_text(doc_id, 60, lang), lang, "web")
        for doc_id, lang in enumerate(["aa", "bb"] * 20, start=100)
    ]
    injected_rows = [
        (200, "Это совсем другой язык, которого модель никогда не видела", None, "web"),
        (201, clean_rows[0][1], "aa", "books"),
        (202, generate_text(4, 70_000) + " ka lo", "aa", None),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*clean_rows, *injected_rows, *edge_case_rows()])
    )
    input_columns, stage_outputs = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = stored(stage(spark, docs_df, ""))
        stage_outputs.append(docs_df.collect())
    identified_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        [row.doc_id for row in rows] for rows in stage_outputs[:-1]
    )

    assert set(identified_ids) == {*range(100, 140), 201, 202, 4, -6, 7, None}
    assert sorted(exact_dedup_ids, key=repr) == sorted(
        set(identified_ids) - {100}, key=repr
    )
    assert sorted(near_dedup_ids, key=repr) == sorted(
        set(exact_dedup_ids) - {202}, key=repr
    )
    assert set(mixed_ids) < set(near_dedup_ids) and len(mixed_ids) > len(set(mixed_ids))
    assert to_sorted_tuples(
        (row.doc_id, row.decoded_sha256) for row in stage_outputs[-1]
    ) == to_sorted_tuples(
        (row.doc_id, sha256(row.text.encode()).hexdigest()) for row in stage_outputs[-2]
    )


def test_run_tokenizes_deduplicated_documents(spark, small_sample):
    digests = {
        doc["doc_id"]: sha256(doc["text"].encode()).hexdigest()
        for doc in read_sample_table(small_sample)
    }
    rows = corpus_pipeline.run(spark, small_sample).collect()
    assert all(
        row.decoded_sha256 == digests[row.doc_id] and row.n_tokens == len(row.token_ids)
        for row in rows
    )
    assert (
        len({row.doc_id for row in rows})
        == len({row.decoded_sha256 for row in rows})
        > len(digests) / 3
    )


def test_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
