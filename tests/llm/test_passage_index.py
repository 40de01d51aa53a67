import pytest

from termwise.llm.passage_index import PassageIndex
from termwise.llm.substring_dedup import IndexLayout
from termwise.sources.warehouse import VersionedDocument
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.llm.test_substring_dedup import (
    reference_substring_dedup,
    collect_dedup_results,
)


def test_incremental_batches_match_brute_force_on_full_corpus(spark, tmp_path):
    first_passage = generate_text(30)
    second_passage = generate_text(31)
    batches = [
        [*edge_case_rows(), (30, first_passage + first_passage)],
        [
            (31, f"<{first_passage[:49]}><{first_passage[100:150]}>{second_passage}"),
            (32, second_passage[20:200]),
            (33, generate_text(7)),
        ],
        [(40, generate_text(40)[:50])],
        [],
        [
            (
                50,
                f"{second_passage[300:]}|{generate_text(40)}|{generate_text(4, 500)}|{generate_text(50)}",
            ),
            (51, generate_text(50)),
        ],
    ]
    actual, level_sizes = [], []
    for batch_id, rows in enumerate(batches):
        index = PassageIndex(
            spark,
            str(tmp_path),
            1 << 20,
            layout=IndexLayout(shard_bytes=1 << 16, fan_out=4),
        )
        actual += collect_dedup_results(
            index.add(
                with_conflicting_columns(make_documents_df(spark, rows)),
                f"day {batch_id}",
            )
        )
        level_sizes.append(index.level_sizes())
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_substring_dedup(sum(batches, []))
    )


def test_add_is_idempotent_for_interrupted_or_replayed_batch(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    rows = [(1, generate_text(1)), (2, generate_text(2) + generate_text(1))]
    index = PassageIndex(spark, str(tmp_path), 1 << 20)
    docs_df = make_documents_df(spark, rows)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedDocument, "write", raise_interrupted)
        index.add(docs_df, "monday")
    assert index.level_sizes() == []
    assert (
        collect_dedup_results(index.add(docs_df, "monday"))
        == collect_dedup_results(index.add(docs_df, "monday"))
        == to_sorted_tuples(reference_substring_dedup(rows))
    )
    assert index.level_sizes() == [1]
    with pytest.raises(ValueError, match="50 bytes"):
        PassageIndex(spark, str(tmp_path), 1 << 20, min_length=60).add(
            docs_df, "tuesday"
        )
