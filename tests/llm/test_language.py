from collections import Counter
from zlib import crc32

import pytest

from termwise.llm import queries
from termwise.llm.frames import bounded_sample
from termwise.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_table,
    to_sorted_tuples,
    with_conflicting_columns,
)

LATIN_TO_GREEK = str.maketrans("aeiklmnoprstuv", "αεικλμνοπρστυβ")


@pytest.fixture(scope="module")
def model(spark):
    """Language identification model trained on two synthetic languages, with ``aa`` in both Latin and Greek script."""
    rows = [
        (seed, generate_text(seed, 5 + seed, lang), lang)
        for seed in range(80)
        for lang in ("aa", "bb")
    ]
    rows += [
        (
            seed,
            generate_text(seed, 5 + 3 * seed).lower().translate(LATIN_TO_GREEK),
            "aa",
        )
        for seed in range(20)
    ]
    return fit_language_model(make_documents_df(spark, [*rows, *edge_case_rows()]))


def test_report_is_accurate_on_held_out_documents(spark, medium_sample):
    lang_by_id = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_table(medium_sample)
    }
    rows = queries.predicted_languages(spark, medium_sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(lang_by_id)
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [
        row.lang_pred == lang_by_id[row.doc_id] and not row.rejected
        for row in rows
        if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_identifies_known_languages_and_rejects_unknown(spark, model):
    known = [
        (generate_text(900), "aa"),
        (generate_text(901).lower().translate(LATIN_TO_GREEK), "aa"),
        (generate_text(902, 4, "bb"), "bb"),
    ]
    unknown = [
        "Это совсем другой язык, которого модель никогда не видела",
        generate_text(903, 200, "cc"),
    ]
    texts = [text for text, _ in known] + unknown
    rows = sorted(
        identify_languages(make_documents_df(spark, enumerate(texts)), model).collect()
    )
    assert [(row.text, row.lang_pred) for row in rows if not row.rejected] == known
    assert min(Counter(model.languages).values()) > 1


def test_classify_uses_full_text(model):
    assert (
        model.classify(generate_text(1, 100) + generate_text(2, 20_000, "bb"), 0.4)[0]
        == "bb"
    )


def test_handles_edge_cases_and_conflicting_columns(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*edge_case_rows(), (20, "12 + 3 = ?")])
    )
    rows = identify_languages(docs_df, model).collect()
    undetermined = [
        (row.doc_id, row.score, row.rejected) for row in rows if row.lang_pred == "und"
    ]
    assert to_sorted_tuples(undetermined) == to_sorted_tuples(
        (doc_id, 0.0, True) for doc_id in (1, 2, 3, 20, None)
    )
    identified_df = drop_unidentified(docs_df, model)
    assert identified_df.columns == docs_df.columns
    assert to_sorted_tuples(identified_df.select("doc_id")) == to_sorted_tuples(
        (doc_id,) for doc_id in (4, -6, 7, 7, None)
    )


def test_untrained_model_does_not_reject_text_with_letters(spark):
    untrained_model = fit_language_model(make_documents_df(spark, []))
    (row,) = identify_languages(
        make_documents_df(spark, [(1, "words")]), untrained_model
    ).collect()
    assert (row.lang_pred, row.score, row.rejected) == ("und", 0, False)
    assert (
        identify_languages(make_documents_df(spark, []), untrained_model).collect()
        == []
    )


def test_samples_are_bounded_per_group(spark):
    docs_df = make_documents_df(
        spark, [(i, str(i), "aa" if i > 5 else "bb") for i in range(2000)]
    )
    assert Counter(
        row.lang for row in bounded_sample(docs_df, 50, ["lang"]).collect()
    ) == {"aa": 50, "bb": 6}
    assert bounded_sample(docs_df, 50).count() == 50
