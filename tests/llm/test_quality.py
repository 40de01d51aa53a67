import re
from collections import Counter

import pytest

from termwise.llm import queries
from termwise.llm.quality import (
    adaptive_thresholds,
    assess_quality,
    filter_by_quality,
    compute_text_metrics,
)
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_table,
    to_sorted_tuples,
    with_conflicting_columns,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(doc_id, text, *_):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_report_matches_reference_counts_and_keeps_clean_documents(
    spark, medium_sample, runs_python
):
    report_df = queries.quality_assessments(spark, medium_sample)
    rows_by_id = {row.doc_id: row for row in report_df.collect()}
    expected = (
        reference_counts(doc["doc_id"], doc["text"])
        for doc in read_sample_table(medium_sample)
    )
    assert to_sorted_tuples(
        row[: len(COUNT_COLUMNS)] for row in rows_by_id.values()
    ) == to_sorted_tuples(expected)
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labeled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in read_sample_table(medium_sample, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labeled_rows if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
    assert not runs_python(report_df)


@pytest.mark.usefixtures("nothing_broadcast")
def test_thresholds_adapt_per_group_with_language_and_corpus_fallback(spark):
    def generate_symbol_text(seed):
        return generate_text(seed).replace("a ", "a* ").replace("e ", "e& ")

    rows = [(i, generate_text(i), "aa", "web") for i in range(150)]
    rows += [(i, generate_symbol_text(i), "aa", "code") for i in range(150, 180)]
    rows += [
        (180, generate_symbol_text(150), "aa", "web"),
        (181, generate_symbol_text(150), "aa", "new"),
        (182, generate_symbol_text(150), None, None),
    ]
    docs_df = make_documents_df(spark, rows)
    failures = {
        row.doc_id: row.failed_rules
        for row in assess_quality(docs_df, min_group=20).collect()
        if not row.kept
    }
    assert failures == dict.fromkeys([180, 181, 182], ["symbols"])
    threshold_bases = (
        adaptive_thresholds(compute_text_metrics(docs_df), min_group=20)
        .select("source", "basis")
        .collect()
    )
    assert dict(threshold_bases) == {
        "web": "group",
        "code": "group",
        "new": "language",
        None: "corpus",
    }


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [
        *edge_case_rows(),
        (20, "a a a a a a"),
        (21, "x\n \n \nx\nx\r\nx"),
        (22, "a b c d e f " * 2 + generate_text(22)),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    assessed_df = assess_quality(docs_df)
    assert to_sorted_tuples(assessed_df.select(*COUNT_COLUMNS)) == to_sorted_tuples(
        reference_counts(*row) for row in rows
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert to_sorted_tuples(filtered_df.select("doc_id")) == to_sorted_tuples(
        assessed_df.filter("kept").select("doc_id")
    )
    assert {4, 7, None} <= {row.doc_id for row in filtered_df.collect()}


def test_empty_input_and_null_text(spark):
    assert assess_quality(make_documents_df(spark, [])).collect() == []
    assert [
        row.failed_rules
        for row in assess_quality(make_documents_df(spark, [(1, None)])).collect()
    ] == [["base"]]
