"""The abusive texts in these tests are synthetic, and some are deliberately misspelled."""

from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from termwise.llm import queries
from termwise.llm.toxicity import fit_toxicity, score_toxicity
from termwise.llm.toxicity_features import FEATURES, Lexicon, dense_features
from termwise.session import create_local_df
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)

SYNTHETIC_TOXIC_WORDS = ["grubnix", "zorblat", "fleemp"]


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100, 600)]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 40)} {rng.choice(SYNTHETIC_TOXIC_WORDS) * toxic}",
        )
        for doc_id, toxic in labels
    ]
    labels += [(1, 0), (2, None), (None, 1), (7, 0), (7, 0)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, *edge_case_rows()])
    )
    return fit_toxicity(docs_df, make_labels_df(spark, labels), trees=3)


def test_dense_features_match_hand_computed_values():
    lexicon = Lexicon(pa.array(["grubnix"]), np.array([[0.0, 0.9]]))
    texts = pa.array(
        ["YOU are a st00pid 1d10t!!", "", "grubnix looooser", "you", "grubnix"]
    )
    rows = [
        dict(zip(FEATURES, row))
        for row in dense_features(texts, np.array([1, 1, 1, 1, 0]), lexicon)
    ]
    expected = {
        "insult_density": 1 / 5,
        "second_person_closeness": 1 / 4,
        "addressed_abuse_density": 1 / 5,
        "capital_rate": 3 / 21,
        "shouted_word_rate": 1 / 5,
        "punctuation_rate": 2 / 21,
        "obfuscation_rate": 2 / 5,
        "disguised_abuse_density": 1 / 5,
    }
    assert {name: rows[0][name] for name in expected} == pytest.approx(expected)
    assert not any(rows[1].values())
    assert (rows[2]["abuse_density"], rows[2]["learned_density"]) == (
        (0.9 + 1) / 2,
        0.9 / 2,
    )
    assert rows[2]["second_person_closeness"] == 0
    assert rows[4]["learned_density"] == 0


def test_report_detects_held_out_toxic_documents(spark, medium_sample):
    rows_by_id = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, medium_sample).collect()
    }
    assert sorted(rows_by_id) == sorted(
        doc["doc_id"] for doc in read_sample_table(medium_sample)
    )
    for row in rows_by_id.values():
        assert row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labelled = [
        (rows_by_id[label["doc_id"]], label["toxic"])
        for label in read_sample_table(medium_sample, "labels")
    ]
    held_out = [(row, toxic) for row, toxic in labelled if row.held_out]
    assert np.mean([row.predicted == toxic for row, toxic in held_out]) >= 0.93
    assert np.mean(
        [(row.score - toxic) ** 2 for row, toxic in held_out]
    ) < 0.6 * np.var([toxic for _, toxic in held_out])


def test_learns_unlisted_toxic_words_from_labels(spark, model):
    texts = [
        f"{generate_text(900, 40)} Zorblat!",
        generate_text(901, 40),
        f"{generate_text(902, 40)} z0rbl4t",
        f"{generate_text(903, 40)} fleempers",
    ]
    scores = [
        row.score
        for row in sorted(
            score_toxicity(make_documents_df(spark, enumerate(texts)), model).collect()
        )
    ]
    assert scores == pytest.approx([1, 0, 1, 1], abs=0.1)
    assert list(model.calibration.predictions) == sorted(model.calibration.predictions)


def test_handles_edge_cases_and_conflicting_columns(spark, model):
    docs_df = with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    scored_df = score_toxicity(docs_df, model)
    assert sorted(scored_df.columns) == sorted(docs_df.columns)
    rows = scored_df.collect()
    assert len(rows) == len(edge_case_rows()) and all(
        0 <= row.score < 0.3 and row.features == "mine" for row in rows
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(1, 0), (1, 1), (2, 1)], 1)])
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs_df = make_documents_df(spark, [(1, "one"), (2, "two")])
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_labels_df(spark, labels))
    )
    assert {row.score for row in scored_df.collect()} == {score}
