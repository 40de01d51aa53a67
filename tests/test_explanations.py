"""Tests comparing model explanations with brute-force Shapley values."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from termwise.errors import MissingInputError
from termwise.models import explain
from termwise.models.saved import (
    BOOSTED,
    FOREST,
    LOGISTIC,
    LogisticMember,
    Predictor,
    TreeMember,
    Weight,
)
from termwise.models.scoring import with_raw_scores
from termwise.plans.explanation.contributions import (
    explain_boosted,
    explain_ensemble,
    explain_forest,
)
from termwise.schema import MODEL_INPUTS, TABLES
from termwise.session import create_local_df

NODE_COLUMNS = list(TABLES["model_nodes"])[2:]
INPUTS = ("term_gpa", "term_number", "financial_aid_flag", "program")
SCHEMA = "term_gpa double, term_number int, financial_aid_flag int, program string"
ROWS = [
    (2.0, 1, 0, "Biology"),
    (3.0, 5, 1, "Business"),
    (3.9, 3, 1, "unseen"),
    (0.5, 9, 0, "Business"),
]

# Synthetic trees: a split is (feature, category, threshold, left, right) and a leaf is (value, training row count).
# They cover two splits on the same feature, splits on two categories of another feature, and a single-leaf tree.
PROGRAM_SUBTREE = (
    "program",
    "Biology",
    0.5,
    ("program", "Business", 0.5, (0.1, 5), (0.6, 25)),
    (0.3, 10),
)
TREES = [
    (
        "term_gpa",
        "",
        3.0,
        ("term_gpa", "", 2.0, PROGRAM_SUBTREE, (0.5, 20)),
        ("term_number", "", 3.0, (0.7, 30), (0.9, 10)),
    ),
    (
        "financial_aid_flag",
        "",
        0.5,
        (0.2, 45),
        (
            "term_number",
            "",
            4.0,
            ("term_gpa", "", 3.5, (0.4, 8), PROGRAM_SUBTREE),
            (0.8, 7),
        ),
    ),
    (0.45, 100),
]
WEIGHTS = (
    Weight("term_gpa", "", 3.0, 0.5, 0.9, 0.1),
    Weight("program", "Biology", 0.0, 1.0, -0.4, 0.3),
)


def size(tree):
    return tree[1] if len(tree) == 2 else size(tree[3]) + size(tree[4])


def tree_value(tree, row, coalition=None):
    """Return the row's leaf value, taking a weighted average at splits on columns outside ``coalition``, if given."""
    if len(tree) == 2:
        return tree[0]
    feature, category, threshold, left, right = tree
    if coalition is None or (feature, category) in coalition:
        return tree_value(
            (
                left
                if (row[feature] == category if category else row[feature]) <= threshold
                else right
            ),
            row,
            coalition,
        )
    return sum(
        tree_value(child, row, coalition) * size(child) for child in (left, right)
    ) / size(tree)


def make_tree_member(kind):
    nodes = []

    def add_subtree(tree_id, node_id, tree):
        if len(tree) == 2:
            nodes.append((tree_id, node_id, "", "", 0.0, -1, -1, *tree))
        else:
            nodes.append(
                (
                    tree_id,
                    node_id,
                    *tree[:3],
                    2 * node_id + 1,
                    2 * node_id + 2,
                    0.0,
                    size(tree),
                )
            )
            add_subtree(tree_id, 2 * node_id + 1, tree[3])
            add_subtree(tree_id, 2 * node_id + 2, tree[4])

    for tree_id, tree in enumerate(TREES):
        add_subtree(tree_id, 0, tree)
    return TreeMember(kind, pd.DataFrame(nodes[::-1], columns=NODE_COLUMNS))


def reference_shapley_values(features, value_fn):
    return {
        feature: sum(
            (value_fn({*coalition, feature}) - value_fn(set(coalition)))
            / (len(features) * math.comb(len(features) - 1, coalition_size))
            for coalition_size in range(len(features))
            for coalition in combinations(
                [other for other in features if other != feature], coalition_size
            )
        )
        for feature in features
    }


def ensemble_probability(row):
    total = sum(tree_value(tree, row) for tree in TREES)
    log_odds = (
        0.2 + 0.9 * (row["term_gpa"] - 3) / 0.5 - 0.4 * (row["program"] == "Biology")
    )
    return (
        1 / (1 + math.exp(-log_odds)) + total / len(TREES) + 1 / (1 + math.exp(-total))
    ) / 3


MEMBERS = {
    LOGISTIC: LogisticMember(0.2, WEIGHTS),
    FOREST: make_tree_member(FOREST),
    BOOSTED: make_tree_member(BOOSTED),
}


@pytest.mark.parametrize("kind, divisor", [(FOREST, len(TREES)), (BOOSTED, 1)])
def test_tree_contributions_are_exact_shapley_values(spark, kind, divisor):
    explainer = explain.build_explainer(
        Predictor({kind: MEMBERS[kind]}), background=pytest.fail
    )
    for row in explainer.explain(create_local_df(spark, ROWS, SCHEMA)).collect():

        def evaluate_coalition(coalition, row=row):
            return sum(tree_value(tree, row, coalition) for tree in TREES) / divisor

        shapley_values = reference_shapley_values(
            MEMBERS[kind].columns, evaluate_coalition
        )
        expected = [
            sum(
                value
                for column, value in shapley_values.items()
                if column.feature == name
            )
            for name in MODEL_INPUTS
        ]
        assert row.contributions == pytest.approx(expected, abs=1e-12)
        assert row.base_value == pytest.approx(evaluate_coalition(set()), abs=1e-12)


@pytest.mark.parametrize("background_size", [1, 100])
def test_ensemble_contributions_approximate_shapley_values(spark, background_size):
    rng = np.random.default_rng(5)
    background = [
        (
            rng.uniform(0, 4),
            int(rng.integers(1, 9)),
            int(rng.integers(2)),
            str(rng.choice(["Biology", "Business", "Art"])),
        )
        for _ in range(background_size)
    ]
    explainer = explain.build_permutation_explainer(
        Predictor(MEMBERS), create_local_df(spark, background, SCHEMA)
    )
    df = create_local_df(spark, ROWS, SCHEMA)
    explanations = sorted(explainer.explain(df.coalesce(1)).collect())
    assert explanations == sorted(explainer.explain(df.repartition(3)).collect())
    for row in explanations:

        def evaluate_coalition(coalition, row=row):
            return np.mean(
                [
                    ensemble_probability(
                        dict(zip(INPUTS, background_row))
                        | {name: row[name] for name in coalition}
                    )
                    for background_row in background
                ]
            )

        shapley_values = reference_shapley_values(INPUTS, evaluate_coalition)
        assert row.contributions == pytest.approx(
            [shapley_values.get(name, 0) for name in MODEL_INPUTS], abs=0.003
        )
        assert row.base_value == pytest.approx(evaluate_coalition(set()), abs=1e-12)
        assert row.base_value + sum(row.contributions) == pytest.approx(
            ensemble_probability(row), abs=1e-12
        )


@pytest.mark.parametrize(
    "kinds", [[LOGISTIC], [FOREST], [BOOSTED], [LOGISTIC, FOREST], list(MEMBERS)]
)
def test_contributions_are_additive_on_declared_score_scale(spark, kinds):
    predictor = Predictor({kind: MEMBERS[kind] for kind in kinds})
    df = create_local_df(spark, ROWS, SCHEMA)
    explainer = explain.build_explainer(predictor, lambda: df)
    results = explain.with_additivity_check(
        explainer.explain(with_raw_scores(df, {"": predictor}))
    ).collect()
    assert {(row.score_scale, row.is_additive) for row in results} == {
        (explainer.scale, True)
    }


def test_deep_tree_routes_each_row_to_correct_leaf(spark):
    depth, nodes = 20, []
    for level in range(depth):
        nodes.append(
            (
                0,
                2 * level,
                "term_number",
                "",
                level,
                2 * level + 1,
                2 * level + 2,
                0.0,
                depth - level + 1,
            )
        )
        nodes.append((0, 2 * level + 1, "", "", 0.0, -1, -1, level / depth, 1))
    nodes.append((0, 2 * depth, "", "", 0.0, -1, -1, 1.0, 1))
    predictor = Predictor(
        {FOREST: TreeMember(FOREST, pd.DataFrame(nodes, columns=NODE_COLUMNS))}
    )
    scored_rows = with_raw_scores(
        spark.range(depth + 1).toDF("term_number"), {"": predictor}
    ).collect()
    assert {row.term_number: row.raw_probability for row in scored_rows} == {
        i: i / depth for i in range(depth + 1)
    }


def test_top_factors_break_ties_by_feature_order(spark):
    contributions = [0.0] * 17 + [-0.5, 0.00001, 0.5, 0.0]
    ranked_df = explain.with_top_factors(
        create_local_df(spark, [(contributions,)], "contributions array<double>"),
        4,
        decimals=4,
    )
    assert [tuple(factor) for factor in ranked_df.first().factors] == [
        ("financial_aid_flag", -0.5, "increases_risk"),
        ("program", 0.5, "increases_persistence_likelihood"),
        ("prior_term_enrolled_flag", 0.0, "increases_persistence_likelihood"),
        ("term_number", 0.0, "increases_risk"),
    ]


def test_missing_input_error_lists_missing_columns(spark):
    with pytest.raises(MissingInputError, match="financial_aid_flag, program"):
        with_raw_scores(
            create_local_df(spark, ROWS, SCHEMA).drop("program", "financial_aid_flag"),
            {"": Predictor(MEMBERS)},
        )
