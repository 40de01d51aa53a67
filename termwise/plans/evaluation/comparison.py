"""Comparison of all saved models. Multiple models are scored in a single pass over the data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from termwise.functions.expressions import (
    literal,
    aliased_columns,
    true_condition_names,
    stack,
)
from termwise.functions.numeric import TIE_DECIMALS, ratio, round_half_even
from termwise.models.saved import SavedModel
from termwise.models.scoring import by_prefix, with_multi_model_scores
from termwise.operators.keys import lookup_join, join_aggregates
from termwise.operators.metrics import METRICS, collect_metrics
from termwise.operators.ranks import value_counts, with_centered_rank
from termwise.plans.campus import CampusData
from termwise.schema import to_ddl
from termwise.session import create_local_df, materialized
from termwise.sources.inputs import Source

# Comparison metrics, each mapped to the aggregate function that selects its best value.
_COMPARISON_METRICS = {
    "roc_auc": "max",
    "f1_score": "max",
    "precision_score": "max",
    "recall_score": "max",
    "brier_score": "min",
}


def model_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate each saved model's raw probabilities on the validation terms and flag the best models per metric.

    The model with the highest ROC-AUC is selected, with ties broken by oldest version.
    """
    campus = CampusData(spark, source)
    metric_rows = []
    for models in map(by_prefix, campus.models.every_model()):
        scored_df = with_multi_model_scores(campus.labelled("validation"), models)
        metrics = collect_metrics(
            scored_df, [f"{prefix}raw_probability" for prefix in models]
        )
        metric_rows += [
            (
                model.version,
                model.predictor.model_type,
                *metrics[f"{prefix}raw_probability"].values(),
            )
            for prefix, model in models.items()
        ]
    metrics_df = create_local_df(
        spark,
        metric_rows,
        to_ddl({"model_version": "string", "model_type": "string", **METRICS}),
    )

    rounded_exprs = {
        name: round_half_even(name, TIE_DECIMALS) for name in _COMPARISON_METRICS
    }
    summary_df = metrics_df.agg(
        *aliased_columns(
            results="collect_list(struct(*))",
            selected=f"min_by(model_version, if(roc_auc IS NULL, NULL, struct(-{rounded_exprs['roc_auc']}, model_version)))",
            **{
                f"best_{name}": f"{agg_func}({rounded_exprs[name]})"
                for name, agg_func in _COMPARISON_METRICS.items()
            },
        )
    )
    best_in_expr = true_condition_names(
        {name: f"{rounded_exprs[name]} = best_{name}" for name in _COMPARISON_METRICS}
    )
    return summary_df.selectExpr("inline(results)", "*").selectExpr(
        "model_version",
        "model_type",
        "n_samples",
        *_COMPARISON_METRICS,
        f"{best_in_expr} AS best_in",
        "model_version <=> selected AS is_selected",
    )


def _rank_score_pairs(df: DataFrame, models: dict[str, SavedModel]) -> DataFrame:
    """Aggregate row counts and serving-model ranks by model and distinct (raw, calibrated) score pair.

    The last entry in ``models`` is the serving model. The calibrated score is a function of the raw score, so very few
    pairs share a raw score.
    """
    serving_prefix = list(models)[-1]
    exprs_by_prefix = {
        prefix: {
            f"{prefix}raw": round_half_even(f"{prefix}raw_probability", TIE_DECIMALS),
            f"{prefix}calibrated": round_half_even(
                f"{prefix}persistence_probability", TIE_DECIMALS
            ),
            f"{prefix}same_band": f"{prefix}risk_category = {serving_prefix}risk_category",
        }
        for prefix in models
    }
    predictions_df = with_multi_model_scores(df, models)
    scores_df = materialized(
        predictions_df.select(
            *(
                column
                for exprs in exprs_by_prefix.values()
                for column in aliased_columns(**exprs)
            )
        )
    )

    serving_score_col = f"{serving_prefix}calibrated"
    serving_ranks_df = with_centered_rank(
        value_counts(scores_df, [serving_score_col]),
        ["measure"],
        "value",
        "serving_rank",
    )
    ranked_df = lookup_join(
        scores_df,
        serving_ranks_df.selectExpr(f"value AS {serving_score_col}", "serving_rank"),
        [serving_score_col],
    )

    stack_rows = [
        (literal(models[prefix].version), *exprs)
        for prefix, exprs in exprs_by_prefix.items()
    ]
    unpivoted_df = ranked_df.selectExpr(
        stack(stack_rows, ["model_version", "raw", "calibrated", "same_band"]),
        "serving_rank",
    )
    return unpivoted_df.groupBy("model_version", "raw", "calibrated").agg(
        *aliased_columns(
            n="count(*)",
            n_same_band="count_if(same_band)",
            serving_ranks="sum(serving_rank)",
            serving_squares="sum(serving_rank * serving_rank)",
        )
    )


def _rank_correlation_expr(prefix: str) -> str:
    """Build a SQL expression for the correlation between the centered calibrated ranks and another ranking.

    The other ranking's sums and sums of squares are read from ``<prefix>_ranks`` and ``<prefix>_squares``.
    """
    denominator = (
        f"sqrt(sum(n * calibrated_rank * calibrated_rank) * sum({prefix}_squares))"
    )
    return ratio(f"sum(calibrated_rank * {prefix}_ranks)", denominator)


def _compute_model_agreement(
    df: DataFrame, models: list[SavedModel], serving_model: SavedModel
) -> DataFrame:
    score_pairs_df = _rank_score_pairs(
        df,
        by_prefix(
            [
                *(model for model in models if model.version != serving_model.version),
                serving_model,
            ]
        ),
    )
    # Re-aggregate to avoid skew in the second ranking when a flat calibration maps all raw scores to the same value.
    calibrated_totals_df = (
        with_centered_rank(score_pairs_df, ["model_version"], "raw", "raw_rank")
        .groupBy("model_version", "calibrated")
        .agg(
            *aliased_columns(
                raw_ranks="sum(n * raw_rank)",
                raw_squares="sum(n * raw_rank * raw_rank)",
            ),
            *aliased_columns(
                **{
                    name: f"sum({name})"
                    for name in ("n", "n_same_band", "serving_ranks", "serving_squares")
                }
            ),
        )
    )
    ranked_df = with_centered_rank(
        calibrated_totals_df, ["model_version"], "calibrated", "calibrated_rank"
    )
    agreement_df = ranked_df.groupBy("model_version").agg(
        *aliased_columns(
            n_samples="sum(n)",
            calibration_correlation=_rank_correlation_expr("raw"),
            serving_correlation=_rank_correlation_expr("serving"),
            same_band_share="sum(n_same_band) / sum(n)",
        )
    )
    versions_df = create_local_df(
        df.sparkSession, [(model.version,) for model in models], "model_version string"
    )
    return join_aggregates(versions_df, agreement_df, "model_version").fillna(
        0, ["n_samples"]
    )


def model_rank_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Measure rank and risk-category agreement between each saved model and the serving model on the test terms.

    Uses Spearman correlation, with average ranks for ties. The correlation between a model's raw and calibrated
    probabilities verifies that calibration preserves the ranking.
    """
    campus = CampusData(spark, source)
    agreement_dfs = (
        _compute_model_agreement(campus.labelled("test"), models, campus.serving)
        for models in campus.models.every_model()
    )
    return reduce(DataFrame.unionByName, agreement_dfs)
