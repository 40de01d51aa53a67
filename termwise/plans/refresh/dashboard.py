"""Build the datasets for the advising dashboard."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termwise.errors import NoModelError
from termwise.functions.bands import SPLITS
from termwise.models.explain import compute_feature_importance
from termwise.operators import scenarios, summaries
from termwise.plans.campus import CampusData
from termwise.plans.evaluation.performance import headline_metrics
from termwise.plans.monitoring.drift import compute_recent_drift
from termwise.plans.serving.cohorts import COHORT_COLUMNS
from termwise.session import run_in_parallel, create_local_df
from termwise.sources.inputs import Source
from termwise.sources.warehouse import Warehouse

DESCRIPTIVE_DATASETS: dict[str, Callable[[CampusData], DataFrame]] = {
    "overview_kpis": lambda campus: summaries.headline_figures(campus.features),
    "persistence_by_term_number": lambda campus: summaries.rate_by_term_number(
        campus.labelled()
    ),
    "bottleneck_report": lambda campus: summaries.setback_means(campus.labelled()),
}

# These builders also take the cohort scored by the serving model.
MODEL_DATASETS: dict[str, Callable[[CampusData, DataFrame], DataFrame]] = {
    "risk_band_attrition": lambda campus, cohort: summaries.band_attrition(cohort),
    "risk_histogram": lambda campus, cohort: summaries.risk_distribution(cohort),
    "evaluate_model": lambda campus, cohort: headline_metrics(
        cohort.filter(SPLITS["test"]), campus.serving.version
    ),
    "intervention_impact": lambda campus, cohort: scenarios.scenario_impact(
        campus.inputs.table("outreach_scenarios"), cohort
    ),
    "global_importance": lambda campus, cohort: compute_feature_importance(
        campus.explainer(campus.serving).explain(campus.labelled("test"))
    ),
    "drift_report": lambda campus, cohort: compute_recent_drift(
        campus.inputs.table("prediction_log"), campus.serving.baseline
    ),
}


def _get_or_score_cohort(campus: CampusData, warehouse: Warehouse) -> DataFrame:
    """Return the cohort scored by the serving model, rescoring only if the model version or input data changed."""
    table = warehouse.table(f"scored_cohorts/{campus.serving.version}")
    data_signature = campus.signature()
    if table.notes().get("scored_from") == data_signature:
        return table.read()
    return table.replace(
        campus.cohort().selectExpr(*COHORT_COLUMNS),
        notes={"scored_from": data_signature},
    )


def dashboard_refresh(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Write the nine dashboard datasets under ``dashboard/``, using a single model version and scoring run.

    If there is no saved model, the three descriptive datasets are still written and the model datasets are truncated.
    """
    campus = CampusData(spark, source)
    store = Warehouse(spark, warehouse)
    try:
        version = campus.serving.version
    except NoModelError:
        version = None
    campus.hold_features()

    def write_and_count(name: str, build: Callable, *inputs) -> int:
        return store.table(f"dashboard/{name}").replace(build(*inputs)).count()

    def publish(datasets: dict[str, Callable], *inputs) -> dict[str, int]:
        writes = [
            partial(write_and_count, name, build, *inputs)
            for name, build in datasets.items()
        ]
        return dict(zip(datasets, run_in_parallel(spark, writes)))

    def truncate(datasets: dict[str, Callable]) -> dict[str, int]:
        tables = {name: store.table(f"dashboard/{name}") for name in datasets}
        return publish(
            {
                name: partial(table.read().limit, 0)
                for name, table in tables.items()
                if table.exists()
            }
        )

    descriptive_counts, model_counts = run_in_parallel(
        spark,
        [
            lambda: publish(DESCRIPTIVE_DATASETS, campus),
            lambda: (
                publish(MODEL_DATASETS, campus, _get_or_score_cohort(campus, store))
                if version
                else truncate(MODEL_DATASETS)
            ),
        ],
    )
    row_counts = descriptive_counts | dict.fromkeys(MODEL_DATASETS, 0) | model_counts
    return create_local_df(
        spark,
        [(*item, version) for item in row_counts.items()],
        "dataset string, n_rows bigint, model_version string",
    )
