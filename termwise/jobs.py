"""Registry of all jobs, grouped by functional area."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from termwise.plans.advising import persistence, risk
from termwise.plans.evaluation import comparison, performance
from termwise.plans.explanation import contributions
from termwise.plans.history import features
from termwise.plans.loading import corrections, database, extract
from termwise.plans.monitoring import drift, traffic
from termwise.plans.quality import audits, delivery
from termwise.plans.refresh import current_term, dashboard, full
from termwise.plans.serving import cohorts, requests
from termwise.plans.training import (
    backtest,
    fitting,
    metadata,
    preparation,
    publishing,
    recalibration,
)
from termwise.streaming import enrollments as enrollment_streams
from termwise.streaming import predictions as prediction_streams
from termwise.streaming import requests as request_streams

Job = Callable[..., DataFrame]

AREAS: dict[str, list[Job]] = {
    "refresh": [
        full.full_refresh,
        current_term.score_current_term,
        dashboard.dashboard_refresh,
    ],
    "loading": [
        extract.ingest_tables,
        corrections.ingest_correction_csv,
        corrections.merge_corrections,
        database.database_round_trip,
        database.database_publish,
    ],
    "quality": [
        delivery.validate_tables,
        delivery.validation_samples,
        delivery.quarantined_enrollments,
        delivery.schema_rule_counts,
        delivery.duplicate_keys,
        delivery.orphan_references,
        delivery.row_check_violations,
        delivery.label_adjacency_violations,
        delivery.calendar_coverage,
        delivery.approx_distinct_students,
        audits.persistence_labels,
        audits.stopout_gaps,
        audits.missing_next_term_number,
        audits.leakage_audit,
    ],
    "history": [
        features.feature_table,
        features.refresh_changed_features,
        features.features_as_of,
    ],
    "advising": [
        persistence.overview_kpis,
        persistence.persistence_by_term_number,
        persistence.persistence_by_continuity,
        persistence.entry_cohort_persistence,
        persistence.bottleneck_report,
        risk.risk_band_attrition,
        risk.risk_bands_by_split,
        risk.risk_histogram,
        risk.outreach_list,
        risk.outreach_reasons,
        risk.intervention_impact,
        risk.intervention_by_band,
        risk.intervention_sensitivity,
    ],
    "training": [
        publishing.train_and_publish,
        publishing.tune_models,
        metadata.model_info,
        backtest.retraining_backtest,
        preparation.split_class_balance,
        preparation.category_frequencies,
        preparation.design_matrix,
        fitting.train_logistic,
        fitting.train_forest,
        fitting.train_boosted,
        fitting.train_soft_vote,
        recalibration.fit_calibration,
        recalibration.risk_thresholds,
        recalibration.approx_risk_thresholds,
    ],
    "evaluation": [
        performance.evaluate_model,
        performance.classification_report,
        performance.threshold_sweep,
        performance.error_profile,
        performance.subgroup_metrics,
        performance.metrics_by_term,
        performance.calibration_curve,
        performance.approx_ranking_metrics,
        comparison.model_comparison,
        comparison.model_rank_agreement,
    ],
    "explanation": [
        contributions.explain_linear,
        contributions.explain_forest,
        contributions.explain_boosted,
        contributions.explain_ensemble,
        contributions.top_factors,
        contributions.explanation_additivity,
        contributions.global_importance,
        contributions.background_sample,
    ],
    "serving": [
        cohorts.score_cohort,
        cohorts.score_saved_ensemble,
        requests.score_and_log_requests,
        requests.explain_requests,
        requests.request_outcomes,
        requests.record_validation,
    ],
    "monitoring": [
        drift.drift_report,
        drift.flag_drift_report,
        drift.drift_reference,
        drift.approx_feature_deciles,
        drift.drift_bin_detail,
        drift.drift_by_term,
        drift.monitoring_report,
        drift.ks_train_test,
        drift.ks_log_vs_training,
        drift.train_test_histograms,
        traffic.log_payload_expand,
        traffic.log_recent,
        traffic.model_usage,
        traffic.log_payload_keys,
        traffic.log_rescore_bands,
        traffic.unseen_categories,
    ],
    "streaming": [
        request_streams.stream_score_log,
        request_streams.stream_explain_requests,
        request_streams.stream_rejected_fields,
        prediction_streams.stream_recent_drift,
        prediction_streams.stream_daily_drift,
        prediction_streams.stream_risk_mix,
        enrollment_streams.stream_enrollment_upsert,
        enrollment_streams.stream_student_state,
        enrollment_streams.stream_quality_counts,
    ],
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in AREAS.values() for job in jobs}
