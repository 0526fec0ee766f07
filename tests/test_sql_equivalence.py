"""Each job against its equivalent SQL, on the smallest scale and on the odd tables
(nulls, repeated rows, repeated keys)."""

import pytest

from tests.duck_compare import canonical, duck, duck_rows, spark_rows
from verdant.plans import drift, monitoring, preparation, registry, scoring, tables

PAIRS = {
    "version_head_to_head": (drift.version_head_to_head, drift.VERSION_HEAD_TO_HEAD_SQL),
    "feature_drift_report": (drift.feature_drift_report, drift.FEATURE_DRIFT_REPORT_SQL),
    "accuracy": (monitoring.accuracy, monitoring.ACCURACY_SQL),
    "log_loss": (monitoring.log_loss, monitoring.LOG_LOSS_SQL),
    "accuracy_by_version": (monitoring.accuracy_by_version, monitoring.ACCURACY_BY_VERSION_SQL),
    "log_loss_by_version": (monitoring.log_loss_by_version, monitoring.LOG_LOSS_BY_VERSION_SQL),
    "confusion_by_version": (monitoring.confusion_by_version, monitoring.CONFUSION_BY_VERSION_SQL),
    "class_metrics_by_version": (monitoring.class_metrics_by_version, monitoring.CLASS_METRICS_BY_VERSION_SQL),
    "baseline_dedupe": (monitoring.baseline_dedupe, monitoring.BASELINE_DEDUPE_SQL),
    "baseline_latest_rows": (monitoring.baseline_latest_rows, monitoring.BASELINE_LATEST_ROWS_SQL),
    "baseline_prediction_profile": (monitoring.baseline_prediction_profile, monitoring.BASELINE_PREDICTION_PROFILE_SQL),
    "table_scan": (tables.table_scan, tables.TABLE_SCAN_SQL),
    "table_append": (tables.table_append, tables.TABLE_APPEND_SQL),
    "view_replace": (registry.view_replace, registry.VIEW_REPLACE_SQL),
    "feature_select": (preparation.feature_select, preparation.FEATURE_SELECT_SQL),
    "label_encode": (preparation.label_encode, preparation.LABEL_ENCODE_SQL),
    "feature_matrix": (preparation.feature_matrix, preparation.FEATURE_MATRIX_SQL),
    "stamp_version": (preparation.stamp_version, preparation.STAMP_VERSION_SQL),
    "intake_dedupe": (preparation.intake_dedupe, preparation.INTAKE_DEDUPE_SQL),
    "signature_project": (preparation.signature_project, preparation.SIGNATURE_PROJECT_SQL),
    "split_train": (preparation.split_train, preparation.SPLIT_TRAIN_SQL),
    "split_test": (preparation.split_test, preparation.SPLIT_TEST_SQL),
    "split_counts": (preparation.split_counts, preparation.SPLIT_COUNTS_SQL),
    "split_class_counts": (preparation.split_class_counts, preparation.SPLIT_CLASS_COUNTS_SQL),
    "column_summary": (preparation.column_summary, preparation.COLUMN_SUMMARY_SQL),
    "column_summary_by_class": (preparation.column_summary_by_class, preparation.COLUMN_SUMMARY_BY_CLASS_SQL),
    "class_levels": (preparation.class_levels, preparation.CLASS_LEVELS_SQL),
    "class_weights": (preparation.class_weights, preparation.CLASS_WEIGHTS_SQL),
    "feature_bins": (preparation.feature_bins, preparation.FEATURE_BINS_SQL),
    "label_decode": (preparation.label_decode, scoring.LABEL_DECODE_SQL),
    "argmax_class": (scoring.argmax_class, scoring.ARGMAX_CLASS_SQL),
    "logit_predict": (scoring.logit_predict, scoring.LOGIT_PREDICT_SQL),
    "logit_score_table": (scoring.logit_score_table, scoring.LOGIT_SCORE_TABLE_SQL),
    "logit_aic": (scoring.logit_aic, scoring.LOGIT_AIC_SQL),
    "logit_resss": (scoring.logit_resss, scoring.LOGIT_RESSS_SQL),
    "logit_test_metrics": (scoring.logit_test_metrics, scoring.LOGIT_TEST_METRICS_SQL),
    "feature_importance": (scoring.feature_importance, scoring.FEATURE_IMPORTANCE_SQL),
    "ensemble_summary": (scoring.ensemble_summary, scoring.ENSEMBLE_SUMMARY_SQL),
    "model_save": (scoring.model_save_job, scoring.MODEL_SAVE_SQL),
    "model_load": (scoring.model_load_job, scoring.MODEL_LOAD_SQL),
    "boost_predict": (scoring.boost_predict, scoring.BOOST_PREDICT_SQL),
    "boost_score_table": (scoring.boost_score_table, scoring.BOOST_SCORE_TABLE_SQL),
    "boost_test_metrics": (scoring.boost_test_metrics, scoring.BOOST_TEST_METRICS_SQL),
    "baseline_table": (scoring.baseline_table, scoring.BASELINE_TABLE_SQL),
    "logit_baseline_append": (scoring.logit_baseline_append, scoring.LOGIT_BASELINE_APPEND_SQL),
    "best_model_registration": (scoring.best_model_registration, scoring.BEST_MODEL_REGISTRATION_SQL),
    "intake_batch_scoring": (scoring.intake_batch_scoring, scoring.INTAKE_BATCH_SCORING_SQL),
    "run_search": (registry.run_search, registry.RUN_SEARCH_SQL),
    "best_run": (registry.best_run, registry.BEST_RUN_SQL),
    "best_logit_run": (registry.best_logit_run, registry.BEST_LOGIT_RUN_SQL),
    "register_model": (registry.register_model, registry.REGISTER_MODEL_SQL),
    "latest_version": (registry.latest_version, registry.LATEST_VERSION_SQL),
    "runs_dedupe": (registry.runs_dedupe, registry.RUNS_DEDUPE_SQL),
    "run_metrics_long": (registry.run_metrics_long, registry.RUN_METRICS_LONG_SQL),
    "run_params_wide": (registry.run_params_wide, registry.RUN_PARAMS_WIDE_SQL),
    "experiment_summary": (registry.experiment_summary, registry.EXPERIMENT_SUMMARY_SQL),
    "version_runs": (registry.version_runs, registry.VERSION_RUNS_SQL),
    "orphan_versions": (registry.orphan_versions, registry.ORPHAN_VERSIONS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_equivalent_sql(spark, folder, name):
    job, sql = PAIRS[name]
    if name == "model_load" and folder.endswith("odd"):
        # The odd node table holds a leaf without a value, so restoring that model must fail.
        with pytest.raises(ValueError):
            job(spark, folder).collect()
        return
    got = canonical(spark_rows(job(spark, folder)))
    want = canonical(duck_rows(duck(folder), sql))
    assert got == want
