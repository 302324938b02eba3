"""Jobs compared with reference SQL run by DuckDB over the same Parquet tables (sf0.01)."""

import pytest

from tests.compare import assert_same
from tabular_learn.plans import experiments, file_studies, files, run_studies, runs, site_history, site_models, sites
from tabular_learn.streaming.files import tsv_stream_ingest
from tabular_learn.streaming.predictions import prediction_stream_metrics
from tabular_learn.streaming.sites import site_stream_ingest

CASES = [
    (runs.misclassified_rows, runs.MISCLASSIFIED_ROWS_SQL),
    (runs.classification_error_by_run, runs.CLASSIFICATION_ERROR_SQL),
    (runs.accuracy_by_run, runs.ACCURACY_SQL),
    (runs.auc_predicted_class_by_run, runs.AUC_PREDICTED_CLASS_SQL),
    (runs.confusion_cells_by_run, runs.CONFUSION_CELLS_SQL),
    (runs.confusion_table_by_run, runs.CONFUSION_TABLE_SQL),
    (runs.per_class_metrics_by_run, runs.PER_CLASS_METRICS_SQL),
    (runs.weighted_metrics_by_run, runs.WEIGHTED_METRICS_SQL),
    (runs.majority_baseline_by_run, runs.MAJORITY_BASELINE_SQL),
    (runs.run_report, runs.RUN_REPORT_SQL),
    (runs.auc_score_by_run, runs.AUC_SCORE_SQL),
    (runs.roc_curve_by_run, runs.ROC_CURVE_SQL),
    (runs.pr_curve_by_run, runs.PR_CURVE_SQL),
    (runs.pr_auc_by_run, runs.PR_AUC_SQL),
    (runs.threshold_metrics_by_run, runs.THRESHOLD_METRICS_SQL),
    (runs.regression_metrics_by_run, runs.REGRESSION_METRICS_SQL),
    (runs.metrics_by_run_chrom, runs.METRICS_BY_RUN_CHROM_SQL),
    (runs.regression_metrics_by_chrom, runs.REGRESSION_METRICS_BY_CHROM_SQL),
    (runs.algorithm_leaderboard, runs.ALGORITHM_LEADERBOARD_SQL),
    (runs.vote_tie_check_by_run, runs.VOTE_TIE_CHECK_SQL),
    (runs.misclassified_sites_with_features, runs.MISCLASSIFIED_SITES_SQL),
    (run_studies.stale_predictions, run_studies.STALE_PREDICTIONS_SQL),
    (run_studies.run_pair_comparison, run_studies.RUN_PAIR_COMPARISON_SQL),
    (sites.site_latest_version, sites.LATEST_SQL),
    (sites.training_rows, sites.TRAINING_ROWS_SQL),
    (sites.training_rows_rejected, sites.TRAINING_ROWS_REJECTED_SQL),
    (sites.assemble_features, sites.ASSEMBLE_FEATURES_SQL),
    (sites.select_label, sites.SELECT_LABEL_SQL),
    (sites.train_test_split_keyed, sites.TRAIN_TEST_SPLIT_KEYED_SQL),
    (sites.site_feature_profile, sites.SITE_FEATURE_PROFILE_SQL),
    (sites.class_balance_by_chrom, sites.CLASS_BALANCE_BY_CHROM_SQL),
    (sites.site_merge_upsert, sites.LATEST_SQL),
    (sites.relabel_sites, sites.RELABEL_SITES_SQL),
    (sites.write_tsv, sites.WRITE_TSV_READBACK_SQL),
    (site_models.naive_bayes_fit, site_models.NAIVE_BAYES_FIT_SQL),
    (files.tsv_scan, files.TSV_SCAN_SQL),
    (files.tsv_scan_all, files.TSV_SCAN_ALL_SQL),
    (files.tsv_bad_lines, files.TSV_BAD_LINES_SQL),
    (files.tsv_header_candidates, files.TSV_HEADER_CANDIDATES_SQL),
    (files.drop_header_rows, files.DROP_HEADER_ROWS_SQL),
    (files.parse_numeric_cells, files.PARSE_NUMERIC_CELLS_SQL),
    (files.tsv_file_profile, files.TSV_FILE_PROFILE_SQL),
    (files.tsv_column_profile, files.TSV_COLUMN_PROFILE_SQL),
    (experiments.experiment_params_resolved, experiments.EXPERIMENT_PARAMS_RESOLVED_SQL),
    (experiments.experiment_validation, experiments.EXPERIMENT_VALIDATION_SQL),
    (experiments.experiment_training_rows, experiments.EXPERIMENT_TRAINING_ROWS_SQL),
    (experiments.experiment_test_rows, experiments.EXPERIMENT_TEST_ROWS_SQL),
    (experiments.experiment_label_balance, experiments.EXPERIMENT_LABEL_BALANCE_SQL),
    (file_studies.holdout_file_check, file_studies.HOLDOUT_FILE_CHECK_SQL),
    (site_history.site_daily_loads, site_history.SITE_DAILY_LOADS_SQL),
    (site_stream_ingest, sites.LATEST_SQL),
    (prediction_stream_metrics, runs.CONFUSION_CELLS_SQL),
    (tsv_stream_ingest, files.TSV_SCAN_ALL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_binned_auc_is_exact_with_few_scores(spark, sf001):
    exact = {r["run_id"]: r["auc"] for r in runs.auc_score_by_run(spark, sf001).collect() if r["auc"] is not None}
    binned = {r["run_id"]: r["auc"] for r in runs.auc_binned_by_run(spark, sf001).collect()}
    assert set(binned) == set(exact)
    for k, v in binned.items():
        assert abs(v - exact[k]) < 1e-12
