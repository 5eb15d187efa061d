"""Every query with a SQL statement of its result, compared against DuckDB on the
small table copy that carries nulls, NaN, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from fraudlens.plans import feature_jobs as fj
from fraudlens.plans import message_jobs as mj
from fraudlens.plans import metric_reports as mr
from fraudlens.plans import prep_jobs as pj
from fraudlens.plans import quality_reports as qr
from oracle import assert_same, rows_of, sql_rows

CASES = [
    (fj, "conform_transactions"),
    (fj, "time_order_positions"),
    (fj, "hour_night_amount_log"),
    (fj, "delta_t_feature"),
    (fj, "row_window_counts"),
    (fj, "row_window_amount_sums"),
    (fj, "rolling_amount_zscore"),
    (fj, "rolling_v_deviation"),
    (fj, "top_zscore_transactions"),
    (fj, "serving_skew_report"),
    (qr, "input_quality_summary"),
    (qr, "store_partition_audit"),
    (qr, "live_input_drift"),
    (qr, "duplicate_export_rows"),
    (qr, "hourly_fraud_rate"),
    (qr, "class_counts"),
    (qr, "quarantine_incomplete_rows"),
    (mr, "threshold_labels"),
    (mr, "confusion_counts"),
    (mr, "precision_recall_fbeta"),
    (mr, "error_rates"),
    (mr, "roc_auc_by_run"),
    (mr, "average_precision_by_run"),
    (mr, "roc_curve_points"),
    (mr, "pr_curve_points"),
    (mr, "threshold_sweep"),
    (mr, "best_fbeta_threshold"),
    (mr, "score_histogram"),
    (mr, "epoch_loss_curve"),
    (mr, "metrics_report"),
    (mr, "runs_leaderboard"),
    (pj, "stratified_holdout_split"),
    (pj, "holdout_split_audit"),
    (pj, "standardize_on_normal_rows"),
    (pj, "assemble_feature_vectors"),
    (pj, "evaluate_fixed_scorer_holdout"),
    (mj, "message_uids"),
    (mj, "dedupe_deliveries"),
    (mj, "latest_stored_transactions"),
    (mj, "score_latest_stored"),
    (mj, "rescore_online_store"),
    (mj, "reset_online_store"),
]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_query_matches_sql(spark, odd_dir, module, name):
    got = rows_of(getattr(module, name)(spark, odd_dir))
    want = sql_rows(odd_dir, getattr(module, name.upper() + "_SQL"))
    assert_same(got, want, abs_tol=1e-5)


def test_single_row_features_match_sql(spark, odd_dir):
    got = rows_of(fj.single_row_features_of_store(spark, odd_dir))
    assert_same(got, sql_rows(odd_dir, fj.SINGLE_ROW_FEATURES_SQL))


def test_feature_table_matches_sql(spark, odd_dir):
    got = rows_of(fj.build_feature_table(spark, odd_dir))
    assert_same(got, sql_rows(odd_dir, fj.FEATURE_TABLE_SQL), abs_tol=1e-5)
