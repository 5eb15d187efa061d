"""Ranking and threshold metrics on a tiny table with ties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fraudlens.operators import metrics as M

TIED = [(0.9, 1), (0.8, 0), (0.7, 1), (0.7, 0), (0.5, 1), (0.2, 0), (0.1, 0), (0.1, 0)]


@pytest.fixture
def tied(spark):
    rows = [("r", i, label, score) for i, (score, label) in enumerate(TIED)]
    return spark.createDataFrame(rows, "run_name string, tx_id long, label int, score double")


def test_auc_and_average_precision_with_ties(tied):
    r = M.ranking_metrics(tied).first()
    assert math.isclose(r["roc_auc"], 0.766667, abs_tol=1e-6)
    assert math.isclose(r["pr_auc"], 0.7, abs_tol=1e-12)
    assert (r["positives"], r["negatives"]) == (3, 5)


@pytest.mark.parametrize(
    "threshold,inclusive,expected",
    [(0.7, False, (4, 1, 2, 1)), (0.5, False, (3, 2, 1, 2)), (0.5, True, (3, 2, 0, 3)), (0.95, False, (5, 0, 3, 0))],
)
def test_confusion_rules(tied, threshold, inclusive, expected):
    df = tied.withColumn("threshold", F.lit(threshold)).withColumn("inclusive", F.lit(inclusive))
    r = M.confusion(M.predicted(df)).first()
    assert (r["tn"], r["fp"], r["fn"], r["tp"]) == expected


def test_one_class_gives_null_auc_and_four_counts(spark):
    df = spark.createDataFrame([("r", 1, 0, 0.3), ("r", 2, 0, 0.9)], "run_name string, tx_id long, label int, score double")
    r = M.ranking_metrics(df).first()
    assert r["roc_auc"] is None and r["pr_auc"] is None
    c = M.confusion(M.predicted(df.withColumn("threshold", F.lit(0.5)).withColumn("inclusive", F.lit(False)))).first()
    assert (c["tn"], c["fp"], c["fn"], c["tp"]) == (1, 1, 0, 0)


def test_auc_does_not_depend_on_partitions(spark, tied):
    big = tied
    for k in range(1, 40):
        big = big.unionByName(tied.withColumn("tx_id", F.col("tx_id") + 100 * k))
    a = M.ranking_metrics(big.repartition(1)).first()
    b = M.ranking_metrics(big.repartition(13)).first()
    assert math.isclose(a["roc_auc"], 0.766667, abs_tol=1e-6)
    assert a == b


def test_threshold_grid_counts_match_direct_counts(spark, tied):
    df = tied.withColumn("prob", F.col("score"))
    grid = {round(r["threshold"], 2): r for r in M.threshold_grid_counts(df).collect()}
    assert len(grid) == 101
    for k in range(101):
        t = k / 100
        tp = sum(1 for s, l in TIED if l == 1 and s >= t)
        fp = sum(1 for s, l in TIED if l == 0 and s >= t)
        assert (grid[round(t, 2)]["tp"], grid[round(t, 2)]["fp"]) == (tp, fp), t
