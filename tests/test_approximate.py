"""The approximate reports stay inside their stated error bounds."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from fraudlens.operators import metrics as M
from fraudlens.plans import metric_reports as mr
from fraudlens.plans import quality_reports as qr
from fraudlens.sources.tables import labelled_transactions, run_scores


def _rank_ok(values: list[float], q: float, v: float) -> bool:
    """Some occurrence of ``v`` has a 1-based rank within 0.001·n of ceil(q·n)."""
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    lo = next(i for i, x in enumerate(s) if x == v) + 1
    hi = n - next(i for i, x in enumerate(reversed(s)) if x == v)
    return lo - 0.001 * n <= target <= hi + 0.001 * n


def test_score_quantiles_within_rank_bound(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    scores = M.distinct_scores(run_scores(spark, base)).select("run_name", "score").collect()
    by_run: dict[str, list[float]] = {}
    for r in scores:
        by_run.setdefault(r["run_name"], []).append(r["score"])
    got = mr.approx_score_quantiles(spark, base).collect()
    assert len(got) == 4 * len(by_run)
    for r in got:
        assert _rank_ok(by_run[r["run_name"]], r["q"], r["value"]), r


def test_amount_quantiles_within_rank_bound(spark, data_root):
    base = os.path.join(data_root, "odd")
    rows = labelled_transactions(spark, base).where(F.col("Amount").isNotNull()).select("Class", "Amount").collect()
    by_class: dict[int, list[float]] = {}
    for r in rows:
        by_class.setdefault(r["Class"], []).append(r["Amount"])
    for r in qr.approx_amount_quantiles_by_class(spark, base).collect():
        assert _rank_ok(by_class[r["Class"]], r["q"], r["value"]), r


def test_binned_auc_close_to_exact(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    exact = {r["run_name"]: r for r in mr.roc_auc_by_run(spark, base).collect()}
    binned = {r["run_name"]: r for r in mr.approx_roc_auc_binned(spark, base).collect()}
    assert set(exact) == set(binned)
    for run, r in binned.items():
        assert (r["positives"], r["negatives"]) == (exact[run]["positives"], exact[run]["negatives"])
        if exact[run]["roc_auc"] is None:
            assert r["roc_auc"] is None
        else:
            assert abs(r["roc_auc"] - exact[run]["roc_auc"]) <= 0.01
