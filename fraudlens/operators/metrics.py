"""Holdout metrics for rare-event models, computed per run over logged scores.

Inputs are long tables of ``(run_name, label, score)`` plus, for thresholded
metrics, each run's ``threshold`` and ``inclusive`` rule. Every metric is an
aggregation or a running sum over the table of distinct scores; no run's rows are
ever gathered in one place.

Ratios carry ``+1e-9`` in their denominators, so empty cases give 0, not an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.columns import sigmoid, threshold_label
from fraudlens.operators.running import null_safe_join, running_totals

EPS = 1e-9

# Metric names in the order the tracker records them.
METRIC_NAMES = [
    "roc_auc",
    "pr_auc",
    "recall",
    "precision",
    "fbeta_score",
    "true_negatives",
    "false_positives",
    "false_negatives",
    "true_positives",
    "false_positive_rate",
    "false_negative_rate",
]


def distinct_scores(scores: DataFrame, drop_null_scores: bool = True) -> DataFrame:
    """Logged scores with repeated rows counted once (and NULL scores left out)."""
    if drop_null_scores:
        scores = scores.where(F.col("score").isNotNull())
    return scores.dropDuplicates(["run_name", "tx_id"])


def with_runs(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach each score's run settings; scores of unregistered runs are dropped.

    The run registry has one row per training run, so Spark broadcasts it by size.
    """
    settings = runs.select("run_name", "model_type", "score_kind", "threshold", "inclusive", "log_prefix")
    return scores.join(settings, "run_name", "inner")


def probability(score: Column, score_kind: Column) -> Column:
    """The score as a probability: log-odds go through the logistic function."""
    return F.when(score_kind == F.lit("log_odds"), sigmoid(score)).otherwise(score)


def predicted(df: DataFrame) -> DataFrame:
    """Add ``predicted`` from each run's threshold rule, applied to the score as logged."""
    return df.withColumn("predicted", threshold_label(F.col("score"), F.col("threshold"), F.col("inclusive")))


def confusion(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``tn, fp, fn, tp`` per group from ``label`` and ``predicted``; always four counts."""
    by = by or ["run_name"]
    pred = F.coalesce(F.col("predicted"), F.lit(0))
    lab = F.col("label")

    def count(cond: Column) -> Column:
        return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")

    return df.groupBy(*by).agg(
        count((lab == 0) & (pred == 0)).alias("tn"),
        count((lab == 0) & (pred == 1)).alias("fp"),
        count((lab == 1) & (pred == 0)).alias("fn"),
        count((lab == 1) & (pred == 1)).alias("tp"),
    )


def precision_col(tp: Column, fp: Column) -> Column:
    return tp / (tp + fp + F.lit(EPS))


def recall_col(tp: Column, fn: Column) -> Column:
    return tp / (tp + fn + F.lit(EPS))


def fbeta_col(precision: Column, recall: Column, beta: float = 2.0) -> Column:
    b2 = beta * beta
    return F.lit(1.0 + b2) * precision * recall / (F.lit(b2) * precision + recall + F.lit(EPS))


def with_rates(counts: DataFrame, beta: float = 2.0) -> DataFrame:
    """Add precision, recall, F-beta and the two error rates to confusion counts."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    return (
        counts.withColumn("precision", precision_col(tp, fp))
        .withColumn("recall", recall_col(tp, fn))
        .withColumn("fbeta_score", fbeta_col(F.col("precision"), F.col("recall"), beta))
        .withColumn("false_positive_rate", fp / (fp + tn + F.lit(EPS)))
        .withColumn("false_negative_rate", fn / (fn + tp + F.lit(EPS)))
    )


def score_table(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Distinct scores per group with ``p`` positive and ``n`` negative rows each."""
    by = by or ["run_name"]
    return df.groupBy(*by, "score").agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("long").alias("p"),
        F.sum(F.when(F.col("label") == 1, 0).otherwise(1)).cast("long").alias("n"),
    )


def cumulative_counts(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per group and distinct score ``s``: ``p``, ``n`` and ``TP``/``FP``, the positive
    and negative rows scoring at least ``s``."""
    by = by or ["run_name"]
    table = score_table(df, by)
    cum = running_totals(table, by, [F.col("score").desc()], ["p", "n"])
    return cum.withColumnRenamed("p_cum", "TP").withColumnRenamed("n_cum", "FP")


def ranking_metrics(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Exact ROC AUC (ties count one half) and average precision per group.

    ``roc_auc = Σ n(s)·(TP(s) − p(s)/2) / (P·N)``, NULL when a class is absent.
    ``pr_auc = Σ p(s)/P · TP(s)/(TP(s)+FP(s))``, NULL when there is no positive.
    """
    by = by or ["run_name"]
    cum = cumulative_counts(df, by)
    tp, fp = F.col("TP").cast("double"), F.col("FP").cast("double")
    p, n = F.col("p").cast("double"), F.col("n").cast("double")
    agg = cum.groupBy(*by).agg(
        F.sum(n * (tp - p / 2.0)).alias("_auc_num"),
        F.sum(F.when(F.col("p") > 0, p * tp / (tp + fp)).otherwise(F.lit(0.0))).alias("_ap_num"),
        F.sum("p").cast("long").alias("positives"),
        F.sum("n").cast("long").alias("negatives"),
    )
    P, N = F.col("positives").cast("double"), F.col("negatives").cast("double")
    return agg.select(
        *by,
        F.when((P > 0) & (N > 0), F.col("_auc_num") / (P * N)).alias("roc_auc"),
        F.when(P > 0, F.col("_ap_num") / P).alias("pr_auc"),
        "positives",
        "negatives",
    )


def curve_points(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per group and distinct score: ``tp``, ``fp`` and the group totals
    ``total_pos``, ``total_neg``."""
    by = by or ["run_name"]
    cum = cumulative_counts(df, by)
    totals = df.groupBy(*by).agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("long").alias("total_pos"),
        F.sum(F.when(F.col("label") == 1, 0).otherwise(1)).cast("long").alias("total_neg"),
    )
    return null_safe_join(cum, totals, by).select(
        *by, "score", F.col("TP").alias("tp"), F.col("FP").alias("fp"), "total_pos", "total_neg"
    )


def threshold_grid_counts(df: DataFrame, steps: int = 100, by: list[str] | None = None) -> DataFrame:
    """Confusion counts at thresholds ``k/steps`` (k = 0..steps), predicted when
    ``prob >= threshold``.

    Each row is counted once, at the highest grid threshold it reaches; running
    sums over the ``steps + 1`` thresholds of each group then give every count.
    """
    by = by or ["run_name"]
    prob = F.col("prob")
    k0 = F.floor(prob * steps)
    k1 = (
        F.when(k0 / F.lit(float(steps)) > prob, k0 - 1)
        .when((k0 + 1) / F.lit(float(steps)) <= prob, k0 + 1)
        .otherwise(k0)
    )
    k = F.when(prob < 0, F.lit(-1)).otherwise(F.least(k1, F.lit(steps))).cast("int")
    binned = df.withColumn("_k", k).groupBy(*by, "_k").agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("long").alias("_pos"),
        F.sum(F.when(F.col("label") == 1, 0).otherwise(1)).cast("long").alias("_neg"),
    )
    groups = binned.select(*by).distinct()
    grid = groups.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(steps))))
    totals = binned.groupBy(*by).agg(F.sum("_pos").alias("_tot_pos"), F.sum("_neg").alias("_tot_neg"))
    w = Window.partitionBy(*by).orderBy(F.col("_k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    # At most steps + 1 rows per group reach this window.
    per_k = null_safe_join(grid, binned, [*by, "_k"], "left").fillna(0, ["_pos", "_neg"])
    cum = per_k.select(
        *by,
        "_k",
        F.sum("_pos").over(w).cast("long").alias("tp"),
        F.sum("_neg").over(w).cast("long").alias("fp"),
    )
    cum = null_safe_join(cum, totals, by)
    return cum.select(
        *by,
        (F.col("_k") / F.lit(float(steps))).alias("threshold"),
        "tp",
        "fp",
        (F.col("_tot_pos") - F.col("tp")).cast("long").alias("fn"),
        (F.col("_tot_neg") - F.col("fp")).cast("long").alias("tn"),
    )


def metrics_long(wide: DataFrame, by: list[str]) -> DataFrame:
    """Unpivot the 11 metric columns into ``(…by, metric, value)`` rows."""
    stack = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in METRIC_NAMES)
    return wide.selectExpr(*[f"`{b}`" for b in by], f"stack({len(METRIC_NAMES)}, {stack}) AS (metric, value)")


def holdout_metrics(df: DataFrame, by: list[str] | None = None, beta: float = 2.0) -> DataFrame:
    """All 11 holdout metrics per group, one column each, from ``label``, ``score``
    and ``predicted``."""
    by = by or ["run_name"]
    counts = with_rates(confusion(df, by), beta)
    ranks = ranking_metrics(df, by)
    return null_safe_join(counts, ranks, by, "left").select(
        *by,
        "roc_auc",
        "pr_auc",
        "recall",
        "precision",
        "fbeta_score",
        F.col("tn").alias("true_negatives"),
        F.col("fp").alias("false_positives"),
        F.col("fn").alias("false_negatives"),
        F.col("tp").alias("true_positives"),
        "false_positive_rate",
        "false_negative_rate",
    )
