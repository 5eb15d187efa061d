"""Per-run evaluation reports over the logged holdout scores.

``run_scores`` holds one score per (run, transaction); ``model_runs`` is the run
registry with each run's score kind and threshold rule. Every report counts a
repeated row once and leaves NULL scores out unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.operators import metrics as M
from fraudlens.session import new_run_dir, written
from fraudlens.sources.tables import batch_losses, model_runs, run_scores

# Distinct scored rows of registered runs, with each run's settings.
SCORED_SQL = """
SELECT DISTINCT s.run_name, s.tx_id, s.label, s.score, m.model_type, m.score_kind, m.threshold, m.inclusive,
       m.log_prefix
FROM run_scores s JOIN model_runs m USING (run_name) WHERE s.score IS NOT NULL
"""
_PRED_SQL = (
    "CASE WHEN score IS NULL OR threshold IS NULL THEN NULL "
    "WHEN inclusive THEN CAST(score >= threshold AS INTEGER) ELSE CAST(score > threshold AS INTEGER) END"
)
CONFUSION_COUNTS_SQL = f"""
SELECT run_name,
  CAST(count(*) FILTER (WHERE label = 0 AND coalesce(pred, 0) = 0) AS BIGINT) AS tn,
  CAST(count(*) FILTER (WHERE label = 0 AND pred = 1) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE label = 1 AND coalesce(pred, 0) = 0) AS BIGINT) AS fn,
  CAST(count(*) FILTER (WHERE label = 1 AND pred = 1) AS BIGINT) AS tp
FROM (SELECT *, {_PRED_SQL} AS pred FROM ({SCORED_SQL})) GROUP BY run_name
"""
PRECISION_RECALL_FBETA_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL}),
r AS (SELECT run_name, tp / (tp + fp + 1e-9) AS precision, tp / (tp + fn + 1e-9) AS recall FROM c)
SELECT run_name, precision, recall, 5 * precision * recall / (4 * precision + recall + 1e-9) AS fbeta_score FROM r
"""
ERROR_RATES_SQL = f"""
SELECT run_name, fp / (fp + tn + 1e-9) AS false_positive_rate, fn / (fn + tp + 1e-9) AS false_negative_rate
FROM ({CONFUSION_COUNTS_SQL})
"""
THRESHOLD_LABELS_SQL = f"""
SELECT run_name, tx_id, label, score, {_PRED_SQL} AS predicted
FROM (SELECT DISTINCT s.*, m.threshold, m.inclusive FROM run_scores s JOIN model_runs m USING (run_name))
"""
_DISTINCT_SCORES_SQL = "SELECT DISTINCT run_name, tx_id, label, score FROM run_scores WHERE score IS NOT NULL"
# Exact AUC straight from its definition: over all (positive, negative) pairs.
ROC_AUC_BY_RUN_SQL = f"""
WITH s AS ({_DISTINCT_SCORES_SQL}),
t AS (SELECT run_name, count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM s GROUP BY 1),
pairs AS (
  SELECT a.run_name, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS w
  FROM s a JOIN s b ON a.run_name = b.run_name AND a.label = 1 AND b.label = 0 GROUP BY 1)
SELECT t.run_name, CASE WHEN P > 0 AND N > 0 THEN pairs.w / (P * N) END AS roc_auc,
       CAST(P AS BIGINT) AS positives, CAST(N AS BIGINT) AS negatives
FROM t LEFT JOIN pairs USING (run_name)
"""
_CUM_SQL = f"""
WITH s AS ({_DISTINCT_SCORES_SQL}),
st AS (SELECT run_name, score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos_here,
              sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg_here FROM s GROUP BY 1, 2),
c AS (SELECT *, sum(pos_here) OVER (PARTITION BY run_name ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cum_pos,
             sum(neg_here) OVER (PARTITION BY run_name ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cum_neg,
             sum(pos_here) OVER (PARTITION BY run_name) AS tot_pos,
             sum(neg_here) OVER (PARTITION BY run_name) AS tot_neg FROM st)
"""
AVERAGE_PRECISION_BY_RUN_SQL = (
    _CUM_SQL
    + "SELECT run_name, CASE WHEN max(tot_pos) > 0 THEN sum(pos_here * cum_pos / (cum_pos + cum_neg)) / max(tot_pos) END "
    "AS pr_auc FROM c GROUP BY 1"
)
ROC_CURVE_POINTS_SQL = (
    _CUM_SQL
    + "SELECT run_name, score, CAST(cum_pos AS BIGINT) AS tp, CAST(cum_neg AS BIGINT) AS fp, cum_pos / tot_pos AS tpr, "
    "cum_neg / tot_neg AS fpr FROM c WHERE tot_pos > 0 AND tot_neg > 0"
)
PR_CURVE_POINTS_SQL = (
    _CUM_SQL
    + "SELECT run_name, score, CAST(cum_pos AS BIGINT) AS tp, CAST(cum_neg AS BIGINT) AS fp, "
    "cum_pos / (cum_pos + cum_neg) AS precision, cum_pos / tot_pos AS recall FROM c WHERE tot_pos > 0"
)
_PROB_SQL = "CASE WHEN score_kind = 'log_odds' THEN 1 / (1 + exp(-score)) ELSE score END"
THRESHOLD_SWEEP_SQL = f"""
WITH s AS (SELECT *, {_PROB_SQL} AS prob FROM ({SCORED_SQL})),
g AS (SELECT DISTINCT run_name, k / 100 AS t FROM s, range(0, 101) AS r(k)),
c AS (SELECT g.run_name, g.t AS threshold,
        CAST(count(*) FILTER (WHERE label = 1 AND prob >= g.t) AS BIGINT) AS tp,
        CAST(count(*) FILTER (WHERE label = 0 AND prob >= g.t) AS BIGINT) AS fp,
        CAST(count(*) FILTER (WHERE label = 1 AND prob < g.t) AS BIGINT) AS fn,
        CAST(count(*) FILTER (WHERE label = 0 AND prob < g.t) AS BIGINT) AS tn
      FROM g JOIN s USING (run_name) GROUP BY 1, 2),
r AS (SELECT *, tp / (tp + fp + 1e-9) AS precision, tp / (tp + fn + 1e-9) AS recall FROM c)
SELECT *, 5 * precision * recall / (4 * precision + recall + 1e-9) AS fbeta_score FROM r
"""
BEST_FBETA_THRESHOLD_SQL = f"""
SELECT run_name, threshold, precision, recall, fbeta_score, tp, fp FROM (
  SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY fbeta_score DESC, threshold DESC) AS rk
  FROM ({THRESHOLD_SWEEP_SQL})) WHERE rk = 1
"""
SCORE_HISTOGRAM_SQL = f"""
WITH s AS (SELECT *, {_PROB_SQL} AS prob FROM ({SCORED_SQL})),
b AS (SELECT run_name, label, CAST(least(floor(prob * 20), 19) AS INTEGER) AS bin FROM s)
SELECT run_name, label, bin, CAST(count(*) AS BIGINT) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY run_name, label) AS share
FROM b GROUP BY 1, 2, 3
"""
EPOCH_LOSS_CURVE_SQL = """
SELECT b.run_name, b.epoch,
  CASE m.model_type WHEN 'mlp' THEN 'train_loss' WHEN 'autoencoder' THEN 'train_mse' END AS metric,
  CASE WHEN bool_or(NOT isfinite(b.loss) AND NOT isinf(b.loss)) THEN 'NaN'::DOUBLE ELSE avg(b.loss) END AS value,
  CAST(count(*) AS BIGINT) AS batches
FROM (SELECT DISTINCT * FROM batch_losses WHERE loss IS NOT NULL) b JOIN model_runs m USING (run_name)
GROUP BY 1, 2, 3
"""


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.with_runs(M.distinct_scores(run_scores(spark, base_dir)), model_runs(spark, base_dir))


def threshold_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each logged score turned into a 0/1 label by its run's threshold rule."""
    scores = M.distinct_scores(run_scores(spark, base_dir), drop_null_scores=False)
    df = M.predicted(M.with_runs(scores, model_runs(spark, base_dir)))
    return df.select("run_name", "tx_id", "label", "score", "predicted")


def confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``tn, fp, fn, tp`` per run at the run's own threshold."""
    return M.confusion(M.predicted(_scored(spark, base_dir)))


def precision_recall_fbeta(spark: SparkSession, base_dir: str, beta: float = 2.0) -> DataFrame:
    """Precision, recall and F-beta (recall-weighted, beta 2) per run."""
    rates = M.with_rates(confusion_counts(spark, base_dir), beta)
    return rates.select("run_name", "precision", "recall", "fbeta_score")


def error_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """False positive and false negative rates per run."""
    rates = M.with_rates(confusion_counts(spark, base_dir))
    return rates.select("run_name", "false_positive_rate", "false_negative_rate")


def _distinct_scored(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.distinct_scores(run_scores(spark, base_dir)).select("run_name", "tx_id", "label", "score")


def roc_auc_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC per run, ties counting one half."""
    return M.ranking_metrics(_distinct_scored(spark, base_dir)).select("run_name", "roc_auc", "positives", "negatives")


def average_precision_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average precision per run: precision times recall gain over distinct scores."""
    return M.ranking_metrics(_distinct_scored(spark, base_dir)).select("run_name", "pr_auc")


def roc_curve_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ROC point per run and distinct score, for runs with both labels."""
    pts = M.curve_points(_distinct_scored(spark, base_dir))
    pts = pts.where((F.col("total_pos") > 0) & (F.col("total_neg") > 0))
    return pts.select(
        "run_name",
        "score",
        "tp",
        "fp",
        (F.col("tp") / F.col("total_pos")).alias("tpr"),
        (F.col("fp") / F.col("total_neg")).alias("fpr"),
    )


def pr_curve_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """One precision-recall point per run and distinct score, for runs with positives."""
    pts = M.curve_points(_distinct_scored(spark, base_dir)).where(F.col("total_pos") > 0)
    return pts.select(
        "run_name",
        "score",
        "tp",
        "fp",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("tp") / F.col("total_pos")).alias("recall"),
    )


def threshold_sweep(spark: SparkSession, base_dir: str, steps: int = 100) -> DataFrame:
    """Confusion counts, precision, recall and F2 at 101 probability thresholds per run."""
    df = _scored(spark, base_dir).withColumn("prob", M.probability(F.col("score"), F.col("score_kind")))
    counts = M.threshold_grid_counts(df, steps)
    tp, fp, fn = (F.col(c).cast("double") for c in ("tp", "fp", "fn"))
    return counts.select(
        "run_name",
        "threshold",
        "tp",
        "fp",
        "fn",
        "tn",
        M.precision_col(tp, fp).alias("precision"),
        M.recall_col(tp, fn).alias("recall"),
    ).withColumn("fbeta_score", M.fbeta_col(F.col("precision"), F.col("recall")))


def best_fbeta_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, the grid threshold with the greatest F2 (ties to the larger threshold)."""
    sweep = threshold_sweep(spark, base_dir)
    # At most 101 rows per run reach this window.
    w = Window.partitionBy("run_name").orderBy(F.col("fbeta_score").desc(), F.col("threshold").desc())
    best = sweep.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1)
    return best.select("run_name", "threshold", "precision", "recall", "fbeta_score", "tp", "fp")


def score_histogram(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Rows per run, label and equal-width probability bin, with each bin's share."""
    df = _scored(spark, base_dir).withColumn("prob", M.probability(F.col("score"), F.col("score_kind")))
    binned = df.withColumn("bin", F.least(F.floor(F.col("prob") * bins), F.lit(bins - 1)).cast("int"))
    counts = binned.groupBy("run_name", "label", "bin").agg(F.count(F.lit(1)).alias("rows"))
    # At most ``bins`` rows per (run, label) reach this window.
    w = Window.partitionBy("run_name", "label")
    return counts.select(
        "run_name", "label", "bin", "rows", (F.col("rows") / F.sum("rows").over(w)).alias("share")
    )


QUANTILE_ACCURACY = 10_000


def approx_score_quantiles(
    spark: SparkSession, base_dir: str, qs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)
) -> DataFrame:
    """Approximate score percentiles per run from mergeable quantile sketches.

    Relative rank error is at most ``1/QUANTILE_ACCURACY`` of the run's rows.
    """
    df = _distinct_scored(spark, base_dir)
    sk = df.groupBy("run_name").agg(
        F.percentile_approx("score", list(qs), QUANTILE_ACCURACY).alias("_v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return sk.select("run_name", F.explode(pairs).alias("_p")).select(
        "run_name", F.col("_p.q").alias("q"), F.col("_p.value").cast("double").alias("value")
    )


def approx_roc_auc_binned(spark: SparkSession, base_dir: str, bins: int = 1000) -> DataFrame:
    """ROC AUC per run from ``bins`` equal-frequency score bins, half of them per label.

    One quantile sketch per label stands for its scores, a value for the middle of each
    bin. The share of pairs of values in which the positive one is higher, ties counting
    one half, is off by at most ``2 / bins + 1 / QUANTILE_ACCURACY`` for each label.
    """
    df = _distinct_scored(spark, base_dir)
    positive = F.col("label") == 1
    middles = [(2 * i + 1) / bins for i in range(bins // 2)]

    def sketch(rows: Column) -> Column:
        return F.percentile_approx(F.when(rows, F.col("score")), middles, QUANTILE_ACCURACY)

    runs = df.groupBy("run_name").agg(
        sketch(positive).alias("_pos"),
        sketch(~positive).alias("_neg"),
        F.count_if(positive).alias("positives"),
        F.count_if(~positive).alias("negatives"),
    )
    won = F.aggregate(
        "_pos",
        F.lit(0.0),
        lambda total, p: total
        + F.aggregate("_neg", F.lit(0.0), lambda own, n: own + F.when(p > n, 1.0).when(p == n, 0.5).otherwise(0.0)),
    )
    return runs.select("run_name", (won / (F.size("_pos") * F.size("_neg"))).alias("roc_auc"), "positives", "negatives")


def epoch_loss_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unweighted mean of the logged mini-batch losses per run and epoch."""
    losses = batch_losses(spark, base_dir).where(F.col("loss").isNotNull()).dropDuplicates(["run_name", "epoch", "step"])
    runs = model_runs(spark, base_dir).select("run_name", "model_type")
    metric = (
        F.when(F.col("model_type") == "mlp", F.lit("train_loss"))
        .when(F.col("model_type") == "autoencoder", F.lit("train_mse"))
    )
    return (
        losses.join(runs, "run_name", "inner")
        .groupBy("run_name", "epoch", metric.alias("metric"))
        .agg(F.avg("loss").alias("value"), F.count(F.lit(1)).alias("batches"))
    )


def report_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 11 named holdout metrics per thresholded run, in long form with tags."""
    df = M.predicted(_scored(spark, base_dir).where(F.col("threshold").isNotNull()))
    wide = M.holdout_metrics(df, ["run_name", "log_prefix"])
    long = M.metrics_long(wide, ["run_name", "log_prefix"])
    has_prefix = F.col("log_prefix").isNotNull() & (F.col("log_prefix") != "")
    return long.select(
        "run_name",
        F.when(has_prefix, F.concat(F.col("log_prefix"), F.lit("_"), F.col("metric"))).otherwise(F.col("metric")).alias("metric"),
        "value",
        F.when(has_prefix, F.col("log_prefix")).otherwise(F.lit("final")).alias("tag"),
    )


def append_metrics(metrics: DataFrame, table_path: str) -> None:
    """Append metric rows to the metrics table (Parquet), as the tracker records them."""
    metrics.write.mode("append").parquet(table_path)


def metrics_report(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Compute every run's 11 metrics, append them to the metrics table, return them.

    Rows that earlier runs left in the table are not returned.
    """
    computed = written(report_metrics(spark, base_dir), "metrics_report")
    append_metrics(computed, table_path or new_run_dir(spark, "metrics") + "/metrics")
    return computed


METRICS_REPORT_SQL = f"""
WITH s AS ({SCORED_SQL}),
p AS (SELECT *, {_PRED_SQL} AS pred FROM s WHERE threshold IS NOT NULL),
c AS (SELECT run_name, any_value(log_prefix) AS log_prefix,
        count(*) FILTER (WHERE label = 0 AND coalesce(pred, 0) = 0) AS tn,
        count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp,
        count(*) FILTER (WHERE label = 1 AND coalesce(pred, 0) = 0) AS fn,
        count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp FROM p GROUP BY 1),
a AS ({ROC_AUC_BY_RUN_SQL}),
ap AS ({AVERAGE_PRECISION_BY_RUN_SQL}),
w AS (SELECT c.*, a.roc_auc, ap.pr_auc, tp / (tp + fn + 1e-9) AS recall, tp / (tp + fp + 1e-9) AS precision
      FROM c LEFT JOIN a USING (run_name) LEFT JOIN ap USING (run_name)),
l AS (
  SELECT run_name, log_prefix, m.metric, m.value FROM w, LATERAL (VALUES
    ('roc_auc', roc_auc), ('pr_auc', pr_auc), ('recall', recall), ('precision', precision),
    ('fbeta_score', 5 * precision * recall / (4 * precision + recall + 1e-9)),
    ('true_negatives', tn::DOUBLE), ('false_positives', fp::DOUBLE), ('false_negatives', fn::DOUBLE),
    ('true_positives', tp::DOUBLE), ('false_positive_rate', fp / (fp + tn + 1e-9)),
    ('false_negative_rate', fn / (fn + tp + 1e-9))) AS m(metric, value))
SELECT run_name,
  CASE WHEN coalesce(log_prefix, '') <> '' THEN log_prefix || '_' || metric ELSE metric END AS metric,
  value, CASE WHEN coalesce(log_prefix, '') <> '' THEN log_prefix ELSE 'final' END AS tag
FROM l
"""


def runs_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs ranked by holdout average precision, with AUC and F2 at their own threshold."""
    df = M.predicted(_scored(spark, base_dir))
    counts = M.with_rates(M.confusion(df, ["run_name", "model_type"]))
    counts = counts.withColumn("scored", F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp"))
    ranks = M.ranking_metrics(df)
    board = counts.join(ranks, "run_name", "left")
    # One row per run reaches this ranking.
    w = Window.orderBy(
        F.col("pr_auc").desc_nulls_last(), F.col("roc_auc").desc_nulls_last(), F.col("run_name").asc()
    )
    return board.select(
        F.row_number().over(w).cast("int").alias("pos"),
        "run_name",
        "model_type",
        "pr_auc",
        "roc_auc",
        "fbeta_score",
        F.col("scored").cast("long"),
    )


RUNS_LEADERBOARD_SQL = f"""
WITH s AS ({SCORED_SQL}),
p AS (SELECT *, {_PRED_SQL} AS pred FROM s),
c AS (SELECT run_name, any_value(model_type) AS model_type, count(*) AS scored,
        count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp,
        count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp,
        count(*) FILTER (WHERE label = 1 AND coalesce(pred, 0) = 0) AS fn FROM p GROUP BY 1),
f AS (SELECT *, tp / (tp + fp + 1e-9) AS precision, tp / (tp + fn + 1e-9) AS recall FROM c),
a AS ({ROC_AUC_BY_RUN_SQL}),
ap AS ({AVERAGE_PRECISION_BY_RUN_SQL})
SELECT CAST(row_number() OVER (ORDER BY ap.pr_auc DESC NULLS LAST, a.roc_auc DESC NULLS LAST, f.run_name) AS INTEGER) AS pos,
  f.run_name, f.model_type, ap.pr_auc, a.roc_auc,
  5 * precision * recall / (4 * precision + recall + 1e-9) AS fbeta_score, CAST(scored AS BIGINT) AS scored
FROM f LEFT JOIN a USING (run_name) LEFT JOIN ap USING (run_name)
"""
