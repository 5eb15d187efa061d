"""Preparation jobs: the holdout split, its audit, scalers, vectors and the
model-free evaluation of the split, scoring and metric steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.columns import fixed_scorer, threshold_label
from fraudlens.operators import metrics as M
from fraudlens.operators.prep import apply_scaler, complete_rows, feature_arrays, fit_scaler, stratified_split
from fraudlens.plans.feature_jobs import FEATURE_TABLE_SQL, feature_table
from fraudlens.schema import MODEL_INPUTS, SCALED_ON_NORMAL, SERVING_THRESHOLD
from fraudlens.sources.tables import card_tx

SPLIT_SEED = 42


def holdout_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct ``tx_id`` with its class and whether it is in the holdout."""
    units = card_tx(spark, base_dir).select("tx_id", F.col("Class").cast("int").alias("Class")).dropDuplicates(["tx_id"])
    return stratified_split(units, seed=SPLIT_SEED)


def stratified_holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exact, repeatable 80/20 split of distinct transactions, stratified by class."""
    return holdout_units(spark, base_dir).select("tx_id", "Class", "is_holdout")


# Unit quotas and md5 ranks stated in SQL.
STRATIFIED_HOLDOUT_SPLIT_SQL = """
WITH u AS (SELECT DISTINCT tx_id, CAST(Class AS INTEGER) AS Class FROM card_tx),
n AS (SELECT Class, count(*) AS nc FROM u GROUP BY 1),
b AS (SELECT Class, nc, nc // 5 AS base, nc % 5 AS rem FROM n),
h AS (SELECT (sum(nc) + 4) // 5 - sum(base) AS left_over FROM b),
e AS (SELECT Class, row_number() OVER (ORDER BY rem DESC, nc ASC, Class ASC) AS rk FROM b),
q AS (SELECT b.Class, base + CASE WHEN e.rk <= h.left_over THEN 1 ELSE 0 END AS quota FROM b JOIN e USING (Class), h),
r AS (SELECT u.*, row_number() OVER (PARTITION BY Class ORDER BY md5('42:' || CAST(tx_id AS VARCHAR)), tx_id) - 1 AS rk
      FROM u)
SELECT tx_id, Class, rk < quota AS is_holdout FROM r JOIN q USING (Class)
"""


def holdout_split_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and rows per side and class, to catch a drifting or leaking split.

    Copies are counted per ``tx_id`` before the split, so no join back to the
    export is needed.
    """
    per_tx = card_tx(spark, base_dir).groupBy("tx_id").agg(
        F.first(F.col("Class").cast("int")).alias("Class"), F.count(F.lit(1)).alias("_copies")
    )
    split = stratified_split(per_tx, seed=SPLIT_SEED)
    side = F.when(F.col("is_holdout"), F.lit("holdout")).otherwise(F.lit("train"))
    return split.groupBy(side.alias("side"), "Class").agg(
        F.count(F.lit(1)).alias("units"), F.sum("_copies").cast("long").alias("rows")
    )


HOLDOUT_SPLIT_AUDIT_SQL = f"""
WITH s AS ({STRATIFIED_HOLDOUT_SPLIT_SQL})
SELECT CASE WHEN s.is_holdout THEN 'holdout' ELSE 'train' END AS side, s.Class,
  CAST(count(DISTINCT s.tx_id) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS rows
FROM card_tx c JOIN s USING (tx_id) GROUP BY 1, 2
"""


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """All 42 inputs z-scored with their population deviation over every row."""
    feats = feature_table(spark, base_dir).select("tx_id", *MODEL_INPUTS)
    stats = fit_scaler(feats, MODEL_INPUTS)
    return apply_scaler(feats, stats).select("tx_id", *MODEL_INPUTS)


def _scaled_sql(cols: list[str], fit_where: str, keep: list[str]) -> str:
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in cols)
    exprs = ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in cols
    )
    return (
        f"WITH f AS ({FEATURE_TABLE_SQL}), st AS (SELECT {stats} FROM f {fit_where}) "
        f"SELECT {', '.join(keep)}, {exprs} FROM f, st"
    )


STANDARDIZE_FEATURES_SQL = _scaled_sql(MODEL_INPUTS, "", ["tx_id"])


def standardize_on_normal_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 12 amount and window columns z-scored with statistics of normal rows only."""
    feats = feature_table(spark, base_dir).select("tx_id", "Class", *SCALED_ON_NORMAL)
    stats = fit_scaler(feats, SCALED_ON_NORMAL, F.col("Class") == 0)
    return apply_scaler(feats, stats).select("tx_id", "Class", *SCALED_ON_NORMAL)


STANDARDIZE_ON_NORMAL_ROWS_SQL = _scaled_sql(SCALED_ON_NORMAL, "WHERE Class = 0", ["tx_id", "Class"])


def assemble_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 42 inputs of each complete feature row as one vector, label beside it."""
    doubles, floats = feature_arrays()
    rows = complete_rows(feature_table(spark, base_dir))
    return rows.select("tx_id", doubles.alias("features"), floats.alias("features32"), F.col("Class").alias("label"))


ASSEMBLE_FEATURE_VECTORS_SQL = (
    f"SELECT tx_id, [{', '.join(f'CAST({c} AS DOUBLE)' for c in MODEL_INPUTS)}] AS features, "
    f"[{', '.join(f'CAST({c} AS FLOAT)' for c in MODEL_INPUTS)}] AS features32, Class AS label "
    f"FROM ({FEATURE_TABLE_SQL}) WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in MODEL_INPUTS)
)


def holdout_feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete feature rows with their side of the split (copies follow their tx_id)."""
    rows = complete_rows(feature_table(spark, base_dir))
    split = holdout_units(spark, base_dir).select("tx_id", "is_holdout")
    return rows.join(split, "tx_id", "inner")


def evaluate_fixed_scorer_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 11 holdout metrics of the closed-form check scorer, one row per metric."""
    rows = holdout_feature_rows(spark, base_dir).where(F.col("is_holdout"))
    scored = rows.select(
        F.lit("holdout").alias("_run"),
        F.col("Class").alias("label"),
        F.round(fixed_scorer(), 6).alias("score"),
    ).withColumn("predicted", threshold_label(F.col("score"), SERVING_THRESHOLD))
    wide = M.holdout_metrics(scored, ["_run"])
    return M.metrics_long(wide, ["_run"]).select("metric", "value")


EVALUATE_FIXED_SCORER_HOLDOUT_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}),
s AS ({STRATIFIED_HOLDOUT_SPLIT_SQL}),
h AS (SELECT f.Class AS label, round(1 / (1 + exp(-(-8 - 1.5 * V14 + 1.25 * amount_log))), 6) AS score
      FROM f JOIN s USING (tx_id) WHERE s.is_holdout AND {' AND '.join(f'f.{c} IS NOT NULL' for c in MODEL_INPUTS)}),
p AS (SELECT *, CAST(score > 0.7 AS INTEGER) AS pred FROM h),
c AS (SELECT count(*) FILTER (WHERE label = 0 AND pred = 0) AS tn, count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp,
             count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM p),
pairs AS (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS w
          FROM h a JOIN h b ON a.label = 1 AND b.label = 0),
st AS (SELECT score, sum(label) AS pos_here, sum(1 - label) AS neg_here FROM h GROUP BY score),
cu AS (SELECT *, sum(pos_here) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cp,
              sum(neg_here) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cn FROM st),
ap AS (SELECT sum(pos_here * cp / (cp + cn)) AS num FROM cu),
m AS (SELECT c.*, CASE WHEN P > 0 AND N > 0 THEN pairs.w / (P * N) END AS roc_auc,
             CASE WHEN P > 0 THEN ap.num / P END AS pr_auc,
             tp / (tp + fn + 1e-9) AS recall, tp / (tp + fp + 1e-9) AS precision FROM c, pairs, ap)
SELECT v.metric, v.value FROM m, LATERAL (VALUES
  ('roc_auc', roc_auc), ('pr_auc', pr_auc), ('recall', recall), ('precision', precision),
  ('fbeta_score', 5 * precision * recall / (4 * precision + recall + 1e-9)),
  ('true_negatives', tn::DOUBLE), ('false_positives', fp::DOUBLE), ('false_negatives', fn::DOUBLE),
  ('true_positives', tp::DOUBLE), ('false_positive_rate', fp / (fp + tn + 1e-9)),
  ('false_negative_rate', fn / (fn + tp + 1e-9))) AS v(metric, value)
"""
