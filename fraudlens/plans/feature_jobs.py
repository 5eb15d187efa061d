"""Feature jobs over the labelled export: conforming, time order and the 14 features.

Each public function takes ``(spark, base_dir)``, where ``base_dir`` holds the tables
as ``<name>.parquet``, and returns a DataFrame. The ``*_SQL`` constants state the
same results as plain SQL over those tables (one global window instead of blocks),
so tests can compare the distributed plan against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.functions.columns import amount_log, hour_of_day, is_night
from fraudlens.operators.features import (
    build_features,
    rolling_features,
    row_features,
    single_row_features,
    time_positions,
)
from fraudlens.schema import DERIVED, FIELDS, FEATURE_TABLE_COLUMNS, V_COLS
from fraudlens.session import new_run_dir
from fraudlens.sources.tables import labelled_transactions, online_store_snapshot


def _sql_finite(c: str) -> str:
    d = f"CAST({c} AS DOUBLE)"
    return f"CASE WHEN isfinite({d}) THEN {d} END AS {c}"


# The 30 fields as finite doubles or NULL, in canonical order.
FINITE_FIELDS_SQL = ", ".join(_sql_finite(f) for f in FIELDS)

# The labelled export with NaN and infinities as NULL, in canonical column order.
CONFORMED_CARD_TX_SQL = (
    f"SELECT CAST(tx_id AS BIGINT) AS tx_id, {FINITE_FIELDS_SQL}, CAST(Class AS INTEGER) AS Class FROM card_tx"
)

# Conformed rows with their zero-based position in the global time order.
_ORDERED_SQL = (
    f"WITH c AS ({CONFORMED_CARD_TX_SQL}) "
    "SELECT *, row_number() OVER (ORDER BY Time ASC NULLS LAST, tx_id ASC) - 1 AS pos FROM c"
)


def _frame(n: int) -> str:
    return f"OVER (ORDER BY pos ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def _full(stat: str, col: str, n: int) -> str:
    return f"CASE WHEN count({col}) {_frame(n)} = {n} THEN {stat}({col}) {_frame(n)} END"


_HOUR_SQL = "CAST(((floor(Time / 3600) % 24) + 24) % 24 AS DOUBLE)"

# All 14 derived features next to the conformed fields, by one global window.
ALL_FEATURES_SQL = f"""
WITH o AS ({_ORDERED_SQL}),
f AS (
  SELECT *,
    {_HOUR_SQL} AS hour,
    ln(1 + CASE WHEN Amount < 0 THEN 0 ELSE Amount END) AS amount_log,
    coalesce(Time - lag(Time) OVER (ORDER BY pos), 0) AS delta_t,
    CASE WHEN pos >= 29 THEN CAST(count(Amount) {_frame(30)} AS DOUBLE) ELSE 0 END AS tx_count_30s,
    CASE WHEN pos >= 59 THEN CAST(count(Amount) {_frame(60)} AS DOUBLE) ELSE 0 END AS tx_count_1min,
    CASE WHEN pos >= 299 THEN CAST(count(Amount) {_frame(300)} AS DOUBLE) ELSE 0 END AS tx_count_5min,
    coalesce({_full('sum', 'Amount', 60)}, 0) AS amt_sum_1min,
    coalesce({_full('sum', 'Amount', 300)}, 0) AS amt_sum_5min,
    coalesce({_full('avg', 'Amount', 5)}, Amount) AS amt_mean_5,
    coalesce({_full('stddev_samp', 'Amount', 5)}, 0) AS amt_std_5,
    {', '.join(f"{_full('stddev_samp', v, 5)} AS _sd_{v}" for v in V_COLS)}
  FROM o
)
SELECT *,
  CASE WHEN hour BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS is_night,
  Amount - amt_mean_5 AS amt_dev,
  (Amount - amt_mean_5) / (amt_std_5 + 0.000001) AS amt_zscore,
  coalesce(({' + '.join(f'coalesce(_sd_{v}, 0)' for v in V_COLS)})
    / nullif({' + '.join(f'CASE WHEN _sd_{v} IS NULL THEN 0 ELSE 1 END' for v in V_COLS)}, 0), 0) AS v_std_5
FROM f
"""

CONFORM_TRANSACTIONS_SQL = CONFORMED_CARD_TX_SQL
TIME_ORDER_POSITIONS_SQL = f"SELECT tx_id, Time, pos FROM ({_ORDERED_SQL})"
HOUR_NIGHT_AMOUNT_LOG_SQL = f"SELECT tx_id, hour, is_night, amount_log FROM ({ALL_FEATURES_SQL})"
DELTA_T_FEATURE_SQL = f"SELECT tx_id, Time, delta_t FROM ({ALL_FEATURES_SQL})"
ROW_WINDOW_COUNTS_SQL = f"SELECT tx_id, tx_count_30s, tx_count_1min, tx_count_5min FROM ({ALL_FEATURES_SQL})"
ROW_WINDOW_AMOUNT_SUMS_SQL = f"SELECT tx_id, amt_sum_1min, amt_sum_5min FROM ({ALL_FEATURES_SQL})"
ROLLING_AMOUNT_ZSCORE_SQL = (
    f"SELECT tx_id, amt_mean_5, amt_std_5, amt_dev, amt_zscore FROM ({ALL_FEATURES_SQL})"
)
ROLLING_V_DEVIATION_SQL = f"SELECT tx_id, v_std_5 FROM ({ALL_FEATURES_SQL})"
FEATURE_TABLE_SQL = f"SELECT {', '.join(FEATURE_TABLE_COLUMNS)} FROM ({ALL_FEATURES_SQL})"
TOP_ZSCORE_TRANSACTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY amt_zscore DESC, tx_id ASC, Time ASC) AS INTEGER) AS pos,
       tx_id, Time, Amount, amt_zscore
FROM ({ALL_FEATURES_SQL}) WHERE amt_zscore IS NOT NULL
ORDER BY amt_zscore DESC, tx_id ASC, Time ASC LIMIT 20
"""

SINGLE_ROW_FEATURES_SQL = f"""
WITH s AS (SELECT tx_uid, {FINITE_FIELDS_SQL} FROM online_tx),
h AS (SELECT *, {_HOUR_SQL} AS hour FROM s)
SELECT tx_uid, hour, CASE WHEN hour BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS is_night,
  ln(1 + CASE WHEN Amount < 0 THEN 0 ELSE Amount END) AS amount_log,
  0.0 AS delta_t, 0.0 AS tx_count_30s, 0.0 AS tx_count_1min, 0.0 AS tx_count_5min,
  0.0 AS amt_sum_1min, 0.0 AS amt_sum_5min, Amount AS amt_mean_5, 0.0 AS amt_std_5,
  Amount - Amount AS amt_dev, (Amount - Amount) / 0.000001 AS amt_zscore, 0.0 AS v_std_5
FROM h
"""


def conform_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled export in the one declared schema (NaN and infinities as NULL)."""
    return labelled_transactions(spark, base_dir)


def time_order_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's zero-based position in the global time order."""
    df = labelled_transactions(spark, base_dir).select("tx_id", "Time")
    return time_positions(df).select("tx_id", "Time", "pos")


def hour_night_amount_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour of day, night flag and log amount of every labelled row."""
    df = labelled_transactions(spark, base_dir)
    return df.select(
        "tx_id",
        hour_of_day("Time").alias("hour"),
        is_night(hour_of_day("Time")).alias("is_night"),
        amount_log("Amount").alias("amount_log"),
    )


def _rolling(spark: SparkSession, base_dir: str, v_deviation: bool = False) -> DataFrame:
    df = labelled_transactions(spark, base_dir)
    if not v_deviation:
        df = df.select("tx_id", "Time", "Amount")
    return rolling_features(df, with_v_deviation=v_deviation)


def delta_t_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds since the previous transaction in the global time order."""
    return _rolling(spark, base_dir).select("tx_id", "Time", "delta_t")


def row_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present amounts among the last 30, 60 and 300 rows (0 before a frame fills)."""
    return _rolling(spark, base_dir).select("tx_id", "tx_count_30s", "tx_count_1min", "tx_count_5min")


def row_window_amount_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sums of the last 60 and 300 amounts, 0 unless every amount in the frame is present."""
    return _rolling(spark, base_dir).select("tx_id", "amt_sum_1min", "amt_sum_5min")


def rolling_amount_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-row rolling mean, sample deviation, deviation from the mean and z-score."""
    return _rolling(spark, base_dir).select("tx_id", "amt_mean_5", "amt_std_5", "amt_dev", "amt_zscore")


def rolling_v_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean over V1..V28 of each component's five-row sample deviation."""
    return _rolling(spark, base_dir, v_deviation=True).select("tx_id", "v_std_5")


def single_row_features_of_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 14 features of every stored online transaction, each taken alone."""
    return single_row_features(online_store_snapshot(spark, base_dir)).select("tx_uid", *DERIVED)


def top_zscore_transactions(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` rows whose amount is most unusual against the recent ones."""
    feats = _rolling(spark, base_dir).where(F.col("amt_zscore").isNotNull())
    order = [F.col("amt_zscore").desc(), F.col("tx_id").asc(), F.col("Time").asc()]
    # The limit runs as a per-partition top-k merged on the driver (no global sort);
    # the numbering then only sees those k rows.
    top = feats.select("tx_id", "Time", "Amount", "amt_zscore").orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"),
        "tx_id",
        "Time",
        "Amount",
        "amt_zscore",
    )


def write_feature_table(features: DataFrame, path: str) -> None:
    """Store the feature table as Parquet, replacing any earlier version."""
    features.write.mode("overwrite").parquet(path)


def build_feature_table(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Batch job: derive the feature table from the export, write it, return it as stored."""
    path = out_path or new_run_dir(spark, "feature_table") + "/features"
    write_feature_table(build_features(labelled_transactions(spark, base_dir)), path)
    return spark.read.parquet(path)


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table as trainers read it: built, written to the shared folder and
    read back, so that every consumer scans Parquet instead of recomputing windows."""
    return build_feature_table(spark, base_dir)


def _single_row_expr(c: str):
    """The single-row value of derived feature ``c``, from columns of the same row."""
    zero = F.lit(0.0)
    if c in ("hour", "is_night", "amount_log"):
        return F.col(c)
    if c == "amt_mean_5":
        return F.col("Amount")
    if c == "amt_dev":
        return F.col("Amount") - F.col("Amount")
    if c == "amt_zscore":
        return (F.col("Amount") - F.col("Amount")) / (zero + F.lit(1e-6))
    return zero


def serving_skew_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each derived feature's mean in batch against its mean when built from one row.

    The single-row version of every feature is a projection of the same row, so both
    means come from one aggregation over the batch features.
    """
    batch = rolling_features(row_features(labelled_transactions(spark, base_dir)))
    aggs = []
    for c in DERIVED:
        aggs += [F.avg(c).alias(f"b_{c}"), F.avg(_single_row_expr(c)).alias(f"o_{c}")]
    one = batch.agg(*aggs)
    stack = ", ".join(f"'{c}', CAST(`b_{c}` AS DOUBLE), CAST(`o_{c}` AS DOUBLE)" for c in DERIVED)
    long = one.selectExpr(f"stack({len(DERIVED)}, {stack}) AS (feature, batch_mean, online_mean)")
    return long.select("feature", "batch_mean", "online_mean", (F.col("batch_mean") - F.col("online_mean")).alias("diff"))


def _online_mean_sql(c: str) -> str:
    if c in ("hour", "is_night", "amount_log"):
        return f"avg({c})"
    if c == "amt_mean_5":
        return "avg(Amount)"
    if c == "amt_dev":
        return "avg(Amount - Amount)"
    if c == "amt_zscore":
        return "avg((Amount - Amount) / 0.000001)"
    return "0.0"


SERVING_SKEW_REPORT_SQL = "WITH f AS (" + ALL_FEATURES_SQL + ") " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST(avg({c}) AS DOUBLE) AS batch_mean, CAST({_online_mean_sql(c)} AS DOUBLE) AS online_mean, "
    f"CAST(avg({c}) AS DOUBLE) - CAST({_online_mean_sql(c)} AS DOUBLE) AS diff FROM f"
    for c in DERIVED
)
