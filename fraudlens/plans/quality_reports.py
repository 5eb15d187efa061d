"""Checks and profiles of the labelled export before any feature is built."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.functions.columns import INF, finite_or_null, hour_of_day, is_night
from fraudlens.operators.features import conform
from fraudlens.operators.running import running_totals
from fraudlens.plans.feature_jobs import CONFORMED_CARD_TX_SQL
from fraudlens.plans.metric_reports import QUANTILE_ACCURACY
from fraudlens.schema import FIELDS, V_COLS
from fraudlens.session import new_run_dir, written
from fraudlens.sources.tables import card_tx, labelled_transactions, online_store_snapshot


def input_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per field: rows, NULL, NaN, infinite, negative and zero counts, finite min and max.

    One pass: all 30 × 7 counters are one aggregation, then unpivoted.
    """
    raw = card_tx(spark, base_dir)

    def n(cond):
        return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")

    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in FIELDS:
        c = F.col(f).cast("double")
        fin = finite_or_null(c)
        aggs += [
            n(c.isNull()).alias(f"{f}__nulls"),
            n(F.isnan(c)).alias(f"{f}__nans"),
            n(F.abs(c) == F.lit(INF)).alias(f"{f}__inf"),
            n(fin < 0).alias(f"{f}__neg"),
            n(fin == 0).alias(f"{f}__zero"),
            F.min(fin).alias(f"{f}__min"),
            F.max(fin).alias(f"{f}__max"),
        ]
    one = raw.agg(*aggs)
    parts = ", ".join(
        f"'{f}', `{f}__nulls`, `{f}__nans`, `{f}__inf`, `{f}__neg`, `{f}__zero`, `{f}__min`, `{f}__max`" for f in FIELDS
    )
    return one.selectExpr(
        "_rows AS rows",
        f"stack({len(FIELDS)}, {parts}) AS (field, nulls, nans, infinities, negatives, zeros, min_value, max_value)",
    ).select("field", "rows", "nulls", "nans", "infinities", "negatives", "zeros", "min_value", "max_value")


INPUT_QUALITY_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS field, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE {f} IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE NOT isfinite({f}) AND NOT isinf({f})) AS BIGINT) AS nans,
  CAST(count(*) FILTER (WHERE isinf({f})) AS BIGINT) AS infinities,
  CAST(count(*) FILTER (WHERE isfinite({f}) AND {f} < 0) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE {f} = 0) AS BIGINT) AS zeros,
  min({f}) FILTER (WHERE isfinite({f})) AS min_value, max({f}) FILTER (WHERE isfinite({f})) AS max_value
FROM card_tx"""
    for f in FIELDS
)


def duplicate_export_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ``tx_id`` exported more than once, with its copy count and whether the
    copies agree in every column (NULL equal to NULL, NaN equal to NaN).

    Copies agree exactly when the least and greatest whole row of the group are
    null-safe equal, so one partially aggregated ``groupBy`` answers it.
    """
    raw = card_tx(spark, base_dir)
    cols = [c for c in raw.columns if c != "tx_id"]
    row = F.struct(*[F.col(c) for c in cols])
    grouped = raw.groupBy("tx_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi")
    )
    dup = grouped.where(F.col("copies") > 1)
    identical = F.col("_lo").eqNullSafe(F.col("_hi"))
    return dup.select(
        "tx_id",
        "copies",
        identical.alias("identical"),
        F.when(identical, F.col("_lo.Time").cast("double")).alias("Time"),
    )


DUPLICATE_EXPORT_ROWS_SQL = """
SELECT tx_id, CAST(count(*) AS BIGINT) AS copies,
  count(DISTINCT row(*COLUMNS(* EXCLUDE (tx_id)))) = 1 AS identical,
  CASE WHEN count(DISTINCT row(*COLUMNS(* EXCLUDE (tx_id)))) = 1 THEN CAST(any_value(Time) AS DOUBLE) END AS Time
FROM card_tx GROUP BY tx_id HAVING count(*) > 1
"""


def hourly_fraud_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate by hour of day over distinct transactions with a known time."""
    df = labelled_transactions(spark, base_dir).where(F.col("Time").isNotNull())
    # Copies share tx_id, Time and Class, so deduplicating these columns counts each
    # transaction once; the dedupe is partially aggregated before its shuffle.
    units = df.select("tx_id", hour_of_day("Time").cast("int").alias("hour"), "Class").distinct()
    out = units.groupBy("hour").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.when(F.col("Class") == 1, 1).otherwise(0)).cast("long").alias("frauds"),
    )
    return out.select(
        "hour",
        "transactions",
        "frauds",
        (F.col("frauds") / F.col("transactions")).alias("fraud_rate"),
        is_night(F.col("hour")).alias("is_night"),
    )


HOURLY_FRAUD_RATE_SQL = f"""
WITH c AS ({CONFORMED_CARD_TX_SQL}),
u AS (SELECT DISTINCT tx_id, CAST(((floor(Time / 3600) % 24) + 24) % 24 AS INTEGER) AS hour, Class FROM c
      WHERE Time IS NOT NULL)
SELECT hour, CAST(count(*) AS BIGINT) AS transactions, CAST(count(*) FILTER (WHERE Class = 1) AS BIGINT) AS frauds,
  count(*) FILTER (WHERE Class = 1) / count(*) AS fraud_rate, CASE WHEN hour BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS is_night
FROM u GROUP BY hour
"""


def class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct transactions and share of all rows per class."""
    df = card_tx(spark, base_dir).select("tx_id", F.col("Class").cast("int").alias("Class"))
    per_tx = df.groupBy("Class", "tx_id").agg(F.count(F.lit(1)).alias("_copies"))
    counts = per_tx.groupBy("Class").agg(
        F.sum("_copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_tx")
    )
    # One row per class reaches this window.
    everything = F.sum("rows").over(Window.partitionBy())
    return counts.select("Class", "rows", "distinct_tx", (F.col("rows") / everything).alias("share"))


CLASS_COUNTS_SQL = """
SELECT CAST(Class AS INTEGER) AS Class, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT tx_id) AS BIGINT) AS distinct_tx,
  count(*) / sum(count(*)) OVER () AS share FROM card_tx GROUP BY Class
"""


def quarantine_reason():
    """The first field, in canonical order, that is NULL, NaN or infinite, with why."""
    parts = []
    for f in FIELDS:
        c = F.col(f).cast("double")
        parts.append(
            F.when(c.isNull(), F.lit(f"{f}:null"))
            .when(F.isnan(c), F.lit(f"{f}:nan"))
            .when(F.abs(c) == F.lit(INF), F.lit(f"{f}:inf"))
        )
    return F.coalesce(*parts)


def split_ready_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Model-ready rows (all 30 fields finite) and the quarantine with its reason."""
    tagged = raw.withColumn("reason", quarantine_reason())
    ready = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return ready, quarantine


def quarantine_incomplete_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write model-ready rows and the quarantine side by side; report each row's status."""
    out = out_dir or new_run_dir(spark, "validated")
    ready, quarantine = split_ready_rows(card_tx(spark, base_dir))
    ready.write.mode("overwrite").parquet(out + "/ready")
    quarantine.write.mode("overwrite").parquet(out + "/quarantine")
    ok = spark.read.parquet(out + "/ready").select("tx_id", F.lit(True).alias("ready"), F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(out + "/quarantine").select("tx_id", F.lit(False).alias("ready"), "reason")
    return ok.unionByName(bad)


QUARANTINE_INCOMPLETE_ROWS_SQL = (
    "WITH r AS (SELECT tx_id, coalesce("
    + ", ".join(
        f"CASE WHEN {f} IS NULL THEN '{f}:null' WHEN isinf({f}) THEN '{f}:inf' WHEN NOT isfinite({f}) THEN '{f}:nan' END"
        for f in FIELDS
    )
    + ") AS reason FROM card_tx) SELECT tx_id, reason IS NULL AS ready, reason FROM r"
)


def approx_amount_quantiles_by_class(
    spark: SparkSession, base_dir: str, qs: tuple[float, ...] = (0.01, 0.25, 0.5, 0.75, 0.99)
) -> DataFrame:
    """Approximate percentiles of finite amounts per class, from quantile sketches."""
    df = labelled_transactions(spark, base_dir).where(F.col("Amount").isNotNull())
    sk = df.groupBy("Class").agg(F.percentile_approx("Amount", list(qs), QUANTILE_ACCURACY).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return sk.select("Class", F.explode(pairs).alias("_p")).select(
        "Class", F.col("_p.q").alias("q"), F.col("_p.value").cast("double").alias("value")
    )


def transactions_as_messages(df: DataFrame) -> DataFrame:
    """One JSON message per row with exactly the 30 fields; NULL (and NaN or
    infinity) written as JSON null so every key is present."""
    body = F.struct(*[finite_or_null(f).alias(f) for f in FIELDS])
    return df.select("tx_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def publish_messages(messages: DataFrame, path: str) -> None:
    """Write message payloads as a folder of text files, one message per line."""
    messages.select("value").write.mode("overwrite").text(path)


def publish_transactions_as_messages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the labelled export as unkeyed JSON messages; ``tx_id`` rides beside."""
    messages = transactions_as_messages(card_tx(spark, base_dir))
    publish_messages(messages, out_dir or new_run_dir(spark, "published") + "/messages")
    return messages



def store_partition_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored transactions per UTC day of ``Time``; those without a usable time have a null day."""
    first, last = -62_135_596_800, 253_402_300_800  # years 1 to 9999 in Unix seconds
    usable = F.when((F.col("Time") >= first) & (F.col("Time") < last), F.col("Time"))
    day = F.date_from_unix_date(F.floor(usable / 86_400).cast("int"))
    return online_store_snapshot(spark, base_dir).groupBy(day.alias("day")).agg(F.count("*").alias("rows"))


STORE_PARTITION_AUDIT_SQL = """
SELECT CASE WHEN isfinite(Time) AND Time >= -62135596800 AND Time < 253402300800
         THEN DATE '1970-01-01' + CAST(floor(Time / 86400) AS INTEGER) END AS day, count(*) AS rows
FROM online_tx GROUP BY 1
"""


def live_input_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the stored live transactions have moved from the training export, per field.

    ``ks`` is the largest difference between the two sides' shares of values up to any
    number, over all distinct values; null if a side has none.
    """
    fields = [*V_COLS, "Amount", "hour"]
    train = conform(card_tx(spark, base_dir).dropDuplicates(["tx_id"]))
    live = conform(online_store_snapshot(spark, base_dir), keep=())

    def values(df: DataFrame, side: int) -> DataFrame:
        cells = [F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("value")) for f in fields]
        long = df.withColumn("hour", hour_of_day("Time")).select(F.explode(F.array(*cells)).alias("c")).select("c.*")
        return long.select("field", "value", F.lit(1 - side).alias("train"), F.lit(side).alias("live"))

    both = values(train, 0).unionByName(values(live, 1)).where("value is not null")
    distinct = written(
        both.groupBy("field", "value").agg(F.sum("train").alias("train"), F.sum("live").alias("live")), "drift"
    )
    sizes = distinct.groupBy("field").agg(F.sum("train").alias("training_values"), F.sum("live").alias("live_values"))
    summed = running_totals(distinct, ["field"], [F.col("value").asc()], ["train", "live"])
    gap = F.abs(
        F.try_divide("train_cum", "training_values") - F.try_divide("live_cum", "live_values")
    )
    ks = summed.join(F.broadcast(sizes), "field").groupBy("field").agg(F.max(gap).alias("ks"))
    names = spark.createDataFrame([(f,) for f in fields], "field string")
    return names.join(sizes, "field", "left").join(ks, "field", "left").select(
        "field",
        F.coalesce("training_values", F.lit(0)).alias("training_values"),
        F.coalesce("live_values", F.lit(0)).alias("live_values"),
        "ks",
    )


_DRIFT_FIELDS = [*V_COLS, "Amount", "hour"]
LIVE_INPUT_DRIFT_SQL = f"""
WITH t AS (SELECT DISTINCT ON (tx_id) *, ((floor(Time / 3600) % 24) + 24) % 24 AS hour FROM card_tx),
o AS (SELECT *, ((floor(Time / 3600) % 24) + 24) % 24 AS hour FROM online_tx),
v AS ({' UNION ALL '.join(f"SELECT '{f}' AS field, {f} AS value, {t} AS train, {1 - t} AS live FROM {n}" for f in _DRIFT_FIELDS for n, t in (('t', 1), ('o', 0)))}),
d AS (SELECT field, value, sum(train) AS train, sum(live) AS live FROM v WHERE isfinite(value) GROUP BY 1, 2),
s AS (SELECT field, sum(train) OVER a AS t_all, sum(live) OVER a AS l_all,
        sum(train) OVER (a ORDER BY value) AS t_cum, sum(live) OVER (a ORDER BY value) AS l_cum
      FROM d WINDOW a AS (PARTITION BY field))
SELECT field, CAST(max(t_all) AS BIGINT) AS training_values, CAST(max(l_all) AS BIGINT) AS live_values,
  max(abs(t_cum / t_all - l_cum / l_all)) AS ks FROM s GROUP BY 1
"""
