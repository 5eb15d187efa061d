"""Jobs over delivered messages, request bodies and the online store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.functions.columns import any_null, fixed_scorer, hour_of_day, message_uid, threshold_label
from fraudlens.functions.messages import (
    parse_payload,
    reject_reason,
    request_record,
)
from fraudlens.operators.features import single_row_features
from fraudlens.plans.feature_jobs import FINITE_FIELDS_SQL
from fraudlens.schema import FIELDS, MESSAGE_IDENTITY, SERVING_THRESHOLD
from fraudlens.session import new_run_dir, written
from fraudlens.sources import online_store as store
from fraudlens.sources.tables import deliveries, online_store_snapshot, score_requests


#: Adds ``fraud_risk_score`` and ``fraud_label`` to rows with their single-row features.
Scorer = Callable[[DataFrame], DataFrame]


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message identity: redeliveries carry the same bytes, so any copy
    stands for the message."""
    return df.dropDuplicates(MESSAGE_IDENTITY)


def parsed_messages(df: DataFrame) -> DataFrame:
    """Deliveries with ``tx_uid``, the parse result ``p`` and the reject ``reason``."""
    return (
        df.withColumn("tx_uid", message_uid())
        .withColumn("p", parse_payload(F.col("value")))
        .withColumn("reason", reject_reason(F.col("p")))
    )


def accepted_messages(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted messages as ``tx_uid``, identity, the 30 decoded fields and columns ``keep``."""
    return parsed.where(F.col("reason").isNull()).select(
        "tx_uid", *MESSAGE_IDENTITY, *[F.col(f"p.fields.{f}").alias(f) for f in FIELDS], *keep
    )


def rejected_messages(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rejected messages with their reason, the payload as readable text and columns ``keep``."""
    return parsed.where(F.col("reason").isNotNull()).select(
        *MESSAGE_IDENTITY,
        "reason",
        F.when(F.col("value").isNotNull(), F.make_valid_utf8(F.col("value").cast("string"))).alias("value"),
        *keep,
    )


def score_fixed(features: DataFrame) -> DataFrame:
    """Add ``fraud_risk_score`` and ``fraud_label`` from the closed-form check scorer.

    Score and label are NULL when any of the 30 fields is missing.
    """
    score = F.when(~any_null(FIELDS), fixed_scorer())
    return features.withColumn("fraud_risk_score", score).withColumn(
        "fraud_label", threshold_label(F.col("fraud_risk_score"), SERVING_THRESHOLD)
    )


def validate_message_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per message: do its distinct keys equal exactly the 30 field names?"""
    msgs = distinct_messages(deliveries(spark, base_dir))
    return msgs.select(*MESSAGE_IDENTITY, parse_payload(F.col("value"))["keys_ok"].alias("keys_ok"))


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per message: whether it is a JSON object, and its 30 fields where readable."""
    msgs = distinct_messages(deliveries(spark, base_dir)).withColumn("p", parse_payload(F.col("value")))
    obj = F.col("p.is_object")
    return msgs.select(
        *MESSAGE_IDENTITY, obj.alias("is_object"), *[F.when(obj, F.col(f"p.fields.{f}")).alias(f) for f in FIELDS]
    )


def message_uids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message's store key, from its delivery identity alone."""
    msgs = deliveries(spark, base_dir).select(*MESSAGE_IDENTITY).distinct()
    return msgs.withColumn("tx_uid", message_uid())


MESSAGE_UIDS_SQL = """
SELECT msg_topic, msg_partition, msg_offset,
  substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12)
    AS tx_uid
FROM (SELECT DISTINCT msg_topic, msg_partition, msg_offset,
        md5(msg_topic || ':' || CAST(msg_partition AS VARCHAR) || ':' || CAST(msg_offset AS VARCHAR)) AS h FROM tx_messages)
"""


def dedupe_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries against distinct messages per partition, and producer retries
    (distinct offsets carrying equal, non-NULL payloads)."""
    d = deliveries(spark, base_dir)
    counts = d.groupBy("msg_topic", "msg_partition").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("msg_offset").alias("messages"),
        F.max("msg_offset").alias("max_offset"),
    )
    msgs = distinct_messages(d.select(*MESSAGE_IDENTITY, "value")).where(F.col("value").isNotNull())
    same = msgs.groupBy("msg_topic", "msg_partition", "value").agg(F.count(F.lit(1)).alias("_c"))
    pairs = same.groupBy("msg_topic", "msg_partition").agg(
        F.sum(F.col("_c") * (F.col("_c") - 1) / 2).cast("long").alias("same_payload_pairs")
    )
    out = counts.join(pairs, ["msg_topic", "msg_partition"], "left").fillna(0, ["same_payload_pairs"])
    return out.select(
        "msg_topic",
        "msg_partition",
        "deliveries",
        "messages",
        (F.col("deliveries") - F.col("messages")).alias("redeliveries"),
        "same_payload_pairs",
        "max_offset",
    )


DEDUPE_DELIVERIES_SQL = """
WITH c AS (SELECT msg_topic, msg_partition, count(*) AS deliveries, count(DISTINCT msg_offset) AS messages,
             max(msg_offset) AS max_offset FROM tx_messages GROUP BY 1, 2),
m AS (SELECT DISTINCT msg_topic, msg_partition, msg_offset, value FROM tx_messages WHERE value IS NOT NULL),
s AS (SELECT msg_topic, msg_partition, value, count(*) AS k FROM m GROUP BY 1, 2, 3),
p AS (SELECT msg_topic, msg_partition, sum(k * (k - 1) / 2) AS pairs FROM s GROUP BY 1, 2)
SELECT msg_topic, msg_partition, CAST(deliveries AS BIGINT) AS deliveries, CAST(messages AS BIGINT) AS messages,
  CAST(deliveries - messages AS BIGINT) AS redeliveries, CAST(coalesce(pairs, 0) AS BIGINT) AS same_payload_pairs,
  max_offset
FROM c LEFT JOIN p USING (msg_topic, msg_partition)
"""


def repeated_sends(messages: DataFrame) -> DataFrame:
    """Accepted messages that repeat an earlier one in all 30 fields, with the first one's key.

    ``messages`` has ``tx_uid``, the identity, ``msg_ts`` and the 30 fields. The first message
    of each transaction is found by an aggregation, so no task holds all copies of one.
    """
    order = ["msg_ts", *MESSAGE_IDENTITY]
    first = messages.groupBy(*FIELDS).agg(F.min(F.struct(*order, "tx_uid")).alias("first"), F.count("*").alias("sent"))
    again = messages.join(first.where("sent > 1"), FIELDS).where("tx_uid <> first.tx_uid")
    micros = F.unix_micros("msg_ts") - F.unix_micros("first.msg_ts")
    return again.select("tx_uid", F.col("first.tx_uid").alias("original_uid"), (micros / 1_000_000).alias("seconds"))


def find_repeated_sends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions that the producer sent again under a new offset."""
    messages = parsed_messages(distinct_messages(deliveries(spark, base_dir)))
    return repeated_sends(written(accepted_messages(messages, ("msg_ts",)), "accepted"))


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    req = score_requests(spark, base_dir).dropDuplicates(["request_id"])
    return req.select("request_id", request_record(F.col("body")).alias("r")).select("request_id", "r.*")


def validate_request_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed validation of request bodies, listing failing fields by name."""
    r = _requests(spark, base_dir)
    valid = F.col("is_object") & (F.size("bad_fields") == 0)
    return r.select("request_id", "is_object", "bad_fields", F.coalesce(valid, F.lit(False)).alias("valid"))


def score_request_bodies(
    spark: SparkSession, base_dir: str, rejects_path: str | None = None, scorer: Scorer = score_fixed
) -> DataFrame:
    """Score each valid request body on its own; write the invalid ones with the
    names of their failing fields."""
    r = _requests(spark, base_dir)
    valid = F.coalesce(F.col("is_object") & (F.size("bad_fields") == 0), F.lit(False))
    path = rejects_path or new_run_dir(spark, "request_rejects") + "/rejects"
    r.where(~valid).select("request_id", "is_object", "bad_fields").write.mode("overwrite").parquet(path)
    ok = r.where(valid).select("request_id", "tx_uid", *[F.col(f"v.{f}").alias(f) for f in FIELDS])
    scored = scorer(single_row_features(ok))
    return scored.select("request_id", "tx_uid", "fraud_risk_score", "fraud_label")


def latest_stored_transactions(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` newest stored transactions by ``Time`` (ties by key, descending)."""
    return _latest(online_store_snapshot(spark, base_dir), k)


def _latest(stored: DataFrame, k: int) -> DataFrame:
    order = [F.col("Time").desc(), F.col("tx_uid").desc()]
    # Planned as a per-partition top-k merged once; only k rows are numbered.
    top = stored.where(F.col("Time").isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), "tx_uid", *FIELDS)


LATEST_STORED_TRANSACTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY Time DESC, tx_uid DESC) AS INTEGER) AS pos, tx_uid, {', '.join(FIELDS)}
FROM online_tx WHERE Time IS NOT NULL ORDER BY Time DESC, tx_uid DESC LIMIT 10
"""


def score_latest_stored(
    spark: SparkSession, base_dir: str, scorer: Scorer = score_fixed, store_path: str | None = None
) -> DataFrame:
    """Score the newest transaction from its own features, out of the snapshot or a live store.

    Of the store at ``store_path`` only the newest days are read.
    """
    stored = store.newest_rows(spark, store_path, 1) if store_path else online_store_snapshot(spark, base_dir)
    latest = _latest(stored, 1)
    conformed = latest.select("tx_uid", *[F.when(~F.isnan(F.col(f)), F.col(f)).alias(f) for f in FIELDS])
    scored = scorer(single_row_features(conformed))
    return scored.select("tx_uid", "Time", "fraud_risk_score", "fraud_label")


_FIXED_SCORE_SQL = "1 / (1 + exp(-(-8 - 1.5 * V14 + 1.25 * ln(1 + CASE WHEN Amount < 0 THEN 0 ELSE Amount END))))"
_ALL_PRESENT_SQL = " AND ".join(f"{f} IS NOT NULL" for f in FIELDS)
SCORE_LATEST_STORED_SQL = f"""
WITH s AS (SELECT tx_uid, {FINITE_FIELDS_SQL} FROM online_tx WHERE Time IS NOT NULL ORDER BY Time DESC, tx_uid DESC LIMIT 1)
SELECT tx_uid, Time, CASE WHEN {_ALL_PRESENT_SQL} THEN {_FIXED_SCORE_SQL} END AS fraud_risk_score,
  CASE WHEN {_ALL_PRESENT_SQL} THEN CAST({_FIXED_SCORE_SQL} > 0.7 AS INTEGER) END AS fraud_label FROM s
"""


def rescore_online_store(spark: SparkSession, base_dir: str, scorer: Scorer = score_fixed) -> DataFrame:
    """Score every stored transaction with the serving (single-row) features."""
    stored = online_store_snapshot(spark, base_dir)
    conformed = stored.select("tx_uid", *[F.when(~F.isnan(F.col(f)), F.col(f)).alias(f) for f in FIELDS])
    scored = scorer(single_row_features(conformed))
    return scored.select("tx_uid", hour_of_day("Time").alias("hour"), "fraud_risk_score", "fraud_label")


RESCORE_ONLINE_STORE_SQL = f"""
WITH s AS (SELECT tx_uid, {FINITE_FIELDS_SQL} FROM online_tx)
SELECT tx_uid, CAST(((floor(Time / 3600) % 24) + 24) % 24 AS DOUBLE) AS hour,
  CASE WHEN {_ALL_PRESENT_SQL} THEN {_FIXED_SCORE_SQL} END AS fraud_risk_score,
  CASE WHEN {_ALL_PRESENT_SQL} THEN CAST({_FIXED_SCORE_SQL} > 0.7 AS INTEGER) END AS fraud_label FROM s
"""


def reset_online_store(spark: SparkSession, base_dir: str, reset: bool = False, store_path: str | None = None) -> DataFrame:
    """Create the store from its snapshot, then apply ``init_store``: unchanged unless
    a reset is requested, in which case it is emptied."""
    path = store_path or new_run_dir(spark, "online_store") + "/store"
    store.load_snapshot(online_store_snapshot(spark, base_dir), path)
    store.init_store(spark, path, reset=reset)
    return store.read_store(spark, path)


RESET_ONLINE_STORE_SQL = f"SELECT tx_uid, {', '.join(f'CAST({f} AS DOUBLE) AS {f}' for f in FIELDS)} FROM online_tx"


def append_messages_to_store(spark: SparkSession, base_dir: str, store_path: str | None = None) -> DataFrame:
    """Insert each accepted message once, keyed by its delivery identity; return the
    rows inserted. A second run with the same input inserts nothing."""
    path = store_path or new_run_dir(spark, "online_store") + "/store"
    store.load_snapshot(online_store_snapshot(spark, base_dir), path)
    accepted = accepted_messages(parsed_messages(distinct_messages(deliveries(spark, base_dir))))
    return store.append_new(spark, accepted, path)


def store_overlap_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted messages already in the store, and whether the stored fields match."""
    accepted = accepted_messages(parsed_messages(distinct_messages(deliveries(spark, base_dir))))
    stored = online_store_snapshot(spark, base_dir).select("tx_uid", *[F.col(f).alias(f"_s_{f}") for f in FIELDS])
    both = accepted.join(stored, "tx_uid", "inner")
    same = F.lit(True)
    for f in FIELDS:
        same = same & F.col(f).eqNullSafe(F.col(f"_s_{f}"))
    return both.select("tx_uid", "msg_partition", "msg_offset", same.alias("same_fields"))
