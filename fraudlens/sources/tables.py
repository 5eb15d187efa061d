"""Readers for the tables the jobs receive, each returned in its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators.features import conform
from fraudlens.schema import FIELDS
from fraudlens.session import read_table


def card_tx(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled export, raw: ``tx_id``, the 30 fields, ``Class``."""
    return read_table(spark, base_dir, "card_tx")


def labelled_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled export conformed: canonical order, NaN and infinities as NULL."""
    return conform(card_tx(spark, base_dir))


def online_store_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The online store table ``online_tx``: ``tx_uid`` and the 30 fields."""
    df = read_table(spark, base_dir, "online_tx")
    return df.select(F.col("tx_uid").cast("string"), *[F.col(f).cast("double").alias(f) for f in FIELDS])


def deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw stream deliveries ``tx_messages`` read as a batch table."""
    return read_table(spark, base_dir, "tx_messages")


def score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "score_requests")


def run_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "run_scores")


def model_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_runs")


def batch_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "batch_losses")
