"""Results must not depend on how a table is cut, how often a job runs, or how files lie."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlens.functions.messages import object_keys, request_tx_uid
from fraudlens.operators.metrics import ranking_metrics
from fraudlens.operators.ordering import positions
from fraudlens.plans import message_jobs, metric_reports, training_jobs
from fraudlens.session import new_run_dir
from fraudlens.sources import online_store

ROWS = 24_000


@pytest.fixture(params=["true", "false"])
def exchange_reuse(spark, request):
    spark.conf.set("spark.sql.exchange.reuse", request.param)
    yield
    spark.conf.unset("spark.sql.exchange.reuse")


def test_positions_are_dense_beyond_the_range_sample(spark, exchange_reuse):
    df = spark.range(ROWS).select("id", (F.xxhash64("id") % 97).alias("key"), F.rand(1).alias("extra"))
    out = positions(df, [F.col("key").asc(), F.col("id").asc()]).orderBy("key", "id").toPandas()
    assert out["pos"].tolist() == list(range(ROWS))


def test_auc_counts_every_pair(spark, exchange_reuse):
    rng = np.random.default_rng(1)
    score = np.round(rng.normal(size=ROWS), 4)
    label = (score + rng.normal(size=ROWS) > 2).astype(int)
    rows = [("run", int(y), float(s)) for y, s in zip(label, score)]
    got = ranking_metrics(spark.createDataFrame(rows, "run_name string, label int, score double")).first()["roc_auc"]
    order = np.sort(score[label == 0])
    own = score[label == 1]
    below = np.searchsorted(order, own, "left") + np.searchsorted(order, own, "right")
    assert got == pytest.approx(below.sum() / 2 / len(own) / len(order), abs=1e-12)


def test_second_append_inserts_nothing(spark, sf_small):
    path = new_run_dir(spark, "test_store") + "/store"
    assert message_jobs.append_messages_to_store(spark, sf_small, path).count() > 0
    stored = online_store.read_store(spark, path).count()
    assert message_jobs.append_messages_to_store(spark, sf_small, path).count() == 0
    assert message_jobs.reset_online_store(spark, sf_small, store_path=path).count() == stored


def test_second_metrics_report_returns_its_own_rows(spark, sf_small):
    path = new_run_dir(spark, "test_metrics") + "/metrics"
    first = metric_reports.metrics_report(spark, sf_small, path).count()
    assert metric_reports.metrics_report(spark, sf_small, path).count() == first
    assert spark.read.parquet(path).count() == 2 * first


@pytest.mark.parametrize(
    ("text", "keys"),
    [
        ('{"a": 1, "b": "x"}', ["a", "b"]),
        (' {"a": NaN} ', ["a"]),
        ('{"a": 1}xyz', None),
        ('{"a": 1} {"b": 2}', None),
        ("{'a': 1}", None),
        ("[1, 2]", None),
        ("", None),
        (None, None),
    ],
)
def test_only_one_json_object_is_accepted(spark, text, keys):
    got = spark.createDataFrame([(text,)], "t string").select(object_keys(F.col("t")).alias("k")).first()["k"]
    assert got == keys


def test_request_uid_must_be_a_string(spark):
    rows = spark.createDataFrame([('{"tx_uid": "Ab"}',), ('{"tx_uid": 12}',), ("{}",)], "t string")
    assert [r[0] for r in rows.select(request_tx_uid(F.col("t"))).collect()] == ["Ab", None, None]


def test_saved_network_scores_batches_and_reloads(spark, sf_small):
    reloaded = training_jobs.model_save_and_reload(spark, sf_small)
    assert reloaded.where("score_before <> score_after").count() == 0 < reloaded.count()
    scored = training_jobs.score_batch_trained_model(spark, sf_small, "mlp")
    assert scored.where("latest").count() == 1
    assert scored.where("source = 'request' and fraud_risk_score is null").count() == 0
    assert scored.where("fraud_risk_score not between 0 and 1").count() == 0


def test_network_ranks_frauds_first(spark, sf_small):
    scores = training_jobs.train_mlp_classifier(spark, sf_small)
    auc = ranking_metrics(scores.select(F.lit("mlp").alias("run_name"), F.col("Class").alias("label"), "score")).first()
    assert auc["roc_auc"] >= 0.85
