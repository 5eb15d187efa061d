"""Training jobs: split the feature table, fit, score the holdout, report and save.

Each job writes under its own run folder in the shared folder: the fitted pipeline
(``model``), the run's hyperparameters (``params``) and, for the network, its
per-epoch training loss (``losses``). Holdout metrics are appended to the metrics
table (``metrics``), unprefixed and tagged ``final``.

A holdout transaction exported more than once has one feature row per copy, as their
rolling features differ. The leaf-wise trainer reports and counts every such row. The other
two report a transaction once, with the highest score among its copies.
"""

from __future__ import annotations

import json
import zlib
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.columns import any_null, threshold_label
from fraudlens.models import supervised as S
from fraudlens.operators import metrics as M
from fraudlens.operators.features import single_row_features
from fraudlens.plans.message_jobs import latest_stored_transactions, rescore_online_store, score_request_bodies
from fraudlens.plans.metric_reports import append_metrics
from fraudlens.plans.prep_jobs import holdout_feature_rows
from fraudlens.schema import DERIVED, FIELDS, MODEL_INPUTS, SERVING_THRESHOLD
from fraudlens.session import new_run_dir, shared_dir, written
from fraudlens.sources.online_store import path_exists
from fraudlens.sources.tables import card_tx, labelled_transactions

RULES = {"gbt_leafwise": S.LEAFWISE_RULE, "gbt_depthwise": S.DEPTHWISE_RULE, "mlp": S.NETWORK_RULE}
PARAMS = {"gbt_leafwise": S.LEAFWISE, "gbt_depthwise": S.DEPTHWISE, "mlp": S.NETWORK}


@dataclass
class TrainedRun:
    kind: str
    folder: str
    model: PipelineModel
    rows: str

    @property
    def model_path(self) -> str:
        return self.folder + "/model"


def table_version(spark: SparkSession, base_dir: str) -> str:
    """A name for the rows of ``card_tx``, whatever their order."""
    table = card_tx(spark, base_dir)
    total = F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))
    count, checksum = table.agg(F.count("*"), total).first()
    return f"{count}-{abs(checksum or 0) % 10**16}"


def training_table(spark: SparkSession, version: str, base_dir: str) -> str:
    """Path of the complete feature rows with their side of the split, written once a version."""
    path = f"{shared_dir(spark).rstrip('/')}/models/rows-{version}"
    if not path_exists(spark, path + "/_SUCCESS"):
        holdout_feature_rows(spark, base_dir).write.mode("overwrite").parquet(path)
    return path


def fit(spark: SparkSession, base_dir: str, kind: str) -> TrainedRun:
    """The saved model ``kind`` for the present rows of ``card_tx``, trained if there is none.

    A run's folder is named by model, parameters and table contents. All models of one
    table's contents train and are scored on the same stored feature rows. Parameters are
    written last, so a run that broke off is not taken for a finished one.
    """
    settings = json.dumps(PARAMS[kind], sort_keys=True)
    version = table_version(spark, base_dir)
    rows = training_table(spark, version, base_dir)
    folder = f"{shared_dir(spark).rstrip('/')}/models/{kind}-{zlib.crc32(settings.encode()):08x}-{version}"
    if path_exists(spark, folder + "/params/_SUCCESS"):
        return TrainedRun(kind, folder, S.load(folder + "/model"), rows)
    train = spark.read.parquet(rows).where(~F.col("is_holdout"))
    if kind == "mlp":
        model, losses = S.train_network(train)
        losses = [(kind, i, "train_loss", float(v)) for i, v in enumerate(losses)]
        spark.createDataFrame(losses, "run_name string, epoch int, metric string, value double").write.mode(
            "overwrite"
        ).parquet(folder + "/losses")
    else:
        model = S.train_trees(train, PARAMS[kind])
    S.save(model, folder + "/model")
    spark.createDataFrame([(kind, settings)], "run_name string, params string").write.mode("overwrite").parquet(
        folder + "/params"
    )
    return TrainedRun(kind, folder, model, rows)


def holdout_rows(spark: SparkSession, run: TrainedRun) -> DataFrame:
    """The feature rows held out of the run's training, repeated ones included."""
    return spark.read.parquet(run.rows).where(F.col("is_holdout"))


def holdout_scores(spark: SparkSession, run: TrainedRun) -> DataFrame:
    """Holdout rows with ``tx_id``, ``Class``, ``score``, ``predicted``; see above for copies."""
    rule = RULES[run.kind]
    scored = S.score(run.model, holdout_rows(spark, run)).withColumn("score", F.col(rule["score"]))
    if run.kind != "gbt_leafwise":
        scored = scored.groupBy("tx_id").agg(F.first("Class").alias("Class"), F.max("score").alias("score"))
    return scored.select(
        "tx_id",
        F.col("Class").cast("int"),
        "score",
        threshold_label(F.col("score"), rule["threshold"], rule["inclusive"]).alias("predicted"),
    )


def report(run: TrainedRun, scores: DataFrame) -> DataFrame:
    """Append the run's 11 holdout metrics (unprefixed, tagged ``final``)."""
    df = scores.select(F.lit(run.kind).alias("run_name"), F.col("Class").alias("label"), "score", "predicted")
    long = M.metrics_long(M.holdout_metrics(df), ["run_name"]).withColumn("tag", F.lit("final"))
    append_metrics(long, run.folder + "/metrics")
    return long


def _train_job(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    run = fit(spark, base_dir, kind)
    path = run.folder + "/holdout_scores"
    if not path_exists(spark, path + "/_SUCCESS"):
        holdout_scores(spark, run).write.mode("overwrite").parquet(path)
        report(run, spark.read.parquet(path))
    return spark.read.parquet(path)


def train_leafwise_gbt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted trees, 500 rounds, 64 leaves, rate 0.05; holdout log-odds > 0.5."""
    return _train_job(spark, base_dir, "gbt_leafwise")


def train_depthwise_gbt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted trees, 120 rounds, depth 6, rate 0.1, 80% rows; probability > 0.5."""
    return _train_job(spark, base_dir, "gbt_depthwise")


def train_mlp_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardized inputs, 42-64-32 network, 10 epochs; probability >= 0.5."""
    return _train_job(spark, base_dir, "mlp")


def backtest_by_day(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """For each day but the first: train depth-wise trees on all earlier days and score it.

    Times before the first day count as day 0, later ones than the last as the last day.
    Repeated rows count each time. A day whose earlier days lack a class has no metrics.
    """
    day = F.greatest(F.lit(0), F.least(F.lit(days - 1), F.floor(F.col("Time") / 86_400))).cast("int")
    times = card_tx(spark, base_dir).dropDuplicates(["tx_id"]).select("tx_id", day.alias("day"))
    rows = spark.read.parquet(training_table(spark, table_version(spark, base_dir), base_dir))
    rows = written(rows.drop("is_holdout").join(times, "tx_id"), "backtest")
    fraud = F.col("Class") == 1
    found = {r["day"]: r for r in rows.groupBy("day").agg(F.count("*").alias("rows"), F.count_if(fraud).alias("frauds")).collect()}
    counts, scored = [], None
    for tested in range(1, days):
        known = [found[d] for d in range(tested) if d in found]
        learned, frauds = sum(r["rows"] for r in known), sum(r["frauds"] for r in known)
        here = found.get(tested)
        counts.append((tested, learned, here["rows"] if here else 0, here["frauds"] if here else 0))
        if here and 0 < frauds < learned:
            model = S.train_trees(rows.where(F.col("day") < tested), S.DEPTHWISE)
            part = S.score(model, rows.where(F.col("day") == tested))
            part = part.select("day", F.col("Class").alias("label"), F.col("probability").alias("score"))
            scored = part if scored is None else scored.unionByName(part)
    table = spark.createDataFrame(counts, "day int, train_rows long, test_rows long, test_frauds long")
    if scored is None:
        return table.withColumns({name: F.lit(None).cast("double") for name in ("roc_auc", "pr_auc")})
    ranked = M.ranking_metrics(written(scored, "backtest_scores"), ["day"])
    return table.join(ranked.select("day", "roc_auc", "pr_auc"), "day", "left")


def ranking_report(scored: DataFrame, by: list[str], names: list[tuple[str, ...]]) -> DataFrame:
    """Holdout rows, frauds, ROC AUC and average precision for each of ``names``, the values of
    the columns ``by``, from ``label`` and ``score``."""
    counts = scored.groupBy(*by).agg(F.count("*").alias("holdout_rows"), F.sum("label").cast("long").alias("frauds"))
    wanted = scored.sparkSession.createDataFrame(names, ", ".join(f"{name} string" for name in by))
    found = wanted.join(counts, by, "left").fillna(0, ["holdout_rows", "frauds"])
    return found.join(M.ranking_metrics(scored, by).select(*by, "roc_auc", "pr_auc"), by, "left")


def evaluate_model_as_served(spark: SparkSession, base_dir: str) -> DataFrame:
    """What it costs that serving sees each transaction alone, and what retraining on that regains.

    The holdout is scored by the leaf-wise model with its rolling features and with those of
    single rows, then by a model trained on single rows, which is saved for serving.
    """
    run = fit(spark, base_dir, "gbt_leafwise")
    rolling = spark.read.parquet(run.rows)
    raw = labelled_transactions(spark, base_dir).dropDuplicates(["tx_id"]).select("tx_id", "Time", "Amount")
    single = single_row_features(rolling.drop(*DERIVED).join(raw, "tx_id"))
    single = written(single.select(*rolling.columns), "served_features")
    retrained = S.train_trees(single.where("not is_holdout"), S.LEAFWISE)
    S.save(retrained, new_run_dir(spark, "served_model") + "/model")

    cases = [("rolling", "rolling", run.model, rolling), ("rolling", "single", run.model, single), ("single", "single", retrained, single)]
    by, scored = ["trained_on", "scored_on"], None
    for trained_on, scored_on, model, rows in cases:
        part = S.score(model, rows.where("is_holdout")).select(
            F.lit(trained_on).alias("trained_on"), F.lit(scored_on).alias("scored_on"), F.col("Class").alias("label"), F.col("probability").alias("score")
        )
        scored = part if scored is None else scored.unionByName(part)
    scored = written(scored, "served_scores")
    alert = F.col("score") > SERVING_THRESHOLD
    alerts = scored.groupBy(*by).agg(F.count_if(alert).alias("alerts"), F.count_if(alert & (F.col("label") == 1)).alias("caught"))
    return ranking_report(scored, by, [case[:2] for case in cases]).join(alerts, by, "left").fillna(0, ["alerts", "caught"])


def predict_holdout_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud probability and log-odds of every complete holdout row (copies kept)
    from the saved leaf-wise model."""
    run = fit(spark, base_dir, "gbt_leafwise")
    model = S.load(run.model_path)
    hold = holdout_rows(spark, run)
    return S.score(model, hold).select("tx_id", "probability", "log_odds")


def model_save_and_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of a network fitted here against the same model loaded in a new session.

    Its one artifact holds the scaler, the feature order and the weights.
    """
    rows = training_table(spark, table_version(spark, base_dir), base_dir)
    model, _ = S.train_network(spark.read.parquet(rows).where("not is_holdout"))
    folder = new_run_dir(spark, "reloaded")
    S.save(model, folder + "/model")
    other = spark.newSession()
    reloaded = PipelineModel.read().session(other).load(folder + "/model")

    def scores(session: SparkSession, fitted: PipelineModel, name: str) -> DataFrame:
        hold = session.read.parquet(rows).where("is_holdout")
        return S.score(fitted, hold).groupBy("tx_id").agg(F.max("probability").alias(name))

    scores(other, reloaded, "score_after").write.parquet(folder + "/scores")
    return scores(spark, model, "score_before").join(spark.read.parquet(folder + "/scores"), "tx_id", "inner")


def model_scorer(model: PipelineModel, threshold: float = SERVING_THRESHOLD):
    """A stream scorer: the model's fraud probability, labelled 1 above ``threshold``."""

    def scorer(features: DataFrame) -> DataFrame:
        # The model takes no missing values: score 0 in their place, then drop the score.
        inputs = [c for c in MODEL_INPUTS if c in features.columns]
        whole = features.withColumn("_whole", ~any_null(FIELDS)).fillna(0.0, inputs)
        scored = S.score(model, whole)
        probability = F.when(F.col("_whole"), F.col("probability"))
        return scored.withColumn("fraud_risk_score", probability).drop("_whole").withColumn(
            "fraud_label", threshold_label(F.col("fraud_risk_score"), threshold)
        )

    return scorer


def score_batch_trained_model(spark: SparkSession, base_dir: str, kind: str = "gbt_leafwise") -> DataFrame:
    """Every valid request and every stored transaction, scored with a saved model.

    Stored rows with a missing field have no score; ``latest`` marks the newest one.
    """
    scorer = model_scorer(S.load(fit(spark, base_dir, kind).model_path))
    columns = ["fraud_risk_score", "fraud_label"]
    requests = score_request_bodies(spark, base_dir, scorer=scorer).select(
        F.lit("request").alias("source"), F.col("request_id").cast("string").alias("id"), F.lit(False).alias("latest"), *columns
    )
    newest = latest_stored_transactions(spark, base_dir, 1).select("tx_uid", F.lit(True).alias("latest"))
    stored = rescore_online_store(spark, base_dir, scorer=scorer).join(F.broadcast(newest), "tx_uid", "left")
    stored = stored.select(
        F.lit("store").alias("source"), F.col("tx_uid").alias("id"), F.coalesce("latest", F.lit(False)).alias("latest"), *columns
    )
    return requests.unionByName(stored)


def promote_best_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare the three supervised models on one holdout and save the best for serving.

    Repeated holdout rows count each time. The winner's pipeline, with its feature order
    and scaler, is saved again as ``served`` in a folder of this comparison.
    """
    runs = {kind: fit(spark, base_dir, kind) for kind in sorted(PARAMS)}
    scored = None
    for kind, run in runs.items():
        rule = RULES[kind]
        label = threshold_label(F.col(rule["score"]), rule["threshold"], rule["inclusive"])
        rows = S.score(run.model, holdout_rows(spark, run)).select(
            F.lit(kind).alias("run_name"), F.col("Class").alias("label"), F.col(rule["score"]).alias("score"), label.alias("predicted")
        )
        scored = rows if scored is None else scored.unionByName(rows)
    folder = new_run_dir(spark, "promotion")
    scored = written(scored, "holdout_scores")
    measured = M.holdout_metrics(scored)
    append_metrics(M.metrics_long(measured, ["run_name"]).withColumn("tag", F.lit("final")), folder + "/metrics")
    counts = scored.groupBy("run_name").agg(F.count("*").alias("holdout_rows"), F.sum("label").alias("frauds"))
    board = counts.join(M.ranking_metrics(scored), "run_name", "left").orderBy(
        F.desc_nulls_last("pr_auc"), F.desc_nulls_last("roc_auc"), "run_name"
    )
    best = [row["run_name"] for row in board.collect()]
    if best:
        S.save(runs[best[0]].model, folder + "/served")
    return board.select(
        F.col("run_name").alias("model_type"),
        "holdout_rows",
        F.col("frauds").cast("long"),
        "roc_auc",
        "pr_auc",
        F.col("run_name").isin(best[:1]).alias("served"),
    )


def stream_score_trained_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scoring stream with the saved leaf-wise model as the scorer."""
    from fraudlens.plans.stream_jobs import run_scoring_stream
    from fraudlens.streaming.scoring_stream import read_score_log

    run = fit(spark, base_dir, "gbt_leafwise")
    out = run_scoring_stream(spark, base_dir, scorer=model_scorer(S.load(run.model_path)))
    return read_score_log(spark, out).select("tx_uid", "fraud_risk_score", "fraud_label")


def leafwise_validation_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout average precision of the model made of its first ``r`` trees, for every round
    ``r``; the last round equals the final model's ``pr_auc``."""
    run = fit(spark, base_dir, "gbt_leafwise")
    trees = run.model.stages[-1]
    by_round = trees.of_inputs(trees.by_round, "array<double>")
    staged = holdout_rows(spark, run).select(F.col("Class").alias("label"), F.posexplode(by_round).alias("place", "score"))
    staged = staged.select((F.col("place") + 1).alias("round"), "label", "score")
    return M.ranking_metrics(staged, ["round"]).select("round", "pr_auc")
