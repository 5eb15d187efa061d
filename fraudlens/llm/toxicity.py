"""Toxic documents found by a small convolutional network.

Words are embedded by hash, each as the sum of its own vector and that of its first
letters. Filters one to three words wide run over the whole text, and the largest response
of each filter decides. All labelled documents are learned from: workers take them where they
are stored, each trains a copy of the network on its share, and the copies are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import hashing
from fraudlens.llm.common import fold
from fraudlens.models import parallel as P
from fraudlens.session import read_table, written

BUCKET_BITS = 17
PREFIX_BYTES = 5
SIZE = 8
WIDTHS, FILTERS = (1, 2, 3), 4
#: One worker trains on up to so many documents.
DOCS_ALONE = 12_000
#: Batches of a worker's training, at least; small shares are gone over more often.
STEPS, BATCH, RATE = 1_200, 32, 0.05
THRESHOLD = 0.3


@dataclass
class Network:
    """Embedding, filters by width (word of the window, embedding, filter), and output."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float]


def word_buckets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, buckets, bounds)``: two embedding rows for each word of each text."""
    shift = np.uint64(64 - BUCKET_BITS)
    for first, data, offsets in hashing.slices(column):
        words, start, bounds = hashing.words(data, offsets, hashing.ALPHANUMERIC)
        prefixes = hashing.beginnings(data, start, hashing.ALPHANUMERIC, PREFIX_BYTES)
        yield first, np.stack([words >> shift, hashing.mix(prefixes) >> shift], axis=1).astype(np.int32), bounds


def _responses(network: Network, buckets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedded words, and the largest response of every filter in each text and its place.

    Texts without words, or shorter than a filter, get 0 and place -1.
    """
    embedded = network.embedding[buckets].sum(axis=1)
    counts = np.diff(bounds)
    best = np.zeros((len(counts), len(WIDTHS) * FILTERS), np.float32)
    place = np.full(best.shape, -1, np.int64)
    for k, (width, weights) in enumerate(zip(WIDTHS, network.filters)):
        response = np.zeros((max(len(embedded) - width + 1, 0), FILTERS), np.float32)
        for j in range(width):
            response += embedded[j : j + len(response)] @ weights[j]
        columns = slice(k * FILTERS, (k + 1) * FILTERS)
        for row in np.flatnonzero(counts >= width):
            part = response[bounds[row] : bounds[row + 1] - width + 1]
            at = part.argmax(axis=0)
            best[row, columns] = part[at, np.arange(FILTERS)]
            place[row, columns] = at + bounds[row]
    return embedded, best, place


def _scores(network: Network, best: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.maximum(best, 0) @ network.weights + network.bias, -30, 30)))


def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Clean and toxic texts with each embedding row, among a task's."""
    seen = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for docs, labels in _docs(batches):
        for buckets, label in zip(docs, labels):
            seen[label, np.unique(buckets)] += 1
    found = np.flatnonzero(seen.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, seen[:, found])], ["bucket", "clean", "toxic"])


def _start(seen: np.ndarray, texts: np.ndarray) -> Network:
    """A network whose first embedding value says how much a word leans to toxic texts.

    ``seen`` are the clean and toxic texts with each embedding row, ``texts`` those in all.
    """
    rng = np.random.default_rng(5)
    share = (seen + 0.5) / (texts[:, None] + 1)
    lean = np.log(share[1] / share[0]) * (seen.sum(axis=0) >= 3)
    embedding = rng.normal(0, 0.02, (1 << BUCKET_BITS, SIZE)).astype(np.float32)
    embedding[:, 0] = np.maximum(lean - 1, 0) / 4
    filters = [rng.normal(0, 0.1, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
    for weights in filters:
        weights[:, 0, :2] += 1 / len(weights)
    return Network(embedding, filters, np.full(len(WIDTHS) * FILTERS, 0.5, np.float32), -2.0, {})


def _flat(network: Network) -> np.ndarray:
    parts = [network.embedding, *network.filters, network.weights, np.array([network.bias])]
    return np.concatenate([part.ravel() for part in parts]).astype(float)


def _unflat(state: np.ndarray) -> Network:
    shapes = [(1 << BUCKET_BITS, SIZE), *((width, SIZE, FILTERS) for width in WIDTHS), (len(WIDTHS) * FILTERS,)]
    parts = np.split(state, np.cumsum([np.prod(shape) for shape in shapes]))
    embedding, *filters, weights = (part.reshape(shape).astype(np.float32) for part, shape in zip(parts, shapes))
    return Network(embedding, filters, weights, float(parts[-1][0]), {})


def _step(network: Network, docs: list[np.ndarray], labels: np.ndarray, rate: float) -> None:
    """One step of gradient descent on the log loss of a batch of texts' word buckets."""
    bounds = np.concatenate([[0], np.cumsum([len(doc) for doc in docs])])
    buckets = np.concatenate(docs)
    embedded, best, place = _responses(network, buckets, bounds)
    error = (_scores(network, best) - labels).astype(np.float32)
    back = error[:, None] * network.weights * ((best > 0) & (place >= 0))
    network.weights -= rate * (error @ np.maximum(best, 0)) / len(docs)
    network.bias -= rate * float(error.mean())
    for k, weights in enumerate(network.filters):
        for f in range(FILTERS):
            column = k * FILTERS + f
            hit = np.flatnonzero(back[:, column])
            for j in range(len(weights)):
                at, push = place[hit, column] + j, rate * back[hit, column][:, None]
                change = push * weights[j, :, f]
                weights[j, :, f] -= (push * embedded[at]).sum(axis=0) / len(docs)
                for side in (0, 1):
                    np.subtract.at(network.embedding, buckets[at, side], change)


def _learn(batches: Iterator[pa.RecordBatch], start, passes: int, steps: int) -> Iterator[pa.RecordBatch]:
    """A worker's network after ``passes`` over its texts, about ``steps`` batches in all."""
    network, rng, step, rows = _unflat(start.value), np.random.default_rng(6), 0, 0
    for docs, labels in _docs(batches):
        rows += len(docs)
        for _ in range(passes):
            for part in np.split(order := rng.permutation(len(docs)), range(BATCH, len(order), BATCH)):
                step += 1
                _step(network, [docs[i] for i in part], labels[part], RATE / (1 + 4 * step / steps))
    yield P.result(rows, step, 0.0, _flat(network))


def _best_threshold(scores: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
    """Middle of the gap above which marking documents gives the best F1.

    ``toxic`` and ``texts`` count the toxic and all documents with each of the ``scores``.
    """
    order = np.argsort(-scores, kind="stable")
    f1 = 2 * np.cumsum(toxic[order]) / (np.cumsum(texts[order]) + max(toxic.sum(), 1))
    last = int(f1.argmax())
    below = scores[order[last + 1]] if last + 1 < len(order) else 0.0
    return float((scores[order[last]] + below) / 2)


def _docs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Word buckets and labels of each batch's texts."""
    for batch in batches:
        if batch.num_rows:
            docs = [np.frombuffer(doc, np.int32).reshape(-1, 2) for doc in batch.column("buckets").to_pylist()]
            yield docs, batch.column("toxic").to_numpy()


def _rest_scores(batches: Iterator[pa.RecordBatch], sent) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for docs, _ in _docs([batch]):
            bounds = np.concatenate([[0], np.cumsum([len(doc) for doc in docs])])
            scores = _scores(sent.value, _responses(sent.value, np.concatenate(docs), bounds)[1])
            columns = [batch.column("lang"), batch.column("toxic"), pa.array(scores.astype(float))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "toxic", "score"])


def _buckets_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, buckets, bounds in word_buckets(batch.column(3)):
            rows = [buckets[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).slice(first, len(rows)) for i in range(3)), pa.array(rows, pa.binary())],
                ["place", "toxic", "lang", "buckets"],
            )


def train(labelled: DataFrame) -> Network | None:
    """Fit the network and its thresholds by language.

    ``labelled`` has ``doc_id``, ``text``, ``lang`` and ``toxic`` (0 or 1; others are left
    out). By a hash of the id, a fourth of the documents sets the thresholds and the others
    the weights. None if a label is missing among those. Thresholds are exact to 0.0001.
    """
    sc = labelled.sparkSession.sparkContext
    columns = [F.xxhash64("doc_id"), F.col("toxic").cast("int"), F.coalesce("lang", F.lit("")), "text"]
    rows = labelled.where("toxic in (0, 1)").select(*columns)
    rows = written(rows.mapInArrow(_buckets_out, "place long, toxic int, lang string, buckets binary"), "toxicity")
    fitted, rest = rows.where("pmod(place, 4) <> 3"), rows.where("pmod(place, 4) = 3")
    texts = np.zeros(2, np.int64)
    for label, count in fitted.groupBy("toxic").count().collect():
        texts[label] = count
    if not texts.all():
        return None
    sums = fitted.mapInArrow(_seen, "bucket long, clean long, toxic long").groupBy("bucket")
    found = sums.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    seen = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    seen[:, found["bucket"]] = found["clean"], found["toxic"]

    workers = P.workers_for(int(texts.sum()), DOCS_ALONE)
    batches = ceil(texts.sum() / workers / BATCH)
    passes = ceil(STEPS / batches)
    learn = partial(_learn, start=sc.broadcast(_flat(_start(seen, texts))), passes=passes, steps=passes * batches)
    shares = fitted.coalesce(workers).sortWithinPartitions("place", "buckets").select("toxic", "buckets")
    network = _unflat(np.frombuffer(P.averaged(shares.mapInArrow(learn, P.RESULT), workers)["state"]))

    scored = rest.mapInArrow(partial(_rest_scores, sent=sc.broadcast(network)), "lang string, toxic int, score double")
    scored = scored.groupBy("lang", F.round("score", 4).alias("score")).agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
    for lang, own in scored.orderBy("lang", "score").toPandas().groupby("lang"):
        if own["toxic"].any():
            network.thresholds[lang] = _best_threshold(*(own[c].to_numpy() for c in ("score", "toxic", "texts")))
    return network


def _score(batches: Iterator[pa.RecordBatch], sent) -> Iterator[pa.RecordBatch]:
    network = sent.value
    for batch in batches:
        langs = batch.column(1).to_pylist()
        for first, buckets, bounds in word_buckets(batch.column(2)):
            scores = np.zeros(len(bounds) - 1)
            if network is not None:
                scores = _scores(network, _responses(network, buckets, bounds)[1]).astype(float)
            limits = {} if network is None else network.thresholds
            flagged = [bool(s >= limits.get(langs[first + i] or "", THRESHOLD)) for i, s in enumerate(scores)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(scores)), pa.array(scores), pa.array(flagged)], ["doc_id", "score", "flagged"]
            )


def score_toxicity(docs: DataFrame, network: Network | None) -> DataFrame:
    """Toxicity of each document from 0 to 1.

    ``docs`` has ``doc_id``, ``lang`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``score`` (from the text alone) and ``flagged`` (the score reaches the
    threshold of the document's language, or ``THRESHOLD`` where there is none). Null and
    empty texts get the network's base score; without a network every score is 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(network)
    return docs.select("doc_id", "lang", "text").mapInArrow(
        partial(_score, sent=sent), "doc_id bigint, score double, flagged boolean"
    )


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a quarter of them are held out of training."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    # Labels meet texts on the executors: a broadcast would take them all through the driver.
    known = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).hint("merge")
    network = train(docs.where(~held_out).join(known, "doc_id").select("doc_id", "text", "lang", "toxic"))
    return score_toxicity(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "flagged"
    )
