"""Text quality by ordinal regression on graded ratings.

One weight vector over hashed text features places a document on a scale; ordered
thresholds cut the scale into grades. The chance of each grade gives an expected grade
and the chance of the highest one, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import hashing
from fraudlens.llm.common import fold
from fraudlens.session import read_table

#: Features: byte triples and words, each hashed to half of them.
FEATURES = 1 << 13
#: Rated documents the weights are fitted on, at most.
TRAIN_DOCS = 4_000
STEPS, RATE, DECAY = 300, 0.05, 1e-3


def features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first row, places, values, starts, rows)`` of the sparse features of each text.

    Byte triples count by their share of the text, words by their number over the root of
    the text's words. ``rows`` are those with a feature; ``starts`` say where each begins.
    """
    half = np.uint64(FEATURES // 2)
    for first, data, offsets in hashing.slices(column):
        words, _, bounds = hashing.words(data, offsets, hashing.ALPHANUMERIC)
        codes = data.astype(np.uint64)
        triples = hashing.mix(codes[:-2] << np.uint64(16) | codes[1:-1] << np.uint64(8) | codes[2:]) % half
        lengths, counts = np.diff(offsets), np.diff(bounds)
        own = np.repeat(np.arange(len(lengths)), lengths)
        whole = own[:-2] == own[2:]
        rows = np.concatenate([own[:-2][whole], np.repeat(np.arange(len(counts)), counts)])
        places = np.concatenate([triples[whole], half + words % half]).astype(np.int32)
        values = np.concatenate(
            [10 / np.maximum(lengths, 1)[own[:-2][whole]], np.repeat(1 / np.sqrt(np.maximum(counts, 1)), counts)]
        )
        order = np.argsort(rows, kind="stable")
        rows = rows[order]
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        yield first, places[order], values[order], starts, rows[starts]


def _dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grades = batch.column(0)
        for first, places, values, starts, rows in features(batch.column(1)):
            ends = np.append(starts[1:], len(places))
            found = [np.bincount(places[a:b], values[a:b], FEATURES).astype(np.float16).tobytes() for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays([grades.take(pa.array(first + rows)), pa.array(found, pa.binary())], ["grade", "x"])


def cumulative(scale: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Chance of a grade above each threshold, for each place on the scale."""
    return 1 / (1 + np.exp(-np.clip(scale[:, None] - thresholds[None, :], -30, 30)))


def fit(x: np.ndarray, grades: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of the cumulative-link model, by Adam."""
    share = np.array([(grades > k).mean() for k in range(levels - 1)]).clip(1e-3, 1 - 1e-3)
    first = -np.log(share / (1 - share))
    # A first threshold and the logs of the steps to the next ones keep them in order.
    state = np.concatenate([np.zeros(x.shape[1]), first[:1], np.log(np.maximum(np.diff(first), 0.1))])
    mean, square, n = np.zeros(len(state)), np.zeros(len(state)), x.shape[1]
    for step in range(1, STEPS + 1):
        weights, gaps = state[:n], np.exp(state[n + 1 :])
        above = cumulative(x @ weights.astype(np.float32), state[n] + np.concatenate([[0], np.cumsum(gaps)]))
        edge = np.hstack([np.ones((len(x), 1)), above, np.zeros((len(x), 1))])
        slope = edge * (1 - edge)
        at = np.arange(len(x))
        chance = np.maximum(edge[at, grades] - edge[at, grades + 1], 1e-6)
        low, high = slope[at, grades] / chance, slope[at, grades + 1] / chance
        push = (high - low) / len(x)
        by_edge = np.zeros((len(x), levels + 1))
        by_edge[at, grades] += low / len(x)
        by_edge[at, grades + 1] -= high / len(x)
        move = by_edge[:, 1:-1].sum(axis=0)
        steps = np.array([move[k + 1 :].sum() for k in range(levels - 2)]) * gaps
        change = np.concatenate([push.astype(np.float32) @ x + DECAY * weights / 10, [move.sum()], steps])
        mean, square = 0.9 * mean + 0.1 * change, 0.99 * square + 0.01 * change**2
        state = state - RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return state[:n], state[n] + np.concatenate([[0], np.cumsum(np.exp(state[n + 1 :]))])


def train(rated: DataFrame, levels: int, most: int = TRAIN_DOCS) -> tuple[np.ndarray, np.ndarray]:
    """Fit on ``doc_id``, ``text`` and ``grade`` (0 to ``levels`` - 1; others are left out).

    With more than ``most`` rows, a part chosen by a hash of the id is used.
    """
    rated = rated.where(F.col("grade").between(0, levels - 1))
    part = min(1.0, 0.97 * most / max(rated.count(), 1))
    sample = rated.where((F.xxhash64("doc_id") / 2.0**64 + 0.5) < part).orderBy(F.xxhash64("doc_id")).limit(most)
    rows = sample.select(F.col("grade").cast("int"), "text").mapInArrow(_dense, "grade int, x binary").collect()
    if not rows:
        return np.zeros(FEATURES), np.arange(levels - 1.0)
    x = np.stack([np.frombuffer(row["x"], np.float16) for row in rows]).astype(np.float32)
    return fit(x, np.array([row["grade"] for row in rows]), levels)


def _grade(batches: Iterator[pa.RecordBatch], weights: np.ndarray, thresholds: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scale = np.zeros(batch.num_rows)
        for first, places, values, starts, rows in features(batch.column(1)):
            if len(starts):
                scale[first + rows] = np.add.reduceat(weights[places] * values, starts)
        above = cumulative(scale, thresholds)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(above.sum(axis=1)), pa.array(above[:, -1].copy())], ["doc_id", "expected_grade", "p_top"]
        )


def grade_documents(docs: DataFrame, weights: np.ndarray, thresholds: np.ndarray) -> DataFrame:
    """Expected grade of each document and the chance of the highest grade.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Null and empty texts
    stand at 0 on the scale.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_grade, weights=weights, thresholds=thresholds), "doc_id bigint, expected_grade double, p_top double"
    )


def document_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grade of every document: 0 poor, 1 well written but toxic, 2 well written and clean.

    Ratings of a quarter of the documents are held out of training. ``selected`` marks
    documents that are more likely than not of the highest grade.
    """
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    grade = F.when(F.col("quality") == 0, 0).when((F.col("quality") == 1) & F.col("toxic").isNotNull(), 2 - F.col("toxic"))
    rated = labels.groupBy("doc_id").agg(F.min(grade).alias("grade"))
    weights, thresholds = train(docs.where(~held_out).join(rated, "doc_id").select("doc_id", "text", "grade"), levels=3)
    found = grade_documents(docs, weights, thresholds)
    return found.select(
        "doc_id", held_out.alias("held_out"), "expected_grade", "p_top", (F.col("p_top") >= 0.5).alias("selected")
    )
