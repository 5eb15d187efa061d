"""Mini-batch training of small numpy networks on many partitions at once.

Parallel stochastic gradient descent with averaging (Zinkevich et al., 2010): the rows are
dealt to workers once and checkpointed; in every epoch each worker starts from the same
state, goes through its rows in mini-batches, and the states are averaged by rows. A state is
one vector: a network's weights and whatever its optimiser remembers of them. They are
averaged on the executors, so one state reaches the driver in each epoch, however large the
table. With one worker this is plain mini-batch training.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Takes state, rows and random numbers; returns the new state, its summed losses, and batches.
Learner = Callable[[np.ndarray, np.ndarray, np.random.Generator], tuple[np.ndarray, float, int]]
Layers = list[tuple[np.ndarray, np.ndarray]]

#: States that are averaged in one place; their number is the root of the workers' beyond it.
_AT_ONCE = 16
#: What a worker returns, see ``result``.
RESULT = "rows long, batches long, losses double, state binary"


def workers_for(rows: int, alone: int) -> int:
    """Workers for a table: one up to ``alone`` rows, then as many as the root of their number.

    So each worker's share grows too, and a large table isn't cut into short epochs whose
    averages cost more than their steps.
    """
    return max(1, math.ceil(math.sqrt(rows / alone)))


def init_layers(widths: list[int], seed: int) -> Layers:
    """Weights and biases uniform within one over the root of a layer's inputs."""
    rng = np.random.default_rng(seed)
    bounds = [(a, b, 1 / math.sqrt(a)) for a, b in zip(widths[:-1], widths[1:])]
    return [(rng.uniform(-x, x, (a, b)), rng.uniform(-x, x, b)) for a, b, x in bounds]


def flatten(layers: Layers) -> np.ndarray:
    return np.concatenate([part.ravel() for layer in layers for part in layer])


def unflatten(state: np.ndarray, widths: list[int]) -> Layers:
    layers, at = [], 0
    for a, b in zip(widths[:-1], widths[1:]):
        layers.append((state[at : at + a * b].reshape(a, b), state[at + a * b : at + a * b + b]))
        at += a * b + b
    return layers


def in_batches(rows: np.ndarray, size: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """``rows`` in random order, ``size`` at a time."""
    rows = rows[rng.permutation(len(rows))]
    return (rows[i : i + size] for i in range(0, len(rows), size))


def result(rows: int, batches: int, losses: float, state: np.ndarray) -> pa.RecordBatch:
    """A worker's state, and the rows, batches and summed losses that led to it."""
    row = {"rows": rows, "batches": batches, "losses": losses, "state": np.asarray(state, float).tobytes()}
    types = [("rows", pa.int64()), ("batches", pa.int64()), ("losses", pa.float64()), ("state", pa.binary())]
    return pa.RecordBatch.from_pylist([row], pa.schema(types))


def _epoch(batches: Iterator[pa.RecordBatch], start, learner: Learner, seed: int, epoch: int) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng([seed, epoch, TaskContext.get().partitionId()])
    state, seen, steps, losses = start.value, 0, 0, 0.0
    for batch in batches:
        values = batch.column(0).flatten().to_numpy(zero_copy_only=False)
        if len(values):
            rows = values.reshape(batch.num_rows, -1)
            state, lost, taken = learner(state, rows, rng)
            seen, steps, losses = seen + len(rows), steps + taken, losses + lost
    yield result(seen, steps, losses, state)


def _average(parts: pd.DataFrame) -> pd.DataFrame:
    """One row for several workers: states averaged by rows, the rest summed."""
    used = parts[parts["rows"] > 0]
    state = sum((np.frombuffer(s) * (n / used["rows"].sum()) for s, n in zip(used["state"], used["rows"])), np.zeros(1))
    sums = {name: [parts[name].sum()] for name in ("rows", "batches", "losses")}
    return pd.DataFrame(sums | {"state": [state.tobytes()]})


def averaged(parts: DataFrame, workers: int) -> pd.Series:
    """The results of all workers as one, averaged on the executors."""
    for groups in [math.isqrt(workers)] * (workers > _AT_ONCE) + [1] * (workers > 1):
        group = F.pmod(F.hash("rows", "losses", F.crc32("state")), F.lit(groups))
        parts = parts.groupBy(group).applyInPandas(_average, RESULT)
    return _average(parts.toPandas()).iloc[0]


def train(
    rows: DataFrame, values: Column, learner: Learner, state: np.ndarray, epochs: int, workers: int, seed: int = 42
) -> tuple[np.ndarray, list[float]]:
    """Train from ``state`` on ``values``, an array of doubles for each row, all equally long.

    Returns the last state and the mean loss of each epoch's mini-batches.
    """
    data = rows.select(values.alias("values")).repartition(workers, F.rand(seed)).checkpoint()
    mean_losses = []
    for epoch in range(1, epochs + 1):
        sent = rows.sparkSession.sparkContext.broadcast(state)
        parts = data.mapInArrow(partial(_epoch, start=sent, learner=learner, seed=seed, epoch=epoch), RESULT)
        found = averaged(parts, workers)
        if not found["rows"]:
            break
        state = np.frombuffer(found["state"])
        mean_losses.append(found["losses"] / found["batches"])
        sent.unpersist()
    return state, mean_losses
