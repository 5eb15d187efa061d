"""Models: gradients, leaf-wise trees against a plain version, and saved pipelines."""

from __future__ import annotations

import numpy as np
import pytest
from fraudlens.models import parallel as P
from fraudlens.schema import MODEL_INPUTS


def test_states_are_averaged_on_the_executors(spark, monkeypatch):
    # Made-up states of 40 workers; the driver gets only their average, whatever their number.
    reached = []
    monkeypatch.setattr(P, "_AT_ONCE", 8)
    monkeypatch.setattr(type(spark.range(0)), "toPandas", lambda df, take=type(spark.range(0)).toPandas: reached.append(take(df)) or reached[-1])
    rows = [(i + 1, 2, float(i), np.array([i, 1.0]).tobytes()) for i in range(40)]
    found = P.averaged(spark.createDataFrame(rows, P.RESULT), 40)
    assert [len(part) for part in reached] == [1]
    assert np.allclose(np.frombuffer(found["state"]), [sum(i * (i + 1) for i in range(40)) / 820, 1.0])
    assert (found["rows"], found["batches"], found["losses"]) == (820, 80, 780.0)


@pytest.fixture(scope="module")
def small_training_table(spark):
    # Made-up rows: the label depends on two inputs, so a few trees separate it.
    rng = np.random.default_rng(5)
    data = []
    for i in range(300):
        v = rng.normal(size=len(MODEL_INPUTS))
        label = int(v[13] < -0.5 and v[30] > 0)
        data.append((i, label, *[float(x) for x in v]))
    cols = ", ".join(f"{c} double" for c in MODEL_INPUTS)
    return spark.createDataFrame(data, f"tx_id long, Class int, {cols}")


def plain_tree(ranges, first, second, leaves, least_rows, most_depth=99):
    """Best-first growth one split at a time; the leaf of every row and the order of gains."""
    leaf, gains, depth = np.zeros(ranges.shape[1], int), [], {0: 0}
    for new in range(1, leaves):
        best = (1e-9, None)
        for node in (n for n in range(new) if depth[n] < most_depth):
            own = leaf == node
            whole = first[own].sum() ** 2 / second[own].sum()
            for i, values in enumerate(ranges):
                for upto in np.unique(values[own]):
                    left, right = own & (values <= upto), own & (values > upto)
                    if min(left.sum(), right.sum()) >= least_rows:
                        gain = sum(first[s].sum() ** 2 / second[s].sum() for s in (left, right)) - whole
                        if gain > best[0] + 1e-12:
                            best = gain, right, node
        if best[1] is None:
            break
        gains.append(best[0])
        leaf[best[1]] = new
        depth[new] = depth[best[2]] = depth[best[2]] + 1
    return leaf, gains
