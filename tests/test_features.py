"""Rolling features on small hand-made tables: warm-up rows, ties, NULL amounts,
negative values, block boundaries and independence from partitioning."""

from __future__ import annotations

import math
import random

import pytest

from fraudlens.operators.features import build_features, conform, rolling_features, row_features, single_row_features
from fraudlens.schema import DERIVED, LABELLED_SCHEMA, V_COLS


def _table(spark, rows):
    """rows: (tx_id, Time, Amount); V_j = j * tx_id, Class 0."""
    data = [(t, time, *[float(j * t) for j in range(1, 29)], amt, 0) for t, time, amt in rows]
    return conform(spark.createDataFrame(data, LABELLED_SCHEMA))


SEVEN = [(1, 0.0, 10.0), (2, 10.0, 20.0), (3, 10.0, 30.0), (4, 21599.0, 40.0), (5, 21600.0, 50.0), (6, 86400.0, -5.0), (7, 90000.0, None)]

# Expected values for the seven rows, worked out by hand from the definitions.
SEVEN_EXPECTED = {
    1: dict(hour=0, is_night=1, amount_log=2.397895, delta_t=0, amt_mean_5=10, amt_std_5=0, amt_dev=0, amt_zscore=0, v_std_5=0),
    2: dict(hour=0, is_night=1, amount_log=3.044522, delta_t=10, amt_mean_5=20, amt_std_5=0, amt_dev=0, amt_zscore=0, v_std_5=0),
    3: dict(hour=0, is_night=1, amount_log=3.433987, delta_t=0, amt_mean_5=30, amt_std_5=0, amt_dev=0, amt_zscore=0, v_std_5=0),
    4: dict(hour=5, is_night=1, amount_log=3.713572, delta_t=21589, amt_mean_5=40, amt_std_5=0, amt_dev=0, amt_zscore=0, v_std_5=0),
    5: dict(hour=6, is_night=0, amount_log=3.931826, delta_t=1, amt_mean_5=30, amt_std_5=15.811388, amt_dev=20, amt_zscore=1.264911, v_std_5=22.926513),
    6: dict(hour=0, is_night=1, amount_log=0, delta_t=64800, amt_mean_5=27, amt_std_5=21.095023, amt_dev=-32, amt_zscore=-1.516945, v_std_5=22.926513),
    7: dict(hour=1, is_night=1, amount_log=None, delta_t=3600, amt_mean_5=None, amt_std_5=0, amt_dev=None, amt_zscore=None, v_std_5=22.926513),
}


@pytest.mark.parametrize("shuffle", [False, True])
def test_seven_rows(spark, shuffle):
    rows = list(SEVEN)
    if shuffle:
        random.Random(3).shuffle(rows)
    got = {r["tx_id"]: r for r in build_features(_table(spark, rows), block_rows=300).collect()}
    assert set(got) == set(SEVEN_EXPECTED)
    for tx, exp in SEVEN_EXPECTED.items():
        for k, v in exp.items():
            g = got[tx][k]
            if v is None:
                assert g is None, (tx, k, g)
            else:
                assert math.isclose(g, v, abs_tol=1e-6), (tx, k, g, v)
        for c in ("tx_count_30s", "tx_count_1min", "tx_count_5min", "amt_sum_1min", "amt_sum_5min"):
            assert got[tx][c] == 0.0


def test_negative_time_gives_hour_23(spark):
    r = row_features(_table(spark, [(1, -1.0, 5.0)])).first()
    assert r["hour"] == 23.0 and r["is_night"] == 0


def test_empty_input(spark):
    assert build_features(_table(spark, [])).count() == 0


def _by_tx(df):
    return {r["tx_id"]: tuple(None if v is None else round(v, 6) for v in r[1:]) for r in df.collect()}


def test_block_size_and_partitioning_do_not_matter(spark):
    rng = random.Random(7)
    rows = [(i, float(i // 3), None if i == 298 else float(rng.randint(-5, 500))) for i in range(700)]
    df = _table(spark, rows)
    cols = ["tx_id", "delta_t", "tx_count_30s", "tx_count_5min", "amt_sum_1min", "amt_sum_5min", "amt_mean_5", "amt_std_5", "v_std_5"]
    small = _by_tx(rolling_features(df.repartition(5), block_rows=300, num_partitions=3).select(*cols))
    large = _by_tx(rolling_features(df.repartition(1), block_rows=5000, num_partitions=8).select(*cols))
    assert small == large
    # The NULL amount empties every sum frame that contains it.
    sums = dict(rolling_features(df, block_rows=300).select("tx_id", "amt_sum_5min").collect())
    assert sums[298] == 0.0 and sums[597] == 0.0 and sums[598] != 0.0


def test_zscore_bound(spark):
    rng = random.Random(11)
    rows = [(i, float(rng.randint(0, 50)), float(rng.uniform(-100, 1000))) for i in range(400)]
    z = [r[0] for r in build_features(_table(spark, rows)).select("amt_zscore").collect() if r[0] is not None]
    assert max(abs(v) for v in z) <= 4 / math.sqrt(5) + 1e-9


def test_single_row_equals_batch_on_one_row(spark):
    one = _table(spark, [(9, 7200.0, 42.5)])
    batch = build_features(one).select("tx_id", *DERIVED).first()
    single = single_row_features(one).select("tx_id", *DERIVED).first()
    assert batch == single


def test_v_columns_are_copied(spark):
    r = build_features(_table(spark, [(3, 1.0, 2.0)])).first()
    assert [r[v] for v in V_COLS] == [float(3 * j) for j in range(1, 29)]
