"""Population scaler, split quotas and the exact stratified split."""

from __future__ import annotations

import hashlib
import math

from fraudlens.operators.prep import apply_scaler, class_quotas, fit_scaler, stratified_split


def test_population_scaler(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0), (None, 7.0)], "a double, b double")
    out = apply_scaler(df, fit_scaler(df, ["a", "b"])).collect()
    assert [None if r["a"] is None else round(r["a"], 6) for r in out] == [-1.224745, 0.0, 1.224745, None]
    assert [r["b"] for r in out] == [0.0, 0.0, 0.0, 0.0]


def test_quotas_follow_largest_remainder():
    # 0.2 * 7 = 1.4 and 0.2 * 8 = 1.6: holdout ceil(3.0) = 3, the one free slot to the 8.
    assert class_quotas({0: 7, 1: 8}) == {0: 1, 1: 2}
    # 1.4 and 1.8: holdout ceil(3.2) = 4, so both classes get a free slot.
    assert class_quotas({0: 7, 1: 9}) == {0: 2, 1: 2}
    # Equal remainders: the smaller class wins the slot.
    assert class_quotas({0: 12, 1: 2}) == {0: 2, 1: 1}
    assert class_quotas({0: 5, 1: 5}) == {0: 1, 1: 1}


def test_split_is_exact_and_repeatable(spark):
    units = spark.createDataFrame([(i, 1 if i % 9 == 0 else 0) for i in range(500)], "tx_id long, Class int")
    a = {r["tx_id"]: r["is_holdout"] for r in stratified_split(units.repartition(7)).collect()}
    b = {r["tx_id"]: r["is_holdout"] for r in stratified_split(units.repartition(1)).collect()}
    assert a == b and len(a) == 500
    sizes = {0: sum(1 for i in range(500) if i % 9), 1: sum(1 for i in range(500) if i % 9 == 0)}
    quotas = class_quotas(sizes)
    for c in (0, 1):
        members = sorted((hashlib.md5(f"42:{i}".encode()).hexdigest(), i) for i in range(500) if (i % 9 == 0) == (c == 1))
        expected = {i for _, i in members[: quotas[c]]}
        assert {i for i, h in a.items() if h and ((i % 9 == 0) == (c == 1))} == expected
    assert sum(a.values()) == math.ceil(0.2 * 500)
