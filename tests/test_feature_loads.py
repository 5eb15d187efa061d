"""Features appended load by load against the table built from all rows at once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fraudlens.operators.features import build_features
from fraudlens.plans.feature_loads import append_load, read_loads, stored_loads
from fraudlens.sources.tables import labelled_transactions
from oracle import assert_same, rows_of


@pytest.fixture(scope="module")
def export(spark, data_root):
    return labelled_transactions(spark, os.path.join(data_root, "odd"))


def _loads(export, cuts):
    """The export cut at times ``cuts``; rows without a time come last."""
    edges = [float("-inf"), *cuts, float("inf")]
    time = F.coalesce("Time", F.lit(1e300))
    return [export.where((time >= a) & (time < b)) for a, b in zip(edges, edges[1:])]


@pytest.mark.parametrize("cuts", [(518_400.0,), (-1e9, 90_000.0, 90_060.0, 400_000.0), (1e301,)], ids=["two", "short", "empty"])
def test_loads_equal_one_build(spark, export, tmp_path, cuts):
    table = str(tmp_path / "table")
    for day, load in enumerate(_loads(export, cuts)):
        assert append_load(load, table, f"{day}")
    assert_same(rows_of(read_loads(spark, table).drop("load")), rows_of(build_features(export)), abs_tol=1e-6)


def test_repeated_and_late_loads(spark, export, tmp_path):
    table = str(tmp_path / "table")
    assert read_loads(spark, table).count() == 0
    early, late = _loads(export, (400_000.0,))
    append_load(late, table, "2026-03-08")
    before = rows_of(read_loads(spark, table))
    assert not append_load(early, table, "2026-03-08")
    append_load(early, table, "2026-03-09")
    after = read_loads(spark, table)
    assert_same(rows_of(after.where("load = '2026-03-08'")), before)
    assert after.count() == export.count()
    with pytest.raises(ValueError, match="comes before"):
        append_load(early, table, "2026-03-07")
    assert stored_loads(spark, table) == ["2026-03-08", "2026-03-09"]
