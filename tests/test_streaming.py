"""The scoring stream against the batch jobs, and across a stop and restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fraudlens.plans import message_jobs as mj
from fraudlens.schema import FIELDS
from fraudlens.sources import online_store as store
from fraudlens.sources.tables import deliveries, online_store_snapshot


def test_latest_rows_come_from_the_newest_days(spark, data_root, tmp_path):
    base, path = os.path.join(data_root, "odd"), str(tmp_path / "store")
    snapshot = online_store_snapshot(spark, base)
    store.load_snapshot(snapshot, path)
    timed = [r["Time"] for r in snapshot.where("Time is not null and not isnan(Time)").orderBy(F.desc("Time")).collect()]
    for k in (1, 30, len(timed) // 2, len(timed) + 5):
        rows = [r["Time"] for r in store.newest_rows(spark, path, k).orderBy(F.desc("Time")).collect()]
        assert rows[:k] == timed[:k]
    assert store.newest_rows(spark, path, 1).count() < len(timed) // 2
    live, table = (mj.score_latest_stored(spark, base, store_path=p).collect() for p in (path, None))
    assert live == table and len(live) == 1
    assert store.newest_rows(spark, path, 1).where("Time is null").isEmpty()


def test_store_skips_keys_of_the_same_day_and_those_without_a_time(spark, tmp_path):
    path = str(tmp_path / "store")

    def rows(*pairs):
        made = spark.createDataFrame(pairs, "tx_uid string, Time double")
        return made.select("tx_uid", "Time", *[F.lit(1.0).alias(f) for f in FIELDS if f != "Time"])

    day = 86_400.0
    store.load_snapshot(rows(("a", 3 * day), ("b", None), ("far", 1e300), ("early", -5.0)), path)
    batch = rows(("a", 3 * day), ("b", 4 * day), ("far", 1e300), ("early", -5.0), ("new", 4 * day), ("new", 4 * day))
    assert [r["tx_uid"] for r in store.append_new(spark, batch, path).collect()] == ["new"]
    assert store.append_new(spark, batch, path).count() == 0
    assert store.read_store(spark, path).count() == 5
    # An append reads its own days and the partition without one.
    assert {r["tx_uid"] for r in store.read_store(spark, path, [4]).collect()} == {"b", "far", "early", "new"}
