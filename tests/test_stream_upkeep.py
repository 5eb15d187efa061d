"""The publisher across restarts, the merged score log and repeated sends."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fraudlens.plans import message_jobs as mj
from fraudlens.schema import FIELDS
from fraudlens.sources.tables import deliveries
from oracle import rows_of


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_repeated_sends_equal_a_plain_search(spark, odd):
    accepted = mj.accepted_messages(mj.parsed_messages(mj.distinct_messages(deliveries(spark, odd))), ("msg_ts",))
    groups = defaultdict(list)
    for row in accepted.collect():
        order = (row["msg_ts"], row["msg_topic"], row["msg_partition"], row["msg_offset"])
        groups[tuple(row[f] + 0.0 for f in FIELDS)].append((order, row["tx_uid"]))
    want = []
    for sent in groups.values():
        (first, original), *again = sorted(sent)
        want += [(uid, original, (order[0] - first[0]).total_seconds()) for order, uid in again]
    assert want
    assert rows_of(mj.find_repeated_sends(spark, odd)) == sorted(want)


def test_repeated_sends_compare_numbers(spark):
    made = [("b", 5, 0.0), ("a", 5, -0.0), ("c", 9, 0.0), ("d", 1, 1.0)]
    rows = spark.createDataFrame([(u, "t", 0, i, s, v) for i, (u, s, v) in enumerate(made)], "tx_uid string, msg_topic string, msg_partition int, msg_offset long, s int, v double")
    rows = rows.withColumn("msg_ts", F.timestamp_seconds("s")).select("*", *[F.col("v").alias(f) for f in FIELDS]).drop("s", "v")
    assert rows_of(mj.repeated_sends(rows)) == [("a", "b", 0.0), ("c", "b", 4.0)]
