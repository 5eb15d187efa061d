"""Payload validation against a plain-Python reading of the same rules."""

from __future__ import annotations

import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fraudlens.functions.messages import parse_payload, reject_reason
from fraudlens.plans import message_jobs as mj
from fraudlens.schema import FIELDS

NUMBER = re.compile(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$")


def reference_reason(raw: bytes | None):
    """The stream's acceptance rules, read with Python's json module."""
    if raw is None:
        return "not_json", None
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "not_json", None
    pairs: list = []
    try:
        obj = json.loads(text, object_pairs_hook=lambda p: (pairs.append(p), dict(p))[1])
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    values = dict(pairs[-1])
    fields = {}
    for f in FIELDS:
        v = values.get(f)
        ok = isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(float(v))
        fields[f] = float(v) if ok else None
    if set(values) != set(FIELDS):
        return "bad_keys", fields
    if any(v is None for v in fields.values()):
        return "bad_value", fields
    return None, fields


def _base():
    return {"Time": 1.0, **{f"V{i}": 0.5 for i in range(1, 29)}, "Amount": 3.0}


def _cases():
    ok = json.dumps(_base())
    # Made-up payload variants for the test, one rule each.
    return {
        "ok": ok.encode(),
        "reordered": json.dumps(dict(reversed(list(_base().items())))).encode(),
        "repeated_amount": ok.replace('"Amount": 3.0', '"Amount": 1.0, "Amount": 7.0').encode(),
        "escaped_key": ok.replace('"Amount"', '"\\u0041mount"').encode(),
        "missing_v7": json.dumps({k: v for k, v in _base().items() if k != "V7"}).encode(),
        "extra_class": json.dumps({**_base(), "Class": 1}).encode(),
        "lower_amount": ok.replace('"Amount"', '"amount"').encode(),
        "quoted": ok.replace('"Amount": 3.0', '"Amount": "12.5"').encode(),
        "text": ok.replace('"Amount": 3.0', '"Amount": "abc"').encode(),
        "null": ok.replace('"Amount": 3.0', '"Amount": null').encode(),
        "nan_token": ok.replace('"Amount": 3.0', '"Amount": NaN').encode(),
        "infinity": ok.replace('"Amount": 3.0', '"Amount": -Infinity').encode(),
        "boolean": ok.replace('"Amount": 3.0', '"Amount": true').encode(),
        "truncated": ok[:40].encode(),
        "array": b"[1, 2]",
        "scalar": b"5",
        "empty": b"",
        "blank": b"   ",
        "bad_utf8": b'{"Time": "\xff\xfe"}',
        "tombstone": None,
    }


def test_made_up_variants(spark):
    cases = _cases()
    df = spark.createDataFrame(list(cases.items()), "name string, value binary")
    got = {r["name"]: r for r in df.select("name", parse_payload(F.col("value")).alias("p")).select(
        "name", reject_reason(F.col("p")).alias("reason"), "p.fields.Amount"
    ).collect()}
    for name, raw in cases.items():
        want, fields = reference_reason(raw)
        assert got[name]["reason"] == want, name
        if want is None:
            assert got[name]["Amount"] == fields["Amount"], name
    assert got["repeated_amount"]["Amount"] == 7.0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_table_payloads_match_reference(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    expected = {}
    for r in pq.read_table(os.path.join(base, "tx_messages.parquet")).to_pylist():
        expected[(r["msg_topic"], r["msg_partition"], r["msg_offset"])] = reference_reason(r["value"])
    parsed = mj.parsed_messages(mj.distinct_messages(mj.deliveries(spark, base)))
    rows = parsed.select("msg_topic", "msg_partition", "msg_offset", "reason", *[F.col(f"p.fields.{f}").alias(f) for f in FIELDS]).collect()
    assert len(rows) == len(expected)
    for r in rows:
        reason, fields = expected[(r["msg_topic"], r["msg_partition"], r["msg_offset"])]
        assert r["reason"] == reason
        if reason is None:
            assert all(r[f] == fields[f] for f in FIELDS)


def test_request_bodies_match_reference(spark, data_root):
    base = os.path.join(data_root, "odd")

    def reference(body):
        try:
            obj = json.loads(body)
        except ValueError:
            return False, None
        if not isinstance(obj, dict):
            return False, None
        bad = []
        for f in FIELDS:
            v = obj.get(f)
            if isinstance(v, bool) or v is None:
                ok = False
            elif isinstance(v, (int, float)):
                ok = math.isfinite(float(v))
            else:
                ok = isinstance(v, str) and bool(NUMBER.match(v)) and math.isfinite(float(v))
            if not ok:
                bad.append(f)
        return True, bad

    want = {r["request_id"]: reference(r["body"]) for r in pq.read_table(os.path.join(base, "score_requests.parquet")).to_pylist()}
    got = mj.validate_request_records(spark, base).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r["is_object"], r["bad_fields"]) == want[r["request_id"]]


def test_uid_is_md5_of_identity(spark, data_root):
    import hashlib

    base = os.path.join(data_root, "sf0.001")
    for r in mj.message_uids(spark, base).collect():
        h = hashlib.md5(f"{r['msg_topic']}:{r['msg_partition']}:{r['msg_offset']}".encode()).hexdigest()
        assert r["tx_uid"] == f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def test_append_twice_adds_nothing(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    path = str(tmp_path / "store")
    first = mj.append_messages_to_store(spark, base, store_path=path)
    inserted = first.count()
    from fraudlens.sources import online_store as store

    accepted = mj.accepted_messages(mj.parsed_messages(mj.distinct_messages(mj.deliveries(spark, base))))
    again = store.append_new(spark, accepted, path)
    assert inserted > 0 and again.count() == 0
    overlap = mj.store_overlap_audit(spark, base).count()
    assert inserted + overlap == accepted.count()
