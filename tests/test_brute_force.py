"""Brute-force checks in plain Python over the raw log rows (exact JSON numbers)."""

import datetime as dt
import json
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from changeflow.jobs import log_jobs


def _envelopes(folder):
    t = pq.read_table(os.path.join(folder, "change_log.parquet")).to_pylist()
    out = {}
    for r in t:
        topic = r["topic"]
        parts = topic.split(".")
        if len(parts) != 3 or parts[0] != "haul" or parts[1] != "freight_core":
            continue
        pos = (topic, r["partition"], r["offset"])
        env = None
        if r["value"] is not None:
            try:
                v = json.loads(r["value"].decode("utf-8"), parse_float=Decimal)
            except ValueError:
                v = None
            if isinstance(v, dict):
                env = v["payload"] if isinstance(v.get("payload"), dict) else v
        out[pos] = env
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_extract_after_matches_python(spark, which, request):
    folder = request.getfixturevalue(which)
    expected = {}
    for pos, env in _envelopes(folder).items():
        op = env.get("op") if env is not None else None
        after = env.get("after") if env is not None else None
        keep = env is not None and op != "d" and isinstance(after, dict)
        expected[pos] = (op if isinstance(op, str) or op is None else str(op), after if keep else None)
    got = {}
    for r in log_jobs.extract_after_job(spark, folder).collect():
        after = json.loads(r.after_json, parse_float=Decimal) if r.after_json is not None else None
        got[(r.topic, r.partition, r.offset)] = (r.op, after)
    assert got.keys() == expected.keys()
    for pos, (op, after) in expected.items():
        assert got[pos][0] == op, pos
        assert got[pos][1] == after, pos


def _readable(folder, table=None):
    """(topic, partition, offset, ts, env) of readable domain records, one per position."""
    t = pq.read_table(os.path.join(folder, "change_log.parquet")).to_pylist()
    out = {}
    for r in t:
        parts = r["topic"].split(".")
        if len(parts) != 3 or parts[:2] != ["haul", "freight_core"] or r["value"] is None:
            continue
        if table is not None and parts[2] != table:
            continue
        try:
            v = json.loads(r["value"].decode("utf-8"), parse_float=Decimal)
        except ValueError:
            continue
        if not isinstance(v, dict):
            continue
        env = v["payload"] if isinstance(v.get("payload"), dict) else v
        out[(r["topic"], r["partition"], r["offset"])] = (r["timestamp"], env)
    return out


def _is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def _decodes(base, text):
    t = text.strip()
    if base == "date":
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
            return False
        try:
            dt.date.fromisoformat(t)
            return True
        except ValueError:
            return False
    iso = re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})", t)
    if iso:
        try:
            dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
            return True
        except ValueError:
            return False
    if base == "datetime" and re.fullmatch(r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}", t):
        try:
            dt.datetime.strptime(t, "%m/%d/%Y %H:%M:%S")
            return True
        except ValueError:
            return False
    return False


def test_stream_to_json_matches_batch_images(spark, sf001):
    from changeflow.jobs import stream_jobs
    got = {}
    for r in stream_jobs.stream_to_json_job(spark, sf001).collect():
        got[(r.topic, r.partition, r.offset)] = (r.op, json.loads(r.after_json, parse_float=Decimal))
    want = {}
    for pos, env in _envelopes(sf001).items():
        if env is not None and isinstance(env.get("after"), dict):
            want[pos] = (env.get("op"), env["after"])
    assert got == want
