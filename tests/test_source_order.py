"""Billing tables against a plain reading of the same log, one record after the other."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from changeflow.jobs.billing_jobs import INVOICES, RECEIPTS, replicate_across_migrations_job, replicate_to_cut_job
from changeflow.plans.source_order import replicate_to_cut
from changeflow.sources.tables import read_table

EPOCH = dt.datetime(1970, 1, 1)


def changes(spark, folder):
    """(place, topic, partition, id, op, after) of all usable records, in the order of the source's log."""
    found = {}
    for r in read_table(spark, folder, "billing_log").select("topic", "partition", "value").collect():
        try:
            record = json.loads(r["value"], parse_float=Decimal) if r["value"] is not None else None
        except ValueError:
            continue
        if not isinstance(record, dict):
            continue
        record = record["payload"] if isinstance(record.get("payload"), dict) else record
        image = record.get("before" if record.get("op") == "d" else "after")
        if isinstance(image, dict) and type(image.get("id")) is int:
            at = record["source"]
            found[(at["file"], at["pos"], at.get("row") or 0), r["topic"], image["id"]] = (r["partition"], record.get("op"), record.get("after"))
    return [(place, topic, partition, i, op, after) for (place, topic, i), (partition, op, after) in sorted(found.items())]


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_all_tables_stand_at_one_point_of_the_source(spark, folder):
    log = changes(spark, folder)
    reached = {}
    for place, topic, partition, *_ in log:
        reached[topic, partition] = place[:2]
    cut, rows = min(reached.values()), {}
    for place, topic, _, i, op, after in log:
        if place[:2] < cut:
            rows[topic, i] = None if op == "d" else (place, after)
    want = set()
    for (topic, i), row in rows.items():
        if row:
            (file, pos, _), after = row
            invoice = topic == INVOICES
            want.add((topic.split(".")[2], i, file, pos, None if invoice else after["invoice_id"], Decimal(after["total" if invoice else "amount"]),
                      Decimal(after["paid"]) if invoice else None))
    got = replicate_to_cut_job(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_images_are_read_by_the_columns_of_their_moment(spark, sf0001):
    ddl = [(json.loads(r["value"])["position"], json.loads(r["value"])["ddl"].lower()) for r in read_table(spark, sf0001, "billing_history").collect()]
    since = {what: next((p["file"], p["pos"]) for p, text in ddl if text.startswith("alter") and what in text) for what in ("issued_on", "due_on", "legacy_ref", "currency")}
    rows = {}
    for place, topic, _, i, op, after in changes(spark, sf0001):
        if topic == INVOICES:
            rows[i] = None if op == "d" else (place[:2], after)

    def moment(value, unit):
        return None if value is None else EPOCH + dt.timedelta(**{unit: value})

    got = {r["id"]: r for r in replicate_across_migrations_job(spark, sf0001).collect()}
    assert set(got) == {i for i, row in rows.items() if row}
    for i, r in got.items():
        place, after = rows[i]
        renamed = place >= since["legacy_ref"]
        assert r["issued_on"] == moment(after["issued_on"], "microseconds" if place >= since["issued_on"] else "milliseconds")
        assert r["due_on"] == moment(after["due_on"], "milliseconds" if place >= since["due_on"] else "days")
        assert (r["legacy_ref"], r["ref"]) == ((after["legacy_ref"], after.get("ref")) if renamed else (after["ref"], None))
        assert r["currency"] == (after["currency"] if place >= since["currency"] else "INR") and r["total"] == after["total"]


def test_runs_over_a_growing_log_end_as_one(spark, sf0001, tmp_folder):
    log, history = read_table(spark, sf0001, "billing_log"), read_table(spark, sf0001, "billing_history")
    half = log.agg(F.percentile_approx("offset", 0.5)).first()[0]
    topics = [INVOICES, RECEIPTS]
    replicate_to_cut(spark, log.where(F.col("offset") < half), history, topics, f"{tmp_folder}/steps")
    steps = replicate_to_cut(spark, log, history, topics, f"{tmp_folder}/steps")
    whole = replicate_to_cut(spark, log, history, topics, f"{tmp_folder}/whole")
    for topic in topics:
        assert sorted(map(str, steps[topic].collect())) == sorted(map(str, whole[topic].collect()))
