"""Quarantine reasons, in order, on built records."""

from changeflow.functions.envelope import changes
from changeflow.operators import quarantine as qr

from .builders import change_log, envelope

T = "src.db.visits"


def test_first_failing_reason(spark):
    rows = [
        (T, 0, 1, envelope("c", {"id": 1, "name": "a", "day": 3})),
        (T, 0, 2, "{oops"),  # unreadable value, made up for the test
        (T, 0, 3, envelope("c", {"name": "a"})),
        (T, 0, 4, envelope("u", {"id": None, "name": "a"})),
        (T, 0, 5, envelope("u", {"id": "x7", "name": "a"})),
        (T, 0, 6, envelope("u", {"id": 6, "name": None})),
        (T, 0, 7, envelope("u", {"id": 7})),
        (T, 0, 8, envelope("d", None, {"id": 8})),
        (T, 0, 9, envelope("d", None, None)),
        (T, 0, 10, None),
        (T, 0, 10, None),
        (T, 0, 5, envelope("u", {"id": "x7", "name": "a"})),
    ]
    not_null = spark.createDataFrame([("visits", ["id", "name"])], "table_name string, not_null_cols array<string>")
    bad = qr.quarantined(qr.with_reason(changes(change_log(spark, rows)), not_null))
    got = {r.offset: r.reason for r in bad.collect()}
    assert got == {2: "unreadable", 3: "missing_key", 4: "null_key", 5: "wrong_type", 6: "not_null", 7: "not_null",
                   9: "missing_key"}
    assert bad.count() == 7
    texts = {r.offset: r.value_text for r in bad.collect()}
    assert texts[2] == "{oops"
