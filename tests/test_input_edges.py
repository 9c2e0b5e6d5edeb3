"""Edge cases of parsed inputs: JSON bodies, instants, look-back hours and landed entry versions."""

from __future__ import annotations

from timecard.functions.instants import instant
from timecard.sources.responses import parseable, quarantine


def test_only_whole_json_bodies_are_read(spark):
    # deliberately damaged bodies, made up for this test
    bodies = ['{"items": []}', '{"items": []} more', '{"items": [', '{"a": 1, "a": 2}', '{"a": NaN}', '{"a": "' + "x" * 50000 + '"}']
    rows = spark.createDataFrame(list(enumerate(bodies)), "response_id long, body string")
    assert [r.response_id for r in rows.where(parseable()).orderBy("response_id").collect()] == [0, 3, 5]
    assert {(r.response_id, r.reason) for r in quarantine(rows).collect()} == {(i, "unparseable") for i in (1, 2, 4)}


def test_an_instant_ends_with_its_offset(spark):
    rows = spark.createDataFrame([("2024-10-01T09:00:00Z",), ("2024-10-01T09:00:00Z\n",)], "t string")
    assert [r.ok for r in rows.select(instant("t").isNotNull().alias("ok")).collect()] == [True, False]
