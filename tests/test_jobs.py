"""Retraining, publishing, backtests and the stream's candidates on small tables with known answers.

The meetings and projects are made up: each title is always logged on one project.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import entries_frame, entry, event, events_frame, projects_frame
from timecard.learning import classifier as C
from timecard.plans import jobs, learning
from timecard.sources import registry as REG

UTC = dt.timezone.utc
PROJECTS = {"Planning": 1, "Review": 2, "Support": 3}
FIRST_DAY = dt.datetime(2024, 9, 2, 9, tzinfo=UTC)


@pytest.fixture(scope="module")
def tables(spark):
    """Three meetings a day for six weeks, all logged."""
    events, entries = [], []
    for day in range(42):
        for n, (title, pid) in enumerate(PROJECTS.items()):
            start = FIRST_DAY + dt.timedelta(days=day, hours=n)
            text = start.strftime("%Y-%m-%dT%H:%M:%SZ")
            end = (start + dt.timedelta(minutes=30)).strftime("%Y-%m-%dT%H:%M:%SZ")
            events.append(event(f"{day}-{n}", text, end, title, description=f"{title} {day % 5}"))
            entries.append(entry(day * 10 + n, text, title, pid))
    projects = projects_frame(spark, [(pid, name) for name, pid in PROJECTS.items()])
    return events_frame(spark, events), entries_frame(spark, entries), projects


def test_retraining_publishes_once(spark, tables, scratch):
    as_of = FIRST_DAY + dt.timedelta(days=42)
    runs = [jobs.retrain_frame(spark, *tables, f"{scratch}/registry", scratch, as_of=as_of).first() for _ in range(2)]
    assert runs[0] == runs[1]
    assert (runs[0].n_train, runs[0].n_test, runs[0].test_accuracy) == (25 * 3, 3, 1.0)  # 26 days lie within 640 hours
    registry = REG.read_registry(spark, f"{scratch}/registry")
    assert registry.count() == 1 and spark.read.parquet(f"{scratch}/cross_validation/*").count() == 4
    later = jobs.retrain_frame(spark, *tables, f"{scratch}/registry", scratch, as_of=as_of - dt.timedelta(days=7)).first()
    registry = REG.read_registry(spark, f"{scratch}/registry")
    assert registry.count() == 2 and REG.latest_model_row(registry)["version"] == later.version
    assert later.date > runs[0].date  # dates never go back
    pending = spark.createDataFrame([(5, str(n), *[title] * 12, 0, 9) for n, title in enumerate(PROJECTS)], ", ".join(
        ["owner_id long", "event_id string", *(f"{c} string" for c in C.STRING_FEATURES), "attendee_cnt int", "start_hour int"]))
    scored = jobs.score(spark, pending, registry, scratch).collect()
    assert sorted((r.event_id, r.label) for r in scored) == [(str(n), title) for n, title in enumerate(PROJECTS)]


def test_first_choice_of_inputs_is_the_usual_one(spark, small_dir):
    found = learning.compare_model_inputs(spark, small_dir, texts=("text",), numeric=(False, True)).collect()
    usual = learning.cross_validate(spark, small_dir).where("fold = -1").first()
    assert [r.numeric for r in found] == [False, True]
    assert tuple(found[0])[3:] == tuple(usual)[2:] and found[0].n_rows == usual.n_rows
