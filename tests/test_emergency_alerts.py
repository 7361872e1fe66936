"""Emergency alerts of a stream against plain Python over the same events."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from contrail.plans import inputs
from contrail.session import new_run_dir
from contrail.streaming import alerts

GAP = timedelta(minutes=30)


def plain_alerts(rows: list[tuple]) -> list[tuple]:
    """Walk through the reports of each aircraft and code in order; rows are (observed_at, icao24, squawk)."""
    reports, found = defaultdict(list), []
    for observed, icao24, squawk in rows:
        if observed and (icao24 or "").strip(" ") and squawk in ("7500", "7600", "7700"):
            reports[icao24.strip(" ").lower(), squawk].append(datetime.fromisoformat(observed))
    for key, times in reports.items():
        for at in sorted(times):
            if found and found[-1][:2] == key and at - found[-1][3] <= GAP:
                found[-1] = (*found[-1][:3], at, found[-1][4] + 1)
            else:
                found.append((*key, at, at, 1))
    return sorted(found)


def rows_of(df) -> list[tuple]:
    return sorted((*r[:2], r[2].astimezone(UTC), r[3].astimezone(UTC), r[4]) for r in df.collect())


def run(spark, batches: list, schema, root: str) -> list[list[tuple]]:
    """Land one file at a time and start the stream anew for each; the notices that each start added."""
    seen, added = [], []
    for batch in batches:
        batch.coalesce(1).write.mode("append").parquet(f"{root}/in")
        alerts.start_emergency_alerts(spark.readStream.schema(schema).parquet(f"{root}/in"), f"{root}/sink", f"{root}/checkpoint").awaitTermination()
        now = rows_of(alerts.read_notices(spark, f"{root}/sink"))
        fresh = list(now)
        for old in seen:
            fresh.remove(old)
        seen = now
        added.append(fresh)
    return added


@pytest.mark.parametrize("every", [2, 20])
def test_alerts_stay_right_with_late_reports(spark, monkeypatch, every):
    """Made-up reports in random order: exact gaps, repeats, padded addresses, other codes and missing values."""
    monkeypatch.setattr(alerts, "BATCHES_PER_SNAPSHOT", every)
    pick, at, rows = random.Random(7), datetime(2026, 3, 2, tzinfo=UTC), []
    for _ in range(150):
        at += pick.choice([timedelta(), timedelta(minutes=4), GAP, GAP + timedelta(microseconds=1), timedelta(hours=3)])
        rows.append((pick.choice([at.isoformat()] * 9 + [None]), pick.choice(["a1", " A1", "b2", "b2", "", None]), pick.choice(["7500", "7700", "7700", "7700", "1200", " 7700", None])))
    pick.shuffle(rows)
    schema = "observed_at string, icao24 string, squawk string"
    parts = [rows[:50], rows[50:60], [(None, "a1", "7700")], rows[60:]]
    root = new_run_dir(spark, "test-alerts")
    added = run(spark, [spark.createDataFrame(p, schema) for p in parts], schema, root)
    assert rows_of(alerts.read_alerts(spark, f"{root}/sink")) == plain_alerts(rows)
    known: list[tuple] = []
    for i, notices in enumerate(added):
        now = plain_alerts([r for part in parts[: i + 1] for r in part])
        assert notices == [a for a in now if a not in known]
        known = now


def test_a_batch_that_runs_again_changes_nothing(spark):
    """Made-up reports; their batch is committed again, as after a stop before its checkpoint."""
    schema, root = "observed_at string, icao24 string, squawk string", new_run_dir(spark, "test-alerts")
    rows = [("2026-03-02T00:00:00Z", "a1", "7700"), ("2026-03-02T00:20:00Z", "a1", "7700")]
    run(spark, [spark.createDataFrame(rows, schema)], schema, root)
    log = alerts.BatchLog(spark, f"{root}/sink", f"{root}/checkpoint")
    log.write(0, {alerts.RUNS: alerts.emergency_runs(spark.createDataFrame(rows, schema), 1_800_000_000)})
    assert rows_of(alerts.read_alerts(spark, f"{root}/sink")) == plain_alerts(rows)


def test_runs_of_all_events(spark, sf001):
    events = inputs.state_events(spark, sf001)
    rows = [tuple(r) for r in events.select("observed_at", "icao24", "squawk").collect()]
    got = alerts._as_alerts(alerts.emergency_runs(events, 1_800_000_000))
    assert rows_of(got) == plain_alerts(rows)
