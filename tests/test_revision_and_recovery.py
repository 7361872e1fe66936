"""Revised altitude bounds, events recovered from unfinished files, and alerts that are raised once."""

from __future__ import annotations

import json
from collections import Counter

import plain_curation
import pyarrow.parquet as pq
from conftest import assert_same_rows, rows_of_spark

from contrail.functions import contract as C
from contrail.functions.rules import contract_rules
from contrail.operators.curate import positions_clean, positions_rejected
from contrail.plans import inputs, jobs
from contrail.session import new_run_dir

REVISED = (-500.0, 10_000.0)


def test_revised_bounds_move_events_both_ways_and_back(spark, sf0001):
    root, events = new_run_dir(spark, "warehouse"), inputs.state_events(spark, sf0001)
    first = jobs.build_warehouse(spark, events, root)
    moved = jobs.contract_revision_job(spark, root, new_run_dir(spark, "reports"), REVISED)

    want = Counter()
    for e in pq.read_table(f"{sf0001}/state_events.parquet").to_pylist():
        old = plain_curation.reasons(e)
        new = [r for r in old if r != "invalid_altitude"]
        if e["baro_altitude"] is None or not REVISED[0] <= e["baro_altitude"] <= REVISED[1]:
            new.append("invalid_altitude")
        want["; ".join(old) or None, "; ".join(new) or None] += 1
    assert {tuple(r)[:2]: r["events"] for r in moved.collect()} == want
    assert want[None, "invalid_altitude"] and want["invalid_altitude", None]

    revised = jobs.current_warehouse(spark, root)
    assert revised.run != first.run and revised.run.table_path(C.BRONZE_EVENTS) == first.run.table_path(C.BRONZE_EVENTS)
    rules = contract_rules(REVISED)
    assert_same_rows(rows_of_spark(revised.table(C.SILVER_CLEAN)), rows_of_spark(positions_clean(events, rules)))
    assert_same_rows(rows_of_spark(revised.table(C.SILVER_REJECTED)), rows_of_spark(positions_rejected(events, rules)))
    assert revised.table(C.GOLD_SUMMARY).first()["clean_events"] == sum(n for (_, new), n in want.items() if new is None)

    jobs.contract_revision_job(spark, root, new_run_dir(spark, "reports"), C.ALTITUDE_RANGE_M)
    back = jobs.current_warehouse(spark, root)
    for table in jobs.WAREHOUSE_TABLES[:-1]:
        assert_same_rows(rows_of_spark(back.table(table)), rows_of_spark(first.table(table)))


def plain_event(line: str) -> tuple | None:
    try:
        event = json.loads(line)
    except ValueError:
        return None
    return tuple(event.get(name) for name in C.RAW_FIELD_NAMES) if isinstance(event, dict) else None


def recovered_by_hand(rows: list[tuple]) -> set[tuple]:
    """(file_path, line_no) of the first copy of each event that only unfinished files hold."""
    held = {plain_event(line) for path, _, line in rows if path.endswith(".jsonl")}
    first = {}
    for path, number, line in sorted(rows):
        if path.endswith(".jsonl.part") and (event := plain_event(line)) and event not in held:
            first.setdefault(event, (path, number))
    return set(first.values())


def test_alerts_are_raised_once(spark, sf0001):
    folder, events = new_run_dir(spark, "feed-metrics"), inputs.state_events(spark, sf0001)
    half = events.where("landed_at < timestamp'2026-03-05 00:00:00Z'")
    for log in (half, events, events):
        metrics = jobs.feed_metrics_job(spark, log, folder)
    want = {(r["hour"], metric) for r in metrics.collect() for metric in r["alerts"]}
    alerts = [tuple(r) for r in spark.read.parquet(f"{folder}/alerts").collect()]
    assert len(alerts) == len(set(alerts)) and want <= set(alerts) and want
