"""Broken rules, acceptance per file and landing delays, against plain Python over the same events."""

from __future__ import annotations

from collections import defaultdict
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from conftest import _norm, assert_same_rows, rows_of_spark
from plain_curation import cents, reasons

from contrail.plans import batch

DAY = 24 * 3600
DELAYS = [("before_observation", 0), ("under_1m", 60), ("1m_to_5m", 300), ("5m_to_1h", 3600), ("1h_to_6h", DAY / 4), ("6h_to_24h", DAY), ("24h_to_48h", 2 * DAY)]


@pytest.fixture(scope="module")
def events(sf001) -> list[dict]:
    return pq.read_table(f"{sf001}/state_events.parquet").to_pylist()


@pytest.mark.parametrize(
    ("query", "label"),
    [
        (batch.rule_observed_at, "missing_observed_at"), (batch.rule_icao24, "missing_icao24"), (batch.rule_longitude, "invalid_longitude"),
        (batch.rule_latitude, "invalid_latitude"), (batch.rule_velocity, "invalid_velocity"), (batch.rule_altitude, "invalid_altitude"),
    ],
)
def test_events_that_break_a_rule(spark, sf001, events, query, label):
    want = [tuple(_norm(v) for v in e.values()) for e in events if label in reasons(e)]
    assert want
    assert_same_rows(rows_of_spark(query(spark, sf001)), want)


def test_acceptance_by_landed_file(spark, sf001, events):
    files = defaultdict(list)
    for e in events:
        files[e["landed_file"]].append(not reasons(e))
    want = [(name, len(ok), sum(ok), len(ok) - sum(ok), cents(100 * sum(ok) / len(ok))) for name, ok in files.items()]
    assert_same_rows(rows_of_spark(batch.acceptance_by_landed_file(spark, sf001)), want)


@pytest.mark.parametrize("by_source", [False, True])
def test_landing_delays(spark, sf001, events, by_source):
    groups = defaultdict(list)
    for e in events:
        if e["observed_at"] is not None:
            landed = e["landed_at"] if e["landed_at"].tzinfo else e["landed_at"].replace(tzinfo=UTC)
            delay = (landed - datetime.fromisoformat(e["observed_at"])).total_seconds()
            bucket = next((name for name, top in DELAYS if delay < top), "over_48h")
            groups[(*([e["source"]] if by_source else []), bucket)].append((delay, not reasons(e)))
    want = {key: (len(own), sum(ok for _, ok in own), max(own)[0] / 3600) for key, own in groups.items()}
    query = batch.landing_delay_by_source if by_source else batch.late_landing_profile
    got = {tuple(r)[:-3]: tuple(r)[-3:] for r in query(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == pytest.approx(row, abs=0.0051)
