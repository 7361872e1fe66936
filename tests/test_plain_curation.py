"""Curation, marts and gates against plain Python over the same events."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from conftest import _norm, assert_same_rows, rows_of_spark
from contrail.plans import batch
from plain_curation import cents, split


@pytest.fixture(scope="module")
def parts(sf001):
    return split(sf001)


def _rows(dicts):
    return [tuple(_norm(v) for v in d.values()) for d in dicts]


def _groups(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[r[key]].append(r)
    return out


def _mean(rows, key):
    return cents(sum(r[key] for r in rows) / len(rows))


def _close(got, want):
    """Equal but for the last cent of a mean, which depends on the order of summing."""
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == pytest.approx(row, abs=0.0101), key


def test_clean_and_quarantined_rows(spark, sf001, parts):
    clean, rejected = parts
    assert_same_rows(rows_of_spark(batch.positions_clean(spark, sf001)), _rows(clean))
    assert_same_rows(rows_of_spark(batch.positions_rejected(spark, sf001)), _rows(rejected))
    assert_same_rows(rows_of_spark(batch.staging_view(spark, sf001)), _rows(clean))


def test_country_mart(spark, sf001, parts):
    want = {
        c: [len({r["icao24"] for r in g}), len(g), _mean(g, "baro_altitude_m"), _mean(g, "speed_kmh"), sum(not r["on_ground"] for r in g)]
        for c, g in _groups(parts[0], "origin_country").items()
    }
    rows = batch.country_airspace_sorted(spark, sf001).collect()
    _close({r[0]: list(r)[1:6] for r in rows}, want)
    order = [(-r["aircraft_count"], -r["position_events"]) for r in rows]
    assert order == sorted(order)


def test_altitude_mart(spark, sf001, parts):
    want = {b: [len(g), len({r["icao24"] for r in g}), _mean(g, "speed_kmh")] for b, g in _groups(parts[0], "altitude_band").items()}
    rows = batch.altitude_distribution_sorted(spark, sf001).collect()
    _close({r[0]: list(r)[1:] for r in rows}, want)
    assert [r["position_events"] for r in rows] == sorted((r["position_events"] for r in rows), reverse=True)


def test_latest_state(spark, sf001, parts):
    newest = {a: max(r["observed_at"] for r in g) for a, g in _groups(parts[0], "icao24").items()}
    rows = rows_of_spark(batch.latest_state(spark, sf001))
    assert {r[1]: r[0] for r in rows} == {a: _norm(t) for a, t in newest.items()}
    assert len(rows) == len(newest) and set(rows) <= set(_rows(parts[0]))


def test_stale_aircraft(spark, sf001, parts):
    newest = {a: max(r["observed_at"] for r in g) for a, g in _groups(parts[0], "icao24").items()}
    end = max(newest.values())
    want = {a for a, t in newest.items() if (end - t).total_seconds() > 3600}
    assert {r["icao24"] for r in batch.stale_aircraft(spark, sf001).collect()} == want


def test_daily_tracks(spark, sf001, parts):
    def km(a, b):
        (lon1, lat1), (lon2, lat2) = (map(math.radians, p) for p in (a, b))
        h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    days = defaultdict(list)
    for r in parts[0]:
        days[r["icao24"], r["observed_at"].date()].append((r["observed_at"], r["longitude"], r["latitude"]))
    got = {(r["icao24"], r["day"]): r for r in batch.aircraft_daily_tracks(spark, sf001).collect()}
    assert got.keys() == days.keys()
    for key, fixes in days.items():
        fixes.sort()
        r = got[key]
        assert r["fixes"] == len(fixes) and (r["first_longitude"], r["first_latitude"]) == fixes[0][1:]
        assert (r["last_longitude"], r["last_latitude"]) == fixes[-1][1:]
        flown = sum(km(a[1:], b[1:]) for a, b in zip(fixes, fixes[1:], strict=False))
        assert r["distance_km"] == pytest.approx(flown, abs=0.011)


def test_gates_pass_on_a_fresh_build(spark, sf001):
    assert {(r["status"], r["failed_rows"]) for r in batch.quality_gates(spark, sf001).collect()} == {("PASS", 0)}
