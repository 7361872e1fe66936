"""Freshness of the log, hourly feed metrics, peaks and close encounters, against plain Python over the same rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import plain_curation
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from contrail.functions import contract as C
from contrail.operators import airspace, monitoring
from contrail.plans import batch, inputs
from contrail.sources import snapshots

START = datetime(2026, 3, 2, tzinfo=UTC)
HOUR = timedelta(hours=1)


def utc(row) -> tuple:
    return tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in row)


def test_freshness_of_all_responses(spark, sf0001):
    log = defaultdict(list)
    for e in pq.read_table(f"{sf0001}/state_events.parquet").to_pylist():
        if not plain_curation.reasons(e):
            log[e["icao24"].strip(" ").lower()].append((e["landed_at"].replace(tzinfo=UTC), datetime.fromisoformat(e["observed_at"])))
    vectors = snapshots.normalize_state_vectors(
        snapshots.explode_snapshots_typed(inputs.state_snapshots(spark, sf0001)), carry=("snapshot_id", "fetched_at")
    ).select("snapshot_id", "fetched_at", "icao24").collect()
    want = set()
    for snapshot, fetched, address in map(utc, vectors):
        if icao24 := (address or "").strip(" ").lower():
            last = max((seen for landed, seen in log[icao24] if landed <= fetched), default=None)
            want.add((snapshot, icao24, last, last and (fetched - last) / timedelta(seconds=1)))
    got = [utc(r) for r in batch.log_freshness(spark, sf0001).collect()]
    assert len(got) == len(want) and set(got) == want
    assert any(r[2] for r in got)


def plain_peaks(flights: list[tuple]) -> set[tuple]:
    """Count who is in the air at every possible peak: the start of an hour or of a flight."""
    found, hour = set(), min(f[1] for f in flights).replace(minute=0, second=0, microsecond=0)
    while hour <= max(f[2] for f in flights):
        own = [f for f in flights if f[1] < hour + HOUR and f[2] >= hour]
        counts = [(sum(f[1] <= at <= f[2] for f in own), -(at - hour), at) for at in {max(f[1], hour) for f in own}]
        if own:
            found.add((hour, len({f[0] for f in own}), max(counts)[0], max(counts)[2]))
        hour += HOUR
    return found


def test_peaks_of_all_flights(spark, sf0001):
    flights = [utc(r)[:3] for r in batch.aircraft_flights(spark, sf0001).collect()]
    got = [utc(r) for r in batch.airborne_peaks(spark, sf0001).collect()]
    assert sorted(got) == sorted(plain_peaks(flights))


def test_peaks_at_the_edges_of_hours(spark):
    """Made-up flights that start, end or meet on full hours and minutes, some of a single instant."""
    pick, rows = random.Random(2), []
    for i in range(40):
        at = START
        for _ in range(4):
            at += timedelta(minutes=pick.choice([1, 20, 60, 100]))
            end = at + pick.choice([timedelta(), timedelta(minutes=1), HOUR, 3 * HOUR, timedelta(microseconds=3)])
            rows.append((f"a{i}", at, end))
            at = end
    got = airspace.peaks(spark.createDataFrame(rows, "icao24 string, first_seen_at timestamp, last_seen_at timestamp")).collect()
    assert sorted(map(utc, got)) == sorted(plain_peaks(rows))


def km(a: tuple, b: tuple) -> float:
    (x, y), (u, v) = ((math.radians(p), math.radians(q)) for p, q in (a, b))
    h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def assert_encounters(got: list, fixes: list[tuple], seconds: float = 300, far: float = 50, high: float = 600) -> None:
    """Compare all pairs of positions; fixes are (icao24, observed_at, longitude, latitude, altitude)."""
    want, fixes = {}, sorted(set(fixes), key=lambda f: f[1])
    for i, a in enumerate(fixes):
        for b in fixes[i + 1 :]:
            if (b[1] - a[1]).total_seconds() > seconds:
                break
            if a[0] != b[0] and abs(a[4] - b[4]) <= high and (apart := km(a[2:4], b[2:4])) <= far:
                key = (*sorted((a[0], b[0])), a[1].date())
                first, nearest = want.get(key, (a[1], apart))
                want[key] = min(first, a[1]), min(nearest, apart)
    assert {tuple(r[:3]): r[3].astimezone(UTC) for r in got} == {k: v[0] for k, v in want.items()} and len(got) == len(want) > 0
    assert all(abs(r[4] - want[tuple(r[:3])][1]) <= 0.0051 for r in got)


def test_encounters_of_all_events(spark, sf001):
    clean = plain_curation.split(sf001)[0]
    fixes = [tuple(r[c] for c in ("icao24", "observed_at", "longitude", "latitude", "baro_altitude_m")) for r in clean if not r["on_ground"]]
    assert_encounters(batch.close_encounters(spark, sf001).collect(), fixes)


@pytest.mark.parametrize("limits", [(300, 50, 600), (0, 500, 0), (90_000, 5, 100)])
def test_encounters_at_the_edges_of_map_and_day(spark, limits):
    """Made-up positions around midnight, the poles and the 180th meridian, some of them repeated."""
    pick, rows = random.Random(5), []
    for _ in range(300):
        at = START + timedelta(days=pick.randrange(2), seconds=pick.choice([-300, -1, 0, 0, 1, 299]))
        place = pick.choice([(pick.choice([-180.0, 180.0, 179.9, -179.9]), pick.uniform(-1, 1)), (pick.uniform(-180, 180), pick.choice([90.0, 89.9, -89.8]))])
        rows += [(f"a{pick.randrange(30):02}", at, *place, pick.choice([0.0, 600.0, 650.0]))] * pick.choice([1, 2])
    clean = spark.createDataFrame([(*r, None) for r in rows], "icao24 string, observed_at timestamp, longitude double, latitude double, baro_altitude_m double, on_ground boolean")
    assert_encounters(airspace.close_encounters(clean, *limits).collect(), rows, *limits)
    assert airspace.close_encounters(clean.where(F.lit(False))).count() == 0


def plain_metrics(events: list[dict], history: int, factor: float) -> list[tuple]:
    def middle(values):
        return sorted(values)[(len(values) - 1) // 2] if values else None

    by_hour = defaultdict(list)
    for e in events:
        by_hour[e["landed_at"].replace(minute=0, second=0, microsecond=0, tzinfo=UTC)].append(e)
    rows, hour = [], min(by_hour)
    while hour <= max(by_hour):
        own = by_hour.get(hour, [])
        bad = sum(bool(plain_curation.reasons(e)) for e in own)
        delays = [(e["landed_at"].replace(tzinfo=UTC) - datetime.fromisoformat(e["observed_at"])) / timedelta(seconds=1) for e in own if e["observed_at"]]
        row = (hour, len(own), bad, 100 * bad / len(own) if own else None, middle(delays))
        usual = [middle([r[i] for r in rows[-history:] if r[i] is not None]) for i in range(1, 5)]
        odd = {
            "delay": None not in (row[4], usual[3]) and row[4] > factor * usual[3],
            "rejections": None not in (row[3], usual[2]) and row[3] > factor * usual[2],
            "volume": usual[0] is not None and factor * row[1] < usual[0],
        }
        rows.append((*row, [name for name, unusual in odd.items() if unusual]))
        hour += HOUR
    return [tuple(r) for r in rows]


@pytest.mark.parametrize(("history", "factor"), [(24, 2.0), (3, 1.1)])
def test_feed_metrics_of_all_events(spark, sf0001, history, factor):
    got = [utc(r) for r in monitoring.feed_metrics(inputs.state_events(spark, sf0001), history, factor).orderBy("hour").collect()]
    want = plain_metrics(pq.read_table(f"{sf0001}/state_events.parquet").to_pylist(), history, factor)
    assert [(*r[:3], r[5]) for r in got] == [(*r[:3], r[5]) for r in want] and any(r[5] for r in got)
    assert [r[3:5] for r in got] == [pytest.approx(r[3:5]) for r in want]


def test_feed_metrics_of_no_events(spark):
    schema = ", ".join(f"{n} {t.simpleString()}" for n, t in C.RAW_FIELDS) + ", landed_at timestamp"
    assert monitoring.feed_metrics(spark.createDataFrame([], schema)).count() == 0
