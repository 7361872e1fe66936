"""Flights, crowded cells and nearest aircraft, against plain Python over the same rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np
import plain_curation
import pytest
from pyspark.sql import functions as F

from contrail.functions import contract as C
from contrail.operators import airspace, tracks
from contrail.plans import batch
from contrail.sources import snapshots

GAP = timedelta(hours=2)


def plain_flights(rows: list[dict]) -> set[tuple]:
    """Walk through each aircraft's instants in order."""
    instants = defaultdict(list)
    for r in rows:
        instants[r["icao24"], r["observed_at"]].append(r)
    by_aircraft = defaultdict(list)
    for (icao24, at), same in sorted(instants.items(), key=lambda x: x[0]):
        by_aircraft[icao24].append((at, any(r["on_ground"] for r in same), len(same), max(r["baro_altitude_m"] for r in same)))
    found = set()
    for icao24, own in by_aircraft.items():
        i = 0
        while i < len(own):
            j = i
            while not own[i][1] and j + 1 < len(own) and not own[j + 1][1] and own[j + 1][0] - own[j][0] <= GAP:
                j += 1
            if not own[i][1]:
                took_off = i > 0 and own[i - 1][1] and own[i][0] - own[i - 1][0] <= GAP
                landed = j + 1 < len(own) and own[j + 1][1] and own[j + 1][0] - own[j][0] <= GAP
                found.add((icao24, own[i][0], own[j][0], sum(x[2] for x in own[i : j + 1]), max(x[3] for x in own[i : j + 1]), took_off, landed))
            i = j + 1
    return found


def utc(row) -> tuple:
    return tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in row)


def test_flights_of_all_events(spark, sf0001):
    got = [utc(r) for r in batch.aircraft_flights(spark, sf0001).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_flights(plain_curation.split(sf0001)[0])


@pytest.mark.parametrize("seed", range(3))
def test_flights_across_many_buckets(spark, seed):
    """Made-up positions: dense and sparse times, exact gaps, both states at one instant, long flights and stays."""
    pick, start = random.Random(seed), datetime(2026, 3, 2, tzinfo=UTC)
    rows, at, ground = [], start, None
    for _ in range(400):
        at += pick.choice([timedelta(), timedelta(minutes=1), timedelta(minutes=50), GAP, GAP + timedelta(microseconds=1), timedelta(hours=5)])
        ground = pick.choice([ground, ground, ground, True, False, None])
        rows.append({"icao24": pick.choice("aab"), "observed_at": at, "on_ground": ground, "baro_altitude_m": float(pick.randrange(9))})
    clean = spark.createDataFrame([tuple(r.values()) for r in rows], "icao24 string, observed_at timestamp, on_ground boolean, baro_altitude_m double")
    assert sorted(utc(r) for r in tracks.flights(clean.repartition(5)).collect()) == sorted(plain_flights(rows))


def test_density_of_all_events(spark, sf0001):
    flying = [r for r in plain_curation.split(sf0001)[0] if not r["on_ground"]]
    cells, hours = defaultdict(list), defaultdict(set)
    for r in flying:
        longitude, latitude = math.floor(r["longitude"]), math.floor(r["latitude"])
        cell = (-180 if longitude == 180 else longitude, min(latitude, 89))
        cells[cell].append(r["icao24"])
        hours[cell, r["observed_at"].replace(minute=0, second=0, microsecond=0)].add(r["icao24"])
    want = set()
    for cell, ids in cells.items():
        n, hour = max((len(own), -hour.timestamp()) for (c, hour), own in hours.items() if c == cell)
        want.add((*cell, len(ids), len(set(ids)), datetime.fromtimestamp(-hour, UTC), n))
    got = [utc(r) for r in batch.airspace_density(spark, sf0001).collect()]
    assert len(got) == len(want) and set(got) == want


def plain_nearest(rows: list[tuple]) -> dict[tuple, tuple]:
    """Compare all pairs of positions of each response with the haversine formula."""

    def km(a, b):
        (x, y), (u, v) = ((math.radians(p), math.radians(q)) for p, q in (a, b))
        h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    by_response = defaultdict(list)
    for snapshot, *position in rows:
        by_response[snapshot].append(position)
    found = {}
    for snapshot, own in by_response.items():
        for icao24 in {p[0] for p in own}:
            others = [(round(km(p[1:], q[1:]), 7), q[0]) for p in own if p[0] == icao24 for q in own if q[0] != icao24]
            found[snapshot, icao24] = (min(others)[1], min(others)[0]) if others else (None, None)
    return found


def assert_nearest(got: list, want: dict[tuple, tuple]) -> None:
    assert len(got) == len(want)
    for snapshot, icao24, nearest, distance in got:
        who, km = want[snapshot, icao24]
        assert nearest == who and (km is None and distance is None or abs(distance - km) <= 0.0051)


def test_nearest_traffic_of_all_responses(spark, sf0001):
    vectors = snapshots.explode_snapshots_typed(spark.read.parquet(f"{sf0001}/state_snapshots.parquet").limit(60))
    events = snapshots.normalize_state_vectors(vectors, carry=("snapshot_id",)).cache()
    rows = [r.asDict() for r in events.collect()]
    flying = [(r["snapshot_id"], r["icao24"].strip(" ").lower(), r["longitude"], r["latitude"]) for r in rows if not r["on_ground"] and not plain_curation.reasons(r)]
    assert len(flying) > 100
    assert_nearest(airspace.nearest_traffic(events).collect(), plain_nearest(flying))


def test_nearest_traffic_at_the_edges_of_the_map(spark):
    """Made-up positions around both poles and the 180th meridian, in crowds and alone."""
    pick, rows = random.Random(4), []
    for snapshot in range(6):
        for i in range(1 + snapshot * 25):
            place = pick.choice([(pick.choice([-180.0, 180.0, 179.99, -179.99]), pick.uniform(-1, 1)), (pick.uniform(-180, 180), pick.choice([90.0, -90.0, 89.99, -89.9])), (10.0, 50.0), (pick.uniform(-180, 180), pick.uniform(-90, 90))])
            rows.append((snapshot, f"a{i // 2:03}", *place))
    events = spark.createDataFrame(
        [(s, "2026-03-02T00:00:00Z", i, None, None, x, y, 1000.0, 100.0, None, None, None, None) for s, i, x, y in rows],
        "snapshot_id long, " + ", ".join(f"{n} {t.simpleString()}" for n, t in C.RAW_FIELDS),
    )
    assert_nearest(airspace.nearest_traffic(events).collect(), plain_nearest(rows))
    assert airspace.nearest_traffic(events.where(F.lit(False))).count() == 0


def test_search_in_a_crowd_finds_the_nearest():
    points = airspace.unit_vectors(*np.random.default_rng(1).normal([[8], [50]], 0.2, (2, 3000)))
    owner = np.arange(3000) // 2
    apart = np.sqrt(np.maximum(0, 2 - 2 * points @ points.T))
    apart[owner[:, None] == owner] = 9
    assert np.allclose(airspace.nearest_others(points, owner)[1], apart.min(axis=1), atol=1e-7)
    assert Counter(airspace.nearest_others(points[:2], owner[:2])[0]) == {-1: 2}
