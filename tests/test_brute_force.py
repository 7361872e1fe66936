"""Queries without reference SQL, checked against plain-Python brute force or their error bounds."""

from __future__ import annotations

import json
from datetime import UTC

import pytest

from conftest import duck
from contrail.plans import batch
from plain_curation import split


def _python_vectors(con):
    out = {}
    for sid, fetched, payload in con.execute("SELECT snapshot_id, fetched_at, payload FROM state_snapshots").fetchall():
        doc = json.loads(payload, parse_float=str, parse_int=str)
        for i, vec in enumerate((doc.get("states") if isinstance(doc, dict) else None) or []):
            out[(sid, i)] = (fetched, vec)
    return out


def _text(v):
    return None if v is None else {True: "true", False: "false"}.get(v, v) if isinstance(v, bool) else v


def test_snapshot_explode_keeps_element_text(spark, sf001):
    want = {k: [_text(x) for x in vec] for k, (_, vec) in _python_vectors(duck(sf001)).items()}
    got = {(r["snapshot_id"], r["position"]): list(r["state"]) for r in batch.snapshot_explode(spark, sf001).collect()}
    assert got == want


def test_state_vector_normalize_matches_python(spark, sf001):
    def at(vec, i):
        return vec[i] if i < len(vec) else None

    def num(x):
        return None if x is None else float(x)

    want = []
    for fetched, vec in _python_vectors(duck(sf001)).values():
        cs = at(vec, 1)
        want.append(
            (
                fetched.astimezone(UTC).isoformat(),
                at(vec, 0),
                None if cs in (None, "") else cs.strip(),
                at(vec, 2),
                *[num(at(vec, i)) for i in (5, 6, 7, 9, 10, 11)],
                at(vec, 8),
                "api_live",
            )
        )
    got = [tuple(r) for r in batch.state_vector_normalize(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_run_summary_counts(spark, sf001):
    row = batch.run_summary(spark, sf001).collect()[0]
    clean, rejected = split(sf001)
    c, raw = len(clean), len(clean) + len(rejected)
    a, b = (len({r[k] for r in clean}) for k in ("icao24", "altitude_band"))
    k = len({r["origin_country"] for r in clean} - {None})
    assert (row["raw_events"], row["clean_events"], row["rejected_events"]) == (raw, c, raw - c)
    assert (row["distinct_aircraft"], row["countries"], row["altitude_bands"]) == (a, k, b)
    assert abs(row["acceptance_rate_pct"] - 100.0 * c / raw) <= 0.005 + 1e-9
    assert row["completed_at"] is not None


def _within(estimate, exact):
    return estimate == exact if exact < 100 else abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize(
    "approx,exact,key",
    [
        (batch.country_airspace_approx, batch.country_airspace, "origin_country"),
        (batch.altitude_distribution_approx, batch.altitude_distribution, "altitude_band"),
    ],
)
def test_estimated_marts_are_within_bounds(spark, sf001, approx, exact, key):
    est = {r[key]: r for r in approx(spark, sf001).collect()}
    ex = {r[key]: r for r in exact(spark, sf001).collect()}
    assert est.keys() == ex.keys()
    for k, r in ex.items():
        assert _within(est[k]["aircraft_count"], r["aircraft_count"])
        assert est[k]["position_events"] == r["position_events"]


def test_estimated_summary_is_within_bounds(spark, sf001):
    est = batch.run_summary_approx(spark, sf001).collect()[0]
    ex = batch.run_summary(spark, sf001).collect()[0]
    for c in ("distinct_aircraft", "countries", "altitude_bands"):
        assert _within(est[c], ex[c])
    assert est["clean_events"] == ex["clean_events"]


def test_topic_encode_carries_every_field(spark, sf001):
    events = spark.read.parquet(f"{sf001}/state_events.parquet")
    fields = events.columns[:12]
    want = [
        ("invalid-aircraft" if r["icao24"] in (None, "") else r["icao24"], tuple(r[f] for f in fields))
        for r in events.collect()
    ]
    got = [
        (bytes(r["key"]).decode(), tuple(json.loads(bytes(r["value"]).decode())[f] for f in fields))
        for r in batch.topic_encode(spark, sf001).collect()
    ]
    assert sorted(got, key=repr) == sorted(want, key=repr)
