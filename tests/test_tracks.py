"""Consecutive fixes and position jumps against a plain pandas computation (no reference SQL)."""

from __future__ import annotations

import math

import pandas as pd

from contrail.operators import curate, tracks


def _haversine(lat1, lon1, lat2, lon2):
    r = math.pi / 180
    a = math.sin((lat2 - lat1) * r / 2) ** 2 + math.cos(lat1 * r) * math.cos(lat2 * r) * math.sin((lon2 - lon1) * r / 2) ** 2
    return 2 * tracks.EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(a)))


def _pairs(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["icao24", "observed_at", "longitude", "latitude"], kind="mergesort")
    prev = pdf.groupby("icao24")[["observed_at", "longitude", "latitude"]].shift(1)
    pdf = pdf.assign(p_t=prev["observed_at"], p_lon=prev["longitude"], p_lat=prev["latitude"])
    return pdf[pdf["p_t"].notna()]


def test_consecutive_fixes_and_jumps_match_pandas(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/state_events.parquet")
    clean = curate.positions_clean(raw).select("icao24", "observed_at", "longitude", "latitude")
    pdf = clean.toPandas()
    pairs = _pairs(pdf)
    got_pairs = tracks.consecutive_fixes(clean, bucket_seconds=600)
    assert got_pairs.count() == len(pairs) == len(pdf) - pdf["icao24"].nunique()

    want = set()
    for r in pairs.itertuples():
        km = _haversine(r.p_lat, r.p_lon, r.latitude, r.longitude)
        secs = (r.observed_at - r.p_t).total_seconds()
        if (secs > 0 and km / (secs / 3600) > tracks.DEFAULT_MAX_SPEED_KMH) or (secs == 0 and km > 0):
            want.add((r.icao24, r.observed_at.to_pydatetime(), r.p_t.to_pydatetime(), r.longitude, r.latitude))
    got = {
        (r["icao24"], r["observed_at"], r["previous_observed_at"], r["longitude"], r["latitude"])
        for r in tracks.position_jumps(clean, bucket_seconds=600).collect()
    }
    assert got == want and len(want) > 0


def test_bucket_size_does_not_change_pairs(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/state_events.parquet")
    clean = curate.positions_clean(raw)
    a = tracks.consecutive_fixes(clean, bucket_seconds=30).collect()
    b = tracks.consecutive_fixes(clean, bucket_seconds=86400 * 30).collect()
    assert sorted(a, key=repr) == sorted(b, key=repr)
