"""Contract edge cases on small hand-built event rows (all values made up for the tests)."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from contrail.functions import contract as C
from contrail.operators import curate, diagnostics

BASE = {
    "observed_at": "2026-07-08T09:00:00+00:00",
    "icao24": "ac0001",
    "callsign": "TST100",
    "origin_country": "Germany",
    "longitude": 10.0,
    "latitude": 50.0,
    "baro_altitude": 1700.0,
    "velocity": 200.0,
    "true_track": 90.0,
    "vertical_rate": 0.0,
    "on_ground": False,
    "source": "sample",
}


def frame(spark, *changes):
    rows = [tuple({**BASE, **c}[n] for n in C.RAW_FIELD_NAMES) for c in changes]
    return spark.createDataFrame(rows, C.RAW_SCHEMA)


def clean_one(spark, change):
    rows = curate.positions_clean(frame(spark, change)).collect()
    return rows[0] if rows else None


def reason(spark, change):
    rows = curate.positions_rejected(frame(spark, change)).collect()
    return rows[0]["rejection_reason"] if rows else None


def test_base_row_is_clean(spark):
    r = clean_one(spark, {})
    assert r["speed_kmh"] == 720.0
    assert r["altitude_band"] == "low"
    assert r["observed_at"] == datetime(2026, 7, 8, 9, 0)


@pytest.mark.parametrize("icao", [" AC0001 ", "AC0001", "ac0001  "])
def test_address_is_trimmed_and_lower_cased(spark, icao):
    assert clean_one(spark, {"icao24": icao})["icao24"] == "ac0001"


def test_tab_led_address_keeps_its_tab(spark):
    assert clean_one(spark, {"icao24": "\tac0001"})["icao24"] == "\tac0001"


@pytest.mark.parametrize("icao", [None, "", "   "])
def test_missing_address(spark, icao):
    assert reason(spark, {"icao24": icao}) == "missing_icao24"


def test_blank_callsign_becomes_null(spark):
    assert clean_one(spark, {"callsign": "    "})["callsign"] is None


@pytest.mark.parametrize(
    "change",
    [
        {"longitude": 180.0},
        {"longitude": -180.0},
        {"latitude": 90.0},
        {"latitude": -90.0},
        {"velocity": 0.0},
        {"baro_altitude": 0.0},
        {"baro_altitude": 20000.0},
    ],
)
def test_bounds_are_inclusive(spark, change):
    assert clean_one(spark, change) is not None


def test_top_velocity_rounds_to_1400(spark):
    assert clean_one(spark, {"velocity": 388.89})["speed_kmh"] == 1400.0


@pytest.mark.parametrize(
    "change,label",
    [
        ({"latitude": 90.01}, "invalid_latitude"),
        ({"velocity": 388.9}, "invalid_velocity"),
        ({"on_ground": True, "baro_altitude": None}, "invalid_altitude"),
        ({"on_ground": True, "baro_altitude": -5.0}, "invalid_altitude"),
        ({"observed_at": None}, "missing_observed_at"),
    ],
)
def test_single_rule_failures(spark, change, label):
    assert reason(spark, change) == label


@pytest.mark.parametrize(
    "alt,band", [(2999.9, "low"), (3000.0, "medium"), (8999.9, "medium"), (9000.0, "cruise")]
)
def test_band_edges(spark, alt, band):
    assert clean_one(spark, {"baro_altitude": alt})["altitude_band"] == band


def test_all_checked_fields_null_name_every_rule_in_order(spark):
    change = {k: None for k in ("observed_at", "icao24", "longitude", "latitude", "velocity", "baro_altitude")}
    assert reason(spark, change) == "; ".join(C.RULE_LABELS)


def test_added_field_is_kept_in_quarantine_only(spark):
    df = frame(spark, {}, {"longitude": 500.0}).withColumn("event_id", F.lit(7))
    assert "event_id" in curate.positions_rejected(df).columns
    assert "event_id" not in curate.positions_clean(df).columns


def test_unparseable_time_fails_the_build(spark):
    with pytest.raises(Exception, match="not a time"):
        curate.positions_clean(frame(spark, {"observed_at": "not-a-time"})).collect()


def test_label_counts_keep_zero_rows_and_count_each_label(spark):
    raw = frame(spark, {"longitude": 500.0, "latitude": 95.0}, {"longitude": 500.0})
    got = {r["label"]: r["rejected_events"] for r in diagnostics.rejection_label_counts(curate.positions_rejected(raw)).collect()}
    assert got == {
        "missing_observed_at": 0,
        "missing_icao24": 0,
        "invalid_longitude": 2,
        "invalid_latitude": 1,
        "invalid_velocity": 0,
        "invalid_altitude": 0,
    }


def test_breakdown_counts_labels(spark):
    raw = frame(spark, {"longitude": 500.0, "latitude": 95.0})
    row = diagnostics.rejection_reason_breakdown(curate.positions_rejected(raw)).collect()[0]
    assert row["rejection_reason"] == "invalid_longitude; invalid_latitude" and row["labels"] == 2


def test_id_variants_merge_case_and_padding(spark):
    raw = frame(spark, {"icao24": "ac0001"}, {"icao24": "AC0001 "}, {"icao24": "ac0002"})
    rows = diagnostics.aircraft_id_variants(raw).collect()
    assert [(r["icao24"], r["spellings"], r["events"]) for r in rows] == [("ac0001", 2, 2)]


def test_duplicate_events_compare_null_equal(spark):
    raw = frame(spark, {"callsign": None}, {"callsign": None}, {}).withColumn("landed_file", F.lit("a.jsonl"))
    rows = diagnostics.duplicate_events(raw).collect()
    assert len(rows) == 1 and rows[0]["copies"] == 2 and rows[0]["files"] == 1


def test_clean_and_rejected_partition_the_input(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/state_events.parquet")
    n, c, r = raw.count(), curate.positions_clean(raw).count(), curate.positions_rejected(raw).count()
    assert n == c + r


def test_instant_parsing_honours_offsets(spark):
    df = frame(spark, {"observed_at": "2026-03-01T19:15:25-05:00"}, {"observed_at": "2026-03-02T00:15:25.5Z"})
    got = [r["observed_at"].replace(tzinfo=UTC) for r in curate.positions_clean(df).collect()]
    assert got == [datetime(2026, 3, 2, 0, 15, 25, tzinfo=UTC), datetime(2026, 3, 2, 0, 15, 25, 500000, tzinfo=UTC)]
