"""Jobs end to end on small raw logs written by the tests (all events made up)."""

from __future__ import annotations

import json
import os
from datetime import UTC, datetime

import pytest

from contrail.functions import contract as C
from contrail.plans import cli, jobs, tables
from contrail.session import new_run_dir


def _event(icao, lon=10.0, t="2026-07-08T09:00:00+00:00"):
    return {
        "observed_at": t, "icao24": icao, "callsign": "TST1 ", "origin_country": "Germany", "longitude": lon,
        "latitude": 50.0, "baro_altitude": 1700.0, "velocity": 200.0, "true_track": 90.0, "vertical_rate": 0.0,
        "on_ground": False, "source": "sample",
    }


def _write(folder, name, events):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        for e in events:
            f.write(json.dumps(e) + "\n")


def test_command_line_exit_status(spark):
    good, bad = new_run_dir(spark, "test-log"), new_run_dir(spark, "test-log")
    _write(good, "a.jsonl", [_event("ab0001")])
    _write(bad, "a.jsonl", [_event("ab0001", lon=500.0)])

    def release(log):
        return cli.main(
            ["release", "--raw-log", log, "--warehouse", new_run_dir(spark, "test-wh"),
             "--reports", new_run_dir(spark, "test-rep"), "--exports", new_run_dir(spark, "test-exp")]
        )

    assert release(good) == 0
    assert release(bad) == 1


def test_stored_tables_hold_what_is_returned(spark, sf0001):
    for build, name in [
        (tables.raw_events, C.BRONZE_EVENTS), (tables.positions_clean, C.SILVER_CLEAN),
        (tables.positions_rejected, C.SILVER_REJECTED), (tables.country_airspace, C.GOLD_COUNTRY),
        (tables.altitude_distribution, C.GOLD_ALTITUDE), (tables.latest_state, C.GOLD_LATEST),
        (tables.run_summary, C.GOLD_SUMMARY),
    ]:
        written = build(spark, sf0001)
        assert written.count() > 0
        assert all("/".join(name) in file for file in written.inputFiles())


def test_resumed_group_records_its_positions_after_landing(spark):
    records = spark.createDataFrame(
        [("t", p, o, b"k", b"v") for p in (0, 1) for o in range(5)],
        "topic string, partition int, offset long, key binary, value binary",
    )
    commits = spark.createDataFrame(
        [("g", "t", 0, 3, datetime(2026, 3, 2, tzinfo=UTC))],
        "group_id string, topic string, partition int, committed_offset long, committed_at timestamp",
    )
    run = new_run_dir(spark, "test-resume")
    assert jobs.resume_group(spark, records, commits, "g", f"{run}/1", f"{run}/positions").count() == 7
    positions = spark.read.parquet(f"{run}/positions")
    assert {(r["partition"], r["committed_offset"]) for r in positions.collect()} == {(0, 5), (1, 5)}
    assert jobs.resume_group(spark, records, positions, "g", f"{run}/2", f"{run}/more").count() == 0


def test_decoding_sets_bad_records_aside(spark):
    # Made-up records, one of them cut off.
    records = spark.createDataFrame(
        [("t", 0, 1, b"k", b'{"icao24": "a"}'), ("t", 0, 2, b"k", b'{"icao')],
        "topic string, partition int, offset long, key binary, value binary",
    )
    aside = new_run_dir(spark, "test-undecodable")
    assert jobs.decode_topic(spark, records, aside).count() == 1
    assert [(r["partition"], r["offset"]) for r in spark.read.parquet(aside).collect()] == [(0, 2)]


def test_command_line_build_then_check(spark):
    log, warehouse = new_run_dir(spark, "test-log"), new_run_dir(spark, "test-wh")
    _write(log, "a.jsonl", [_event("ab0001"), _event("ab0002", lon=500.0)])
    assert cli.main(["build", "--raw-log", log, "--warehouse", warehouse, "--exports", new_run_dir(spark, "test-exp")]) == 0
    reports = new_run_dir(spark, "test-rep")
    assert cli.main(["check", "--warehouse", warehouse, "--reports", reports]) == 0
    assert spark.read.json(f"{reports}/data_quality_report").collect()[0]["status"] == "PASS"


def test_registered_tables_follow_the_latest_run(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/state_events.parquet")
    root = new_run_dir(spark, "test-wh")
    first = jobs.build_warehouse(spark, raw, root, register=True)
    assert spark.table("silver.aircraft_positions_clean").count() == first.table(C.SILVER_CLEAN).count()
    jobs.build_warehouse(spark, raw.where("longitude > 1000"), root, register=True)
    assert spark.table("silver.aircraft_positions_clean").count() == 0
    assert spark.table("gold.pipeline_run_summary").collect()[0]["clean_events"] == 0
    assert first.table(C.SILVER_CLEAN).count() > 0
    narrower = raw.select(*[n for n, _ in C.RAW_FIELDS])
    jobs.build_warehouse(spark, narrower, root, register=True)
    assert spark.table("bronze.aircraft_state_events").columns == narrower.columns
