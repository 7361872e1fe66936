"""Laws that tie the results together, checked on the regular and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.functions import contract as C
from contrail.plans import batch


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _one(df):
    return df.collect()[0]


def test_mart_laws(spark, folder):
    clean_rows = batch.positions_clean(spark, folder).count()
    country = batch.country_airspace(spark, folder)
    totals = _one(country.agg(F.sum("position_events").alias("n")))
    assert totals["n"] == clean_rows
    assert country.where((F.col("airborne_events") > F.col("position_events")) | (F.col("aircraft_count") > F.col("position_events"))).count() == 0
    assert _one(batch.altitude_distribution(spark, folder).agg(F.sum("position_events").alias("n")))["n"] == clean_rows
    summary = _one(batch.run_summary(spark, folder))
    assert summary["raw_events"] == summary["clean_events"] + summary["rejected_events"]
    assert summary["altitude_bands"] <= 4
    assert batch.latest_state(spark, folder).count() == summary["distinct_aircraft"]


def test_quarantine_laws(spark, folder):
    rejected_rows = batch.positions_rejected(spark, folder).count()
    breakdown = batch.rejection_reason_breakdown(spark, folder)
    assert _one(breakdown.agg(F.sum("rejected_events").alias("n")))["n"] == rejected_rows
    assert breakdown.count() == _one(batch.rejection_reason_count(spark, folder))["distinct_reasons"]
    assert breakdown.where((F.col("labels") < 1) | (F.col("labels") > 6)).count() == 0
    labels = batch.rejection_label_counts(spark, folder)
    assert [r["label"] for r in labels.collect()] == C.RULE_LABELS
    assert _one(labels.agg(F.sum("rejected_events").alias("n")))["n"] >= rejected_rows


def test_landed_file_laws(spark, folder):
    per_file = batch.acceptance_by_landed_file(spark, folder)
    assert per_file.where(F.col("raw_events") != F.col("clean_events") + F.col("rejected_events")).count() == 0
    sums = _one(per_file.agg(F.sum("raw_events").alias("r"), F.sum("clean_events").alias("c")))
    summary = _one(batch.run_summary(spark, folder))
    assert (sums["r"], sums["c"]) == (summary["raw_events"], summary["clean_events"])


def test_duplicate_laws(spark, folder):
    raw = spark.read.parquet(f"{folder}/state_events.parquet")
    dups = batch.duplicate_events(spark, folder)
    copies = _one(dups.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("n")))["n"]
    distinct_events = raw.select(*C.RAW_FIELD_NAMES).distinct().count()
    assert copies - dups.count() == raw.count() - distinct_events


def test_gate_laws(spark, folder):
    gates = {r["check_name"]: (r["status"], r["failed_rows"]) for r in batch.quality_gates(spark, folder).collect()}
    assert all(status == ("PASS" if n == 0 else "FAIL") for status, n in gates.values())
    assert gates["raw_events_reconciled"] == ("PASS", 0)
