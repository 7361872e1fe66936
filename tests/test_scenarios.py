"""End-to-end scenarios of 120 rows (4 faulty) and 500 rows (5 faulty), built with spark.range (values made up).

Aircraft rotate through 40 addresses and 7 countries; aircraft 0 and 23 are on the
ground; the first rows carry faults in a cycle of four: longitude 200, no address,
velocity -1, altitude 25000.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.functions import contract as C
from contrail.operators import diagnostics
from contrail.plans import jobs
from contrail.session import new_run_dir


def sample_events(spark, rows: int, faults: int):
    i = F.col("id")
    aircraft = i % 40
    fault = F.when(i < faults, i % 4)
    grounded = aircraft.isin(0, 23)
    events = spark.range(rows).select(
        F.date_format(F.timestamp_seconds(F.lit(1783501200) + i * 15), "yyyy-MM-dd'T'HH:mm:ss'+00:00'").alias(
            "observed_at"
        ),
        F.when(fault == 1, F.lit(None)).otherwise(F.format_string("abc%03x", aircraft)).alias("icao24"),
        F.format_string("TST%d", aircraft % 7).alias("callsign"),
        F.format_string("Country %d", aircraft % 7).alias("origin_country"),
        F.when(fault == 0, F.lit(200.0)).otherwise((i % 250 - 125).cast("double")).alias("longitude"),
        ((i % 110) - 55).cast("double").alias("latitude"),
        F.when(fault == 3, F.lit(25000.0))
        .when(grounded, F.lit(0.0))
        .otherwise(F.lit(1000.0) + aircraft * 250.0)
        .alias("baro_altitude"),
        F.when(fault == 2, F.lit(-1.0)).when(grounded, F.lit(0.0)).otherwise(F.lit(200.0)).alias("velocity"),
        (i % 360).cast("double").alias("true_track"),
        F.lit(0.0).alias("vertical_rate"),
        grounded.alias("on_ground"),
        F.lit("sample").alias("source"),
    )
    return events.select(*[F.col(n).cast(t).alias(n) for n, t in C.RAW_FIELDS])


@pytest.mark.parametrize("rows,faults", [(120, 4), (500, 5)])
def test_end_to_end_scenarios(spark, rows, faults):
    raw = sample_events(spark, rows, faults)
    built = jobs.build_warehouse(spark, raw, new_run_dir(spark, "test-scenario"))
    summary = built.table(C.GOLD_SUMMARY).collect()[0]
    assert (summary["raw_events"], summary["clean_events"], summary["rejected_events"]) == (
        rows,
        rows - faults,
        faults,
    )
    assert diagnostics.rejection_reason_count(built.table(C.SILVER_REJECTED)).collect()[0][0] == 4
    outcome = jobs.evaluate_quality(spark, built, new_run_dir(spark, "test-scenario-report"))
    assert outcome.failed == []
    for t in (C.GOLD_COUNTRY, C.GOLD_ALTITUDE, C.GOLD_LATEST):
        assert built.table(t).count() > 0
    if rows == 500:
        assert summary["acceptance_rate_pct"] == 99.0
        assert (summary["distinct_aircraft"], summary["countries"], summary["altitude_bands"]) == (40, 7, 4)
