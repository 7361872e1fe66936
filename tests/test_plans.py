"""Physical-plan checks: pushdown, pruning, map-side aggregation, no joins for summaries, no Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from contrail.plans import batch


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PURE = [
    "positions_clean",
    "positions_rejected",
    "country_airspace",
    "altitude_distribution",
    "latest_state",
    "run_summary",
    "country_airspace_approx",
    "rejection_reason_breakdown",
    "rejection_label_counts",
    "acceptance_by_landed_file",
    "duplicate_events",
    "aircraft_id_variants",
    "late_landing_profile",
    "daily_traffic",
    "position_jumps",
    "stale_aircraft",
    "jsonl_scan",
    "raw_log_field_profile",
    "state_vector_normalize",
    "topic_encode",
    "topic_decode",
    "topic_key_distribution",
    "topic_retry_records",
    "stream_resume_replay",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", PURE)
def test_no_python_in_the_plan(spark, sf001, name):
    text = plan_text(getattr(batch, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), name


def test_curation_pushes_rules_into_the_scan_and_prunes_columns(spark, sf001):
    text = plan_text(batch.positions_clean(spark, sf001))
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
    for field in ("observed_at", "icao24", "longitude", "latitude", "velocity", "baro_altitude"):
        assert f"IsNotNull({field})" in pushed
    assert "LessThanOrEqual(velocity,388.89)" in pushed
    read_schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    for dropped in ("geo_altitude", "squawk", "landed_file", "landed_at"):
        assert dropped not in read_schema


@pytest.mark.parametrize("name", ["country_airspace", "altitude_distribution", "latest_state", "aircraft_id_variants"])
def test_marts_combine_map_side_without_windows(spark, sf001, name):
    text = plan_text(getattr(batch, name)(spark, sf001))
    assert "partial_" in text and "Window" not in text


@pytest.mark.parametrize("name", ["run_summary", "stale_aircraft"])
def test_one_row_values_use_no_joins(spark, sf001, name):
    text = plan_text(getattr(batch, name)(spark, sf001))
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text


def test_position_jumps_never_window_over_a_whole_aircraft(spark, sf001):
    text = plan_text(batch.position_jumps(spark, sf001))
    exchanges = [line for line in text.splitlines() if "hashpartitioning(" in line]
    fix_level = [line for line in exchanges if "bucket" in line]
    assert fix_level, exchanges
