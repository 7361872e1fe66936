"""The position contract in plain Python, one event at a time: the yardstick for the Spark code."""

from __future__ import annotations

import math
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq

FIELDS = [
    "observed_at", "icao24", "callsign", "origin_country", "longitude", "latitude",
    "baro_altitude", "velocity", "true_track", "vertical_rate", "on_ground", "source",
]


def _within(x: float | None, low: float, high: float) -> bool:
    return x is not None and low <= x <= high


def reasons(event: dict) -> list[str]:
    """The label of every rule that an event fails, in the contract's order."""
    fails = {
        "missing_observed_at": event["observed_at"] is None,
        "missing_icao24": not (event["icao24"] or "").strip(" "),
        "invalid_longitude": not _within(event["longitude"], -180, 180),
        "invalid_latitude": not _within(event["latitude"], -90, 90),
        "invalid_velocity": not _within(event["velocity"], 0, 388.89),
        "invalid_altitude": not _within(event["baro_altitude"], 0, 20_000),
    }
    return [label for label, failed in fails.items() if failed]


def cents(x: float) -> float:
    return math.floor(x * 100 + 0.5) / 100


def band(event: dict) -> str:
    if event["on_ground"]:
        return "ground"
    return next((name for name, top in (("low", 3000), ("medium", 9000)) if event["baro_altitude"] < top), "cruise")


def curated(event: dict) -> dict:
    return {
        "observed_at": datetime.fromisoformat(event["observed_at"]).astimezone(UTC),
        "icao24": event["icao24"].strip(" ").lower(),
        "callsign": (event["callsign"] or "").strip(" ") or None,
        "origin_country": event["origin_country"],
        "longitude": event["longitude"],
        "latitude": event["latitude"],
        "baro_altitude_m": event["baro_altitude"],
        "speed_kmh": cents(event["velocity"] * 3.6),
        "true_track": event["true_track"],
        "vertical_rate": event["vertical_rate"],
        "on_ground": event["on_ground"],
        "altitude_band": band(event),
        "source": event["source"],
    }


def split(data_dir: str) -> tuple[list[dict], list[dict]]:
    """Curated rows, and quarantined events with their reasons."""
    events = pq.read_table(f"{data_dir}/state_events.parquet").to_pylist()
    judged = [(event, reasons(event)) for event in events]
    return [curated(e) for e, r in judged if not r], [e | {"rejection_reason": "; ".join(r)} for e, r in judged if r]


def with_curated_views(con, data_dir: str):
    """Give a DuckDB connection the views positions_clean and positions_rejected."""
    for name, rows in zip(("positions_clean", "positions_rejected"), split(data_dir), strict=True):
        con.register(name, pa.Table.from_pylist(rows))
    return con
