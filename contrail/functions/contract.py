"""The aircraft position data contract: field names, types, rule bounds and labels.

Everything that defines what a valid position event is lives here as plain data,
so that the curation, quality and streaming code share one definition.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve contracted raw fields, in contract order, with their raw Spark types.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("observed_at", T.StringType()),
    ("icao24", T.StringType()),
    ("callsign", T.StringType()),
    ("origin_country", T.StringType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("baro_altitude", T.DoubleType()),
    ("velocity", T.DoubleType()),
    ("true_track", T.DoubleType()),
    ("vertical_rate", T.DoubleType()),
    ("on_ground", T.BooleanType()),
    ("source", T.StringType()),
]
RAW_FIELD_NAMES: list[str] = [name for name, _ in RAW_FIELDS]

# Fields a newer producer adds; not contracted, but typed when they appear.
KNOWN_EXTRA_FIELDS: list[tuple[str, T.DataType]] = [
    ("geo_altitude", T.DoubleType()),
    ("squawk", T.StringType()),
]

# Lineage columns stamped on every landed line.
LINEAGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("landed_file", T.StringType()),
    ("landed_at", T.TimestampType()),
]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
RAW_WITH_EXTRAS_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in RAW_FIELDS + KNOWN_EXTRA_FIELDS]
)

# The thirteen curated (silver) columns, in table order.
CLEAN_COLUMNS: list[str] = [
    "observed_at",
    "icao24",
    "callsign",
    "origin_country",
    "longitude",
    "latitude",
    "baro_altitude_m",
    "speed_kmh",
    "true_track",
    "vertical_rate",
    "on_ground",
    "altitude_band",
    "source",
]

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("observed_at", T.TimestampType(), True),
        T.StructField("icao24", T.StringType(), True),
        T.StructField("callsign", T.StringType(), True),
        T.StructField("origin_country", T.StringType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("baro_altitude_m", T.DoubleType(), True),
        T.StructField("speed_kmh", T.DoubleType(), True),
        T.StructField("true_track", T.DoubleType(), True),
        T.StructField("vertical_rate", T.DoubleType(), True),
        T.StructField("on_ground", T.BooleanType(), True),
        T.StructField("altitude_band", T.StringType(), True),
        T.StructField("source", T.StringType(), True),
    ]
)

# Rule labels, in the order they are joined into rejection_reason.
MISSING_OBSERVED_AT = "missing_observed_at"
MISSING_ICAO24 = "missing_icao24"
INVALID_LONGITUDE = "invalid_longitude"
INVALID_LATITUDE = "invalid_latitude"
INVALID_VELOCITY = "invalid_velocity"
INVALID_ALTITUDE = "invalid_altitude"
RULE_LABELS: list[str] = [
    MISSING_OBSERVED_AT,
    MISSING_ICAO24,
    INVALID_LONGITUDE,
    INVALID_LATITUDE,
    INVALID_VELOCITY,
    INVALID_ALTITUDE,
]
REASON_SEPARATOR = "; "

# Inclusive valid ranges for the numeric rules: (raw field, low, high).
LONGITUDE_RANGE = (-180.0, 180.0)
LATITUDE_RANGE = (-90.0, 90.0)
VELOCITY_RANGE_MS = (0.0, 388.89)
ALTITUDE_RANGE_M = (0.0, 20000.0)

# Metres per second to kilometres per hour.
MS_TO_KMH = 3.6

# Altitude bands: on the ground, then below 3000 m, below 9000 m, otherwise cruise.
BAND_GROUND = "ground"
BAND_LOW = "low"
BAND_MEDIUM = "medium"
BAND_CRUISE = "cruise"
LOW_BAND_CEILING_M = 3000.0
MEDIUM_BAND_CEILING_M = 9000.0
ALTITUDE_BANDS: list[str] = [BAND_GROUND, BAND_LOW, BAND_MEDIUM, BAND_CRUISE]

# Release-gate bounds on curated columns.
GATE_SPEED_RANGE_KMH = (0.0, 1400.0)

# Topic message key for events without an aircraft address.
FALLBACK_MESSAGE_KEY = "invalid-aircraft"

# Source label stamped on events normalised from live API snapshots.
LIVE_SOURCE_LABEL = "api_live"

# Positions of the named fields inside an API state vector.
STATE_VECTOR_POSITIONS: dict[str, int] = {
    "icao24": 0,
    "callsign": 1,
    "origin_country": 2,
    "longitude": 5,
    "latitude": 6,
    "baro_altitude": 7,
    "on_ground": 8,
    "velocity": 9,
    "true_track": 10,
    "vertical_rate": 11,
}

# Qualified names of the layered warehouse tables.
BRONZE_EVENTS = ("bronze", "aircraft_state_events")
SILVER_CLEAN = ("silver", "aircraft_positions_clean")
SILVER_REJECTED = ("silver", "aircraft_positions_rejected")
GOLD_COUNTRY = ("gold", "mart_country_airspace")
GOLD_ALTITUDE = ("gold", "mart_altitude_distribution")
GOLD_LATEST = ("gold", "mart_aircraft_latest_state")
GOLD_SUMMARY = ("gold", "pipeline_run_summary")
WAREHOUSE_LAYERS = ("bronze", "silver", "gold")


def qualified(table: tuple[str, str]) -> str:
    """`layer.table` name of a warehouse table."""
    return f"{table[0]}.{table[1]}"
