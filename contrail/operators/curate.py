"""Split raw events into curated positions and a quarantine.

Both functions take any DataFrame with the raw event fields (batch or streaming)
and are narrow transformations: no shuffle, one pass, predicates pushed to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import contract as C
from contrail.functions.expressions import (
    altitude_band,
    normalise_icao24,
    parse_instant,
    speed_kmh,
    trim_spaces,
)
from contrail.functions.rules import Rule, contract_rules, fails_any, passes_all, rejection_reason

def with_contract_fields(raw: DataFrame) -> DataFrame:
    """Add any contracted field a source lacks as a typed NULL, keeping all others."""
    present = set(raw.columns)
    missing = [F.lit(None).cast(t).alias(n) for n, t in C.RAW_FIELDS if n not in present]
    return raw.select("*", *missing) if missing else raw


def positions_rejected(raw: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Rows failing any rule, payload untouched, with every failed label in rejection_reason."""
    rules = contract_rules() if rules is None else rules
    raw = with_contract_fields(raw)
    return raw.where(fails_any(rules)).withColumn("rejection_reason", rejection_reason(rules))


def curated_projection(raw: DataFrame) -> DataFrame:
    """Cast, rename and normalise raw rows into the thirteen curated columns."""
    trimmed_callsign = trim_spaces("callsign")
    return raw.select(
        parse_instant("observed_at").alias("observed_at"),
        normalise_icao24("icao24").alias("icao24"),
        F.nullif(trimmed_callsign, F.lit("")).alias("callsign"),
        F.col("origin_country").cast("string").alias("origin_country"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("baro_altitude").cast("double").alias("baro_altitude_m"),
        speed_kmh("velocity").alias("speed_kmh"),
        F.col("true_track").cast("double").alias("true_track"),
        F.col("vertical_rate").cast("double").alias("vertical_rate"),
        F.col("on_ground").cast("boolean").alias("on_ground"),
        altitude_band("on_ground", "baro_altitude").alias("altitude_band"),
        F.col("source").cast("string").alias("source"),
    )


def positions_clean(raw: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Rows passing every rule, in the thirteen curated columns; repeats stay.

    Fails the job on an observed_at text that is not a time.
    """
    rules = contract_rules() if rules is None else rules
    raw = with_contract_fields(raw)
    return curated_projection(raw.where(passes_all(rules)))
