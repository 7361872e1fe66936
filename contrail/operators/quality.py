"""Release gates, the quality-evidence record and declared column tests.

Each gate yields one integer, `failed_rows`; zero passes. The six gates over the clean
table are fused into one aggregate (one scan), and every count comes from the stored
tables so that a lost or doubled write shows. Only the verdict rows are small enough
to reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import contract as C
from contrail.operators.marts import row_count

GATE_NAMES: list[str] = [
    "silver_has_events",
    "icao24_present",
    "valid_coordinates",
    "valid_speed",
    "valid_altitude",
    "raw_events_reconciled",
    "latest_state_unique",
    "altitude_band_known",
    "gold_marts_have_rows",
]

@dataclass(frozen=True)
class GateInputs:
    """The stored tables the gates read."""

    bronze: DataFrame
    clean: DataFrame
    rejected: DataFrame
    country: DataFrame
    altitude: DataFrame
    latest: DataFrame


def gate_values(t: GateInputs, altitude_range: tuple[float, float] = C.ALTITUDE_RANGE_M) -> DataFrame:
    """One wide row with every gate's failed_rows, named by gate.

    The clean gates share one aggregate; every other table contributes its count as an
    uncorrelated scalar subquery.
    """
    lon, lat = F.col("longitude"), F.col("latitude")
    speed, alt, band = F.col("speed_kmh"), F.col("baro_altitude_m"), F.col("altitude_band")
    lo_lon, hi_lon = C.LONGITUDE_RANGE
    lo_lat, hi_lat = C.LATITUDE_RANGE
    lo_spd, hi_spd = C.GATE_SPEED_RANGE_KMH
    lo_alt, hi_alt = altitude_range
    clean = t.clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if(F.col("icao24").isNull() | (F.col("icao24") == F.lit(""))).alias("icao24_present"),
        F.count_if(~lon.between(lo_lon, hi_lon) | ~lat.between(lo_lat, hi_lat)).alias("valid_coordinates"),
        F.count_if((speed < F.lit(lo_spd)) | (speed > F.lit(hi_spd))).alias("valid_speed"),
        F.count_if((alt < F.lit(lo_alt)) | (alt > F.lit(hi_alt))).alias("valid_altitude"),
        F.count_if(~band.isin(*C.ALTITUDE_BANDS)).alias("altitude_band_known"),
    )
    parts = clean.select(
        "*",
        row_count(t.bronze).alias("bronze_rows"),
        row_count(t.rejected).alias("rejected_rows"),
        row_count(t.latest).alias("latest_rows"),
        t.latest.agg(F.count_distinct("icao24")).scalar().alias("latest_ids"),
        row_count(t.country).alias("country_rows"),
        row_count(t.altitude).alias("altitude_rows"),
    )
    empty_mart = (F.col("country_rows") == 0) | (F.col("altitude_rows") == 0) | (F.col("latest_rows") == 0)
    return parts.select(
        (F.col("clean_rows") == 0).cast("long").alias("silver_has_events"),
        F.col("icao24_present").cast("long").alias("icao24_present"),
        F.col("valid_coordinates").cast("long").alias("valid_coordinates"),
        F.col("valid_speed").cast("long").alias("valid_speed"),
        F.col("valid_altitude").cast("long").alias("valid_altitude"),
        F.abs(F.col("bronze_rows") - F.col("clean_rows") - F.col("rejected_rows")).cast("long").alias(
            "raw_events_reconciled"
        ),
        (F.col("latest_rows") - F.col("latest_ids")).cast("long").alias("latest_state_unique"),
        F.col("altitude_band_known").cast("long").alias("altitude_band_known"),
        empty_mart.cast("long").alias("gold_marts_have_rows"),
    )


def gate(values: DataFrame, name: str) -> DataFrame:
    """One gate's single-row result `(failed_rows)`."""
    return values.select(F.col(name).alias("failed_rows"))


def quality_gates(values: DataFrame) -> DataFrame:
    """Nine rows in report order: check_name, PASS/FAIL status, failed_rows."""
    checks = F.array(
        *[
            F.struct(F.lit(i).alias("ord"), F.lit(n).alias("check_name"), F.col(n).alias("failed_rows"))
            for i, n in enumerate(GATE_NAMES)
        ]
    )
    rows = values.select(F.inline(checks))
    return rows.select(
        "check_name",
        F.when(F.col("failed_rows") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        "failed_rows",
        "ord",
    ).orderBy("ord").drop("ord")


def quality_report(values: DataFrame, summary: DataFrame, mart_counts: DataFrame) -> DataFrame:
    """One evidence row: generated_at, overall status, ordered checks, seven metrics, mart row counts."""
    checks = F.array(
        *[
            F.struct(
                F.lit(n).alias("name"),
                F.when(F.col(n) == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
                F.col(n).alias("failed_rows"),
            )
            for n in GATE_NAMES
        ]
    )
    any_failed = F.greatest(*[(F.col(n) != 0).cast("int") for n in GATE_NAMES]) > 0
    metric_names = [
        "raw_events",
        "clean_events",
        "rejected_events",
        "distinct_aircraft",
        "countries",
        "altitude_bands",
        "acceptance_rate_pct",
    ]
    metrics = summary.select(F.struct(*metric_names)).scalar()
    counts = mart_counts.agg(F.map_from_entries(F.collect_list(F.struct("table_name", "rows")))).scalar()
    return values.select(
        F.current_timestamp().alias("generated_at"),
        F.when(any_failed, F.lit("FAIL")).otherwise(F.lit("PASS")).alias("status"),
        checks.alias("checks"),
        metrics.alias("metrics"),
        counts.alias("mart_row_counts"),
    )


# Declared column tests: (model, column) pairs that must not be NULL.
NOT_NULL_TESTS: list[tuple[str, str]] = [
    ("stg_aircraft_positions", "observed_at"),
    ("stg_aircraft_positions", "icao24"),
    ("stg_aircraft_positions", "origin_country"),
    ("int_aircraft_latest_state", "icao24"),
    ("mart_country_airspace", "origin_country"),
    ("mart_country_airspace", "aircraft_count"),
    ("mart_altitude_distribution", "altitude_band"),
    ("mart_altitude_distribution", "position_events"),
]
UNIQUE_TEST = ("int_aircraft_latest_state", "icao24")
ACCEPTED_VALUES_TEST = ("mart_altitude_distribution", "altitude_band", C.ALTITUDE_BANDS)


def not_null_failures(models: dict[str, DataFrame]) -> DataFrame:
    """Eight rows: model, column_name, failures (NULL count). One aggregate per model."""
    out = None
    for model in dict.fromkeys(m for m, _ in NOT_NULL_TESTS):
        cols = [c for m, c in NOT_NULL_TESTS if m == model]
        agg = models[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        rows = agg.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"), F.col(c).alias("failures"))
                        for c in cols
                    ]
                )
            )
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def unique_failures(model: DataFrame, column: str = "icao24") -> DataFrame:
    """One row per non-null value occurring more than once: value and occurrences."""
    return (
        model.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def accepted_values_failures(model: DataFrame, column: str, accepted: list[str]) -> DataFrame:
    """One row per non-null value outside the accepted list: value and occurrences."""
    return (
        model.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def column_test_results(models: dict[str, DataFrame]) -> DataFrame:
    """Ten rows, one per declared test: model, column_name, test, failures, status ('pass'/'fail')."""
    nn = not_null_failures(models).withColumn("test", F.lit("not_null"))
    uq_model, uq_col = UNIQUE_TEST
    uq = unique_failures(models[uq_model], uq_col).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(uq_model).alias("model"), F.lit(uq_col).alias("column_name"), "failures", F.lit("unique").alias("test")
    )
    av_model, av_col, accepted = ACCEPTED_VALUES_TEST
    av = accepted_values_failures(models[av_model], av_col, accepted).agg(
        F.count(F.lit(1)).alias("failures")
    ).select(
        F.lit(av_model).alias("model"),
        F.lit(av_col).alias("column_name"),
        "failures",
        F.lit("accepted_values").alias("test"),
    )
    allt = nn.unionByName(uq).unionByName(av)
    return allt.select(
        "model",
        "column_name",
        "test",
        F.col("failures").cast("long").alias("failures"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )
