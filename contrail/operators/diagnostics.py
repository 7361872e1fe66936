"""Diagnostics over raw and quarantined events: why rows fail, where they come from, repeats.

These answer operational questions the marts do not: which rule combinations fail
together, which landed file or producer is bad, which events landed twice, and which
aircraft arrive under several spellings of their address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import contract as C
from contrail.functions.expressions import airborne, parse_instant, percent, round2, trim_spaces
from contrail.functions.rules import Rule, contract_rules, passes_all

# Rows per exact reason string over a view named positions_rejected (DuckDB dialect); the test oracle.
REJECTION_REASON_BREAKDOWN_SQL = """
SELECT rejection_reason,
       count(*) AS rejected_events,
       CAST(len(string_split(rejection_reason, '; ')) AS INTEGER) AS labels
FROM positions_rejected
GROUP BY rejection_reason
"""

# Rows per single rule label, zeros kept, over a view named positions_rejected (DuckDB dialect); the test oracle.
REJECTION_LABEL_COUNTS_SQL = """
WITH labels(ord, label) AS (VALUES (0, 'missing_observed_at'), (1, 'missing_icao24'), (2, 'invalid_longitude'),
                             (3, 'invalid_latitude'), (4, 'invalid_velocity'), (5, 'invalid_altitude'))
SELECT l.label,
       (SELECT count(*) FROM positions_rejected r
         WHERE list_contains(string_split(r.rejection_reason, '; '), l.label)) AS rejected_events
FROM labels l
ORDER BY l.ord
"""

# Repeated raw events over a view named state_events (DuckDB dialect); the test oracle.
DUPLICATE_EVENTS_SQL = """
SELECT observed_at, icao24, callsign, origin_country, longitude, latitude, baro_altitude,
       velocity, true_track, vertical_rate, on_ground, source,
       count(*) AS copies, count(DISTINCT landed_file) AS files
FROM state_events
GROUP BY ALL
HAVING count(*) > 1
"""

# Address spellings over a view named state_events (DuckDB dialect); the test oracle.
AIRCRAFT_ID_VARIANTS_SQL = """
SELECT lower(trim(icao24, ' ')) AS icao24,
       count(DISTINCT icao24) AS spellings,
       count(*) AS events
FROM state_events
WHERE icao24 IS NOT NULL AND trim(icao24, ' ') <> ''
GROUP BY 1
HAVING count(DISTINCT icao24) > 1
"""


# Landing delay buckets: (label, upper bound in seconds, exclusive); the last has no bound.
DELAY_BUCKETS: list[tuple[str, float | None]] = [
    ("before_observation", 0.0),
    ("under_1m", 60.0),
    ("1m_to_5m", 300.0),
    ("5m_to_1h", 3600.0),
    ("1h_to_6h", 21600.0),
    ("6h_to_24h", 86400.0),
    ("24h_to_48h", 172800.0),
    ("over_48h", None),
]

# Daily traffic per country over a view named positions_clean (DuckDB dialect); the test oracle.
DAILY_TRAFFIC_SQL = """
SELECT CAST(timezone('UTC', observed_at) AS DATE) AS day,
       origin_country,
       count(*) AS position_events,
       count(DISTINCT icao24) AS aircraft_count,
       count(*) FILTER (WHERE on_ground IS NOT TRUE) AS airborne_events
FROM positions_clean
GROUP BY 1, 2
"""


def late_landing_profile(
    raw: DataFrame, rules: list[Rule] | None = None, by: tuple[str, ...] = ()
) -> DataFrame:
    """Events per landing-delay bucket (landed_at minus observed_at), with clean events and the worst delay.

    Late rows are always accepted, so this shows how far behind producers land; rows
    without an observation time are left out. `by` adds grouping columns in front (for
    example the producer label). Every aggregate is algebraic.
    """
    ok = passes_all(rules)
    observed = parse_instant("observed_at")
    delay = (F.unix_micros("landed_at") - F.unix_micros(observed)) / F.lit(1e6)
    bucket = None
    for i, (_, upper) in enumerate(DELAY_BUCKETS):
        if upper is None:
            bucket = bucket.otherwise(F.lit(i))
        elif bucket is None:
            bucket = F.when(delay < upper, F.lit(i))
        else:
            bucket = bucket.when(delay < upper, F.lit(i))
    labels = F.array(*[F.lit(label) for label, _ in DELAY_BUCKETS])
    return (
        raw.where(F.col("observed_at").isNotNull())
        .select(*by, bucket.alias("bucket"), delay.alias("delay_s"), ok.alias("ok"))
        .groupBy(*by, "bucket")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if("ok").alias("clean_events"),
            round2(F.max("delay_s") / F.lit(3600.0)).alias("max_delay_hours"),
        )
        .select(
            *by,
            F.element_at(labels, F.col("bucket") + 1).alias("delay_bucket"),
            "events",
            "clean_events",
            "max_delay_hours",
        )
    )


def daily_traffic(clean: DataFrame) -> DataFrame:
    """Per UTC day and origin country: position events, distinct aircraft and airborne events."""
    day = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("observed_at").cast("timestamp_ntz")))
    return clean.groupBy(day.alias("day"), "origin_country").agg(
        F.count(F.lit(1)).alias("position_events"),
        F.count_distinct("icao24").alias("aircraft_count"),
        F.count_if(airborne("on_ground")).alias("airborne_events"),
    )


def rule_failures(raw: DataFrame, label: str, rules: list[Rule] | None = None) -> DataFrame:
    """Raw rows failing one contract rule, whatever the other rules say; payload untouched."""
    rules = contract_rules() if rules is None else rules
    (rule,) = [r for r in rules if r.label == label]
    return raw.where(rule.fails)


# Country spellings over a view named positions_clean (DuckDB dialect); the test oracle.
COUNTRY_TEXT_VARIANTS_SQL = """
SELECT lower(trim(origin_country, ' ')) AS country_key,
       count(DISTINCT origin_country) AS spellings,
       count(*) AS position_events
FROM positions_clean
WHERE origin_country IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT origin_country) > 1
"""

# Aircraft under several callsigns over a view named positions_clean (DuckDB dialect); the test oracle.
CALLSIGN_CHANGES_SQL = """
SELECT icao24,
       count(DISTINCT callsign) AS callsigns,
       count(*) FILTER (WHERE callsign IS NOT NULL) AS position_events,
       min(observed_at) FILTER (WHERE callsign IS NOT NULL) AS first_seen,
       max(observed_at) FILTER (WHERE callsign IS NOT NULL) AS last_seen
FROM positions_clean
GROUP BY icao24
HAVING count(DISTINCT callsign) > 1
"""


def country_text_variants(clean: DataFrame) -> DataFrame:
    """Countries whose text differs only by case or surrounding spaces.

    Country text is not normalised, so each spelling is its own row of the country mart;
    this lists the keys that split. Two-level aggregate over (key, spelling).
    """
    key = F.lower(trim_spaces("origin_country"))
    return (
        clean.where(F.col("origin_country").isNotNull())
        .groupBy(key.alias("country_key"))
        .agg(F.count_distinct("origin_country").alias("spellings"), F.count(F.lit(1)).alias("position_events"))
        .where(F.col("spellings") > 1)
    )


def callsign_changes(clean: DataFrame) -> DataFrame:
    """Aircraft seen under more than one callsign, with how many, their rows and first/last time."""
    named = clean.where(F.col("callsign").isNotNull())
    return (
        named.groupBy("icao24")
        .agg(
            F.count_distinct("callsign").alias("callsigns"),
            F.count(F.lit(1)).alias("position_events"),
            F.min("observed_at").alias("first_seen"),
            F.max("observed_at").alias("last_seen"),
        )
        .where(F.col("callsigns") > 1)
    )


def rejection_reason_count(rejected: DataFrame) -> DataFrame:
    """One row: the number of distinct reason strings (a combination is its own reason)."""
    return rejected.agg(F.count_distinct("rejection_reason").alias("distinct_reasons"))


def rejection_reason_breakdown(rejected: DataFrame) -> DataFrame:
    """Per exact reason string: rows with it and how many labels it names."""
    return rejected.groupBy("rejection_reason").agg(
        F.count(F.lit(1)).alias("rejected_events"),
        F.size(F.split("rejection_reason", C.REASON_SEPARATOR)).cast("int").alias("labels"),
    )


def rejection_label_counts(rejected: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Exactly one row per rule label, zeros included; a row failing several rules counts under each.

    Counted from the rule predicates on the quarantined rows in one aggregate.
    """
    rules = contract_rules() if rules is None else rules
    wide = rejected.agg(*[F.count_if(r.fails).alias(f"n{i}") for i, r in enumerate(rules)])
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("ord"), F.lit(r.label).alias("label"), F.col(f"n{i}").alias("rejected_events"))
            for i, r in enumerate(rules)
        ]
    )
    return wide.select(F.inline(rows)).orderBy("ord").select("label", "rejected_events")


def acceptance_by_landed_file(raw: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Per landed file: raw, accepted and quarantined rows and the acceptance rate."""
    ok = passes_all(rules)
    per_file = raw.groupBy("landed_file").agg(
        F.count(F.lit(1)).alias("raw_events"),
        F.count_if(ok).alias("clean_events"),
        F.count_if(~ok).alias("rejected_events"),
    )
    return per_file.withColumn("acceptance_rate_pct", percent("clean_events", "raw_events"))


def _event_hash():
    """64-bit hash of the twelve contracted fields, equal for rows that group together.

    Doubles are normalised first (`x + 0.0` turns -0.0 into 0.0; NaNs already hash alike),
    because grouping treats them as equal. Different rows may share a hash; equal rows never
    differ, so the hash only ever adds candidates.
    """
    types = dict(C.RAW_FIELDS)
    parts = [
        F.col(n) + F.lit(0.0) if types[n].typeName() == "double" else F.col(n) for n in C.RAW_FIELD_NAMES
    ]
    return F.xxhash64(*parts)


def duplicate_events(raw: DataFrame) -> DataFrame:
    """Events landed more than once: equal in all twelve contracted fields (NULL equals NULL).

    Copies and the number of distinct landed files among them. Most events are unique, so
    grouping every row by twelve wide columns would shuffle nearly all data twice. Instead
    only a 64-bit hash per row is counted first (combined map-side), rows whose hash
    repeats are kept by a semi-join (broadcast by adaptive execution when that set is
    small), and only those candidates are grouped exactly. The group key holds the
    observation time, so even the hottest aircraft spreads over many groups.
    """
    h = _event_hash()
    repeated = (
        raw.select(h.alias("event_hash"))
        .groupBy("event_hash")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("event_hash")
    )
    candidates = raw.withColumn("event_hash", h).join(repeated, "event_hash", "left_semi")
    return (
        candidates.groupBy(*C.RAW_FIELD_NAMES)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("landed_file").alias("files"))
        .where(F.col("copies") > 1)
    )


def aircraft_id_variants(raw: DataFrame) -> DataFrame:
    """Normalised ids that arrive under at least two distinct raw spellings."""
    present = F.col("icao24").isNotNull() & (trim_spaces("icao24") != F.lit(""))
    return (
        raw.where(present)
        .groupBy(F.lower(trim_spaces("icao24")).alias("icao24_norm"))
        .agg(F.count_distinct("icao24").alias("spellings"), F.count(F.lit(1)).alias("events"))
        .where(F.col("spellings") > 1)
        .select(F.col("icao24_norm").alias("icao24"), "spellings", "events")
    )
