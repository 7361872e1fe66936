"""Per-aircraft tracks: consecutive curated fixes and the ground speed they imply.

Pairing each fix with the previous fix of the same aircraft needs an order within the
aircraft, and one aircraft can hold a large share of all rows, so a window over the
whole aircraft would put that share in one task. Instead the order is split into time
buckets:

1. within (aircraft, bucket) a `lag` window finds the previous fix, so no task holds
   more than one bucket of one aircraft;
2. each non-empty (aircraft, bucket) is reduced to its last fix (an algebraic max over a
   struct, combined map-side);
3. a window over those bucket summaries, per aircraft, carries the last fix of the
   previous non-empty bucket forward; it holds one row per bucket, so its size follows
   the time span, not the number of fixes;
4. the first fix of each bucket takes that carried fix as its predecessor (a join on
   (aircraft, bucket), which is not skewed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import contract as C
from contrail.functions.expressions import airborne, round2, utc_day
from contrail.operators.marts import latest_state

EARTH_RADIUS_KM = 6371.0088
# Fixes closer in time than this share a bucket; one minute keeps even a very hot
# aircraft's bucket small.
DEFAULT_BUCKET_SECONDS = 60
# The contract's top valid speed, 388.89 m/s, in km/h.
DEFAULT_MAX_SPEED_KMH = C.VELOCITY_RANGE_MS[1] * C.MS_TO_KMH

_ORDER = ["observed_at", "longitude", "latitude"]

# An aircraft is silent when its last fix is this much older than the newest fix in the log.
DEFAULT_SILENT_HOURS = 1.0


def _haversine_km(lat1, lon1, lat2, lon2, radius=EARTH_RADIUS_KM):
    rad = F.lit(3.141592653589793 / 180.0)
    dlat = (lat2 - lat1) * rad / 2
    dlon = (lon2 - lon1) * rad / 2
    a = F.sin(dlat) ** 2 + F.cos(lat1 * rad) * F.cos(lat2 * rad) * F.sin(dlon) ** 2
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def consecutive_fixes(clean: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every curated fix with the previous fix of the same aircraft (ordered by time, then position).

    The first fix of each aircraft has no predecessor and is left out.
    """
    fixes = clean.select(
        "icao24",
        "observed_at",
        "longitude",
        "latitude",
        F.floor(F.unix_micros("observed_at") / F.lit(bucket_seconds * 1_000_000)).alias("bucket"),
    )
    in_bucket = Window.partitionBy("icao24", "bucket").orderBy(*_ORDER)
    prev = F.lag(F.struct(*_ORDER)).over(in_bucket)
    with_prev = fixes.withColumn("prev", prev)

    last_of_bucket = fixes.groupBy("icao24", "bucket").agg(F.max(F.struct(*_ORDER)).alias("last"))
    per_aircraft = Window.partitionBy("icao24").orderBy("bucket")
    carried = last_of_bucket.select(
        "icao24", "bucket", F.lag("last").over(per_aircraft).alias("carried")
    )

    joined = with_prev.join(carried, ["icao24", "bucket"], "left")
    predecessor = F.coalesce(F.col("prev"), F.col("carried"))
    return joined.where(predecessor.isNotNull()).select(
        "icao24",
        "observed_at",
        "longitude",
        "latitude",
        predecessor.getField("observed_at").alias("previous_observed_at"),
        predecessor.getField("longitude").alias("previous_longitude"),
        predecessor.getField("latitude").alias("previous_latitude"),
    )


def daily_tracks(clean: DataFrame) -> DataFrame:
    """Per aircraft and UTC day: fixes, first and last fix, and the distance flown between them.

    Distance sums the great-circle legs between consecutive fixes of one day, on a sphere
    of radius 6,371 km; a leg across midnight belongs to no day.
    """
    keys = ["icao24", "day"]
    fix = F.struct(*_ORDER)
    days = clean.withColumn("day", utc_day("observed_at")).groupBy(*keys).agg(
        F.count("*").alias("fixes"), F.min(fix).alias("first"), F.max(fix).alias("last")
    )
    km = _haversine_km(F.col("previous_latitude"), F.col("previous_longitude"), F.col("latitude"), F.col("longitude"), 6371.0)
    legs = consecutive_fixes(clean).withColumn("day", utc_day("observed_at")).where(F.col("day") == utc_day("previous_observed_at"))
    flown = legs.groupBy(*keys).agg(F.sum(km).alias("km"))
    ends = [F.col(f"{end}.{c}").alias(f"{end}_{name}") for end in ("first", "last") for c, name in (("observed_at", "fix_at"), ("longitude", "longitude"), ("latitude", "latitude"))]
    return days.join(flown, keys, "left").select(*keys, "fixes", *ends, round2(F.coalesce("km", F.lit(0.0))).alias("distance_km"))


def position_jumps(
    clean: DataFrame,
    max_speed_kmh: float = DEFAULT_MAX_SPEED_KMH,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Consecutive fixes of one aircraft whose implied ground speed exceeds `max_speed_kmh`.

    Distance is great-circle (haversine); two fixes at the same instant but different
    places imply an infinite speed and are reported with a NULL speed.
    """
    pairs = consecutive_fixes(clean, bucket_seconds)
    km = _haversine_km(F.col("previous_latitude"), F.col("previous_longitude"), F.col("latitude"), F.col("longitude"))
    seconds = (F.unix_micros("observed_at") - F.unix_micros("previous_observed_at")) / F.lit(1e6)
    speed = F.when(F.col("seconds") > 0, F.col("distance_km") / (F.col("seconds") / F.lit(3600.0)))
    out = pairs.withColumn("distance_km", km).withColumn("seconds", seconds).withColumn("implied_speed_kmh", speed)
    too_fast = (F.col("implied_speed_kmh") > F.lit(max_speed_kmh)) | (
        (F.col("seconds") == 0) & (F.col("distance_km") > 0)
    )
    return out.where(too_fast).select(
        "icao24",
        "observed_at",
        "previous_observed_at",
        "longitude",
        "latitude",
        "previous_longitude",
        "previous_latitude",
        F.round("distance_km", 3).alias("distance_km"),
        "seconds",
        F.round("implied_speed_kmh", 1).alias("implied_speed_kmh"),
    )


def stale_aircraft(clean: DataFrame, silent_hours: float = DEFAULT_SILENT_HOURS) -> DataFrame:
    """Aircraft whose latest curated fix is more than `silent_hours` older than the newest fix in the log.

    Built on the latest-state mart (one row per aircraft) and a one-row global maximum.
    """
    latest = latest_state(clean)
    end_at = latest.agg(F.max("observed_at")).scalar()
    gap_us = F.unix_micros(end_at) - F.unix_micros("observed_at")
    return (
        latest.where(gap_us > F.lit(silent_hours * 3600e6))
        .select(
            "icao24",
            "origin_country",
            F.col("observed_at").alias("last_seen"),
            round2(gap_us / F.lit(3600e6)).alias("silent_hours"),
        )
    )


def flights(clean: DataFrame, max_gap_hours: float = 2.0, bucket_hours: float = 1.0) -> DataFrame:
    """Flights of each aircraft: runs of instants in the air with no silence longer than `max_gap_hours`.

    All rows of an aircraft at one instant count together: on the ground if any says so. One row per
    flight: icao24, first_seen_at, last_seen_at, fixes, max_altitude_m, and whether it took_off and
    landed, that is, was on the ground at the instant before or after, no longer ago than the gap.

    Instants are first cut into segments within time buckets. Only a bucket's first and last segment
    can go on in another bucket, so no task sees more than one bucket of an aircraft, or two rows of
    each bucket.
    """
    gap, length = int(max_gap_hours * 3_600_000_000), int(bucket_hours * 3_600_000_000)
    instants = clean.groupBy("icao24", F.unix_micros("observed_at").alias("at")).agg(
        F.max(~airborne("on_ground")).alias("ground"), F.count("*").alias("fixes"), F.max("baro_altitude_m").alias("altitude")
    ).withColumn("bucket", F.floor(F.col("at") / length))

    in_bucket = Window.partitionBy("icao24", "bucket").orderBy("at")
    goes_on = (F.lag("ground").over(in_bucket) == F.col("ground")) & (F.col("at") - F.lag("at").over(in_bucket) <= gap)
    numbered = instants.withColumn("fresh", F.when(goes_on, 0).otherwise(1)).withColumn("segment", F.sum("fresh").over(in_bucket))
    segments = numbered.groupBy("icao24", "bucket", "segment").agg(
        F.first("ground").alias("ground"), F.min("at").alias("start"), F.max("at").alias("end"), F.sum("fixes").alias("fixes"), F.max("altitude").alias("altitude")
    )

    def beside(window) -> tuple:
        """Whether the aircraft was on the ground just before and just after a segment."""
        before = F.lag("ground").over(window) & (F.col("start") - F.lag("end").over(window) <= gap)
        after = F.lead("ground").over(window) & (F.lead("start").over(window) - F.col("end") <= gap)
        return F.coalesce(before, F.lit(False)), F.coalesce(after, F.lit(False))

    by_segment = Window.partitionBy("icao24", "bucket").orderBy("segment")
    before, after = beside(by_segment)
    known = segments.withColumns({
        "took_off": before, "landed": after, "opens": F.lag("segment").over(by_segment).isNull(), "closes": F.lead("segment").over(by_segment).isNull(),
    })
    inner = known.where("not opens and not closes and not ground").withColumn("flight", F.lit(0).cast("long"))

    per_aircraft = Window.partitionBy("icao24").orderBy("start")
    before, after = beside(per_aircraft)
    joins = F.col("opens") & ~F.lag("ground").over(per_aircraft) & ~F.col("ground") & (F.col("start") - F.lag("end").over(per_aircraft) <= gap)
    edges = known.where("opens or closes").select(
        "*", F.when(joins, 0).otherwise(1).alias("fresh"), (F.col("took_off") | F.col("opens") & before).alias("after_ground"), (F.col("landed") | F.col("closes") & after).alias("before_ground")
    )
    outer = edges.withColumn("flight", F.sum("fresh").over(per_aircraft)).where("not ground").groupBy("icao24", "flight").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("fixes").alias("fixes"), F.max("altitude").alias("altitude"),
        F.max("after_ground").alias("took_off"), F.max("before_ground").alias("landed"),
    )
    return outer.unionByName(inner.select(outer.columns)).select(
        "icao24", F.timestamp_micros("start").alias("first_seen_at"), F.timestamp_micros("end").alias("last_seen_at"), "fixes", F.col("altitude").alias("max_altitude_m"), "took_off", "landed"
    )
