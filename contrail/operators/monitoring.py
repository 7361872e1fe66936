"""How well the raw log keeps up: the age of what it knows, and the hourly figures of its feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.expressions import normalise_icao24, parse_instant, trim_spaces
from contrail.functions.rules import fails_any, passes_all

HOUR_US = 3_600_000_000


def log_freshness(vectors: DataFrame, events: DataFrame) -> DataFrame:
    """For each aircraft of every API response, the newest valid position that the log held of it at that moment.

    `vectors` are raw events with the snapshot_id and fetched_at of their response, `events` the log.
    last_event_at is the greatest observed_at among valid events landed until fetched_at; age_s is
    negative where the log is ahead of the response. Both are null where the log held nothing.

    Events count once per aircraft and landing instant. These and the responses are put in one order
    within each hour of an aircraft; what earlier hours held is added from one row per hour, so
    no task sees a whole aircraft.
    """
    fetches = vectors.where(trim_spaces("icao24") != "").select(
        "snapshot_id", normalise_icao24("icao24").alias("icao24"), F.unix_micros("fetched_at").alias("at"), F.lit(None).cast("long").alias("seen")
    ).distinct()
    landings = events.where(passes_all()).groupBy(normalise_icao24("icao24").alias("icao24"), F.unix_micros("landed_at").alias("at")).agg(
        F.max(F.unix_micros(parse_instant("observed_at"))).alias("seen")
    )
    hour = F.floor(F.col("at") / HOUR_US).alias("hour")
    both = landings.select(F.lit(None).cast("long").alias("snapshot_id"), "*").unionByName(fetches).select("*", hour)
    # A range holds all rows of one instant: what lands at the moment of the fetch counts.
    until = Window.partitionBy("icao24", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("lately", F.max("seen").over(until)).where("snapshot_id is not null")

    hours = both.groupBy("icao24", "hour").agg(F.max("seen").alias("seen"))
    earlier = Window.partitionBy("icao24").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("icao24", "hour", F.max("seen").over(earlier).alias("before"))
    last = F.greatest("lately", "before")
    return found.join(before, ["icao24", "hour"]).select(
        "snapshot_id", "icao24", F.timestamp_micros(last).alias("last_event_at"), ((F.col("at") - last) / 1e6).alias("age_s")
    )


def _hourly_median(delays: DataFrame) -> DataFrame:
    """The median of `delay` (whole microseconds) per `hour`, of two middle values the lower.

    First the second that holds the median is found from counts per second, then the median among the
    delays within it: however many rows an hour has, none of its groups exceeds a million values.
    """
    second = F.floor(F.col("delay") / 1_000_000).alias("second")
    in_hour = Window.partitionBy("hour").orderBy("second")
    counts = delays.groupBy("hour", second).agg(F.count("*").alias("rows")).withColumns({
        "before": F.sum("rows").over(in_hour) - F.col("rows"), "middle": F.floor((F.sum("rows").over(Window.partitionBy("hour")) + 1) / 2),
    })
    holding = counts.where("before < middle and middle <= before + rows").select("hour", "second", (F.col("middle") - F.col("before")).alias("rank"))
    near = delays.select("*", second).join(holding, ["hour", "second"]).groupBy("hour", "rank", "delay").agg(F.count("*").alias("rows"))
    reached = F.sum("rows").over(Window.partitionBy("hour").orderBy("delay"))
    return near.withColumn("reached", reached).where("reached >= rank").groupBy("hour").agg(F.min("delay").alias("median"))


def feed_metrics(events: DataFrame, history_hours: int = 24, factor: float = 2.0) -> DataFrame:
    """Volume, rejections and landing delay per UTC hour of landing, empty hours included, with `alerts`.

    A metric is unusual when it is more than `factor` times what is usual, or for the volume less than
    the same part of it: the median of its known values in the `history_hours` before. A metric
    without such values raises no alert.
    """
    landed = events.select(
        F.floor(F.unix_micros("landed_at") / HOUR_US).alias("hour"), fails_any().alias("rejected"),
        (F.unix_micros("landed_at") - F.unix_micros(parse_instant("observed_at"))).alias("delay"),
    )
    counts = landed.groupBy("hour").agg(F.count("*").alias("landed_events"), F.count_if("rejected").alias("rejected_events"))
    medians = _hourly_median(landed.where("delay is not null").select("hour", "delay"))
    known = counts.join(medians, "hour", "left")
    # From here on there is one row per hour of the log.
    hours = known.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first is not null").select(F.explode(F.sequence("first", "last")).alias("hour"))
    metrics = hours.join(known, "hour", "left").fillna(0, ["landed_events", "rejected_events"]).select(
        "hour", "landed_events", "rejected_events",
        (100.0 * F.col("rejected_events") / F.nullif("landed_events", F.lit(0))).alias("rejected_pct"), (F.col("median") / 1e6).alias("median_delay_s"),
    )
    history = Window.orderBy("hour").rangeBetween(-history_hours, -1)

    def usual(metric: str):
        values = F.array_sort(F.collect_list(metric).over(history))
        return F.get(values, F.floor((F.size(values) - 1) / 2).cast("int"))

    unusual = {
        "delay": F.col("median_delay_s") > factor * usual("median_delay_s"),
        "rejections": F.col("rejected_pct") > factor * usual("rejected_pct"),
        "volume": factor * F.col("landed_events") < usual("landed_events"),
    }
    alerts = F.array_compact(F.array(*(F.when(condition, F.lit(name)) for name, condition in unusual.items())))
    return metrics.withColumn("alerts", alerts).withColumn("hour", F.timestamp_micros(F.col("hour") * HOUR_US))
