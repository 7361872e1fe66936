"""Streaming curation: split events as they arrive and keep the gold layer current.

Sources are any streaming DataFrame of raw events (a landing folder read with
`readStream`, or decoded topic messages). Late events are always accepted: nothing here
uses a watermark, because every result must equal the batch result over the whole log.

A batch writes only what it changes: one row for each aircraft, country and altitude band that
it saw, with counts, sums and the newest position. All of these can be added up in any order, so
the marts are merged from the changes whenever they are read, whichever streams wrote them.
Every few batches the changes are merged into a snapshot, which keeps reading cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from contrail.functions import contract as C
from contrail.functions.expressions import airborne, percent, round2
from contrail.operators import curate
from contrail.session import concurrently
from contrail.streaming.batchlog import BatchAttempt, BatchLog

AVAILABLE_NOW = {"availableNow": True}

#: So many batches are merged on read before they become a snapshot.
BATCHES_PER_SNAPSHOT = 20

CHANGES = "changes"
_KEYS = ["accepted", "origin_country", "altitude_band", "icao24"]
_NEWEST = [f for f in C.CLEAN_SCHEMA.fields if f.name != "icao24"]
CHANGES_SCHEMA = (
    T.StructType()
    .add("accepted", "boolean").add("origin_country", "string").add("altitude_band", "string").add("icao24", "string")
    .add("events", "long").add("altitude_sum", "double").add("speed_sum", "double").add("airborne", "long")
    .add("newest", T.StructType(_NEWEST))
)


# ---------------------------------------------------------------- changes and the marts made of them


def changes_of(clean: DataFrame, rejected: DataFrame) -> DataFrame:
    """What curated and quarantined rows change in the marts; all quarantined rows share one key."""
    accepted = clean.groupBy(F.lit(True).alias("accepted"), *_KEYS[1:]).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("baro_altitude_m").alias("altitude_sum"),
        F.sum("speed_kmh").alias("speed_sum"),
        F.count_if(airborne("on_ground")).alias("airborne"),
        F.max(F.struct(*(f.name for f in _NEWEST))).alias("newest"),
    )
    counted = rejected.agg(F.count(F.lit(1)).alias("events")).where("events > 0").withColumn("accepted", F.lit(False))
    return accepted.unionByName(counted, allowMissingColumns=True)


def merged_changes(changes: DataFrame) -> DataFrame:
    """Changes of several batches as those of one."""
    sums = (F.sum(c).alias(c) for c in ("events", "altitude_sum", "speed_sum", "airborne"))
    return changes.groupBy(*_KEYS).agg(*sums, F.max("newest").alias("newest"))


def country_airspace(changes: DataFrame) -> DataFrame:
    """The country mart from changes."""
    return changes.where("accepted").groupBy("origin_country").agg(
        F.count_distinct("icao24").alias("aircraft_count"),
        F.sum("events").alias("position_events"),
        round2(F.sum("altitude_sum") / F.sum("events")).alias("avg_altitude_m"),
        round2(F.sum("speed_sum") / F.sum("events")).alias("avg_speed_kmh"),
        F.sum("airborne").alias("airborne_events"),
        F.max("newest.observed_at").alias("latest_event_at"),
    )


def altitude_distribution(changes: DataFrame) -> DataFrame:
    """The altitude mart from changes."""
    return changes.where("accepted").groupBy("altitude_band").agg(
        F.sum("events").alias("position_events"),
        F.count_distinct("icao24").alias("aircraft_count"),
        round2(F.sum("speed_sum") / F.sum("events")).alias("avg_speed_kmh"),
    )


def latest_state(changes: DataFrame) -> DataFrame:
    """The newest row per aircraft from changes, with the same tie rule as the batch mart."""
    newest = changes.where("accepted").groupBy("icao24").agg(F.max("newest").alias("newest"))
    return newest.select(*(F.col("icao24") if c == "icao24" else F.col(f"newest.{c}").alias(c) for c in C.CLEAN_COLUMNS))


def run_summary(changes: DataFrame) -> DataFrame:
    """The one-row run summary from changes."""
    accepted = F.col("accepted")

    def events(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("events"))), F.lit(0))

    counts = changes.agg(
        events(F.lit(True)).alias("raw_events"),
        events(accepted).alias("clean_events"),
        events(~accepted).alias("rejected_events"),
        F.count_distinct("icao24").alias("distinct_aircraft"),
        F.count_distinct("origin_country").alias("countries"),
        F.count_distinct("altitude_band").alias("altitude_bands"),
    )
    return counts.withColumns({"acceptance_rate_pct": percent("clean_events", "raw_events"), "completed_at": F.current_timestamp()})


GOLD = {
    C.GOLD_COUNTRY: country_airspace,
    C.GOLD_ALTITUDE: altitude_distribution,
    C.GOLD_LATEST: latest_state,
    C.GOLD_SUMMARY: run_summary,
}


# ---------------------------------------------------------------- streams


def curate_into(attempt: BatchAttempt, events: DataFrame) -> None:
    """Write the curated and the quarantined rows of one batch, and what they change in the marts."""
    clean, rejected = concurrently(
        lambda: attempt.write("clean", curate.positions_clean(events)),
        lambda: attempt.write("quarantine", curate.positions_rejected(events)),
    )
    attempt.write(CHANGES, changes_of(clean, rejected))


def compact_changes(log: BatchLog, at_least: int = BATCHES_PER_SNAPSHOT) -> bool:
    """Merge the changes into a snapshot if so many batches have been added since the last one."""
    return log.compact(CHANGES, CHANGES_SCHEMA, merged_changes, at_least)


def start_curation_job(
    events: DataFrame, warehouse_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Micro-batch curation: append clean and quarantined rows, and what they change in gold.

    Everything a batch writes is committed together. A retried batch writes a fresh attempt
    and readers see exactly one, so no row is lost or counted twice, also when several
    streams write to one root at the same time.
    """
    log = BatchLog(events.sparkSession, warehouse_root, checkpoint)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            attempt = log.begin(batch_id)
            curate_into(attempt, batch)
            attempt.commit()
        finally:
            batch.unpersist()
        compact_changes(log)

    return _start(events, each, checkpoint, trigger)


def start_marts(events: DataFrame, sink_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the three marts and the run summary current without storing the curated rows."""
    log = BatchLog(events.sparkSession, sink_root, checkpoint)

    def each(batch: DataFrame, batch_id: int) -> None:
        log.write(batch_id, {CHANGES: changes_of(curate.positions_clean(batch), curate.positions_rejected(batch))})
        compact_changes(log)

    return _start(events, each, checkpoint, trigger)


def _start(events: DataFrame, each, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def start_quarantine(
    events: DataFrame, sink_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append curated rows to `clean` and failing rows, with reasons, to `quarantine`.

    Both outputs of a micro-batch are committed together, exactly once.
    """
    log = BatchLog(events.sparkSession, sink_root, checkpoint)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            log.write(
                batch_id,
                {"clean": curate.positions_clean(batch), "quarantine": curate.positions_rejected(batch)},
            )
        finally:
            batch.unpersist()

    return _start(events, each, checkpoint, trigger)


# ---------------------------------------------------------------- readers


def read_clean(spark: SparkSession, root: str) -> DataFrame:
    """Curated rows that streams committed."""
    return BatchLog(spark, root).read_all("clean", C.CLEAN_SCHEMA)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows, with reasons, that streams committed."""
    return BatchLog(spark, root).read_all("quarantine")


def read_gold(spark: SparkSession, root: str, table: tuple[str, str]) -> DataFrame:
    """A gold table as of the last committed batch of every stream."""
    return GOLD[table](BatchLog(spark, root).read_changes(CHANGES, CHANGES_SCHEMA))
