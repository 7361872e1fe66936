"""Emergency alerts from a stream of raw events, kept right when late events arrive.

A batch is reduced to runs of reports: one aircraft, one transponder code, no gap longer than allowed.
Later reports can extend a run or join two, but never part one. So the runs of all batches, put
together in any order, give the alerts. A batch's runs are committed first; then the alerts that they
touch are written as notices, with all that is known by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions import contract as C
from contrail.functions.expressions import normalise_icao24, parse_instant
from contrail.functions.rules import contract_rules, passes_all
from contrail.streaming.batchlog import BatchLog
from contrail.streaming.curation import AVAILABLE_NOW, BATCHES_PER_SNAPSHOT

# Transponder codes for hijacking, radio failure and general emergency.
EMERGENCY_CODES = ("7500", "7600", "7700")
DEFAULT_GAP_MINUTES = 30.0

RUNS, NOTICES = "runs", "notices"
_KEYS = ["icao24", "squawk"]
_RUNS_SCHEMA = "icao24 string, squawk string, start long, end long, reports long"
_ALERTS_SCHEMA = "icao24 string, squawk string, started_at timestamp, ended_at timestamp, reports long"


def _joined(runs: DataFrame, gap: int, *keys: str) -> DataFrame:
    """Join the runs of each key that overlap or lie at most `gap` microseconds apart."""
    order = Window.partitionBy(*keys).orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = runs.withColumn("fresh", F.when(F.col("start") - before <= gap, 0).otherwise(1))
    return fresh.withColumn("run", F.sum("fresh").over(order)).groupBy(*keys, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("reports").alias("reports")
    ).drop("run")


def emergency_runs(events: DataFrame, gap: int) -> DataFrame:
    """Runs of emergency reports in raw events; only time and address have to be valid.

    They are joined within stretches of time first, so that no task holds all reports of one aircraft.
    """
    needed = [rule for rule in contract_rules() if rule.label in (C.MISSING_OBSERVED_AT, C.MISSING_ICAO24)]
    at = F.unix_micros(parse_instant("observed_at"))
    reports = events.where(F.col("squawk").isin(*EMERGENCY_CODES) & passes_all(needed)).groupBy(
        normalise_icao24("icao24").alias("icao24"), "squawk", at.alias("start"), at.alias("end")
    ).agg(F.count("*").alias("reports"))
    stretch = reports.withColumn("stretch", F.floor(F.col("start") / max(2 * gap, 60_000_000)))
    return _joined(_joined(stretch, gap, *_KEYS, "stretch"), gap, *_KEYS)


def _as_alerts(runs: DataFrame) -> DataFrame:
    return runs.select(*_KEYS, F.timestamp_micros("start").alias("started_at"), F.timestamp_micros("end").alias("ended_at"), "reports")


def start_emergency_alerts(
    events: DataFrame, sink_root: str, checkpoint: str, trigger: dict | None = None, max_gap_minutes: float = DEFAULT_GAP_MINUTES
) -> StreamingQuery:
    """Raise an alert in the batch that brings its first report, and correct it in each batch that changes it.

    `read_notices` returns what was raised, `read_alerts` the alerts as they are now. A batch that
    runs again after a stop replaces its runs and notices. Late events are always accepted.
    """
    spark, gap = events.sparkSession, int(max_gap_minutes * 60_000_000)
    log, notices = BatchLog(spark, sink_root, checkpoint), BatchLog(spark, f"{sink_root.rstrip('/')}/{NOTICES}", checkpoint)

    def each(batch: DataFrame, batch_id: int) -> None:
        attempt = log.begin(batch_id)
        new = attempt.write(RUNS, emergency_runs(batch, gap))
        attempt.commit()
        known = log.read_changes(RUNS, _RUNS_SCHEMA).join(new.select(*_KEYS), _KEYS, "left_semi")
        alerts, fresh = _joined(known, gap, *_KEYS).alias("alert"), new.alias("new")
        touched = F.expr("alert.icao24 = new.icao24 and alert.squawk = new.squawk and new.start between alert.start and alert.end")
        notices.write(batch_id, {NOTICES: _as_alerts(alerts.join(fresh, touched, "left_semi"))})
        log.compact(RUNS, _RUNS_SCHEMA, lambda runs: _joined(runs, gap, *_KEYS), BATCHES_PER_SNAPSHOT)

    return events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def read_alerts(spark: SparkSession, sink_root: str, max_gap_minutes: float = DEFAULT_GAP_MINUTES) -> DataFrame:
    """All alerts as of the last committed batch: icao24, squawk, started_at, ended_at and the number of reports."""
    runs = BatchLog(spark, sink_root).read_changes(RUNS, _RUNS_SCHEMA)
    return _as_alerts(_joined(runs, int(max_gap_minutes * 60_000_000), *_KEYS))


def read_notices(spark: SparkSession, sink_root: str) -> DataFrame:
    """Every alert as each batch left it. A notice replaces the earlier ones of its aircraft and code that lie within its time."""
    schema = spark.createDataFrame([], _ALERTS_SCHEMA).schema
    return BatchLog(spark, f"{sink_root.rstrip('/')}/{NOTICES}").read_all(NOTICES, schema)
