"""Batch jobs: build the layered warehouse, gate it, model it, release it, land and publish events.

Every job takes its locations as arguments and writes only into new folders. Tables are
read back from storage after each layer is written, which keeps lineage short: a lost
executor recomputes at most the layer being written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import contract as C
from contrail.functions.expressions import utc_day
from contrail.functions.rules import Rule, contract_rules, rejection_reason
from contrail.operators import marts, monitoring, quality
from contrail.operators.curate import positions_clean, positions_rejected
from contrail.sources import fs, raw_log, sinks, snapshots, topic
from contrail.sources.warehouse import Warehouse, WarehouseRun
from contrail.session import concurrently, new_run_id

# CSV exports of the gold layer: (file name, table).
EXPORTS: list[tuple[str, tuple[str, str]]] = [
    ("mart_country_airspace", C.GOLD_COUNTRY),
    ("mart_altitude_distribution", C.GOLD_ALTITUDE),
    ("mart_aircraft_latest_state", C.GOLD_LATEST),
    ("pipeline_run_summary", C.GOLD_SUMMARY),
]


class QualityGateFailure(RuntimeError):
    """Raised after the evidence is written when at least one release gate failed."""

    def __init__(self, failed: list[str]):
        super().__init__(f"quality gates failed: {', '.join(failed)}")
        self.failed = failed


# ---------------------------------------------------------------- warehouse


@dataclass(frozen=True)
class BuiltWarehouse:
    """A committed warehouse run and the warehouse it belongs to."""
    warehouse: Warehouse
    run: WarehouseRun

    def table(self, t: tuple[str, str]) -> DataFrame:
        return self.warehouse.table(t, self.run)


WAREHOUSE_TABLES = [
    C.BRONZE_EVENTS,
    C.SILVER_REJECTED,
    C.SILVER_CLEAN,
    C.GOLD_COUNTRY,
    C.GOLD_ALTITUDE,
    C.GOLD_LATEST,
    C.GOLD_SUMMARY,
]


def build_warehouse(
    spark: SparkSession, bronze: DataFrame, warehouse_root: str, register: bool = False
) -> BuiltWarehouse:
    """Store bronze, quarantine, clean, the three marts and the run summary as one new run.

    Each layer is written and read back before the next is derived from it; the run is
    committed (made current) only after every table is stored. With `register`, the
    bronze, silver and gold namespaces are created in the session catalog if absent and
    their tables point at the new run.
    """
    wh = Warehouse(spark, warehouse_root)
    run = wh.start_run()
    _build_upper_layers(wh, run, wh.write(run, C.BRONZE_EVENTS, bronze))
    if register:
        wh.register_tables(run, WAREHOUSE_TABLES)
    return BuiltWarehouse(wh, run)


def _build_upper_layers(wh: Warehouse, run: WarehouseRun, stored_bronze: DataFrame, rules: list[Rule] | None = None) -> None:
    """Store quarantine, clean, the marts and the run summary over a stored bronze table, then commit the run."""
    rejected, clean = concurrently(
        lambda: wh.write(run, C.SILVER_REJECTED, positions_rejected(stored_bronze, rules)),
        lambda: wh.write(run, C.SILVER_CLEAN, positions_clean(stored_bronze, rules)),
    )
    country, altitude, latest = concurrently(
        lambda: wh.write(run, C.GOLD_COUNTRY, marts.country_airspace(clean)),
        lambda: wh.write(run, C.GOLD_ALTITUDE, marts.altitude_distribution(clean)),
        lambda: wh.write(run, C.GOLD_LATEST, marts.latest_state(clean)),
    )
    summary = marts.run_summary_from_marts(stored_bronze, clean, rejected, country, altitude, latest)
    wh.write(run, C.GOLD_SUMMARY, summary)
    wh.commit(run)


def export_gold_csv(spark: SparkSession, built: BuiltWarehouse, export_dir: str) -> DataFrame:
    """Export the three marts and the run summary as CSV files with a header.

    The marts are written in reporting order. Returns one row per exported file with the
    number of data lines read back from it.
    """

    def export(name: str, t: tuple[str, str]) -> DataFrame:
        df = built.table(t)
        if t == C.GOLD_COUNTRY:
            df = marts.sort_country_airspace(df)
        elif t == C.GOLD_ALTITUDE:
            df = marts.sort_altitude_distribution(df)
        target = f"{export_dir.rstrip('/')}/{name}"
        sinks.write_csv(sinks.csv_ready(df), target, single_file=True)
        written = sinks.read_csv(spark, target).agg(F.count(F.lit(1)).alias("rows"))
        return written.select(F.lit(name).alias("table_name"), "rows")

    counts = concurrently(*[lambda n=name, t=table: export(n, t) for name, table in EXPORTS])
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def warehouse_build_job(
    spark: SparkSession,
    raw_log_path: str,
    warehouse_root: str,
    export_dir: str | None = None,
    register: bool = True,
) -> DataFrame:
    """Rebuild the warehouse from a raw-log folder and export CSVs; returns the run summary.

    With `register`, the tables are also exposed in the session catalog as `layer.table`.
    """
    lines = raw_log.read_raw_log_lines(spark, raw_log_path)
    bronze = raw_log.scan_raw_log(lines, suffixes=raw_log.LANDED_SUFFIXES)
    built = build_warehouse(spark, bronze, warehouse_root, register=register)
    if export_dir:
        export_gold_csv(spark, built, export_dir)
    return built.table(C.GOLD_SUMMARY)


# ---------------------------------------------------------------- quality


def gate_inputs(built: BuiltWarehouse) -> quality.GateInputs:
    """The stored tables of a warehouse run that the release gates read."""
    return quality.GateInputs(
        bronze=built.table(C.BRONZE_EVENTS),
        clean=built.table(C.SILVER_CLEAN),
        rejected=built.table(C.SILVER_REJECTED),
        country=built.table(C.GOLD_COUNTRY),
        altitude=built.table(C.GOLD_ALTITUDE),
        latest=built.table(C.GOLD_LATEST),
    )


def current_warehouse(spark: SparkSession, warehouse_root: str) -> BuiltWarehouse:
    """The latest committed run; raises WarehouseMissing when there is none."""
    wh = Warehouse(spark, warehouse_root)
    return BuiltWarehouse(wh, wh.current())


@dataclass(frozen=True)
class QualityOutcome:
    """What a quality evaluation produced: gate rows, the evidence record, failed gates, where it was written."""
    gates: DataFrame
    report: DataFrame
    failed: list[str]
    report_path: str


def evaluate_quality(
    spark: SparkSession, built: BuiltWarehouse, report_dir: str, altitude_range: tuple[float, float] = C.ALTITUDE_RANGE_M
) -> QualityOutcome:
    """Evaluate all nine gates on a built warehouse and write the JSON evidence record."""
    return evaluate_tables(spark, gate_inputs(built), built.table(C.GOLD_SUMMARY), report_dir, altitude_range)


def evaluate_tables(
    spark: SparkSession, inputs: quality.GateInputs, summary: DataFrame, report_dir: str, altitude_range: tuple[float, float] = C.ALTITUDE_RANGE_M
) -> QualityOutcome:
    """Evaluate all nine gates (never stopping early) on stored tables and write the JSON evidence record.

    The gates are one fused aggregate whose single row of nine integers is fetched once;
    the gate table and the evidence are built from that row without recomputation.
    """
    values = quality.gate_values(inputs, altitude_range)
    row = values.collect()[0]
    fixed = spark.createDataFrame([tuple(row)], values.schema)
    failed = [n for n in quality.GATE_NAMES if row[n] != 0]
    mart_counts = marts.mart_row_counts(inputs.country, inputs.altitude, inputs.latest)
    report = quality.quality_report(fixed, summary, mart_counts)
    report_path = f"{report_dir.rstrip('/')}/data_quality_report"
    report.coalesce(1).write.mode("errorifexists").options(**sinks.JSONL_WRITE_OPTIONS).json(report_path)
    written = sinks.read_jsonl(spark, report_path, report.schema)
    return QualityOutcome(quality.quality_gates(fixed), written, failed, report_path)


def quality_check_job(
    spark: SparkSession, warehouse_root: str, report_dir: str, raise_on_failure: bool = True
) -> DataFrame:
    """Validate the current warehouse, write the evidence, then fail if any gate failed.

    Reads the warehouse without changing it; raises WarehouseMissing when it is absent.
    """
    built = current_warehouse(spark, warehouse_root)
    outcome = evaluate_quality(spark, built, report_dir)
    if outcome.failed and raise_on_failure:
        raise QualityGateFailure(outcome.failed)
    return outcome.gates


def contract_revision_job(
    spark: SparkSession, warehouse_root: str, report_dir: str, altitude_range: tuple[float, float], raise_on_failure: bool = True
) -> DataFrame:
    """Judge every event of the current warehouse again under other altitude bounds, and show what moved.

    The new run keeps the stored bronze table and holds new clean, quarantine and gold tables, equal to
    a full build under these bounds; it is gated by the same bounds. Returns the number of
    events per old and new rejection reason, null where an event is clean.
    """
    earlier = current_warehouse(spark, warehouse_root)
    wh, rules = earlier.warehouse, contract_rules(altitude_range)
    run = wh.start_run(keep=(C.BRONZE_EVENTS,), of=earlier.run)
    _build_upper_layers(wh, run, earlier.table(C.BRONZE_EVENTS), rules)
    outcome = evaluate_quality(spark, BuiltWarehouse(wh, run), report_dir, altitude_range)

    # A clean event passes the five other rules, so only its altitude can fail.
    still_clean = F.col("baro_altitude_m").between(*altitude_range)
    clean = earlier.table(C.SILVER_CLEAN).select(F.lit(None).cast("string").alias("old_reason"), F.when(~still_clean, C.INVALID_ALTITUDE).alias("new_reason"))
    rejected = earlier.table(C.SILVER_REJECTED).select(F.col("rejection_reason").alias("old_reason"), F.nullif(rejection_reason(rules), F.lit("")).alias("new_reason"))
    moved = clean.unionByName(rejected).groupBy("old_reason", "new_reason").agg(F.count("*").alias("events"))
    if outcome.failed and raise_on_failure:
        raise QualityGateFailure(outcome.failed)
    return moved


def feed_metrics_job(spark: SparkSession, events: DataFrame, folder: str, history_hours: int = 24, factor: float = 2.0) -> DataFrame:
    """Store the feed's hourly metrics as `metrics` under a folder, and one record for each new alert as `alerts`.

    Metrics replace those of an earlier run. An hour's alert on a metric is recorded once, however
    often the job runs. Returns the metrics, see `monitoring.feed_metrics`.
    """
    folder = folder.rstrip("/")
    hidden, target, alerts = f"{folder}/_metrics-{new_run_id()}", f"{folder}/metrics", f"{folder}/alerts"
    monitoring.feed_metrics(events, history_hours, factor).write.parquet(hidden)
    fs.replace(spark, hidden, target)
    metrics = spark.read.parquet(target)
    raised = metrics.select("hour", F.explode("alerts").alias("metric"))
    if fs.exists(spark, alerts):
        raised = raised.join(spark.read.schema(raised.schema).parquet(alerts), ["hour", "metric"], "left_anti")
    raised.write.mode("append").parquet(alerts)
    return metrics


# ---------------------------------------------------------------- modelled layer


MODEL_STAGING = "stg_aircraft_positions"
MODEL_LATEST = "int_aircraft_latest_state"
MODEL_COUNTRY = "mart_country_airspace"
MODEL_ALTITUDE = "mart_altitude_distribution"


def build_models(spark: SparkSession, built: BuiltWarehouse, models_dir: str) -> dict[str, DataFrame]:
    """Staging view over the stored clean table; latest-state and two marts as tables."""
    staging = built.warehouse.register_staging_view(built.run)
    out = {MODEL_STAGING: staging}
    for name, build in [
        (MODEL_LATEST, marts.latest_state_ranked),
        (MODEL_COUNTRY, marts.country_airspace),
        (MODEL_ALTITUDE, marts.altitude_distribution),
    ]:
        path = f"{models_dir.rstrip('/')}/{name}"
        build(staging).write.mode("errorifexists").parquet(path)
        out[name] = spark.read.parquet(path)
    return out


def model_build_and_test_job(spark: SparkSession, warehouse_root: str, models_dir: str) -> DataFrame:
    """Build the modelled layer and run all ten declared column tests (none stops the others)."""
    models = build_models(spark, current_warehouse(spark, warehouse_root), models_dir)
    return quality.column_test_results(models)


# ---------------------------------------------------------------- release


def release_job(
    spark: SparkSession,
    lines: DataFrame,
    warehouse_root: str,
    report_dir: str,
    export_dir: str,
    raise_on_failure: bool = True,
    suffixes: tuple[str, ...] = raw_log.COMPLETE_FILE_SUFFIXES,
    register: bool = False,
) -> DataFrame:
    """Build from the raw log, gate, write evidence, and export CSVs only if every gate passes.

    Returns one row: status, failed_checks and the run's headline counts. Unless
    `raise_on_failure` is off, a failed gate raises after the evidence is written. `suffixes`
    selects the complete files of the log (see `raw_log.LANDED_SUFFIXES`).
    """
    bronze = raw_log.scan_raw_log(lines, suffixes=suffixes)
    built = build_warehouse(spark, bronze, warehouse_root, register=register)
    outcome = evaluate_quality(spark, built, report_dir)
    if not outcome.failed:
        export_gold_csv(spark, built, export_dir)
    summary = built.table(C.GOLD_SUMMARY)
    result = summary.select(
        F.lit("FAIL" if outcome.failed else "PASS").alias("status"),
        F.lit(len(outcome.failed)).cast("long").alias("failed_checks"),
        "raw_events",
        "clean_events",
        "rejected_events",
        "acceptance_rate_pct",
    )
    if outcome.failed and raise_on_failure:
        raise QualityGateFailure(outcome.failed)
    return result


# ---------------------------------------------------------------- landing and publishing


def snapshot_landing_job(spark: SparkSession, fetched: DataFrame, raw_log_root: str) -> DataFrame:
    """Land API responses in the raw log as JSON Lines events, one landing per fetch.

    A landing is the folder `snapshots/run=<run>/fetch=<snapshot_id>` under the raw log.
    One Spark job writes all landings of a run under a hidden name; one rename shows them.
    A fetch that an earlier run landed is replaced: just before, its old folder gets a hidden
    name, so each vector is in the log once, also if the job stops halfway and runs again.
    Returns the events of every landing, read back from the log.
    """
    root, run = f"{raw_log_root.rstrip('/')}/snapshots", new_run_id()
    vectors = snapshots.explode_snapshots_typed(fetched)
    events = snapshots.normalize_state_vectors(vectors, carry=("snapshot_id",)).withColumnRenamed(
        "snapshot_id", "fetch"
    )
    hidden = sinks.write_jsonl(events, f"{root}/_landing-{run}", partition_by=["fetch"])

    # Which runs tried to land which fetches, written before a run shows: no landing is missing here.
    tried = f"{raw_log_root.rstrip('/')}/_landed_fetches"
    if fs.exists(spark, tried):
        earlier = spark.read.parquet(tried).join(fetched, "snapshot_id", "left_semi").distinct()
        for row in earlier.toLocalIterator():
            name = f"run={row['run']}/fetch={row['snapshot_id']}"
            if fs.exists(spark, f"{root}/{name}"):
                fs.publish(spark, f"{root}/{name}", f"{root}/run={row['run']}/_replaced-{row['snapshot_id']}-{run}")
    fetched.select("snapshot_id", F.lit(run).alias("run")).distinct().write.mode("append").parquet(tried)
    fs.publish(spark, hidden, f"{root}/run={run}")
    return sinks.read_jsonl(spark, root, C.RAW_SCHEMA).select(*C.RAW_FIELD_NAMES)


class IncompatibleFiles(RuntimeError):
    """Raised after the verdicts are written when a raw-log file breaks the event contract."""


def contract_compatibility_job(spark: SparkSession, lines: DataFrame, report_dir: str, raise_on_failure: bool = True) -> DataFrame:
    """Judge every raw-log file by the event contract and write the verdicts; then fail if a file is incompatible."""
    path = sinks.write_jsonl(raw_log.file_verdicts(lines), f"{report_dir.rstrip('/')}/contract_compatibility")
    verdicts = sinks.read_jsonl(spark, path, VERDICTS_SCHEMA)
    broken = verdicts.where("status = 'incompatible'").count()
    if broken and raise_on_failure:
        raise IncompatibleFiles(f"{broken} raw-log files break the event contract, see {path}")
    return verdicts


VERDICTS_SCHEMA = (
    "file_path string, status string, lines long, unreadable_lines long, missing_fields array<string>, added_fields array<string>, mistyped_fields array<string>"
)


def raw_log_compaction_job(spark: SparkSession, events: DataFrame, log: str) -> DataFrame:
    """Write the raw log anew with every event once, in a folder for each UTC landing date, and return it read back.

    `events` can be what the folder `log` holds now. It stays in place until the new log is complete,
    and then keeps a hidden name beside it.
    """
    parent, name = log.rstrip("/").rsplit("/", 1)
    by_day = raw_log.without_copies(events).withColumn("landing_date", utc_day("landed_at"))
    # Spreads a day with many events over several files, and puts small days' events together.
    hidden = sinks.write_jsonl(by_day.hint("rebalance", "landing_date"), f"{parent}/_compacted-{name}-{new_run_id()}", partition_by=["landing_date"])
    fs.replace(spark, hidden, log)
    return sinks.read_jsonl(spark, log, events.schema)


def unfinished_file_recovery_job(
    spark: SparkSession, lines: DataFrame, raw_log_root: str, suffixes: tuple[str, ...] = raw_log.COMPLETE_FILE_SUFFIXES
) -> DataFrame:
    """Land events that a crashed write left in unfinished files and no finished file holds; returns them with their place.

    `lines` is the log as file_path, line_no and line. The events' own lines become new `.jsonl` files in one step,
    so added fields stay; earlier files are left alone, and a second run finds nothing to recover.
    Lines that are not one whole JSON object are set aside in `_unreadable-<run>`.
    """
    root, run = raw_log_root.rstrip("/"), new_run_id()
    raw_log.unfinished_lines(lines, whole=False).write.parquet(f"{root}/_unreadable-{run}")
    found = f"{root}/_recovered-{run}"
    raw_log.stranded_events(lines, suffixes).write.parquet(found)
    recovered = spark.read.parquet(found)
    fs.publish(spark, sinks.write_json_texts(recovered.select("line"), f"{root}/_landing-{run}"), f"{root}/recovered-{run}")
    return recovered.drop("line")


def decode_topic(spark: SparkSession, records: DataFrame, sidelined_path: str) -> DataFrame:
    """Raw events of topic messages; undecodable ones are written to `sidelined_path` with their position."""
    topic.undecodable(records).write.mode("append").parquet(sidelined_path)
    return topic.decode_messages(records)


def resume_group(
    spark: SparkSession, records: DataFrame, commits: DataFrame, group_id: str, landing: str, positions_path: str
) -> DataFrame:
    """Land the records that a consumer group has not read yet, then record its new positions.

    Returns the landed records. A run that stops in between leaves the positions as they
    were, so the next one reads the same records again.
    """
    topic.start_positions(records, commits, group_id).write.mode("errorifexists").parquet(landing)
    landed = spark.read.schema(records.schema).parquet(landing)
    topic.new_positions(landed, group_id).write.mode("append").parquet(positions_path)
    return landed


def topic_publish_job(
    spark: SparkSession,
    events: DataFrame,
    topic_name: str,
    kafka_options: dict[str, str] | None = None,
    topic_folder: str | None = None,
    publication: str | None = None,
) -> DataFrame:
    """Publish raw events (invalid ones included) as keyed messages; returns the messages.

    With `kafka_options` the messages go to Kafka (`write.format("kafka")`, which waits
    for every acknowledgement before the job ends). With `topic_folder` they are appended to a
    topic that is kept as files, see `topic.publish_to_folder`; a `publication` of your own
    name can be repeated safely.
    """
    if kafka_options is not None:
        messages = topic.encode_messages(events)
        messages.withColumn("topic", F.lit(topic_name)).write.format("kafka").options(**kafka_options).save()
        return messages
    if topic_folder is None:
        raise ValueError("give kafka_options or topic_folder")
    return topic.publish_to_folder(events, topic_folder, topic_name, publication or new_run_id())
