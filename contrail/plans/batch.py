"""Named results over a data folder of landed input tables.

Each function takes `(spark, data_dir)`, where `data_dir` holds the landed tables
(`state_events`, `state_snapshots`, `topic_records`, `raw_log_lines`, `consumer_commits`,
one Parquet table each), and returns a DataFrame. Results that the contract defines over
*stored* tables build a fresh warehouse run under the session's shared folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.functions import contract as C
from contrail.operators import airspace, curate, diagnostics, marts, monitoring, quality, tracks
from contrail.plans import inputs, jobs
from contrail.session import new_run_dir
from contrail.sources import raw_log, sinks, snapshots, topic

# ---------------------------------------------------------------- curation


def positions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated positions: raw events passing all six rules, typed, normalised and banded."""
    return curate.positions_clean(inputs.state_events(spark, data_dir))


def positions_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: raw events failing any rule, unchanged, with every failed rule named."""
    return curate.positions_rejected(inputs.state_events(spark, data_dir))


# ---------------------------------------------------------------- marts


def country_airspace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin country: distinct aircraft, events, mean altitude and speed, airborne events, latest time."""
    return marts.country_airspace(positions_clean(spark, data_dir))


def country_airspace_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country mart in reporting order: most aircraft, then most events."""
    return marts.sort_country_airspace(country_airspace(spark, data_dir))


def country_airspace_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country mart with sketch-estimated distinct aircraft, for very large inputs."""
    return marts.country_airspace_estimated(positions_clean(spark, data_dir))


def altitude_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per altitude band: events, distinct aircraft and mean speed."""
    return marts.altitude_distribution(positions_clean(spark, data_dir))


def altitude_distribution_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The altitude mart in reporting order: busiest band first."""
    return marts.sort_altitude_distribution(altitude_distribution(spark, data_dir))


def altitude_distribution_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The altitude mart with sketch-estimated distinct aircraft per band."""
    return marts.altitude_distribution_estimated(positions_clean(spark, data_dir))


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest curated row per aircraft."""
    return marts.latest_state(positions_clean(spark, data_dir))


def latest_state_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest curated row per aircraft with its rank column (always 1)."""
    return marts.latest_state_ranked(positions_clean(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of run counts: raw, clean, rejected, distinct aircraft, countries, bands, acceptance rate."""
    raw = inputs.state_events(spark, data_dir)
    return marts.run_summary(raw, curate.positions_clean(raw), curate.positions_rejected(raw))


def run_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run summary with sketch-estimated distinct counts."""
    raw = inputs.state_events(spark, data_dir)
    return marts.run_summary_estimated(raw, curate.positions_clean(raw), curate.positions_rejected(raw))


def mart_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each gold mart, labelled by qualified table name."""
    clean = positions_clean(spark, data_dir)
    return marts.mart_row_counts(
        marts.country_airspace(clean), marts.altitude_distribution(clean), marts.latest_state(clean)
    )


# ---------------------------------------------------------------- diagnostics


def rejection_reason_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct rejection reason strings (each combination counts once)."""
    return diagnostics.rejection_reason_count(positions_rejected(spark, data_dir))


def rejection_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined events per exact reason string, with how many rules it names."""
    return diagnostics.rejection_reason_breakdown(positions_rejected(spark, data_dir))


def rejection_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined events per single rule; a row failing several rules counts under each."""
    return diagnostics.rejection_label_counts(positions_rejected(spark, data_dir))


def acceptance_by_landed_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: raw, accepted and quarantined events and the acceptance rate."""
    return diagnostics.acceptance_by_landed_file(inputs.state_events(spark, data_dir))


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events landed more than once, with copies and the files they came from."""
    return diagnostics.duplicate_events(inputs.state_events(spark, data_dir))


def aircraft_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft whose raw address arrives in several spellings (case, padding)."""
    return diagnostics.aircraft_id_variants(inputs.state_events(spark, data_dir))


def late_landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per landing-delay bucket, to see how far behind producers land."""
    return diagnostics.late_landing_profile(inputs.state_events(spark, data_dir))


def landing_delay_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per landing-delay bucket and producer label, to compare producers."""
    return diagnostics.late_landing_profile(inputs.state_events(spark, data_dir), by=("source",))


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position events, distinct aircraft and airborne events per UTC day and country."""
    return diagnostics.daily_traffic(positions_clean(spark, data_dir))


def country_text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country names that differ only by case or surrounding spaces."""
    return diagnostics.country_text_variants(positions_clean(spark, data_dir))


def callsign_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft seen under more than one callsign."""
    return diagnostics.callsign_changes(positions_clean(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive fixes of one aircraft implying an impossible ground speed."""
    return tracks.position_jumps(positions_clean(spark, data_dir))


def aircraft_daily_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixes, first and last position and distance flown per aircraft and UTC day."""
    return tracks.daily_tracks(positions_clean(spark, data_dir))


def aircraft_flights(spark: SparkSession, data_dir: str, max_gap_hours: float = 2.0) -> DataFrame:
    """Every aircraft's flights, separated by time on the ground or long silence."""
    return tracks.flights(positions_clean(spark, data_dir), max_gap_hours)


def airspace_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airborne fixes, aircraft and the busiest hour per one-degree cell."""
    return airspace.density(positions_clean(spark, data_dir))


def airborne_peaks(spark: SparkSession, data_dir: str, max_gap_hours: float = 2.0) -> DataFrame:
    """The most aircraft in the air at one instant of each hour, and when."""
    return airspace.peaks(aircraft_flights(spark, data_dir, max_gap_hours))


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of airborne aircraft that came close in time, distance and altitude, per day."""
    return airspace.close_encounters(positions_clean(spark, data_dir))


def stale_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft silent for more than an hour at the end of the log."""
    return tracks.stale_aircraft(positions_clean(spark, data_dir))


def _rule(label: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return diagnostics.rule_failures(inputs.state_events(spark, data_dir), label)

    run.__name__ = f"rule_failures_{label}"
    run.__doc__ = f"Raw events failing the `{label}` rule, whatever the other rules say."
    return run


rule_observed_at = _rule(C.MISSING_OBSERVED_AT)
rule_icao24 = _rule(C.MISSING_ICAO24)
rule_longitude = _rule(C.INVALID_LONGITUDE)
rule_latitude = _rule(C.INVALID_LATITUDE)
rule_velocity = _rule(C.INVALID_VELOCITY)
rule_altitude = _rule(C.INVALID_ALTITUDE)


# ---------------------------------------------------------------- raw log, snapshots, topic


def jsonl_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze from the raw log: every line of every complete file, fields aligned by name."""
    return raw_log.scan_raw_log(inputs.raw_log_lines(spark, data_dir))


def raw_log_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema drift: per field, the files and lines holding it and how often it is null."""
    return raw_log.field_profile(inputs.raw_log_lines(spark, data_dir))


def snapshot_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per state vector of every landed API response, element text as written."""
    return snapshots.explode_snapshots(inputs.state_snapshots(spark, data_dir))


def state_vector_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw event per state vector, positional fields named."""
    return snapshots.normalize_state_vectors(snapshots.explode_snapshots_typed(inputs.state_snapshots(spark, data_dir)))


def nearest_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each airborne aircraft in every API response, the nearest other one and its distance."""
    vectors = snapshots.explode_snapshots_typed(inputs.state_snapshots(spark, data_dir))
    return airspace.nearest_traffic(snapshots.normalize_state_vectors(vectors, carry=("snapshot_id",)))


def log_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How old the log's newest position of each aircraft was when an API response showed it."""
    vectors = snapshots.explode_snapshots_typed(inputs.state_snapshots(spark, data_dir))
    seen = snapshots.normalize_state_vectors(vectors, carry=("snapshot_id", "fetched_at"))
    return monitoring.log_freshness(seen, inputs.state_events(spark, data_dir))


def snapshot_duplicate_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """API responses stored more than once under new snapshot ids."""
    return snapshots.duplicate_fetches(inputs.state_snapshots(spark, data_dir))


def topic_retry_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages sent more than once (same key and value at several offsets)."""
    return topic.retried_records(inputs.topic_records(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unread records of each consumer group on each topic partition, and the oldest one waiting."""
    return topic.consumer_lag(inputs.topic_records(spark, data_dir), inputs.consumer_commits(spark, data_dir))


def topic_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw event as a keyed topic message."""
    return topic.encode_messages(inputs.state_events(spark, data_dir))


def topic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events decoded from topic messages; undecodable ones give no row and are set aside."""
    return jobs.decode_topic(spark, inputs.topic_records(spark, data_dir), new_run_dir(spark, "undecodable"))


def topic_key_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, distinct keys and the heaviest key."""
    return topic.key_distribution(inputs.topic_records(spark, data_dir))


# The consumer group whose start position `stream_resume_replay` reports.
DEFAULT_CONSUMER_GROUP = "warehouse-sink"


def stream_resume_replay(spark: SparkSession, data_dir: str, group_id: str = DEFAULT_CONSUMER_GROUP) -> DataFrame:
    """The records a consumer group reads on start, landed: after its commits, or everything."""
    records, commits = inputs.topic_records(spark, data_dir), inputs.consumer_commits(spark, data_dir)
    run = new_run_dir(spark, "resumed-groups")
    landed = jobs.resume_group(spark, records, commits, group_id, f"{run}/records", f"{run}/positions")
    return landed.select("partition", "offset", "key", "value")


# ---------------------------------------------------------------- sinks


def jsonl_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every raw event as JSON Lines into a new landing folder and read it back."""
    events = inputs.state_events(spark, data_dir)
    target = sinks.land_jsonl(events, f"{new_run_dir(spark, 'jsonl-landings')}/events")
    return sinks.read_jsonl(spark, target, events.schema)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gold marts and run summary of a freshly built warehouse as CSV; rows per file."""
    built = _warehouse_from_events(spark, data_dir)
    return jobs.export_gold_csv(spark, built, new_run_dir(spark, "exports"))


# ---------------------------------------------------------------- stored warehouse


def _warehouse_from_events(spark: SparkSession, data_dir: str) -> jobs.BuiltWarehouse:
    """A new warehouse run whose bronze is every state_events row."""
    return jobs.build_warehouse(spark, inputs.state_events(spark, data_dir), new_run_dir(spark, "warehouse"))


def staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored clean table exposed as the staging model view."""
    built = _warehouse_from_events(spark, data_dir)
    return built.warehouse.register_staging_view(built.run)


def _gate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine gate values (one wide row) over a warehouse built from every state_events row."""
    return quality.gate_values(jobs.gate_inputs(_warehouse_from_events(spark, data_dir)))


def quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine release gates over a freshly built warehouse, each PASS or FAIL."""
    return quality.quality_gates(_gate_values(spark, data_dir))


def _gate(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return quality.gate(_gate_values(spark, data_dir), name)

    run.__name__ = f"gate_{name}"
    run.__doc__ = f"Release gate `{name}` over a warehouse built from every state_events row."
    return run


gate_silver_has_events = _gate("silver_has_events")
gate_icao24_present = _gate("icao24_present")
gate_valid_coordinates = _gate("valid_coordinates")
gate_valid_speed = _gate("valid_speed")
gate_valid_altitude = _gate("valid_altitude")
gate_raw_events_reconciled = _gate("raw_events_reconciled")
gate_latest_state_unique = _gate("latest_state_unique")
gate_altitude_band_known = _gate("altitude_band_known")
gate_gold_marts_have_rows = _gate("gold_marts_have_rows")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON quality-evidence record of a freshly built warehouse, read back."""
    built = _warehouse_from_events(spark, data_dir)
    return jobs.evaluate_quality(spark, built, new_run_dir(spark, "reports")).report


def _models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four modelled tables built over a freshly built warehouse."""
    built = _warehouse_from_events(spark, data_dir)
    return jobs.build_models(spark, built, new_run_dir(spark, "models"))


def test_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the eight declared not-null column tests."""
    return quality.not_null_failures(_models(spark, data_dir))


def test_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated aircraft addresses in the ranked latest-state model."""
    return quality.unique_failures(_models(spark, data_dir)[jobs.MODEL_LATEST], "icao24")


def test_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown altitude bands in the altitude mart."""
    model, column, accepted = quality.ACCEPTED_VALUES_TEST
    return quality.accepted_values_failures(_models(spark, data_dir)[model], column, accepted)


# ---------------------------------------------------------------- jobs


def warehouse_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from the raw log table (complete files only) and export CSVs; the run summary."""
    bronze = raw_log.scan_raw_log(inputs.raw_log_lines(spark, data_dir))
    built = jobs.build_warehouse(spark, bronze, new_run_dir(spark, "warehouse"), register=True)
    jobs.export_gold_csv(spark, built, new_run_dir(spark, "exports"))
    return built.table(C.GOLD_SUMMARY)


def quality_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate a built warehouse and write the evidence."""
    root = new_run_dir(spark, "warehouse")
    jobs.build_warehouse(spark, inputs.state_events(spark, data_dir), root)
    return jobs.quality_check_job(spark, root, new_run_dir(spark, "reports"), raise_on_failure=False)


def model_build_and_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modelled layer and run its ten declared column tests."""
    root = new_run_dir(spark, "warehouse")
    jobs.build_warehouse(spark, inputs.state_events(spark, data_dir), root)
    return jobs.model_build_and_test_job(spark, root, new_run_dir(spark, "models"))


def release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, gate, write evidence and export only when every gate passes."""
    return jobs.release_job(
        spark,
        inputs.raw_log_lines(spark, data_dir),
        new_run_dir(spark, "warehouse"),
        new_run_dir(spark, "reports"),
        new_run_dir(spark, "exports"),
        raise_on_failure=False,
    )


def contract_compatibility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw-log file judged by the event contract, with the fields that are missing, added or mistyped."""
    return jobs.contract_compatibility_job(spark, inputs.raw_log_lines(spark, data_dir), new_run_dir(spark, "reports"), raise_on_failure=False)


def raw_log_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log rewritten with every event once, by landing date."""
    return jobs.raw_log_compaction_job(spark, inputs.state_events(spark, data_dir), f"{new_run_dir(spark, 'compacted')}/raw-log")


def contract_revision_job(spark: SparkSession, data_dir: str, altitude_range: tuple[float, float] = (-500.0, 18_000.0)) -> DataFrame:
    """What moves between clean and quarantine when the altitude bounds of a built warehouse change."""
    root = new_run_dir(spark, "warehouse")
    jobs.build_warehouse(spark, inputs.state_events(spark, data_dir), root)
    return jobs.contract_revision_job(spark, root, new_run_dir(spark, "reports"), altitude_range, raise_on_failure=False)


def feed_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly volume, rejections and landing delay of the feed, with alerts on unusual values."""
    return jobs.feed_metrics_job(spark, inputs.state_events(spark, data_dir), new_run_dir(spark, "feed-metrics"))


def unfinished_file_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events recovered from unfinished raw-log files."""
    return jobs.unfinished_file_recovery_job(spark, inputs.raw_log_lines(spark, data_dir), new_run_dir(spark, "raw-log"))


def snapshot_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every fetched API response in the raw log as JSON Lines events."""
    return jobs.snapshot_landing_job(spark, inputs.state_snapshots(spark, data_dir), new_run_dir(spark, "raw-log"))


# Topic name used when publishing the event log.
EVENT_TOPIC = "aircraft.states"


def topic_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every raw event to a topic folder and return the messages read back."""
    folder = new_run_dir(spark, "topic")
    jobs.topic_publish_job(spark, inputs.state_events(spark, data_dir), EVENT_TOPIC, topic_folder=folder)
    return spark.read.parquet(folder).select("key", "value")
