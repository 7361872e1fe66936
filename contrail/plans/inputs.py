"""Readers for the landed input tables in a data folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATE_EVENTS = "state_events"
STATE_SNAPSHOTS = "state_snapshots"
TOPIC_RECORDS = "topic_records"
RAW_LOG_LINES = "raw_log_lines"
CONSUMER_COMMITS = "consumer_commits"


def table_path(data_dir: str, name: str) -> str:
    """Path of one landed table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def state_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event log as landed: one row per JSON line, with landing lineage."""
    return read_table(spark, data_dir, STATE_EVENTS)


def state_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed API responses: one row per fetch."""
    return read_table(spark, data_dir, STATE_SNAPSHOTS)


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the keyed event topic, as a stream source delivers them."""
    return read_table(spark, data_dir, TOPIC_RECORDS)


def topic_record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same records as a stream."""
    # As a pattern, the path can also name a single file, which a stream would refuse otherwise.
    return spark.readStream.schema(topic_records(spark, data_dir).schema).parquet(f"{table_path(data_dir, TOPIC_RECORDS)}*")


def raw_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON Lines raw log as text: one row per line of each file."""
    return read_table(spark, data_dir, RAW_LOG_LINES)


def consumer_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed positions of consumer groups on the topic."""
    return read_table(spark, data_dir, CONSUMER_COMMITS)
