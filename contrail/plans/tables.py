"""Tables of the warehouse's layers, each built alone, stored as a new run and returned as stored.

A build of all layers at once is `jobs.build_warehouse`; these are for a caller who wants
one table of a data folder, see `batch` for what each holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.functions import contract as C
from contrail.plans import batch
from contrail.session import new_run_dir
from contrail.sources.warehouse import Warehouse


def _stored(spark: SparkSession, table: tuple[str, str], df: DataFrame) -> DataFrame:
    """Write one table as a committed run of its own and return it read back."""
    warehouse = Warehouse(spark, new_run_dir(spark, "warehouse"))
    run = warehouse.start_run()
    written = warehouse.write(run, table, df)
    warehouse.commit(run)
    return written


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze: every line of the raw log's complete files."""
    return _stored(spark, C.BRONZE_EVENTS, batch.jsonl_scan(spark, data_dir))


def positions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver: the curated positions."""
    return _stored(spark, C.SILVER_CLEAN, batch.positions_clean(spark, data_dir))


def positions_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver: the quarantine, with the failed rules of each event."""
    return _stored(spark, C.SILVER_REJECTED, batch.positions_rejected(spark, data_dir))


def country_airspace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold: traffic per origin country."""
    return _stored(spark, C.GOLD_COUNTRY, batch.country_airspace(spark, data_dir))


def altitude_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold: traffic per altitude band."""
    return _stored(spark, C.GOLD_ALTITUDE, batch.altitude_distribution(spark, data_dir))


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold: the newest curated row per aircraft."""
    return _stored(spark, C.GOLD_LATEST, batch.latest_state(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold: the run's counts in one row."""
    return _stored(spark, C.GOLD_SUMMARY, batch.run_summary(spark, data_dir))
