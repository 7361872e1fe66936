"""The layered warehouse: bronze, silver and gold Parquet tables, replaced run by run.

A build writes every table of one run into a new folder `<root>/runs/<run_id>/<layer>/<table>`
and then appends the run to the commit log `<root>/_runs`. Readers open the latest
committed run, so a rebuild replaces all tables at once and a reader never sees a
half-built warehouse. Nothing is deleted; old runs stay until an operator's retention
policy removes them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import contract as C
from contrail.session import new_run_id

STAGING_VIEW = "stg_aircraft_positions"

_RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("kept", T.MapType(T.StringType(), T.StringType()), True),
    ]
)


class WarehouseMissing(FileNotFoundError):
    """No committed warehouse run exists at the given root."""


@dataclass(frozen=True)
class WarehouseRun:
    """One build of the warehouse: its id, its folder, and where the tables lie that it keeps from an earlier run."""
    run_id: str
    path: str
    kept: dict[str, str] = field(default_factory=dict, hash=False)

    def table_path(self, table: tuple[str, str]) -> str:
        return self.kept.get(C.qualified(table)) or f"{self.path}/{table[0]}/{table[1]}"


class Warehouse:
    """Layered Parquet tables under one root, replaced run by run through the run log."""
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _run_log(self) -> str:
        return f"{self.root}/_runs"

    def start_run(self, keep: tuple[tuple[str, str], ...] = (), of: WarehouseRun | None = None) -> WarehouseRun:
        """A new run, which can `keep` tables `of` an earlier one without writing them again."""
        run_id = new_run_id()
        return WarehouseRun(run_id, f"{self.root}/runs/{run_id}", {C.qualified(t): of.table_path(t) for t in keep})

    def write(self, run: WarehouseRun, table: tuple[str, str], df: DataFrame) -> DataFrame:
        """Store a table in the run's folder and return it read back from storage.

        Reading back cuts the lineage, so later tables build on stored data and a lost
        executor costs at most the table being written.
        """
        path = run.table_path(table)
        df.write.mode("errorifexists").parquet(path)
        schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
        return self.spark.read.schema(schema).parquet(path)

    def commit(self, run: WarehouseRun) -> None:
        row = [(run.run_id, run.path, datetime.now(UTC), run.kept)]
        self.spark.createDataFrame(row, _RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._run_log)

    def current(self) -> WarehouseRun:
        """The latest committed run; WarehouseMissing when there is none."""
        try:
            log = self.spark.read.schema(_RUN_LOG_SCHEMA).parquet(self._run_log)
            latest = log.orderBy(F.desc("run_id")).limit(1).collect()
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                raise WarehouseMissing(f"warehouse not found: {self.root}") from e
            raise
        if not latest:
            raise WarehouseMissing(f"warehouse not found: {self.root}")
        return WarehouseRun(latest[0]["run_id"], latest[0]["path"], latest[0]["kept"] or {})

    def table(self, table: tuple[str, str], run: WarehouseRun | None = None) -> DataFrame:
        run = run or self.current()
        try:
            return self.spark.read.parquet(run.table_path(table))
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                raise WarehouseMissing(f"table {C.qualified(table)} missing in {run.path}") from e
            raise

    def register_tables(self, run: WarehouseRun, tables: list[tuple[str, str]]) -> None:
        """Expose a run's tables in the session catalog as `layer.table`.

        Creates the layer namespaces if absent (their own folder under the root) and points
        each table at the run's folder. A later run replaces the catalog entry of an external
        table, so its schema follows the new run (bronze's columns follow the log's fields);
        dropping an external entry removes only metadata, never files. A managed table of
        the same name is left alone and reported as an error.
        """
        for layer in dict.fromkeys(t[0] for t in tables):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/catalog/{layer}'")
        for table in tables:
            name, path = C.qualified(table), run.table_path(table)
            if self.spark.catalog.tableExists(name):
                kind = self.spark.catalog.getTable(name).tableType
                if kind != "EXTERNAL":
                    raise RuntimeError(f"{name} exists as a {kind} table; not replacing it")
                self.spark.sql(f"DROP TABLE {name}")
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")

    def register_staging_view(self, run: WarehouseRun | None = None) -> DataFrame:
        """Expose the stored clean table as the staging model view, with its thirteen columns."""
        staging = self.table(C.SILVER_CLEAN, run).select(*C.CLEAN_COLUMNS)
        staging.createOrReplaceTempView(STAGING_VIEW)
        return self.spark.table(STAGING_VIEW)
