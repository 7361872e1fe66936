"""Spark session settings, the shared work folder, and concurrent jobs.

Jobs that write intermediate tables or checkpoints put them under the folder named by
`spark.checkpoint.dir`, which on a cluster must be shared storage (HDFS, object store).
Only a local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import UTC, datetime
from typing import TypeVar

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

T = TypeVar("T")

DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "contrail", master: str | None = None, conf: dict[str, str] | None = None):
    """A Spark session with adaptive execution, UTC, ANSI mode and the UI off, plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from `spark.checkpoint.dir` (or the context's checkpoint folder). A local-mode
    session without either gets a new temporary folder, recorded as the context's
    checkpoint folder so later calls reuse it; a cluster session without it is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at shared storage visible to every executor"
        )
    # Recorded as the context's checkpoint folder (core settings cannot change at run time),
    # so later calls find it through getCheckpointDir().
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="contrail-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_id() -> str:
    """Sortable, unique id for one run: UTC time to the microsecond plus a random suffix."""
    return datetime.now(UTC).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder no earlier run used, under the shared folder."""
    return f"{shared_dir(spark)}/{purpose}/{new_run_id()}"


def concurrently(*steps: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs from driver threads and return their results in order.

    Spark schedules jobs submitted from several threads side by side, which keeps the
    cluster busy when one job's stages cannot fill it. The first failure is raised after
    every step has finished.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        wait(futures)
    return [f.result() for f in futures]
