"""Streams equal the batch results over the same rows, across a stop and restart and with late files."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F
from contrail.operators import curate
from contrail.session import new_run_dir
from contrail.streaming import curation


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/state_events.parquet")


def _run_in_two_waves(spark, raw, start):
    """Land three files (the last one holds the earliest landings), stop after the first two, resume."""
    run = new_run_dir(spark, "test-stream")
    folder, checkpoint, sink = f"{run}/in", f"{run}/cp", f"{run}/sink"
    keyed = raw.withColumn("_t", F.unix_micros("landed_at"))
    q1, q2 = keyed.approxQuantile("_t", [1 / 3, 2 / 3], 0.01)
    slices = [
        keyed.where(F.col("_t") > q1).where(F.col("_t") <= q2),
        keyed.where(F.col("_t") > q2),
        keyed.where(F.col("_t") <= q1),
    ]
    stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", "1")
    for wave in (slices[:2], slices[2:]):
        for s in wave:
            s.drop("_t").coalesce(1).write.mode("append").parquet(folder)
        start(stream.parquet(folder), sink, checkpoint).awaitTermination()
    return sink


def test_quarantine_stream_equals_batch(spark, raw):
    sink = _run_in_two_waves(spark, raw, curation.start_quarantine)
    assert _rows(curation.read_clean(spark, sink)) == _rows(curate.positions_clean(raw))
    want = curate.positions_rejected(raw)
    assert _rows(curation.read_quarantine(spark, sink).select(*want.columns)) == _rows(want)


def _records(spark, name, n):
    """Made-up records of one topic."""
    rows = [(name, 0, i, b"ab0001", f'{{"icao24": "{name}{i}"}}'.encode()) for i in range(n)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary")
