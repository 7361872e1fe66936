"""Helpers shared by the text operators: whole rows as one column, and written intermediate tables."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from contrail.session import new_run_dir

ROW = "row"
BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def packed(df: DataFrame, **keys: str) -> DataFrame:
    """Every row as one struct column `row`, plus the named input columns under new names.

    `packed(docs, id="doc_id", text="text")` has the columns `row`, `id` and `text`. The
    struct's fields are numbered, so columns of the input can have any names, also names
    that an operator uses for itself or that differ only by case.
    """
    names = df.columns
    numbered = df.toDF(*(f"c{i}" for i in range(len(names))))
    picked = [F.col(f"c{names.index(source)}").alias(key) for key, source in keys.items()]
    return numbered.select(F.struct("*").alias(ROW), *picked)


def unpacked(rows: DataFrame, like: DataFrame, **changed: Column) -> DataFrame:
    """The reverse of `packed`: the columns of `like` again, those in `changed` with a new value."""
    names = like.columns
    columns = [
        changed[name].alias(f"c{i}") if name in changed else F.col(f"{ROW}.c{i}").alias(f"c{i}")
        for i, name in enumerate(names)
    ]
    return rows.select(*columns).toDF(*names)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame once under the shared work folder and read it back.

    Later steps then start from the files instead of computing the frame again, also
    after an executor is lost.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1_000) -> Iterator[None]:
    """Jobs that run inside send at most so many rows at once to Python.

    Whole texts are long, and a batch takes memory in the executor and in its Python
    worker. The session's own setting holds again afterwards.
    """
    before = spark.conf.get(BATCH_ROWS_SETTING)
    spark.conf.set(BATCH_ROWS_SETTING, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS_SETTING, before)


def give_back_memory() -> None:
    """Return to the system what this process has freed but keeps: Arrow's memory, and with glibc also that of numpy.

    Python workers are used again; what they keep would be missing to later stages.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """Batches cut into smaller ones, for task code whose results take more memory than the rows themselves."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
    give_back_memory()


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else. Pure ASCII text takes the much faster `lower`."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower())
    )
