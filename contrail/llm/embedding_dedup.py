"""Near-duplicate embeddings, found by comparing blocks of vectors with each other.

Every vector belongs to the cell of its nearest centre, and large cells are cut into blocks. A
vector within reach of another lies at most that far beyond the plane between their cells, so it
is compared only with the blocks of cells that are near enough. Each pair of blocks is one task.
All links are found, also in groups of any size, but none is written down: a task returns for each
vector how many others it links with and the smallest one that links reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from contrail.llm.components import components
from contrail.llm.frames import packed, stored

#: Blocks that the vectors are cut into at least, unless these would hold fewer than so many, and the most bytes of one.
BLOCKS, FEWEST, BLOCK_BYTES = 12, 256, 32_000_000
#: Vectors compared at once with as many others.
TILE = 1_024


def unit_vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equally long vectors as one matrix, each scaled to length 1."""
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten().to_numpy(zero_copy_only=False)
    vectors = flat.reshape(len(column), -1).astype(float)
    return vectors / np.sqrt(np.einsum("nd,nd->n", vectors, vectors))[:, None]


def join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest place that each place is connected with, once `a` and `b` are linked too."""
    while len(a):
        x, y = roots[a], roots[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots != (further := roots[roots])).any():
            roots = further
    return roots


def links_between(left: np.ndarray, right: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs with at least this cosine, a tile at a time; of a matrix with itself, each pair once.

    Single precision decides where its error can't matter, double precision the rest.
    """
    error = (left.shape[1] + 4) * 2.0**-23
    narrow, other = left.astype(np.float32), right.astype(np.float32)
    for i in range(0, len(left), TILE):
        for j in range(i if left is right else 0, len(right), TILE):
            alike = narrow[i : i + TILE] @ other[j : j + TILE].T
            a, b = np.nonzero(alike >= least - error)
            unsure = alike[a, b] < least + error
            a, b = a + i, b + j
            keep = ~unsure
            keep[unsure] = np.einsum("nd,nd->n", left[a[unsure]], right[b[unsure]]) >= least
            if left is right:
                keep &= a < b
            yield a[keep], b[keep]


def _compared(least: float):
    """Task code: of two blocks, or one with itself, the vectors with links, their number and the smallest one reached."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids, n, vectors = rows["vec_id"].to_numpy(), rows["n"].to_numpy(), unit_vectors(rows["v"])
        first = rows["own"].to_numpy() == rows["low"].to_numpy()
        places = [np.flatnonzero(first), np.flatnonzero(~first)]
        left = vectors[places[0]]
        if rows["low"][0] == rows["high"][0]:
            places[1], right = places[0], left
        else:
            right = vectors[places[1]]
        roots, others = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for i, j in links_between(left, right, least):
            if len(i):
                a, b = places[0][i], places[1][j]
                np.add.at(others, a, n[b])
                np.add.at(others, b, n[a])
                roots = join_roots(roots, a, b)
        some = others > 0
        return pa.table({"a": ids[some], "b": ids[roots[some]], "others": others[some]})

    return run


def _cells(centres: np.ndarray):
    """Task code: how many vectors have each centre as their nearest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, n = np.unique((unit_vectors(batch.column("v")) @ centres.T).argmax(axis=1), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(n)], ["cell", "n"])

    return run


def _dealt(centres: np.ndarray, blocks: np.ndarray, least: float):
    """Task code: every vector once for each block that can hold vectors within its reach.

    `blocks` is the number of blocks of each cell. If x has centre a and y has centre b, then
    y(a - b) <= 0, so x(a - b) is at most the distance of x and y times that of a and b.
    """
    reach = np.sqrt(max(0.0, 2 - 2 * least))
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    start = np.cumsum(blocks) - blocks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = unit_vectors(batch.column("v")) @ centres.T
            cell = alike.argmax(axis=1)
            mixed = batch.column("vec_id").to_numpy().view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
            own = start[cell] + (mixed % blocks[cell].astype(np.uint64)).astype(np.int64)
            near = alike.max(axis=1, keepdims=True) - alike <= reach * apart[cell] + 1e-6
            for other in range(len(centres)):
                rows = np.flatnonzero(near[:, other])
                part = batch.take(pa.array(rows))
                for block in range(start[other], start[other] + blocks[other]) if len(rows) else ():
                    keys = np.minimum(own[rows], block), np.maximum(own[rows], block), own[rows]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, keys), *part.columns], ["low", "high", "own", *part.schema.names])

    return run


def linked_vectors(vectors: DataFrame, least: float) -> DataFrame:
    """Vectors with links to others of at least this cosine: (a, b, others).

    `vectors` has vec_id, n (how many rows the vector stands for) and v. A vector `a` can have
    several rows; `others` add up to all rows it links with, and the links from `a` to `b`
    connect what all links connect.
    """
    total, length = vectors.agg(F.count("*"), F.max(F.size("v"))).first()
    size = max(1, min(BLOCK_BYTES // (8 * (length or 1)), max(FEWEST, -(-total // BLOCKS))))
    chosen = vectors.orderBy(F.xxhash64("vec_id")).limit(max(1, -(-total // size))).select("v").toArrow()["v"]
    if not len(chosen):
        return vectors.select(F.col("vec_id").alias("a"), F.col("vec_id").alias("b"), F.col("n").alias("others"))
    centres = unit_vectors(chosen)
    blocks = np.ones(len(centres), np.int64)
    for cell, n in vectors.select("v").mapInArrow(_cells(centres), "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        blocks[cell] = -(-n // size)
    kind = T.StructType([T.StructField(c, T.LongType()) for c in ("low", "high", "own")] + vectors.schema.fields)
    dealt = vectors.mapInArrow(_dealt(centres, blocks, least), kind)
    return stored(dealt.groupBy("low", "high").applyInArrow(_compared(least), "a long, b long, others long"), "linked-vectors")


def near_duplicates(embeddings: DataFrame, least: float = 0.95) -> DataFrame:
    """Which vectors are nearly the same: vec_id, n_links, component_id, kept.

    Vectors link at a cosine of at least `least`; n_links counts the others that one links
    with, component_id is the smallest vec_id that links reach, and that one is kept.
    Vectors that are null, zero, or hold null or non-finite components link with nothing, and
    others only with vectors of their length. Equal vectors are searched for once. Rows that
    share a vec_id are one vector with all their links. Rows without a vec_id come back with no
    links; an empty table gives no rows.
    """
    rows = packed(embeddings, vec_id="vec_id", v="embedding")
    single = isinstance(getattr(rows.schema["v"].dataType, "elementType", None), T.FloatType)
    rows = rows.select(F.col("vec_id").cast("long"), F.col("v").cast("array<float>" if single else "array<double>"))
    fine = rows.where("vec_id is not null").where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))).where(F.exists("v", lambda x: x != 0))
    if not single:
        # The squares of such components would leave the range of numbers. Scaling changes no cosine.
        largest = F.array_max(F.transform("v", F.abs))
        fine = fine.withColumn("v", F.when(largest.between(1e-100, 1e100), F.col("v")).otherwise(F.transform("v", lambda x: x / largest)))
    keyed = fine.withColumn("same", F.sha2(F.concat_ws(",", F.col("v").cast("array<string>")), 256))
    classes = stored(keyed.groupBy("same").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("n"), F.first("v").alias("v")), "vector-classes")
    vectors = classes.select(F.col("first_id").alias("vec_id"), "n", "v")
    sizes = [size for (size,) in classes.select(F.size("v")).distinct().collect()] or [0]
    links = reduce(DataFrame.unionByName, (linked_vectors(vectors.where(F.size("v") == size), least) for size in sizes))
    others = links.groupBy("a").agg(F.sum("others").alias("others"))
    labels = components(links)
    linked = (
        classes.select("same", "first_id", "n").join(others, F.col("first_id") == F.col("a"), "left").join(labels, F.col("first_id") == F.col("id"), "left")
        .select("same", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id"))
    )
    found = keyed.select("vec_id", "same").distinct().join(linked, "same").drop("same").groupBy("vec_id").agg(F.sum("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    out = rows.select("vec_id").join(found, "vec_id", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every embedding its number of near duplicates and the group it belongs to."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
