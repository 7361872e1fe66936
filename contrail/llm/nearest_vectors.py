"""Nearest neighbours of many vectors at once, along several space-filling curves.

Each curve is a Hilbert ordering of the vectors, projected in another direction and shifted by
another amount, so that neighbours which one curve tears apart are close on another. Every curve
is cut into ranges. A query is compared with all vectors of its own range and of those next to it,
and what it finds along all curves is merged. How many ranges that takes is measured: a sample of
the queries is first compared with every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from contrail.llm.frames import packed, stored

CURVES = 8
#: A curve orders vectors by so many of their directions, each cut into 2 ** BITS steps.
DIRECTIONS, BITS = 7, 9
#: About so many vectors show where to cut the curves, and exactly so many queries how far to look along them.
CUT_SAMPLE, QUERY_SAMPLE = 100_000, 100
#: The share of true neighbours that the sampled queries must find.
LEAST_RECALL = 0.96
#: Vectors in a range, ranges of a curve, and candidates or queries that meet in one group, each about so many at most.
RANGE_ROWS, MOST_RANGES, BLOCK_ROWS = 1_000, 10_000, 20_000


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place of each grid cell, a row of `cells`, on the Hilbert curve through the whole grid.

    From the coarsest level down, each step undoes the reflection or exchange of axes of the part
    of the curve that the cell lies in; the Gray code of what remains is the place.
    """
    axes = cells.T.astype(np.int64)
    first = axes[0]
    for level in range(bits - 1, -1, -1):
        low = (1 << level) - 1
        for axis in axes:
            upper = axis >> level & 1 == 1
            exchange = np.where(upper, 0, (first ^ axis) & low)
            first ^= np.where(upper, low, exchange)
            axis ^= exchange
    for before, axis in zip(axes[:-1], axes[1:], strict=True):
        axis ^= before
    turns = np.zeros_like(first)
    for level in range(bits - 1, 0, -1):
        turns ^= np.where(axes[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    axes ^= turns
    keys = np.zeros_like(first)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    return keys


@dataclass
class Curves:
    """Directions, shift and scale of all curves, and where each is cut into ranges."""

    directions: np.ndarray
    low: np.ndarray
    width: np.ndarray
    shift: np.ndarray
    cuts: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """The place of each vector on each curve: one row for each curve."""
        out = []
        for directions, low, width, shift in zip(self.directions, self.low, self.width, self.shift, strict=True):
            # The vectors fill half of the grid, in another place for each curve.
            cells = ((vectors @ directions - low) / width + shift) * (1 << BITS - 1)
            out.append(hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1).astype(np.int64)))
        return np.array(out)

    def ranges(self, vectors: np.ndarray) -> np.ndarray:
        """The range of each vector on each curve."""
        return np.array([np.searchsorted(cuts, keys, side="right") for cuts, keys in zip(self.cuts, self.keys(vectors), strict=True)])


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equally long vectors as one matrix in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def fitted_curves(sample: np.ndarray, ranges: int, seed: int = 1) -> Curves:
    """Curves in random directions, cut into ranges of about equal size."""
    rng = np.random.default_rng(seed)
    length = sample.shape[1]
    # Rows are random directions at right angles, as far as the vectors have so many.
    directions = np.array([np.linalg.qr(rng.normal(size=(length, length)))[0][:, :DIRECTIONS] for _ in range(CURVES)])
    flat = np.einsum("nd,cdk->cnk", sample, directions)
    low = flat.min(axis=1)
    width = np.maximum((flat.max(axis=1) - low).max(axis=1), np.finfo(float).tiny)[:, None]
    curves = Curves(directions, low, width, rng.uniform(0, 1, (CURVES, directions.shape[2])), np.zeros((CURVES, 0), np.int64))
    ordered = np.sort(curves.keys(sample), axis=1)
    curves.cuts = ordered[:, np.linspace(0, len(sample), ranges + 1).astype(int)[1:-1]]
    return curves


def nearest_of(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its row, the ids of its `k` nearest vectors with other ids, and their distances; ties go to smaller ids."""
    largest = max(np.abs(queries).max(initial=0), np.abs(vectors).max(initial=0)) or 1.0
    a, b = queries / largest, vectors / largest
    squares = np.einsum("nd,nd->n", b, b)
    # Rounding can change the order of distances that differ by less than this.
    error = 1e-13 * a.shape[1]
    most = k + 1 if len(np.unique(ids)) == len(ids) else len(ids)
    for start in range(0, len(a), 256):
        part = a[start : start + 256]
        rough = np.einsum("nd,nd->n", part, part)[:, None] + squares - 2 * part @ b.T
        limit = np.partition(rough, most - 1, axis=1)[:, most - 1] if most < len(ids) else np.full(len(part), np.inf)
        for i, row in enumerate(rough):
            near = np.flatnonzero(row <= limit[i] + error)
            near = near[ids[near] != query_ids[start + i]]
            apart = vectors[near] - queries[start + i]
            scale = np.abs(apart).max(axis=1, initial=0)
            scale[scale == 0] = 1
            distance = scale * np.sqrt(np.square(apart / scale[:, None]).sum(axis=1))
            order = np.lexsort((ids[near], distance))
            order = order[np.sort(np.unique(ids[near][order], return_index=True)[1])][:k]
            yield start + i, ids[near][order], distance[order]


FOUND = "query_id long, vec_id long, score double"


def _found_table(query_ids: np.ndarray, found: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> dict[str, pa.Array]:
    rows = list(found)
    return {
        "query_id": pa.array(np.repeat(query_ids[[i for i, *_ in rows]], [len(ids) for _, ids, _ in rows]) if rows else [], pa.int64()),
        "vec_id": pa.array(np.concatenate([ids for _, ids, _ in rows]) if rows else [], pa.int64()),
        "score": pa.array(np.concatenate([score for *_, score in rows]) if rows else [], pa.float64()),
    }


def _scanned(queries: np.ndarray, query_ids: np.ndarray, k: int):
    """Task code: the nearest vectors of a batch for a few queries, with the vectors themselves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            if len(ids):
                columns = _found_table(query_ids, nearest_of(queries, query_ids, matrix(batch.column("v")), ids, k))
                order = np.argsort(ids, kind="stable")
                place = order[np.searchsorted(ids[order], columns["vec_id"].to_numpy())]
                yield pa.RecordBatch.from_arrays([*columns.values(), batch.column("v").take(pa.array(place))], [*columns, "v"])

    return run


def _counted(curves: Curves):
    """Task code: how many candidates and queries each range of each curve has."""
    ranges = curves.cuts.shape[1] + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            for curve, own in enumerate(curves.ranges(matrix(batch.column("v")))) if len(batch) else ():
                n = [np.bincount(own[rows], minlength=ranges) for rows in (~asks, asks)]
                some = np.flatnonzero(n[0] + n[1])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), curve)), pa.array(some), *(pa.array(x[some]) for x in n)], ["curve", "range", "candidates", "queries"])

    return run


@dataclass
class Groups:
    """How each range of each curve is divided among tasks.

    Its candidates are cut into `blocks`, and the queries within `reach` into `parts`; every block
    meets every part in a group of its own, numbered from `first` on.
    """

    reach: int
    blocks: np.ndarray
    parts: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, candidates: np.ndarray, queries: np.ndarray, reach: int) -> Groups:
        total = np.cumsum(np.pad(queries, ((0, 0), (reach + 1, reach))), axis=1)
        near = total[:, 2 * reach + 1 :] - total[:, : -2 * reach - 1]
        blocks, parts = (np.maximum(1, -(-n // BLOCK_ROWS)) for n in (candidates, near))
        groups = blocks * parts
        return cls(reach, blocks, parts, (np.cumsum(groups) - groups.ravel()).reshape(groups.shape))

    def of_candidates(self, curve: int, ranges: np.ndarray, mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and groups: each candidate once for every part of the queries."""
        parts = self.parts[curve, ranges]
        rows = np.repeat(np.arange(len(ranges)), parts)
        part = np.arange(len(rows)) - np.repeat(np.cumsum(parts) - parts, parts)
        return rows, (self.first[curve, ranges] + mixed % self.blocks[curve, ranges] * parts)[rows] + part

    def of_queries(self, curve: int, ranges: np.ndarray, mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and groups: each query once for every block of the ranges within reach."""
        low, high = np.maximum(ranges - self.reach, 0), np.minimum(ranges + self.reach + 1, self.blocks.shape[1])
        rows = np.repeat(np.arange(len(ranges)), high - low)
        there = low[rows] + np.arange(len(rows)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        blocks = self.blocks[curve, there]
        again = np.repeat(np.arange(len(rows)), blocks)
        block = np.arange(len(again)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        rows, there = rows[again], there[again]
        parts = self.parts[curve, there]
        return rows, self.first[curve, there] + block * parts + mixed[rows] % parts


def _dealt(curves: Curves, groups: Groups):
    """Task code: candidates and queries, for each curve and each group where they meet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            mixed = (batch.column("vec_id").to_numpy().view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
            for curve, ranges in enumerate(curves.ranges(matrix(batch.column("v")))) if len(batch) else ():
                for own, deal in ((np.flatnonzero(~asks), groups.of_candidates), (np.flatnonzero(asks), groups.of_queries)):
                    rows, group = deal(curve, ranges[own], mixed[own])
                    for at in range(0, len(rows), 10_000):
                        part = batch.take(pa.array(own[rows[at : at + 10_000]]))
                        yield pa.RecordBatch.from_arrays([pa.array(group[at : at + 10_000]), *part.columns], ["group", *part.schema.names])

    return run


def _searched(k: int):
    """Task code: the nearest candidates of one group for each of its queries."""

    def run(rows: pa.Table) -> pa.Table:
        asks = rows["asks"].to_numpy()
        queries, others = rows.filter(pa.array(asks)), rows.filter(pa.array(~asks))
        ids = queries["vec_id"].to_numpy()
        if not len(queries) or not len(others):
            return pa.table(_found_table(ids, iter(())))
        return pa.table(_found_table(ids, nearest_of(matrix(queries["v"]), ids, matrix(others["v"]), others["vec_id"].to_numpy(), k)))

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    """The `k` nearest of what was found for each query, each vector once, with its rank."""
    kinds = [c for c in found.columns if c not in ("query_id", "vec_id", "score")]
    once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"), *(F.first(c).alias(c) for c in kinds))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k)


def reach_of(curves: Curves, queries: np.ndarray, neighbours: np.ndarray) -> int:
    """How many ranges to look at on either side so that enough of these queries' true neighbours are found."""
    apart = np.sort(np.abs(curves.ranges(queries) - curves.ranges(neighbours)).min(axis=0))
    return int(apart[int(np.ceil(LEAST_RECALL * len(apart))) - 1])


def _search(vectors: DataFrame, total: int, k: int) -> DataFrame:
    """Neighbours among vectors of one length; `vectors` has vec_id, v and asks: whether the row is a query or a candidate."""
    mixed = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))
    share = min(1.0, CUT_SAMPLE / total)
    sample = matrix(vectors.where(mixed <= int(share * (1 << 30))).select("v").toArrow()["v"])
    asked = vectors.where("asks").orderBy(F.xxhash64("vec_id"), "vec_id").limit(QUERY_SAMPLE).select("vec_id", "v").toArrow()
    if not len(asked) or not len(sample):
        return vectors.select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    curves = fitted_curves(sample, int(min(MOST_RANGES, max(1, total // RANGE_ROWS))))
    queries, query_ids = matrix(asked["v"]), asked["vec_id"].to_numpy()
    kind = T.StructType.fromDDL(FOUND).add(vectors.schema["v"])
    true = _best(vectors.where("not asks").mapInArrow(_scanned(queries, query_ids, k), kind), k).select("query_id", "v").toArrow()
    reach = 0
    if len(true):
        place = {vec_id: i for i, vec_id in enumerate(query_ids.tolist())}
        reach = reach_of(curves, queries[[place[i] for i in true["query_id"].to_pylist()]], matrix(true["v"]))
    counts = np.zeros((2, CURVES, curves.cuts.shape[1] + 1), np.int64)
    counted = vectors.mapInArrow(_counted(curves), "curve long, range long, candidates long, queries long")
    for curve, own, *n in counted.groupBy("curve", "range").agg(F.sum("candidates"), F.sum("queries")).collect():
        counts[:, curve, own] = n
    kind = T.StructType([T.StructField("group", T.LongType()), *vectors.schema.fields])
    dealt = vectors.mapInArrow(_dealt(curves, Groups.of(*counts, reach)), kind)
    return dealt.groupBy("group").applyInArrow(_searched(k), FOUND)


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The `k` vectors nearest to each query by Euclidean distance: query_id, rank, vec_id, score.

    Queries are the rows where `is_query`, a condition on `vec_id`, holds; all rows with another
    vec_id are candidates. Neighbours are ranked from 1, ties by vec_id. On average at least about
    95 % of the true ones are found; scores are exact. Of equal vectors only the k + 1 smallest ids
    can be among the nearest, so no more are compared. Vectors are compared with others of their
    length. Those that are null, zero or hold null or non-finite components take no part, nor do
    rows without a vec_id. Rows that share a vec_id count as one vector, as far away as the nearest
    of them. A table without queries or candidates gives no rows.
    """
    rows = packed(embeddings, vec_id="vec_id", v="embedding")
    single = isinstance(getattr(rows.schema["v"].dataType, "elementType", None), T.FloatType)
    rows = rows.select(F.col("vec_id").cast("long"), F.col("v").cast("array<float>" if single else "array<double>"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    copy = F.dense_rank().over(Window.partitionBy("v").orderBy("vec_id"))
    firsts = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("vec_id", "v", F.lit(False).alias("asks"))
    queries = rows.where(is_query).select("vec_id", "v", F.lit(True).alias("asks"))
    vectors = stored(firsts.unionByName(queries), "vectors").withColumn("d", F.size("v"))
    sizes = vectors.groupBy("d").count().collect()
    found = [_search(vectors.where(F.col("d") == d).drop("d"), n, k) for d, n in sizes]
    if not found:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    return _best(reduce(DataFrame.unionByName, found), k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
