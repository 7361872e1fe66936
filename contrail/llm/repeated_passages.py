"""Removal of repeated passages: of every string of 100 bytes that occurs again, the first copy stays.

Positions are ordered by document id, then by place. Suffixes are dealt to shards by the
smallest hash within their first 100 bytes, so suffixes that agree on those meet. In a shard
they are sorted by a hash of these 100 bytes, equal ones by position. So a suffix repeats an
earlier string of 100 bytes exactly if the one before it has the same hash.

Only suffixes that may have a match are sent at all: a Bloom filter of repeated hashes rules out
the others. And each task first settles the matches among its own texts, so a passage that stands
in a third of all documents is sent once per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from contrail.llm.bloom import BLOCK_BITS, BLOCKS, filter_of, maybe_in
from contrail.llm.frames import packed, stored
from contrail.llm.shingles import mixed, text_buffer

LENGTH = 100
#: A shard key is the smallest hash of SEED bytes within LENGTH bytes.
SEED = 32
SEEDS = LENGTH - SEED + 1
CHUNK_BYTES = 1_000_000
#: Starts are hashed in blocks of this many, whose arrays fit in a processor's cache.
BLOCK_STARTS = 16_384
#: A shard holds about this many passages.
SHARD_ROWS = 20_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mixed(a * _STEP + b)


def window_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every start of LENGTH bytes their hash and the smallest hash of SEED bytes among them; and all SEED hashes."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    blocks = [_block_hashes(data[at : at + BLOCK_STARTS + LENGTH - 1]) for at in range(0, n, BLOCK_STARTS)]
    whole, low, seeds = zip(*blocks, strict=True)
    return np.concatenate(whole), np.concatenate(low), np.concatenate([*(s[:BLOCK_STARTS] for s in seeds[:-1]), seeds[-1]])


def _block_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = len(data) - LENGTH + 1
    by_size = {1: data.astype(np.uint64) + np.uint64(1)}
    for size in (1, 2, 4, 8, 16, 32):
        part = by_size[size]
        by_size[2 * size] = _joined(part[:-size], part[size:])
    whole = _joined(_joined(by_size[64][:n], by_size[32][64 : 64 + n]), by_size[4][96 : 96 + n])
    low, seeds, width = by_size[SEED], SEEDS, 1
    while 2 * width <= seeds:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    return whole, np.minimum(low[:n], low[seeds - width : seeds - width + n]), by_size[SEED]


def repeats(whole: np.ndarray, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which suffixes have a previous factor of LENGTH bytes, given the hash of their first LENGTH bytes."""
    order = np.lexsort((at, doc, whole))
    found = np.zeros(len(whole), bool)
    same = (whole[order[1:]] == whole[order[:-1]]) & ((doc[order[1:]] != doc[order[:-1]]) | (at[order[1:]] != at[order[:-1]]))
    found[order[1:]] = same
    return found


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """All starts of LENGTH bytes in groups of texts: bytes, SEED hashes, place in them, document, place in it, hash, shard key."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        data, starts = text_buffer(batch.column("text"))
        first = 0
        while first < len(ids):
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + CHUNK_BYTES, side="right")) - 1)
            own, begin = data[starts[first] : starts[last]], starts[first : last + 1] - starts[first]
            whole, key, seeds = window_hashes(own)
            starting = np.maximum(np.diff(begin) - LENGTH + 1, 0)  # how many strings of LENGTH bytes each text has
            at = np.arange(starting.sum()) - np.repeat(np.cumsum(starting) - starting, starting)
            place = at + np.repeat(begin[:-1], starting)
            whole, key = whole[place], key[place]
            yield own, seeds, place, np.repeat(ids[first:last], starting), at, whole, key
            first = last


def _shard_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code: every shard key of some texts, and in how many stretches it occurs.

    A periodic text can repeat itself within one stretch. Then its key, a SEED hash, stands
    at several places there: one where a suffix starts, one where the last seed of one does.
    """
    for _, seeds, place, doc, _, _, key in _windows(batches):
        if len(place):
            start = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])]))
            stretches, n = np.unique(key[start], return_counts=True)
            last = place + SEEDS - 1
            places = np.union1d(place[seeds[place] == key], last[seeds[last] == key])
            standing, times = np.unique(seeds[places], return_counts=True)
            found, n = np.concatenate([stretches, standing[times > 1]]), np.concatenate([n, times[times > 1]])
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])


def _maybe_repeated(table: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Test keys against the bits of a Bloom filter, as `bloom.maybe_in` does."""
    block = key.view(np.int64) % BLOCKS
    out = np.ones(len(key), bool)
    for by in (15, 40):
        bit = ((key >> np.uint64(by)) & np.uint64(BLOCK_BITS - 1)).astype(np.int64)
        out &= (table[block, bit // 8] >> (bit % 8).astype(np.uint8)) & 1 == 1
    return out


PASSAGE = "key long, doc_id long, start long, length long, bytes binary"


def _passages(table: np.ndarray):
    """Task code: settle the matches within some texts. Gives repeated starts (without bytes), and passages still to compare."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, _, place, doc, at, whole, key in _windows(batches):
            # Neighbours mostly share their key, so only the first of each run is tested.
            first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else place
            maybe = np.flatnonzero(np.repeat(_maybe_repeated(table, key[first]), np.diff(np.append(first, len(key)))))
            if not len(maybe):
                continue
            place, doc, at, key = place[maybe], doc[maybe], at[maybe], key[maybe]
            again = repeats(whole[maybe], doc, at)
            # A stretch of neighbours that share key and fate becomes one row.
            cut = (np.diff(place) != 1) | (doc[1:] != doc[:-1]) | (again[1:] != again[:-1]) | (~again[1:] & (key[1:] != key[:-1]))
            start = np.concatenate([[0], np.flatnonzero(cut) + 1])
            length = np.diff(np.append(start, len(place)))
            text = [None if again[s] else data[place[s] : place[s] + n + LENGTH - 1].tobytes() for s, n in zip(start.tolist(), length.tolist(), strict=True)]
            columns = [pa.array(key[start].view(np.int64)), pa.array(doc[start]), pa.array(at[start]), pa.array(length), pa.array(text, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "start", "length", "bytes"])

    return run


def _compared(rows: pa.Table) -> pa.Table:
    """Task code: the repeated starts among all passages of a shard."""
    doc, start, length = (rows[c].to_numpy() for c in ("doc_id", "start", "length"))
    data = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8)
    whole, _, _ = window_hashes(data)
    begin = np.concatenate([[0], np.cumsum(length + LENGTH - 1)])[:-1]
    row = np.repeat(np.arange(len(doc)), length)
    ahead = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
    doc, at = doc[row], start[row] + ahead
    again = np.flatnonzero(repeats(whole[begin[row] + ahead], doc, at))
    order = again[np.lexsort((at[again], doc[again]))]
    doc, at = doc[order], at[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (doc[1:] != doc[:-1])])) if len(at) else order
    return pa.table({"doc_id": doc[first], "start": at[first], "length": np.diff(np.append(first, len(at)))})


def repeated_starts(texts: DataFrame) -> DataFrame:
    """Stretches of starts (doc_id, start, length) whose next LENGTH bytes also start earlier."""
    keys = texts.mapInArrow(_shard_keys, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1")
    table = np.zeros((BLOCKS, BLOCK_BITS // 8), np.uint8)
    for block in filter_of(keys.select("key")).toLocalIterator():
        table[block["block"]] = np.frombuffer(block["bits"], np.uint8)
    passages = stored(texts.mapInArrow(_passages(table), PASSAGE), "passages")
    open_ = passages.where("bytes is not null")
    shards = max(1, open_.count() // SHARD_ROWS)
    found = open_.groupBy(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard")).applyInArrow(_compared, "doc_id long, start long, length long")
    return passages.where("bytes is null").select("doc_id", "start", "length").unionByName(found)


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code: cut the repeated bytes out of every text."""
    for batch in batches:
        rows = []
        for text, starts in zip(batch.column("text"), batch.column("starts").to_pylist(), strict=True):
            data = (text.as_py() or "").encode()
            spans: list[list[int]] = []
            for s in sorted((s["start"], s["start"] + s["length"] + LENGTH - 1) for s in starts or []):
                if spans and s[0] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], s[1])
                else:
                    spans.append([*s])
            ends = [0, *(x for s in spans for x in s), len(data)]
            rows.append((len(data), sum(b - a for a, b in spans), len(spans), b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True))))
        size, removed, n, kept = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(n, pa.int64()), pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document without its repeated passages: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept.

    A byte goes if it lies in 100 bytes that also start earlier: in a document of smaller
    id, or earlier in the same one; matches may overlap and are judged on the input.
    `kept` holds the remaining UTF-8 bytes. Null texts are empty. Rows without a doc_id
    have no place in the order: they stay whole and remove nothing. Rows that repeat a
    doc_id are not compared place by place, so give documents ids of their own.
    """
    texts = packed(docs, doc_id="doc_id", text="text").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    starts = stored(repeated_starts(texts.where("doc_id is not null")), "repeated-starts")
    by_doc = starts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("starts"))
    keyed = maybe_in(texts.withColumn("key", F.xxhash64("doc_id")), "key", filter_of(starts.select(F.xxhash64("doc_id").alias("key")).distinct()), "cut").drop("key")
    cut = keyed.where("cut").drop("cut").join(by_doc, "doc_id", "left")
    whole = keyed.where("not cut").drop("cut").withColumn("starts", F.lit(None).cast(cut.schema["starts"].dataType))
    kind = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return whole.unionByName(cut).mapInArrow(_kept, kind)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document how much of it repeats earlier text, and a digest of what remains."""
    return without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept")
