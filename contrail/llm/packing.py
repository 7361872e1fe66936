"""Packing of tokenized documents into sequences of one length, by minimum bin slack.

Documents of equal length are interchangeable, so only the number of pieces of each length
matters for the plan: at most as many numbers as a sequence has tokens, however large the
table is. For one sequence after another, a bitset of reachable sums over the available
lengths gives the fullest combination; it is used as often as its lengths last. Spark then
numbers the pieces of each length and looks up each one's place in the plan.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from contrail.llm.frames import in_slices, packed, small_batches, stored

CAPACITY = 2048
#: The pieces of one length are numbered in this many parts, so that a frequent length doesn't meet in one task.
PARTS = 256

#: How the vocabulary's texts are split before pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def encoder(vocabulary: str):
    """The byte-level BPE encoder of a rank file, loaded once in each Python process.

    Marks such as `<|endoftext|>`, which are one token each, stand in the JSON file of the same name beside it.
    """
    import tiktoken

    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(marks_file(vocabulary), encoding="utf-8") as file:
        marks = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=marks)


@cache
def slow_encoder(vocabulary: str, plain_marks: bool = False):
    """The same vocabulary in an encoder that takes any text; with `plain_marks`, marks in a text are ordinary text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(marks_file(vocabulary))
    tokenizer.encode_special_tokens = plain_marks
    return tokenizer


def marks_file(vocabulary: str) -> str:
    return os.path.splitext(vocabulary)[0] + ".json"


def has_long_gap(text: str) -> bool:
    """Whether a text has a run of white space so long that the fast encoder would give up on it."""
    return re.search(r"\s{10000}", text) is not None


def token_ids(vocabulary: str, text: str) -> list[int]:
    """A text's ids, with marks as one token each."""
    if has_long_gap(text):
        return slow_encoder(vocabulary).encode(text, add_special_tokens=False).ids
    return encoder(vocabulary).encode(text, allowed_special="all")


def pieces_of(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: one, or full ones after a first that may be shorter."""
    if n <= capacity:
        return [(0, n)]
    first = n % capacity
    return ([(0, first)] if first else []) + [(start, capacity) for start in range(first, n, capacity)]


def _tokenized(vocabulary: str, capacity: int, with_ids: bool):
    """Task code: the pieces of every document, with a checksum of their ids or the ids themselves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows: dict[str, list] = {c: [] for c in ("doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else []))}
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.array([*token_ids(vocabulary, text.as_py() or ""), 0], "<u4")
                for piece, (start, length) in enumerate(pieces_of(len(ids), capacity)):
                    own = ids[start : start + length]
                    for column, value in zip(rows, (doc_id, piece, start, length, zlib.crc32(own.tobytes()), own.view("<i4")), strict=False):
                        rows[column].append(value)
            types = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "ids": pa.list_(pa.int32())}
            yield pa.RecordBatch.from_arrays([pa.array(v, types[c]) for c, v in rows.items()], list(rows))

    return run


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, each used at most as often as it is available, with the largest sum that fits into `room`."""
    reachable, steps = 1, []
    limit = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        if length > room or not counts[length]:
            continue
        steps.append((length, reachable))
        more = reachable
        for _ in range(min(counts[length], room // length)):
            more = (more << length) & limit
            if not more & ~reachable:
                break
            reachable |= more
        if reachable >> room & 1:
            break
    total, chosen = reachable.bit_length() - 1, []
    for length, before in reversed(steps):
        while not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def plan_of(counts: dict[int, int], capacity: int = CAPACITY) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, given how many there are.

    A row says: pieces of `length` from number `first` on lie in sequences from `sequence`
    on, `each` of them side by side in every sequence, from `offset` on.
    """
    left = {length: n for length, n in counts.items() if n and length}
    used = dict.fromkeys(left, 0)
    sequence, rows = 0, []
    while left:
        largest = max(left)
        left[largest] -= 1
        chosen = [largest, *fullest(left, capacity - largest)]
        left[largest] += 1
        each = {length: chosen.count(length) for length in chosen}
        times = min(left[length] // n for length, n in each.items())
        offset = 0
        for length, n in each.items():
            rows.append((length, used[length], sequence, n, offset))
            offset += length * n
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "first", "sequence", "each", "offset"), table.T, strict=True))


def _placed(plan: dict[str, np.ndarray]):
    """A function of columns: the place of each piece, looked up by its length and its number among equals."""
    span = int(plan["first"].max(initial=0)) + 1

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = lengths.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
        own = np.searchsorted(plan["length"] * span + plan["first"], length * span + np.minimum(number, span - 1), side="right") - 1
        ahead = number - plan["first"][own]
        each = plan["each"][own]
        return pa.StructArray.from_arrays([pa.array(plan["sequence"][own] + ahead // each), pa.array(plan["offset"][own] + ahead % each * length)], ["sequence_id", "offset"])

    return place


def packed_sequences(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pieces of documents packed into sequences of at most `capacity` tokens.

    One row for each piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset,
    and with `with_ids` the token ids. A document is its tokens and an end mark, id 0, so
    null and empty texts have length 1. Only documents longer than a sequence are cut.
    Rows with a null or repeated doc_id are packed like any other; an empty table gives
    no rows. `vocabulary` is the path of a rank file that every executor can read,
    with the JSON file of the same name beside it.
    """
    texts = packed(docs, doc_id="doc_id", text="text").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    kind = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    with small_batches(docs.sparkSession):
        pieces = stored(texts.mapInArrow(_tokenized(vocabulary, capacity, with_ids), kind), "pieces")
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)).cast("int")
    pieces = pieces.withColumn("part", part)
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = parts.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (
        pieces.withColumn("number", F.row_number().over(order) - 1).join(before, ["length", "part"])
        .withColumn("number", (F.col("number") + F.col("before")).cast("long"))
    )
    # Only two numbers of each piece go to Python for its place; the token ids stay where they are.
    places = numbered.withColumn("place", _placed(plan_of(counts, capacity))("length", "number"))
    return places.select(*[f.split()[0] for f in kind.split(", ")], "place.sequence_id", "place.offset")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens of the byte-level vocabulary in TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packed_sequences(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)
