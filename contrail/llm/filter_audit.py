"""How document filters interact: what each removes, in every order they could run in.

A set of filters lets a document pass if the document fails none of them. Which of the 32 sets of
five filters do so fits into one 32-bit word. Adding up these words bit by bit gives the survivors
of every set, and from them follows each step of each order, without running any order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from contrail.llm.frames import packed, stored

FILTERS = "ABCDE"
SETS = 1 << len(FILTERS)
#: For each set of failed filters the word of the sets that let such a document pass.
SURVIVAL_WORDS = np.array([sum(1 << chosen for chosen in range(SETS) if not chosen & failed) for failed in range(SETS)], np.uint32)

STEP = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def own_failures(text: Column) -> list[Column]:
    """Whether a text, which must not be null, fails the first four filters: too short, repetitive, shouting, or with markup signs."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [
        F.size(words) < 100,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        capitals * 100 > F.length(text) * 10,
        text.rlike("[#$%&*|]"),
    ]


def set_counts(words: np.ndarray) -> np.ndarray:
    """How many of the words have each bit set.

    Three words of one weight become one of the same weight and a carry of twice the weight, all
    bits at once, until hardly any are left to be counted one by one.
    """
    counts, weight = np.zeros(SETS, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while (third := len(words) // 3):
            a, b, c = words[: 3 * third].reshape(3, third)
            carries.append(a & b | c & (a ^ b))
            words = np.concatenate([a ^ b ^ c, words[3 * third :]])
        counts += weight * (words[:, None] >> np.arange(SETS, dtype=np.uint32) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), weight * 2
    return counts


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code: for each part the survivors of every set, among all, good and toxic documents."""
    for batch in batches:
        part, place = np.unique(batch.column("part").to_numpy(zero_copy_only=False), return_inverse=True)
        words = SURVIVAL_WORDS[batch.column("failed").to_numpy()]
        groups = [np.ones(len(words), bool), *(batch.column(c).to_numpy(zero_copy_only=False) for c in ("good", "toxic"))]
        counts = [np.concatenate([set_counts(words[group & (place == i)]) for group in groups]) for i in range(len(part))]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), pa.array(counts, pa.list_(pa.int64()))], ["part", "n"])


def steps_of(survivors: np.ndarray) -> Iterator[tuple]:
    """Every step of every order, from the survivors of each set: order, step and the seven counts.

    `survivors` has three rows: all documents, good ones, toxic ones.
    """
    everything = SETS - 1
    orders = ["".join(order) for order in permutations(FILTERS)]
    found, shapley = [], dict.fromkeys(FILTERS, 0)
    for order in orders:
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            kept = survivors[:, before | own]
            removed, good, toxic = survivors[:, before] - kept
            redundant = survivors[0, 0] - survivors[0, own] - removed
            unique = survivors[0, everything ^ own] - survivors[0, everything]
            shapley[name] += int(removed)
            found.append((order, step, *map(int, (kept[0], removed, redundant, unique, good, toxic))))
            before |= own
    for row in found:
        yield *row, shapley[row[0][row[1] - 1]]


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code: the steps of each part."""
    names = [field.split()[0] for field in STEP.split(", ")]
    kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
    for batch in batches:
        for part, n in zip(batch.column("part").to_pylist(), batch.column("n").to_pylist(), strict=True):
            rows = [(part, *row) for row in steps_of(np.array(n).reshape(3, SETS))]
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters remove from each part of `docs` (a value of `lang`), in all 120 orders they could run in.

    A document fails A with fewer than 100 words, B if fewer than 80 % of its words are distinct,
    C if more than 10 % of its characters are A to Z, D with any of `#$%&*|`, and E if a document
    with a smaller doc_id has the same text. One row for each part, filter_order and step counts
    the documents that are kept after the step, removed by it, redundant (they fail its filter, but
    are gone already) and unique_fails (they fail no other filter), good_lost and toxic_lost among
    the removed, and shapley, what the step's filter removes in all orders together.

    Null and empty texts are equal and have no words; a null `lang` is the part ''. A document is
    good or toxic if any row of `labels` (doc_id, quality, toxic) for its id has a 1 there. Rows
    that repeat a doc_id count like any other, and those without one never fail E. Texts of any
    length are judged whole; an empty table gives no rows.
    """
    rows = packed(docs, doc_id="doc_id", text="text", lang="lang")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(own_failures(text))), F.lit(0))
    judged = stored(rows.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text, 256).alias("same"), failed.alias("failed")), "judged")
    # Only texts that occur more than once can fail E. Written first, the join can split the rows of a frequent text.
    firsts = stored(judged.groupBy("same").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "first-copies")
    marks = packed(labels, doc_id="doc_id", quality="quality", toxic="toxic").where("doc_id is not null and (quality = 1 or toxic = 1)")
    marks = marks.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.when(F.col("doc_id") > F.col("first_id"), 1 << FILTERS.index("E")).otherwise(0)
    words = judged.join(firsts, "same", "left").join(marks, "doc_id", "left").select(
        "part", (F.col("failed") + copy).alias("failed"), *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic"))
    )
    counts = words.mapInArrow(_counted, "part string, n array<long>")
    sums = counts.groupBy("part").agg(*(F.sum(F.col("n")[i]).alias(f"n{i}") for i in range(3 * SETS)))
    return sums.select("part", F.array(*(f"n{i}" for i in range(3 * SETS))).alias("n")).mapInArrow(_audited, STEP)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the five document filters interact in each language, with what they cost in good and catch in toxic documents."""
    return filter_interactions(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
