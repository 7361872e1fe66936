"""Similarity join of documents on word shingles, by adaptive multi-match prefixes.

Two sets that are similar enough share a token within short prefixes of both, if all sets
are put in one order; and they share at least m tokens if both prefixes are m - 1 longer.
Rare shingles come first in the order. A document whose prefix still holds frequent shingles
would meet many others, so its prefix is lengthened by the estimated cost of its candidates,
and correspondingly more shared tokens are required before a pair is verified.

Links are only needed up to connectedness, which keeps large groups of near copies linear:
each document is first compared with the ends of the posting lists it stands in, and all
remaining pairs are only formed between documents that this has not yet connected. Those are
compared inside tasks by small sketches of their sets, which never reject a true link, so that
only likely links become rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from contrail.llm.bloom import filter_of, maybe_in
from contrail.llm.components import components
from contrail.llm.frames import in_slices, packed, small_batches, stored, unpacked
from contrail.llm.shingles import shingle_sets

#: The order of shingles knows this many of the most frequent ones; all others follow their hash.
#: It bounds what the driver gathers (16 bytes each) and changes the speed of a join, not its result.
FREQUENT_SHINGLES = 1 << 17
#: Shingles are counted in groups of this many, and counted further where a group has so many of one.
COUNTED_TOGETHER, FREQUENT_AT = 4_000_000, 4
#: The longest extension of a prefix, and what verifying a pair costs against reading one posting.
MOST_MATCHES, VERIFY_COST = 16, 20.0


def often_among(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values that occur at least FREQUENT_AT times, and how often. `tokens` is sorted in place, which needs no copies of it."""
    tokens.sort()
    often = tokens[: 1 - FREQUENT_AT] == tokens[FREQUENT_AT - 1 :]
    often[1:] &= tokens[1 : 1 - FREQUENT_AT] != tokens[:-FREQUENT_AT]
    begin = np.flatnonzero(often)
    return tokens[begin], np.searchsorted(tokens, tokens[begin], side="right") - begin


def _counts(k: int):
    """Task code: shingles that occur in several texts of this task, with their number of texts."""

    def counted(tokens: np.ndarray) -> pa.RecordBatch:
        token, n = often_among(tokens)
        return pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n)], ["token", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, size = np.empty(COUNTED_TOGETHER, np.uint64), 0
        for batch in in_slices(batches):
            for s in shingle_sets(batch.column("text"), k):
                while len(s):
                    part = s[: len(tokens) - size]
                    tokens[size : size + len(part)] = part
                    size, s = size + len(part), s[len(part) :]
                    if size == len(tokens):
                        yield counted(tokens)
                        size = 0
        if size:
            yield counted(tokens[:size])

    return run


def frequent_shingles(docs: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of all texts, sorted by hash, and in how many texts each was counted."""
    top = (
        docs.select("text").mapInArrow(_counts(k), "token long, n long")
        .groupBy("token").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "token").limit(FREQUENT_SHINGLES)
    )
    with small_batches(docs.sparkSession):
        top = top.toArrow()
    token, n = top["token"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(token)
    return token[order], n[order]


def least_overlap(n: int, percent: int) -> int:
    """The fewest tokens that a set of n shares with any set of at least this Jaccard similarity."""
    return -(-percent * n // 100)


def prefix_of(shingles: np.ndarray, token: np.ndarray, texts: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """A set's prefix in the common order, and how many of its tokens a partner has to share.

    `token` and `texts` are the frequent shingles and their counts.
    """
    n = len(shingles)
    others = np.zeros(n)
    if len(token):
        at = np.minimum(np.searchsorted(token, shingles), len(token) - 1)
        known = token[at] == shingles
        others[known] = texts[at[known]]
    order = np.lexsort((shingles, others))
    overlap = least_overlap(n, percent)
    short = n - overlap + 1
    matches = np.arange(1, min(MOST_MATCHES, overlap) + 1)
    postings = np.cumsum(others[order])[short - 1 + matches - 1]
    # Each more match costs postings to read and saves candidates: at most postings / matches pairs share so many.
    m = int(matches[np.argmin(postings + VERIFY_COST * postings / matches)])
    return shingles[order[: short + m - 1]], m


#: Posting lists are compared in blocks of at most about BLOCK documents; short lists share a task call,
#: of about CALL_ROWS rows.
BLOCK, CALL_ROWS = 1024, 16_384
SKETCH_BITS = 1024
#: Sets of more than this many shingles fill such a sketch, and get a second one of more bits.
LONG_SET, LONG_SKETCH_BITS = 1_200, 8192

PROFILE = "doc_id long, n_shingles long, same_set string, matches int, prefix array<long>, sketch array<long>"


def _parities(shingles: np.ndarray, bits: int) -> np.ndarray:
    n = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((n & 1).astype(np.uint8)).view(np.int64)


def sketch_of(shingles: np.ndarray) -> np.ndarray:
    """One parity bit for each of SKETCH_BITS classes of shingles; for a long set those of the second sketch follow.

    Where the bits of two sets differ, at least one shingle is in one set only. So the
    number of different bits never exceeds the size of the symmetric difference.
    """
    short = _parities(shingles, SKETCH_BITS)
    return np.concatenate([short, _parities(shingles, LONG_SKETCH_BITS)]) if len(shingles) > LONG_SET else short


def _profiles(k: int, percent: int, token: np.ndarray, texts: np.ndarray):
    """Task code: what the join needs of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = shingle_sets(batch.column("text"), k)
            found = [prefix_of(s, token, texts, percent) if len(s) else (s, 0) for s in sets]
            ends = np.cumsum([0] + [len(p) for p, _ in found], dtype=np.int32)
            joined = np.concatenate([p for p, _ in found]).view(np.int64) if found else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).hexdigest() if len(s) else None for s in sets], pa.string()),
                    pa.array([m for _, m in found], pa.int32()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(joined)),
                    pa.array([sketch_of(s) for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "same_set", "matches", "prefix", "sketch"],
            )

    return run


def _sets(k: int):
    """Task code: every document's whole shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = shingle_sets(batch.column("text"), k)
            ends = np.cumsum([0] + [len(s) for s in sets], dtype=np.int32)
            joined = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(joined))], ["doc_id", "shingles"]
            )

    return run


def _likely(percent: int):
    """Task code: pairs under one token that their sizes and sketches allow to be similar enough, once for each token."""

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        token, ids, part, n, matches, own = (rows[c].to_numpy() for c in ("token", "doc_id", "part", "n_shingles", "matches", "own"))
        bits = rows["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
        low, high = key[1].as_py(), key[2].as_py()
        order = np.argsort(token, kind="stable")
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for same in np.split(order, np.flatnonzero(np.diff(token[order])) + 1):
            firsts, seconds = same[own[same] == low], same[own[same] == high]
            for at in range(0, len(firsts), 64):
                a, b = firsts[at : at + 64, None], seconds[None, :]
                differ = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=2, dtype=np.int64)
                likely = ((100 - percent) * (n[a] + n[b]) >= (100 + percent) * differ) & (part[a] != part[b])
                likely &= 100 * np.minimum(n[a], n[b]) >= percent * np.maximum(n[a], n[b])
                if low == high:
                    likely &= ids[a] < ids[b]
                i, j = np.nonzero(likely)
                found.append((firsts[at + i], seconds[j]))
        a, b = (np.concatenate([np.zeros(0, np.int64), *(f[side] for f in found)]) for side in (0, 1))
        return pa.table({"a": np.minimum(ids[a], ids[b]), "b": np.maximum(ids[a], ids[b]), "needed": np.minimum(matches[a], matches[b])})

    return run


def _among(df: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of `df` whose doc_id may be in `ids`: a cheap test before a join, without a shuffle."""
    keyed = df.withColumn("key", F.xxhash64("doc_id"))
    return maybe_in(keyed, "key", filter_of(ids.select(F.xxhash64("doc_id").alias("key"))), "wanted").where("wanted").drop("key", "wanted")


def _likely_pairs(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Those of `pairs` (a, b) that their sizes and sketches allow to be similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    known = _among(profiles.select("doc_id", "n_shingles", "sketch"), ids)
    for side in "ab":
        pairs = pairs.join(known.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("sketch").alias(f"of_{side}")), side)
    short = SKETCH_BITS // 64
    both_long = (F.size("of_a") > short) & (F.size("of_b") > short)
    first, words = F.when(both_long, short + 1).otherwise(1), F.when(both_long, LONG_SKETCH_BITS // 64).otherwise(short)
    bits = F.zip_with(F.slice("of_a", first, words), F.slice("of_b", first, words), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(bits, F.lit(0), lambda n, x: n + x)
    sizes = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    return pairs.where(sizes & ((100 - percent) * (F.col("n_a") + F.col("n_b")) >= (100 + percent) * differ)).select("a", "b")


def _verified(docs: DataFrame, pairs: DataFrame, k: int, percent: int) -> DataFrame:
    """Those of `pairs` (a, b) whose whole sets are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    with small_batches(docs.sparkSession):
        sets = stored(_among(docs, ids).mapInArrow(_sets(k), "doc_id long, shingles array<long>"), "shingle-sets")
    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(first, "a").join(second, "b")
        .select("a", "b", both.alias("both"), (F.size("of_a") + F.size("of_b")).alias("sizes"))
        .where(F.col("both") * 100 >= percent * (F.col("sizes") - F.col("both")))
        .select("a", "b")
    )


def similar_documents(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Groups of similar documents: doc_id, n_shingles, component_id.

    Two documents link when their sets of k-word shingles have a Jaccard similarity of at
    least `percent`; component_id is the smallest doc_id that links reach. Texts that are
    null, empty or without words have no shingles and link with nothing. Rows without a
    doc_id come back with a null component_id. Rows that repeat a doc_id are one document
    with all their links, and each comes back. An empty table gives no rows.
    """
    docs = packed(docs, doc_id="doc_id", text="text").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    token, texts = frequent_shingles(docs, k)
    with small_batches(docs.sparkSession):
        profiles = stored(docs.mapInArrow(_profiles(k, percent, token, texts), PROFILE), "shingle-prefixes")
    known = profiles.where("doc_id is not null and n_shingles > 0")

    # Equal sets: one document of each class takes part in the join.
    classes = known.groupBy("same_set").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = stored(known.select("doc_id", "same_set").join(classes, "same_set").where("doc_id <> first_id").select("doc_id", F.col("first_id")), "equal-sets")
    keyed = known.withColumn("key", F.xxhash64("doc_id"))
    judged = maybe_in(keyed, "key", filter_of(copies.select(F.xxhash64("doc_id").alias("key"))), "copy")
    single = judged.where("not copy").unionByName(judged.where("copy").join(copies, "doc_id", "left_anti"))

    # Posting lists: who has which token in its prefix. Tokens of a single document are no use.
    postings = single.select("doc_id", "matches", F.explode("prefix").alias("token"))
    ends = stored(
        postings.groupBy("token").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high"), "shared-tokens"
    )
    shared = stored(
        maybe_in(postings, "token", filter_of(ends.select(F.col("token").alias("key"))), "wanted").where("wanted").drop("wanted").join(ends, "token"),
        "postings",
    )
    to_ends = shared.select("doc_id", F.explode(F.array("low", "high")).alias("end")).where("doc_id <> end")
    tried = stored(to_ends.select(F.least("doc_id", "end").alias("a"), F.greatest("doc_id", "end").alias("b")).distinct(), "first-pairs")
    links = stored(_verified(docs, stored(_likely_pairs(tried, single, percent), "first-likely"), k, percent), "first-links")

    # What is left: pairs that no link connects so far, and that share the tokens that both prefixes call for.
    joined = components(links)
    labelled = shared.drop("low", "high").join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("part", F.coalesce("component_id", "doc_id")).drop("component_id")
    mixed = labelled.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("n")).where("low < high")
    open_ = stored(labelled.join(mixed.select("token", "n"), "token"), "open-postings")
    calls = max(1, open_.count() // CALL_ROWS)
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    compared = (
        open_.select("token", "doc_id", "part", blocks.alias("blocks"))
        .join(_among(single.select("doc_id", "n_shingles", "matches", F.slice("sketch", 1, SKETCH_BITS // 64).alias("sketch")), open_), "doc_id")
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
        .withColumn("call", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("token"), F.lit(calls))).otherwise(F.col("token")))
        .groupBy("call", "low", "high").applyInArrow(_likely(percent), "a long, b long, needed int")
    )
    rest = (
        compared.groupBy("a", "b").agg(F.count("*").alias("both"), F.max("needed").alias("needed"))
        .where("both >= needed").select("a", "b").join(tried, ["a", "b"], "left_anti")
    )
    more = _verified(docs, stored(_likely_pairs(stored(rest, "second-pairs"), single, percent), "second-likely"), k, percent)
    every = joined.select(F.col("id").alias("a"), F.col("component_id").alias("b")).unionByName(more).unionByName(copies.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
    labels = components(every).withColumnRenamed("id", "doc_id")
    return profiles.select("doc_id", "n_shingles").join(labels, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one document, that of the smallest doc_id, of each group of similar ones; all columns kept.

    Documents without words or without a doc_id all stay, see `similar_documents`.
    """
    dropped = similar_documents(docs, k, percent).where("component_id <> doc_id").select("doc_id").distinct()
    rows = packed(docs, doc_id="doc_id").withColumn("key", F.xxhash64(F.col("doc_id").cast("long")))
    dropped = stored(dropped, "near-copies")
    judged = maybe_in(rows, "key", filter_of(dropped.select(F.xxhash64("doc_id").alias("key"))), "maybe")
    compared = judged.where("maybe").join(dropped, "doc_id", "left_anti")
    return unpacked(judged.where("not maybe").select("row").unionByName(compared.select("row")), docs)


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its number of 4-word shingles and its group at a Jaccard similarity of 0.85."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), k=4, percent=85)
