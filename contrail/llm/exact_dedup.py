"""Exact deduplication: of texts that are equal but for the case of A to Z, one row stays.

Two passes. The first reduces all text hashes to a Bloom filter of those that may occur more
than once. The second tests every row against it: rows that certainly have no copy pass
straight through, and only the others are shuffled to be compared by their SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from contrail.llm.bloom import filter_of_repeated, maybe_in
from contrail.llm.frames import ascii_lower, packed, stored, unpacked


def text_digest(text: Column) -> Column:
    """SHA-256, in lower-case hex, of the text with A to Z lower-cased; null counts as empty."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))).cast("binary"), 256)


def _key(digest: Column) -> Column:
    return F.xxhash64(digest)


def copy_groups(docs: DataFrame) -> DataFrame:
    """Which document stands for each text: doc_id, keep_id, group_size, kept, text_sha256.

    `docs` needs doc_id and text; other columns are ignored. Of equal texts the largest
    doc_id is kept. Null text equals empty text. A null doc_id is kept only where its
    text has no row with an id. Rows that repeat a doc_id with an equal text count in
    group_size and come back once each. An empty table gives no rows.
    """
    digests = stored(
        packed(docs, doc_id="doc_id", text="text").select("doc_id", text_digest(F.col("text")).alias("text_sha256")),
        "text-digests",
    ).withColumn("key", _key(F.col("text_sha256")))
    judged = maybe_in(digests, "key", filter_of_repeated(digests.select("key")), "repeated").drop("key")
    single = judged.where("not repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    maybe = judged.where("repeated").drop("repeated")
    groups = maybe.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    compared = maybe.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
    return single.unionByName(compared)


def drop_copies(docs: DataFrame) -> DataFrame:
    """`docs` without exact copies, all columns kept: of equal texts the row with the largest doc_id stays.

    Exactly one row stays for each text, also where rows or ids are repeated or null (a
    null doc_id ranks lowest, and between rows with one id a hash of the whole row
    decides). Aggregation drops copies before the shuffle, so a text that makes up a
    third of the table costs one row for each task.
    """
    rows = packed(docs, doc_id="doc_id", text="text").withColumn("digest", text_digest(F.col("text"))).withColumn("key", _key(F.col("digest")))
    judged = maybe_in(rows, "key", filter_of_repeated(rows.select("key")), "repeated")
    rank = F.struct(F.col("doc_id").isNotNull(), F.col("doc_id"), F.xxhash64(F.col("row")))
    one_each = judged.where("repeated").groupBy("digest").agg(F.max_by("row", rank).alias("row"))
    return unpacked(judged.where("not repeated").select("row").unionByName(one_each.select("row")), docs)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the id that stays for its text, the number of copies, and whether it is kept."""
    return copy_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))


#: What `document_copies` returns, for any engine that has the table `documents`.
DOCUMENT_COPIES_SQL = """
with digests as (
    select doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) as text_sha256
    from documents
)
select doc_id,
       max(doc_id) over same as keep_id,
       count(*) over same as group_size,
       doc_id = max(doc_id) over same as kept,
       text_sha256
from digests
window same as (partition by text_sha256)
"""
