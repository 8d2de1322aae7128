"""Find documents with identical text through an extendible-hash index.

The index holds one entry per distinct text hash: its newest document and how
many documents share it.  A bucket is a prefix of the hash; while one holds more
entries than allowed, the directory doubles, that is, the prefix takes one more
bit.  Tasks own ranges of the hash and write its buckets as files in the shared
folder.  Documents whose hash is not unique are compared byte by byte with the
newest of them; those that differ form the next link of the hash's chain.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import read_documents, stored
from shopflow.session import new_run_dir

BUCKET_ENTRIES = 1 << 20


def bucket_of(key: Column, depth: int) -> Column:
    """Slot of ``key`` in a directory of ``2 ** depth`` slots."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def directory_depth(entries: DataFrame, capacity: int = BUCKET_ENTRIES) -> int:
    """Bits of the hash that keep every bucket of distinct keys within ``capacity``."""
    depth = max(0, math.ceil(math.log2(max(1, entries.count()) / capacity)))
    while depth < 63:
        fullest = entries.groupBy(bucket_of(F.col("key"), depth)).count().agg(F.max("count")).first()[0]
        if (fullest or 0) <= capacity:
            break
        depth += 1
    return depth


def write_index(hashed: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Entries ``key, newest, copies, bucket``, stored with one folder per bucket.

    Copies are counted before the shuffle, so a text that makes up a third of all
    rows costs one entry per task.
    """
    entries = stored(hashed.groupBy("key").agg(F.max("doc_id").alias("newest"), F.count("*").alias("copies")), "text-hashes")
    path = new_run_dir(hashed.sparkSession, "text-index")
    owned = entries.withColumn("bucket", bucket_of(F.col("key"), directory_depth(entries, capacity))).repartitionByRange("key")
    owned.write.partitionBy("bucket").parquet(path)
    schema = entries.schema.add("bucket", "long")
    return hashed.sparkSession.read.schema(schema).parquet(path)


def _follow_chains(open_rows: DataFrame) -> DataFrame:
    """Give each row the newest row of equal text: ``doc_id, keep_id, text_sha256``.

    Each pass settles one text per key, so there are as many passes as different
    texts share a hash: nearly always one.
    """
    settled = []
    while True:
        newest = open_rows.groupBy("key").agg(F.max("doc_id").alias("keep_id"))
        heads = open_rows.join(newest, "key").where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
        heads = heads.select("key", "keep_id", F.col("text").alias("head")).dropDuplicates(["key"])
        compared = stored(open_rows.join(heads, "key").withColumn("same", F.col("text") == F.col("head")).drop("head"), "text-compare")
        settled.append(compared.where("same").select("doc_id", "keep_id", "text_sha256"))
        open_rows = compared.where("not same").drop("keep_id", "same")
        if open_rows.isEmpty():
            return functools.reduce(DataFrame.unionByName, settled)


def exact_copies(documents: DataFrame, capacity: int = BUCKET_ENTRIES, id_column: str = "doc_id", text_column: str = "text", key: Column | None = None) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest id stays.  A null text counts as
    empty.  Rows that repeat an id count as copies of their own and share its
    verdict; rows without id sort before all others.  Other columns are ignored.
    ``key`` replaces the 64-bit hash of the column ``text``.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text") if key is None else key)
    hashed = stored(texts.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256")), "text-keys")
    index = write_index(hashed, capacity)
    alone = hashed.join(index.where("copies = 1").select("key").hint("merge"), "key", "left_semi")
    alone = alone.select("doc_id", F.col("doc_id").alias("keep_id"), "text_sha256", F.lit(1).cast("long").alias("group_size"))
    # Merged, not broadcast: the hashes that recur grow with the corpus.
    shared = texts.join(index.where("copies > 1").select("key").hint("merge"), "key", "left_semi")
    copies = _follow_chains(stored(shared.withColumn("text_sha256", F.sha2("text", 256)), "text-copies"))
    sizes = copies.groupBy("keep_id", "text_sha256").agg(F.count("*").alias("group_size"))
    sizes = sizes.withColumnsRenamed({"keep_id": "of_id", "text_sha256": "of_text"})
    same = F.col("keep_id").eqNullSafe(F.col("of_id")) & (F.col("text_sha256") == F.col("of_text"))
    copies = copies.join(sizes, same).drop("of_id", "of_text")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return alone.unionByName(copies).select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents of ``folder`` by identical text and keep the newest of each group."""
    return exact_copies(read_documents(spark, folder))
