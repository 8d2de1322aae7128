"""Find families of near-duplicate documents by the overlap of their word 5-grams.

Two documents are linked when their sets of n-grams have a Jaccard similarity of
at least 0.75.  Each set gets a number of keys from the least members under random
orders; sets that similar miss each other in all keys less than once in a billion
pairs.  Documents that share a key form a cluster of candidates.  Inside a cluster,
n-grams are hashed into
groups and the counts per group are a document's point.  Two documents share at
most the sum of the smaller coordinates; an R-tree over the points rules out whole
boxes by that bound, and pairs that survive it are compared n-gram by n-gram.
Documents that are already connected need no further comparison, so a family of
many variants costs a few comparisons each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import read_documents, stored
from shopflow.llm.graph import components
from shopflow.llm.rolling import PrefixHashes, mixed

WORDS = 5
PERCENT = 75
#: A key holds the least member of a set under ROWS orders.  Sets of similarity 0.75
#: share a key with probability 0.75 ** 4, and none of 55 with less than 1e-9.
ROWS = 4
KEYS = 55
#: Groups of n-grams, and so coordinates of a point.
GROUPS = 32
LEAF = 32
BLOCK_DOCUMENTS = 2000

_ORDERS = np.random.default_rng(55).integers(0, 1 << 63, KEYS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams; of all words together if there are fewer."""
    data = b" ".join((text or "").encode().lower().split())
    if not data:
        return np.zeros(0, np.uint64)
    letters = np.frombuffer(data, np.uint8)
    blanks = np.flatnonzero(letters == 32)
    starts, ends = np.concatenate(([0], blanks + 1)), np.concatenate((blanks, [len(data)]))
    most = min(words, len(starts))
    return np.unique(mixed(PrefixHashes(letters).parts(starts[: len(starts) - most + 1], ends[most - 1 :])))


def linked(shared: np.ndarray | int, a: np.ndarray | int, b: np.ndarray | int, percent: int = PERCENT) -> np.ndarray | bool:
    """Whether sets of sizes ``a`` and ``b`` with ``shared`` common members are similar enough."""
    return 100 * shared >= percent * (a + b - shared)


def set_id(members: np.ndarray) -> int:
    """One number for a set of n-grams; equal sets have the same."""
    total = np.add.reduce(mixed(members ^ np.uint64(0xA5A5A5A5)), keepdims=True)
    return int(mixed(total + np.uint64(len(members))).view(np.int64)[0])


def candidate_keys(members: np.ndarray) -> np.ndarray:
    """Keys of a set of n-grams, of which similar sets share at least one."""
    least = np.full(len(_ORDERS), np.iinfo(np.uint64).max)
    for start in range(0, len(members), 4096):
        least = np.minimum(least, np.multiply.outer(_ORDERS, members[start : start + 4096]).min(axis=1))
    rows = mixed(least).reshape(KEYS, ROWS)
    odd = 2 * np.arange(ROWS, dtype=np.uint64) + np.uint64(3)
    return mixed((rows * odd).sum(axis=1, dtype=np.uint64) + np.arange(KEYS, dtype=np.uint64)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, keys = [], [], []
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            members = shingles(text.as_py())
            known = len(members) > 0 and doc_id.is_valid
            sizes.append(len(members))
            sets.append(set_id(members) if known else None)
            keys.append(candidate_keys(members) if known else None)
        arrays = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_shingles", "set_id", "keys"])


class CountTree:
    """R-tree over the documents' counts of n-grams per group, packed by size and largest groups."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(members) for members in sets], np.int64)
        self.points = np.stack([np.bincount((members >> np.uint64(20)).astype(np.int64) % GROUPS, minlength=GROUPS) for members in sets])
        self.order = np.lexsort((self.points[:, 1], self.points[:, 0], self.sizes))
        starts = np.arange(0, len(sets), LEAF)
        self.boxes = np.maximum.reduceat(self.points[self.order], starts)
        self.least, self.most = self.sizes[self.order[starts]], np.maximum.reduceat(self.sizes[self.order], starts)

    def near(self, at: int) -> np.ndarray:
        """Documents that may be similar to document ``at``, by the bound on what they share."""
        point, size = self.points[at], self.sizes[at]
        most = np.minimum(np.minimum(self.boxes, point).sum(axis=1), size)
        best = np.clip(most, self.least, self.most)
        leaves = np.flatnonzero(linked(np.minimum(most, best), size, best))
        places = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        rows = self.order[places[places < len(self.order)]]
        return rows[linked(np.minimum(self.points[rows], point).sum(axis=1), size, self.sizes[rows])]


def links_within(sets: list[np.ndarray], groups: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what is not yet connected; ``groups`` tells what is."""
    tree, groups, found = CountTree(sets), groups.copy(), []
    for at in range(len(sets)):
        near = tree.near(at)
        near = near[groups[near] != groups[at]]
        while len(near):
            other, near = near[0], near[1:]
            shared = len(np.intersect1d(sets[at], sets[other], assume_unique=True))
            if linked(shared, len(sets[at]), len(sets[other])):
                found.append((at, int(other)))
                groups[groups == groups[other]] = groups[at]
                near = near[groups[near] != groups[at]]
    return found


def _compare(block: pd.DataFrame) -> pd.DataFrame:
    found = []
    for _, cluster in block.groupby("cluster", sort=False):
        # A repeated document id may have brought the text of another set.
        sets = {number: (members, group) for number, group, text in zip(cluster["set_id"], cluster["connected"], cluster["text"]) if set_id(members := shingles(text)) == number}
        if len(sets) > 1:
            ids = list(sets)
            groups = np.unique([group for _, group in sets.values()], return_inverse=True)[1]
            found += [(ids[a], ids[b]) for a, b in links_within([members for members, _ in sets.values()], groups)]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _all_links(members: DataFrame, block_documents: int) -> DataFrame:
    """Links between the members ``set_id, text, cluster`` that connect all that are similar.

    Clusters are dealt out in blocks; each block of a large cluster also gets the
    cluster's first member, through which the blocks of one family meet.  What is
    then still apart from the largest family of its cluster is compared with every
    block, so no link is missed.
    """
    sizes = members.groupBy("cluster").agg(F.ceil(F.count("*") / block_documents).alias("blocks"))
    bundles = max(1, members.count() // block_documents)
    members = members.join(stored(sizes, "cluster-sizes"), "cluster")
    members = members.withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks")).withColumn("bundle", F.when(F.col("blocks") > 1, F.col("cluster")).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(bundles))))
    members = stored(members.withColumn("connected", F.col("set_id")), "cluster-members")
    first = members.where("blocks > 1 and set_id = cluster").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    compare = lambda rows, *keys: stored(rows.groupBy(*keys).applyInPandas(_compare, "a long, b long"), "similar")
    links = compare(members.unionByName(first), "bundle", "block")

    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    families = components(links).withColumnsRenamed({"node": "set_id", "component": "family"})
    large = large.drop("connected").join(families, "set_id", "left").withColumn("connected", F.coalesce("family", "set_id")).drop("family")
    large = stored(large, "large-clusters")
    counts = large.groupBy("cluster", "connected").count().groupBy("cluster")
    counts = counts.agg(F.max_by("connected", "count").alias("main"), (F.sum("count") - F.max("count")).alias("apart")).where("apart > 0")
    large = large.join(counts, "cluster").withColumn("turns", F.ceil(F.col("apart") / block_documents))
    span = lambda upto: F.explode(F.sequence(F.lit(0).cast("long"), F.col(upto) - 1))
    apart = large.where("connected != main").withColumn("turn", F.pmod(F.xxhash64("set_id", F.lit(1)), "turns")).withColumn("block", span("blocks"))
    rows = large.withColumn("turn", span("turns")).unionByName(apart)
    return links.unionByName(compare(rows, "cluster", "block", "turn"))


def near_duplicates(documents: DataFrame, block_documents: int = BLOCK_DOCUMENTS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest id among the documents that links lead to.
    Words are split at ASCII blanks, with A-Z in lower case.  Null texts and texts
    without words have no n-grams and are linked with nothing; nor are documents
    without id.  Rows that repeat an id are treated each on their own.  Other
    columns are ignored.
    """
    documents = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    described = stored(documents.mapInArrow(_describe, f"doc_id {kind}, n_shingles long, set_id long, keys array<long>"), "shingle-sets")
    sets = described.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.first("keys").alias("keys"))
    sets = stored(sets, "sets")
    keys = sets.select("set_id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("set_id").alias("b"), F.count("*").alias("sets")).where("sets > 1")
    pairs = keys.join(shared, "key").select(F.col("set_id").alias("a"), "b")
    clusters = stored(components(pairs).withColumnsRenamed({"node": "set_id", "component": "cluster"}), "clusters")
    sets = sets.drop("keys")
    chosen = clusters.join(sets, "set_id").withColumnRenamed("first_id", "doc_id")
    candidates = documents.join(chosen, "doc_id").select("set_id", "text", "cluster")
    links = _all_links(stored(candidates, "candidates"), block_documents)

    families = components(links).withColumnRenamed("node", "set_id")
    sets = sets.join(families, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    named = sets.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = sets.join(named, "component").select("set_id", "component_id")
    result = described.join(named, "set_id", "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near-duplicate documents of ``folder``."""
    return near_duplicates(read_documents(spark, folder))
