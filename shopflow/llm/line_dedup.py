"""Drop lines that recur across documents, by probing a perfect-hash line index.

Lines are counted by 128-bit hash.  Those that recur go into shards, and each
shard is a minimal perfect hash: it gives every stored line a place of its own in
compact arrays of fingerprints, document counts and newest documents.  The line
hashes of the documents are dealt out by shard, in parts of bounded size, and each
part probes a copy of its shard's arrays.  The copies of a line that makes up much
of the corpus so spread over many tasks.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shopflow.llm.common import BLANKS, read_documents, stored

LEAST_CHARACTERS = 40
LEAST_DOCUMENTS = 5
SHARD_LINES = 1 << 17
#: Line hashes, about, that probe a shard in one task.
PROBING_LINES = 1 << 18
NO_ID = -(1 << 63)


def line_hash(line: str, least: int = LEAST_CHARACTERS) -> bytes | None:
    """Hash of the line's key (stripped, A-Z in lower case), or None for a short line."""
    key = line.strip(BLANKS)
    return xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= least else None


def _mixed(low: np.ndarray, high: np.ndarray, level: int) -> np.ndarray:
    x = low ^ (high * np.uint64(0x9E3779B97F4A7C15 + 2 * level & (1 << 64) - 1))
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class PerfectHash:
    """Minimal perfect hash over distinct 128-bit keys.

    Each level has a bit for every key that falls on a slot alone; keys that
    collide go on to the next level.  A key's place is the number of bits set
    before its own.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        before = 0
        while len(low):
            slots = 2 * len(low) + 64
            at = (_mixed(low, high, len(self.levels)) % np.uint64(slots)).astype(np.int64)
            alone = np.bincount(at, minlength=slots) == 1
            words = np.packbits(np.pad(alone, (0, -slots % 64)), bitorder="little").view(np.uint64)
            ranks = before + np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
            self.levels.append((words, ranks.astype(np.int32), slots))
            before = int(ranks[-1])
            low, high = low[~alone[at]], high[~alone[at]]

    def places(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Place of each key; any place or -1 for keys that are not stored."""
        found = np.full(len(low), -1, np.int64)
        rest = np.arange(len(low))
        for level, (words, ranks, slots) in enumerate(self.levels):
            at = (_mixed(low[rest], high[rest], level) % np.uint64(slots)).astype(np.int64)
            word, bit = words[at >> 6], (at & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[rest[here]] = ranks[at[here] >> 6] + below[here]
            rest = rest[~here]
        return found


class LineShard:
    """Arrays of one shard, indexed by the perfect hash of its lines."""

    def __init__(self, low: np.ndarray, high: np.ndarray, counts: np.ndarray, newest: np.ndarray):
        self.hash = PerfectHash(low, high)
        places = self.hash.places(low, high)
        self.fingerprints, self.counts, self.newest = np.empty_like(high), np.empty(len(low), np.uint32), np.empty_like(newest)
        self.fingerprints[places], self.newest[places] = high, newest
        self.counts[places] = np.minimum(counts, 0xFFFFFFFF)

    def removable(self, low: np.ndarray, high: np.ndarray, doc_ids: np.ndarray, least: int) -> np.ndarray:
        """Whether each line recurs often enough and has a newer document than its own."""
        places = self.hash.places(low, high)
        known = places >= 0
        at = np.where(known, places, 0)
        return known & (self.fingerprints[at] == high) & (self.counts[at] >= least) & (self.newest[at] != doc_ids)


def _unsigned(column: pa.Array | pd.Series) -> np.ndarray:
    return np.asarray(column, dtype=np.int64).view(np.uint64)


def _document_lines(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, digests = [], []
        for row, text in enumerate(batch.column(1)):
            found = {line_hash(line, least) for line in (text.as_py() or "").split("\n")} - {None}
            rows += [row] * len(found)
            digests += found
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        arrays = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(halves[:, 0]), pa.array(halves[:, 1])]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "low", "high"])


def _build(lines: pd.DataFrame) -> pd.DataFrame:
    shard = LineShard(_unsigned(lines["low"]), _unsigned(lines["high"]), lines["documents"].to_numpy(), lines["newest"].to_numpy())
    return pd.DataFrame({"shard": [lines["shard"].iloc[0]], "arrays": [pickle.dumps(shard)]})


def _probe(lines: pa.Table, index: pa.Table, least: int) -> pa.Table:
    """The lines that go, out of those that fall to one shard; ``index`` has the shard's arrays, or no row."""
    found = lines.select(["doc_id", "low", "high"])
    if not index.num_rows:
        return found.slice(0, 0)
    doc_ids, low, high = (column.to_numpy() for column in found.columns)
    gone = pickle.loads(index["arrays"][0].as_py()).removable(low.view(np.uint64), high.view(np.uint64), doc_ids, least)
    return found.filter(pa.array(gone))


def _drop_lines(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, totals, dropped = [], [], []
        for text, gone in zip(batch.column(1), batch.column(2)):
            lines = (text.as_py() or "").split("\n")
            gone = {x["low"].to_bytes(8, "little", signed=True) + x["high"].to_bytes(8, "little", signed=True) for x in gone.as_py() or ()}
            kept = [line for line in lines if line_hash(line, least) not in gone] if gone else lines
            texts.append("\n".join(kept))
            totals.append(len(lines))
            dropped.append(len(lines) - len(kept))
        arrays = [batch.column(0), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64()), batch.column(3)]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "text", "n_lines", "n_dropped", "others"])


def drop_common_lines(
    documents: DataFrame,
    least_characters: int = LEAST_CHARACTERS,
    least_documents: int = LEAST_DOCUMENTS,
    shard_lines: int = SHARD_LINES,
    probing_lines: int = PROBING_LINES,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per document: ``doc_id, text`` without recurring lines, ``n_lines, n_dropped`` and the columns ``keep``.

    A line of at least ``least_characters`` that occurs in at least
    ``least_documents`` documents stays only in the one with the largest id, there
    as often as it occurs.  Lines are equal when they agree after stripping blanks
    and lowering A-Z.  A null text counts as empty, which is one empty line.  Rows
    without id count as documents with the smallest id; rows that repeat an id
    count each and are treated alike.  Ids are whole numbers; other columns are
    ignored.
    """
    texts = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text_column).alias("text"), F.struct(F.lit(0), *keep).alias("others"))
    line = StructType([StructField(name, LongType()) for name in ("doc_id", "low", "high")])
    lines = stored(texts.select("doc_id", "text").mapInArrow(lambda batches: _document_lines(batches, least_characters), line), "lines")
    counted = lines.groupBy("low", "high").agg(F.count("*").alias("documents"), F.max("doc_id").alias("newest"))
    common = stored(counted.where(F.col("documents") >= least_documents), "common-lines")
    shards = -(-common.count() // shard_lines)
    removed = lines.limit(0)
    if shards:
        shard = F.pmod("low", F.lit(shards)).alias("shard")
        index = stored(common.select("*", shard).groupBy("shard").applyInPandas(_build, "shard long, arrays binary"), "line-index")
        lines = lines.select("*", shard)
        parts = stored(lines.groupBy("shard").agg(F.ceil(F.count("*") / probing_lines).alias("parts")), "line-parts")
        part = F.pmod(F.xxhash64("doc_id", "high"), "parts").alias("part")
        copies = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
        probing = lines.join(parts, "shard").select("doc_id", "low", "high", "shard", part).groupBy("shard", "part")
        index = index.join(parts, "shard").select("shard", "arrays", copies).groupBy("shard", "part")
        removed = probing.cogroup(index).applyInArrow(lambda some, arrays: _probe(some, arrays, least_documents), line)
    gone = removed.groupBy("doc_id").agg(F.collect_set(F.struct("low", "high")).alias("gone"))
    joined = texts.join(gone, "doc_id", "left").select("doc_id", "text", "gone", "others")
    counts = [StructField("n_lines", LongType()), StructField("n_dropped", LongType())]
    schema = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), *counts, texts.schema["others"]])
    cleaned = joined.mapInArrow(lambda batches: _drop_lines(batches, least_characters), schema)
    return cleaned.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "text", "n_lines", "n_dropped", *(F.col("others")[name].alias(name) for name in keep))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the recurring lines of the documents of ``folder`` and return a digest of each text left."""
    cleaned = drop_common_lines(read_documents(spark, folder))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
