"""Remove passages that an earlier document already has, found by sorting suffixes.

A passage is a string of at least 50 bytes.  Among the 20-byte grams in any such
string, the one with the least hash is its anchor, so equal passages have equal
anchors and only anchors that several documents share need a closer look.  Where the texts around
an anchor have the same hash, the first document covers the others.  Where they
differ, the texts around the occurrences of a shared anchor are sorted as suffixes, to the right
of the anchor and, reversed, to its left.  Hashes of prefixes and a binary search
find how far two suffixes agree, so that a mergesort compares them in logarithmic
time; the agreement of neighbours is then verified byte by byte.  An anchor may
have too many different texts around it for one task; there, the smallest document
of each passage is found by grouping 128-bit digests of the passages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shopflow.llm.common import read_documents
from shopflow.llm.rolling import PrefixHashes, mixed

PASSAGE = 50
GRAM = 20
#: Positions in a passage at which its anchor can start.
REACH = PASSAGE - GRAM + 1
#: Bytes kept around an anchor: all passages that hold it lie inside.
LEFT, WIDTH = REACH - 1, REACH - 1 + PASSAGE
#: Bits of an anchor's hash beyond those that count the bytes of all texts.  At any
#: size few anchors then agree by chance, which costs work, not accuracy.
SPARE_BITS = 10
#: Bytes of text whose anchors are compared in one group.
SHARD_BYTES = 2 << 20
#: Occurrences of an anchor that may meet in one group.
CROWD = 4096

#: Texts are shuffled whole, so they are compressed better than Spark does it.
_pack = zstandard.ZstdCompressor(level=1).compress
_unpack = zstandard.ZstdDecompressor().decompress


def _slide(choose: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of each ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values, span = choose(values[:-span], values[span:]), span * 2
    rest = width - span
    return choose(values[:-rest], values[rest:]) if rest else values


def anchors(data: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of every gram that has the least hash in some passage of ``data``; hashes have ``bits`` bits."""
    if len(data) < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = mixed(PrefixHashes(data).windows(GRAM)) >> np.uint64(64 - bits)
    least = np.pad(_slide(np.minimum, grams, REACH), REACH - 1)
    at = np.flatnonzero(_slide(np.maximum, least, REACH) == grams)
    return at, grams[at].view(np.int64)


class Suffixes:
    """Byte strings of equal width, compared by the hashes of their prefixes."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.width = rows.shape[1]
        self.hashes = PrefixHashes(rows.ravel())

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of rows ``a`` and ``b``, by binary search."""
        a, b = a * self.width, b * self.width
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.width)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.hashes.parts(a, a + middle) == self.hashes.parts(b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Negative, zero or positive as row ``a`` comes before, with or after row ``b``."""
        at = self.common(a, b)
        end = at == self.width
        at = np.minimum(at, self.width - 1)
        return np.where(end, 0, self.rows[a, at].astype(np.int16) - self.rows[b, at])

    def sort(self, groups: np.ndarray) -> np.ndarray:
        """Order of the rows within each group, by mergesort; ``groups`` are ascending.

        Neighbouring runs merge by the rank that each row has in the other run.
        """
        starts = np.searchsorted(groups, groups)
        sizes = np.searchsorted(groups, groups, side="right") - starts
        order, places = np.arange(len(groups)), np.arange(len(groups)) - starts
        width = 1
        while len(sizes) and width < sizes.max():
            at = np.flatnonzero(sizes > width)
            run = places[at] // width
            other = starts[at] + (run ^ 1) * width
            low, high = np.zeros(len(at), np.int64), np.clip(starts[at] + sizes[at] - other, 0, width)
            ties = run & 1
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                first = self.before(order[other[open_] + middle], order[at[open_]]) < ties[open_]
                low[open_], high[open_] = np.where(first, middle + 1, low[open_]), np.where(first, high[open_], middle)
            merged = order.copy()
            merged[starts[at] + (run >> 1) * 2 * width + places[at] % width + low] = order[at]
            order, width = merged, width * 2
        return order


def agreements(rows: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows in their groups, and how many bytes each shares with the one before it."""
    suffixes = Suffixes(rows)
    order = suffixes.sort(groups)
    by_hash = suffixes.common(order[:-1], order[1:])
    differ = rows[order[:-1]] != rows[order[1:]]
    by_byte = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    if (by_hash != by_byte).any():  # two strings with the same hash: sort by the bytes themselves
        order = np.lexsort((*rows.T[::-1], groups))
        differ = rows[order[:-1]] != rows[order[1:]]
        by_byte = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    by_byte = np.where(groups[order[1:]] == groups[order[:-1]], by_byte, -1)
    return order, np.concatenate(([-1], by_byte))


def earliest(contexts: np.ndarray, least: np.ndarray, most: np.ndarray, groups: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Smallest document that has each passage around each anchor.

    Row by row of ``contexts``, for the passages that start 0, 1, ... bytes before
    the anchor; the text fills the bytes from ``least`` to before ``most``.
    """
    none = np.iinfo(np.int64).max
    found = np.full((len(contexts), REACH), none)
    right, right_common = agreements(np.ascontiguousarray(contexts[:, LEFT:]), groups)
    left, left_common = agreements(np.ascontiguousarray(contexts[:, :LEFT][:, ::-1]), groups)
    right_class, left_class = np.empty(len(contexts), np.int64), np.empty(len(contexts), np.int64)
    for back in range(REACH):
        whole = np.flatnonzero((least <= LEFT - back) & (most >= LEFT - back + PASSAGE))
        if len(whole):
            right_class[right] = np.cumsum(right_common < PASSAGE - back)
            left_class[left] = np.cumsum(left_common < back)
            classes, at = np.unique(right_class[whole] * (len(contexts) + 1) + left_class[whole], return_inverse=True)
            first = np.full(len(classes), none)
            np.minimum.at(first, at, doc_ids[whole])
            found[whole, back] = first[at]
    return found


def _packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = pa.array([_pack(text.as_py().encode()) for text in batch.column(2)], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], packed], ["doc_id", "key", "text"])


def _anchor_rows(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = np.asarray(batch.column(0))
        for start in range(0, len(keys), 1000):
            found = [np.unique(anchors(np.frombuffer(_unpack(text.as_py()), np.uint8), bits)[1]) for text in batch.column(1).slice(start, 1000)]
            repeated = np.repeat(keys[start : start + 1000], [len(each) for each in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(repeated)], ["anchor", "doc_id"])


def _context_hashes(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Place of each shared anchor, and hash of the text around it."""
    names = ["anchor", "context", "doc_id", "key", "place"]
    for whole in batches:
        for start in range(0, whole.num_rows, 1000):
            batch, parts = whole.slice(start, 1000), [(np.zeros(0, np.int64),) * 5]
            for doc_id, key, text, shared in zip(*batch.columns):
                data = np.frombuffer(_unpack(text.as_py()), np.uint8)
                at, grams = anchors(data, bits)
                chosen = np.isin(grams, np.asarray(shared.values))
                at = at[chosen]
                starts, ends = np.maximum(at - LEFT, 0), np.minimum(at + PASSAGE, len(data))
                hashes = PrefixHashes(data).parts(starts, ends) + ((at - starts) * WIDTH + ends - at).astype(np.uint64)
                parts.append((grams[chosen], mixed(hashes).view(np.int64), np.full(len(at), doc_id.as_py()), np.full(len(at), key.as_py()), at))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*parts)], names)


def _to_compare(found: pa.Scalar, crowded: bool) -> np.ndarray:
    """Places of the anchors whose surroundings differ, out of the marks in ``found``."""
    marks = np.asarray(found.values)
    marks = -1 - marks[marks < 0]
    return marks[marks % 2 == crowded] // 2


def _crowded_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of every passage that holds a crowded anchor, once for each place."""
    names = ["doc_id", "key", "start", "passage"]
    for whole in batches:
        for row in range(0, whole.num_rows, 100):
            batch, parts, passages = whole.slice(row, 100), [(np.zeros(0, np.int64),) * 3], []
            for doc_id, key, text, found in zip(*batch.columns):
                text = _unpack(text.as_py())
                starts = np.unique(_to_compare(found, True)[:, None] - np.arange(REACH))
                starts = starts[(starts >= 0) & (starts <= len(text) - PASSAGE)]
                parts.append((np.full(len(starts), doc_id.as_py()), np.full(len(starts), key.as_py()), starts))
                passages += [blake2b(text[start : start + PASSAGE], digest_size=16).digest() for start in starts.tolist()]
            yield pa.RecordBatch.from_arrays([*(pa.array(np.concatenate(column)) for column in zip(*parts)), pa.array(passages, pa.binary())], names)


def _context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each anchor whose surroundings differ, without crowded anchors."""
    names = ["anchor", "doc_id", "key", "place", "least", "context"]
    for whole in batches:
        for start in range(0, whole.num_rows, 1000):
            batch, parts, contexts = whole.slice(start, 1000), [(np.zeros(0, np.int64),) * 5], []
            for doc_id, key, text, found in zip(*batch.columns):
                text, at = _unpack(text.as_py()), _to_compare(found, False)
                grams = mixed(PrefixHashes(np.frombuffer(text, np.uint8)).parts(at, at + GRAM)).view(np.int64)
                parts.append((grams, np.full(len(at), doc_id.as_py()), np.full(len(at), key.as_py()), at, np.maximum(LEFT - at, 0)))
                contexts += [text[max(0, a - LEFT) : a + PASSAGE] for a in at.tolist()]
            yield pa.RecordBatch.from_arrays([*(pa.array(np.concatenate(column)) for column in zip(*parts)), pa.array(contexts, pa.binary())], names)


def _covered(shard: pd.DataFrame) -> pd.DataFrame:
    """Bytes of each text that passages of earlier documents cover, around each anchor."""
    shard = shard.sort_values("anchor", ignore_index=True)
    least, doc_ids, places = (shard[name].to_numpy() for name in ("least", "doc_id", "place"))
    padded = b"".join((b"\0" * a + context).ljust(WIDTH, b"\0") for a, context in zip(least, shard["context"]))
    most = least + shard["context"].str.len().to_numpy(np.int64)
    first = earliest(np.frombuffer(padded, np.uint8).reshape(-1, WIDTH), least, most, shard["anchor"].to_numpy(), doc_ids)
    # All passages around an anchor hold it, so those that are covered join up.
    earlier = first < doc_ids[:, None]
    start = places - (REACH - 1 - earlier[:, ::-1].argmax(axis=1))
    end = places - earlier.argmax(axis=1) + PASSAGE
    found = earlier.any(axis=1)
    return pd.DataFrame({"key": shard["key"][found], "start": start[found], "end": end[found]})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            sizes, kept, removed = [], [], []
            for text, copy, found, starts, ends in zip(*batch.columns[1:]):
                text, spans = _unpack(text.as_py()), []
                covered = [(max(0, place - LEFT), min(place + PASSAGE, len(text))) for place in found.as_py() or () if place >= 0]
                covered += zip(starts.as_py() or (), ends.as_py() or ())
                if copy.as_py():
                    covered = [(0, len(text))] if len(text) >= PASSAGE else []
                for start, end in sorted(covered):
                    if spans and start <= spans[-1]["end"]:
                        spans[-1]["end"] = max(end, spans[-1]["end"])
                    else:
                        spans.append({"start": start, "end": end})
                edges = [0, *(edge for each in spans for edge in each.values()), len(text)]
                sizes.append(len(text))
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(spans)
            arrays = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(removed, span)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_bytes", "kept", "removed"])


def remove_repeats(documents: DataFrame, shard_bytes: int = SHARD_BYTES, crowd: int = CROWD, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_bytes, kept, removed``.

    Removed is every byte inside a 50-byte string that also starts in a document
    with a smaller id; ``removed`` lists these spans and ``kept`` holds the other
    bytes of the UTF-8 text, which may cut a character.  Strings are looked up in
    the texts as given.  A null text counts as empty.  Documents without id stay
    whole and cover nothing; rows with the same id do not cover each other but are
    cut alike.  Ids are whole numbers; other columns are ignored.
    """
    doc_id = F.col(id_column)
    if id_column != "doc_id" or documents.schema[id_column].dataType != LongType():
        # An alias without need would hide from Spark that the joins below share their input.
        doc_id = doc_id.cast("long").alias("doc_id")
    texts = documents.select(doc_id, F.coalesce(text_column, F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text"))
    known = texts.where("doc_id is not null")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, bits = max(1, size // shard_bytes), min(63, size.bit_length() + SPARE_BITS)

    # A copy of a whole earlier text is covered by it, so only the first document of each text is searched.
    firsts = known.groupBy("key").agg(F.min("doc_id").alias("first"))
    texts = texts.select("doc_id", "key", "text").mapInArrow(_packed_texts, "doc_id long, key long, text binary")
    known = texts.where("doc_id is not null")
    # All joins use the texts dealt out by key, which Spark shuffles once.
    first_texts = lambda wanted, column: known.join(wanted, "key").where("doc_id <= first").select("doc_id", "key", "text", column)
    rows = first_texts(firsts, "first").select("doc_id", "text").mapInArrow(lambda batches: _anchor_rows(batches, bits), "anchor long, doc_id long")
    same = Window.partitionBy("anchor")
    shared = rows.withColumns({"least": F.min("doc_id").over(same), "most": F.max("doc_id").over(same)}).where("least < most")
    lists = firsts.join(shared.groupBy(F.col("doc_id").alias("first")).agg(F.collect_set("anchor").alias("shared")), "first")
    hashed = first_texts(lists, "shared").mapInArrow(lambda batches: _context_hashes(batches, bits), "anchor long, context long, doc_id long, key long, place long")
    alike = Window.partitionBy("anchor", "context")
    hashed = hashed.withColumns({"least": F.min("context").over(same), "most": F.max("context").over(same), "crowded": (F.count("*").over(same) > crowd).cast("long"), "before": F.min("doc_id").over(alike)})
    # The first document with a context covers the others; it is itself compared
    # byte by byte with other contexts of the anchor, which a negative number marks:
    # an even or odd one, as the anchor is crowded or not.
    place = F.when(F.col("doc_id") > F.col("before"), F.col("place")).when(F.col("least") < F.col("most"), -1 - 2 * F.col("place") - F.col("crowded"))
    found = hashed.groupBy("key").agg(F.collect_list(place).alias("found"))
    differing = firsts.join(found, "key").where(F.exists("found", lambda each: each < 0))
    contexts = first_texts(differing, "found").mapInArrow(_context_rows, "anchor long, doc_id long, key long, place long, least long, context binary")
    parts = contexts.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards))).applyInPandas(_covered, "key long, start long, end long")
    crowded = differing.where(F.exists("found", lambda each: (each < 0) & (each % 2 == 0)))
    passages = first_texts(crowded, "found").mapInArrow(_crowded_passages, "doc_id long, key long, start long, passage binary")
    repeated = passages.groupBy("passage").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).where("earliest < latest")
    # With the hash as a second key both sides are dealt out anew, so that Spark can split a passage with many rows.
    passages, repeated = (side.withColumn("hash", F.xxhash64("passage")) for side in (passages, repeated))
    again = passages.join(repeated, ["hash", "passage"]).where("doc_id > earliest")
    parts = parts.unionByName(again.select("key", "start", (F.col("start") + PASSAGE).alias("end")))
    parts = parts.groupBy("key").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    spans = firsts.join(found, "key", "left").join(parts, "key", "left")
    joined = known.join(spans, "key").select("doc_id", "text", (F.col("doc_id") > F.col("first")).alias("copy"), "found", "starts", "ends")
    nameless = texts.where("doc_id is null").select("doc_id", "text", F.lit(False).alias("copy"))
    joined = joined.unionByName(nameless, allowMissingColumns=True)
    return joined.mapInArrow(_cut, "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages from the documents of ``folder`` and return a digest of each text left."""
    cut = remove_repeats(read_documents(spark, folder))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
