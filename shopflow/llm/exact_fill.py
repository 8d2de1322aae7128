"""Pack whole documents into as few token sequences as possible.

Only documents longer than a sequence are cut.  Pieces are placed by their lengths
alone: from the longest down, one, two or three shorter pieces whose lengths add up to just
the space that is left are looked up and placed, as often as pieces of these lengths last.  The
rest goes to the sequences with the least space that still fits.  Pieces are dealt out to
groups of bounded size, which are packed by different tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import read_documents, stored, use_small_batches
from shopflow.llm.word_ids import WordIds

END_ID = 0
LONGEST = 2048
DOCUMENTS_PER_BATCH = 500
#: Pieces that one task places.
GROUP_PIECES = 50_000


def _cut(batches: Iterator[pa.RecordBatch], vocabulary: str, longest: int) -> Iterator[pa.RecordBatch]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    table = WordIds(vocabulary)
    for whole in batches:
        for first in range(0, whole.num_rows, DOCUMENTS_PER_BATCH):
            batch = whole.slice(first, DOCUMENTS_PER_BATCH)
            rows = []
            for row, ids in enumerate(table.ids([text or "" for text in batch.column(1).to_pylist()])):
                ids += END_ID.to_bytes(4, "little")
                size = len(ids) // 4
                edges = [0, *range(size % longest or longest, size + 1, longest)]
                rows += [(row, piece, a, b - a, ids[4 * a : 4 * b]) for piece, (a, b) in enumerate(zip(edges, edges[1:]))]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0).take(columns[0]), *columns[1:]], ["doc_id", "piece", "start", "length", "ids"])


def cut_documents(documents: DataFrame, vocabulary: str, longest: int = LONGEST, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The pieces of all documents: ``doc_id, piece, start, length, ids``.

    A document's token ids are closed by an end id.  More than ``longest`` of them are cut from the end
    into pieces of that length, so only the first piece may be shorter.  ``vocabulary`` is the path of a byte-level
    tokenizer file that every executor can read; ``ids`` holds little-endian 32-bit numbers.  A null or empty text gives the end id alone.
    Documents without id, or sharing one, are cut like any other; other columns are ignored.
    """
    use_small_batches(documents.sparkSession)
    chosen = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return chosen.mapInArrow(lambda batches: _cut(batches, vocabulary, longest), schema)


class LengthSums:
    """Lengths that are still to be placed, found by the sum of one, two or three of them."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.index()

    def index(self) -> None:
        """For each sum of two lengths, remember the smaller one of the two that differ least."""
        lengths = np.flatnonzero(self.counts)
        self.pairs = np.zeros(2 * len(self.counts), np.int64)
        for length in lengths.tolist():
            self.pairs[length + lengths[lengths >= length]] = length

    def lasting(self, *lengths: np.ndarray | int) -> np.ndarray | int:
        """How often pieces of these lengths can be taken together."""
        return np.minimum.reduce([self.counts[one] // sum(one == other for other in lengths) for one in lengths])

    def complement(self, length: int, gap: int) -> tuple[int, ...] | None:
        """One to three lengths that add up to ``gap`` and last beside one of ``length``."""
        if self.lasting(length, gap) > 0:
            return (gap,)
        for _ in range(2):
            one = int(self.pairs[gap])
            if one and self.lasting(length, one, gap - one) > 0:
                return one, gap - one
            first = np.flatnonzero(self.counts[:gap])
            second = self.pairs[gap - first]
            first, second = first[second > 0], second[second > 0]
            third = gap - first - second
            last = self.lasting(np.full(len(first), length), first, second, third) > 0 if len(first) else np.zeros(0, bool)
            if last.any():
                at = last.argmax()
                return int(first[at]), int(second[at]), int(third[at])
            self.index()  # some lengths have run out since
        return None


Filled = list[tuple[tuple[int, ...], int]]


def _fill_exactly(counts: np.ndarray) -> tuple[Filled, np.ndarray]:
    """Sequences that complements fill to the last token, and the counts of the pieces that have none."""
    longest = len(counts) - 1
    left, spare = LengthSums(counts.copy()), np.zeros_like(counts)
    full = [((longest,), int(counts[longest]))]
    left.counts[longest] = 0
    for length in range(longest - 1, 0, -1):
        while left.counts[length]:
            others = left.complement(length, longest - length)
            if others is None:
                spare[length], left.counts[length] = left.counts[length], 0
                break
            lengths = (length, *others)
            times = int(left.lasting(*lengths))
            full.append((lengths, times))
            for each in lengths:
                left.counts[each] -= times
    return full, spare


def _fill_best(counts: np.ndarray) -> Filled:
    """Put each piece, from the longest down, into the sequence with the least space that fits it."""
    longest = len(counts) - 1
    filled: list[Filled] = [[] for _ in counts]  # by the space left
    spaces = np.zeros(longest + 1, bool)
    for length in np.flatnonzero(counts)[::-1].tolist():
        count = int(counts[length])
        while count:
            if spaces[length:].any():
                space = length + int(spaces[length:].argmax())
                lengths, open_ = filled[space].pop()
                times, each = min(open_, count), 1
                if open_ > times:
                    filled[space].append((lengths, open_ - times))
                spaces[space] = bool(filled[space])
            else:
                space, lengths, each = longest, (), min(count, longest // length)
                times = count // each
            space -= each * length
            filled[space].append((lengths + (length,) * each, times))
            spaces[space] = True
            count -= each * times
    return [each for group in filled for each in group]


def fill(counts: np.ndarray) -> Filled:
    """Lengths of the pieces in a sequence, and how many such sequences there are.

    ``counts`` has the number of pieces of each length, from 0 to that of a sequence.
    Where there are only a few pieces, filling some sequences exactly can leave the
    rest worse off, so best fit alone is taken if it needs fewer.
    """
    full, spare = _fill_exactly(counts)
    found = min(full + _fill_best(spare), _fill_best(counts), key=lambda filled: sum(times for _, times in filled))
    return [each for each in found if each[1]]


def _place(group: pd.DataFrame, longest: int) -> pd.DataFrame:
    """Sequence and offset of each piece of one group."""
    group = group.sort_values(["length", "row"], ignore_index=True)
    counts = np.bincount(group["length"], minlength=longest + 1)
    following = np.concatenate(([0], np.cumsum(counts)[:-1]))
    sequences, offsets, number = np.zeros(len(group), np.int64), np.zeros(len(group), np.int64), 0
    for lengths, times in fill(counts):
        offset = 0
        for length in lengths:
            at = slice(following[length], following[length] + times)
            sequences[at], offsets[at] = number + np.arange(times), offset
            following[length] += times
            offset += length
        number += times
    return pd.DataFrame({"row": group["row"], "sequence_id": group["part"] * (1 << 32) + sequences, "offset": offsets})


def place(pieces: DataFrame, longest: int = LONGEST, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, which have a ``length`` of 1 to ``longest``.

    The pieces of a sequence follow each other without a gap.  Each group of about ``group_pieces``
    pieces has sequences of its own, of which the last few may be emptier; pieces are dealt
    out in turn, so a length that most of them share is spread like any other.  An
    empty table gives no rows.
    """
    rows = stored(pieces.select(F.monotonically_increasing_id().alias("row"), F.struct(*pieces.columns).alias("piece")), "pieces")
    parts = -(-rows.count() // group_pieces) or 1
    light = rows.select("row", F.col("piece.length").alias("length"), F.pmod("row", F.lit(parts)).alias("part"))
    placed = light.groupBy("part").applyInPandas(lambda group: _place(group, longest), "row long, sequence_id long, offset long")
    return rows.join(placed, "row").select("piece.*", "sequence_id", "offset")


def filled_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document of ``folder`` into sequences of at most 2048 tokens, with a checksum in place of the ids."""
    pieces = cut_documents(read_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return place(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
