"""Find stretches of a text that repeat the same words over and over.

A run is a stretch of words with a period: words a period apart are equal, and no
neighbouring word extends it.  Every run holds a Lyndon word as long as its period,
which is the longest one that starts there in one of two orders of the words, the usual
or the reverse.  The longest Lyndon words come straight from the grouping phase of a
suffix sorter, which groups suffixes by just these words.  A Lyndon word that
is followed by its copies is then extended to both sides as far as its period holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import use_small_batches

LEAST_WORDS, LEAST_PERIODS = 6, 4
DOCUMENTS_PER_BATCH = 500
Run = tuple[int, int, int]


def lyndon_lengths(words: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position.

    Suffixes are grouped by their first word, and the groups are taken from the
    greatest down.  For each member of a group, the nearest suffix before it that
    is in a lower group goes on with the group's word: it moves to a new group just above
    its own, the higher the more members it precedes.  What a suffix goes on with
    until its own group is taken is its longest Lyndon word.
    """
    numbers = {word: group for group, word in enumerate(sorted(set(words)))}
    group_of = [numbers[word] for word in words]
    members: list[list[int]] = [[] for _ in numbers]
    for at, group in enumerate(group_of):
        members[group].append(at)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    lengths, before, taken = [1] * len(words), [-1] * len(words), [False] * len(words)
    current = len(members) - 1
    while current >= 0:
        repeats: dict[int, int] = {}
        length = 0
        for at in members[current]:
            if group_of[at] == current:  # else it has moved on
                length = lengths[at]
                lower = at - 1
                while lower >= 0 and taken[lower]:
                    lower = before[lower]
                before[at], taken[at] = lower, True
                repeats[lower] = repeats.get(lower, 0) + 1
        repeats.pop(-1, None)
        moved: dict[tuple[int, int], list[int]] = {}
        for at, times in repeats.items():
            lengths[at] += times * length
            moved.setdefault((times, group_of[at]), []).append(at)
        for times, group in sorted(moved, reverse=True):
            new, higher = len(members), above[group]
            members.append(moved[times, group])
            below.append(group)
            above.append(higher)
            above[group] = below[higher] = new
            for at in members[new]:
                group_of[at] = new
        current = below[current]
    return lengths


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common prefix, looked up in growing pieces."""
    size, at, width = min(len(a), len(b)), 0, 16
    while at < size:
        differ = a[at : at + width][: size - at] != b[at : at + width][: size - at]
        if differ.any():
            return at + int(differ.argmax())
        at, width = at + width, width * 2
    return size


def _runs_within(words: np.ndarray) -> set[Run]:
    found = set()
    for order in (words, -words):
        periods = np.array(lyndon_lengths(order.tolist()))
        starts = np.flatnonzero(np.arange(len(words)) + (LEAST_PERIODS - 1) * periods < len(words))
        for copy in range(1, LEAST_PERIODS):
            starts = starts[words[starts] == words[starts + copy * periods[starts]]]
        last_period, end = 0, 0
        for at in starts[np.argsort(periods[starts], kind="stable")].tolist():
            period = int(periods[at])
            if period == last_period and at + period <= end:
                continue  # a later copy in the same run
            start = at - _agreement(words[:at][::-1], words[: at + period][::-1])
            last_period, end = period, at + period + _agreement(words[at:], words[at + period :])
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                found.add((start, end - start, period))
    return found


def word_runs(words: list[bytes]) -> list[Run]:
    """Start, length and period of all runs of at least six words and four periods, in order.

    Three neighbouring words of such a run occur in it at least three times, so
    only stretches of such triples are searched.
    """
    if len(words) < LEAST_WORDS:
        return []
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    # Triples whose codes agree by chance only add to what is searched.
    triples = (ids[:-2] * 0x9E3779B1 + ids[1:-1]) * 0x85EBCA6B + ids[2:]
    _, places, counts = np.unique(triples, return_inverse=True, return_counts=True)
    edges = np.flatnonzero(np.diff(np.concatenate(([0], counts[places] >= 3, [0]))))
    found = set()
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if end + 2 - start >= LEAST_WORDS:
            found |= {(start + at, length, period) for at, length, period in _runs_within(ids[start : end + 2])}
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by one blank, with only the first period of each run."""
    if not runs:
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return b" ".join(words[at] for at in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist())


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, DOCUMENTS_PER_BATCH):
            batch = whole.slice(at, DOCUMENTS_PER_BATCH)
            sizes, runs, collapsed = [], [], []
            for text in batch.column(1):
                words = (text.as_py() or "").encode().split()
                found = word_runs(words)
                sizes.append(len(words))
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                collapsed.append(collapse(words, found).decode())
            arrays = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(runs, RUNS), pa.array(collapsed, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "runs", "collapsed"])


def find_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_words, runs, collapsed``.

    ``runs`` lists start, length and period, in words, of each stretch of at least six
    words that repeats its smallest period at least four times, by start and then period.
    ``collapsed`` is the text with one blank between words and without the words
    that some run holds after its first period.  Words are separated by ASCII
    blanks and equal if their bytes are.  A null text has no words; rows without
    id, or sharing one, are treated like any other, and other columns are ignored.
    A text is held whole, at about twenty times its size.
    """
    use_small_batches(documents.sparkSession)
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_search, f"doc_id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
