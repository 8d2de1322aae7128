"""Score texts with a hidden Markov language model trained on the corpus itself.

The model emits symbols: the most frequent words and the end of a text stand for
themselves, every other word for the class of its ending.  A word then follows
from its class by its share of the class's tokens, so all words of the corpus keep
their own probability.  Baum-Welch counts over all training texts, summed over the
partitions, train the latent states; the scaled forward recursion gives the exact
likelihood of each text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import fold, read_documents, stored

STATES = 8
#: Words with a symbol of their own; symbols are stored in two bytes.
FREQUENT_WORDS = 60_000
CLASSES = 4096
#: Passes of Baum-Welch over all training texts.
PASSES = 2
#: Texts, about, from which the first estimate is drawn; the passes then replace it.
FIRST_TEXTS = 1500
FIRST_PASSES = 12
PRIOR_TOKENS = 2000.0
BATCH_TOKENS = 500_000
#: Parts of the expected counts that are summed by tasks of their own.
SLICES = 64
SMOOTHING = 0.1
#: No word holds a blank, so this one can stand for the end of a text.
END = b" "


def words_of(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def word_class(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % CLASSES


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def flush() -> pa.RecordBatch:
        arrays = [pa.array(list(counts), pa.binary()), pa.array([word_class(w) for w in counts], pa.int32()), pa.array(list(counts.values()), pa.int64())]
        counts.clear()
        return pa.RecordBatch.from_arrays(arrays, ["word", "class", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(words_of(text.as_py()))
            if len(counts) > 400_000:
                yield flush()
    yield flush()


@dataclass(frozen=True)
class Alphabet:
    """Symbols of the frequent words, 0 to their number, with their log10 probabilities; classes follow."""

    symbols: dict[bytes, int]
    logs: np.ndarray
    unseen: float

    @property
    def size(self) -> int:
        return len(self.symbols) + CLASSES


def _encode(batches: Iterator[pa.RecordBatch], sent) -> Iterator[pa.RecordBatch]:
    alphabet = sent.value
    get, first_class = alphabet.symbols.get, len(alphabet.symbols)
    rare_kind = pa.list_(pa.struct([("word", pa.binary()), ("class", pa.int32()), ("n", pa.int64())]))
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            symbols, totals, known, base, rare = [], [], [], [], []
            for text in batch.column(2):
                words = words_of(text.as_py())
                found = np.fromiter(map(get, words, repeat(-1)), np.int64, len(words))
                places = np.flatnonzero(found < 0)
                others = [words[i] for i in places]
                frequent = found[found >= 0]
                found[places] = [first_class + word_class(w) for w in others]
                symbols.append(found.astype(np.uint16).tobytes())
                totals.append(len(words))
                known.append(len(frequent))
                base.append(float(alphabet.logs[frequent].sum()))
                rare.append([{"word": w, "class": word_class(w), "n": n} for w, n in Counter(others).items()])
            arrays = [batch.column(0), batch.column(1), pa.array(symbols, pa.binary()), pa.array(totals, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64())]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(rare, rare_kind)], ["doc_id", "held_out", "symbols", "n_tokens", "known", "base", "rare"])


class Steps:
    """Symbols of several texts ordered by position, so that each step advances all texts at once."""

    def __init__(self, texts: list[np.ndarray]):
        """``texts`` come longest first."""
        lengths = np.array([len(text) for text in texts])
        self.active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        self.starts = np.concatenate(([0], np.cumsum(self.active)))
        rows = np.repeat(np.arange(len(texts)), lengths)
        places = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        at = self.starts[places] + rows
        self.symbols, self.rows = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
        self.symbols[at], self.rows[at] = np.concatenate(texts), rows


@dataclass
class MarkovModel:
    initial: np.ndarray
    moves: np.ndarray
    #: Probability of each symbol (rows) in each state (columns).
    emits: np.ndarray

    def forward(self, steps: Steps) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scaled state probabilities, scales and emissions, by position."""
        emitted = self.emits[steps.symbols]
        states, scales = np.empty_like(emitted), np.empty(len(emitted), np.float32)
        before = None
        for start, count in zip(steps.starts, steps.active):
            here = slice(start, start + count)
            now = (self.initial if before is None else before[:count] @ self.moves) * emitted[here]
            scales[here] = total = now.sum(axis=1)
            before = states[here] = now / total[:, None]
        return states, scales, emitted

    def log10(self, steps: Steps, texts: int) -> np.ndarray:
        return np.bincount(steps.rows, np.log10(self.forward(steps)[1].astype(np.float64)), minlength=texts)

    def expected(self, steps: Steps) -> np.ndarray:
        """Expected counts of first states, moves and emissions, one under the other."""
        states, scales, emitted = self.forward(steps)
        weighted = emitted / scales[:, None]
        later = np.ones_like(emitted)
        for t in range(len(steps.active) - 2, -1, -1):
            count, after = steps.active[t + 1], steps.starts[t + 1]
            follow = weighted[after : after + count]
            follow *= later[after : after + count]
            later[steps.starts[t] : steps.starts[t] + count] = follow @ self.moves.T
        first = steps.active[0]
        before = np.arange(first, len(states)) - np.repeat(steps.active[:-1], steps.active[1:])
        moves = self.moves * (states[before].T @ weighted[first:])
        states *= later
        emits = [np.bincount(steps.symbols, states[:, s], minlength=len(self.emits)) for s in range(len(self.initial))]
        return np.vstack([states[:first].sum(axis=0), moves, np.stack(emits, axis=1)])

    @staticmethod
    def estimate(counts: np.ndarray, shares: np.ndarray) -> MarkovModel:
        """Model with these expected counts; ``shares``, the symbols' overall shares, fill in for unseen emissions."""
        states = counts.shape[1]
        initial, moves, emits = counts[0] + 1, counts[1 : states + 1] + 1, counts[states + 1 :] + PRIOR_TOKENS * shares[:, None]
        parts = initial / initial.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0)
        return MarkovModel(*(part.astype(np.float32) for part in parts))


def batches_of(symbols: list[bytes]) -> Iterator[tuple[np.ndarray, Steps]]:
    """Texts of similar length together, about ``BATCH_TOKENS`` at a time, with their places in ``symbols``."""
    texts = [np.frombuffer(each, np.uint16) for each in symbols]
    order = np.argsort([-len(text) for text in texts], kind="stable")
    ends = np.cumsum([len(texts[i]) for i in order]) // BATCH_TOKENS
    for places in np.split(order, np.flatnonzero(np.diff(ends)) + 1):
        if len(places):
            yield places, Steps([texts[i] for i in places])


def _expected_counts(batches: Iterator[pa.RecordBatch], sent) -> Iterator[pa.RecordBatch]:
    model, total = sent.value, 0
    for batch in batches:
        for _, steps in batches_of(batch.column(0).to_pylist()):
            total = total + model.expected(steps)
    if not isinstance(total, int):
        slices = np.array_split(total.astype(np.float32), SLICES)
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array([part.tobytes() for part in slices], pa.binary())], ["slice", "counts"])


def _sum_slice(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of one slice of the counts over all tasks."""
    total, number = 0, None
    for batch in parts:
        for number, counts in zip(*batch.columns):
            total = total + np.frombuffer(counts.as_py(), np.float32).astype(np.float64)
    yield pa.RecordBatch.from_arrays([pa.array([number.as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["slice", "counts"])


def _likelihood(batches: Iterator[pa.RecordBatch], sent) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = np.zeros(batch.num_rows)
        for places, steps in batches_of(batch.column(1).to_pylist()):
            scores[places] = sent.value.log10(steps, len(places))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["row", "likelihood"])


def first_model(symbols: list[bytes], shares: np.ndarray) -> MarkovModel:
    """Model from a few texts, started with lasting states that each favour other symbols."""
    draw = np.random.default_rng(11)
    emits = shares[:, None] * np.exp(draw.normal(0, 1, (len(shares), STATES)))
    moves = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
    parts = np.full(STATES, 1 / STATES), moves, emits / emits.sum(axis=0)
    model = MarkovModel(*(part.astype(np.float32) for part in parts))
    for _ in range(FIRST_PASSES if symbols else 0):
        model = MarkovModel.estimate(sum(model.expected(steps) for _, steps in batches_of(symbols)), shares)
    return model


def train(encoded: DataFrame, shares: np.ndarray) -> MarkovModel:
    """Fit the states to all rows of ``symbols``."""
    context = encoded.sparkSession.sparkContext
    total = encoded.count()
    first = encoded.sample(fraction=min(1.0, FIRST_TEXTS / max(1, total)), seed=3)
    model = first_model([bytes(row[0]) for row in first.select("symbols").toLocalIterator()], shares)
    for _ in range(PASSES if total else 0):
        sent = context.broadcast(model)
        counts = encoded.select("symbols").mapInArrow(lambda batches, sent=sent: _expected_counts(batches, sent), "slice int, counts binary")
        # The driver gets one array, however many tasks counted.
        summed = counts.groupBy("slice").applyInArrow(_sum_slice, "slice int, counts binary").orderBy("slice").collect()
        model = MarkovModel.estimate(np.frombuffer(b"".join(row["counts"] for row in summed)).reshape(-1, STATES), shares)
    return model


def score_texts(documents: DataFrame, learn_from, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text by a model of the rows where ``learn_from`` holds.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``:
    the text's tokens and how many of them the training texts have, the number of
    training tokens, and the log10 probability of the text by word frequency and by
    the model.  Null texts count as empty and hold only the end of the text.  Ids
    may be null or repeated; other columns are ignored.  With no training texts all
    words are unknown.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.col(id_column).alias("doc_id"), (~learn_from).alias("held_out"), F.col(text_column).alias("text"))
    counts = texts.where("not held_out").select("text").mapInArrow(_count_words, "word binary, class int, n long")
    counts = stored(counts.groupBy("word", "class").agg(F.sum("n").alias("c")), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    floor = tokens + SMOOTHING * (distinct + 1)

    top = counts.orderBy(F.desc("c"), "word").limit(FREQUENT_WORDS).collect()
    frequent = np.array([row["c"] for row in top], np.float64)
    alphabet = Alphabet({bytes(row["word"]): i for i, row in enumerate(top)}, np.log10((frequent + SMOOTHING) / floor), np.log10(SMOOTHING / floor))
    last = top[-1] if top else None
    below = (F.col("c") < last["c"]) | ((F.col("c") == last["c"]) & (F.col("word") > F.lit(bytes(last["word"])))) if top else F.lit(True)
    others = counts.where(below)
    in_class = np.zeros((2, CLASSES))
    for row in others.groupBy("class").agg(F.sum("c").alias("c"), F.count("*").alias("words")).collect():
        in_class[:, row["class"]] = row["c"], row["words"]
    shares = np.concatenate([frequent, in_class[0]]) + SMOOTHING

    sent = context.broadcast(alphabet)
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, held_out boolean, symbols binary, n_tokens long, known long, base double, rare array<struct<word: binary, class: int, n: long>>"
    encoded = texts.mapInArrow(lambda batches: _encode(batches, sent), schema)
    encoded = stored(encoded.withColumn("row", F.monotonically_increasing_id()), "encoded-texts")
    model = context.broadcast(train(encoded.where("not held_out"), shares / shares.sum()))
    likelihood = encoded.select("row", "symbols").mapInArrow(lambda batches: _likelihood(batches, model), "row long, likelihood double")

    # A fixed number of classes, whatever the size of the corpus.
    sizes = np.log10(in_class[0] + SMOOTHING * (in_class[1] + 1)).tolist()
    size = F.get(F.array(*map(F.lit, sizes)), F.col("class"))
    rare = encoded.select("row", F.inline("rare")).join(others.select("word", "c"), "word", "left").withColumn("c", F.coalesce("c", F.lit(0)))
    log = F.log10(F.col("c") + SMOOTHING)
    sums = rare.groupBy("row").agg(
        F.sum(F.col("n") * (log - float(np.log10(floor)))).alias("rare_base"),
        F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("n") * (log - size)).alias("rare_score"),
    )
    joined = encoded.drop("symbols", "rare").join(likelihood, "row").join(sums, "row", "left").na.fill(0, ["rare_base", "rare_known", "rare_score"])
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.col("rare_known")).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("rare_base")).alias("base_score"),
        (F.col("likelihood") + F.col("rare_score")).alias("score"),
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score the documents of ``folder`` by a model of nine tenths of them."""
    return score_texts(read_documents(spark, folder), fold("doc_id", 10) != 0)
