"""Score texts for toxicity with a linear classifier over character n-grams.

The features are byte n-grams of the lowered text that occur in a document or
not.  Each is scaled by its naive Bayes log-count ratio, the logarithm of how much
likelier it is in toxic documents than in others, before a logistic regression
weighs them.  The classifier is fitted on a bounded sample of labelled documents;
scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shopflow.llm.common import fold, read_documents, stored
from shopflow.sources.tables import read_table

#: Most labelled documents, about, that the classifier is fitted on.
TRAINING_DOCUMENTS = 20_000
TRAINING_TASKS = 12
SIZES = (4, 5, 6)
FEATURES = 512
#: N-grams are first counted by hash; those in the most telling buckets are then counted exactly.
BUCKET_BITS = 20
TELLING_BUCKETS = 4096
TEXT_BYTES = 2 << 20

_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[:128] = [ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)]


def ngrams(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each size with the n-grams that start at each byte, as numbers."""
    codes = np.zeros(len(data), np.uint64)
    for k in range(max(SIZES)):
        if len(codes) and k:
            codes = codes[:-1]
        codes = codes | data[k:].astype(np.uint64) << np.uint64(8 * k) if len(codes) else codes
        if k + 1 in SIZES:
            yield k + 1, codes


def buckets(codes: np.ndarray) -> np.ndarray:
    return codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)


class Texts:
    """Texts joined by blanks, so that one array operation covers many of them."""

    def __init__(self, texts: list[bytes]):
        self.data = _LOWERED[np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)]
        lengths = np.array([len(text) + 1 for text in texts], np.int64)
        self.ends = np.cumsum(lengths)

    def occurrences(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and code of every n-gram whose bucket is ``wanted``; an n-gram may hold the blanks around a text, not other texts."""
        rows, found = [], []
        for size, codes in ngrams(self.data):
            at = np.flatnonzero(wanted[buckets(codes)])
            row = np.searchsorted(self.ends, at, side="right")
            inside = at + size <= self.ends[np.minimum(row, len(self.ends) - 1)] + 1
            rows.append(row[inside])
            found.append(codes[at[inside]])
        return np.concatenate(rows), np.concatenate(found)


def _chunks(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, list[bytes]]]:
    """Texts of ``batch`` in runs of about ``TEXT_BYTES``, each with the row it starts at."""
    start, held, size = 0, [], 0
    for row, text in enumerate(batch.column(column)):
        held.append((text.as_py() or "").encode())
        size += len(held[-1])
        if size > TEXT_BYTES:
            yield start, held
            start, held, size = row + 1, [], 0
    if held:
        yield start, held


@dataclass(frozen=True)
class Classifier:
    codes: np.ndarray
    weights: np.ndarray
    bias: float

    def features(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Rows and numbers of the features present, each pair once."""
        wanted = np.zeros(1 << BUCKET_BITS, bool)
        wanted[buckets(self.codes)] = True
        rows, codes = Texts(texts).occurrences(wanted)
        at = np.minimum(np.searchsorted(self.codes, codes), max(0, len(self.codes) - 1))
        known = self.codes[at] == codes if len(self.codes) else np.zeros(0, bool)
        pairs = np.unique(rows[known] * len(self.codes) + at[known])
        return pairs // max(1, len(self.codes)), pairs % max(1, len(self.codes))

    def score(self, texts: list[bytes]) -> np.ndarray:
        rows, features = self.features(texts)
        return 1 / (1 + np.exp(-(self.bias + np.bincount(rows, self.weights[features], minlength=len(texts)))))


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either class that hold each bucket, one row per task."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1)):
            data = Texts([(text.as_py() or "").encode()]).data
            counts[toxic.as_py(), np.unique(np.concatenate([buckets(codes) for _, codes in ngrams(data)]))] += 1
    yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], ["counts"])


def _exact_counts(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = np.asarray(batch.column(1))
        for start, texts in _chunks(batch, 0):
            rows, codes = Texts(texts).occurrences(wanted)
            pairs = np.unique(np.stack([codes, rows.astype(np.uint64)]), axis=1)
            unique, at = np.unique(pairs[0], return_inverse=True)
            bad = np.bincount(at, toxic[start + pairs[1].astype(np.int64)], minlength=len(unique)).astype(np.int64)
            every = np.bincount(at, minlength=len(unique))
            yield pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), pa.array(bad), pa.array(every - bad)], ["code", "toxic", "clean"])


def _present(batches: Iterator[pa.RecordBatch], features: Classifier) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in _chunks(batch, 0):
            rows, numbers = features.features(texts)
            lists = np.split(numbers, np.searchsorted(rows, np.arange(1, len(texts))))
            labels = batch.column(1).slice(start, len(texts))
            yield pa.RecordBatch.from_arrays([labels, pa.array([x.tolist() for x in lists], pa.list_(pa.int32()))], ["toxic", "features"])


def log_count_ratio(toxic: np.ndarray, clean: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How much likelier a feature is in toxic documents, as a logarithm."""
    return np.log((toxic + 1) / (totals[1] + 2)) - np.log((clean + 1) / (totals[0] + 2))


def _evidence(toxic: np.ndarray, clean: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.abs(log_count_ratio(toxic, clean, totals)) * np.sqrt(toxic + clean * totals[1] / totals[0])


def logistic_weights(inputs: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 400) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, the constant last, by accelerated gradient descent."""
    inputs = np.hstack([inputs, np.ones((len(inputs), 1), np.float32)])
    ridge = np.full(inputs.shape[1], penalty, np.float32)
    ridge[-1] = 0
    probe = np.ones(inputs.shape[1], np.float32)
    for _ in range(20):
        probe = inputs.T @ (inputs @ (probe / np.linalg.norm(probe)))
    rate = 1 / (0.3 * np.linalg.norm(probe) + penalty)
    weights = ahead = np.zeros(inputs.shape[1], np.float32)
    for step in range(steps):
        errors = 1 / (1 + np.exp(-(inputs @ ahead))) - labels
        new = ahead - rate * (inputs.T @ errors + ridge * ahead)
        weights, ahead = new, new + step / (step + 3) * (new - weights)
    return weights


def train(labelled: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> Classifier:
    """Fit a classifier on about ``training_documents`` random rows of ``text, toxic``.

    Rows whose label is null are left out.  With labels of one class, or none, the
    score is the smoothed share of toxic labels for every text.
    """
    none = np.zeros(0, np.uint64)
    sample = stored(labelled.where("toxic is not null").select("text", F.col("toxic").cast("int")).repartition(TRAINING_TASKS), "toxicity-sample")
    totals = np.zeros(2, np.int64)
    for row in sample.groupBy("toxic").count().collect():
        totals[row["toxic"]] = row["count"]
    prior = (totals[1] + 1) / (totals.sum() + 2)
    if not totals.all():
        return Classifier(none, np.zeros(0), float(np.log(prior / (1 - prior))))
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for row in sample.mapInArrow(_bucket_counts, "counts binary").toLocalIterator():
        counts += np.frombuffer(row["counts"], np.int32).reshape(2, -1)
    wanted = np.zeros(1 << BUCKET_BITS, bool)
    wanted[np.argsort(-_evidence(counts[1], counts[0], totals))[:TELLING_BUCKETS]] = True
    exact = sample.mapInArrow(lambda batches: _exact_counts(batches, wanted), "code long, toxic long, clean long")
    exact = exact.groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = F.log((F.col("toxic") + 1) / float(totals[1] + 2)) - F.log((F.col("clean") + 1) / float(totals[0] + 2))
    evidence = F.abs(ratio) * F.sqrt(F.col("toxic") + F.col("clean") * float(totals[1] / totals[0]))
    best = exact.orderBy(evidence.desc(), "code").limit(FEATURES).toPandas()
    best["code"] = best["code"].astype(np.uint64)
    best = best.sort_values("code")
    ratios = log_count_ratio(best["toxic"].to_numpy(), best["clean"].to_numpy(), totals)
    features = Classifier(best["code"].to_numpy(), ratios, 0.0)
    rows = sample.mapInArrow(lambda batches: _present(batches, features), "toxic int, features array<int>").collect()
    inputs = np.zeros((len(rows), len(ratios)), np.float32)
    for at, row in enumerate(rows):
        inputs[at, row["features"]] = ratios[row["features"]]
    weights = logistic_weights(inputs, np.array([row["toxic"] for row in rows], np.float32))
    return Classifier(features.codes, weights[:-1] * ratios, float(weights[-1]))


def _score(batches: Iterator[pa.RecordBatch], classifier: Classifier) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [classifier.score(texts) for _, texts in _chunks(batch, 0)]
        arrays = [*batch.columns[1:], pa.array(np.concatenate(scores or [np.zeros(0)]))]
        yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names[1:], "score"])


def score_texts(documents: DataFrame, classifier: Classifier, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (``doc_id`` unless given) of every row, with ``score`` from 0 to 1, likelier toxic above.

    Null texts score like empty ones.
    """
    kept = documents.select(*(keep or ["doc_id"]))
    chosen = documents.select(F.col(text_column).alias("scored text"), *kept.columns)
    schema = StructType([*kept.schema.fields, StructField("score", DoubleType())])
    return chosen.mapInArrow(lambda batches: _score(batches, classifier), schema)


def learn_from_labels(documents: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> Classifier:
    """Fit on a random sample of the labelled documents outside the held-out fold."""
    known = labels.select("doc_id", "toxic").where((fold("doc_id", 5) != 0) & F.col("toxic").isNotNull())
    total = known.count()
    drawn = known.sample(fraction=training_documents / total, seed=7) if total > training_documents else known
    # About training_documents rows of two numbers, whatever the size of the corpus.
    return train(documents.select("doc_id", "text").join(F.broadcast(stored(drawn, "toxicity-labels")), "doc_id"), training_documents)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of ``folder`` after learning from its labels outside the held-out fold."""
    documents = read_documents(spark, folder)
    scored = score_texts(documents, learn_from_labels(documents, read_table(spark, folder, "labels")))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
