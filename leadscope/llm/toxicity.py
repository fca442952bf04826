"""Grade how toxic texts are, by cumulative-link ordinal regression on the words they contain.

Features are whole words and beginnings of words, as insults are inflected and
compounded.  One weight per feature moves a text along a single scale; ordered thresholds cut
the scale into grades: P(grade > k) = sigmoid(score - threshold k).  The sum of
these chances over all k is the expected severity.

Labels say only whether a text is toxic.  Toxic texts are graded by how many of
the features that mark toxic texts they hold: a few (1) or many (2).
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.common import Memo, documents, texts

WORDS = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> set[str]:
    return set(WORDS.findall(text.lower()))


def features_of(word: str) -> list[str]:
    """The word itself, and its beginnings of 4 to 6 letters, which end in "~"."""
    return [word, *(word[:size] + "~" for size in (4, 5, 6) if len(word) >= size)]


@dataclass
class OrdinalModel:
    """Weights of the features in the vocabulary, and the thresholds in rising order."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def __post_init__(self):
        self.known = Memo(self._known)

    def __getstate__(self):
        return self.weights, self.thresholds

    def __setstate__(self, state):
        self.__init__(*state)

    def _known(self, word: str) -> list[str]:
        return [x for x in features_of(word) if x in self.weights]

    def severity(self, text: str) -> float:
        found = set(chain.from_iterable(filter(None, map(self.known.__getitem__, words_of(text)))))
        score = sum(self.weights[x] for x in sorted(found))
        return float((1 / (1 + np.exp(np.clip(self.thresholds - score, -50, 50)))).sum())


def fit_ordinal(found: list[np.ndarray], grades: np.ndarray, vocabulary: list[str], rounds: int = 400, rate: float = 0.5, shrink: float = 5e-4) -> OrdinalModel:
    """Maximum likelihood by gradient descent (Adam).  ``found`` has the vocabulary indices in each text.

    The thresholds are a first one and positive steps, so they stay in order.
    """
    levels = int(grades.max(initial=1))
    row = np.repeat(np.arange(len(found)), [len(x) for x in found])
    column = np.concatenate([np.zeros(0, np.int64), *found]).astype(np.int64)
    size = len(vocabulary)
    state = np.concatenate([np.zeros(size), [2.0], np.zeros(levels - 1)])  # weights, first threshold, logarithms of the steps
    first, second = np.zeros_like(state), np.zeros_like(state)
    grade = grades.astype(np.int64)
    for step in range(1, rounds + 1):
        thresholds = state[size] + np.concatenate([[0], np.cumsum(np.exp(state[size + 1:]))])
        score = np.bincount(row, state[column], len(found))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        with np.errstate(over="ignore"):
            below, above = (1 / (1 + np.exp(score - edges[grade + i])) for i in (1, 0))  # P(up to this grade), P(up to the one before)
        chance = np.maximum(below - above, 1e-9)
        upper, lower = below * (1 - below) / chance, above * (1 - above) / chance
        by_threshold = np.bincount(grade, -upper, levels + 1)[:levels] + np.bincount(grade, lower, levels + 1)[1:]
        tail = np.cumsum(by_threshold[::-1])[::-1]
        slope = np.concatenate([np.bincount(column, (upper - lower)[row], size), [tail[0]], tail[1:] * np.exp(state[size + 1:])]) / max(1, len(found))
        slope[:size] += shrink * state[:size]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        state -= rate * (1 - step / rounds) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    thresholds = state[size] + np.concatenate([[0], np.cumsum(np.exp(state[size + 1:]))])
    return OrdinalModel(dict(zip(vocabulary, state[:size].tolist())), thresholds)


def train_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 6000, most_bytes: int = 10_000, most_features: int = 2000, least_difference: float = 5.0) -> OrdinalModel:
    """Fit on at most ``most_rows`` labelled texts, chosen by a hash of their id, less those longer than ``most_bytes``.

    Toxic and other texts get half of the places each.  A feature enters the
    vocabulary if at least three of the texts have it and its share differs
    between the two kinds by ``least_difference`` standard errors; of more than
    ``most_features``, those that differ most.  Labels and texts that are null are
    not used, and of rows with the same id only the first text in order is.  Without examples of both kinds, every text has severity 0.
    """
    labelled = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    first, second = (labelled.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows // 2) for toxic in (0, 1))
    ids = first.unionByName(second)
    sample = texts(docs.where("text is not null")).where(F.octet_length("text") <= most_bytes).join(F.broadcast(ids), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).orderBy("doc_id").collect()
    toxic = np.array([row.toxic for row in sample], np.int64)
    if not 0 < toxic.sum() < len(toxic):
        return OrdinalModel({}, np.array([50.0]))
    features = lambda text: set(chain.from_iterable(map(features_of, words_of(text))))
    kinds = Counter(), Counter()
    for row in sample:
        kinds[row.toxic].update(features(row.text))
    totals = [int((toxic == kind).sum()) for kind in (0, 1)]

    def tells(word: str) -> float:
        """How far the word's share differs between the kinds, in standard errors."""
        share = (kinds[0][word] + kinds[1][word]) / len(sample)
        return (kinds[1][word] / totals[1] - kinds[0][word] / totals[0]) / np.sqrt(share * (1 - share + 1e-9) * (1 / totals[0] + 1 / totals[1]))

    scored = {w: tells(w) for w in kinds[0].keys() | kinds[1].keys() if kinds[0][w] + kinds[1][w] >= 3}
    vocabulary = sorted((w for w in scored if abs(scored[w]) >= least_difference), key=lambda w: (-abs(scored[w]), w))[:most_features]
    place = {w: i for i, w in enumerate(vocabulary)}
    marks = np.array([scored[w] > 0 for w in vocabulary], bool)
    found = [np.array(sorted(place[w] for w in features(row.text) & place.keys()), np.int64) for row in sample]
    held = np.array([marks[x].sum() for x in found])
    many = max(2, np.median(held[toxic == 1]) + 1)
    return fit_ordinal(found, toxic + toxic * (held >= many), vocabulary)


def score_toxicity(docs: DataFrame, model: OrdinalModel, reject_from: float = 0.5) -> DataFrame:
    """doc_id, text -> doc_id, severity (expected grade, from 0), toxic (severity of ``reject_from`` or more).

    Every row gives one row, repeated ones too; a null or empty text is scored
    like one without known words; a null doc_id stays null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for batch in batches:
            severity = [model.severity(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(severity, pa.float64())], ["doc_id", "severity"])

    return texts(docs).mapInArrow(run, "doc_id long, severity double").withColumn("toxic", F.col("severity") >= reject_from)


def without_toxic(docs: DataFrame, model: OrdinalModel, reject_from: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text has a severity below ``reject_from``, with all their columns.  Null texts stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts(docs)  # as it tells the Python workers where this package is

    def run(batches):
        model = shared.value
        for batch in batches:
            yield batch.filter(pa.array([model.severity(text.as_py() or "") < reject_from for text in batch["text"]], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of all documents, by a model fitted on the labelled ones."""
    docs = documents(spark, folder)
    return score_toxicity(docs, train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet")))
