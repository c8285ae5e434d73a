"""Toxicity grades by cumulative-link ordinal regression on sparse text features.

A document has a grade: clean, mild or severe.  One weight per feature serves
all grades; only the thresholds between neighbouring grades differ:
``P(grade <= k) = sigmoid(threshold_k - sum of weights)``.  The operator gives
the expected grade.  Features are the distinct words of a text and their
beginnings, hashed, so that inflected and compounded forms share evidence.  Only
features that are clearly more or less frequent in toxic documents get a weight.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decimal_analytics.llm.common import read_table

WORD = re.compile(r"[^\W\d_]+")
FEATURES = 1 << 18
# Lengths of the word beginnings that count as features.
PREFIXES = (4, 5, 6)
# Standard errors by which a feature's frequencies must differ between toxic and clean documents.
DISTINCT = 2.5
# Labelled documents of each label that the model is fitted on, chosen by a hash of their id.
SAMPLE_DOCUMENTS = 2000
# A marker word is this many times as frequent in toxic documents as in clean ones.
MARKER_RATIO = 20
STEPS = 150
PENALTY = 1e-3
# Expected grade from which a document is rejected.
REJECTED = 0.4
REMEMBERED_WORDS = 200_000


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-case word: the word itself and its beginnings."""
    found = [zlib.crc32(word.encode()) % FEATURES]
    return found + [zlib.crc32(f"{word[:n]}-".encode()) % FEATURES for n in PREFIXES if len(word) > n]


def distinct_words(text: str | None) -> set[str]:
    return set(WORD.findall(text.lower())) if text else set()


def text_features(text: str | None) -> np.ndarray:
    """Features of the distinct words of a text; one repeats for each word that has it."""
    return np.array([f for w in distinct_words(text) for f in word_features(w)], np.int32)


def severity_grades(rows: Sequence[np.ndarray], toxic: Sequence[int]) -> np.ndarray:
    """Grades 0 (clean), 1 (mild) and 2 (severe) from labels that only say toxic or not.

    Marker features are far more frequent in toxic texts than in clean ones.
    Toxic texts with more of them than their median are severe.
    """
    toxic = np.asarray(toxic)
    counts = np.zeros((2, FEATURES))
    for own, label in zip(rows, toxic.tolist(), strict=True):
        counts[label, np.unique(own)] += 1
    n = np.maximum(np.bincount(toxic, minlength=2), 1)
    markers = (counts[1] >= 5) & (counts[1] / n[1] >= MARKER_RATIO * (counts[0] + 0.5) / n[0])
    marked = np.array([markers[own].sum() for own in rows])
    typical = np.median(marked[toxic == 1]) if toxic.any() else 0
    return toxic + ((toxic == 1) & (marked > typical))


@dataclass
class OrdinalModel:
    """Shared feature weights and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, rows: Sequence[np.ndarray], grades: Sequence[int]) -> OrdinalModel:
        """From the features and grade of each text: maximum likelihood with a quadratic
        penalty, by Adam steps over all rows."""
        grades = np.asarray(grades)
        top = int(grades.max()) if len(grades) else 0
        if not top:  # nothing toxic to learn from: everything is clean
            return cls(np.zeros(FEATURES, np.float32), np.array([np.inf]))
        owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        every = np.concatenate([*rows, np.empty(0, np.int32)])
        used, columns = np.unique(every, return_inverse=True)
        n = np.maximum(np.bincount(grades > 0, minlength=2), 1)
        held = np.unique(owner * len(used) + columns)  # each feature once per text
        toxic = np.bincount(held % len(used), grades[held // len(used)] > 0, len(used)) if len(used) else np.empty(0)
        clean = np.bincount(held % len(used), minlength=len(used)) - toxic if len(used) else np.empty(0)
        rate = (toxic + clean + 1) / (n.sum() + 2)
        telling = np.abs(toxic / n[1] - clean / n[0]) >= DISTINCT * np.sqrt(rate * (1 - rate) * (1 / n).sum())
        used, number = used[telling], np.cumsum(telling) - 1
        keep = telling[columns]
        columns, owner = number[columns[keep]], owner[keep]
        # Thresholds as a first value and positive steps, which keeps them in order.
        values = np.zeros(len(used) + top)
        values[len(used)] = 1.0
        slope, square = np.zeros_like(values), np.zeros_like(values)
        balance = 1 / np.maximum(np.bincount(grades > 0, minlength=2), 1)
        importance = balance[(grades > 0).astype(int)] / 2
        for step in range(1, STEPS + 1):
            weights, first, gaps = values[: len(used)], values[len(used)], np.exp(values[len(used) + 1 :])
            limits = np.concatenate(([-np.inf, first], first + np.cumsum(gaps), [np.inf]))
            score = np.bincount(owner, weights[columns], len(rows))
            upper, lower = _sigmoid(limits[grades + 1] - score), _sigmoid(limits[grades] - score)
            chance = np.maximum(upper - lower, 1e-12)
            up, down = upper * (1 - upper) / chance * importance, lower * (1 - lower) / chance * importance
            by_score = up - down
            by_limit = np.bincount(grades, down, top + 1)[1:] - np.bincount(grades, up, top + 1)[:-1]
            gradient = np.concatenate(
                (
                    np.bincount(columns, by_score[owner], len(used)) + PENALTY * weights,
                    [by_limit.sum()],
                    np.cumsum(by_limit[::-1])[::-1][1:] * gaps,
                )
            )
            slope = 0.9 * slope + 0.1 * gradient
            square = 0.99 * square + 0.01 * gradient**2
            values -= 0.05 * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights = np.zeros(FEATURES, np.float32)
        weights[used] = values[: len(used)]
        first, gaps = values[len(used)], np.exp(values[len(used) + 1 :])
        return cls(weights, np.concatenate(([first], first + np.cumsum(gaps))))

    def grader(self) -> Callable[[str | None], float]:
        """A function that gives a text's expected grade, and 0 to one without words.

        It remembers the weights of words it has met, up to a bound.
        """
        known: dict[str, float] = {}

        def weight(word: str) -> float:
            value = known.get(word)
            if value is None:
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                value = known[word] = float(sum(self.weights[f] for f in word_features(word)))
            return value

        def grade(text: str | None) -> float:
            words = distinct_words(text)
            return float(_sigmoid(math.fsum(map(weight, words)) - self.thresholds).sum()) if words else 0.0

        return grade


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_DOCUMENTS) -> OrdinalModel:
    """Fit on at most ``per_label`` clean and as many toxic documents."""
    chosen = None
    for toxic in (0, 1):
        own = labels.filter(F.col("toxic") == toxic).select("doc_id", "toxic").dropDuplicates(["doc_id"])
        own = own.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        chosen = own if chosen is None else chosen.unionByName(own)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # 2 * per_label rows
    rows, toxic = [], []
    for row in sample.toLocalIterator():
        rows.append(text_features(row["text"]))
        toxic.append(row["toxic"])
    return OrdinalModel.fit(rows, severity_grades(rows, np.array(toxic, np.int64)))


def with_severity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """All rows and columns of ``docs`` with expected_severity, from 0 (clean) to 2 (severe).

    Null texts and texts without words get 0.  A column that has the name
    already is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one megabyte whatever the input

    @F.arrow_udf("double")
    def severity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grade = shared.value.grader()
        for texts in batches:
            yield pa.array([grade(text.as_py()) for text in texts], pa.float64())

    return docs.withColumn("expected_severity", severity("text"))


def remove_toxic(docs: DataFrame, labels: DataFrame, rejected: float = REJECTED) -> DataFrame:
    """The documents whose expected severity stays below ``rejected``, with their columns."""
    graded = with_severity(docs, fit_toxicity(docs, labels))
    return graded.filter(F.col("expected_severity") < rejected).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Expected severity of every document and whether it is toxic: doc_id, expected_severity, toxic."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, tables, "labels"))
    graded = with_severity(docs, model)
    return graded.select("doc_id", "expected_severity", (F.col("expected_severity") >= REJECTED).alias("toxic"))
