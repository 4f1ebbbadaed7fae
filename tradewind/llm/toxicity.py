"""Toxicity of documents by cumulative-link ordinal regression.

Severity has ordered grades, 0 for harmless. The model gives every document one score, a
weighted sum of sparse word features, and compares it with one threshold per grade above 0:
P(grade >= k) = sigmoid(score - threshold_k). All thresholds share the weights. The expected
severity, the sum of these probabilities, is what a document is judged by.

The model is fitted on a bounded sample of labelled documents; every document is scored on
its whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Labelled documents that the model is fitted on at most, the same number of each label.
MAX_SAMPLE = 3_000
# A word must occur in so many sample documents to count.
MIN_DOCUMENTS = 4
# A word must be tied to the labels so strongly (standard errors) to count. The limit is low, so
# that harsh words of a rare language count too; the decay of the weights holds chance ties down.
MIN_DEVIATION = 2.0
# A document whose expected severity reaches this is toxic.
REJECT_FROM = 0.5

STEM_LETTERS = (4, 5, 6)
WORD = re.compile(r"[^\W\d_]+")


def features(text: str | None, known: dict[str, int] | None = None) -> tuple[list, np.ndarray]:
    """A text's distinct features (or their numbers, if known) and their values.

    Features are words and the first letters of words, which inflected forms share. A
    feature's value is 1 plus the logarithm of its count, so that a few harsh words weigh
    as much in a long text as in a short one.
    """
    counts: dict = {}
    for word, n in Counter(WORD.findall((text or "").lower())).items():
        for part in {word, *(word[:k] for k in STEM_LETTERS)}:
            feature = part if known is None else known.get(part)
            if feature is not None:
                counts[feature] = counts.get(feature, 0) + n
    return list(counts), 1 + np.log(np.fromiter(counts.values(), float, len(counts)))


def telling_features(documents: list[list[str]], graded: np.ndarray) -> dict[str, int]:
    """The features whose documents are graded above 0 more or less often than chance."""
    held = Counter(w for words in documents for w in words)
    held_graded = Counter(w for words, g in zip(documents, graded, strict=True) if g for w in words)
    rate = graded.mean()
    telling = sorted(
        w
        for w, n in held.items()
        if n >= MIN_DOCUMENTS
        and abs(held_graded[w] - n * rate) >= MIN_DEVIATION * np.sqrt(n * rate * (1 - rate))
    )
    return {w: i for i, w in enumerate(telling)}


@dataclass
class OrdinalModel:
    """Words with their weights, and the threshold of each grade from 1 up."""

    words: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, text: str | None) -> float:
        """Expected grade of a text."""
        at, values = features(text, self.words)
        score = float(self.weights[at] @ values) if at else 0.0
        return float((1 / (1 + np.exp(np.clip(self.thresholds - score, -50, 50)))).sum())


def fit_ordinal(
    texts: list[str | None], grades: list[int], steps: int = 400, rate: float = 0.05, decay: float = 2e-4
) -> OrdinalModel:
    """Fits weights and thresholds by gradient steps on the cumulative-link likelihood.

    Without texts, or with one grade only, every weight is 0 and nothing is ever rejected.
    """
    grade = np.array(grades, dtype=int)
    levels = int(grade.max()) if len(grade) else 0
    if levels == 0 or grade.min() == levels:
        return OrdinalModel({}, np.zeros(0), np.full(max(levels, 1), 50.0))
    rows = [features(t) for t in texts]
    words = telling_features([found for found, _ in rows], grade > 0)
    row, column, value = [], [], []
    for i, (found, values) in enumerate(rows):
        for w, v in zip(found, values, strict=True):
            if w in words:
                row.append(i)
                column.append(words[w])
                value.append(v)
    row, column, value = np.array(row, int), np.array(column, int), np.array(value, float)
    weights, first, gaps = np.zeros(len(words)), 1.0, np.zeros(levels - 1)
    moments = [np.zeros(len(words) + levels), np.zeros(len(words) + levels)]
    for step in range(1, steps + 1):
        thresholds = first + np.concatenate(([0.0], np.cumsum(np.exp(gaps))))
        score = np.bincount(row, value * weights[column], len(texts))
        # P(grade >= k) for k = 0 .. levels + 1; a grade's likelihood is the difference of two.
        above = np.ones((len(texts), levels + 2))
        above[:, 1:-1] = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50)))
        above[:, -1] = 0
        slope = above * (1 - above)
        at = np.arange(len(texts))
        likelihood = np.maximum(above[at, grade] - above[at, grade + 1], 1e-9)
        by_score = (slope[at, grade] - slope[at, grade + 1]) / likelihood / len(texts)
        by_threshold = np.zeros((len(texts), levels + 2))
        by_threshold[at, grade] -= slope[at, grade] / likelihood
        by_threshold[at, grade + 1] += slope[at, grade + 1] / likelihood
        by_threshold = by_threshold[:, 1:-1].mean(axis=0)
        gradient = np.concatenate(
            (
                np.bincount(column, value * by_score[row], len(words)) - decay * weights,
                [by_threshold.sum()],
                [by_threshold[k + 1 :].sum() * np.exp(gaps[k]) for k in range(levels - 1)],
            )
        )
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
        move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-9)
        weights += move[: len(words)]
        first += move[len(words)]
        gaps += move[len(words) + 1 :]
    thresholds = first + np.concatenate(([0.0], np.cumsum(np.exp(gaps))))
    return OrdinalModel(words, weights, thresholds)


def severity_grades(texts: list[str | None], toxic: list[int]) -> list[int]:
    """Grades 0, 1 and 2 from yes-or-no labels.

    Harmless texts have grade 0. Toxic ones are graded by how much they hold of the features
    that mark toxic texts: the heavier half is grade 2. A feature marks toxic texts if at
    least nine tenths of the documents that hold it are toxic.
    """
    rows = [features(t) for t in texts]
    held, held_toxic = Counter(), Counter()
    for (found, _), label in zip(rows, toxic, strict=True):
        held.update(found)
        if label:
            held_toxic.update(found)
    marks = {w for w, n in held_toxic.items() if n >= 10 * MIN_DOCUMENTS and n >= 0.9 * held[w]}
    heavy = np.array([sum(v for w, v in zip(*row, strict=True) if w in marks) for row in rows])
    middle = np.median(heavy[np.array(toxic, bool)]) if any(toxic) else 0.0
    return [0 if not label else 2 if h > middle else 1 for label, h in zip(toxic, heavy, strict=True)]


def labelled_sample(documents: DataFrame, labels: DataFrame, most: int = MAX_SAMPLE) -> pd.DataFrame:
    """At most ``most`` labelled documents with text, picked by a hash of their ids: text, toxic.

    Ids are picked first, so that only the texts of the sample are moved.
    """
    ranked = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("_order", F.xxhash64("doc_id"))
    )
    halves = [ranked.where(F.col("toxic") == t).orderBy("_order", "doc_id").limit(most // 2) for t in (0, 1)]
    picked = F.broadcast(halves[0].union(halves[1]).select("doc_id", "toxic"))  # at most `most` rows
    return (
        documents.select("doc_id", "text")
        .where("text IS NOT NULL")
        .join(picked, "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.first("toxic").alias("toxic"))
        .orderBy("doc_id")
        .toPandas()
    )


def fit_toxicity(documents: DataFrame, labels: DataFrame, most: int = MAX_SAMPLE) -> OrdinalModel:
    """The severity model from labelled documents (labels: doc_id, toxic)."""
    sample = labelled_sample(documents, labels, most)
    texts, toxic = sample["text"].tolist(), sample["toxic"].astype(int).tolist()
    return fit_ordinal(texts, severity_grades(texts, toxic))


def expected_severity(text: Column, model: OrdinalModel) -> Column:
    """Expected grade of every text; null and empty texts have no harsh words."""

    @F.pandas_udf("double")
    def severity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.severity(t) for t in texts], dtype="float64")

    return severity(text)


def grade_documents(
    documents: DataFrame, labels: DataFrame, reject_from: float = REJECT_FROM
) -> DataFrame:
    """Each document's expected severity and verdict: doc_id, severity, toxic.

    Every row is returned, repeated rows too. Texts that are null or have no known word get
    the severity of a text without harsh words.
    """
    model = fit_toxicity(documents, labels)
    return documents.select(
        "doc_id", expected_severity(F.col("text"), model).alias("severity")
    ).withColumn("toxic", F.col("severity") >= reject_from)


def drop_toxic(documents: DataFrame, labels: DataFrame, reject_from: float = REJECT_FROM) -> DataFrame:
    """The documents that aren't toxic, with all their columns.

    Null and empty texts stay. Repeated rows stay or go together.
    """
    model = fit_toxicity(documents, labels)
    return documents.where(expected_severity(F.col("text"), model) < reject_from)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity of every row of the documents table, learned from the labels table."""
    return grade_documents(
        spark.read.parquet(f"{tables_dir}/documents.parquet"),
        spark.read.parquet(f"{tables_dir}/labels.parquet"),
    )
