"""Toxicity as an ordered grade, by cumulative-link regression on words.

For grades 0 to K, the chance that a text's grade is above k is
`sigmoid(w . x - threshold_k)`: all thresholds share the weights `w`, and the
thresholds are in order. x says which words occur. The output is the expected
grade. An L1 penalty leaves weight only on the words that tell grades apart,
so a single such word counts in a long text as much as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm.words import hashed_words, text_chunks

# How many labelled documents are used at most, and the bits of a word's feature number.
EXAMPLES = 8_000
FEATURE_BITS = 20


def word_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text index, feature) once for each distinct word of a text."""
    owner, words = hashed_words(texts)
    keys = np.unique((owner.astype(np.int64) << FEATURE_BITS) | (words >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
    return keys >> FEATURE_BITS, keys & ((1 << FEATURE_BITS) - 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """`features` in ascending order with their `weights`, and one threshold between each two grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls, owner: np.ndarray, features: np.ndarray, grades: np.ndarray, penalty: float = 1e-4, steps: int = 300, least_texts: int = 3
    ) -> OrdinalModel:
        """Accelerated proximal gradient steps on the mean negative log-likelihood of the grades above each threshold.

        Features that occur in fewer than `least_texts` texts are left out.
        """
        names, column, seen = np.unique(features, return_inverse=True, return_counts=True)
        chosen = seen[column] >= least_texts
        owner, (names, column) = owner[chosen], np.unique(features[chosen], return_inverse=True)
        above = grades[:, None] > np.arange(grades.max(initial=1))
        rates = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
        thresholds = -np.log(rates / (1 - rates))
        weights = np.zeros(len(names))
        ahead, ahead_thresholds, momentum, rate = weights, thresholds, 1.0, 2.0
        for _ in range(steps):
            score = np.bincount(owner, weights=ahead[column], minlength=len(grades))
            error = (_sigmoid(score[:, None] - ahead_thresholds) - above) / len(grades)
            slope = np.bincount(column, weights=error.sum(axis=1)[owner], minlength=len(names))
            moved = ahead - rate * slope
            moved = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
            moved_thresholds = np.maximum.accumulate(ahead_thresholds + rate * error.sum(axis=0))
            following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
            if ((ahead - moved) @ (moved - weights)) > 0:
                following, momentum = 1.0, 1.0
            pull = (momentum - 1) / following
            ahead = moved + pull * (moved - weights)
            ahead_thresholds = np.maximum.accumulate(moved_thresholds + pull * (moved_thresholds - thresholds))
            weights, thresholds, momentum = moved, moved_thresholds, following
        return cls(names[weights != 0], weights[weights != 0], thresholds)

    def expected_grade(self, texts: list[str | None]) -> np.ndarray:
        """Sum over the thresholds of the chance to be above them: from 0 to the highest grade."""
        table = np.zeros(1 << FEATURE_BITS, np.float64)
        table[self.features] = self.weights
        grades = []
        for _, part in text_chunks(texts):
            owner, words = hashed_words(part)
            feature = (words >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
            telling = np.flatnonzero(table[feature])
            once = np.unique((owner[telling] << FEATURE_BITS) | feature[telling])
            score = np.bincount(once >> FEATURE_BITS, weights=table[once & ((1 << FEATURE_BITS) - 1)], minlength=len(part))
            grades.append(_sigmoid(score[:, None] - self.thresholds).sum(axis=1))
        return np.concatenate(grades) if grades else np.zeros(0)


def learn_toxicity(docs: DataFrame, grades: DataFrame, examples: int = EXAMPLES) -> OrdinalModel:
    """Fit on at most `examples` rows of `grades` (doc_id, grade: 0 for clean, then upwards), drawn by a hash of the id.

    Without any, all texts get grade 0.
    """
    chosen = (
        grades.where("grade is not null and doc_id is not null")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "grade")
        .limit(examples)
    )

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in text_chunks(batch["text"]):
                owner, features = word_features(texts)
                ends = np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1]
                part = batch.iloc[first : first + len(texts)][["doc_id", "grade"]].copy()
                part["features"] = [f.astype(np.int32).tobytes() for f in np.split(features, ends)]
                yield part

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen.select("doc_id", F.col("grade").cast("int").alias("grade"))), "doc_id")
        .mapInPandas(featured, "doc_id long, grade int, features binary")
        .toPandas()
        .sort_values(["doc_id", "grade"])
    )
    if rows.empty:
        return OrdinalModel(np.zeros(0, np.int64), np.zeros(0), np.full(1, np.inf))
    owner = np.repeat(np.arange(len(rows)), [len(f) // 4 for f in rows["features"]])
    return OrdinalModel.fit(owner, np.frombuffer(b"".join(rows["features"]), np.int32).astype(np.int64), rows["grade"].to_numpy())


def grade_toxicity(docs: DataFrame, model: OrdinalModel, text_column: str = "text") -> DataFrame:
    """`docs` with a column `severity`, the expected grade, in place of one of that name; null and empty texts get that of a text without known words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def severity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.expected_grade(list(texts)), dtype="float64")

    return docs.withColumn("severity", severity(F.col(text_column)))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected severity of every document; toxic where it is nearer to grade 1 than to 0. The labels know these two grades."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = learn_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("grade")))
    graded = grade_toxicity(docs.select("doc_id", "text"), model)
    return graded.select("doc_id", "severity", (F.col("severity") >= 0.5).alias("toxic"))
