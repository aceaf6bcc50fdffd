"""Text quality by votes of the nearest labelled documents.

Documents become vectors by latent semantic analysis: counts of words and of
character patterns (runs of four character classes), both hashed, weighted by
rarity and projected on the leading singular vectors of the labelled documents.
Words tell what a text is about, patterns how it is written. Every
document is compared with all labelled vectors by exact cosine, in blocks, and
takes the mean label of the nearest ones, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm.words import hashed_words, text_chunks

# How many labelled documents are used at most; they are broadcast.
EXAMPLES = 4000
# Slots for words, and as many for patterns.
FEATURES = 2048
DIMENSIONS = 48
NEIGHBOURS = 15
LEAST_SCORE = 0.3

# Letters, capitals, digits and line ends are classes; other ASCII characters stand for themselves.
_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[128:] = ord("a")
_CLASS[ord("a") : ord("z") + 1] = ord("a")
_CLASS[ord("A") : ord("Z") + 1] = ord("A")
_CLASS[ord("0") : ord("9") + 1] = ord("0")


def pattern_counts(texts: list[bytes], features: int = FEATURES) -> np.ndarray:
    """How often each hashed pattern occurs, a row per text."""
    data = _CLASS[np.frombuffer(b"\n".join(texts) + b"\n\n\n\n", np.uint8)].astype(np.uint32)
    patterns = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
    slots = ((patterns * np.uint32(2654435761)) >> np.uint32(15)) % np.uint32(features)
    sizes = np.array([len(t) + 1 for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    return np.bincount(owner * features + slots[: len(owner)], minlength=len(texts) * features).reshape(len(texts), features)


def _damped(counts: np.ndarray) -> np.ndarray:
    """Logarithms of the counts per thousand, so that long texts compare with short ones."""
    return np.log1p(counts * (1000 / np.maximum(counts.sum(axis=1, keepdims=True), 1))).astype(np.float32)


def word_counts(texts: list[bytes], features: int = FEATURES) -> np.ndarray:
    """How often each hashed word occurs, a row per text."""
    owner, words = hashed_words(texts)
    slots = (words % np.uint64(features)).astype(np.int64)
    return np.bincount(owner * features + slots, minlength=len(texts) * features).reshape(len(texts), features)


def text_features(texts: list[bytes]) -> np.ndarray:
    """Damped counts of words, then of patterns."""
    return np.concatenate([_damped(word_counts(texts)), _damped(pattern_counts(texts))], axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass
class NeighbourVote:
    """Labelled vectors and the projection that made them."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS) -> NeighbourVote:
        """From the features of the labelled texts, a row per text."""
        rarity = np.log((1 + len(features)) / (1 + (features > 0).sum(axis=0))) + 1
        weighted = features * rarity.astype(np.float32)
        # Leading singular vectors by a random start and repeated products.
        basis = np.random.default_rng(7).normal(size=(weighted.shape[1], min(dimensions + 10, *weighted.shape))).astype(np.float32)
        for _ in range(4):
            basis, _ = np.linalg.qr(weighted.T @ (weighted @ basis))
        _, _, turned = np.linalg.svd(weighted @ basis, full_matrices=False)
        projection = rarity[:, None].astype(np.float32) * (basis @ turned.T[:, :dimensions])
        return cls(projection, _unit(features @ projection), labels.astype(np.float32))

    def score(self, texts: list[str | None], neighbours: int = NEIGHBOURS) -> np.ndarray:
        """The weighted share of label 1 among the nearest labelled texts, 0 to 1."""
        k = min(neighbours, len(self.labels))
        scores = []
        for _, part in text_chunks(texts):
            for first in range(0, len(part), 256):
                vectors = _unit(text_features(part[first : first + 256]) @ self.projection)
                similar = vectors @ self.vectors.T
                near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
                weight = np.maximum(np.take_along_axis(similar, near, axis=1), 1e-6) ** 4
                scores.append((weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1))
        return np.clip(np.concatenate(scores), 0, 1) if scores else np.zeros(0)


def _labelled_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in text_chunks(list(batch["text"])):
            for at in range(0, len(texts), 256):
                rows = text_features(texts[at : at + 256]).astype(np.float16)
                part = batch.iloc[first + at : first + at + len(rows)]
                yield part[["doc_id", "quality"]].assign(features=[row.tobytes() for row in rows])


def learn_quality(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> NeighbourVote:
    """Fit on at most `examples` of `labels` (doc_id, quality), drawn by a hash of the id. Without any, all texts score 0.5.

    Only hashed features, 8 kB a document, come to the driver.
    """
    chosen = (
        labels.where("quality is not null and doc_id is not null")
        .select("doc_id", F.col("quality").cast("double").alias("quality"))
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(examples)
    )
    joined = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
    rows = joined.mapInPandas(_labelled_features, "doc_id long, quality double, features binary").toPandas()
    if rows.empty:
        return NeighbourVote(np.zeros((2 * FEATURES, 1), np.float32), np.zeros((1, 1), np.float32), np.full(1, 0.5, np.float32))
    rows = rows.sort_values(["doc_id", "features", "quality"])
    features = np.frombuffer(b"".join(rows["features"]), np.float16).reshape(len(rows), -1).astype(np.float32)
    return NeighbourVote.fit(features, rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: NeighbourVote, text_column: str = "text", score_column: str = "quality_score") -> DataFrame:
    """`docs` with a score from 0 to 1, in place of a column of that name; null and empty texts are scored as texts without any word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(list(texts)), dtype="float64")

    return docs.withColumn(score_column, scores(F.col(text_column)))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the four fifths of the labels that aren't held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = is_held_out(F.col("doc_id"))
    scored = score_quality(docs.select("doc_id", "text"), learn_quality(docs, labels.where(~held_out)))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= LEAST_SCORE).cast("int").alias("predicted"),
    )
