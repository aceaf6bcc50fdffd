"""Importance resampling: draw the documents that look most like a target.

Words and pairs of words are features, hashed into buckets by CRC-32. A
bucket's gain says how much likelier its features are in the target than in
the corpus; a document's weight is its mean gain. Documents are drawn without
replacement by weight plus Gumbel noise that depends on the document's id only.

A CRC is the XOR of what each byte adds at its distance from the end, and of a
constant for the length. Both stand in tables, so that all features of many
texts are hashed at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwise.llm.words import plain_words
from cabwise.storage import saved

BUCKETS = 10_000
LEAST_WORDS = 20
# Features of more bytes are hashed in blocks of this size.
BLOCK = 64
# Bytes of words that are hashed together.
TOGETHER = 1 << 20


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds at each distance from the end (flat, 256 to a distance), and the constant of each length."""
    lengths = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)
    adds = [zlib.crc32(bytes([byte]) + bytes(distance)) ^ int(lengths[distance + 1]) for distance in range(BLOCK) for byte in range(256)]
    return np.array(adds, np.uint32), lengths


ADDS, LENGTHS = _tables()


def _parts(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The XOR of what the bytes of each span add. No span is empty or longer than a block."""
    first = np.cumsum(sizes) - sizes
    place = np.arange(first[-1] + sizes[-1])
    distance = np.repeat(first + sizes - 1, sizes) - place
    return np.bitwise_xor.reduceat(ADDS[distance * 256 + data[place + np.repeat(starts - first, sizes)]], first)


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of `data[start:end]` for each span. Spans may overlap; none is empty."""
    sizes, result = ends - starts, np.zeros(len(starts), np.uint32)
    short = sizes <= BLOCK
    if short.any():
        result[short] = _parts(data, starts[short], sizes[short]) ^ LENGTHS[sizes[short]]
    # In a long span, the register after one block is XORed into the first four bytes of the next.
    carried = [ADDS[256 * distance : 256 * distance + 256].tolist() for distance in range(BLOCK - 1, BLOCK - 5, -1)]
    for k in np.flatnonzero(~short).tolist():
        head = int(sizes[k] - 1) % BLOCK + 1
        register = zlib.crc32(data[starts[k] : starts[k] + head].tobytes()) ^ 0xFFFFFFFF
        blocks = np.arange(starts[k] + head, ends[k], BLOCK)
        for part in _parts(data, blocks, np.full(len(blocks), BLOCK)).tolist():
            register = part ^ carried[0][register & 255] ^ carried[1][register >> 8 & 255] ^ carried[2][register >> 16 & 255] ^ carried[3][register >> 24]
        result[k] = register ^ 0xFFFFFFFF
    return result


def _features(texts: list[list[bytes]], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word and each pair of neighbouring words: the number of its text, and its bucket."""
    words = [word for text in texts for word in text]
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    data = np.frombuffer(b" ".join(words), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends + 1])[:-1]
    pairs = np.flatnonzero(owner[1:] == owner[:-1])
    hashes = crc32_of_spans(data, np.concatenate([starts, starts[pairs]]), np.concatenate([ends, ends[pairs + 1]]))
    return np.concatenate([owner, owner[pairs]]), hashes % buckets


def hashed_features(texts: list[bytes | None], buckets: int = BUCKETS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, number of texts, owners, buckets) for runs of texts of a bounded size; one text is never split."""
    held: list[list[bytes]] = []
    first = size = 0
    for number, text in enumerate(texts):
        if size > TOGETHER:
            yield first, len(held), *_features(held, buckets)
            first, held, size = number, [], 0
        held.append(plain_words(text))
        size += len(text or b"")
    if held:
        yield first, len(held), *_features(held, buckets)


def bucket_counts(docs: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, _, found in hashed_features(batch.column(0).to_pylist(), buckets):
                total += np.bincount(found, minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["bucket", "n"])

    counts = docs.select(F.col(text_column).cast("binary")).mapInArrow(count, "bucket long, n long")
    result = np.zeros(buckets, np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():
        result[bucket] = n
    return result


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target, with one feature added to every bucket; rounded down."""
    n = len(corpus)
    return np.floor(1000 * np.log((target + 1) * (corpus.sum() + n) / ((corpus + 1) * (target.sum() + n)))).astype(np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_features, weight) of every document: the mean gain of its features, rounded down; 0 without features."""
    known = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, gained = (np.zeros(len(batch), np.int64) for _ in range(2))
            for first, size, owner, found in hashed_features(batch.column(1).to_pylist(), len(known.value)):
                features[first : first + size] = np.bincount(owner, minlength=size)
                np.add.at(gained[first : first + size], owner, known.value[found])
            columns = [batch.column(0), pa.array(features), pa.array(gained // np.maximum(features, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_features", "weight"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary")).mapInArrow(weigh, "id long, n_features long, weight long")


def gumbel_noise(id_column: Column, seed: int) -> Column:
    """1000 times a standard Gumbel number made from the seed and the id, rounded down; a null id counts as empty."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw_by_importance(
    docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, least_words: int = LEAST_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, n_features, weight, score, rank) of every document; the rank, from 1, is null for those that aren't drawn.

    Of the documents with at least `least_words` words, `percent` in a hundred
    are drawn, the highest scores first, equal ones by id. Null texts have no
    features and weight 0. Ids are whole numbers. Both tables have a column
    `text_column`.
    """
    gains = bucket_gains(bucket_counts(docs, text_column), bucket_counts(target, text_column))
    weighed = weigh_documents(docs, gains, id_column, text_column)
    long_enough = F.col("n_features") >= 2 * least_words - 1
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)).withColumn("eligible", long_enough)
    scored = saved(scored, "importance")
    # There are some ten thousand different scores, however many documents: gains and noise are logarithms.
    per_score = scored.where("eligible").groupBy("score").agg(F.count("*").alias("n"))
    higher = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    above = per_score.select("score", F.lit(True).alias("eligible"), higher.alias("above"), F.sum("n").over(Window.partitionBy()).alias("candidates"))
    place = F.col("above") + F.row_number().over(Window.partitionBy("score", "eligible").orderBy("id"))
    return (
        scored.join(F.broadcast(above), ["score", "eligible"], "left")
        .withColumn("place", place)
        .select(
            F.col("id").alias(id_column), "n_features", "weight", "score",
            F.when(F.col("place") <= F.floor(F.col("candidates") * percent / 100), F.col("place")).cast("long").alias("rank"),
        )
    )


def document_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark; all documents are returned with their weight."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return draw_by_importance(docs, benchmark)
