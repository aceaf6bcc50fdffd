"""Documents to training tokens: filter, deduplicate, decontaminate, sanitise, encode.

Every stage takes (spark, docs, sf_dir), where sf_dir holds the tables
`labels` and `benchmark`, and works on all documents that the stage before it
kept. All but the last return the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm.decontamination import drop_contaminated
from cabwise.llm.near_dedup import drop_near_duplicates
from cabwise.llm.private_data import find_private_data, masked
from cabwise.llm.quality import LEAST_SCORE, is_held_out, learn_quality, score_quality
from cabwise.storage import saved
from cabwise.llm.tokens import default_tokenizer, encode_documents


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose nearest labelled neighbours speak for them; a fifth of the labels stays unused, to measure with."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    scored = score_quality(docs.select(F.struct(*docs.columns).alias("document"), "text"), learn_quality(docs, labels))
    return scored.where(F.col("quality_score") >= LEAST_SCORE).select("document.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near copies."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and the terms that disclose it replaced by their kind."""
    found = find_private_data(docs.select(F.struct(*docs.columns).alias("document"), "text"))
    clean = found.select("document", masked(F.col("text"), F.col("spans")).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return clean.select(*(changed.get(c, F.col(f"document.{c}")) for c in docs.columns))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document and the text decoded from them."""
    return encode_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("private data", mask_private_data),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`; each result is written to the shared folder before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
