"""Benchmark decontamination with spaced seeds.

A seed is a hash of five words under a fixed mask that skips one position, so
that a substituted word in the skipped place does not hide an overlap. Seeds
of the benchmark and of the documents are joined; each hit fixes how the two
texts are aligned, and the words around the hit are then compared one by one.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.storage import saved

# Which positions of six words a seed looks at. Every regular pattern of one
# substitution in five or more words leaves one of them whole.
MASKS = ((0, 1, 2, 3, 5), (0, 2, 3, 4, 5))
SPAN = 6
# Words compared around a hit, and the share that must agree.
WINDOW = 15
SIMILARITY = 0.8
# Seeds that are broadcast at most (about 60 bytes each); a larger benchmark is joined by shuffling.
MOST_BROADCAST = 1_000_000


def word_hashes(text: Column) -> Column:
    """The hashes of a text's words: runs of letters and digits, whatever their case."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]++")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def seeded(texts: DataFrame, keep: list[str]) -> DataFrame:
    """A row per seed of each text: `keep`, words, at (0-based word position) and seed. `texts` has a column `words`."""
    shifted = [F.slice("words", k + 1, F.greatest(F.size("words") - (SPAN - 1), F.lit(0))).alias(f"w{k}") for k in range(SPAN)]
    places = texts.select(*keep, "words", F.posexplode(F.arrays_zip(*shifted)).alias("at", "w"))
    seeds = F.array(*(F.xxhash64(F.lit(n), *(F.col("w")[f"w{k}"] for k in mask)) for n, mask in enumerate(MASKS)))
    return places.select(*keep, "words", "at", F.explode(seeds).alias("seed"))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """(id, item_id) for each document and benchmark item (item_id, text) that share a passage.

    They share one if, of `window` words in line around a hit (all words of a
    shorter item), at least `similarity` agree. Null texts, documents without
    an id, and items of fewer than six words match nothing.
    """
    items = benchmark.where("item_id is not null").select("item_id", word_hashes(F.col("text")).alias("words")).distinct()
    seeds = saved(
        seeded(items, ["item_id"]).select("item_id", F.col("at").alias("item_at"), "seed", F.col("words").alias("item_words")), "seeds"
    )
    # An item's words go with each of its seeds only while they are compared.
    keys = seeds.select("seed", "item_id", "item_at").distinct()
    if keys.count() <= MOST_BROADCAST:
        keys = F.broadcast(keys)
    hashed = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("_id"), word_hashes(F.col(text_column)).alias("words")
    )
    first = F.greatest(F.col("at") - window, F.lit(0))
    near = F.slice("words", first + 1, 2 * window + SPAN)
    hits = seeded(hashed, ["_id"]).join(keys, "seed").select("_id", "item_id", "item_at", (F.col("at") - first).alias("at"), near.alias("near"))

    item_words = seeds.select("item_id", "item_words").distinct()
    size = F.least(F.size("item_words"), F.lit(window))
    start = F.greatest(F.lit(0), F.least(F.col("item_at") - (window - SPAN) // 2, F.size("item_words") - size))
    aligned = F.col("at") - F.col("item_at") + F.col("start")
    compared = F.transform(
        F.sequence(F.lit(0), F.col("size") - 1),
        lambda k: F.when(
            (aligned + k >= 0) & (F.get("near", (aligned + k).cast("int")) == F.get("item_words", (F.col("start") + k).cast("int"))), 1
        ).otherwise(0),
    )
    agreeing = F.aggregate(compared, F.lit(0), lambda total, one: total + one)
    return (
        hits.distinct()
        .join(item_words, "item_id")
        .withColumns({"size": size, "start": start})
        .where(agreeing >= similarity * F.col("size"))
        .select(F.col("_id").alias(id_column), "item_id")
        .distinct()
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`docs` without those that share a passage with the benchmark."""
    found = saved(find_overlaps(docs, benchmark, id_column, text_column).select(id_column).distinct(), "contaminated")
    return docs.join(found, id_column, "left_anti").select(docs.columns)


def document_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold a passage of which benchmark item."""
    return find_overlaps(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
