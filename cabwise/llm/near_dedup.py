"""Near-duplicate documents by DartMinHash signatures and banded joins.

A document is a weighted set: its shingles of five words, weighted by how
often they occur. Darts are thrown into the region that each element covers
(one unit cell per occurrence); a dart has a rank and falls on one of the
signature's coordinates, and the earliest dart of each coordinate is the
signature. Only darts up to a rank that suffices to reach all coordinates are
thrown, so the work per document is about `size * log(size)` darts plus one
look at each element, not elements times size. Two documents agree on a
coordinate with a probability equal to their weighted Jaccard similarity.

Bands of the signature are join keys. The pairs that share a band are checked
exactly, and verified links are joined to classes. A band shared by a large
group never yields all its pairs: each member is paired with one pivot, which
joins most copies to one class. Where a band's members remain in different
classes, they are compared exactly in blocks of bounded size, and only the
links that hold a block's classes together leave it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm.graph import connected_components
from cabwise.storage import saved
from cabwise.llm.words import CHUNK_BYTES, hashed_shingles, mix, text_chunks

WIDTH = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 6
# Cells and texts in a block of the comparison within bands.
BLOCK_CELLS, BLOCK_TEXTS = 200_000, 1000
# Ids that are broadcast at most (about 16 bytes each); more are joined by shuffling.
MOST_BROADCAST = 2_000_000


def weighted_cells(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, cell id) for each unit of weight; the n-th occurrence of a shingle is one cell in every text."""
    owner, shingles = hashed_shingles(texts, width)
    keys = np.sort((owner.astype(np.uint64) << np.uint64(40)) | (shingles >> np.uint64(24)))
    at = np.arange(len(keys))
    new = np.diff(keys, prepend=keys[:1] + np.uint64(1)) != 0
    nth = (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64)
    element = keys & np.uint64((1 << 40) - 1)
    return (keys >> np.uint64(40)).astype(np.int64), mix(element * np.uint64(0x2545F4914F6CDD1D) + nth)


def dart_signatures(owner: np.ndarray, cells: np.ndarray, texts: int, size: int) -> np.ndarray:
    """A row of `size` dart ids for each text; texts without cells get zeros."""
    earliest = np.full(texts * size, np.iinfo(np.uint64).max, np.uint64)
    weight = np.bincount(owner, minlength=texts)
    open_texts, reach = weight > 0, np.log(size) + 4.0
    while open_texts.any():
        limit = reach * size / np.maximum(weight, 1)
        chosen = open_texts[owner]
        text, cell = owner[chosen], cells[chosen]
        rank, turn = np.zeros(len(cell)), 0
        while len(cell):
            turn += 1
            dart = mix(cell + np.uint64(turn * 0xD1342543DE82EF95 & (1 << 64) - 1))
            # Ranks of a cell's darts are the arrivals of a Poisson process.
            rank = rank - np.log(((dart >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53))
            near = rank <= limit[text]
            text, cell, rank, dart = text[near], cell[near], rank[near], mix(dart[near])
            slot = text * size + ((dart >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
            order = rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            np.minimum.at(earliest, slot, order | (dart & np.uint64(0xFFFFFFFF)))
        missing = (earliest.reshape(texts, size) == np.iinfo(np.uint64).max).any(axis=1)
        open_texts, reach = missing & (weight > 0), reach * 2
    return (earliest.reshape(texts, size) & np.uint64(0xFFFFFFFF)) * (weight > 0)[:, None].astype(np.uint64)


def two_bit_sketches(signatures: np.ndarray) -> np.ndarray:
    """Two bits of each coordinate: the low bits packed into longs, then the high bits."""
    width = -(-signatures.shape[1] // 64) * 64
    planes = []
    for bit in (0, 1):
        bits = np.zeros((len(signatures), width), np.uint8)
        bits[:, : signatures.shape[1]] = (signatures >> np.uint64(bit)) & np.uint64(1)
        planes.append(np.packbits(bits, axis=1).view(np.int64))
    return np.concatenate(planes, axis=1)


def _differing(left: str, right: str, size: int) -> Column:
    """How many coordinates of two sketches differ in at least one of their two bits."""
    longs = -(-size // 64)
    part = [
        F.bit_count(
            F.col(left)[k].bitwiseXOR(F.col(right)[k]).bitwiseOR(F.col(left)[k + longs].bitwiseXOR(F.col(right)[k + longs]))
        )
        for k in range(longs)
    ]
    return reduce(Column.__add__, part)


def _most_differing(size: int, similarity: float) -> int:
    """What a pair of that similarity stays under but in about one case in 100,000 (4.3 deviations)."""
    share = 0.75 * (1 - similarity)
    return math.ceil(size * share + 4.3 * math.sqrt(size * share * (1 - share)))


def _signed(batches: Iterator[pd.DataFrame], width: int, bands: int, rows: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in text_chunks(batch["text"]):
            owner, cells = weighted_cells(texts, width)
            darts = dart_signatures(owner, cells, len(texts), bands * rows).reshape(len(texts), bands, rows)
            keys = np.zeros((len(texts), bands), np.uint64) + np.arange(1, bands + 1, dtype=np.uint64)
            for row in range(rows):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + darts[:, :, row])
            part = batch.iloc[first : first + len(texts)][["node", "digest"]].copy()
            part["weight"] = np.bincount(owner, minlength=len(texts))
            part["bands"] = list(keys.view(np.int64))
            part["sketch"] = list(two_bit_sketches(darts.reshape(len(texts), -1)))
            yield part


def _cell_lists(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in text_chunks(batch["text"]):
            owner, cells = weighted_cells(texts, width)
            ends = np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1]
            part = batch.iloc[first : first + len(texts)][["node"]].copy()
            part["cells"] = [c.tobytes() for c in np.split((cells >> np.uint64(32)).astype(np.uint32), ends)]
            yield part


def weighted_jaccard(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Weighted Jaccard similarity of cell lists (32-bit numbers), pair by pair."""
    sizes = [np.array([len(cells) // 4 for cells in side]) for side in (left, right)]
    pair = np.concatenate([np.repeat(np.arange(len(left)), size) for size in sizes]).astype(np.uint64)
    keys = np.sort((pair << np.uint64(32)) | np.frombuffer(b"".join([*left, *right]), np.uint32))
    both = (keys[1:][keys[1:] == keys[:-1]] >> np.uint64(32)).astype(np.int64)
    common = np.bincount(both, minlength=len(left))
    return common / np.maximum(sizes[0] + sizes[1] - common, 1)


def similar_texts(cells: list[bytes], similarity: float) -> np.ndarray:
    """Which texts of a block have at least that weighted Jaccard similarity, as a square of booleans."""
    sizes = np.array([len(c) // 4 for c in cells])
    owner = np.repeat(np.arange(len(cells)), sizes)
    _, column, seen = np.unique(np.frombuffer(b"".join(cells), np.uint32), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(seen > 1)
    place = np.full(len(seen), -1)
    place[shared] = np.arange(len(shared))
    column = place[column]
    common = np.zeros((len(cells), len(cells)), np.float32)
    for first in range(0, len(shared), 4096):
        chosen = (column >= first) & (column < first + 4096)
        holds = np.zeros((len(cells), min(4096, len(shared) - first)), np.float32)
        holds[owner[chosen], column[chosen] - first] = 1
        common += holds @ holds.T
    return common >= similarity * (sizes[:, None] + sizes - common)


def _block_links(block: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """One link for each text of a block that isn't the first of its class there."""
    block = block.sort_values("node")
    similar = similar_texts(list(block["cells"]), similarity)
    np.fill_diagonal(similar, True)
    label, before = np.arange(len(block)), None
    while not np.array_equal(label, before):
        before = label
        label = np.where(similar, label, len(block)).min(axis=1)
        label = label[label]
    node, later = block["node"].to_numpy(), label < np.arange(len(block))
    return pd.DataFrame({"a": node[label[later]], "b": node[later]})


def _verified(batches: Iterator[pd.DataFrame], similarity: float) -> Iterator[pd.DataFrame]:
    for batch in batches:
        size = (batch["cells_a"].str.len() + batch["cells_b"].str.len()).cumsum()
        for _, part in batch.groupby(size // CHUNK_BYTES):
            yield part.loc[weighted_jaccard(list(part["cells_a"]), list(part["cells_b"])) >= similarity, ["a", "b"]]


def near_duplicate_classes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = WIDTH,
    similarity: float = SIMILARITY,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """(id, digest, class_id) for every row of `docs`; class_id is the smallest id among its near copies.

    Rows with equal text share a class. A text that is null or has no word,
    and a row without an id, is near nothing and is its own class. `digest` is
    the text's MD5, which tells apart rows that repeat an id.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("node"), F.col(text_column).alias("text"))
    signed = saved(
        texts.withColumn("digest", F.md5("text")).mapInPandas(
            lambda batches: _signed(batches, width, bands, rows),
            "node long, digest string, weight long, bands array<long>, sketch array<long>",
        ),
        "signatures",
    )
    comparable = signed.where("weight > 0 and node is not null")
    copies = saved(comparable.groupBy("digest").agg(F.min("node").alias("node")), "copies")

    # One row per distinct text and band; only bands that differing texts share go on.
    distinct = comparable.join(copies, ["digest", "node"], "left_semi")
    banded = distinct.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("n"))
    members = banded.join(shared.where("first < last").drop("last"), "band")
    members = saved(members.join(distinct.select("node", "weight", "sketch"), "node"), "bands")
    chosen = saved(members.groupBy("node").count().select("node"), "candidates")
    candidates = saved(
        texts.join(F.broadcast(chosen) if chosen.count() <= MOST_BROADCAST else chosen, "node", "left_semi").mapInPandas(
            lambda batches: _cell_lists(batches, width), "node long, cells binary"
        ),
        "cells",
    )

    # Each band's first member is its pivot; sizes and sketches rule out most pairs that aren't similar.
    pivots = members.where("node = first").select("band", *(F.col(c).alias(f"pivot_{c}") for c in ("node", "weight", "sketch")))
    near = (
        (F.col("node") != F.col("pivot_node"))
        & (F.least("weight", "pivot_weight") >= similarity * F.greatest("weight", "pivot_weight"))
        & (_differing("sketch", "pivot_sketch", bands * rows) <= _most_differing(bands * rows, similarity))
    )
    pairs = saved(members.join(pivots, "band").where(near).select(F.col("pivot_node").alias("a"), F.col("node").alias("b")).distinct(), "pairs")
    sides = pairs.join(candidates.select(F.col("node").alias("b"), F.col("cells").alias("cells_b")), "b").join(
        candidates.select(F.col("node").alias("a"), F.col("cells").alias("cells_a")), "a"
    )
    links = saved(sides.mapInPandas(lambda batches: _verified(batches, similarity), "a long, b long"), "links")
    components = connected_components(links)

    labelled = members.where("n > 2").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = (
        labelled.groupBy("band")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.sum("weight").alias("cells"), F.count("*").alias("texts"))
        .where("low < high")
        .select("band", F.ceil(F.greatest(F.col("cells") / BLOCK_CELLS, F.col("texts") / BLOCK_TEXTS)).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    unsettled = saved(labelled.join(apart, "band").select("band", "node", "blocks", block.alias("block")), "unsettled")
    if not unsettled.isEmpty():
        other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
        found = (
            unsettled.select("band", "node", "block", other)
            .select("band", "node", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
            .join(candidates, "node")
            .groupBy("band", "low", "high")
            .applyInPandas(lambda block: _block_links(block, similarity), "a long, b long")
        )
        components = connected_components(links.union(saved(found.distinct(), "block-links")))

    classes = copies.join(components, "node", "left").select("digest", F.coalesce("component", "node").alias("class_id"))
    return (
        signed.select("node", "digest", "weight")
        .join(classes, "digest", "left")
        .select(
            F.col("node").alias(id_column),
            "digest",
            F.when(F.col("node").isNotNull() & (F.col("weight") > 0), F.col("class_id")).otherwise(F.col("node")).alias("class_id"),
        )
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`docs` with one document of each class of near copies, the one with the smallest id.

    Of rows that repeat both id and text, one stays. Texts without words stay.
    """
    classes = near_duplicate_classes(docs, id_column, text_column)
    surplus = classes.where(F.col("class_id") != F.col(id_column)).select(F.col(id_column).alias("id"), "digest").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.md5(text_column).alias("digest"))
    return rows.join(surplus, ["id", "digest"], "left_anti").dropDuplicates(["id", "digest"]).select("row.*")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies of every document, and whether the document is the one to keep."""
    classes = near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return classes.select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"))
