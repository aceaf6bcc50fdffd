"""Ranked search: the documents that fit each of a set of texts best.

Every task ranks a block of documents term by term, an item's rarest term
first. A document gets an accumulator when one of its terms is met. Once the
terms still to come can't lift a new document to the score of the last one
ranked, no accumulators are made any more; those that exist are updated to
their exact scores. The best documents of all blocks are then ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwise.llm.words import plain_words
from cabwise.storage import saved

BEST = 50
# Characters of item texts that are searched for at a time, in one pass over the documents.
ITEM_CHARACTERS = 16_000_000
LAST_ID = 2**63 - 1


class Search(NamedTuple):
    """What tasks need: the items' terms by number, rarest first, and the weight of each term."""

    items: list[tuple[int | None, np.ndarray]]
    weights: np.ndarray
    documents: int
    words: int


def _item_terms(items: DataFrame, id_column: str, text_column: str) -> dict[int | None, set[bytes]]:
    """The terms of each item. Callers bound the size of the texts."""
    terms: dict[int | None, set[bytes]] = {}
    for item, text in items.select(id_column, F.col(text_column).cast("binary")).collect():
        terms.setdefault(item, set()).update(plain_words(text))
    return terms


def _index(docs: DataFrame, id_column: str, text_column: str, numbers: Broadcast) -> DataFrame:
    """(id, n_words, terms, counts) of every document, with the numbers of the listed terms only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch.column(1).to_pylist():
                words = plain_words(text)
                found = Counter(map(numbers.value.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms.append(list(found))
                times.append(list(found.values()))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "terms", "counts"])

    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary"))
    return texts.mapInArrow(count, "id long, n_words long, terms array<int>, counts array<long>")


def best_in_block(terms: np.ndarray, places: np.ndarray, gains: np.ndarray, size: int, wanted: np.ndarray, k: int, least: int) -> np.ndarray:
    """Exact scores of the documents of one block for one item; 0 for those that can't be among the best `k`.

    `terms` (sorted), `places` and `gains` say what each term adds to which
    document. `wanted` has the item's terms, rarest first. `least` is a score
    that `k` documents of other blocks reach.
    """
    scores = np.zeros(size, np.int64)
    first, end = np.searchsorted(terms, wanted), np.searchsorted(terms, wanted, side="right")
    most = np.array([gains[a:b].max(initial=0) for a, b in zip(first, end)], np.int64)
    remaining = np.cumsum(most[::-1])[::-1]
    growing = True
    for a, b, bound in zip(first.tolist(), end.tolist(), remaining.tolist()):
        if growing and size >= k:
            least = max(least, int(np.partition(scores, size - k)[size - k]))
        growing = growing and bound >= least
        found, added = places[a:b], gains[a:b]
        if not growing:
            held = scores[found] > 0
            found, added = found[held], added[held]
        scores[found] += added
    return scores


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The `k` highest scores above 0, equal ones by id."""
    order = np.lexsort((ids, -scores))[:k]
    order = order[scores[order] > 0]
    return ids[order], scores[order]


def _rank_blocks(index: DataFrame, search: Broadcast, k: int) -> DataFrame:
    """(item, id, score) of the best documents of each partition."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, documents, words = search.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items]
        for batch in batches:
            ids, sizes = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("id", "n_words"))
            terms, counts = (batch.column(name).flatten().to_numpy(zero_copy_only=False) for name in ("terms", "counts"))
            places = np.repeat(np.arange(len(ids)), np.diff(batch.column("terms").offsets.to_numpy()))
            order = np.argsort(terms, kind="stable")
            terms, counts, places = terms[order], counts[order], places[order]
            length = 50 + 50 * sizes[places] * documents // max(words, 1)
            gains = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * length))
            for number, (_, wanted) in enumerate(items):
                known_ids, known = best[number]
                scores = best_in_block(terms, places, gains, len(ids), wanted, k, int(known[-1]) if len(known) == k else 0)
                found = np.flatnonzero(scores)
                if len(found) > k:
                    # All documents that reach the k-th score, so that equal ones are told apart by id.
                    found = found[scores[found] >= np.partition(scores[found], len(found) - k)[len(found) - k]]
                best[number] = _best(np.concatenate([known_ids, ids[found]]), np.concatenate([known, scores[found]]), k)
        for (item, _), (ids, scores) in zip(items, best):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["item", "id", "score"])

    return index.mapInArrow(rank, "item long, id long, score long")


def _search(docs: DataFrame, items: DataFrame, columns: tuple[str, str, str, str], k: int) -> DataFrame:
    doc_id, doc_text, item_id, item_text = columns
    context = docs.sparkSession.sparkContext
    by_item = _item_terms(items, item_id, item_text)
    numbers = {term: n for n, term in enumerate(sorted(set().union(*by_item.values())))}
    index = saved(_index(docs, doc_id, doc_text, context.broadcast(numbers)), "term-index")
    documents, words = index.where("n_words > 0").agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    holding = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(n, 0) + 1))) for n in range(len(numbers))], np.int64)
    rarest_first = {item: sorted(map(numbers.get, terms), key=lambda n: (holding.get(n, 0), n)) for item, terms in by_item.items()}
    search = Search([(item, np.array(terms, np.int32)) for item, terms in rarest_first.items() if terms], weights, documents, words)
    coded = index.where(F.size("terms") > 0).withColumn("id", F.coalesce("id", F.lit(LAST_ID)))
    return _rank_blocks(coded, context.broadcast(search), k)


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = BEST, doc_id: str = "doc_id", doc_text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """(item_id, rank, doc_id, score) of the `k` best documents of each item, from rank 1; equal scores go by id, null ids last.

    A term's weight is 1000 ln((2N+2) / (2df+1)); what it adds falls with the
    document's length and levels off with repeats. Ids are whole numbers. Rows
    of items with the same id count as one item. Null texts have no terms, and
    items without a known term have no rows.
    """
    size = items.agg(F.sum(F.length(item_text))).first()[0] or 0
    blocks = 1 + size // ITEM_CHARACTERS
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64(item_id), F.lit(blocks)) == block)
        ranked = _search(docs, part, (doc_id, doc_text, item_id, item_text), k)
        found = ranked if found is None else found.unionAll(ranked)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return (
        found.withColumn("rank", place)
        .where(F.col("rank") <= k)
        .select(F.col("item").alias("item_id"), "rank", F.nullif("id", F.lit(LAST_ID)).alias("doc_id"), "score")
    )


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return rank_documents(docs, benchmark)
