"""Language identification with a Bloom filter of language bitmasks.

Every byte n-gram that is typical of some languages is entered in one Bloom
filter whose slots hold a bitmask, one bit per language, in as many 64-bit
words as it takes. Looking an n-gram up
gives all its languages at once: the AND of its slots. A text's language is
the one with the most n-grams, after subtracting the false hits to be expected
from how full that language's bits are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwise.llm.words import mix, text_chunks

UNDETERMINED = "und"
SLOTS_PER_GRAM = 12
LOOKUPS = 3

_LETTER_OR_SPACE = np.full(256, ord(" "), np.uint8)
_LETTER_OR_SPACE[128:] = np.arange(128, 256)
for _code in range(ord("a"), ord("z") + 1):
    _LETTER_OR_SPACE[_code] = _code


def letter_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text index, n-gram) for each run of four bytes that starts or ends in a letter.

    Texts must be in lower case. All but letters count as spaces, and texts
    are set apart by four spaces, so that even one letter has n-grams.
    """
    data = _LETTER_OR_SPACE[np.frombuffer(b"    " + b"    ".join(texts) + b"    ", np.uint8)]
    wide = data.astype(np.uint32)
    grams = (wide[:-3] << 24) | (wide[1:-2] << 16) | (wide[2:-1] << 8) | wide[3:]
    space = ord(" ")
    at = np.flatnonzero((data[:-3] != space) | (data[3:] != space))
    ends = np.cumsum([len(t) + 4 for t in texts])
    return np.searchsorted(ends, at, side="right"), grams[at]


def _lower(texts: pd.Series) -> list[str | None]:
    return [t.lower() if isinstance(t, str) else None for t in texts]


def _gram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts per language and n-gram, summed over a partition; written out early when there are very many."""
    held: dict[str, list[pd.Series]] = {}

    def summed() -> Iterator[pd.DataFrame]:
        for lang, counts in held.items():
            total = pd.concat(counts).groupby(level=0).sum()
            yield pd.DataFrame({"lang": lang, "gram": total.index.astype("int64"), "n": total.to_numpy("int64")})

    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            for _, texts in text_chunks(_lower(rows["text"])):
                grams, n = np.unique(letter_grams(texts)[1], return_counts=True)
                held.setdefault(lang, []).append(pd.Series(n, index=grams))
            if len(held[lang]) > 16:
                held[lang] = [pd.concat(held[lang]).groupby(level=0).sum()]
        if sum(len(counts) for parts in held.values() for counts in parts) > 3_000_000:
            yield from summed()
            held.clear()
    yield from summed()


def has_bit(masks: np.ndarray, number: int) -> np.ndarray:
    """Whether each row of 64-bit words has the bit of a language."""
    return (masks[:, number // 64] >> np.uint64(number % 64)) & np.uint64(1) == 1


@dataclass
class LanguageFilter:
    """Bit-sliced Bloom filter; `false_hits` is the chance, per language, that an absent n-gram is found."""

    languages: list[str]
    slots: np.ndarray
    false_hits: np.ndarray

    @classmethod
    def of(cls, languages: list[str], grams: np.ndarray, numbers: np.ndarray) -> LanguageFilter:
        """`numbers` says for each n-gram in which language it is typical; an n-gram may recur."""
        size = 1 << max(10, int(np.ceil(np.log2(max(1, len(grams)) * SLOTS_PER_GRAM))))
        slots = np.zeros((size, -(-len(languages) // 64)), np.uint64)
        bits = np.uint64(1) << (numbers % 64).astype(np.uint64)
        for turn in range(LOOKUPS):
            np.bitwise_or.at(slots, (cls._slot(grams, turn, size), numbers // 64), bits)
        filled = np.array([np.mean(has_bit(slots, k)) for k in range(len(languages))])
        return cls(languages, slots, filled**LOOKUPS)

    @staticmethod
    def _slot(grams: np.ndarray, turn: int, size: int) -> np.ndarray:
        spread = mix(grams.astype(np.uint64) + np.uint64(1))
        return ((spread >> np.uint64(20 * turn)) & np.uint64(size - 1)).astype(np.int64)

    def languages_of(self, grams: np.ndarray) -> np.ndarray:
        """The bitmask of the languages that contain each n-gram."""
        found = self.slots[self._slot(grams, 0, len(self.slots))]
        for turn in range(1, LOOKUPS):
            found = found & self.slots[self._slot(grams, turn, len(self.slots))]
        return found

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """For every text, its language and that language's share (0 to 1) of the corrected hits."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        shares = []
        for _, part in text_chunks(texts):
            owner, grams = letter_grams(part)
            masks = self.languages_of(grams)
            total = np.bincount(owner, minlength=len(part))
            hits = np.stack(
                [np.bincount(owner[has_bit(masks, k)], minlength=len(part)) for k in range(len(self.languages))],
                axis=1,
            )
            corrected = np.maximum(0, (hits - total[:, None] * self.false_hits) / (1 - self.false_hits))
            shares.append(corrected / np.maximum(corrected.sum(axis=1, keepdims=True), 1e-9))
        best = np.concatenate(shares)
        winner = best.argmax(axis=1)
        known = np.array([isinstance(t, str) and any(map(str.isalpha, t)) for t in texts])
        names = [self.languages[k] if ok else UNDETERMINED for k, ok in zip(winner, known, strict=True)]
        return names, np.where(known, np.clip(best[np.arange(len(best)), winner], 0, 1), 0.0)


def learn_languages(labelled: DataFrame, least_rate: float = 2e-6, least_share: float = 0.2) -> LanguageFilter:
    """Fit the filter on all rows of `labelled` (lang, text).

    An n-gram is typical of a language in which it makes up at least
    `least_rate` of all n-grams, and whose rate is at least `least_share` of
    its highest rate in any language. Since rates sum to 1, no language can
    have more than 1 / `least_rate` n-grams, whatever the size of the corpus;
    this bounds what is collected and broadcast. Without any language, all
    texts are `und`.
    """
    counts = (
        labelled.where("lang is not null and text is not null")
        .select("lang", "text")
        .mapInPandas(_gram_counts, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counts.join(F.broadcast(totals), "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("rate"))
    frequent = rates.where(F.col("rate") >= least_rate)
    typical = frequent.withColumn("highest", F.max("rate").over(Window.partitionBy("gram"))).where(
        F.col("rate") >= least_share * F.col("highest")
    )
    rows = typical.select("lang", "gram").toPandas()
    languages = sorted(rows["lang"].unique())
    numbers = rows["lang"].map({lang: k for k, lang in enumerate(languages)}).to_numpy(np.int64)
    return LanguageFilter.of(languages, rows["gram"].to_numpy(np.uint64), numbers)


def identify_languages(docs: DataFrame, model: LanguageFilter, text_column: str = "text") -> DataFrame:
    """`docs` without its text, with lang_pred and score in place of any columns of these names.

    lang_pred is `und`, with score 0, where the text is null or has no letter.
    A text whose letters are all unknown gets the first language, with score 0.
    """
    others = [f for f in docs.schema.fields if f.name not in (text_column, "lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = shared.value.predict(_lower(batch[text_column])) if len(batch) else ([], [])
            yield batch[[f.name for f in others]].assign(lang_pred=names, score=scores)

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    return docs.mapInPandas(predict, f"{schema}lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the three quarters of them that aren't held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out).select("lang", "text"))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
