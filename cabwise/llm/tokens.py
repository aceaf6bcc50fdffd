"""Byte-level BPE encoding and decoding with a lexicon automaton.

The frequent words of the corpus are encoded once and compiled into a minimal
acyclic automaton: words share prefixes and suffixes, and each transition
counts the words before it, so that walking a word gives its number and with
it its ids. The automaton is one file that all workers of a machine map into
memory. Words that it doesn't hold are merged by the tokenizer's own ranks, so
the ids are those of the tokenizer for every text.
"""

from __future__ import annotations

import json
import mmap
import os
import re
import tempfile
from array import array
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from unicodedata import category

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers.pre_tokenizers import ByteLevel

from cabwise.storage import saved

# Frequent words in the lexicon, and words that a worker remembers at a time.
LEXICON_WORDS = 50_000
REMEMBERED = 500_000

# How byte-level BPE splits a text into words. White space is what Unicode calls so.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_OWN_SPLIT = ByteLevel(add_prefix_space=False)
# A blank before more white space or the end; elsewhere each blank starts a word.
_LOOSE_BLANK = re.compile(r" (?:\s|$)")


def split_words(text: str) -> list[str]:
    """The words of a text. Characters newer than Python's Unicode tables are left to the tokenizers library to class."""
    if text.isascii() or "Cn" not in map(category, set(text)):
        return SPLIT.findall(text)
    return [text[first:end] for _, (first, end) in _OWN_SPLIT.pre_tokenize_str(text)]


def compile_lexicon(entries: dict[bytes, bytes]) -> bytes:
    """A minimal acyclic automaton of the keys, with their values, as one block of 32-bit numbers.

    Layout: the numbers of states, transitions, words and value numbers; for
    each state its first transition and whether it ends a word; for each
    transition byte, target and words before it; where each word's value
    starts; the values.
    """
    words = sorted(entries)
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...], int]] = []

    def settle(ends: bool, moves: list[tuple[int, int]]) -> int:
        key = (ends, tuple(moves))
        if key not in known:
            known[key] = len(states)
            states.append((*key, ends + sum(states[target][2] for _, target in moves)))
        return known[key]

    # The path of the word just read, from the root; what a next word no longer shares is settled.
    path: list[list] = [[False, []]]
    previous = b""
    for word in [*words, b""]:
        shared = len(os.path.commonprefix([previous, word]))
        while len(path) > shared + 1:
            ends, moves = path.pop()
            path[-1][1].append((previous[len(path) - 1], settle(ends, moves)))
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = path[-1][0] or word in entries
        previous = word
    settle(*path[0])
    first, byte, target, before = [0], [], [], []
    for ends, moves, _ in states:
        passed = int(ends)
        for symbol, to in moves:
            byte.append(symbol)
            target.append(to)
            before.append(passed)
            passed += states[to][2]
        first.append(len(byte))
    values = [entries[word] for word in words]
    starts = np.cumsum([0, *(len(value) // 4 for value in values)])
    numbers = [[len(states), len(byte), len(words), starts[-1]], first, [s[0] for s in states], byte, target, before, starts]
    return b"".join(np.asarray(part, "<u4").tobytes() for part in numbers) + b"".join(values)


class Lexicon:
    """A compiled lexicon, read where it lies."""

    def __init__(self, block: bytes | mmap.mmap) -> None:
        view = memoryview(block).cast("B").cast("I")
        self.states, moves, words, values = view[:4]
        at, self.parts = 4, []
        for size in (self.states + 1, self.states, moves, moves, moves, words + 1, values):
            self.parts.append(view[at : at + size])
            at += size

    def get(self, word: bytes) -> bytes | None:
        """The value of a word, or None."""
        first, ends, byte, target, before, starts, values = self.parts
        state, number = self.states - 1, 0
        for symbol in word:
            end = first[state + 1]
            move = bisect_left(byte, symbol, first[state], end)
            if move == end or byte[move] != symbol:
                return None
            number += before[move]
            state = target[move]
        return values[starts[number] : starts[number + 1]].tobytes() if ends[state] else None


def byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: itself if printable, else the next from 256 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Codec(dict):
    """Encodes and decodes texts as the tokenizer does. The dict holds the ids of the pieces met lately, as 32-bit numbers."""

    def __init__(self, definition: str, lexicon: Lexicon | None = None) -> None:
        self.lexicon = lexicon
        model = json.loads(definition)
        self.special = {token["content"]: token["id"] for token in model["added_tokens"]}
        self.special_pattern = re.compile(f"({'|'.join(map(re.escape, sorted(self.special, key=len, reverse=True)))})") if self.special else None
        letters = byte_letters()
        vocabulary = {k: bytes(letters[c] for c in token) for token, k in model["model"]["vocab"].items() if token not in self.special}
        merged = [model["model"]["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids must be in the order of its merges")
        # Takes one word at a time, whole.
        self.merger = Encoding("words", pat_str=r"(?s).+", mergeable_ranks={token: k for k, token in vocabulary.items()}, special_tokens={})
        vocabulary |= {k: content.encode() for content, k in self.special.items()}
        self.bytes_of = [vocabulary.get(k, b"") for k in range(max(vocabulary) + 1)]

    def __missing__(self, piece: str) -> bytes:
        """The ids of one or more whole words."""
        if len(self) >= REMEMBERED:
            self.clear()
        # Most pieces are a blank and letters, thus one word.
        plain = piece.isascii() and piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha())
        if not plain and len(words := split_words(piece)) > 1:
            ids = b"".join([self[word] for word in words])
        else:
            ids = self.lexicon.get(piece.encode("utf-8")) if self.lexicon else None
            if ids is None:
                ids = array("I", self.merger.encode_ordinary(piece)).tobytes()
        if len(piece) < 64:
            self[piece] = ids
        return ids

    def _plain(self, text: str) -> bytes:
        if not text:
            return b""
        if _LOOSE_BLANK.search(text):
            return b"".join([self[word] for word in split_words(text)])
        first, *others = text.split(" ")
        return (self[first] if first else b"") + b"".join([self[" " + piece] for piece in others])

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian 32-bit numbers; special tokens written out in it count as such."""
        text = text or ""
        if not self.special_pattern or not self.special_pattern.search(text):
            return self._plain(text)
        parts = self.special_pattern.split(text)
        return b"".join(self.special[p].to_bytes(4, "little") if k % 2 else self._plain(p) for k, p in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of words set apart by blanks, per partition; written out early when there are very many."""
    counts: Counter[str] = Counter()

    def held() -> pd.DataFrame:
        return pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    for batch in batches:
        for text in batch["text"].dropna():
            counts.update(text.split(" "))
            if len(counts) > 500_000:
                yield held()
                counts.clear()
    if counts:
        yield held()


def learn_lexicon(docs: DataFrame, tokenizer_path: str, text_column: str = "text", words: int = LEXICON_WORDS) -> bytes:
    """The lexicon of the most frequent words of all texts, counted over the whole corpus."""
    counts = docs.select(F.col(text_column).alias("text")).mapInPandas(_word_counts, "word string, n long")
    pieces = F.explode(F.regexp_extract_all("word", F.lit(r"([\p{L}]+|[^\p{L}]+)"), F.lit(1)))
    frequent = (
        counts.groupBy("word").agg(F.sum("n").alias("n")).select(pieces.alias("word"), "n")
        .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(words)
    )
    codec = Codec(_definition(tokenizer_path))
    # Written first: a task merges the partitions' most frequent words, and only the final ones are collected.
    chosen = {word for (found,) in saved(frequent.select("word"), "frequent-words").collect() for form in (found, f" {found}") for word in split_words(form)}
    return compile_lexicon({word.encode(): codec[word] for word in chosen})


def _definition(tokenizer_path: str) -> str:
    with open(tokenizer_path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer_path: str, text_column: str = "text") -> DataFrame:
    """`docs` without its text, with ids (little-endian 32-bit numbers) and decoded, the text made from them again.

    Null texts count as empty and have no ids. Columns named ids or decoded are replaced.
    """
    context = docs.sparkSession.sparkContext
    # Spark's own folder for files that it sends to all executors.
    with tempfile.NamedTemporaryFile(dir=SparkFiles.getRootDirectory(), prefix="made-", suffix=".lexicon", delete=False) as file:
        file.write(learn_lexicon(docs, tokenizer_path, text_column))
    context.addFile(file.name)
    name, definition = os.path.basename(file.name), context.broadcast(_definition(tokenizer_path))
    others = [f for f in docs.schema.fields if f.name not in (text_column, "ids", "decoded")]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with open(SparkFiles.get(name), "rb") as lexicon:
            codec = Codec(definition.value, Lexicon(mmap.mmap(lexicon.fileno(), 0, access=mmap.ACCESS_READ)))
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.iloc[first : first + 500]
                ids = [codec.encode(text) for text in part[text_column]]
                yield part[[f.name for f in others]].assign(ids=ids, decoded=[codec.decode(i) for i in ids])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    return docs.mapInPandas(encode, f"{schema}ids binary, decoded string")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of every document, and digests of its ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, default_tokenizer()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
