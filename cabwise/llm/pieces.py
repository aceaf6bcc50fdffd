"""SentencePiece encoding and decoding by vectorised merge rounds.

A text is split before each run of blanks. The words that a worker hasn't met
are merged all at once: their symbols stand in one flat array, each round finds
every word's best pair and joins it wherever it occurs, from the left, and the
array is compacted until no pair is left. Ids and decoded texts are those of
the sentencepiece library for every text.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

BLANK = "▁"
WORD = re.compile(f"{BLANK}+[^{BLANK}]*")
# Words that a worker remembers at a time, and how long these may be.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 64
# Characters of text that are encoded together.
TOGETHER = 4_000_000

NO_RANK = np.iinfo(np.int32).max
_SYMBOLS = 1 << 22
NORMAL, BYTE = 1, 6

# The library writes one replacement character for each byte that is not valid.
codecs.register_error("each-byte", lambda error: ("�" * (error.end - error.start), error.end))


class Vocabulary(NamedTuple):
    """What merging needs. A symbol is a piece's id or, for a character that is no piece, `len(pieces)` and its code point."""

    pieces: list[bytes]
    unknown: int
    byte_ids: np.ndarray
    characters: np.ndarray  # symbol of each code point
    neighbours: np.ndarray  # pairs of characters that stand side by side in some piece
    pairs: np.ndarray  # pairs of symbols that can merge, sorted, with the rank and the id of what they make
    ranks: np.ndarray
    makes: np.ndarray
    closed_run: int  # so many blanks at the start of a longer run always become one piece; 0 if none do


def _closed_run(blanks: dict[int, int]) -> int:
    """The length of the longest blank piece, if a run of blanks of any length begins with it. `blanks` has ranks by length."""
    if len(set(blanks.values())) != 1:
        return 0
    # Pairs of one rank are joined from the left; none reaches beyond the first blanks before these are one piece.
    parts = [1] * max(blanks)
    while len(parts) > 1:
        pair = next((k for k in range(len(parts) - 1) if parts[k] + parts[k + 1] in blanks), None)
        if pair is None:
            return 0
        parts[pair : pair + 2] = [parts[pair] + parts[pair + 1]]
    return parts[0]


def read_vocabulary(model_path: str) -> Vocabulary:
    """The merges of a SentencePiece BPE model with byte fallback that leaves texts as they are but for a blank in front."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(model_path, "rb") as file:
        model.ParseFromString(file.read())
    kinds = [piece.type for piece in model.pieces]
    how, trained = model.normalizer_spec, model.trainer_spec
    plain = how.add_dummy_prefix and how.escape_whitespaces and not how.remove_extra_whitespaces and not how.precompiled_charsmap
    if trained.model_type != trained.BPE or not trained.byte_fallback or not plain or set(kinds) - {NORMAL, 2, 3, BYTE}:
        raise ValueError(f"{model_path} is not a plain BPE model with byte fallback")
    ids = {piece.piece: k for k, piece in enumerate(model.pieces) if piece.type == NORMAL}
    if any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in ids):
        raise ValueError("a piece goes on after a blank")
    ranks = np.unique([-piece.score for piece in model.pieces], return_inverse=True)[1]
    characters = np.arange(0x110000, dtype=np.int64) + len(kinds)
    for piece, k in ids.items():
        if len(piece) == 1:
            characters[ord(piece)] = k

    def symbol(part: str) -> int | None:
        return int(characters[ord(part)]) if len(part) == 1 else ids.get(part)

    found = {}
    for piece, k in ids.items():
        for cut in range(1, len(piece)):
            left, right = symbol(piece[:cut]), symbol(piece[cut:])
            if left is not None and right is not None:
                found[left * _SYMBOLS + right] = (int(ranks[k]), k)
    pairs = np.array(sorted(found), np.int64)
    values = np.array([found[pair] for pair in pairs.tolist()], np.int32).reshape(-1, 2)
    neighbours = {ord(a) * _SYMBOLS + ord(b) for piece in ids for a, b in zip(piece, piece[1:])}
    blanks = {len(piece): int(ranks[k]) for piece, k in ids.items() if not piece.strip(BLANK) and len(piece) > 1}
    byte_ids = np.zeros(256, np.int64)
    written = [piece.piece.replace(BLANK, " ").encode() if piece.type == NORMAL else b"" for piece in model.pieces]
    written[trained.unk_id] = trained.unk_surface.encode()
    for k, kind in enumerate(kinds):
        if kind == BYTE:
            value = int(model.pieces[k].piece[1:-1], 16)
            byte_ids[value], written[k] = k, bytes([value])
    return Vocabulary(written, trained.unk_id, byte_ids, characters, np.array(sorted(neighbours), np.int64), pairs, values[:, 0], values[:, 1], _closed_run(blanks))


def _places(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the keys stand in a sorted table, and whether they do."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class Codec(dict):
    """Encodes and decodes texts. The dict holds the ids of the words met lately, as 32-bit numbers."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary

    def _joined(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank and the id of what two symbols make."""
        at, known = _places(self.vocabulary.pairs, left * _SYMBOLS + right)
        return np.where(known, self.vocabulary.ranks[at], NO_RANK), self.vocabulary.makes[at]

    def _runs(self, code: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A number for each character; no piece spans characters with different numbers."""
        breaks = np.zeros(len(code), bool)
        breaks[1:] = ~_places(self.vocabulary.neighbours, code[:-1].astype(np.int64) * _SYMBOLS + code[1:])[1]
        breaks[starts] = True
        if self.vocabulary.closed_run:
            blank, place = code == ord(BLANK), np.arange(len(code))
            first = np.maximum.accumulate(np.where(breaks | ~blank, place, 0))
            breaks |= blank & ((place - first) % self.vocabulary.closed_run == 0)
        return np.cumsum(breaks)

    def merged(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word (none is empty)."""
        code = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        ends = np.cumsum([len(word) for word in words])
        run = self._runs(code, np.concatenate([[0], ends[:-1]]))
        # What each symbol becomes, at the place of its first character.
        result = np.full(len(code), -1, np.int64)
        at, symbol = np.arange(len(code)), self.vocabulary.characters[code]
        rank, makes = np.full(len(code), NO_RANK), np.zeros(len(code), np.int64)
        rank[:-1], makes[:-1] = self._joined(symbol[:-1], symbol[1:])
        rank[:-1][run[1:] != run[:-1]] = NO_RANK
        while len(at):
            first = np.flatnonzero(np.diff(run, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(run)))
            going = best != NO_RANK
            if not going.all():
                result[at[~going]] = symbol[~going]
                at, symbol, run, rank, makes, best = (part[going] for part in (at, symbol, run, rank, makes, best))
                if not len(at):
                    break
            chosen = self._leftmost(symbol, run, rank, makes, best)
            symbol[chosen] = makes[chosen]
            kept = np.ones(len(at), bool)
            kept[chosen + 1] = False
            at, symbol, run, rank, makes = (part[kept] for part in (at, symbol, run, rank, makes))
            changed = chosen - np.arange(len(chosen))
            changed = np.concatenate([changed, changed[changed > 0] - 1])
            rank[changed] = NO_RANK
            changed = changed[changed + 1 < len(run)]
            changed = changed[run[changed] == run[changed + 1]]
            rank[changed], makes[changed] = self._joined(symbol[changed], symbol[changed + 1])
        ids, sizes = self._spelled(result)
        block, first = ids.astype("<i4").tobytes(), 0
        for end in (4 * np.cumsum(sizes)[ends - 1]).tolist():
            yield block[first:end]
            first = end

    def _leftmost(self, symbol: np.ndarray, run: np.ndarray, rank: np.ndarray, makes: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Places of the best pairs that are joined now: from the left, without overlap, up to one that makes a pair as good."""
        hit, place = rank == best, np.arange(len(rank))
        fresh = hit.copy()
        fresh[1:] &= ~hit[:-1]
        chosen = hit & ((place - np.maximum.accumulate(np.where(fresh, place, 0))) % 2 == 0)
        places = np.flatnonzero(chosen)
        followed = places[:-1][run[places[:-1]] == run[places[1:]]]
        if not len(followed):
            return places
        after = self._joined(makes[followed], symbol[followed + 2])[0]
        left = np.maximum(followed - 2, 0)
        previous = np.where(chosen[left] & (followed > 1), makes[left], symbol[followed - 1])
        before = np.where((followed > 0) & (run[followed - 1] == run[followed]), self._joined(previous, makes[followed])[0], NO_RANK)
        stops = followed[np.minimum(before, after) <= best[followed]]
        if len(stops):
            runs, where = np.unique(run[stops], return_index=True)
            at, stopped = _places(runs, run[places])
            places = places[~stopped | (places <= stops[where][at])]
        return places

    def _spelled(self, result: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids in order, with the bytes of characters that are no piece, and how many come from each place."""
        code = result - len(self.vocabulary.pieces)
        sizes = np.where(code < 0, result >= 0, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))
        ids, spelled = np.repeat(result, sizes), np.repeat(code >= 0, sizes)
        written = "".join(map(chr, code[code >= 0].tolist())).encode()
        ids[spelled] = self.vocabulary.byte_ids[np.frombuffer(written, np.uint8)]
        return ids, sizes

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text; a null text counts as empty and has none."""
        split = [WORD.findall(BLANK + text.replace(" ", BLANK)) if text else [] for text in texts]
        if len(self) > REMEMBERED:
            self.clear()
        fresh = list(set().union(*split).difference(self))
        if fresh:
            self.update(zip(fresh, self.merged(fresh)))
        encoded = [np.frombuffer(b"".join(map(self.__getitem__, words)), "<i4") for words in split]
        for word in fresh:
            if len(word) > LONGEST_REMEMBERED:
                del self[word]
        return encoded

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids spell, without the blank that encoding puts in front."""
        text = b"".join(map(self.vocabulary.pieces.__getitem__, ids.tolist())).decode("utf-8", "each-byte")
        return text[1:] if text.startswith(" ") and ids[0] != self.vocabulary.unknown else text


def _groups(texts: list[str | None]) -> Iterator[slice]:
    first = size = 0
    for k, text in enumerate(texts):
        if size > TOGETHER:
            yield slice(first, k)
            first, size = k, 0
        size += len(text or "")
    yield slice(first, len(texts))


def encode_documents(docs: DataFrame, model_path: str, text_column: str = "text") -> DataFrame:
    """`docs` without its text, with ids (array of int) and decoded, the text made from them again.

    Null texts count as empty and have no ids. Columns named ids or decoded are replaced.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_path))
    others = [f for f in docs.schema.fields if f.name not in (text_column, "ids", "decoded")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary.value)
        for batch in batches:
            texts = batch.column(text_column).to_pylist()
            for rows in _groups(texts):
                ids = codec.encode(texts[rows])
                part = batch.slice(rows.start, rows.stop - rows.start)
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = np.concatenate([*ids, np.empty(0, "<i4")])
                made = [pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, pa.int32())), pa.array(map(codec.decode, ids), pa.string())]
                names = [f.name for f in others]
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in names), *made], [*names, "ids", "decoded"])

    schema = StructType([*others, StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())])
    return docs.select(*(f"`{f.name}`" for f in others), f"`{text_column}`").mapInArrow(encode, schema)


def default_model() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of pieces of every document, and digests of their ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, default_model()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
