"""Piece encoding, ranked search and importance resampling against a library or plain versions. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from cabwise.llm import pieces, ranked_search, resampling

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "x"), (None, "no id here"), (5, "é" * 50_000), (6, "same text"), (6, "same text"), (7, "same text"), (8, "a " * 30_000)]


def table(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def prose(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join(f"{'Éab'[int(chosen.paretovariate(0.6)) % 3]}{int(chosen.paretovariate(0.5)) % 300}" for _ in range(n))


@pytest.fixture(scope="module")
def codec():
    return pieces.Codec(pieces.read_vocabulary(pieces.default_model()))


def test_pieces_equal_the_library(codec):
    library = SentencePieceProcessor(model_file=pieces.default_model())
    parts = ["a", "th", "in", "  ", " ", "▁", "\n", "é", "中", "日本", "😀", "<s>", "<0x41>", "ing", "xxxxx", " " * 17, "\x00", "er", "."]
    parts += [library.id_to_piece(k).replace("▁", " ") for k in range(259, 32000, 50)]
    chosen = random.Random(1)
    texts = ["".join(chosen.choices(parts, k=chosen.randint(0, 20))) for _ in range(5000)]
    texts += ["".join(chosen.choices("tinge", k=20_000)), " " * 100_001 + "a", "ab" * 10_000]
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert library.encode(text) == ids.tolist()
        assert library.decode(ids.tolist()) == codec.decode(ids)


@pytest.mark.parametrize("ids", [[], [0, 5], [3, 200, 230], [28705, 229, 148], [229, 148, 28705, 163]])
def test_any_ids_decode_as_in_the_library(codec, ids):
    assert codec.decode(np.array(ids)) == SentencePieceProcessor(model_file=pieces.default_model()).decode(ids)


def test_document_pieces_keep_other_columns(spark):
    library = SentencePieceProcessor(model_file=pieces.default_model())
    docs = table(spark, [(*row, 1, "d") for row in ODD], "doc_id long, text string, ids int, key string")
    encoded = pieces.encode_documents(docs, pieces.default_model())
    assert encoded.columns == ["doc_id", "key", "ids", "decoded"]
    got = sorted((str(r["doc_id"]), r["ids"], r["decoded"]) for r in encoded.collect())
    assert got == sorted((str(i), library.encode(t or ""), t or "") for i, t in ODD)
    assert pieces.encode_documents(table(spark, []), pieces.default_model()).isEmpty()


def test_piece_digests(spark, data_dir):
    library = SentencePieceProcessor(model_file=pieces.default_model())
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    got = {r["doc_id"]: tuple(r)[1:] for r in pieces.document_pieces(spark, f"{data_dir}/sf0.001").collect()}
    for doc, text in texts.items():
        ids = library.encode(text)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), library.decode(ids))]
        assert got[doc] == (len(ids), *digests)


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate({k: k + 32 for k in range(65, 91)}))


def ranked(docs, items, k):
    """Every document scored for every item, term by term."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    rows = []
    for item in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item for t in terms(text)}
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) for t in wanted}
        scores = []
        for doc, c in counts:
            m = 50 + 50 * c.total() * n // max(words, 1)
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted), doc is None, doc or 0))
        rows += [(item, place, None if missing else doc, -score) for place, (score, missing, doc) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return sorted(rows, key=str)


@pytest.mark.parametrize("characters", [ranked_search.ITEM_CHARACTERS, 300])
def test_search_equals_scoring_everything(spark, monkeypatch, characters):
    monkeypatch.setattr(ranked_search, "ITEM_CHARACTERS", characters)
    docs = ODD + [(100 + k, prose(k % 250, 5 + k % 90)) for k in range(600)]
    items = [(k, prose(1000 + k, 12)) for k in range(12)] + [(20, None), (21, "SAME text, same"), (21, "x"), (22, "neverseen")]
    found = ranked_search.rank_documents(table(spark, docs).repartition(3), table(spark, items, "item_id long, text string"), k=7)
    assert sorted((tuple(r) for r in found.collect()), key=str) == ranked(docs, items, 7)


def test_pruned_blocks_keep_the_best():
    chosen = np.random.default_rng(2)
    for _ in range(50):
        held = np.unique(chosen.integers(0, [20, 200], size=(900, 2)), axis=0)
        gains = chosen.integers(1, 1000, len(held)) // (1 + held[:, 0])
        whole = np.bincount(held[:, 1], gains, 200).astype(int)
        pruned = ranked_search.best_in_block(held[:, 0], held[:, 1], gains, 200, np.arange(20), 5, 0)
        best = np.sort(whole)[-5]
        assert (pruned[whole >= best] == whole[whole >= best]).all() and (pruned <= whole).all()


def test_search_without_rows(spark):
    items = table(spark, [(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(table(spark, []), items).isEmpty()
    assert ranked_search.rank_documents(table(spark, ODD), items.limit(0)).isEmpty()


def test_span_hashes_are_crc32():
    chosen = random.Random(3)
    data = bytes(chosen.choices(range(256), k=5000))
    spans = [sorted(chosen.sample(range(5001), 2)) for _ in range(50)] + [(k, k + size) for size in range(1, 200) for k in (0, 77)]
    starts, ends = np.array(spans).T
    assert resampling.crc32_of_spans(np.frombuffer(data, np.uint8), starts, ends).tolist() == [zlib.crc32(data[a:b]) for a, b in spans]


def drawn(docs, target, percent):
    """(id, n_features, weight, score, rank) with one hash call per feature."""

    def buckets(text):
        words = terms(text)
        return [zlib.crc32(" ".join(words[k : k + n]).encode()) % 10_000 for n in (1, 2) for k in range(len(words) - n + 1)]

    corpus, wanted = (Counter(b for _, text in rows for b in buckets(text)) for rows in (docs, target))
    all_corpus, all_wanted = corpus.total() + 10_000, wanted.total() + 10_000
    rows = []
    for doc, text in docs:
        found = buckets(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * all_corpus / ((corpus[b] + 1) * all_wanted))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows.append((doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    candidates = sorted((r for r in rows if r[1] >= 39), key=lambda r: (-r[3], r[0]))
    ranks = {r: k for k, r in enumerate(candidates[: percent * len(candidates) // 100], 1)}
    return sorted(((*r, ranks.get(r)) for r in rows), key=str)


def test_draw_equals_a_plain_version(spark):
    docs = ODD + [(100 + k, prose(k % 250, 1 + k % 90)) for k in range(600)]
    target = [(k, prose(k, 30)) for k in range(20)] + [(50, None)]
    found = resampling.draw_by_importance(table(spark, docs).repartition(3), table(spark, target))
    assert sorted((tuple(r) for r in found.collect()), key=str) == drawn(docs, target, 25)
    assert resampling.draw_by_importance(table(spark, []), table(spark, target)).isEmpty()
    assert resampling.draw_by_importance(table(spark, ODD), table(spark, [])).count() == len(ODD)
