"""Word hashes of many texts at once, as numpy arrays.

A word is a run of ASCII letters and digits and of any non-ASCII characters,
in lower case. Texts are handled in chunks of a few megabytes, so that memory
stays the same however many rows a batch holds; one text is never split.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

CHUNK_BYTES = 1 << 20

_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[128:] = True
for _first, _last in ("09", "az", "AZ"):
    _WORD_BYTE[ord(_first) : ord(_last) + 1] = True

# An odd base has an inverse modulo 2**64, which moves a polynomial hash back to offset 0.
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, 2 * CHUNK_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def text_chunks(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, encoded texts) for runs of rows; null counts as empty."""
    first, held, size = 0, [], 0
    for row, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if held and size + len(data) > CHUNK_BYTES:
            yield first, held
            first, held, size = row, [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield first, held


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every word in order: the index of its text, and a 64-bit hash."""
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    inside = _WORD_BYTE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers_to(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * up[: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return np.searchsorted(text_ends, starts, side="right"), hashes


def hashed_shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """For every run of `width` words in a text: the text's index and a hash.

    A text of fewer words has one shingle, made of all its words; a text
    without words has none.
    """
    owner, words = hashed_words(texts)
    if not len(words):
        return owner, words
    shingles = words.copy()
    whole = np.ones(len(words), bool)
    first_of_text = np.diff(owner, prepend=-1) != 0
    for step in range(1, width):
        same = np.zeros(len(words), bool)
        same[:-step] = owner[step:] == owner[:-step]
        shingles[:-step] = np.where(same[:-step], shingles[:-step] * np.uint64(_BASE) + words[step:], shingles[:-step])
        whole &= same
    kept = whole | (first_of_text & ~whole)
    return owner[kept], mix(shingles[kept])


_PLAIN = bytes(byte if _WORD_BYTE[byte] else 32 for byte in range(256)).lower()


def plain_words(text: bytes | None) -> list[bytes]:
    """The words of one text in lower case, encoded; null has none."""
    return (text or b"").translate(_PLAIN).split()
