"""64-bit hashes of the words of whole texts, for counting and comparing them with numpy.

Words are runs without ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

import numpy as np

# Bytes of text and numbers of texts hashed at once; either only bounds the memory that this takes.
CHUNK = 1 << 18
TEXTS = 500
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the number of words of each text.

    A word's hash is a polynomial in its bytes, taken from running sums over chunks
    that end at white space.
    """
    runs = [_hash_run(texts[at:at + TEXTS]) for at in range(0, len(texts), TEXTS)] or [_hash_run([])]
    words, counts = zip(*runs, strict=True)
    return np.concatenate(words), np.concatenate(counts)


def _hash_run(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    data = [(t or "").encode("utf-8", "replace") for t in texts]
    raw = np.frombuffer(b"\n".join([*data, b""]), np.uint8)
    found, starts, at = [], [], 0
    while at < len(raw):
        end = min(at + CHUNK, len(raw))
        while end < len(raw) and not _BLANK[raw[end - 1]]:
            blanks = np.flatnonzero(_BLANK[raw[end:end + CHUNK]])
            end = end + int(blanks[0]) + 1 if len(blanks) else min(end + CHUNK, len(raw))
        part = raw[at:end]
        blank = _BLANK[part]
        edges = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]]).astype(np.int8)))
        first, last = edges[::2], edges[1::2]
        powers = np.full(len(part), _BASE)
        powers[0] = 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LOWER[part] * np.cumprod(powers))])
        powers[1:] = _INVERSE
        found.append(mix((sums[last] - sums[first]) * np.cumprod(powers)[first]))
        starts.append(first + at)
        at = end
    ends = np.cumsum([len(d) + 1 for d in data])
    if not found:
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    up_to = np.searchsorted(np.concatenate(starts), ends)
    return np.concatenate(found), np.diff(np.concatenate([[0], up_to]))
