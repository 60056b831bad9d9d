"""Word hashes for operators that compare words across documents."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

REMEMBERED_WORDS = 400_000

class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh3_64_intdigest

        self[word] = h = xxh3_64_intdigest(word)
        return h


@lru_cache(maxsize=1)
def _word_hashes() -> _Hashes:
    return _Hashes()


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word of ``text``, its capitals A-Z made small.

    Bytes are split at ASCII white space only, and only their ASCII letters change.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    known = _word_hashes()
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))
