"""Words and word shingles of texts as 64-bit codes, for work inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case; other characters stay."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


class WordCodes(dict):
    """The code of each word, kept for words seen again; ``trim`` bounds the memory.

    With ``bare``, punctuation around a word doesn't count.
    """

    def __init__(self, bare: bool = False, limit: int = 200_000):
        super().__init__()
        self._bare, self._limit = bare, limit

    def __missing__(self, word: bytes) -> int:
        code = self[word] = xxhash.xxh3_64_intdigest((word.strip(PUNCTUATION) or word) if self._bare else word)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))

    def trim(self) -> None:
        if len(self) > self._limit:
            self.clear()


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread codes evenly over 64 bits, one to one."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def shingle_codes(words: np.ndarray, size: int) -> np.ndarray:
    """The code of every run of ``size`` words, in text order; none if there are fewer words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    codes = np.full(count, size, np.uint64)
    for i in range(size):
        codes = codes * _STEP + words[i : i + count]
    return mixed(codes)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingles in ascending order; fewer than ``size`` words count as one shingle."""
    return np.unique(shingle_codes(words, min(size, len(words)))) if len(words) else np.empty(0, np.uint64)
