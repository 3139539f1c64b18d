"""Words and word shingles as 64-bit hashes, for the operators that compare passages."""

from __future__ import annotations

import numpy as np
import xxhash

# Words a worker keeps the hashes of before it starts anew.
_WORDS = 300_000

_PUNCTUATION = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))


class WordHashes(dict):
    """Word (bytes) -> its hash, computed once per worker."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def plain_words(text: str) -> list[bytes]:
    """Words in lower case without punctuation, so that layout and case don't matter."""
    return text.lower().encode("utf-8", "surrogatepass").translate(_PUNCTUATION).split()


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes whose bits all depend on all bits of ``values``."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, in order; of all words if there are fewer.

    Words run along the first axis.
    """
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    total = np.zeros((n, *words.shape[1:]), np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return mixed(total)
