"""Words of a text and hashes of its word windows, as small NumPy helpers for Arrow tasks."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Words hashed at once, so that helper arrays stay small for texts of any length.
BLOCK_WORDS = 1 << 15

_LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """UTF-8 words between runs of space, tab, line feed, VT, FF and CR; a NULL text has none."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return (data.translate(_LOWER_ASCII) if lower else data).split()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(seed: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the 256 bytes, and 2**bits powers of an odd base and of its inverse modulo 2**64."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) + np.uint64(seed << 32))
    base = int(codes[seed % 256]) | 5
    up, down = (np.multiply.accumulate(np.r_[np.uint64(1), np.full((1 << bits) - 1, b, np.uint64)])
                for b in (base, pow(base, -1, 1 << 64)))
    return codes, up, down


def window_hashes(words: list[bytes], size: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` consecutive words, by its first word's place.

    Two windows of equal words have equal hashes wherever they stand. The hash of a window
    is a difference of prefix sums over the text's bytes, so its cost does not grow with
    ``size``. Returns an empty array for fewer words than ``size``.
    """
    parts = []
    for low in range(0, len(words) - size + 1, BLOCK_WORDS):
        text = np.frombuffer(b" ".join(words[low:low + BLOCK_WORDS + size - 1]), np.uint8)
        codes, up, down = _powers(seed, max(16, len(text).bit_length()))
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(codes[text] * up[:len(text)], out=sums[1:])
        gaps = np.flatnonzero(text == 32)
        starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(text)]
        starts = starts[:len(starts) - size + 1]
        parts.append(mix((sums[ends[size - 1:]] - sums[starts]) * down[starts]))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)
