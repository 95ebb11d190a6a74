"""Words and runs of words as 64-bit numbers, computed on whole texts at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SHINGLE_WORDS = 5
_BLANK = np.isin(np.arange(256), np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8))
_KEEP = np.array([256 ** n - 1 for n in range(9)], np.uint64)  # the first n of eight bytes
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that any of them serve as a random order."""
    x = (x ^ (x >> np.uint64(31))) * _FACTOR
    return x ^ (x >> np.uint64(29))


def text_codes(texts: Sequence[str | bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """One number per word of all texts, and where each text begins and ends among them.

    Words are those of ``bytes.split``.  They are read eight bytes at a time.
    """
    raw = [t if isinstance(t, bytes) else (t or "").encode("utf-8", "surrogatepass") for t in texts]
    held = b" " + b"\n".join(raw) + b" " * 9
    blank = _BLANK[np.frombuffer(held, np.uint8)]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    first, sizes = edges[::2], edges[1::2] - edges[::2]
    eight = np.ndarray((len(held) - 7,), "<u8", held, strides=(1,))
    codes = mix(sizes.astype(np.uint64) * _FACTOR ^ (eight[first] & _KEEP[np.minimum(sizes, 8)]))
    at, longer = 8, np.flatnonzero(sizes > 8)
    while len(longer):
        codes[longer] = mix(codes[longer] ^ (eight[first[longer] + at] & _KEEP[np.minimum(sizes[longer] - at, 8)]))
        at += 8
        longer = longer[sizes[longer] > at]
    begins = np.cumsum([1, *(len(r) + 1 for r in raw)])
    return codes, np.searchsorted(first, begins)


def word_codes(text: str | bytes | None) -> np.ndarray:
    return text_codes([text])[0]


def word_starts(text: str) -> np.ndarray:
    """Where each word begins, in characters."""
    blank = np.ones(len(text) + 1, bool)
    blank[1:] = _BLANK[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 255)]
    return np.flatnonzero(blank[:-1] & ~blank[1:])


def _joined(codes: np.ndarray, words: int) -> np.ndarray:
    if words == 1:
        return codes
    left = words // 2
    shift = np.uint64(pow(0x100000001B3, words - left, 2 ** 64))
    n = len(codes) - words + 1
    return _joined(codes, left)[:n] * shift + _joined(codes, words - left)[left:left + n]


def shingles(codes: np.ndarray, words: int = SHINGLE_WORDS) -> np.ndarray:
    """One number per run of ``words`` words; a shorter text is one shingle, an empty one none."""
    return mix(_joined(codes, min(words, len(codes)))) if len(codes) else codes
