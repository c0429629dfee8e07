"""Hashes of all words of many texts at once."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: ASCII letters and digits, and every byte of other characters.
IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """x with its high bits spread over the low ones."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, never 0, and for each the number of its text. Case and punctuation don't count."""
    parts = [(t or "").lower().encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(parts) + b" ", dtype=np.uint8)
    inside = IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    # A word's polynomial hash is the difference of two running sums, moved to exponent 0; all modulo 2**64.
    powers = np.full(len(data), BASE, dtype=np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(powers * (data + np.uint64(1)))])
    back = np.full(len(data), INVERSE, dtype=np.uint64)
    back[0] = 1
    np.cumprod(back, out=back)
    hashes = mixed((sums[ends] - sums[starts]) * back[starts])
    stops = np.cumsum([len(p) + 1 for p in parts])
    return hashes | np.uint64(1), np.searchsorted(stops, starts, side="right")


def slices(texts: list[str | None], size: int = 1 << 20):
    """(first index, texts) of consecutive texts of about `size` characters together."""
    first, held = 0, 0
    for i, t in enumerate(texts):
        held += len(t or "")
        if held >= size:
            yield first, texts[first:i + 1]
            first, held = i + 1, 0
    if first < len(texts):
        yield first, texts[first:]
