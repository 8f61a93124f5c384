"""Words of a text as bytes and as hashes."""

from __future__ import annotations

import numpy as np

#: Bytes of words stay (A-Z as a-z); any other byte becomes a space.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads unsigned 64-bit values over their whole range."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def spaced_words(text: str | None) -> bytes:
    """The text's words in lower case, one space after each."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    return b" ".join(words) + b" " if words else b""


class _Powers:
    """Powers of an odd base and of its inverse, modulo 2**64."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << n.bit_length()
            up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
            up[0] = down[0] = 1
            self.up, self.down = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
        return self.up[:n], self.down[:n]


#: Powers of the base and of its inverse, up to a given number of them.
powers = _Powers().upto


def word_hashes(spaced: bytes) -> np.ndarray:
    """One unsigned 64-bit hash per word of ``spaced_words``; equal words have equal hashes wherever they stand."""
    raw = np.frombuffer(spaced, np.uint8)
    up, down = powers(len(raw) + 1)
    ends = np.flatnonzero(raw == 0x20)
    starts = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64) if len(ends) else ends
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(raw.astype(np.uint64) * up[: len(raw)], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words, or one for the whole text if it is shorter."""
    size = min(size, len(words))
    if not size:
        return words
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + words[i : len(words) - size + 1 + i]
    return mix(out)
