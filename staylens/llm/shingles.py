"""Sets of hashed word shingles, computed for many texts at once."""

from __future__ import annotations

from functools import cache

import numpy as np

CHUNK = 1 << 18
BASE = 0x9E3779B97F4A7C15
FACTORS = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size - 1, x, np.uint64)]) for x in (BASE, inverse))


@cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def word_hashes(data: bytes) -> np.ndarray:
    """64-bit hash of every word of ``data``, in which one space follows each word.

    A word's hash is a polynomial over its bytes, taken from running sums, so the
    cost doesn't depend on how many words there are.
    """
    found, start = [np.empty(0, np.uint64)], 0
    while start < len(data):
        end = data.find(b" ", min(start + CHUNK, len(data) - 1)) + 1
        part = np.frombuffer(data, np.uint8, end - start, start)
        powers, inverse = _powers(max(2 * CHUNK, 1 << (len(part) - 1).bit_length()))
        ends = np.flatnonzero(part == 32)
        sums = np.r_[np.uint64(0), np.cumsum(_byte_values()[part] * powers[:len(part)])]
        starts = np.r_[0, ends[:-1] + 1]
        found.append((sums[ends] - sums[starts]) * inverse[starts])
        start = end
    return mix(np.concatenate(found))


def shingle_sets(texts: list[str | None], width: int = 5) -> list[np.ndarray]:
    """The distinct hashed shingles of ``width`` words of each whole text, ascending.

    Words lie between ASCII white space; A-Z are lower-cased. A text with fewer
    words gives its whole sequence as one shingle; without words, none.
    """
    plain = [b" ".join((t or "").encode("utf-8", "surrogatepass").lower().split()) for t in texts]
    words = word_hashes(b"".join(t + b" " for t in plain if t))
    factors = [np.uint64(FACTORS[i % 5] + 2 * (i // 5)) for i in range(width)]
    rows = max(0, len(words) - width + 1)
    joined = np.zeros(rows, np.uint64)
    for i, factor in enumerate(factors):
        joined += words[i:i + rows] * factor
    joined = mix(joined)
    sets, at = [], 0
    for t in plain:
        n = t.count(b" ") + 1 if t else 0
        if n >= width:
            found = np.sort(joined[at:at + n - width + 1])
            new = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=new[1:])
            sets.append(found[new])
        elif n:
            short = (words[at:at + n] * np.array(factors[:n])).sum(dtype=np.uint64) + np.uint64(n)
            sets.append(mix(np.array([short])))
        else:
            sets.append(np.empty(0, np.uint64))
        at += n
    return sets
