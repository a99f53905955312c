"""Sets of word shingles as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once, which bounds the memory of a worker whatever the size of a batch.
CHUNK = 2_000_000
#: Texts taken out of a batch at once.
ROWS = 256
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads nearby 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts that end at ``ends`` in ``data`` (UTF-8 bytes), and the number of words up to each end.

    A word is a run of bytes other than blanks, compared with A-Z in lower case.
    Its hash is a polynomial in its bytes, read off prefix sums over all texts.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(ends), np.int64)
    inside = (data != 32) & ((data < 9) | (data > 13))
    first = np.zeros(len(data) + 1, bool)
    first[np.concatenate([[0], ends])] = True
    starts = np.flatnonzero(inside & (first[:-1] | ~np.concatenate([[False], inside[:-1]])))
    stops = np.flatnonzero(inside & (first[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    lowered = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data).astype(np.uint64) + np.uint64(1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lowered * _powers(BASE, len(data) - 1), dtype=np.uint64)])
    hashes = mix((sums[stops] - sums[starts]) * _powers(INVERSE, len(data) - 1)[starts] + (stops - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, ends)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words; of all its words, if it has fewer."""
    for first in range(0, len(texts), ROWS):
        raw = [t.encode("utf-8", "replace") if t else b"" for t in texts.slice(first, ROWS).to_pylist()]
        at = 0
        while at < len(raw):
            to, size = at, 0
            while to < len(raw) and (to == at or size + len(raw[to]) <= CHUNK):
                size += len(raw[to])
                to += 1
            hashes, upto = word_hashes(np.frombuffer(b"".join(raw[at:to]), np.uint8), np.cumsum([len(r) for r in raw[at:to]]))
            padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
            runs = mix(sum((padded[i : i + len(hashes)] * mix(np.full(1, i + 1, np.uint64)) for i in range(words)), np.zeros(len(hashes), np.uint64)))
            begin = 0
            for end in upto.tolist():
                if end - begin >= words:
                    yield np.unique(runs[begin : end - words + 1])
                else:
                    own = np.arange(1, end - begin + 1, dtype=np.uint64)
                    yield mix(np.atleast_1d((hashes[begin:end] * mix(own)).sum(dtype=np.uint64)))[: end - begin]
                begin = end
            at = to
