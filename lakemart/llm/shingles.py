"""Words and word shingles of whole texts, as 63-bit hashes.

Words lie between ASCII white space; A-Z count as lower case, all other characters as
they are. Hashes are taken with array operations over a text's UTF-8 bytes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so that powers have inverses modulo 2**64
_FACTORS = np.random.default_rng(1).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes hashed at once.
_CHUNK = 1 << 20


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 2**64)
    series = []
    for base in (_BASE, inverse):
        factors = np.full(length, base, np.uint64)
        factors[0] = 1
        series.append(np.cumprod(factors))
    return series[0], series[1]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    for _ in range(2):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def words(text: str | None, fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of each word in the text's UTF-8 bytes; without ``fold``, A-Z stay as they are."""
    encoded = (text or "").encode("utf-8", "replace")
    data = np.frombuffer(encoded.lower() if fold else encoded, np.uint8)
    gap = np.ones(len(data) + 2, bool)  # also before and after the text
    np.logical_or(data == 32, (data - np.uint8(9)) <= 4, out=gap[1:-1])
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    parts, done = [], 0
    while done < len(starts):  # as many words at once as a chunk holds, one at least
        upto = max(done + 1, int(np.searchsorted(ends, starts[done] + _CHUNK, "right")))
        first, last = starts[done], ends[upto - 1]
        length = last - first
        power, inverse = _powers(max(1 << 17, 1 << int(length).bit_length()))
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum((data[first:last] + np.uint64(1)) * power[:length], out=sums[1:])
        parts.append((sums[ends[done:upto] - first] - sums[starts[done:upto] - first]) * inverse[starts[done:upto] - first])
        done = upto
    return _mixed(np.concatenate(parts)), starts, ends


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One non-negative 63-bit hash for each run of ``length`` words, 64 at most."""
    if len(hashes) < length:
        return np.zeros(0, np.int64)
    total = np.zeros(len(hashes) - length + 1, np.uint64)
    for i in range(length):
        total += hashes[i:len(hashes) - length + 1 + i] * _FACTORS[i]
    return (_mixed(total) >> np.uint64(1)).astype(np.int64)


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Distinct shingles, ascending; a text of fewer words is one shingle, one without words has none."""
    hashes = words(text)[0]
    found = np.sort(window_hashes(hashes, min(length, len(hashes)))) if len(hashes) else np.zeros(0, np.int64)
    return found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found
