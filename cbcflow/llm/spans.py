"""Hashing and remembering spans of UTF-8 text with numpy.

Texts of a batch are joined into one byte buffer; words or other spans are
pairs of offsets into it. A span's 64-bit hash is the difference of two prefix
polynomial hashes, so any span costs the same, however long it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np

_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)
#: A random 64-bit value for each byte.
_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Words hold digits, letters and everything beyond ASCII; A-Z are lower-cased and all else parts words.
FOLD = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
#: From about 1,000 bytes on, patterned texts can share a polynomial hash modulo 2^64; spans of LONG bytes get another one.
LONG = 256
_powers = {b: np.ones(1, np.uint64) for b in (_BASE, _INVERSE)}


def powers(base: int, n: int) -> np.ndarray:
    """The first `n` powers of `base` modulo 2^64."""
    if len(_powers[base]) < n:
        grown = np.full(1 << (n - 1).bit_length(), base, np.uint64)
        grown[0] = 1
        _powers[base] = np.cumprod(grown, dtype=np.uint64)
    return _powers[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_hashes(buf: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes of a byte buffer, the empty one included."""
    out = np.zeros(len(buf) + 1, np.uint64)
    np.cumsum(_BYTE[buf] * powers(_BASE, len(buf)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end), equal for equal bytes wherever they stand."""
    shift = powers(_INVERSE, len(prefix))[starts]
    return mixed((prefix[ends] - prefix[starts]) * shift + (ends - starts).astype(np.uint64))


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], inside.view(np.int8), [0]))))
    return edges[::2], edges[1::2]


def groups_by_size(texts: list[bytes], most: int) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into slices of about `most` bytes, each text whole."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def take_runs(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Concatenate values[first[i] : first[i] + size[i]] for all i."""
    ends = np.cumsum(size)
    return values[np.repeat(first - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


class SpanMemo:
    """Remembers an integer array for every distinct span.

    `compute` gets distinct spans as bytes and returns one array for each.
    The memo starts anew when it holds more than `most` spans.
    """

    def __init__(self, compute: Callable[[list[bytes]], list[np.ndarray]], most: int = 500_000):
        self.compute, self.most = compute, most
        self._forget()

    def _forget(self) -> None:
        self.keys, self.values = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.first, self.size = np.empty(0, np.int64), np.empty(0, np.int64)

    def find(self, buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in `values` each span's array begins, and its length."""
        if len(self.keys) > self.most:
            self._forget()
        hashes = span_hashes(prefix_hashes(buf), starts, ends)
        for i in np.flatnonzero(ends - starts >= LONG):
            hashes[i] = int.from_bytes(blake2b(buf[starts[i] : ends[i]], digest_size=8).digest())
        keys, at, back = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        if len(self.keys):
            known = self.keys[np.minimum(place, len(self.keys) - 1)] == keys
        new = np.flatnonzero(~known)
        if new.size:
            data = buf.tobytes()
            arrays = self.compute([data[s:e] for s, e in zip(starts[at[new]].tolist(), ends[at[new]].tolist(), strict=True)])
            size = np.fromiter(map(len, arrays), np.int64, len(arrays))
            first = np.cumsum(size) - size + len(self.values)
            self.values = np.concatenate([self.values, *arrays]).astype(np.int32, copy=False)
            self.keys = np.insert(self.keys, place[new], keys[new])
            self.first = np.insert(self.first, place[new], first)
            self.size = np.insert(self.size, place[new], size)
            place = np.searchsorted(self.keys, keys)
        return self.first[place][back], self.size[place][back]
