"""Vectorised 64-bit hashes of words and byte strings in numpy."""

from __future__ import annotations

import functools

import numpy as np

BASE = 0x9E3779B97F4A7C15
SEGMENT = 1 << 21

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


@functools.cache
def powers(base: int, n: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for i below ``n``."""
    out, done = np.ones(n, np.uint64), 1
    while done < n:
        more = min(done, n - done)
        out[done:done + more] = out[:more] * np.uint64(pow(base, done, 1 << 64))
        done += more
    return out


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes with every input bit spread over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``data[starts:ends]``, equal for equal bytes wherever they lie."""
    size = 1 << max(16, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(BASE, size)[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 1 << 64), size)[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word (a run without ASCII white space), segment by segment."""
    found, at = [], 0
    while at < len(text):
        end = at + SEGMENT
        while end < len(text) and not WHITE[text[end]]:
            end += 1
        data = np.frombuffer(text, np.uint8, min(end, len(text)) - at, at)
        edge = np.diff(np.concatenate([[True], WHITE[data], [True]]).astype(np.int8))
        found.append(range_hashes(data, np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all strings of ``width`` bytes in ``data``, by their start."""
    at = np.arange(len(data) - width + 1)
    return range_hashes(data, at, at + width)
