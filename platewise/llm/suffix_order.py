"""Order of all suffixes of a byte string by two-stage sorting, and the strings that start more than once.

Only the suffixes that are smaller than their successor are sorted directly. A
suffix that is larger than its successor follows from it: one scan over the
buckets of first bytes, in ascending order, puts each scanned suffix's
predecessor in the next free place of its own bucket.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def rising(data: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than its successor. The end counts as smaller than any byte."""
    last = np.flatnonzero(np.r_[data[1:] != data[:-1], True])
    up = np.r_[data[last[:-1] + 1] > data[last[:-1]], False]
    return np.repeat(up, np.diff(last, prepend=-1))


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``data`` (uint8), in order of their first ``depth`` bytes at least."""
    up = rising(data)
    padded = np.r_[data, np.zeros(depth, np.uint8)]
    direct = np.flatnonzero(up)
    direct = direct[np.argsort(sliding_window_view(padded, depth)[direct].view(f"S{depth}").ravel(), kind="stable")]
    bounds = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    if len(data):
        induced[data[-1]].append(np.array([len(data) - 1]))
    order = []
    for byte in range(256):
        found = induced[byte]
        at = 0
        while at < len(found):  # a run of one byte puts suffixes into the bucket that is being scanned
            before = found[at] - 1
            before = before[before >= 0]
            same = before[(data[before] == byte) & ~up[before]]
            if len(same):
                found.append(same)
            at += 1
        bucket = np.concatenate([*found, direct[bounds[byte] : bounds[byte + 1]]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        before = before[np.argsort(data[before], kind="stable")]
        firsts = np.flatnonzero(np.diff(data[before].astype(int), prepend=-1))
        for a, b in zip(firsts, np.r_[firsts[1:], len(before)], strict=False):
            induced[data[before[a]]].append(before[a:b])
    return np.concatenate(order).astype(np.int64)


def starts_of_repeats(data: np.ndarray, length: int) -> np.ndarray:
    """Whether the string of ``length`` bytes at each position also starts elsewhere in ``data``.

    Neighbours in the order of suffixes are compared, eight bytes at a time. The
    last ``length`` - 1 positions start no such string.
    """
    repeated = np.zeros(len(data), bool)
    if len(data) <= length:
        return repeated
    order = suffix_order(data, length)
    order = order[order <= len(data) - length]
    eights = sliding_window_view(np.r_[data, np.zeros(8, np.uint8)], 8).copy().view(np.uint64).ravel()
    alike = np.arange(len(order) - 1)
    for at in [*range(0, length - 8, 8), length - 8]:
        alike = alike[eights[order[alike] + at] == eights[order[alike + 1] + at]]
    repeated[order[alike]] = repeated[order[alike + 1]] = True
    return repeated
