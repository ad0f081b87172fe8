"""Two-stage suffix sorting in arrays, and the repeats that it shows."""

from __future__ import annotations

import numpy as np


def packed(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as numbers in byte order; zeros follow the text."""
    padded = np.append(text, np.zeros(8, np.uint8))
    keys = np.zeros(len(text), np.uint64)
    for k in range(8):
        keys = keys << np.uint64(8) | padded[k : k + len(text)]
    return keys


def sort_directly(starts: np.ndarray, keys: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes, eight at a time, as long as any are tied."""
    if not len(starts):
        return starts
    order = starts[np.argsort(keys[starts], kind="stable")]
    group = np.cumsum(np.append(0, keys[order[1:]] != keys[order[:-1]]))
    places = np.arange(len(order))
    for offset in range(8, depth, 8):
        same = group[1:] == group[:-1]
        tied = np.append(same, False) | np.append(False, same)
        places, group = places[tied], group[tied]
        if not len(places):
            break
        own = order[places]
        further = np.where(own + offset < len(keys), keys[np.minimum(own + offset, len(keys) - 1)], np.uint64(0))
        by = np.lexsort((further, group))
        order[places], group, further = own[by], group[by], further[by]
        group = np.cumsum(np.append(0, (group[1:] != group[:-1]) | (further[1:] != further[:-1])))
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of a byte array in the order of their suffixes, up to the first ``depth`` bytes.

    Only suffixes smaller than their successors are sorted. The others follow from them: a scan of
    the buckets of first bytes, in order, puts the predecessor of each suffix it passes next in its
    own bucket, where all of these come before the ones sorted directly.
    """
    n = len(text)
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    end = change[np.searchsorted(change, np.arange(n))]  # of the run of equal bytes
    rising = (end < n - 1) & (text[end] < text[np.minimum(end + 1, n - 1)])
    direct = sort_directly(np.flatnonzero(rising), packed(text), depth)
    cuts = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))  # the last suffix follows the empty one

    def induce(passed: np.ndarray) -> None:
        before = passed[passed > 0] - 1
        before = before[~rising[before]]
        first = text[before]
        before = before[np.argsort(first, kind="stable")]
        values, heads = np.unique(text[before], return_index=True)
        for value, part in zip(values.tolist(), np.split(before, heads[1:]), strict=False):
            induced[value].append(part)

    result = []
    for value in range(256):
        at = 0
        while at < len(induced[value]):  # grows while runs of this byte are followed back
            induce(induced[value][at])
            at += 1
        sorted_here = direct[cuts[value] : cuts[value + 1]]
        if len(sorted_here):
            induce(sorted_here)
        result += [*induced[value], sorted_here]
    return np.concatenate(result)


def repeated_windows(text: np.ndarray, window: np.ndarray, length: int) -> np.ndarray:
    """Which positions start ``length`` bytes that start elsewhere too. Only positions marked in
    ``window`` count; the bytes of each must lie inside one string."""
    found = np.zeros(len(text), bool)
    order = suffix_array(text, length)
    order = order[window[order]]
    keys = packed(text)
    a, b = order[:-1], order[1:]
    for offset in [*range(0, length - 7, 8), length - 8]:  # the common prefix of neighbours
        same = keys[a + offset] == keys[b + offset]
        a, b = a[same], b[same]
    found[a] = found[b] = True
    return found
