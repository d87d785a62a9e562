"""Words of a text as numbers, and windows of words that occur more than once."""

from __future__ import annotations

import numpy as np


def numbered(words: list[bytes]) -> np.ndarray:
    """A number for each word, from 0, in order of first use; equal words have equal numbers."""
    first = dict.fromkeys(words)
    places = dict(zip(first, range(len(first))))
    return np.fromiter(map(places.__getitem__, words), np.int64, len(words))


def windows(numbers: np.ndarray, width: int) -> np.ndarray:
    """A number for each window of ``width`` words; windows have equal numbers only if all their words are equal."""
    total = len(numbers) - width + 1
    if total < 1:
        return np.zeros(0, np.int64)
    distinct = int(numbers.max()) + 1
    found, values = numbers[:total], distinct
    for k in range(1, width):
        if values * distinct >= 2**63:  # numbers would no longer fit: count them anew
            found = np.unique(found, return_inverse=True)[1]
            values = int(found.max()) + 1
        found, values = found * distinct + numbers[k:k + total], values * distinct
    return found


def repeated(numbers: np.ndarray, width: int) -> np.ndarray:
    """Marks each word that lies in a window of ``width`` words found twice or more, the first one included."""
    found = windows(numbers, width)
    ordered = np.sort(found)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    marks = np.zeros(len(numbers), bool)
    if len(again):
        starts = np.flatnonzero(again[np.minimum(np.searchsorted(again, found), len(again) - 1)] == found)
        for k in range(width):
            marks[starts + k] = True
    return marks
