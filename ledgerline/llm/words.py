"""Hashes of words and of windows of words, computed with numpy inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd

_TURN = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with their bits spread over all 64."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def word_hashes(words: list[str]) -> np.ndarray:
    """64-bit hashes that are the same in every process."""
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` neighbours, in order; none if there are fewer."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * _TURN + hashes[k:k + count]
    return mixed(total)
