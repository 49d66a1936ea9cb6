"""Trailing-window statistics over numpy arrays, for per-block pandas tasks.

Spark partitions and shuffles the rows (by series and position block);
these functions do the arithmetic inside one task on at most one block plus
its halo.
"""

from __future__ import annotations

import warnings

import numpy as np


def trailing_stats(x: np.ndarray, window: int):
    """Count, mean and sample std of the non-NaN values among each row's trailing ``window`` rows.

    A window whose values are all equal has std exactly 0 rather than a
    rounding residue, as an exact aggregate would give.
    """
    padded = np.concatenate([np.full(window - 1, np.nan), x])
    frames = np.lib.stride_tricks.sliding_window_view(padded, window)
    with np.errstate(divide="ignore", invalid="ignore"), warnings.catch_warnings():
        warnings.simplefilter("ignore", RuntimeWarning)
        n = np.sum(~np.isnan(frames), axis=1)
        mean = np.nanmean(frames, axis=1)
        std = np.nanstd(frames, axis=1, ddof=1)
        constant = np.nanmax(frames, axis=1) == np.nanmin(frames, axis=1)
    std = np.where(constant & (n >= 2), 0.0, std)
    return n, mean, std


def zscores(x: np.ndarray, window: int) -> np.ndarray:
    """z of each value against its trailing window; NaN where undefined.

    Undefined: the value is missing, fewer than two values exist or std is 0.
    """
    n, mean, std = trailing_stats(x, window)
    with np.errstate(divide="ignore", invalid="ignore"):
        z = (x - mean) / std
    ok = (n >= 2) & (std != 0) & ~np.isnan(x)
    return np.where(ok, z, np.nan)
