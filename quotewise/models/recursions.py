"""Exponential moving averages as exact recursions over one series."""

from __future__ import annotations

import numpy as np
import pandas as pd


def ema_path(x: np.ndarray, span: float) -> np.ndarray:
    """e1 = first non-missing x; e_t = a x_t + (1 - a) e_(t-1), a = 2 / (span + 1).

    Missing inputs give a missing output and are passed over by the recursion.
    A constant series stays exactly constant.
    """
    values = pd.Series(np.asarray(x, dtype="float64"))
    return values.ewm(span=span, adjust=False, ignore_na=True).mean().where(values.notna()).to_numpy()

