"""Rounding NumPy arrays exactly as Spark rounds columns."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np


def round_half_up(x: np.ndarray, decimals: int) -> np.ndarray:
    """Round like Spark's ``round``: half away from zero on the shortest decimal text.

    The fast path is exact except when a value sits within 1e-6 units of a half;
    those few are re-rounded through ``Decimal`` of their shortest text.
    """
    flat = np.asarray(x, dtype=np.float64).reshape(-1)
    scale = 10.0 ** decimals
    y = flat * scale
    a = np.abs(y)
    r = np.sign(y) * np.floor(a + 0.5)
    near = np.nonzero(np.abs((a - np.floor(a)) - 0.5) < 1e-6)[0]
    if len(near):
        q = Decimal(1).scaleb(-decimals)
        for j in near:
            exact = Decimal(repr(float(flat[j]))).quantize(q, ROUND_HALF_UP)
            r[j] = float(exact.scaleb(decimals))
    return (r / scale).reshape(np.shape(x))
