"""Embedding columns as integer matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 2.0 ** 62


def longest(df: DataFrame, vector_col: str) -> int:
    """Number of components of the longest vector."""
    return df.agg(F.max(F.size(vector_col))).first()[0] or 0


def integer_matrix(vectors: pd.Series, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """(usable, x): ``x`` has floor(scale * component) of each usable vector, shorter ones
    filled up with zeros.  A vector is unusable if it is null or holds a null or non-finite
    component or one too large for a long."""
    scaled = np.zeros((len(vectors), size))
    for row, vector in zip(scaled, vectors):
        if vector is None:
            row[:] = np.nan
        else:
            row[:len(vector)] = vector
    scaled = np.floor(scaled * scale)
    usable = (np.abs(scaled) < LARGEST).all(axis=1)
    return usable, scaled[usable].astype(np.int64)


def pack(row: np.ndarray) -> bytes:
    """The numbers in the narrowest of 2, 4 or 8 bytes each that holds them all."""
    most = max(int(row.max(initial=0)), -int(row.min(initial=0)) - 1)
    return row.astype("<i2" if most < 1 << 15 else "<i4" if most < 1 << 31 else "<i8").tobytes()


def unpack(packed: pd.Series, size: int) -> np.ndarray:
    x = np.zeros((len(packed), size), np.int64)
    for row, data in zip(x, packed):
        row[:] = np.frombuffer(data, f"<i{len(data) // size}") if size else 0
    return x


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b of integers without rounding: in doubles where they hold every partial sum."""
    bound = a.shape[1] * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0))
    if bound < 2.0 ** 53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b if bound < LARGEST else a.astype(object) @ b.astype(object)
