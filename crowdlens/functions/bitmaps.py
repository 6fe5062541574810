"""Expanding user bitmaps into bit positions.

Spark can read a bitmap byte by byte only through higher-order functions,
which run interpreted, one element at a time. This helper instead hands
whole Arrow batches of bitmaps to NumPy, which unpacks all bits of a
4,096-byte bitmap in one vectorised call.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def set_bit_positions(bitmaps: pd.Series) -> pd.Series:
    """Positions of the 1 bits of each bitmap, ascending; bit q is bit q mod 8
    (least significant first) of byte q div 8."""
    def positions(blob):
        if blob is None:
            return None
        bits = np.unpackbits(np.frombuffer(bytes(blob), dtype=np.uint8), bitorder="little")
        return np.flatnonzero(bits).astype(np.int32)
    return bitmaps.map(positions)
