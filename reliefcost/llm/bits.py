"""Bit tables: a set of numbers in a fixed size, small enough to send to every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bit_table(places: DataFrame, bits: int) -> np.ndarray:
    """Packed bits, 2**bits in all, set at the numbers in the one column of ``places``."""
    place = F.col(places.columns[0])
    found = (
        places.distinct().groupBy(F.shiftright(place, 3).alias("byte"))
        .agg(F.sum(F.pow(F.lit(2), place % 8)).cast("int").alias("bits")).toArrow()
    )  # a row for each byte of the table at most
    table = np.zeros(2**bits // 8, dtype=np.uint8)
    table[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return table


def is_set(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which of the places have their bit set."""
    return table[places >> 3] >> (places & 7).astype(np.uint8) & 1 == 1
