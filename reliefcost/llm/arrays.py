"""Array expressions whose work grows in proportion to the array."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def appended(blocks: Column, open_: Column, item: Column) -> tuple[Column, Column]:
    """``item`` at the end of a list kept as full blocks and an open one, so that adding n items copies little."""
    full = F.size(open_) >= 128
    return F.when(full, F.array_append(blocks, open_)).otherwise(blocks), F.when(full, F.array(item)).otherwise(F.array_append(open_, item))


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_sums(lengths: Column) -> Column:
    """Running sums of an array of longs."""
    none = F.array()
    start = F.struct(none.cast("array<array<bigint>>").alias("blocks"), none.cast("array<bigint>").alias("open"), F.lit(0).cast("long").alias("sum"))

    def step(done: Column, length: Column) -> Column:
        total = done["sum"] + length
        blocks, open_ = appended(done["blocks"], done["open"], total)
        return F.struct(blocks.alias("blocks"), open_.alias("open"), total.alias("sum"))

    return F.aggregate(lengths, start, step, lambda d: F.flatten(F.array_append(d["blocks"], d["open"])))
