"""Entity roll-ups and the joins that assemble one row per entity.

All reductions here are single ``groupBy`` aggregations on the entity key.
They aggregate partially on each map task before the shuffle, so a key that
holds a large share of all rows (one very large storm) is reduced locally
and never gathered whole.  No global sort is needed for "first" values:
``min_by`` over an ordering struct replaces sort-then-take-first.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefcost.operators.cleaning import present
from reliefcost.sources.tables import HIDDEN_COLUMNS, POSITION


def first_non_null_by(value: str, order: Column) -> Column:
    """The value of the row with the smallest ``order`` among rows where ``value`` is non-null.

    ``min_by`` skips rows whose ordering is null, so masking the ordering
    where the value is null yields the first non-null value, or null if
    there is none.
    """
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), order))


def collapse_by_key(
    df: DataFrame,
    key: str,
    order_by: str,
    first: Iterable[str],
    minimum: Iterable[str] = (),
    maximum: Iterable[str] = (),
    count: tuple[str, str] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per non-null ``key``.

    Each ``first`` column takes, separately, its first non-null value when
    the key's rows are ordered by ``order_by`` (nulls last) and then by table
    position.  ``minimum``/``maximum`` columns take their smallest/largest
    non-null value.  ``count`` is ``(source, name)``: rows with a non-null
    ``source``.  Other columns are dropped; ``columns`` fixes the output order.
    """
    tie = [F.col(POSITION)] if POSITION in df.columns else []
    # The ordering is built once per row and shared by every "first" column.
    df = df.withColumn("_order", F.struct(F.col(order_by).isNull(), F.col(order_by), *tie))
    order = F.col("_order")
    aggs: dict[str, Column] = {}
    for c in present(df, first):
        aggs[c] = first_non_null_by(c, order)
    for c in present(df, minimum):
        aggs[c] = F.min(c)
    for c in present(df, maximum):
        aggs[c] = F.max(c)
    if count is not None:
        src, name = count
        aggs[name] = F.count(F.col(src)) if src in df.columns else F.lit(0).cast("long")
    names = [c for c in (columns or list(aggs)) if c in aggs]
    out = df.where(F.col(key).isNotNull()).groupBy(key).agg(*[aggs[c].alias(c) for c in names])
    return out


def sum_by_key(df: DataFrame, key: str, sum_cols: Iterable[str], count_col: str | None, count_name: str) -> DataFrame:
    """One row per non-null ``key``: each ``sum_cols`` summed, and ``count_name`` = non-null ``count_col``.

    Without ``count_col`` the first column other than the key is counted.
    """
    if count_col is None or count_col not in df.columns:
        count_col = next(c for c in df.columns if c != key and c not in HIDDEN_COLUMNS)
    sums = [F.sum(c).alias(c) for c in present(df, sum_cols)]
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*sums, F.count(F.col(count_col)).alias(count_name))
    )


def left_join_excluding(
    left: DataFrame, right: DataFrame, on: str, prefixes: Iterable[str] = ()
) -> DataFrame:
    """Left-join ``right`` after dropping its columns that start with any prefix.

    Remaining name clashes become ``<name>_x`` (left) and ``<name>_y`` (right).
    """
    prefixes = tuple(prefixes)
    keep = [
        c
        for c in right.columns
        if c != on and c not in HIDDEN_COLUMNS and not (prefixes and c.startswith(prefixes))
    ]
    clashes = set(keep) & (set(left.columns) - {on})
    lsel = [F.col(c).alias(f"{c}_x") if c in clashes else F.col(c) for c in left.columns if c not in HIDDEN_COLUMNS]
    rsel = [F.col(on)] + [F.col(c).alias(f"{c}_y") if c in clashes else F.col(c) for c in keep]
    return left.select(*lsel).join(right.select(*rsel), on, "left")


def left_join_suffixed(left: DataFrame, right: DataFrame, on: str, suffix: str = "_pa") -> DataFrame:
    """Left-join ``right``; clashing right columns get ``suffix``, left names stay."""
    clashes = (set(right.columns) & set(left.columns)) - {on}
    rsel = [
        F.col(c).alias(f"{c}{suffix}") if c in clashes else F.col(c)
        for c in right.columns
        if c not in HIDDEN_COLUMNS
    ]
    return left.join(right.select(*rsel), on, "left")
