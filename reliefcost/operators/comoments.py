"""Correlations of many column pairs in one pass, each over the rows where both are present.

A task keeps, for every pair, the number of complete rows, both means, the centred sums of
squares and products and both ranges, and updates them batch by batch.  Two such tables
merge into the table of all their rows, so a second stage of a few tasks and then Spark's
driver merge what the tasks return.  A row is never multiplied by the number of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from reliefcost.operators.model import MERGERS

#: Planes of a table: complete rows, means, centred sums, then minima and maxima (as negated minima).
N, MEAN_X, MEAN_Y, XX, YY, XY, LOW_X, LOW_Y, HIGH_X, HIGH_Y = range(10)


def empty(left: int, right: int) -> np.ndarray:
    table = np.zeros((10, left, right))
    table[LOW_X:] = np.inf
    return table


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The table of the rows of both."""
    n = a[N] + b[N]
    share = np.divide(b[N], n, out=np.zeros_like(n), where=n > 0)
    dx, dy = b[MEAN_X] - a[MEAN_X], b[MEAN_Y] - a[MEAN_Y]
    between = a[N] * share
    centred = [a[MEAN_X] + dx * share, a[MEAN_Y] + dy * share, a[XX] + b[XX] + dx * dx * between, a[YY] + b[YY] + dy * dy * between]
    return np.stack([n, *centred, a[XY] + b[XY] + dx * dy * between, *np.minimum(a[LOW_X:], b[LOW_X:])])


def table_of(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The table of some rows: every column of ``x`` with every column of ``y``, NaN for missing."""
    known_x, known_y = ~np.isnan(x), ~np.isnan(y)
    found = empty(x.shape[1], y.shape[1])
    found[N] = known_x.T.astype(float) @ known_y
    # Values are taken from near their means, which keeps the sums of squares precise.
    near_x, near_y = (np.array([c[k].mean() if k.any() else 0.0 for c, k in zip(v.T, known.T)]) for v, known in ((x, known_x), (y, known_y)))
    dx, dy = np.where(known_x, x - near_x, 0.0), np.where(known_y, y - near_y, 0.0)
    n = np.maximum(found[N], 1)
    sum_x, sum_y = dx.T @ known_y, known_x.T @ dy
    found[MEAN_X], found[MEAN_Y] = near_x[:, None] + sum_x / n, near_y[None, :] + sum_y / n
    found[XX] = (dx * dx).T @ known_y - sum_x * sum_x / n
    found[YY] = known_x.T @ (dy * dy) - sum_y * sum_y / n
    found[XY] = dx.T @ dy - sum_x * sum_y / n
    for j in range(y.shape[1]):
        rows = known_y[:, j]
        if rows.any():
            found[LOW_X, :, j] = np.where(known_x[rows], x[rows], np.inf).min(axis=0)
            found[HIGH_X, :, j] = np.where(known_x[rows], -x[rows], np.inf).min(axis=0)
            both = np.where(known_x[rows], y[rows, j][:, None], np.nan)
            found[LOW_Y, :, j] = np.where(np.isnan(both), np.inf, both).min(axis=0)
            found[HIGH_Y, :, j] = np.where(np.isnan(both), np.inf, -both).min(axis=0)
    return found


def pair_table(rows: DataFrame, left: int) -> np.ndarray:
    """The table of ``rows``, whose first ``left`` columns are each paired with each of the others."""
    right = len(rows.columns) - left

    def merging(tables: Callable[[pd.DataFrame], Iterable[np.ndarray]]):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = empty(left, right)
            for batch in batches:
                for table in tables(batch):
                    total = merge(total, table)
            yield pd.DataFrame({"t": [total.ravel()]})

        return run

    def counted(batch: pd.DataFrame) -> Iterable[np.ndarray]:
        values = batch.to_numpy(dtype=float)
        return [table_of(values[:, :left], values[:, left:])] if len(values) else []

    def stored(batch: pd.DataFrame) -> Iterable[np.ndarray]:
        return (np.asarray(t).reshape(10, left, right) for t in batch["t"])

    parts = rows.mapInPandas(merging(counted), "t array<double>").repartition(MERGERS)
    total = empty(left, right)
    for table in stored(parts.mapInPandas(merging(stored), "t array<double>").toPandas()):
        total = merge(total, table)
    return total


def correlations(table: np.ndarray) -> np.ndarray:
    """Pearson's r of every pair; NaN with fewer than two complete rows or a side that does not vary on them."""
    varies = (table[N] >= 2) & (table[LOW_X] < -table[HIGH_X]) & (table[LOW_Y] < -table[HIGH_Y])
    spread = np.sqrt(np.maximum(table[XX] * table[YY], 0))
    r = np.divide(table[XY], spread, out=np.full_like(spread, np.nan), where=varies & (spread > 0))
    return np.clip(r, -1.0, 1.0)
