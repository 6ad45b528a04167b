"""Ordinary least squares at scale: a tall-skinny QR over Spark partitions.

Each task centres its rows with the global means, stacks ``[X - x̄, y - ȳ]``
and reduces them to the small triangular factor ``R`` of a QR decomposition
(NumPy inside the task, batches arriving through Arrow).  A second stage of at
most ``MERGERS`` tasks reduces the factors of all partitions, one
``(p+1) x (p+1)`` block each, and the driver decomposes what these return.  The result is the ``R`` of the whole centred design, so the
least-squares problem is solved from it exactly as from the full matrix:
``R11 b = r`` solved with an SVD-based least-squares solver gives the
minimum-norm coefficients when the design is rank deficient.  Only the
per-column means and ``MERGERS`` small blocks reach the driver.
This is numerically far better than the normal equations, which square the
condition number of money columns in the billions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: Tasks that merge the factors of all partitions.
MERGERS = 16


@dataclass(frozen=True)
class LinearModel:
    """Intercept and coefficients of a fitted linear model."""

    intercept: float
    coefficients: dict[str, float]

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", self.intercept), *self.coefficients.items()]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.terms(), "term string, coefficient double")

    def prediction(self) -> Column:
        """The prediction as one JVM-side expression over the feature columns."""
        expr = F.lit(float(self.intercept))
        for name, coef in self.coefficients.items():
            expr = expr + F.lit(float(coef)) * F.col(name).cast("double")
        return expr

    def save(self, spark: SparkSession, path: str) -> str:
        self.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(path)
        return path

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LinearModel":
        rows = {r["term"]: r["coefficient"] for r in spark.read.parquet(path).collect()}
        intercept = rows.pop("intercept")
        return LinearModel(intercept, rows)


def _partition_r(width: int, rows_of: Callable[[pd.DataFrame], np.ndarray]):
    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = np.zeros((0, width))
        for pdf in batches:
            r = np.linalg.qr(np.vstack([r, rows_of(pdf)]), mode="r")
        if r.shape[0]:
            yield pd.DataFrame({"r": [r.ravel().tolist()]})

    return reduce


def fit_ols(df: DataFrame, features: Sequence[str], label: Column | str) -> LinearModel:
    """Least squares with an intercept and no penalty; minimum-norm coefficients if not unique.

    Rows with a null feature or label are left out.
    """
    features = list(features)
    y = F.col(label) if isinstance(label, str) else label
    data = df.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)], y.cast("double").alias("y"))
    data = data.dropna()
    names = [f"x{i}" for i in range(len(features))] + ["y"]
    means_row = data.agg(*[F.avg(c).alias(c) for c in names]).first()
    if means_row is None or means_row["y"] is None:
        raise ValueError("no complete rows to fit")
    means = [float(means_row[c]) for c in names]
    centred = data.select(*[(F.col(c) - F.lit(m)).alias(c) for c, m in zip(names, means)])
    width = len(names)

    def factors(pdf: pd.DataFrame) -> np.ndarray:
        return np.concatenate([np.zeros(0), *pdf["r"]]).reshape(-1, width)

    parts = centred.mapInPandas(_partition_r(width, lambda pdf: pdf.to_numpy(dtype=float)), "r array<double>")
    merged = parts.repartition(MERGERS).mapInPandas(_partition_r(width, factors), "r array<double>")
    stacked = factors(merged.toPandas())
    r = np.linalg.qr(stacked, mode="r")
    p = len(features)
    r11, rhs = r[:p, :p], r[:p, p]
    beta = np.linalg.lstsq(r11, rhs, rcond=None)[0] if p else np.zeros(0)
    intercept = means[-1] - float(np.dot(means[:-1], beta))
    return LinearModel(intercept, {c: float(b) for c, b in zip(features, beta)})


def metric_columns(actual: str, predicted: str) -> list[Column]:
    """Aggregates test_rows, mse, mae and r2; r2 is null when every actual value is equal."""
    err = F.col(actual) - F.col(predicted)
    rows = F.count(F.lit(1))
    r2 = F.when(F.min(actual) < F.max(actual), 1.0 - F.sum(err * err) / (F.var_pop(actual) * rows))
    return [rows.alias("test_rows"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"), r2.alias("r2")]


def regression_metrics(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """``test_rows, mse, mae, r2`` over scored rows."""
    return scored.agg(*metric_columns(actual, predicted))
