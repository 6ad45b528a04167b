"""Least squares from sums of products, for models on categories and a few numbers.

Every category value is an indicator column, but no wide table is built.  Rows are summed
up for each combination of categories first; from these few groups come the sums of
products of every two terms.  Such sums add up: a model of several parts of the data
needs the sums of each part, not another pass over its rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefcost.functions.parsing import ident

ONE, LABEL = "intercept", "label"
#: Sums of products: (term, term) to the sum over the rows.
Products = dict[tuple[str, str], float]


def indicator(column: str, category: str) -> str:
    """The name of the term that is 1 where ``column`` is ``category``."""
    return f"{column}={category}"


def missing(number: str) -> str:
    """The name of the term that is 1 where ``number`` is null."""
    return f"{number} is null"


def product_sums(
    rows: DataFrame, categories: Sequence[str], numbers: Sequence[str], label: Column, by: Sequence[str] = ()
) -> DataFrame:
    """``*by, a, b, total``: the sum of the product of every two terms that occur together.

    Terms are the constant, the indicators of ``categories`` (text without nulls), ``numbers`` with
    0 for null, an indicator for each number's nulls, and the label.  What comes back is
    bounded by the categories and the groups of ``by``, not by the rows.
    """
    values = {n: F.coalesce(F.col(n).cast("double"), F.lit(0.0)) for n in numbers}
    values |= {missing(n): F.col(n).isNull().cast("double") for n in numbers}
    values[LABEL] = label.cast("double")
    data = rows.select(*by, *categories, *[v.alias(f"_v{i}") for i, v in enumerate(values.values())])
    pairs = list(combinations_with_replacement(range(len(values)), 2))
    grouped = data.groupBy(*by, *categories).agg(
        F.count(F.lit(1)).cast("double").alias("_n"),
        *[F.expr(f"sum(_v{i})").alias(f"_s{i}") for i in range(len(values))],
        *[F.expr(f"sum(_v{i} * _v{j})").alias(f"_s{i}_{j}") for i, j in pairs],
    )
    names = [repr(v) for v in values]
    own = [repr(ONE), *[f"concat('{c}=', {ident(c)})" for c in categories]]
    cells = [(a, b, "_n") for a, b in combinations_with_replacement(own, 2)]
    cells += [(a, name, f"_s{i}") for a in own for i, name in enumerate(names)]
    cells += [(names[i], names[j], f"_s{i}_{j}") for i, j in pairs]
    structs = ", ".join(f"named_struct('a', {a}, 'b', {b}, 'v', {v})" for a, b, v in cells)
    long = grouped.select(*by, F.expr(f"inline(array({structs}))"))
    return long.groupBy(*by, "a", "b").agg(F.sum("v").alias("total")).where("total <> 0")


def added(parts: Iterable[Products]) -> Products:
    """The sums of the rows of all parts together."""
    total: Products = {}
    for part in parts:
        for pair, value in part.items():
            total[pair] = total.get(pair, 0.0) + value
    return total


def minimum_norm(products: np.ndarray, with_label: np.ndarray) -> np.ndarray:
    """The least-squares coefficients of smallest Euclidean norm, from centred sums of products."""
    scale = np.sqrt(np.diag(products))
    values, vectors = np.linalg.eigh(products / np.outer(scale, scale))
    free = values <= 1e-10 * len(scale)
    known = vectors[:, ~free]
    any_fit = known @ (known.T @ (with_label / scale) / values[~free]) / scale
    idle = vectors[:, free] / scale[:, None]  # changes of the coefficients that change no prediction
    return any_fit - idle @ np.linalg.lstsq(idle, any_fit, rcond=None)[0]


def fit_products(products: Products, fills: Mapping[str, float]) -> dict[str, float]:
    """The coefficient of every term: least squares with an intercept and no penalty.

    ``fills`` maps every number to the value that stands for its nulls.  Of several solutions
    the one whose coefficients, intercept left out, have the smallest Euclidean norm is taken.
    """
    terms = sorted({t for pair in products for t in pair} - {ONE, LABEL} - {missing(n) for n in fills} | set(fills))
    place = {t: i for i, t in enumerate([ONE, *terms, LABEL])}
    full = np.zeros((len(place), len(place)))
    # A null counts as the fill: its indicator adds fill times to the number's own term.
    parts = {t: [(i, 1.0)] for t, i in place.items()} | {missing(n): [(place[n], fill)] for n, fill in fills.items()}
    for (a, b), value in products.items():
        for i, x in parts[a]:
            for j, y in parts[b]:
                full[i, j] += x * y * value
                if a != b:
                    full[j, i] += x * y * value
    rows, sums = full[0, 0], full[0]
    centred = full - np.outer(sums, sums) / rows
    varying = np.flatnonzero(np.diag(centred)[1:-1] > 1e-12 * np.diag(full)[1:-1]) + 1
    found = np.zeros(len(place))
    if len(varying):
        found[varying] = minimum_norm(centred[np.ix_(varying, varying)], centred[varying, -1])
    model = {t: float(found[place[t]]) for t in terms}
    model |= {missing(n): model[n] * fill for n, fill in fills.items()}
    model[ONE] = float((sums[-1] - found @ sums) / rows)
    return model


def effects_of(model: Mapping[str, float]) -> Column:
    """A model as a constant map column, term to coefficient."""
    return F.create_map(*[F.lit(x) for term, value in model.items() for x in (term, float(value))])


def predicted(effects: Column, categories: Sequence[str], numbers: Sequence[str]) -> Column:
    """The prediction for a row by the model in ``effects``; an unknown category has no effect."""
    total = effects[ONE]
    for c in categories:
        total = total + F.coalesce(effects[F.concat(F.lit(f"{c}="), F.col(c))], F.lit(0.0))
    for n in numbers:
        total = total + F.coalesce(effects[n] * F.col(n), effects[missing(n)])
    return total


def save_terms(spark: SparkSession, model: Mapping[str, float], path: str) -> str:
    """Write a model as a table (term, coefficient)."""
    spark.createDataFrame(list(model.items()), "term string, coefficient double").coalesce(1).write.parquet(path)
    return path


def load_terms(spark: SparkSession, path: str) -> dict[str, float]:
    """Read a model that ``save_terms`` wrote."""
    return {r["term"]: r["coefficient"] for r in spark.read.parquet(path).collect()}
