"""Exact and approximate quantiles that never buffer a whole group in one task.

``percentile``/``median`` keep every distinct value of a group in one
aggregation buffer, which breaks when one category holds a third of a very
large table.  The exact quantiles here read the data twice instead, by one rule
for groups of every size:

1. One partial aggregate per group computes the count ``n`` and a
   Greenwald-Khanna sketch (``percentile_approx``) at levels just below and
   above each requested level.  The two values bracket the order statistics at
   ranks ``floor((n-1)p)`` and ``ceil((n-1)p)``, or miss them by one rank in a
   small group.  The result, one row per group, is written once.
2. A second pass counts the values inside each bracket, ties collapsed, and
   folds the values on either side into one row each: their number and the one
   nearest to the bracket.  A running sum over these rows gives exact ranks,
   and the two order statistics are interpolated linearly, the definition of
   pandas, NumPy and DuckDB's ``quantile_cont``.  A rank that no kept value can
   answer raises an error; it is never guessed.

The data rows are not shuffled while there are few enough groups to send to them
(see ``session.sent_if_small``); beyond that it is an ordinary join.
A bracket holds about ``8 n / ACCURACY`` values of one group.  NaN counts as
missing, as in pandas.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefcost.functions.parsing import ident
from reliefcost.session import materialize, sent_if_small

ACCURACY = 10_000
_MARGIN = 4.0 / ACCURACY


def _value(value: str | Column) -> Column:
    if isinstance(value, str):
        v = f"CAST({ident(value)} AS DOUBLE)"
        return F.expr(f"CASE WHEN {v} IS NOT NULL AND NOT isnan({v}) THEN {v} END")
    v = value.cast("double")
    return F.when(v.isNotNull() & ~F.isnan(v), v)


def _picked(df: DataFrame, value: str | Column, probs: Sequence[float], by: Sequence[str], extra: Mapping[str, Column]):
    """The written per-group aggregate (count, sketch, extras) and the exact quantiles in long form.

    Expressions are sent as SQL text, so building the plan costs a handful
    of calls into the JVM whatever the number of levels.
    """
    by = list(by)
    keys = [f"_by{i}" for i in range(len(by))]
    levels = [x for p in probs for x in (max(p - _MARGIN, 0.0), min(p + _MARGIN, 1.0))]
    v = _value(value)
    groups = materialize(
        df.groupBy(*[F.col(ident(b)).alias(k) for b, k in zip(by, keys)]).agg(
            F.count(v).alias("_n"),
            F.percentile_approx(v, levels, ACCURACY).alias("_sk"),
            *[e.alias(k) for k, e in extra.items()],
        ),
        "quantile-groups",
    )
    # One row per group and level: its bracket and the position it asks for.
    brackets = ", ".join(
        f"named_struct('_prob', {p!r}D, '_lo', _sk[{2 * i}], '_hi', _sk[{2 * i + 1}], '_pos', (_n - 1) * {p!r}D)"
        for i, p in enumerate(probs)
    )
    targets = groups.where("_n > 0").selectExpr(*keys, f"inline(array({brackets}))")
    data = df.select(*[F.col(ident(b)).alias(f"_d{k}") for b, k in zip(by, keys)], v.alias("_v")).where("_v IS NOT NULL")
    same = F.expr(" AND ".join(f"_d{k} <=> {k}" for k in keys) or "true")

    group = [*keys, "_prob", "_pos"]
    counted = (
        data.join(sent_if_small(targets), same)
        .selectExpr(*group, "_v", "CASE WHEN _v < _lo THEN -1 WHEN _v > _hi THEN 1 ELSE 0 END AS _side")
        .groupBy(*group, "_side", F.expr("CASE WHEN _side = 0 THEN _v END").alias("_inside"))
        .agg(F.expr("count(1)").alias("_c"), F.expr("CASE WHEN _side < 0 THEN max(_v) ELSE min(_v) END").alias("_near"))
    )
    part = ", ".join([*keys, "_prob"])
    ranked = counted.selectExpr(
        *group, "_side", "_c", "_near",
        f"sum(_c) OVER (PARTITION BY {part} ORDER BY _side, _inside ROWS UNBOUNDED PRECEDING) AS _end",
    ).selectExpr(  # the ranks (from 0) that a row's value is known to hold
        *group, "_near", "CASE WHEN _side < 0 THEN _end - 1 ELSE _end - _c END AS _from",
        "CASE WHEN _side > 0 THEN _end - _c ELSE _end - 1 END AS _to",
    )
    at = "max(CASE WHEN {rank} BETWEEN _from AND _to THEN _near END)"
    found = ranked.groupBy(*group).agg(
        F.expr(at.format(rank="floor(_pos)")).alias("_below"), F.expr(at.format(rank="ceil(_pos)")).alias("_above")
    )
    quantile = (
        "CASE WHEN _below IS NULL OR _above IS NULL THEN raise_error('a quantile lies outside its bracket') "
        "WHEN _below = _above THEN _below ELSE _below + (_pos - floor(_pos)) * (_above - _below) END AS _quantile"
    )
    return groups.drop("_sk"), found.selectExpr(*keys, "_prob", quantile), keys


def exact_quantile_columns(
    df: DataFrame,
    value: str | Column,
    levels: Mapping[str, float],
    by: Sequence[str] = (),
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Exact quantiles per group in wide form: ``*by, n, *extra, <level name> ...``.

    Every group of ``df`` appears, including groups without values (their
    quantiles are null).  ``extra`` adds aggregate columns computed in the
    same pass, such as a row count.
    """
    by = list(by)
    names = list(levels)
    extra = dict(extra or {})
    groups, picked, keys = _picked(df, value, [float(levels[k]) for k in names], by, extra)
    wide = picked.groupBy(*[F.col(k).alias(f"_q{k}") for k in keys]).agg(
        *[F.expr(f"max(CASE WHEN _prob = {float(levels[k])!r}D THEN _quantile END) AS {ident(k)}") for k in names]
    )
    out = groups.join(wide, F.expr(" AND ".join(f"{k} <=> _q{k}" for k in keys) or "true"), "left")
    return out.select(*[F.col(k).alias(b) for k, b in zip(keys, by)], F.col("_n").alias("n"), *extra.keys(), *names)


def exact_median(
    df: DataFrame,
    value: str | Column,
    by: Sequence[str] = (),
    name: str = "median",
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count)."""
    return exact_quantile_columns(df, value, {name: 0.5}, by, extra)


def approx_quantile_columns(
    df: DataFrame,
    value: str | Column,
    levels: Mapping[str, float],
    by: Sequence[str] = (),
    accuracy: int = ACCURACY,
    within: float = 0.01,
) -> DataFrame:
    """Approximate quantiles per group from one mergeable sketch per group.

    The returned value at level p is an input value whose rank is within
    ``within * n`` of ``p * n``, if there is such a rank, or else the next one
    above or below.  A sketch answers with the rank above ``p * n``; where that
    is too far in a small group, it is asked for a lower level.  The sketch is
    built map-side and merged, so no group is ever gathered whole.
    """
    by = list(by)
    names = list(levels)
    v = _value(value)
    agg = df.groupBy(*by).agg(
        F.count(v).alias("n"),
        F.percentile_approx(v, [x for k in names for x in (float(levels[k]), max(levels[k] - within, 0.0))], accuracy).alias("_q"),
    )

    def fitting(i: int, level: float) -> Column:
        at = F.col("n") * level
        return F.when(F.ceil(at) - at <= within * F.col("n"), F.col("_q")[2 * i]).otherwise(F.col("_q")[2 * i + 1])

    return agg.select(*by, "n", *[fitting(i, levels[k]).alias(k) for i, k in enumerate(names)])
