"""Ordinary least squares (OLS) regression using Spark's regression aggregates."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    regr_avgx,
    regr_avgy,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    try_divide,
    when,
)


def fit_line(x: Column, y: Column, window: WindowSpec | None = None) -> Column:
    """Regress y on x, as an aggregate or over ``window``, using the rows where both are non-null.

    Returns a struct of ``points``, ``slope``, ``intercept``, ``correlation``, ``mean_x`` and
    ``spread_x`` (the sum of squared deviations of x). The slope and intercept are null if x is
    constant; the correlation is null if either x or y is constant.
    """

    def apply_window(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    def has_variance(column: Column, other: Column) -> Column:
        # Compare min and max, since the computed variance of a constant may not be exactly zero.
        paired = when(other.isNotNull(), column)
        return apply_window(F.min(paired)) < apply_window(F.max(paired))

    count, mean_x, mean_y, sxx, sxy, syy = (
        apply_window(agg_func(y, x))
        for agg_func in (regr_count, regr_avgx, regr_avgy, regr_sxx, regr_sxy, regr_syy)
    )
    slope = when(has_variance(x, y), try_divide(sxy, sxx))
    return struct(
        count.alias("points"),
        slope.alias("slope"),
        (mean_y - slope * mean_x).alias("intercept"),
        when(
            has_variance(x, y) & has_variance(y, x), try_divide(sxy, sqrt(sxx * syy))
        ).alias("correlation"),
        mean_x.alias("mean_x"),
        sxx.alias("spread_x"),
    )


def predict(model: Column, x: Column) -> Column:
    """Evaluate the fitted linear model at x."""
    return model["slope"] * x + model["intercept"]
