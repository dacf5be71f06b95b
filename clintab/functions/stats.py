"""Incidence statistics: Wald and exact (Clopper-Pearson) intervals."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

# Two-sided 95% normal quantile, as a literal.
Z_95 = 1.96


def null_safe_bounded(value: Column, lower: float | None, upper: float | None) -> Column:
    """Clamp into [lower, upper]; a null value stays null (greatest/least skip nulls)."""
    out = value
    if lower is not None:
        out = F.greatest(F.lit(lower), out)
    if upper is not None:
        out = F.least(F.lit(upper), out)
    return F.when(value.isNotNull(), out)


def wald_columns(n: Column, total: Column, z: float = Z_95) -> dict[str, Column]:
    """proportion, se, lower and upper of a clamped Wald interval for n / total."""
    p = F.try_divide(n.cast("double"), total.cast("double"))
    se = F.sqrt(F.try_divide(p * (F.lit(1.0) - p), total.cast("double")))
    return {
        "proportion": p,
        "se": se,
        "lower": null_safe_bounded(p - F.lit(z) * se, 0.0, None),
        "upper": null_safe_bounded(p + F.lit(z) * se, None, 1.0),
    }


def percent_label(fraction: Column) -> Column:
    """Fraction as whole-percent text, halves to even: 0.125 -> '12%'."""
    whole = F.bround(fraction * F.lit(100.0), 0).cast("bigint")
    return F.concat(whole.cast("string"), F.lit("%"))


def _beta_cf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 20000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        step = d * c
        h *= step
        if abs(step - 1.0) < 1e-15:
            return h
    raise ArithmeticError(f"the incomplete beta function doesn't settle for a={a}, b={b}, x={x}")


def beta_cdf(x: float, a: float, b: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
        + a * math.log(x) + b * math.log1p(-x)
    )
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_cf(a, b, x) / a
    return 1.0 - front * _beta_cf(b, a, 1.0 - x) / b


def beta_quantile(q: float, a: float, b: float) -> float:
    """Inverse of ``beta_cdf`` by bisection, to double precision."""
    lo, hi = 0.0, 1.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if mid <= lo or mid >= hi:
            break
        if beta_cdf(mid, a, b) < q:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def clopper_pearson(n: int, total: int, level: float = 0.95) -> tuple[float, float]:
    """Exact binomial interval for n successes out of total."""
    alpha = 1.0 - level
    lower = 0.0 if n <= 0 else beta_quantile(alpha / 2, n, total - n + 1)
    upper = 1.0 if n >= total else beta_quantile(1 - alpha / 2, n + 1, total - n)
    return lower, upper


_BOUNDS = StructType(
    [StructField("lower", DoubleType()), StructField("upper", DoubleType())]
)


@F.pandas_udf(_BOUNDS)
def _exact_bounds(n: pd.Series, total: pd.Series) -> pd.DataFrame:
    rows = [
        (None, None) if pd.isna(k) or pd.isna(t) or t <= 0 else clopper_pearson(int(k), int(t))
        for k, t in zip(n, total)
    ]
    return pd.DataFrame(rows, columns=["lower", "upper"], dtype="float64")


def poisson_cdf(n: int, mean: float) -> float:
    """Probability that a Poisson variable with ``mean`` is at most ``n``."""
    if mean <= 0:
        return 1.0
    k = np.arange(n + 1)
    # Terms are multiplied up from the logarithm of the first one, which may be far below the smallest number.
    logs = np.concatenate([[0.0], np.cumsum(np.log(mean / k[1:]))]) - mean
    top = logs.max()
    return float(min(1.0, np.exp(top) * np.exp(logs - top).sum()))


@F.pandas_udf(DoubleType())
def poisson_cdf_column(n: pd.Series, mean: pd.Series) -> pd.Series:
    """``poisson_cdf`` for summary rows, in Arrow batches."""
    return pd.Series([poisson_cdf(int(k), float(m)) for k, m in zip(n, mean)], dtype="float64")


def clopper_pearson_columns(n: Column, total: Column) -> Column:
    """Struct of exact 95% bounds; an Arrow-batched helper, used on summary rows."""
    return _exact_bounds(n.cast("bigint"), total.cast("bigint"))
