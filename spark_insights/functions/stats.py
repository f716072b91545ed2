"""Statistical expressions: normal quantiles as Spark columns, Student t quantiles."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rational-approximation coefficients for the inverse normal CDF
# (P. J. Acklam's algorithm, relative error below 1.2e-9).
_A = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
      1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
_B = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
      6.680131188771972e+01, -1.328068155288572e+01]
_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
      -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
      3.754408661907416e+00]
_P_LOW = 0.02425


def _poly(coefs, x):
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def norm_ppf(p: Column) -> Column:
    """Inverse standard normal CDF as a JVM-side expression (no Python UDF)."""
    q_low = F.sqrt(-2 * F.log(p))
    low = _poly(_C, q_low) / (_poly(_D, q_low) * q_low + 1)
    q_high = F.sqrt(-2 * F.log(1 - p))
    high = -_poly(_C, q_high) / (_poly(_D, q_high) * q_high + 1)
    q = p - 0.5
    r = q * q
    mid = _poly(_A, r) * q / (_poly(_B, r) * r + 1)
    return F.when(p < _P_LOW, low).when(p > 1 - _P_LOW, high).otherwise(mid)


_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(200)


def t_ppf_py(p: float, df: float) -> float:
    """Student t quantile.

    With t = sqrt(df) tan(angle), the probability between 0 and t is a constant times the integral of
    cos(angle) ** (df - 1), a smooth function that Gauss-Legendre nodes integrate almost exactly. Bisection inverts it.
    """
    if not df or df <= 0 or not 0 < p < 1:
        return float("nan")
    if p < 0.5:
        return -t_ppf_py(1 - p, df)
    constant = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(math.pi)
    low, high = 0.0, math.pi / 2 if df < 30 else math.atan(40 / math.sqrt(df))
    for _ in range(60):
        angle = (low + high) / 2
        inside = constant * angle / 2 * float(np.cos(angle / 2 * (_NODES + 1)) ** (df - 1) @ _WEIGHTS)
        low, high = (angle, high) if inside < p - 0.5 else (low, angle)
    return math.sqrt(df) * math.tan(low)


def t_ppf(p: float, df: Column) -> Column:
    """Student t quantile per row as an Arrow-batched pandas UDF (used on aggregated rows)."""
    @F.pandas_udf(T.DoubleType())
    def _ppf(dfs: pd.Series) -> pd.Series:
        cache: dict = {}
        return dfs.map(lambda v: cache.setdefault(v, t_ppf_py(p, float(v))) if pd.notna(v) else None)

    return _ppf(df.cast("double"))
