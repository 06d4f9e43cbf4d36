"""Chi-square tail probabilities, as a vectorised pandas UDF.

p_value = 1 - P(dof / 2, statistic / 2), with P the regularised lower incomplete
gamma function (series below a + 1, continued fraction above). Computing the tail as
one minus the distribution function, in double precision, makes every overwhelming
statistic give exactly 0.0, as a chi-square selector's p-values do; ranking then falls
back to the feature position.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions inside the UDF itself, so Python workers need not have
# the package installed (executors started without it, or from another folder).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPS = 1e-16
_TINY = 1e-300
_MAX_ITER = 1_000_000


def gamma_p(a: float, x: float) -> float:
    """Regularised lower incomplete gamma function P(a, x)."""
    if x <= 0.0:
        return 0.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        ap, term = a, 1.0 / a
        total = term
        for _ in range(_MAX_ITER):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return min(1.0, total * math.exp(log_front))
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_ITER):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = _TINY if abs(d) < _TINY else d
        c = b + an / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return 1.0 - math.exp(log_front) * h


def chi2_p_value(statistic: float, dof: int) -> float:
    """Probability that a chi-square variable with `dof` degrees of freedom exceeds `statistic`."""
    if dof <= 0 or statistic is None or math.isnan(statistic):
        return 1.0
    return max(0.0, 1.0 - gamma_p(dof / 2.0, max(statistic, 0.0) / 2.0))


@F.pandas_udf(T.DoubleType())
def chi2_p_value_udf(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    """Vectorised `chi2_p_value` for a column of statistics and degrees of freedom."""
    return pd.Series([chi2_p_value(float(s), int(k)) for s, k in zip(statistic, dof)], dtype="float64")
