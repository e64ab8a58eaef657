"""Scalar column expressions shared by the operators.

All of them build JVM-side Catalyst expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from liftwise.functions.columns import (
    cap,
    days_between,
    extract_metric,
    flag,
    hours_between,
    keyed_uniform,
    metric_too_large,
    poisson_count,
    safe_ratio,
    shift_days,
    utc_to_local,
)

__all__ = [
    "cap",
    "days_between",
    "extract_metric",
    "flag",
    "hours_between",
    "keyed_uniform",
    "metric_too_large",
    "poisson_count",
    "safe_ratio",
    "shift_days",
    "utc_to_local",
]
