"""Column expressions: metric extraction, calendar arithmetic and keyed randomness."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = float(2**32)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_uniform(salt: str | Column, key: Column | str) -> Column:
    """A uniform draw in (0, 1) that depends only on `salt` and `key`.

    u = (h + 0.5) / 2^32 where h is the first eight hex digits of
    md5(salt || ':' || key). Unlike `rand(seed)` it does not depend on
    partitioning or row order, so samples survive retries, repartitioning
    and reruns, and any SQL engine with md5 can reproduce them.
    """
    salt_col = F.lit(salt) if isinstance(salt, str) else salt
    text = F.concat(salt_col, F.lit(":"), _col(key).cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(_TWO_32)


def poisson_count(u: Column, max_count: int = 20) -> Column:
    """Invert a Poisson(1) CDF: the least k >= 0 with u < P(K <= k).

    Used for bootstrap multiplicities (each unit's draw count); the CDF is
    unrolled into a CASE expression so it stays in generated code.
    """
    cdf = 0.0
    term = math.exp(-1.0)
    expr = None
    for k in range(max_count):
        cdf += term
        term /= k + 1
        cond = u < F.lit(cdf)
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return expr.otherwise(F.lit(max_count)).cast("int")


def _metric_text(json_col: Column | str, key: str) -> Column:
    return F.get_json_object(_col(json_col), f"$.{key}")


def metric_too_large(json_col: Column | str, key: str = "overall", limit: float = 1e8, scale: int = 2) -> Column:
    """True when the value at `key` is numeric but does not fit the decimal (abs >= limit after rounding)."""
    text = _metric_text(json_col, key)
    dbl = text.try_cast("double")
    dec = F.round(text.try_cast("decimal(38,18)"), scale)
    # NaN compares as larger than any number, but isn't one.
    return F.coalesce(~F.isnan(dbl) & (F.abs(dbl) >= F.lit(limit)) | (F.abs(dec) >= F.lit(limit)), F.lit(False))


def extract_metric(json_col: Column | str, key: str = "overall", precision: int = 10, scale: int = 2) -> Column:
    """Read a JSON object's numeric value at `key` as decimal(precision, scale).

    The key match is exact and case sensitive; white space in the JSON does not
    matter. Numbers and numeric text are rounded half away from zero. NULL
    text, JSON null, a missing key, malformed JSON, non-numeric values and
    values too large for the decimal all give NULL.
    """
    text = _metric_text(json_col, key)
    limit = 10.0 ** (precision - scale)
    rounded = F.round(text.try_cast("decimal(38,18)"), scale)
    return F.when(~metric_too_large(json_col, key, limit, scale), rounded.cast(f"decimal({precision},{scale})"))


def shift_days(c: Column | str, n: int, truncate: bool = False) -> Column:
    """Add `n` days (negative to go back), keeping the time of day unless `truncate`."""
    shifted = _col(c) + F.make_dt_interval(days=F.lit(n))
    return F.to_date(shifted) if truncate else shifted


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar-day boundaries crossed from `start` to `end` (dates of timestamps)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hour boundaries crossed from `start` to `end` of wall-clock timestamps.

    10:59 to 11:01 is 1 and 10:01 to 10:59 is 0; negative when `end` precedes
    `start`. Computed from the date and hour fields, so it does not depend on
    the session time zone.
    """
    s, e = _col(start), _col(end)
    return (days_between(s, e).cast("bigint") * F.lit(24) + F.hour(e) - F.hour(s)).cast("bigint")


def utc_to_local(c: Column | str, zone: str = "America/Los_Angeles") -> Column:
    """Wall-clock time in `zone` (daylight saving applied) of a UTC instant, as timestamp_ntz."""
    return F.convert_timezone(None, F.lit(zone), _col(c))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double; 0 when either side is NULL or the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def flag(cond: Column, null_is_false: bool = False) -> Column:
    """A predicate as 0/1. NULL stays NULL unless `null_is_false`."""
    as_int = cond.cast("int")
    return F.coalesce(as_int, F.lit(0)) if null_is_false else as_int


def cap(c: Column | str, limit: int) -> Column:
    """least(c, limit) that keeps NULL as NULL."""
    x = _col(c)
    return F.when(x.isNotNull(), F.least(x, F.lit(limit)))
