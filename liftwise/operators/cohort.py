"""The exposure cohort: validation, bounds, snapshot pruning and the prior-day snapshot."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.functions import shift_days

UNIT_KEY = ["user_id", "created_at_pt"]
COHORT_COLUMNS = ["user_id", "variant", "created_at_pt", "wk_ref"]


def distinct_cohort(exposures: DataFrame) -> DataFrame:
    """Distinct exposure rows; the unit key is (user_id, created_at_pt) and t0 = created_at_pt."""
    return exposures.select(*COHORT_COLUMNS).distinct()


def validate_exposures(exposures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the cohort into valid units and quarantined rows with a reason.

    Exact repeats count once. A row is valid when its arm is 0 or 1 and its
    week is known; a unit key held by several distinct rows is invalid as a
    whole. Valid units carry `n_exposures_of_user`, the number of valid units
    of the same user.
    """
    rows = distinct_cohort(exposures)
    units = rows.groupBy(*UNIT_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.first("variant").alias("variant"),
        F.first("wk_ref").alias("wk_ref"),
    )
    single = units.filter(F.col("n_rows") == 1)
    valid_rule = F.col("variant").isin(0, 1) & F.col("wk_ref").isNotNull()
    valid = single.filter(valid_rule).select(*COHORT_COLUMNS)
    per_user = valid.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_exposures_of_user"))
    valid = valid.join(per_user, "user_id").select(*COHORT_COLUMNS, "n_exposures_of_user")

    single_bad = single.filter(~F.coalesce(valid_rule, F.lit(False))).select(
        *COHORT_COLUMNS,
        F.when(~F.coalesce(F.col("variant").isin(0, 1), F.lit(False)), F.lit("arm not 0/1"))
        .otherwise(F.lit("missing week"))
        .alias("reason"),
    )
    conflicting_keys = units.filter(F.col("n_rows") > 1).select(*UNIT_KEY)
    conflicting = rows.join(conflicting_keys, UNIT_KEY, "left_semi").select(
        *COHORT_COLUMNS, F.lit("conflicting unit").alias("reason")
    )
    return valid, single_bad.unionByName(conflicting)


def cohort_bounds(exposures: DataFrame) -> DataFrame:
    """First and last exposure week (NULL weeks ignored) and the number of distinct units."""
    return exposures.agg(
        F.min("wk_ref").alias("wk_begin"),
        F.max("wk_ref").alias("wk_end"),
        F.count_distinct("user_id", "created_at_pt").alias("n_units"),
    )


def _week_span(exposures: DataFrame) -> tuple[_dt.date | None, _dt.date | None]:
    row = exposures.agg(F.min("wk_ref").alias("lo"), F.max("wk_ref").alias("hi")).first()
    return row["lo"], row["hi"]


def snapshot_cohort_span(growth: DataFrame, exposures: DataFrame) -> DataFrame:
    """Snapshot rows dated from the day before the first cohort week to the last week's Sunday.

    The one-row bounds are collected and applied as literals, so the date
    filter is pushed into the snapshot scan (and prunes date partitions).
    """
    lo, hi = _week_span(exposures)
    if lo is None:
        return growth.limit(0)
    lo = lo - _dt.timedelta(days=1)
    hi = hi + _dt.timedelta(days=6)
    return growth.filter(F.col("full_date_pt").between(F.lit(lo), F.lit(hi)))


def t0_date_span(cohort: DataFrame, offset_days: int = 0) -> tuple[_dt.date | None, _dt.date | None]:
    """Least and greatest date of t0 plus `offset_days`, for pruning snapshot scans."""
    row = cohort.agg(
        F.min(F.to_date("created_at_pt")).alias("lo"), F.max(F.to_date("created_at_pt")).alias("hi")
    ).first()
    if row["lo"] is None:
        return None, None
    delta = _dt.timedelta(days=offset_days)
    return row["lo"] + delta, row["hi"] + delta


def prune_to_dates(snapshot: DataFrame, date_col: str, lo: _dt.date | None, hi: _dt.date | None) -> DataFrame:
    if lo is None:
        return snapshot.limit(0)
    return snapshot.filter(F.col(date_col).between(F.lit(lo), F.lit(hi)))


def prior_day_snapshot(cohort: DataFrame, growth: DataFrame, prune: bool = True) -> DataFrame:
    """Each cohort row joined to its user's snapshot dated the day before t0 (inner join).

    Units without that snapshot drop out; several distinct snapshots that day
    give one row each. Only t0's date counts, so t0 may carry a time of day.
    """
    snaps = growth.distinct()
    if prune:
        snaps = prune_to_dates(snaps, "full_date_pt", *t0_date_span(cohort, -1))
    keyed = cohort.withColumn("_snapshot_date", shift_days("created_at_pt", -1, truncate=True))
    joined = keyed.join(
        snaps,
        (keyed["user_id"] == snaps["user_id"]) & (keyed["_snapshot_date"] == snaps["full_date_pt"]),
        "inner",
    )
    return joined.select(
        keyed["user_id"], keyed["variant"], keyed["created_at_pt"], keyed["wk_ref"],
        snaps["full_date_pt"].alias("measured_date"),
        *[snaps[c] for c in snaps.columns if c not in ("user_id", "full_date_pt")],
    )


PRIOR_DAY_COLUMNS = [
    "user_id", "variant", "created_at_pt", "wk_ref", "measured_date",
    "is_wao", "is_mao", "is_hao", "signup_date_pt", "activation_date_pt",
]
