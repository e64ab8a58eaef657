"""Visit features: lookback rows and their ninety- and twenty-eight-day summaries."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.functions import cap, days_between, hours_between, shift_days
from liftwise.operators.cohort import UNIT_KEY
from liftwise.operators.joins import join_cohort_facts

MOBILE_PLATFORMS = ("android", "ios")


def deduplicate_visits(visits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per visit_id; visits ending before they start go to the quarantine.

    Rows sharing a visit_id are copies of one visit. Open visits (NULL end)
    are kept; values are kept as loaded.
    """
    one = visits.groupBy("visit_id").agg(
        *[F.first(c).alias(c) for c in visits.columns if c != "visit_id"]
    ).select(*visits.columns)
    bad = F.col("visit_end_date_time_pt") < F.col("visit_start_date_time_pt")
    kept = one.filter(~F.coalesce(bad, F.lit(False)))
    quarantined = one.filter(bad).withColumn("reason", F.lit("visit ends before it starts"))
    return kept, quarantined


def _cohort_time_span(cohort: DataFrame) -> tuple[_dt.datetime | None, _dt.datetime | None]:
    row = cohort.agg(F.min("created_at_pt").alias("lo"), F.max("created_at_pt").alias("hi")).first()
    return row["lo"], row["hi"]


def visit_lookback_rows(cohort: DataFrame, visits: DataFrame, days: int = 90) -> DataFrame:
    """Each cohort row with the user's visits that ended in [t0 - days, t0).

    The lower edge keeps t0's time of day; a NULL end never qualifies.
    Repeated visit rows count each time. `visit_duration` is the number of
    hour boundaries crossed from start to end.
    """
    cohort_keys = cohort.select(*UNIT_KEY)
    lo, hi = _cohort_time_span(cohort_keys)
    if lo is None:
        facts = visits.limit(0)
    else:
        facts = visits.filter(
            (F.col("visit_end_date_time_pt") >= F.lit(lo - _dt.timedelta(days=days)))
            & (F.col("visit_end_date_time_pt") < F.lit(hi))
        )
    facts = facts.select(
        "user_id", "visit_id", "platform", "visit_start_date_time_pt", "visit_end_date_time_pt"
    )

    def residual(c, f):
        end = f["visit_end_date_time_pt"]
        return (end >= shift_days(c["created_at_pt"], -days)) & (end < c["created_at_pt"])

    joined = join_cohort_facts(cohort_keys, facts, "user_id", residual, salt_column="visit_id")
    return joined.select(
        "user_id", "created_at_pt", "visit_id", "platform",
        "visit_start_date_time_pt", "visit_end_date_time_pt",
        hours_between("visit_start_date_time_pt", "visit_end_date_time_pt").alias("visit_duration"),
    )


def visit_summaries(lookback: DataFrame, recent_days: int = 28) -> DataFrame:
    """Both visit horizons in one aggregation pass, one row per unit with lookback rows.

    Recent rows are those that started at or after t0 - recent_days (t0's
    time of day kept). Distinct platform counts use a small set per unit
    instead of a row-multiplying distinct aggregate.
    """
    t0 = F.col("created_at_pt")
    recent = F.col("visit_start_date_time_pt") >= shift_days(t0, -recent_days)
    mobile = F.col("platform").isin(*MOBILE_PLATFORMS)
    recency = days_between("visit_start_date_time_pt", t0)
    agg = lookback.groupBy(*UNIT_KEY).agg(
        F.min(recency).alias("days_since_last_visit"),
        F.sum("visit_duration").alias("tot_visit_time"),
        F.count(F.lit(1)).alias("cnt_visits"),
        F.size(F.collect_set("platform")).cast("bigint").alias("n_platforms_visited"),
        F.max(F.when(mobile, 1).otherwise(0)).alias("ever_mobile"),
        F.sum(F.when(recent, F.col("visit_duration"))).alias("tot_visit_time_l28"),
        F.count(F.when(recent, F.lit(1))).alias("cnt_visits_l28"),
        F.size(F.collect_set(F.when(recent, F.col("platform")))).cast("bigint").alias("n_platforms_visited_l28"),
        F.max(F.when(recent & mobile, 1).otherwise(0)).alias("ever_mobile_l28"),
    )
    return agg.withColumn("days_since_last_visit_l28", cap("days_since_last_visit", recent_days))


VISIT_FEATURE_COLUMNS = [
    "user_id", "created_at_pt", "days_since_last_visit", "tot_visit_time", "cnt_visits",
    "n_platforms_visited", "ever_mobile",
]
RECENT_VISIT_FEATURE_COLUMNS = [
    "user_id", "created_at_pt", "days_since_last_visit_l28", "tot_visit_time_l28", "cnt_visits_l28",
    "n_platforms_visited_l28", "ever_mobile_l28",
]


def visit_features(cohort: DataFrame, visits: DataFrame, days: int = 90) -> DataFrame:
    """Recency, hours, count, platforms and mobile use over the ninety-day lookback."""
    return visit_summaries(visit_lookback_rows(cohort, visits, days)).select(*VISIT_FEATURE_COLUMNS)


def recent_visit_features(cohort: DataFrame, visits: DataFrame, days: int = 90, recent_days: int = 28) -> DataFrame:
    """The same five measures over lookback rows that started in the last `recent_days`."""
    return visit_summaries(visit_lookback_rows(cohort, visits, days), recent_days).select(
        *RECENT_VISIT_FEATURE_COLUMNS
    )
