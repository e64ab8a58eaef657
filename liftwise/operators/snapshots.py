"""Daily snapshot tables: growth metrics, the activation dimension and subscriptions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.functions import extract_metric, metric_too_large, utc_to_local
from liftwise.sources.tables import GROWTH_METRICS

GROWTH_FLAGS = ["is_wao", "is_mao", "is_hao"]
ACTIVATION_STRINGS = ["activation_warehouse_name", "email_domain", "attrb_activation_channel", "activation_platform"]


def parse_growth_metrics(growth: DataFrame, precision: int = 10, scale: int = 2) -> tuple[DataFrame, DataFrame]:
    """Read the fourteen JSON metrics as decimals; return (parsed rows, quarantined rows).

    Exact repeated rows count once. A metric too large for the decimal is
    NULL in the parsed rows, and its raw row goes to the quarantine.
    """
    rows = growth.distinct()
    parsed = rows.select(
        "user_id", "full_date_pt", "signup_date_pt", "activation_date_pt", *GROWTH_FLAGS,
        *[extract_metric(m, precision=precision, scale=scale).alias(m) for m in GROWTH_METRICS],
    )
    limit = 10.0 ** (precision - scale)
    any_large = reduce(lambda a, b: a | b, [metric_too_large(m, limit=limit, scale=scale) for m in GROWTH_METRICS])
    quarantined = rows.filter(any_large).withColumn("reason", F.lit("metric too large for decimal"))
    return parsed, quarantined


def collapse_activation(activations: DataFrame) -> DataFrame:
    """One row per (user_id, days_signup_to_activation); NULL days form their own group.

    Each string attribute is the greatest value after NULL becomes 'X' (so 'X'
    can beat a real value) and the region is the greatest id after NULL
    becomes -1. The maxima may come from different rows.
    """
    return activations.groupBy("user_id", "days_signup_to_activation").agg(
        *[F.max(F.coalesce(F.col(c), F.lit("X"))).alias(c) for c in ACTIVATION_STRINGS],
        F.max(F.coalesce(F.col("activation_region_id"), F.lit(-1))).alias("activation_region_name"),
    )


def subscription_starts_local(subscriptions: DataFrame, zone: str = "America/Los_Angeles") -> DataFrame:
    """Each subscription with its UTC start instant as wall-clock time in `zone`."""
    return subscriptions.select(
        "subscription_id", "user_id", "subscription_type", "term_length",
        utc_to_local("starts_on", zone).alias("starts_on_pt"),
    )


def subscription_flags(cohort: DataFrame, subscriptions: DataFrame, zone: str = "America/Los_Angeles") -> DataFrame:
    """Per cohort row with a prior subscription: ever annual, monthly-type or free trial before t0.

    Prior means the start, as wall-clock time in `zone`, is strictly before
    t0. Each flag is the maximum of a SQL predicate cast to int, so it is 1 if
    it held for some subscription, 0 if it failed for one and held for none,
    and NULL if it was unknown for all. Text matches exactly. One row per
    distinct row of `cohort` (pass unit keys only for one row per unit).
    """
    subs = subscription_starts_local(subscriptions, zone).filter(F.col("starts_on_pt").isNotNull())
    joined = cohort.join(
        subs, (cohort["user_id"] == subs["user_id"]) & (subs["starts_on_pt"] < cohort["created_at_pt"]), "inner"
    )
    paid = subs["subscription_type"] == F.lit("paid")
    term = subs["term_length"]
    return (
        joined.groupBy(*[cohort[c] for c in cohort.columns])
        .agg(
            F.max((paid & (term == F.lit("year"))).cast("int")).alias("past_annual"),
            F.max((paid & term.isin("month", "three months", "six months")).cast("int")).alias("past_monthly"),
            F.max((subs["subscription_type"] == F.lit("free")).cast("int")).alias("past_trial"),
        )
        .select("user_id", "created_at_pt", "past_annual", "past_monthly", "past_trial")
    )
