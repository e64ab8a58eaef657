"""The analysis table: base, shopping and basket features, flags and outcomes per exposure."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.functions import days_between, extract_metric, shift_days
from liftwise.operators.cohort import UNIT_KEY, prior_day_snapshot, prune_to_dates, t0_date_span
from liftwise.operators.deliveries import delivery_history, delivery_summaries
from liftwise.operators.snapshots import ACTIVATION_STRINGS, collapse_activation, subscription_flags
from liftwise.operators.visits import visit_lookback_rows, visit_summaries
from liftwise.session import ensure_checkpoint_dir
from liftwise.sources.tables import BASKET_COLUMNS, GROWTH_METRICS

BASE_FEATURE_COLUMNS = (
    ["user_id", "variant", "created_at_pt", "wk_ref", "measured_date", "is_wao", "is_mao", "is_hao"]
    + GROWTH_METRICS
    + ["signup_days", "activation_days", "days_signup_to_activation"]
    + ACTIVATION_STRINGS
    + ["activation_region_name"]
)

SHOPPING_COLUMNS = [
    "user_id", "created_at_pt",
    "tot_visit_time", "cnt_visits", "n_platforms_visited", "ever_mobile",
    "tot_visit_time_l28", "cnt_visits_l28", "n_platforms_visited_l28", "ever_mobile_l28",
    "days_since_last_completed_order", "n_deliveries", "min_days_between_reorder", "gmv", "tip",
    "avg_change_tip_pct", "n_tips",
    "days_since_last_completed_order_l28", "n_deliveries_l28", "min_days_between_reorder_l28",
    "gmv_l28", "tip_l28", "avg_change_tip_pct_l28", "n_tips_l28", "n_fast_delivery_l28", "n_pickup_l28",
]

# Shopping columns carried into the analysis table and filled with 0 when missing.
MATCHING_SHOPPING_COLUMNS = [
    "tot_visit_time", "n_platforms_visited", "ever_mobile", "tot_visit_time_l28", "cnt_visits_l28",
    "n_platforms_visited_l28", "ever_mobile_l28", "days_since_last_completed_order",
    "min_days_between_reorder", "tip", "avg_change_tip_pct", "n_tips",
    "days_since_last_completed_order_l28", "min_days_between_reorder_l28", "tip_l28",
    "avg_change_tip_pct_l28", "n_tips_l28", "n_fast_delivery_l28", "n_pickup_l28",
]

SUBSCRIPTION_FLAGS = ["past_annual", "past_monthly", "past_trial"]


def base_features(cohort: DataFrame, growth: DataFrame, activations: DataFrame) -> DataFrame:
    """Thirty base features per prior-day snapshot row and activation group.

    The snapshot metrics are read as decimals; tenure in days is -1 when the
    signup or activation date is unknown. A user without activation rows gets
    one row with unknown days, 'X' strings and region -1; a user with several
    activation groups gives one row per group.
    """
    snap = prior_day_snapshot(cohort, growth)
    act = collapse_activation(activations)
    joined = snap.join(act, "user_id", "left")
    return joined.select(
        "user_id", "variant", "created_at_pt", "wk_ref", "measured_date", "is_wao", "is_mao", "is_hao",
        *[extract_metric(m).alias(m) for m in GROWTH_METRICS],
        F.coalesce(days_between("signup_date_pt", "measured_date"), F.lit(-1)).alias("signup_days"),
        F.coalesce(days_between("activation_date_pt", "measured_date"), F.lit(-1)).alias("activation_days"),
        "days_signup_to_activation",
        *[F.coalesce(F.col(c), F.lit("X")).alias(c) for c in ACTIVATION_STRINGS],
        F.coalesce(F.col("activation_region_name"), F.lit(-1)).alias("activation_region_name"),
    )


def shopping_features(cohort: DataFrame, visits: DataFrame, deliveries: DataFrame, since: str = "2019-01-01") -> DataFrame:
    """Visit and delivery summaries left-joined to every cohort row; missing values stay NULL.

    Each fact table is aggregated to one row per unit before the joins, so
    the joins are one-to-one on the unit key.
    """
    v = visit_summaries(visit_lookback_rows(cohort, visits))
    d = delivery_summaries(delivery_history(cohort, deliveries, since))
    d = d.withColumn(
        "_has_recent", F.col("n_deliveries_l28") > 0
    )
    recent_cols = [
        "days_since_last_completed_order_l28", "n_deliveries_l28", "min_days_between_reorder_l28",
        "gmv_l28", "tip_l28", "avg_change_tip_pct_l28", "n_tips_l28", "n_fast_delivery_l28", "n_pickup_l28",
    ]
    d = d.select(
        *[c for c in d.columns if c not in recent_cols and c != "_has_recent"],
        *[F.when(F.col("_has_recent"), F.col(c)).alias(c) for c in recent_cols],
    )
    keys = cohort.select(*UNIT_KEY)
    return keys.join(v, UNIT_KEY, "left").join(d, UNIT_KEY, "left").select(*SHOPPING_COLUMNS)


def basket_features(cohort: DataFrame, basket: DataFrame) -> DataFrame:
    """Each cohort row with the user's basket rows dated the day before t0 (left join).

    A unit without such a row keeps one row of NULL measures; several basket
    rows that day (repeated or different) give one row each.
    """
    snaps = prune_to_dates(basket, "ds", *t0_date_span(cohort, -1))
    keys = cohort.select(*UNIT_KEY).withColumn("_ds", shift_days("created_at_pt", -1, truncate=True))
    joined = keys.join(
        snaps, (keys["user_id"] == snaps["user_id"]) & (keys["_ds"] == snaps["ds"]), "left"
    )
    return joined.select(keys["user_id"], keys["created_at_pt"], *[snaps[c] for c in BASKET_COLUMNS])


def matching_attributes(
    base: DataFrame, shopping: DataFrame, basket: DataFrame, flags: DataFrame
) -> DataFrame:
    """Base features plus flags (left NULL), and shopping and basket measures filled with 0."""
    joined = (
        base.join(shopping, UNIT_KEY, "left")
        .join(basket, UNIT_KEY, "left")
        .join(flags, UNIT_KEY, "left")
    )
    return joined.select(
        *BASE_FEATURE_COLUMNS,
        *SUBSCRIPTION_FLAGS,
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in MATCHING_SHOPPING_COLUMNS],
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in BASKET_COLUMNS],
    )


def outcome_snapshot(growth: DataFrame, report_date: str | _dt.date) -> DataFrame:
    """Per user, the report-date snapshot's 28-day spend and monthly-active flag.

    Spend is the JSON value as a double, 0 when there is no finite number; the
    flag stays NULL when absent. A user with several distinct snapshots has one
    row for each.
    """
    day = _dt.date.fromisoformat(str(report_date))
    snap = growth.filter(F.col("full_date_pt") == F.lit(day)).distinct()
    text = F.get_json_object("gtv_l28", "$.overall")
    # A cast to double also reads hexadecimal numbers and type suffixes.
    number = F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))
    value = F.when(F.abs(number) < F.lit(float("inf")), number)
    return snap.select(
        "user_id",
        F.col("is_mao").alias("reporting_is_mao"),
        F.coalesce(value, F.lit(0.0)).alias("reporting_gtv_l28"),
    )


def attach_outcomes(df: DataFrame, growth: DataFrame, report_date: str | _dt.date) -> DataFrame:
    """Left join the report-date outcomes; missing spend becomes 0, a missing flag stays NULL."""
    out = outcome_snapshot(growth, report_date)
    return df.join(out, "user_id", "left").withColumn(
        "reporting_gtv_l28", F.coalesce(F.col("reporting_gtv_l28"), F.lit(0.0))
    )


def analysis_table(
    exposures: DataFrame,
    growth: DataFrame,
    activations: DataFrame,
    subscriptions: DataFrame,
    visits: DataFrame,
    deliveries: DataFrame,
    basket: DataFrame,
    report_date: str = "2025-07-27",
    since: str = "2019-01-01",
) -> DataFrame:
    """The full per-exposure analysis table: 81 feature columns plus two outcomes.

    The cohort and each feature part are checkpointed (written to the shared
    checkpoint folder) before the final joins: the parts then start from stored
    rows instead of re-deriving the cohort from the exposures in every branch,
    an executor loss costs only the part being built, and the final plan stays
    a shallow join of four stored tables.
    """
    ensure_checkpoint_dir(exposures.sparkSession)
    cohort = exposures.select("user_id", "variant", "created_at_pt", "wk_ref").distinct().checkpoint()
    units = cohort.select(*UNIT_KEY).distinct().checkpoint()
    base = base_features(cohort, growth, activations).checkpoint()
    table = matching_attributes(
        base,
        shopping_features(units, visits, deliveries, since).checkpoint(),
        basket_features(units, basket).checkpoint(),
        subscription_flags(units, subscriptions).checkpoint(),
    )
    return attach_outcomes(table, growth, report_date)
