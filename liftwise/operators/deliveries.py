"""Delivery features: completed history, reorder gaps and their summaries."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftwise.functions import days_between, safe_ratio, shift_days
from liftwise.operators.cohort import UNIT_KEY
from liftwise.operators.joins import join_cohort_facts

# Delivery types counted as fast deliveries, spelled as stored (including 'priorty_eta').
FAST_DELIVERY_TYPES = ("priorty_eta", "hyperfast", "one_hour")
AMOUNTS = ["order_delivery_gmv_amt_usd", "tip_amt_usd", "initial_tip_amt_usd"]


def completed_deliveries(deliveries: DataFrame, since: str | _dt.date = "2019-01-01") -> DataFrame:
    """Deliveries in state exactly 'delivered' created at or after `since` (repeats kept)."""
    since_ts = _dt.datetime.fromisoformat(str(since)) if not isinstance(since, _dt.datetime) else since
    return deliveries.filter(
        (F.col("delivery_state") == F.lit("delivered"))
        & (F.col("delivery_created_date_time_pt") >= F.lit(since_ts))
    )


def delivery_history(
    cohort: DataFrame, deliveries: DataFrame, since: str = "2019-01-01", recent_days: int = 28
) -> DataFrame:
    """Each cohort row with the user's completed deliveries created strictly before t0.

    `l28` marks deliveries created at or after t0 - recent_days (t0's time of
    day kept). Repeated delivery rows give repeated rows.
    """
    cohort_keys = cohort.select(*UNIT_KEY)
    hi = cohort_keys.agg(F.max("created_at_pt").alias("hi")).first()["hi"]
    facts = completed_deliveries(deliveries, since)
    facts = facts.filter(F.col("delivery_created_date_time_pt") < F.lit(hi)) if hi is not None else facts.limit(0)
    facts = facts.select(
        "user_id", "delivery_id", "order_id", "delivery_created_date_time_pt", "delivery_type", *AMOUNTS
    )

    def residual(c, f):
        return f["delivery_created_date_time_pt"] < c["created_at_pt"]

    joined = join_cohort_facts(cohort_keys, facts, "user_id", residual, salt_column="delivery_id")
    return joined.select(
        "user_id", "created_at_pt", "delivery_id", "order_id", "delivery_created_date_time_pt",
        "delivery_type", *AMOUNTS,
        (F.col("delivery_created_date_time_pt") >= shift_days("created_at_pt", -recent_days)).alias("l28"),
    )


def with_reorder_gaps(history: DataFrame) -> DataFrame:
    """Add `days_between_reorder`: calendar days since the unit's previous delivery.

    Rows are ordered by creation time, then delivery_id, within each unit, so
    repeat exposures of one user never mix; the first row gets NULL and an
    exact copy gives 0.

    Gaps count calendar days, so every row after the first of its day has gap
    0, and the first row of a day has the distance to the unit's previous
    delivery day. Both windows are bounded: one orders the rows of a single
    (unit, day), the other the distinct delivery days of a unit, so a unit
    with a huge history never sorts it in one task.
    """
    day = F.to_date("delivery_created_date_time_pt")
    h = history.withColumn("_day", day)
    in_day = Window.partitionBy(*UNIT_KEY, "_day").orderBy("delivery_created_date_time_pt", "delivery_id")
    h = h.withColumn("_first_in_day", F.row_number().over(in_day) == 1)
    days = h.select(*UNIT_KEY, "_day").distinct()
    days = days.withColumn("_prev_day", F.lag("_day").over(Window.partitionBy(*UNIT_KEY).orderBy("_day")))
    h = h.join(days, [*UNIT_KEY, "_day"], "left")
    gap = F.when(F.col("_first_in_day"), F.datediff(F.col("_day"), F.col("_prev_day"))).otherwise(F.lit(0))
    return h.withColumn("days_between_reorder", gap).drop("_day", "_first_in_day", "_prev_day")


def delivery_days(history: DataFrame) -> DataFrame:
    """The history summed up per unit and delivery day: one row each, with sums over all its deliveries and over recent ones (`_l28`).

    `gap` is the least `days_between_reorder` (see `with_reorder_gaps`) among the
    day's deliveries. The first of a day has the distance to the unit's previous
    day; all others have 0. It is recent only if all are.
    """
    recent, kind = F.col("l28"), F.col("delivery_type")
    sums = []
    for suffix, chosen in (("", F.lit(True)), ("_l28", recent)):
        sums += [
            F.count(F.when(chosen, 1)).alias("n" + suffix),
            *[F.sum(F.when(chosen, F.col(c))).alias(c + suffix) for c in AMOUNTS],
            F.count(F.when(chosen & (F.col("tip_amt_usd") == 0), 1)).alias("n_tips" + suffix),
        ]
    days = history.groupBy(*UNIT_KEY, F.to_date("delivery_created_date_time_pt").alias("day")).agg(
        *sums, F.count(F.when(recent & kind.isin(*FAST_DELIVERY_TYPES), 1)).alias("n_fast"),
        F.count(F.when(recent & (kind == "pickup"), 1)).alias("n_pickup"))
    since_last = F.datediff("day", F.lag("day").over(Window.partitionBy(*UNIT_KEY).orderBy("day")))
    return days.withColumn("gap", F.when(F.col("n") > 1, 0).otherwise(since_last)).withColumn(
        "gap_l28", F.when(F.col("n_l28") == F.col("n"), F.col("gap")).when(F.col("n_l28") > 0, 0))


def _summary(suffix: str) -> list[Column]:
    """The seven delivery measures from `delivery_days`, over all deliveries or recent ones."""

    def total(column: str) -> Column:
        return F.sum(column + suffix).cast("decimal(22,2)")

    tip = total("tip_amt_usd")
    return [
        F.min(F.when(F.col("n" + suffix) > 0, days_between("day", "created_at_pt"))).alias("days_since_last_completed_order" + suffix),
        F.sum("n" + suffix).alias("n_deliveries" + suffix),
        F.min("gap" + suffix).alias("min_days_between_reorder" + suffix),
        total("order_delivery_gmv_amt_usd").alias("gmv" + suffix),
        tip.alias("tip" + suffix),
        safe_ratio(tip, total("initial_tip_amt_usd")).alias("avg_change_tip_pct" + suffix),
        F.sum("n_tips" + suffix).alias("n_tips" + suffix),
    ]


def delivery_summaries(history: DataFrame) -> DataFrame:
    """Whole-history and recent measures, one row per unit, from one pass over the history.

    Gaps come from the whole history, so a recent gap may reach back before
    the recent window. Fast and pickup counts are NULL when none qualify.
    """
    return delivery_days(history).groupBy(*UNIT_KEY).agg(
        *_summary(""), *_summary("_l28"),
        F.nullif(F.sum("n_fast"), F.lit(0)).alias("n_fast_delivery_l28"), F.nullif(F.sum("n_pickup"), F.lit(0)).alias("n_pickup_l28"))


DELIVERY_FEATURE_COLUMNS = [
    "user_id", "created_at_pt", "days_since_last_completed_order", "n_deliveries",
    "min_days_between_reorder", "gmv", "tip", "avg_change_tip_pct", "n_tips",
]
RECENT_DELIVERY_FEATURE_COLUMNS = [
    "user_id", "created_at_pt", "days_since_last_completed_order_l28", "n_deliveries_l28",
    "min_days_between_reorder_l28", "gmv_l28", "tip_l28", "avg_change_tip_pct_l28", "n_tips_l28",
    "n_fast_delivery_l28", "n_pickup_l28",
]


def delivery_features(cohort: DataFrame, deliveries: DataFrame, since: str = "2019-01-01") -> DataFrame:
    """Count, recency, least reorder gap, spend, tips and tip change over the completed history."""
    hist = delivery_history(cohort, deliveries, since)
    return delivery_summaries(hist).select(*DELIVERY_FEATURE_COLUMNS)


def recent_delivery_features(cohort: DataFrame, deliveries: DataFrame, since: str = "2019-01-01") -> DataFrame:
    """The same measures over the last 28 days, plus fast and pickup counts; units with recent rows only."""
    hist = delivery_history(cohort, deliveries, since)
    return (
        delivery_summaries(hist)
        .filter(F.col("n_deliveries_l28") > 0)
        .select(*RECENT_DELIVERY_FEATURE_COLUMNS)
    )


def current_deliveries(deliveries: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the change feed to the delivery table; one row per delivery not deleted.

    Base rows: distinct deliveries, and if a delivery_id still has several
    rows the one with the greatest tip wins (NULL lowest). Changes: distinct
    feed rows, in updated_at order (changes to unknown deliveries are ignored); changes sharing an
    updated_at apply updates before deletes, then by state, then tip
    (ascending, NULL first). An update sets each non-NULL field; a delete is
    final, so any delete removes the delivery. The fold over a delivery's
    changes is "last non-NULL value per field in change order", so it runs as
    one grouped aggregation with partial (map-side) aggregation.
    """
    cols = deliveries.columns
    base = (
        deliveries.distinct()
        .groupBy("delivery_id")
        .agg(F.max_by(F.struct(*[c for c in cols if c != "delivery_id"]),
                      F.struct(F.col("tip_amt_usd").isNotNull(), F.col("tip_amt_usd"))).alias("r"))
        .select("delivery_id", "r.*")
    )
    order = F.struct(
        F.col("updated_at"),
        (F.col("op") == F.lit("delete")).cast("int"),
        F.col("delivery_state").isNotNull().cast("int"), F.col("delivery_state"),
        F.col("tip_amt_usd").isNotNull().cast("int"), F.col("tip_amt_usd"),
    )
    changes = updates.select("delivery_id", "op", "delivery_state", "tip_amt_usd", "updated_at").distinct()
    changes = changes.withColumn("_ord", order)
    folded = changes.groupBy("delivery_id").agg(
        F.max((F.col("op") == F.lit("delete")).cast("int")).alias("_deleted"),
        F.max_by("delivery_state", F.when(_is_update_with("delivery_state"), F.col("_ord"))).alias("_state"),
        F.max_by("tip_amt_usd", F.when(_is_update_with("tip_amt_usd"), F.col("_ord"))).alias("_tip"),
    )
    deleted = folded.filter(F.col("_deleted") == 1).select("delivery_id")
    latest = folded.filter(F.col("_deleted") == 0)
    merged = base.join(deleted, "delivery_id", "left_anti").join(latest, "delivery_id", "left")
    return merged.select(
        *[
            F.coalesce(F.col("_state"), F.col("delivery_state")).alias("delivery_state") if c == "delivery_state"
            else F.coalesce(F.col("_tip"), F.col("tip_amt_usd")).alias("tip_amt_usd") if c == "tip_amt_usd"
            else F.col(c)
            for c in cols
        ]
    )


def _is_update_with(field: str):
    return (F.col("op") == F.lit("update")) & F.col(field).isNotNull()
