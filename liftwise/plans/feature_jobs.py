"""Jobs that build features from the raw tables in a data folder.

Each job takes a SparkSession and the folder holding the source tables
(`<name>.parquet`) and returns a DataFrame. Jobs that the study writes as
stage tables take an optional output folder and return the stored rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from liftwise.operators import analysis, cohort, deliveries, snapshots, visits
from liftwise.sources.sinks import default_output_root, materialize, new_run_id, publish_version
from liftwise.sources.tables import read_table

REPORT_DATE = "2025-07-27"


def _cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.distinct_cohort(read_table(spark, data_dir, "exposures"))


def _stage(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Write a stage table into this run's folder and read it back."""
    root = out_dir or os.path.join(default_output_root(spark), "stages")
    return materialize(df, os.path.join(root, f"{name}_{new_run_id()}"))


def run_exposures_validated(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated cohort; invalid rows are written to a quarantine table with their reason."""
    valid, bad = cohort.validate_exposures(read_table(spark, data_dir, "exposures"))
    root = out_dir or os.path.join(default_output_root(spark), "validated")
    run = new_run_id()
    materialize(bad, os.path.join(root, f"exposures_quarantine_{run}"))
    return materialize(valid, os.path.join(root, f"exposures_valid_{run}"))


def run_visits_deduplicated(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    kept, bad = visits.deduplicate_visits(read_table(spark, data_dir, "visits"))
    root = out_dir or os.path.join(default_output_root(spark), "validated")
    run = new_run_id()
    materialize(bad, os.path.join(root, f"visits_quarantine_{run}"))
    return materialize(kept, os.path.join(root, f"visits_clean_{run}"))


def run_deliveries_current_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the change feed into the delivery table and publish it as the table's new version."""
    merged = deliveries.current_deliveries(
        read_table(spark, data_dir, "deliveries"), read_table(spark, data_dir, "delivery_updates")
    )
    root = out_dir or os.path.join(default_output_root(spark), "deliveries_current")
    return spark.read.parquet(publish_version(merged, root))


def run_growth_metrics_parsed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    parsed, bad = snapshots.parse_growth_metrics(read_table(spark, data_dir, "growth_daily"))
    root = out_dir or os.path.join(default_output_root(spark), "validated")
    materialize(bad, os.path.join(root, f"growth_quarantine_{new_run_id()}"))
    return parsed


def run_activation_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.collapse_activation(read_table(spark, data_dir, "activations"))


def run_subscription_starts_local(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.subscription_starts_local(read_table(spark, data_dir, "subscriptions"))


def run_snapshot_cohort_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.snapshot_cohort_span(
        read_table(spark, data_dir, "growth_daily"), read_table(spark, data_dir, "exposures")
    )


def run_cohort_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.cohort_bounds(read_table(spark, data_dir, "exposures"))


def run_prior_day_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = cohort.prior_day_snapshot(_cohort(spark, data_dir), read_table(spark, data_dir, "growth_daily"))
    return snap.select(*cohort.PRIOR_DAY_COLUMNS)


def run_base_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    df = analysis.base_features(
        _cohort(spark, data_dir), read_table(spark, data_dir, "growth_daily"),
        read_table(spark, data_dir, "activations"),
    )
    return _stage(spark, df, "base_features", out_dir)


def run_subscription_flags(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    units = _cohort(spark, data_dir).select("user_id", "created_at_pt").distinct()
    df = snapshots.subscription_flags(units, read_table(spark, data_dir, "subscriptions"))
    return _stage(spark, df, "subscription_flags", out_dir)


def run_visit_lookback_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.visit_lookback_rows(_cohort(spark, data_dir), read_table(spark, data_dir, "visits"))


def run_visit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.visit_features(_cohort(spark, data_dir), read_table(spark, data_dir, "visits"))


def run_recent_visit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.recent_visit_features(_cohort(spark, data_dir), read_table(spark, data_dir, "visits"))


def run_completed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.completed_deliveries(read_table(spark, data_dir, "deliveries"))


def run_delivery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.delivery_history(_cohort(spark, data_dir), read_table(spark, data_dir, "deliveries"))


def run_reorder_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = deliveries.delivery_history(_cohort(spark, data_dir), read_table(spark, data_dir, "deliveries"))
    return deliveries.with_reorder_gaps(hist).select(
        "user_id", "created_at_pt", "delivery_id", "delivery_created_date_time_pt", "days_between_reorder"
    )


def run_delivery_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.delivery_features(_cohort(spark, data_dir), read_table(spark, data_dir, "deliveries"))


def run_recent_delivery_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.recent_delivery_features(_cohort(spark, data_dir), read_table(spark, data_dir, "deliveries"))


def run_shopping_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    df = analysis.shopping_features(
        _cohort(spark, data_dir), read_table(spark, data_dir, "visits"), read_table(spark, data_dir, "deliveries")
    )
    return _stage(spark, df, "shopping", out_dir)


def run_basket_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    df = analysis.basket_features(_cohort(spark, data_dir), read_table(spark, data_dir, "basket_attributes"))
    return _stage(spark, df, "basket", out_dir)


def run_attach_outcomes(spark: SparkSession, data_dir: str, report_date: str = REPORT_DATE) -> DataFrame:
    """Each distinct exposure with the user's spend and activity on the report date."""
    exposures = read_table(spark, data_dir, "exposures").distinct()
    joined = analysis.attach_outcomes(exposures, read_table(spark, data_dir, "growth_daily"), report_date)
    return joined.select(*exposures.columns, "reporting_is_mao", "reporting_gtv_l28")


def run_analysis_table(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       report_date: str = REPORT_DATE) -> DataFrame:
    """The 83-column analysis table built from the seven raw tables, stored as a stage table."""
    t = {n: read_table(spark, data_dir, n) for n in (
        "exposures", "growth_daily", "activations", "subscriptions", "visits", "deliveries", "basket_attributes")}
    df = analysis.analysis_table(
        t["exposures"], t["growth_daily"], t["activations"], t["subscriptions"], t["visits"],
        t["deliveries"], t["basket_attributes"], report_date=report_date,
    )
    return _stage(spark, df, "analysis_table", out_dir)
