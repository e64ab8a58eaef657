"""Studies that start from the raw tables rather than an exported analysis table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.operators import analysis, cohort, deliveries, effects, prepare, propensity
from liftwise.plans import estimate_jobs, forest_jobs
from liftwise.plans.feature_jobs import REPORT_DATE, run_analysis_table
from liftwise.session import ensure_checkpoint_dir
from liftwise.sources.sinks import default_output_root, new_run_id, write_results
from liftwise.sources.tables import BASKET_SUFFIX, STUDY_FEATURES, read_table

OUTCOME = "reporting_gtv_l28"

# The 25 default propensity features of the analysis table.
DEFAULT_FEATURES = [
    "is_wao", "gtv_l28", "gtv_l91", "gtv_lifetime", "deliveries_l28", "deliveries_lifetime",
    "visits_l28", "visits_l91", "visits_lifetime", "signup_days", "activation_days",
    "days_signup_to_activation", "activation_region_name", "tot_visit_time", "n_platforms_visited_l28",
    "tip", "avg_change_tip_pct", "days_since_last_completed_order", "min_days_between_reorder",
    "min_days_between_reorder_l28", "past_trial",
    "total_spend" + BASKET_SUFFIX, "total_items" + BASKET_SUFFIX,
    "avg_initial_charge_amt_usd" + BASKET_SUFFIX, "days_since_last_order" + BASKET_SUFFIX,
]

DELIVERY_MEASURES = [
    "days_since_last_completed_order", "n_deliveries", "min_days_between_reorder", "gmv", "tip",
    "avg_change_tip_pct", "n_tips",
]


def unit_key_column() -> F.Column:
    """One text key per exposure unit (user_id, created_at_pt), for keyed draws and joins."""
    return F.concat_ws("|", F.col("user_id").cast("string"), F.col("created_at_pt").cast("string"))


def first_look_units(spark: SparkSession, data_dir: str, report_date: str = REPORT_DATE) -> DataFrame:
    """Validated units with their delivery measures (0 when absent) and the report-date outcome.

    A user with several distinct report-date snapshots gets the mean of their
    distinct spend values, so each unit keeps one row.
    """
    units, _ = cohort.validate_exposures(read_table(spark, data_dir, "exposures"))
    units = units.select(*cohort.COHORT_COLUMNS)
    feats = deliveries.delivery_features(units, read_table(spark, data_dir, "deliveries"))
    out = analysis.outcome_snapshot(read_table(spark, data_dir, "growth_daily"), report_date)
    out = out.select("user_id", OUTCOME).distinct().groupBy("user_id").agg(F.avg(OUTCOME).alias(OUTCOME))
    joined = units.join(feats, cohort.UNIT_KEY, "left").join(out, "user_id", "left")
    return joined.select(
        unit_key_column().alias("unit"), "variant",
        F.coalesce(F.col(OUTCOME), F.lit(0.0)).alias(OUTCOME),
        prepare.feature_array(DELIVERY_MEASURES).alias("features"),
    )


def run_incremental_spend_first_look(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arm sizes, naive difference and IPW ATT of 28-day spend from the raw tables."""
    ensure_checkpoint_dir(spark)
    design = prepare.holdout_split(first_look_units(spark, data_dir), "unit").checkpoint()
    fit = estimate_jobs.fit_study_propensity(design, key="unit")
    scored = propensity.score_propensity(fit.model, design)
    att = effects.ipw_att(scored, [OUTCOME], "variant", "predicted_propensity")
    naive = effects.arm_outcome_summary(scored, OUTCOME, "variant").select("naive_difference")
    return att.crossJoin(naive).select("outcome", "n_treated", "n_control", "naive_difference", "att")


def analysis_units(table: DataFrame, features: list[str] | None = None, outcomes: tuple[str, ...] = (OUTCOME,)) -> DataFrame:
    """Rows of the analysis table whose unit key is on one row and whose arm is 0 or 1, as a design matrix.

    A key on several rows is dropped even if the rows are equal.
    """
    keyed = table.withColumn("unit", unit_key_column()).drop("user_id", "created_at_pt")
    single = keyed.groupBy("unit").agg(F.count(F.lit(1)).alias("n")).filter("n = 1")
    sample = prepare.study_sample(keyed.join(single, "unit", "left_semi"), "unit", "variant")
    return prepare.design_matrix(sample, features or DEFAULT_FEATURES, "unit", "variant", list(outcomes))


def run_dr_effects_on_analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doubly robust ATT, ATE and AUTOC of exposure on 28-day spend, from the raw tables."""
    ensure_checkpoint_dir(spark)
    units = analysis_units(run_analysis_table(spark, data_dir)).checkpoint()
    nuis = forest_jobs.fit_nuisance(units, key="unit")
    cate, _ = forest_jobs.fit_cate(nuis, key="unit")
    return forest_jobs.dr_effect_rows(cate, key="unit")


def weighted_effects(design: DataFrame, outcomes: tuple[str, ...], n_replicates: int = 5, out_dir: str | None = None,
                     project: str = "exposure_study_") -> DataFrame:
    """Per outcome, the effect on the treated by weighting, beside the naive difference, with its bootstrap interval.

    `design` has one row per `unit` with its `variant`, `features` and outcomes as
    doubles; an outcome's missing values are left out of its row alone. Writes the
    score table and the replicates.
    """
    split = prepare.holdout_split(design, "unit").checkpoint()
    fit = estimate_jobs.fit_study_propensity(split, key="unit")
    scored = effects.att_weights(propensity.score_propensity(fit.model, split), "variant", "predicted_propensity").checkpoint()
    replicates = estimate_jobs.bootstrap_replicates(split, n_replicates, outcomes=outcomes, key="unit")
    root = out_dir or os.path.join(default_output_root(design.sparkSession), "results")
    write_results({"scores": scored.select("unit", "variant", *outcomes, "predicted_propensity", "att_weight"), "replicates": replicates},
                  root, project, new_run_id())
    naive = None
    for outcome in outcomes:
        row = effects.arm_outcome_summary(scored.filter(F.col(outcome).isNotNull()), outcome, "variant")
        row = row.select(F.lit(outcome).alias("outcome"), "naive_difference")
        naive = row if naive is None else naive.unionByName(row)
    spread = replicates.groupBy("outcome").agg(F.stddev_samp("att").alias("att_std_err"), F.percentile("att", 0.025).alias("lower"),
                                               F.percentile("att", 0.975).alias("upper"))
    att = effects.ipw_att(scored, list(outcomes), "variant", "predicted_propensity")
    pooled = effects.pooled_weighted_mean(scored, list(outcomes), "att_weight").select("outcome", "pooled_mean")
    return att.join(naive, "outcome").join(pooled, "outcome").join(spread, "outcome").select(
        "outcome", "n_treated", "n_control", "naive_difference", "pooled_mean", "att", "att_std_err", "lower", "upper")


def run_ipw_effects_on_analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """What exposure changed in 28-day spend and in monthly activity, from the raw tables."""
    ensure_checkpoint_dir(spark)
    table = run_analysis_table(spark, data_dir).withColumn("reporting_is_mao", F.col("reporting_is_mao").cast("double"))
    return weighted_effects(analysis_units(table, outcomes=(OUTCOME, "reporting_is_mao")), (OUTCOME, "reporting_is_mao"))


def export_units(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """An analysis table's units as (rows to export, dropped units with `n_rows` and `reason`).

    Exported rows have the columns of `forest_jobs.EXPORT`: numbers as doubles,
    true as 1, false as 0, and missing values as they are. A unit goes if it is on
    several rows, equal or not, if its arm isn't 0 or 1, or if its user or time is missing.
    """
    key = F.concat("user_id", F.lit("_"), F.date_format("created_at_pt", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")).alias("unit_key")
    values = [F.col(name).cast("double").alias(name) for name in [*STUDY_FEATURES, OUTCOME]]
    units = table.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"), F.first(F.struct(*values, F.col("variant").cast("int").alias("variant"))).alias("row"))
    reason = F.when(F.col("unit_key").isNull(), "no user or time").when(F.col("n_rows") > 1, "unit on several rows").when(
        ~F.coalesce(F.col("row.variant").isin(0, 1), F.lit(False)), "treatment not 0/1")
    units = units.withColumn("reason", reason).checkpoint()
    return units.filter("reason is null").select("unit_key", "row.*"), units.filter("reason is not null").select("unit_key", "n_rows", "reason")


def run_forest_study_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the analysis table as CSV, where the forest study can start, and load it back.

    The dropped units are stored beside it, with the reason.
    """
    ensure_checkpoint_dir(spark)
    rows, dropped = export_units(run_analysis_table(spark, data_dir))
    root, run = out_dir or os.path.join(default_output_root(spark), "exports"), new_run_id()
    write_results({"dropped_units": dropped}, root, "forest_study_", run)
    path = os.path.join(root, f"forest_study_units_{run}.csv")
    rows.write.option("header", True).csv(path)
    return forest_jobs.read_export(spark, path)
