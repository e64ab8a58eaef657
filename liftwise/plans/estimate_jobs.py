"""Jobs over an exported analysis table (`study_units`): preparation, propensity, weighting,
bootstrap and matching.

Each job takes a SparkSession and the folder holding the tables and returns a
DataFrame. Small per-run results (round histories, grid scores) are built
from what the fits return.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.operators import balance, effects, matching, prepare, propensity, sampling
from liftwise.session import ensure_checkpoint_dir
from liftwise.sources.sinks import default_output_root, materialize, new_run_id, write_results
from liftwise.sources.tables import STUDY_FEATURES, declared_schema, read_table

OUTCOME = "reporting_gtv_l28"
KEY = "unit_id"
TREATMENT = "variant"


def load_study_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimation sample of `study_units`: distinct rows, unique keys, arms 0 and 1."""
    ensure_checkpoint_dir(spark)
    return prepare.study_sample(read_table(spark, data_dir, "study_units"), KEY, TREATMENT)


def study_design(spark: SparkSession, data_dir: str, features: list[str] | None = None) -> DataFrame:
    """Key, treatment, outcome and the feature array of the estimation sample."""
    return prepare.design_matrix(load_study_sample(spark, data_dir), features or STUDY_FEATURES, KEY, TREATMENT,
                                 [OUTCOME])


def run_study_units_validated(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the declared schema, quarantine rejected rows with a reason and report counts per reason."""
    raw = read_table(spark, data_dir, "study_units", check=True)
    kept, bad = prepare.validate_study_units(raw, KEY, TREATMENT)
    root = out_dir or os.path.join(default_output_root(spark), "validated")
    run = new_run_id()
    bad = materialize(bad, os.path.join(root, f"study_units_quarantine_{run}"))
    kept = materialize(kept, os.path.join(root, f"study_units_valid_{run}"))
    counts = kept.agg(F.count(F.lit(1)).alias("n")).select(F.lit("kept").alias("status"), "n").unionByName(
        bad.groupBy(F.col("reason").alias("status")).agg(F.count(F.lit(1)).alias("n"))
    )
    materialize(counts, os.path.join(root, f"study_units_counts_{run}"))
    return kept.select(*[f.name for f in declared_schema("study_units").fields])


def run_arm_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.label_arms(read_table(spark, data_dir, "study_units"), TREATMENT)


def run_normalized_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """(position, original, normalized) for each column of the stored analysis table."""
    df = spark.read.parquet(os.path.join(data_dir, "study_units.parquet"))
    return spark.createDataFrame(prepare.column_name_map(df), "position int, original string, normalized string")


def run_one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    acts = read_table(spark, data_dir, "activations").distinct()
    return prepare.one_hot(acts, ["activation_platform", "attrb_activation_channel"],
                           keep=["user_id", "days_signup_to_activation"])


def run_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return study_design(spark, data_dir).select(KEY, TREATMENT, OUTCOME, "features")


def run_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.holdout_split(load_study_sample(spark, data_dir), KEY).select(KEY, "is_test")


def run_arm_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return effects.arm_outcome_summary(load_study_sample(spark, data_dir), OUTCOME, TREATMENT)


def _split_design(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.holdout_split(study_design(spark, data_dir), KEY).checkpoint()


def fit_study_propensity(design: DataFrame, settings: propensity.BoostSettings = propensity.DEFAULT_SETTINGS,
                         key: str = KEY) -> propensity.PropensityFit:
    """Fit the treatment model on the training side, stopping early on the holdout."""
    return propensity.fit_propensity(design, [(~F.col("is_test"), F.col("is_test"))], settings, key=key, treatment=TREATMENT)[0]


def run_propensity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = fit_study_propensity(_split_design(spark, data_dir))
    return spark.createDataFrame(fit.history, "round int, train_log_loss double, holdout_log_loss double, is_best boolean")


def study_scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, propensity.PropensityFit]:
    design = _split_design(spark, data_dir)
    fit = fit_study_propensity(design)
    scored = propensity.score_propensity(fit.model, design).checkpoint()
    return scored, fit


def run_propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, _ = study_scores(spark, data_dir)
    return scored.select(KEY, TREATMENT, "predicted_propensity")


def run_propensity_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    design = _split_design(spark, data_dir).filter(~F.col("is_test"))
    rows = propensity.tune_propensity(design, key=KEY)
    return spark.createDataFrame(
        [(r["n_rounds"], r["row_sample"], r["col_sample"], r["max_depth"], r["learning_rate"], r["mean_auc"],
          r["is_chosen"]) for r in rows],
        "n_rounds int, row_sample double, col_sample double, max_depth int, learning_rate double, "
        "mean_auc double, is_chosen boolean",
    )


def _ipw_with_naive(scored: DataFrame) -> DataFrame:
    att = effects.ipw_att(scored, [OUTCOME], TREATMENT, "predicted_propensity")
    naive = effects.arm_outcome_summary(scored, OUTCOME, TREATMENT).select("naive_difference")
    return att.crossJoin(naive).select("outcome", "n_treated", "n_control", "naive_difference", "att")


def run_ipw_att_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, _ = study_scores(spark, data_dir)
    return _ipw_with_naive(scored)


def run_bootstrap_multiplicities(spark: SparkSession, data_dir: str, n_replicates: int = 5,
                                 seed: str = "boot") -> DataFrame:
    return sampling.bootstrap_multiplicities(load_study_sample(spark, data_dir), KEY, n_replicates, seed)


def run_out_of_bag_units(spark: SparkSession, data_dir: str, n_replicates: int = 5, seed: str = "boot") -> DataFrame:
    return sampling.out_of_bag(run_bootstrap_multiplicities(spark, data_dir, n_replicates, seed), KEY)


def bootstrap_replicates(design: DataFrame, n_replicates: int = 5, seed: str = "boot",
                         settings: propensity.BoostSettings = propensity.DEFAULT_SETTINGS,
                         outcomes: tuple[str, ...] = (OUTCOME,), key: str = KEY) -> DataFrame:
    """Per replicate: refit on drawn units weighted by draw count, stop early on its out-of-bag units,
    score every unit and recompute the pooled mean and ATT with units weighted by draw count.

    Replicates are weights on the one design table: their models grow in the same
    scan, and all their estimates come from one aggregation.
    """
    draws = [sampling.draw_count(r, key, seed) for r in range(1, n_replicates + 1)]
    fits = propensity.fit_propensity(design, [(k, k == 0) for k in draws], settings, key=key, treatment=TREATMENT)
    scored = design.withColumn("_scores", propensity.predicted([fit.model for fit in fits]))
    sums = []
    for i, draw in enumerate(draws):
        e, treated = F.col("_scores")[i], F.col(TREATMENT) == 1
        weight = draw * F.when(treated, F.lit(1.0)).otherwise(e / (1 - e))
        for outcome in outcomes:
            y = F.col(outcome).cast("double")
            parts = [F.when(y.isNotNull() & arm, weight * x) for arm in (treated, ~treated) for x in (y, F.lit(1.0))]
            sums.append(F.array(*[F.sum(part) for part in parts]))
    rows = []
    for place, (ty, t, cy, c) in enumerate(scored.agg(F.array(*sums).alias("sums")).first()["sums"]):
        i, outcome = place // len(outcomes), outcomes[place % len(outcomes)]
        known = None not in (ty, t, cy, c) and t and c
        rows.append((i + 1, outcome, fits[i].best_round, (ty + cy) / (t + c) if known else None, ty / t - cy / c if known else None))
    return design.sparkSession.createDataFrame(rows, "replicate int, outcome string, n_rounds int, pooled_mean double, att double")


def run_bootstrap_ipw_replicates(spark: SparkSession, data_dir: str, n_replicates: int = 5) -> DataFrame:
    return bootstrap_replicates(study_design(spark, data_dir).checkpoint(), n_replicates)


def balanced_study_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.balanced_scores(study_design(spark, data_dir), KEY, TREATMENT).checkpoint()


def run_balanced_propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return balanced_study_scores(spark, data_dir)


def run_covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, how far the arms differ before adjustment, after weighting and after matching."""
    scored, _ = study_scores(spark, data_dir)
    scores = matching.balanced_scores(scored, KEY, TREATMENT).select(KEY, "balanced_score")
    pairs = matching.caliper_match(scored.select(KEY, TREATMENT).join(scores, KEY).checkpoint(), "balanced_score", KEY, TREATMENT)
    uses = pairs.select(F.explode(F.array("treated_id", "control_id")).alias(KEY)).groupBy(KEY).agg(F.count(F.lit(1)).alias("n_pairs"))
    units = effects.att_weights(scored, TREATMENT, "predicted_propensity").join(uses, KEY, "left").fillna(0, ["n_pairs"])
    return balance.covariate_balance(units, STUDY_FEATURES)


def run_ipw_study_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      project: str = "study_", n_replicates: int = 5) -> DataFrame:
    """Weighting study end to end; writes the score, bootstrap and matched tables of this run.

    The input's declared columns and types are checked before any row is
    read; rows with a treatment other than 0/1, and keys on several distinct
    rows, are rejected from the sample. Tables are named by project and run
    time, so no run overwrites another.
    """
    raw = read_table(spark, data_dir, "study_units", check=True)
    sample = prepare.study_sample(raw, KEY, TREATMENT)
    design = prepare.holdout_split(
        prepare.design_matrix(sample, STUDY_FEATURES, KEY, TREATMENT, [OUTCOME]), KEY
    ).checkpoint()

    def matching_units():
        bal = matching.balanced_scores(design, KEY, TREATMENT)
        return design.select(KEY, TREATMENT, OUTCOME).join(bal.select(KEY, "balanced_score"), KEY).checkpoint()

    # The main fit, the bootstrap refits and the matching scores only share the design table,
    # so their jobs are submitted together.
    with ThreadPoolExecutor(max_workers=3) as pool:
        fit_job = pool.submit(fit_study_propensity, design)
        boot_job = pool.submit(bootstrap_replicates, design, n_replicates)
        units_job = pool.submit(matching_units)
        fit, boot, units = fit_job.result(), boot_job.result(), units_job.result()
    scored = effects.att_weights(propensity.score_propensity(fit.model, design), TREATMENT,
                                 "predicted_propensity").checkpoint()
    att = _ipw_with_naive(scored)
    pooled = effects.pooled_weighted_mean(scored, [OUTCOME], "att_weight")
    pairs = matching.caliper_match(units, "balanced_score", KEY, TREATMENT)
    matched = matching.matched_cohort(units, pairs, KEY, TREATMENT, "balanced_score", [OUTCOME])
    root = out_dir or os.path.join(default_output_root(spark), "results")
    run = new_run_id()
    write_results(
        {
            "propensity_scores": scored.select(KEY, TREATMENT, OUTCOME, "predicted_propensity", "att_weight"),
            "bootstrap_replicates": boot,
            "matched": matched,
        },
        root, project, run,
    )
    se = boot.agg(F.stddev_samp("att").alias("att_std_err"))
    n_matched = pairs.agg(F.count_distinct("treated_id").alias("n_matched_treated"))
    return (
        att.join(pooled.select("outcome", "pooled_mean"), "outcome")
        .crossJoin(se).crossJoin(n_matched)
        .select("outcome", "n_treated", "n_control", "pooled_mean", "att", "att_std_err", "n_matched_treated")
    )
