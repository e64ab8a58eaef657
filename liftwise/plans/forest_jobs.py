"""Jobs of the forest study: nuisance forests, causal forest and doubly robust effects.

The study reads an exported analysis table whose first column is the key,
columns 2 to 27 the features, and the outcome and treatment named columns.
Units need a known outcome and a 0/1 treatment.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftwise.operators import effects, forest, prepare
from liftwise.session import ensure_checkpoint_dir
from liftwise.sources.sinks import default_output_root, materialize, new_run_id, write_results
from liftwise.sources.tables import STUDY_FEATURES, read_checked_csv, read_csv, read_table

OUTCOME = "reporting_gtv_l28"
KEY = "unit_id"
TREATMENT = "variant"


# The columns of an analysis table that this library exports as CSV.
EXPORT = "unit_key string, " + ", ".join(f"{name} double" for name in [*STUDY_FEATURES, OUTCOME]) + f", {TREATMENT} int"


class BrokenExport(ValueError):
    """An exported table has lines that don't fit its columns."""


def has_export_header(spark: SparkSession, path: str) -> bool:
    return spark.read.option("header", True).csv(path).columns == StructType.fromDDL(EXPORT).names


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """An exported CSV table with the types it was written with; fails if a line is broken, so that no unit is lost unseen."""
    rows, broken = read_checked_csv(spark, path, EXPORT)
    lines = [r.line for r in broken.limit(3).collect()]
    if lines:
        raise BrokenExport(f"{path} has lines that don't fit its columns, such as {lines}")
    return rows


def load_analysis_export(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Read an exported analysis table (CSV with a header, or Parquet); features are columns 2 to 27.

    The key is column 1, whatever its name; it is called `unit_id` from here on.
    """
    df = (read_export if has_export_header(spark, path) else read_csv)(spark, path) if path.endswith(".csv") else spark.read.parquet(path)
    return df.withColumnRenamed(df.columns[0], KEY), df.columns[1:27]


def _share(column: str) -> Column:
    """`column` held between 0 and 1; NULL stays NULL, for a unit without a prediction."""
    x = F.col(column)
    return F.when(x < 0, 0.0).when(x > 1, 1.0).otherwise(x)


def forest_units(df: DataFrame, features: list[str], key: str = KEY) -> DataFrame:
    """Units fit for the forests: unique keys, 0/1 treatment, known outcome; features as an array."""
    sample = prepare.complete_outcomes(prepare.study_sample(df, key, TREATMENT), OUTCOME)
    return prepare.design_matrix(sample, features, key, TREATMENT, [OUTCOME])


def study_forest_units(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return forest_units(read_table(spark, data_dir, "study_units"), STUDY_FEATURES).checkpoint()


@dataclass
class Nuisance:
    units: DataFrame  # key, treatment, outcome, features, w_hat, y_hat
    w_forest: forest.HonestForest
    y_forest: forest.HonestForest
    tuning: list[dict]


def _tuned_regression(units: DataFrame, label: str, key: str, name: str) -> tuple[forest.HonestForest, list[dict]]:
    """A forest with the best of the candidate settings. Spend follows past spend in proportion, so its trees take out a trend."""
    trend = name == "outcome"

    def score(settings):
        f = forest.fit_regression_forest(units, label, key, settings=settings, trend=trend)
        return forest.oob_error(units, forest.predict_oob(f, units, key), label, key)

    chosen, records = forest.tune_forest(score, forest.tuning_candidates(units.count()))
    for r in records:
        r["forest"] = name
    return forest.fit_regression_forest(units, label, key, settings=chosen, trend=trend), records


def fit_nuisance(units: DataFrame, key: str = KEY) -> Nuisance:
    """Tuned out-of-bag treatment and outcome forests (the outcome forest ignores treatment)."""
    # The two forests do not depend on each other, so they are tuned and fitted concurrently.
    with ThreadPoolExecutor(max_workers=2) as pool:
        w_job = pool.submit(_tuned_regression, units, TREATMENT, key, "propensity")
        y_job = pool.submit(_tuned_regression, units, OUTCOME, key, "outcome")
        (fw, tw), (fy, ty) = w_job.result(), y_job.result()
    w_hat = forest.predict_oob(fw, units, key, out="w_hat")
    y_hat = forest.predict_oob(fy, units, key, out="y_hat")
    scored = units.join(w_hat, key).join(y_hat, key).withColumn("w_hat", _share("w_hat")).checkpoint()
    return Nuisance(scored, fw, fy, tw + ty)


def fit_cate(nuis: Nuisance, key: str = KEY, clip: float = 0.01) -> tuple[DataFrame, list[dict]]:
    """Tuned honest causal forest on the residuals; adds out-of-bag `tau_hat`.

    Scores are kept away from 0 and 1 by `clip` in the residual weights only.
    """
    units = nuis.units.withColumn("_e", F.least(F.greatest(F.col("w_hat"), F.lit(clip)), F.lit(1 - clip)))

    def score(settings):
        f = forest.fit_causal_forest(units, OUTCOME, TREATMENT, "_e", "y_hat", key, settings=settings)
        return forest.r_loss(units, forest.predict_oob(f, units, key), OUTCOME, TREATMENT, "_e", "y_hat", key)

    # Effects are faint beside the outcome's noise, so candidates need more trees to tell them apart.
    chosen, records = forest.tune_forest(score, forest.tuning_candidates(units.count()), tune_trees=200)
    for r in records:
        r["forest"] = "effect"
    cf = forest.fit_causal_forest(units, OUTCOME, TREATMENT, "_e", "y_hat", key, settings=chosen)
    tau = forest.predict_oob(cf, units, key, out="tau_hat")
    out = nuis.units.join(tau, key).checkpoint()
    return out, records


def _rows_from(records: list[dict], spark: SparkSession) -> DataFrame:
    rows, seen = [], {}
    for r in records:
        seen[r["forest"]] = seen.get(r["forest"], 0) + 1
        rows.append((r["forest"], seen[r["forest"]], r["sample_share"], r["features_per_split"], r["min_leaf"], r["honesty_share"], r["balance"],
                     float(r["oob_error"]), r["is_chosen"]))
    return spark.createDataFrame(rows, "forest string, candidate int, sample_share double, features_per_split int, min_leaf_size int, "
                                       "honesty_share double, balance double, oob_error double, is_chosen boolean")


def run_forest_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    units = study_forest_units(spark, data_dir)
    fw, _ = _tuned_regression(units, TREATMENT, KEY, "propensity")
    w_hat = forest.predict_oob(fw, units, KEY, out="w_hat")
    return units.select(KEY, TREATMENT).join(w_hat, KEY).select(KEY, TREATMENT, _share("w_hat").alias("w_hat"))


def run_forest_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    units = study_forest_units(spark, data_dir)
    fy, _ = _tuned_regression(units, OUTCOME, KEY, "outcome")
    y_hat = forest.predict_oob(fy, units, KEY, out="y_hat")
    return units.select(KEY, OUTCOME).join(y_hat, KEY)


def run_forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-bag error of every candidate setting of the three forests, with the chosen one marked."""
    units = study_forest_units(spark, data_dir)
    nuis = fit_nuisance(units)
    _, causal = fit_cate(nuis)
    return _rows_from(nuis.tuning + causal, spark)


def outcome_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    units = study_forest_units(spark, data_dir)
    fy, _ = _tuned_regression(units, OUTCOME, KEY, "outcome")
    return forest.split_counts(fy, STUDY_FEATURES, max_depth=4)


def run_split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return forest.split_importance(outcome_split_counts(spark, data_dir), STUDY_FEATURES).orderBy(
        F.col("importance").desc()
    )


def run_importance_selected_features(spark: SparkSession, data_dir: str, ratio: float = 0.2) -> DataFrame:
    imp = materialize(run_split_importance(spark, data_dir),
                      os.path.join(default_output_root(spark), "stages", f"importance_{new_run_id()}"))
    return forest.select_features(imp, ratio)


def run_causal_forest_cate(spark: SparkSession, data_dir: str) -> DataFrame:
    units = study_forest_units(spark, data_dir)
    cate, _ = fit_cate(fit_nuisance(units))
    return cate.select(KEY, TREATMENT, "w_hat", "y_hat", "tau_hat")


def dr_effect_rows(cate: DataFrame, key: str = KEY) -> DataFrame:
    """ATT, ATE and AUTOC rows with labels from per-unit w_hat, y_hat and tau_hat."""
    args = dict(outcome=OUTCOME, treatment=TREATMENT, e="w_hat", m="y_hat", tau="tau_hat")
    att = effects.dr_att(cate, **args).select(F.lit("ATT").alias("estimand"), "estimate", "std_err")
    ate = effects.dr_ate(cate, **args).select(F.lit("ATE").alias("estimand"), "estimate", "std_err")
    auc = effects.autoc(cate, priority="tau_hat", key=key, **args).select(
        F.lit("AUTOC").alias("estimand"), F.col("autoc").alias("estimate"), "std_err"
    )
    rows = att.unionByName(ate).unionByName(auc)
    return rows.withColumn(
        "label",
        F.concat(F.col("estimand"), F.lit(": "), effects.plain_number(F.col("estimate")), F.lit(" +/ "),
                 effects.plain_number(F.lit(1.96) * F.col("std_err"))),
    )


def run_autoc_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    units = study_forest_units(spark, data_dir)
    cate, _ = fit_cate(fit_nuisance(units))
    a = effects.autoc(cate, priority="tau_hat", outcome=OUTCOME, treatment=TREATMENT, e="w_hat", m="y_hat",
                      tau="tau_hat", key=KEY)
    return a.select("n", "autoc", "std_err", (F.col("autoc") - 1.96 * F.col("std_err")).alias("lower"),
                    (F.col("autoc") + 1.96 * F.col("std_err")).alias("upper"))


def run_forest_study(spark: SparkSession, table_path: str, out_dir: str | None = None,
                     project: str = "forest_study_") -> DataFrame:
    """The forest study on an exported analysis table (CSV or Parquet).

    Writes per-unit w_hat, y_hat and tau_hat, the targeting curve and the
    effect histogram of this run, plus the counts of dropped units, and
    returns the ATT, ATE and AUTOC rows.
    """
    ensure_checkpoint_dir(spark)
    df, features = load_analysis_export(spark, table_path)
    n_in = df.select(KEY).distinct().count()
    units = forest_units(df, features).checkpoint()
    n_used = units.count()
    nuis = fit_nuisance(units)
    cate, _ = fit_cate(nuis)
    args = dict(outcome=OUTCOME, treatment=TREATMENT, e="w_hat", m="y_hat", tau="tau_hat")
    toc = effects.toc_curve(cate, priority="tau_hat", **args)
    hist = effects.cate_histogram(cate, "tau_hat")
    dropped = spark.createDataFrame([(n_in, n_used, n_in - n_used)], "n_keys bigint, n_used bigint, n_dropped bigint")
    root = out_dir or os.path.join(default_output_root(spark), "results")
    write_results(
        {"unit_effects": cate.select(KEY, TREATMENT, OUTCOME, "w_hat", "y_hat", "tau_hat"),
         "toc_curve": toc, "cate_histogram": hist, "dropped_units": dropped},
        root, project, new_run_id(),
    )
    return dr_effect_rows(cate)


def run_dr_forest_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_forest_study(spark, os.path.join(data_dir, "study_units.parquet"))

