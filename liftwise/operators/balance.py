"""How alike the arms of a study are, feature by feature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def covariate_balance(df: DataFrame, names: list[str], weight: str = "att_weight", pairs: str = "n_pairs",
                      treatment: str = "variant", features: str = "features") -> DataFrame:
    """Per feature, the means of both arms and their standardised difference: as they are, weighted, and matched.

    `weight` weighs the controls; `pairs` says in how many matched pairs a unit is.
    All three differences are divided by the same spread, that of the arms as they
    are; without one, or without pairs, they are NULL.
    """
    rows = df.select(treatment, weight, pairs, F.posexplode(features).alias("at", "x"))
    treated, x = F.col(treatment) == 1, F.col("x")

    def mean(arm: Column, by: Column) -> Column:
        return F.try_divide(F.sum(F.when(arm, by * x)), F.sum(F.when(arm, by)))

    sums = rows.groupBy("at").agg(
        F.avg(F.when(treated, x)).alias("mean_treated"), F.avg(F.when(~treated, x)).alias("mean_control"),
        F.sqrt((F.var_samp(F.when(treated, x)) + F.var_samp(F.when(~treated, x))) / 2).alias("spread"),
        mean(~treated, F.col(weight)).alias("weighted"), mean(treated, F.col(pairs)).alias("pair_treated"), mean(~treated, F.col(pairs)).alias("pair_control"))
    spread = F.when(F.col("spread") > 0, F.col("spread"))
    return sums.select(
        F.element_at(F.array(*map(F.lit, names)), F.col("at") + 1).alias("feature"), "mean_treated", "mean_control",
        ((F.col("mean_treated") - F.col("mean_control")) / spread).alias("smd_raw"),
        ((F.col("mean_treated") - F.col("weighted")) / spread).alias("smd_weighted"),
        ((F.col("pair_treated") - F.col("pair_control")) / spread).alias("smd_matched"))
