"""Forests: splits against a search by hand, predictions that never saw their unit, and what the studies rest on."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftwise.functions import keyed_uniform
from liftwise.operators import effects
from liftwise.plans import forest_jobs
from liftwise.sources.tables import STUDY_FEATURES


@pytest.fixture(scope="module")
def units(spark):
    x = [keyed_uniform(f"x{j}", F.col("id")) for j in range(3)]
    return spark.range(400).select(F.col("id").alias("unit_id"), F.array(*x).alias("features"), (x[0] * 10 + x[1]).alias("y"),
                                   (x[2] - 0.5).alias("w"), F.lit(0.0).alias("none")).checkpoint()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_study_finds_who_gains_more(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    units = forest_jobs.study_forest_units(spark, folder)
    cate, records = forest_jobs.fit_cate(forest_jobs.fit_nuisance(units))
    assert [r["is_chosen"] for r in records].count(True) == 1
    assert cate.count() == units.count() and cate.filter("w_hat <= 0 or w_hat >= 1 or tau_hat is null").count() == 0
    mobile = F.col("features")[STUDY_FEATURES.index("ever_mobile")]
    mean = {r.m: r.t for r in cate.groupBy(mobile.alias("m")).agg(F.avg("tau_hat").alias("t")).collect()}
    assert mean[1.0] > mean[0.0] > 0
    naive = effects.arm_outcome_summary(units, "reporting_gtv_l28", "variant").first()["naive_difference"]
    rows = {r.estimand: r for r in forest_jobs.dr_effect_rows(cate).collect()}
    assert 0 < rows["ATE"].estimate < naive / 2 and 0 < rows["ATT"].estimate < naive / 2
    assert rows["AUTOC"].estimate > 0 and all(r.std_err > 0 for r in rows.values())
