"""Balance of the arms and weighted effects from raw tables: worked cases, and what holds for a sound study."""

import pytest
from pyspark.sql import functions as F

from liftwise.operators import analysis, balance
from liftwise.plans import estimate_jobs, feature_jobs, study_jobs


def test_balance_by_hand(spark):
    rows = [(1, 1.0, 1, [4.0, 7.0]), (1, 1.0, 0, [8.0, 7.0]), (0, 3.0, 1, [2.0, 7.0]), (0, 1.0, 0, [6.0, 7.0])]
    found = balance.covariate_balance(spark.createDataFrame(rows, "variant int, att_weight double, n_pairs long, features array<double>"), ["a", "b"])
    by = {r.feature: tuple(r)[1:] for r in found.collect()}
    spread = 8**0.5
    assert by["a"] == pytest.approx((6.0, 4.0, 2 / spread, 3 / spread, 2 / spread))
    assert by["b"] == (7.0, 7.0, None, None, None)


def test_weighting_brings_the_arms_together(spark, sf001):
    row = estimate_jobs.run_covariate_balance(spark, sf001).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("smd_raw")).alias("raw"), F.avg(F.abs("smd_weighted")).alias("weighted")).first()
    assert row.n == 26 and row.weighted < row.raw


def test_effects_from_raw_tables(spark, sf001):
    rows = {r.outcome: r for r in study_jobs.run_ipw_effects_on_analysis_table(spark, sf001).collect()}
    assert set(rows) == {"reporting_gtv_l28", "reporting_is_mao"}
    assert rows["reporting_is_mao"].att < rows["reporting_is_mao"].naive_difference
    assert all(r.lower <= r.upper and r.att_std_err > 0 for r in rows.values())


def test_spend_is_read_from_decimal_text_alone(spark):
    texts = ['{"overall": 12.5}', '{"overall": "12.5"}', '{"overall": "12d"}', '{"overall": "0x1p3"}', '{"overall": "NaN"}', None]
    rows = [(i, text) for i, text in enumerate(texts)]
    growth = spark.createDataFrame(rows, "user_id long, gtv_l28 string").selectExpr("*", "true as is_mao", "date'2025-07-27' as full_date_pt")
    found = {r.user_id: r.reporting_gtv_l28 for r in analysis.outcome_snapshot(growth, "2025-07-27").collect()}
    assert [found[i] for i in range(6)] == [12.5, 12.5, 0.0, 0.0, 0.0, 0.0]


def test_subscription_flags_have_one_row_for_each_unit(spark, odd):
    flags = feature_jobs.run_subscription_flags(spark, odd)
    assert flags.count() == flags.select("user_id", "created_at_pt").distinct().count() > 0


def test_unit_on_equal_rows_is_dropped(spark):
    features = [f"1.0 as {name}" for name in study_jobs.DEFAULT_FEATURES]
    rows = spark.createDataFrame([(1,), (1,), (2,)], "user_id long").selectExpr("*", "timestamp_ntz'2025-06-02 00:00:00' as created_at_pt", "1 as variant",
                                                                               "1.0 as reporting_gtv_l28", *features)
    assert [r.unit.split("|")[0] for r in study_jobs.analysis_units(rows).collect()] == ["2"]
