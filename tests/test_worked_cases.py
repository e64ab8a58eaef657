"""Small worked cases built in the test: window edges, estimator formulas, matching, encoding."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftwise.functions import extract_metric, hours_between, keyed_uniform
from liftwise.operators import deliveries, effects, prepare, visits
from liftwise.operators.cohort import distinct_cohort

T0 = dt.datetime(2022, 9, 15, 0, 0)


def ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture()
def one_unit(spark):
    return spark.createDataFrame([(1, 1, T0, dt.date(2022, 9, 12))],
                                 "user_id bigint, variant int, created_at_pt timestamp_ntz, wk_ref date")


def test_keyed_uniform_known_value(spark):
    row = spark.range(1).select(keyed_uniform("w", F.lit(7)).alias("u")).first()
    assert row["u"] == pytest.approx(0.2099539196351543, abs=1e-15)


def test_hours_between_counts_boundaries(spark):
    df = spark.createDataFrame([(ts("2022-09-14 10:59"), ts("2022-09-14 11:01")),
                                (ts("2022-09-14 10:01"), ts("2022-09-14 10:59")),
                                (ts("2022-09-14 23:30"), ts("2022-09-15 01:10")),
                                (ts("2022-09-15 01:10"), ts("2022-09-14 23:30"))],
                               "s timestamp_ntz, e timestamp_ntz")
    got = [r[0] for r in df.select(hours_between("s", "e")).collect()]
    assert got == [1, 0, 2, -2]


def test_visit_window_edges(spark, one_unit):
    rows = [
        (1, 1, "ios", ts("2022-09-14 10:59"), ts("2022-09-14 11:01"), ts("2022-09-14 12:00")),
        (2, 1, "web", ts("2022-08-18 00:00"), ts("2022-08-18 00:50"), ts("2022-09-14 12:00")),
        (3, 1, "android", ts("2022-08-17 23:30"), ts("2022-08-18 01:10"), ts("2022-09-14 12:00")),
        (4, 1, None, ts("2022-06-16 23:00"), ts("2022-06-17 00:00"), ts("2022-09-14 12:00")),
        (5, 1, "web", ts("2022-09-14 23:00"), ts("2022-09-15 00:00"), ts("2022-09-14 12:00")),
    ]
    v = spark.createDataFrame(rows, "visit_id bigint, user_id bigint, platform string, "
                                    "visit_start_date_time_pt timestamp_ntz, visit_end_date_time_pt timestamp_ntz, "
                                    "recorded_at timestamp")
    f = visits.visit_features(one_unit, v).first()
    assert (f["days_since_last_visit"], f["tot_visit_time"], f["cnt_visits"], f["n_platforms_visited"],
            f["ever_mobile"]) == (1, 4, 4, 3, 1)
    r = visits.recent_visit_features(one_unit, v).first()
    assert (r["days_since_last_visit_l28"], r["tot_visit_time_l28"], r["cnt_visits_l28"],
            r["n_platforms_visited_l28"], r["ever_mobile_l28"]) == (1, 1, 2, 2, 1)


def _deliveries(spark):
    rows = [
        (1, 1, 1, ts("2018-12-31 12:00"), "standard", "delivered", 99, 1, 1),
        (2, 2, 1, ts("2022-08-16 12:00"), "standard", "delivered", 50, 5, 4),
        (3, 3, 1, ts("2022-08-18 00:00"), "one_hour", "delivered", 30, 0, 2),
        (4, 4, 1, ts("2022-09-10 09:00"), "standard", "delivered", 20, 3, 2),
        (5, 5, 1, ts("2022-09-11 09:00"), "pickup", "canceled", 99, 1, 1),
        (6, 6, 1, ts("2022-09-15 00:00"), "pickup", "delivered", 99, 1, 1),
    ]
    rows = [r[:6] + tuple(Decimal(x) for x in r[6:]) for r in rows]
    return spark.createDataFrame(rows, "delivery_id bigint, order_id bigint, user_id bigint, "
                                       "delivery_created_date_time_pt timestamp_ntz, delivery_type string, "
                                       "delivery_state string, order_delivery_gmv_amt_usd decimal(12,2), "
                                       "tip_amt_usd decimal(12,2), initial_tip_amt_usd decimal(12,2)")


def test_delivery_window_edges(spark, one_unit):
    d = _deliveries(spark)
    f = deliveries.delivery_features(one_unit, d).first()
    assert (f["n_deliveries"], f["days_since_last_completed_order"], f["min_days_between_reorder"]) == (3, 5, 2)
    assert (float(f["gmv"]), float(f["tip"]), f["avg_change_tip_pct"], f["n_tips"]) == (100.0, 8.0, 1.0, 1)
    r = deliveries.recent_delivery_features(one_unit, d).first()
    assert (r["n_deliveries_l28"], r["days_since_last_completed_order_l28"], r["min_days_between_reorder_l28"]) == (2, 5, 2)
    assert (float(r["gmv_l28"]), float(r["tip_l28"]), r["avg_change_tip_pct_l28"], r["n_tips_l28"]) == (50.0, 3.0, 0.75, 1)
    assert (r["n_fast_delivery_l28"], r["n_pickup_l28"]) == (1, None)


def test_repeat_exposures_never_mix_gaps(spark):
    cohort = spark.createDataFrame(
        [(1, 1, T0, None), (1, 0, ts("2022-09-25 00:00"), None)],
        "user_id bigint, variant int, created_at_pt timestamp_ntz, wk_ref date")
    d = _deliveries(spark)
    gaps = deliveries.with_reorder_gaps(deliveries.delivery_history(cohort, d))
    firsts = gaps.filter(F.col("days_between_reorder").isNull()).count()
    assert firsts == 2


def test_facts_at_or_after_t0_do_not_change_features(spark, one_unit):
    d = _deliveries(spark)
    later = spark.createDataFrame(
        [(9, 9, 1, ts("2022-09-15 00:00"), "standard", "delivered", Decimal(5), Decimal(1), Decimal(1)),
         (10, 10, 1, ts("2022-10-01 00:00"), "standard", "delivered", Decimal(5), Decimal(1), Decimal(1))],
        d.schema)
    a = deliveries.delivery_features(one_unit, d).collect()
    b = deliveries.delivery_features(one_unit, d.unionByName(later)).collect()
    assert a == b


def test_extract_metric_cases(spark):
    df = spark.createDataFrame([('{"overall": 12.345}',), ('{"overall": null}',), ('{"Overall": 1}',),
                                ('{"overall": "3.005"}',), ('{"overall": 1.00',), ('{"overall": 100000000}',),
                                (None,)], "s string")
    got = [r[0] for r in df.select(extract_metric("s")).collect()]
    assert got == [Decimal("12.35"), None, None, Decimal("3.01"), None, None, None]


# Estimator worked case: W, Y, e, m, tau per unit.
ESTIMATOR_ROWS = [(1, 1, 12.0, 0.5, 9.0, 4.0), (2, 1, 20.0, 0.8, 18.0, 6.0), (3, 1, 9.0, 0.25, 6.0, 2.0),
                  (4, 0, 6.0, 0.5, 8.0, 4.0), (5, 0, 13.0, 0.75, 15.0, 5.0), (6, 0, 4.0, 0.2, 5.0, 1.0)]


@pytest.fixture()
def estimator_units(spark):
    return spark.createDataFrame(ESTIMATOR_ROWS,
                                 "unit_id bigint, variant int, reporting_gtv_l28 double, e double, m double, tau double")


def test_weighting_estimators(estimator_units):
    w = effects.att_weights(estimator_units)
    assert [r["att_weight"] for r in w.orderBy("unit_id").collect()] == [1, 1, 1, 1, 3, 0.25]
    pooled = effects.pooled_weighted_mean(w, ["reporting_gtv_l28"]).first()
    assert pooled["pooled_mean"] == pytest.approx(12.0)
    att = effects.ipw_att(estimator_units, ["reporting_gtv_l28"]).first()
    assert att["att"] == pytest.approx(2.843137, abs=1e-6)


def test_ipw_att_is_shift_invariant(estimator_units):
    shifted = estimator_units.withColumn("reporting_gtv_l28", F.col("reporting_gtv_l28") + 100)
    a = effects.ipw_att(estimator_units, ["reporting_gtv_l28"]).first()["att"]
    b = effects.ipw_att(shifted, ["reporting_gtv_l28"]).first()["att"]
    assert a == pytest.approx(b)


def test_doubly_robust_estimators(estimator_units):
    att = effects.dr_att(estimator_units).first()
    assert (att["estimate"], att["std_err"]) == (pytest.approx(3.911765, abs=1e-6), pytest.approx(1.800376, abs=1e-6))
    ate = effects.dr_ate(estimator_units).first()
    assert (ate["estimate"], ate["std_err"]) == (pytest.approx(4.166667, abs=1e-6), pytest.approx(1.514742, abs=1e-6))


def test_targeting_curve_and_area(estimator_units):
    toc = effects.toc_curve(estimator_units, quantiles=[1 / 6, 2 / 6, 3 / 6, 4 / 6, 5 / 6, 1.0]).collect()
    assert [r["k"] for r in toc] == [1, 2, 3, 4, 5, 6]
    want = [2.833333, -1.666667, -0.833333, -0.416667, 0.433333, 0.0]
    assert [r["toc"] for r in toc] == [pytest.approx(x, abs=1e-6) for x in want]
    a = effects.autoc(estimator_units, n_boot=20).first()
    assert a["autoc"] == pytest.approx(0.058333, abs=1e-6)


def test_effect_label_plain_numbers(spark):
    df = spark.createDataFrame([(12.5, 1.0), (3.0, 0.5), (2.675, 0.0)], "estimate double, std_err double")
    got = [r["label"] for r in effects.effect_label(df).collect()]
    assert got == ["ATE: 12.5 +/ 1.96", "ATE: 3 +/ 0.98", "ATE: 2.68 +/ 0"]


def test_histogram_tiles_range(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 3, 4, 5, 6, 7, 8, 10]], "tau double")
    rows = effects.cate_histogram(df, "tau").collect()
    assert len(rows) == 5  # ceil(log2(10) + 1)
    assert sum(r["n_units"] for r in rows) == 10
    assert rows[0]["lower"] == 0 and rows[-1]["upper"] == 10
    assert rows[-1]["n_units"] == 2  # 8 and the maximum 10


def test_one_hot_levels_and_nulls(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "c")], "id int, c string")
    out = prepare.one_hot(df, ["c"]).orderBy("id").collect()
    assert [(r["c_b"], r["c_c"]) for r in out] == [(1, 0), (0, 0), (0, 0), (0, 1)]


def test_normalize_columns_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`FUGA.GTV_L28:OVERALL::NUMERIC(10,2)` int, Tip int")
    assert prepare.normalize_columns(df).columns == ["gtv_l28", "tip"]
    clash = spark.createDataFrame([(1, 2)], "`fuga.a` int, `A` int")
    with pytest.raises(prepare.DuplicateColumns):
        prepare.normalize_columns(clash)


def test_study_sample_rules(spark):
    rows = [(1, 0, 1.0), (1, 0, 1.0), (2, 1, 1.0), (2, 1, 2.0), (3, 2, 1.0), (4, None, 1.0), (5, 1, float("nan"))]
    df = spark.createDataFrame(rows, "unit_id bigint, variant int, y double")
    kept, bad = prepare.validate_study_units(df)
    assert sorted(r["unit_id"] for r in kept.collect()) == [1, 5]
    assert sorted(r["reason"] for r in bad.collect()) == ["treatment not 0/1", "treatment not 0/1",
                                                         "unit on several rows", "unit on several rows"]


def test_distinct_cohort_counts_repeats_once(spark):
    df = spark.createDataFrame([(1, 1, T0, None), (1, 1, T0, None)],
                               "user_id bigint, variant int, created_at_pt timestamp_ntz, wk_ref date")
    assert distinct_cohort(df).count() == 1


def test_targeting_area_follows_ties_across_ranges_and_batches(spark):
    df = spark.range(45_000).select(F.col("id").alias("unit_id"), (F.col("id") % 1000 % 7).cast("double").alias("tau"), F.lit(0.5).alias("e"),
                                    F.lit(0.0).alias("m"), (F.col("id") % 2).cast("int").alias("variant"), (F.col("id") % 11).cast("double").alias("reporting_gtv_l28"))
    ids = np.arange(45_000)
    tau, w, y = ids % 1000 % 7, ids % 2, ids % 11
    score = tau + (w - 0.5) / 0.25 * (y - (w - 0.5) * tau)
    ordered = np.concatenate([np.full((tau == t).sum(), score[tau == t].mean()) for t in range(6, -1, -1)])
    expected = (np.cumsum(ordered) / (ids + 1) - score.mean()).mean()
    found = effects.autoc(df, n_boot=3).first()
    assert found.n == 45_000 and found.autoc == pytest.approx(expected, rel=1e-6) and found.std_err > 0
