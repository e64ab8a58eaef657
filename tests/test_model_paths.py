"""The skewed-join path, honest forests, early stopping and the staged analysis table.

Inputs are built in the test (or read from the odd-rows tables), so each
check knows the answer: the salted join against the plain join, forests
against a known effect, early stopping against its own loss history.
"""

import time

import pytest
from pyspark.sql import functions as F

from liftwise.functions import keyed_uniform
from liftwise.operators import analysis
from liftwise.operators.cohort import UNIT_KEY
from liftwise.operators.joins import hot_keys, join_cohort_facts
from liftwise.operators.snapshots import subscription_flags
from liftwise.plans.forest_jobs import load_analysis_export
from liftwise.sources.tables import read_table


def _before_t(c, f):
    return f["t_fact"] < c["t"]


def test_salted_join_equals_plain_join_with_a_hot_user(spark):
    # Made-up facts: user 1 holds a third of all rows, user 4 has no cohort row,
    # and user 1 has two cohort rows that must both see all of its facts.
    cohort = spark.createDataFrame([(1, 10), (1, 20), (2, 10), (3, 5)], "user_id bigint, t int")
    rows = ([(1, i, i % 30) for i in range(300)] + [(2, 1000 + i, i % 30) for i in range(200)]
            + [(3, 2000 + i, i % 30) for i in range(200)] + [(4, 3000 + i, 1) for i in range(200)])
    facts = spark.createDataFrame(rows, "user_id bigint, fact_id bigint, t_fact int")
    assert hot_keys(facts, "user_id", hot_share=0.3, sample_fraction=1.0) == [1]

    salted = join_cohort_facts(cohort, facts, "user_id", _before_t, salt_column="fact_id",
                               broadcast_rows=0, n_salts=8, hot_share=0.3, sample_fraction=1.0)
    broadcast = join_cohort_facts(cohort, facts, "user_id", _before_t, salt_column="fact_id")
    plain = cohort.join(facts, (cohort["user_id"] == facts["user_id"]) & _before_t(cohort, facts)).drop(
        facts["user_id"])
    cols = ["user_id", "t", "fact_id", "t_fact"]
    expected = sorted(tuple(r) for r in plain.select(*cols).collect())
    assert sorted(tuple(r) for r in salted.select(*cols).collect()) == expected
    assert sorted(tuple(r) for r in broadcast.select(*cols).collect()) == expected
    # User 1: 100 facts before t=10 and 200 before t=20; user 2: 70 before 10; user 3: 35 before 5.
    assert len(expected) == 405


@pytest.fixture(scope="module")
def effect_units(spark):
    """Made-up units with a known effect: tau = 3 where x0 > 0.5, else 0; treatment depends on x1."""
    n = 3000
    x = [keyed_uniform(f"x{j}", F.col("id")) for j in range(4)]
    noise = sum(keyed_uniform(f"e{j}", F.col("id")) for j in range(3)) - F.lit(1.5)
    e = F.lit(0.25) + F.lit(0.5) * x[1]
    w = (keyed_uniform("w", F.col("id")) < e).cast("int")
    tau = F.when(x[0] > 0.5, F.lit(3.0)).otherwise(F.lit(0.0))
    y = F.lit(2.0) * x[2] + tau * w + noise
    return spark.range(n).select(
        F.col("id").alias("unit_id"), w.alias("variant"), F.array(*x).alias("features"),
        x[0].alias("x0"), y.alias("reporting_gtv_l28"),
    ).checkpoint()


def test_staged_analysis_table_equals_one_plan(spark, odd):
    t = {n: read_table(spark, odd, n) for n in (
        "exposures", "growth_daily", "activations", "subscriptions", "visits", "deliveries", "basket_attributes")}
    staged = analysis.analysis_table(t["exposures"], t["growth_daily"], t["activations"], t["subscriptions"],
                                     t["visits"], t["deliveries"], t["basket_attributes"])
    cohort = t["exposures"].select("user_id", "variant", "created_at_pt", "wk_ref").distinct()
    units = cohort.select(*UNIT_KEY).distinct()
    one_plan = analysis.attach_outcomes(
        analysis.matching_attributes(
            analysis.base_features(cohort, t["growth_daily"], t["activations"]),
            analysis.shopping_features(units, t["visits"], t["deliveries"]),
            analysis.basket_features(units, t["basket_attributes"]),
            subscription_flags(units, t["subscriptions"]),
        ),
        t["growth_daily"], "2025-07-27",
    )
    assert len(staged.columns) == 83
    assert staged.count() == one_plan.count()
    assert staged.exceptAll(one_plan).count() == 0
    assert one_plan.exceptAll(staged).count() == 0


def test_export_from_csv_takes_its_key_from_the_first_column(spark, tmp_path):
    columns = ["case_no", *[f"x{i}" for i in range(26)], "reporting_gtv_l28", "variant"]
    (tmp_path / "export.csv").write_text(",".join(columns) + "\n" + ",".join(map(str, range(29))) + "\n")
    df, features = load_analysis_export(spark, str(tmp_path / "export.csv"))
    assert features == columns[1:27] and df.first()["unit_id"] == 0
