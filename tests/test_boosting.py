"""Boosted treatment models: splits against a search by hand, early stopping, weights, and what the studies rest on."""

import math
import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftwise.functions import keyed_uniform
from liftwise.operators import boosting
from liftwise.operators.boosting import BoostSettings, fit_boosted
from liftwise.plans import estimate_jobs

PLAIN = BoostSettings(n_rounds=1, max_depth=1, learning_rate=1.0, row_sample=1.0, col_sample=1.0, split_penalty=0.0, l2=0.5)


def every():
    """A sample of all rows, without a holdout."""
    return F.lit(1.0), F.lit(0.0)


@pytest.fixture(scope="module")
def units(spark):
    """Made-up units: treatment depends on the first of three features."""
    x = [F.round(keyed_uniform(f"f{j}", F.col("id")), 1) for j in range(3)]
    chance = F.lit(0.2) + 0.6 * (x[0] > 0.6).cast("double")
    return spark.range(1200).select(F.col("id").alias("unit_id"), F.array(*x).alias("features"), (keyed_uniform("w", F.col("id")) < chance).cast("int").alias("variant"),
                                    (keyed_uniform("split", F.col("id")) < 0.3).alias("is_test")).checkpoint()


def stump_by_hand(rows, l1, l2):
    x, y = np.array([r.features for r in rows]), np.array([r.variant for r in rows], float)
    p = y.mean()
    g, h = p - y, np.full(len(y), p * (1 - p))
    shrink = lambda v: np.sign(v) * max(abs(v) - l1, 0)
    score = lambda side: shrink(g[side].sum()) ** 2 / (h[side].sum() + l2)
    best = max((score(x[:, j] <= c) + score(x[:, j] > c), j, c) for j in range(3) for c in np.unique(x[:, j])[:-1])
    left = x[:, best[1]] <= best[2]
    return best[0] - score(y >= 0), left, [-shrink(g[side].sum()) / (h[side].sum() + l2) for side in (left, ~left)], math.log(p / (1 - p))


@pytest.mark.parametrize(("l1", "l2"), [(0.0, 0.5), (4.0, 20.0)])
def test_first_split_is_the_best_one_under_the_penalties(units, l1, l2):
    rows = units.collect()
    gain, left, values, base = stump_by_hand(rows, l1, l2)
    settings = BoostSettings(**(PLAIN.__dict__ | {"l1": l1, "l2": l2}))
    model = fit_boosted(units, [every()], [(0, settings)], None)[0]
    found = {r.unit_id: r.p[0] for r in units.select("unit_id", boosting.predicted([model]).alias("p")).collect()}
    for row, at_left in zip(rows, left, strict=True):
        assert found[row.unit_id] == pytest.approx(1 / (1 + math.exp(-base - values[0 if at_left else 1])), abs=1e-4)
    # A split penalty just above the gain leaves the tree whole.
    stiff = BoostSettings(**(settings.__dict__ | {"split_penalty": gain * 1.01}))
    whole = fit_boosted(units, [every()], [(0, stiff)], None)[0]
    assert units.select(boosting.predicted([whole])[0].alias("p")).distinct().count() == 1


def test_only_the_lesser_node_of_a_pair_is_summed_up():
    draw = np.random.default_rng(5)
    bins, g, h = draw.integers(0, 8, (500, 3)), draw.integers(-9, 9, 500) / 8.0, np.ones(500)
    g += (bins[:, 1] > 5) * 4.0
    tree, columns, rows = boosting._Tree(PLAIN, 3, 1, 500), np.ascontiguousarray(bins.T), np.arange(500)
    tree.split(tree.summed(columns, rows, [g, h], 8), bins)
    second = tree.summed(columns, rows, [g, h], 8)
    assert second.shape == (2, 1, 3, 8) and 0 < second[1, 0, 0].sum() < 250
    tree.split(second, bins)
    for node in range(2):
        inside = rows[tree.node // 2 == node]
        for j in range(3):
            assert tree.level[0, node, j].tolist() == np.bincount(bins[inside, j], g[inside], 8).tolist()


def test_fit_does_not_depend_on_order_partitions_or_tasks(units, monkeypatch):
    settings = BoostSettings(n_rounds=6)
    halves = [(~F.col("is_test"), F.col("is_test"))]
    one = fit_boosted(units.coalesce(1), halves, [(0, settings)])[0]
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 500)
    many = fit_boosted(units.orderBy(F.desc("unit_id")).repartition(5), halves, [(0, settings)])[0]
    assert (one.feature == many.feature).all() and (one.bin == many.bin).all() and (one.value == many.value).all()
    assert np.array(one.history) == pytest.approx(np.array(many.history))


def test_many_rounds_over_cached_parts_take_no_waiting_and_give_the_same_models(units, monkeypatch):
    halves, models = [(~F.col("is_test"), F.col("is_test")), every()], [(0, BoostSettings(n_rounds=12)), (1, BoostSettings(n_rounds=11, max_depth=5))]
    whole = fit_boosted(units, halves, models, None)
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(boosting, "ROWS_PER_PART", 400)
    start = time.monotonic()
    parts = fit_boosted(units, halves, models, None)
    # 60 steps that wait for each other by a second would take a minute.
    assert time.monotonic() - start < 30
    for a, b in zip(whole, parts, strict=True):
        assert (a.feature == b.feature).all() and (a.bin == b.bin).all() and (a.value == b.value).all()


def test_weights_count_as_repeated_rows_and_models_do_not_mix(units):
    settings = BoostSettings(n_rounds=3, row_sample=1.0)
    weight = F.col("unit_id") % 3
    both = fit_boosted(units, [(weight, F.lit(0.0)), every()], [(0, settings), (1, settings)], None)
    repeated = units.withColumn("_", F.explode(F.sequence(F.lit(1), F.lit(2)))).filter(F.col("_") <= weight)
    alone = fit_boosted(repeated, [every()], [(0, settings)], None)[0]
    scores = units.select(boosting.predicted([both[0]])[0].alias("a"), boosting.predicted([alone])[0].alias("b"))
    assert scores.filter("abs(a - b) > 1e-6").count() == 0
    assert not np.array_equal(both[0].value, both[1].value)


def test_bootstrap_replicates_differ_less_than_the_naive_gap(spark, sf001):
    design = estimate_jobs.study_design(spark, sf001).checkpoint()
    rows = estimate_jobs.bootstrap_replicates(design, 4).collect()
    effects = [r.att for r in rows]
    naive = estimate_jobs.run_arm_outcome_summary(spark, sf001).first()["naive_difference"]
    assert [r.replicate for r in rows] == [1, 2, 3, 4] and len(set(effects)) == 4
    assert np.std(effects) < abs(naive) / 2
