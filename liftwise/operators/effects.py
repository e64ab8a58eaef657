"""Effect estimators over scored units.

Every estimator takes a DataFrame with the treatment, outcome and score
columns and returns a small DataFrame computed by one or two aggregations;
no unit-level rows reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftwise.functions import keyed_uniform
from liftwise.operators.ranking import in_ranges, tie_groups_descending


def _c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def att_weights(df: DataFrame, treatment: str = "variant", score: str = "e", clip: float | None = None,
                out: str = "att_weight") -> DataFrame:
    """Weight for the effect on the treated: 1 for treated units, e / (1 - e) for controls.

    With `clip`, scores are limited to [clip, 1 - clip] first; without it a
    control scored 1 gets an infinite weight, so the caller should check.
    """
    e = _c(score)
    if clip is not None:
        e = F.least(F.greatest(e, F.lit(clip)), F.lit(1.0 - clip))
    return df.withColumn(out, F.when(_c(treatment) == 1, F.lit(1.0)).otherwise(e / (F.lit(1.0) - e)))


def arm_outcome_summary(df: DataFrame, outcome: str = "reporting_gtv_l28", treatment: str = "variant") -> DataFrame:
    """Units and raw outcome means per arm, and their naive difference (NULL outcomes skipped)."""
    y, w = F.col(outcome), F.col(treatment)
    rows = df.filter(y.isNotNull())
    return rows.agg(
        F.count(F.when(w == 1, 1)).alias("n_treated"),
        F.count(F.when(w == 0, 1)).alias("n_control"),
        F.avg(F.when(w == 1, y)).alias("mean_treated"),
        F.avg(F.when(w == 0, y)).alias("mean_control"),
    ).withColumn("naive_difference", F.col("mean_treated") - F.col("mean_control"))


def pooled_weighted_mean(df: DataFrame, outcomes: list[str], weight: str = "att_weight") -> DataFrame:
    """sum(w * Y) / sum(w) over both arms together, per outcome; NULL Y skipped in both sums.

    This is a weighted outcome level, not a contrast between arms.
    """
    aggs = []
    for o in outcomes:
        y, w = F.col(o), F.col(weight)
        ok = y.isNotNull()
        aggs += [
            F.sum(F.when(ok, w * y)).alias(f"{o}__num"),
            F.sum(F.when(ok, w)).alias(f"{o}__den"),
            F.count(F.when(ok, 1)).alias(f"{o}__n"),
        ]
    wide = df.agg(*aggs)
    return _long(wide, outcomes, lambda o: [
        (F.col(f"{o}__num") / F.col(f"{o}__den")).alias("pooled_mean"),
        F.col(f"{o}__n").alias("n_used"),
    ])


def _long(wide: DataFrame, outcomes: list[str], cols) -> DataFrame:
    parts = [wide.select(F.lit(o).alias("outcome"), *cols(o)) for o in outcomes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ipw_att_sums(y: Column, w: Column, e: Column, mult: Column | None = None) -> list[Column]:
    """Aggregates behind the weighted ATT: treated count and sum, control odds sums."""
    k = mult if mult is not None else F.lit(1.0)
    ok = y.isNotNull()
    treated, control = ok & (w == 1), ok & (w == 0)
    odds = e / (F.lit(1.0) - e)
    return [
        F.sum(F.when(treated, k)).alias("_t_n"),
        F.sum(F.when(treated, k * y)).alias("_t_y"),
        F.sum(F.when(control, k * odds)).alias("_c_w"),
        F.sum(F.when(control, k * odds * y)).alias("_c_wy"),
        F.count(F.when(treated, 1)).alias("n_treated"),
        F.count(F.when(control, 1)).alias("n_control"),
    ]


def ipw_att_value() -> Column:
    return F.col("_t_y") / F.col("_t_n") - F.col("_c_wy") / F.col("_c_w")


def ipw_att(df: DataFrame, outcomes: list[str], treatment: str = "variant", score: str = "e",
            multiplicity: str | None = None) -> DataFrame:
    """Effect on the treated: mean treated outcome minus odds-weighted mean control outcome.

    Control weights are e / (1 - e). With `multiplicity`, every unit's terms
    are weighted by its draw count (bootstrap replicates). NULL outcomes are
    skipped per outcome.
    """
    parts = []
    for o in outcomes:
        sums = ipw_att_sums(F.col(o), F.col(treatment), F.col(score),
                            F.col(multiplicity) if multiplicity else None)
        parts.append(df.agg(*sums).select(
            F.lit(o).alias("outcome"), "n_treated", "n_control", ipw_att_value().alias("att")
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dr_scores(df: DataFrame, outcome: str = "reporting_gtv_l28", treatment: str = "variant",
              e: str = "e", m: str = "m", tau: str = "tau") -> DataFrame:
    """Add the residual r = Y - m - (W - e) tau and the doubly robust score tau + (W - e) / (e (1 - e)) r."""
    y, w, ec, mc, tc = F.col(outcome), F.col(treatment).cast("double"), F.col(e), F.col(m), F.col(tau)
    r = y - mc - (w - ec) * tc
    return df.withColumn("_r", r).withColumn(
        "dr_score", tc + (w - ec) / (ec * (F.lit(1.0) - ec)) * F.col("_r")
    )


def dr_ate(df: DataFrame, outcome: str = "reporting_gtv_l28", treatment: str = "variant",
           e: str = "e", m: str = "m", tau: str = "tau") -> DataFrame:
    """Doubly robust average effect: mean score, standard error sd(score) / sqrt(n)."""
    s = dr_scores(df, outcome, treatment, e, m, tau)
    return s.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("dr_score").alias("estimate"),
        (F.stddev_samp("dr_score") / F.sqrt(F.count(F.lit(1)))).alias("std_err"),
    )


def dr_att(df: DataFrame, outcome: str = "reporting_gtv_l28", treatment: str = "variant",
           e: str = "e", m: str = "m", tau: str = "tau") -> DataFrame:
    """Doubly robust effect on the treated with its standard error, in one aggregation.

    With odds = e / (1 - e), t1 the mean treated tau, d = r / n1 for treated
    and -odds r / (control sum of odds) for controls:
    estimate = t1 + sum(d), se^2 = sum_T (tau - t1)^2 / n1^2 + n / (n - 1) sum(d^2).
    The sums over d are expanded so the second-pass terms come from first-pass sums.
    """
    s = dr_scores(df, outcome, treatment, e, m, tau)
    w = F.col(treatment)
    r, t = F.col("_r"), F.col(tau)
    odds = F.col(e) / (F.lit(1.0) - F.col(e))
    a = s.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(w == 1, 1)).alias("n_treated"),
        F.sum(F.when(w == 1, r)).alias("_tr"),
        F.sum(F.when(w == 1, r * r)).alias("_tr2"),
        F.avg(F.when(w == 1, t)).alias("_t1"),
        F.var_pop(F.when(w == 1, t)).alias("_tv"),
        F.sum(F.when(w == 0, odds)).alias("_so"),
        F.sum(F.when(w == 0, odds * r)).alias("_cor"),
        F.sum(F.when(w == 0, odds * odds * r * r)).alias("_cor2"),
    )
    n, n1 = F.col("n").cast("double"), F.col("n_treated").cast("double")
    sum_d = F.col("_tr") / n1 - F.col("_cor") / F.col("_so")
    sum_d2 = F.col("_tr2") / (n1 * n1) + F.col("_cor2") / (F.col("_so") * F.col("_so"))
    var = F.col("_tv") * n1 / (n1 * n1) + n / (n - F.lit(1.0)) * sum_d2
    return a.select("n", "n_treated", (F.col("_t1") + sum_d).alias("estimate"), F.sqrt(var).alias("std_err"))


def _scored(df, outcome, treatment, e, m, tau, priority):
    s = dr_scores(df, outcome, treatment, e, m, tau)
    return s.select(F.col(priority).alias("_priority"), "dr_score")


def toc_curve(df: DataFrame, priority: str = "tau", outcome: str = "reporting_gtv_l28", treatment: str = "variant",
              e: str = "e", m: str = "m", tau: str = "tau",
              quantiles: list[float] | None = None) -> DataFrame:
    """Targeting operator curve: TOC(k) = mean score of the top k by priority minus the mean score.

    Units are sorted by priority, descending; tied units take their tie
    group's mean score. Reported at k = ceil(q n) for each q.
    """
    spark = df.sparkSession
    qs = quantiles or [round(0.1 * i, 1) for i in range(1, 11)]
    scored = _scored(df, outcome, treatment, e, m, tau, priority)
    totals = scored.agg(F.count(F.lit(1)).alias("n"), F.avg("dr_score").alias("mean_all"))
    groups = tie_groups_descending(scored, "_priority", "dr_score")
    grid = spark.createDataFrame([(float(q),) for q in qs], "q double").crossJoin(totals)
    grid = grid.withColumn("k", F.ceil(F.col("q") * F.col("n")).cast("bigint"))
    hit = groups.join(
        F.broadcast(grid),
        (F.col("k_prev") < F.col("k")) & (F.col("k") <= F.col("k_end")),
    )
    first_k = F.col("s_prev") + (F.col("k") - F.col("k_prev")) * F.col("s") / F.col("c")
    return hit.select(
        "q", "k", (first_k / F.col("k") - F.col("mean_all")).alias("toc")
    ).orderBy("q")


def _harmonic(n: np.ndarray) -> np.ndarray:
    """H(n) = 1 + 1/2 + ... + 1/n; exact below 64, asymptotic above."""
    exact = np.concatenate([[0.0], np.cumsum(1 / np.arange(1.0, 64))])
    x = np.maximum(n, 64.0)
    asymptotic = np.log(x) + np.euler_gamma + 0.5 / x - 1 / (12 * x**2) + 1 / (120 * x**4) - 1 / (252 * x**6)
    return np.where(n < 64, exact[np.minimum(n, 63).astype(np.int64)], asymptotic)


def _area_between(points: np.ndarray) -> np.ndarray:
    """Sum of TOC(k) over the ranks between `points`, the units and scores before and after each tie group.

    A group adds (S_prev - K_prev m_j)(H(K_end) - H(K_prev)), so every rank counts without listing the ranks.
    """
    (k, s), (k_end, s_end) = points[:, :-1], points[:, 1:]
    mean = (s_end - s) / np.maximum(k_end - k, 1)
    return ((s - k * mean) * (_harmonic(k_end) - _harmonic(k))).sum(axis=0)


def _areas(ranges: DataFrame, n_samples: int) -> tuple[np.ndarray, np.ndarray]:
    """Units and area under the targeting curve of each sample that `_drawn` marks, from ranges of units by falling priority."""
    ordered = ranges.select("_part", "_drawn", F.coalesce(F.col("dr_score").cast("double"), F.lit(0.0)).alias("score"),
                            F.coalesce(F.col("_priority").cast("double"), F.lit(float("-inf"))).alias("priority")
                            ).sortWithinPartitions(F.col("priority").desc())

    def steps(batch: pa.RecordBatch) -> np.ndarray:
        """For each unit and sample, 1 and its score if it was drawn."""
        drawn = batch["_drawn"].flatten().to_numpy(zero_copy_only=False).reshape(-1, n_samples).astype(float)
        return np.stack([drawn, drawn * batch["score"].to_numpy()[:, None]])

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = 0, np.zeros((2, n_samples))
        for batch in batches:
            if batch.num_rows:
                part, total = batch["_part"][0].as_py(), total + steps(batch).sum(axis=1)
        yield pa.RecordBatch.from_pydict({"part": [part], "found": [total.tobytes()]})

    # A range without units counts as part 0, to which it adds nothing.
    parts: dict[int, np.ndarray] = {}
    for r in ordered.mapInArrow(sums, "part long, found binary").collect():
        parts[r.part] = parts.get(r.part, 0) + np.frombuffer(r.found).reshape(2, -1)
    before, total = {}, np.zeros((2, n_samples))
    for part in sorted(parts):
        before[part], total = total, total + parts[part]

    def areas(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, area, start, last, value = 0, np.zeros(n_samples), None, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            priority = batch["priority"].to_numpy()
            if start is None:
                part = batch["_part"][0].as_py()
                start = last = before[part]
                value = priority[0]
            running = np.concatenate([last[:, None], last[:, None] + np.cumsum(steps(batch), axis=1)], axis=1)
            ends = running[:, np.flatnonzero(priority != np.append(value, priority[:-1]))]
            points = np.concatenate([start[:, None], ends], axis=1)
            area += _area_between(points)
            start, last, value = points[:, -1], running[:, -1], priority[-1]
        if start is not None:
            area += _area_between(np.stack([start, last], axis=1))
        yield pa.RecordBatch.from_pydict({"part": [part], "found": [area.tobytes()]})

    found = sorted(ordered.mapInArrow(areas, "part long, found binary").collect(), key=lambda r: r.part)
    return total[0], sum((np.frombuffer(r.found) for r in found), np.zeros(n_samples))


def autoc(df: DataFrame, priority: str = "tau", outcome: str = "reporting_gtv_l28", treatment: str = "variant",
          e: str = "e", m: str = "m", tau: str = "tau", key: str = "unit_id",
          n_boot: int = 200, seed: str = "half") -> DataFrame:
    """Area under the targeting curve (mean of TOC over every rank) with a half-sample bootstrap SE.

    Each replicate keeps the units whose keyed draw falls below one half and
    recomputes the scores' curve on them. The units are put in order once, and
    all replicates' curves are followed side by side, without copies of the units.
    """
    draw = lambda r: (r == 0) | (keyed_uniform(F.concat(F.lit(seed), r.cast("string")), F.col(key)) < 0.5)
    scored = dr_scores(df, outcome, treatment, e, m, tau).select(F.col(priority).alias("_priority"), "dr_score", F.transform(
        F.sequence(F.lit(0), F.lit(n_boot)), lambda r: F.coalesce(draw(r), F.lit(False))).alias("_drawn"))
    n, area = _areas(in_ranges(scored, [F.col("_priority").desc()], rows_per_part=20_000), n_boot + 1)
    curves = (area[n > 0] / n[n > 0]).tolist()
    spread = float(np.std(curves[1:], ddof=1)) if len(curves) > 2 else None
    return df.sparkSession.createDataFrame([(int(n[0]) or None, curves[0] if curves else None, spread)], "n bigint, autoc double, std_err double")


def cate_histogram(df: DataFrame, tau: str = "tau", bins: int | None = None) -> DataFrame:
    """Equal-width histogram of per-unit effects over [min, max], empty bins included.

    The default bin count is ceil(log2(n) + 1). Bin i holds
    min + (i-1) w <= tau < min + i w, and the maximum goes to the last bin.
    """
    spark = df.sparkSession
    stats = df.agg(F.count(tau).alias("n"), F.min(tau).alias("lo"), F.max(tau).alias("hi")).first()
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    if not n:
        return spark.createDataFrame([], "bin int, lower double, upper double, n_units bigint")
    nb = bins or int(math.ceil(math.log2(n) + 1))
    width = (hi - lo) / nb
    x = F.col(tau)
    if width > 0:
        guess = F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1
        guess = F.when(x < F.lit(lo) + (guess - 1) * F.lit(width), guess - 1).when(
            x >= F.lit(lo) + guess * F.lit(width), guess + 1).otherwise(guess)
        b = F.least(F.greatest(guess, F.lit(1)), F.lit(nb))
    else:
        b = F.lit(1)
    counts = df.filter(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n_units"))
    frame = spark.range(1, nb + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        frame.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
            F.when(F.col("bin") == nb, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
            F.coalesce(F.col("n_units"), F.lit(0)).cast("bigint").alias("n_units"),
        )
        .orderBy("bin")
    )


def plain_number(c: Column, digits: int = 2) -> Column:
    """Round half to even and write in plain decimal notation without trailing zeros."""
    text = F.bround(c, digits).cast(f"decimal(38,{digits})").cast("string")
    text = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(text, r"\.$", "")


def effect_label(df: DataFrame, name: str = "ATE", estimate: str = "estimate", std_err: str = "std_err") -> DataFrame:
    """Add `label` = '<name>: <estimate> +/ <1.96 std_err>', each rounded to two decimals."""
    return df.withColumn(
        "label",
        F.concat(F.lit(f"{name}: "), plain_number(F.col(estimate)), F.lit(" +/ "),
                 plain_number(F.lit(1.96) * F.col(std_err))),
    )


def bootstrap_summary(estimates: DataFrame, value: str = "att", level: float = 0.95) -> DataFrame:
    """Replicate count, standard error and percentile interval (linear interpolation)."""
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    return estimates.agg(
        F.count(F.col(value)).cast("int").alias("n_replicates"),
        F.stddev_samp(value).alias("std_err"),
        F.percentile(value, lo).alias("lower"),
        F.percentile(value, hi).alias("upper"),
    )


def bootstrap_ipw_interval(df: DataFrame, outcome: str = "reporting_gtv_l28", treatment: str = "variant",
                           score: str = "e", key: str = "unit_id", n_replicates: int = 100,
                           seed: str = "boot", level: float = 0.95) -> DataFrame:
    """IPW ATT with a bootstrap standard error and percentile interval, scores held fixed.

    Each replicate weights every unit by its Poisson(1) draw count, so all
    replicates are one aggregation grouped by replicate.
    """
    from liftwise.operators.sampling import with_replicates

    rows = df.filter(F.col(outcome).isNotNull())
    est = ipw_att(rows, [outcome], treatment, score).select(F.col("att").alias("estimate"))
    reps = with_replicates(rows, key, n_replicates, seed)
    sums = ipw_att_sums(F.col(outcome), F.col(treatment), F.col(score), F.col("multiplicity"))
    per_rep = reps.groupBy("replicate").agg(*sums).select("replicate", ipw_att_value().alias("att"))
    return est.crossJoin(bootstrap_summary(per_rep, "att", level)).select(
        "n_replicates", "estimate", "std_err", "lower", "upper"
    )
