"""Skew-aware joins of the cohort to large per-user fact tables.

The cohort has one row per exposure; fact tables (visits, deliveries) have
many rows per user, and one user may hold a large share of them (automated
test accounts). Two plans keep every task bounded:

* When the cohort's row count is below `broadcast_rows`, it is broadcast and
  the fact table streams past it without being shuffled at all.
* Otherwise both sides are shuffled on (user, salt). Users found to hold more
  than `hot_share` of the fact rows (in a sample, so the list is bounded by
  1 / hot_share) spread their fact rows over `n_salts` salts, and their
  cohort rows are replicated once per salt. Every other user has salt 0.

Both plans return exactly the rows of the plain inner join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000


def hot_keys(facts: DataFrame, key: str, hot_share: float = 0.01, sample_fraction: float = 0.01, seed: int = 17) -> list:
    """Keys that hold more than `hot_share` of the rows of a sample; at most 1 / hot_share keys."""
    sample = facts.select(key).sample(fraction=sample_fraction, seed=seed)
    counts = sample.groupBy(key).count()
    total = sample.count()
    if total == 0:
        return []
    threshold = max(1.0, hot_share * total)
    limit = int(1.0 / hot_share) + 1
    return [r[key] for r in counts.filter(F.col("count") > threshold).limit(limit).collect()]


def join_cohort_facts(
    cohort: DataFrame,
    facts: DataFrame,
    key: str,
    residual,
    salt_column: str,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    n_salts: int = 64,
    hot_share: float = 0.01,
    sample_fraction: float = 0.01,
) -> DataFrame:
    """Inner join on `key` plus `residual(cohort_df, facts_df) -> Column`.

    The result keeps both sides' columns; the fact side's copy of `key` is
    dropped. `salt_column` is a fact column used to spread a hot key's rows;
    `sample_fraction` is the share of fact rows sampled to find hot keys.
    """
    c = cohort
    f = facts.withColumnRenamed(key, "_fact_key")
    n_cohort = cohort.count()
    if n_cohort <= broadcast_rows:
        cond = (c[key] == f["_fact_key"]) & residual(c, f)
        return c.hint("broadcast").join(f, cond, "inner").drop("_fact_key")

    hot = hot_keys(facts, key, hot_share, sample_fraction)
    if not hot:
        cond = (c[key] == f["_fact_key"]) & residual(c, f)
        return c.join(f, cond, "inner").drop("_fact_key")
    is_hot_f = F.col("_fact_key").isin(hot)
    f = f.withColumn(
        "_salt", F.when(is_hot_f, F.pmod(F.xxhash64(F.col(salt_column)), F.lit(n_salts))).otherwise(F.lit(0))
    )
    c = c.withColumn(
        "_salt",
        F.explode(F.when(F.col(key).isin(hot), F.sequence(F.lit(0), F.lit(n_salts - 1))).otherwise(F.array(F.lit(0)))),
    )
    cond: Column = (c[key] == f["_fact_key"]) & (c["_salt"] == f["_salt"]) & residual(c, f)
    return c.join(f, cond, "inner").drop("_fact_key", "_salt")
