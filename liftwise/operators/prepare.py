"""Preparing an analysis table for estimation: validation, encoding, design matrix and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.functions import keyed_uniform

# Text removed from column names of exported tables: a metric-cast suffix and a snapshot alias prefix.
CAST_SUFFIX = ":overall::numeric(10,2)"
ALIAS_PREFIX = "fuga."


class DuplicateColumns(ValueError):
    """Two columns normalise to the same name."""


def normalize_name(name: str, strip: tuple[str, ...] = (CAST_SUFFIX, ALIAS_PREFIX)) -> str:
    """Lower-case a column name, then remove each text in `strip` (plain text, not patterns)."""
    out = name.lower()
    for text in strip:
        out = out.replace(text, "")
    return out


def normalize_columns(df: DataFrame, strip: tuple[str, ...] = (CAST_SUFFIX, ALIAS_PREFIX)) -> DataFrame:
    """Rename every column with `normalize_name`; fail if two names collide."""
    names = [normalize_name(c, strip) for c in df.columns]
    seen: dict[str, str] = {}
    for orig, new in zip(df.columns, names):
        if new in seen:
            raise DuplicateColumns(f"columns {seen[new]!r} and {orig!r} both normalise to {new!r}")
        seen[new] = orig
    return df.toDF(*names)


def column_name_map(df: DataFrame, strip: tuple[str, ...] = (CAST_SUFFIX, ALIAS_PREFIX)) -> list[tuple[int, str, str]]:
    """(position, original, normalized) for each column; raises on collisions."""
    normalize_columns(df, strip)
    return [(i + 1, c, normalize_name(c, strip)) for i, c in enumerate(df.columns)]


def unique_units(df: DataFrame, key: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """Distinct rows split into (keys held by one row, rows of keys held by several).

    The count per key is a partial aggregation, so a key with many copies
    never gathers its rows in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rows = df.distinct()
    others = [c for c in df.columns if c not in keys]
    grouped = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n_rows"),
        *[F.first(c).alias(c) for c in others],
    )
    single = grouped.filter(F.col("_n_rows") == 1).select(*df.columns)
    dup_keys = grouped.filter(F.col("_n_rows") > 1).select(*keys)
    duplicated = rows.join(dup_keys, keys, "left_semi")
    return single, duplicated


def validate_study_units(df: DataFrame, key: str = "unit_id", treatment: str = "variant") -> tuple[DataFrame, DataFrame]:
    """Units fit for estimation and quarantined rows with a reason.

    Exact repeats count once. Rows whose treatment is not 0 or 1 are
    rejected, and so are all rows of a key still held by several distinct
    rows. NULL features and outcomes are kept.
    """
    single, duplicated = unique_units(df, key)
    arm_ok = F.coalesce(F.col(treatment).isin(0, 1), F.lit(False))
    kept = single.filter(arm_ok)
    bad_arm = single.filter(~arm_ok).withColumn("reason", F.lit("treatment not 0/1"))
    dup = duplicated.withColumn("reason", F.lit("unit on several rows"))
    return kept, bad_arm.unionByName(dup)


def study_sample(df: DataFrame, key: str = "unit_id", treatment: str = "variant") -> DataFrame:
    """The estimation sample: distinct rows, keys on several rows dropped, arms 0 and 1 only."""
    return validate_study_units(df, key, treatment)[0]


def complete_outcomes(df: DataFrame, outcome: str = "reporting_gtv_l28") -> DataFrame:
    return df.filter(F.col(outcome).isNotNull())


def split_arms(df: DataFrame, treatment: str = "variant") -> tuple[DataFrame, DataFrame]:
    """(control rows, treated rows); rows of any other arm fall out."""
    return df.filter(F.col(treatment) == 0), df.filter(F.col(treatment) == 1)


def label_arms(df: DataFrame, treatment: str = "variant") -> DataFrame:
    """Rows of arms 0 and 1, as often as they appear, with arm 'control' or 'treated'."""
    return df.filter(F.col(treatment).isin(0, 1)).withColumn(
        "arm", F.when(F.col(treatment) == 1, F.lit("treated")).otherwise(F.lit("control"))
    )


def category_levels(df: DataFrame, column: str, max_levels: int | None = None) -> list[str]:
    """Distinct non-NULL values in code-point order; with `max_levels`, fails if there are more."""
    levels = df.select(column).filter(F.col(column).isNotNull()).distinct()
    values = [r[0] for r in (levels if max_levels is None else levels.limit(max_levels + 1)).collect()]
    if max_levels is not None and len(values) > max_levels:
        raise ValueError(f"{column} has more than {max_levels} levels")
    return sorted(values, key=lambda s: [ord(ch) for ch in s])


def one_hot(df: DataFrame, columns: list[str], drop_first: bool = True, keep: list[str] | None = None) -> DataFrame:
    """0/1 indicator columns `<col>_<level>` per categorical column.

    Levels are the distinct non-NULL values in code-point order; the first is
    dropped when `drop_first`. NULL gives 0 in every indicator of its column.
    """
    out = [F.col(c) for c in (keep if keep is not None else [c for c in df.columns if c not in columns])]
    for c in columns:
        levels = category_levels(df, c)
        if drop_first:
            levels = levels[1:]
        out += [F.coalesce((F.col(c) == F.lit(lv)).cast("int"), F.lit(0)).alias(f"{c}_{lv}") for lv in levels]
    return df.select(*out)


def feature_array(columns: list[str]):
    """Features as array<double>; NULL and NaN become 0 and booleans 0/1."""
    parts = []
    for c in columns:
        x = F.col(c).cast("double")
        parts.append(F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x))
    return F.array(*parts)


def design_matrix(df: DataFrame, features: list[str], key: str = "unit_id", treatment: str = "variant",
                  outcomes: list[str] | None = None) -> DataFrame:
    """One row per unit: key, treatment, outcomes (NULL kept) and `features` as array<double>."""
    outcomes = outcomes if outcomes is not None else ["reporting_gtv_l28"]
    return df.select(key, treatment, *outcomes, feature_array(features).alias("features"))


def holdout_split(df: DataFrame, key: str = "unit_id", test_share: float = 0.3, seed: int | str = 77) -> DataFrame:
    """Mark about `test_share` of units as holdout (`is_test`), from the key and seed alone.

    The keyed draw does not depend on row order or partitioning, so reruns
    and retries give the same split.
    """
    return df.withColumn("is_test", keyed_uniform(f"holdout{seed}", F.col(key)) < F.lit(test_share))
