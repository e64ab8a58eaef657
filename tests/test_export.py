"""The analysis table as a CSV file: nothing changes on the way, and broken files don't pass."""

import glob
import math

import pytest
from pyspark.sql import functions as F

from liftwise.plans import feature_jobs, forest_jobs, study_jobs
from liftwise.sources.tables import STUDY_FEATURES, SchemaMismatch, read_checked_csv


def same(a, b):
    return a == b or isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b)


def table(spark, rows):
    """Analysis rows of (user, arm, spend, tip); all other features are NULL."""
    others = [f"cast(null as double) as {name}" for name in STUDY_FEATURES if name not in ("tip", "is_wao")]
    return spark.createDataFrame(rows, "user_id long, variant int, reporting_gtv_l28 double, tip double").selectExpr(
        "*", "timestamp_ntz'2025-06-02 00:00:00' as created_at_pt", "true as is_wao", *others)


def test_units_are_dropped_with_a_reason(spark):
    rows = [(1, 1, 2.5, 0.1), (2, 0, 0.0, None), (2, 0, 0.0, None), (3, 2, 1.0, 1.0), (4, None, 1.0, 1.0), (None, 1, 1.0, 1.0), (5, 0, None, float("nan"))]
    kept, dropped = study_jobs.export_units(table(spark, rows))
    found = {r.unit_key: (r.is_wao, r.tip, r.reporting_gtv_l28, r.variant, r.gtv_l28) for r in kept.collect()}
    assert set(found) == {"1_2025-06-02T00:00:00.000000", "5_2025-06-02T00:00:00.000000"}
    assert found["1_2025-06-02T00:00:00.000000"] == (1.0, 0.1, 2.5, 1, None)
    assert sorted((r.unit_key or "")[:2] + r.reason for r in dropped.collect()) == [
        "2_unit on several rows", "3_treatment not 0/1", "4_treatment not 0/1", "no user or time"]


def test_values_survive_the_file(spark, tmp_path):
    values = [None, float("nan"), 0.1 + 0.2, 1e-320, -0.0, 1.7976931348623157e308, 123456789.12345679]
    kept, _ = study_jobs.export_units(table(spark, [(i, i % 2, v, v) for i, v in enumerate(values)]))
    path = str(tmp_path / "units.csv")
    kept.write.option("header", True).csv(path)
    found = {r.unit_key: r for r in forest_jobs.read_export(spark, path).collect()}
    assert len(found) == len(values)
    for row in kept.collect():
        assert all(same(a, b) for a, b in zip(row, found[row.unit_key], strict=True))
    units, features = forest_jobs.load_analysis_export(spark, path)
    assert features == STUDY_FEATURES and dict(units.dtypes)["tip"] == "double"


def test_wrong_headers_and_broken_lines(spark, tmp_path):
    # The lines are broken on purpose, for the test.
    path = tmp_path / "some.csv"
    path.write_text("a,b\nx,1.5\ny,\nz,many\nw,1,2\nv\n")
    rows, broken = read_checked_csv(spark, str(path), "a string, b double")
    assert sorted(map(tuple, rows.collect())) == [("x", 1.5), ("y", None)]
    assert sorted(r.line for r in broken.collect()) == ["v", "w,1,2", "z,many"]
    with pytest.raises(SchemaMismatch):
        read_checked_csv(spark, str(path), "a string, c double")


def test_study_file_holds_the_analysis_table(spark, sf0001, tmp_path):
    found = study_jobs.run_forest_study_csv(spark, sf0001, str(tmp_path))
    units = feature_jobs.run_analysis_table(spark, sf0001).filter("variant in (0, 1)").groupBy("user_id", "created_at_pt").agg(
        F.count(F.lit(1)).alias("n"), F.sum("tip").cast("double").alias("tip")).filter("n = 1")
    assert found.count() == found.select("unit_key").distinct().count() == units.count() > 0
    assert found.agg(F.sum("tip")).first()[0] == pytest.approx(units.agg(F.sum("tip")).first()[0])
    assert len(glob.glob(f"{tmp_path}/forest_study_dropped_units_*")) == 1
