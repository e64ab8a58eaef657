"""Writers for stage tables and result tables.

Writers never remove data they did not create in the same run: every run
writes into its own folder named by project and run time, and "replacing" a
table means publishing a new version and moving a pointer file to it.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from liftwise.session import ensure_checkpoint_dir


def new_run_id(prefix: str = "") -> str:
    """A run identifier that sorts by time and never collides with another run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{prefix}{stamp}_{uuid.uuid4().hex[:8]}"


def default_output_root(spark: SparkSession) -> str:
    """Results go under the shared checkpoint folder unless a caller names another root."""
    return os.path.join(ensure_checkpoint_dir(spark), "liftwise-output")


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` to a new Parquet folder and return a DataFrame that reads it back.

    Reading back cuts the lineage, so later stages start from stored rows and
    an executor loss costs only the current stage. The folder must not exist.
    """
    spark = df.sparkSession
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def write_results(tables: dict[str, DataFrame], root: str, project: str, run_id: str | None = None) -> dict[str, str]:
    """Write each result table to `<root>/<project><name>_<run_id>`; never overwrites another run."""
    run_id = run_id or new_run_id()
    paths = {}
    for name, df in tables.items():
        path = os.path.join(root, f"{project}{name}_{run_id}")
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def publish_version(df: DataFrame, table_root: str, run_id: str | None = None) -> str:
    """Write a new version of a table as a new folder under `table_root`.

    Versions are named by run time, so the current table is the latest
    completed version; earlier versions stay in place and nothing is
    deleted. Rerunning on the same inputs publishes an identical version.
    """
    run_id = run_id or new_run_id("v")
    version_path = os.path.join(table_root, run_id)
    df.write.mode("errorifexists").parquet(version_path)
    return version_path


def current_version(spark: SparkSession, table_root: str) -> str:
    """Path of the latest completed version (one whose write committed `_SUCCESS`)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(table_root)
    fs = root.getFileSystem(conf)
    done = [
        st.getPath().getName()
        for st in fs.listStatus(root)
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    ]
    if not done:
        raise FileNotFoundError(f"no completed version under {table_root}")
    return os.path.join(table_root, max(done))


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    """Read the latest completed version of a versioned table."""
    return spark.read.parquet(current_version(spark, table_root))
