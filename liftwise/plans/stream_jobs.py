"""Streaming jobs run to completion over the feeds in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from liftwise.sources.sinks import default_output_root, new_run_id
from liftwise.sources.tables import read_table, table_path
from liftwise.streaming import tables as st


def run_delivery_state_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the delivery change feed into the current-state table and return the result."""
    root = out_dir or os.path.join(default_output_root(spark), "streams", new_run_id("deliveries_"))
    q = st.start_delivery_state_stream(spark, table_path(data_dir, "delivery_updates"),
                                       os.path.join(root, "changes"), os.path.join(root, "_checkpoint"))
    q.awaitTermination()
    return st.current_delivery_state(spark, read_table(spark, data_dir, "deliveries"), os.path.join(root, "changes"))


def run_visit_daily_rollup_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the visit feed into the per-user daily rollup and return the result."""
    root = out_dir or os.path.join(default_output_root(spark), "streams", new_run_id("visits_"))
    q = st.start_visit_rollup_stream(spark, table_path(data_dir, "visits"), os.path.join(root, "rollup"),
                                     os.path.join(root, "_checkpoint"))
    q.awaitTermination()
    return st.current_visit_rollup(spark, os.path.join(root, "rollup"))
