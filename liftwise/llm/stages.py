"""Stage tables in the shared folder, which cut a job's lineage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from liftwise.session import scratch_dir
from liftwise.sources.sinks import materialize, new_run_id


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written below the session's `spark.checkpoint.dir` and read back.

    What follows starts from the stored rows, so a lost executor costs only the
    tasks it was running.
    """
    return materialize(df, os.path.join(scratch_dir(df.sparkSession, "liftwise-stages"), new_run_id(f"{name}-")))
