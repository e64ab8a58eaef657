"""Structured Streaming jobs that keep derived tables up to date from append-only feeds.

Both jobs use a streaming aggregation in update mode: Spark keeps the
running aggregate per key in its fault-tolerant state store (under the
query's checkpoint location) and each micro-batch emits the keys whose
aggregate changed. A `foreachBatch` sink appends those rows to the table as
a folder per batch id; the current table is the latest row per key. A batch
replayed after a failure finds its folder already committed and is skipped,
so nothing is lost or applied twice, and a stopped query resumes from its
saved offsets and state. The per-batch folders grow with the number of
batches; a periodic compaction job can rewrite them as one version.

The aggregates are associative and idempotent (maximum, value at the
greatest change order, set union), so late rows take their place by event
order rather than arrival, and repeated rows change nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from liftwise.functions import hours_between
from liftwise.sources.tables import declared_schema


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _committed_attempt(spark: SparkSession, batch_path: str) -> str | None:
    fs, hpath, jvm = _fs(spark, batch_path)
    if not fs.exists(hpath):
        return None
    done = sorted(
        st.getPath().toString() for st in fs.listStatus(hpath)
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    )
    return done[0] if done else None


def _batch_writer(table_root: str):
    """foreachBatch sink: each batch commits once, into its own attempt folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_path = os.path.join(table_root, f"batch={batch_id}")
        if _committed_attempt(spark, batch_path):
            return
        attempt = os.path.join(batch_path, f"attempt={uuid.uuid4().hex}")
        batch.write.mode("errorifexists").parquet(attempt)

    return write


def latest_rows(spark: SparkSession, table_root: str, key: list[str]) -> DataFrame:
    """The current table: for each key, its row from the latest committed batch.

    Only committed attempts are read, so a write cut short by a failure is never seen.
    """
    fs, hpath, _ = _fs(spark, table_root)
    paths = []
    if fs.exists(hpath):
        for st in fs.listStatus(hpath):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("batch="):
                done = _committed_attempt(spark, st.getPath().toString())
                if done:
                    paths.append(done)
    if not paths:
        raise FileNotFoundError(f"no committed batch under {table_root}")
    batches = spark.read.option("basePath", table_root).parquet(*paths)
    w = Window.partitionBy(*key).orderBy(F.col("batch").desc())
    return (
        batches.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1)
        .drop("_rank", "batch", "attempt")
    )


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as an exact glob."""
    if os.path.isfile(path):
        head, tail = os.path.split(path)
        return os.path.join(head, "{" + tail + "}")
    return path


def _ord() -> F.Column:
    return F.struct(
        F.col("updated_at"),
        (F.col("op") == F.lit("delete")).cast("int"),
        F.col("delivery_state").isNotNull().cast("int"), F.col("delivery_state"),
        F.col("tip_amt_usd").isNotNull().cast("int"), F.col("tip_amt_usd"),
    )


def fold_changes(changes: DataFrame) -> DataFrame:
    """Per delivery: deleted at some point, and the last non-NULL state and tip of the updates.

    "Last" is in change order: updated_at, then updates before deletes, then
    state and tip ascending with NULL first.
    """
    ordered = changes.withColumn("_ord", _ord())
    upd = F.col("op") == F.lit("update")
    return ordered.groupBy("delivery_id").agg(
        F.max((F.col("op") == F.lit("delete")).cast("int")).alias("_deleted"),
        F.max_by("delivery_state", F.when(upd & F.col("delivery_state").isNotNull(), F.col("_ord"))).alias("_state"),
        F.max_by("tip_amt_usd", F.when(upd & F.col("tip_amt_usd").isNotNull(), F.col("_ord"))).alias("_tip"),
    )


def apply_folded(deliveries: DataFrame, folded: DataFrame) -> DataFrame:
    """The delivery table with folded changes applied; deleted deliveries removed."""
    cols = deliveries.columns
    base = (
        deliveries.distinct()
        .groupBy("delivery_id")
        .agg(F.max_by(F.struct(*[c for c in cols if c != "delivery_id"]),
                      F.struct(F.col("tip_amt_usd").isNotNull(), F.col("tip_amt_usd"))).alias("r"))
        .select("delivery_id", "r.*")
    )
    merged = base.join(folded, "delivery_id", "left").filter(F.coalesce(F.col("_deleted"), F.lit(0)) == 0)
    return merged.select(
        *[
            F.coalesce(F.col("_state"), F.col("delivery_state")).alias("delivery_state") if c == "delivery_state"
            else F.coalesce(F.col("_tip"), F.col("tip_amt_usd")).alias("tip_amt_usd") if c == "tip_amt_usd"
            else F.col(c)
            for c in cols
        ]
    )


def start_delivery_state_stream(spark: SparkSession, updates_path: str, table_root: str, checkpoint: str,
                                max_files_per_trigger: int | None = None, available_now: bool = True
                                ) -> StreamingQuery:
    """Fold the delivery change feed into per-delivery change state as it arrives."""
    reader = spark.readStream.schema(declared_schema("delivery_updates"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folded = fold_changes(reader.parquet(stream_source_path(updates_path)))
    writer = (
        folded.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(table_root))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_delivery_state(spark: SparkSession, deliveries: DataFrame, table_root: str) -> DataFrame:
    """Current deliveries: the starting table with the latest folded change state applied."""
    try:
        folded = latest_rows(spark, table_root, ["delivery_id"])
    except FileNotFoundError:
        folded = spark.createDataFrame([], "delivery_id bigint, _deleted int, _state string, _tip decimal(12,2)")
    return apply_folded(deliveries, folded)


def daily_visit_rollup(visits: DataFrame) -> DataFrame:
    """Per user and visit date, the distinct visits that started on it.

    Copies of a visit share its start, so they meet in one group, which keeps a
    set; a copy or a late visit counts right however late it arrives. State is
    bounded by each user's visits on a day. Visits ending before they start are
    left out.
    """
    ok = visits.filter(
        F.col("visit_end_date_time_pt").isNull()
        | (F.col("visit_end_date_time_pt") >= F.col("visit_start_date_time_pt"))
    )
    visit = F.struct(
        "visit_id", hours_between("visit_start_date_time_pt", "visit_end_date_time_pt").cast("bigint").alias("hours"),
        F.col("visit_end_date_time_pt").isNull().alias("open"), "platform",
    )
    return ok.groupBy("user_id", F.to_date("visit_start_date_time_pt").alias("visit_date")).agg(
        F.collect_set(visit).alias("_visits"))


def start_visit_rollup_stream(spark: SparkSession, visits_path: str, table_root: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True
                              ) -> StreamingQuery:
    reader = spark.readStream.schema(declared_schema("visits"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rolled = daily_visit_rollup(reader.parquet(stream_source_path(visits_path)))
    writer = (
        rolled.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(table_root))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_visit_rollup(spark: SparkSession, table_root: str) -> DataFrame:
    rows = latest_rows(spark, table_root, ["user_id", "visit_date"])
    hours = F.aggregate("_visits", F.lit(0).cast("bigint"), lambda total, v: total + F.coalesce(v["hours"], F.lit(0).cast("bigint")))
    platforms = F.array_distinct(F.filter(F.transform("_visits", lambda v: v["platform"]), lambda p: p.isNotNull()))
    return rows.select(
        "user_id", "visit_date", F.size("_visits").cast("bigint").alias("n_visits"), hours.alias("visit_hours"),
        F.size(F.filter("_visits", lambda v: v["open"])).cast("bigint").alias("n_open"),
        F.size(platforms).cast("bigint").alias("n_platforms"),
    )
