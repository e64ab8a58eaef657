"""Streaming tables survive stops and restarts and equal their batch definitions."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from liftwise.operators.deliveries import current_deliveries
from liftwise.operators.sql import reference_sql
from liftwise.sources.tables import read_table
from liftwise.streaming import tables as st
from tests.compare import assert_same_rows, duckdb_result, spark_result


def _write_chunks(df, folder, n_chunks, key):
    """Write the feed as numbered files, rows spread over chunks by a hash (so late rows interleave)."""
    parts = df.withColumn("_chunk", F.pmod(F.xxhash64(key), F.lit(n_chunks)))
    for i in range(n_chunks):
        parts.filter(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(
            os.path.join(folder, f"part-{i:03d}"))


def test_delivery_stream_resumes_and_matches_batch_merge(spark, sf0001):
    updates = read_table(spark, sf0001, "delivery_updates")
    base = read_table(spark, sf0001, "deliveries")
    work = tempfile.mkdtemp(prefix="liftwise-stream-")
    staged = os.path.join(work, "staged")
    _write_chunks(updates, staged, 6, "updated_at")
    feed = os.path.join(work, "feed")
    os.makedirs(feed)
    chunks = sorted(os.listdir(staged))
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")

    for name in chunks[:3]:
        for f in os.listdir(os.path.join(staged, name)):
            if f.endswith(".parquet"):
                os.link(os.path.join(staged, name, f), os.path.join(feed, f"{name}-{f}"))
    st.start_delivery_state_stream(spark, feed, table, ckpt, max_files_per_trigger=1).awaitTermination()
    for name in chunks[3:]:
        for f in os.listdir(os.path.join(staged, name)):
            if f.endswith(".parquet"):
                os.link(os.path.join(staged, name, f), os.path.join(feed, f"{name}-{f}"))
    st.start_delivery_state_stream(spark, feed, table, ckpt, max_files_per_trigger=1).awaitTermination()
    # A restart with nothing new changes nothing.
    st.start_delivery_state_stream(spark, feed, table, ckpt).awaitTermination()

    got = st.current_delivery_state(spark, base, table)
    want = current_deliveries(base, updates)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # Repeated change rows apply once.
    doubled = st.apply_folded(base, st.fold_changes(updates.unionByName(updates)))
    assert doubled.exceptAll(want).count() == 0


def test_visit_rollup_stream_matches_reference(spark, sf0001):
    visits = read_table(spark, sf0001, "visits")
    work = tempfile.mkdtemp(prefix="liftwise-stream-")
    feed = os.path.join(work, "feed")
    # Files in stored (arrival) order: contiguous row ranges of the single input file.
    n = visits.count()
    ordered = visits.coalesce(1).withColumn("_i", F.monotonically_increasing_id())
    for i in range(4):
        ordered.filter((F.col("_i") * 4 / F.lit(n)).cast("int") == i).drop("_i").coalesce(1).write.parquet(
            os.path.join(feed, f"part-{i:03d}"))
    feed = os.path.join(feed, "*")
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    st.start_visit_rollup_stream(spark, feed, table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = spark_result(st.current_visit_rollup(spark, table))
    want = duckdb_result(sf0001, reference_sql("visit_daily_rollup_stream"))
    assert_same_rows(got, want)


def test_late_visits_and_copies_count_once_after_a_restart(spark, sf0001):
    """One visit, made up for the test, arrives two months behind; its copy comes after a restart."""
    visits = read_table(spark, sf0001, "visits")
    schema = visits.schema
    row = lambda visit, day, arrived: (visit, 1, "web", dt.datetime(2025, day, 3, 10), dt.datetime(2025, day, 3, 11), arrived)
    work = tempfile.mkdtemp(prefix="liftwise-stream-")
    table, ckpt, feed = (os.path.join(work, x) for x in ("table", "ckpt", "feed"))
    late = dt.datetime(2025, 7, 20, tzinfo=dt.timezone.utc)
    for i, rows in enumerate([[row(1, 5, late)], [row(2, 5, late - dt.timedelta(days=60))], [row(1, 5, late), row(3, 6, late)]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(feed, f"part-{i}"))
        st.start_visit_rollup_stream(spark, os.path.join(feed, "*"), table, ckpt).awaitTermination()
    found = {r["visit_date"].month: (r["n_visits"], r["visit_hours"]) for r in st.current_visit_rollup(spark, table).collect()}
    assert found == {5: (2, 2), 6: (1, 1)}
