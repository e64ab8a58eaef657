"""Exact deduplication by Grace hash partitioning.

Rows are dealt out by a hash of the text. Where the distinct texts of a task
don't fit into memory, they are split over spill files by another hash, file by
file and level by level, until a bucket's distinct texts fit. In memory a Python
dict holds them: an open-addressing table that compares complete texts whenever
hashes agree.

The same fold first runs on each input partition, so of a group of copies,
however large, only one row leaves each partition.
"""

from __future__ import annotations

import itertools
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_OUT = 16


def _read(file) -> Iterator[list]:
    file.seek(0)
    with file:
        while True:
            try:
                yield pickle.load(file)
            except EOFError:
                return


def fold_copies(rows: Iterable[list], memory_bytes: int, level: int = 0) -> Iterator[list]:
    """One [text, id, copies, ...] of each distinct text: the row with the largest id, with all copies counted."""
    rows, table, held = iter(rows), {}, 0
    for row in rows:
        kept = table.get(row[0])
        if kept is None:
            table[row[0]] = row
            held += 200 + 2 * len(row[0])
            if held > memory_bytes and len(table) > 1:
                break
        else:
            copies = kept[2] + row[2]
            if kept[1] is None or (row[1] is not None and row[1] > kept[1]):
                table[row[0]] = kept = row
            kept[2] = copies
    else:
        yield from table.values()
        return
    files = [tempfile.TemporaryFile() for _ in range(FAN_OUT)]
    for row in itertools.chain(table.values(), rows):
        pickle.dump(row, files[xxhash.xxh3_64_intdigest(row[0], seed=level) % FAN_OUT], protocol=5)
    del table
    for file in files:
        yield from fold_copies(_read(file), memory_bytes, level + 1)


def _batches(rows: Iterable[list], schema: pa.Schema, batch_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 50 + len(row[0])
        if size > batch_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def distinct_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   memory_bytes: int = 128 << 20) -> DataFrame:
    """One row per distinct text: `text`, `id`, `copies`, `was_null` and `rest`, a struct of the other columns.

    The row with the largest id stays; rows without an id stay only where no
    copy has one, and of rows that share text and id, any one. A missing text
    counts as an empty one. `memory_bytes` bounds the texts that a task holds.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_column]
    rows = docs.select(
        F.coalesce(text_column, F.lit("")).alias("text"), F.col(id_column).cast("long").alias("id"),
        F.lit(1).cast("long").alias("copies"), F.col(text_column).isNull().alias("was_null"), F.struct(*rest).alias("rest"),
    )

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, rows = None, ()
        first = next(batches, None)
        if first is None:
            return
        schema = first.schema
        rows = (list(row) for b in itertools.chain([first], batches) for row in zip(*(c.to_pylist() for c in b.columns)))
        yield from _batches(fold_copies(rows, memory_bytes), schema)

    once = rows.mapInArrow(fold, rows.schema)
    return once.repartition(F.xxhash64("text")).mapInArrow(fold, rows.schema)


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """`docs` with one row of each group of equal texts, the one with the largest id; columns as they were."""
    kept = distinct_texts(docs, id_column, text_column, **options)
    return kept.select(*[
        F.when(~F.col("was_null"), F.col("text")).alias(c) if c == text_column else F.col("rest")[c].alias(c)
        for c in docs.columns
    ])


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """One row per row of `docs`, with the group of equal texts that it belongs to.

    Columns: the id, `keep_id` (the id that stays), `group_size`, `kept` and
    `text_sha256` of the text in UTF-8. Rows that share text and id share all
    columns.
    """
    digest = F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256)
    groups = distinct_texts(docs.select(id_column, text_column), id_column, text_column, **options).select(
        F.sha2("text", 256).alias("text_sha256"), F.col("id").alias("keep_id"), F.col("copies").alias("group_size"))
    return docs.select(id_column, digest.alias("text_sha256")).join(groups, "text_sha256").select(
        id_column, "keep_id", "group_size", F.col(id_column).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
