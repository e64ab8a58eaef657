"""Removal of passages of lines that occur more than once in a corpus.

A passage of several lines repeats where its pairs of neighbouring lines do, so
all pairs are compared, whatever surrounds them, and no choice of chunk ends can
miss one. Long lines count alone too. Passages whose digests repeat are compared
byte by byte, and all but the first occurrence, by document id and place, may
go. The lines of a first occurrence always stay, so each repeated passage remains
whole somewhere. Lines go where enough words do in a row: closing brackets and
the like are no repeated passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.llm.stages import stored

LONG_LINE_WORDS, LEAST_WORDS = 50, 10
_NEXT_LINE = re.compile(r"\n(?=[^\S\n]*\S)")


def line_chunks(text: str | None) -> list[str]:
    """The text's lines, which joined give the text. Blank lines belong to the line before them."""
    lines = _NEXT_LINE.split(text) if text else []
    return [line + "\n" for line in lines[:-1]] + lines[-1:]


def passages(text: str | None) -> list[dict[str, int | str]]:
    """What may be removed where it repeats: long lines, and pairs of neighbours of which one is short. `first` and `last` count lines."""
    lines = line_chunks(text)
    alone = [len(line.split()) >= LONG_LINE_WORDS for line in lines]
    found = [(i, i, line) for i, line in enumerate(lines) if alone[i]]
    found += [(i, i + 1, lines[i] + lines[i + 1]) for i in range(len(lines) - 1) if lines[i].strip() and not (alone[i] and alone[i + 1])]
    # A text's last line has no closing newline, so bodies are compared without closing newlines.
    return [{"first": a, "last": b, "body": body.rstrip("\n")} for a, b, body in found]


def _passage_rows(texts: DataFrame) -> DataFrame:
    """`digest`, `body` and `at` (the text's id and version, and the lines) of each passage."""
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("body", pa.string())]))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([passages(t) for t in batch.column(2).to_pylist()], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], found], ["id", "version", "found"])

    rows = texts.mapInArrow(cut, "id long, version long, found array<struct<first: int, last: int, body: string>>")
    rows = rows.select("id", "version", F.explode("found").alias("one")).select("id", "version", "one.*")
    return rows.select(F.md5("body").alias("digest"), "body", F.struct("id", "version", "first", "last").alias("at"))


def without_lines(text: str | None, places: list[int]) -> tuple[str, int, int]:
    """The text without the lines at `places` that hold `LEAST_WORDS` words or more in a row, its number of lines, and of those removed."""
    lines, chosen = line_chunks(text), set(places)
    kept, removed = [], 0
    for goes, run in groupby(range(len(lines)), chosen.__contains__):
        run = [lines[i] for i in run]
        if goes and sum(len(line.split()) for line in run) >= LEAST_WORDS:
            removed += len(run)
        else:
            kept += run
    return "".join(kept), len(lines), removed


def _rebuilt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [without_lines(t, p or []) for t, p in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([f[0] for f in found], pa.string()), *(pa.array([f[i] for f in found], pa.int32()) for i in (1, 2)),
        ], ["id", "text", "n_chunks", "n_removed"])


def drop_repeated_chunks(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id, its text without lines of passages that occur earlier, `n_chunks` (lines that aren't blank) and `n_removed`.

    A passage has several lines, or one line with at least `LONG_LINE_WORDS`
    words, and goes with `LEAST_WORDS` words or more. Each repeated
    passage stays whole where it comes first. A missing text becomes an empty one.
    """
    # `version` tells texts apart that share an id.
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("version"), F.col(text_column).alias("text"))
    rows = _passage_rows(texts)
    repeated = rows.groupBy("digest").agg(F.min("at").alias("a"), F.max("at").alias("b")).filter("a != b").select("digest")
    candidates = stored(rows.join(stored(repeated, "digests"), "digest"), "chunks")
    first = candidates.groupBy("digest", "body").agg(F.min("at").alias("earliest"))
    places = candidates.join(first, ["digest", "body"]).select("at.*", (F.col("at") == F.col("earliest")).alias("stays"))
    lines = places.select("id", "version", F.explode(F.sequence("first", "last")).alias("place"), "stays").groupBy(
        "id", "version", "place").agg(F.max("stays").alias("stays"))
    removed = lines.filter("not stays").groupBy("id", "version").agg(F.collect_list("place").alias("removed"))
    same = [texts["id"].eqNullSafe(removed["id"]), texts["version"] == removed["version"]]
    return texts.join(removed, same, "left").select(texts["id"], "text", "removed").mapInArrow(
        _rebuilt, "id long, text string, n_chunks int, n_removed int").select(
        F.col("id").alias(id_column), F.col("text").alias(text_column), "n_chunks", "n_removed")
