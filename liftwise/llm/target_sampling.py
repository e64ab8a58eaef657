"""Draws documents that resemble a target, by importance resampling.

Words come from an untrained pre-tokenizer of the `tokenizers` library, with the
places where they start and end. Windows over those places give runs of words,
which count in hashed buckets. A bucket that is more common in the target than in
the corpus gains, and a document's weight is the mean gain of its runs. Seeded
Gumbel noise on the weights turns taking the highest scores into drawing without
replacement, with chances in proportion to the weights' exponentials.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftwise.llm.stages import stored

# All characters but the ASCII ones that aren't digits or small letters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
KNOWN_RUNS = 500_000


class RunBuckets:
    """Gives the buckets of all runs of one to `longest` words in a text, as little-endian unsigned 32-bit integers."""

    def __init__(self, longest: int, buckets: int):
        from tokenizers import Regex
        from tokenizers.pre_tokenizers import Split

        self._words = Split(Regex(WORD), "removed", invert=True).pre_tokenize_str
        self._longest, self._buckets = longest, buckets
        self._known: dict[str, int] = {}

    def _of_runs(self, runs: list[str]) -> list[int]:
        try:
            return list(map(self._known.__getitem__, runs))
        except KeyError:
            new = set(runs)
            if len(self._known) + len(new) > KNOWN_RUNS:
                self._known.clear()
            self._known.update((run, crc32(run.encode()) % self._buckets) for run in new)
            return list(map(self._known.__getitem__, runs))

    def of(self, text: str | None) -> tuple[int, bytes]:
        """The number of words, and the buckets of all runs."""
        lower = (text or "").encode().lower().decode()  # changes ASCII letters only
        words = self._words(lower)
        found = self._of_runs([word for word, _ in words])
        places = [place for _, place in words] if self._longest > 1 else []
        for n in range(2, self._longest + 1):
            windows = (places[i : i + n] for i in range(len(places) - n + 1))
            found += self._of_runs([" ".join([lower[a:b] for a, b in window]) for window in windows])
        return len(words), np.array(found, "<u4").tobytes()


def run_buckets(texts: DataFrame, id_column: str, text_column: str, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """`id`, `n_words` and `runs` (the buckets, packed) of each row; a missing text has none."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = RunBuckets(longest, buckets)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows = [find.of(text.as_py()) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([n for n, _ in rows], pa.int64()), pa.array([runs for _, runs in rows], pa.binary())],
                    ["id", "n_words", "runs"])

    columns = texts.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return columns.mapInArrow(count, "id long, n_words long, runs binary")


def bucket_counts(runs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """`bucket` and how often it occurs in a table of `runs`. Each task sends one row for each bucket at most."""

    def total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for one in batch.column(0):
                counts += np.bincount(np.frombuffer(one.as_py(), "<u4"), minlength=buckets) if len(one.as_py()) > 4 * buckets else 0
            short = b"".join(one.as_py() for one in batch.column(0) if len(one.as_py()) <= 4 * buckets)
            counts += np.bincount(np.frombuffer(short, "<u4"), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["bucket", "n"])

    return runs.select("runs").mapInArrow(total, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, every count raised by one."""
    # Both tables have one row for each bucket at most.
    rows = corpus.withColumn("target", F.lit(0)).unionByName(target.withColumn("target", F.lit(1))).collect()
    counts = np.zeros((2, buckets))
    for bucket, n, side in rows:
        counts[side, bucket] = n
    (s, t), (all_s, all_t) = counts, counts.sum(axis=1)
    return np.floor(1000 * np.log((t + 1) * (all_s + buckets) / ((s + 1) * (all_t + buckets)))).astype(np.int64)


def _weights(runs: DataFrame, gains: np.ndarray) -> DataFrame:
    """`id`, `n_words`, `n_features` and `weight`, the mean gain of a row's runs, rounded down; 0 without runs."""

    def mean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(one.as_py(), "<u4") for one in batch.column(2)]
            weight = [int(gains[one].sum()) // len(one) if len(one) else 0 for one in found]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(map(len, found), pa.int64()), pa.array(weight, pa.int64())],
                                             ["id", "n_words", "n_features", "weight"])

    return runs.mapInArrow(mean, "id long, n_words long, n_features long, weight long")


def _noise(seed: int, key: Column) -> Column:
    """Thousandths of a Gumbel variate, rounded down, from a digest of the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def _with_ranks(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Adds `rank` to the rows drawn.

    Scores are whole numbers within narrow bounds, so counts of each score tell
    where its rows start in the order; only rows with equal scores are sorted.
    """
    fit = scored.filter(F.col("n_words") >= least_words)
    scores = fit.groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    above = Window.orderBy(F.desc("score"))
    starts = scores.select("score", (F.sum("n").over(above) - F.col("n")).alias("before"), F.sum("n").over(Window.partitionBy()).alias("fit"))
    starts = starts.select("score", "before", F.expr(f"fit * {int(percent)} div 100").alias("drawn")).filter("before < drawn")
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.col("id").asc_nulls_last(), "row"))
    ranked = fit.join(F.broadcast(starts), "score").withColumn("rank", F.col("before") + place).filter("rank <= drawn")
    return scored.join(ranked.select("row", F.col("rank").cast("long")), "row", "left")


def draw_for_target(docs: DataFrame, target: DataFrame, percent: int, seed: int, longest: int = 1, buckets: int = BUCKETS,
                    least_words: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id, `n_features`, `weight`, `score` and `rank`, which is null for rows that weren't drawn.

    Of the rows with at least `least_words` words, `percent` in a hundred are
    drawn, those with the highest scores, and smaller ids first among equals. A
    missing text has no words and weight 0. Rows that repeat are rows of their
    own, with equal scores. `target` needs the text column alone; an empty one
    favours words that are rare in the corpus.
    """
    runs = stored(run_buckets(docs, id_column, text_column, longest, buckets), "runs")
    wanted = run_buckets(target.select(F.lit(0).alias("id"), text_column), "id", text_column, longest, buckets)
    gains = bucket_gains(bucket_counts(runs, buckets), bucket_counts(wanted, buckets), buckets)
    scored = _weights(runs, gains).select("*", (F.col("weight") + _noise(seed, F.col("id"))).alias("score"))
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    return _with_ranks(scored, percent, least_words).select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")
