"""Packing documents into sequences of a fixed length, planned on the histogram of lengths.

The plan says how many sequences hold which combination of lengths. The linear
program over all combinations ("configurations") is solved by multiplicative
weights: lengths that are still badly covered get a high price, and a knapsack
dynamic program finds the combinations worth most at these prices. The solution
is rounded down, and best fit places what remains. Only the histogram, which has
at most as many rows as a sequence has tokens, reaches the driver; pieces find
their places from the plan by their rank among pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftwise.llm.stages import stored
from liftwise.llm.tokens import token_ids

Plan = list[tuple[tuple[tuple[int, int], ...], int]]  # ((length, times), ...) and the number of such sequences


def _knapsack(prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The best value within each capacity, and the length that it takes last (0: none). prices[length] is 0 where there is none."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for c in range(1, capacity + 1):
        values = prices[1 : c + 1] + best[c - 1 :: -1]
        k = int(values.argmax())
        if values[k] > best[c - 1]:
            best[c], last[c] = values[k], k + 1
        else:
            best[c], last[c] = best[c - 1], 0
    return best, last


def _taken(last: np.ndarray, space: int) -> Counter:
    lengths = Counter()
    while space > 0:
        if last[space]:
            lengths[int(last[space])] += 1
            space -= int(last[space])
        else:
            space -= 1
    return lengths


def solve_configurations(histogram: dict[int, int], capacity: int, rounds: int = 60, step: float = 0.2) -> dict[tuple, float]:
    """A fractional solution: how many sequences of each configuration cover the histogram.

    Each round prices lengths by exp(-coverage), takes for every length the best
    configuration that holds it, and uses those within 5% of the best value. In
    the end, amounts are scaled so that lengths are covered once on average.
    """
    lengths = np.array(sorted(histogram))
    demand = np.zeros(capacity + 1)
    demand[lengths] = [histogram[n] for n in lengths.tolist()]
    covered, used = np.zeros(capacity + 1), defaultdict(float)
    for _ in range(rounds):
        share = covered[lengths] / demand[lengths]
        prices = np.zeros(capacity + 1)
        prices[lengths] = lengths * np.exp(-(share - share.min()) / step) / capacity
        best, last = _knapsack(prices, capacity)
        value = prices[lengths] + best[capacity - lengths]
        chosen = set()
        for length in lengths[value >= 0.95 * best[capacity]].tolist():
            chosen.add(tuple(sorted((Counter([length]) + _taken(last, capacity - length)).items())))
        holders = Counter()
        for config in chosen:
            for length, times in config:
                holders[length] += times
        for config in chosen:
            amount = step * min(demand[length] / holders[length] for length, _ in config)
            used[config] += amount
            for length, times in config:
                covered[length] += amount * times
    times_covered = (covered[lengths] / demand[lengths]).mean()
    return {config: amount / times_covered for config, amount in used.items()}


def best_fit(histogram: dict[int, int], capacity: int) -> Plan:
    """Longest first, each into the fullest sequence that has room; equal lengths and sequences go together."""
    open_: dict[int, Counter] = defaultdict(Counter)  # by free space
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        if left <= 0:
            continue
        for space in sorted(s for s in open_ if s >= length):
            for config, n in list(open_[space].items()):
                times = space // length
                while left and n and times:
                    full = min(n, left // times)
                    if full:
                        open_[space][config] -= full
                        n -= full
                        open_[space - times * length][(*config, (length, times))] += full
                        left -= full * times
                    times = min(times - 1, left)
                if not open_[space][config]:
                    del open_[space][config]
            if not left:
                break
        times = capacity // length
        if left // times:
            open_[capacity - times * length][((length, times),)] += left // times
        if left % times:
            open_[capacity - left % times * length][((length, left % times),)] += 1
    return [(config, n) for configs in open_.values() for config, n in configs.items() if n]


def plan_sequences(histogram: dict[int, int], capacity: int) -> Plan:
    """Configurations and how often to use them, so that every piece of the histogram has one place."""
    left, plan = dict(histogram), []
    for config, amount in sorted(solve_configurations(histogram, capacity).items(), key=lambda x: (-x[1], x[0])) if histogram else ():
        n = min(int(amount), *(left[length] // times for length, times in config))
        if n:
            plan.append((config, n))
            for length, times in config:
                left[length] -= n * times
    return plan + best_fit(left, capacity)


def token_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Each document's ids and `end_id`, cut only where they exceed `capacity`; then only the first piece may be shorter."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = token_ids(definition)
        for batch in batches:
            rows = []
            for doc_id, ids in tokenizer.of_rows(batch):
                ids += end
                n = len(ids) // 4
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int, ranked_together: int = 20_000) -> DataFrame:
    """`pieces` (with `doc_id`, `piece` and `length`) and their `sequence_id` and `offset`.

    Pieces of one length are ranked in groups of about `ranked_together` rows,
    whose counts then give each group's first rank.
    """
    pieces = stored(pieces, "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs, first = defaultdict(list), 0
    taken = Counter()
    for config, n in plan_sequences(histogram, capacity):
        offset = 0
        for length, times in config:
            runs[length].append((taken[length], first, times, offset))
            taken[length] += n * times
            offset += length * times
        first += n
    places = {length: np.array(own, np.int64).T for length, own in runs.items()}

    groups = 1 + max(histogram.values(), default=0) // ranked_together
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = grouped.groupBy("length", "_group").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count")
    rank = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = grouped.withColumn("_rank", rank.cast("long")).join(
        sizes.select("length", "_group", before.alias("_before")), ["length", "_group"])
    ranked = ranked.select(*pieces.columns, (F.col("_before") + F.col("_rank") - 1).alias("_rank"))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            sequence, offset = np.empty_like(rank), np.empty_like(rank)
            order = np.argsort(length, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
                if len(own):
                    since, start, times, at = places[int(length[own[0]])]
                    run = np.searchsorted(since, rank[own], side="right") - 1
                    turn = rank[own] - since[run]
                    sequence[own] = start[run] + turn // times[run]
                    offset[own] = at[run] + turn % times[run] * length[own]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes) + ", sequence_id long, offset long"
    return ranked.mapInArrow(place, schema)
