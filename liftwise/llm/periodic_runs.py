"""Runs of words that repeat with a fixed period, found on a grammar of each text.

A run is a maximal stretch that keeps its smallest period for at least four
periods and six words, such as a phrase that a broken generator repeats over and
over. Each stretch that may hold one is compressed by Re-Pair: rounds replace
the most frequent pairs of neighbouring symbols by new ones until one is left.
Every run crosses the middle of exactly one symbol that holds all of it, so runs
are sought once for each symbol, around its middle, and carried over to all places
where the symbol stands. Of those that overlap with one period, the longest stay.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_PERIODS = 6, 4
TEXT_BYTES = 4 << 20
_ODD, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _stretches(ids: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that runs may hold, and the stretch that each is in, from word ids and the text of each word.

    A run of four periods holds each of its pairs at least three times. So texts
    are cut at pairs that are rarer, and the rest again, until nothing changes.
    """
    places, group = np.arange(len(ids)), text
    while len(places):
        code = (ids[places[:-1]].astype(np.uint64) * _ODD + ids[places[1:]].astype(np.uint64)) * _MIX + group[:-1].astype(np.uint64)
        slot = ((code * _ODD) >> np.uint64(42)).astype(np.int64)
        joined = (group[1:] == group[:-1]) & (places[1:] == places[:-1] + 1)
        # Pairs that share a slot can only keep a stretch longer than need be.
        joined &= np.bincount(slot[joined], minlength=1 << 22)[slot] >= LEAST_PERIODS - 1
        ends = np.flatnonzero(np.concatenate([~joined, [True]])) + 1
        size = np.diff(ends, prepend=0)
        keep, before = np.repeat(size >= LEAST_WORDS, size), group
        group = np.repeat(np.arange(len(size)), size)
        if keep.all() and len(size) == 1 + np.count_nonzero(np.diff(before)):
            break
        places, group = places[keep], group[keep]
    return places, group


def _derivation(words: np.ndarray, stretch: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each pair that Re-Pair replaced: its new symbol, its start, and the lengths of its two halves.

    Stretches share their symbols, but no pair spans two of them.
    """
    symbols, start, length = np.unique(words, return_inverse=True)[1], np.arange(len(words)), np.ones(len(words), np.int64)
    fresh, nodes = int(symbols.max()) + 1, []
    while (inside := stretch[1:] == stretch[:-1]).any():
        pairs = np.where(inside, symbols[:-1] * fresh + symbols[1:], -1)
        _, pair, count = np.unique(pairs, return_inverse=True, return_counts=True)
        if not inside.all():
            count[0] = 0
        # All pairs about as frequent as the most frequent one are replaced together; where two overlap, a fixed order decides.
        order = np.where(count * 2 >= count.max(), np.random.default_rng(fresh).permutation(len(count)) + 1, 0)[pair]
        same = np.concatenate([[False], pair[1:] == pair[:-1]])
        at = np.arange(len(pair))
        even = (at - np.maximum.accumulate(np.where(same, 0, at))) % 2 == 0
        before, after = np.concatenate([[0], order[:-1]]), np.concatenate([order[1:], [0]])
        chosen = np.flatnonzero((order > 0) & even & (same | (order > before)) & (np.append(same[1:], False) | (order > after)))
        kinds, new = np.unique(pair[chosen], return_inverse=True)
        nodes.append((new + fresh, start[chosen], length[chosen], length[chosen + 1]))
        symbols[chosen] = new + fresh
        length[chosen] += length[chosen + 1]
        fresh += len(kinds)
        left = np.ones(len(symbols), bool)
        left[chosen + 1] = False
        symbols, start, length, stretch = symbols[left], start[left], length[left], stretch[left]
    return tuple(map(np.concatenate, zip(*nodes, strict=True)))


class _Equality:
    """Compares parts of one word sequence by fingerprints."""

    def __init__(self, words: np.ndarray):
        value = (words.astype(np.uint64) + np.uint64(1)) * _ODD
        value = (value ^ (value >> np.uint64(31))) * _MIX
        self.power = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(words), _ODD)]), dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((value ^ (value >> np.uint64(32))) * self.power[:-1], dtype=np.uint64)])

    def equal(self, a: np.ndarray, gap: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Whether the `n` words from `a` equal those that start `gap` later."""
        return (self.sums[a + n] - self.sums[a]) * self.power[gap] == self.sums[a + gap + n] - self.sums[a + gap]

    def reach(self, a: np.ndarray, gap: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words after `a` (or before it), up to `most`, equal those `gap` later."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self.equal(a - middle if back else a, gap, middle)
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def _longest(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """Intervals that no other one with the same period contains, each with its smallest period."""
    order = np.lexsort([-end, start, period])
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(end + period * (int(end.max()) + 1))
    keep = np.concatenate([[True], reach[1:] > reach[:-1]])
    start, end, period = start[keep], end[keep], period[keep]
    order = np.lexsort([period, end, start])
    start, end, period = start[order], end[order], period[order]
    keep = np.concatenate([[True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])])
    return start[keep], end[keep], period[keep]


def grammar_runs(words: np.ndarray, stretch: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in sequences of word ids, each with its own number in `stretch`."""
    if not len(words):
        return []
    symbol, start, left, right = _derivation(words, stretch)
    by_symbol = np.argsort(symbol, kind="stable")
    _, first, uses = np.unique(symbol[by_symbol], return_index=True, return_counts=True)
    one = by_symbol[first]
    # A run has two periods on one side of the middle at least: all squares that end or start there.
    tries = np.concatenate([left[one] // 2, right[one] // 2])
    rule = np.repeat(np.tile(np.arange(len(one)), 2), tries)
    period = np.arange(len(rule)) - np.repeat(np.cumsum(tries) - tries, tries) + 1
    middle = (start + left)[one][rule]
    square = np.where(np.arange(len(rule)) < (left[one] // 2).sum(), middle - 2 * period, middle)
    parts = _Equality(words)
    found = parts.equal(square, period, period)
    rule, period, square = rule[found], period[found], square[found]
    begin, finish = start[one][rule], (start + left + right)[one][rule]
    head = square - parts.reach(square, period, square - begin, back=True)
    tail = square + period
    tail = tail + period + parts.reach(tail, period, finish - tail - period, back=False)
    long = tail - head >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    if not long.any():
        return []
    rule, period, head, tail = rule[long], period[long], head[long], tail[long]
    again = uses[rule]
    place = by_symbol[np.repeat(first[rule], again) + np.arange(again.sum()) - np.repeat(np.cumsum(again) - again, again)]
    shift = start[place] - np.repeat(start[one][rule], again)
    runs = zip(*(a.tolist() for a in _longest(np.repeat(head, again) + shift, np.repeat(tail, again) + shift, np.repeat(period, again))), strict=True)
    return sorted((s, e - s, q) for s, e, q in runs if (words[s : e - q] == words[s + q : e]).all())


def text_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words: start, length and period, by start, then period."""
    sizes = np.array([len(words) for words in texts], np.int64)
    ids = pa.array([word for words in texts for word in words], pa.binary()).dictionary_encode().indices.to_numpy()
    text, first = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
    places, stretch = _stretches(ids, text)
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in grammar_runs(ids[places], stretch):
        k = text[places[start]]
        out[k].append((int(places[start] - first[k]), length, period))
    return out


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    if runs:
        gone = np.zeros(len(words), bool)
        for start, length, period in runs:
            gone[start + period : start + length] = True
        words = [words[i] for i in np.flatnonzero(~gone)]
    return b" ".join(words)


def _slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Bounds of parts of a text column that hold some `TEXT_BYTES` each, one text at least."""
    size = np.array([len(t) if t else 0 for t in column.cast(pa.binary()).to_pylist()], np.int64)
    part = (np.cumsum(size) - size) // TEXT_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(size)]
    return zip(cuts[:-1], cuts[1:], strict=True)


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id, its `runs` (start, length and period in words) and its text `collapsed`.

    Words end at ASCII white space. A collapsed text keeps the first period of
    each run only, its words joined by single spaces. Texts that are missing or
    blank have no runs and collapse to an empty text. Rows that repeat stay, each
    with its own result; an empty table gives an empty one.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in _slices(batch.column(1)) if batch.num_rows else ():
                part = batch.slice(begin, end - begin)
                texts = [(t or b"").split() for t in part.column(1).cast(pa.binary()).to_pylist()]
                runs = text_runs(texts)
                short = pa.array([_collapsed(*one) for one in zip(texts, runs, strict=True)], pa.binary()).cast(pa.string())
                found = pa.array([[dict(zip(("start", "length", "period"), run, strict=True)) for run in one] for one in runs], kind)
                yield pa.RecordBatch.from_arrays([part.column(0), found, short], ["id", "runs", "collapsed"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).mapInArrow(
        find, "id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return rows.withColumnRenamed("id", id_column)


def run_report(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Each row's number of runs, its longest run, and digests of all its runs and of its collapsed text.

    Of equally long runs, the first counts, then the one with the smaller period.
    Without runs, the columns of the longest one are null.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("n"), r.start.alias("start"), r.period.alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return periodic_runs(docs, id_column).withColumn("_longest", longest).select(
        id_column, F.size("runs").cast("long").alias("n_runs"), F.col("_longest.start").alias("start"), (-F.col("_longest.n")).alias("length"),
        F.col("_longest.period").alias("period"), F.expr("-_longest.n * 1000 div _longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
