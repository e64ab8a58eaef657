"""Boosted trees for a 0/1 label, with second-order splits, penalties and early stopping.

Features are cut into bins once. Every split comes from sums of gradients and
Hessians for each node, feature and bin. Boosting is a long row of tiny steps. On up to
`ROWS_PER_TASK` rows, one task does all of them. Larger tables are cached in parts, and
each step is a job that adds up the sums of all parts. Any number of models grows side by side
on the same rows, each with weights of its own, so bootstrap replicates and folds
need no copies of the data.

Sums are taken over whole multiples of 2**-24, which makes them exact, so a fit
doesn't depend on the order or partitions of the rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from copy import copy
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000
ROWS_PER_PART = 100_000  # of larger tables
KEPT_ROUNDS = 10  # before larger tables are cached anew, with the margins so far
N_BINS = 64
LEAST_HESSIAN = 1.0
_NO_SPLIT = 255
_ODD, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class BoostSettings:
    n_rounds: int = 500
    max_depth: int = 3
    learning_rate: float = 0.2
    row_sample: float = 0.95
    col_sample: float = 0.95
    split_penalty: float = 1.0
    l1: float = 0.0
    l2: float = 0.5
    seed: int = 77


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model: for each round a complete tree of split features, bins and leaf values.

    `history` has the log loss on training and holdout rows after each round fitted.
    """

    cuts: list[np.ndarray]
    base: float
    feature: np.ndarray
    bin: np.ndarray
    value: np.ndarray
    history: list[tuple[float, float]]

    def first(self, n_rounds: int) -> BoostedTrees:
        """The model as it was after `n_rounds` rounds."""
        return replace(self, feature=self.feature[:n_rounds], bin=self.bin[:n_rounds], value=self.value[:n_rounds])

    def probabilities(self, bins: np.ndarray) -> np.ndarray:
        margin, columns = np.full(len(bins), self.base), np.ascontiguousarray(bins.T)
        for feature, cut, value in zip(self.feature, self.bin, self.value, strict=True):
            margin += value[_leaf(columns, feature, cut)]
        return 1 / (1 + np.exp(-margin))


def binned(features: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """For each value, how many of its feature's cuts lie below it."""
    return np.stack([np.searchsorted(c, x) for c, x in zip(cuts, features.T, strict=True)], axis=1).astype(np.uint8 if max(map(len, cuts)) < 256 else np.uint16)


def _below(columns: np.ndarray, node: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """Each row's node one level below `node`, whose level splits by `feature` and `cut`."""
    right = np.zeros(len(node), bool)
    for k, (j, most) in enumerate(zip(feature.tolist(), cut.tolist(), strict=True)):
        right |= (node == k) & (columns[j] > most)
    return 2 * node + right


def _leaf(columns: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    node, first = np.zeros(columns.shape[1], np.int16), 0
    while first < len(feature):
        level = slice(first, 2 * first + 1)
        node, first = _below(columns, node, feature[level], cut[level]), level.stop
    return node


def predicted(models: list[BoostedTrees], features: str = "features") -> Column:
    """The probabilities that the models, which share their cuts, give each row."""

    @F.pandas_udf("array<double>")
    def score(rows: pd.Series) -> pd.Series:
        if not len(rows):
            return pd.Series([], dtype=object)
        bins = binned(np.stack(rows.to_list()), models[0].cuts)
        return pd.Series(list(np.stack([m.probabilities(bins) for m in models], axis=1)))

    return score(F.col(features))


def feature_cuts(df: DataFrame, features: str = "features", n_bins: int = N_BINS) -> tuple[int, list[np.ndarray]]:
    """The number of rows, and for each feature the values between which its bins lie, about equally full."""
    width = (df.select(F.size(features)).first() or [0])[0]
    shares = ", ".join(f"{i / n_bins}D" for i in range(1, n_bins))
    columns = [F.expr(f"percentile_approx({features}[{j}], array({shares}), 10000)") for j in range(width)]
    row = df.agg(F.count(F.lit(1)), *columns).first()
    return row[0], [np.unique(np.array(c or [0.0])) for c in row[1:]]


def keyed_draw(keys: np.ndarray, seed: int, step: int) -> np.ndarray:
    """A uniform number for each key, which depends on nothing but the key, the seed and the step."""
    x = (keys ^ np.uint64(seed * 1_000_003 + step)) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return ((x ^ (x >> np.uint64(32))) >> np.uint64(11)) * 2.0**-53


def _exact(values: np.ndarray) -> np.ndarray:
    return np.round(values * 2.0**24) * 2.0**-24


class _Tree:
    """One tree while it grows: its splits, the sums of the last level, and where it is with its rows, each row's node."""

    def __init__(self, s: BoostSettings, n_features: int, step: int, n_rows: int = 0):
        order = np.random.default_rng([s.seed, step]).permutation(n_features)
        self.used, self.unused = np.split(order, [max(1, int(s.col_sample * n_features))])
        self.s, self.step, self.node = s, step, np.zeros(n_rows, np.int16)
        self.feature, self.bin = [], []

    def summed(self, columns: np.ndarray, rows: np.ndarray, moments: list[np.ndarray], n_bins: int) -> np.ndarray:
        """Sums of `rows` by moment, node, feature and bin: of the root, or of each pair's node with less Hessian."""
        pair = 0
        if self.feature:
            nodes = np.arange(1 << len(self.feature))
            pair = np.where(nodes % 2 == self._lesser()[nodes // 2], nodes // 2 * n_bins, -1)[self.node[rows]]
            some = np.flatnonzero(pair >= 0)
            rows, pair, moments = rows[some], pair[some], [m[some] for m in moments]
        sums = np.zeros((2, max(1, 1 << len(self.feature) >> 1), len(columns), n_bins))
        for j in self.used:
            at = columns[j][rows] + np.int64(pair)
            for found, moment in zip(sums, moments, strict=True):
                found[:, j] = np.bincount(at, moment, found[:, j].size).reshape(-1, n_bins)
        return sums

    def _lesser(self) -> np.ndarray:
        return self.sums[1].reshape(-1, 2).argmin(axis=1)

    def split(self, sums: np.ndarray, bins: np.ndarray | None = None) -> None:
        """Splits a level by the `summed` rows of all parts, and moves the tree's own rows, if it has their `bins`. As sums are exact, a pair's other node has what its parent leaves."""
        s = self.s
        if self.feature:
            pairs, lesser = np.arange(sums.shape[1]), self._lesser()
            level = np.empty((2, len(pairs), 2, *sums.shape[2:]))
            level[:, pairs, lesser], level[:, pairs, 1 - lesser] = sums, self.level - sums
            sums = level.reshape(2, -1, *sums.shape[2:])
        self.level = sums
        left = np.cumsum(sums, axis=3)
        whole = left[:, :, self.used[:1], -1:]
        right = whole - left

        def gain(side: np.ndarray) -> np.ndarray:
            return np.maximum(np.abs(side[0]) - s.l1, 0) ** 2 / (side[1] + s.l2 + 1e-12)

        gains = gain(left) + gain(right) - gain(whole)
        gains[(left[1] < LEAST_HESSIAN) | (right[1] < LEAST_HESSIAN)] = 0
        gains[:, self.unused] = 0
        flat = gains.reshape(len(gains), -1)
        best = flat.argmax(axis=1)
        splits = flat[np.arange(len(flat)), best] > max(s.split_penalty, 1e-6)
        feature, cut = np.divmod(best, sums.shape[3])
        nodes = np.arange(len(best))
        halves = np.stack([left[:, nodes, feature, cut], right[:, nodes, feature, cut]], axis=2)
        # A node that stays whole sends all its rows to the left.
        halves[:, ~splits] = np.stack([whole[:, ~splits, 0, 0], np.zeros((2, (~splits).sum()))], axis=2)
        self.sums = halves.reshape(2, -1)
        feature, cut = np.where(splits, feature, 0), np.where(splits, cut, _NO_SPLIT)
        self.feature.append(feature)
        self.bin.append(cut)
        if bins is not None:
            self.node = _below(bins.T, self.node, feature, cut)

    def values(self) -> np.ndarray:
        g, h = self.sums
        return -self.s.learning_rate * np.sign(g) * np.maximum(np.abs(g) - self.s.l1, 0) / (h + self.s.l2 + 1e-12)


class _Rows:
    """Some of the rows, with each model's margin, and with their nodes and moments in the trees that grow."""

    def __init__(self, keys: np.ndarray, label: np.ndarray, bins: np.ndarray, train: np.ndarray, valid: np.ndarray):
        self.keys, self.label, self.columns = keys, label, np.ascontiguousarray(bins.T)
        self.train, self.valid = np.ascontiguousarray(train.T), np.ascontiguousarray(valid.T)
        self.margin, self.growing = {}, {}

    def shares(self) -> np.ndarray:
        return np.stack([_exact(self.train * self.label).sum(axis=1), _exact(self.train).sum(axis=1)])

    def start(self, base: dict[int, float]) -> _Rows:
        self.margin = {m: np.full(len(self.keys), b) for m, b in base.items()}
        return self

    def add(self, rounds: list[dict[int, tuple[np.ndarray, ...]]]) -> _Rows:
        """Adds grown trees to the margins: for each round, features, bins and leaf values by model."""
        for trees in rounds:
            for m, (feature, cut, value) in trees.items():
                self.margin[m] = self.margin[m] + value[_leaf(self.columns, feature, cut)]
        self.growing = {}
        return self

    def summed(self, trees: dict[int, tuple[int, _Tree]]) -> np.ndarray:
        """What these rows add to the level that each model's tree is about to split. `trees` have their samples."""
        return np.stack([self._level(m, sample, tree) for m, (sample, tree) in trees.items()])

    def _level(self, m: int, sample: int, tree: _Tree) -> np.ndarray:
        if m not in self.growing:
            p = 1 / (1 + np.exp(-self.margin[m]))
            w = self.train[sample] * (keyed_draw(self.keys, tree.s.seed, tree.step) < tree.s.row_sample)
            used = np.flatnonzero(w)
            self.growing[m] = 0, np.zeros(len(w), np.int16), used, [_exact((w * (p - self.label))[used]), _exact((w * p * (1 - p))[used])]
        known, node, used, moments = self.growing[m]
        for feature, cut in zip(tree.feature[known:], tree.bin[known:], strict=True):
            node = _below(self.columns, node, feature, cut)
        self.growing[m] = len(tree.feature), node, used, moments
        own = copy(tree)
        own.node = node
        return own.summed(self.columns, used, moments, N_BINS)

    def losses(self, samples: dict[int, int]) -> np.ndarray:
        """By model, the loss and weight of its sample's rows for training, then of those held out."""
        found = []
        for m, sample in samples.items():
            loss = np.logaddexp(0, np.where(self.label > 0, -self.margin[m], self.margin[m]))
            found.append([x for w in (self.train[sample], self.valid[sample]) for x in (_exact(w * loss).sum(), w.sum())])
        return np.array(found)


class _Here:
    """All rows in this task."""

    def __init__(self, rows: _Rows):
        self.rows = rows

    def total(self, work: Callable[[_Rows], np.ndarray]) -> np.ndarray:
        return work(self.rows)

    def start(self, base: dict[int, float]) -> None:
        self.rows.start(base)

    def add(self, trees: dict[int, tuple[np.ndarray, ...]]) -> None:
        self.rows.add([trees])


class _Parts:
    """Rows cached in parts over the cluster. Trees grown since then go along with each job."""

    def __init__(self, parts: RDD):
        self.parts, self.rounds = parts.persist(StorageLevel.MEMORY_AND_DISK), []

    def total(self, work: Callable[[_Rows], np.ndarray]) -> np.ndarray:
        rounds = self.rounds
        return sum(self.parts.map(lambda rows: work(rows.add(rounds))).collect())

    def start(self, base: dict[int, float]) -> None:
        self._keep(lambda rows: rows.start(base))

    def add(self, trees: dict[int, tuple[np.ndarray, ...]]) -> None:
        self.rounds = rounds = [*self.rounds, trees]
        if len(rounds) == KEPT_ROUNDS:
            self._keep(lambda rows: rows.add(rounds))

    def _keep(self, change: Callable[[_Rows], _Rows]) -> None:
        before, self.parts, self.rounds = self.parts, self.parts.map(change).persist(StorageLevel.MEMORY_AND_DISK), []
        self.parts.count()
        before.unpersist()


def _boost(rows: _Here | _Parts, width: int, models: list[tuple[int, BoostSettings]], patience: int | None) -> Iterator[tuple]:
    """Grows all models and yields (model, round, features, bins, values, training loss, holdout loss, base)."""
    shares = rows.total(_Rows.shares)
    share = np.clip(shares[0] / np.maximum(shares[1], 1e-12), 1e-6, 1 - 1e-6)
    base = np.log(share / (1 - share))
    rows.start({m: base[sample] for m, (sample, _) in enumerate(models)})
    best: dict[int, tuple[float, int]] = {}
    step, active = 0, list(range(len(models)))
    while active:
        step += 1
        trees = {m: _Tree(models[m][1], width, step) for m in active}
        for depth in range(max(models[m][1].max_depth for m in active)):
            growing = {m: (models[m][0], trees[m]) for m in active if models[m][1].max_depth > depth}
            for found, (_, tree) in zip(rows.total(lambda r, growing=growing: r.summed(growing)), growing.values(), strict=True):
                tree.split(found)
        grown = {m: (np.concatenate(t.feature), np.concatenate(t.bin), t.values()) for m, t in trees.items()}
        rows.add(grown)
        samples = {m: models[m][0] for m in active}
        losses = np.zeros((len(active), 4)) if patience is None else rows.total(lambda r, samples=samples: r.losses(samples))
        going = []
        for row, m in zip(losses, active, strict=True):
            on_train, on_valid = (float(a / b) if b else float("nan") for a, b in row.reshape(2, 2))
            yield m, step, *grown[m], on_train, on_valid, base[models[m][0]]
            if patience is not None and (m not in best or on_valid < best[m][0]):
                best[m] = on_valid, step
            if step < models[m][1].n_rounds and (patience is None or step - best[m][1] < patience):
                going.append(m)
        active = going


def fit_boosted(df: DataFrame, samples: list[tuple[Column, Column]], models: list[tuple[int, BoostSettings]], patience: int | None = 5,
                key: str = "unit_id", features: str = "features", label: str = "variant", counted: tuple[int, list[np.ndarray]] | None = None,
                rows_per_task: int | None = None) -> list[BoostedTrees]:
    """One model for each (sample, settings) in `models`, with all rounds fitted.

    A sample is a pair of columns: each row's weight in training, and in the
    holdout. A model stops `patience` rounds after its least holdout loss, or at its
    number of rounds. `df` is read twice, or once with its `feature_cuts` as `counted`.
    """
    n_rows, cuts = counted or feature_cuts(df, features)
    if not n_rows:
        raise ValueError("there are no rows to fit a model on")
    n_samples = len(samples)
    rows = df.select(F.xxhash64(key).alias("key"), F.col(label).cast("double").alias("label"), F.col(features).cast("array<double>").alias("x"),
                     F.array(*[w.cast("double") for w, _ in samples]).alias("train"), F.array(*[w.cast("double") for _, w in samples]).alias("valid"))

    def gathered(batches: Iterable[pa.RecordBatch]) -> _Rows:
        parts = [(b["key"].to_numpy().view(np.uint64), b["label"].to_numpy(), binned(b["x"].flatten().to_numpy().reshape(-1, len(cuts)), cuts),
                  *(b[name].flatten().to_numpy().reshape(-1, n_samples) for name in ("train", "valid"))) for b in batches if b.num_rows]
        empty = np.zeros(0, np.uint64), np.zeros(0), np.zeros((0, len(cuts)), np.uint8), np.zeros((0, n_samples)), np.zeros((0, n_samples))
        return _Rows(*map(np.concatenate, zip(empty, *parts, strict=True)))

    def grow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for m, step, feature, cut, value, *rest in _boost(_Here(gathered(batches)), len(cuts), models, patience):
            yield pa.RecordBatch.from_pylist([{"model": m, "step": step, "tree": feature.astype("<i2").tobytes() + cut.astype("<i2").tobytes(),
                                               "value": value.tobytes(), "losses": list(map(float, rest))}])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"rows": [pickle.dumps(gathered(batches), protocol=5)]})

    grown: list[list] = [[] for _ in models]
    if n_rows <= (rows_per_task or ROWS_PER_TASK):
        for r in rows.repartition(1).mapInArrow(grow, "model long, step long, tree binary, value binary, losses array<double>").collect():
            grown[r.model].append((r.step, *np.frombuffer(r.tree, "<i2").reshape(2, -1), np.frombuffer(r.value), *r.losses))
    else:
        # Parts beyond the number of cores would wait for others in every step.
        n_parts = max(min(df.sparkSession.sparkContext.defaultParallelism, 1 + n_rows // ROWS_PER_PART), 1 + n_rows // ROWS_PER_TASK)
        packed = rows.repartition(n_parts).mapInArrow(pack, "rows binary")
        parts = _Parts(packed.rdd.map(lambda r: pickle.loads(r.rows)))
        try:
            for m, *tree in _boost(parts, len(cuts), models, patience):
                grown[m].append(tree)
        finally:
            parts.parts.unpersist()
    out = []
    for trees in grown:
        _, feature, cut, value, on_train, on_valid, base = zip(*sorted(trees, key=lambda t: t[0]), strict=True)
        out.append(BoostedTrees(cuts, base[0], np.stack(feature), np.stack(cut), np.stack(value), list(zip(on_train, on_valid, strict=True))))
    return out
