"""A hidden Markov language model, trained by Baum-Welch over all partitions.

Latent states emit word classes, chosen by a hash of the word, and a class emits
its words by their smoothed counts. So the model that each task needs has a fixed
size, whatever the vocabulary. Each training round sums expected transitions and
emissions per partition and then over partitions; scaled forward recursion gives
a text's likelihood.

Texts are read once, into blocks of documents: each block has a list of its
distinct words, and its texts are numbers of words in that list. Word counts stay
distributed; a block is sent the counts of just its own words.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftwise.llm.stages import stored

CLASSES, STATES, ROUNDS = 1 << 14, 8, 8
USUAL_TOKENS = 1000  # each state's emissions are smoothed by so many tokens of the usual distribution
TRAINED_TOGETHER = 512  # training reads longer texts in pieces of so many tokens
BLOCK_TOKENS = 2_000_000
END = b""  # follows the last word of each text; no word is empty


def tokens(text: str | None) -> list[bytes]:
    """The words, with A-Z in lower case, and the end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def word_class(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) % CLASSES


@dataclass
class HiddenMarkov:
    """Probabilities: of the first state, from state to state, and in each state (rows) of each class."""

    first: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def log_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural logarithms of the probabilities of whole texts (arrays of classes, none empty)."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        total, state = np.zeros(len(texts)), None
        for seen in _steps([texts[i] for i in order]):
            state = (self.first[:, None] if state is None else self.moves.T @ state[:, : len(seen)]) * self.emits[:, seen]
            scale = state.sum(axis=0)
            state /= scale
            total[: len(seen)] += np.log(scale)
        out = np.empty(len(texts))
        out[order] = total
        return out

    def expected_counts(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch's expected first states, moves and emissions over `texts`."""
        steps = list(_steps(sorted(texts, key=len, reverse=True)))
        every, ends = np.concatenate(steps), np.cumsum([len(seen) for seen in steps]).tolist()
        own = [slice(end - len(seen), end) for seen, end in zip(steps, ends, strict=True)]
        emitted = self.emits[:, every]
        forward = emitted * self.first[:, None]
        for t, now in enumerate(own):
            if t:
                before = own[t - 1].start
                forward[:, now] = emitted[:, now] * (self.moves.T @ forward[:, before : before + len(steps[t])])
            scale = forward[:, now].sum(axis=0)
            forward[:, now] /= scale
            emitted[:, now] /= scale
        moves, backward = np.zeros_like(self.moves), np.ones((len(self.first), len(steps[-1])), forward.dtype)
        for t in range(len(own) - 1, -1, -1):
            forward[:, own[t]] *= backward
            if t:
                ahead = emitted[:, own[t]] * backward
                backward = np.ones((len(self.first), len(steps[t - 1])), forward.dtype)
                np.matmul(self.moves, ahead, out=backward[:, : len(steps[t])])
                before = own[t - 1].start
                moves += forward[:, before : before + len(steps[t])] @ ahead.T
        return forward[:, own[0]].sum(axis=1), moves * self.moves, np.stack([np.bincount(every, row, CLASSES) for row in forward])


def _steps(texts: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Step by step, the classes of all texts that are that long; texts come longest first."""
    data = np.concatenate(texts)
    lengths = np.array([len(t) for t in texts])
    starts = np.cumsum(lengths) - lengths
    for step, n in enumerate(np.searchsorted(-lengths, -np.arange(lengths[0]), side="left").tolist()):
        yield data[starts[:n] + step]


def _started(usual: np.ndarray) -> HiddenMarkov:
    """States that stay for a while and differ at random from `usual`, the probabilities of the classes."""
    emits = usual * np.random.default_rng(1).exponential(1, (STATES, CLASSES))
    moves = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
    return HiddenMarkov(np.full(STATES, 1 / STATES), moves, emits / emits.sum(axis=1, keepdims=True))


class _Numbers(dict):
    """Numbers words in the order in which they are met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


BLOCKS = ("block long, ids array<long>, held_out array<boolean>, lengths array<int>, numbers binary, "
          "words array<binary>, classes binary, counts array<long>")


def _packed(numbers: np.ndarray) -> bytes:
    """All lowest bytes first, all highest last: these are mostly zero, and next to each other they take no space on disk."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _blocks(rows: DataFrame) -> DataFrame:
    """Rows (`id`, `held_out`, `text`) in blocks of whole texts, of about `BLOCK_TOKENS` each.

    A text is `lengths` of the `numbers` of words in the block's list `words`,
    which has each word's class and count in texts that aren't held out.
    """

    def block(number: int, ids: list, held_out: list, texts: list[np.ndarray], words: _Numbers) -> pa.RecordBatch:
        training = [t for t, held in zip(texts, held_out, strict=True) if not held]
        counts = np.bincount(np.concatenate(training), minlength=len(words)) if training else np.zeros(len(words), np.int64)
        values = (number, ids, held_out, [len(t) for t in texts], _packed(np.concatenate(texts)), list(words),
                  np.array([word_class(w) for w in words], "<u2").tobytes(), counts)
        types = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(),
                 pa.list_(pa.binary()), pa.binary(), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)],
                                          [field.split()[0] for field in BLOCKS.split(", ")])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, held_out, texts, words, size = TaskContext.get().partitionId() << 32, [], [], [], _Numbers(), 0
        for batch in batches:
            for doc_id, held, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = tokens(text)
                ids.append(doc_id)
                held_out.append(held)
                texts.append(np.fromiter(map(words.__getitem__, own), "<u4", len(own)))
                size += len(own)
                if size >= BLOCK_TOKENS:
                    yield block(number, ids, held_out, texts, words)
                    number, ids, held_out, texts, words, size = number + 1, [], [], [], _Numbers(), 0
        if texts:
            yield block(number, ids, held_out, texts, words)

    return rows.mapInArrow(encode, BLOCKS)


def _texts(numbers: bytes, lengths: list[int]) -> list[np.ndarray]:
    together = np.frombuffer(numbers, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
    return np.split(together, np.cumsum(lengths)[:-1])


def _train_round(blocks: DataFrame, model: HiddenMarkov, usual: np.ndarray) -> HiddenMarkov:
    """Learns from all texts that aren't held out. Rows of sums: emissions by class, then moves by state, then first states."""

    # Half the memory, and exact enough for expectations.
    fast = HiddenMarkov(*(x.astype(np.float32) for x in (model.first, model.moves, model.emits)))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((CLASSES + 1 + STATES, STATES))
        for batch in batches:
            for held_out, lengths, numbers, classes in zip(*batch.columns, strict=True):
                class_of = np.frombuffer(classes.as_py(), "<u2")
                texts = [class_of[t] for t, held in zip(_texts(numbers.as_py(), lengths.as_py()), held_out.as_py(), strict=True) if not held]
                pieces = [t[i : i + TRAINED_TOGETHER] for t in texts for i in range(0, len(t), TRAINED_TOGETHER)]
                for i in range(0, len(pieces), 1000):
                    first, moves, emits = fast.expected_counts(pieces[i : i + 1000])
                    sums += np.concatenate([emits.T, moves, first[None]])
        used = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in sums[used].T)], ["row", *states])

    states = [f"state_{k}" for k in range(STATES)]
    rows = blocks.select("held_out", "lengths", "numbers", "classes").mapInArrow(
        count, "row long, " + ", ".join(f"{k} double" for k in states)).groupBy("row").agg(*[F.sum(k) for k in states]).collect()
    sums = np.zeros((CLASSES + 1 + STATES, STATES))
    for row, *values in rows:
        sums[row] = values
    emits, moves, first = sums[:CLASSES].T + USUAL_TOKENS * usual, sums[CLASSES:-1] + 0.01, sums[-1] + 0.01
    return HiddenMarkov(first / first.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=1, keepdims=True))


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Train on the rows that aren't `held_out`, and score every whole text.

    Columns: the id, `held_out`, `n_tokens` (words and the end), `n_known` (seen
    in training), `train_tokens`, `base_score` (of smoothed word frequencies) and
    `score`, both as log10 probabilities. A missing text has only the end.
    """
    blocks = stored(_blocks(docs.select(F.col(id_column).cast("long"), F.coalesce(held_out, F.lit(False)), F.col(text_column))), "blocks")
    counted = blocks.select(F.explode(F.arrays_zip("words", "counts")).alias("word")).filter("word.counts > 0")
    words = stored(counted.groupBy(F.col("word.words").alias("word")).agg(F.sum("word.counts").alias("n")), "words")

    def classed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, CLASSES), np.int64)
        for batch in batches:
            of = np.array([word_class(w) for w in batch.column(0).to_pylist()], np.int64)
            np.add.at(sums[0], of, batch.column(1).to_numpy())
            sums[1] += np.bincount(of, minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), *map(pa.array, sums)], ["class", "n", "words"])

    class_sums = np.zeros((2, CLASSES))
    for number, n, distinct in words.mapInArrow(classed, "class long, n long, words long").groupBy("class").agg(F.sum("n"), F.sum("words")).collect():
        class_sums[:, number] = n, distinct
    usual = class_sums[0] + 0.5 * (class_sums[1] + 1)
    usual /= usual.sum()
    model = _started(usual)
    for _ in range(ROUNDS):
        model = _train_round(blocks, model, usual)
    train_tokens, vocabulary = int(class_sums[0].sum()), int(class_sums[1].sum())

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        class_of = np.frombuffer(row["classes"], "<u2")
        counts = np.zeros(len(class_of))
        counts[known["place"].to_numpy()] = known["n"].to_numpy()
        within = np.log10((counts + 0.5) / (class_sums[0, class_of] + 0.5 * (class_sums[1, class_of] + 1)))
        base = np.log10((counts + 0.5) / (train_tokens + 0.5 * (vocabulary + 1)))
        texts = _texts(row["numbers"], row["lengths"])
        scores = model.log_likelihoods([class_of[t] for t in texts]) / math.log(10) + [within[t].sum() for t in texts]
        return pa.table({
            "id": pa.array(row["ids"], pa.int64()), "held_out": pa.array(row["held_out"], pa.bool_()),
            "n_tokens": pa.array(row["lengths"], pa.int64()), "n_known": pa.array([int((counts[t] > 0).sum()) for t in texts], pa.int64()),
            "train_tokens": pa.array([train_tokens] * len(texts), pa.int64()),
            "base_score": pa.array([float(base[t].sum()) for t in texts]), "score": pa.array(scores)})

    asked = blocks.select("block", F.posexplode("words").alias("place", "word"))
    answers = asked.join(words, "word").select(F.col("block").alias("of"), "place", "n")
    scored = blocks.drop("words", "counts").groupBy("block").cogroup(answers.groupBy("of")).applyInArrow(
        score, "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", id_column)
