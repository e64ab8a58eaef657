"""Token counts by a finite-state transducer, compiled from a byte-level BPE tokenizer.

The transducer reads the bytes of a word. Its state keeps, for each suffix read
so far that could still grow into a token, the token before that suffix: BPE
encodes every prefix of its result as that result begins, so these decide which
token ends at the next byte. Each transition carries by how many tokens the
word's encoding grows or shrinks. States and transitions are compiled when first
met and kept for the worker's next batches.

Texts are cut into chunks of equal size, and all chunks advance together, one byte
a step. A chunk maps the state before it to the state after it and a count. Few of
a map's entries matter, so a chunk is first read from the initial state, and read
again from the state that the chunk before it leaves, until both readings meet:
at the next word, or sooner. Where a chunk's last state changes by this, so does
the first state of the next one, and the scan goes on from there.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES, TOGETHER = 128, 1 << 20  # texts are counted in groups of about so many characters
BETWEEN_WORDS = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")
EDGE = 0x110000  # parts texts; no character has this number
OTHER, LETTER, NUMBER, SPACE_LIKE, SPACE, TEXT_EDGE = range(6)
WHITE_SPACE = [*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(EDGE)] + [TEXT_EDGE], np.uint8)
    table[WHITE_SPACE], table[32] = SPACE_LIKE, SPACE
    return table


def word_starts(points: np.ndarray) -> np.ndarray:
    """Where the split pattern of byte-level BPE starts a word, in code points with EDGE before, between and after texts."""
    kind = _classes()[points]
    white = (kind == SPACE_LIKE) | (kind == SPACE)
    before, after = np.roll(kind, 1), np.roll(white | (kind == TEXT_EDGE), -1)
    white_before = np.roll(white, 1)
    starts = np.where(white, ~white_before | ~after, np.where(white_before, before != SPACE, kind != before))
    # 's 't 'm 'd 're 've 'll are words of their own where they don't follow a space or a mark.
    at = np.flatnonzero((points == ord("'")) & starts)
    first, second = points[at + 1], points[np.minimum(at + 2, len(points) - 1)]
    short = np.isin(first, [ord(c) for c in "stmd"])
    long = np.any([(first == ord(a)) & (second == ord(b)) for a, b in ("re", "ve", "ll")], axis=0)
    for where, size in ((at[short], 2), (at[long], 3)):
        starts[where + 1] = False
        starts[where + size] = True
    return starts


class TokenCounter:
    """Counts the tokens of texts; `max_states` bounds the transducer between groups of texts."""

    def __init__(self, definition: str, max_states: int = 120_000):
        from tokenizers import Tokenizer

        self._model = Tokenizer.from_str(definition).model
        content = json.loads(definition)
        self._special = [t["content"] for t in content["added_tokens"]]
        # Byte-level tokenizers write byte b as a printable character: itself where it is one, else 256 and up.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        self._letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}
        self._tokens = set(content["model"]["vocab"]) - set(self._special)
        self._prefixes = {t[:i] for t in self._tokens for i in range(1, len(t))}
        self._fits: dict[tuple[str, str], bool] = {}
        self._max_states = max_states
        self._reset()

    def _reset(self) -> None:
        self._states: list[tuple] = [(("", "", 0),)]
        self._numbers = {self._states[0]: 0}
        self._columns = np.full(256, -1, np.int64)
        self._next, self._grown = np.full((1024, 32), -1, np.int32), np.zeros((1024, 32), np.int8)

    def _follows(self, last: str, token: str) -> bool:
        """Whether BPE leaves the two tokens side by side."""
        key = (last, token)
        if key not in self._fits:
            if len(self._fits) > 200_000:
                self._fits.clear()
            self._fits[key] = [t.value for t in self._model.tokenize(last + token)] == ([last, token] if last else [token])
        return self._fits[key]

    def _compile(self, state: int, byte: int) -> None:
        """A state lists (suffix, the token before it, tokens up to there less tokens so far), the longest suffix first."""
        letter, grown, last = self._letters[byte], None, ""
        longer = [(suffix + letter, before, n) for suffix, before, n in self._states[state]]
        for suffix, before, n in longer:
            if suffix in self._tokens and self._follows(before, suffix):
                grown, last = n + 1, suffix
                break
        new = tuple((s, before, n - grown) for s, before, n in longer if s in self._prefixes) + (("", last, 0),)
        number = self._numbers.setdefault(new, len(self._states))
        if number == len(self._states):
            self._states.append(new)
        rows, columns = self._next.shape
        if self._columns[byte] < 0:
            self._columns[byte] = self._columns.max() + 1
        if number >= rows or self._columns[byte] >= columns:
            more = ((0, rows // 2 if number >= rows else 0), (0, 32 if self._columns[byte] >= columns else 0))
            self._next, self._grown = np.pad(self._next, more, constant_values=-1), np.pad(self._grown, more)
        self._next[state, self._columns[byte]], self._grown[state, self._columns[byte]] = number, grown

    def _advance(self, states: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        columns = self._columns[data]
        following = self._next[states, columns]
        missing = np.flatnonzero((following < 0) | (columns < 0))
        if len(missing):
            for state, byte in set(zip(states[missing].tolist(), data[missing].tolist())):
                self._compile(state, byte)
            columns = self._columns[data]
            following = self._next[states, columns]
        return following, self._grown[states, columns]

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each whole text; a missing one has none."""
        total, parts, owners, size = np.zeros(len(texts), np.int64), [], [], 0
        for i, text in enumerate(texts):
            own = [text] if text else []
            for special in self._special:
                split = [part.split(special) for part in own]
                total[i] += sum(len(s) - 1 for s in split)
                own = [part for s in split for part in s if part]
            for piece in (piece for part in own for piece in _pieces(part)):
                parts.append(piece)
                owners.append(i)
                size += len(piece)
                if size >= TOGETHER:
                    np.add.at(total, owners, self._count_parts(parts))
                    parts, owners, size = [], [], 0
        if parts:
            np.add.at(total, owners, self._count_parts(parts))
        return total

    def _count_parts(self, parts: list[str]) -> np.ndarray:
        """The number of tokens of each part; none is empty or has special tokens."""
        if len(self._states) > self._max_states:
            self._reset()
        edge = EDGE.to_bytes(4, "little")
        points = np.frombuffer(edge + edge.join(p.encode("utf-32-le") for p in parts) + edge * 3, "<u4")
        inside = points != EDGE
        starts = word_starts(points)[inside]
        points = points[inside]
        widths = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
        ends = np.cumsum(widths)
        data = np.frombuffer("".join(parts).encode(), np.uint8)
        begins = np.zeros(len(data), bool)
        begins[(ends - widths)[starts]] = True
        lengths = np.cumsum([len(p) for p in parts])
        return np.add.reduceat(self._tokens_by_byte(data, begins), np.append(0, ends[lengths[:-1] - 1]), dtype=np.int64)

    def _tokens_by_byte(self, data: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """By how many tokens the encoding grows with each byte; words start where `begins`."""
        path, grown = np.full(len(data), -1, np.int32), np.zeros(len(data), np.int8)
        cuts = np.arange(0, len(data), CHUNK_BYTES)
        before, chunks = np.zeros(len(cuts), np.int32), np.arange(len(cuts))
        while len(chunks):
            place, states = cuts[chunks], before[chunks]
            stop = np.minimum(place + CHUNK_BYTES, len(data))
            while len(place):
                states, more = self._advance(np.where(begins[place], 0, states), data[place])
                unmet = path[place] != states
                path[place], grown[place] = states, more
                place += 1
                unmet &= place < stop
                if not unmet.all():
                    place, stop, states = place[unmet], stop[unmet], states[unmet]
            left = path[cuts[1:] - 1]
            chunks = 1 + np.flatnonzero((left != before[1:]) & ~begins[cuts[1:]])
            before[1:] = left
        return grown


def _pieces(text: str) -> Iterator[str]:
    """The text, cut between two words wherever a piece would be much longer than `TOGETHER`."""
    start = 0
    while len(text) - start > TOGETHER and (found := BETWEEN_WORDS.search(text, start + TOGETHER)):
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def token_counts(docs: DataFrame, definition: str, limit: int = 1024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id, `n_bytes` in UTF-8, `n_tokens` and whether they are `over_limit`; a missing text has none."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(_counter(definition).count(batch.column(2).to_pylist()))],
                                             ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_column), F.lit(""))
    counted = docs.select(F.col(id_column).cast("long"), F.octet_length(text).cast("long"), text).mapInArrow(
        count, "id long, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
