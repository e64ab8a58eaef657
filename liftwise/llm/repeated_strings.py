"""Removal of byte strings that occur earlier in a corpus, by suffix buckets and a difference cover.

Two suffixes that agree in `length` bytes repeat a string. Sorting all suffixes
of a corpus would settle that, but takes many times its size. A difference cover
is a small set of places modulo `PERIOD` with this property: wherever two equal
strings start, some place at the same distance from both starts belongs to the
set, less than `PERIOD` bytes on. So three steps do:

1. The suffixes at the cover's places get names for the bytes that follow, equal
   where those are, and it is found which names occur again in the corpus.
2. Only suffixes with such a place near their start can tie with another one over
   the whole length. They are dealt to buckets by a fingerprint of their first
   `length` bytes, and each task sorts one bucket at a time.
3. In each class of equal suffixes, all but the earliest are repeats.

Texts stay together in blocks. Blocks exchange sorted, packed fingerprints and get
back a bit for each, so neither positions nor pieces of text travel.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)
BLOCK_BYTES, BUCKET_BYTES = 8 << 20, 8 << 20
NO_ID = (1 << 63) - 1
_STEP = 1 << 16
_ODD, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_MESSAGE = pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("packed", pa.binary()), ("owners", pa.binary())])
_REPLY = pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("bits", pa.binary())])


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = ((a ^ (a >> np.uint64(32))) * _ODD) + b
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


def fingerprints(data: np.ndarray, widths: tuple[int, ...]) -> list[np.ndarray]:
    """For each width (16 at least), a 64-bit fingerprint of the bytes from each place on, where that many follow."""
    out = [np.empty(max(0, len(data) - width + 1), np.uint64) for width in widths]
    for start in range(0, len(data), _STEP):
        part = data[start : start + _STEP + max(widths) - 1].astype(np.uint64)
        size = 1
        while size < 8 and len(part) > size:
            part = part[:-size] | (part[size:] << np.uint64(8 * size))
            size *= 2
        while size <= max(widths) and len(part):
            for one, width in zip(out, widths, strict=True):
                # Two overlapping parts cover a width between powers of two.
                if size <= width < 2 * size and width >= 16 and len(part) > width - size:
                    found = _joined(part[: len(part) - width + size], part[width - size :])[:_STEP]
                    one[start : start + len(found)] = found
            part = _joined(part[:-size], part[size:]) if len(part) > size else part[:0]
            size *= 2
    return out


def _packed(values: np.ndarray) -> bytes:
    """Unsigned 64-bit integers by byte planes, of which those with few distinct bytes compress."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").ravel()


def _messages(block: int, values: np.ndarray, shift: int, owners: np.ndarray | None = None) -> pa.Table:
    """A block's distinct values in order, one row for each bucket (the bits above `shift`)."""
    bucket = values >> np.uint64(shift) if shift < 64 else np.zeros(len(values), np.uint64)
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    rows = []
    for start, end in zip([0, *cuts], [*cuts, len(values)], strict=True) if len(values) else ():
        row = {"block": block, "bucket": int(bucket[start]), "packed": _packed(np.diff(values[start:end], prepend=np.uint64(0)))}
        if owners is not None:
            ids, which = np.unique(owners[start:end], return_inverse=True)
            row["owners"] = b"".join(len(p).to_bytes(8, "little") + p for p in (_packed(np.diff(ids.view(np.uint64), prepend=np.uint64(0))), _packed(which)))
        rows.append(row)
    return pa.Table.from_pylist(rows, _MESSAGE)


def _owners(raw: bytes) -> np.ndarray:
    cut = 8 + int.from_bytes(raw[:8], "little")
    return np.cumsum(_unpacked(raw[8:cut]), dtype=np.uint64).view(np.int64)[_unpacked(raw[cut + 8 :]).astype(np.int64)]


def _replies(bucket: pa.Table) -> pa.Table:
    """For each block's values in a bucket, a bit: another block has the value, or a smaller owner has it."""
    parts = [np.cumsum(_unpacked(p.as_py()), dtype=np.uint64) for p in bucket["packed"]]
    values, sizes = np.concatenate(parts), np.array([len(p) for p in parts])
    order = np.argsort(values, kind="stable")
    values = values[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    uses = np.diff(first, append=len(values))
    flags = np.empty(len(values), bool)
    if bucket["owners"].null_count:
        flags[order] = np.repeat(uses > 1, uses)
    else:
        owners = np.concatenate([_owners(o.as_py()) for o in bucket["owners"]])[order]
        flags[order] = owners > np.repeat(np.minimum.reduceat(owners, first), uses)
    bits = [np.packbits(f).tobytes() for f in np.split(flags, np.cumsum(sizes)[:-1])]
    return pa.table([bucket["block"], bucket["bucket"], pa.array(bits, pa.binary())], schema=_REPLY)


def _flags(replies: pa.Table, values: np.ndarray, shift: int) -> np.ndarray:
    """The bits of a block's distinct values in order, from the replies of all buckets."""
    bucket = values >> np.uint64(shift) if shift < 64 else np.zeros(len(values), np.uint64)
    sizes = np.unique(bucket, return_counts=True)[1]
    bits = [np.unpackbits(np.frombuffer(b.as_py(), np.uint8), count=n) for b, n in zip(replies.sort_by("bucket")["bits"], sizes, strict=True)]
    return np.concatenate([np.zeros(0, np.uint8), *bits]).astype(bool)


class _Block:
    """The texts of one block in the order of their ids, without those that copy a whole earlier text."""

    def __init__(self, rows: pa.Table, replies: pa.Table, length: int, name_bits: int):
        rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        self.ids = rows["id"].to_numpy()
        texts = rows["text"].cast(pa.binary()).to_pylist()
        self.n_bytes = np.array([len(t) for t in texts], np.int64)
        step = replies["step"].to_numpy()
        self.replies = {k: replies.filter(pa.array(step == k)) for k in (1, 2)}
        self.copies = np.isin(self.ids, replies["bucket"].to_numpy()[step == 0]) & (self.n_bytes >= length)
        self.size = np.where(self.copies, 0, self.n_bytes)
        self.data = np.frombuffer(b"".join(t for t, gone in zip(texts, self.copies, strict=True) if not gone), np.uint8)
        self.text = np.repeat(np.arange(len(texts), dtype=np.int32), self.size)
        self.start, self.length, self.name_bits = np.cumsum(self.size) - self.size, length, name_bits
        self.left = (self.start + self.size)[self.text] - np.arange(len(self.data))

    def names(self) -> tuple[np.ndarray, np.ndarray]:
        """The cover's places, and the name of what follows each."""
        width = self.length - PERIOD + 1
        covered = np.isin(np.arange(PERIOD), COVER)
        places = np.flatnonzero(covered[(self.size[self.text] - self.left) % PERIOD] & (self.left >= width))
        return places, fingerprints(self.data, (width,))[0][places] >> np.uint64(64 - self.name_bits)

    def candidates(self, shift: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes that can tie with another one, and their fingerprints, from the replies to the names."""
        places, names = self.names()
        values, which, uses = np.unique(names, return_inverse=True, return_counts=True)
        again = ((uses > 1) | _flags(self.replies[1], values, shift))[which]
        seen = np.zeros(len(self.data) + PERIOD + 1, np.int32)
        seen[places[again] + 1] = 1
        seen = np.cumsum(seen, dtype=np.int32)
        starts = np.flatnonzero((seen[PERIOD : PERIOD + len(self.data)] > seen[: len(self.data)]) & (self.left >= self.length))
        return starts, fingerprints(self.data, (self.length,))[0][starts]

    def without(self, starts: np.ndarray) -> pa.Table:
        """Each text without the strings that begin at `starts`."""
        change = np.zeros(len(self.data) + 1, np.int32)
        change[starts] += 1
        change[starts + self.length] -= 1
        gone = np.cumsum(change[:-1], dtype=np.int32) > 0
        edge = gone & ~np.concatenate([[False], gone[:-1]])
        edge[self.start[self.size > 0]] = gone[self.start[self.size > 0]]
        removed = np.bincount(self.text[gone], minlength=len(self.ids))
        spans = np.bincount(self.text[edge], minlength=len(self.ids))
        rest, ends = self.data[~gone].tobytes(), np.cumsum(self.size - removed)
        kept = [rest[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        return pa.table({"id": self.ids, "n_bytes": self.n_bytes, "n_removed": np.where(self.copies, self.n_bytes, removed),
                         "n_spans": np.where(self.copies, 1, spans), "kept": pa.array(kept, pa.binary())})


def _later_copies(texts: DataFrame, length: int) -> DataFrame:
    """Rows of `block` and `bucket`, an id whose whole text an earlier id has too."""
    digests = texts.filter(F.octet_length("text") >= length).select("block", "id", F.md5("text").alias("digest"))
    smallest = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return digests.join(smallest, "digest").filter("id > first").select("block", F.col("id").alias("bucket"))


def drop_repeated_strings(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text",
                          block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each row's id, `n_bytes`, `n_removed`, `n_spans` (removed runs of bytes) and `kept`, the bytes that are left.

    A byte goes if a string of `length` bytes (46 or more) that covers it also
    starts earlier: in a row with a smaller id, or before it in the same one. Rows
    without an id come last; rows that share one follow the order of their texts.
    Missing texts are empty. `docs` must give the same rows each time it is read.

    Fingerprints have 64 bits, so of n suffixes that could tie, some n**2 / 2**65
    are expected to match by accident.
    """
    if length < PERIOD + 15:
        raise ValueError(f"length must be at least {PERIOD + 15}")
    total = docs.agg(F.sum(F.octet_length(F.col(text_column)))).first()[0] or 0
    name_bits = min(64, max(16, math.ceil(math.log2(total + 1)) + 6))
    buckets = max(0, math.ceil(math.log2(total / BUCKET_BYTES))) if total else 0
    name_shift, shift = name_bits - min(buckets, name_bits), 64 - buckets
    key = F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID))
    texts = docs.select(F.pmod(F.xxhash64(key), F.lit(1 + total // block_bytes)).alias("block"), key.alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def with_replies(replies: DataFrame, work: Callable[[int, _Block], pa.Table], schema: str) -> DataFrame:
        def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
            return work(rows["block"][0].as_py() if len(rows) else 0, _Block(rows, answers, length, name_bits))

        return texts.groupBy("block").cogroup(replies.withColumnRenamed("block", "to").groupBy("to")).applyInArrow(run, schema)

    def exchange(messages: DataFrame, step: int) -> DataFrame:
        answers = messages.groupBy("bucket").applyInArrow(_replies, "block long, bucket long, bits binary")
        return answers.select("block", F.lit(step).alias("step"), "bucket", "bits")

    message = "block long, bucket long, packed binary, owners binary"
    copies = _later_copies(texts, length).select("block", F.lit(0).alias("step"), "bucket", F.lit(None).cast("binary").alias("bits"))
    names = with_replies(copies, lambda block, b: _messages(block, np.unique(b.names()[1]), name_shift), message)
    known = copies.unionByName(exchange(names, 1))

    def suffixes(block: int, b: _Block) -> pa.Table:
        starts, prints = b.candidates(name_shift)
        values, first = np.unique(prints, return_index=True)
        return _messages(block, values, shift, b.ids[b.text[starts[first]]])

    def repeats(block: int, b: _Block) -> pa.Table:
        starts, prints = b.candidates(name_shift)
        values, first, which = np.unique(prints, return_index=True, return_inverse=True)
        return b.without(starts[_flags(b.replies[2], values, shift)[which] | (first[which] != np.arange(len(starts)))])

    known = known.unionByName(exchange(with_replies(known, suffixes, message), 2))
    rows = with_replies(known, repeats, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return rows.withColumn("id", F.nullif("id", F.lit(NO_ID))).withColumnRenamed("id", id_column)
