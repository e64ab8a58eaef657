"""Token files: documents' ids, entropy-coded in blocks that can be decoded on their own.

The coder is a static range asymmetric numeral system (rANS). A row of the
Parquet files holds a run of whole documents: one table of token frequencies,
and blocks coded with it. In a block, `LANES` coders take turns over the tokens,
so that each step works on a whole array. Every `MARK_STEPS` steps a checkpoint
keeps the coders' states, from where decoding can start; a checksum covers each
block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.llm.tokens import token_ids

LANES, MARK_STEPS, BLOCK_TOKENS, TABLE_TOKENS = 2048, 256, 1 << 20, 1 << 22
BITS = 18  # frequencies in a table add up to 2**BITS
LOW = 1 << 31  # between steps, a coder's state is at least LOW and less than LOW * 2**32
ROWS = ("shard int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, table_ids binary, "
        "table_frequencies binary, blocks array<struct<n_tokens: int, words: binary, positions: binary, states: binary, crc32: long>>")


def frequency_table(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids in `tokens`, ascending, and their frequencies, scaled to add up to 2**BITS and at least 1 each."""
    counts = np.bincount(tokens)
    ids = np.flatnonzero(counts)
    if len(ids) > 1 << (BITS - 1):
        raise ValueError(f"{len(ids)} distinct tokens are more than a table of 2**{BITS} can tell apart")
    scaled = 1 + counts[ids] * ((1 << BITS) - len(ids)) // max(1, len(tokens))
    scaled[np.argmax(scaled)] += (1 << BITS) - scaled.sum()
    return ids.astype("<u4"), scaled.astype("<u4")


def _checksum(*parts: bytes) -> int:
    total = 0
    for part in parts:
        total = zlib.crc32(part, total)
    return total


def encode_block(tokens: np.ndarray, ids: np.ndarray, frequencies: np.ndarray) -> dict:
    """One block of `tokens`, all of which the table must have."""
    by_id = np.zeros((2, int(ids[-1]) + 1), np.uint64)
    by_id[0, ids], by_id[1, ids] = frequencies, np.cumsum(frequencies, dtype=np.uint64) - frequencies
    frequency, start = by_id[0][tokens], by_id[1][tokens]
    most = frequency << np.uint64(63 - BITS)
    states, words, marks, written = np.full(LANES, LOW, np.uint64), [], [], 0
    for step in range((len(tokens) - 1) // LANES, -1, -1):
        own = slice(step * LANES, (step + 1) * LANES)
        x = states[: len(tokens[own])]
        full = np.flatnonzero(x >= most[own])
        out = x[full]
        words.append(out.astype("<u4"))
        written += len(out)
        x[full] = out >> np.uint64(32)
        times = x // frequency[own]
        x += times * ((1 << BITS) - frequency[own]) + start[own]
        if step % MARK_STEPS == 0:
            marks.append((written, states.copy()))
    marks.reverse()
    block = {
        "words": np.concatenate(words[::-1]).tobytes(),
        "positions": np.array([written - n for n, _ in marks], "<u4").tobytes(),
        "states": np.concatenate([s for _, s in marks]).astype("<u8").tobytes(),
    }
    return {"n_tokens": len(tokens)} | block | {"crc32": _checksum(*block.values())}


def decode_block(block: dict, ids: np.ndarray, frequencies: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
    """The tokens from `first` to before `last`, read from the checkpoint before `first`."""
    if _checksum(block["words"], block["positions"], block["states"]) != block["crc32"]:
        raise ValueError("a token block is damaged: its checksum differs")
    n = block["n_tokens"]
    last = n if last is None else min(last, n)
    mark = first // (LANES * MARK_STEPS)
    words = np.frombuffer(block["words"], "<u4").astype(np.uint64)
    position = int(np.frombuffer(block["positions"], "<u4")[mark])
    states = np.frombuffer(block["states"], "<u8")[mark * LANES : (mark + 1) * LANES].astype(np.uint64)
    symbols = np.repeat(np.arange(len(ids)), frequencies)
    frequency = frequencies.astype(np.uint64)
    start = np.cumsum(frequencies, dtype=np.uint64) - frequencies
    begin = mark * LANES * MARK_STEPS
    out = np.empty(max(0, last - begin), np.uint32)
    for a in range(begin, last, LANES):
        x = states[: min(LANES, n - a)]
        slot = x & np.uint64((1 << BITS) - 1)
        symbol = symbols[slot]
        x[:] = frequency[symbol] * (x >> np.uint64(BITS)) + slot - start[symbol]
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << np.uint64(32)) | words[position : position + len(low)]
        position += len(low)
        out[a - begin : a - begin + LANES] = ids[symbol][: last - a]
    return out[first - begin :]


def _row(shard: int, start: int, doc_ids: list, texts_ids: list[bytes]) -> dict:
    tokens = np.frombuffer(b"".join(texts_ids), "<u4")
    ids, frequencies = frequency_table(tokens)
    return {
        "shard": shard, "start": start, "n_tokens": len(tokens), "doc_ids": doc_ids, "lengths": [len(x) // 4 for x in texts_ids],
        "table_ids": ids.tobytes(), "table_frequencies": frequencies.tobytes(),
        "blocks": [encode_block(tokens[i : i + BLOCK_TOKENS], ids, frequencies) for i in range(0, len(tokens), BLOCK_TOKENS)],
    }


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Write the ids of each whole text, each followed by `end_id`, in ascending order of `id_column`.

    `definition` is a tokenizer's JSON. Missing texts count as empty; rows
    without an id come first, and repeated ids in the order of their texts.
    """
    schema = docs.sparkSession.createDataFrame([], ROWS)
    arrow = pa.schema([
        ("shard", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())), ("table_ids", pa.binary()), ("table_frequencies", pa.binary()),
        ("blocks", pa.list_(pa.struct([("n_tokens", pa.int32()), ("words", pa.binary()), ("positions", pa.binary()),
                                       ("states", pa.binary()), ("crc32", pa.int64())]))),
    ])
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, shard, start = token_ids(definition), TaskContext.get().partitionId(), 0
        doc_ids, held, size = [], [], 0
        for batch in batches:
            for doc_id, ids in tokenizer.of_rows(batch):
                ids += end
                doc_ids.append(doc_id)
                held.append(ids)
                size += len(ids) // 4
                if size >= TABLE_TOKENS:
                    yield pa.RecordBatch.from_pylist([_row(shard, start, doc_ids, held)], arrow)
                    start, doc_ids, held, size = start + size, [], [], 0
        if held:
            yield pa.RecordBatch.from_pylist([_row(shard, start, doc_ids, held)], arrow)

    ordered = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).repartitionByRange("id")
    ordered.sortWithinPartitions("id", "text").mapInArrow(encode, schema.schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files: `doc_id`, `start` (ids of all documents before it) and `ids` (little-endian, 32 bits each)."""
    rows = spark.read.parquet(path)
    # One number for each written partition.
    before, total = {}, 0
    for shard, n in sorted(map(tuple, rows.groupBy("shard").agg(F.sum("n_tokens")).collect())):
        before[shard], total = total, total + n

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, frequencies = (np.frombuffer(row[k], "<u4") for k in ("table_ids", "table_frequencies"))
                raw = np.concatenate([decode_block(b, ids, frequencies) for b in row["blocks"]]).astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts + (before[row["shard"]] + row["start"])),
                    pa.array([raw[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary()),
                ], ["doc_id", "start", "ids"])

    return rows.mapInArrow(decode, "doc_id long, start long, ids binary")
