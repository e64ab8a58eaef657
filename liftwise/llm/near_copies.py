"""Near-duplicate documents by MinHash with tensored banding.

A document's set holds its distinct word shingles. Two small collections of
`BANDS` bands of `ROWS` minhashes each are enough for `BANDS` squared table
keys: each key joins a band of the first collection with one of the second, so
it stands for twice the rows at a root of the hashing. Only bands that several
documents hold are combined, as no key of another band can be shared.

Documents that share a key also share the smallest id with that key, its pivot.
Minhashes tell roughly how alike two documents are. Those far from their pivot
leave it and choose another one among themselves, so that documents that met by
accident don't hide each other's copies. All documents near a pivot are then
compared on their full sets, in blocks of bounded size, and only links that
join groups are passed on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.llm.components import components
from liftwise.llm.stages import stored

BANDS, ROWS = 12, 3
# Shares of equal minhashes. Documents alike to 80% agree in `FAR` or more of them but for one pair in a thousand. If one of
# them agrees with a pivot in `FAR`, the other does in `NEAR` = 2 * `FAR` - 1, as places that differ add up at most.
FAR, NEAR = 0.65, 0.3
PIVOT_ROUNDS = 4
_MIX = np.uint64(0x9E3779B97F4A7C15)  # 2**64 / golden ratio
_FACTORS = np.random.default_rng(1).integers(0, 2**63, 2 * BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def _word_hashes() -> _WordHashes:
    return _WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of `width` words, with A-Z in lower case.

    A text with fewer words has one shingle, of all its words; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_word_hashes().__getitem__, words), np.uint64, len(words))
    width = min(width, len(hashes))
    joined = hashes[: len(hashes) - width + 1]
    for i in range(1, width):
        joined = _mixed(joined) + hashes[i : len(hashes) - width + 1 + i]
    return np.unique(_mixed(joined))


def _bands(shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The bands of both collections, and one byte of each minhash."""
    least = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[i : i + 4096, None] * _FACTORS).min(axis=0))
    rows = _mixed(least).reshape(-1, ROWS)
    band = rows[:, 0]
    for i in range(1, ROWS):
        band = _mixed(band) + rows[:, i]
    return _mixed(band).view(np.int64), rows.astype(np.uint8).tobytes()


def sketches(docs: DataFrame, width: int, id_column: str, text_column: str) -> DataFrame:
    """Per row: `id`, `n_shingles`, `print` (equal for equal sets), `bands` (first one collection's, then the other's) and `minhashes`."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, width) for text in batch.column(1).to_pylist()]
            found = [_bands(s) if len(s) else (np.empty(0, np.int64), b"") for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([bands for bands, _ in found], pa.list_(pa.int64())), pa.array([m for _, m in found], pa.binary()),
            ], ["id", "n_shingles", "print", "bands", "minhashes"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(
        sketch, "id long, n_shingles long, print binary, bands array<long>, minhashes binary")


def _table_keys(alike: DataFrame) -> DataFrame:
    """`id` and `key` for all pairs of a band of the first collection with one of the second that other documents hold too."""
    bands = alike.select("id", F.posexplode("bands").alias("place", "band")).select(
        "id", "band", (F.col("place") < BANDS).alias("first")).repartition("band")
    held = bands.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("b")).filter("a < b").select("band")
    own = bands.join(held, "band").groupBy("id").agg(
        F.collect_list(F.when(F.col("first"), F.col("band"))).alias("left"), F.collect_list(F.when(~F.col("first"), F.col("band"))).alias("right"))
    pairs = F.flatten(F.transform("left", lambda a: F.transform("right", lambda b: F.xxhash64(a, b))))
    return own.select("id", F.explode(pairs).alias("key"))


def _agreement(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, len(_FACTORS)) for i in (2, 3))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array((a == b).mean(axis=1), pa.float64())], ["pivot", "id", "agree"])


def _pivot_members(alike: DataFrame) -> DataFrame:
    """`pivot` and `id` of the documents to compare with each other, the pivots themselves included.

    What is left after `PIVOT_ROUNDS` choices of pivots stays together, far or near.
    """
    keys, found = stored(_table_keys(alike), "keys"), []
    pivot_hashes = alike.select(F.col("id").alias("pivot"), F.col("minhashes").alias("of_pivot"))
    for turn in range(PIVOT_ROUNDS + 1):
        dealt = keys.repartition("key")
        pivots = dealt.groupBy("key").agg(F.min("id").alias("pivot"), F.max("id").alias("other")).filter("pivot < other").select("key", "pivot")
        met = dealt.join(pivots, "key").filter("pivot < id")
        pairs = met.select("pivot", "id").distinct()
        if turn == PIVOT_ROUNDS:
            found.append(stored(pairs, "members"))
            break
        judged = stored(pairs.join(alike.select("id", "minhashes"), "id").join(pivot_hashes, "pivot").select(
            "pivot", "id", "minhashes", "of_pivot").mapInArrow(_agreement, "pivot long, id long, agree double"), "agreement")
        found.append(judged.filter(F.col("agree") >= NEAR).select("pivot", "id"))
        keys = stored(met.join(judged.filter(F.col("agree") < FAR), ["pivot", "id"]).select("id", "key"), "keys")
        if keys.isEmpty():
            break
    others = reduce(DataFrame.unionByName, found).distinct()
    return others.unionByName(others.select("pivot", F.col("pivot").alias("id")).distinct())


def block_links(ids: list[int], queries: list[bool], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join all queries with all documents of the block that they resemble, directly or over others.

    The first document is compared with all, then each query that isn't yet
    joined to it; documents that are joined already need no comparison.
    """
    n, group = len(ids), list(range(len(ids)))
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(n), sizes)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    by_shingle = owners[np.argsort(shingle, kind="stable")]
    counts = np.bincount(shingle)
    starts = np.cumsum(counts) - counts
    ends = np.cumsum(sizes)

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for i in range(n):
        if i and (not queries[i] or root(i) == root(0)):
            continue
        own = shingle[ends[i] - sizes[i] : ends[i]]
        length = counts[own]
        places = np.repeat(starts[own] - np.cumsum(length) + length, length) + np.arange(length.sum())
        shared = np.bincount(by_shingle[places], minlength=n)
        for j in np.flatnonzero(100 * shared >= percent * (sizes + sizes[i] - shared)).tolist():
            a, b = root(i), root(j)
            if a != b:
                group[max(a, b)] = min(a, b)
                yield ids[i], ids[j]


def _compare(width: int, percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compares rows (`pivot`, `block`, `first`, `id`, `query`, `text`) that come block by block, in each the pivot first."""

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told(block: list) -> pa.RecordBatch:
            found = list(block_links(*(list(c) for c in zip(*block, strict=True)), percent))
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

        last, block = None, []
        for batch in batches:
            for pivot, number, _, doc_id, query, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (pivot, number) != last:
                    if len(block) > 1:
                        yield told(block)
                    last, block = (pivot, number), []
                block.append((doc_id, query, shingle_set(text, width)))
        if len(block) > 1:
            yield told(block)

    return links


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text",
                block_documents: int = 1000) -> DataFrame:
    """Each row's `n_shingles`, `component_id` and `kept`, after the id.

    Documents are linked where 100 * intersection >= `percent` * union of their
    sets; `component_id` is the smallest id that links lead to, and that
    document is `kept`. Texts without words link with nothing. Rows that share an
    id are one document.
    """
    rows = stored(sketches(docs, width, id_column, text_column), "sketches")
    alike = stored(rows.filter("n_shingles > 0 and id is not null").groupBy("print").agg(
        F.min_by(F.struct("id", "bands", "minhashes"), "id").alias("one")).select("print", "one.*"), "distinct")
    members = stored(_pivot_members(alike), "members")

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    blocks = members.groupBy("pivot").agg(F.ceil(F.count("*") / block_documents).alias("blocks"))
    dealt = members.join(blocks, "pivot").withColumn("block", F.when(
        F.col("id") == F.col("pivot"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("id"), F.col("blocks")))))

    def compared(placed: DataFrame) -> DataFrame:
        """`placed`: `pivot`, `block`, `id` and `query`."""
        full = placed.join(texts, "id").select("pivot", "block", (F.col("id") != F.col("pivot")).alias("rest"), "id", "query", "text")
        return full.repartition("pivot", "block").sortWithinPartitions("pivot", "block", "rest", "id").mapInArrow(
            _compare(width, percent), "a long, b long")

    links = stored(compared(dealt.select("pivot", F.explode("block").alias("block"), "id", F.lit(True).alias("query"))), "links")
    found = components(links)
    large = dealt.filter("blocks > 1")
    if not large.isEmpty():
        # Between blocks, only documents not yet joined to their pivot can still join anything.
        group = F.coalesce("component_id", "id")
        own = large.join(found, "id", "left").select("pivot", "id", "block", "blocks", group.alias("group"))
        pivot_group = own.filter("id = pivot").select("pivot", F.col("group").alias("pivot_group"))
        own = own.join(pivot_group, "pivot").withColumn("query", F.col("group") != F.col("pivot_group"))
        chunks = own.groupBy("pivot").agg(F.ceil(F.sum(F.col("query").cast("long")) / block_documents).alias("chunks")).filter("chunks > 0")
        all_ = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
        own = own.join(chunks, "pivot").withColumn("chunk", F.when(F.col("query"), F.array(F.pmod(F.xxhash64("id", F.lit(1)), "chunks"))).otherwise(F.array().cast("array<long>")))
        as_query = own.filter("query").select("pivot", "id", F.explode("chunk").alias("chunk"), all_("blocks").alias("block"), F.lit(True).alias("query"))
        as_row = own.select("pivot", "id", F.explode(all_("chunks")).alias("chunk"), "block", F.lit(False).alias("query"))
        both = as_query.unionByName(as_row).select("pivot", "id", "query", F.explode("block").alias("block"), "chunk")
        both = both.groupBy("pivot", "id", F.struct("chunk", "block").alias("block")).agg(F.max("query").alias("query"))
        links = links.unionByName(compared(both.withColumn("block", F.xxhash64("block"))))
        found = components(links)

    known = rows.select("id", "n_shingles", "print").join(
        alike.select(F.col("id").alias("like"), "print").join(found.withColumnRenamed("id", "like"), "like", "left").select(
            "print", F.coalesce("component_id", "like").alias("component_id")), "print", "left")
    component = F.coalesce("component_id", "id")
    return known.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                        F.col("id").eqNullSafe(component).alias("kept"))


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """`docs` with one document of each group of near copies, the one with the smallest id; columns as they were."""
    gone = near_copies(docs, id_column=id_column, **options).filter("not kept").select(F.col(id_column).alias("_gone"))
    return docs.join(gone, F.col(id_column) == F.col("_gone"), "left_anti")
