"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns what it keeps of `docs`.
`run` writes a stage's result before the next one starts, so a failed run loses
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftwise.llm.exact_copies import drop_exact_copies
from liftwise.llm.near_copies import drop_near_copies
from liftwise.llm.packing import pack, token_pieces
from liftwise.llm.quality import drop_low_quality
from liftwise.llm.stages import stored
from liftwise.llm.tokens import tokenizer_definition
from liftwise.sources.tables import read_table

SEQUENCE_TOKENS, END_OF_TEXT = 2048, 50256


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and aren't outliers in their language and source."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, similarity 0.8 or more."""
    return drop_near_copies(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack(token_pieces(docs, tokenizer_definition("byte_bpe_50k.json"), END_OF_TEXT, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [("quality rules", quality_rules), ("exact dedup", exact_dedup), ("near dedup", near_dedup), ("packing", packing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
