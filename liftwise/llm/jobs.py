"""Jobs of (spark, data_dir) that apply the operators to the documents of a folder.

Tokenizer files are read from the folder in the environment's TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.llm.exact_copies import exact_copies
from liftwise.llm.hidden_markov import score_texts
from liftwise.llm.licenses import find_licenses, license_templates
from liftwise.llm.line_chunks import drop_repeated_chunks
from liftwise.llm.near_copies import near_copies
from liftwise.llm.packing import pack, token_pieces
from liftwise.llm.piece_sampling import decode_pieces, sample_pieces
from liftwise.llm.quality import quality_report
from liftwise.llm.repeated_strings import drop_repeated_strings
from liftwise.llm.target_sampling import draw_for_target
from liftwise.llm.token_counts import token_counts
from liftwise.llm.token_files import read_token_files, write_token_files
from liftwise.llm.tokens import tokenizer_definition
from liftwise.session import scratch_dir
from liftwise.sources.sinks import new_run_id
from liftwise.sources.tables import read_table

SEQUENCE_TOKENS = 2048


def run_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts, of which the one with the largest id stays."""
    return exact_copies(read_table(spark, data_dir, "documents"))


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and report where each document lies and its checksum."""
    path = os.path.join(scratch_dir(spark, "liftwise-token-files"), new_run_id())
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_definition("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each piece of each document in training sequences of 2048 tokens."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer_definition("byte_bpe_50k.json"), 0, SEQUENCE_TOKENS)
    return pack(pieces, SEQUENCE_TOKENS)


def run_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies, on shingles of two words."""
    return near_copies(read_table(spark, data_dir, "documents"), width=2)


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text statistics and whether the quality rules keep it."""
    return quality_report(read_table(spark, data_dir, "documents"))


def run_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without the line chunks that an earlier document or place has."""
    return drop_repeated_chunks(read_table(spark, data_dir, "documents"))


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's length in bytes and tokens, and whether it exceeds 1024 tokens."""
    return token_counts(read_table(spark, data_dir, "documents"), tokenizer_definition("byte_bpe_50k.json"), limit=1024)


def run_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability, by a model of the four fifths that a checksum of the id selects."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(read_table(spark, data_dir, "documents"), held_out)


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in each document."""
    return find_licenses(read_table(spark, data_dir, "documents"), license_templates(spark))


def run_piece_sampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four segmentations of each document, as varied input for training, and whether each `decodes` to the document's text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    checksum = F.xxhash64(F.coalesce("text", F.lit("")))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", checksum.alias("checksum"))
    decoded = decode_pieces(sample_pieces(docs, model, ["doc_id", "checksum"], k=4), model)
    return decoded.withColumn("decodes", checksum == F.col("checksum")).drop("text", "checksum")


def run_target_sampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the `benchmark` texts, with their ranks among all documents."""
    return draw_for_target(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), percent=10, seed=2024)


def run_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when all strings of 100 bytes go that occur earlier in the corpus, and a digest of the rest."""
    rows = drop_repeated_strings(read_table(spark, data_dir, "documents"), length=100)
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
