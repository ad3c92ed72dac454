"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the shared work directory,
so executor loss never recomputes an earlier stage. All stages except the last preserve their input columns.
An empty corpus runs through every stage and produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm.language_id import filter_by_language_score, train_language_model
from tarn.llm.mixing import assign_round_robin_weights, mix_sources
from tarn.llm.packing import tokenize_and_split, pack_pieces
from tarn.llm.pii import redact, train_detector
from tarn.llm.queries import PACKING_TOKENIZER, SOURCE_WEIGHTS, is_held_out
from tarn.llm.simhash import drop_near_duplicates
from tarn.llm.tokenizer_files import tokenizer_path
from tarn.sources.tables import read_repartitioned
from tarn.storage.work import materialize

# Each task holds one shard of pieces and their token IDs, at most 32 MiB.
SHARD_PIECES = 4096


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters, or no language covering at least half of the letters."""
    return filter_by_language_score(
        docs, train_language_model(docs.filter(~is_held_out()))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if present. No documents are dropped."""
    redacted = redact(docs, train_detector(docs))
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their ID."""
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document pieces, including repeats, into 2,048-token sequences with their token `ids` and checksum."""
    pieces = tokenize_and_split(docs, tokenizer_path(PACKING_TOKENIZER))
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")), shard_pieces=SHARD_PIECES
    )


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", deduplicate),
    ("pii", redact_personal_data),
    ("mix_sources", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces.

    Use `tarn.llm.packing.assemble_sequences` to combine them into one row per training sequence.
    """
    docs = read_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
