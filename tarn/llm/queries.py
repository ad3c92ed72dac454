"""Queries that apply the corpus operators to full tables. Each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm.html_templates import infer_templates, extract_main_text
from tarn.llm.language_id import detect_language, train_language_model
from tarn.llm.mixing import assign_round_robin_weights, plan_mix
from tarn.llm.packing import tokenize_and_split, pack_pieces
from tarn.llm.permutation_index import (
    build_index,
    find_nearest_neighbours,
    filter_valid_vectors,
)
from tarn.llm.pii import detect_pii, train_detector
from tarn.llm.pii_candidates import CERTAIN_KINDS
from tarn.llm.simhash import find_near_duplicate_groups
from tarn.llm.threshold_top_k import exact_top_k, quantize
from tarn.llm.token_counts import count_tokens
from tarn.llm.tokenizer_files import tokenizer_path
from tarn.llm.url_filter import filter_urls
from tarn.llm.urls import Rule
from tarn.sources.tables import read_repartitioned, read_table

# Vectors whose id is a multiple of this interval are used as query vectors.
QUERY_SAMPLE_INTERVAL = 100
SOURCE_WEIGHTS = (1, 2, 3)
CONTEXT_TOKENS = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 10 by inner product for every 100th vector, with components quantized to 1 / 1024."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=1024)
    return exact_top_k(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors, k=10
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 approximate nearest neighbours and distances for every 100th vector, using the permutation index."""
    vectors = filter_valid_vectors(read_table(spark, data_dir, "embeddings"))
    return find_nearest_neighbours(
        build_index(vectors),
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        k=10,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix, with source weights 1, 2, 3 set round-robin."""
    documents = read_table(spark, data_dir, "documents")
    return plan_mix(documents, assign_round_robin_weights(documents, SOURCE_WEIGHTS))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of well-formed PII, plus all detected spans as kind:start:end."""
    detector = train_detector(read_table(spark, data_dir, "documents"))
    documents = read_repartitioned(spark, data_dir, "documents")
    detections = documents.select(
        "doc_id", detect_pii(F.col("text"), detector).alias("found")
    )
    span_list_sql = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    return detections.withColumn(
        "certain", F.expr("filter(found, span -> span.certain)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(certain, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in CERTAIN_KINDS
        ),
        f"sha2({span_list_sql.format('certain')}, 256) AS base_sha256",
        f"{span_list_sql.format('found')} AS spans",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to the character models."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The third of the documents marked `held_out` is excluded from training."""
    model = train_language_model(
        read_table(spark, data_dir, "documents").filter(~is_held_out())
    )
    documents = read_repartitioned(spark, data_dir, "documents")
    prediction = detect_language(F.col("text"), model).alias("found")
    return documents.select(
        "doc_id", is_held_out().alias("held_out"), prediction
    ).selectExpr("doc_id", "held_out", "found.lang AS lang_pred", "found.score")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_and_split(
        read_repartitioned(spark, data_dir, "documents"),
        tokenizer_path(PACKING_TOKENIZER),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, using the template inferred for its host."""
    pages = read_repartitioned(spark, data_dir, "pages")
    return extract_main_text(pages, infer_templates(pages)).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "by_template"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 4,096-token context window."""
    counts = count_tokens(
        read_repartitioned(spark, data_dir, "documents"),
        tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(
        read_repartitioned(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out to evaluate the language model."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
