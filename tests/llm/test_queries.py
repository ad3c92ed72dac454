"""End-to-end tests for the corpus queries and pipeline."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

import corpus_pipeline
from tarn.llm import expected_sql, queries
from tarn.sources.tables import read_table
from tarn.storage.work import materialize
from tests.llm.corpora import with_conflicting_columns
from tests.llm.test_pii import REFERENCE_PATTERNS, reference_spans
from tests.llm.test_simhash import reference_fingerprint
from tests.support import assert_tables_equal, expected, collect_sorted_rows

ROW_PRESERVING_QUERIES = {
    queries.personal_data: "doc_id FROM documents",
    queries.document_languages: "doc_id FROM documents",
    queries.token_counts: "doc_id, strlen(text) AS n_bytes FROM documents",
    queries.simhash_groups: "doc_id FROM documents",
    queries.main_texts: "page_id, url FROM pages",
}
EXPECTED_SQL = {
    **{query: f"SELECT {columns}" for query, columns in ROW_PRESERVING_QUERIES.items()},
    queries.top_inner_products: expected_sql.TOP_INNER_PRODUCTS,
    queries.source_mix: expected_sql.SOURCE_TARGETS,
    queries.url_verdicts: expected_sql.URL_RULE_MATCHES,
}


@pytest.mark.parametrize("dataset", ["small"])
@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(results, tables, query, dataset):
    expected_table = expected(EXPECTED_SQL[query], tables[dataset])
    assert_tables_equal(
        results[query, dataset].result().select(expected_table.column_names),
        expected_table,
    )


@pytest.mark.parametrize(("query", "dataset"), [(queries.personal_data, "small")])
def test_pii_digest_covers_well_formed_spans(results, corpus, query, dataset):
    texts = dict(collect_sorted_rows(corpus.select("doc_id", "text")))
    for doc_id, *counts, digest, spans in collect_sorted_rows(
        results[query, dataset].result()
    ):
        expected_spans = sorted(
            reference_spans(texts[doc_id]), key=lambda span: span[1]
        )
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert counts == [
            sum(span[0] == kind for span in expected_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(
            ",".join(serialized_spans).encode()
        ).hexdigest() and set(serialized_spans) <= set(spans.split(","))
        assert re.search("[0-9@]", texts[doc_id]) or not spans


@pytest.mark.parametrize(("query", "dataset"), [(queries.simhash_groups, "small")])
def test_fingerprints_are_unsigned_hexadecimal(results, corpus, query, dataset):
    texts = collect_sorted_rows(corpus.select("doc_id", "text"))
    expected_rows = [
        (doc_id, f"{reference_fingerprint(text) % 2**64:016x}")
        for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(
            results[query, dataset].result().select(["doc_id", "fingerprint"])
        )
        == expected_rows
    )


@pytest.mark.parametrize(("query", "dataset"), [(corpus_pipeline.run, "empty")])
def test_pipeline_handles_empty_corpus(results, query, dataset):
    assert results[query, dataset].result().num_rows == 0


def test_each_stage_transforms_previous_stage_output(spark, tables, odd_documents):
    clean_df = with_conflicting_columns(read_table(spark, tables["tiny"], "documents"))
    edge_case_df = odd_documents.withColumn("doc_id", odd_documents.doc_id + 1000)
    docs = clean_df.unionByName(edge_case_df, allowMissingColumns=True)
    outputs = []
    input_rows = collect_sorted_rows(docs)
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == clean_df.dtypes
        docs = materialize(stage(spark, docs, tables["tiny"]), "stage")
        outputs.append(collect_sorted_rows(docs))
    language_filtered, deduplicated, redacted, mixed, packed = outputs

    assert (
        set(collect_sorted_rows(clean_df)) <= set(language_filtered) < set(input_rows)
    )
    assert all(any(map(str.isalpha, text)) for _, text, *_ in language_filtered)
    assert set(deduplicated) < set(language_filtered) and len(
        {reference_fingerprint(row[1]) for row in deduplicated}
    ) == len(deduplicated)
    assert any(reference_spans(row[1]) for row in deduplicated if len(row[1]) < 20_000)
    for original_row, (doc_id, text, _, _, n_chars, *_) in zip(
        deduplicated, redacted, strict=True
    ):
        assert doc_id == original_row[0] and n_chars == len(text) and "@" not in text
        assert text == original_row[1] or re.search("[0-9@]", original_row[1])
    assert set(mixed) < set(redacted) and 1 < max(Counter(mixed).values()) <= 3
    assert Counter(doc_id for doc_id, piece, *_ in packed if piece == 0) == Counter(
        row[0] for row in mixed
    )
