"""Tests for source mixing: per-source targets, upsampling and Pareto sampling."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarn.llm.mixing import MixConfig, assign_round_robin_weights, mix_sources, plan_mix
from tests.llm.corpora import make_documents
from tests.support import (
    assert_tables_equal,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
)


def make_weights(spark, **weights):
    return make_df(spark, "source string, weight double", list(weights.items()))


def test_assigns_weights_round_robin_in_code_point_order(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    sources = ["", "B", "a", "src10", "src2", "\uff5e", "\U0001f33f", None]
    documents = make_documents(spark, [(0, "", source) for source in sources * 2])
    assert dict(
        collect_sorted_rows(assign_round_robin_weights(documents, (1, 2, 3)))
    ) == dict(zip(sources, [1, 2, 3, 1, 2, 3, 1, 2]))


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    word_counts = {"tiny": 1, "small": 9, "large": 70, "unweighted": 20, "empty": 0}
    documents = make_documents(
        spark,
        [
            (i, "w " * size, source)
            for i, (source, size) in enumerate(word_counts.items())
        ],
    )
    plan = plan_mix(documents, make_weights(spark, tiny=2, small=1, large=1, empty=1))
    expected = [(0, 3, 3), (1, 27, 3), (2, 70, 1), (3, 0, 0), (4, 0, 0)]
    assert collect_sorted_rows(plan.select("doc_id", "target", "copies")) == expected


def test_source_totals_approximate_targets_regardless_of_partitioning(corpus, settings):
    weights = assign_round_robin_weights(corpus, (1, 2, 3))
    plan = plan_mix(corpus, weights)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(plan)
    )
    totals = plan.groupBy("source_size", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    for (
        source_size,
        target,
        sampled_size,
        min_copies,
        max_copies,
    ) in collect_sorted_rows(totals):
        assert sampled_size == pytest.approx(target, rel=0.05)
        assert (
            target // source_size
            <= min_copies
            <= max_copies
            <= min(3, target // source_size + 1)
        )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_tables_equal(plan_mix(corpus.repartition(7), weights), plan)


def test_sample_has_fixed_size_and_follows_inclusion_probabilities(spark):
    documents = spark.range(20_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "'hot' AS source", "id % 2 AS quality"
    )
    plan = plan_mix(
        documents,
        make_weights(spark, hot=1),
        MixConfig(share=1.4, preference="quality"),
    )
    (_, low_quality_count), (_, high_quality_count) = collect_sorted_rows(
        plan.groupBy(F.col("doc_id") % 2).agg(F.sum(F.col("copies") - 1))
    )
    assert low_quality_count + high_quality_count == 8000
    assert (low_quality_count, high_quality_count) == pytest.approx(
        (2800, 5200), rel=0.04
    )


def test_mix_replicates_rows_according_to_plan(spark, odd_documents, odd_rows):
    weights = assign_round_robin_weights(odd_documents, (1,))
    config = MixConfig(share=2.5)
    plan = collect_sorted_rows(
        plan_mix(odd_documents, weights, config).select("doc_id", "size", "copies")
    )
    word_counts = [
        (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        for doc_id, text in odd_rows
    ]
    assert Counter(row[:2] for row in plan) == Counter(word_counts)
    assert all(copies in ((2, 3) if size else (0,)) for _, size, copies in plan)

    mixed_df = mix_sources(odd_documents, weights, config)
    assert mixed_df.columns == odd_documents.columns and set(
        rows := collect_sorted_rows(mixed_df)
    ) <= set(collect_sorted_rows(odd_documents))
    assert Counter(row[0] for row in rows) == Counter(
        doc_id for doc_id, _, copies in plan for _ in range(copies)
    )


@pytest.mark.parametrize(
    ("rows", "wanted"), [([], []), ([(1, None)], [(1, 0, 0, 0.0, 0, 0)])]
)
def test_corpus_without_words_produces_empty_mix(spark, rows, wanted):
    documents = make_documents(spark, rows)
    assert (
        collect_sorted_rows(
            plan_mix(documents, assign_round_robin_weights(documents, (1, 2)))
        )
        == wanted
    )
