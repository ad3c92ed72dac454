"""Tests for URL filtering rules and character n-gram models. All URLs are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tarn.llm.queries import URL_RULES
from tarn.llm.url_filter import ALPHABET_SIZE, filter_urls, fit_url_models, score_urls
from tarn.llm.urls import Rule
from tests.llm.corpora import with_conflicting_columns
from tests.support import get_executed_plan, make_df, collect_sorted_rows


def make_pages(spark, rows):
    return with_conflicting_columns(make_df(spark, "page_id long, url string", rows))


def log_likelihood(text: str, examples: list[str], order: int) -> float:
    """Compute a reference log-likelihood with Witten-Bell interpolation over contexts seen at least three times."""

    def iter_ngrams(sequence: str):
        padded = "\x02" * order + sequence + "\x03"
        for i in range(order, len(padded)):
            yield [padded[i - length : i] for length in range(order + 1)], padded[i]

    counts_by_context = defaultdict(Counter)
    for contexts, symbol in (
        ngram for example in examples for ngram in iter_ngrams(example)
    ):
        for context in contexts:
            counts_by_context[context][symbol] += 1
    total = 0.0
    for contexts, symbol in iter_ngrams(text):
        probability = 1 / ALPHABET_SIZE
        for counts in (
            counts_by_context[context]
            for context in contexts
            if counts_by_context[context].total() >= 3
        ):
            probability = (counts[symbol] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += math.log(probability)
    return total


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark):
    cases = {
        "https://WWW.Example.ORG/en/12?x#y": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://com/de/a://b/\n": ("com", "/de/a://b/\n", "com/de/", "block"),
        "http://É.com/DE/": ("É.com", "/DE/", None),
        "http://example.org?next=/es/": ("example.org", "", None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None),
        f"http://a.net/{'\U0001f33f' * 100_000}": (
            "a.net",
            "/" + "\U0001f33f" * 100_000,
            None,
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = list(enumerate(cases))
    expected = list(cases.values())
    verdicts = filter_urls(
        make_pages(spark, [*rows, rows[4], (None, rows[0][1])]), URL_RULES
    )
    actual = collect_sorted_rows(verdicts)
    assert len(actual) == len(cases) + 2 and len(set(actual)) == len(cases) + 1
    for page_id, *columns in actual:
        assert tuple(columns[: len(expected[page_id or 0])]) == expected[
            page_id or 0
        ] and columns[3] in ("allow", "block")
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(verdicts)
    )


def test_scores_match_reference_markov_models(spark, no_broadcast):
    rng = random.Random(1)
    rows = [
        (i, "".join(rng.choices("abc/é" if i % 2 else "cde/", k=9)), i % 2 == 1)
        for i in range(120)
    ]
    labelled_df = make_df(spark, "row long, text string, accepted boolean", rows)
    train_rows = collect_sorted_rows(
        labelled_df.where(F.pmod(F.xxhash64("text"), F.lit(5)) != 0)
    )
    allowed, blocked = (
        [text for _, text, accepted in train_rows if accepted == label]
        for label in (True, False)
    )
    test_rows = list(enumerate(["abcabc", "ddee/", "\U0001f33fé/x", "c"]))
    scores = score_urls(
        make_df(spark, "row long, text string", test_rows),
        fit_url_models(labelled_df, order=3),
    )
    expected = [
        (log_likelihood(text, allowed, 3) - log_likelihood(text, blocked, 3))
        / (len(text) + 1)
        for _, text in test_rows
    ]
    assert [score for _, score in collect_sorted_rows(scores)] == pytest.approx(
        expected, abs=1e-5
    )


def test_classifies_unmatched_urls_by_similarity_to_rule_matches(spark):
    rng = random.Random(2)
    words = {
        "allow": "library science garden history river".split(),
        "block": "casino jackpot pills bet win".split(),
    }

    def make_url(verdict: str, domain: str) -> str:
        first, second, third = rng.choices(words[verdict], k=3)
        return f"https://{first}-{second}.{domain}/{third}/{rng.randrange(999)}"

    matched_urls = [make_url("allow", "good") for _ in range(600)] + [
        make_url("block", "bad") for _ in range(100)
    ]
    expected = ["allow", "block"] * 100
    pages = make_pages(
        spark,
        list(
            enumerate(
                [*(make_url(verdict, "test") for verdict in expected), *matched_urls]
            )
        ),
    )
    unmatched_df = filter_urls(
        pages, [Rule("allow", "good"), Rule("block", "bad")]
    ).where("rule IS NULL")
    assert (
        sum(
            expected[page_id] == verdict
            for page_id, verdict in collect_sorted_rows(
                unmatched_df.select("page_id", "verdict")
            )
        )
        >= 196
    )


@pytest.mark.parametrize(
    ("urls", "wanted"),
    [([], []), (["x://com/de/a"] * 9 + ["x://net/de/a"], ["block"] * 9 + ["allow"])],
)
def test_only_rules_block_when_a_training_class_is_missing(spark, urls, wanted):
    pages = make_pages(
        spark, [(page_id, f"{url}{page_id}") for page_id, url in enumerate(urls)]
    )
    assert [
        row[4] for row in collect_sorted_rows(filter_urls(pages, URL_RULES))
    ] == wanted
