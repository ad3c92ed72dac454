"""Tests for replaying recorded API responses. All pages, including malformed ones, are synthetic."""

from __future__ import annotations

from tarn.sources import api_client
from tests.support import API_PAGES_SCHEMA, day, make_df, collect_sorted_rows


def test_replay_excludes_bodies_from_request_loop_and_reattaches_them(
    spark, monkeypatch
):
    class MetadataOnlyEndpoint(api_client.RecordedEndpoint):
        def _seek(self):
            page = super()._seek()
            assert "body" not in (page or {})
            return page

    monkeypatch.setattr(api_client, "RecordedEndpoint", MetadataOnlyEndpoint)
    bodies = [f'[{{"n": {page_no}}}, {{}}]' for page_no in range(50)]
    pages = [
        (1, None, day(1), page_no, 2, 200, body)
        for page_no, body in enumerate([*bodies, "[{}]", "[]"])
    ] * 2
    pages += [(2, 2020, day(1), page_no, 2, 200, bodies[page_no]) for page_no in (0, 2)]
    pages += [
        (3, 2020, day(1), 0, 2, 503, None),
        (4, 2020, None, 0, 2, 200, "[1]"),
        (5, 2020, None, -1, 2, 200, "[]"),
    ]
    requests_df = api_client.replay_pages(
        make_df(spark, API_PAGES_SCHEMA, pages).repartition(3)
    )
    assert collect_sorted_rows(
        requests_df.select(
            "dataset_id", "page_no", "request_offset", "outcome", "record_count", "body"
        )
    ) == [
        *(
            (1, page_no, 2 * page_no, "full_page", 2, body)
            for page_no, body in enumerate(bodies)
        ),
        (1, 50, 100, "last_page", 1, "[{}]"),
        (2, 0, 0, "full_page", 2, bodies[0]),
        (2, 1, 2, "missing_page", 0, None),
        (3, 0, 0, "http_error", 0, None),
        (4, 0, 0, "bad_body", 0, "[1]"),
        (5, 0, 0, "missing_page", 0, None),
    ]


def test_replay_limits_arrow_batch_size_on_workers(spark, monkeypatch):
    def iter_rows_with_size_check(batches):
        for batch in batches:
            assert batch.nbytes < 2 << 20
            yield from batch.to_pylist()

    monkeypatch.setattr(api_client, "_rows", iter_rows_with_size_check)
    body = f'[{{"text": "{"x" * 100_000}"}}]'
    pages_df = make_df(
        spark,
        API_PAGES_SCHEMA,
        [(1, 2020, day(1), page_no, 1, 200, body) for page_no in range(60)],
    )
    requests_df = api_client.replay_pages(pages_df)
    assert requests_df.sparkSession is spark
    assert collect_sorted_rows(requests_df.groupBy("outcome", "body").count()) == [
        ("full_page", body, 60),
        ("missing_page", None, 1),
    ]
