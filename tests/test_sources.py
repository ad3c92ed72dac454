"""Tests for reading files, API pages and databases. All data, including malformed input, is synthetic."""

from __future__ import annotations

import gzip
import io
import json
import re
import uuid
from itertools import batched
from urllib.error import HTTPError

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tarn.functions.csv_text import FIELD
from tarn.sources import api_client
from tarn.sources.api_pages import (
    PAGES_PER_RUN,
    build_fetch_report,
    land_pages,
    read_landed,
)
from tarn.sources.csv_files import read_with_headers
from tarn.sources.csv_records import split_records
from tests.support import (
    API_PAGES_SCHEMA,
    day,
    make_df,
    local,
    write_file,
    collect_sorted_rows,
)


def page(dataset_id, fetch_day, *npis, page_no=0, status=200, **extra_fields):
    body = json.dumps([{"Rndrng_NPI": npi, **extra_fields} for npi in npis])
    return dataset_id, 2020, day(fetch_day), page_no, 2, status, body


def test_each_csv_file_is_parsed_with_its_own_header(lake):
    input_dir = f"{lake.root}/files"
    write_file(f"{input_dir}/a.csv", 'A,b\n1," two\nlines"\n')
    write_file(f"{input_dir}/deep [1]/b.csv", "\ufeff B ,a,Year,A\r\n3,4,5,6\r\n7,8,,")
    write_file(f"{input_dir}/c.csv.gz", gzip.compress(b'b,a\n6,""'))
    write_file(f"{input_dir}/empty.csv", "")
    df = read_with_headers(lake.spark, [input_dir], ["a", "b"])
    expected = [
        (None, "6", []),
        ("1", " two\nlines", []),
        ("4", "3", [("year", "5"), ("a_2", "6")]),
        ("8", "7", []),
    ]
    assert collect_sorted_rows(df.select("a", "b", "other_fields")) == expected


def test_part_files_from_one_write_may_be_empty_or_have_different_schemas(lake):
    for i, content in enumerate(["", "a,b\n1,2\n", "c,b,a\n5,4,3\n", "a,b\n"]):
        write_file(
            f"{lake.root}/files/part-0000{i}-{uuid.UUID(int=7)}-c000.csv", content
        )
    df = read_with_headers(lake.spark, [f"{lake.root}/files"], ["a", "b", "c"])
    assert collect_sorted_rows(df.select("a", "b", "c")) == [
        ("1", "2", None),
        ("3", "4", "5"),
    ]


def test_handles_mixed_line_endings_and_isolates_malformed_records(lake):
    write_file(
        f"{lake.root}/files/a.csv",
        'a,b\r\n1,x\n2,"y\r"\r\n3,"\r\n\n"\n\n4,z,surplus\n5\n6,"open\n7,w\r\n8,"v"',
    )
    write_file(f"{lake.root}/files/b.csv", 'a,"b\n9,x\n')
    records_df = read_with_headers(lake.spark, [f"{lake.root}/files"], ["a", "b"])
    valid_df = records_df.filter("malformed IS NULL")
    malformed_df = records_df.select("malformed").dropna()
    assert collect_sorted_rows(valid_df.select("a", "b")) == [
        ("1", "x"),
        ("2", "y\r"),
        ("3", "\r\n\n"),
        ("7", "w"),
        ("8", "v"),
    ]
    assert collect_sorted_rows(malformed_df) == [
        ("4,z,surplus",),
        ("5",),
        ('6,"open',),
        ("9,x",),
        ('a,"b',),
    ]


@given(st.text('a,"\n', max_size=40), st.integers(1, 9))
def test_record_splitting_is_independent_of_batch_size(text, batch_size):
    record_or_line_pattern = re.compile(rf"({FIELD}(?:,{FIELD})*+|[^\n]*+)\n")
    record_batches = split_records(map(pa.array, batched(text.split("\n"), batch_size)))
    assert [
        record for batch in record_batches for record in batch.to_pylist()
    ] == record_or_line_pattern.findall(text + "\n")


def test_fetch_overwrites_only_its_own_dataset(lake):
    spark, raw_dir = lake.spark, f"{lake.root}/raw"
    first_fetch = [
        page(1, 1, "old", "older"),
        page(2, 1, ' "kept"\n', Extra="x"),
        page(3, 1, "kept"),
    ]
    land_pages(make_df(spark, API_PAGES_SCHEMA, first_fetch), raw_dir)
    other_dataset_files = set(local(raw_dir).glob("year=2020/dataset_id=[23]/part-*"))

    second_fetch = [
        page(1, 2, "new", Other="y"),
        page(2, 2, "lost", status=503),
        page(3, 2),
    ]
    for _ in range(2):
        land_pages(make_df(spark, API_PAGES_SCHEMA, second_fetch), raw_dir)
    assert collect_sorted_rows(
        read_landed(spark, raw_dir, ["Rndrng_NPI", "Extra", "Other"]).drop(
            "year", "other_fields"
        )
    ) == [
        (1, day(2), "new", None, "y"),
        (2, day(1), ' "kept"\n', "x", None),
        (3, day(1), "kept", None, None),
    ]
    assert len(other_dataset_files) == 2 and other_dataset_files == set(
        local(raw_dir).glob("year=2020/dataset_id=[23]/part-*")
    )


def test_very_wide_or_long_dataset_does_not_block_others(lake):
    wide_page = page(1, 1, "wide", **{f"key{i}": str(i) for i in range(10_001)})
    long_fetch = [
        page(2, 1, f"{i}a", f"{i}b", page_no=i) for i in range(6 * PAGES_PER_RUN)
    ]
    land_pages(
        make_df(
            lake.spark, API_PAGES_SCHEMA, [wide_page, *long_fetch, *long_fetch[:9]]
        ),
        raw_dir := f"{lake.root}/raw",
    )
    landed_df = read_landed(lake.spark, raw_dir, ["Rndrng_NPI", "key10000"]).select(
        "rndrng_npi", "key10000"
    )
    assert collect_sorted_rows(landed_df) == sorted(
        [
            ("wide", "10000"),
            *(
                (f"{i}{suffix}", None)
                for i in range(len(long_fetch))
                for suffix in "ab"
            ),
        ]
    )
    part_files = list(local(raw_dir).glob("year=2020/dataset_id=2/part-*"))
    assert len(part_files) > 1 and not any(
        "key1" in part_file.read_text() for part_file in part_files
    )


@pytest.mark.parametrize(
    ("complete_only", "wanted"), [(False, [("a",), ("b",)]), (True, [("whole",)])]
)
def test_truncated_fetch_lands_unless_complete_only_is_set(lake, complete_only, wanted):
    pages = [
        page(1, 1, "whole"),
        page(1, 2, "a", "b"),
        page(1, 2, "c", page_no=1, status=None),
    ]
    land_pages(
        make_df(lake.spark, API_PAGES_SCHEMA, pages), f"{lake.root}/raw", complete_only
    )
    assert (
        collect_sorted_rows(
            read_landed(lake.spark, f"{lake.root}/raw").select("rndrng_npi")
        )
        == wanted
    )


def test_pagination_stops_at_last_page_or_first_error(spark):
    class FakeEndpoint:
        def __init__(self, url):
            self.url = url

        def page_size(self):
            return 2

        def get(self, offset, size):
            if self.url == "breaks" and offset >= 6:
                return api_client.Response(503, None)
            npis = range(100 if self.url == "breaks" else int(self.url))[
                offset : offset + size
            ]
            return api_client.Response(
                200, json.dumps([{"Rndrng_NPI": str(npi)} for npi in npis])
            )

    urls = ["0", "4", "21", "breaks"]
    datasets_df = make_df(
        spark,
        "dataset_id int, year int, url string",
        [(dataset_id, 2020, url) for dataset_id, url in enumerate(urls)],
    )
    pages_df = api_client.fetch_pages(datasets_df, day(1), FakeEndpoint, connections=2)
    assert collect_sorted_rows(
        build_fetch_report(pages_df).select("dataset_id", "records_kept", "stop_reason")
    ) == [
        (0, 0, "complete"),
        (1, 4, "complete"),
        (2, 21, "complete"),
        (3, 6, "http_error"),
    ]
    assert collect_sorted_rows(
        pages_df.groupBy("dataset_id").max("request_offset")
    ) == [(0, 0), (1, 4), (2, 20), (3, 6)]


def test_request_reports_failures_instead_of_raising(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(url, timeout):
        if "busy" in url:
            raise HTTPError(url, 503, "busy", {}, None)
        if "slow" in url:
            raise TimeoutError
        return FakeResponse(url.encode())

    monkeypatch.setattr(api_client, "urlopen", fake_urlopen)
    responses = [
        api_client.HttpEndpoint(url).get(20, 10) for url in ("data?a=b", "busy", "slow")
    ]
    assert responses == [(200, "data?a=b&offset=20&size=10"), (503, None), (None, None)]
