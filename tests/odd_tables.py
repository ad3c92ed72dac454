"""Generators for small edge-case test tables. All data, including names and addresses, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tarn.sources.providers import API_FIELDS

START = datetime(2025, 11, 10, 1, tzinfo=timezone.utc)

# Deliberately corrupted text and numbers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "plain",
    " padded ",
    'say "hi"',
    "a,b",
    "back\\slash",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "#hash",
    "\ufeffmark",
    "é",
    "e\u0301",
    "\U0001f33f",
    "～",
    "NULL",
    "\\N",
    '"',
    '""',
    "tab\t",
    "x" * 20_000,
]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "N/A",
    "NaN",
    "Infinity",
    "1,234.50",
    "$12",
    "1.2.3",
    "1e",
    "0x10",
    "1d",
    "1_0",
    "\t5",
    "5\n",
    "１２",
    ".",
]
EDGE_CASE_NUMBERS = [
    "0",
    "-0.004",
    "-0.005",
    "+5",
    " 7 ",
    ".5",
    "5.",
    "2.675",
    "0.125",
    "1e2",
    "25E-1",
    "007",
    "9999999999.995",
    "123456789012",
]


def write_edge_case_tables(schema_dir: str, output_dir: Path) -> None:
    """Write every edge-case table to `output_dir`, using the schemas of the tables in `schema_dir`."""
    rng = random.Random(7)
    generators = (
        provider_services,
        api_pages,
        replica_records,
        accounts,
        account_changes,
        invoice_extracts,
        upload_files,
        quality_audit,
        job_runs,
        procedure_mart,
        catalog_columns,
        customer,
        orders,
        lineitem,
    )
    for generate in generators:
        schema = pq.read_schema(f"{schema_dir}/{generate.__name__}.parquet")
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in generate(rng)
        ]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            output_dir / f"{generate.__name__}.parquet",
        )


def write_empty_tables(schema_dir: str, output_dir: Path) -> None:
    """Write an empty copy of every table in `schema_dir` to `output_dir`."""
    for path in Path(schema_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)


def _with_duplicates(chance, rows):
    return rows + chance.sample(rows, len(rows) // 8)


def _random_measures(chance, corruption_rate):
    services = chance.randint(5, 60)
    valid = [
        str(chance.randint(1, 5)),
        str(services + chance.choice([0, 0.5])),
        "100",
        f"{chance.uniform(96, 99):.8f}",
        f"{chance.choice([50, 75, 85, 95, chance.uniform(70, 96)]):.3f}",
    ]
    return [
        (
            chance.choice(INVALID_NUMBERS + EDGE_CASE_NUMBERS)
            if chance.random() < corruption_rate
            else value
        )
        for value in valid
    ]


def provider_services(chance):
    rows = []
    for _ in range(900):
        day = chance.randrange(10)
        npi = chance.choice(
            ["8000000001"] * 12
            + [f"9{i}" for i in range(20)]
            + [None, "", " 91", "8000000001|A"]
        )
        code = chance.choice(
            ["X1001"] * 8 + ["00001", "A", "a", "B", "C", "D", "A|F", "", None]
        )
        year = chance.choice([2013, 2014, 2015, 2017, 2013 + day, None, 999])
        texts = [chance.choice(EDGE_CASE_TEXTS[:-1]) for _ in range(4)]
        place_of_service = chance.choice(["F", "O", "F", "O", "", None])
        measures = _random_measures(chance, 0.5 if day == 3 else 0.03)
        rows.append(
            (
                npi,
                *texts[:3],
                code,
                texts[3],
                place_of_service,
                *measures,
                year,
                START + timedelta(days=day),
            )
        )

    def make_row(
        npi,
        code,
        place_of_service,
        year,
        day,
        measures=("1", "2", "3", "2", "1"),
        name=None,
    ):
        return (
            npi,
            name,
            None,
            None,
            code,
            None,
            place_of_service,
            *measures,
            year,
            START + timedelta(days=day),
        )

    # Hash collisions between distinct business keys, including across years and providers.
    rows += [
        make_row("77", "A", "2020", None, 1),
        make_row("77", "A", None, 2020, 7),
        make_row("78", "A", None, 2021, 1),
        make_row("78", "A", "2021", None, 8),
    ]
    rows += [
        make_row("8000000001", "Q|R", "F", 2013, 0),
        make_row("8000000001|Q", "R", "F", 2013, 2),
    ]
    # Ties within a load, broken by code point; a provider with no numeric measures; totals that sum to zero.
    rows += [
        make_row("79", "A", "F", 2013, 1, (str(i), "9", "3", "2", "1"), name)
        for i, name in enumerate(EDGE_CASE_TEXTS[-9:])
    ]
    rows += [
        make_row("80", "Z", "F", 2014, 2, ("x",) * 5),
        make_row("81", "Y", "F", 2014, 2, ("0",) * 5),
        make_row("81", "Y", "F", 2015, 2),
    ]
    rows += [
        make_row("82", "W", "F", 2016, 4, (value, "20", value, value, value))
        for value in EDGE_CASE_NUMBERS + INVALID_NUMBERS
    ]
    return _with_duplicates(chance, rows)


def api_pages(chance):
    def make_body(record_count):
        records = []
        for _ in range(record_count):
            values = [
                chance.choice(["91", "92", "93", " 94"]),
                chance.choice(["A", "00001", *EDGE_CASE_TEXTS[1:12]]),
                "F",
                *_random_measures(chance, 0.02),
            ]
            extra_fields = chance.sample(
                [("year", "1"), ("a.b`c", "x"), ("tot_benes", "9"), ("", "y")], 1
            )
            fields = list(zip(API_FIELDS, values)) + extra_fields
            chance.shuffle(fields)
            records.append(dict(fields[: chance.choice([9] * 20 + [8])]))
        return json.dumps(records, ensure_ascii=chance.random() < 0.5)

    invalid_responses = [
        (None, None),
        (503, make_body(3)),
        (200, None),
        (200, ""),
        (200, '{"a": "b"}'),
        (200, make_body(3)[:-5]),
        (200, "[1, 2, 3]"),
        (200, "[null]"),
        (200, make_body(3) + "]"),
        (200, "[[]]"),
        (200, "null"),
        (200, "[{'a': 'b'}]"),
    ]
    rows = []
    for dataset in range(30):
        for day in chance.sample(range(5), chance.randint(1, 3)):
            for page_no in range(-1, 5):
                default_response = (
                    200,
                    make_body(chance.choice([3, 3, 3, 3, 4, 2, 0])),
                )
                status, body = (
                    chance.choice(invalid_responses)
                    if chance.random() < 0.2
                    else default_response
                )
                if chance.random() < 0.9:
                    rows.append(
                        (
                            dataset % 25,
                            2013 + dataset // 5,
                            START + timedelta(days=day, microseconds=day),
                            page_no,
                            3,
                            status,
                            body,
                        ),
                    )
    return _with_duplicates(chance, rows)


def replica_records(chance):
    record_texts = [
        "",
        " ",
        ",",
        '""',
        '"",""',
        "1,,a",
        "1,a,",
        "1|a",
        '"1","a"',
        '1,"a""b"',
        '1,"a,b"',
        '1,"a\r\nb"',
        "1,a\nb",
        "1,a\r",
        '1,"a',
        '1,a"b',
        '1,"a"b',
        '1, "a"',
        "1,\\",
        '1,"\\"',
        "1,\U0001f33f",
        '1,"' + 'x""' * 9000 + '"',
        "007,2025-02-30,1.,TRUE",
        "U,5,2024-02-29,-0.5,true,2025-01-01 23:59:59",
        "5,2024-02-29,1,false,2025-01-01 24:00:00",
        "D",
        "-0,1234567890123456789",
    ]
    return [
        (
            f"raw/{table}/{name}.csv",
            record_no,
            table,
            START + timedelta(days=chance.choice([day, day, 9 - day])),
            chance.choice(record_texts),
        )
        for table in (
            "billing/payments",
            "odd name/a=b%2F'c",
            "007",
            "billing_payments",
        )
        for day, name in (
            (0, "LOAD1"),
            (3, "LOAD/x"),
            (6, "2025"),
            (6, "～"),
            (6, "\U0001f33f"),
        )
        for record_no in range(1, 25)
    ] + [("raw/broken/LOAD.csv", 1, "broken", START, '"')]


def _random_account(chance, account_id):
    email = chance.choice(
        [None, "", "a@example.test", " A@Example.TEST ", "É@example.test"]
    )
    region = chance.choice([None, "north", " North ", "EAST", "east\t", "south"])
    fee = chance.choice([None, Decimal("0.10"), Decimal("9999999999.99")])
    return (
        account_id,
        chance.choice([None, "8000000001", "8000000001", "91", "80", "0"]),
        chance.choice(EDGE_CASE_TEXTS[1:]),
        email,
        chance.choice(EDGE_CASE_TEXTS),
        region,
        chance.choice([None, "basic", "Basic"]),
        fee,
        START - timedelta(microseconds=account_id),
        chance.choice(EDGE_CASE_TEXTS),
    )


def accounts(chance):
    return [_random_account(chance, account_id) for account_id in range(1, 60)]


def account_changes(chance):
    rows = []
    for change_seq in range(200):
        op = chance.choice("IUUDd")
        account_id = chance.choice([1, chance.randint(30, 80)])
        values = (
            (account_id, *[None] * 9)
            if op == "D"
            else _random_account(chance, account_id)
        )
        rows.append(
            (
                change_seq,
                op,
                START,
                START + timedelta(days=chance.randrange(9)),
                *values,
            )
        )
    return _with_duplicates(chance, rows)


def invoice_extracts(chance):
    rows = []
    for day in range(10):
        for invoice_id in chance.sample(range(300), 60):
            issued_on = date(2024, 10, 1) + timedelta(days=chance.randrange(420))
            issued_on = chance.choice(
                [issued_on] * 9 + [None, date(1970, 1, 1), date(2099, 1, 1)]
            )
            is_undated = day == 0 or chance.random() < 0.1
            updated_at = (
                None
                if is_undated
                else START + timedelta(days=chance.randint(day - 3, day))
            )
            rows.append(
                (
                    invoice_id,
                    chance.choice(
                        [1, None, chance.randint(1, 70), chance.randint(1, 20)]
                    ),
                    issued_on,
                    chance.choice([None, issued_on, date(2025, 6, 1)]),
                    chance.choice([None, Decimal("-1.05"), Decimal("9999999999.99")]),
                    chance.choice([None, "open", "paid", "void", " VOID ", "Paid"]),
                    updated_at,
                    START + timedelta(days=day),
                ),
            )
    return _with_duplicates(chance, rows)


def upload_files(chance):
    headers = [
        "referral_id,npi,referred_on,units,amount",
        " Referral_ID ,NPI,referred_on,Units,billed_amount",
        "referral_id,npi,units,UNITS,x",
        'referral_id,"a,b",urgent,amount,billed_amount',
        'referral_id,"npi',
        "referral_id,npi,referred_on,,fax",
    ]
    values = [
        "",
        "1",
        "2",
        "3",
        "007",
        "1.50",
        "-0",
        "2024-02-29",
        "2025-02-29",
        "true",
        "TRUE",
        " 4",
        '"5"',
        '"a,""b"""',
        '""',
        'a"b',
    ]
    json_lines = [
        '{"referral_id": 1, "npi": "9", "referred_on": "2025-01-01", "units": 1.50, "urgent": true}',
        "{}",
        "[1]",
        "7",
        "{'a': 1}",
        " ",
        '{"referral_id": "2", "Amount": 1e3, " amount ": 2.10, "remark": "a\\"b\\u00e9\\n"}',
        '{"referral_id": 3, "npi": "8", "npi": null}',
        '{"referral_id": 4.0, "fax": "", "units": -0}',
        '{"referral_id": 5',
        '{"referral_id": 5} {"referral_id": 6}',
        '{"a": 1}}',
    ]
    rows = [
        ("drop/empty.csv", "a", START, ""),
        ("drop/empty.json", "a", START, "\n"),
        ("drop/mark.csv", "a", START, "\ufeff"),
        (
            "drop/clean.csv",
            "b",
            START,
            "referral_id,npi,referred_on,extra\n9,1,2025-01-01,x",
        ),
    ]
    for file_no in range(60):
        suffix = chance.choice([".csv", ".csv", ".json", ".json", ".csv.tmp", ".CSV"])
        records = [
            ",".join(chance.choices(values, k=chance.choice([5, 5, 5, 5, 4])))
            for _ in range(chance.randrange(6))
        ]
        is_json = suffix == ".json"
        lines = (
            chance.choices(json_lines, k=chance.randrange(6))
            if is_json
            else [chance.choice(headers), *records]
        )
        lines.insert(chance.randint(0, len(lines)), "")
        content = chance.choice(["", "\ufeff"]) + chance.choice(["\n", "\r\n"]).join(
            lines
        )
        rows.append(
            (
                f"drop/{file_no}{suffix}",
                chance.choice(["a", "a", "a", "A", "b"]),
                START + timedelta(days=chance.randrange(9)),
                content,
            ),
        )
    return rows


def quality_audit(chance):
    rows = {}
    for i in range(300):
        run_id = chance.choice(
            ["public_api_quality", "public_api_quality", "other", f"run-{i}"]
        )
        audited_at = datetime(2025, 8, 22, 1, tzinfo=timezone.utc)
        audited_at += timedelta(
            days=chance.randint(-3, 90), microseconds=chance.choice([0, -1, 1])
        )
        processed, passed = chance.choice(
            [
                (0, 0),
                (100, 95),
                (100, 80),
                (100000, 94999),
                (100000, 79999),
                (3, 1),
                (3, 2),
                (7, 7),
            ]
        )
        violations = [chance.choice([None, 0, 1, 2]) for _ in range(4)]
        rows[run_id, audited_at] = (
            run_id,
            audited_at,
            chance.choice([None, None, "2025-11-10", "2025-11-16x", ""]),
            chance.choice([None, None, "other"]),
            processed,
            passed,
            *violations,
            None,
            chance.choice([None, None, 1763600400, 1763600399]),
        )
    return list(rows.values())


def job_runs(chance):
    dataset_names = [
        "raw/a",
        "raw/b",
        "raw/c",
        "RAW/d",
        "",
        "s:x",
        *(f"mart/{i}" for i in range(14)),
    ]

    def sample_datasets():
        return chance.choice(
            [
                None,
                [],
                [None],
                *(
                    chance.choices([*dataset_names, None], k=size)
                    for size in (1, 1, 1, 1, 1, 2, 2, 8)
                ),
            ]
        )

    rows = []
    for run_id in range(120):
        started_at = datetime(2025, 11, 1, tzinfo=timezone.utc)
        started_at += timedelta(
            days=chance.randint(-40, 10), microseconds=chance.choice([0, -1])
        )
        ended_at = chance.choice(
            [
                None,
                started_at,
                started_at - timedelta(hours=1),
                *[started_at + timedelta(seconds=chance.uniform(50, 70))] * 6,
            ]
        )
        state = chance.choice(
            ["SUCCEEDED"] * 4 + ["FAILED", "TIMEOUT", "RUNNING", "succeeded"]
        )
        rows.append(
            (
                run_id,
                f"job-{chance.randrange(20)}",
                chance.choice([1, 2]),
                state,
                started_at,
                ended_at,
                chance.choice([None, 0, 2, 2, 4, 4]),
                chance.choice([None, 0, 100, 5000]),
                sample_datasets(),
                sample_datasets(),
                None,
            ),
        )
    return _with_duplicates(chance, rows)


def procedure_mart(chance):
    return [
        ("X1001", "visit", Decimal("80.05")),
        ("A", None, Decimal("1.00")),
        ("B", "lab", None),
        ("C", "free", Decimal(0)),
        ("unused", "x", None),
    ]


def catalog_columns(chance):
    account_tags = [
        ("npi", "public", None),
        ("contact_name", "pii", "sales"),
        ("email", "PUBLIC", "sales"),
        ("region", "public", "Sales"),
        ("plan_name", "internal", "finance"),
        ("monthly_fee", None, None),
        ("account_id", "pii", None),
        ("gone", "public", "sales"),
    ]
    referral_columns = [
        ("referral_id", "bigint", True, None),
        ("npi", "string", True, None),
        ("referred_on", "date", False, None),
        ("billed_amount", "double", False, "amount"),
        ("urgent", "boolean", False, None),
        ("it's {odd}", "uuid", False, None),
    ]
    data_types = ["bigint", "date", "double", "boolean", "timestamp", "uuid", "string"]
    return (
        [
            ("accounts", name, 1, "string", False, None, *tags)
            for name, *tags in account_tags
        ]
        + [
            ("referrals", name, position, *rest, None, None)
            for position, (name, *rest) in enumerate(referral_columns, 1)
        ]
        + [
            (table, name, position, name, position % 2 == 1, None, None, None)
            for table in ("billing/payments", "007", "broken", "absent")
            for position, name in enumerate(data_types, 1)
        ]
    )


def customer(chance):
    return [
        {
            "c_custkey": key,
            "c_name": chance.choice([None, "", "name"]),
            "c_acctbal": chance.choice([None, 1.5]),
        }
        for key in range(20)
    ]


def orders(chance):
    return [
        {
            "o_orderkey": key,
            "o_custkey": chance.choice([None, 1]),
            "o_orderdate": chance.choice([None, datetime(1995, 1, 1)]),
        }
        for key in range(20)
    ]


def lineitem(chance):
    columns = ("l_partkey", "l_suppkey", "l_quantity", "l_discount")
    return [
        {"l_orderkey": 1, **{name: chance.choice([None, 1, 1, 2]) for name in columns}}
        for _ in range(150)
    ]
