"""Independent reference implementation of the source readers in DuckDB SQL.

Other packages build their expected results from these fragments, and the tests compare query output
against them. Exact numbers are integer multiples of 1e-8 here, so no decimal arithmetic is shared with Spark.
This is enough for the input tables; tests with hand-written results cover higher precision and scale.
"""

CUTOVER = "TIMESTAMPTZ '2025-11-15 00:00:00+00'"
AS_OF = "TIMESTAMPTZ '2025-11-15 10:00:00+00'"

MEASURES = "tot_benes, tot_srvcs, avg_sbmtd_chrg, avg_mdcr_alowd_amt, avg_mdcr_pymt_amt"
TEXT_COLUMNS = (
    "rndrng_npi, rndrng_prvdr_name, rndrng_prvdr_type, rndrng_prvdr_region, hcpcs_cd, hcpcs_desc, "
    f"place_of_srvc, {MEASURES}"
)
RECORD_COLUMNS = f"record_id, rndrng_npi, hcpcs_cd, place_of_srvc, year, {MEASURES}, landed_at AS ingestion_timestamp"

SCALE_FACTOR = 10**8


def number(expr: str, data_type: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST(trim({expr}, ' ') AS {data_type}) END"


def real(expr: str) -> str:
    return f"CASE WHEN isfinite({number(expr, 'DOUBLE')}) THEN {number(expr, 'DOUBLE')} END"


def units(expr: str) -> str:
    return f"CAST({number(expr, 'DECIMAL(28, 8)')} * {SCALE_FACTOR} AS HUGEINT)"


def round_div_sql(dividend: str, divisor: str) -> str:
    """Build SQL that divides two integers and rounds to the nearest integer, with ties away from zero."""
    a = f"CAST({dividend} AS HUGEINT)"
    b = f"nullif(CAST({divisor} AS HUGEINT), 0)"
    return f"(sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) // (2 * abs({b}))))"


def utc_date_sql(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def status(passed: str, processed: str) -> str:
    return f"""CASE WHEN {processed} = 0 THEN 'FAILED' WHEN 100 * {passed} >= 95 * {processed} THEN 'PASSED'
                    WHEN 100 * {passed} >= 80 * {processed} THEN 'WARNING' ELSE 'FAILED' END"""


def score(passed: str, processed: str) -> str:
    return f"CAST(coalesce({round_div_sql(f'10000 * {passed}', processed)}, 0) * 0.01 AS DECIMAL(5, 2))"


def matches_type_sql(expr: str, data_type: str) -> str:
    integer_pattern = "-?(0|[1-9][0-9]{0,17})"
    date_pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return rf"""CASE {data_type}
        WHEN 'bigint' THEN regexp_full_match({expr}, '{integer_pattern}')
        WHEN 'double' THEN regexp_full_match({expr}, '{integer_pattern}(\.[0-9]+)?')
        WHEN 'boolean' THEN {expr} IN ('true', 'false')
        WHEN 'date' THEN regexp_full_match({expr}, '{date_pattern}') AND TRY_CAST({expr} AS DATE) IS NOT NULL
        WHEN 'timestamp' THEN regexp_full_match({expr}, '{date_pattern} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            AND coalesce(strftime(TRY_CAST({expr} AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = {expr}, FALSE)
        ELSE TRUE END"""


def parse_csv_sql(expr: str) -> str:
    field_pattern = r'"(?:[^"]|"")*"|[^",\r\n]*'
    unquoted = (
        """CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END"""
    )
    return f"""CASE WHEN {expr} <> '' AND regexp_full_match({expr}, '({field_pattern})(,({field_pattern}))*')
        THEN [nullif({unquoted}, '') FOR f IN regexp_extract_all(',' || {expr}, ',({field_pattern})', 1)] END"""


def with_measures_sql(relation: str = "provider_services") -> str:
    return f"""(SELECT *, rndrng_npi AS provider_id, hcpcs_cd AS procedure_code,
        {units('tot_benes')} AS benes, {units('tot_srvcs')} AS srvcs, {units('avg_sbmtd_chrg')} AS submitted,
        {units('avg_mdcr_alowd_amt')} AS allowed, {units('avg_mdcr_pymt_amt')} AS paid FROM {relation})"""


def with_quality_flags_sql(relation: str = "provider_services") -> str:
    submitted, allowed, paid = (
        number(name, "DECIMAL(12, 2)")
        for name in ("avg_sbmtd_chrg", "avg_mdcr_alowd_amt", "avg_mdcr_pymt_amt")
    )
    return f"""(SELECT *, null_flag + order_flag + count_flag + sign_flag = 0 AS passes FROM (
        SELECT *, md5(concat_ws('|', rndrng_npi, hcpcs_cd, place_of_srvc, year)) AS record_id,
            (rndrng_npi IS NULL OR hcpcs_cd IS NULL OR tot_benes IS NULL OR avg_sbmtd_chrg IS NULL)::INT AS null_flag,
            coalesce({submitted} < {allowed} OR {allowed} < {paid}, FALSE)::INT AS order_flag,
            coalesce(trunc({real('tot_benes')}) > trunc({real('tot_srvcs')}), FALSE)::INT AS count_flag,
            coalesce({submitted} < 0 OR {allowed} < 0 OR {paid} < 0, FALSE)::INT AS sign_flag
        FROM {relation}))"""


def curated(predicate: str = "TRUE") -> str:
    order_by = ", ".join(
        f"{name} DESC NULLS LAST"
        for name in f"landed_at, {TEXT_COLUMNS}, year".split(", ")
    )
    return f"""(SELECT * FROM {with_quality_flags_sql()} WHERE passes AND {predicate}
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY {order_by}) = 1)"""


VIOLATION_COUNTS = """count(*) FILTER (null_flag = 1) AS null_violations,
count(*) FILTER (order_flag = 1) AS financial_violations,
    count(*) FILTER (count_flag = 1) AS beneficiary_violations,
    count(*) FILTER (sign_flag = 1) AS negative_violations"""

REPLICA_RECORDS = f"""(SELECT *, CASE WHEN fields IS NOT NULL
        THEN md5(coalesce(array_to_string([f FOR f IN fields IF f IS NOT NULL], '|'), '')) END AS record_id
    FROM (SELECT *, {parse_csv_sql('record_text')} AS fields FROM replica_records))"""

LATEST_REPLICA_RECORDS = f"""(SELECT * FROM {REPLICA_RECORDS} WHERE fields IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY source_table, record_id ORDER BY landed_at DESC, file_path DESC, record_no DESC) = 1)"""

LATEST_INVOICES = """(SELECT * FROM invoice_extracts
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY extracted_at DESC) = 1)"""

_API_KEYS = "Rndrng_NPI HCPCS_Cd Place_Of_Srvc Tot_Benes Tot_Srvcs Avg_Sbmtd_Chrg Avg_Mdcr_Alowd_Amt Avg_Mdcr_Pymt_Amt"
_API_VALUES = ", ".join(
    f"nullif(record ->> '{key}', '') AS {key.lower()}" for key in _API_KEYS.split()
)

# CTEs that define `fetches` and `landed_records`.
API_FETCHES = f"""
    responses AS (
        SELECT *, CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                       WHEN json IS NULL OR json_type(json) <> 'ARRAY'
                            OR len([t FOR t IN json_type(json, '$[*]') IF t <> 'OBJECT']) > 0 THEN 'bad_body'
                       WHEN json_array_length(json) < greatest(page_size, 1) THEN 'complete' END AS stops,
               row_number() OVER (PARTITION BY dataset_id, year, fetched_at ORDER BY page_no) - 1 AS position
        FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS json FROM api_pages WHERE page_no >= 0)),
    requested AS (
        SELECT * FROM responses
        QUALIFY position = page_no AND count(stops) OVER (PARTITION BY dataset_id, year, fetched_at ORDER BY page_no
                                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0),
    kept AS (SELECT * FROM requested WHERE coalesce(stops, 'complete') = 'complete'),
    fetch_totals AS (
        SELECT dataset_id, year, fetched_at, count(kept.page_no) AS pages_kept,
               coalesce(sum(json_array_length(kept.json)), 0)::BIGINT AS records_kept,
               coalesce(max(requested.stops), 'missing_page') AS stop_reason
        FROM (SELECT DISTINCT dataset_id, year, fetched_at FROM api_pages)
        LEFT JOIN requested USING (dataset_id, year, fetched_at)
        LEFT JOIN kept USING (dataset_id, year, fetched_at, page_no)
        GROUP BY ALL),
    fetches AS (
        SELECT *, fetched_at IS NOT DISTINCT FROM
                  max(fetched_at) FILTER (records_kept > 0) OVER (PARTITION BY dataset_id, year) AS is_landed
        FROM fetch_totals),
    landed_records AS (
        SELECT dataset_id, year, fetched_at, {_API_VALUES}
        FROM (SELECT dataset_id, year, fetched_at, unnest(json_extract(json, '$[*]')) AS record
              FROM kept JOIN fetches USING (dataset_id, year, fetched_at) WHERE is_landed))"""

_JSON_STRING_PATTERN = r'"(?:[^"\\]|\\.)*"'
_JSON_MEMBER_PATTERN = (
    rf"({_JSON_STRING_PATTERN})\s*:\s*({_JSON_STRING_PATTERN}|[^,}}\s]+)"
)

# CTEs that define `upload_lines` and `upload_values`. JSON objects are assumed to be flat.
UPLOADS = rf"""
    text_lines AS (
        SELECT * FROM (
            SELECT file_path, sender, landed_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM (SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS lines
                  FROM upload_files WHERE file_path LIKE '%.csv' OR file_path LIKE '%.json'))
        WHERE line <> ''),
    split_lines AS (
        SELECT file_path, sender, landed_at, line_no,
               first({parse_csv_sql('line')}) OVER by_line AS names, {parse_csv_sql('line')} AS texts
        FROM text_lines WHERE file_path LIKE '%.csv'
        WINDOW by_line AS (PARTITION BY file_path ORDER BY line_no) QUALIFY row_number() OVER by_line > 1
        UNION ALL
        SELECT file_path, sender, landed_at, line_no,
               [name ->> '$' FOR name IN regexp_extract_all(object, '{_JSON_MEMBER_PATTERN}', 1)],
               [CASE WHEN starts_with(text, '"') THEN text ->> '$'
                     ELSE nullif(text, 'null') END FOR text IN regexp_extract_all(object, '{_JSON_MEMBER_PATTERN}', 2)]
        FROM (SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{{') THEN line END AS object
              FROM text_lines WHERE file_path LIKE '%.json')),
    upload_lines AS (SELECT *, coalesce(len(names) = len(texts), FALSE) AS is_good FROM split_lines),
    upload_values AS (
        SELECT * FROM (
            SELECT file_path, sender, landed_at, line_no, lower(trim(coalesce(name, ''), ' ')) AS column_name,
                   field_value
            FROM (SELECT *, unnest(names) AS name, unnest(texts) AS field_value, generate_subscripts(names, 1) AS place
                  FROM upload_lines WHERE is_good)
            QUALIFY row_number() OVER (PARTITION BY file_path, line_no, column_name ORDER BY place DESC) = 1)
        WHERE field_value <> '')"""
