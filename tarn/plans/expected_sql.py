"""Expected results of the batch queries, implemented independently in DuckDB SQL for the tests."""

from tarn.sources.expected_sql import (
    API_FETCHES,
    AS_OF,
    LATEST_INVOICES,
    MEASURES,
    RECORD_COLUMNS,
    REPLICA_RECORDS,
    LATEST_REPLICA_RECORDS,
    SCALE_FACTOR,
    UPLOADS,
    VIOLATION_COUNTS,
    curated,
    with_quality_flags_sql,
    matches_type_sql,
    with_measures_sql,
    score,
    status,
    utc_date_sql,
)

API_LAND_PAGES = f"WITH {API_FETCHES} SELECT * FROM landed_records"

API_FETCH_REPORT = f"WITH {API_FETCHES} SELECT * FROM fetches"

API_FETCH_REQUESTS = f"""
    WITH {API_FETCHES},
    asked AS (
        SELECT dataset_id, year, fetched_at, page_no, page_size,
               CASE stops WHEN 'complete' THEN 'last_page' ELSE coalesce(stops, 'full_page') END AS outcome,
               CASE WHEN outcome LIKE '%_page' THEN json_array_length(json) ELSE 0 END AS records
        FROM requested
        UNION ALL
        SELECT dataset_id, year, fetched_at, pages_kept, 0, stop_reason, 0
        FROM fetches WHERE stop_reason = 'missing_page')
    SELECT dataset_id, year, fetched_at, page_no::INT AS page_no,
           (sum(page_size) OVER (PARTITION BY dataset_id, year, fetched_at ORDER BY page_no) - page_size)::BIGINT
               AS request_offset,
           outcome, records::BIGINT AS record_count
    FROM asked"""

API_DATA_QUALITY = f"""
    SELECT rndrng_npi, hcpcs_cd, place_of_srvc, {MEASURES}, year, null_flag AS critical_null_violation,
           order_flag AS financial_order_violation, count_flag AS beneficiary_logic_violation,
           sign_flag AS negative_value_violation, passes::INT AS quality_pass
    FROM {with_quality_flags_sql()}"""

API_QUALITY_AUDIT = f"""
    SELECT *, {score('records_passed', 'records_processed')} AS quality_score,
           {status('records_passed', 'records_processed')} AS status, status <> 'FAILED' AS gate_open
    FROM (SELECT count(*) AS records_processed, count(*) FILTER (passes) AS records_passed,
                 count(*) FILTER (NOT passes) AS records_failed, {VIOLATION_COUNTS} FROM {with_quality_flags_sql()})"""

API_STAGED_TO_CURATED = f"SELECT {RECORD_COLUMNS} FROM {curated()}"

CURATED_CONCURRENT_MERGES = API_STAGED_TO_CURATED

API_GATE_EACH_LOAD = f"""
    WITH checked AS {with_quality_flags_sql()},
    loads AS (
        SELECT *, {score('records_passed', 'records_processed')} AS quality_score,
               {status('records_passed', 'records_processed')} AS status
        FROM (SELECT landed_at, count(*) AS records_processed, count(*) FILTER (passes) AS records_passed
              FROM checked GROUP BY ALL)),
    merged AS (SELECT record_id, landed_at FROM checked JOIN loads USING (landed_at) WHERE passes
                   AND status <> 'FAILED')
    SELECT *, (SELECT count(DISTINCT record_id) FROM merged WHERE merged.landed_at <= loads.landed_at) AS curated_rows
    FROM loads"""

CURATED_AS_OF = f"SELECT {RECORD_COLUMNS} FROM {curated(f'landed_at <= {AS_OF}')}"

CURATED_SQL_TIME_TRAVEL = " UNION ALL ".join(
    f"""SELECT TIMESTAMPTZ '{timestamp}' AS as_of, year, count(*) AS record_count,
               count(DISTINCT rndrng_npi) AS provider_count, sum(srvcs) / {SCALE_FACTOR} AS total_services,
               sum(srvcs * paid) / {SCALE_FACTOR**2} AS total_paid
        FROM {with_measures_sql(curated(f"landed_at <= TIMESTAMPTZ '{timestamp}'"))} GROUP BY year"""
    for timestamp in map(
        "2025-11-{}:00:00+00".format, ("09 00", "12 01", "15 10", "20 01")
    )
)

CURATED_PROVIDER_LOOKUP = f"{CURATED_AS_OF} WHERE rndrng_npi = '8000000001'"

CURATED_UNDO_LOAD = f"""SELECT {RECORD_COLUMNS} FROM {curated(utc_date_sql('landed_at') + " <> DATE '2025-11-16'")}"""

CURATED_SNAPSHOT_DIFF = f"""
    SELECT record_id, CASE WHEN earlier.landed_at IS NULL THEN 'inserted' ELSE 'updated' END AS change_type,
           earlier.tot_srvcs AS old_services, later.tot_srvcs AS new_services,
           earlier.avg_mdcr_pymt_amt AS old_paid, later.avg_mdcr_pymt_amt AS new_paid, later.landed_at AS changed_at
    FROM {curated()} later LEFT JOIN {curated(f'landed_at <= {AS_OF}')} earlier USING (record_id)
    WHERE earlier.landed_at IS NULL
       OR {' OR '.join(f'earlier.{name} IS DISTINCT FROM later.{name}' for name in MEASURES.split(', '))}"""

CURATED_COMMIT_LOG = f"""
    SELECT landed_at AS committed_at, (row_number() OVER (ORDER BY landed_at))::INT AS version_no,
           count(*) AS source_rows,
           count(DISTINCT record_id) FILTER (landed_at = first_at) AS inserted_rows,
           count(DISTINCT record_id) FILTER (landed_at > first_at) AS updated_rows,
           (sum(inserted_rows) OVER (ORDER BY landed_at))::BIGINT AS table_rows
    FROM (SELECT *, min(landed_at) OVER (PARTITION BY record_id) AS first_at FROM {with_quality_flags_sql()} WHERE passes)
    GROUP BY landed_at"""

STAGED_REPLACE_YEARS = f"""
    SELECT year, landed_at, count(*) AS row_count, count(DISTINCT rndrng_npi) AS provider_count,
           sum(srvcs) / {SCALE_FACTOR} AS total_services
    FROM (SELECT * FROM {with_measures_sql()} QUALIFY landed_at = max(landed_at) OVER (PARTITION BY year)) GROUP BY ALL"""

# Columns of each source table. A trailing asterisk marks a string column.
EXPORTED_COLUMNS = {
    "accounts": "account_id npi* contact_name* email* phone* region* plan_name* monthly_fee opened_at notes*",
    "invoice_extracts": "invoice_id account_id issued_on due_on amount invoice_status* updated_at extracted_at",
}


def exported_column_sql(table: str, file_format: str, column: str) -> str:
    name = column.rstrip("*")
    is_string = column.endswith("*")
    value_expr = (
        f"nullif({name}, '')" if is_string and file_format != "parquet" else name
    )
    length_expr = f"coalesce(sum(length({value_expr})), 0)" if is_string else "NULL"
    return f"""SELECT '{table}' AS table_name, '{file_format}' AS landing, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({value_expr}) AS null_count, count(DISTINCT {value_expr}) AS distinct_count,
        ({length_expr})::BIGINT AS text_length FROM {table}"""


DB_FULL_LOAD_EXPORT = " UNION ALL ".join(
    exported_column_sql(table, file_format, column)
    for table, columns in EXPORTED_COLUMNS.items()
    for file_format in ("csv", "csv_gzip", "parquet")
    for column in columns.split()
)

DB_RAW_TO_STAGED = f"""
    SELECT file_path, record_no, source_table, len(fields)::INT AS field_count,
           (len(fields) - list_count(fields))::INT AS null_fields, record_id, landed_at AS ingestion_timestamp
    FROM {REPLICA_RECORDS} WHERE fields IS NOT NULL"""

DB_DATA_QUALITY = f"""
    SELECT source_table, count(*) AS total_records, count(*) AS passed_records, 0::BIGINT AS failed_records,
           sum(width - list_count(fields))::BIGINT AS null_count, 100::DECIMAL(5, 2) AS pass_rate,
           '2025-11-20' AS execution_date, epoch(TIMESTAMP '2026-02-18 01:00:00')::BIGINT AS ttl_timestamp
    FROM (SELECT *, max(len(fields)) OVER (PARTITION BY source_table) AS width
          FROM {REPLICA_RECORDS} WHERE fields IS NOT NULL)
    GROUP BY source_table"""

DB_STAGED_TO_CURATED = f"""
    SELECT source_table, record_id, file_path, record_no, len(fields)::INT AS field_count,
           landed_at AS ingestion_timestamp
    FROM {LATEST_REPLICA_RECORDS}"""

DB_CHAIN_RUN = f"""
    SELECT source_table, count(*) AS raw_records, count(*) - count(record_id) AS invalid_records,
           count(record_id) AS staged_rows, count(record_id) AS passed_rows, count(DISTINCT record_id) AS curated_rows,
           passed_rows - curated_rows AS duplicates_removed
    FROM {REPLICA_RECORDS} GROUP BY source_table"""


def _accounts_after_changes_sql(change_filter: str) -> str:
    return f"""
        WITH last_changes AS (
            SELECT * FROM account_changes WHERE {change_filter}
            QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY change_seq DESC) = 1)
        SELECT *, NULL::BIGINT AS last_change_seq FROM accounts ANTI JOIN last_changes USING (account_id)
        UNION ALL BY NAME
        SELECT * EXCLUDE (change_seq, op, committed_at, landed_at), change_seq AS last_change_seq
        FROM last_changes WHERE op <> 'D'"""


DB_APPLY_CHANGES = _accounts_after_changes_sql("TRUE")

DB_REPLICA_AS_OF = _accounts_after_changes_sql(f"landed_at <= {AS_OF}")

DB_ACCOUNT_HISTORY = f"""
    WITH events AS (
        SELECT *, CASE WHEN op = 'D' THEN 'absent'
                       ELSE to_json(row({", ".join(EXPORTED_COLUMNS["accounts"].replace("*", "").split())}))::VARCHAR
                  END AS state
        FROM (SELECT * FROM accounts UNION ALL BY NAME SELECT DISTINCT * EXCLUDE (landed_at) FROM account_changes)),
    turns AS (
        SELECT * FROM events
        QUALIFY state <> lag(state, 1, 'absent') OVER (PARTITION BY account_id ORDER BY change_seq NULLS FIRST))
    SELECT * EXCLUDE (op, committed_at, state), committed_at AS valid_from,
           lead(committed_at) OVER (PARTITION BY account_id ORDER BY change_seq NULLS FIRST) AS valid_to
    FROM turns QUALIFY state <> 'absent'"""


def _try_cast_sql(expr: str, data_type: str) -> str:
    return f"CASE WHEN {matches_type_sql(expr, repr(data_type))} THEN TRY_CAST({expr} AS {data_type}) END"


_APPLICABLE_RECORDS = f"""(
    SELECT *, fields[1 + is_change::INT:] AS cells, is_change AND fields[1] = 'D' AS deletes,
           coalesce(epoch_us(try_strptime(regexp_extract(file_name, '^[0-9]{{8}}-[0-9]{{9}}'), '%Y%m%d-%H%M%S%g')),
                    epoch_us(landed_at)) AS written_at
    FROM (SELECT *, string_split(file_path, '/')[-1] AS file_name, file_name NOT LIKE 'LOAD%' AS is_change
          FROM {REPLICA_RECORDS} WHERE fields IS NOT NULL)
    WHERE NOT is_change OR fields[1] IN ('I', 'U', 'D'))"""
_ORDER_BY_LATEST = (
    "ORDER BY written_at DESC, is_change DESC, file_path DESC, record_no DESC"
)


def _instant(expr: str) -> str:
    return f"make_timestamptz(epoch_us({_try_cast_sql(expr, 'timestamp')}))"


DB_PAYMENTS_BY_PRIMARY_KEY = f"""
    SELECT {_try_cast_sql('cells[1]', 'bigint')} AS payment_id, {_try_cast_sql('cells[2]', 'bigint')} AS account_id,
           {_instant('cells[3]')} AS paid_at,
           CASE WHEN {matches_type_sql('cells[4]', "'double'")} THEN TRY_CAST(cells[4] AS DECIMAL(26, 8)) END AS amount,
           cells[5] AS method, cells[6] AS reference, {_try_cast_sql('cells[7]', 'boolean')} AS settled,
           to_json(cells[8:])::VARCHAR AS extra_fields, file_path, record_no
    FROM {_APPLICABLE_RECORDS}
    WHERE source_table = 'billing/payments' AND payment_id IS NOT NULL AND (deletes OR len(cells) >= 7)
    QUALIFY row_number() OVER (PARTITION BY payment_id {_ORDER_BY_LATEST}) = 1 AND NOT deletes"""

DB_TABLES_BY_PRIMARY_KEY = f"""
    WITH registered AS (
        SELECT *, count(*) OVER (PARTITION BY dataset) AS width,
               CASE dataset WHEN 'billing/payments' THEN 'payment_id' WHEN 'support/tickets' THEN 'ticket_id' END AS id
        FROM catalog_columns),
    cells AS (
        SELECT *, CASE WHEN ordinal > 0 THEN cells[ordinal] END AS text,
               CASE data_type WHEN 'bigint' THEN {_try_cast_sql('text', 'bigint')} END AS bigint_value,
               CASE data_type WHEN 'double' THEN {_try_cast_sql('text', 'double')} END AS double_value,
               CASE data_type WHEN 'date' THEN {_try_cast_sql('text', 'date')} END AS date_value,
               CASE data_type WHEN 'timestamp' THEN {_instant('text')} END AS timestamp_value,
               CASE data_type WHEN 'boolean' THEN {_try_cast_sql('text', 'boolean')} END AS boolean_value,
               IF(data_type IN ('bigint', 'double', 'date', 'timestamp', 'boolean'), NULL, text) AS string_value,
               nullif(concat(bigint_value, double_value, date_value, epoch_us(timestamp_value), boolean_value,
                             string_value), '') AS value
        FROM {_APPLICABLE_RECORDS} JOIN registered ON dataset = source_table
        WHERE deletes OR len(cells) >= width),
    keyed AS (
        SELECT source_table, file_path, record_no, written_at, is_change, deletes, id,
               list(value ORDER BY column_name) FILTER (id IS NULL OR column_name = id) AS key
        FROM cells GROUP BY ALL),
    remaining AS (
        SELECT * FROM keyed WHERE id IS NULL OR key[1] IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY source_table, key {_ORDER_BY_LATEST}) = 1 AND NOT deletes)
    SELECT source_table, file_path, record_no, column_name, bigint_value, double_value, date_value, timestamp_value,
           boolean_value, string_value
    FROM cells SEMI JOIN remaining USING (file_path, record_no)"""

DB_INCREMENTAL_BY_TIMESTAMP = """
    WITH RECURSIVE runs AS (
        SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS run_no
        FROM invoice_extracts GROUP BY extracted_at),
    marks AS (
        SELECT 1::BIGINT AS run_no, NULL::TIMESTAMPTZ AS mark
        UNION ALL
        SELECT run_no + 1, coalesce((SELECT max(updated_at) FROM invoice_extracts e
                                     WHERE e.extracted_at = runs.extracted_at AND (mark IS NULL OR updated_at > mark)),
                                     mark)
        FROM marks JOIN runs USING (run_no))
    SELECT invoice_extracts.* FROM invoice_extracts JOIN runs USING (extracted_at) JOIN marks USING (run_no)
    WHERE mark IS NULL OR updated_at > mark
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY extracted_at DESC) = 1"""

DB_MISSED_UPDATES = f"""
    SELECT invoice_id, CASE WHEN kept.extracted_at IS NULL THEN 'missing' ELSE 'stale' END AS problem,
           kept.updated_at AS stored_updated_at, latest.updated_at AS extracted_updated_at,
           kept.invoice_status AS stored_invoice_status, latest.invoice_status AS extracted_invoice_status,
           kept.amount AS stored_amount, latest.amount AS extracted_amount
    FROM {LATEST_INVOICES} latest LEFT JOIN ({DB_INCREMENTAL_BY_TIMESTAMP}) kept USING (invoice_id)
    WHERE invoice_id IN (SELECT invoice_id FROM (
        SELECT * EXCLUDE (extracted_at) FROM {LATEST_INVOICES}
        EXCEPT SELECT * EXCLUDE (extracted_at) FROM ({DB_INCREMENTAL_BY_TIMESTAMP})))"""

DB_UPSERT_BY_EVENT_DATE = f"""
    SELECT *, coalesce(issued_on, {utc_date_sql('extracted_at')}) AS event_date FROM {LATEST_INVOICES}"""

DB_ONBOARD_TABLES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS staged_rows, count(*) FILTER ({pass_condition}) AS passed_rows,
               staged_rows - passed_rows AS failed_rows,
               (SELECT coalesce(list_sum([*COLUMNS(*)]), 0)::BIGINT
                FROM (SELECT count(*) - count(COLUMNS(*)) FROM {table})) AS null_count,
               (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table} WHERE {pass_condition})) AS curated_rows
        FROM {table}"""
    for table, key, pass_condition in (
        ("customer", "c_custkey", "c_name IS NOT NULL"),
        ("orders", "o_orderkey", "o_custkey IS NOT NULL AND o_orderdate IS NOT NULL"),
        ("lineitem", "*", "l_partkey IS NOT NULL AND l_suppkey IS NOT NULL"),
    )
)


def chain_outcomes_sql(api_relation: str) -> str:
    """Build SQL for each source's pipeline status and row count per zone."""
    return f"""
        SELECT 'public-api' AS source, count(*) AS raw, raw AS staged, count(*) FILTER (passes) AS passed,
               raw - passed AS failed,
               CASE WHEN raw > 0 AND 100 * passed >= 80 * raw THEN 'success' ELSE 'failed' END AS status,
               CASE WHEN status = 'success' THEN count(DISTINCT record_id) FILTER (passes) ELSE 0 END AS curated
        FROM {with_quality_flags_sql(api_relation)}
        UNION ALL
        SELECT 'rds', count(*), count(record_id), count(record_id), 0, 'success',
               count(DISTINCT (source_table, record_id)) FILTER (record_id IS NOT NULL)
        FROM {REPLICA_RECORDS}"""


FOUR_DIGIT_YEAR = "CASE WHEN year BETWEEN 1000 AND 9999 THEN year END AS year"

ETL_DAILY_MASTER_RUN = f"""
    WITH {API_FETCHES}
    SELECT source, zone_name, row_count, status
    FROM ({chain_outcomes_sql(f'(SELECT * REPLACE ({FOUR_DIGIT_YEAR}) FROM landed_records)')})
    UNPIVOT (row_count FOR zone_name IN (raw, staged, passed, failed, curated))"""

UPLOAD_RAW_TO_STAGED = f"""
    WITH {UPLOADS} SELECT file_path, line_no::INT AS line_no, column_name, field_value FROM upload_values"""

UPLOAD_REGISTRY_CHECK = f"""
    WITH {UPLOADS},
    registered AS (SELECT * FROM catalog_columns WHERE dataset = 'referrals'),
    cells AS (
        SELECT l.file_path, r.required, r.data_type, coalesce(named.field_value, renamed.field_value) AS text
        FROM upload_lines l JOIN registered r ON l.is_good
        LEFT JOIN upload_values named
               ON (named.file_path, named.line_no, named.column_name) = (l.file_path, l.line_no, r.column_name)
        LEFT JOIN upload_values renamed
               ON renamed.file_path = l.file_path AND renamed.line_no = l.line_no
                   AND renamed.column_name = r.former_name)
    SELECT *, bad_lines + missing_values + type_errors = 0 AS accepted FROM (SELECT file_path,
           (SELECT count(*) FROM upload_lines l WHERE l.file_path = f.file_path AND is_good) AS good_lines,
           (SELECT count(*) FROM upload_lines l WHERE l.file_path = f.file_path AND NOT is_good) AS bad_lines,
           (SELECT count(*) FROM cells c WHERE c.file_path = f.file_path AND required
                AND text IS NULL) AS missing_values,
           (SELECT count(*) FROM cells c
            WHERE c.file_path = f.file_path AND text IS NOT NULL
                AND NOT {matches_type_sql('text', 'data_type')}) AS type_errors,
           (SELECT count(DISTINCT column_name) FROM upload_values v WHERE v.file_path = f.file_path AND NOT EXISTS (
                SELECT 1 FROM registered r WHERE v.column_name IN (r.column_name, r.former_name))) AS unknown_columns
    FROM upload_files f WHERE file_path LIKE '%.csv' OR file_path LIKE '%.json')"""


def _referral_value_sql(name: str, data_type: str, *former_names: str) -> str:
    candidates_sql = ", ".join(
        f"max(field_value) FILTER (column_name = '{column_name}')"
        for column_name in (name, *former_names)
    )
    return f"{_try_cast_sql(f'coalesce({candidates_sql})', data_type)} AS {name}"


def _referrals_sql(file_filter: str) -> str:
    return f"""
    WITH {UPLOADS},
    typed AS (
        SELECT {_referral_value_sql('referral_id', 'bigint')}, {_referral_value_sql('npi', 'string')},
               {_referral_value_sql('procedure_code', 'string')}, {_referral_value_sql('referred_on', 'date')},
               {_referral_value_sql('units', 'double')}, {_referral_value_sql('billed_amount', 'double', 'amount')},
               {_referral_value_sql('fax', 'string')}, {_referral_value_sql('channel', 'string')},
               {_referral_value_sql('remark', 'string')}, {_referral_value_sql('urgent', 'boolean')}, file_path, landed_at,
               line_no
        FROM upload_values WHERE {file_filter} GROUP BY file_path, landed_at, line_no)
    SELECT * EXCLUDE (landed_at, line_no) FROM typed WHERE referral_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY referral_id ORDER BY landed_at DESC, file_path DESC, line_no DESC) = 1"""


UPLOAD_STAGED_TO_CURATED = _referrals_sql("TRUE")

ACCEPTED_REFERRALS = f"""
    WITH verdicts AS MATERIALIZED ({UPLOAD_REGISTRY_CHECK})
    SELECT * FROM ({_referrals_sql("file_path IN (SELECT file_path FROM verdicts WHERE accepted)")})"""

UPLOAD_CHAIN_RUN = f"""
    SELECT file_path, sender, accepted, IF(accepted, good_lines, 0) AS staged_rows, count(referral_id) AS curated_rows,
           sum(billed_amount) AS billed_total
    FROM ({UPLOAD_REGISTRY_CHECK}) JOIN upload_files USING (file_path)
    LEFT JOIN ({ACCEPTED_REFERRALS}) USING (file_path)
    GROUP BY ALL"""
