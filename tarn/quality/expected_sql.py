"""Independent DuckDB SQL reference queries that define the expected results for the quality query tests."""

from tarn.sources.expected_sql import (
    MEASURES,
    REPLICA_RECORDS,
    TEXT_COLUMNS,
    SCALE_FACTOR,
    UPLOADS,
    with_quality_flags_sql,
    matches_type_sql,
    with_measures_sql,
    real,
    status,
    utc_date_sql,
)

_NUMERIC_STATS = """count(n) AS numeric_count, min(n) AS min_value, max(n) AS max_value, avg(n) AS mean_value,
    stddev_samp(n) AS stddev_value"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
               count(*) FILTER (trim(v, ' ') = '') AS blank_count, count(DISTINCT v) AS distinct_count,
               max(length(v))::INT AS max_length,
               {_NUMERIC_STATS if name in MEASURES else _NUMERIC_STATS.replace('count(n)', 'NULL::BIGINT')}
        FROM (SELECT {name} AS v, {real(name) if name in MEASURES else 'NULL::DOUBLE'} AS n FROM provider_services)"""
    for name in TEXT_COLUMNS.split(", ")
)

COLUMN_TOP_VALUES = " UNION ALL ".join(
    f"""(SELECT '{name}' AS column_name, (row_number() OVER (ORDER BY count(*) DESC, {name} NULLS LAST))::INT
             AS rank_no,
                {name} AS column_value, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share
         FROM provider_services GROUP BY {name} QUALIFY rank_no <= 10)"""
    for name in (
        "rndrng_npi",
        "hcpcs_cd",
        "place_of_srvc",
        "rndrng_prvdr_type",
        "rndrng_prvdr_region",
    )
)

PAYMENT_OUTLIERS = f"""
    WITH payments AS (SELECT * FROM {with_measures_sql()} WHERE hcpcs_cd IS NOT NULL AND paid IS NOT NULL),
    quartiles AS (
        SELECT hcpcs_cd, list(paid ORDER BY paid)[(count(*) + 3) // 4] AS low,
               list(paid ORDER BY paid)[(3 * count(*) + 3) // 4] AS high
        FROM payments GROUP BY hcpcs_cd)
    SELECT rndrng_npi, hcpcs_cd, place_of_srvc, year, paid / {SCALE_FACTOR} AS paid, low / {SCALE_FACTOR} AS q1, high / {SCALE_FACTOR} AS q3,
           CASE WHEN payments.paid < low THEN 'low' ELSE 'high' END AS side
    FROM payments JOIN quartiles USING (hcpcs_cd)
    WHERE 2 * payments.paid < 2 * low - 3 * (high - low) OR 2 * payments.paid > 2 * high + 3 * (high - low)"""

RECORD_KEY_AUDIT = f"""
    SELECT record_id, count(*) AS row_count, count(DISTINCT landed_at) AS load_count, max(in_load) AS max_rows_per_load,
           count(DISTINCT (rndrng_npi, hcpcs_cd, place_of_srvc, year)) AS business_keys,
           count(DISTINCT ({MEASURES})) AS value_variants
    FROM (SELECT *, count(*) OVER (PARTITION BY record_id, landed_at) AS in_load FROM {with_quality_flags_sql()})
    GROUP BY record_id HAVING max_rows_per_load > 1 OR business_keys > 1"""

QUARANTINE_OPEN_RECORDS = f"""
    WITH checked AS {with_quality_flags_sql()}
    SELECT record_id, count(*) AS open_rows, min(landed_at) AS first_failed_at, max(landed_at) AS last_failed_at,
           (SELECT max(landed_at) FROM checked good WHERE good.record_id = bad.record_id
                AND good.passes) AS last_passed_at
    FROM checked bad
    WHERE NOT passes AND NOT EXISTS (
        SELECT 1 FROM checked good WHERE good.record_id = bad.record_id AND good.passes
            AND good.landed_at >= bad.landed_at)
    GROUP BY record_id"""

INVOICE_EXPECTATIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS rule_name, count(*) AS checked_rows, count(*) FILTER ({failure_condition}) AS failed_rows,
               failed_rows = 0 AS success
        FROM (SELECT *, count(*) OVER (PARTITION BY invoice_id, extracted_at) AS copies FROM invoice_extracts)"""
    for name, failure_condition in {
        "account_not_null": "account_id IS NULL",
        "account_exists": "account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts)",
        "issued_in_range": f"issued_on < DATE '2000-01-01' OR issued_on > {utc_date_sql('extracted_at')}",
        "due_not_before_issue": "due_on < issued_on",
        "amount_not_negative": "amount < 0",
        "status_known": "invoice_status NOT IN ('open', 'paid', 'void')",
        "key_unique": "copies > 1",
    }.items()
)

DB_TYPE_CONSISTENCY = f"""
    SELECT source_table, column_name, count(*) AS checked_rows, count(*) - count(text) AS null_count,
           count(*) FILTER (text IS NOT NULL AND NOT {matches_type_sql('text', 'data_type')}) AS type_errors,
           type_errors = 0 AND (null_count = 0 OR NOT bool_or(required)) AS is_consistent
    FROM (SELECT *, CASE WHEN ordinal >= 1 THEN fields[ordinal + (NOT regexp_matches(file_path,
                 '(^|/)LOAD[^/]*$'))::INT] END AS text
          FROM {REPLICA_RECORDS} JOIN catalog_columns ON dataset = source_table WHERE fields IS NOT NULL)
    GROUP BY source_table, column_name"""

_TYPE_INFERENCE_CASES = " ".join(
    f"WHEN bool_and({matches_type_sql('field_value', repr(type_name))}) THEN '{type_name}'"
    for type_name in ("bigint", "double", "date", "boolean")
)
_SCHEMAS = f"""{UPLOADS},
    schemas AS (
        SELECT file_path, sender, landed_at, column_name, CASE {_TYPE_INFERENCE_CASES} ELSE 'string' END AS inferred_type,
               count(*) AS value_count
        FROM upload_values GROUP BY file_path, sender, landed_at, column_name)"""

UPLOAD_SCHEMA_INFERENCE = f"WITH {_SCHEMAS} SELECT file_path, column_name, inferred_type, value_count FROM schemas"

UPLOAD_SCHEMA_DRIFT = f"""
    WITH {_SCHEMAS},
    pairs AS (
        SELECT sender, file_path, lag(file_path) OVER (PARTITION BY sender ORDER BY landed_at,
               file_path) AS previous_path
        FROM (SELECT DISTINCT sender, landed_at, file_path FROM schemas) QUALIFY previous_path IS NOT NULL)
    SELECT sender, file_path, previous_path, column_name, old_type, new_type,
           CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped' ELSE 'retyped' END AS drift
    FROM (SELECT pairs.*, column_name, inferred_type AS old_type
          FROM pairs JOIN schemas ON schemas.file_path = previous_path)
    FULL JOIN (SELECT pairs.*, column_name, inferred_type AS new_type FROM pairs JOIN schemas USING (file_path))
    USING (sender, file_path, previous_path, column_name)
    WHERE old_type IS DISTINCT FROM new_type"""

SCORED_AUDITS = f"""(
    SELECT *, coalesce(job_name, job_run_id) AS job,
           coalesce(execution_date, {utc_date_sql('audited_at')}::VARCHAR) AS run_date,
           CASE WHEN records_processed = 0 THEN 0 ELSE 100 * records_passed / records_processed END AS quality_score,
           {status('records_passed', 'records_processed')} AS status
    FROM quality_audit)"""

AUDIT_LOOKUP = " UNION ALL ".join(
    f"""SELECT '{name}' AS lookup, job_run_id, audited_at, run_date, records_processed, quality_score, status
        FROM {SCORED_AUDITS} WHERE {predicate}"""
    for name, predicate in {
        "by_run_id": "job_run_id = 'public_api_quality' AND audited_at >= TIMESTAMPTZ '2025-10-01 00:00:00+00'",
        "by_date": "run_date BETWEEN '2025-11-10' AND '2025-11-16'",
    }.items()
)

_DAILY_VIOLATIONS = ", ".join(
    f"coalesce(sum({rule}_violations), 0)::BIGINT AS {rule}_violations"
    for rule in ("null", "financial", "beneficiary", "negative")
)

AUDIT_DAILY_TREND = f"""
    SELECT run_date, count(*) FILTER (status = 'PASSED') AS passed_runs,
           count(*) FILTER (status = 'WARNING') AS warning_runs, count(*) FILTER (status = 'FAILED') AS failed_runs,
           sum(records_processed)::BIGINT AS records_processed, sum(records_passed)::BIGINT AS records_passed,
           {_DAILY_VIOLATIONS},
           coalesce(100 * sum(records_passed) / nullif(sum(records_processed), 0), 0) AS quality_score
    FROM {SCORED_AUDITS} GROUP BY run_date"""

AUDIT_EXPIRE = """
    SELECT job_run_id, audited_at, job_name, records_processed, records_passed,
           coalesce(ttl_timestamp, floor(epoch_us(audited_at) / 1000000)::BIGINT + 90 * 86400) AS expires_at
    FROM quality_audit WHERE expires_at >= epoch(TIMESTAMP '2025-11-20 01:00:00')"""

QUALITY_ALERTS = f"""
    SELECT job_run_id, audited_at, job, quality_score, status,
           CASE WHEN list_max(counts) > 0
                THEN ['null', 'financial', 'beneficiary',
                'negative'][list_position(counts, list_max(counts))] END AS worst_rule,
           row_number() OVER (PARTITION BY job, passes_so_far ORDER BY audited_at, job_run_id) AS streak
    FROM (SELECT *, [null_violations, financial_violations, beneficiary_violations, negative_violations] AS counts,
                 count(*) FILTER (status = 'PASSED') OVER (PARTITION BY job ORDER BY audited_at,
                 job_run_id) AS passes_so_far
          FROM {SCORED_AUDITS})
    WHERE status <> 'PASSED'"""
