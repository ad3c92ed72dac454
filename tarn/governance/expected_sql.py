"""Independent DuckDB SQL that computes the expected results for the governance query tests."""

from tarn.sources.expected_sql import (
    LATEST_INVOICES,
    REPLICA_RECORDS,
    LATEST_REPLICA_RECORDS,
    utc_date_sql,
)

_IS_NON_PII = "sensitivity IN ('internal', 'public')"
_IN_KNOWN_DOMAIN = "data_domain IN ('sales', 'marketing', 'product', 'finance')"


def _role_view(role: str, access_condition: str) -> str:
    select_list = ", ".join(
        f"""CASE WHEN EXISTS (SELECT 1 FROM catalog_columns WHERE dataset = 'accounts' AND column_name = '{name}'
                                  AND {access_condition})
                 THEN {name} END AS {name}"""
        for name in "npi contact_name email phone region plan_name monthly_fee opened_at notes".split()
    )
    return f"SELECT '{role}' AS role_name, account_id, {select_list} FROM accounts"


ACCOUNTS_MASKED_BY_ROLE = " UNION ALL ".join(
    [
        _role_view("etl", _IN_KNOWN_DOMAIN),
        _role_view("analyst", _IS_NON_PII),
        _role_view("ml", f"{_IN_KNOWN_DOMAIN} AND {_IS_NON_PII}"),
    ],
)

INVOICES_MASKED_BY_REGION = f"""
    SELECT invoice_id, account_id, issued_on, amount, lower(trim(region, ' ')) AS region,
           sha256(lower(trim(email, ' '))) AS contact_token
    FROM {LATEST_INVOICES} JOIN accounts USING (account_id) WHERE lower(trim(region, ' ')) IN ('north', 'east')"""

LINEAGE_RAW_FILE_USAGE = f"""
    SELECT source_table, file_path, count(*) AS raw_records, count(*) - count(record_id) AS invalid_records,
           count(won) AS curated_records, count(record_id) - count(won) AS superseded_records
    FROM {REPLICA_RECORDS} LEFT JOIN (SELECT file_path, record_no, TRUE AS won FROM {LATEST_REPLICA_RECORDS})
        USING (file_path, record_no)
    GROUP BY source_table, file_path"""


def _build_walk_ctes(anchor_query: str) -> str:
    """Build the CTEs for the recursive `walks` traversal. No shortest path exceeds the input count, which caps depth."""
    return f"""
        links AS (
            SELECT * FROM (
                SELECT DISTINCT input, unnest(outputs) AS output
                FROM (SELECT unnest(inputs) AS input, outputs FROM job_runs WHERE run_state = 'SUCCEEDED'))
            WHERE input IS NOT NULL AND output IS NOT NULL),
        walks(origin, dataset, hops) AS (
            {anchor_query}
            UNION
            SELECT origin, output, hops + 1 FROM walks JOIN links ON input = dataset
            WHERE hops < (SELECT count(DISTINCT input) FROM links))"""


LINEAGE_DOWNSTREAM = f"""
    WITH RECURSIVE {_build_walk_ctes("SELECT input, input, 0 FROM links WHERE starts_with(input, 'raw/')")}
    SELECT origin AS source, dataset, min(hops) AS hops FROM walks WHERE dataset <> origin GROUP BY ALL"""

LINEAGE_STALE_AFTER_FAILURE = f"""
    WITH RECURSIVE broken AS (
        SELECT * FROM job_runs WHERE run_state <> 'RUNNING'
        QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY started_at DESC, run_id DESC) = 1
            AND run_state <> 'SUCCEEDED'),
    {_build_walk_ctes("SELECT job_name, unnest(outputs), 0 FROM broken")}
    SELECT dataset, min(hops) AS hops, count(DISTINCT origin) AS broken_jobs, min(started_at) AS first_failed_at
    FROM walks JOIN broken ON job_name = origin WHERE dataset IS NOT NULL GROUP BY dataset"""

MONTHLY_HEALTH_CHECK = f"""
    SELECT report_month, coalesce(runs, 0) AS run_count, coalesce(failed, 0) AS failed_runs,
           coalesce(retries, 0) AS retry_runs,
           coalesce(hours, 0) AS worker_hours, coalesce(audits, 0) AS audit_count,
           coalesce(under_gate, 0) AS failed_audits, pass_pct
    FROM (SELECT date_trunc('month', {utc_date_sql('started_at')})::DATE AS report_month, count(*) AS runs,
                 count(*) FILTER (run_state IN ('FAILED', 'TIMEOUT')) AS failed,
                 count(*) FILTER (attempt > 1) AS retries,
                 sum(workers * (epoch_us(ended_at) - epoch_us(started_at))) FILTER (ended_at >= started_at) / 3600000000
                     AS hours
          FROM (SELECT DISTINCT * FROM job_runs) GROUP BY ALL)
    FULL JOIN (SELECT date_trunc('month', {utc_date_sql('audited_at')})::DATE AS report_month, count(*) AS audits,
                      count(*) FILTER (records_processed = 0 OR 100 * records_passed < 80 * records_processed)
                          AS under_gate,
                      100 * sum(records_passed) / nullif(sum(records_processed), 0) AS pass_pct
               FROM quality_audit GROUP BY ALL) USING (report_month)"""

DB_REPLICATION_LAG = f"""
    SELECT {utc_date_sql('committed_at')} AS commit_date, count(*) AS change_count,
           count(*) FILTER (copies > 1) AS repeated_changes, count(*) FILTER (seconds > 3600) AS late_changes,
           avg(seconds) AS mean_lag_seconds, max(seconds) AS max_lag_seconds
    FROM (SELECT change_seq, committed_at, (epoch_us(landed_at) - epoch_us(committed_at)) / 1000000 AS seconds,
                 count(*) AS copies
          FROM account_changes GROUP BY ALL)
    GROUP BY ALL"""

JOB_FAILURE_ALARMS = """
    SELECT run_id, job_name, started_at, run_state, attempt, error_message,
           row_number() OVER (PARTITION BY job_name, recoveries ORDER BY started_at, run_id) AS failures_in_a_row,
           CASE WHEN failures_in_a_row >= 2 THEN 'page' ELSE 'notice' END AS severity
    FROM (SELECT *, run_state IN ('FAILED', 'TIMEOUT') AS failed,
                 count(*) FILTER (NOT failed) OVER (PARTITION BY job_name ORDER BY started_at, run_id) AS recoveries
          FROM (SELECT DISTINCT * FROM job_runs WHERE run_state <> 'RUNNING'))
    WHERE failed"""
