"""Declarative expectation suites with row-level, foreign key and uniqueness checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.sql_text import literal
from tarn.functions.times import utc_date
from tarn.operators.columns import create_small_dataframe
from tarn.operators.lookup import join_lookup
from tarn.quality import audit
from tarn.storage.lake import Lake, Source
from tarn.storage.work import materialize
from tarn.storage.zone import Run


@dataclass(frozen=True)
class ConditionExpectation:
    """Expect each row to satisfy a SQL condition. Rows where it evaluates to null pass."""

    name: str
    condition: str

    def flag(
        self,
        df: DataFrame,
        original_df: DataFrame,
        parent_tables: Mapping[str, DataFrame],
    ) -> DataFrame:
        return df.withColumn(self.name, F.expr(f"({self.condition}) <=> FALSE"))


@dataclass(frozen=True)
class ForeignKeyExpectation:
    """Expect every non-null value of `column` to exist in the primary key `key` of the `parent` table."""

    name: str
    column: str
    parent: str
    key: str

    def flag(
        self,
        df: DataFrame,
        original_df: DataFrame,
        parent_tables: Mapping[str, DataFrame],
    ) -> DataFrame:
        parent_keys_df = parent_tables[self.parent].select(
            F.col(self.key).alias(self.column), F.lit(True).alias(self.name)
        )
        return join_lookup(df, parent_keys_df, [self.column]).withColumn(
            self.name, F.expr(f"{self.column} IS NOT NULL AND {self.name} IS NULL")
        )


@dataclass(frozen=True)
class UniqueExpectation:
    """Expect `columns` to form a unique key. All rows with a duplicate key fail; keys containing a null pass."""

    name: str
    columns: Sequence[str]

    def flag(
        self,
        df: DataFrame,
        original_df: DataFrame,
        parent_tables: Mapping[str, DataFrame],
    ) -> DataFrame:
        counts_df = original_df.groupBy(*self.columns).count()
        duplicate_keys_df = counts_df.filter("count > 1").select(
            *self.columns, F.lit(True).alias(self.name)
        )
        return join_lookup(
            df, materialize(duplicate_keys_df, "repeated-keys"), self.columns
        ).fillna({self.name: False})


Expectation = ConditionExpectation | ForeignKeyExpectation | UniqueExpectation

INVOICE_SUITE: tuple[Expectation, ...] = (
    ConditionExpectation("account_not_null", "account_id IS NOT NULL"),
    ForeignKeyExpectation(
        "account_exists", "account_id", parent="accounts", key="account_id"
    ),
    ConditionExpectation(
        "issued_in_range", "issued_on BETWEEN DATE '2000-01-01' AND extract_date"
    ),
    ConditionExpectation("due_not_before_issue", "due_on >= issued_on"),
    ConditionExpectation("amount_not_negative", "amount >= 0"),
    ConditionExpectation("status_known", "invoice_status IN ('open', 'paid', 'void')"),
    UniqueExpectation("key_unique", ("invoice_id", "extracted_at")),
)


def with_broken_rules(
    df: DataFrame, suite: Sequence[Expectation], parent_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a `broken_rules` column listing the names of the expectations that each row fails."""
    flagged_df = df
    for expectation in suite:
        flagged_df = expectation.flag(flagged_df, df, parent_tables)
    failed_names_sql = ", ".join(
        f"IF({rule.name}, {literal(rule.name)}, NULL)" for rule in suite
    )
    return flagged_df.select(
        *df.columns, F.expr(f"array_compact(array({failed_names_sql})) AS broken_rules")
    )


def run_suite(
    lake: Lake,
    run: Run,
    dataset: str,
    df: DataFrame,
    suite: Sequence[Expectation],
    parent_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Quarantine rows that fail any expectation, then record and return one audit result per expectation."""
    failed_df = with_broken_rules(df, suite, parent_tables).filter(
        "size(broken_rules) > 0"
    )
    count_exprs = [
        F.count_if(F.array_contains("broken_rules", rule.name)).alias(
            f"failed_{rule.name}"
        )
        for rule in suite
    ]
    failure_counts = lake.quarantine(Source(dataset)).append(
        failed_df, run, *count_exprs
    )
    row_count = df.count()
    audit_entries = [
        {
            "subject": rule.name,
            "records_processed": row_count,
            "records_passed": row_count - failure_counts[f"failed_{rule.name}"],
        }
        for rule in suite
    ]
    job_name = f"{dataset}_expectations"
    schema_ddl = "subject string, records_processed bigint, records_passed bigint"
    audit.record(
        lake,
        create_small_dataframe(lake.spark, audit_entries, schema_ddl),
        job_name,
        run,
    )
    return audit.read_run_audit(lake, job_name, run).selectExpr(
        "subject AS rule_name",
        "records_processed AS checked_rows",
        "records_failed AS failed_rows",
        "records_failed = 0 AS success",
    )


def check_invoices(
    lake: Lake, run: Run, extracts_df: DataFrame, accounts_df: DataFrame
) -> DataFrame:
    """Run `INVOICE_SUITE` on extracted invoices."""
    invoices_df = extracts_df.withColumn("extract_date", utc_date("extracted_at"))
    return run_suite(
        lake, run, "invoices", invoices_df, INVOICE_SUITE, {"accounts": accounts_df}
    )
