"""Row-level data quality rules and the rule set for provider records."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.functions.numbers import double, parse_decimal
from tarn.functions.sql_text import quoted
from tarn.operators.columns import with_columns_computed_once


@dataclass(frozen=True)
class Rule:
    """A quality rule: its flag column name, its SQL violation condition, and the audit column for its count.

    A condition that evaluates to null because a value is missing or unparseable is not a violation.
    """

    name: str
    broken_when: str
    counted_as: str | None = None


@dataclass(frozen=True)
class RuleSet:
    """A set of rules and the parsed `values` their conditions share. Supports batch and streaming DataFrames."""

    rules: tuple[Rule, ...]
    values: Mapping[str, str] = field(default_factory=dict)

    @property
    def flags(self) -> list[str]:
        return [rule.name for rule in self.rules]

    def flag(self, df: DataFrame) -> DataFrame:
        """Add a 0/1 violation flag per rule, and `quality_pass`, which is 1 when all flags are 0."""
        parsed_df = with_columns_computed_once(df, **self.values) if self.values else df
        flagged_df = parsed_df.selectExpr(
            "*",
            *(f"IF({rule.broken_when}, 1, 0) AS {rule.name}" for rule in self.rules),
        )
        violation_count_sql = " + ".join(["0", *self.flags])
        return flagged_df.drop(*self.values).selectExpr(
            "*", f"IF({violation_count_sql} = 0, 1, 0) AS quality_pass"
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, unchanged."""
        return (
            self.flag(df).filter("quality_pass = 1").drop("quality_pass", *self.flags)
        )

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows that violate at least one rule, with their flag columns."""
        return self.flag(df).filter("quality_pass = 0").drop("quality_pass")

    def violation_counts(self) -> list[Column]:
        """Return aggregate expressions that count each rule's violations over flagged rows."""
        return [
            F.expr(f"count_if({rule.name} = 1) AS {rule.counted_as or rule.name}")
            for rule in self.rules
        ]

    def score(self, df: DataFrame, *group_columns: str) -> DataFrame:
        """Count processed rows, passing rows and violations per rule in one pass, by group or overall."""
        totals = F.expr("count(*) AS records_processed"), F.expr(
            "count_if(quality_pass = 1) AS records_passed"
        )
        return (
            self.flag(df).groupBy(*group_columns).agg(*totals, *self.violation_counts())
        )


def required(name: str, *columns: str) -> Rule:
    """Build a not-null rule for `columns`. Empty strings don't count as null."""
    return Rule(
        name,
        " OR ".join(f"{quoted(column)} IS NULL" for column in columns) or "FALSE",
        "null_violations",
    )


# Amounts are rounded to cents and counts are truncated to integers before comparison.
PROVIDER_RULES = RuleSet(
    values={
        "_submitted": parse_decimal("avg_sbmtd_chrg", "DECIMAL(12, 2)"),
        "_allowed": parse_decimal("avg_mdcr_alowd_amt", "DECIMAL(12, 2)"),
        "_paid": parse_decimal("avg_mdcr_pymt_amt", "DECIMAL(12, 2)"),
        "_beneficiaries": double("tot_benes"),
        "_services": double("tot_srvcs"),
    },
    rules=(
        required(
            "critical_null_violation",
            "rndrng_npi",
            "hcpcs_cd",
            "tot_benes",
            "avg_sbmtd_chrg",
        ),
        Rule(
            "financial_order_violation",
            "_submitted < _allowed OR _allowed < _paid",
            "financial_violations",
        ),
        Rule(
            "beneficiary_logic_violation",
            "_beneficiaries - _beneficiaries % 1 > _services - _services % 1",
            "beneficiary_violations",
        ),
        Rule(
            "negative_value_violation",
            "least(_submitted, _allowed, _paid) < 0",
            "negative_violations",
        ),
    ),
)
