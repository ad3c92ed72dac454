"""Role-based access control: tag-based column masking and row filtering by region.

Grant roles access to these views. Access to the underlying tables must be restricted in the catalog.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.sql_text import quoted
from tarn.operators.lookup import join_lookup
from tarn.plans.extracts import INVOICES
from tarn.sources.registry import RegisteredColumn
from tarn.storage.catalog import define_view
from tarn.storage.lake import Lake

# Tag values: non-PII sensitivity levels and business domains.
NON_PII_LEVELS = ("internal", "public")
DOMAINS = ("sales", "marketing", "product", "finance")

# A role can read a column if every tag in its policy has an allowed value. A missing tag denies access.
ROLES: Mapping[str, Mapping[str, Sequence[str]]] = {
    "etl": {"data_domain": DOMAINS},
    "analyst": {"sensitivity": NON_PII_LEVELS},
    "ml": {"data_domain": DOMAINS, "sensitivity": NON_PII_LEVELS},
}


def publish_role_views(
    lake: Lake,
    table: str,
    columns: Sequence[RegisteredColumn],
    exempt_cols: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Create a `<table>_for_<role>` view for each role and return the views keyed by role.

    Masked columns are replaced with typed nulls, so every role can run the same SQL and the masked
    data is not read from storage.
    """
    dtypes = lake.spark.table(lake.name(table)).dtypes
    views = {}
    for role, policy in ROLES.items():
        allowed = {
            col.column_name
            for col in columns
            if all(getattr(col, tag) in values for tag, values in policy.items())
        }
        select_list = ", ".join(
            (
                quoted(name)
                if name in allowed or name in exempt_cols
                else f"CAST(NULL AS {data_type}) AS {quoted(name)}"
            )
            for name, data_type in dtypes
        )
        view = lake.name(f"{table}_for_{role}")
        define_view(lake.spark, view, f"SELECT {select_list} FROM {lake.name(table)}")
        views[role] = lake.spark.table(view)
    return views


def get_masked_regional_invoices(
    extracts: DataFrame, accounts: DataFrame, regions: Sequence[str]
) -> DataFrame:
    """Return the latest extract of each invoice for accounts in `regions`, with the contact email tokenized.

    The token is an unsalted SHA-256 hash, so datasets can be joined by contact. This is pseudonymization,
    not anonymization: anyone who knows an email address can compute its token.
    """
    columns = ("invoice_id", "account_id", "issued_on", "amount")
    invoices = INVOICES.reduce(extracts.select(*columns, "extracted_at"))
    contacts = accounts.selectExpr(
        "account_id",
        "lower(trim(region)) AS region",
        "sha2(lower(trim(email)), 256) AS contact_token",
    )
    allowed = contacts.filter(F.col("region").isin(list(regions)))
    return join_lookup(invoices, allowed, ["account_id"], "inner", extracts).select(
        *columns, "region", "contact_token"
    )
