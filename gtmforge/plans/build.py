"""Writing one staging or core table with its descriptions.

A core table is always built from the staging table that was written before
it, so the core layer equals what staging stored.  A build replaces the table,
also when it has no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gtmforge.operators.layers import to_core
from gtmforge.plans.model import table_name
from gtmforge.sources.contracts import Contract
from gtmforge.sources.descriptions import column_descriptions, table_description
from gtmforge.sources.warehouse import read_model, write_table

# Staged columns that must be set, beside the key.
REQUIRED_STAGED = {
    "opportunity": ("name", "account_id"),
    "opportunity_contact_role": ("opportunity_id", "contact_id"),
    "pricebook_2": ("name",),
    "pricebook_entry": ("pricebook_2_id", "product_2_id"),
    "opportunity_line_item": ("opportunity_id", "pricebook_entry_id"),
}
# Values that a staged column may take; NULL is always accepted.
ACCEPTED_STAGED = {"opportunity": ("type", ("New Business", "Renewal", "Expansion", "POC"))}


def staged_measures(contract: Contract) -> dict[str, Column]:
    """Counts of rows that break a row-level rule of a staging table, taken while it is written."""
    required = (contract.key, *REQUIRED_STAGED.get(contract.obj, ()))
    measures = {f"not_null.{c}": F.count_if(F.col(c).isNull()) for c in required}
    if contract.obj in ACCEPTED_STAGED:
        column, values = ACCEPTED_STAGED[contract.obj]
        measures[f"accepted_values.{column}"] = F.count_if(~F.col(column).isin(*values))
    return measures


def _write(df: DataFrame, contract: Contract, layer: str, location: str | None, prefix: str) -> str:
    return write_table(df, layer, table_name(contract, layer), description=table_description(contract, layer),
                       column_comments=column_descriptions(df.columns), location=location, prefix=prefix,
                       measures=staged_measures(contract) if layer == "staging" else None)


def write_staging(staged: DataFrame, contract: Contract, *, location: str | None = None, prefix: str = "") -> str:
    """Replace the staging table of ``contract`` with ``staged``; returns its qualified name."""
    return _write(staged, contract, "staging", location, prefix)


def write_core(spark: SparkSession, contract: Contract, built_at: str | None = None, *,
               location: str | None = None, prefix: str = "") -> str:
    """Replace the core table of ``contract`` from its written staging table; returns its qualified name."""
    staged = read_model(spark, "staging", table_name(contract, "staging"), prefix)
    return _write(to_core(staged, contract, built_at), contract, "core", location, prefix)
