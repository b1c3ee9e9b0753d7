"""The staging and core tables, one function per published table.

Each function takes a session and a folder of raw replicas, writes the table
with its descriptions and returns the stored table.  A core table is built from
its written staging table.  A DataFrame returned earlier goes on reading the
build it was made from.  Next to each table is a reference
query in plain SQL (standard window syntax, runnable on DuckDB over the raw
replicas registered as views under their table names), written independently
of the Spark plan so the two can be compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gtmforge.operators.layers import stage
from gtmforge.plans.build import write_core, write_staging
from gtmforge.plans.model import DEFAULT_BUILT_AT, resolve_contract, table_name
from gtmforge.sources import contracts as C
from gtmforge.sources.raw import read_raw


def _staged(obj: str, extended: bool = False) -> Callable[[SparkSession, str], DataFrame]:
    contract = resolve_contract(obj, extended)

    def build(spark: SparkSession, raw_dir: str) -> DataFrame:
        return spark.table(write_staging(stage(read_raw(spark, raw_dir, contract), contract, to_store=True), contract))
    build.__name__ = table_name(contract, "staging")
    build.__doc__ = f"Staging table for {obj}: {contract.description}"
    return build


def _core(obj: str) -> Callable[[SparkSession, str], DataFrame]:
    contract = resolve_contract(obj)

    def build(spark: SparkSession, raw_dir: str) -> DataFrame:
        write_staging(stage(read_raw(spark, raw_dir, contract), contract, to_store=True), contract)
        return spark.table(write_core(spark, contract, DEFAULT_BUILT_AT))
    build.__name__ = table_name(contract, "core")
    build.__doc__ = f"Core table for {obj}: {contract.description}"
    return build


stg_account = _staged("account")
stg_contact = _staged("contact")
stg_lead = _staged("lead")
stg_lead_extended = _staged("lead", extended=True)
stg_opportunity = _staged("opportunity")
stg_opportunity_extended = _staged("opportunity", extended=True)
stg_opportunity_field_history = _staged("opportunity_field_history")
stg_campaign = _staged("campaign")
stg_campaign_member = _staged("campaign_member")
stg_campaign_influence = _staged("campaign_influence")
stg_task = _staged("task")
stg_event = _staged("event")
stg_user = _staged("user")
stg_period = _staged("period")

dim_account = _core("account")
dim_contact = _core("contact")
dim_lead = _core("lead")
dim_user = _core("user")
dim_campaign = _core("campaign")
dim_forecasting_period = _core("period")
fct_opportunity = _core("opportunity")
fct_campaign_member = _core("campaign_member")
fct_campaign_influence = _core("campaign_influence")
fct_task = _core("task")
fct_event = _core("event")


# --- Reference SQL

def staging_sql(contract: C.Contract, patterns=("hogwarts",)) -> str:
    """The staging query in plain SQL: filter, then keep the newest version per record."""
    cols = [f"{c} AS {contract.output_name(c)}" if contract.output_name(c) != c else c
            for c, _ in contract.business_columns]
    cols += [f"{C.SYNCED} AS {C.LAST_SYNCED}", C.HARD_DELETE]
    conds = [f"NOT coalesce({f}, false)" for f in contract.delete_flags]
    if contract.test_name_column:
        conds += [f"lower({contract.test_name_column}) NOT LIKE '%{p}%'" for p in patterns]
    if contract.row_filter:
        conds.append(f"{contract.row_filter[0]} = '{contract.row_filter[1]}'")
    return (f"SELECT {', '.join(cols)} FROM {contract.raw_name} WHERE {' AND '.join(conds)} "
            f"QUALIFY row_number() OVER (PARTITION BY {C.ID} ORDER BY {C.SYNCED} DESC NULLS LAST) = 1")


def core_sql(contract: C.Contract, built_at: str = DEFAULT_BUILT_AT) -> str:
    """The core query in plain SQL over the staging query."""
    cols = [c if c != C.BUILT_AT else f"TIMESTAMP '{built_at}' AS {C.BUILT_AT}" for c in contract.core_columns()]
    return f"SELECT {', '.join(cols)} FROM ({staging_sql(contract)}) AS staged"


# Names under which reference queries refer to staged and published tables.
MODEL_SQL = {
    **{c.staging_name: staging_sql(c) for c in C.ALL_CONTRACTS.values()},
    **{c.core_name: core_sql(c) for c in C.ALL_CONTRACTS.values() if c.core_name},
    "stg_opportunity_extended": staging_sql(C.OPPORTUNITY_EXTENDED),
    "stg_lead_extended": staging_sql(C.LEAD_EXTENDED),
}


def with_models(names: list[str], body: str, recursive: bool = False) -> str:
    """Prefix a query with the staged and published tables it reads, as common table expressions."""
    ctes = ",\n".join(f"{n} AS ({MODEL_SQL[n]})" for n in names)
    return f"WITH {'RECURSIVE ' if recursive else ''}{ctes}\n{body}"


STG_ACCOUNT_SQL = MODEL_SQL["stg_account"]
STG_CONTACT_SQL = MODEL_SQL["stg_contact"]
STG_LEAD_SQL = MODEL_SQL["stg_lead"]
STG_LEAD_EXTENDED_SQL = MODEL_SQL["stg_lead_extended"]
STG_OPPORTUNITY_SQL = MODEL_SQL["stg_opportunity"]
STG_OPPORTUNITY_EXTENDED_SQL = MODEL_SQL["stg_opportunity_extended"]
STG_OPPORTUNITY_FIELD_HISTORY_SQL = MODEL_SQL["stg_opportunity_field_history"]
STG_CAMPAIGN_SQL = MODEL_SQL["stg_campaign"]
STG_CAMPAIGN_MEMBER_SQL = MODEL_SQL["stg_campaign_member"]
STG_CAMPAIGN_INFLUENCE_SQL = MODEL_SQL["stg_campaign_influence"]
STG_TASK_SQL = MODEL_SQL["stg_task"]
STG_EVENT_SQL = MODEL_SQL["stg_event"]
STG_USER_SQL = MODEL_SQL["stg_user"]
STG_PERIOD_SQL = MODEL_SQL["stg_period"]
DIM_ACCOUNT_SQL = MODEL_SQL["dim_account"]
DIM_CONTACT_SQL = MODEL_SQL["dim_contact"]
DIM_LEAD_SQL = MODEL_SQL["dim_lead"]
DIM_USER_SQL = MODEL_SQL["dim_user"]
DIM_CAMPAIGN_SQL = MODEL_SQL["dim_campaign"]
DIM_FORECASTING_PERIOD_SQL = MODEL_SQL["dim_forecasting_period"]
FCT_OPPORTUNITY_SQL = MODEL_SQL["fct_opportunity"]
FCT_CAMPAIGN_MEMBER_SQL = MODEL_SQL["fct_campaign_member"]
FCT_CAMPAIGN_INFLUENCE_SQL = MODEL_SQL["fct_campaign_influence"]
FCT_TASK_SQL = MODEL_SQL["fct_task"]
FCT_EVENT_SQL = MODEL_SQL["fct_event"]
