"""Table and column descriptions stored with every written table.

Table descriptions come from the contracts.  Column descriptions for the shared
envelope and the most used business columns are written out below; other
columns get a description derived from their name by a small rule, so every
column carries one.
"""

from __future__ import annotations

from gtmforge.sources.contracts import Contract

# Descriptions of columns that recur across objects.
COMMON_COLUMNS = {
    "id": "Record key of the CRM object.",
    "last_synced_at": "When the replication feed synced this version of the record.",
    "_fivetran_deleted": "True when the record was hard-deleted at the source.",
    "is_deleted": "True when the record was soft-deleted (moved to the recycle bin).",
    "dbt_updated_at": "When this table was built; equal on every row of one build.",
    "owner_id": "User who owns the record.",
    "created_by_id": "User who created the record.",
    "last_modified_by_id": "User who last changed the record.",
    "account_id": "Account the record belongs to.",
    "opportunity_id": "Deal the record belongs to.",
    "contact_id": "Contact the record refers to.",
    "lead_id": "Lead the record refers to.",
    "campaign_id": "Campaign the record belongs to.",
    "parent_id": "Parent record in the same object's hierarchy.",
    "manager_id": "User this user reports to.",
    "who_id": "Person the activity concerns: a contact or a lead.",
    "what_id": "Record the activity concerns: an account or a deal.",
    "name": "Display name of the record.",
    "type": "Category of the record as entered in the CRM.",
    "status": "Status of the record as entered in the CRM.",
    "stage_name": "Sales stage of the deal.",
    "amount": "Deal amount in the account currency.",
    "is_closed": "True once the deal or task is closed.",
    "is_won": "True when the deal closed as won.",
    "close_date": "Expected or actual close date of the deal.",
    "created_date": "When the record was created in the CRM.",
    "last_modified_date": "When the record was last changed in the CRM.",
    "email": "E-mail address.",
    "industry": "Industry of the company.",
    "activity_date": "Date the activity is due or took place.",
    "start_date": "First day covered, inclusive.",
    "end_date": "Last day covered, inclusive.",
    "period_id": "Fiscal period the row belongs to.",
    "influence": "Share of the deal credited to the campaign, in percent.",
    "revenue_share": "Deal revenue credited to the campaign.",
    "actual_cost": "Money spent on the campaign.",
    "number_of_responses": "Campaign members who responded.",
}

_SUFFIX_RULES = (
    ("_id_c", "Reference to a related record (custom field)."),
    ("_id", "Reference to a related record."),
    ("_date_c", "Date recorded in a custom field."),
    ("_date", "Date recorded on the record."),
    ("_date_time", "Date and time recorded on the record."),
    ("_c", "Custom CRM field."),
)


def column_description(name: str) -> str:
    if name in COMMON_COLUMNS:
        return COMMON_COLUMNS[name]
    for suffix, text in _SUFFIX_RULES:
        if name.endswith(suffix):
            return f"{text} Source field: {name}."
    if name.startswith(("is_", "has_", "can_")):
        return f"Flag from the CRM field {name}."
    return f"CRM field {name}."


def column_descriptions(columns) -> dict[str, str]:
    return {c: column_description(c) for c in columns}


def table_description(contract: Contract, layer: str) -> str:
    if layer == "staging":
        return f"{contract.description} One current, live row per record."
    return f"{contract.description} Published from the staging table with a build stamp."
