"""Object contracts: what each replicated CRM object looks like and how it is cleaned.

A contract fixes, per object, the ordered business columns that staging keeps,
their declared types, renames, which delete flags apply, an optional test-record
name filter, an optional row filter, and the names and tails of the staging and
core tables built from it.  Staging and core builds are driven entirely by these
contracts, so adding an object means adding a contract (see ``custom_contract``).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

# Envelope columns written by the replication feed on every raw table.
ID = "id"
SYNCED = "_fivetran_synced"
HARD_DELETE = "_fivetran_deleted"
SOFT_DELETE = "is_deleted"
LAST_SYNCED = "last_synced_at"
BUILT_AT = "dbt_updated_at"

BOTH_FLAGS = (SOFT_DELETE, HARD_DELETE)
HARD_ONLY = (HARD_DELETE,)

_TYPES = {
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "decimal": T.DecimalType(18, 2),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def parse_columns(block: str) -> tuple[tuple[str, T.DataType], ...]:
    """Parse a comma-separated ``name [type]`` list; a name without a type is a string."""
    out = []
    for item in block.replace("\n", " ").split(","):
        parts = item.split()
        if not parts:
            continue
        name = parts[0]
        kind = parts[1] if len(parts) > 1 else "string"
        out.append((name, _TYPES[kind]))
    return tuple(out)


@dataclass(frozen=True)
class Contract:
    """How one raw object becomes a staging table and a core table."""

    obj: str
    columns: tuple[tuple[str, T.DataType], ...]
    delete_flags: tuple[str, ...] = BOTH_FLAGS
    test_name_column: str | None = None
    renames: tuple[tuple[str, str], ...] = ()
    row_filter: tuple[str, str] | None = None
    core_name: str | None = None
    long_tail: bool = False
    extension: tuple[tuple[str, T.DataType], ...] = ()
    description: str = ""

    @property
    def raw_name(self) -> str:
        return f"crm_{self.obj}"

    @property
    def staging_name(self) -> str:
        return f"stg_{self.obj}"

    @property
    def key(self) -> str:
        return dict(self.renames).get(ID, ID)

    @property
    def business_columns(self) -> tuple[tuple[str, T.DataType], ...]:
        return self.columns + self.extension

    def output_name(self, raw_column: str) -> str:
        return dict(self.renames).get(raw_column, raw_column)

    def raw_columns(self) -> list[tuple[str, T.DataType]]:
        """Raw columns that must exist: business columns plus the envelope."""
        cols = list(self.business_columns)
        names = {c for c, _ in cols}
        envelope = [(ID, T.StringType()), (SYNCED, T.TimestampNTZType())]
        envelope += [(f, T.BooleanType()) for f in self.delete_flags]
        envelope += [(HARD_DELETE, T.BooleanType())]
        if self.row_filter:
            envelope.append((self.row_filter[0], T.StringType()))
        for c, t in envelope:
            if c not in names:
                cols.append((c, t))
                names.add(c)
        return cols

    def staging_columns(self) -> list[str]:
        names = [self.output_name(c) for c, _ in self.business_columns]
        return names + [LAST_SYNCED, HARD_DELETE]

    def core_columns(self) -> list[str]:
        names = [self.output_name(c) for c, _ in self.business_columns]
        if self.long_tail:
            return names + [HARD_DELETE, LAST_SYNCED, BUILT_AT]
        return names + [LAST_SYNCED, BUILT_AT]

    def with_columns(self, *names_and_types: str) -> "Contract":
        """Carry extra raw columns (``"name type"`` strings) through staging and core."""
        extra = parse_columns(",".join(names_and_types))
        known = {c for c, _ in self.business_columns}
        extra = tuple((c, t) for c, t in extra if c not in known)
        return replace(self, extension=self.extension + extra)


# --- Column lists of the replicated objects, in output order, as the staging layer keeps them.

ACCOUNT = Contract(
    obj="account",
    test_name_column="name",
    core_name="dim_account",
    description="Companies: address, segment, recurring revenue, health and fit scores.",
    columns=parse_columns("""
id, owner_id, name, type, parent_id, billing_street, billing_city, billing_state, billing_postal_code,
billing_country, billing_latitude double, billing_longitude double, industry, annual_revenue decimal,
number_of_employees bigint, hg_account_segment_c, active_platform_users_c bigint,
count_of_open_opportunities_c bigint, count_of_won_opportunities_c bigint,
count_of_lost_opportunities_c bigint, first_win_date_c date, current_arr_c decimal, sdr_c, csm_c,
account_team_c, executive_sponsor_c, sales_engineer_domain_specialist_c, pulse_c, pulse_notes_c,
pulse_notes_history_c, days_since_pulse_last_updated_c bigint, last_pulse_update_by_c, pendo_usage_trending_c,
pendo_events_c, pendo_days_active_c bigint, pendo_opp_gen_saved_searches_c, pendo_account_upload_c,
pendo_create_scoring_profile_c, pendo_mi_saved_report_c, pendo_exports_c, pendo_account_id_c,
pendo_days_since_last_login_c bigint, mk_account_engagement_c, mk_account_engagement_score_c double,
mk_account_engagement_segment_c, mk_account_engagement_signals_c, mk_customer_fit_c,
mk_customer_fit_score_c double, mk_customer_fit_segment_c, mk_customer_fit_signals_c,
hg_insights_hg_account_fit_score_c double, hg_insights_hg_account_fit_score_details_c,
hg_insights_hg_account_intent_score_c double, hg_insights_hg_account_intent_score_details_c
"""),
)

ADROLL_ACCOUNT_SUMMARY = Contract(
    obj="adroll_account_summary_c",
    core_name="fct_adroll_account_summary",
    long_tail=True,
    description="Advertising totals per account and reporting period.",
    columns=parse_columns("""
id, name, owner_id, adroll_account_c, adroll_website_c, adroll_start_date_c date, adroll_end_date_c date,
adroll_look_back_days_c bigint, adroll_impressions_c bigint, adroll_clicks_c bigint,
adroll_impression_costs_c decimal, adroll_page_views_c bigint, adroll_click_conversion_c bigint,
adroll_view_conversion_c bigint, adroll_conversions_c bigint, created_date timestamp_ntz, created_by_id,
last_modified_date timestamp_ntz, last_modified_by_id, system_modstamp timestamp_ntz, last_activity_date date,
is_deleted boolean
"""),
)

ADROLL_FIELD_MAPPING = Contract(
    obj="adroll_ad_roll_account_field_mapping_c",
    core_name="fct_adroll_field_mapping",
    long_tail=True,
    description="Mappings between advertising-platform fields and CRM account fields.",
    columns=parse_columns("""
id, name, owner_id, adroll_roll_works_customer_field_c, adroll_sfdc_account_field_c,
created_date timestamp_ntz, created_by_id, last_modified_date timestamp_ntz, last_modified_by_id,
system_modstamp timestamp_ntz, is_deleted boolean
"""),
)

ADROLL_TRACKING_DATA = Contract(
    obj="adroll_ad_roll_tracking_data_c",
    core_name="fct_adroll_tracking_data",
    long_tail=True,
    description="Daily advertising metrics per person.",
    columns=parse_columns("""
id, name, owner_id, adroll_contact_c, adroll_lead_c, adroll_email_c, adroll_xdevice_email_list_c,
adroll_date_c date, adroll_impressions_c bigint, adroll_clicks_c bigint, adroll_impression_costs_c decimal,
adroll_click_costs_c decimal, adroll_click_conversion_c bigint, adroll_view_conversion_c bigint,
adroll_is_aggregated_c boolean, adroll_processed_c boolean, adroll_error_c, created_date timestamp_ntz,
created_by_id, last_modified_date timestamp_ntz, last_modified_by_id, system_modstamp timestamp_ntz,
last_viewed_date timestamp_ntz, last_referenced_date timestamp_ntz, is_deleted boolean
"""),
)

ADROLL_TRACKING_AGGREGATION = Contract(
    obj="adroll_roll_works_tracking_data_aggregation_c",
    core_name="fct_adroll_tracking_aggregation",
    long_tail=True,
    description="Daily advertising metrics per person or account.",
    columns=parse_columns("""
id, name, owner_id, adroll_account_c, adroll_contact_c, adroll_lead_c, adroll_email_c, adroll_website_c,
adroll_xdevice_email_list_c, adroll_date_c date, adroll_impressions_c bigint, adroll_clicks_c bigint,
adroll_impression_costs_c decimal, adroll_page_views_c bigint, adroll_click_conversion_c bigint,
adroll_view_conversion_c bigint, adroll_total_conversions_c bigint, adroll_ctr_c double,
created_date timestamp_ntz, created_by_id, last_modified_date timestamp_ntz, last_modified_by_id,
system_modstamp timestamp_ntz, is_deleted boolean
"""),
)

ADROLL_USER_SUMMARY = Contract(
    obj="adroll_user_summary_c",
    core_name="fct_adroll_user_summary",
    long_tail=True,
    description="Advertising totals per person and reporting period.",
    columns=parse_columns("""
id, name, owner_id, adroll_contact_c, adroll_lead_c, adroll_email_c, adroll_start_date_c date,
adroll_end_date_c date, adroll_look_back_days_c bigint, adroll_impressions_c bigint, adroll_clicks_c bigint,
adroll_impression_costs_c decimal, adroll_click_conversion_c bigint, adroll_view_conversion_c bigint,
created_date timestamp_ntz, created_by_id, last_modified_date timestamp_ntz, last_modified_by_id,
system_modstamp timestamp_ntz, last_activity_date date, is_deleted boolean
"""),
)

CAMPAIGN = Contract(
    obj="campaign",
    core_name="dim_campaign",
    description="Marketing campaigns: hierarchy, costs and response totals.",
    columns=parse_columns("""
id, parent_id, owner_id, record_type_id, created_by_id, last_modified_by_id, name, description, type, status,
is_active boolean, channel_c, source_c, source_detail_c, program_c, db_campaign_tactic_c,
marketing_or_sales_generated_c, start_date date, end_date date, created_date timestamp_ntz,
last_modified_date timestamp_ntz, last_activity_date date, budgeted_cost decimal, actual_cost decimal,
cost_per_response_c decimal, expected_revenue decimal, expected_response decimal, number_sent bigint,
number_of_leads bigint, number_of_converted_leads bigint, number_of_contacts bigint,
number_of_responses bigint, number_of_opportunities bigint, number_of_won_opportunities bigint,
amount_all_opportunities decimal, amount_won_opportunities decimal, route_to_bdr_c boolean,
route_to_sales_c boolean, assign_to_sdrs_c boolean, related_asset_c
"""),
)

CAMPAIGN_INFLUENCE = Contract(
    obj="campaign_influence",
    core_name="fct_campaign_influence",
    description="Campaign credit on deals: influence percent and revenue share per attribution model.",
    columns=parse_columns("""
id, campaign_id, opportunity_id, contact_id, campaign_member_id, opportunity_contact_role_id, model_id,
influence decimal, revenue_share decimal, created_date timestamp_ntz, last_modified_date timestamp_ntz
"""),
)

CAMPAIGN_MEMBER = Contract(
    obj="campaign_member",
    core_name="fct_campaign_member",
    description="A lead or contact in a campaign, with its response status.",
    columns=parse_columns("""
id, campaign_id, lead_id, contact_id, lead_or_contact_id, lead_or_contact_owner_id, status,
has_responded boolean, first_responded_date date, name, email, title, company_or_account, city, state,
country, do_not_call boolean, has_opted_out_of_email boolean, description, lead_source, utm_campaign_c,
utm_source_c, utm_medium_c, utm_content_c, utm_term_c, utm_product_c, campaign_entry_source_c,
campaign_name_c, lead_contact_status_c, lead_contact_lifecycle_stage_c, account_segment_c, persona_c,
seniority_c, mql_date_c date, original_mql_date_c date, sql_date_c date, original_sql_date_c date,
mel_date_c date, original_mel_date_c date, matched_account_c, matched_account_id_c, matched_account_owner_c,
matched_account_sdr_c, matched_account_csm_c, meeting_sat_c, campaign_member_c,
most_recent_campaign_c boolean, created_date timestamp_ntz, last_modified_date timestamp_ntz
"""),
)

CONTACT = Contract(
    obj="contact",
    core_name="dim_contact",
    description="People at accounts: lifecycle dates and sources.",
    columns=parse_columns("""
id, owner_id, account_id, contact_full_id_c, name, contact_c, contact_source, contact_status_c, title,
persona_c, sub_persona_c, seniority_c, email, contact_use_case_c, role_in_purchasing_c, time_zone_c,
platform_user_created_date_c date, platform_user_last_login_c timestamp_ntz, platform_user_status_c,
cab_alternate_member_c boolean, cab_primary_member_c boolean, has_opted_out_of_email boolean,
email_opt_out_date_c date, referenceable_contact_c boolean, department_c, recent_campaign_c,
origin_campaign_c, source_first_c, source_last_c, source_detail_first_c, source_detail_last_c,
lifecycle_stage_c, mel_date_c date, original_mel_date_c date, mql_date_c date, mql_description_c,
original_mql_date_c date, original_sal_date_c date, sal_date_c date, original_sql_date_c date,
sql_date_c date, disqualified_reason_c, description, linkedin_profile_url_c, mailing_street, mailing_city,
mailing_state, mailing_postal_code, mailing_country, microsite_url_competitive_intelligence_c, phone,
adroll_roll_works_sourced_c boolean, sync_to_marketo_c boolean, utm_campaign_c, utm_content_c, utm_medium_c,
utm_source_c, utm_term_c
"""),
)

EMAIL_MESSAGE = Contract(
    obj="email_message",
    core_name="fct_email_message",
    description="Mail messages: threads, addresses, opens and bounces.",
    columns=parse_columns("""
id, related_to_id, activity_id, created_by_id, from_id, parent_id, reply_to_email_message_id, name, subject,
message_identifier, thread_identifier, client_thread_identifier, text_body, html_body, headers, from_name,
from_address, to_address, cc_address, bcc_address, incoming boolean, status, automation_type,
is_client_managed boolean, is_externally_visible boolean, source, has_attachment boolean, attachment_ids,
is_tracked boolean, is_opened boolean, is_bounced boolean, first_opened_date timestamp_ntz,
last_opened_date timestamp_ntz, weflow_tracking_weflow_last_open_date_c timestamp_ntz,
weflow_tracking_weflow_open_count_c bigint, message_date timestamp_ntz, created_date timestamp_ntz,
last_modified_by_id, last_modified_date timestamp_ntz
"""),
)

EVENT = Contract(
    obj="event",
    core_name="fct_event",
    description="Meetings: timing and recurrence.",
    columns=parse_columns("""
id, who_id, what_id, account_id, owner_id, created_by_id, subject, type, location, description,
start_date_time timestamp_ntz, end_date_time timestamp_ntz, activity_date date,
activity_date_time timestamp_ntz, duration_in_minutes bigint, is_all_day_event boolean, is_private boolean,
show_as, is_recurrence boolean, recurrence_type, recurrence_interval bigint, recurrence_end_date_only date,
created_date timestamp_ntz, last_modified_date timestamp_ntz
"""),
)

FORECASTING_ITEM = Contract(
    obj="forecasting_item",
    delete_flags=HARD_ONLY,
    core_name="fct_forecasting_item",
    description="Forecast amounts per owner, period and forecast category.",
    columns=parse_columns("""
id, owner_id, forecast_amount decimal, owner_only_amount decimal, amount_without_adjustments decimal,
amount_without_manager_adjustment decimal, forecast_category_name, forecasting_item_category, period_id,
product_family, forecast_quantity decimal, owner_only_quantity decimal, quantity_without_adjustments decimal,
quantity_without_manager_adjustment decimal, has_adjustment boolean, has_owner_adjustment boolean,
is_amount boolean, is_quantity boolean, forecasting_type_id
"""),
)

FORECASTING_QUOTA = Contract(
    obj="forecasting_quota",
    delete_flags=HARD_ONLY,
    core_name="fct_forecasting_quota",
    description="Quotas per owner and fiscal period.",
    columns=parse_columns("""
id, quota_owner_id, period_id, forecasting_type_id, quota_amount decimal, quota_quantity decimal,
start_date date, product_family, is_amount boolean, is_quantity boolean, created_date timestamp_ntz,
created_by_id, last_modified_date timestamp_ntz, last_modified_by_id
"""),
)

LEAD = Contract(
    obj="lead",
    test_name_column="company",
    core_name="dim_lead",
    description="Prospects: status, lifecycle dates and scores.",
    columns=parse_columns("""
id, account_id_c, created_by_id, owner_id, company, title, email, phone, agency_sdr_c, contact_state_c,
department_c, direct_line_c, time_zone_c, matched_account_type_c, persona_c, position_c, status,
lead_status_mapping_c, lead_stage_c, outcome_reason_c, date_unsubscribed_c date, dq_date_c date,
mel_date_c date, original_mel_date_c date, mql_date_c date, original_mql_date_c date,
original_sal_date_c date, sal_date_c date, sql_date_c date, has_opted_out_of_email boolean,
email_opt_out_date_c date, do_not_call boolean, recent_campaign_c, source_first_c, source_last_c,
source_detail_first_c, source_detail_last_c, reporting_source_c, form_type_c, mql_description_c,
matched_account_owner_c, name_company_c, description, microsite_url_competitive_intelligence_c,
adroll_roll_works_sourced_c boolean, sync_to_marketo_c boolean, mk_customer_fit_c,
mk_customer_fit_score_c double, mk_customer_fit_segment_c, mk_customer_fit_signals_c, mk_lead_engagement_c,
mk_lead_engagement_score_c double, mk_lead_engagement_segment_c, mk_lead_engagement_signals_c,
mk_lead_grade_c, mk_lead_grade_score_c double, mk_lead_grade_segment_c, utm_campaign_c, utm_content_c,
utm_medium_c, utm_source_c, utm_term_c
"""),
)

OPPORTUNITY = Contract(
    obj="opportunity",
    test_name_column="name",
    core_name="fct_opportunity",
    description="Deals: stage, amounts, recurring revenue and contract terms.",
    columns=parse_columns("""
id, account_id, owner_id, campaign_id, partner_account_c, name, type, deal_type_c, opportunity_origin_c,
primary_use_case_c, additional_use_cases_c, primary_use_case_implemented_c, authority_c, budget_c,
budget_approval_c, budget_holder_c, champion_c, compelling_event_c, decision_criteria_c, decision_maker_c,
decision_process_c, economic_buyer_c, stage_name, is_closed boolean, is_won boolean,
qualified_opportunity_c boolean, amount decimal, arr_c decimal, arr_churn_c decimal, new_arr_c decimal,
arr_expansion_c decimal, arr_renewal_c decimal, forecasted_renewal_arr_c decimal,
new_expansion_arr_pipeline_c decimal, total_list_price_c decimal, total_discount_c decimal,
contract_term_c bigint, arr_renewal_closed_lost_c decimal, arr_renewal_closed_won_c decimal,
arr_renewal_pipeline_c decimal, expansion_arr_c decimal, new_expansion_arr_c decimal,
prev_contract_arr_c decimal, close_date date, created_date timestamp_ntz, sao_date_c date, sqo_date_c date,
csm_requested_date_c date, idate_c date, contract_end_or_opt_out_date_c date, contract_last_sent_date_c date,
contract_sent_c boolean, contract_start_date_c date, term_months_c bigint, termination_date_c date,
special_terms_c, approved_proposal_c boolean, deal_desk_notes_c, deal_hub_create_subscription_c boolean,
deal_hub_quote_id_c, dealroom_created_c boolean, dealroom_status_c, purchase_order_c, quote_created_c boolean,
trial_contact_role_rollup_c, trial_end_date_c date, trial_request_date_c date, trial_start_date_c date,
forecast_category, forecast_category_name, days_to_close_c bigint, days_in_current_stage_c bigint,
opp_age_c bigint, deal_cycle_c bigint, lead_source, lead_source_detail_c, secondary_lead_source_c,
latest_lead_source_c, latest_lead_source_detail_c, latest_reporting_source_c, latest_secondary_lead_source_c,
csm_c, sales_engineer_user_c, sales_engineer_c boolean, sdr_c, sdr_that_sourced_opp_c,
client_advisor_review_c, client_advisory_request_date_c date, sales_engineer_notes_c, competitors_c,
who_else_are_they_considering_c, tech_stack_c, customer_reference_c, desired_outcome_for_client_c,
ideal_customer_profile_c, full_access_platform_seat_holder_c, size_the_problem_c,
secondary_business_challenge_c, lost_opportunity_details_c, timeline_c, auto_renewal_c boolean,
po_required_c boolean, checklist_complete_c boolean, engaged_procurement_c boolean, risk_category_c, signer_c,
next_step, next_steps_history_c, four_four_ai_c, vitally_opportunity_pulse_c,
vitally_opportunity_pulse_notes_c, created_by_id
"""),
)

OPPORTUNITY_CONTACT_ROLE = Contract(
    obj="opportunity_contact_role",
    renames=(("id", "opportunity_contact_role_id"), ("created_date", "role_created_date")),
    description="Roles that contacts play on deals.",
    columns=parse_columns("""
id, opportunity_id, contact_id, role, is_primary boolean, created_date timestamp_ntz
"""),
)

OPPORTUNITY_FIELD_HISTORY = Contract(
    obj="opportunity_field_history",
    renames=(
        ("id", "field_history_id"),
        ("created_by_id", "changed_by_user_id"),
        ("old_value", "previous_value"),
        ("created_date", "change_date"),
    ),
    row_filter=("field", "StageName"),
    description="Stage changes on deals, one row per change.",
    columns=parse_columns("""
id, opportunity_id, created_by_id, field, old_value, new_value, created_date timestamp_ntz
"""),
)

OPPORTUNITY_LINE_ITEM = Contract(
    obj="opportunity_line_item",
    core_name="fct_opportunity_line_item",
    long_tail=True,
    description="Products on deals: prices and recurring revenue.",
    columns=parse_columns("""
id, opportunity_id, pricebook_entry_id, product_2_id, name, sort_order bigint, product_code, product_code_c,
quantity decimal, unit_price decimal, list_price decimal, discount decimal, total_price decimal,
service_date date, created_date timestamp_ntz, last_modified_date timestamp_ntz,
last_viewed_date timestamp_ntz, last_referenced_date timestamp_ntz, description, product_type_c, type_c,
product_status_c, product_description_c, product_arr_c decimal, prior_product_arr_c decimal,
new_product_arr_c decimal, expansion_product_arr_c decimal, churn_product_arr_c decimal,
product_list_price_c decimal, product_start_date_override_c date, product_end_date_override_c date,
dh_product_start_date_c date, dh_product_end_date_c date, has_schedule boolean, has_revenue_schedule boolean,
has_quantity_schedule boolean, can_use_quantity_schedule boolean, can_use_revenue_schedule boolean,
recalculate_total_price boolean, non_standard_pricing_c boolean, promotional_pricing_c boolean,
promotional_pricing_line_description_c, recurring_revenue_item_c boolean, of_users_database_size_c bigint,
dh_users_c bigint, of_reader_licenses_c bigint, of_technology_products_c bigint, hg_4_sf_product_c,
hg_4_sf_includes_discover_companies_c, intent_topics_c, access_level_c, dh_location_type_c,
dh_number_of_locations_c bigint, dh_locations_c, partner_split_c decimal, partner_split_amount_c decimal,
netsuite_conn_discount_item_c boolean, netsuite_conn_start_date_c date, netsuite_conn_end_date_c date,
netsuite_conn_from_contract_item_id_c, netsuite_conn_item_category_c, netsuite_conn_list_rate_c decimal,
netsuite_conn_net_suite_item_id_import_c, netsuite_conn_net_suite_item_key_id_c,
netsuite_conn_pushed_from_net_suite_c boolean, netsuite_conn_term_contract_pricing_type_c,
netsuite_conn_terms_c, netsuite_conn_user_entered_sales_price_c decimal, celigo_sfnsio_contract_item_id_c,
celigo_sfnsio_contract_term_c, celigo_sfnsio_end_date_c date, celigo_sfnsio_list_rate_c decimal,
celigo_sfnsio_net_suite_line_id_c, celigo_sfnsio_start_date_c date, celigo_sfnsio_item_pricing_type_c,
deal_hub_duration_c bigint, deal_hub_quantity_c decimal, deal_hub_total_net_price_c decimal, account_id_c,
year_c, term_c, delete_c boolean, created_by_id, last_modified_by_id, system_modstamp timestamp_ntz,
is_deleted boolean
"""),
)

PERIOD = Contract(
    obj="period",
    delete_flags=HARD_ONLY,
    core_name="dim_forecasting_period",
    description="Fiscal calendar: months, quarters and years with inclusive start and end dates.",
    columns=parse_columns("""
id, fiscal_year_settings_id, type, quarter_label, period_label, fully_qualified_label, number bigint,
start_date date, end_date date, is_forecast_period boolean
"""),
)

PRICEBOOK = Contract(
    obj="pricebook_2",
    core_name="dim_pricebook",
    long_tail=True,
    description="Price books.",
    columns=parse_columns("""
id, name, description, is_active boolean, is_standard boolean, is_archived boolean,
created_date timestamp_ntz, created_by_id, last_modified_date timestamp_ntz, last_modified_by_id,
system_modstamp timestamp_ntz, last_viewed_date timestamp_ntz, last_referenced_date timestamp_ntz,
is_deleted boolean
"""),
)

PRICEBOOK_ENTRY = Contract(
    obj="pricebook_entry",
    core_name="dim_pricebook_entry",
    long_tail=True,
    description="A price for one product in one price book.",
    columns=parse_columns("""
id, name, pricebook_2_id, product_2_id, unit_price decimal, use_standard_price boolean, product_code,
is_active boolean, is_archived boolean, created_date timestamp_ntz, created_by_id,
last_modified_date timestamp_ntz, last_modified_by_id, system_modstamp timestamp_ntz, is_deleted boolean
"""),
)

QUOTE_LINE_ITEM = Contract(
    obj="quote_line_item",
    core_name="fct_quote_line_item",
    long_tail=True,
    description="Products on quotes.",
    columns=parse_columns("""
id, quote_id, pricebook_entry_id, opportunity_line_item_id, product_2_id, line_number, sort_order bigint,
description, quantity decimal, unit_price decimal, list_price decimal, discount decimal, subtotal decimal,
total_price decimal, service_date date, has_schedule boolean, has_revenue_schedule boolean,
has_quantity_schedule boolean, netsuite_conn_discount_item_c boolean,
netsuite_conn_net_suite_item_id_import_c, netsuite_conn_net_suite_item_key_id_c,
netsuite_conn_pushed_from_net_suite_c boolean, dealhub_quantity_c decimal, dealhub_duration_c bigint,
item_net_price_c decimal, arr_c decimal, created_date timestamp_ntz, created_by_id,
last_modified_date timestamp_ntz, last_modified_by_id, system_modstamp timestamp_ntz,
last_viewed_date timestamp_ntz, last_referenced_date timestamp_ntz, is_deleted boolean
"""),
)

TASK = Contract(
    obj="task",
    core_name="fct_task",
    description="Calls, mails and to-dos logged against people, accounts and deals.",
    columns=parse_columns("""
id, who_id, what_id, account_id, owner_id, created_by_id, subject, type, status, priority,
is_high_priority boolean, is_closed boolean, description, child_record_c boolean, is_recurrence boolean,
activity_date date, created_date timestamp_ntz, last_modified_date timestamp_ntz,
completed_date_time timestamp_ntz, call_type, call_duration_in_seconds bigint, call_disposition, call_object,
call_outcome_c, call_to_action_buttons_c, call_notes_c, call_answered_c, call_started_c,
stage_of_call_reached_c, call_recording_url_2_c, meeting_type_c, meeting_date_c date, meeting_outcome_c,
meeting_outcome_reason_c, meeting_source_c, meeting_cancelled_c boolean, is_no_show_c boolean, next_actions_c,
meeting_booked_source_c, meeting_conversion_status_c_c, prospect_persona_new_c, prospect_seniority_c,
prospect_region_c, sdr_quota_credit_c, sdr_quota_credit_details_c, iqm_date_c date, booker_c,
booked_by_me_c boolean, booker_role_c, sequence_name_c, sequence_step_number_c bigint,
outreach_attributed_sequence_name_c, email_template_name_c, email_recipients_c, open_count_c bigint,
open_time_c timestamp_ntz, click_count_c bigint, replied_at_c timestamp_ntz, bounced_at_c timestamp_ntz,
bounced_reason_c, weflow_weflow_calendar_event_data_c, weflow_weflow_calendar_event_id_c,
weflow_weflow_calendar_original_event_id_c, weflow_weflow_email_message_id_c,
weflow_weflow_email_original_message_id_c, weflow_weflow_task_email_last_open_date_c timestamp_ntz,
weflow_weflow_task_email_open_count_c bigint, date_task_started_c date, date_task_completed_c date,
assigned_to_me_c boolean, assigned_to_role_c, assignee_active_c boolean, assignee_weeks_in_business_c bigint,
created_by_me_c boolean, created_by_role_c, related_campaign_c, related_product_c, lead_matched_account_c,
task_type_name_c, activity_c, activity_id_full_c, automated_renewal_notification_c boolean
"""),
)

USER = Contract(
    obj="user",
    delete_flags=HARD_ONLY,
    core_name="dim_user",
    description="Reps and managers, with their management chain.",
    columns=parse_columns("""
id, name, is_active boolean, manager_id, user_role_id, contact_id, profile_id, role_name_c, department, title,
sender_email, city, state, time_zone_sid_key
"""),
)

ALL_CONTRACTS: dict[str, Contract] = {
    c.obj: c
    for c in (
        ACCOUNT, ADROLL_ACCOUNT_SUMMARY, ADROLL_FIELD_MAPPING, ADROLL_TRACKING_DATA,
        ADROLL_TRACKING_AGGREGATION, ADROLL_USER_SUMMARY, CAMPAIGN, CAMPAIGN_INFLUENCE, CAMPAIGN_MEMBER,
        CONTACT, EMAIL_MESSAGE, EVENT, FORECASTING_ITEM, FORECASTING_QUOTA, LEAD, OPPORTUNITY,
        OPPORTUNITY_CONTACT_ROLE, OPPORTUNITY_FIELD_HISTORY, OPPORTUNITY_LINE_ITEM, PERIOD, PRICEBOOK,
        PRICEBOOK_ENTRY, QUOTE_LINE_ITEM, TASK, USER,
    )
}

# The objects whose raw replicas are carried by the standard refresh, in build order.
CARRIED_OBJECTS = (
    "account", "contact", "lead", "opportunity", "opportunity_field_history", "campaign",
    "campaign_member", "campaign_influence", "task", "event", "user", "period",
)

# Extra raw columns that reports need beyond the default contracts.
OPPORTUNITY_EXTENDED = OPPORTUNITY.with_columns("probability decimal", "expected_revenue decimal")
LEAD_EXTENDED = LEAD.with_columns(
    "name", "lead_source", "is_converted boolean", "converted_date date", "converted_account_id",
    "converted_contact_id", "converted_opportunity_id", "created_date timestamp_ntz",
)


def contract(obj: str) -> Contract:
    try:
        return ALL_CONTRACTS[obj]
    except KeyError:
        raise KeyError(f"no contract for object {obj!r}; known: {sorted(ALL_CONTRACTS)}") from None


def custom_contract(obj: str, columns: str, *, delete_flags=BOTH_FLAGS, test_name_column=None,
                    core_name=None, long_tail=False, description="") -> Contract:
    """Contract for a new replicated object, such as products or invoices."""
    return Contract(
        obj=obj, columns=parse_columns(columns), delete_flags=tuple(delete_flags),
        test_name_column=test_name_column, core_name=core_name or f"dim_{obj}", long_tail=long_tail,
        description=description,
    )
