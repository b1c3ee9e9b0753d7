"""Analyst reports over the core layer: pipeline, campaigns, leads, reps and activities.

Each report is a function of a warehouse (``Warehouse`` or ``StoredWarehouse``)
and returns a DataFrame.  The ``(spark, raw_dir)`` functions at the bottom run a
report over a folder of raw replicas with the build time and reporting date
fixed, which is how the published numbers are reproduced.

Two reports are defined by queries that multiply sums through join fan-out.
They are rebuilt with the same numbers by weighting per-key pre-aggregates
instead of building the fanned-out rows, and each has a corrected variant with
true totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gtmforge.functions.columns import count_if, days_ago, distinct_if, timestamp_days_ago
from gtmforge.operators.aggregates import top_k
from gtmforge.operators.joins import bounded_lookup, lookup_first
from gtmforge.plans.model import DEFAULT_AS_OF, Warehouse
from gtmforge.plans.tables import with_models

MONEY = "decimal(28,2)"


def open_deals(wh, extended: bool = False) -> DataFrame:
    """Deals whose is_closed is false; a NULL flag is not open."""
    return wh.core("opportunity", extended).where(F.col("is_closed") == F.lit(False))


def pipeline_by_stage(wh) -> DataFrame:
    """Open pipeline per stage: count, total and weighted amount, mean size, distinct accounts and owners."""
    return (open_deals(wh, extended=True)
            .groupBy("stage_name")
            .agg(F.count(F.lit(1)).alias("opportunity_count"),
                 F.sum("amount").cast(MONEY).alias("total_pipeline"),
                 F.sum("expected_revenue").cast(MONEY).alias("weighted_pipeline"),
                 F.avg("amount").cast("double").alias("avg_deal_size"),
                 F.count_distinct("account_id").alias("unique_accounts"),
                 F.count_distinct("owner_id").alias("unique_owners")))


def open_deals_with_account_report(wh) -> DataFrame:
    """Open deals with their account's name and industry."""
    deals = open_deals(wh).select(F.col("id").alias("opportunity_id"), F.col("name").alias("opportunity_name"),
                                  "stage_name", "amount", "account_id")
    accounts = wh.core("account").select(F.col("id").alias("account_id"), F.col("name").alias("account_name"),
                                         "industry")
    return (deals.join(accounts, "account_id", "left")
            .select("opportunity_id", "opportunity_name", "stage_name", "amount", "account_name", "industry"))


def top_open_deals_report(wh, n: int = 100) -> DataFrame:
    """The ``n`` largest open deals with close date, account, industry and owner name.

    The top-k runs first, so the account and user lookups touch only the
    dimension rows those ``n`` deals reference.
    """
    top = top_k(open_deals(wh).select(F.col("id").alias("opportunity_id"), F.col("name").alias("opportunity_name"),
                                      "stage_name", "amount", "close_date", "account_id", "owner_id"),
                "amount", n, ("opportunity_id",))
    accounts = wh.core("account").select(F.col("id").alias("account_id"), F.col("name").alias("account_name"),
                                         "industry")
    users = wh.core("user").select(F.col("id").alias("owner_id"), F.col("name").alias("owner_name"))
    out = bounded_lookup(top, accounts, "account_id")
    out = bounded_lookup(out, users, "owner_id")
    return (out.select("opportunity_id", "opportunity_name", "stage_name", "amount", "close_date",
                       "account_name", "industry", "owner_name")
            .orderBy(F.col("amount").desc_nulls_last(), F.col("opportunity_id").asc()))


def recent_activities_report(wh, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Tasks dated from ``days`` before ``as_of`` on, with contact, the contact's account and rep."""
    tasks = (wh.core("task").where(F.col("activity_date") >= days_ago(days, as_of))
             .select(F.col("id").alias("task_id"), "subject", "status", "activity_date", "who_id", "owner_id"))
    contacts = wh.core("contact").select(F.col("id").alias("who_id"), F.col("name").alias("contact_name"),
                                         F.col("email").alias("contact_email"),
                                         F.col("account_id").alias("contact_account_id"))
    accounts = wh.core("account").select(F.col("id").alias("contact_account_id"),
                                         F.col("name").alias("account_name"))
    users = wh.core("user").select(F.col("id").alias("owner_id"), F.col("name").alias("rep_name"))
    return (tasks.join(contacts, "who_id", "left")
            .join(accounts, "contact_account_id", "left")
            .join(users, "owner_id", "left")
            .select("task_id", "subject", "status", "activity_date", "contact_name", "contact_email",
                    "account_name", "rep_name"))


def _campaign_groups(wh) -> DataFrame:
    """Campaigns with the key of their report group (name, type, cost; NULLs form groups).

    Each group is represented by its smallest campaign id, so later steps group
    and join on one non-NULL string instead of three nullable columns.  The
    representative is a grouped minimum (partially aggregated), joined back on
    NULL-safe keys.
    """
    keys = ["campaign_name", "campaign_type", "actual_cost"]
    camps = wh.core("campaign").select(F.col("id").alias("campaign_id"), F.col("name").alias("campaign_name"),
                                       F.col("type").alias("campaign_type"), "actual_cost")
    heads = camps.groupBy(*[F.col(k).alias(f"__g_{k}") for k in keys]).agg(F.min("campaign_id").alias("group_id"))
    on = None
    for k in keys:
        cond = F.col(k).eqNullSafe(F.col(f"__g_{k}"))
        on = cond if on is None else on & cond
    return camps.join(heads, on).select("campaign_id", *keys, "group_id")


def campaign_performance_report(wh, fan_out: bool = True) -> DataFrame:
    """Members, responders, influenced deals and influenced amounts per campaign group.

    With ``fan_out=True`` each campaign's influence sums are multiplied by
    max(1, its member rows), as the report's defining join computes them; with
    ``fan_out=False`` each influence row counts once.  With the fan-out, revenue is
    NULL if all campaigns of a group have only won deals without a revenue share.
    """
    groups = _campaign_groups(wh)
    keys = groups.select("campaign_id", "group_id")
    members = wh.core("campaign_member").select("campaign_id", "contact_id", "status")
    deals = wh.core("opportunity").select(F.col("id").alias("opportunity_id"), "is_won")
    influence = (wh.core("campaign_influence").select("campaign_id", "opportunity_id", "revenue_share")
                 .join(deals, "opportunity_id", "left"))

    member_stats = (members.join(keys, "campaign_id")
                    .groupBy("group_id")
                    .agg(F.count_distinct("contact_id").alias("total_members"),
                         distinct_if(F.col("status") == "Responded", "contact_id").alias("responded")))
    opp_stats = (influence.join(keys, "campaign_id").groupBy("group_id")
                 .agg(F.count_distinct("opportunity_id").alias("influenced_opps")))
    per_campaign = (influence.groupBy("campaign_id")
                    .agg(F.sum("revenue_share").alias("pipeline"),
                         # A deal that is not won counts as 0; won deals without a share stay unknown.
                         F.sum(F.when(F.col("is_won") == F.lit(True), F.col("revenue_share"))
                               .otherwise(F.lit(0))).alias("revenue")))
    if fan_out:
        rows = members.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("member_rows"))
        weight = F.greatest(F.lit(1), F.coalesce(F.col("member_rows"), F.lit(0))).cast("decimal(20,0)")
        per_campaign = (per_campaign.join(rows, "campaign_id", "left")
                        .select("campaign_id", (F.col("pipeline") * weight).cast(MONEY).alias("pipeline"),
                                (F.col("revenue") * weight).cast(MONEY).alias("revenue")))
    # A campaign without influence rows adds no revenue, which is known to be 0.
    influenced = per_campaign.withColumn("influenced", F.lit(True))
    amounts = (keys.join(influenced, "campaign_id", "left")
               .withColumn("revenue", F.when(F.col("influenced"), F.col("revenue")).otherwise(F.lit(0)))
               .groupBy("group_id")
               .agg(F.sum("pipeline").cast(MONEY).alias("influenced_pipeline"),
                    F.sum("revenue").cast(MONEY).alias("influenced_revenue")))
    heads = groups.where(F.col("campaign_id") == F.col("group_id")).select(
        "group_id", "campaign_name", "campaign_type", "actual_cost")
    return (heads.join(member_stats, "group_id", "left")
            .join(opp_stats, "group_id", "left")
            .join(amounts, "group_id", "left")
            .select("campaign_name", "campaign_type", "actual_cost",
                    F.coalesce("total_members", F.lit(0)).alias("total_members"),
                    F.coalesce("responded", F.lit(0)).alias("responded"),
                    F.coalesce("influenced_opps", F.lit(0)).alias("influenced_opps"),
                    F.col("influenced_pipeline"),
                    F.col("influenced_revenue") if fan_out else
                    F.coalesce("influenced_revenue", F.lit(0).cast(MONEY)).alias("influenced_revenue")))


def lead_funnel_report(wh) -> DataFrame:
    """Lead conversion per lead source and status; a deal shared by two leads counts twice."""
    leads = wh.staged("lead", extended=True).select("lead_source", "status", "converted_contact_id",
                                                     "converted_opportunity_id")
    deals = wh.core("opportunity").select(F.col("id").alias("converted_opportunity_id"),
                                          F.col("is_won").alias("deal_won"), F.col("amount").alias("deal_amount"))
    return (leads.join(deals, "converted_opportunity_id", "left")
            .groupBy("lead_source", "status")
            .agg(F.count(F.lit(1)).alias("total_leads"),
                 F.count("converted_contact_id").alias("converted_to_contact"),
                 F.count("converted_opportunity_id").alias("created_opportunity"),
                 count_if(F.col("deal_won") == F.lit(True)).alias("won_opportunities"),
                 F.sum("deal_amount").cast(MONEY).alias("total_pipeline_created")))


def rep_performance_report(wh, as_of: str = DEFAULT_AS_OF, days: int = 30, fan_out: bool = True) -> DataFrame:
    """Per active rep name and role: open deals, pipeline, tasks and meetings in the last ``days``.

    Every deal, task and event has one owner, so per-owner counts are
    pre-aggregated once and joined to the users; no fanned-out rows are built.
    With ``fan_out=True`` each rep's pipeline is multiplied by max(1, tasks) and
    max(1, meetings), as the report's defining join computes it.
    """
    users = (wh.core("user").where(F.col("is_active") == F.lit(True))
             .select(F.col("id").alias("owner_id"), F.col("name").alias("full_name"),
                     F.col("role_name_c").alias("user_role_name")))
    deals = (open_deals(wh).groupBy("owner_id")
             .agg(F.count(F.lit(1)).alias("open_n"), F.sum("amount").alias("open_amount")))
    tasks = (wh.core("task").where(F.col("activity_date") >= days_ago(days, as_of))
             .groupBy("owner_id").agg(F.count(F.lit(1)).alias("task_n")))
    meetings = (wh.core("event").where(F.col("start_date_time") >= timestamp_days_ago(days, as_of))
                .groupBy("owner_id").agg(F.count(F.lit(1)).alias("meeting_n")))
    per_user = (users.join(deals, "owner_id", "left").join(tasks, "owner_id", "left")
                .join(meetings, "owner_id", "left"))
    pipeline = F.col("open_amount")
    if fan_out:
        w_tasks = F.greatest(F.lit(1), F.coalesce(F.col("task_n"), F.lit(0))).cast("decimal(20,0)")
        w_meet = F.greatest(F.lit(1), F.coalesce(F.col("meeting_n"), F.lit(0))).cast("decimal(20,0)")
        pipeline = (pipeline * w_tasks).cast(MONEY) * w_meet
    return (per_user.groupBy("full_name", "user_role_name")
            .agg(F.coalesce(F.sum("open_n"), F.lit(0)).cast("bigint").alias("open_opportunities"),
                 F.sum(pipeline.cast(MONEY)).cast(MONEY).alias("total_pipeline"),
                 F.coalesce(F.sum("task_n"), F.lit(0)).cast("bigint").alias("activities_last_30d"),
                 F.coalesce(F.sum("meeting_n"), F.lit(0)).cast("bigint").alias("meetings_last_30d")))


def activity_targets_report(wh, fact: str = "task") -> DataFrame:
    """Name the person (contact, else lead) and record (account, else deal) behind each activity.

    The two possible parents of each polymorphic key are stacked into one
    lookup with a priority, so the fact is joined twice instead of four times.
    """
    acts = wh.core(fact).select(F.col("id").alias(f"{fact}_id"), "subject", "who_id", "what_id")
    people = lookup_first([wh.core("contact").select("id", "name"),
                           wh.staged("lead", extended=True).select("id", "name")])
    records = lookup_first([wh.core("account").select("id", "name"),
                            wh.core("opportunity").select("id", "name")])
    return (acts
            .join(people.select(F.col("id").alias("who_id"), F.col("name").alias("person_name")), "who_id", "left")
            .join(records.select(F.col("id").alias("what_id"), F.col("name").alias("related_object")),
                  "what_id", "left")
            .select(f"{fact}_id", "subject", "person_name", "related_object"))


def campaigns_for_contact_report(wh, contact_id: str) -> DataFrame:
    """One campaign row per membership of one contact; unknown campaigns give nothing."""
    memberships = (wh.core("campaign_member").where(F.col("contact_id") == F.lit(contact_id))
                   .select(F.col("campaign_id").alias("id")))
    campaigns = wh.core("campaign")
    return memberships.join(campaigns, "id", "inner").select(*campaigns.columns)


def member_context_report(wh) -> DataFrame:
    """Campaign members with their campaign's name and their contact's name and e-mail."""
    members = wh.core("campaign_member").select(F.col("id").alias("member_id"), "campaign_id", "contact_id",
                                                "status")
    camps = wh.core("campaign").select(F.col("id").alias("campaign_id"), F.col("name").alias("campaign_name"))
    contacts = wh.core("contact").select(F.col("id").alias("contact_id"), F.col("name").alias("contact_name"),
                                         F.col("email").alias("contact_email"))
    return (members.join(camps, "campaign_id", "left").join(contacts, "contact_id", "left")
            .select("member_id", "campaign_id", "campaign_name", "contact_id", "contact_name", "contact_email",
                    "status"))


def deals_for_account_report(wh, account_id: str | None) -> DataFrame:
    """All published deals of one account."""
    return wh.core("opportunity").where(F.col("account_id") == F.lit(account_id))


def tasks_for_contact_report(wh, contact_id: str | None) -> DataFrame:
    """All published tasks of one contact."""
    return wh.core("task").where(F.col("who_id") == F.lit(contact_id))


def deals_for_owner_report(wh, user_id: str | None) -> DataFrame:
    """All published deals owned by one user."""
    return wh.core("opportunity").where(F.col("owner_id") == F.lit(user_id))


def busiest(rows: DataFrame, key: str) -> str | None:
    """The value of ``key`` with the most rows (ties: the smallest), or None without any."""
    top = (rows.where(F.col(key).isNotNull()).groupBy(key).count()
           .orderBy(F.col("count").desc(), key).first())
    return top[0] if top else None


def converted_leads_report(wh) -> DataFrame:
    """Leads that were converted to a contact."""
    return wh.staged("lead", extended=True).where(F.col("converted_contact_id").isNotNull())


# --- Reports over a folder of raw replicas, with the published build time and reporting date.

def open_deals_by_stage(spark: SparkSession, raw_dir: str) -> DataFrame:
    return pipeline_by_stage(Warehouse(spark, raw_dir))


def open_deals_with_account(spark: SparkSession, raw_dir: str) -> DataFrame:
    return open_deals_with_account_report(Warehouse(spark, raw_dir))


def top_open_deals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return top_open_deals_report(Warehouse(spark, raw_dir), 100)


def recent_activities(spark: SparkSession, raw_dir: str) -> DataFrame:
    return recent_activities_report(Warehouse(spark, raw_dir), DEFAULT_AS_OF, 7)


def campaign_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return campaign_performance_report(Warehouse(spark, raw_dir), fan_out=True)


def campaign_performance_corrected(spark: SparkSession, raw_dir: str) -> DataFrame:
    return campaign_performance_report(Warehouse(spark, raw_dir), fan_out=False)


def lead_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return lead_funnel_report(Warehouse(spark, raw_dir))


def rep_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rep_performance_report(Warehouse(spark, raw_dir), DEFAULT_AS_OF, 30, fan_out=True)


def rep_performance_corrected(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rep_performance_report(Warehouse(spark, raw_dir), DEFAULT_AS_OF, 30, fan_out=False)


def activity_targets(spark: SparkSession, raw_dir: str) -> DataFrame:
    return activity_targets_report(Warehouse(spark, raw_dir), "task")


def event_targets(spark: SparkSession, raw_dir: str) -> DataFrame:
    return activity_targets_report(Warehouse(spark, raw_dir), "event")


# A contact used by the published membership lookup.
SAMPLE_CONTACT_ID = "0035g0000000000Ncj"


def campaigns_for_contact(spark: SparkSession, raw_dir: str) -> DataFrame:
    return campaigns_for_contact_report(Warehouse(spark, raw_dir), SAMPLE_CONTACT_ID)


def deals_for_account(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The deals of the account that has the most."""
    wh = Warehouse(spark, raw_dir)
    return deals_for_account_report(wh, busiest(wh.core("opportunity"), "account_id"))


def deals_for_owner(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The deals of the user who owns the most."""
    wh = Warehouse(spark, raw_dir)
    return deals_for_owner_report(wh, busiest(wh.core("opportunity"), "owner_id"))


def tasks_for_contact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The tasks of the contact who has the most."""
    wh = Warehouse(spark, raw_dir)
    contacts = wh.core("contact").select(F.col("id").alias("who_id"))
    return tasks_for_contact_report(wh, busiest(wh.core("task").join(contacts, "who_id", "left_semi"), "who_id"))


def member_context(spark: SparkSession, raw_dir: str) -> DataFrame:
    return member_context_report(Warehouse(spark, raw_dir))


def converted_leads(spark: SparkSession, raw_dir: str) -> DataFrame:
    return converted_leads_report(Warehouse(spark, raw_dir))


# --- Reference SQL, written in the naive form that defines each report (fan-out joins included).

OPEN_DEALS_BY_STAGE_SQL = with_models(["stg_opportunity_extended"], """
SELECT stage_name, count(*) AS opportunity_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_pipeline,
       CAST(sum(expected_revenue) AS DECIMAL(28,2)) AS weighted_pipeline,
       CAST(avg(amount) AS DOUBLE) AS avg_deal_size,
       count(DISTINCT account_id) AS unique_accounts, count(DISTINCT owner_id) AS unique_owners
FROM stg_opportunity_extended WHERE is_closed = false GROUP BY stage_name
""")

OPEN_DEALS_WITH_ACCOUNT_SQL = with_models(["fct_opportunity", "dim_account"], """
SELECT o.id AS opportunity_id, o.name AS opportunity_name, o.stage_name, o.amount,
       a.name AS account_name, a.industry
FROM fct_opportunity o LEFT JOIN dim_account a ON o.account_id = a.id
WHERE o.is_closed = false
""")

TOP_OPEN_DEALS_SQL = with_models(["fct_opportunity", "dim_account", "dim_user"], """
SELECT t.opportunity_id, t.opportunity_name, t.stage_name, t.amount, t.close_date,
       a.name AS account_name, a.industry, u.name AS owner_name
FROM (SELECT id AS opportunity_id, name AS opportunity_name, stage_name, amount, close_date, account_id, owner_id
      FROM fct_opportunity WHERE is_closed = false
      ORDER BY amount DESC NULLS LAST, id ASC LIMIT 100) t
LEFT JOIN dim_account a ON t.account_id = a.id
LEFT JOIN dim_user u ON t.owner_id = u.id
""")

RECENT_ACTIVITIES_SQL = with_models(["fct_task", "dim_contact", "dim_account", "dim_user"], """
SELECT t.id AS task_id, t.subject, t.status, t.activity_date, c.name AS contact_name, c.email AS contact_email,
       a.name AS account_name, u.name AS rep_name
FROM fct_task t
LEFT JOIN dim_contact c ON t.who_id = c.id
LEFT JOIN dim_account a ON c.account_id = a.id
LEFT JOIN dim_user u ON t.owner_id = u.id
WHERE t.activity_date >= DATE '2025-01-01' - INTERVAL 7 DAY
""")

CAMPAIGN_PERFORMANCE_SQL = with_models(
    ["dim_campaign", "fct_campaign_member", "fct_campaign_influence", "fct_opportunity"], """
SELECT c.name AS campaign_name, c.type AS campaign_type, c.actual_cost,
       count(DISTINCT cm.contact_id) AS total_members,
       count(DISTINCT CASE WHEN cm.status = 'Responded' THEN cm.contact_id END) AS responded,
       count(DISTINCT ci.opportunity_id) AS influenced_opps,
       CAST(sum(ci.revenue_share) AS DECIMAL(28,2)) AS influenced_pipeline,
       CAST(sum(CASE WHEN o.is_won THEN ci.revenue_share ELSE 0 END) AS DECIMAL(28,2)) AS influenced_revenue
FROM dim_campaign c
LEFT JOIN fct_campaign_member cm ON c.id = cm.campaign_id
LEFT JOIN fct_campaign_influence ci ON c.id = ci.campaign_id
LEFT JOIN fct_opportunity o ON ci.opportunity_id = o.id
GROUP BY c.name, c.type, c.actual_cost
""")

CAMPAIGN_PERFORMANCE_CORRECTED_SQL = with_models(
    ["dim_campaign", "fct_campaign_member", "fct_campaign_influence", "fct_opportunity"], """,
grp AS (SELECT DISTINCT name, type, actual_cost FROM dim_campaign),
mem AS (SELECT c.name, c.type, c.actual_cost, count(DISTINCT m.contact_id) AS total_members,
               count(DISTINCT CASE WHEN m.status = 'Responded' THEN m.contact_id END) AS responded
        FROM dim_campaign c JOIN fct_campaign_member m ON m.campaign_id = c.id
        GROUP BY c.name, c.type, c.actual_cost),
inf AS (SELECT c.name, c.type, c.actual_cost, count(DISTINCT i.opportunity_id) AS influenced_opps,
               sum(i.revenue_share) AS p, sum(CASE WHEN o.is_won THEN i.revenue_share END) AS r
        FROM dim_campaign c JOIN fct_campaign_influence i ON i.campaign_id = c.id
        LEFT JOIN fct_opportunity o ON o.id = i.opportunity_id
        GROUP BY c.name, c.type, c.actual_cost)
SELECT g.name AS campaign_name, g.type AS campaign_type, g.actual_cost,
       coalesce(mem.total_members, 0) AS total_members, coalesce(mem.responded, 0) AS responded,
       coalesce(inf.influenced_opps, 0) AS influenced_opps,
       CAST(inf.p AS DECIMAL(28,2)) AS influenced_pipeline,
       CAST(coalesce(inf.r, 0) AS DECIMAL(28,2)) AS influenced_revenue
FROM grp g
LEFT JOIN mem ON g.name IS NOT DISTINCT FROM mem.name AND g.type IS NOT DISTINCT FROM mem.type
             AND g.actual_cost IS NOT DISTINCT FROM mem.actual_cost
LEFT JOIN inf ON g.name IS NOT DISTINCT FROM inf.name AND g.type IS NOT DISTINCT FROM inf.type
             AND g.actual_cost IS NOT DISTINCT FROM inf.actual_cost
""")

LEAD_FUNNEL_SQL = with_models(["stg_lead_extended", "fct_opportunity"], """
SELECT l.lead_source, l.status, count(*) AS total_leads,
       count(l.converted_contact_id) AS converted_to_contact,
       count(l.converted_opportunity_id) AS created_opportunity,
       count(CASE WHEN o.is_won THEN 1 END) AS won_opportunities,
       CAST(sum(o.amount) AS DECIMAL(28,2)) AS total_pipeline_created
FROM stg_lead_extended l LEFT JOIN fct_opportunity o ON l.converted_opportunity_id = o.id
GROUP BY l.lead_source, l.status
""")

REP_PERFORMANCE_SQL = with_models(["dim_user", "fct_opportunity", "fct_task", "fct_event"], """
SELECT u.name AS full_name, u.role_name_c AS user_role_name,
       count(DISTINCT o.id) AS open_opportunities,
       CAST(sum(o.amount) AS DECIMAL(28,2)) AS total_pipeline,
       count(DISTINCT t.id) AS activities_last_30d,
       count(DISTINCT e.id) AS meetings_last_30d
FROM dim_user u
LEFT JOIN fct_opportunity o ON o.owner_id = u.id AND o.is_closed = false
LEFT JOIN fct_task t ON t.owner_id = u.id AND t.activity_date >= DATE '2025-01-01' - INTERVAL 30 DAY
LEFT JOIN fct_event e ON e.owner_id = u.id
     AND e.start_date_time >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 30 DAY
WHERE u.is_active = true
GROUP BY u.name, u.role_name_c
""")

REP_PERFORMANCE_CORRECTED_SQL = with_models(["dim_user", "fct_opportunity", "fct_task", "fct_event"], """
SELECT u.name AS full_name, u.role_name_c AS user_role_name,
       CAST(coalesce(sum(o.n), 0) AS BIGINT) AS open_opportunities,
       CAST(sum(o.amt) AS DECIMAL(28,2)) AS total_pipeline,
       CAST(coalesce(sum(t.n), 0) AS BIGINT) AS activities_last_30d,
       CAST(coalesce(sum(e.n), 0) AS BIGINT) AS meetings_last_30d
FROM dim_user u
LEFT JOIN (SELECT owner_id, count(*) AS n, sum(amount) AS amt FROM fct_opportunity
           WHERE is_closed = false GROUP BY owner_id) o ON o.owner_id = u.id
LEFT JOIN (SELECT owner_id, count(*) AS n FROM fct_task
           WHERE activity_date >= DATE '2024-12-02' GROUP BY owner_id) t ON t.owner_id = u.id
LEFT JOIN (SELECT owner_id, count(*) AS n FROM fct_event
           WHERE start_date_time >= TIMESTAMP '2024-12-02 00:00:00' GROUP BY owner_id) e ON e.owner_id = u.id
WHERE u.is_active = true
GROUP BY u.name, u.role_name_c
""")

ACTIVITY_TARGETS_SQL = with_models(["fct_task", "dim_contact", "stg_lead_extended", "dim_account",
                                    "fct_opportunity"], """
SELECT t.id AS task_id, t.subject, coalesce(c.name, l.name) AS person_name,
       coalesce(a.name, o.name) AS related_object
FROM fct_task t
LEFT JOIN dim_contact c ON t.who_id = c.id
LEFT JOIN stg_lead_extended l ON t.who_id = l.id
LEFT JOIN dim_account a ON t.what_id = a.id
LEFT JOIN fct_opportunity o ON t.what_id = o.id
""")

CAMPAIGNS_FOR_CONTACT_SQL = with_models(["fct_campaign_member", "dim_campaign"], f"""
SELECT c.* FROM fct_campaign_member m JOIN dim_campaign c ON m.campaign_id = c.id
WHERE m.contact_id = '{SAMPLE_CONTACT_ID}'
""")

DEALS_FOR_ACCOUNT_SQL = with_models(["fct_opportunity"], """
SELECT * FROM fct_opportunity WHERE account_id = (
  SELECT account_id FROM fct_opportunity WHERE account_id IS NOT NULL
  GROUP BY account_id ORDER BY count(*) DESC, account_id LIMIT 1)
""")

DEALS_FOR_OWNER_SQL = with_models(["fct_opportunity"], """
SELECT * FROM fct_opportunity WHERE owner_id = (
  SELECT owner_id FROM fct_opportunity WHERE owner_id IS NOT NULL
  GROUP BY owner_id ORDER BY count(*) DESC, owner_id LIMIT 1)
""")

TASKS_FOR_CONTACT_SQL = with_models(["fct_task", "dim_contact"], """
SELECT * FROM fct_task WHERE who_id = (
  SELECT who_id FROM fct_task WHERE who_id IN (SELECT id FROM dim_contact)
  GROUP BY who_id ORDER BY count(*) DESC, who_id LIMIT 1)
""")

MEMBER_CONTEXT_SQL = with_models(["fct_campaign_member", "dim_campaign", "dim_contact"], """
SELECT m.id AS member_id, m.campaign_id, c.name AS campaign_name, m.contact_id,
       p.name AS contact_name, p.email AS contact_email, m.status
FROM fct_campaign_member m
LEFT JOIN dim_campaign c ON m.campaign_id = c.id
LEFT JOIN dim_contact p ON m.contact_id = p.id
""")

EVENT_TARGETS_SQL = with_models(["fct_event", "dim_contact", "stg_lead_extended", "dim_account",
                                 "fct_opportunity"], """
SELECT e.id AS event_id, e.subject, coalesce(c.name, l.name) AS person_name,
       coalesce(a.name, o.name) AS related_object
FROM fct_event e
LEFT JOIN dim_contact c ON e.who_id = c.id
LEFT JOIN stg_lead_extended l ON e.who_id = l.id
LEFT JOIN dim_account a ON e.what_id = a.id
LEFT JOIN fct_opportunity o ON e.what_id = o.id
""")

CONVERTED_LEADS_SQL = with_models(["stg_lead_extended"], """
SELECT * FROM stg_lead_extended WHERE converted_contact_id IS NOT NULL
""")
