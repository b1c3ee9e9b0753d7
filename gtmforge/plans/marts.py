"""Analyses over the published tables: stage history, calendars, hierarchies, campaigns and accounts.

These are the questions the warehouse's tables exist to answer: how deals
move through stages, how pipeline rolls up the management and account trees,
how campaigns earn credit, and which records are duplicates or test data.
Each analysis is a function of a warehouse; the ``(spark, raw_dir)`` functions
run it over a folder of raw replicas with the published parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gtmforge.functions import columns as FN
from gtmforge.operators.aggregates import exact_median
from gtmforge.operators.joins import assign_period, closure, hierarchy_rollup, stage_as_of, subtree_totals
from gtmforge.operators.member_sets import member_sets, set_sizes, subtree_sets
from gtmforge.operators.setops import union_all
from gtmforge.operators.windows import lead_in_group, rank_in_group
from gtmforge.plans.model import DEFAULT_AS_OF, Warehouse
from gtmforge.plans.tables import with_models
from gtmforge.session import cut_lineage

MONEY = "decimal(28,2)"
AS_OF_TS = "2025-01-01 00:00:00"


# --- Stage history

def stage_intervals_of(wh) -> DataFrame:
    """Each stage change as a half-open interval up to the deal's next change; the last stays open."""
    changes = (wh.staged("opportunity_field_history")
               .where(F.col("opportunity_id").isNotNull() & F.col("change_date").isNotNull())
               .select("field_history_id", "opportunity_id", F.col("new_value").alias("stage"),
                       F.col("change_date").alias("start_at")))
    return lead_in_group(changes, ["opportunity_id"], ["start_at", "field_history_id"], "start_at", "end_at",
                         F.trunc("start_at", "month"))


def stage_velocity_of(wh, as_of: str = AS_OF_TS) -> DataFrame:
    """Per stage: visits, mean and exact median days spent; open intervals run to ``as_of``."""
    at = F.lit(as_of).cast("timestamp_ntz")
    iv = (stage_intervals_of(wh).where(F.col("start_at") <= at)
          .select("stage", "field_history_id",
                  (F.timestamp_diff("MICROSECOND", F.col("start_at"), F.coalesce("end_at", at)) / F.lit(86400e6))
                  .alias("days")))
    stats = iv.groupBy("stage").agg(F.count(F.lit(1)).alias("visits"), F.avg("days").alias("mean_days"))
    med = exact_median(iv, ["stage"], "days", "median_days")
    return (stats.join(med, stats["stage"].eqNullSafe(med["stage"]), "left")
            .select(stats["stage"], "visits", "mean_days", "median_days"))


# Stages that mean a deal is no longer in the pipeline.
CLOSED_STAGES = ("Closed Won", "Closed Lost")


def pipeline_snapshot_of(wh, as_of: str = AS_OF_TS) -> DataFrame:
    """Open pipeline per stage at the close of each fiscal month, rebuilt from stage history.

    A deal counts in a month when its stage interval covers the first instant
    after the month's last day (open intervals run to ``as_of``) and that stage
    is not a closed one.  Each interval is expanded only to the month ends it
    covers, so no deal is paired with months outside its own history.
    """
    at = F.lit(as_of).cast("timestamp_ntz")
    iv = (stage_intervals_of(wh).where(F.col("start_at") <= at)
          .withColumn("__end", F.coalesce("end_at", at))
          .where(~F.col("stage").isin(*CLOSED_STAGES)))
    # Step over first days of calendar months (which never clamp); each fiscal month is matched by the
    # calendar month of its last day, and the exact instant test runs after the equi-join.
    # An interval that starts at the closing instant itself belongs to the month before.
    first = F.trunc(F.date_sub(F.to_date("start_at"), 1), "month")
    last = F.trunc(F.to_date("__end"), "month")
    covered = iv.select("opportunity_id", "stage", "start_at", "__end",
                        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("__month"))
    months = (wh.core("period").where(F.col("type") == F.lit("Month"))
              .select(F.col("id").alias("period_id"), F.col("end_date").alias("__month_end"),
                      F.trunc("end_date", "month").alias("__month"),
                      F.date_add("end_date", 1).cast("timestamp_ntz").alias("__at")))
    deals = wh.core("opportunity").select(F.col("id").alias("opportunity_id"), "amount")
    return (covered.join(months, "__month")
            .where((F.col("start_at") <= F.col("__at")) & (F.col("__at") < F.col("__end")))
            .join(deals, "opportunity_id", "left")
            .groupBy("period_id", F.col("__month_end").alias("month_end"), "stage")
            .agg(F.count(F.lit(1)).alias("open_deals"), F.sum("amount").cast(MONEY).alias("open_amount")))


# Sales stages in the order a deal moves through them.
STAGE_ORDER = ("Prospecting", "Discovery", "Demo", "Proposal", "Negotiation", "Closed Won")


def stage_conversion_of(wh, order=STAGE_ORDER) -> DataFrame:
    """Per stage: deals that entered it, deals that later reached a further stage, and the conversion rate.

    Stages outside ``order`` (such as Closed Lost) are not steps of the funnel.
    A further stage counts if the deal entered it after it first entered this
    one.  Each deal is reduced to one row per stage by partial aggregation, so
    no deal's history is gathered in one task.
    """
    rank = F.array_position(F.array(*[F.lit(s) for s in order]), F.col("new_value")).cast("int")
    at = F.struct("change_date", "field_history_id")
    entered = (wh.staged("opportunity_field_history")
               .where(F.col("opportunity_id").isNotNull() & F.col("change_date").isNotNull())
               .withColumn("step", rank).where(F.col("step") > 0)
               .groupBy("opportunity_id", "step").agg(F.min(at).alias("first"), F.max(at).alias("last")))
    further = Window.partitionBy("opportunity_id").orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    entered = entered.withColumn("advanced", F.max("last").over(further) > F.col("first"))
    steps = wh.spark.createDataFrame([(i + 1, s) for i, s in enumerate(order)], "step int, stage string")
    per_step = entered.groupBy("step").agg(F.count(F.lit(1)).alias("entered"), F.count_if("advanced").alias("advanced"))
    return (steps.join(per_step, "step", "left")
            .select("stage", "step", F.coalesce("entered", F.lit(0)).alias("entered"),
                    F.coalesce("advanced", F.lit(0)).alias("advanced"))
            .withColumn("conversion_rate", F.try_divide(F.col("advanced").cast("double"),
                                                        F.col("entered").cast("double"))))


def stage_as_of_activity_of(wh) -> DataFrame:
    """For each task on a deal, the deal's stage when the task was created."""
    deals = wh.core("opportunity").select(F.col("id").alias("opportunity_id"))
    tasks = (wh.core("task").select(F.col("id").alias("task_id"), F.col("what_id").alias("opportunity_id"),
                                    F.col("created_date").alias("activity_at"))
             .join(deals, "opportunity_id", "left_semi"))
    history = wh.staged("opportunity_field_history").select("opportunity_id", "change_date", "field_history_id",
                                                            "new_value")
    return stage_as_of(tasks, history).select("task_id", "opportunity_id", "activity_at", "stage_at_activity")


# --- Fiscal calendar

def fiscal_period_assignment_of(wh, period_type: str = "Quarter") -> DataFrame:
    """Each deal's close date with the fiscal period of one type that contains it."""
    deals = (wh.core("opportunity").where(F.col("close_date").isNotNull())
             .select(F.col("id").alias("opportunity_id"), "close_date"))
    periods = wh.core("period")
    return (assign_period(deals, "close_date", periods, period_type,
                          cols={"fully_qualified_label": "period_label"})
            .select("opportunity_id", "close_date", "period_id", "period_label"))


def period_trend_of(wh, period_type: str = "Month") -> DataFrame:
    """Won amount per fiscal period and its change from the previous period, keeping empty periods."""
    periods = wh.core("period").where(F.col("type") == F.lit(period_type)).select(
        F.col("id").alias("period_id"), "start_date")
    won = (wh.core("opportunity").where((F.col("is_won") == F.lit(True)) & F.col("close_date").isNotNull())
           .select("close_date", "amount"))
    per_period = (assign_period(won, "close_date", wh.core("period"), period_type)
                  .where(F.col("period_id").isNotNull())
                  .groupBy("period_id").agg(F.sum("amount").alias("won")))
    # The calendar is a fixed, small table, so ordering it in one window is bounded.
    w = Window.orderBy("start_date", "period_id")
    out = (periods.join(per_period, "period_id", "left")
           .select("period_id", "start_date", F.coalesce("won", F.lit(0)).cast(MONEY).alias("won_amount")))
    return out.withColumn("change_from_previous",
                          (F.col("won_amount") - F.lag("won_amount").over(w)).cast(MONEY))


# --- Trees

def manager_hierarchy_of(wh) -> DataFrame:
    """Every manager-to-report pair at any depth, each user with itself at depth 0."""
    return closure(wh.core("user").select("id", "manager_id"), "manager_id").select(
        "ancestor_id", "descendant_id", F.col("depth").cast("int"))


def manager_open_amount_rollup_of(wh) -> DataFrame:
    """Per rep: subtree size and open deals and amount over the rep and all reports."""
    deals = wh.core("opportunity").where(F.col("is_closed") == F.lit(False))
    r = hierarchy_rollup(wh.core("user"), "manager_id", deals, "owner_id",
                         {"open_deals": F.count(F.lit(1)), "open_amount": F.sum("amount")})
    return r.select(F.col("id").alias("user_id"), F.col("subtree_size").alias("subtree_users"),
                    F.coalesce("open_deals", F.lit(0)).cast("bigint").alias("open_deals"),
                    F.col("open_amount").cast(MONEY).alias("open_amount"))


def account_tree_rollup_of(wh) -> DataFrame:
    """Per account: subtree size and total current recurring revenue over the account and descendants."""
    accounts = wh.core("account").select("id", "parent_id", "current_arr_c")
    r = subtree_totals(accounts.withColumnRenamed("current_arr_c", "subtree_arr"), "parent_id", ["subtree_arr"])
    return r.select(F.col("id").alias("account_id"), F.col("subtree_size").alias("subtree_accounts"),
                    F.col("subtree_arr").cast(MONEY).alias("subtree_arr"))


def campaign_tree_rollup_of(wh) -> DataFrame:
    """Per campaign: subtree size, actual cost, member rows and responders over the campaign and its children."""
    camps = wh.core("campaign").select("id", "parent_id", "actual_cost")
    members = wh.core("campaign_member").groupBy(F.col("campaign_id").alias("id")).agg(
        F.count(F.lit(1)).alias("members"), F.count_if(F.col("status") == "Responded").alias("responded"))
    totals = subtree_totals(camps.join(members, "id", "left"), "parent_id", ["actual_cost", "members", "responded"])
    return totals.select(F.col("id").alias("campaign_id"), F.col("subtree_size").alias("subtree_campaigns"),
                         F.col("actual_cost").cast(MONEY).alias("subtree_actual_cost"),
                         F.coalesce("members", F.lit(0)).cast("bigint").alias("subtree_members"),
                         F.coalesce("responded", F.lit(0)).cast("bigint").alias("subtree_responded"))


def campaign_tree_reach_of(wh) -> DataFrame:
    """Per campaign: distinct people among its members, and people and responders over it and all its child campaigns."""
    members = wh.core("campaign_member").select(
        "campaign_id", F.coalesce("contact_id", "lead_id").alias("person_id"),
        F.explode(F.when(F.col("status") == "Responded", F.array(F.lit("any"), F.lit("responded")))
                  .otherwise(F.array(F.lit("any")))).alias("kind"))
    campaigns = wh.core("campaign").select("id", "parent_id")
    sets = cut_lineage(member_sets(members, "campaign_id", "person_id", "kind"))
    own = set_sizes(sets, "campaign_id", "kind", {"people": "any"})
    below = set_sizes(subtree_sets(sets, "campaign_id", "kind", campaigns, "parent_id"), "campaign_id", "kind",
                      {"subtree_people": "any", "subtree_responders": "responded"})
    return (campaigns.select(F.col("id").alias("campaign_id")).join(own, "campaign_id", "left")
            .join(below, "campaign_id", "left").fillna(0, ["people", "subtree_people", "subtree_responders"]))


# --- Deals

def win_loss_of(wh, by: str = "hg_account_segment_c", out: str = "segment") -> DataFrame:
    """Won and lost deals, win rate and open amount by an account attribute."""
    accounts = wh.core("account").select(F.col("id").alias("account_id"), F.col(by).alias(out))
    deals = wh.core("opportunity").select("account_id", "is_closed", "is_won", "amount")
    closed = F.col("is_closed") == F.lit(True)
    won = closed & (F.col("is_won") == F.lit(True))
    lost = closed & ~F.coalesce(F.col("is_won"), F.lit(False))
    agg = (deals.join(accounts, "account_id", "left").groupBy(out)
           .agg(F.count(F.when(won, 1)).alias("won"), F.count(F.when(lost, 1)).alias("lost"),
                F.sum(F.when(F.col("is_closed") == F.lit(False), F.col("amount"))).cast(MONEY).alias("open_amount")))
    return agg.select(out, "won", "lost",
                      F.try_divide(F.col("won").cast("double"), (F.col("won") + F.col("lost")).cast("double"))
                      .alias("win_rate"), "open_amount")


def win_loss_by_owner_of(wh) -> DataFrame:
    """Won and lost deals, win rate and open amount per deal owner."""
    deals = wh.core("opportunity")
    closed = F.col("is_closed") == F.lit(True)
    won = closed & (F.col("is_won") == F.lit(True))
    lost = closed & ~F.coalesce(F.col("is_won"), F.lit(False))
    agg = (deals.groupBy("owner_id")
           .agg(F.count(F.when(won, 1)).alias("won"), F.count(F.when(lost, 1)).alias("lost"),
                F.sum(F.when(F.col("is_closed") == F.lit(False), F.col("amount"))).cast(MONEY).alias("open_amount")))
    return agg.select("owner_id", "won", "lost",
                      F.try_divide(F.col("won").cast("double"), (F.col("won") + F.col("lost")).cast("double"))
                      .alias("win_rate"), "open_amount")


def engagement_by_rep_of(wh) -> DataFrame:
    """Per rep: tasks, mail tasks, meetings, the share of mail tasks opened, and the last touch."""
    mail = F.col("type") == "Email"
    tasks = (wh.core("task").where(F.col("owner_id").isNotNull()).groupBy("owner_id")
             .agg(F.count(F.lit(1)).alias("tasks"), F.count(F.when(mail, 1)).alias("email_tasks"),
                  F.count(F.when(mail & (F.col("open_count_c") > 0), 1)).alias("opened"),
                  F.max("activity_date").alias("last_task")))
    meetings = (wh.core("event").where(F.col("owner_id").isNotNull()).groupBy("owner_id")
                .agg(F.count(F.lit(1)).alias("meetings"), F.max("activity_date").alias("last_meeting")))
    return (tasks.join(meetings, "owner_id", "full")
            .select("owner_id", F.coalesce("tasks", F.lit(0)).alias("tasks"),
                    F.coalesce("email_tasks", F.lit(0)).alias("email_tasks"),
                    F.coalesce("meetings", F.lit(0)).alias("meetings"),
                    F.try_divide(F.col("opened").cast("double"), F.col("email_tasks").cast("double"))
                    .alias("mail_open_rate"),
                    F.greatest("last_task", "last_meeting").alias("last_touch")))


def open_deal_health_of(wh, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per open stage: deal count, mean age, overdue deals and overdue amount at ``as_of``."""
    day = F.to_date(F.lit(as_of))
    overdue = F.col("close_date") < day
    return (wh.core("opportunity").where(F.col("is_closed") == F.lit(False))
            .groupBy("stage_name")
            .agg(F.count(F.lit(1)).alias("open_deals"),
                 F.avg(F.datediff(day, F.to_date("created_date"))).cast("double").alias("mean_age_days"),
                 F.count(F.when(overdue, 1)).alias("overdue_deals"),
                 F.sum(F.when(overdue, F.col("amount"))).cast(MONEY).alias("overdue_amount")))


def opportunity_metrics_of(wh, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Status label, age in days and expected revenue from amount and probability, per deal."""
    return wh.staged("opportunity", extended=True).select(
        F.col("id").alias("opportunity_id"),
        FN.opportunity_status().alias("status_label"),
        FN.opportunity_age(as_of=as_of).cast("int").alias("age_days"),
        FN.expected_revenue().alias("expected_revenue_calc"))


def normalize_opportunity_type_of(wh) -> DataFrame:
    """Each deal's type as stored and mapped to a standard type."""
    return wh.core("opportunity").select(F.col("id").alias("opportunity_id"), "type",
                                         FN.normalize_opportunity_type("type").alias("type_normalized"))


# --- Campaigns

def campaign_cost_per_response_of(wh) -> DataFrame:
    return wh.core("campaign").select(F.col("id").alias("campaign_id"), "actual_cost", "number_of_responses",
                                      FN.cost_per_response().alias("cost_per_response"))


def influence_amounts_of(wh) -> DataFrame:
    """Per influence row: the deal amount times the influence percent, rounded to cents."""
    deals = wh.core("opportunity").select(F.col("id").alias("opportunity_id"), "amount")
    return (wh.core("campaign_influence").select(F.col("id").alias("influence_id"), "opportunity_id", "influence")
            .join(deals, "opportunity_id", "left")
            .select("influence_id", "opportunity_id", "influence", "amount",
                    FN.influence_amount("amount", "influence").alias("influence_amount")))


def campaign_attribution_of(wh) -> DataFrame:
    """Position of each campaign touch on its deal and its first-, last-touch and even-split shares."""
    touches = (wh.core("campaign_influence").where(F.col("opportunity_id").isNotNull())
               .select(F.col("id").alias("influence_id"), "opportunity_id", "campaign_id", "created_date"))
    t = rank_in_group(touches, ["opportunity_id"], ["created_date", "influence_id"], "touch_number", "touches",
                      F.trunc("created_date", "month"))
    return t.select("influence_id", "opportunity_id", "campaign_id", "touch_number", "touches",
                    F.when(F.col("touch_number") == 1, 1.0).otherwise(0.0).alias("first_touch_share"),
                    F.when(F.col("touch_number") == F.col("touches"), 1.0).otherwise(0.0).alias("last_touch_share"),
                    (F.lit(1.0) / F.col("touches")).alias("even_share"))


def campaign_attributed_amounts_of(wh) -> DataFrame:
    """Per campaign: deals touched and deal amount credited under each attribution rule."""
    deals = wh.core("opportunity").select(F.col("id").alias("opportunity_id"),
                                          F.col("amount").cast("double").alias("amount"))
    t = campaign_attribution_of(wh).join(deals, "opportunity_id", "left")
    return (t.groupBy("campaign_id")
            .agg(F.count_distinct("opportunity_id").alias("touched_deals"),
                 F.sum(F.col("first_touch_share") * F.col("amount")).alias("first_touch_amount"),
                 F.sum(F.col("last_touch_share") * F.col("amount")).alias("last_touch_amount"),
                 F.sum(F.col("even_share") * F.col("amount")).alias("even_amount")))


def campaign_roi_of(wh) -> DataFrame:
    """Per campaign: won revenue share against actual cost, and the member response rate."""
    deals = wh.core("opportunity").select(F.col("id").alias("opportunity_id"), "is_won")
    won = (wh.core("campaign_influence").join(deals, "opportunity_id", "left")
           .where(F.col("is_won") == F.lit(True))
           .groupBy("campaign_id").agg(F.sum("revenue_share").alias("won")))
    members = (wh.core("campaign_member").groupBy("campaign_id")
               .agg(F.count(F.lit(1)).alias("members"),
                    F.count(F.when(F.col("status") == "Responded", 1)).alias("responded")))
    c = wh.core("campaign").select(F.col("id").alias("campaign_id"), "actual_cost")
    cost = F.col("actual_cost").cast("double")
    return (c.join(won, "campaign_id", "left").join(members, "campaign_id", "left")
            .select("campaign_id", "actual_cost",
                    F.coalesce("won", F.lit(0)).cast(MONEY).alias("won_revenue"),
                    F.when(cost != 0, (F.coalesce("won", F.lit(0)).cast("double") - cost) / cost).alias("roi"),
                    F.coalesce("members", F.lit(0)).alias("members"),
                    F.coalesce("responded", F.lit(0)).alias("responded"))
            .withColumn("response_rate", F.try_divide(F.col("responded").cast("double"),
                                                      F.col("members").cast("double"))))


# --- Accounts and people

def engagement_summary_of(wh) -> DataFrame:
    """Per account: tasks, mail tasks, meetings and the date of the last touch.

    Tasks and meetings are pre-aggregated per account before they are
    combined, so a very active account is summed map-side, not shipped whole.
    """
    tasks = (wh.core("task").where(F.col("account_id").isNotNull()).groupBy("account_id")
             .agg(F.count(F.lit(1)).alias("tasks"), F.count(F.when(F.col("type") == "Email", 1)).alias("email_tasks"),
                  F.max("activity_date").alias("last_task")))
    meetings = (wh.core("event").where(F.col("account_id").isNotNull()).groupBy("account_id")
                .agg(F.count(F.lit(1)).alias("meetings"), F.max("activity_date").alias("last_meeting")))
    return (tasks.join(meetings, "account_id", "full")
            .select("account_id", F.coalesce("tasks", F.lit(0)).alias("tasks"),
                    F.coalesce("email_tasks", F.lit(0)).alias("email_tasks"),
                    F.coalesce("meetings", F.lit(0)).alias("meetings"),
                    F.greatest("last_task", "last_meeting").alias("last_touch")))


def _survivors(df: DataFrame, id_col: str, key: Column, out_id: str) -> DataFrame:
    """Map each row to the survivor of its match-key group: latest last_synced_at, then smallest id.

    The survivor is a per-key minimum, found with partial aggregation, so a very
    large group is reduced map-side rather than gathered in one task.
    """
    rank = F.coalesce(-FN.ntz_micros("last_synced_at"), F.lit(2**62))
    keyed = df.select(F.col(id_col).alias(out_id), key.alias("match_key"), rank.alias("__rank"))
    winners = (keyed.where(F.col("match_key").isNotNull()).groupBy("match_key")
               .agg(F.min(F.struct("__rank", out_id)).getField(out_id).alias("__winner")))
    return (keyed.join(winners, "match_key", "left")
            .select(out_id, "match_key", F.coalesce("__winner", F.col(out_id)).alias("resolved_id")))


def resolve_contacts_of(wh) -> DataFrame:
    """Contacts sharing an e-mail address (ignoring case and surrounding spaces) map to one survivor."""
    return _survivors(wh.core("contact"), "id", FN.match_key_email("email"), "contact_id")


def resolve_accounts_of(wh) -> DataFrame:
    """Accounts whose names differ only in case or spacing map to one survivor."""
    return _survivors(wh.core("account"), "id", FN.match_key_name("name"), "account_id")


def cascade_test_exclusion_of(wh, patterns=("hogwarts",)) -> DataFrame:
    """Published deals, contacts, tasks and events that do not belong to a test account."""
    raw = wh.raw("account")
    is_test = None
    for p in patterns:
        cond = F.lower(F.col("name")).contains(p)
        is_test = cond if is_test is None else is_test | cond
    test_ids = raw.where(is_test).select(F.col("id").alias("account_id")).distinct()
    parts = []
    for obj, label in (("opportunity", "opportunity"), ("contact", "contact"), ("task", "task"), ("event", "event")):
        rows = wh.core(obj).select(F.lit(label).alias("object"), "id", "account_id")
        parts.append(rows.join(test_ids, "account_id", "left_anti").select("object", "id"))
    return union_all(parts)


def activity_attribution_of(wh) -> DataFrame:
    """Link each task and meeting to published deals: by its related record, otherwise through its contact's roles.

    One row per (activity, deal) pair.  Activities with a direct deal are linked
    to it only; the others are linked to every deal on which their contact has a
    role.
    """
    deals = wh.core("opportunity").select(F.col("id").alias("opportunity_id"))
    activities = union_all([wh.core(kind).select(F.lit(kind).alias("activity"), F.col("id").alias("activity_id"),
                                                 "who_id", F.col("what_id").alias("opportunity_id"))
                            for kind in ("task", "event")])
    pair = ["activity", "activity_id", "opportunity_id", "link"]
    direct = activities.join(deals, "opportunity_id", "left_semi").withColumn("link", F.lit("direct")).select(pair)
    roles = (wh.staged("opportunity_contact_role").join(deals, "opportunity_id", "left_semi")
             .where(F.col("contact_id").isNotNull())
             .select(F.col("contact_id").alias("who_id"), "opportunity_id").distinct())
    via_roles = (activities.drop("opportunity_id").join(direct, ["activity", "activity_id"], "left_anti")
                 .join(roles, "who_id").withColumn("link", F.lit("contact_role")).select(pair))
    return direct.unionByName(via_roles).distinct()


# --- Runs over a folder of raw replicas, with the published parameters.

def stage_intervals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stage_intervals_of(Warehouse(spark, raw_dir))


def stage_velocity(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stage_velocity_of(Warehouse(spark, raw_dir), AS_OF_TS)


def stage_conversion(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stage_conversion_of(Warehouse(spark, raw_dir))


def pipeline_snapshot(spark: SparkSession, raw_dir: str) -> DataFrame:
    return pipeline_snapshot_of(Warehouse(spark, raw_dir), AS_OF_TS)


def stage_as_of_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stage_as_of_activity_of(Warehouse(spark, raw_dir))


def fiscal_period_assignment(spark: SparkSession, raw_dir: str) -> DataFrame:
    return fiscal_period_assignment_of(Warehouse(spark, raw_dir), "Quarter")


def period_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return period_trend_of(Warehouse(spark, raw_dir), "Month")


def manager_hierarchy(spark: SparkSession, raw_dir: str) -> DataFrame:
    return manager_hierarchy_of(Warehouse(spark, raw_dir))


def manager_open_amount_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return manager_open_amount_rollup_of(Warehouse(spark, raw_dir))


def account_tree_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return account_tree_rollup_of(Warehouse(spark, raw_dir))


def campaign_tree_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return campaign_tree_rollup_of(Warehouse(spark, raw_dir))


def campaign_tree_reach(spark: SparkSession, raw_dir: str) -> DataFrame:
    return campaign_tree_reach_of(Warehouse(spark, raw_dir))


def win_loss(spark: SparkSession, raw_dir: str) -> DataFrame:
    return win_loss_of(Warehouse(spark, raw_dir))


def win_loss_by_industry(spark: SparkSession, raw_dir: str) -> DataFrame:
    return win_loss_of(Warehouse(spark, raw_dir), "industry", "industry")


def win_loss_by_owner(spark: SparkSession, raw_dir: str) -> DataFrame:
    return win_loss_by_owner_of(Warehouse(spark, raw_dir))


def engagement_by_rep(spark: SparkSession, raw_dir: str) -> DataFrame:
    return engagement_by_rep_of(Warehouse(spark, raw_dir))


def open_deal_health(spark: SparkSession, raw_dir: str) -> DataFrame:
    return open_deal_health_of(Warehouse(spark, raw_dir), DEFAULT_AS_OF)


def opportunity_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    return opportunity_metrics_of(Warehouse(spark, raw_dir), DEFAULT_AS_OF)


def normalize_opportunity_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return normalize_opportunity_type_of(Warehouse(spark, raw_dir))


def campaign_cost_per_response(spark: SparkSession, raw_dir: str) -> DataFrame:
    return campaign_cost_per_response_of(Warehouse(spark, raw_dir))


def influence_amounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return influence_amounts_of(Warehouse(spark, raw_dir))


def campaign_attribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return campaign_attribution_of(Warehouse(spark, raw_dir))


def campaign_attributed_amounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return campaign_attributed_amounts_of(Warehouse(spark, raw_dir))


def campaign_roi(spark: SparkSession, raw_dir: str) -> DataFrame:
    return campaign_roi_of(Warehouse(spark, raw_dir))


def engagement_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return engagement_summary_of(Warehouse(spark, raw_dir))


def resolve_contacts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return resolve_contacts_of(Warehouse(spark, raw_dir))


def resolve_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return resolve_accounts_of(Warehouse(spark, raw_dir))


def cascade_test_exclusion(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cascade_test_exclusion_of(Warehouse(spark, raw_dir))


# --- Reference SQL, written directly (correlated lookups, recursive chains, plain windows).

AS_OF_SQL = "TIMESTAMP '2025-01-01 00:00:00'"

_INTERVALS = """SELECT field_history_id, opportunity_id, new_value AS stage, change_date AS start_at,
       lead(change_date) OVER (PARTITION BY opportunity_id ORDER BY change_date, field_history_id) AS end_at
FROM stg_opportunity_field_history WHERE opportunity_id IS NOT NULL AND change_date IS NOT NULL"""

STAGE_INTERVALS_SQL = with_models(["stg_opportunity_field_history"], _INTERVALS)

STAGE_VELOCITY_SQL = with_models(["stg_opportunity_field_history"], f""",
iv AS ({_INTERVALS})
SELECT stage, count(*) AS visits, avg(d) AS mean_days, median(d) AS median_days
FROM (SELECT stage, (epoch_us(coalesce(end_at, {AS_OF_SQL})) - epoch_us(start_at)) / 86400e6 AS d
      FROM iv WHERE start_at <= {AS_OF_SQL}) x
GROUP BY stage
""")

STAGE_AS_OF_ACTIVITY_SQL = with_models(["fct_task", "fct_opportunity", "stg_opportunity_field_history"], """
SELECT t.id AS task_id, t.what_id AS opportunity_id, t.created_date AS activity_at,
       (SELECT h.new_value FROM stg_opportunity_field_history h
        WHERE h.opportunity_id = t.what_id AND h.change_date <= t.created_date
        ORDER BY h.change_date DESC, h.field_history_id DESC LIMIT 1) AS stage_at_activity
FROM fct_task t WHERE t.what_id IN (SELECT id FROM fct_opportunity)
""")

FISCAL_PERIOD_ASSIGNMENT_SQL = with_models(["fct_opportunity", "dim_forecasting_period"], """
SELECT o.id AS opportunity_id, o.close_date, p.id AS period_id, p.fully_qualified_label AS period_label
FROM fct_opportunity o
LEFT JOIN dim_forecasting_period p
  ON p.type = 'Quarter' AND o.close_date BETWEEN p.start_date AND p.end_date
WHERE o.close_date IS NOT NULL
""")

PERIOD_TREND_SQL = with_models(["fct_opportunity", "dim_forecasting_period"], """,
m AS (SELECT p.id AS period_id, p.start_date,
             coalesce((SELECT sum(o.amount) FROM fct_opportunity o
                       WHERE o.is_won AND o.close_date BETWEEN p.start_date AND p.end_date), 0) AS won
      FROM dim_forecasting_period p WHERE p.type = 'Month')
SELECT period_id, start_date, CAST(won AS DECIMAL(28,2)) AS won_amount,
       CAST(won - lag(won) OVER (ORDER BY start_date, period_id) AS DECIMAL(28,2)) AS change_from_previous
FROM m
""")


def _chain_sql(table: str, parent: str) -> str:
    return f""",
chain(ancestor_id, descendant_id, depth, path) AS (
  SELECT id, id, 0, [id] FROM {table}
  UNION ALL
  SELECT p.id, c.descendant_id, c.depth + 1, list_append(c.path, p.id)
  FROM chain c JOIN {table} cur ON cur.id = c.ancestor_id JOIN {table} p ON p.id = cur.{parent}
  WHERE NOT list_contains(c.path, p.id))"""


MANAGER_HIERARCHY_SQL = with_models(["dim_user"], _chain_sql("dim_user", "manager_id") + """
SELECT ancestor_id, descendant_id, CAST(depth AS INTEGER) AS depth FROM chain
""", recursive=True)

MANAGER_OPEN_AMOUNT_ROLLUP_SQL = with_models(["dim_user", "fct_opportunity"],
                                             _chain_sql("dim_user", "manager_id") + """
SELECT c.ancestor_id AS user_id, count(*) AS subtree_users, CAST(coalesce(sum(o.n), 0) AS BIGINT) AS open_deals,
       CAST(sum(o.amt) AS DECIMAL(28,2)) AS open_amount
FROM chain c
LEFT JOIN (SELECT owner_id, count(*) AS n, sum(amount) AS amt FROM fct_opportunity
           WHERE is_closed = false GROUP BY owner_id) o ON o.owner_id = c.descendant_id
GROUP BY c.ancestor_id
""", recursive=True)

ACCOUNT_TREE_ROLLUP_SQL = with_models(["dim_account"], _chain_sql("dim_account", "parent_id") + """
SELECT c.ancestor_id AS account_id, count(*) AS subtree_accounts,
       CAST(sum(a.current_arr_c) AS DECIMAL(28,2)) AS subtree_arr
FROM chain c JOIN dim_account a ON a.id = c.descendant_id
GROUP BY c.ancestor_id
""", recursive=True)

WIN_LOSS_SQL = with_models(["fct_opportunity", "dim_account"], """
SELECT segment, won, lost, CASE WHEN won + lost = 0 THEN NULL ELSE CAST(won AS DOUBLE) / (won + lost) END AS win_rate,
       open_amount
FROM (SELECT a.hg_account_segment_c AS segment,
             count(CASE WHEN o.is_closed AND o.is_won THEN 1 END) AS won,
             count(CASE WHEN o.is_closed AND NOT coalesce(o.is_won, false) THEN 1 END) AS lost,
             CAST(sum(CASE WHEN o.is_closed = false THEN o.amount END) AS DECIMAL(28,2)) AS open_amount
      FROM fct_opportunity o LEFT JOIN dim_account a ON a.id = o.account_id
      GROUP BY a.hg_account_segment_c) x
""")

OPEN_DEAL_HEALTH_SQL = with_models(["fct_opportunity"], """
SELECT stage_name, count(*) AS open_deals,
       CAST(avg(date_diff('day', CAST(created_date AS DATE), DATE '2025-01-01')) AS DOUBLE) AS mean_age_days,
       count(CASE WHEN close_date < DATE '2025-01-01' THEN 1 END) AS overdue_deals,
       CAST(sum(CASE WHEN close_date < DATE '2025-01-01' THEN amount END) AS DECIMAL(28,2)) AS overdue_amount
FROM fct_opportunity WHERE is_closed = false GROUP BY stage_name
""")

OPPORTUNITY_METRICS_SQL = with_models(["stg_opportunity_extended"], """
SELECT id AS opportunity_id,
       CASE WHEN is_won THEN 'Won' WHEN is_closed THEN 'Lost' ELSE 'Open' END AS status_label,
       CAST(CASE WHEN is_closed THEN date_diff('day', CAST(created_date AS DATE), close_date)
                 ELSE date_diff('day', CAST(created_date AS DATE), DATE '2025-01-01') END AS INTEGER) AS age_days,
       CAST(round(amount * probability * 0.01, 2) AS DECIMAL(18,2)) AS expected_revenue_calc
FROM stg_opportunity_extended
""")

NORMALIZE_OPPORTUNITY_TYPE_SQL = with_models(["fct_opportunity"], r"""
SELECT id AS opportunity_id, type,
       CASE lower(regexp_replace(type, '^\s+|\s+$', '', 'g'))
            WHEN 'new business' THEN 'New Business' WHEN 'renewal' THEN 'Renewal'
            WHEN 'expansion' THEN 'Expansion' WHEN 'upsell' THEN 'Expansion' WHEN 'poc' THEN 'POC' END
       AS type_normalized
FROM fct_opportunity
""")

CAMPAIGN_COST_PER_RESPONSE_SQL = with_models(["dim_campaign"], """
SELECT id AS campaign_id, actual_cost, number_of_responses,
       CASE WHEN number_of_responses = 0 THEN NULL
            ELSE CAST(actual_cost AS DOUBLE) / number_of_responses END AS cost_per_response
FROM dim_campaign
""")

INFLUENCE_AMOUNTS_SQL = with_models(["fct_campaign_influence", "fct_opportunity"], """
SELECT i.id AS influence_id, i.opportunity_id, i.influence, o.amount,
       CAST(round(o.amount * i.influence * 0.01, 2) AS DECIMAL(18,2)) AS influence_amount
FROM fct_campaign_influence i LEFT JOIN fct_opportunity o ON o.id = i.opportunity_id
""")

_ATTRIBUTION = """SELECT influence_id, opportunity_id, campaign_id, touch_number, touches,
       CASE WHEN touch_number = 1 THEN 1.0 ELSE 0.0 END AS first_touch_share,
       CASE WHEN touch_number = touches THEN 1.0 ELSE 0.0 END AS last_touch_share,
       1.0 / touches AS even_share
FROM (SELECT id AS influence_id, opportunity_id, campaign_id,
             CAST(row_number() OVER (PARTITION BY opportunity_id ORDER BY created_date NULLS LAST, id NULLS LAST)
                  AS INTEGER) AS touch_number,
             CAST(count(*) OVER (PARTITION BY opportunity_id) AS INTEGER) AS touches
      FROM fct_campaign_influence WHERE opportunity_id IS NOT NULL) x"""

CAMPAIGN_ATTRIBUTION_SQL = with_models(["fct_campaign_influence"], _ATTRIBUTION)

CAMPAIGN_ATTRIBUTED_AMOUNTS_SQL = with_models(["fct_campaign_influence", "fct_opportunity"], f""",
t AS ({_ATTRIBUTION})
SELECT t.campaign_id, count(DISTINCT t.opportunity_id) AS touched_deals,
       sum(t.first_touch_share * CAST(o.amount AS DOUBLE)) AS first_touch_amount,
       sum(t.last_touch_share * CAST(o.amount AS DOUBLE)) AS last_touch_amount,
       sum(t.even_share * CAST(o.amount AS DOUBLE)) AS even_amount
FROM t LEFT JOIN fct_opportunity o ON o.id = t.opportunity_id
GROUP BY t.campaign_id
""")

CAMPAIGN_ROI_SQL = with_models(["dim_campaign", "fct_campaign_influence", "fct_opportunity",
                                "fct_campaign_member"], """
SELECT c.id AS campaign_id, c.actual_cost, CAST(coalesce(w.won, 0) AS DECIMAL(28,2)) AS won_revenue,
       CASE WHEN c.actual_cost IS NULL OR c.actual_cost = 0 THEN NULL
            ELSE (CAST(coalesce(w.won, 0) AS DOUBLE) - CAST(c.actual_cost AS DOUBLE)) / CAST(c.actual_cost AS DOUBLE)
       END AS roi,
       coalesce(m.members, 0) AS members, coalesce(m.responded, 0) AS responded,
       CASE WHEN coalesce(m.members, 0) = 0 THEN NULL ELSE CAST(m.responded AS DOUBLE) / m.members END
       AS response_rate
FROM dim_campaign c
LEFT JOIN (SELECT i.campaign_id, sum(i.revenue_share) AS won
           FROM fct_campaign_influence i JOIN fct_opportunity o ON o.id = i.opportunity_id
           WHERE o.is_won GROUP BY i.campaign_id) w ON w.campaign_id = c.id
LEFT JOIN (SELECT campaign_id, count(*) AS members, count(CASE WHEN status = 'Responded' THEN 1 END) AS responded
           FROM fct_campaign_member GROUP BY campaign_id) m ON m.campaign_id = c.id
""")

ENGAGEMENT_SUMMARY_SQL = with_models(["fct_task", "fct_event"], """
SELECT account_id, count(CASE WHEN k = 't' THEN 1 END) AS tasks,
       count(CASE WHEN k = 't' AND type = 'Email' THEN 1 END) AS email_tasks,
       count(CASE WHEN k = 'e' THEN 1 END) AS meetings, max(activity_date) AS last_touch
FROM (SELECT 't' AS k, account_id, type, activity_date FROM fct_task
      UNION ALL SELECT 'e', account_id, type, activity_date FROM fct_event) x
WHERE account_id IS NOT NULL GROUP BY account_id
""")

RESOLVE_CONTACTS_SQL = with_models(["dim_contact"], r""",
k AS (SELECT id, last_synced_at,
             CASE WHEN length(lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))) > 0
                  THEN lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) END AS match_key
      FROM dim_contact)
SELECT id AS contact_id, match_key,
       CASE WHEN match_key IS NULL THEN id
            ELSE first_value(id) OVER (PARTITION BY match_key ORDER BY last_synced_at DESC NULLS LAST, id) END
       AS resolved_id
FROM k
""")

RESOLVE_ACCOUNTS_SQL = with_models(["dim_account"], r""",
k AS (SELECT id, last_synced_at,
             regexp_replace(lower(regexp_replace(name, '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g') AS nk
      FROM dim_account),
k2 AS (SELECT id, last_synced_at, CASE WHEN length(nk) > 0 THEN nk END AS match_key FROM k)
SELECT id AS account_id, match_key,
       CASE WHEN match_key IS NULL THEN id
            ELSE first_value(id) OVER (PARTITION BY match_key ORDER BY last_synced_at DESC NULLS LAST, id) END
       AS resolved_id
FROM k2
""")

CASCADE_TEST_EXCLUSION_SQL = with_models(["fct_opportunity", "dim_contact", "fct_task", "fct_event"], """,
t AS (SELECT DISTINCT id FROM crm_account WHERE lower(name) LIKE '%hogwarts%')
SELECT 'opportunity' AS object, id FROM fct_opportunity WHERE account_id IS NULL OR account_id NOT IN (SELECT id FROM t)
UNION ALL
SELECT 'contact', id FROM dim_contact WHERE account_id IS NULL OR account_id NOT IN (SELECT id FROM t)
UNION ALL
SELECT 'task', id FROM fct_task WHERE account_id IS NULL OR account_id NOT IN (SELECT id FROM t)
UNION ALL
SELECT 'event', id FROM fct_event WHERE account_id IS NULL OR account_id NOT IN (SELECT id FROM t)
""")

CAMPAIGN_TREE_ROLLUP_SQL = with_models(["dim_campaign", "fct_campaign_member"],
                                       _chain_sql("dim_campaign", "parent_id") + """
SELECT c.ancestor_id AS campaign_id, count(*) AS subtree_campaigns,
       CAST(sum(k.actual_cost) AS DECIMAL(28,2)) AS subtree_actual_cost,
       CAST(coalesce(sum(m.n), 0) AS BIGINT) AS subtree_members,
       CAST(coalesce(sum(m.r), 0) AS BIGINT) AS subtree_responded
FROM chain c
JOIN dim_campaign k ON k.id = c.descendant_id
LEFT JOIN (SELECT campaign_id, count(*) AS n, count(CASE WHEN status = 'Responded' THEN 1 END) AS r
           FROM fct_campaign_member GROUP BY campaign_id) m ON m.campaign_id = c.descendant_id
GROUP BY c.ancestor_id
""", recursive=True)

CAMPAIGN_TREE_REACH_SQL = with_models(["dim_campaign", "fct_campaign_member"],
                                      _chain_sql("dim_campaign", "parent_id") + """
SELECT c.ancestor_id AS campaign_id,
       count(DISTINCT coalesce(m.contact_id, m.lead_id)) FILTER (WHERE c.descendant_id = c.ancestor_id) AS people,
       count(DISTINCT coalesce(m.contact_id, m.lead_id)) AS subtree_people,
       count(DISTINCT coalesce(m.contact_id, m.lead_id)) FILTER (WHERE m.status = 'Responded') AS subtree_responders
FROM chain c LEFT JOIN fct_campaign_member m ON m.campaign_id = c.descendant_id GROUP BY c.ancestor_id
""", recursive=True)

WIN_LOSS_BY_INDUSTRY_SQL = with_models(["fct_opportunity", "dim_account"], """
SELECT industry, won, lost, CASE WHEN won + lost = 0 THEN NULL ELSE CAST(won AS DOUBLE) / (won + lost) END AS win_rate,
       open_amount
FROM (SELECT a.industry,
             count(CASE WHEN o.is_closed AND o.is_won THEN 1 END) AS won,
             count(CASE WHEN o.is_closed AND NOT coalesce(o.is_won, false) THEN 1 END) AS lost,
             CAST(sum(CASE WHEN o.is_closed = false THEN o.amount END) AS DECIMAL(28,2)) AS open_amount
      FROM fct_opportunity o LEFT JOIN dim_account a ON a.id = o.account_id
      GROUP BY a.industry) x
""")

WIN_LOSS_BY_OWNER_SQL = with_models(["fct_opportunity"], """
SELECT owner_id, won, lost, CASE WHEN won + lost = 0 THEN NULL ELSE CAST(won AS DOUBLE) / (won + lost) END AS win_rate,
       open_amount
FROM (SELECT owner_id,
             count(CASE WHEN is_closed AND is_won THEN 1 END) AS won,
             count(CASE WHEN is_closed AND NOT coalesce(is_won, false) THEN 1 END) AS lost,
             CAST(sum(CASE WHEN is_closed = false THEN amount END) AS DECIMAL(28,2)) AS open_amount
      FROM fct_opportunity GROUP BY owner_id) x
""")

ENGAGEMENT_BY_REP_SQL = with_models(["fct_task", "fct_event"], """
SELECT owner_id, count(CASE WHEN k = 't' THEN 1 END) AS tasks,
       count(CASE WHEN k = 't' AND type = 'Email' THEN 1 END) AS email_tasks,
       count(CASE WHEN k = 'e' THEN 1 END) AS meetings,
       CASE WHEN count(CASE WHEN k = 't' AND type = 'Email' THEN 1 END) = 0 THEN NULL
            ELSE CAST(count(CASE WHEN k = 't' AND type = 'Email' AND opened > 0 THEN 1 END) AS DOUBLE)
                 / count(CASE WHEN k = 't' AND type = 'Email' THEN 1 END) END AS mail_open_rate,
       max(activity_date) AS last_touch
FROM (SELECT 't' AS k, owner_id, type, open_count_c AS opened, activity_date FROM fct_task
      UNION ALL SELECT 'e', owner_id, type, NULL, activity_date FROM fct_event) x
WHERE owner_id IS NOT NULL GROUP BY owner_id
""")

PIPELINE_SNAPSHOT_SQL = with_models(["stg_opportunity_field_history", "dim_forecasting_period", "fct_opportunity"],
                                    f""",
iv AS ({_INTERVALS}),
months AS (SELECT id AS period_id, end_date, CAST(end_date + INTERVAL 1 DAY AS TIMESTAMP) AS at
           FROM dim_forecasting_period WHERE type = 'Month')
SELECT m.period_id, m.end_date AS month_end, iv.stage, count(*) AS open_deals,
       CAST(sum(o.amount) AS DECIMAL(28,2)) AS open_amount
FROM iv JOIN months m
  ON iv.start_at <= m.at AND m.at < coalesce(iv.end_at, {AS_OF_SQL})
LEFT JOIN fct_opportunity o ON o.id = iv.opportunity_id
WHERE iv.start_at <= {AS_OF_SQL} AND iv.stage NOT IN ('Closed Won', 'Closed Lost')
GROUP BY m.period_id, m.end_date, iv.stage
""")

STAGE_CONVERSION_SQL = with_models(["stg_opportunity_field_history"], """,
steps(step, stage) AS (VALUES (1, 'Prospecting'), (2, 'Discovery'), (3, 'Demo'), (4, 'Proposal'),
                              (5, 'Negotiation'), (6, 'Closed Won')),
changes AS (SELECT h.opportunity_id, s.step, (h.change_date, h.field_history_id) AS moment
            FROM stg_opportunity_field_history h JOIN steps s ON s.stage = h.new_value
            WHERE h.opportunity_id IS NOT NULL AND h.change_date IS NOT NULL),
entered AS (SELECT opportunity_id, step, min(moment) AS moment FROM changes GROUP BY opportunity_id, step),
moved AS (SELECT e.*, EXISTS (SELECT 1 FROM changes c WHERE c.opportunity_id = e.opportunity_id
                              AND c.step > e.step AND c.moment > e.moment) AS advanced FROM entered e)
SELECT s.stage, s.step, count(e.opportunity_id) AS entered, count(CASE WHEN e.advanced THEN 1 END) AS advanced,
       CASE WHEN count(e.opportunity_id) = 0 THEN NULL
            ELSE CAST(count(CASE WHEN e.advanced THEN 1 END) AS DOUBLE) / count(e.opportunity_id) END AS conversion_rate
FROM steps s LEFT JOIN moved e ON e.step = s.step
GROUP BY s.stage, s.step
""")
