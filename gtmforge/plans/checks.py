"""Declared data checks and manual audits of the raw, staging and core layers.

The declared checks guard keys, required columns, relationships and accepted
values; ``check_suite`` runs all of them and grades each.  The audits explain
where rows go between layers: counts per layer, duplicate ids, NULL profiles,
profiles of newly carried fields, and what the staging filters remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gtmforge.functions.columns import EMAIL_DIRECTION_RULES, email_direction
from gtmforge.operators import quality as Q
from gtmforge.operators.aggregates import preview
from gtmforge.operators.cleaning import matches
from gtmforge.operators.setops import build_in_parallel, union_all
from gtmforge.plans.build import ACCEPTED_STAGED, REQUIRED_STAGED
from gtmforge.plans.model import Warehouse
from gtmforge.plans.tables import with_models
from gtmforge.sources import contracts as C
from gtmforge.sources.warehouse import database, table_measures

# Directions a mail task may be labelled with.
ACCEPTED_EMAIL_DIRECTIONS = ("Inbound", "Outbound", "Unknown", None)
MAX_LOST_OPPORTUNITIES = 150


# --- Declared checks, one function each

def opportunity_type_outside_list(wh) -> DataFrame:
    column, values = ACCEPTED_STAGED["opportunity"]
    return (Q.accepted_values(wh.staged("opportunity"), column, values)
            .select(F.col("type").alias("type_value"), "n_rows"))


def opportunity_row_loss(wh, max_lost: int = MAX_LOST_OPPORTUNITIES) -> DataFrame:
    return Q.row_loss(wh.raw("opportunity"), wh.staged("opportunity"), max_lost)


def opportunity_missing_account(wh) -> DataFrame:
    return Q.relationships(wh.staged("opportunity"), "account_id", wh.raw("account")).select("id", "account_id")


def opportunity_missing_in_raw(wh) -> DataFrame:
    live = ~F.coalesce(F.col(C.HARD_DELETE), F.lit(False))
    return Q.relationships(wh.staged("opportunity"), "id", wh.raw("opportunity"), where=live).select("id")


def declared_checks(wh, objects=C.CARRIED_OBJECTS, mail_rules=EMAIL_DIRECTION_RULES) -> list[Q.Check]:
    """The declared checks of the raw and staged tables of ``objects``, and of the rules that label mail tasks."""
    checks: list[Q.Check] = []
    # Required columns of raw tables beyond the key, per object.
    raw_required = {
        "opportunity_field_history": ("opportunity_id", "created_date"),
        "campaign_member": ("campaign_id",),
        "campaign_influence": ("campaign_id", "opportunity_id"),
        "opportunity_contact_role": ("opportunity_id", "contact_id"),
        "forecasting_quota": ("period_id",),
        "pricebook_entry": ("pricebook_2_id", "product_2_id"),
        "opportunity_line_item": ("opportunity_id", "pricebook_entry_id"),
    }
    for obj in objects:
        raw = C.contract(obj).raw_name
        checks.append(Q.KeyChecks(raw, lambda o=obj: wh.raw(o), "id", raw_required.get(obj, ())))
    if "opportunity" in objects:
        t = "stg_opportunity"
        checks += [
            Q.Check("row_loss_stg_opportunity", t, "expression", lambda: opportunity_row_loss(wh),
                    failure_count=lambda rows: F.sum(F.when(F.col("status") == "error", 1).otherwise(0))),
            Q.KeyChecks(t, lambda: wh.staged("opportunity"), "id", REQUIRED_STAGED["opportunity"]),
            Q.Check("relationships_stg_opportunity_id", t, "relationships", lambda: opportunity_missing_in_raw(wh)),
            Q.Check("relationships_stg_opportunity_account_id", t, "relationships",
                    lambda: opportunity_missing_account(wh)),
            Q.Check("accepted_values_stg_opportunity_type", t, "accepted_values",
                    lambda: opportunity_type_outside_list(wh), severity="warn"),
        ]
    if "task" in objects:
        t = "stg_task"
        checks += [
            Q.KeyChecks(t, lambda: wh.staged("task"), "id"),
            Q.Check("accepted_values_stg_task_email_direction", t, "accepted_values",
                    lambda: Q.accepted_values(wh.staged("task").withColumn("email_direction", email_direction(mail_rules)),
                                              "email_direction", ACCEPTED_EMAIL_DIRECTIONS)),
        ]
    checks += _product_and_ad_checks(wh, objects)
    if "campaign_member" in objects:
        checks.append(Q.Check("exactly_one_stg_campaign_member_lead_or_contact", "stg_campaign_member",
                              "expression", lambda: Q.exactly_one(wh.staged("campaign_member"), "lead_id",
                                                                  "contact_id"), severity="warn"))
    return checks


def _rel(name, table, child, col, parent, field="id"):
    return Q.Check(name, table, "relationships", lambda: Q.relationships(child(), col, parent(), field))


def _product_and_ad_checks(wh, objects) -> list:
    """Declared checks of contact roles, price books, deal and quote lines and advertising tables."""
    checks: list = []
    has = set(objects).__contains__
    if has("opportunity_contact_role"):
        t = "stg_opportunity_contact_role"
        checks += [
            Q.KeyChecks(t, lambda: wh.staged("opportunity_contact_role"), "opportunity_contact_role_id",
                        REQUIRED_STAGED["opportunity_contact_role"]),
            _rel(f"relationships_{t}_opportunity_id", t, lambda: wh.staged("opportunity_contact_role"),
                 "opportunity_id", lambda: wh.raw("opportunity")),
            _rel(f"relationships_{t}_contact_id", t, lambda: wh.staged("opportunity_contact_role"), "contact_id",
                 lambda: wh.raw("contact")),
        ]
    if has("pricebook_2"):
        checks += [Q.KeyChecks("stg_pricebook_2", lambda: wh.staged("pricebook_2"), "id",
                               REQUIRED_STAGED["pricebook_2"]),
                   Q.KeyChecks("dim_pricebook", lambda: wh.core("pricebook_2"), "id")]
    if has("pricebook_entry"):
        t = "stg_pricebook_entry"
        checks += [
            Q.KeyChecks(t, lambda: wh.staged("pricebook_entry"), "id", REQUIRED_STAGED["pricebook_entry"]),
            _rel(f"relationships_{t}_pricebook_2_id", t, lambda: wh.staged("pricebook_entry"), "pricebook_2_id",
                 lambda: wh.raw("pricebook_2")),
            Q.KeyChecks("dim_pricebook_entry", lambda: wh.core("pricebook_entry"), "id",
                        ("pricebook_2_id", "product_2_id")),
            _rel("relationships_dim_pricebook_entry_pricebook_2_id", "dim_pricebook_entry",
                 lambda: wh.core("pricebook_entry"), "pricebook_2_id", lambda: wh.core("pricebook_2")),
        ]
    if has("opportunity_line_item"):
        t = "stg_opportunity_line_item"
        checks += [
            Q.KeyChecks(t, lambda: wh.staged("opportunity_line_item"), "id",
                        REQUIRED_STAGED["opportunity_line_item"]),
            _rel(f"relationships_{t}_opportunity_id", t, lambda: wh.staged("opportunity_line_item"),
                 "opportunity_id", lambda: wh.raw("opportunity")),
            _rel(f"relationships_{t}_pricebook_entry_id", t, lambda: wh.staged("opportunity_line_item"),
                 "pricebook_entry_id", lambda: wh.raw("pricebook_entry")),
            Q.KeyChecks("fct_opportunity_line_item", lambda: wh.core("opportunity_line_item"), "id",
                        ("opportunity_id", "pricebook_entry_id")),
            _rel("relationships_fct_opportunity_line_item_opportunity_id", "fct_opportunity_line_item",
                 lambda: wh.core("opportunity_line_item"), "opportunity_id", lambda: wh.core("opportunity")),
            _rel("relationships_fct_opportunity_line_item_pricebook_entry_id", "fct_opportunity_line_item",
                 lambda: wh.core("opportunity_line_item"), "pricebook_entry_id", lambda: wh.core("pricebook_entry")),
        ]
    if has("quote_line_item"):
        t = "stg_quote_line_item"
        checks += [
            Q.KeyChecks(t, lambda: wh.staged("quote_line_item"), "id"),
            _rel(f"relationships_{t}_pricebook_entry_id", t, lambda: wh.staged("quote_line_item"),
                 "pricebook_entry_id", lambda: wh.raw("pricebook_entry")),
            Q.KeyChecks("fct_quote_line_item", lambda: wh.core("quote_line_item"), "id"),
            _rel("relationships_fct_quote_line_item_pricebook_entry_id", "fct_quote_line_item",
                 lambda: wh.core("quote_line_item"), "pricebook_entry_id", lambda: wh.core("pricebook_entry")),
            _rel("relationships_fct_quote_line_item_opportunity_line_item_id", "fct_quote_line_item",
                 lambda: wh.core("quote_line_item"), "opportunity_line_item_id",
                 lambda: wh.core("opportunity_line_item")),
        ]
    for obj in ("adroll_user_summary_c", "adroll_account_summary_c", "adroll_ad_roll_tracking_data_c",
                "adroll_roll_works_tracking_data_aggregation_c", "adroll_ad_roll_account_field_mapping_c"):
        if has(obj):
            c = C.contract(obj)
            checks += [Q.KeyChecks(c.staging_name, lambda o=obj: wh.staged(o), "id"),
                       Q.KeyChecks(c.core_name, lambda o=obj: wh.core(o), "id")]
    return checks


def stored_build_checks(spark: SparkSession, objects=C.CARRIED_OBJECTS, prefix: str = "") -> DataFrame:
    """The not-null and accepted-value checks of stored staging tables, graded without reading any table.

    The failures were counted while each table was written.  Accepted values
    are of severity 'warn', as in the declared checks.
    """
    rows = []
    for obj in objects:
        table = C.contract(obj).staging_name
        for measure, failures in table_measures(spark, f"{database('staging', prefix)}.{table}").items():
            kind, _, column = measure.partition(".")
            if column:
                rows.append((f"{kind}_{table}_{column}", table, kind,
                             "warn" if kind == "accepted_values" else "error", failures))
    return Q.graded(spark.createDataFrame(
        rows, "check_name string, table_name string, kind string, severity string, failures bigint"))


# --- Audits

def layer_counts(wh, objects=C.CARRIED_OBJECTS) -> DataFrame:
    """Row counts per object in raw (soft deletes removed), staging and core, each counted in its own table."""
    def counts(obj):
        c = C.contract(obj)
        raw = wh.raw(obj)
        if C.SOFT_DELETE in raw.columns:
            raw = raw.where(~F.coalesce(F.col(C.SOFT_DELETE), F.lit(False)))
        layers = {"raw": raw, "staging": wh.staged(obj)} | ({"core": wh.core(obj)} if c.core_name else {})
        return [df.agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(c.raw_name).alias("object"), F.lit(layer).alias("layer"), "row_count")
                for layer, df in layers.items()]
    return union_all([f for frames in build_in_parallel(counts, objects) for f in frames])


def null_profile(df: DataFrame, cols) -> DataFrame:
    """Total rows and non-NULL counts of chosen columns, in one pass."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"), *[F.count(c).alias(f"non_null_{c}") for c in cols])


def field_profile(df: DataFrame, col: str, n: int = 20) -> DataFrame:
    """Per distinct value of a field: row count, non-NULL count, min and max; first ``n`` groups by value."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias("row_count"), F.count(col).alias("non_null_count"),
                                F.min(col).alias("min_value"), F.max(col).alias("max_value"))
            .orderBy(F.col(col).asc_nulls_first()).limit(n))


def compare_field(raw: DataFrame, core: DataFrame, col: str) -> DataFrame:
    """Non-NULL count and mean of a field in the unfiltered raw table and in the published table."""
    def stats(df, layer):
        return df.agg(F.count(col).alias("non_null_count"), F.avg(col).cast("double").alias("avg_value")).select(
            F.lit(layer).alias("layer"), "non_null_count", "avg_value")
    return stats(raw, "raw").unionByName(stats(core, "core"))


def filter_loss(raw: DataFrame, name_col: str, pattern: str = "hogwarts") -> DataFrame:
    """Total raw rows, soft-deleted rows and test-named rows (the last two may overlap)."""
    return raw.agg(F.count(F.lit(1)).alias("total_rows"),
                   F.count(F.when(F.col(C.SOFT_DELETE) == F.lit(True), 1)).alias("deleted_rows"),
                   F.count(F.when(matches(name_col, pattern), 1)).alias("test_rows"))


def latest_sample(df: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recently built rows; ties on the build time are broken by id."""
    return df.orderBy(F.col(C.BUILT_AT).desc(), F.col("id").asc()).limit(n)


def preview_table(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows of a table, in key order so repeated previews agree."""
    return preview(df, n, ("id",))


# --- Runs over a folder of raw replicas

def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw campaign members without a campaign (every replayed row counts)."""
    return Q.not_null(Warehouse(spark, raw_dir).raw("campaign_member"), "campaign_id").select("id", C.SYNCED)


def check_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw deal ids that occur in more than one row, with their counts."""
    return Q.unique(Warehouse(spark, raw_dir).raw("opportunity"), "id")


def check_relationships(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged deals whose account matches no raw account record."""
    return opportunity_missing_account(Warehouse(spark, raw_dir))


def check_scoped_relationship(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged deals that are not hard-deleted and are missing from the raw deal replica."""
    return opportunity_missing_in_raw(Warehouse(spark, raw_dir))


def check_accepted_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged deal types outside the standard list, with counts (warn level)."""
    return opportunity_type_outside_list(Warehouse(spark, raw_dir))


def check_row_loss(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whether staging lost more than 150 deal rows relative to the raw replica."""
    return opportunity_row_loss(Warehouse(spark, raw_dir))


def check_exclusive(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged campaign members that are not exactly one of a lead or a contact."""
    return Q.exactly_one(Warehouse(spark, raw_dir).staged("campaign_member"), "lead_id", "contact_id").select(
        "id", "lead_id", "contact_id")


def check_suite(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every declared check on the carried raw and staged tables, graded pass, warn or error."""
    return Q.run_checks(declared_checks(Warehouse(spark, raw_dir)))


# Kinds of checks on single columns; the others concern whole rows, values or tables.
COLUMN_KINDS = ("unique", "not_null", "relationships")


def column_checks(wh, kinds=COLUMN_KINDS, objects=C.CARRIED_OBJECTS) -> DataFrame:
    """Run only the declared checks of the given kinds; failures and grade per table, column and kind."""
    unknown = set(kinds) - set(COLUMN_KINDS)
    if unknown:
        raise ValueError(f"unknown kind of check: {', '.join(sorted(unknown))}")
    return Q.run_checks(declared_checks(wh, objects), kinds=kinds).select(
        "table_name", F.expr("substr(check_name, length(concat_ws('_', kind, table_name, '')) + 1)").alias("column_name"),
        "kind", "failures", F.col("status").alias("grade"))


def checks_by_kind(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The uniqueness, not-null and relationship checks of the carried raw and staged tables."""
    return column_checks(Warehouse(spark, raw_dir))


def audit_layer_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return layer_counts(Warehouse(spark, raw_dir))


def audit_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw task ids that occur more than once, the NULL id being one group."""
    return Q.duplicates(Warehouse(spark, raw_dir).raw("task"), "id")


def audit_nulls(spark: SparkSession, raw_dir: str) -> DataFrame:
    return null_profile(Warehouse(spark, raw_dir).core("contact"), ["id", "email", "account_id", "owner_id", "name"])


def audit_field_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return field_profile(Warehouse(spark, raw_dir).staged("opportunity", extended=True), "expected_revenue", 20)


def audit_field_compare(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    return compare_field(wh.raw("opportunity", extended=True), wh.staged("opportunity", extended=True),
                         "expected_revenue")


def audit_filter_loss(spark: SparkSession, raw_dir: str) -> DataFrame:
    return filter_loss(Warehouse(spark, raw_dir).raw("opportunity"), "name")


def audit_latest_sample(spark: SparkSession, raw_dir: str) -> DataFrame:
    return latest_sample(Warehouse(spark, raw_dir).core("opportunity")).select("id", "name", C.BUILT_AT)


# --- Reference SQL

CHECK_NOT_NULL_SQL = "SELECT id, _fivetran_synced FROM crm_campaign_member WHERE campaign_id IS NULL"

CHECK_UNIQUE_SQL = """
SELECT id, count(*) AS n_records FROM crm_opportunity WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

CHECK_RELATIONSHIPS_SQL = with_models(["stg_opportunity"], """
SELECT id, account_id FROM stg_opportunity
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM crm_account WHERE id IS NOT NULL)
""")

CHECK_SCOPED_RELATIONSHIP_SQL = with_models(["stg_opportunity"], """
SELECT id FROM stg_opportunity
WHERE coalesce(_fivetran_deleted, false) = false
  AND id NOT IN (SELECT id FROM crm_opportunity WHERE id IS NOT NULL)
""")

CHECK_ACCEPTED_VALUES_SQL = with_models(["stg_opportunity"], """
SELECT type AS type_value, count(*) AS n_rows FROM stg_opportunity
WHERE type IS NOT NULL AND type NOT IN ('New Business', 'Renewal', 'Expansion', 'POC')
GROUP BY type
""")

CHECK_ROW_LOSS_SQL = with_models(["stg_opportunity"], """
SELECT r.n AS raw_rows, s.n AS staged_rows, r.n - s.n AS lost_rows,
       CASE WHEN s.n >= r.n - 150 THEN 'pass' ELSE 'error' END AS status
FROM (SELECT count(*) AS n FROM crm_opportunity) r, (SELECT count(*) AS n FROM stg_opportunity) s
""")

CHECK_EXCLUSIVE_SQL = with_models(["stg_campaign_member"], """
SELECT id, lead_id, contact_id FROM stg_campaign_member WHERE (lead_id IS NULL) = (contact_id IS NULL)
""")

AUDIT_DUPLICATES_SQL = "SELECT id, count(*) AS duplicate_count FROM crm_task GROUP BY id HAVING count(*) > 1"

AUDIT_NULLS_SQL = with_models(["dim_contact"], """
SELECT count(*) AS total_rows, count(id) AS non_null_id, count(email) AS non_null_email,
       count(account_id) AS non_null_account_id, count(owner_id) AS non_null_owner_id,
       count(name) AS non_null_name
FROM dim_contact
""")

AUDIT_FIELD_PROFILE_SQL = with_models(["stg_opportunity_extended"], """
SELECT expected_revenue, count(*) AS row_count, count(expected_revenue) AS non_null_count,
       min(expected_revenue) AS min_value, max(expected_revenue) AS max_value
FROM stg_opportunity_extended GROUP BY expected_revenue
ORDER BY expected_revenue ASC NULLS FIRST LIMIT 20
""")

AUDIT_FIELD_COMPARE_SQL = with_models(["stg_opportunity_extended"], """
SELECT 'raw' AS layer, count(expected_revenue) AS non_null_count,
       CAST(avg(expected_revenue) AS DOUBLE) AS avg_value FROM crm_opportunity
UNION ALL
SELECT 'core', count(expected_revenue), CAST(avg(expected_revenue) AS DOUBLE) FROM stg_opportunity_extended
""")

AUDIT_FILTER_LOSS_SQL = """
SELECT count(*) AS total_rows, count(CASE WHEN is_deleted THEN 1 END) AS deleted_rows,
       count(CASE WHEN lower(name) LIKE '%hogwarts%' THEN 1 END) AS test_rows
FROM crm_opportunity
"""

AUDIT_LATEST_SAMPLE_SQL = with_models(["fct_opportunity"], """
SELECT id, name, dbt_updated_at FROM fct_opportunity ORDER BY dbt_updated_at DESC, id ASC LIMIT 20
""")


def _layer_count_sql(objects=C.CARRIED_OBJECTS) -> str:
    parts, names = [], []
    for obj in objects:
        c = C.contract(obj)
        live = f" WHERE NOT coalesce({C.SOFT_DELETE}, false)" if C.SOFT_DELETE in c.delete_flags else ""
        parts.append(f"SELECT '{c.raw_name}' AS object, 'raw' AS layer, count(*) AS row_count "
                     f"FROM {c.raw_name}{live}")
        parts.append(f"SELECT '{c.raw_name}', 'staging', count(*) FROM {c.staging_name}")
        names.append(c.staging_name)
        if c.core_name:
            parts.append(f"SELECT '{c.raw_name}', 'core', count(*) FROM {c.core_name}")
            names.append(c.core_name)
    return with_models(names, "\nUNION ALL\n".join(parts))


AUDIT_LAYER_COUNTS_SQL = _layer_count_sql()
