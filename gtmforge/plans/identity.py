"""Which records stand for the same company or person, and which account a lead belongs to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gtmforge.functions.columns import match_key_email, match_key_name, ntz_micros
from gtmforge.operators.components import connected, shared_key_links
from gtmforge.plans.model import Warehouse
from gtmforge.plans.tables import with_models


def email_domain(email: Column | str = "email") -> Column:
    """The text after the last '@' of a normalised address; NULL if there is none."""
    address = match_key_email(email)
    domain = F.substring_index(address, "@", -1)
    return F.when(address.contains("@") & (F.length(domain) > 0), domain)


def newest_first(synced: str = "last_synced_at") -> Column:
    """Sorts the latest sync time first and rows without one last."""
    return F.coalesce(-ntz_micros(synced), F.lit(2**62))


def one_survivor(records: DataFrame, key: str, by: list[str], rank: Column) -> DataFrame:
    """``records`` with ``survivor`` and ``members`` of their group, linked by equal values in any column of ``by``.

    The survivor is the record with the least ``rank``.  To link by one more
    key, such as a tax number, add its column to ``by``.
    """
    groups = connected(shared_key_links(records, key, by))
    grouped = (records.join(groups, F.col(key) == F.col("node"), "left")
               .withColumn("__group", F.coalesce("component", key)).drop("node", "component"))
    chosen = grouped.groupBy("__group").agg(F.min_by(F.struct(key), rank)[key].alias("survivor"), F.count("*").alias("members"))
    return grouped.join(chosen, "__group").drop("__group")


def account_keys(wh) -> DataFrame:
    """``id, last_synced_at, name_key, domain`` of each account; the domain is the commonest of its contacts'."""
    domains = (wh.core("contact").select("account_id", email_domain().alias("domain"))
               .where("account_id IS NOT NULL AND domain IS NOT NULL").groupBy("account_id", "domain").count()
               .groupBy("account_id").agg(F.min(F.struct(-F.col("count"), "domain"))["domain"].alias("domain")))
    accounts = wh.core("account").select("id", "last_synced_at", match_key_name("name").alias("name_key"))
    return accounts.join(domains, F.col("id") == F.col("account_id"), "left").drop("account_id")


def unify_companies_of(wh) -> DataFrame:
    """Accounts that share a domain or a name, directly or through others, with the one that stands for them."""
    found = one_survivor(account_keys(wh), "id", ["name_key", "domain"], F.struct(newest_first(), "id"))
    return found.select(F.col("id").alias("account_id"), "name_key", "domain", F.col("survivor").alias("company_id"),
                        F.col("members").alias("company_accounts"))


def unify_people_of(wh) -> DataFrame:
    """Leads and contacts that share an address or became one another; a contact stands for them if there is one."""
    contacts = wh.core("contact").select(F.lit("contact").alias("kind"), "id", "last_synced_at", "email",
                                         F.col("id").alias("person_key"))
    leads = wh.staged("lead", extended=True).select(F.lit("lead").alias("kind"), "id", "last_synced_at", "email",
                                                    F.col("converted_contact_id").alias("person_key"))
    # A lead's contact counts only if it is published; leads of one unknown contact are not linked.
    leads = (leads.join(contacts.select(F.col("id").alias("__known")), F.col("person_key") == F.col("__known"), "left")
             .withColumn("person_key", F.col("__known")).drop("__known"))
    records = contacts.unionByName(leads).select("kind", "id", "last_synced_at", match_key_email("email").alias("email_key"),
                                                 "person_key", F.concat_ws(":", "kind", "id").alias("record"))
    found = one_survivor(records, "record", ["email_key", "person_key"], F.struct("kind", newest_first(), "id"))
    kind = F.substring_index("survivor", ":", 1)
    return found.select("kind", F.col("id").alias("record_id"), "email_key", kind.alias("person_kind"),
                        F.expr("substr(survivor, instr(survivor, ':') + 1)").alias("person_id"),
                        F.col("members").alias("person_records"))


def match_leads_to_accounts_of(wh) -> DataFrame:
    """Each lead with the account of its address's domain, or else of its company's name."""
    accounts = account_keys(wh)

    def best(by: str) -> DataFrame:
        return accounts.where(F.col(by).isNotNull()).groupBy(by).agg(F.struct(
            F.min_by("id", F.struct(newest_first(), "id")).alias("account_id"), F.lit("domain" if by == "domain" else "name")
            .alias("matched_by"), F.count("*").alias("candidates")).alias(f"by_{by}"))
    leads = wh.core("lead").select(F.col("id").alias("lead_id"), email_domain().alias("domain"),
                                   match_key_name("company").alias("name_key"))
    match = F.coalesce("by_domain", "by_name_key")
    return (leads.join(best("domain"), "domain", "left").join(best("name_key"), "name_key", "left")
            .select("lead_id", match["account_id"].alias("account_id"), match["matched_by"].alias("matched_by"),
                    F.coalesce(match["candidates"], F.lit(0)).cast("bigint").alias("candidates")))


def unify_companies(spark: SparkSession, raw_dir: str) -> DataFrame:
    return unify_companies_of(Warehouse(spark, raw_dir))


def unify_people(spark: SparkSession, raw_dir: str) -> DataFrame:
    return unify_people_of(Warehouse(spark, raw_dir))


def match_leads_to_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return match_leads_to_accounts_of(Warehouse(spark, raw_dir))


# --- Reference SQL

_KEYS = r""",
mail AS (SELECT account_id, regexp_extract(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '@([^@]+)$', 1) AS d FROM dim_contact),
best AS (SELECT account_id, d, row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, d) AS place
         FROM mail WHERE d <> '' AND account_id IS NOT NULL GROUP BY account_id, d),
keyed AS (SELECT a.id, a.last_synced_at, b.d AS domain,
                 nullif(regexp_replace(lower(regexp_replace(a.name, '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g'), '') AS name_key
          FROM dim_account a LEFT JOIN best b ON b.account_id = a.id AND b.place = 1)"""

MATCH_LEADS_TO_ACCOUNTS_SQL = with_models(["dim_account", "dim_contact", "dim_lead"], _KEYS + r""",
l AS (SELECT id, nullif(regexp_extract(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '@([^@]+)$', 1), '') AS domain,
             nullif(regexp_replace(lower(regexp_replace(company, '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g'), '') AS name_key
      FROM dim_lead),
pairs AS (SELECT l.id AS lead_id, k.id AS account_id, k.last_synced_at, 'domain' AS matched_by FROM l JOIN keyed k USING (domain)
          UNION ALL
          SELECT l.id, k.id, k.last_synced_at, 'name' FROM l JOIN keyed k USING (name_key)
          WHERE l.domain IS NULL OR l.domain NOT IN (SELECT domain FROM keyed WHERE domain IS NOT NULL)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY last_synced_at DESC NULLS LAST, account_id) AS place,
                  count(*) OVER (PARTITION BY lead_id) AS candidates FROM pairs)
SELECT l.id AS lead_id, r.account_id, r.matched_by, coalesce(r.candidates, 0) AS candidates
FROM l LEFT JOIN ranked r ON r.lead_id = l.id AND r.place = 1
""")

UNIFY_COMPANIES_SQL = with_models(["dim_account", "dim_contact"], _KEYS + """,
reach(id, other) AS (SELECT id, id FROM keyed
                     UNION
                     SELECT r.id, b.id FROM reach r JOIN keyed a ON a.id = r.other
                     JOIN keyed b ON b.name_key = a.name_key OR b.domain = a.domain)
SELECT k.id AS account_id, k.name_key, k.domain,
       first(o.id ORDER BY o.last_synced_at DESC NULLS LAST, o.id) AS company_id, count(*) AS company_accounts
FROM keyed k JOIN reach r ON r.id = k.id JOIN keyed o ON o.id = r.other GROUP BY k.id, k.name_key, k.domain
""", recursive=True)
