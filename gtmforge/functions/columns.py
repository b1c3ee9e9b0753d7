"""Derived columns used by reports and marts.  All are built-in Spark expressions.

The CRM also stores pre-computed versions of some of these (for example
``cost_per_response_c`` and ``opp_age_c``); these functions never overwrite them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def ntz_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _c(col))


def days_ago(n: int, as_of: str) -> Column:
    """The date ``n`` days before ``as_of``."""
    return F.date_sub(F.to_date(F.lit(as_of)), n)


def timestamp_days_ago(n: int, as_of: str) -> Column:
    """The timestamp ``n`` days before ``as_of`` (a timestamp without time zone)."""
    return F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(n))


def opportunity_status(won: Column | str = "is_won", closed: Column | str = "is_closed") -> Column:
    """'Won' if won, else 'Lost' if closed, else 'Open'; NULL flags fall through."""
    return (F.when(_c(won) == F.lit(True), F.lit("Won"))
             .when(_c(closed) == F.lit(True), F.lit("Lost"))
             .otherwise(F.lit("Open")))


def expected_revenue(amount: Column | str = "amount", pct: Column | str = "probability") -> Column:
    """Amount times a percentage, rounded half away from zero to cents."""
    return F.round(_c(amount) * _c(pct) / F.lit(100), 2).cast("decimal(18,2)")


def influence_amount(amount: Column | str, influence: Column | str) -> Column:
    """Deal amount times the influence percent, rounded half away from zero to cents."""
    return F.round(_c(amount) * _c(influence) / F.lit(100), 2).cast("decimal(18,2)")


def cost_per_response(cost: Column | str = "actual_cost", responses: Column | str = "number_of_responses") -> Column:
    """Cost divided by responses; NULL when either is NULL or there are no responses."""
    return F.try_divide(_c(cost).cast("double"), _c(responses).cast("double"))


def opportunity_age(created: Column | str = "created_date", close: Column | str = "close_date",
                    closed: Column | str = "is_closed", as_of: str = "2025-01-01") -> Column:
    """Days from creation to close for closed deals, otherwise to ``as_of``."""
    start = F.to_date(_c(created))
    end = F.when(_c(closed) == F.lit(True), _c(close)).otherwise(F.to_date(F.lit(as_of)))
    return F.datediff(end, start)


# Rules that map free-form deal types to the standard ones, applied to the trimmed, lower-cased type.
OPPORTUNITY_TYPE_RULES = (
    (("new business",), "New Business"),
    (("renewal",), "Renewal"),
    (("expansion", "upsell"), "Expansion"),
    (("poc",), "POC"),
)


def normalize_opportunity_type(col: Column | str = "type", rules=OPPORTUNITY_TYPE_RULES) -> Column:
    """Map a deal type to a standard type by rules over its trimmed, lower-cased value; else NULL."""
    key = F.lower(strip_space(col))
    out = None
    for values, label in rules:
        cond = key.isin(*values)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(None).cast("string"))


# Ordered rules that label mail tasks by direction; the first rule that matches wins.
# Each rule is (column, regular expression, label), matched case-insensitively.
EMAIL_DIRECTION_RULES = (
    ("subject", r"^\s*(email:\s*)?(re|fw|fwd)\s*:", "Inbound"),
    ("subject", r"\b(inbound|received|reply from)\b", "Inbound"),
    ("subject", r"^\s*(email|sent|outbound)\s*:", "Outbound"),
    ("call_type", r"^\s*inbound\s*$", "Inbound"),
    ("call_type", r"^\s*outbound\s*$", "Outbound"),
)


def email_direction(rules: Sequence[tuple[str, str, str]] = EMAIL_DIRECTION_RULES, default: str = "Unknown") -> Column:
    """Label a mail task Inbound, Outbound or ``default`` by the first matching rule."""
    out = None
    for column, pattern, label in rules:
        cond = F.coalesce(F.col(column).rlike("(?i)" + pattern), F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def explode_list(df: DataFrame, col: str, sep: str = ";", out: str | None = None) -> DataFrame:
    """One row per item of a delimited list column; items are trimmed and blanks dropped."""
    out = out or col
    items = F.filter(F.transform(F.split(F.col(col), re.escape(sep)), lambda x: strip_space(x)),
                     lambda x: F.length(x) > 0)
    return df.withColumn(out, F.explode(items))


def match_key_email(col: Column | str = "email") -> Column:
    """Lower-cased e-mail with surrounding white space removed; NULL when blank."""
    k = F.lower(strip_space(col))
    return F.when(F.length(k) > 0, k)


def match_key_name(col: Column | str = "name") -> Column:
    """Lower-cased name, trimmed, with internal white-space runs collapsed; NULL when blank."""
    k = F.regexp_replace(F.lower(strip_space(col)), r"\s+", " ")
    return F.when(F.length(k) > 0, k)


def sum_if(cond: Column, col: Column | str) -> Column:
    """Sum of ``col`` over rows where ``cond`` holds; other rows add 0."""
    return F.sum(F.when(cond, _c(col)).otherwise(F.lit(0)))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def distinct_if(cond: Column, col: Column | str) -> Column:
    """Exact count of distinct non-NULL values of ``col`` over rows where ``cond`` holds."""
    return F.count_distinct(F.when(cond, _c(col)))
