"""Products and prices: price books, price entries, deal lines and quote lines.

Price books and entries are small dimensions; deal and quote lines grow with
deals.  Every analysis pre-aggregates lines to the grain it reports before
joining, and joins dimensions by key so adaptive execution can broadcast them
when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(28,2)"


def pricebook_catalog_of(wh) -> DataFrame:
    """Price books with their entries; a book without entries keeps one row."""
    books = wh.core("pricebook_2").select(F.col("id").alias("pricebook_id"), F.col("name").alias("pricebook_name"),
                                          "is_standard", F.col("is_active").alias("pricebook_active"))
    entries = wh.core("pricebook_entry").select(F.col("pricebook_2_id").alias("pricebook_id"),
                                                F.col("id").alias("entry_id"), "product_2_id", "unit_price",
                                                F.col("is_active").alias("entry_active"))
    return books.join(entries, "pricebook_id", "left")


def price_entry_usage_of(wh) -> DataFrame:
    """Price entries with their book and the deal lines sold from them (one row per line, or per unused entry)."""
    entries = wh.core("pricebook_entry").select(F.col("id").alias("entry_id"), "pricebook_2_id", "product_2_id",
                                                F.col("unit_price").alias("list_unit_price"))
    books = wh.core("pricebook_2").select(F.col("id").alias("pricebook_2_id"), F.col("name").alias("pricebook_name"))
    lines = wh.core("opportunity_line_item").select(F.col("pricebook_entry_id").alias("entry_id"),
                                                    F.col("id").alias("line_id"), "opportunity_id", "quantity",
                                                    F.col("unit_price").alias("sold_unit_price"))
    return entries.join(books, "pricebook_2_id", "left").join(lines, "entry_id", "left")


def line_item_context_of(wh) -> DataFrame:
    """Deal lines with their deal, price entry, price book and account."""
    lines = wh.core("opportunity_line_item").select(
        F.col("id").alias("line_id"), "opportunity_id", "pricebook_entry_id", "product_2_id", "quantity", "unit_price",
        "total_price")
    deals = wh.core("opportunity").select(F.col("id").alias("opportunity_id"),
                                          F.col("name").alias("opportunity_name"), "stage_name", "is_won",
                                          "account_id")
    entries = wh.core("pricebook_entry").select(F.col("id").alias("pricebook_entry_id"), "pricebook_2_id",
                                                F.col("unit_price").alias("list_unit_price"))
    books = wh.core("pricebook_2").select(F.col("id").alias("pricebook_2_id"), F.col("name").alias("pricebook_name"))
    accounts = wh.core("account").select(F.col("id").alias("account_id"), F.col("name").alias("account_name"))
    return (lines.join(deals, "opportunity_id", "left").join(entries, "pricebook_entry_id", "left")
            .join(books, "pricebook_2_id", "left").join(accounts, "account_id", "left")
            .select("line_id", "opportunity_id", "opportunity_name", "stage_name", "is_won", "account_id",
                    "account_name", "product_2_id", "pricebook_entry_id", "pricebook_2_id", "pricebook_name",
                    "quantity", "unit_price", "list_unit_price", "total_price"))


def quote_line_context_of(wh) -> DataFrame:
    """Quote lines with their price entry and the deal line they were quoted for."""
    quotes = wh.core("quote_line_item").select(F.col("id").alias("quote_line_id"), "quote_id", "pricebook_entry_id",
                                               "opportunity_line_item_id", "product_2_id",
                                               F.col("unit_price").alias("quoted_unit_price"),
                                               F.col("quantity").alias("quoted_quantity"))
    entries = wh.core("pricebook_entry").select(F.col("id").alias("pricebook_entry_id"),
                                                F.col("unit_price").alias("list_unit_price"))
    lines = wh.core("opportunity_line_item").select(F.col("id").alias("opportunity_line_item_id"), "opportunity_id",
                                                    F.col("unit_price").alias("sold_unit_price"))
    return quotes.join(entries, "pricebook_entry_id", "left").join(lines, "opportunity_line_item_id", "left")


def price_comparison_of(wh) -> DataFrame:
    """Each active price entry against its product's price in the standard book."""
    books = wh.core("pricebook_2").select(F.col("id").alias("pricebook_2_id"), "is_standard")
    entries = wh.core("pricebook_entry").join(books, "pricebook_2_id", "left")
    standard = (entries.where(F.col("is_standard") == F.lit(True))
                .groupBy("product_2_id").agg(F.min("unit_price").alias("standard_price")))
    active = entries.where(F.col("is_active") == F.lit(True)).select(
        F.col("id").alias("entry_id"), "product_2_id", "pricebook_2_id", "unit_price")
    return (active.join(standard, "product_2_id", "left")
            .select("entry_id", "product_2_id", "pricebook_2_id", "unit_price", "standard_price",
                    (F.col("unit_price") - F.col("standard_price")).alias("difference"),
                    F.try_divide(F.col("unit_price").cast("double"), F.col("standard_price").cast("double"))
                    .alias("price_ratio")))


def product_mix_of(wh) -> DataFrame:
    """Per product: new, expansion and churned recurring revenue, attach rate and mean deal size.

    The attach rate divides the deals carrying the product by all deals with
    any line; that total is one number, computed as a one-row aggregate.
    """
    lines = wh.core("opportunity_line_item")
    per_product = (lines.groupBy("product_2_id")
                   .agg(F.sum("new_product_arr_c").cast(MONEY).alias("new_arr"),
                        F.sum("expansion_product_arr_c").cast(MONEY).alias("expansion_arr"),
                        F.sum("churn_product_arr_c").cast(MONEY).alias("churned_arr"),
                        F.count_distinct("opportunity_id").alias("deals")))
    deals = wh.core("opportunity").select(F.col("id").alias("opportunity_id"), "amount")
    sizes = (lines.select("product_2_id", "opportunity_id").distinct().join(deals, "opportunity_id", "left")
             .groupBy("product_2_id").agg(F.avg("amount").cast("double").alias("mean_deal_size")))
    # One row, joined on a constant key: a broadcast of a proven single row.
    total = lines.agg(F.count_distinct("opportunity_id").alias("all_deals")).withColumn("__one", F.lit(1))
    return (per_product.join(sizes, "product_2_id", "left").withColumn("__one", F.lit(1))
            .join(F.broadcast(total), "__one")
            .select("product_2_id", "new_arr", "expansion_arr", "churned_arr", "deals",
                    F.try_divide(F.col("deals").cast("double"), F.col("all_deals").cast("double")).alias("attach_rate"),
                    "mean_deal_size"))


def quote_vs_closed_of(wh) -> DataFrame:
    """Per product: mean quoted against mean sold unit price, and the share of quote lines on won deals."""
    deals = wh.core("opportunity").select(F.col("id").alias("opportunity_id"), "is_won")
    q = quote_line_context_of(wh).join(deals, "opportunity_id", "left")
    return (q.groupBy("product_2_id")
            .agg(F.count(F.lit(1)).alias("quote_lines"),
                 F.avg("quoted_unit_price").cast("double").alias("mean_quoted_price"),
                 F.avg("sold_unit_price").cast("double").alias("mean_sold_price"),
                 F.count(F.when(F.col("is_won") == F.lit(True), 1)).alias("won_quote_lines"))
            .withColumn("won_share", F.try_divide(F.col("won_quote_lines").cast("double"),
                                                  F.col("quote_lines").cast("double"))))
