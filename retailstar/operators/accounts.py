"""Accounts that belong to the same buyer.

Accounts are linked by equal emails, or by names at most one edit apart at the same postal code.  Two names are at most
one edit apart exactly if both match a pattern with one gap: the name with a gap between two characters, or in place of
one.  All names that match a pattern are that near to each other, so each is linked with the first of them only, and no
pairs are formed.  Equal emails, and equal names at a postal code, are linked through their smallest account alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.operators.components import components
from retailstar.sources.warehouse import scratch_root


def _filled(text: Column) -> Column:
    """The text, or NULL if it is blank."""
    return F.when(F.trim(text) != "", text)


def _with_first(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Link every account with the smallest one of equal keys.  Joined, not windowed, so that a very common key can be split."""
    rows = rows.dropna(subset=keys)
    return rows.join(rows.groupBy(*keys).agg(F.min("a").alias("b")), keys)


def _near_names(names: DataFrame) -> DataFrame:
    """Links between different names (``b``, ``postal_code``, ``name``) at most one edit apart."""
    before = lambda i: F.substring(F.col("name"), F.lit(1), i)
    after = lambda i: F.substring(F.col("name"), i + 1, F.length("name"))
    places = F.sequence(F.lit(0), F.length("name"))
    between = F.transform(places, lambda i: F.struct(before(i).alias("before"), after(i).alias("after")))
    instead = F.transform(F.slice(places, F.lit(1), F.length("name")), lambda i: F.struct(before(i).alias("before"), after(i + 1).alias("after")))
    patterns = names.select("b", "postal_code", F.inline(F.concat(between, instead)))
    first = F.min("b").over(Window.partitionBy("postal_code", "before", "after"))
    return patterns.select(F.col("b").alias("a"), first.alias("b")).where("a <> b").distinct()


def merge_accounts(accounts: DataFrame) -> DataFrame:
    """``account_id`` and ``buyer_id``, the smallest account that is linked with it through any chain of accounts.

    Letter case counts neither in emails nor in names, and of spaces in names only that there are some between words.
    Blank or missing emails, names and postal codes link nothing.
    """
    scratch_root(accounts.sparkSession)
    name = F.trim(F.regexp_replace(F.lower("customer_name"), " +", " "))
    rows = accounts.select(
        F.col("account_id").alias("a"), F.lower(_filled(F.col("email"))).alias("email"), _filled(F.col("postal_code")).alias("postal_code"), _filled(name).alias("name"))
    same_name = _with_first(rows.drop("email"), ["postal_code", "name"]).checkpoint()
    names = same_name.where("a = b").distinct()
    links = _with_first(rows.select("a", "email"), ["email"]).select("a", "b").union(same_name.select("a", "b")).union(_near_names(names))
    found = components(links.where("a <> b")).withColumnRenamed("id", "account_id")
    return accounts.select("account_id").join(found, "account_id", "left").select(
        "account_id", F.coalesce("component", "account_id").alias("buyer_id"))
