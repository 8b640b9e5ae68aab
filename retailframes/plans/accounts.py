"""Accounts that belong together because they use the same delivery addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import fold
from ..store import Store, current, current_orders, load_store


def connected(links: DataFrame) -> DataFrame:
    """(node, root) of every node of ``links`` (a, b): ``root`` is the smallest node that it is connected to.

    Each round ties the larger neighbours of every node to its smallest one, and
    then the smaller ones.  Long chains fold up in a number of rounds that grows
    with the logarithm of their length, and the links never become more.
    """
    links = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint(eager=True))
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = (links.join(least, "a").select(F.explode(F.array(
                    F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
                 .select("l.*").where("a != b").distinct().checkpoint(eager=True))
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            roots = links.select("b").distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("b", "b"))
        before = now


def linked_accounts(store: Store) -> DataFrame:
    """Accounts linked by shared delivery places, however long the chain between them.

    An account uses its own addresses and those that its current orders go to.
    Addresses are one place if street, number and city are equal in the store's
    comparison of text.  One row per account of a group of two or more, with the
    group's smallest account, its number of accounts and of places.
    """
    address = current(store, "address", ["id", "user_id", "street", "number", "city"]).select(
        "id", "user_id", F.array(fold("street"), fold("number"), fold("city")).alias("place"))
    sent = current_orders(store, ["id", "user_id", "address_id"]).select("user_id", F.col("address_id").alias("id")).distinct()
    used = (address.select("user_id", "place").union(sent.join(address.select("id", "place"), "id").select("user_id", "place"))
            .where("user_id IS NOT NULL").distinct().checkpoint(eager=True))
    # Tying each place's accounts to its smallest one links them all without pairing them.
    first = used.groupBy("place").agg(F.min("user_id").alias("first"))
    groups = connected(used.join(first, "place").select(F.col("user_id").alias("a"), F.col("first").alias("b")))
    groups = groups.select(F.col("node").alias("user_id"), F.col("root").alias("group_id"))
    accounts = groups.groupBy("group_id").agg(F.count("*").alias("accounts"))
    places = (used.join(groups, "user_id").select("group_id", "place").distinct()
              .groupBy("group_id").agg(F.count("*").alias("places")))
    return groups.join(accounts, "group_id").join(places, "group_id").select("user_id", "group_id", "accounts", "places")


def linked_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    return linked_accounts(load_store(spark, root, ["address", "orders"]))
