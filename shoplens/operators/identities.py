"""Which customer accounts belong to one person, by the email addresses they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root


def customer_emails(customers: DataFrame) -> DataFrame:
    """Distinct pairs of account and email, without outer white space and in lower case."""
    email = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    return customers.select("customer_id", email.alias("email")).where("customer_id IS NOT NULL AND email IS NOT NULL").distinct()


def shared_mailboxes(emails: DataFrame, max_ids: int = 20) -> DataFrame:
    """Emails that stand with more than ``max_ids`` accounts, and with how many."""
    return emails.groupBy("email").agg(F.count("*").alias("customer_ids")).where(F.col("customer_ids") > max_ids)


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for all nodes of ``links`` (a, b).

    In each turn every node ties its larger neighbours, then its smaller ones,
    to the smallest node it knows. Chains halve, so the number of turns grows
    with the logarithm of the longest chain.
    """
    checkpoint_root(links.sparkSession)
    ties = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    before = None
    while True:
        state = ties.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            roots = ties.select("low").distinct()
            return ties.select(F.col("high").alias("node"), F.col("low").alias("root")).union(roots.select(F.col("low").alias("node"), F.col("low").alias("root")))
        before = state
        both = ties.union(ties.select("low", "high")).toDF("node", "other")
        known = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        ties = both.join(known, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        known = ties.groupBy("high").agg(F.min("low").alias("least"))
        moved = ties.join(known, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        ties = moved.union(known).where("high != low").distinct().checkpoint()


def customer_identities(customers: DataFrame, max_ids: int = 20) -> DataFrame:
    """The person behind each account: the smallest account linked to it by emails, and their number.

    Links chain through any number of emails. An email of more than
    ``max_ids`` accounts is a shared mailbox and links nobody.
    """
    checkpoint_root(customers.sparkSession)
    emails = customer_emails(customers)
    first = emails.groupBy("email").agg(F.min("customer_id").alias("a"), F.count("*").alias("n")).where(F.col("n").between(2, max_ids))
    roots = smallest_reachable(emails.join(first, "email").select("a", F.col("customer_id").alias("b")))
    accounts = customers.where("customer_id IS NOT NULL").select("customer_id").distinct()
    known = accounts.join(roots, accounts["customer_id"] == roots["node"], "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("identity_id")
    ).checkpoint()
    sizes = known.groupBy("identity_id").agg(F.count("*").alias("identity_size"))
    return known.join(sizes, "identity_id").select("customer_id", "identity_id", "identity_size")
