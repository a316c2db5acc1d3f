"""Customer accounts that belong together through shared addresses and e-mails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.components import connected_components


def linked_accounts(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """``customer_id``, ``group_id`` (the lowest of the group) and ``accounts`` of every customer who shares
    a known address or an e-mail with another one, in any version, or is linked through others.

    Whatever accounts share links each of them to the lowest one that has it. So an address of very many
    accounts gives one link for each, not one for every two.
    """
    homes = customers.select("customer_id", "address_id").join(addresses.select("address_id"), "address_id", "left_semi").select("customer_id", F.col("address_id").cast("string").alias("value"), F.lit("address").alias("kind"))
    mail = F.lower(F.trim("email"))
    mails = customers.where(mail != "").select("customer_id", mail.alias("value"), F.lit("email").alias("kind"))
    shared = homes.unionByName(mails).distinct()
    lowest = shared.groupBy("kind", "value").agg(F.min("customer_id").alias("b"), F.count("customer_id").alias("_n")).where("_n > 1").drop("_n")
    groups = connected_components(shared.join(lowest, ["kind", "value"]).select(F.col("customer_id").alias("a"), "b"))
    sizes = groups.groupBy("component").agg(F.count("node").alias("accounts"))
    return groups.join(sizes, "component").select(F.col("node").alias("customer_id"), F.col("component").alias("group_id"), "accounts")
