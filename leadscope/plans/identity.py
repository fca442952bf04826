"""Customer identity groups: customer ids linked through a shared phone number
(digits only) or a shared chat user, across brands, grouped transitively.

Customers that share a key are linked to the key's smallest customer; the groups
are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import digits_only
from ..operators.graph import MAX_ROUNDS, component_roots
from ..sources import tables


def link_keys(profiles: DataFrame) -> DataFrame:
    """Distinct (customer, key) pairs: 'p:' + phone digits, 'c:' + chat user; empty values skipped."""
    phone = digits_only("id")
    chat = F.col("gochat_users_ns")
    keys = profiles.select(
        "internal_customer_id",
        F.array(F.when(phone != "", F.concat(F.lit("p:"), phone)),
                F.when(chat.isNotNull() & (chat != ""), F.concat(F.lit("c:"), chat))).alias("_ks"))
    return (keys.select("internal_customer_id", F.explode("_ks").alias("key"))
            .where(F.col("key").isNotNull()).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, label) with label = smallest node of its component; ``edges`` are (node, key).

    Customers sharing a key are linked to the key's smallest customer: a star
    per key, never all pairs.
    """
    key_min = edges.groupBy("key").agg(F.min("internal_customer_id").alias("kmin"))
    links = edges.join(key_min, "key").select(F.col("internal_customer_id").alias("u"), F.col("kmin").alias("v"))
    roots = component_roots(links, max_rounds).withColumnRenamed("node", "internal_customer_id")
    return (nodes.join(roots, "internal_customer_id", "left")
            .select("internal_customer_id", F.coalesce("root", "internal_customer_id").alias("label")))


def customer_identity_groups(profiles: DataFrame) -> DataFrame:
    nodes = profiles.select("internal_customer_id").distinct()
    labels = connected_components(nodes, link_keys(profiles))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("internal_customer_id", F.col("label").alias("group_id"),
                                              "group_size")


def customer_identity_groups_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_identity_groups(tables.lead_profiles(spark, base))
