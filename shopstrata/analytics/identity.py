"""Identity resolution: find the customer accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.functions.text import trim_lower
from shopstrata.operators.components import connected_components
from shopstrata.operators.joins import lookup_join
from shopstrata.shop import Shop, open_shop

# An email or phone shared by more accounts than this is treated as a placeholder and ignored.
MAX_ACCOUNTS_PER_CONTACT = 10


def build_account_edges(customers: DataFrame) -> DataFrame:
    """Link each account to the smallest id sharing its email or phone, avoiding all-pairs edges."""
    contacts = (
        customers.select(
            "customer_id", "email", trim_lower("phone_hash").alias("phone")
        )
        .unpivot("customer_id", ["email", "phone"], "kind", "contact")
        .dropna(subset="contact")
    )
    shared_contacts = (
        contacts.groupBy("contact", "kind")
        .agg(F.min("customer_id").alias("hub_id"), F.count("*").alias("accounts"))
        .filter(f"accounts BETWEEN 2 AND {MAX_ACCOUNTS_PER_CONTACT}")
    )
    edges = lookup_join(contacts, shared_contacts, ["contact", "kind"], "inner")
    return edges.filter("customer_id <> hub_id").select("customer_id", "hub_id")


def customer_identity_groups(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Group accounts transitively linked by email or phone, keyed by the smallest customer id."""
    customers = open_shop(spark, source).customers()
    components = connected_components(build_account_edges(customers)).withColumnRenamed(
        "node", "customer_id"
    )
    groups = components.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return customers.join(
        lookup_join(components, groups, "component"), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
