"""Record linkage for customers who share an SSN hash, email address or phone number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    regexp_replace,
    trim,
    when,
)

from policylens.functions.liveness import live
from policylens.functions.measures import zero_if_null
from policylens.functions.text import ascii_lower
from policylens.operators.components import connected_components
from policylens.operators.joins import join_summary
from policylens.sources.landed import Tables


def build_customer_edges(customers: DataFrame) -> DataFrame:
    """For each shared identifier, build an edge from every customer with it to the lowest of their ids.

    This connects all customers who share an identifier with one edge each, instead of one per pair.
    """
    phone_digits = regexp_replace("phone", "[^0-9]", "")
    identifiers = (
        customers.select(
            "customer_id",
            "ssn_hash",
            ascii_lower(trim("email")).alias("email"),
            when(col("phone").rlike("[1-9]"), phone_digits).alias("phone"),
        )
        .unpivot("customer_id", ["ssn_hash", "email", "phone"], "kind", "value")
        .filter(col("value") != "")
        .select("customer_id", concat_ws(":", "kind", "value").alias("detail"))
    )
    shared_identifiers = (
        identifiers.groupBy("detail")
        .agg(F.min("customer_id").alias("first_holder"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    return join_summary(identifiers, shared_identifiers, "detail").select(
        "customer_id", "first_holder"
    )


def find_linked_customer_groups(raw: Tables) -> DataFrame:
    """Return each live customer with their group's id, size, claim count and fraud flag count.

    The group id is the lowest customer id in the group.
    """
    customers = live(raw["customers"])
    components = connected_components(
        build_customer_edges(customers)
    ).withColumnRenamed("node", "customer_id")
    members = customers.join(components, "customer_id", "left").select(
        "customer_id", coalesce("root", "customer_id").alias("group_id")
    )
    claim_counts = (
        live(raw["claims"])
        .groupBy("customer_id")
        .agg(
            count("*").alias("claims"), count_if(col("fraud_flag") == 1).alias("flags")
        )
    )
    group_stats = (
        members.join(claim_counts, "customer_id", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("group_size"),
            zero_if_null(F.sum("claims")).alias("group_claims"),
            zero_if_null(F.sum("flags")).alias("group_fraud_flags"),
        )
    )
    return join_summary(members, group_stats, "group_id").select(
        "customer_id", *group_stats.columns
    )
