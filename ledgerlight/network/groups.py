"""Connected components: customers who share accounts, and accounts that circulate funds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from ledgerlight.functions.money import total
from ledgerlight.operators.components import (
    connected_components,
    strongly_connected_components,
)
from ledgerlight.operators.joins import skew_join
from ledgerlight.operators.ledger import ACCOUNT_KEY, get_account_holders, payments
from ledgerlight.operators.skew import HeavyKeys
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.scratch import materialize


def group_joint_holders(accounts: DataFrame) -> DataFrame:
    """Assign each account holder to their connected component in the shared-account graph."""
    holders = get_account_holders(accounts)
    # Linking each holder to the account's lowest customer id connects them without all-pairs edges.
    first_holders = accounts.groupBy("account_id").agg(
        F.min("customer_id").alias("target")
    )
    edges = materialize(
        skew_join(
            holders, first_holders, ACCOUNT_KEY, heavy=HeavyKeys(accounts, ACCOUNT_KEY)
        )
        .groupBy(col("customer_id").alias("source"), "target")
        .agg(count("*").alias("accounts"))
    )
    is_first_holder = col("source") == col("target")
    customers = edges.groupBy(col("source").alias("node")).agg(
        F.sum(when(is_first_holder, col("accounts"))).alias("accounts")
    )
    members = materialize(
        connected_components(customers, edges.filter(~is_first_holder))
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("group_customers"),
        F.sum("accounts").alias("group_accounts"),
    )
    return skew_join(members, groups, ["component"]).select(
        col("node").alias("customer_id"),
        "group_id",
        "group_customers",
        "group_accounts",
    )


def find_rings(transactions: DataFrame, min_amount: int = 10_000) -> DataFrame:
    """Return the accounts in each non-trivial strongly connected component of large payments."""
    edges = materialize(
        payments(transactions, min_amount)
        .groupBy(col("payer").alias("source"), col("payee").alias("target"))
        .agg(total("value").alias("value"))
    )
    payers = edges.select(col("source").alias("node")).distinct()
    components = materialize(
        strongly_connected_components(payers, edges).select("node", "component")
    )
    labelled_edges = edges
    for endpoint in ("source", "target"):
        component_labels = components.toDF(endpoint, f"{endpoint}_ring")
        labelled_edges = skew_join(
            labelled_edges,
            component_labels,
            [endpoint],
            heavy=HeavyKeys(edges, [endpoint]),
        )
    # An account is in a ring if and only if it pays another account in the same component.
    members = materialize(
        labelled_edges.filter(col("source_ring") == col("target_ring"))
        .groupBy(col("source_ring").alias("ring"), col("source").alias("account_id"))
        .agg(total("value").alias("paid"))
    )
    rings = members.groupBy("ring").agg(
        F.min("account_id").alias("ring_id"),
        count("*").alias("ring_accounts"),
        total("paid").alias("ring_amount"),
    )
    return skew_join(members, rings, ["ring"]).drop("ring", "paid")


def joint_holder_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customers connected through shared accounts, to be examined as one party."""
    return group_joint_holders(BankTables(spark, folder).accounts)


def transfer_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Find sets of accounts among which large payments can circulate."""
    return find_rings(BankTables(spark, folder).transactions)
