"""Graph analysis of users linked by shared cards or devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import rules
from tillwatch.operators.silver import score
from tillwatch.primitives.graph import connected_components, nearest_sources
from tillwatch.primitives.joins import join_summaries
from tillwatch.sources.scratch import materialize

LINKING_COLUMNS = ("credit_card", "device_id")


def find_user_rings(transactions: DataFrame) -> DataFrame:
    """Assign each user to a ring (connected component) and add the ring's user and fraud counts."""
    is_fraud = F.col("is_fraud") & rules.is_accepted(F.col("amount"))
    users = (
        _with_user_node(score(transactions))
        .groupBy("node")
        .agg(F.count_if(is_fraud).alias("frauds"))
    )
    members = users.join(
        connected_components(_build_user_edges(transactions)), "node", "left"
    ).select(
        F.col("node").alias("user_id"),
        F.coalesce("component", "node").alias("ring_id"),
        "frauds",
    )
    members = materialize(members)
    ring_stats = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_users"),
        F.sum("frauds").alias("ring_fraud_transactions"),
    )
    return join_summaries(
        members.drop("frauds"),
        ring_stats,
        ["ring_id"],
        size="ring_users",
        spread_by="user_id",
    )


def compute_fraud_distances(transactions: DataFrame) -> DataFrame:
    """For each user, find the nearest user with labelled high-amount fraud and the distance in hops."""
    user_transactions = _with_user_node(transactions)
    is_source = rules.rounds_above(F.col("amount"), rules.FRAUD_AMOUNT) & F.col(
        "is_fraud_simulated"
    )
    distances = nearest_sources(
        _build_user_edges(transactions),
        user_transactions.filter(is_source).select("node").distinct(),
    )
    users = user_transactions.select("node").distinct().join(distances, "node", "left")
    return users.select(
        F.col("node").alias("user_id"), "hops", F.col("source").alias("nearest_source")
    )


def _with_user_node(transactions: DataFrame) -> DataFrame:
    return transactions.filter(F.col("user_id").isNotNull()).withColumnRenamed(
        "user_id", "node"
    )


def _build_user_edges(transactions: DataFrame) -> DataFrame:
    """Build distinct user-to-card and user-to-device edges. A prefix prevents card and device IDs from colliding."""
    hubs = [
        F.when(F.col(name) != "", F.concat(F.lit(f"{index}:"), name))
        for index, name in enumerate(LINKING_COLUMNS)
    ]
    edges = _with_user_node(transactions).select(
        "node", F.explode(F.array(*hubs)).alias("hub")
    )
    return edges.filter(F.col("hub").isNotNull()).distinct()
