"""Graph algorithms over nodes linked by shared attributes (hubs).

The input is a DataFrame of distinct ``node`` and ``hub`` pairs. All nodes of a hub are neighbours, but
pairwise edges are never generated, so a hub can contain any fraction of the graph.
"""

from itertools import count, cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.primitives import joins
from tillwatch.primitives.joins import join_summaries, union_by_name
from tillwatch.sources.scratch import IterationState, materialize, materialize_observed


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node in it. The smallest node itself is omitted."""
    non_root_members = _get_shared_memberships(memberships).filter(
        F.col("node") != F.col("least_node")
    )
    edges = non_root_members.select(
        F.col("node").alias("high"), F.col("least_node").alias("low")
    )
    return components_of_edges(materialize(edges))


def components_of_edges(edges: DataFrame) -> DataFrame:
    """Compute :func:`connected_components` from materialized edges, each from a ``high`` node to a ``low`` one.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The number of iterations grows logarithmically with path length.
    """
    state = IterationState(edges.sparkSession)
    unchanged_steps = 0
    for step in cycle((_large_star, _small_star)):
        deduplicated = (
            step(edges).groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        edges, metrics = state.advance(deduplicated, moved=F.count_if("moved"))
        unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
        if unchanged_steps == 2:
            break
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``node``, ``hops`` and the nearest ``source`` for every node reachable from ``sources``.

    ``sources`` must contain distinct ``node`` values. Ties are broken by the smallest source.

    This is a multi-source breadth-first search. Each hop materializes one table with the frontier and the
    remaining edges. Each hub is traversed only once, and all hubs of a frontier node are traversed by the next
    hop, so the edge set keeps shrinking.
    """
    # Salt large hubs so that no single task receives all of a hub's nodes.
    num_shards = F.ceil(F.col("nodes") / joins.HEAVY_KEY_ROWS)
    salt = F.pmod(F.xxhash64("node"), num_shards)
    edges = _get_shared_memberships(memberships).select(
        "node", "hub", num_shards.alias("shards"), salt.alias("shard")
    )
    frontier = sources.select("node", F.col("node").alias("source"))
    levels = []
    is_edge = F.col("shard").isNotNull()
    is_reached = F.col("source").isNotNull()
    for hops in count():
        hop_df = union_by_name(edges.join(frontier, "node", "left"), frontier)
        hop_df, metrics = materialize_observed(
            hop_df, front=F.count_if(is_edge & is_reached), open=F.count_if(~is_reached)
        )
        levels.append(
            hop_df.filter(~is_edge).select("node", "source", F.lit(hops).alias("hops"))
        )
        if not (metrics["front"] and metrics["open"]):
            return union_by_name(*levels)

        hubs = (
            hop_df.filter(is_edge & is_reached)
            .groupBy("hub", "shards")
            .agg(F.min("source").alias("source"))
        )
        hubs = hubs.select(
            "hub",
            "source",
            F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
        )
        hubs = joins.broadcast_if_small(
            hubs, metrics["front"] + metrics["open"] // joins.HEAVY_KEY_ROWS
        )
        candidates = (
            hop_df.filter(~is_reached)
            .drop("source")
            .join(hubs, ["hub", "shard"], "left")
        )
        frontier = (
            candidates.filter(is_reached)
            .groupBy("node")
            .agg(F.min("source").alias("source"))
        )
        edges = candidates.filter(~is_reached).drop("source")


def _get_shared_memberships(memberships: DataFrame) -> DataFrame:
    """Return the memberships of hubs with multiple nodes, adding each hub's ``nodes`` count and ``least_node``."""
    hub_stats = memberships.groupBy("hub").agg(
        F.count("*").alias("nodes"), F.min("node").alias("least_node")
    )
    joined = join_summaries(
        memberships,
        hub_stats.filter(F.col("nodes") > 1),
        ["hub"],
        size="nodes",
        spread_by="node",
    )
    return joined.filter(F.col("nodes").isNotNull())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("end"), "low")
    node_stats = endpoints.groupBy("end").agg(
        F.min("low").alias("least"), F.count("*").alias("degree")
    )
    joined = join_summaries(
        edges,
        node_stats.withColumnRenamed("end", "low"),
        ["low"],
        size="degree",
        spread_by="high",
    )
    return joined.select(
        "high",
        F.col("least").alias("low"),
        (F.col("least") != F.col("low")).alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    node_stats = edges.groupBy("high").agg(
        F.min("low").alias("least"), F.count("*").alias("degree")
    )
    is_changed = F.col("least") != F.col("low")
    return join_summaries(
        edges, node_stats, ["high"], size="degree", spread_by="low"
    ).select(
        F.when(is_changed, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("least").alias("low"),
        is_changed.alias("moved"),
    )
