"""Tests that compare the skew-resistant primitives with brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tillwatch.primitives import graph, joins, percentiles
from tillwatch.primitives.differences import PairDifferences
from tillwatch.primitives.distributions import histogram
from tillwatch.primitives.graph import connected_components, nearest_sources
from tillwatch.primitives.ordered import running
from tillwatch.session import overridden
from tillwatch.sources import scratch

PERCENTILES = {"least": 0, "q1": 25, "median": 50, "p95": 95, "greatest": 100}
NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def largest_task_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("max_sorted_rows", [percentiles.MAX_SORTED_ROWS, 3])
def test_percentiles_are_exact_regardless_of_refinement_passes(
    spark, monkeypatch, max_sorted_rows
):
    monkeypatch.setattr(percentiles, "MAX_SORTED_ROWS", max_sorted_rows)
    rng = random.Random(1)
    groups = {
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 20) for _ in range(500)],
        "narrow": [1e6 + 1] + [1e6 + rng.random() * 1e-6 for _ in range(500)],
        "flood": [7.0] * 400 + [7.0 + rng.gauss(0, 0.01) for _ in range(100)],
        "zeros": [-0.0, 0.0, 5e-324],
        None: [3.0],
    }
    rows = [
        (key, value, rng.randint(1, 3))
        for key, values in groups.items()
        for value in [*values, None]
    ]
    df = spark.createDataFrame(rows, "key string, value double, copies int")

    def compute_expected(key):
        values = [
            value
            for row_key, value, weight in rows
            if row_key == key and value is not None
            for _ in range(weight)
        ]
        return pytest.approx(
            np.percentile(values, list(PERCENTILES.values())), rel=1e-15
        )

    result = percentiles.exact_percentiles(
        df, "value", PERCENTILES, keys=["key"], weight="copies"
    ).collect()
    assert {row.key: row[1:] for row in result} == {
        key: compute_expected(key) for key in groups
    }


@pytest.mark.parametrize(("slices", "inclusive"), [(1, True), (2, False), (37, True)])
def test_running_aggregates_are_independent_of_partition_count(
    spark, slices, inclusive
):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"key {rng.randrange(30)}"]),
            step,
            rng.choice([None, None, step - 200]),
        )
        for step in range(600)
    ]
    expected, totals, last_values = [], Counter(), {}
    for key, step, value in rows:
        expected.append(
            (
                key,
                step,
                value,
                totals[key] + inclusive * (value or 0),
                last_values.get(key),
            )
        )
        if value is not None:
            totals[key], last_values[key] = totals[key] + value, value

    value = F.col("value")
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, step int, value int"
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": str(slices)}):
        aggregates = {"totals": {"total": value}, "previous": {"last": value}}
        result_df = running(
            df, keys=["key"], order=["step"], inclusive=inclusive, **aggregates
        )
        assert_same_rows(result_df.collect(), expected)


def test_global_running_total_is_evenly_partitioned(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "10"}):
        numbered_df = running(
            spark.range(20_000), order=["id"], totals={"number": F.lit(1)}
        )
        assert largest_task_share(numbered_df) < 0.15


def test_join_summaries_is_correct_and_avoids_skew_on_hot_and_null_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "HEAVY_KEY_ROWS", 5)
    monkeypatch.setattr(joins, "MAX_HEAVY_KEYS", 2)
    keys = ["hot", None] * 1000 + [f"key {i % 150}" for i in range(1000)]
    df = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    key_counts = Counter(keys)
    with overridden(
        spark, NO_BROADCAST_OR_COALESCE_CONF | {"spark.sql.shuffle.partitions": "10"}
    ):
        joined_df = joins.join_summaries(
            df, df.groupBy("key").count(), ["key"], size="count", spread_by="id"
        )
        assert_same_rows(
            joined_df.collect(),
            [(row_id, key, key and key_counts[key]) for row_id, key in enumerate(keys)],
        )
        assert largest_task_share(joined_df) < 0.15


@pytest.mark.parametrize(
    ("hot_starts", "hot_ends", "spread"),
    [
        (3, 4, 1000),
        (2, 300, 1000),
        (300, 0, 1000),
        (300, 200, 1000),
        (900, 50, 10**7),
        (300, 200, 1),
    ],
    ids=[
        "plain",
        "lopsided",
        "unmatched",
        "crowded",
        "crowded and far apart",
        "copies",
    ],
)
def test_pair_differences_match_brute_force(concurrently, hot_starts, hot_ends, spread):
    def check(spark, hot_starts, hot_ends, spread):
        rng = random.Random(3)
        starts, ends = (
            [
                (key, rng.randrange(spread))
                for key in ["hot"] * hot_count + rng.choices([None, *"abcdefgh"], k=25)
            ]
            for hot_count in (hot_starts, hot_ends)
        )
        differences = [
            end - start
            for start_key, start in starts
            for end_key, end in ends
            if start_key and start_key == end_key
        ]
        pairs = PairDifferences(
            *(
                spark.createDataFrame(side, "key string, value bigint")
                for side in (starts, ends)
            )
        )

        assert (pairs.count, pairs.least, pairs.greatest) == (
            len(differences),
            min(differences),
            max(differences),
        )
        assert pairs.mean == pytest.approx(np.mean(differences))
        assert list(pairs.percentiles(PERCENTILES).first()) == pytest.approx(
            np.percentile(differences, [*PERCENTILES.values()])
        )
        counts, edges = (array.tolist() for array in np.histogram(differences, 16))
        assert_same_rows(
            pairs.histogram(16, "pairs").collect(),
            zip(range(1, 17), edges, edges[1:], counts),
        )

    concurrently(check)


def test_constant_value_histogram_pads_range_by_half_a_unit(spark):
    bins_df = histogram(
        spark.createDataFrame([(2.0,), (2.0,), (None,)], "value double"),
        "value",
        4,
        "rows",
    )
    assert_same_rows(
        bins_df.collect(),
        [(1, 1.5, 1.75, 0), (2, 1.75, 2.0, 0), (3, 2.0, 2.25, 2), (4, 2.25, 2.5, 0)],
    )


@pytest.fixture
def memberships(monkeypatch):
    """Return (node, hub) edges for a long shuffled chain, a hub with a third of the nodes, and small random groups."""
    monkeypatch.setattr(joins, "HEAVY_KEY_ROWS", 10)
    rng = random.Random(4)
    chain = rng.sample(range(100, 124), 24)
    edges = {
        (node, f"link {index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    }
    edges |= {(node, "hub") for node in [*range(60), chain[10]]}
    return sorted(
        edges
        | {(rng.randrange(200, 290), f"shared {rng.randrange(90)}") for _ in range(110)}
    )


def distances_from(source, memberships):
    nodes_by_hub = defaultdict(set)
    for node, hub in memberships:
        nodes_by_hub[hub].add(node)
    distances, frontier, hops = {}, {source}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier = {
            node
            for nodes in nodes_by_hub.values()
            if nodes & frontier
            for node in nodes
        } - distances.keys()
        hops += 1
    return distances


def test_component_id_is_minimum_node_id(spark, memberships):
    component_ids = {
        node: min(distances_from(node, memberships)) for node, _ in memberships
    }
    components_df = connected_components(
        spark.createDataFrame(memberships, "node int, hub string")
    )
    assert_same_rows(
        components_df.collect(),
        [(node, root) for node, root in component_ids.items() if node != root],
    )


def test_contraction_deletes_intermediate_tables_and_preserves_unrelated_files(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "other").write_text("not the library's")
    chain_df = spark.createDataFrame(
        [(node + 1, node) for node in range(4)], "high int, low int"
    )
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    components_df = graph.components_of_edges(chain_df)
    assert sorted(path.name.partition("-")[0] for path in tmp_path.iterdir()) == [
        "other",
        "tillwatch",
    ]
    assert sorted(components_df.collect()) == [(node, 0) for node in range(1, 5)]


def test_nearest_sources_breaks_ties_by_lowest_source_id(spark, memberships):
    sources = [7, 3, 100, 210, 230, 250, 999]
    nearest = {}
    for source in sources:
        for node, hops in distances_from(source, memberships).items():
            nearest[node] = min(nearest.get(node, (hops, source)), (hops, source))
    reachable_df = nearest_sources(
        spark.createDataFrame(memberships, "node int, hub string"),
        spark.createDataFrame(sources, "int").toDF("node"),
    )
    expected = [(node, *hops_and_source) for node, hops_and_source in nearest.items()]
    assert_same_rows(reachable_df.select("node", "hops", "source").collect(), expected)


def test_bfs_prunes_edges_on_each_hop(spark, monkeypatch):
    edge_counts = []
    original_materialize = graph.materialize_observed

    def materialize_and_count(df, **aggregates):
        materialized_df, metrics = original_materialize(df, **aggregates)
        edge_counts.append(metrics["front"] + metrics["open"])
        return materialized_df, metrics

    monkeypatch.setattr(graph, "materialize_observed", materialize_and_count)
    chain_df = spark.createDataFrame(
        [(hub + offset, hub) for hub in range(4) for offset in (0, 1)],
        "node int, hub int",
    )
    reachable_df = nearest_sources(chain_df, spark.createDataFrame([(0,)], "node int"))
    assert sorted(reachable_df.collect()) == [(node, 0, node) for node in range(5)]
    assert edge_counts == [8, 6, 4, 2, 0]
