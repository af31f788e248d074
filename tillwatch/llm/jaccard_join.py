"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global shingle ordering, two sufficiently similar sets must share a shingle in their prefixes. Candidate
pairs are generated with the rarest-first ordering, and must also share a prefix shingle under each additional
pseudo-random ordering before their texts are compared (Rong et al., "Efficient and Scalable Processing of String
Similarity Join", 2013). The filters produce no false negatives. Shingles are identified by 64-bit hashes.

Duplicate clusters are never expanded into all pairs. Identical sets collapse into one node. Nodes that share a
prefix shingle are first compared with a single pivot; after that, only pairs that are not yet connected are
compared, in blocks of bounded size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from tillwatch.llm.batches import (
    iter_slices,
    ship_library,
    sanitise_text,
    with_text_fields,
)
from tillwatch.llm.shingles import (
    FrequencySketch,
    RarityOrder,
    sample_shingles,
    compute_shingle_sets,
)
from tillwatch.primitives.graph import components_of_edges
from tillwatch.primitives.joins import broadcast_if_small, union_by_name
from tillwatch.primitives.sieve import drop_matching, join_matching
from tillwatch.sources.scratch import materialize, materialize_counted

BLOCK_NODES = 1000

_SHINGLE_STATS_SCHEMA = "doc_id bigint, row_key binary, fingerprint binary, n_shingles bigint, chunk int, counters binary"
_PREFIXES_SCHEMA = "fingerprint binary, size bigint, prefix array<bigint>, n_rare int, other_prefixes array<array<int>>"
_BYTES_PER_BATCH = 4 * 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Match settings: ``words`` is the shingle size and ``percent`` is the minimum Jaccard similarity.

    The number of orderings (``orders``) and the size of the broadcast frequency sketch affect only performance.
    """

    words: int = 5
    percent: int = 80
    orders: int = 3
    sketch_bits: int = 22

    def __post_init__(self) -> None:
        if not (
            self.words > 0
            and 0 < self.percent <= 100
            and self.orders > 0
            and 0 < self.sketch_bits <= 26
        ):
            raise ValueError(f"{self} is out of range")

    def prefix_size(self, size: int) -> int:
        """Return the prefix length: one more than the number of a set's shingles that a matching set can lack."""
        return size * (100 - self.percent) // 100 + 1

    def reached(self, overlap: Column, total_size: Column) -> Column:
        """Return whether ``overlap`` meets the similarity threshold for two sets whose sizes sum to ``total_size``."""
        return 100 * overlap >= self.percent * (total_size - overlap)


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Null and empty texts never match. Long texts are not truncated, and the threshold is inclusive. Every row is a
    separate document, even with a duplicate id. Rows with null ids match normally but contribute no id, so a group
    of only such rows has a null component id. Other columns are ignored; empty input returns no rows.
    """
    return (
        _JaccardJoin(docs, config)
        .groups()
        .select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one full row from each of the :func:`near_duplicate_groups`: the one with the minimum id.

    Null ids sort last. Ties are broken by a hash of the text, then by a hash of the whole row. Rows without words
    are deduplicated only by id and text.
    """
    is_representative = F.col("row_key") == F.col("first.row_key")
    key_counts = (
        _JaccardJoin(docs, config)
        .groups()
        .groupBy("row_key", is_representative.alias("stays"))
        .count()
    )
    duplicate_keys, count = materialize_counted(
        key_counts.where(~F.col("stays") | (F.col("count") > 1))
    )
    unique_docs = drop_matching(docs, _row_key(), duplicate_keys, "row_key", count)

    tied_keys = duplicate_keys.where("stays").select("row_key")
    if not (count := tied_keys.count()):
        return unique_docs
    tied_docs = join_matching(docs, _row_key(), tied_keys, "row_key", count)
    tied_docs = tied_docs.select(
        _row_key().alias("row_key"), F.struct("*").alias("row")
    )
    deduplicated = tied_docs.groupBy("row_key").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and each set's members. Pairs can outnumber documents.

    Pairs have ``left_id``, ``right_id`` and ``jaccard``, where each id is the minimum document id for its set. The
    second DataFrame maps every ``doc_id`` with at least one word to its ``representative_id``.
    """
    join = _JaccardJoin(docs, config)
    matches, _ = join.verify(
        _cross_component_pairs(
            join.postings.withColumn("component", F.col("node")), config
        )
    )
    for side in ("high", "low"):
        matches = matches.join(
            join.sets.select(
                F.col("node").alias(side), F.col("first.doc_id").alias(f"{side}_id")
            ),
            side,
        )
    sorted_ids = F.sort_array(F.array("high_id", "low_id"))
    members = join.members.join(join.sets, "fingerprint")
    return (
        matches.select(
            sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "jaccard"
        ),
        members.select("doc_id", F.col("first.doc_id").alias("representative_id")),
    )


class _JaccardJoin:
    """Intermediate tables of a similarity join, materialized so that adaptive query execution can split skewed joins.

    ``members`` has one row per document, ``sets`` one per distinct set with its ``node`` id and ``first`` document,
    and ``postings`` one per prefix shingle of a set that may also occur in another set's prefix.
    """

    def __init__(self, docs: DataFrame, config: SimilarityConfig):
        self._similarity = config
        self._texts = docs.select(
            F.col("doc_id").cast("bigint"),
            _row_key().alias("row_key"),
            sanitise_text().alias("text"),
        )
        self.members, order = _compute_shingle_stats(self._texts, config)
        self.sets = materialize(_compute_set_prefixes(self._texts, order, config))
        self.postings = materialize(_shared_postings(self.sets))

    def groups(self) -> DataFrame:
        """Return each member with the ``first`` document of its connected component."""
        edges, _ = self.verify(_pivot_pairs(self.postings, self._similarity))
        components = components_of_edges(edges.select("high", "low"))
        postings = self.postings.join(
            broadcast_if_small(components, components.count()), "node", "left"
        )
        postings = materialize(
            postings.withColumn("component", F.coalesce("component", "node"))
        )
        cross_edges, n_cross_edges = self.verify(
            _cross_component_pairs(postings, self._similarity)
        )
        if n_cross_edges:
            components = components_of_edges(
                union_by_name(
                    components.toDF("high", "low"), cross_edges.select("high", "low")
                )
            )

        nodes = self.sets.select("node", "fingerprint", "first").join(
            components, "node", "left"
        )
        nodes = materialize(
            nodes.select(
                "fingerprint",
                "first",
                F.coalesce("component", "node").alias("component"),
            )
        )
        representatives = materialize(
            nodes.groupBy("component").agg(F.min("first").alias("first"))
        )
        grouped = self.members.join(
            nodes.drop("first").join(representatives, "component"),
            "fingerprint",
            "left",
        )
        return grouped.withColumn("first", F.coalesce("first", _doc_sort_key()))

    def verify(self, candidates: DataFrame) -> tuple[DataFrame, int]:
        """Return the distinct ``candidates`` that pass the remaining prefix filters and exact check, and their count."""
        pairs, n_pairs = materialize_counted(candidates.distinct())
        if n_pairs:
            prefixes = self._sets_in(pairs, n_pairs).select(
                "node", F.col("other_prefixes").alias("value")
            )
            overlaps = F.zip_with("high_value", "low_value", F.arrays_overlap)
            filtered_pairs = _with_node_values(pairs, prefixes).where(
                F.forall(overlaps, lambda overlap: overlap)
            )
            pairs, n_pairs = materialize_counted(filtered_pairs.select("high", "low"))
        if not n_pairs:
            return pairs.withColumn("jaccard", F.lit(None).cast("double")), 0

        lookup_keys = self._sets_in(pairs, n_pairs).select(
            "node", F.col("first.row_key").alias("row_key")
        )
        lookup_keys, n_keys = materialize_counted(lookup_keys)
        texts = join_matching(
            self._texts, F.col("row_key"), lookup_keys, "row_key", n_keys
        )
        # Replacing newlines with spaces preserves the words and lets a newline delimit the two texts of a pair.
        texts = materialize(
            texts.select(
                "node", F.replace("text", F.lit("\n"), F.lit(" ")).alias("value")
            ).distinct()
        )
        pair_text = F.concat_ws("\n", "high_value", "low_value")
        words = self._similarity.words
        pair_overlaps = with_text_fields(
            _with_node_values(pairs, texts),
            pair_text,
            "overlap bigint, sizes bigint",
            lambda pairs: _compute_overlaps(pairs, words),
        )
        matches = pair_overlaps.where(
            self._similarity.reached(F.col("overlap"), F.col("sizes"))
        )
        jaccard = F.col("overlap") / (F.col("sizes") - F.col("overlap"))
        return materialize_counted(
            matches.select("high", "low", jaccard.alias("jaccard"))
        )

    def _sets_in(self, pairs: DataFrame, n_pairs: int) -> DataFrame:
        nodes = pairs.select(F.explode(F.array("high", "low")).alias("node"))
        return self.sets.join(
            broadcast_if_small(nodes, 2 * n_pairs), "node", "left_semi"
        )


def _row_key() -> Column:
    """Hash the id and text into a key that distinguishes rows even when ids are null or duplicated."""
    id_and_text = F.concat_ws(
        ":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), sanitise_text()
    )
    return F.unhex(F.md5(id_and_text))


def _doc_sort_key() -> Column:
    """Return a sort key that orders documents by id, nulls last."""
    return F.struct(F.col("doc_id").isNull().alias("has_no_id"), "doc_id", "row_key")


def _compute_shingle_stats(
    texts: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, RarityOrder]:
    """Compute each document's set size and fingerprint, and the global shingle frequencies (first scan).

    Each task emits its sketch chunks as extra rows at the end, so retried tasks are not double-counted.
    """
    ship_library(texts.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(_SHINGLE_STATS_SCHEMA))

    def build_batch(**columns: Sequence) -> pa.RecordBatch:
        nulls = [None] * len(next(iter(columns.values())))
        arrays = [
            pa.array(columns.get(field.name, nulls), field.type) for field in schema
        ]
        return pa.record_batch(arrays, schema=schema)

    def sketch_to_batch(sketch: FrequencySketch) -> pa.RecordBatch:
        chunks = dict(sketch.export())
        return build_batch(chunk=list(chunks), counters=list(chunks.values()))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = FrequencySketch(config.sketch_bits)
        for batch in batches:
            fingerprints, sizes = [], []
            for text_slice in iter_slices(batch["text"], _BYTES_PER_BATCH):
                sets = list(compute_shingle_sets(text_slice, config.words))
                sketch.add(sets)
                fingerprints += map(xxh3_128_digest, sets)
                sizes += map(len, sets)
            yield build_batch(
                doc_id=batch["doc_id"],
                row_key=batch["row_key"],
                fingerprint=fingerprints,
                n_shingles=sizes,
            )
        yield sketch_to_batch(sketch)

    def merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = FrequencySketch(config.sketch_bits)
        for batch in batches:
            sketch.merge(zip(*batch.to_pydict().values()))
        yield sketch_to_batch(sketch)

    stats = materialize(texts.mapInArrow(scan_partition, _SHINGLE_STATS_SCHEMA))
    chunks = (
        stats.select("chunk", "counters")
        .dropna()
        .repartition("chunk")
        .mapInArrow(merge_sketches, _SHINGLE_STATS_SCHEMA)
    )
    global_sketch = FrequencySketch(config.sketch_bits)
    global_sketch.merge(chunks.select("chunk", "counters").collect())
    return (
        stats.where(F.col("chunk").isNull()).drop("chunk", "counters"),
        global_sketch.order(),
    )


def _compute_set_prefixes(
    texts: DataFrame, order: RarityOrder, config: SimilarityConfig
) -> DataFrame:
    """Compute the prefixes of every distinct set (second scan). Duplicates are combined before the shuffle."""
    broadcast_order = texts.sparkSession.sparkContext.broadcast(order)

    def compute_prefixes(shingles: np.ndarray) -> tuple:
        size = config.prefix_size(len(shingles))
        other_prefixes = [
            sample_shingles(shingles, size, seed)
            for seed in range(1, config.orders)
            if len(shingles)
        ]
        return (
            xxh3_128_digest(shingles),
            len(shingles),
            *broadcast_order.value.prefix(shingles, size),
            other_prefixes,
        )

    def process_batch(batch: pa.Array) -> list[tuple]:
        return list(
            zip(*map(compute_prefixes, compute_shingle_sets(batch, config.words)))
        )

    prefixes = with_text_fields(
        texts, F.col("text"), _PREFIXES_SCHEMA, process_batch, _BYTES_PER_BATCH
    ).where(F.col("size") > 0)
    agg_exprs = (
        F.first(name).alias(name)
        for name in ("size", "prefix", "n_rare", "other_prefixes")
    )
    sets = prefixes.groupBy("fingerprint").agg(
        F.min(_doc_sort_key()).alias("first"), *agg_exprs
    )
    return sets.withColumn("node", F.monotonically_increasing_id())


def _shared_postings(sets: DataFrame) -> DataFrame:
    """Explode prefixes into postings, dropping rare shingles that occur in only one prefix, as nearly all do.

    Frequent shingles are salted and kept without a global count, to avoid skewed partitions.
    """
    postings = sets.select(
        "node", "size", "n_rare", F.posexplode("prefix").alias("position", "shingle")
    )
    salted = postings.withColumn(
        "salt", F.when(F.col("position") >= F.col("n_rare"), F.col("node"))
    ).drop("n_rare")
    counted = salted.withColumn(
        "holders", F.count("*").over(Window.partitionBy("shingle", "salt"))
    )
    return counted.where((F.col("holders") > 1) | F.col("salt").isNotNull()).drop(
        "holders", "salt"
    )


def _posting() -> Column:
    return F.struct("position", "size", "node")


def _passes_positional_filter(
    left: Column, right: Column, config: SimilarityConfig
) -> Column:
    """Return whether two sets can meet the threshold, assuming these postings are their first shared shingle."""
    max_overlap = F.least(
        left["size"] - left["position"], right["size"] - right["position"]
    )
    return config.reached(max_overlap, left["size"] + right["size"])


def _to_candidate_pairs(
    rows: DataFrame, left: Column, right: Column, config: SimilarityConfig
) -> DataFrame:
    candidates = rows.where(
        (left["node"] != right["node"]) & _passes_positional_filter(left, right, config)
    )
    nodes = left["node"], right["node"]
    return candidates.select(
        F.greatest(*nodes).alias("high"), F.least(*nodes).alias("low")
    )


def _pivot_pairs(postings: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Pair each posting with its shingle's pivot: the set with the fewest rarer shingles, most likely the original."""
    pivots = materialize(
        postings.groupBy("shingle").agg(F.min(_posting()).alias("pivot"))
    )
    return _to_candidate_pairs(
        postings.join(pivots, "shingle"), _posting(), F.col("pivot"), config
    )


def _cross_component_pairs(postings: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Generate all candidate pairs that share a shingle but belong to different components.

    In a matching pair, the smaller set's posting for the first shared shingle passes the positional filter against
    itself. Such a posting is a *leader*. Leaders outside the shingle's largest component are joined with all its
    postings, and leaders inside it only with postings of other components. Both sides are split into blocks, so
    that no task processes more than a few blocks.
    """
    is_leader = _passes_positional_filter(_posting(), _posting(), config)
    counts = postings.groupBy("shingle", "component").agg(
        F.count("*").alias("held"), F.count_if(is_leader).alias("led")
    )
    shingle_stats = counts.groupBy("shingle").agg(
        F.max(F.struct("held", "component", "led")).alias("main"),
        F.sum("held").alias("held"),
        F.sum("led").alias("led"),
    )
    shared_shingles = materialize(
        shingle_stats.where((F.col("held") > F.col("main.held")) & (F.col("led") > 0))
    )
    enriched = postings.join(shared_shingles, "shingle").withColumn(
        "is_main", F.col("component") == F.col("main.component")
    )

    led_by_main = F.col("led_by_main")
    n_leader_blocks = F.ceil(
        F.when(led_by_main, F.col("main.led")).otherwise(
            F.col("led") - F.col("main.led")
        )
        / BLOCK_NODES
    )
    n_other_blocks = F.ceil(
        F.when(led_by_main, F.col("held") - F.col("main.held")).otherwise(F.col("held"))
        / BLOCK_NODES
    )

    def assign_blocks(
        rows: DataFrame,
        alias: str,
        n_blocks: Column,
        n_replicas: Column,
        block_cols: tuple[str, str],
    ) -> DataFrame:
        return rows.where(n_replicas > 0).select(
            "shingle",
            "led_by_main",
            _posting().withField("component", F.col("component")).alias(alias),
            F.pmod(F.xxhash64("node"), F.greatest(n_blocks, F.lit(1))).alias(
                block_cols[0]
            ),
            F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(block_cols[1]),
        )

    leaders = enriched.where(is_leader).withColumn("led_by_main", F.col("is_main"))
    others = enriched.withColumn(
        "led_by_main",
        F.explode(F.array_distinct(F.array(F.lit(False), ~F.col("is_main")))),
    )
    joined = assign_blocks(
        leaders, "leader", n_leader_blocks, n_other_blocks, ("row", "column")
    ).join(
        assign_blocks(
            others, "other", n_other_blocks, n_leader_blocks, ("column", "row")
        ),
        ["shingle", "led_by_main", "row", "column"],
    )
    leader, other = F.col("leader"), F.col("other")
    cross_component = joined.where(
        (leader["component"] != other["component"]) & (leader["size"] <= other["size"])
    )
    return _to_candidate_pairs(cross_component, leader, other, config)


def _with_node_values(pairs: DataFrame, node_values: DataFrame) -> DataFrame:
    """Add the ``value`` of both nodes as ``high_value`` and ``low_value``."""
    for side in ("high", "low"):
        pairs = pairs.join(
            node_values.select(
                F.col("node").alias(side), F.col("value").alias(f"{side}_value")
            ),
            side,
        )
    return pairs


def _compute_overlaps(pairs: pa.Array, words: int) -> list[list[int]]:
    """Return the shared shingle count and the sum of the set sizes for each newline-delimited pair of texts."""
    sets = list(compute_shingle_sets(pc.split_pattern(pairs, "\n").flatten(), words))
    set_pairs = list(zip(sets[::2], sets[1::2]))
    overlaps = [
        len(np.intersect1d(left, right, assume_unique=True))
        for left, right in set_pairs
    ]
    return [overlaps, [len(left) + len(right) for left, right in set_pairs]]
