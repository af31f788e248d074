"""Build training batches that minimise padding for a given number of length buckets.

Every sequence is padded to the length of its bucket, so a trainer sees only a few tensor shapes. The bucket lengths
are the exact optimum for the histogram of all sequence lengths.
"""

from collections import deque
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.primitives.ordered import running
from tillwatch.sources.scratch import materialize

_EXPLODE_CHUNK_SIZE = 4096


def optimal_buckets(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` ascending bucket lengths that minimise padding for a sequence length histogram."""
    lengths = sorted(histogram)
    cum_counts = [0, *accumulate(histogram[length] for length in lengths)]
    costs = [0, *(length * count for length, count in zip(lengths, cum_counts[1:]))]
    backpointers = [[0] * len(cum_counts)]
    for _ in range(min(buckets, len(lengths)) - 1):
        costs, starts = _add_bucket(costs, lengths, cum_counts)
        backpointers.append(starts)

    bucket_lengths, end = [], len(lengths)
    while end:
        bucket_lengths.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return bucket_lengths[::-1]


def pack_batches(
    docs: DataFrame,
    max_length: int = 4096,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Pack the tokens of ``docs`` (``doc_id``, ``n_tokens``) into batches and return one row per sequence.

    Each document is split into sequences of ``max_length`` plus a remainder. A sequence has a ``piece`` index,
    ``first_token`` and ``n_tokens``, and is padded to ``bucket_length``. Within a bucket, sequences are assigned in
    pseudo-random order to batches of at most ``token_budget`` tokens, including padding, and only the last batch
    can be partial. ``batch_id`` is contiguous from 0, and ``slot`` is the row index within the batch. The result
    is independent of partitioning.

    A document with a zero, null or negative token count yields one row with 0 tokens and no bucket or batch. Null
    ids are treated like any other id, and each duplicate row gets its own slot. Ties between optimal bucket lengths
    are broken deterministically. Other columns are ignored, and empty input produces no batches.
    """
    if not (0 < max_length <= token_budget and buckets > 0):
        raise ValueError(
            "a batch must hold one sequence of max_length, in at least one bucket"
        )
    token_count = F.greatest(F.col("n_tokens").cast("bigint"), F.lit(0)).alias("tokens")
    distinct_docs = docs.groupBy("doc_id", token_count).agg(
        F.count("*").alias("copies")
    )
    pieces = _repeat_rows(
        distinct_docs,
        "piece",
        F.greatest(F.ceil(F.col("tokens") / max_length), F.lit(1)),
    )
    remaining_tokens = F.col("tokens") - F.col("piece") * max_length
    sequences = materialize(
        pieces.withColumn("n_tokens", F.least(remaining_tokens, F.lit(max_length)))
    )

    # Safe to collect: the histogram has at most max_length rows, regardless of the number of documents.
    histogram = dict(
        sequences.filter(F.col("n_tokens") > 0)
        .groupBy("n_tokens")
        .sum("copies")
        .collect()
    )
    lengths = optimal_buckets(histogram, buckets)
    bucket = F.when(
        F.col("n_tokens") > 0,
        F.size(
            F.filter(_bigint_array(lengths), lambda bound: bound < F.col("n_tokens"))
        ),
    )
    ranked = running(
        sequences.withColumns(
            {
                "bucket": bucket,
                "lot": F.xxhash64("doc_id", "tokens", "piece", F.lit(seed)),
            }
        ),
        keys=["bucket"],
        order=["lot", "doc_id", "tokens", "piece"],
        totals={"rank": F.col("copies")},
        inclusive=False,
    )

    batch_sizes = [token_budget // length for length in lengths]
    offsets = _bucket_batch_offsets(histogram, lengths, batch_sizes)
    length, batch_size, batch_offset = (
        F.get(_bigint_array(values), "bucket")
        for values in (lengths, batch_sizes, offsets)
    )
    rank = F.col("rank") + F.col("copy")
    return _repeat_rows(ranked, "copy", F.col("copies")).select(
        "doc_id",
        "piece",
        (F.col("piece") * max_length).alias("first_token"),
        "n_tokens",
        length.alias("bucket_length"),
        (batch_offset + F.call_function("div", rank, batch_size)).alias("batch_id"),
        (rank % batch_size).alias("slot"),
    )


def _add_bucket(
    costs: list[int], lengths: list[int], cum_counts: list[int]
) -> tuple[list[int], list[int]]:
    """For each prefix of ``lengths``, return the minimum padded size with one more bucket, and that bucket's start.

    A bucket from ``start`` to ``end`` costs ``costs[start] + length * (cum_counts[end] - cum_counts[start])``. This
    is linear in the length, and lengths are ascending, so the optimal start moves along the lower envelope of these
    lines (the convex hull trick).
    """

    def is_dominated(first: int, middle: int, last: int) -> bool:
        lhs = (costs[middle] - costs[first]) * (cum_counts[last] - cum_counts[middle])
        return lhs >= (costs[last] - costs[middle]) * (
            cum_counts[middle] - cum_counts[first]
        )

    def compute_cost(start: int, end: int) -> int:
        return costs[start] + lengths[end - 1] * (cum_counts[end] - cum_counts[start])

    min_costs, starts, envelope = [0], [0], deque()
    for end in range(1, len(cum_counts)):
        while len(envelope) > 1 and is_dominated(envelope[-2], envelope[-1], end - 1):
            envelope.pop()
        envelope.append(end - 1)
        while len(envelope) > 1 and compute_cost(envelope[1], end) <= compute_cost(
            envelope[0], end
        ):
            envelope.popleft()
        min_costs.append(compute_cost(envelope[0], end))
        starts.append(envelope[0])
    return min_costs, starts


def _bucket_batch_offsets(
    histogram: Mapping[int, int], lengths: Sequence[int], batch_sizes: Sequence[int]
) -> list[int]:
    bucket_counts = (
        sum(count for length, count in histogram.items() if lower < length <= upper)
        for lower, upper in zip([0, *lengths], lengths)
    )
    return [
        0,
        *accumulate(
            -(-n_sequences // batch_size)
            for n_sequences, batch_size in zip(bucket_counts, batch_sizes)
        ),
    ]


def _repeat_rows(df: DataFrame, index_col: str, n: Column) -> DataFrame:
    """Repeat each row ``n`` times with a zero-based ``index_col``. Exploding in two steps keeps the arrays small."""
    chunks = df.withColumn(
        index_col, F.explode(F.sequence(F.lit(0), n - 1, F.lit(_EXPLODE_CHUNK_SIZE)))
    )
    return chunks.withColumn(
        index_col,
        F.explode(
            F.sequence(
                index_col, F.least(F.col(index_col) + _EXPLODE_CHUNK_SIZE, n) - 1
            )
        ),
    )


def _bigint_array(values: Sequence[int]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<bigint>")
