"""Rankings and running aggregates that avoid sorting an entire group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillwatch.functions.columns import with_column_evaluated_once
from tillwatch.session import shuffle_tasks

SLICE = "_slice"
MAX_SLICES = 16_384

_SAMPLES_PER_SLICE = 100
_MAX_SAMPLES = 250_000
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def top_ranked(
    rows: DataFrame, order: Sequence[Column], limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1 in ``rank_col``. Only those rows go to a single partition."""
    top_rows = rows.orderBy(*order).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias(rank_col), *rows.columns
    )


def running(
    rows: DataFrame,
    *,
    order: Sequence[str],
    keys: Sequence[str] = (),
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates over each key's rows in ascending ``order``, nulls first.

    Each ``totals`` entry adds the cumulative sum of its expression, including the current row if ``inclusive``.
    Each ``previous`` entry adds the last non-null value of its expression before the current row.

    The window is evaluated within range partitions (slices) and combined with the carryover from the key's
    earlier slices, so it tolerates any key skew. Rows with equal keys and order values land in the same slice, so
    aggregate duplicates first. ``rows`` is scanned several times, so materialize it if it is expensive to compute.
    """
    totals, previous = dict(totals or {}), dict(previous or {})
    partitioner = _RangePartitioner(rows, [*keys, *order])
    sliced_df = partitioner.assign(rows).withColumns({**totals, **previous})
    carryover_df = _compute_slice_carryover(
        sliced_df.filter(partitioner.borders_on(keys)),
        keys,
        order,
        list(totals),
        list(previous),
    )

    slice_window = Window.partitionBy(SLICE, *keys).orderBy(*order)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    sum_window = (
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        if inclusive
        else preceding_window
    )
    partial_df = sliced_df.repartitionById(partitioner.count, SLICE).withColumns(
        {name: F.sum(name).over(sum_window) for name in totals}
        | {
            name: F.last(name, ignorenulls=True).over(preceding_window)
            for name in previous
        }
    )

    # Safe to broadcast: only keys that span a slice boundary have carryover, so there are fewer than MAX_SLICES rows.
    carryover = F.col("_carried")
    join_conditions = [
        F.col(name).eqNullSafe(carryover[name]) for name in (*keys, SLICE)
    ]
    joined = partial_df.join(
        F.broadcast(carryover_df.select(F.struct("*").alias("_carried"))),
        join_conditions,
        "left",
    )
    return joined.withColumns(
        {
            name: F.coalesce(
                F.col(name) + carryover[name], name, carryover[name], F.lit(0)
            )
            for name in totals
        }
        | {name: F.coalesce(name, carryover[name]) for name in previous}
    ).drop(SLICE, "_carried")


class _RangePartitioner:
    """Split an ascending sort order into contiguous slices, one per task, balanced using a bounded sample.

    Unlike with ``repartitionByRange``, the boundaries are embedded in the plan as JSON, so a row's slice is
    deterministic across scans and retries. The boundaries affect load balancing only, never the result.
    """

    def __init__(self, rows: DataFrame, order: Sequence[str]):
        self._position = F.struct(*order)
        sort_keys = rows.select(self._position.alias("position"))
        self._type = sort_keys.schema["position"].dataType

        num_tasks = min(shuffle_tasks(rows.sparkSession), MAX_SLICES)
        sample_size = min(num_tasks * _SAMPLES_PER_SLICE, _MAX_SAMPLES)
        sample = sort_keys.sample(
            min(1.0, sample_size / max(rows.count(), 1)), seed=0
        ).limit(2 * sample_size)
        # Sort after a JSON round trip so the boundaries stay ordered even if serialization alters a value.
        round_tripped = F.from_json(
            F.to_json("position", _MICROSECOND_TIMESTAMP_OPTIONS),
            self._type,
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )
        sorted_sample = sample.agg(
            F.sort_array(F.collect_list(round_tripped)).alias("positions")
        )
        indices = F.transform(
            F.sequence(F.lit(1), F.lit(num_tasks)),
            lambda i: i / num_tasks * F.size("positions"),
        )
        boundaries = F.transform(
            indices,
            lambda index: F.to_json(
                F.get("positions", index.cast("int")), _MICROSECOND_TIMESTAMP_OPTIONS
            ),
        )
        self._cuts: list[str] = sorted_sample.select(
            F.array_compact(boundaries)
        ).first()[0]
        self.count = len(self._cuts) + 1

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column: the number of boundaries at or before each row's sort key."""
        node_index = F.col(SLICE)
        sort_key = F.col("_position")
        sliced_df = with_column_evaluated_once(
            rows, "_position", self._position
        ).withColumn(SLICE, F.lit(0))
        # Unroll the binary search into one projection per level so it uses codegen; Spark would interpret a loop.
        for height in reversed(range(len(self._cuts).bit_length())):
            boundaries = self._array(self._cuts[2**height - 1 :: 2 ** (height + 1)])
            sliced_df = sliced_df.withColumn(
                SLICE,
                2 * node_index
                + F.when(F.get(boundaries, node_index) <= sort_key, 1).otherwise(0),
            )
        return with_column_evaluated_once(sliced_df.drop(sort_key), SLICE, node_index)

    def borders_on(self, keys: Sequence[str]) -> Column:
        """Return whether a row's ``keys`` match either boundary of its slice. Only those keys can span slices."""
        if not keys:
            return F.lit(True)
        boundaries = (
            F.get(self._array(self._cuts), F.col(SLICE) + offset) for offset in (-1, 0)
        )
        return F.xxhash64(*keys).isin(
            *(F.xxhash64(*(boundary[key] for key in keys)) for boundary in boundaries)
        )

    def _array(self, boundaries: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(boundaries)}]"),
            ArrayType(self._type),
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )


def _compute_slice_carryover(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: list[str],
    previous: list[str],
) -> DataFrame:
    """For each slice after a key's first, return the totals and last non-null values of its earlier slices."""
    per_slice = sliced_df.groupBy(SLICE, *keys).agg(
        *(F.sum(name).alias(name) for name in totals),
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(*order))).alias(
                name
            )
            for name in previous
        ),
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return per_slice.select(
        *keys,
        SLICE,
        F.count("*").over(preceding_window).alias("_earlier_slices"),
        *(F.sum(name).over(preceding_window).alias(name) for name in totals),
        *(
            F.last(name, ignorenulls=True).over(preceding_window).alias(name)
            for name in previous
        ),
    ).filter(F.col("_earlier_slices") > 0)
