"""Caching and materialization of intermediate results.

Materialized results are written to the cluster's shared checkpoint directory, so they survive executor loss.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwatch.session import is_local, overridden
from tillwatch.sources.folders import Folder, TemporaryFolder


def shared_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without one."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, folder: str | None = None) -> str:
    """Return ``folder`` if given, else a new directory under the shared root that is deleted on application exit."""
    return str(folder) if folder else Folder(spark, shared_root(spark)).temporary().path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary table on shared storage and read it back.

    This truncates the lineage, keeps values stable across task retries, and gives the planner accurate size statistics.
    """
    return _store(rows, output_folder(rows.sparkSession))


def materialize_observed(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the values of ``aggregates``, computed in the same pass."""
    return _store_observed(rows, output_folder(rows.sparkSession), aggregates)


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count, computed in the same pass."""
    materialized_df, metrics = materialize_observed(rows, size=F.count("*"))
    return materialized_df, metrics["size"]


class IterationState:
    """Materialized state of a loop where each iteration needs only the previous one. At most two are stored at once."""

    def __init__(self, spark: SparkSession):
        self._root = Folder(spark, shared_root(spark))
        self._latest: TemporaryFolder | None = None

    def advance(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :func:`materialize_observed`, but then delete the previous call's result, making it unreadable."""
        folder = self._root.temporary()
        result = _store_observed(rows, folder.path, aggregates)
        if self._latest:
            self._latest.release()
        self._latest = folder
        return result


@contextmanager
def cached(rows: DataFrame, **aggregates: Column) -> Iterator[dict[str, Any]]:
    """Cache a bounded micro-batch for the duration of the context, and yield its row count and ``aggregates``.

    The lineage is preserved, so partitions lost with an executor are recomputed.
    """
    # Compressing a cache that is read twice costs more than both reads.
    with overridden(
        rows.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        try:
            agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
            yield rows.persist().agg(F.count("*").alias("size"), *agg_exprs).collect()[
                0
            ].asDict()
        finally:
            rows.unpersist()


def _store(rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _store_observed(
    rows: DataFrame, folder: str, aggregates: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    materialized_df = _store(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        folder,
    )
    return materialized_df, observation.get
