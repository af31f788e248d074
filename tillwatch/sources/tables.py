"""Parquet tables with atomic writes that are safe to retry.

Every write goes to a hidden staging directory that is then renamed into place. Published data is never modified
or deleted. Like Spark's streaming checkpoints, this requires a file system with atomic renames.

A duplicate write is fully computed before it is discarded, because a stateful stream commits its state
as its rows are computed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.primitives.joins import union_by_name, upsert
from tillwatch.sources.folders import RETIRED, Folder
from tillwatch.sources.inputs import NO_FILE_AGE_LIMIT_OPTIONS, batch_limit_options

BATCH_LOAD = "batch-"
MERGED = "_merged"
MERGE_RECORD = "merge.json"

PARQUET_OPTIONS = {
    # ID and payload columns fall back to plain encoding early; locations and merchants stay dictionary-encoded.
    "parquet.dictionary.page.size": 64 * 1024,
    # The rename commits the write, so no _SUCCESS marker is needed.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}
_MAX_ROWS_PER_FILE = 2_000_000


@dataclass
class Table:
    """A Parquet table, optionally partitioned by ``partition_by``.

    If ``cluster_by`` is set, each write is shuffled to cluster its output files by that column.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: str | None = None
    cluster_by: str | None = None

    def __post_init__(self) -> None:
        self.folder = Folder(self.spark, self.path)
        if isinstance(self.schema, str):
            self.schema = StructType.fromDDL(self.schema)

    def _write(
        self,
        rows: DataFrame,
        staged: Folder,
        *outer_partition_cols: str,
        **aggregates: Column,
    ) -> dict[str, Any]:
        """Write ``rows`` cast to the table schema, with nulls for missing columns. Return observed ``aggregates``."""
        rows = rows.selectExpr(*self._typed(rows.columns), *outer_partition_cols)
        if self.cluster_by:
            # Rebalancing keeps each small cluster in one file and still splits a large one over many tasks.
            rows = rows.hint("rebalance", self.cluster_by)
        if aggregates:
            rows = rows.observe(
                observation := Observation(),
                *(expr.alias(name) for name, expr in aggregates.items()),
            )
        writer = rows.write.options(
            **PARQUET_OPTIONS, maxRecordsPerFile=_MAX_ROWS_PER_FILE
        )
        writer.partitionBy(
            *outer_partition_cols, *filter(None, [self.partition_by])
        ).parquet(staged.path)
        return observation.get if aggregates else {}

    def _refuse_other_layouts(self, partition_col: str) -> None:
        self.folder.partition_values(partition_col)

    def _no_rows(self) -> DataFrame:
        return self.spark.sql(f"SELECT {', '.join(self._typed([]))} LIMIT 0")

    def _typed(self, input_cols: Sequence[str]) -> list[str]:
        field_exprs = (
            (field, f"`{field.name}`" if field.name in input_cols else "NULL")
            for field in self.schema
        )
        return [
            f"CAST({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field, expr in field_exprs
        ]


class Merge(NamedTuple):
    """A compaction manifest: the ``merged`` pieces to read, and the time at which each input piece was ``replaced``."""

    number: int
    merged: list[str]
    replaced: dict[str, float]


class AppendTable(Table):
    """An append-only table of named parts. Appends are idempotent: reusing a part name is a no-op.

    A *piece* is a directory of data files: a part, or one partition of a part. Batch reads use compacted pieces
    instead of those they replaced, whereas streams read only the original parts, so they see each row once.
    """

    def with_columns(self, columns_ddl: str) -> "AppendTable":
        """Return this table with additional columns, which are null in parts written without them."""
        return replace(
            self, schema=StructType([*self.schema, *StructType.fromDDL(columns_ddl)])
        )

    def parts(self) -> list[str]:
        """Return the names of the parts that have not been archived."""
        return self.folder.partition_values("part")

    def is_empty(self) -> bool:
        return not self.parts() and not self.last_merge().merged

    def was_streamed_to(self) -> bool:
        """Return whether any part was written by a stream rather than by a batch load."""
        parts = self.parts() + (self.folder / RETIRED).partition_values("part")
        return not all(part.startswith(BATCH_LOAD) for part in parts)

    def append(self, rows: DataFrame, part: str) -> int:
        """Append ``rows`` and return the number added. Empty input creates no part."""
        with self.folder.staging() as staged:
            row_count = self._write(rows, staged, size=F.count("*"))["size"]
            return row_count if row_count and self._publish(staged, part) else 0

    def append_parts(self, rows: DataFrame, part: Column) -> None:
        """Append ``rows`` as multiple parts in a single write."""
        with self.folder.staging() as staged:
            self._write(rows.withColumn("part", part), staged, "part")
            for name in staged.partition_values("part"):
                self._publish(staged / f"part={name}", name)

    def read(self, *, stamped: bool = False) -> DataFrame:
        """Read all rows. If ``stamped``, add ``stored_at``, the time at which each row became visible."""
        table = self.with_columns("stored_at timestamp") if stamped else self
        return table.read_pieces(self.pieces())

    def pieces(self) -> list[str]:
        """Return the current pieces, relative to the table directory. Raise if the layout is unexpected."""
        original_pieces = [f"part={part}" for part in self.parts()]
        if original_pieces and self.partition_by:
            (self.folder / original_pieces[0]).partition_values(self.partition_by)
            original_pieces = self.folder.glob(self.piece_pattern())
        manifest = self.last_merge()
        return manifest.merged + [
            piece for piece in original_pieces if piece not in manifest.replaced
        ]

    def piece_pattern(self, part: str = "*") -> str:
        return (
            f"part={part}/{self.partition_by}=*"
            if self.partition_by
            else f"part={part}"
        )

    def read_pieces(self, pieces: Sequence[str]) -> DataFrame:
        """Read the given pieces into one DataFrame."""
        dfs = []
        for prefix in ("", f"{MERGED}/"):
            if paths := [
                f"{self.folder.path}/{piece}"
                for piece in pieces
                if piece.startswith(f"{prefix}part=")
            ]:
                reader = self.spark.read.schema(self.schema).option(
                    "basePath", f"{self.folder.path}/{prefix}"
                )
                rows = reader.parquet(*paths, pathGlobFilter="*.parquet")
                if "stored_at" in self.schema.names:
                    rows = rows.withColumn(
                        "stored_at",
                        F.coalesce("stored_at", "_metadata.file_modification_time"),
                    )
                dfs.append(rows.selectExpr(*self.schema.names))
        return union_by_name(*dfs) if dfs else self._no_rows()

    def last_merge(self) -> Merge:
        merged_dir = self.folder / MERGED
        merge_ids = merged_dir.partition_values("part")
        return (
            Merge(**merged_dir.read_json(f"part={merge_ids[-1]}/{MERGE_RECORD}"))
            if merge_ids
            else Merge(-1, [], {})
        )

    def stream(self, parts: str = "*", *, in_steps: bool = True) -> DataFrame:
        """Stream the rows of the matching parts in arrival order, without the partition column."""
        self._refuse_other_layouts("part")
        file_schema = StructType(
            [field for field in self.schema if field.name != self.partition_by]
        )
        options = NO_FILE_AGE_LIMIT_OPTIONS | (
            batch_limit_options(self.spark) if in_steps else {}
        )
        reader = self.spark.readStream.schema(file_schema).options(
            **options, recursiveFileLookup=True
        )
        return reader.parquet(f"{self.folder.path}/{self.piece_pattern(parts)}")

    def live(self) -> DataFrame:
        """:meth:`read` through paths that never change, so that ``REFRESH TABLE`` brings a view of it up to date."""
        self._refuse_other_layouts("part")
        manifest_schema = (
            "number int, merged array<string>, replaced map<string, double>"
        )
        manifests_df = all_files(self.folder / MERGED, manifest_schema, "json")
        latest_pieces = F.max_by(F.concat("merged", F.map_keys("replaced")), "number")
        manifest_pieces_df = manifests_df.agg(latest_pieces.alias("pieces")).select(
            F.explode("pieces").alias("named_piece")
        )

        piece = F.regexp_extract(
            "_metadata.file_path",
            rf"(({MERGED}/)?part=[^/]+(/[^/=]+=[^/]+)?)/[^/]+$",
            1,
        )
        dfs = (
            all_files(root, self.schema) for root in (self.folder, self.folder / MERGED)
        )
        rows = union_by_name(*(df.withColumn("piece", piece) for df in dfs))
        # The manifest is refreshed first, so it never references a piece missing from the data file listing.
        joined_df = F.broadcast(manifest_pieces_df).join(
            rows, F.col("named_piece") == F.col("piece"), "right"
        )
        is_current = (
            F.col("piece").startswith(MERGED) == F.col("named_piece").isNotNull()
        )
        return joined_df.filter(is_current).select(
            *(name for name in self.schema.names if name != self.partition_by)
        )

    def _publish(self, staged: Folder, part: str) -> bool:
        target = self.folder / f"part={part}"
        if target.exists() or (self.folder / f"{RETIRED}/part={part}").exists():
            return False
        # Streams order files by modification time, which also records when the rows became visible.
        staged.stamp("*/*.parquet" if self.partition_by else "*.parquet")
        staged.publish_as(target)
        return True


class SnapshotTable(Table):
    """A versioned table in which each write is a full snapshot. Readers see the latest complete version.

    The last ``VERSIONS_IN_PLACE`` versions stay in place for running queries; older ones are archived.
    """

    VERSIONS_IN_PLACE = 16

    def latest_version(self) -> int | None:
        return max(_versions(self.folder), default=None)

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if there is none."""
        return self._read(_versions(self.folder))

    def live(self) -> DataFrame:
        """The latest version with rows, through a path that never changes, for views that ``REFRESH TABLE`` updates."""
        self._refuse_other_layouts("version")
        version = F.regexp_extract("_metadata.file_path", r"version=(\d+)/[^/]+$", 1)
        rows = all_files(self.folder, self.schema).withColumn("version", version)
        return rows.join(
            rows.agg(F.max("version").alias("version")), "version", "left_semi"
        ).drop("version")

    def replace(self, rows: DataFrame) -> int:
        """Write ``rows`` as the next version and return the row count."""
        return self._publish(rows, _versions(self.folder), size=F.count("*"))["size"]

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], keep: Column | None = None
    ) -> None:
        """Upsert ``rows`` by ``keys``, then filter the result by the ``keep`` predicate, if given.

        This rewrites the whole table, which suits summary tables. If two writers start from one version, one fails.
        """
        versions = _versions(self.folder)
        merged_df = upsert(self._read(versions), rows, keys) if versions else rows
        self._publish(merged_df if keep is None else merged_df.filter(keep), versions)

    def _read(self, versions: Sequence[int]) -> DataFrame:
        if not versions:
            return self._no_rows()
        return self.spark.read.schema(self.schema).parquet(
            f"{self.folder.path}/{version_name(versions[-1])}"
        )

    def _publish(
        self, rows: DataFrame, previous_versions: Sequence[int], **aggregates: Column
    ) -> dict[str, Any]:
        with self.folder.staging() as staged:
            metrics = self._write(rows, staged, **aggregates)
            staged.publish_as(
                self.folder / version_name(max(previous_versions, default=-1) + 1)
            )
        for version in previous_versions[: 1 - self.VERSIONS_IN_PLACE]:
            self.folder.retire(version_name(version))
        return metrics


def batch_part(load_type: str) -> str:
    """Generate a unique part name for a batch load."""
    return f"{BATCH_LOAD}{load_type}-{uuid4().hex}"


def append_routed(
    rows: DataFrame, route: Column, tables: Mapping[str, AppendTable], part: str
) -> dict[str, int]:
    """Append each row to the table selected by ``route`` in a single pass. Return the number added to each table.

    The tables must use the same partitioning and the same file system.
    """
    first_table = next(iter(tables.values()))
    fields = {f.name: f for table in tables.values() for f in table.schema}
    count_exprs = {name: F.count_if(F.col("route") == name) for name in tables}
    with first_table.folder.staging() as staged:
        combined_table = replace(first_table, schema=StructType(list(fields.values())))
        row_counts = combined_table._write(
            rows.withColumn("route", route), staged, "route", **count_exprs
        )
        return {
            name: (
                row_counts[name]
                if row_counts[name] and table._publish(staged / f"route={name}", part)
                else 0
            )
            for name, table in tables.items()
        }


def all_files(
    folder: Folder, schema: StructType | str, file_format: str = "parquet"
) -> DataFrame:
    """Recursively read all published files under ``folder``, creating it if it does not exist."""
    folder.create()
    options = {"recursiveFileLookup": True, "pathGlobFilter": f"*.{file_format}"}
    return folder.spark.read.load(folder.path, file_format, schema, **options)


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Replace the contents of the snapshot table at ``path`` with ``rows`` and read it back."""
    table = SnapshotTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a snapshot table, inferring the schema from its files."""
    if not (versions := _versions(Folder(spark, path))):
        raise FileNotFoundError(f"no table has been written to {path}")
    return spark.read.parquet(f"{path}/{version_name(versions[-1])}")


def write_report(report_df: DataFrame, path: str) -> str:
    """Write a single-row DataFrame as the next version of a JSON report and return its directory."""
    folder = Folder(report_df.sparkSession, path)
    target = folder / version_name(max(_versions(folder), default=-1) + 1)
    with folder.staging() as staged:
        report_df.coalesce(1).write.option("ignoreNullFields", "false").json(
            staged.path
        )
        staged.publish_as(target)
    return target.path


def version_name(version: int) -> str:
    return f"version={version:010d}"


def _versions(folder: Folder) -> list[int]:
    return list(map(int, folder.partition_values("version")))
