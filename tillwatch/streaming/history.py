"""State tables that batch handlers store alongside their checkpoint. Writes are idempotent on micro-batch replay."""

from collections.abc import Collection, Iterable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.primitives.joins import union_by_name
from tillwatch.sources.folders import RETIRED
from tillwatch.sources.tables import Table, version_name

_METADATA_FILE = "_notes.json"
_ALL_DATES = "all"


class RunningTotals(Table):
    """Running sums and maxima per key, with one version per micro-batch.

    If ``date_column`` names one of the keys, each version stores only the dates affected by its batch, and its
    metadata maps every other date to the version that holds its latest totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        keys: str,
        sums: str,
        maxima: str = "",
        date_column: str = "",
    ):
        super().__init__(spark, path, ", ".join(filter(None, (keys, sums, maxima))))
        self._keys = StructType.fromDDL(keys).names
        sum_columns = StructType.fromDDL(sums).names
        measures = (name for name in self.schema.names if name not in self._keys)
        self._merged = [
            (F.sum if name in sum_columns else F.max)(name).alias(name)
            for name in measures
        ]
        self._date = date_column or repr(_ALL_DATES)

    def notes(self, batch_number: int) -> dict[str, Any]:
        """Return the metadata of the latest version before ``batch_number``."""
        prev_dirs = (
            self.folder / version_name(version)
            for version in reversed(range(batch_number))
        )
        return next(
            (
                folder.read_json(_METADATA_FILE)
                for folder in prev_dirs
                if folder.exists()
            ),
            {"versions": {}},
        )

    def add(
        self,
        changes_df: DataFrame,
        batch_number: int,
        dates: Collection[date] = (),
        **metadata: Any,
    ) -> DataFrame:
        """Merge a batch's ``changes_df``, whose rows fall on ``dates``, and return those dates' updated totals."""
        versions = self.notes(batch_number)["versions"]
        affected_days = list(map(str, dates)) or [_ALL_DATES]
        if prev_versions := {
            day: versions[day] for day in affected_days if day in versions
        }:
            paths = {
                f"{self.folder.path}/{version_name(version)}"
                for version in prev_versions.values()
            }
            in_list = ", ".join(
                f"'{day} {version}'" for day, version in prev_versions.items()
            )
            schema = StructType(list(self.schema)).add("version", "long")
            stored_df = (
                self.spark.read.schema(schema)
                .option("basePath", self.folder.path)
                .parquet(*paths)
            )
            changes_df = union_by_name(
                stored_df.filter(f"concat({self._date}, ' ', version) IN ({in_list})"),
                changes_df,
            )

        target_dir = self.folder / version_name(batch_number)
        with self.folder.staging() as staging_dir:
            self._write(changes_df.groupBy(*self._keys).agg(*self._merged), staging_dir)
            staging_dir.write_json(
                _METADATA_FILE,
                {
                    "versions": versions | dict.fromkeys(affected_days, batch_number),
                    **metadata,
                },
            )
            if not target_dir.exists():
                staging_dir.publish_as(target_dir)
        return self.spark.read.schema(self.schema).parquet(target_dir.path)


class DatePartitionedLog(Table):
    """A log partitioned by date, so reads list only the requested partitions."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, date_column: str
    ):
        super().__init__(
            spark, path, schema, partition_by=date_column, cluster_by=date_column
        )

    def append(self, df: DataFrame, batch_number: int) -> list[date]:
        """Append a batch's rows and return their dates. A replay writes only the missing partitions."""
        with self.folder.staging() as staging_dir:
            self._write(df, staging_dir)
            days = staging_dir.partition_values(self.partition_by)
            for day in days:
                target_dir = (
                    self.folder / f"{self.partition_by}={day}/batch={batch_number}"
                )
                if not target_dir.exists():
                    (staging_dir / f"{self.partition_by}={day}").publish_as(target_dir)
        return [date.fromisoformat(day) for day in days]

    def days_between(self, start_date: date, end_date: date) -> list[date]:
        """Return the existing partition dates from ``start_date`` to ``end_date``, inclusive."""
        partition_dates = map(
            date.fromisoformat, self.folder.partition_values(self.partition_by)
        )
        return [day for day in partition_dates if start_date <= day <= end_date]

    def read(self, days: Iterable[date]) -> DataFrame:
        """Read the given date partitions, which must exist. ``batch`` identifies the batch that wrote each row."""
        if not (
            paths := [f"{self.folder.path}/{self.partition_by}={day}" for day in days]
        ):
            return self._no_rows().withColumn("batch", F.lit(None).cast("long"))
        schema = StructType(list(self.schema)).add("batch", "long")
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def retire_before(self, cutoff_date: date) -> None:
        """Move partitions older than ``cutoff_date`` to the retired directory."""
        for day in self.days_between(date.min, cutoff_date):
            partition = f"{self.partition_by}={day}"
            if (
                day < cutoff_date
                and not (self.folder / f"{RETIRED}/{partition}").exists()
            ):
                self.folder.retire(partition)
