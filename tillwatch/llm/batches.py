"""Helpers for running vectorised code on executors, slicing text batches to bound memory use."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillwatch.functions.columns import with_column_evaluated_once
from tillwatch.sources.folders import Folder
from tillwatch.sources.scratch import output_folder

SLICE_BYTES = 2**20

_shipped_applications: set[str] = set()


def sanitise_text(col_name: str = "text") -> Column:
    """Cast a column to string, mapping null to an empty string and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``. Texts are never split; a larger text gets its own slice."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    start = 0
    while start < len(texts):
        limit = max_bytes + (cumulative_bytes[start - 1] if start else 0)
        end = max(
            start + 1, int(np.searchsorted(cumulative_bytes, limit, side="right"))
        )
        yield texts[start:end]
        start = end


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into columns, evaluating it only once regardless of downstream filters."""
    temp_name = f"_{uuid4().hex}"
    struct_df = with_column_evaluated_once(df, temp_name, struct_col)
    return struct_df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def with_text_fields(
    df: DataFrame,
    text: Column,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``. ``compute`` takes a slice of texts and returns one sequence per column.

    Only the text column is sent to the Python workers, and no shuffle is needed.
    """
    ship_library(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def to_struct_array(columns: Sequence) -> pa.StructArray:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @F.arrow_udf(return_type)
    def text_fields(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_struct_array(compute(text_slice))
                for text_slice in iter_slices(texts, max_bytes)
            ]
        )

    return with_struct_fields(df, text_fields(text))


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the Python workers once per application, so executors need not have it installed."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_applications:
        return
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder = Folder(spark, output_folder(spark))
    sc.addPyFile(
        folder.write_file(f"{package_dir.name}-{uuid4().hex}.zip", archive.getvalue())
    )
    _shipped_applications.add(sc.applicationId)
