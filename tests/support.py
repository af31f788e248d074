"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.plans import sql
from tillwatch.sources.inputs import SCHEMAS


def make_arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dictionaries, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_input_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the schema of the given input table."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS[table], rows), SCHEMAS[table])


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the input tables as Parquet and return the directory path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_message_row(
    offset: int, ingested_at: datetime = datetime(2024, 1, 29, 12), **overrides: object
) -> dict:
    """Build a topic row with a synthetic transaction that is valid for Silver unless ``overrides`` invalidate it."""
    payload = json.dumps(
        {
            "transaction_id": f"T{offset}",
            "amount": 10,
            "timestamp": "2024-01-29T11:00",
            **overrides,
        }
    )
    return {
        "source_partition": 0,
        "source_offset": offset,
        "ingestion_timestamp": ingested_at,
        "message": payload,
    }


def write_stream_file(
    rows: pa.Table | Iterable[Mapping], data_dir: Path, table: str, file_index: int
) -> Path:
    """Add a Parquet file to a table atomically, since a streaming query may be reading it."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(SCHEMAS[table], rows),
        table_dir / "_incomplete",
    )
    return (table_dir / "_incomplete").rename(table_dir / f"wave-{file_index}.parquet")


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def query_rows(data_dir: str, query: str) -> list[dict]:
    """Return the rows of a query, which may reference shared tables such as ``bronze`` and ``silver``."""
    return run_sql(data_dir, sql.with_shared_tables(query)).to_pylist()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, with a small tolerance for floating-point values."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result_df: DataFrame, statement_name: str, data_dir: str
) -> None:
    """Assert that a job's result has the same columns, types and rows as the named SQL statement's result."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql.load_statement(statement_name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
