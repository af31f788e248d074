"""Helpers for building small synthetic corpora and testing operators on them."""

from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import make_arrow_table, get_physical_plan
from tillwatch.llm.jobs import SCHEMAS

_SYLLABLES = "an be co du el fo gi hu ir jo ka lu mo ne or pi ru sa te ul".split()
_FUNCTION_WORDS = "the of and to in is that for with was".split()


def generate_prose(rng: Random, n_words: int) -> str:
    """Generate sentences that mix synthetic words with English function words."""

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) + "." * (
            rng.random() < 0.1
        )

    return " ".join(generate_word() for _ in range(n_words))


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from tuples with the given number of partitions."""
    names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        make_arrow_table(schema, (dict(zip(names, row)) for row in rows))
    ).repartition(partitions)


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, with sequential ids starting at 0."""
    return table(spark, "doc_id bigint, text string", enumerate(texts), partitions)


def collect_sorted(df: DataFrame) -> list[Row]:
    """Collect all rows, sorted by the first column with nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0] or 0))


def write_corpus(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns of an incompatible type whose names may collide with an operator's own, plus a dotted column."""
    existing_columns = {name.lower() for name in df.columns}
    clashing_columns = {
        name.upper(): F.create_map(F.lit("x"), F.lit(1))
        for name in names
        if name not in existing_columns
    }
    return df.withColumns({**clashing_columns, "a.b": F.lit("mine")})


def check_operator_contract(
    spark: SparkSession,
    operator: Callable[[DataFrame], DataFrame],
    text: str,
    column: str = "text",
) -> dict[str, Row]:
    """Check the contract for operators that add columns, and return the output rows for null, empty and ``text``."""
    rows = [
        (1, None, "null"),
        (2, "", "empty"),
        (3, text, "text"),
        (3, text, "text"),
        (None, text, "text"),
    ]
    input_df = table(
        spark, f"doc_id bigint, {column} string, sample string", rows
    ).checkpoint()
    added_columns = [
        name for name in operator(input_df).columns if name not in input_df.columns
    ]
    result = operator(
        with_clashing_columns(
            input_df, *added_columns, "col", "value", "label", "stratum", "cutoffs"
        )
    )
    result_rows = result.collect()

    assert "Exchange hashpartitioning" not in get_physical_plan(result)
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    assert sorted((row.doc_id or 0, row["a.b"]) for row in result_rows) == [
        (doc_id, "mine") for doc_id in (0, 1, 2, 3, 3)
    ]
    assert (
        len(
            {
                repr([row[name] for name in added_columns])
                for row in result_rows
                if row.sample == "text"
            }
        )
        == 1
    )
    assert operator(input_df.filter(F.col("doc_id") < 0)).collect() == []
    return {row.sample: row for row in result_rows}
