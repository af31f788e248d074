"""Build training batches from raw documents: filter by quality, deduplicate, decontaminate, redact and pack.

Each stage takes the session, the previous stage's output, and the data directory containing ``labels`` and
``benchmark``. All but the last return the ``documents`` schema; extra columns are dropped regardless of their
names. Every stage returns an empty table for empty input, and long texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import decontamination, jaccard_join, packing, pii, quality
from tillwatch.llm.jobs import load_piece_counter, read_table
from tillwatch.llm.pii.examples import weak_examples
from tillwatch.llm.token_counts import count_tokens
from tillwatch.sources.scratch import materialize

_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Null language is its own stratum."""
    docs = docs.select(*_COLUMNS)
    labels = read_table(spark, sf_dir, "labels")
    cutoffs = quality.calibrate_cutoffs(
        quality.compute_labelled_signals(docs, labels), labels
    )
    return (
        quality.apply_quality_rules(quality.compute_signals(docs), cutoffs)
        .filter("kept")
        .select(*_COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles).

    Duplicate rows are reduced to one, null ids rank last, and texts without words never match.
    """
    return jaccard_join.drop_near_duplicates(
        docs.select(*_COLUMNS), jaccard_join.SimilarityConfig(words=5, percent=80)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Null and empty texts are kept."""
    flagged_df = decontamination.find_leaks(
        docs.select(*_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select(*_COLUMNS)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    docs = docs.select(*_COLUMNS)
    redacted_df = pii.redact_personal_data(docs, pii.fit_tagger(weak_examples(docs)))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *_COLUMNS
    )


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a bucket, batch and slot to each sequence of each row. A text with no tokens gets a row with no batch."""
    return packing.pack_batches(
        count_tokens(docs.select("doc_id", "text"), load_piece_counter())
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written as Parquet and read back for the next.

    If ``output_dir`` is set, outputs are saved there by stage name, so that ``personal_data`` contains the texts
    that the batches refer to; nothing is overwritten. Otherwise they go to the cluster's shared scratch space.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        if output_dir:
            result.write.parquet(f"{output_dir}/{name}")
            docs = spark.read.parquet(f"{output_dir}/{name}")
        else:
            docs = materialize(result)
    return docs
