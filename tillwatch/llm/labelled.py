"""Label aggregation and size-limited sampling of labelled rows for training classifiers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import sanitise_text
from tillwatch.sources.scratch import materialize

_OVERSAMPLING = 8


def consensus_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and a boolean ``label`` for each document whose 0/1 labels all agree. Nulls are ignored."""
    label = F.col(label_col).cast("int")
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min(label).alias("least"), F.max(label).alias("greatest")
    )
    return label_ranges.filter(F.col("least") == F.col("greatest")).select(
        "doc_id", (F.col("least") == 1).alias("label")
    )


def hash_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the smallest hashes, independent of partitioning and task retries.

    The pre-filter passes only a small multiple of ``max_rows``, so the final task's input does not grow with the table.
    """
    row_hash = F.xxhash64(*df.columns)
    n_rows = max(df.count(), 1)
    max_hash = (2**64 - 1) * min(_OVERSAMPLING * max_rows, n_rows) // n_rows - 2**63
    return df.filter(row_hash <= max_hash).orderBy(row_hash).limit(max_rows)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Sample distinct full texts and their :func:`consensus_labels`, up to ``max_documents`` and ``max_bytes`` in total."""
    sampled_labels = F.broadcast(
        hash_sample(
            labels.join(docs.select("doc_id"), "doc_id", "left_semi"), max_documents
        )
    )
    texts = (
        docs.select("doc_id", sanitise_text().alias("text"))
        .join(sampled_labels, "doc_id")
        .select("text", "label")
        .distinct()
    )
    texts = materialize(texts.withColumn("key", F.xxhash64("text", "label")))

    keys, remaining_bytes = [], max_bytes
    for key, n_bytes in (
        texts.select("key", F.octet_length("text"))
        .orderBy("key")
        .limit(max_documents)
        .collect()
    ):
        if n_bytes <= remaining_bytes:
            keys.append(key)
            remaining_bytes -= n_bytes
    keys_df = docs.sparkSession.createDataFrame(
        pa.table({"key": pa.array(keys, pa.int64())})
    )
    sample = texts.join(F.broadcast(keys_df), "key").toArrow().sort_by("key")
    return sample["text"].combine_chunks(), sample["label"].to_numpy()
