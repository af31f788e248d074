"""Jobs that run each corpus operator on a data directory with production settings.

A data directory stores each table in ``SCHEMAS`` as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import (
    decontamination,
    html_text,
    jaccard_join,
    packing,
    pii,
    quality,
    toxicity,
    url_filter,
)
from tillwatch.llm.pii.examples import weak_examples
from tillwatch.llm.pii.patterns import PATTERN_KINDS
from tillwatch.llm.token_counts import PieceCounter, count_tokens
from tillwatch.llm.token_files import read_tokens, write_tokens
from tillwatch.llm.tokenizing import TextEncoder, resolve_vocabulary_path
from tillwatch.llm.url_examples import generate_training_urls
from tillwatch.llm.url_filter import UrlRule
from tillwatch.sources.scratch import materialize, output_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
TOXICITY_THRESHOLD = 0.3
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, keeping only the columns in its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_piece_counter(tokenizer_dir: str | None = None) -> PieceCounter:
    """Load the token counter used for document lengths, with a byte-level vocabulary of 50,000 tokens."""
    return PieceCounter.from_rank_file(
        resolve_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text and list their ``leaks`` as ``item_id:start:end:edits``."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    leaks = _listed("leaks", "item_id", "start", "end", "edits")
    return decontamination.find_leaks(docs, benchmark).select(
        "doc_id", "contaminated", leaks.alias("leaks")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and list its offending sentences. A fixed 25% split is held out from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    scored = toxicity.score_toxicity(
        docs,
        toxicity.fit_toxicity(docs, labels.filter(~is_held_out)),
        TOXICITY_THRESHOLD,
    )
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        _listed("offending", "start", "end").alias("offending"),
    )


def training_batches(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document's sequences to a length bucket, batch and slot."""
    return packing.pack_batches(
        count_tokens(
            read_table(spark, data_dir, "documents"), load_piece_counter(tokenizer_dir)
        )
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = html_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars", "n_dropped_blocks")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern matches, and all ``spans`` as ``kind:start:end``."""
    docs = read_table(spark, data_dir, "documents")
    tagged_docs = pii.find_personal_data(docs, pii.fit_tagger(weak_examples(docs)))

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("base_spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    base_spans, all_spans = (
        _listed(name, "kind", "start", "end") for name in ("base_spans", "spans")
    )
    digest = F.sha2(base_spans, 256).alias("base_sha256")
    return tagged_docs.select(
        "doc_id", *map(count_matches, PATTERN_KINDS), digest, all_spans.alias("spans")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    config = jaccard_join.SimilarityConfig(words=3, percent=90)
    return jaccard_join.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), config
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedily matched subword tokens in each document."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), load_piece_counter(tokenizer_dir)
    )
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token ids to ``output_dir``, read them back, and return each one's offset and checksum."""
    output_dir = output_folder(spark, output_dir)
    vocabulary_path = resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    encoder = TextEncoder.from_file(
        vocabulary_path, drops_white_space=True, folds_words=True
    )
    write_tokens(
        read_table(spark, data_dir, "documents"), output_dir, encoder, END_OF_DOCUMENT
    )
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality signals and whether it passes the cutoffs calibrated for its language."""
    signals = materialize(
        quality.compute_signals(read_table(spark, data_dir, "documents")).drop("text")
    )
    classified = quality.apply_quality_rules(
        signals,
        quality.calibrate_cutoffs(signals, read_table(spark, data_dir, "labels")),
    )
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return classified.select(
        "doc_id",
        *signal_cols,
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled_urls: str | None = None
) -> DataFrame:
    """Allow or block each page. The model is trained on the Parquet table ``labelled_urls``, or on generated examples."""
    model = url_filter.fit_url_model(
        spark.read.parquet(labelled_urls)
        if labelled_urls
        else generate_training_urls(spark)
    )
    classified = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), model, URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def _listed(column: str, *fields: str) -> Column:
    """Format an array of structs as a string, with colons between fields and commas between structs."""
    return F.array_join(
        F.transform(
            column, lambda entry: F.concat_ws(":", *(entry[name] for name in fields))
        ),
        ",",
    )
