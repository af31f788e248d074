"""Test that quality signals are exact and only holdout-validated cutoffs are applied. All text is synthetic."""

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_sorted,
    make_documents_df,
    check_operator_contract,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.support import get_physical_plan
from tillwatch.llm.quality import (
    RiskBound,
    binomial_cdf,
    calibrate_cutoffs,
    apply_quality_rules,
    compute_signals,
)

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_signals(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_prose_with_symbols(rng: Random, symbol_rate: float) -> str:
    return " ".join(
        word + "###" * (rng.random() < symbol_rate)
        for word in generate_prose(rng, 60).split()
    )


def make_labels_df(spark, rows):
    return table(spark, "doc_id bigint, quality int", rows)


@pytest.fixture(scope="module")
def calibrated(spark):
    """Return signals and calibrated cutoffs for a corpus whose low-quality documents have many symbols.

    Some good documents in ``code`` also have many symbols, and ``rare`` has too few labels to calibrate.
    """
    rng, rows = Random(0), []
    for lang, n_good, n_bad, symbol_rate in (
        ("en", 2000, 1500, 0.02),
        (None, 300, 50, 0.02),
        ("rare", 20, 20, 0.02),
    ):
        rows += [
            (generate_prose_with_symbols(rng, symbol_rate), lang, 1)
            for _ in range(n_good)
        ]
        rows += [(generate_prose_with_symbols(rng, 0.9), lang, 0) for _ in range(n_bad)]
    rows += [
        (generate_prose_with_symbols(rng, 0.9 if i % 8 == 0 else 0.02), "code", 1)
        for i in range(300)
    ]
    docs_df = table(
        spark,
        "doc_id bigint, text string, lang string, good int",
        ((n, *row) for n, row in enumerate(rows)),
    )
    signals_df = compute_signals(
        with_clashing_columns(docs_df, "label", "values", "stratum", "quality")
    ).checkpoint()
    return signals_df, calibrate_cutoffs(
        signals_df, docs_df.select("doc_id", F.col("good").alias("quality"))
    )


def test_signals_match_brute_force(spark):
    rng, fragments = Random(0), [
        "a",
        "a",
        "b",
        "A",
        "é😀",
        "#",
        "<|",
        "\xa0",
        "\x85",
        *"    \n\n\t\r\x0b\x0c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(400)]
    fifty_words = [f"w{i}" for i in range(50)]
    texts += [
        None,
        "a a a",
        "a a a a",
        " ".join(fifty_words),
        " ".join(fifty_words[1:]),
        " ".join([*fifty_words, *["x"] * 50]),
    ]
    results = collect_sorted(
        compute_signals(make_documents_df(spark, texts)).select("doc_id", *SIGNALS)
    )
    assert [row[1:] for row in results] == list(map(plain_signals, texts))


@pytest.mark.parametrize(
    "successes, trials", [(0, 1), (0, 90), (3, 200), (7, 7), (9800, 200_000)]
)
def test_binomial_cdf_matches_reference(spark, successes, trials):
    def binomial_pmf(count: int) -> float:
        log_coefficient = (
            math.lgamma(trials + 1)
            - math.lgamma(count + 1)
            - math.lgamma(trials - count + 1)
        )
        return math.exp(
            log_coefficient + count * math.log(0.05) + (trials - count) * math.log(0.95)
        )

    cdf = binomial_cdf(
        F.lit(successes).cast("bigint"), F.lit(trials).cast("bigint"), 0.05
    )
    assert spark.range(1).select(cdf).first()[0] == pytest.approx(
        sum(map(binomial_pmf, range(successes + 1))), rel=1e-6
    )


def test_each_stratum_uses_only_holdout_validated_cutoffs(calibrated):
    signals_df, cutoffs_df = calibrated
    cutoffs_by_stratum = {row.stratum: row for row in cutoffs_df.collect()}
    assert cutoffs_by_stratum.keys() == {"en", None, "code"}
    assert cutoffs_by_stratum["en"].slack == 1 < cutoffs_by_stratum["code"].slack
    assert all(
        row.p_value <= (1 - RiskBound().confidence) / 4
        for row in cutoffs_by_stratum.values()
    )

    pass_rates_df = (
        apply_quality_rules(signals_df, cutoffs_df)
        .groupBy("lang", "good")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    pass_rates = {
        (lang, is_good): rate for lang, is_good, rate in pass_rates_df.collect()
    }
    assert all(rate >= 0.95 for (_, is_good), rate in pass_rates.items() if is_good)
    assert (pass_rates["en", 0], pass_rates[None, 0], pass_rates["rare", 0]) == (
        0,
        0,
        1,
    )


def test_value_equal_to_cutoff_passes(spark):
    text = " ".join(f"w{i:02}#" for i in range(50))
    signals_df = compute_signals(
        make_documents_df(spark, [text, text + "#"]).withColumn("lang", F.lit("en"))
    )
    cutoffs_df = spark.createDataFrame(
        [("en", {"symbol_share": 0.25})], "stratum string, cutoffs map<string, double>"
    )
    verdicts = [
        (row.kept, row.failed_rules)
        for row in collect_sorted(apply_quality_rules(signals_df, cutoffs_df))
    ]
    assert verdicts == [(True, []), (False, ["symbol_share"])]


def test_no_python_runs_on_executors(calibrated, data_dirs, spark):
    plan = get_physical_plan(
        apply_quality_rules(
            compute_signals(
                spark.read.parquet(f"{data_dirs['sample']}/documents.parquet")
            ),
            calibrated[1],
        )
    )
    assert not re.search("Python|Arrow|Pandas|RDD", plan)


def test_handles_edge_case_rows(spark, calibrated):
    long_text = generate_prose(Random(1), 150_000)
    results = check_operator_contract(
        spark,
        lambda df: apply_quality_rules(
            compute_signals(df), calibrated[1], stratum="sample"
        ),
        long_text,
    )
    assert all(
        tuple(row[name] for name in SIGNALS) == plain_signals(row.text)
        for row in results.values()
    )
    assert (results["null"].kept, results["empty"].kept, results["text"].kept) == (
        False,
        False,
        True,
    )


@pytest.mark.parametrize(
    "size, given",
    [(0, []), (3, []), (3, [(0, None), (None, 1), (1, 0), (1, 1), (2, 0)])],
)
def test_only_base_rules_apply_without_usable_labels(spark, size, given):
    signals_df = compute_signals(
        make_documents_df(
            spark, [generate_prose_with_symbols(Random(n), 1) for n in range(size)]
        ).withColumn("lang", F.lit("en"))
    )
    assert [
        row.kept
        for row in apply_quality_rules(
            signals_df, calibrate_cutoffs(signals_df, make_labels_df(spark, given))
        ).collect()
    ] == [True] * size
