"""Quality filters with cutoffs calibrated to bound the false rejection rate in every stratum.

The labelled documents are split into a training set, used to propose a cutoff for each rule, and a holdout set. The
proposal and increasingly lenient multiples of it are evaluated on the holdout with exact binomial tests, and each
stratum gets the strictest that passes (Angelopoulos et al., "Learn then Test", 2021). The significance level is
Bonferroni-corrected across strata. Within a stratum, rejections decrease monotonically, so its tests form a fixed
sequence that needs no further correction. Everything here is a DataFrame expression: no Python runs on the executors.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.batches import sanitise_text, with_struct_fields
from tillwatch.llm.labelled import consensus_labels
from tillwatch.primitives.joins import broadcast_if_small
from tillwatch.sources.scratch import materialize, materialize_counted

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3
_GRID_STEPS = 400
_TERMS_PER_BATCH = 4096


class Rule(NamedTuple):
    """Rejects a document whose ``count`` per ``unit`` exceeds a cutoff, found by grid search from 0 to ``ceiling``."""

    count: str
    unit: str
    ceiling: float = 1.0

    @property
    def value(self) -> Column:
        return F.col(self.count) / F.greatest(self.unit, F.lit(1))


RULES = {
    "symbol_share": Rule("n_symbols", "word_chars"),
    "duplicate_line_share": Rule("n_dup_lines", "n_lines"),
    "repeated_word_share": Rule("n_repeat_words", "n_words"),
    "mean_word_length": Rule("word_chars", "n_words", 40.0),
}


@dataclass(frozen=True)
class RiskBound:
    """Bounds the share of good documents rejected in every stratum by ``false_rejection``, with ``confidence``.

    The guarantee covers distinct texts that pass the base rules and are distributed like the labelled ones. A proposed
    cutoff rejects a good document only in exchange for more than ``good_weight`` bad ones. ``slacks`` are the
    multipliers of the proposed cutoffs to test.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    holdout_percent: int = 75
    good_weight: int = 10
    slacks: tuple[float, ...] = (1.0, 1.05, 1.1, 1.2, 1.35, 1.5, 2.0, 3.0, 5.0, 10.0)


def compute_signals(docs: DataFrame) -> DataFrame:
    """Add quality signal columns for ``text`` in one scan without a shuffle. Words are split on ASCII whitespace.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (non-blank), ``n_dup_lines`` (duplicates of an earlier
    line), ``n_repeat_words`` (words in a repeated trigram), ``text_hash`` and ``base_failed`` (too few words, or too
    many repeated words). Null or empty text gets zero counts and fails the base rules. Long texts are not truncated.
    """

    def build_signals(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        fields = (count.cast("bigint").alias(name) for name, count in counts.items())
        return F.struct(*fields, F.xxhash64(text).alias("text_hash"))

    def extract_signals(text: Column) -> Column:
        words = F.regexp_extract_all(text, F.lit(_WORD), 0)
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
        return _evaluate_once(
            words,
            lambda words: _evaluate_once(
                lines, lambda lines: build_signals(text, words, lines)
            ),
        )

    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    signals = with_struct_fields(docs, _evaluate_once(sanitise_text(), extract_signals))
    return signals.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def compute_labelled_signals(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Run :func:`compute_signals` on only the documents :func:`calibrate_cutoffs` needs, if signals are not stored."""
    labelled_ids, n_labelled = materialize_counted(
        consensus_labels(labels, "quality").select("doc_id")
    )
    return compute_signals(
        docs.join(broadcast_if_small(labelled_ids, n_labelled), "doc_id", "left_semi")
    )


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskBound = RiskBound(),
) -> DataFrame:
    """Calibrate cutoffs from document ``signals`` and all their ``labels`` (``doc_id``, ``quality`` 1 for good).

    Returns one row per certified ``stratum``: its ``cutoffs`` by rule, their ``slack``, the holdout's ``n_good`` and
    ``n_rejected`` counts, and the test's ``p_value``. A stratum with too few labels has no row, and a rule that does
    not separate bad documents from good has no cutoff. Null is treated as a regular stratum. Texts are deduplicated,
    and null ids, null labels and conflicting labels are excluded.
    """
    values = F.array(*(rule.value for rule in RULES.values())).alias("values")
    base_passed = signals.filter(~F.col("base_failed"))
    rule_values = base_passed.select(
        "doc_id", F.col(stratum).alias("stratum"), "text_hash", values
    )
    labelled = materialize(
        rule_values.join(consensus_labels(labels, "quality"), "doc_id")
        .drop("doc_id")
        .distinct()
    )
    is_held_out = F.pmod("text_hash", F.lit(100)) < risk.holdout_percent
    proposed_cutoffs = _propose_cutoffs(labelled.filter(~is_held_out), risk.good_weight)
    return materialize(
        _certify_cutoffs(
            labelled.filter(is_held_out & F.col("label")), proposed_cutoffs, risk
        )
    )


def apply_quality_rules(
    signals: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add ``failed_rules`` and ``kept``, which is false if the base rules or any calibrated rule fail.

    A value equal to its cutoff passes, and a stratum without cutoffs uses only the base rules. Each row is evaluated
    independently, so null ids, duplicate rows and empty tables pass through.
    """
    temp_col = f"_{uuid4().hex}"
    cutoff_lookup = broadcast_if_small(
        cutoffs.select(F.struct("stratum", "cutoffs").alias(temp_col)), cutoffs.count()
    )
    joined = signals.join(
        cutoff_lookup, F.col(stratum).eqNullSafe(F.col(temp_col)["stratum"]), "left"
    )
    failures = (
        F.when(rule.value > F.col(temp_col)["cutoffs"][name], name)
        for name, rule in RULES.items()
    )
    evaluated = joined.withColumn(
        "failed_rules", F.array_compact(F.array(*failures))
    ).drop(temp_col)
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial P(X <= ``successes``). Each term is derived from the previous one in log space."""

    def make_state(log_term: Column, total: Column) -> Column:
        return F.struct(log_term.alias("log_term"), total.alias("total"))

    def add_term(acc: Column, k: Column) -> Column:
        ratio = (
            F.greatest(trials - k, F.lit(1))
            / (k + 1)
            * (probability / (1 - probability))
        )
        return make_state(
            acc["log_term"] + F.log(ratio), acc["total"] + F.exp(acc["log_term"])
        )

    def add_batch(acc: Column, start: Column) -> Column:
        return F.aggregate(
            F.sequence(start, F.least(start + _TERMS_PER_BATCH - 1, successes)),
            acc,
            add_term,
        )

    batch_starts = F.sequence(F.lit(0), successes, F.lit(_TERMS_PER_BATCH))
    return F.aggregate(
        batch_starts,
        make_state(trials * math.log1p(-probability), F.lit(0.0)),
        add_batch,
    )["total"]


def _propose_cutoffs(labelled: DataFrame, good_weight: int) -> dict[str, float]:
    """Return the midpoint of each rule's highest-gain range of grid cutoffs, omitting rules with no positive gain."""
    ceiling = F.array(*(F.lit(rule.ceiling) for rule in RULES.values()))[F.col("rule")]
    step = F.least(
        F.ceil(F.col("value") / ceiling * _GRID_STEPS), F.lit(_GRID_STEPS + 1)
    ).alias("step")
    rule_values = labelled.select(
        "label", F.posexplode("values").alias("rule", "value")
    )
    rejection_gain = F.when(F.col("label"), -good_weight).otherwise(1)
    histogram = rule_values.groupBy("rule", step).agg(
        F.sum(rejection_gain).alias("worth")
    )

    # Any cutoff from the next lower non-empty step to just below this one rejects the same documents.
    desc_window = Window.partitionBy("rule").orderBy(F.col("step").desc())
    midpoint = (F.lead("step").over(desc_window) + F.col("step") - 1) / 2
    gains = histogram.select(
        "rule", F.sum("worth").over(desc_window).alias("gain"), midpoint.alias("middle")
    )
    candidates = gains.filter((F.col("gain") > 0) & F.col("middle").isNotNull())
    best_cutoffs = candidates.groupBy("rule").agg(
        F.max(F.struct("gain", "middle"))["middle"] * ceiling / _GRID_STEPS
    )
    return {
        list(RULES)[rule_index]: cutoff
        for rule_index, cutoff in sorted(best_cutoffs.collect())
    }


def _certify_cutoffs(
    good_docs: DataFrame, proposed_cutoffs: dict[str, float], risk: RiskBound
) -> DataFrame:
    cutoffs = {
        name: F.col("slack") * cutoff for name, cutoff in proposed_cutoffs.items()
    }
    exceeded = (
        F.col("values")[list(RULES).index(name)] > cutoff
        for name, cutoff in cutoffs.items()
    )
    grouped = good_docs.withColumn(
        "slack", F.explode(F.lit(list(risk.slacks)))
    ).groupBy("stratum", "slack")
    tests, n_tests = materialize_counted(
        grouped.agg(
            F.count("*").alias("n_good"),
            F.count_if(reduce(or_, exceeded, F.lit(False))).alias("n_rejected"),
        )
    )

    n_strata = max(n_tests // len(set(risk.slacks)), 1)
    tests = tests.withColumn(
        "p_value",
        binomial_cdf(F.col("n_rejected"), F.col("n_good"), risk.false_rejection),
    )
    passed = tests.filter(F.col("p_value") <= (1 - risk.confidence) / n_strata)
    strictest = passed.groupBy("stratum").agg(
        F.min(F.struct("slack", "n_good", "n_rejected", "p_value")).alias("test")
    )
    cutoff_map = F.create_map(
        *(F.lit(part) for entry in cutoffs.items() for part in entry)
    ).cast("map<string, double>")
    return strictest.select("stratum", "test.*").withColumn("cutoffs", cutoff_map)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it on every lambda call."""
    return F.transform(F.array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes equal n-grams adjacent. A fast integer sort (hash in the high bits, position in the low bits) finds
    candidate duplicates. Only those are sorted again by their text, so hash collisions do not affect the result.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW)]

    def encode_ngram(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start

    def decode_ngram(ngram_key: Column) -> Column:
        start = ngram_key.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    ngram_keys = F.transform(
        F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW), encode_ngram
    )
    candidates = _find_duplicate_entries(
        ngram_keys, lambda entry: F.shiftright(entry, 32)
    )
    starts = _find_duplicate_entries(
        F.transform(candidates, decode_ngram), lambda entry: entry["words"]
    )["start"]
    covered_positions = F.flatten(
        F.transform(
            starts, lambda start: F.sequence(start, start + (_REPEAT_WINDOW - 1))
        )
    )
    return F.when(
        F.size(words) > _REPEAT_WINDOW, F.size(F.array_distinct(covered_positions))
    ).otherwise(0)


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate ``key``, which must be the entries' leading sort key."""

    def select_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, index - 1)),
                key(F.get(sorted_entries, index + 1)),
            )

        return F.filter(sorted_entries, is_duplicate)

    return _evaluate_once(F.sort_array(entries), select_duplicates)
