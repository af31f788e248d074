"""URL classification by explicit rules, falling back to logistic regression on hashed character n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import arrays
from tillwatch.llm.batches import sanitise_text, with_struct_fields, with_text_fields
from tillwatch.llm.labelled import hash_sample

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_SIZES = (3, 4, 5, 6)
_HASH_BITS = 20


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket. Host and path n-grams are hashed separately."""

    weights: np.ndarray
    intercept: float

    def score(self, addresses: pa.Array) -> np.ndarray:
        """Return the probability that each address should be blocked."""
        logits = np.full(len(addresses), self.intercept)
        for row_indices, buckets in _grams(addresses):
            logits += np.bincount(row_indices, self.weights[buckets], len(addresses))
        return _sigmoid(logits)


def fit_url_model(
    labelled_df: DataFrame,
    max_urls: int = 20_000,
    max_chars: int = 300,
    l2_penalty: float = 0.3,
    iterations: int = 300,
) -> UrlModel:
    """Fit an L2-regularised logistic regression on a DataFrame of ``url`` and a boolean ``blocked`` label.

    Training uses a hash sample of at most ``max_urls`` distinct examples. Rows with a null or a URL longer than
    ``max_chars`` are dropped. If no examples remain, the model allows every URL.
    """
    examples_df = (
        labelled_df.select("url", F.col("blocked").cast("boolean"))
        .dropna()
        .filter(F.length("url") <= max_chars)
    )
    examples_df = (
        _with_host_and_path(examples_df)
        .select(_concat_host_and_path().alias("address"), "blocked")
        .distinct()
    )
    sample = hash_sample(examples_df, max_urls).toArrow()
    weights = np.zeros(2**_HASH_BITS, np.float32)
    if not sample.num_rows:
        return UrlModel(weights, -np.inf)

    labels = sample["blocked"].to_numpy()
    row_indices, buckets = map(np.concatenate, zip(*_grams(sample["address"])))
    active_buckets, col_indices = np.unique(buckets, return_inverse=True)
    # AdaGrad adapts the learning rate to both rare and common n-grams. The last coefficient is the intercept.
    coefficients = np.zeros(len(active_buckets) + 1)
    squared_gradient_sums = np.ones(len(active_buckets) + 1)
    for _ in range(iterations):
        errors = (
            _sigmoid(
                np.bincount(row_indices, coefficients[col_indices], len(labels))
                + coefficients[-1]
            )
            - labels
        )
        gradient = np.append(
            np.bincount(col_indices, errors[row_indices], len(active_buckets))
            + l2_penalty * coefficients[:-1],
            errors.sum(),
        )
        squared_gradient_sums += gradient**2
        coefficients -= 0.5 * gradient / np.sqrt(squared_gradient_sums)
    weights[active_buckets] = coefficients[:-1]
    return UrlModel(weights, float(coefficients[-1]))


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify ``url``, adding ``host``, ``path``, the model ``score``, any matching ``rule`` and the ``verdict``.

    The longest matching rule takes precedence; ties go to the longer host, then to the blocking rule. If no rule
    matches, a score at or above ``threshold`` blocks the URL. A URL that is null or has no ``://`` has an empty host
    and path, matches no rule, and gets the model's base rate. Long URLs are not truncated. This is a single scan with
    no shuffle and depends only on the URL, so skewed hosts, null ids, duplicate rows and empty tables pass through.
    """
    broadcast_model = pages_df.sparkSession.sparkContext.broadcast(model)
    parsed_df = _with_host_and_path(pages_df)
    scored_df = with_text_fields(
        parsed_df,
        _concat_host_and_path(),
        "score double",
        lambda addresses: [broadcast_model.value.score(addresses)],
    )

    def build_decision(rule: str | None, verdict: Column | str) -> Column:
        return F.struct(
            F.lit(rule).cast("string").alias("rule"), F.lit(verdict).alias("verdict")
        )

    def apply_rule(rule: UrlRule) -> Column:
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(is_match, build_decision(rule.host + rule.path, rule.verdict))

    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    model_decision = build_decision(
        None, F.when(F.col("score") >= threshold, "block").otherwise("allow")
    )
    return with_struct_fields(
        scored_df, F.coalesce(*map(apply_rule, sorted_rules), model_decision)
    )


def _with_host_and_path(pages_df: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(sanitise_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return pages_df.withColumns(
        {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )


def _concat_host_and_path() -> Column:
    """Concatenate host and path with a delimiter that neither can contain."""
    return F.concat("host", F.lit("#"), "path")


def _grams(addresses: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hash buckets per n-gram size. Punctuation becomes spaces to normalise word boundaries."""
    parts = [
        f" {part}" for address in addresses.to_pylist() for part in address.split("#")
    ]
    code_points, offsets = arrays.code_points(parts)
    normalised_codes = arrays.fold_code_points(code_points).astype(np.uint64)
    part_indices = np.repeat(np.arange(len(parts)), np.diff(offsets))
    for ngram_size in _NGRAM_SIZES:
        hashes = arrays.window_hashes(normalised_codes, ngram_size)
        in_same_part = part_indices[: len(hashes)] == part_indices[ngram_size - 1 :]
        row_indices, is_path = np.divmod(part_indices[: len(hashes)][in_same_part], 2)
        yield row_indices, arrays.mix_keys(
            hashes[in_same_part] + is_path.astype(np.uint64)
        ) >> (64 - _HASH_BITS)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
