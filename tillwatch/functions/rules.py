"""Static fraud detection and risk scoring rules. Amounts are in rupiah."""

import operator
from collections.abc import Callable, Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amount above which a transaction is flagged as fraud, and the fraud reasons recorded in Silver.
FRAUD_AMOUNT = 50_000_000
HIGH_AMOUNT_REASON = "High amount (>50M)"
LABEL_REASON = "Simulated fraud pattern"

# Risk score for amounts above each threshold, and the default score.
RISK_SCORES = {50_000_000: 95, 10_000_000: 70, 5_000_000: 40}
BASE_RISK_SCORE = 10

# Cities with a static risk level, and the risk level for fraud percentages above each threshold.
LOCATION_LEVELS = {"HIGH": ("Jakarta", "Surabaya"), "MEDIUM": ("Bandung", "Medan")}
FRAUD_RATE_LEVELS = {10: "CRITICAL", 5: "HIGH", 2: "MEDIUM"}
BASE_LEVEL = "LOW"

Comparison = Callable[[Column, int], Column]


def _first_match(
    cases: Iterable[tuple[Column, str | int]], default: str | int
) -> Column:
    return F.coalesce(
        *(F.when(condition, value) for condition, value in cases), F.lit(default)
    )


def rounds_above(amount: Column, limit: int) -> Column:
    """Check whether the amount, rounded half up to whole rupiah, exceeds ``limit``.

    Uses a plain comparison so the predicate can be pushed down to the Parquet scan.
    """
    return amount >= F.lit(limit + Decimal("0.50"))


def is_accepted(amount: Column) -> Column:
    """Check whether the amount is positive after rounding, as Silver requires."""
    return rounds_above(amount, 0)


def fraud_reason(amount: Column, label: Column) -> Column:
    """Return the reason a transaction is flagged as fraud, or null if it is not flagged."""
    return F.when(rounds_above(amount, FRAUD_AMOUNT), HIGH_AMOUNT_REASON).when(
        label, LABEL_REASON
    )


def risk_score(amount: Column, exceeds: Comparison = rounds_above) -> Column:
    """Return the risk score (0 to 100) for the highest threshold the amount exceeds."""
    tiers = (
        (exceeds(amount, threshold), score) for threshold, score in RISK_SCORES.items()
    )
    return _first_match(tiers, BASE_RISK_SCORE).cast("decimal(5,2)")


def raw_risk_score(amount: Column) -> Column:
    """Return the risk score for the unrounded amount."""
    return risk_score(amount, operator.gt)


def location_risk_level(location: Column) -> Column:
    """Return the static risk level for a city."""
    return _first_match(
        ((location.isin(*cities), level) for level, cities in LOCATION_LEVELS.items()),
        BASE_LEVEL,
    )


def fraud_rate_level(fraud_count: Column, total_count: Column) -> Column:
    """Return the risk level for the unrounded fraud rate."""
    levels = (
        (fraud_count * 100 > total_count * threshold, level)
        for threshold, level in FRAUD_RATE_LEVELS.items()
    )
    return _first_match(levels, BASE_LEVEL)
