"""Per-user outlier detection and reporting, using a three-sigma test on ``ln(1 + amount)``."""

from datetime import datetime
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import rules
from tillwatch.functions.numbers import percentage
from tillwatch.functions.times import midnight_before, timestamp_literal
from tillwatch.operators.silver import filter_since
from tillwatch.primitives import joins
from tillwatch.primitives.joins import join_summaries, union_by_name
from tillwatch.primitives.ordered import top_ranked
from tillwatch.primitives.percentiles import exact_percentiles
from tillwatch.sources.scratch import materialize, materialize_counted

LOOKBACK_DAYS = 30
Z_SCORE_THRESHOLD = 3
ALERT_COUNT_THRESHOLD = 5
ALERT_ROWS = 5
TOP_LOCATIONS = 10
BASE_COLUMNS = ("row_id", "transaction_id", "user_id", "amount")


def log_amount(amount_col: str = "amount") -> Column:
    """Return ``ln(1 + amount)``. Spending is approximately normally distributed on this scale."""
    return F.log1p(F.col(amount_col).cast("double"))


def exceeds_z_threshold(z_score: Column) -> Column:
    return F.abs(z_score) > Z_SCORE_THRESHOLD


def filter_lookback_window(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Keep rows since midnight 30 days before ``as_of``, with no upper bound."""
    return filter_since(silver, midnight_before(as_of, LOOKBACK_DAYS))


def compute_user_spending_stats(transactions: DataFrame) -> DataFrame:
    """Compute each user's row count, log-amount mean and standard deviation, and minimum and maximum amount.

    The standard deviation is set to exactly 0 when all amounts are equal, to avoid floating-point error.
    """
    has_variance = F.min("amount") < F.max("amount")
    by_user = transactions.filter(F.col("user_id").isNotNull()).groupBy("user_id")
    return by_user.agg(
        F.count("*").alias("transaction_count"),
        F.when(has_variance, F.avg(log_amount()))
        .otherwise(F.min(log_amount()))
        .alias("mean_log_amount"),
        F.when(has_variance, F.stddev_samp(log_amount()))
        .otherwise(0.0)
        .alias("stddev_log_amount"),
        F.min("amount").alias("least_amount"),
        F.max("amount").alias("greatest_amount"),
    )


def add_z_scores(transactions: DataFrame) -> DataFrame:
    """Add ``z_score`` and ``is_outlier``. The score is 0 if the user is null or their amounts have zero variance."""
    return _with_scores(
        _join_spending_stats(transactions, compute_user_spending_stats(transactions)),
        transactions.columns,
    )


def find_outliers(transactions: DataFrame) -> DataFrame:
    """Return the rows :func:`add_z_scores` would flag, joining only users whose min or max amount is an outlier."""
    outlier_user_stats, user_count = materialize_counted(
        compute_user_spending_stats(transactions).filter(_has_outlier())
    )
    if user_count <= joins.MAX_BROADCAST_ROWS:
        joined = transactions.join(F.broadcast(outlier_user_stats), "user_id")
    else:
        joined = _join_spending_stats(transactions, outlier_user_stats)
    return _with_scores(joined, transactions.columns).filter("is_outlier")


def to_log_entries(scored: DataFrame, as_of: datetime) -> DataFrame:
    """Convert outlier rows to unreviewed outlier log entries."""
    return scored.filter("is_outlier").select(
        *BASE_COLUMNS,
        F.col("z_score").cast("decimal(10,4)"),
        timestamp_literal(as_of).alias("detection_timestamp"),
        F.lit(False).alias("is_reviewed"),
        F.lit(None).cast("string").alias("notes"),
    )


def with_reviews(entries: DataFrame, reviews: DataFrame) -> DataFrame:
    """Enrich log entries with their transaction's review count and latest review."""
    latest_review = F.max(
        F.struct("reviewed_at", "review_id", "reviewer", "is_reviewed", "notes")
    )
    per_transaction = reviews.groupBy("transaction_id").agg(
        F.count("*").alias("review_count"), latest_review.alias("latest")
    )
    # Materialize first: adaptive query execution cannot split a skewed join that is fed directly by an aggregate.
    review_summary = materialize(
        per_transaction.select("transaction_id", "review_count", "latest.*").drop(
            "review_id"
        )
    )
    joined = entries.drop("is_reviewed", "notes").join(
        review_summary, "transaction_id", "left"
    )
    return joined.fillna({"review_count": 0, "is_reviewed": False})


def get_largest_outliers(outliers: DataFrame) -> DataFrame:
    """Return the outliers with the largest amounts, ranked in ``priority`` for investigation."""
    order = [F.desc("amount"), F.asc("row_id")]
    return top_ranked(
        outliers.select(*BASE_COLUMNS, "z_score"), order, ALERT_ROWS, "priority"
    )


def build_alert(transactions: DataFrame) -> DataFrame:
    """Return the largest outliers with the overall count and percentage; empty unless the alert threshold is exceeded."""
    outliers, row_count = materialize_counted(
        find_outliers(transactions.select(*BASE_COLUMNS))
    )
    outlier_count = F.lit(row_count).cast("bigint")
    outlier_pct = percentage(outlier_count, F.lit(transactions.count()).cast("bigint"))
    alert_rows = get_largest_outliers(outliers).filter(
        outlier_count > ALERT_COUNT_THRESHOLD
    )
    return alert_rows.withColumns(
        {"outlier_count": outlier_count, "outlier_pct": outlier_pct}
    )


def count_by_fraud_label(scored: DataFrame) -> DataFrame:
    """Count outliers by whether the fraud rules also flagged them."""
    return (
        scored.filter("is_outlier")
        .groupBy("is_fraud")
        .agg(F.count("*").alias("outlier_count"))
    )


def get_top_locations(scored: DataFrame) -> DataFrame:
    """Return the locations with the most outliers."""
    outliers = scored.filter(F.col("is_outlier") & F.col("location").isNotNull())
    counts = outliers.groupBy("location").agg(F.count("*").alias("outlier_count"))
    return top_ranked(
        counts,
        [F.desc("outlier_count"), F.asc("location")],
        TOP_LOCATIONS,
        "location_rank",
    )


def compute_amount_box_stats(scored: DataFrame) -> DataFrame:
    """Compute box-plot statistics of amounts, separately for outliers and non-outliers."""
    amounts = materialize(scored.select("is_outlier", "amount"))
    percentiles = {"q1": 25, "median": 50, "q3": 75}
    # Use decimal quartiles so that rounding error cannot exclude an amount that lies exactly on an IQR fence.
    quartiles = exact_percentiles(
        amounts, "amount", percentiles, keys=["is_outlier"], result_type="decimal(17,4)"
    )
    fence_offset = (F.col("q3") - F.col("q1")) * 3 / 2
    is_within_fences = F.col("amount").between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    # Safe to broadcast: the quartiles have at most two rows, one per is_outlier value.
    grouped = amounts.join(F.broadcast(quartiles), "is_outlier").groupBy("is_outlier")
    return grouped.agg(
        F.count("*").alias("row_count"),
        F.min("amount").alias("min_amount"),
        *(F.max(name).cast("double").alias(name) for name in percentiles),
        F.max("amount").alias("max_amount"),
        F.min(F.when(is_within_fences, F.col("amount"))).alias("lower_whisker"),
        F.max(F.when(is_within_fences, F.col("amount"))).alias("upper_whisker"),
        F.count_if(~is_within_fences).alias("beyond_whiskers"),
    )


def apply_sigma_clipping(transactions: DataFrame) -> DataFrame:
    """Iteratively remove outliers and rescore until none remain, returning the rows removed in each iteration.

    Users whose minimum and maximum amounts are both within the threshold have converged and are not rescored.
    """
    remaining = transactions.select(*BASE_COLUMNS)
    removed = []
    for iteration in count(1):
        scored = _join_spending_stats(
            remaining, compute_user_spending_stats(remaining)
        ).filter(_has_outlier())
        scored, row_count = materialize_counted(
            scored.select(
                *BASE_COLUMNS,
                F.lit(iteration).alias("removed_in_round"),
                _z_score("amount").alias("z_score"),
            )
        )
        removed.append(scored.filter(exceeds_z_threshold(F.col("z_score"))))
        if not row_count:
            break
        remaining = scored.filter(~exceeds_z_threshold(F.col("z_score"))).select(
            *BASE_COLUMNS
        )
    return union_by_name(*removed)


def backtest_detectors(scored: DataFrame) -> DataFrame:
    """Compute each fraud detector's confusion matrix, precision and recall against the labelled rows."""
    detectors = {
        f"amount_{threshold // 1_000_000}m": rules.rounds_above(
            F.col("amount"), threshold
        )
        for threshold in rules.RISK_SCORES
    }
    detectors |= {
        "high_risk_location": F.col("location_risk_level") == "HIGH",
        "outlier": F.col("is_outlier"),
    }
    label = F.col("is_fraud_simulated")

    def build_confusion_matrix(name: str, prediction: Column) -> Column:
        return F.struct(
            F.lit(name).alias("detector"),
            F.count_if(prediction & label).alias("true_positives"),
            F.count_if(prediction & ~label).alias("false_positives"),
            F.count_if(~prediction & label).alias("false_negatives"),
            F.count_if(~prediction & ~label).alias("true_negatives"),
        )

    matrices = scored.agg(
        F.array(
            *(
                build_confusion_matrix(name, prediction)
                for name, prediction in detectors.items()
            )
        ).alias("matrices")
    )
    true_positives = F.col("true_positives")
    return matrices.select(F.inline("matrices")).withColumns(
        {
            "precision_value": F.try_divide(
                true_positives, true_positives + F.col("false_positives")
            ),
            "recall_value": F.try_divide(
                true_positives, true_positives + F.col("false_negatives")
            ),
        }
    )


def _join_spending_stats(
    transactions: DataFrame, spending_stats: DataFrame
) -> DataFrame:
    return join_summaries(
        transactions,
        spending_stats,
        ["user_id"],
        size="transaction_count",
        spread_by="row_id",
    )


def _with_scores(joined: DataFrame, columns: list[str]) -> DataFrame:
    scored = joined.select(*columns, _z_score("amount").alias("z_score"))
    return scored.withColumn("is_outlier", exceeds_z_threshold(F.col("z_score")))


def _has_outlier() -> Column:
    return exceeds_z_threshold(_z_score("least_amount")) | exceeds_z_threshold(
        _z_score("greatest_amount")
    )


def _z_score(amount_col: str) -> Column:
    deviation = log_amount(amount_col) - F.col("mean_log_amount")
    return F.coalesce(F.try_divide(deviation, "stddev_log_amount"), F.lit(0.0))
