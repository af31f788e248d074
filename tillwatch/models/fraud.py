"""Supervised fraud models: a transaction scoring model, an explanatory model, and their evaluation."""

import math
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import build_map
from tillwatch.functions.numbers import widen_integer
from tillwatch.functions.payload import LABEL
from tillwatch.operators.outliers import log_amount
from tillwatch.primitives.joins import combine_aggregates, union_by_name
from tillwatch.primitives.ordered import running
from tillwatch.sources.folders import Folder
from tillwatch.sources.scratch import materialize, materialize_observed, output_folder

TEST_PERIOD = timedelta(days=7)

# Features are derived from the transaction alone, so neither other rows nor labels can leak into a score.
# Amounts are binned at two widths because both very small and very large amounts are suspicious.
_FEATURES = {
    "amount_band": "floor(ln(1 + amount))",
    "wide_amount_band": "floor(ln(1 + amount) / 3.2)",
    "amount_half_band": "floor(ln(1 + amount) + 0.5)",
    "day_part": "hour(event_time) div 6",
    "at_location": "location",
    "at_merchant": "merchant",
    "in_category": "category",
}
_HASH_BUCKETS = 2**14
_PRIOR_STRENGTH = 3.0
_ODDS_L2_PENALTY = 0.005


def train(silver_df: DataFrame) -> PipelineModel:
    """Fit a feature engineering and logistic regression pipeline on the labelled rows.

    Feature hashing keeps the model size independent of merchant cardinality and gives unseen values no weight. Rows
    with identical features become one weighted example, so the transactions are scanned once, not per iteration.
    """
    features_sql = ", ".join(
        f"cast({expression} AS string) AS {name}"
        for name, expression in _FEATURES.items()
    )
    feature_transformer = SQLTransformer(
        statement=f"SELECT *, {features_sql} FROM __THIS__"
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=_HASH_BUCKETS
    )
    labelled_df = feature_transformer.transform(
        silver_df.filter(F.col(LABEL).isNotNull())
    )
    # Add one featureless example per class to keep the odds finite when the data is empty or has only one class.
    smoothed_df = union_by_name(
        labelled_df,
        silver_df.sparkSession.range(2, numPartitions=1).select(
            (F.col("id") > 0).alias(LABEL)
        ),
    )
    examples_df, metrics = materialize_observed(
        smoothed_df.groupBy(
            *_FEATURES, F.col(LABEL).cast("double").alias("label")
        ).count(),
        size=F.sum("count"),
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_STRENGTH / metrics["size"],
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    return PipelineModel(
        [feature_transformer, hasher, regression.fit(hasher.transform(examples_df))]
    )


def load_or_train_model(silver_df: DataFrame, base_path: str) -> PipelineModel:
    """Load the model saved under ``base_path``, first training it on ``silver_df`` and saving it if none exists.

    Always score with a loaded model. A freshly fitted one references its session, which cannot be sent to executors.
    """
    base_dir = Folder(silver_df.sparkSession, base_path)
    model_dir = base_dir / "model"
    if not model_dir.exists():
        with base_dir.staging() as staging_dir:
            train(silver_df).save(staging_dir.path)
            staging_dir.publish_as(model_dir)
    return PipelineModel.load(model_dir.path)


def predict(model: PipelineModel, transactions_df: DataFrame) -> DataFrame:
    """Add ``fraud_probability`` to a batch or streaming DataFrame of typed transactions."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(transactions_df).select(
        *transactions_df.columns, probability.alias("fraud_probability")
    )


def area_under_roc(df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the exact ``auc`` of ``score`` per key, counting ties as half; null unless both classes are present."""
    label = F.col(LABEL)
    count_aggs = F.count_if(label).alias("frauds"), F.count_if(~label).alias("others")
    score_counts_df = materialize(df.groupBy(*keys, "score").agg(*count_aggs))
    ranked_df = running(
        score_counts_df,
        keys=keys,
        order=["score"],
        totals={"others_below": F.col("others")},
        inclusive=False,
    )
    doubled_u_statistic = F.sum(
        widen_integer(F.col("frauds")) * (2 * F.col("others_below") + F.col("others"))
    )
    doubled_pair_count = 2.0 * F.sum("frauds") * F.sum("others")
    return ranked_df.groupBy(*keys).agg(
        F.try_divide(doubled_u_statistic.cast("double"), doubled_pair_count).alias(
            "auc"
        )
    )


def score_week(silver_df: DataFrame, week_start: date) -> DataFrame:
    """Return rule-based and model scores for the labelled rows ingested in one week, training on all earlier rows."""
    is_training, is_test = _train_test_conditions(F.lit(week_start))
    labelled_df = silver_df.filter(F.col(LABEL).isNotNull())
    model = load_or_train_model(
        labelled_df.filter(is_training), output_folder(silver_df.sparkSession)
    )
    scored_df = predict(model, labelled_df.filter(is_test))
    return scored_df.select(
        F.lit(week_start).alias("week_start"),
        "row_id",
        LABEL,
        "risk_score",
        "fraud_probability",
    )


def compare_weeks(
    silver_df: DataFrame, scores_df: DataFrame, week_starts: list[date]
) -> DataFrame:
    """Return the train/test row counts and the rule and model AUCs for each week scored by :func:`score_week`."""
    is_training, is_test = _train_test_conditions(F.col("week_start"))
    week_start_col = F.explode(F.lit(week_starts)).alias("week_start")
    labelled_df = silver_df.filter(F.col(LABEL).isNotNull()).select(
        "bronze_ingestion_time", LABEL, week_start_col
    )
    split_counts = union_by_name(
        labelled_df, silver_df.sparkSession.range(1).select(week_start_col)
    ).groupBy("week_start")
    split_counts = split_counts.agg(
        F.count_if(is_training).alias("training_rows"),
        F.count_if(is_training & F.col(LABEL)).alias("training_fraud_rows"),
        F.count_if(is_test).alias("test_rows"),
        F.count_if(is_test & F.col(LABEL)).alias("test_fraud_rows"),
    )
    scorers = {
        "rule_auc": F.col("risk_score").cast("double"),
        "model_auc": F.col("fraud_probability"),
    }
    unpivoted_df = scores_df.withColumns(scorers).unpivot(
        ["week_start", LABEL], list(scorers), "scorer", "score"
    )
    by_week = area_under_roc(unpivoted_df, ["week_start", "scorer"]).groupBy(
        "week_start"
    )
    auc_df = by_week.pivot("scorer", list(scorers)).max("auc")
    has_both_classes = F.col("training_fraud_rows").between(
        1, F.col("training_rows") - 1
    )
    return combine_aggregates(split_counts, auc_df, keys=["week_start"]).select(
        "week_start",
        "training_rows",
        "test_rows",
        "test_fraud_rows",
        *(F.when(has_both_classes, F.col(name)).alias(name) for name in scorers),
    )


def odds_ratios(silver_df: DataFrame) -> DataFrame:
    """Compute the fraud odds ratio for a one standard deviation increase in each Silver feature.

    The model minimises the mean log loss plus a small L2 penalty. The ratios are null
    unless both classes are present.
    """
    features = {
        "log_amount": log_amount(),
        "risk_score": F.col("risk_score"),
        "hour_of_day": F.col("hour_of_day"),
        "day_of_week": F.col("day_of_week"),
        "high_location": F.col("location_risk_level") == "HIGH",
        "medium_location": F.col("location_risk_level") == "MEDIUM",
    }
    examples_df = silver_df.filter(
        F.col("event_time").isNotNull() & F.col(LABEL).isNotNull()
    ).select(
        *(
            value.cast("double").alias(name)
            for name, value in {**features, "label": F.col(LABEL)}.items()
        )
    )
    row_count, fraud_count, means, stddevs = examples_df.agg(
        F.count("*"),
        F.count_if(F.col("label") == 1),
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_samp, features)),
    ).first()

    ratios = dict.fromkeys([*features, "intercept"])
    if 0 < fraud_count < row_count:
        # Spark standardises internally, halves the penalty, and reports weights on the original scales.
        regression = LogisticRegression(
            regParam=2 * _ODDS_L2_PENALTY, standardization=True, tol=1e-8, maxIter=200
        )
        model = regression.fit(
            VectorAssembler(inputCols=list(features), outputCol="features").transform(
                examples_df
            )
        )
        weights = model.coefficients.toArray()
        standardised_weights = [
            *(weights * stddevs),
            model.intercept + weights.dot(means),
        ]
        ratios = dict(zip(ratios, map(math.exp, standardised_weights), strict=True))

    ratios_by_feature = build_map(
        {name: F.lit(ratio).cast("double") for name, ratio in ratios.items()}
    )
    return silver_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(ratios_by_feature).alias("feature", "odds_ratio"),
        F.lit(row_count).cast("bigint").alias("training_rows"),
    )


def _train_test_conditions(week_start: Column) -> tuple[Column, Column]:
    """Return predicates for training rows (ingested before the week) and test rows (ingested during it)."""
    day_offset = F.datediff(F.col("bronze_ingestion_time").cast("date"), week_start)
    return day_offset < 0, day_offset.between(0, TEST_PERIOD.days - 1)
