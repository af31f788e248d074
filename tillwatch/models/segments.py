"""User segmentation by spending frequency, amount and variability."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.outliers import compute_user_spending_stats
from tillwatch.session import map_in_parallel
from tillwatch.sources.scratch import materialize, materialize_observed

NUM_SEGMENTS = 5

_SEEDS = (1, 2, 3)
_CELLS_PER_STDDEV = 50


def segment_users(silver_df: DataFrame) -> DataFrame:
    """Return each user's spending profile and k-means ``segment``, using the lowest-cost model across several seeds.

    Similar users are binned into one weighted point, so the cost per iteration does not grow with the user count.
    """
    features = {
        "frequency": F.log("transaction_count"),
        "level": F.col("mean_log_amount"),
        "unevenness": F.col("stddev_log_amount"),
    }
    users_df, metrics = materialize_observed(
        compute_user_spending_stats(silver_df).drop("least_amount", "greatest_amount"),
        size=F.count("*"),
        **{f"mean_{name}": F.avg(feature) for name, feature in features.items()},
        **{
            f"spread_{name}": F.stddev_pop(feature)
            for name, feature in features.items()
        },
    )
    if not metrics["size"]:
        return users_df.withColumn("segment", F.lit(0))

    scaled_features = [
        (feature - metrics[f"mean_{name}"]) / (metrics[f"spread_{name}"] or math.inf)
        for name, feature in features.items()
    ]
    by_grid_cell = users_df.groupBy(
        *(F.floor(feature * _CELLS_PER_STDDEV) for feature in scaled_features)
    )
    binned_df = by_grid_cell.agg(
        F.array(*map(F.avg, scaled_features)).alias("centre"),
        F.count("*").alias("users"),
    )
    binned_df = materialize(
        binned_df.select(array_to_vector(F.col("centre")).alias("features"), "users")
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than segments.
        params = {
            "k": NUM_SEGMENTS,
            "seed": seed,
            "maxIter": 50,
            "tol": 0.01,
            "solver": "row",
        }
        return KMeans(weightCol="users", predictionCol="segment", **params).fit(
            binned_df
        )

    best_model = min(
        map_in_parallel(silver_df.sparkSession, fit_kmeans, _SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(
        users_df.withColumn("features", array_to_vector(F.array(*scaled_features)))
    ).drop("features")
