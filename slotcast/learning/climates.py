"""Cluster cities by forecast climate."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, try_divide

from slotcast.session import cached, run_concurrently, materialize

# Maps each climate feature to the staging column it averages.
CLIMATE_FEATURES = {
    "temp_avg": "main_temp",
    "humidity_avg": "main_humidity",
    "wind_avg": "wind_speed",
}

_KMEANS_RUNS = 3
_CITIES_PER_TASK = 100_000


def compute_climate_features(staging_df: DataFrame) -> DataFrame:
    """Compute features per city, dropping cities missing any. Decimal sums make the result independent of row order."""
    means = [
        try_divide(
            F.sum(col(column).cast("decimal(22,2)")).cast("double"), count(column)
        ).alias(feature)
        for feature, column in CLIMATE_FEATURES.items()
    ]
    return staging_df.groupBy("city_id").agg(*means).dropna()


def cluster_climates(climates_df: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each city a ``cluster`` by k-means on standardized features, using the lowest-cost seeded run."""
    climates_df = materialize(climates_df, "climates")
    city_count, means, stddevs = climates_df.agg(
        count("*"),
        array(*map(avg, CLIMATE_FEATURES)),
        array(*map(stddev_pop, CLIMATE_FEATURES)),
    ).first()
    if not any(stddevs):
        return climates_df.withColumn("cluster", lit(0))
    scaled_features = {
        f"scaled_{feature}": (
            F.round((col(feature) - mean) / stddev, 9) if stddev else lit(0.0)
        )
        for feature, mean, stddev in zip(CLIMATE_FEATURES, means, stddevs, strict=True)
    }
    vectors_df = VectorAssembler(
        inputCols=list(scaled_features), outputCol="features"
    ).transform(climates_df.withColumns(scaled_features))

    # Seeded runs are reproducible only with identical partitioning and row order, so derive both from the cities alone.
    partitioned_df = vectors_df.repartition(
        city_count // _CITIES_PER_TASK + 2, "city_id"
    ).sortWithinPartitions("city_id")
    with cached(partitioned_df):
        estimators = [
            KMeans(
                k=num_clusters, seed=seed, initSteps=num_clusters, maxIter=50, tol=1e-3
            )
            for seed in range(_KMEANS_RUNS)
        ]
        models = run_concurrently(
            climates_df.sparkSession,
            *(partial(estimator.fit, partitioned_df) for estimator in estimators),
        )
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / city_count, 9)
    )
    return best_model.transform(vectors_df).select(
        *climates_df.columns, col("prediction").alias("cluster")
    )


def compute_cluster_centres(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's city count and feature means, in the original units."""
    return clustered_df.groupBy("cluster").agg(
        count("*").alias("cities"),
        *(avg(name).alias(name) for name in CLIMATE_FEATURES),
    )
