"""K-means customer segmentation, as an alternative to the rule-based segments."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.schemas import DOUBLE, INT, LONG, build_schema
from rebuy.session import run_concurrently
from rebuy.sources.folders import materialize
from rebuy.sources.tables import create_literal_df

_CUSTOMER_SCHEMA = build_schema(
    customer_id=LONG, recency=LONG, frequency=LONG, gross_monetary=DOUBLE
)
_CLUSTERED_SCHEMA = build_schema(
    _CUSTOMER_SCHEMA, cluster_no=INT, squared_distance=DOUBLE
)
_AXES = range(3)


def cluster_by_rfm(
    features: DataFrame, num_clusters: int = 4, num_restarts: int = 3, seed: int = 42
) -> DataFrame:
    """Cluster customers by standardized recency, log frequency and log spend, keeping the lowest-cost restart.

    ``cluster_no`` is 1-based, ordered by ascending mean recency; ``squared_distance`` is to the cluster centroid.
    """
    spark = features.sparkSession
    customers_df = materialize(features.select(*_CUSTOMER_SCHEMA.names))
    rfm_cols = [
        F.col("recency").cast("double"),
        F.log1p("frequency"),
        F.log1p("gross_monetary"),
    ]
    stat_exprs = [
        F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
        for col in rfm_cols
    ]
    row_count, *stats = customers_df.agg(F.count("*"), *stat_exprs).first()
    if row_count == 0:
        return create_literal_df(spark, [], _CLUSTERED_SCHEMA)
    scaled_cols = [
        (col - mean) / std if has_variance else F.lit(0.0)
        for col, (mean, std, has_variance) in zip(rfm_cols, stats)
    ]
    points_df = customers_df.withColumn("point", F.array(*scaled_cols)).withColumn(
        "features", array_to_vector(F.col("point"))
    )

    if any(has_variance for _, _, has_variance in stats):
        jobs = [
            partial(_fit_kmeans, points_df, num_clusters, seed + restart)
            for restart in range(num_restarts)
        ]
        best_model = min(
            run_concurrently(spark, jobs), key=lambda model: model.summary.trainingCost
        )
        clustered_df = best_model.transform(points_df)
    else:
        clustered_df = points_df.withColumn("prediction", F.lit(0))

    point, centroid = F.col("point"), F.col("centre")
    centroids_df = (
        clustered_df.groupBy("prediction")
        .agg(F.array(*(F.avg(point[axis]) for axis in _AXES)).alias("centre"))
        .withColumn("cluster_no", F.row_number().over(Window.orderBy("centre")))
    )
    # The centroids are safe to broadcast: there is only one row per cluster.
    return (
        clustered_df.join(F.broadcast(centroids_df), "prediction")
        .withColumn(
            "squared_distance",
            sum((point[axis] - centroid[axis]) ** 2 for axis in _AXES),
        )
        .select(*_CLUSTERED_SCHEMA.names)
    )


def _fit_kmeans(df: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    return KMeans(
        k=num_clusters, seed=seed, initSteps=num_clusters, maxIter=200, tol=1e-3
    ).fit(df.select("features"))
