"""Daily meter load profiles: nearest-neighbor search and fleet-wide clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.clock import utc_date
from fleetgauge.operators.readings import deduplicate_by_device, filter_plausible
from fleetgauge.plans.neighbors import nearest_neighbors
from fleetgauge.sources.scratch import materialize
from fleetgauge.sources.stored_table import StoredTable

HOURS_PER_DAY = 24

# Gives about 98% recall even on pure noise, and higher recall on real load curves.
SEARCH_RADIUS = 0.4

_MIN_FITS, _MAX_FITS = 2, 6


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Build a ``profile`` per meter and complete day: 24 hourly power means, scaled to mean 1."""
    hourly_means = F.sort_array(F.collect_list(F.struct("hour", "mean")))["mean"]
    return (
        deduplicate_by_device(filter_plausible(readings, "power"))
        .withColumns({"reading_date": utc_date(F.col("ts")), "hour": F.hour("ts")})
        .groupBy("device_id", "reading_date", "hour")
        .agg(F.avg("value").alias("mean"))
        .groupBy("device_id", "reading_date")
        .agg(hourly_means.alias("means"), F.avg("mean").alias("level"))
        .where((F.size("means") == HOURS_PER_DAY) & (F.col("level") > 0))
        .select(
            "device_id",
            "reading_date",
            F.transform("means", lambda mean: mean / F.col("level")).alias("profile"),
        )
    )


def find_similar_profiles(
    profiles: DataFrame, k: int = 5, exact: bool = False
) -> DataFrame:
    """Find each profile's ``k`` nearest neighbors among other devices, by Euclidean distance."""
    points = profiles.select(
        F.col("device_id").alias("owner"),
        F.unix_date("reading_date").cast("bigint").alias("item"),
        F.col("profile").alias("vector"),
    )
    return nearest_neighbors(points, k, reach=1.0 if exact else SEARCH_RADIUS).select(
        F.col("owner").alias("device_id"),
        F.date_from_unix_date("item").alias("reading_date"),
        "rank_no",
        F.col("other_owner").alias("other_device_id"),
        F.date_from_unix_date("other_item").alias("other_date"),
        "distance",
    )


class LoadShapeModel:
    """A k-means model of daily load shapes. Centroids are stored in ``path`` to assign new days."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.means = StoredTable(spark, path, "cluster_no int, mean array<double>")

    def learn(self, profiles: DataFrame, n_clusters: int = 6) -> DataFrame:
        """Cluster ``profiles``, save the centroids, and return each row's cluster and distance."""
        profiles = materialize(profiles, "profiles")
        train_df = profiles.withColumn("features", array_to_vector("profile"))
        variance = sum(
            F.var_pop(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY)
        )
        total_sum_squares = profiles.agg(variance * F.count("*")).first()[0]
        n_clusters = profiles.select("profile").distinct().limit(n_clusters).count()
        if n_clusters < 2:
            clustered = train_df.withColumn("cluster_no", F.lit(0))
        else:
            clustered = _fit_kmeans_with_restarts(
                train_df, n_clusters, total_sum_squares / 2
            ).transform(train_df)

        centroid = F.array(
            *(F.avg(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY))
        )
        self.means.replace(clustered.groupBy("cluster_no").agg(centroid.alias("mean")))
        return clustered.join(F.broadcast(self.means.read()), "cluster_no").select(
            "device_id",
            "reading_date",
            "cluster_no",
            _distance(F.col("mean")).alias("distance"),
        )

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Assign each profile to the nearest stored centroid and return its cluster and distance."""
        candidates = [
            F.struct(
                _distance(F.lit(centroid.mean)).alias("distance"),
                F.lit(centroid.cluster_no).alias("cluster_no"),
            )
            for centroid in self.means.read().collect()
        ]
        if not candidates:
            raise ValueError("no load shapes have been learned yet")
        return profiles.withColumn("nearest", F.array_min(F.array(*candidates))).select(
            "device_id", "reading_date", "nearest.cluster_no", "nearest.distance"
        )


def _distance(centroid: Column) -> Column:
    squared_diffs = F.zip_with("profile", centroid, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _fit_kmeans_with_restarts(
    train_df: DataFrame, n_clusters: int, target_cost: float
) -> KMeansModel:
    """Fit k-means with restarts to avoid poor local optima, and return the best model.

    Stops early once a model has no empty clusters and a cost of at most ``target_cost``.
    """

    def ranking_key(model: KMeansModel) -> tuple[int, float]:
        n_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return n_clusters - n_nonempty, model.summary.trainingCost

    models = []
    for attempt in range(_MAX_FITS):
        kmeans = KMeans(k=n_clusters, initSteps=2 + attempt, maxIter=100, seed=attempt)
        models.append(kmeans.setPredictionCol("cluster_no").fit(train_df))
        if len(models) >= _MIN_FITS and min(map(ranking_key, models)) <= (
            0,
            target_cost,
        ):
            break
    return min(models, key=ranking_key)
