"""K-means clustering of vessel-days by behaviour."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, desc, expr, lit, when

from wakeline.operators.features import DAY_FEATURES
from wakeline.operators.sampling import DEFAULT_SEED
from wakeline.partitioning import repartition_deterministically
from wakeline.schema import DAY_KEY
from wakeline.sources.scratch import materialise

DEFAULT_NUM_CLUSTERS = 8
# Convergence tolerance: fitting stops once no centroid moves farther than this, in standard deviations.
TOLERANCE = 0.02
MAX_ITERATIONS = 100
RESULT_SCHEMA = "mmsi bigint, day date, cluster_id int, cluster_size bigint, distance_to_centre double"


def cluster_days(
    standardised: DataFrame,
    features: Sequence[str] = DAY_FEATURES,
    num_clusters: int = DEFAULT_NUM_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each vessel-day's cluster ID, cluster size and distance to the centroid.

    The result has fewer than ``num_clusters`` clusters only if there are fewer distinct vectors than that.
    """
    if standardised.isEmpty():
        return standardised.sparkSession.createDataFrame([], RESULT_SCHEMA)
    # Cast to single precision to drop the low-order digits, which vary with summation order.
    rounded_vector = array_to_vector(expr("CAST(vector AS array<float>)"))
    vectors = repartition_deterministically(standardised, DAY_KEY)
    vectors = vectors.select(*DAY_KEY, array(*features).alias("vector")).withColumn(
        "features", rounded_vector
    )
    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
        predictionCol="cluster_id",
    )
    assignments = materialise(k_means.fit(vectors).transform(vectors).drop("features"))

    distances, used_ids = _with_distances(assignments, len(features))
    # Initialisation can leave clusters empty when few vectors are distinct. Fill each empty cluster with the vector
    # farthest from its centroid.
    for empty_id in sorted(set(range(num_clusters)) - used_ids):
        farthest_row = (
            distances.filter("is_mixed")
            .orderBy(desc("distance_to_centre"), *DAY_KEY)
            .first()
        )
        if farthest_row is None:
            break
        reassigned_id = when(
            col("vector") == lit(farthest_row.vector), empty_id
        ).otherwise(col("cluster_id"))
        assignments = assignments.withColumn("cluster_id", reassigned_id)
        distances, _ = _with_distances(assignments, len(features))
    return distances.select(
        *DAY_KEY, "cluster_id", "cluster_size", "distance_to_centre"
    )


def _with_distances(
    assignments: DataFrame, dimensions: int
) -> tuple[DataFrame, set[int]]:
    centroids = materialise(
        assignments.groupBy("cluster_id").agg(
            expr("count(*) AS cluster_size"),
            expr("min(xxhash64(vector)) != max(xxhash64(vector)) AS is_mixed"),
            expr(
                f"array({', '.join(f'avg(vector[{axis}])' for axis in range(dimensions))}) AS centre"
            ),
        )
    )
    squared_distance_sql = " + ".join(
        f"pow(vector[{axis}] - centre[{axis}], 2)" for axis in range(dimensions)
    )
    # There is one centroid per cluster, so the broadcast does not grow with the data.
    with_centroids = assignments.join(broadcast(centroids), "cluster_id")
    distances = with_centroids.withColumn(
        "distance_to_centre", expr(f"sqrt({squared_distance_sql})")
    )
    return distances, {
        cluster_id for (cluster_id,) in centroids.select("cluster_id").collect()
    }
