"""Work profiles: clusters of employees with similar case distributions across pools."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, sqrt, var_pop

from auditframe.functions.values import literal_array
from auditframe.operators.grouping import count_by_group
from auditframe.plans.policy import POOLS
from auditframe.sources.scratch import pin

SHARES = tuple(f"{pool}_share" for pool in POOLS)

_MAX_ITERATIONS = 100
_MAX_STARTS = 5

# Centroids have converged when they move less than this fraction of the shares' total standard deviation.
_TOLERANCE = 0.003


def compute_pool_shares(candidates: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute the share of candidates in each pool for every roster employee with candidates."""
    pool = col("pool")
    shares = [
        avg((pool == name).cast("double")).alias(f"{name}_share") for name in POOLS
    ]
    return roster.join(candidates.groupBy("employee").agg(*shares), "employee")


def assign_profiles(shares: DataFrame, profiles: int = 4, seed: int = 0) -> DataFrame:
    """Run k-means on :func:`compute_pool_shares`, numbering clusters by descending fast-track share."""
    shares = pin(shares)
    features = array_to_vector(array(*SHARES))
    training = count_by_group(shares, SHARES, "weight").sortWithinPartitions(*SHARES)
    training = pin(training.withColumn("features", features))
    num_distinct, stddev = training.agg(
        count("*"), sqrt(sum(map(var_pop, SHARES)))
    ).first()
    num_clusters = min(profiles, num_distinct)
    if num_clusters < 2:
        return shares.withColumn("profile", lit(1))

    model = _fit_kmeans(training, num_clusters, _TOLERANCE * stddev, seed)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    ranking = sorted(centroids, reverse=True)
    profile_ids = literal_array(
        (ranking.index(centroid) + 1 for centroid in centroids), "int"
    )
    clustered = model.transform(shares.withColumn("features", features))
    return clustered.select(
        *shares.columns, profile_ids[col("prediction")].alias("profile")
    )


def _fit_kmeans(
    training: DataFrame, num_clusters: int, tolerance: float, seed: int
) -> KMeansModel:
    """Fit k-means, reseeding on empty clusters or non-convergence; raise if all attempts fail."""
    kmeans = KMeans(
        k=num_clusters, weightCol="weight", maxIter=_MAX_ITERATIONS, tol=tolerance
    )
    for attempt in range(_MAX_STARTS):
        model = kmeans.setSeed(seed + attempt).fit(training)
        if model.summary.numIter < _MAX_ITERATIONS and all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"{_MAX_STARTS} starts found no {num_clusters} settled profiles; ask for fewer"
    )
