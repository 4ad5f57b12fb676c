"""Cluster salespeople by the causes of their miscodings to support targeted training."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ledgerwright.analytics.causes import CAUSES, count_causes
from ledgerwright.sources.extracts import Ledger
from ledgerwright.sources.workspace import materialize

_MAX_FIT_ATTEMPTS = 10


def mistake_profiles(ledger: Ledger) -> DataFrame:
    """Return each salesperson's count of ``miscoded`` pairs and the fraction attributed to each cause."""
    return (
        count_causes(ledger, by=["salesperson"])
        .where("salesperson <> ''")
        .groupBy("salesperson")
        .agg(
            expr("sum(pairs) AS miscoded"),
            *(
                expr(f"sum(if(cause = '{cause}', pairs, 0)) / sum(pairs) AS {cause}")
                for cause in CAUSES
            ),
        )
    )


def _fit_without_empty_cluster(
    points: DataFrame, clusters: int, seed: int
) -> KMeansModel:
    """Fit k-means, retrying with a new seed if the initialisation leads to an empty cluster."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=clusters, seed=seed + attempt, weightCol="count", tol=1e-9, maxIter=300
        )
        model = kmeans.setPredictionCol("cluster").fit(points)
        if len(model.clusterCenters()) == clusters and all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"found no division into {clusters} clusters in {_MAX_FIT_ATTEMPTS} attempts"
    )


def cluster_profiles(
    profiles: DataFrame, clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Assign each mistake profile a k-means ``cluster``, capping k at the number of distinct profiles."""
    profiles = materialize(profiles, "mistake-profiles")
    assembler = VectorAssembler(inputCols=CAUSES, outputCol="features")
    points = profiles.groupBy(CAUSES).count()
    clusters = min(clusters, points.count())
    if clusters < 2:
        return profiles.withColumn("cluster", lit(0))
    model = _fit_without_empty_cluster(assembler.transform(points), clusters, seed)
    return model.transform(assembler.transform(profiles)).drop("features")
