"""Customer segmentation with k-means, as an alternative to the fixed RFM rules."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.reports.rfm import MEASURES, rfm_metrics
from tillstar.scratch import materialize
from tillstar.warehouse.star import Star

# With very few distinct points, an initialization can leave a cluster empty; retry with the next.
_INIT_MODES = ("k-means||", *["random"] * 5)


def _standardized_point(buyers: DataFrame) -> Column:
    """Return the log-scaled RFM measures, standardized to mean 0 and variance 1 over all buyers."""
    log_measures = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in MEASURES
    ]
    stats = buyers.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x)) for x in log_measures)
    ).first()
    return F.array(
        *(
            (x - mean) / stddev if stddev and stddev > 1e-9 else F.lit(0.0)
            for x, (mean, stddev) in zip(log_measures, stats)
        )
    )


def rfm_clusters(star: Star, k: int = 5, seed: int = 1) -> DataFrame:
    """Return each buyer's RFM measures and `cluster`, numbered from 1 by ascending mean spend.

    Buyers with identical features are fitted as one weighted point, so they always share a cluster.
    """
    buyers = materialize(rfm_metrics(star), "rfm-metrics")
    scaled = buyers.withColumn("point", _standardized_point(buyers))
    points = materialize(scaled.groupBy("point").count(), "points")
    n_clusters = min(k, points.count())
    if n_clusters <= 1:
        return buyers.withColumn("cluster", F.lit(1))

    features = array_to_vector(F.col("point"))
    for attempt, init_mode in enumerate(_INIT_MODES):
        k_means = KMeans(
            k=n_clusters,
            initMode=init_mode,
            seed=seed + attempt,
            weightCol="count",
            maxIter=60,
            tol=0.005,
        )
        model = k_means.fit(points.withColumn("features", features))
        predictions = model.transform(scaled.withColumn("features", features))
        mean_spend = dict(
            predictions.groupBy("prediction").agg(F.avg("monetary")).collect()
        )
        if len(mean_spend) == n_clusters:
            break
    sorted_clusters = F.lit(sorted(mean_spend, key=mean_spend.get))
    cluster = F.array_position(sorted_clusters, F.col("prediction")).cast("int")
    return predictions.select(*buyers.columns, cluster.alias("cluster"))
