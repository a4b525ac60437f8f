"""Cluster contracts into segments with similar payment timing."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestline.operators.projection import n_payments
from vestline.scaling import broadcast_if_small, scalar
from vestline.session import materialize

FEATURES = ["age_months", "z", "pay_period"]

# Maximum weight of a single training point, as a fraction of the portfolio.
_MAX_POINT_SHARE = 1 / 10_000


def segment_contracts(
    contracts: DataFrame, n_segments: int = 20, seed: int = 1
) -> DataFrame:
    """Assign a ``cluster`` to each contract with payments, using k-means on standardised features.

    The features are small integers, so even a large portfolio has few distinct combinations. The
    centroids are fitted on those combinations, weighted by count and bucketed by year of age.
    """
    active_contracts = contracts.where(n_payments() > 0).select(
        "contract_no", *FEATURES
    )
    feature_counts = materialize(active_contracts.groupBy(*FEATURES).count())
    n_contracts = scalar(feature_counts, F.sum("count"))
    if n_contracts is None:
        return active_contracts.withColumn("cluster", F.lit(0))
    share = F.col("count") / n_contracts
    features = _standardise_features(feature_counts, share).alias("features")
    buckets = feature_counts.groupBy(
        F.floor(F.col("age_months") / 12), "z", "pay_period"
    ).agg(
        (F.sum(F.col("count") * F.col("age_months")) / F.sum("count")).alias(
            "age_months"
        ),
        F.sum("count").alias("count"),
    )
    # Spark ignores weights when initialising centroids, which would over-represent outliers.
    # Split frequent combinations into several points to compensate.
    n_copies = F.ceil(share / _MAX_POINT_SHARE).cast("int")
    weights = F.explode(F.array_repeat(share / n_copies, n_copies)).alias("weight")
    kmeans = KMeans(
        k=n_segments, weightCol="weight", predictionCol="cluster", seed=seed
    )
    model = kmeans.fit(materialize(buckets.select(features, weights)))
    clusters = model.transform(feature_counts.select(*FEATURES, features)).drop(
        "features"
    )
    return active_contracts.join(broadcast_if_small(clusters), FEATURES).select(
        *active_contracts.columns, "cluster"
    )


def _standardise_features(feature_counts: DataFrame, share: Column) -> Column:
    """Build a feature vector scaled to zero mean and unit variance over all contracts."""
    means = feature_counts.agg(
        *(F.sum(share * F.col(name)) for name in FEATURES)
    ).first()
    centred = [F.col(name) - mean for name, mean in zip(FEATURES, means)]
    variances = feature_counts.agg(
        *(F.sum(share * value * value) for value in centred)
    ).first()
    scaled = [
        value / (math.sqrt(variance) or 1.0)
        for value, variance in zip(centred, variances)
    ]
    return array_to_vector(F.array(*scaled))
