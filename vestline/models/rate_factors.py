"""Principal component analysis (PCA) of daily changes in the calibration rates."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vestline.functions.rates import gap_in_bps
from vestline.operators.fitting import LIQUID_TENORS, build_par_vectors

# Pickle this module by value so executors can run the UDF without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COMPONENTS_TYPE = (
    "array<struct<component: int, variance: double, loading: array<double>>>"
)


def compute_factor_loadings(
    quotes: DataFrame, tenors: Sequence[int] = LIQUID_TENORS, max_gap_days: int = 4
) -> DataFrame:
    """Compute each tenor's loading on each principal component, pooled over all markets.

    An observation is the change between two consecutive complete quote sets at most
    ``max_gap_days`` apart. Spark aggregates the covariances, so only a small matrix is decomposed.
    The result is empty unless there are more observations than tenors.
    """
    tenors = sorted(tenors)
    market_window = Window.partitionBy("swap_id").orderBy("value_date")
    changes = {
        f"change_{tenor}": gap_in_bps(F.col("rates")[i], F.col("before")[i]).cast(
            "double"
        )
        for i, tenor in enumerate(tenors)
    }
    covariance = F.array(
        *(F.array(*(F.covar_samp(row, col) for col in changes)) for row in changes)
    )
    return (
        build_par_vectors(quotes, tenors)
        .where(F.size("tenors") == len(tenors))
        .withColumn("before", F.lag("rates").over(market_window))
        .withColumn(
            "days", F.datediff("value_date", F.lag("value_date").over(market_window))
        )
        .where(F.col("days") <= max_gap_days)
        .withColumns(changes)
        .agg(F.count("*").alias("n_observations"), covariance.alias("covariance"))
        .where(F.col("n_observations") > len(tenors))
        .select(
            "n_observations",
            F.inline(
                F.arrow_udf(_decompose_covariances, _COMPONENTS_TYPE)("covariance")
            ),
        )
        .select("*", F.posexplode("loading"))
        .withColumns({"tenor": F.lit(tenors)[F.col("pos")], "loading": F.col("col")})
        .select("component", "tenor", "loading", "variance", "n_observations")
    )


def _decompose_covariances(covariances: pa.Array) -> pa.Array:
    return pa.array(
        [_principal_components(np.array(matrix)) for matrix in covariances.to_pylist()]
    )


def _principal_components(covariance: np.ndarray) -> list[dict]:
    """Return components by descending variance, each with its largest-magnitude loading positive."""
    variances, eigenvectors = np.linalg.eigh(covariance)
    return [
        {
            "component": np.int32(rank),
            "variance": max(variance, 0.0),
            "loading": vector * np.sign(vector[np.argmax(np.round(abs(vector), 12))]),
        }
        for rank, (variance, vector) in enumerate(
            zip(variances[::-1], eigenvectors.T[::-1]), start=1
        )
    ]
