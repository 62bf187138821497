"""Market segmentation: k-means clustering, PCA and similarity search on regional annual growth."""

from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, get, lit, transform, when

from hearthline.analytics.markets import compute_era_growth_factors
from hearthline.analytics.monthly import build_growth_paths
from hearthline.catalog import ERAS
from hearthline.functions.numeric import round_half_even
from hearthline.operators.neighbors import find_nearest_neighbors
from hearthline.session import materialize, run_together, create_small_table

_PATH_DECIMALS = 13

# Squared distances between points with larger coordinates could overflow.
_MAX_COORDINATE = 1e140

# Spark requires an iteration limit; this one is effectively unbounded, so k-means runs until convergence.
_KMEANS_MAX_ITERATIONS = 2**31 - 1

_LOADINGS_SCHEMA = {
    "component": "int",
    "year": "int",
    "loading": "double",
    "variance_share": "double",
}


def cluster_markets(
    index: DataFrame,
    num_segments: int = 5,
    num_starts: int = 4,
    eras: Mapping[str, tuple[int, int]] = ERAS,
) -> DataFrame:
    """Cluster regions with k-means on their annual growth factor per era, excluding regions with a missing era.

    K-means can converge to a poor local optimum, so the best of `num_starts` runs is kept. Segments are numbered by
    their centroid's growth in the first era, which keeps labels comparable across runs.
    """
    factor_cols = [
        F.max(when(col("era") == era, col("yearly_factor"))).alias(era) for era in eras
    ]
    regions = materialize(
        compute_era_growth_factors(index, eras)
        .groupBy("region_id")
        .agg(*factor_cols)
        .dropna()
    )
    max_factor = regions.agg(F.max(array_max(array(*eras)))).first()[0]
    if max_factor is None:
        return regions.withColumn("segment", lit(0))
    # Uniform scaling does not affect cluster assignments.
    scale = min(_MAX_COORDINATE / max_factor, 1.0)
    points = regions.withColumn(
        "features", array_to_vector(array([scale * col(era) for era in eras]))
    )
    kmeans = partial(
        KMeans, k=num_segments, maxIter=_KMEANS_MAX_ITERATIONS, tol=1e-5 * scale
    )

    def fit(seed: int) -> KMeansModel:
        model = kmeans(seed=seed).fit(points)
        # Initialization favours distant points, so with outliers the default two steps can yield fewer than k centroids.
        return (
            model
            if len(model.clusterCenters()) == num_segments
            else kmeans(seed=seed, initSteps=num_segments).fit(points)
        )

    fit_jobs = [partial(fit, seed) for seed in range(num_starts)]
    best_model = min(
        run_together(index.sparkSession, fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    labels = np.argsort(
        np.argsort(
            [centroid[0] for centroid in best_model.clusterCenters()], kind="stable"
        )
    )
    segment = get(lit(labels.tolist()), "prediction")
    return best_model.transform(points).select(
        *regions.columns, segment.alias("segment")
    )


def compute_price_factors(
    index: DataFrame, first_year: int = 2000, last_year: int = 2024, components: int = 3
) -> DataFrame:
    """Return PCA loadings of annual growth for regions with a complete history, by descending explained variance.

    Each component is signed so that its largest-magnitude loading is positive. The result is empty unless there are
    more regions than components.
    """
    paths = materialize(build_growth_paths(index, first_year, last_year))
    loadings = []
    if paths.count() > components:
        model = PCA(k=components, inputCol="features").fit(
            paths.select(array_to_vector("path").alias("features"))
        )
        variance_shares = np.nan_to_num(model.explainedVariance.toArray())
        for component, (vector, share) in enumerate(
            zip(model.pc.toArray().T, variance_shares.tolist()), start=1
        ):
            signed = vector * np.sign(vector[np.abs(vector).argmax()])
            loadings += [
                (component, year, loading, share)
                for year, loading in enumerate(signed.tolist(), first_year + 1)
            ]
    return create_small_table(index.sparkSession, loadings, _LOADINGS_SCHEMA)


def find_similar_markets(
    index: DataFrame,
    first_year: int = 2014,
    last_year: int = 2024,
    count: int = 5,
    reach: float = 0.5,
) -> DataFrame:
    """Return the `count` nearest neighbours by annual growth, in any location, of each region with a complete history.

    `reach` trades speed for accuracy, as in `find_nearest_neighbors`; 1 gives an exact search.
    """
    # Regions whose values differ by a constant factor have the same growth path up to floating-point error. Rounding
    # lets the search deduplicate them.
    rounded_path = transform(
        "path", lambda growth: round_half_even(growth, _PATH_DECIMALS)
    )
    paths = build_growth_paths(index, first_year, last_year).withColumn(
        "path", rounded_path
    )
    return find_nearest_neighbors(paths, "region_id", "path", count, reach)
