"""Linear models with few features, fitted by computing the normal equations in a single aggregation."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, when

from hearthline.functions.numeric import EPSILON
from hearthline.session import materialize

# Bounds log predictions so that their exponential stays finite and positive, even for extreme feature values.
LOG_LIMIT = 700.0

# Shrinks each region effect toward zero by adding this many pseudo-observations with a zero residual.
_PRIOR_OBSERVATIONS = 0.5


def fit_least_squares(
    rows: DataFrame, features: Sequence[str], target: str, model: Column | None = None
) -> dict:
    """Map each value of `model` that has complete rows to a list of its intercept and `features` coefficients.

    `model` identifies a small, fixed set of regressions that are fitted in the same pass; if omitted, the only
    key is None. Constant or collinear features get the minimum-norm solution.
    """
    terms = [lit(1.0), *map(col, features)]
    cross_products = array(
        [
            array([F.sum(term * other) for other in (*terms, col(target))])
            for term in terms
        ]
    )
    model_key = lit(None).cast("int") if model is None else model
    sums_df = (
        rows.dropna(subset=[*features, target])
        .groupBy(model_key.alias("model"))
        .agg(cross_products.alias("sums"))
    )
    normal_equations = {row.model: np.array(row.sums) for row in sums_df.collect()}
    return {
        name: np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=EPSILON)[0].tolist()
        for name, system in normal_equations.items()
    }


def linear_score(coefficients: Sequence[float], features: Sequence[str]) -> Column:
    """Return the prediction of a fitted linear model as a column expression."""
    intercept, *slopes = coefficients
    return sum(
        (slope * col(name) for slope, name in zip(slopes, features)), lit(intercept)
    )


def predict_with_region_effects(
    rows: DataFrame,
    features: Sequence[str],
    target: Column,
    is_training: Column,
    untrained: float = 0.0,
) -> DataFrame:
    """Add a `prediction` of `target` to a table with one row per `region_name` and year.

    The prediction is a pooled regression plus the region's mean residual, shrunk toward zero. Only the targets of
    training rows are read. A region without training rows gets the pooled prediction alone, and if there are no
    training rows at all, the prediction is `untrained`.
    """
    rows = materialize(rows.withColumn("known", when(is_training, target)))
    pooled_prediction = linear_score(
        fit_least_squares(rows, features, "known").get(None, [untrained]), features
    )
    residual = col("known") - pooled_prediction
    region_window = Window.partitionBy("region_name")
    region_effect = F.sum(residual).over(region_window) / (
        count(residual).over(region_window) + _PRIOR_OBSERVATIONS
    )
    return rows.withColumn(
        "prediction", pooled_prediction + coalesce(region_effect, lit(0.0))
    ).drop("known")
