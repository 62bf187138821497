"""Project home values from user-supplied base values and monthly growth rates."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import MAXYEAR

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, product, when

from hearthline.functions.numeric import is_finite, round_half_even
from hearthline.operators.timeseries import running_product


@dataclass(frozen=True)
class Regime:
    """A range of years in which growth rates are multiplied by `scale`, or replaced by `fixed_rate`."""

    first_year: int
    last_year: int = MAXYEAR
    scale: float = 1.0
    fixed_rate: float | None = None


# The boom, bust and surge phases of the national housing cycle.
HOUSING_CYCLE = (
    Regime(2004, 2006, scale=2.0),
    Regime(2007, 2011, fixed_rate=-0.003),
    Regime(2020, scale=2.5),
)


def compound_growth(base_values: DataFrame, rates: DataFrame) -> DataFrame:
    """Project each scenario's value for every date that has a rate. The first value includes that period's growth."""
    return _project_values(base_values, compute_period_factors(rates)).select(
        "scenario_id", "obs_date", "region_name", "zhvi"
    )


def compound_growth_with_regimes(
    base_values: DataFrame, rates: DataFrame, regimes: Sequence[Regime] = HOUSING_CYCLE
) -> DataFrame:
    """Project values like `compound_growth`, after adjusting each period's rate for the regime of its year."""
    factors = adjust_rates_for_regimes(rates, regimes).withColumn(
        "factor", 1 + col("adjusted_rate")
    )
    return _project_values(base_values, factors).select(
        "scenario_id", "obs_date", "adjusted_rate", "zhvi"
    )


def compute_period_factors(rates: DataFrame) -> DataFrame:
    """Compound the distinct rates per scenario and date into one `factor`. Null and non-finite rates count as 0."""
    rate = when(is_finite(col("rate")), col("rate")).otherwise(0.0)
    dated_rates = rates.filter(col("obs_date").isNotNull())
    distinct_rates = dated_rates.select(
        "scenario_id", "obs_date", rate.alias("rate")
    ).distinct()
    return distinct_rates.groupBy("scenario_id", "obs_date").agg(
        product(1 + col("rate")).alias("factor")
    )


def adjust_rates_for_regimes(
    rates: DataFrame, regimes: Sequence[Regime] = HOUSING_CYCLE
) -> DataFrame:
    """Return the `period_rate` per scenario and date, and its `adjusted_rate` under the first matching regime."""
    period_rates = compute_period_factors(rates).select(
        "scenario_id", "obs_date", (col("factor") - 1).alias("period_rate")
    )
    return period_rates.withColumn(
        "adjusted_rate",
        _regime_adjusted_rate(col("period_rate"), F.year("obs_date"), regimes),
    )


def _regime_adjusted_rate(
    rate: Column, year: Column, regimes: Sequence[Regime]
) -> Column:
    adjusted_rate = rate
    for regime in reversed(regimes):
        regime_rate = (
            rate * regime.scale if regime.fixed_rate is None else lit(regime.fixed_rate)
        )
        adjusted_rate = when(
            year.between(regime.first_year, regime.last_year), regime_rate
        ).otherwise(adjusted_rate)
    return adjusted_rate


def _project_values(base_values: DataFrame, factors: DataFrame) -> DataFrame:
    cumulative_growth = factors.withColumn(
        "growth", running_product(col("factor"), ["scenario_id"], "obs_date")
    )
    joined = cumulative_growth.join(
        base_values.filter(is_finite(col("base_value"))), "scenario_id"
    )
    return joined.withColumn("zhvi", round_half_even(col("base_value") * col("growth")))
