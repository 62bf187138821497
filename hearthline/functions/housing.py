"""Housing affordability formulas."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, try_divide, when

from hearthline.catalog import SUPPRESSION_SENTINEL
from hearthline.functions.numeric import round_half_even


def null_if_suppressed(measure: str) -> Column:
    """Replace the suppression sentinel in a survey measure with null."""
    value = col(measure)
    return when(value != SUPPRESSION_SENTINEL, value)


def price_to_income() -> Column:
    """Return median home value divided by median household income; null if either is missing or income is zero."""
    return try_divide(
        null_if_suppressed("median_home_value"),
        null_if_suppressed("median_household_income"),
    )


def ownership_rate() -> Column:
    """Return the percentage of occupied units that are owner-occupied."""
    return (
        try_divide(
            null_if_suppressed("owner_occupied_units"),
            null_if_suppressed("total_occupied_units"),
        )
        * 100
    )


def published_rate_columns() -> dict[str, Column]:
    """Return the two derived survey columns, rounded to their published precision."""
    return {
        "homeownership_rate": round_half_even(ownership_rate(), 1),
        "price_to_income_ratio": round_half_even(price_to_income(), 2),
    }


def has_income_and_value() -> Column:
    """Check that a survey row has both an unsuppressed income and an unsuppressed home value."""
    return (col("median_household_income") != SUPPRESSION_SENTINEL) & (
        col("median_home_value") != SUPPRESSION_SENTINEL
    )


def has_positive_income_and_value() -> Column:
    """Check that a survey row's income and home value are both positive, as ratios and compounding require."""
    return (col("median_household_income") > 0) & (col("median_home_value") > 0)


@dataclass(frozen=True)
class MortgageTerms:
    """The terms of a fixed-rate loan, and the share of income that a household can spend on it."""

    years: int = 30
    loan_share: float = 0.8
    income_share: float = 0.28

    def payment(self, home_value: Column, rate_percent: Column) -> Column:
        """Return the monthly payment; null unless the annual rate is positive."""
        monthly_rate = rate_percent / 1200
        denominator = 1 - F.pow(1 + monthly_rate, -12 * self.years)
        return when(
            rate_percent > 0,
            try_divide(self.loan_share * home_value * monthly_rate, denominator),
        )

    def breakeven_basis_points(
        self, home_value: Column, income: Column, max_bps: int = 3000
    ) -> Column:
        """Return the highest affordable rate in whole basis points, up to `max_bps`; null if unaffordable even at 0%.

        Payments increase with the rate, so this is a binary search that sets one bit per step, most significant first.
        """

        def add_step_if_affordable(best_bps: Column, step: Column) -> Column:
            candidate_bps = best_bps + step
            is_affordable = (
                12 * self.payment(home_value, candidate_bps / 100)
                <= self.income_share * income
            )
            return when(
                (candidate_bps <= max_bps) & is_affordable, candidate_bps
            ).otherwise(best_bps)

        steps = lit([1 << bit for bit in reversed(range(max_bps.bit_length()))])
        max_home_value = self.income_share * self.years / self.loan_share * income
        return when(
            home_value <= max_home_value,
            aggregate(steps, lit(0), add_step_if_affordable),
        )


DEFAULT_MORTGAGE_TERMS = MortgageTerms()
