"""Date arithmetic helpers. All are independent of the session time zone."""

import operator
from collections.abc import Iterable
from datetime import MAXYEAR, MINYEAR, datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, make_date, pmod, quarter

# Beyond this many date range predicates, planning and evaluation cost more than the I/O they save.
_MAX_DATE_RANGES = 32


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since the start of year 0, so consecutive calendar months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(month: Column) -> Column:
    """Convert a `month_number` to the first day of that month."""
    return make_date(floor(month / 12).cast("int"), pmod(month, lit(12)) + 1, lit(1))


def quarter_number(date_col: Column | str) -> Column:
    """Return the number of quarters since the start of year 0."""
    return F.year(date_col) * 4 + quarter(date_col) - 1


def within_years(
    date_col: str, years: Iterable[int], from_text: bool = False
) -> Column:
    """Build a predicate for dates in `years` from date ranges, which unlike `year(date_col)` push down to Parquet.

    With `from_text`, filter on the year instead, since Spark would re-parse the date string for every range bound.
    """
    valid_years = {year for year in years if MINYEAR <= year <= MAXYEAR}
    if from_text and valid_years:
        return F.year(date_col).isin(valid_years)
    start_years = sorted(year for year in valid_years if year - 1 not in valid_years)
    end_years = sorted(year for year in valid_years if year + 1 not in valid_years)

    def between_years(start_year: int, end_year: int) -> Column:
        return col(date_col).between(f"{start_year:04}-01-01", f"{end_year:04}-12-31")

    if len(start_years) > _MAX_DATE_RANGES:
        return between_years(start_years[0], end_years[-1]) & F.year(date_col).isin(
            valid_years
        )
    return reduce(operator.or_, map(between_years, start_years, end_years), lit(False))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal for comparison with `loaded_at` and `fetched_at`."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
