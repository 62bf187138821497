import csv
import io
import random
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from hearthline.functions import dates, numeric, parsing
from hearthline.functions.housing import MortgageTerms
from hearthline.session import create_small_table


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to a list of values and collects the results."""

    def apply(column_fn, values, dtype="string"):
        df = create_small_table(spark, [(value,) for value in values], {"value": dtype})
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return apply


def test_number_parses_only_finite_literals(evaluate):
    assert evaluate(parsing.number, [" 12 ", "1e3", "-.5", "+7.", "4.700e+00"]) == [
        12,
        1000,
        -0.5,
        7,
        4.7,
    ]
    invalid_inputs = [
        ".",
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1,000",
        "1d",
        "0x1p3",
        "1 2",
        "\u0661",
        None,
    ]
    assert evaluate(parsing.number, invalid_inputs) == [None] * len(invalid_inputs)


def test_whole_number_truncates_without_losing_integer_precision(evaluate):
    inputs = [
        "812.9",
        " -7.9 ",
        "1.5e3",
        "-.5",
        "9007199254740993.0",
        "9" * 20,
        "1e30",
        "n/a",
    ]
    assert evaluate(parsing.whole_number, inputs) == [
        812,
        -7,
        1500,
        0,
        9007199254740993,
        None,
        None,
        None,
    ]


def test_iso_date_requires_valid_date_in_strict_format(evaluate):
    inputs = [
        "2020-02-29",
        "2021-02-29",
        "2020-1-1",
        "2020-01-01 ",
        "2020-01-01\n",
        "0000-01-01",
        "2020",
    ]
    assert evaluate(parsing.iso_date, inputs) == [date(2020, 2, 29), *[None] * 6]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_required_iso_date_allows_null_but_raises_on_invalid_date(
    evaluate, settings, ansi
):
    settings({"spark.sql.ansi.enabled": ansi})
    assert evaluate(parsing.required_iso_date, ["2020-01-31", None]) == [
        date(2020, 1, 31),
        None,
    ]
    with pytest.raises(PySparkException, match="31/01/2020"):
        evaluate(parsing.required_iso_date, ["31/01/2020"])


def test_csv_records_round_trip(evaluate):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('a,"" \\$1é', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 6))
        ]
        for _ in range(500)
    ]
    records.append(['"' * 20_000, "x," * 20_000])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    assert evaluate(parsing.csv_cells, buffer.getvalue().splitlines()) == records


def test_parse_json_strict_requires_single_complete_value_matching_schema(evaluate):
    # Synthetic documents that are malformed or do not match the schema.
    invalid_inputs = [
        '[["a"]',
        '[["a"]] x',
        '[["a"]]]',
        '[["a"]],[["b"]]',
        '[["a"],3]',
        "[['a']]",
        "{}",
        "null",
        "",
        None,
    ]
    inputs = [' [["\\u00e9", 1]]\n', *invalid_inputs]
    parsed = evaluate(
        lambda text: parsing.parse_json_strict(text, "array<array<string>>"), inputs
    )
    assert parsed == [[["é", "1"]], *[None] * len(invalid_inputs)]


def test_rounds_half_to_even_after_scaling(evaluate):
    values = [0.125, 1.015, 2.345, None]
    assert evaluate(
        lambda value: numeric.round_half_even(value, 2), values, "double"
    ) == [0.12, 1.01, 2.35, None]
    assert evaluate(numeric.in_thousands, [294_650.0, 294_750.0], "double") == [
        294.6,
        294.8,
    ]


def test_month_number_round_trips_to_month_start(evaluate):
    days = [date(1, 1, 31), date(1999, 12, 31), date(2020, 2, 29)]
    month_starts = evaluate(
        lambda day: dates.month_start(dates.month_number(day)), days, "date"
    )
    assert month_starts == [day.replace(day=1) for day in days]


@pytest.mark.parametrize(
    "years", [[], [2020], [2018, 2019, 2021, -5, 20], range(1, 2021, 2)]
)
def test_within_years_matches_exactly_the_given_years(evaluate, years):
    days = [
        date(year, *month_day)
        for year in range(2017, 2023)
        for month_day in ((1, 1), (12, 31))
    ]
    assert evaluate(lambda _: dates.within_years("value", years), days, "date") == [
        day.year in years for day in days
    ]
    year_predicate = dates.within_years("value", years, from_text=True)
    assert evaluate(lambda _: year_predicate, days, "date") == [
        day.year in years for day in days
    ]


def test_mortgage_payment_fully_amortizes_loan(evaluate):
    terms = MortgageTerms(years=15, loan_share=0.5)
    payment, *invalid_rate_payments = evaluate(
        lambda rate: terms.payment(lit(200_000), rate), [6.0, 0.0, -1.0, None], "double"
    )
    balance = 100_000
    for _ in range(180):
        balance = balance * 1.005 - payment
    assert balance == pytest.approx(0, abs=1e-6)
    assert invalid_rate_payments == [None] * 3


def test_breakeven_rate_is_bounded_by_zero_and_max_rate(evaluate):
    home_values = [1.0, 105_000.0, 105_001.0]
    basis_points = evaluate(
        lambda value: MortgageTerms().breakeven_basis_points(value, lit(10_000)),
        home_values,
        "double",
    )
    assert basis_points == [3000, 0, None]
