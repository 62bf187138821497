"""Identifiers and column mappings for the three housing sources, and default analysis settings."""

from datetime import date

SOURCES = ("series", "survey", "index")

# Observations before this date are not staged.
START_DATE = date(2000, 1, 1)

# Provider IDs of the national series: sale price, mortgage rate, housing starts, price index,
# ownership rate and months of supply. Each maps to a column named after its lower-case ID.
NATIONAL_SERIES = (
    "MSPUS",
    "MORTGAGE30US",
    "HOUST",
    "CSUSHPINSA",
    "RHORUSQ156N",
    "MSACSR",
)
SERIES_COLUMNS = tuple(series_id.lower() for series_id in NATIONAL_SERIES)

REGIONAL_INDICATORS = (
    "unemployment_rate",
    "building_permits",
    "vacancy_rate",
    "income_per_head",
    "active_listings",
)

OBSERVATIONS_PER_YEAR = {"weekly": 52, "monthly": 12, "quarterly": 4, "annual": 1}

# Maps household survey variable codes to column names.
MEASURE_CODES = {
    "B19013_001E": "median_household_income",
    "B25077_001E": "median_home_value",
    "B25064_001E": "median_gross_rent",
    "B25003_001E": "total_occupied_units",
    "B25003_002E": "owner_occupied_units",
    "B25003_003E": "renter_occupied_units",
    "B01003_001E": "total_population",
}
MEASURES = tuple(MEASURE_CODES.values())
SURVEY_COLUMN_MAPPING = {"NAME": "region_name", "state": "state_fips", **MEASURE_CODES}

# Sentinel that the household survey publishes in place of a suppressed value.
SUPPRESSION_SENTINEL = -666666666

# The years in which the household survey is conducted.
SURVEY_YEARS = (2010, 2012, 2014, 2016, 2018, 2020, 2022, 2023)

# Maps the region metadata headers of a wide-format index file to column names.
INDEX_COLUMN_MAPPING = {
    "RegionID": "region_id",
    "RegionName": "region_name",
    "StateName": "state_name",
    "SizeRank": "size_rank",
    "RegionType": "region_type",
}

# Panel columns by which regions can be mapped and ranked.
METRICS = (
    "price_to_income_ratio",
    "median_home_value",
    "median_household_income",
    "homeownership_rate",
    "median_gross_rent",
    "zhvi",
)

DEFAULT_YEAR = 2020
DEFAULT_METRIC = "price_to_income_ratio"
DEFAULT_REGION = "Varnholt"

# First and last calendar year of each phase of the national housing cycle.
ERAS = {
    "boom": (2004, 2006),
    "bust": (2007, 2011),
    "recovery": (2012, 2019),
    "surge": (2020, 2024),
}

# Postal abbreviations of the U.S. states, D.C. and Puerto Rico, used as map codes for a state-level panel.
STATE_POSTAL_CODES = {
    "Alabama": "AL",
    "Alaska": "AK",
    "Arizona": "AZ",
    "Arkansas": "AR",
    "California": "CA",
    "Colorado": "CO",
    "Connecticut": "CT",
    "Delaware": "DE",
    "District of Columbia": "DC",
    "Florida": "FL",
    "Georgia": "GA",
    "Hawaii": "HI",
    "Idaho": "ID",
    "Illinois": "IL",
    "Indiana": "IN",
    "Iowa": "IA",
    "Kansas": "KS",
    "Kentucky": "KY",
    "Louisiana": "LA",
    "Maine": "ME",
    "Maryland": "MD",
    "Massachusetts": "MA",
    "Michigan": "MI",
    "Minnesota": "MN",
    "Mississippi": "MS",
    "Missouri": "MO",
    "Montana": "MT",
    "Nebraska": "NE",
    "Nevada": "NV",
    "New Hampshire": "NH",
    "New Jersey": "NJ",
    "New Mexico": "NM",
    "New York": "NY",
    "North Carolina": "NC",
    "North Dakota": "ND",
    "Ohio": "OH",
    "Oklahoma": "OK",
    "Oregon": "OR",
    "Pennsylvania": "PA",
    "Puerto Rico": "PR",
    "Rhode Island": "RI",
    "South Carolina": "SC",
    "South Dakota": "SD",
    "Tennessee": "TN",
    "Texas": "TX",
    "Utah": "UT",
    "Vermont": "VT",
    "Virginia": "VA",
    "Washington": "WA",
    "West Virginia": "WV",
    "Wisconsin": "WI",
    "Wyoming": "WY",
}
