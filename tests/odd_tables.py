"""Synthetic input tables with far more edge cases than real data. All names, values and malformed bodies are made up."""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta

from hearthline.catalog import (
    MEASURE_CODES,
    MEASURES,
    NATIONAL_SERIES,
    SERIES_COLUMNS,
    SUPPRESSION_SENTINEL,
    SURVEY_YEARS,
)

SURVEY_HEADER = ["NAME", *MEASURE_CODES, "state"]

REGION_NAMES = [
    "Varnholt",
    "Outlying Area",
    "Outlying Area",
    "Outlying Area",
    "varnholt",
    " Varnholt ",
    "00123",
    'Old "Mill", East',
    "Zürich",
    "Zu\u0308rich",
    "two\nlines",
    "carriage\r\nreturn",
    "back\\slash\\",
    "#hash",
    "",
    " ",
    '"',
    "null",
    "\U0001f3e0 house",
    "\uffee wide",
    None,
]
EDGE_CASE_NUMBERS = [
    ".",
    "",
    "NaN",
    "Infinity",
    "1e999",
    "1,250",
    " 12 ",
    "1e3",
    "-0.0",
    "5.",
    "+.5",
    "1d",
    "0x1p3",
    None,
]


def build_series_body(*observations: tuple[str | None, object]) -> str:
    return json.dumps(
        {
            "observations": [
                {"date": obs_date, "value": value} for obs_date, value in observations
            ]
        }
    )


def build_survey_body(*rows: list, header: list = SURVEY_HEADER) -> str:
    return json.dumps([header, *rows])


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "series_staged": _build_series_staged(rng),
        "survey_staged": _build_survey_staged(rng),
        "index_staged": _build_index_staged(rng),
        "series_payloads": _build_series_payloads(rng),
        "survey_payloads": _build_survey_payloads(rng),
        "index_files": _build_index_files(rng),
        "region_codes": [
            {
                "region_name": name,
                "region_id": n,
                "postal_code": f"P{n}",
                "state_fips": f"0{n % 3}",
                "metro_id": metro_id,
            }
            for n, name in enumerate(REGION_NAMES)
            if name not in ("Outlying Area", "null", None)
            for metro_id in [(1, 2, 1, None)[n % 4]]
        ],
        "state_codes": [
            {
                "state_fips": f"0{n}",
                "state_name": f"State {n}",
                "state_abbrev": f"S{n}",
                "division": f"Part {n // 2}",
            }
            for n in range(3)
        ],
        "series_catalog": [
            {
                "series_id": "MSPUS",
                "indicator_name": "sale_price",
                "frequency": "quarterly",
            },
            {
                "series_id": "A",
                "indicator_name": "vacancy_rate",
                "frequency": "annual",
                "region_name": "Varnholt",
            },
            {
                "series_id": "B",
                "indicator_name": "vacancy_rate",
                "frequency": "daily",
                "region_name": "Varnholt",
            },
            {
                "series_id": "C",
                "indicator_name": "rainfall",
                "frequency": "monthly",
                "region_name": "00123",
            },
        ],
        "growth_bases": [
            {"scenario_id": n, "region_name": REGION_NAMES[-n], "base_value": value}
            for n, value in enumerate(
                [100_003.0, 0.0, -51.0, None, math.nan, math.inf, 250_007.0]
            )
        ],
        "growth_rates": [
            {
                "scenario_id": rng.randrange(8),
                "obs_date": _maybe_inject_edge_case(
                    rng, date(rng.randrange(2002, 2023), rng.choice([1, 7]), 1), [None]
                ),
                "rate": _maybe_inject_edge_case(
                    rng,
                    rng.choice([0.0031, -0.0017, 0.0]),
                    [None, math.nan, math.inf, -1.0, -1.37],
                ),
            }
            for _ in range(400)
        ],
    }


def _maybe_inject_edge_case(
    rng: random.Random, value: object, edge_cases: list, probability: float = 0.1
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else value


def _random_load_time(rng: random.Random) -> datetime:
    return rng.choice(
        [
            datetime(2015, 3, 8, 2, 30),
            datetime(2023, 12, 31, 23, 59, 59),
            datetime(2024, 1, 1),
        ]
    )


def _build_series_staged(rng: random.Random) -> list[dict]:
    obs_dates = [date(2000, 1, 1) + timedelta(days=23 * step) for step in range(400)]
    rows = [
        {
            "obs_date": _maybe_inject_edge_case(
                rng, obs_date.isoformat(), [None, "2020-01-01"], 0.03
            ),
            **{
                name: _maybe_inject_edge_case(
                    rng, f"{rng.uniform(2, 8):.3f}", EDGE_CASE_NUMBERS, 0.2
                )
                for name in SERIES_COLUMNS
            },
        }
        for obs_date in obs_dates
        if obs_date.year not in (2000, 2012)
    ]
    return [*rows, *rows[::9], {}, {}]


def _build_survey_staged(rng: random.Random) -> list[dict]:
    rows = [
        {
            "region_name": name,
            "state_fips": _maybe_inject_edge_case(rng, f"0{n % 3}", [None, "99", ""]),
            "survey_year": _maybe_inject_edge_case(rng, year, [None, 1999, -5], 0.04),
            **{
                m: _maybe_inject_edge_case(
                    rng,
                    rng.randrange(1, 9) * 9_973,
                    [None, SUPPRESSION_SENTINEL, 0, -3],
                )
                for m in MEASURES
            },
            "loaded_at": _random_load_time(rng),
        }
        for n, name in enumerate([*REGION_NAMES, "Varnholz", "Only Surveyed"])
        for year in SURVEY_YEARS
        if rng.random() < 0.9
    ]
    invalid_year_rows = [
        {**dict.fromkeys(MEASURES, 7), "region_name": "00123", "survey_year": y}
        for y in (20, 20201231)
    ]
    return [
        *rows,
        *[{**row, "loaded_at": _random_load_time(rng)} for row in rows[::5]],
        *invalid_year_rows,
    ]


def _build_index_staged(rng: random.Random) -> list[dict]:
    market_log_returns = [
        rng.gauss(0.002 if month // 24 % 3 else -0.008, 0.004) for month in range(300)
    ]
    edge_case_values = [None, math.nan, 0.0, -0.0, -1.0, 5e6]
    rows = []
    for n, name in enumerate([*REGION_NAMES, "Only Indexed"]):
        value = 100_000.0 + n
        for month in range(0 if n % 5 else 130, 300):
            value *= (
                1
                if n == 8
                else math.exp(
                    market_log_returns[month] + rng.gauss(0, 0.001 + 0.0002 * n)
                )
            )
            obs_date = date(2000 + month // 12, month % 12 + 1, rng.choice([1, 28]))
            row = {
                "region_id": _maybe_inject_edge_case(rng, n, [None], 0.01),
                "region_name": _maybe_inject_edge_case(rng, name, [None], 0.01),
                "state_name": (None, "State 1", "(unknown)")[n % 3],
                "size_rank": n,
                "region_type": _maybe_inject_edge_case(rng, "city", [None, ""], 0.01),
                "obs_date": _maybe_inject_edge_case(rng, obs_date, [None], 0.01),
                "zhvi": _maybe_inject_edge_case(
                    rng, float(int(value)), edge_case_values, 0.03 * (n % 2)
                ),
                "loaded_at": datetime(obs_date.year, obs_date.month, 1)
                + timedelta(days=rng.choice([45, 45, 90, 91, 92])),
            }
            rows.append(row)
            if rng.random() < 0.1:
                overrides = rng.choice(
                    [
                        {},
                        {"size_rank": 99},
                        {"zhvi": float(int(value))},
                        {"region_name": "Alias"},
                    ]
                )
                rows.append(
                    {
                        **row,
                        **overrides,
                        "loaded_at": _maybe_inject_edge_case(
                            rng, _random_load_time(rng), [row["loaded_at"]], 0.5
                        ),
                    }
                )
    return [
        *rows,
        {
            "region_id": 6,
            "region_name": "00123",
            "obs_date": date(2011, 5, 31),
            "zhvi": math.inf,
        },
        {
            "region_id": -(2**62),
            "region_name": "Alone",
            "obs_date": date(2018, 2, 28),
            "zhvi": 5.0,
        },
        {
            "region_id": 2**62,
            "region_name": "Far Apart",
            "obs_date": date(1950, 1, 31),
            "zhvi": 5.0,
        },
        {
            "region_id": 2**62,
            "region_name": "Far Apart",
            "obs_date": date(2050, 1, 31),
            "zhvi": 4.5,
        },
        {},
    ]


def _build_series_payloads(rng: random.Random) -> list[dict]:
    def make_observation() -> tuple:
        obs_date = date(
            rng.choice([1999, 2000, 2018, 2020]),
            rng.choice([1, 2, 6, 12]),
            rng.choice([1, 15]),
        )
        return obs_date.isoformat(), _maybe_inject_edge_case(
            rng, rng.choice(["4.5", "4.50", 7, 2.25]), EDGE_CASE_NUMBERS, 0.3
        )

    valid_payloads = [
        {
            "series_id": series_id,
            "fetched_at": _random_load_time(rng),
            "body": build_series_body(*[make_observation() for _ in range(25)]),
        }
        for series_id in [*NATIONAL_SERIES, "A", "B", "C", "mspus"] * 4
    ]
    latest_fetch = {"series_id": "HOUST", "fetched_at": datetime(2025, 1, 1)}
    bodies = ["{}", '{"observations": null}', build_series_body()]
    bodies += [None, "", " ", "[]", "null", "<html>", valid_payloads[0]["body"][:-2]]
    bodies += [
        '{"observations": 3}',
        '{"observations": [null]}',
        '{"observations": ["x"]}',
        build_series_body() + " x",
    ]
    bodies += [
        build_series_body((obs_date, "1"))
        for obs_date in ("2020-02-30", "2020-1-1", "2020-01-01 ", None)
    ]
    failed_fetches = [
        {**latest_fetch, "http_status": status, "body": valid_payloads[0]["body"]}
        for status in (None, 429, 500)
    ]
    return [
        *valid_payloads,
        *[{**latest_fetch, "body": body} for body in bodies],
        *failed_fetches * 40,
    ]


def _build_survey_payloads(rng: random.Random) -> list[dict]:
    def make_payload() -> dict:
        header = rng.sample([*SURVEY_HEADER, "county"], 10)
        header = [
            name for name in header if name in MEASURE_CODES or rng.random() < 0.9
        ]
        edge_case_cells = [
            *EDGE_CASE_NUMBERS,
            str(SUPPRESSION_SENTINEL),
            "0",
            "812.9",
            -7.9,
        ]
        rows = [
            [
                {"NAME": name, "state": "01"}.get(
                    column,
                    _maybe_inject_edge_case(
                        rng, rng.choice([61_001, "9973"]), edge_case_cells
                    ),
                )
                for column in header
            ]
            for name in rng.choices(REGION_NAMES, k=8)
        ]
        year = rng.choice([2018, 2020])
        return {
            "survey_year": year,
            "fetched_at": _random_load_time(rng),
            "body": build_survey_body(*rows, header=header),
        }

    valid_payloads = [make_payload() for _ in range(12)]
    bodies = [
        None,
        "",
        "[]",
        "[[]]",
        "{}",
        '["NAME"]',
        valid_payloads[0]["body"][:-1],
        build_survey_body(),
        build_survey_body(None),
    ]
    bodies += [
        build_survey_body(["short"]),
        build_survey_body(header=SURVEY_HEADER[2:]),
        build_survey_body(header=SURVEY_HEADER * 2),
    ]
    bodies += [build_survey_body(header=[*SURVEY_HEADER, "", None, "extra"])]
    edge_case_payloads = [{"survey_year": 2020, "body": body} for body in bodies]
    return [
        *valid_payloads,
        *valid_payloads[:3],
        *edge_case_payloads,
        {**valid_payloads[0], "http_status": 204},
    ]


def _build_index_files(rng: random.Random) -> list[dict]:
    def make_csv_body() -> str:
        month_columns = [
            "1999-12-31",
            "2018-06-30",
            "2020-01-01",
            "2020-01-31",
            "2025-03-31",
        ]
        header = [
            name
            for name in ["RegionID", "StateName", "SizeRank", "Note", *month_columns]
            if rng.random() < 0.85
        ]
        header = rng.sample(["RegionName", *header], len(header) + 1)
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(header)
        for n, name in rng.choices(
            [
                entry
                for entry in enumerate(REGION_NAMES)
                if "\n" not in (entry[1] or "")
            ],
            k=10,
        ):
            region_fields = {
                "RegionName": name,
                "RegionID": _maybe_inject_edge_case(rng, n, ["", "x", "1.5"]),
                "SizeRank": 2**31 - n,
            }
            cells = [
                region_fields.get(
                    key,
                    _maybe_inject_edge_case(
                        rng, rng.randrange(9) * 5e4, EDGE_CASE_NUMBERS, 0.3
                    ),
                )
                for key in header
            ]
            writer.writerow(
                _maybe_inject_edge_case(
                    rng, cells, [cells[:3], [*cells, "surplus"], []], 0.3
                )
            )
        return buffer.getvalue()

    malformed_bodies = [
        None,
        "",
        "<html>",
        "RegionName",
        "Area,2020-01-31\nA,1",
        "RegionName,2020-Q1\nA,1",
        "\n" + make_csv_body(),
    ]
    malformed_bodies += ["RegionName,2020-01-31,2020-01-31", "RegionName,2020-02-30"]
    return [
        *[
            {"extract_id": n % 7, "body": body}
            for n, body in enumerate(malformed_bodies)
        ],
        *[
            {
                "extract_id": n % 5,
                "preference": rng.choice([1, 2]),
                "body": make_csv_body(),
            }
            for n in range(9)
        ],
        {"extract_id": 8, "body": "RegionName,2020-01-31"},
        {"extract_id": 9, "http_status": 404, "body": make_csv_body()},
    ]
