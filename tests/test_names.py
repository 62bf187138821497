"""Test fuzzy matching of region names between the survey and the index. The misspellings are synthetic."""

import unicodedata
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hearthline.plans.panel import reconciled_panel
from hearthline.plans.statements import build_statement
from tests.support import (
    assert_same_rows,
    edit_distance,
    make_input_df,
    append_input_file,
    run_sql,
    to_tuples,
)

STATES = [
    {"state_fips": "01", "state_name": "North"},
    {"state_fips": "02", "state_name": "South"},
]


@pytest.fixture(scope="module")
def misspelt(spark):
    survey_names = [
        "Both",
        "BOTH",
        " zürich  WEST",
        "Carnholt",
        "Dale",
        "Oak",
        "oak ",
        "Far Off",
        " ",
        None,
    ]
    index_names = [
        "Both",
        "Zürich West",
        "Zurich Wesd",
        "Carnhol",
        "Dole",
        "Gale",
        "OAK",
        "Fur Of",
        "x",
        "",
        None,
    ]
    return [
        make_input_df(
            spark, table, [{"region_name": name, **STATES[0]} for name in names * 2]
        )
        for table, names in (
            ("survey_staged", survey_names),
            ("index_staged", index_names),
        )
    ]


def find_matches_brute_force(data_dir: str) -> list[tuple[str, str, int]]:
    def normalize_name(name: str) -> str:
        chars = [
            char
            for char in unicodedata.normalize("NFKD", name)
            if unicodedata.category(char)[0] != "M"
        ]
        return " ".join("".join(chars).lower().split())

    survey_names, index_names = (
        set(
            pq.read_table(f"{data_dir}/{source}_staged.parquet")["region_name"]
            .unique()
            .drop_null()
            .to_pylist()
        )
        for source in ("survey", "index")
    )
    pairs = [
        (left, right)
        for left in survey_names - index_names
        for right in index_names - survey_names
        if normalize_name(left) and normalize_name(right)
    ]
    return [
        (*pair, distance)
        for pair in pairs
        if (distance := edit_distance(*map(normalize_name, pair))) <= 1
    ]


def test_reconciled_panel_matches_panel_built_from_corrected_names(
    spark, shared_dir, tmp_path
):
    matches = find_matches_brute_force(shared_dir)
    distances_by_name = defaultdict(list)
    for survey_name, index_name, distance in matches:
        distances_by_name[survey_name].append(distance)
        distances_by_name[index_name].append(distance)
    states_sql = """SELECT region_name, list_sort(list(DISTINCT state_fips)) FROM (
        SELECT region_name, state_fips FROM survey_staged WHERE state_fips IS NOT NULL
        UNION SELECT region_name, state_fips FROM index_staged JOIN state_codes USING (state_name)) GROUP BY ALL"""
    states = dict(to_tuples(run_sql(states_sql, shared_dir)))

    def is_same_region(survey_name: str, index_name: str, distance: int) -> bool:
        if list(filter(str.isdigit, survey_name)) != list(
            filter(str.isdigit, index_name)
        ):
            return False
        if survey_name in states and index_name in states:
            return states[survey_name] == states[index_name] and (
                len(states[survey_name]) == 1 or not distance
            )
        return not distance

    name_mapping = {
        survey_name: index_name
        for survey_name, index_name, distance in matches
        if sum(
            other <= distance
            for other in distances_by_name[survey_name] + distances_by_name[index_name]
        )
        == 2
        and is_same_region(survey_name, index_name, distance)
    }
    assert name_mapping
    for table in ("series_staged", "survey_staged", "index_staged"):
        rows = pq.read_table(f"{shared_dir}/{table}.parquet")
        if table == "survey_staged":
            names = [
                name_mapping.get(name, name) for name in rows["region_name"].to_pylist()
            ]
            rows = rows.drop_columns("region_name").append_column(
                "region_name", pa.array(names)
            )
        append_input_file(tmp_path, table, rows)
    assert_same_rows(
        reconciled_panel(spark, shared_dir),
        run_sql(build_statement("affordability_panel"), tmp_path),
    )
