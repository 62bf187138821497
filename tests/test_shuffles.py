"""Tests that the index is repartitioned into fixed-size partitions on read, so no task buffers a whole input split."""

import gzip
import re
from collections.abc import Callable, Iterator
from datetime import date
from itertools import groupby
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from hearthline.analytics import markets
from hearthline.models import regression
from hearthline.operators import partitioning
from hearthline.plans.registry import get_all_queries
from hearthline.session import materialize
from hearthline.sources.csv_files import read_written_csv, write_csv
from hearthline.sources.tables import read_table
from tests.support import assert_same_rows, get_executed_plan, append_input_file

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def get_shuffle_keys(df: DataFrame, shuffle_origin: str) -> list[str]:
    matches = re.findall(
        rf"Exchange hashpartitioning\((.*), \d+\), {shuffle_origin}",
        get_executed_plan(df),
    )
    return [re.sub(r"#\w+", "", keys) for keys in matches]


def assert_index_repartitioned_after_scan(df: DataFrame) -> None:
    plan_fragments = re.split(
        r"FileScan parquet \[region_id[^\]]*zhvi", get_executed_plan(df)
    )[:-1]
    assert plan_fragments
    for fragment in plan_fragments:
        scan_stage = fragment.rpartition("Exchange")[2]
        assert "REPARTITION_BY_NUM" in scan_stage and not re.search(
            "Aggregate|Sort", scan_stage
        )


@pytest.fixture
def in_tasks(spark, tmp_path) -> Iterator[Callable[[str, int], DataFrame]]:
    """Yield a function that builds a query over three duplicated home values, simulating a given task count."""
    rows = [
        {"region_name": "A", "obs_date": date(2020, month, 1), "zhvi": float(month)}
        for month in (1, 2, 6)
    ]
    input_bytes = append_input_file(tmp_path, "index_staged", rows * 2).stat().st_size

    def build_query(query_name: str, num_tasks: int) -> DataFrame:
        with patch.object(partitioning, "TASK_BYTES", input_bytes / num_tasks):
            return get_all_queries()[query_name](spark, str(tmp_path))

    yield build_query
    spark.conf.unset(MAX_PARTITION_BYTES_KEY)


@pytest.fixture
def banded(
    spark, tmp_path
) -> Callable[[list[str | None]], tuple[DataFrame, DataFrame]]:
    """Return a function that builds the cleaned rows and value bands for regions in the given states.

    Each input row is written twice, and the query is planned with at least 24 tasks.
    """

    def build_value_bands(states: list[str | None]) -> tuple[DataFrame, DataFrame]:
        rows = [
            {
                "region_id": region_id,
                "state_name": state,
                "obs_date": date(2020, 1, 31),
                "zhvi": float(region_id),
            }
            for region_id, state in enumerate(states, start=1)
        ]
        input_bytes = (
            append_input_file(tmp_path, "index_staged", rows * 2).stat().st_size
        )
        with (
            patch.object(partitioning, "TASK_BYTES", input_bytes / 24),
            patch.object(
                markets, "value_bands", wraps=markets.value_bands
            ) as value_bands_spy,
        ):
            bands_df = get_all_queries()["approx_value_bands"](spark, str(tmp_path))
        return value_bands_spy.call_args.args[0], bands_df

    return build_value_bands


def test_partition_count_scales_with_input_size(spark, tmp_path):
    input_bytes = (
        append_input_file(tmp_path, "index_staged", [{"region_id": 1}]).stat().st_size
    )
    df = read_table(spark, str(tmp_path), "index_staged")
    num_cores = spark.sparkContext.defaultParallelism
    assert partitioning.spread(df, "region_id").rdd.getNumPartitions() == num_cores
    with patch.object(partitioning, "TASK_BYTES", input_bytes / (2.5 * num_cores)):
        assert (
            partitioning.spread(df, "region_id").rdd.getNumPartitions() == 3 * num_cores
        )


def test_unknown_input_size_uses_session_partition_count(spark):
    df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "region_id bigint"
    )
    assert get_shuffle_keys(
        partitioning.spread(df, "region_id"), "REPARTITION_BY_COL"
    ) == ["region_id"]


def test_home_value_model_repartitions_after_scan(spark, odd_dir):
    with patch.object(regression, "materialize", wraps=materialize) as materialize_spy:
        get_all_queries()["home_value_model"](spark, odd_dir)
    assert_index_repartitioned_after_scan(materialize_spy.call_args.args[0])


def test_clean_index_colocates_region_year_and_distributes_same_name_regions(
    spark, tmp_path
):
    rows = [
        {
            "region_id": region_id,
            "region_name": "Same",
            "obs_date": date(2020, month, 1),
            "zhvi": 1.0,
        }
        for region_id in range(40)
        for month in range(1, 13)
    ]
    append_input_file(tmp_path, "index_staged", rows * 2)
    with patch.object(partitioning, "TASK_BYTES", 1000):
        cleaned_df = get_all_queries()["clean_index"](spark, str(tmp_path))
    assignments = cleaned_df.select("region_id", spark_partition_id()).collect()
    assert (
        len(assignments) == len(rows)
        and len(set(assignments)) == 40
        and len({partition_id for _, partition_id in assignments}) > 1
    )
    assert_index_repartitioned_after_scan(cleaned_df)


def test_clean_index_keeps_region_year_rows_contiguous(spark, tmp_path):
    rows = [
        {
            "region_id": region_id or None,
            "region_name": "Same",
            "obs_date": date(year, month, 1),
            "zhvi": 1.0,
        }
        for month in range(1, 13)
        for year in (2020, 2021)
        for region_id in range(100)
    ]
    append_input_file(tmp_path, "index_staged", rows * 2)
    cleaned_df = get_all_queries()["clean_index"](spark, str(tmp_path))
    assert get_executed_plan(cleaned_df).count("Exchange") == 1
    groups = groupby(
        cleaned_df.collect(), lambda row: (row.region_id, row.obs_date.year)
    )
    assert [len(list(group)) for _, group in groups] == [12] * 200


def test_annual_index_repartitions_after_scan(spark, odd_dir):
    assert_index_repartitioned_after_scan(
        get_all_queries()["annual_index"](spark, odd_dir)
    )


def test_annual_index_reduces_split_size_when_shuffle_is_buffered(spark, in_tasks):
    in_tasks("annual_index", 300)
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None
    annual_df = in_tasks("annual_index", 401)
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(24 * 2**20)
    assert_same_rows(annual_df, [("A", 2020, 3.0)])


def test_preserves_explicitly_configured_split_size(spark, in_tasks):
    spark.conf.set(MAX_PARTITION_BYTES_KEY, "256m")
    in_tasks("annual_index", 401)
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "256m"


def test_compressed_csv_is_smaller_with_identical_content(spark, odd_dir, tmp_path):
    df = read_table(spark, odd_dir, "index_staged")
    write_csv(df, str(tmp_path / "plain"))
    write_csv(df, str(tmp_path / "packed"), compressed=True)
    (csv_path,), (gzip_path,) = tmp_path.glob("plain/*.csv"), tmp_path.glob(
        "packed/*.csv.gz"
    )
    assert gzip.decompress(gzip_path.read_bytes()) == csv_path.read_bytes()
    assert 2 * gzip_path.stat().st_size < csv_path.stat().st_size
    assert_same_rows(
        *[
            read_written_csv(spark, str(path.parent), dict(df.dtypes))
            for path in (gzip_path, csv_path)
        ]
    )


def test_value_bands_repartition_after_scan(spark, odd_dir):
    assert_index_repartitioned_after_scan(
        get_all_queries()["approx_value_bands"](spark, odd_dir)
    )


def test_value_bands_reduce_split_size_when_shuffle_is_buffered(spark, in_tasks):
    bands_df = in_tasks("approx_value_bands", 401)
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(24 * 2**20)
    assert_same_rows(
        bands_df, [(2020, area, 3, 2.0, 2.0, 2.0) for area in ("(unknown)", "(all)")]
    )


def test_value_bands_sketch_each_state_in_few_partitions(banded):
    states = [None, *"ABCDEFGHIJKLMNOPQR"]
    cleaned_df, bands_df = banded(states * 99)
    sketch_count = (
        cleaned_df.select("state_name", spark_partition_id()).distinct().count()
    )
    assert sketch_count < len(states) + cleaned_df.rdd.getNumPartitions()
    assert get_executed_plan(bands_df).count("Exchange") == 3
    expected = [
        (
            2020,
            state or "(unknown)",
            99,
            *[min_value + 19.0 * rank for rank in (34, 49, 64)],
        )
        for min_value, state in enumerate(states, start=1)
    ]
    assert_same_rows(bands_df, [*expected, (2020, "(all)", 1881, 659.0, 941.0, 1223.0)])


@pytest.mark.parametrize("state", ["A", None])
def test_value_bands_split_skewed_state_across_partitions(banded, state):
    cleaned_df, _ = banded([state] * 1900 + ["B"] * 20)
    partition_sizes = [
        size for _, size in cleaned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1920 and max(partition_sizes) <= 2 * 1920 / 24


def test_market_regime_detection_uses_fixed_size_partitions(spark, odd_dir):
    regimes_df = get_all_queries()["market_regime_detection"](spark, odd_dir)
    assert get_shuffle_keys(regimes_df, "REPARTITION_BY_NUM") == [
        "region_id",
        "region_id",
        "region_id, month",
    ]
    assert get_executed_plan(regimes_df).count("Exchange") == 3
    assert_index_repartitioned_after_scan(regimes_df)
