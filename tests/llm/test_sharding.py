"""Tests that shards are balanced by size and have contiguous slots, regardless of data skew."""

import zlib

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from hearthline.llm import queries
from hearthline.llm.sharding import assign_shards, compute_key_ranges, write_shards
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def assert_balanced(pdf, num_shards: int, size_col: str = "size") -> None:
    mean_size = pdf[size_col].sum() / num_shards
    assert pdf.shard.between(0, num_shards - 1).all()
    for shard in range(num_shards):
        shard_pdf = pdf[pdf.shard == shard]
        assert abs(shard_pdf[size_col].sum() - mean_size) <= max(
            [mean_size / 100, *pdf[size_col]]
        )
        assert sorted(shard_pdf.slot) == list(range(len(shard_pdf)))


def shard_by_weight(records_df, num_shards: int):
    return assign_shards(
        records_df,
        num_shards,
        size=col("weight"),
        group=col("kind"),
        record_id=col("number"),
    )


def test_assigns_one_slot_per_document(spark, corpus):
    sharded_table = queries.balanced_shards(spark, corpus).toArrow()
    encoded_docs = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_rows(corpus, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded_docs
    ]
    assert_same_rows(sharded_table.drop_columns(["shard", "slot"]), expected)
    assert_balanced(sharded_table.to_pandas(), 40)


def test_splits_skewed_group_and_colocates_small_groups(spark):
    records_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS number",
        "if(id % 3 = 0, NULL, id div 9) AS kind",
        "if(id % 3 = 0, 70, id % 97 + 1) AS weight",
    )
    sharded_pdf = shard_by_weight(records_df, 7).toPandas()
    assert len(sharded_pdf) == 30_000
    assert_balanced(sharded_pdf, 7, "weight")
    assert (
        sharded_pdf.groupby("kind").shard.nunique().max() == 1
        and sharded_pdf[sharded_pdf.kind.isna()].shard.nunique() >= 3
    )


def test_resplits_oversized_ranges_caused_by_undersampling(spark):
    keys_df = spark.range(20_000).selectExpr(
        "left(upper(sha2(string(id), 256)), 48) AS key", "id % 10 + 1 AS size"
    )
    ranges = compute_key_ranges(keys_df, wanted=100, samples_per_range=2)
    assert (
        ranges.counts.sum() == 20_000
        and ranges.sizes.max() <= 2 * ranges.sizes.sum() / 100
    )


def test_written_shards_are_independent_of_input_partitioning(spark, tmp_path):
    records_df = with_conflicting_columns(
        spark.range(500).selectExpr(
            "id AS number", "id % 90 AS kind", "id % 7 AS weight"
        )
    )
    sharded_df = shard_by_weight(records_df, 4)
    assert_conflicting_columns_preserved(sharded_df, "shard", "slot")
    write_shards(
        shard_by_weight(records_df.repartition(5), 4), str(tmp_path / "shards")
    )
    columns = ["number", "shard", "slot"]
    assert_same_rows(
        pq.read_table(tmp_path / "shards", columns=columns), sharded_df.select(columns)
    )
