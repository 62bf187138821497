"""Queries that run each text operator with its production settings on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)

from hearthline.llm import (
    decontamination,
    hash_forest,
    language_id,
    lm_scoring,
    pii,
    segmentation,
    toxicity,
)
from hearthline.llm.jaccard_join import SimilarityConfig, find_similar_documents
from hearthline.llm.line_dedup import with_deduplicated_text
from hearthline.llm.pieces import PieceModel
from hearthline.llm.pii_labelers import RULE_BASED_PATTERNS
from hearthline.llm.sharding import assign_shards

_PIECE_MODEL_FILE = "piece_bpe_32k.model"
_RECORD_OVERHEAD_BYTES = 16


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample two distinct SentencePiece encodings of each document, with their probabilities."""
    return encode_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = is_in_fold(2, of=4)
    predictions_df = language_id.identify_languages(
        docs, language_id.fit_language_id_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "lang_spans"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents, and return total and dropped line counts and the remaining text's hash."""
    deduplicated_df = with_deduplicated_text(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under recurrent and unigram models. One seventh are held out."""
    is_held_out = is_in_fold(2, of=7)
    _, scores_df = lm_scoring.fit_and_score(
        read_table(spark, data_dir, "documents"), is_training=~is_held_out
    )
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents whose three-word shingles have Jaccard similarity of 0.9 or more."""
    return find_similar_documents(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.9),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return hash_forest.find_nearest_neighbours(
        embeddings_df, embeddings_df.filter(col("vec_id") % 50 == 0), k=5
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts."""
    text = coalesce("text", lit(""))
    records_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + _RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    sharded_df = assign_shards(
        records_df,
        num_shards,
        size=col("size"),
        group=col("text_hash"),
        record_id=col("doc_id"),
    )
    # Size-balanced sharding does not guarantee where a row lands when a shard is added, so `grown_shard` is null.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: matched word count, matched items and spans."""
    docs = read_table(spark, data_dir, "documents")
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a fifth of the labels from training."""
    scored_df = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", is_in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a hash of the rule-confirmed spans."""
    docs = read_table(spark, data_dir, "documents")
    detected_df = pii.detect_pii(docs, pii.fit_span_model(docs))
    confirmed_spans = F.filter("pii_spans", lambda span: span["certain"])

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_confirmed(kind: str) -> Column:
        return (
            size(F.filter(confirmed_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(confirmed_spans), 256).alias("base_sha256")
    return detected_df.select(
        "doc_id",
        *map(count_confirmed, RULE_BASED_PATTERNS),
        digest,
        format_spans(col("pii_spans")).alias("spans"),
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `embeddings` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of a row's `doc_id` assigns it to `fold`. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents in `data_dir`, excluding the held-out fifth."""
    labels_df = read_table(spark, data_dir, "labels").filter(~is_in_fold(0, of=5))
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels_df)


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Sample encodings of `docs` using the model in `tokenizer_dir`, which defaults to the TOKENIZER_DIR env var."""
    model = PieceModel.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], _PIECE_MODEL_FILE)
    )
    return segmentation.sample_segmentations(docs.select("doc_id", "text"), model).drop(
        "text"
    )
