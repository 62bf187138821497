"""Corpus preprocessing pipeline: toxicity filtering, line and fuzzy deduplication, decontamination and tokenization.

Each stage takes a Spark session, the previous stage's output, and the data directory containing the toxicity labels
and the benchmark. All stages except the last preserve their input columns. Stages that run Python code lower the
session's Arrow batch size, if it is unset, to limit executor memory usage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hearthline.llm.decontamination import drop_contaminated
from hearthline.llm.frames import limit_arrow_batch_size
from hearthline.llm.jaccard_join import drop_near_duplicates
from hearthline.llm.line_dedup import deduplicate_lines
from hearthline.llm.queries import encode_documents, read_table, train_toxicity_model
from hearthline.llm.toxicity import drop_toxic
from hearthline.session import resolve_output_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in `sf_dir` and drop the documents it flags."""
    limit_arrow_batch_size(spark)
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each duplicate line only in the first document containing it, drop emptied ones, and update `n_chars`."""
    deduplicated_df = deduplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop whole documents that overlap the benchmark in `sf_dir`, as the surrounding text often leaks the answer."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two different SentencePiece encodings of each document, one per training epoch."""
    limit_arrow_batch_size(spark)
    return encode_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage's output is written to `<stage>.parquet` in `output_dir` (by default, a new shared directory) and read
    back from there. Existing output is never overwritten: the write fails if the path already exists.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{resolved_dir}/{name}.parquet")
        docs = read_table(spark, resolved_dir, name)
    return docs
