"""Removing lines that many documents share, such as menus, cookie notices and licence boilerplate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from hearthline.llm.frames import (
    bind_once,
    document_key,
    join_skewed,
    unique_column_name,
)
from hearthline.llm.words import ASCII_WHITESPACE
from hearthline.session import materialize

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def with_deduplicated_text(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Add `n_lines`, `n_dropped` and `kept_text`, which is the text with duplicate lines removed.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and lower-casing A-Z. A normalized
    line that has at least `min_length` code points and occurs in at least `min_documents` documents is kept only in
    the document with the smallest id, which keeps all its occurrences. Kept lines are unchanged and stay in order.

    A null text is treated as empty, and an empty text as one empty line. Rows that share a `doc_id` count as one
    document, but each gets the result for its own text. A null id is treated as a regular id that sorts last.

    Only 128-bit line hashes are aggregated and joined. Texts are shuffled once, to join the line positions to drop.
    """
    joined, dropped_col = _with_dropped_positions(docs, min_documents, min_length)
    output_columns = {
        "n_lines": size(_split_lines()).cast("long"),
        "n_dropped": coalesce(array_size(dropped_col), lit(0)).cast("long"),
        "kept_text": coalesce(_remove_lines_at(dropped_col), lit("")),
    }
    return joined.withColumns(output_columns).drop(dropped_col)


def deduplicate_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Replace `text` with the `kept_text` of `with_deduplicated_text`, without adding columns.

    Documents with only whitespace left after line removal are dropped. Those already null or blank are kept unchanged.
    """
    joined, dropped_col = _with_dropped_positions(docs, min_documents, min_length)
    deduplicated = joined.withColumn("text", _remove_lines_at(dropped_col))
    return deduplicated.filter(
        col(dropped_col).isNull() | (btrim("text", lit(ASCII_WHITESPACE)) != "")
    ).drop(dropped_col)


def _with_dropped_positions(
    docs: DataFrame, min_documents: int, min_length: int
) -> tuple[DataFrame, str]:
    """Return `docs` with a column of line positions to drop (null if there are none), and that column's name."""
    key_col = unique_column_name(docs, "key")
    dropped_col = unique_column_name(docs, "dropped")
    dropped_positions = _find_dropped_positions(docs, min_documents, min_length).toDF(
        key_col, dropped_col
    )
    return (
        join_skewed(
            docs.withColumn(key_col, document_key()), dropped_positions, key_col, "left"
        ).drop(key_col),
        dropped_col,
    )


def _find_dropped_positions(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the `key` of each document that has lines to drop, and the positions of those lines."""
    lines = docs.select(document_key().alias("key"), _split_lines().alias("lines"))
    lines = lines.select("key", posexplode("lines").alias("position", "line"))
    lines = lines.withColumn("line", btrim("line", lit(ASCII_WHITESPACE))).filter(
        length("line") >= min_length
    )
    line_hash = struct(
        xxhash64("line").alias("high"), xxhash64(lit(1), "line").alias("low")
    )
    lines = lines.withColumn("line", _lower_ascii(col("line")))
    hashed = materialize(lines.select("key", "position", line_hash.alias("line_hash")))

    line_doc_pairs = hashed.select("line_hash", "key.doc_id").distinct()
    doc_counts = line_doc_pairs.groupBy("line_hash").agg(
        count("*").alias("documents"), F.min("doc_id").alias("keeper")
    )
    duplicate_lines = doc_counts.filter(col("documents") >= min_documents).select(
        "line_hash", "keeper"
    )
    dropped_lines = join_skewed(hashed, duplicate_lines, "line_hash").filter(
        ~col("key.doc_id").eqNullSafe(col("keeper"))
    )
    return dropped_lines.groupBy("key").agg(collect_set("position"))


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _remove_lines_at(dropped_col: str) -> Column:
    def join_kept_lines(lines: Column) -> Column:
        kept_positions = array_except(sequence(lit(0), size(lines) - 1), dropped_col)
        return array_join(
            transform(kept_positions, lambda position: lines[position]), "\n"
        )

    return when(col(dropped_col).isNull(), col("text")).otherwise(
        bind_once(_split_lines(), join_kept_lines)
    )


def _lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text uses `lower`, which gives the same result and is much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
