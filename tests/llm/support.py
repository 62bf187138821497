"""Small test corpora and helpers for the text operators. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hearthline.session import create_small_table

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key KEY_ result Score size count label row position line lines dropped range group shard slot end rank drawn span "
    "spans node root set_id findings document record n_hit n_lines id length key_found key_hash is_training units"
).split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_random_text(
    seed: int,
    num_words: int,
    syllables: str = "ba de fi go hu ka le mi no pu ra se ti vo",
) -> str:
    """Generate `num_words` words of one to three random syllables each."""
    rng = random.Random(seed)
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def blank_separated(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Build documents with nulls, blanks, duplicate IDs and rows, unusual characters, and very long texts, words and lines."""
    passage = make_random_text(1, 40)
    page = f"{make_random_text(2, 30)}\nAll rights reserved.\n{make_random_text(3, 30)}"
    return [
        (0, None),
        (1, ""),
        (2, " \t\r\n\x0b\x0c\n"),
        (3, "one"),
        (4, "ONE"),
        (5, "Éa ÉA éa İstanbul ΟΔΟΣ straße und KK é ́x \x00 \x1f ▁ 😀 𠀀 <s> <0x41>"),
        (6, page),
        (6, page),
        (
            6,
            make_random_text(4, 20)
            + "\n  ALL RIGHTS RESERVED.\t\nall rights reserved.",
        ),
        (7, page + " indeed"),
        (
            -8,
            f"{make_random_text(5, 9)}, {passage.upper()}!\r\n\n{make_random_text(6, 9)}\n",
        ),
        (None, page),
        (None, "a line of two rows without an id"),
        (None, "a line of two rows without an id"),
        (None, None),
        (9, make_random_text(7, 30_000)),
        (10, "x" * 20_000 + " " + "7" * 20_000),
        (11, "\n".join(["the same long line"] * 3000)),
        (12, "THE SAME LONG LINE"),
        (13, "12345 ... !!!"),
        (2**62, "the same long line\nÉÉÉÉÉÉÉÉÉÉ\néééééééééé"),
        (14, "ÉÉÉÉÉÉÉÉÉÉ"),
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    languages = ["aa", None, "bb"]
    return {
        "documents": [
            (doc_id, text, languages[i % 3], None, text and len(text) or None)
            for i, (doc_id, text) in enumerate(make_edge_case_documents())
        ],
        "labels": [
            (3, 0),
            (3, 0),
            (4, None),
            (None, 1),
            (7, 0),
            (9, 0),
            (0, 1),
            (1, 1),
            (99, 1),
            (12, 5),
        ],
        "benchmark": [
            (10, make_random_text(1, 40)),
            (2, make_random_text(1, 25)),
            (2, make_random_text(1, 25)),
            (3, None),
            (4, "?!"),
            (None, "Straße"),
        ],
        "embeddings": [
            (0, [1, 0]),
            (0, [1, 0]),
            (1, [2, 0]),
            (2, [1, 1]),
            (3, None),
            (4, []),
            (5, [0, 0]),
            (6, [1, None]),
            (7, [float("nan"), 1]),
            (8, [float("inf"), 1]),
            (None, [1, 0]),
            (9, [1, 0, 0]),
            (50, None),
            (100, [-1, 0]),
        ],
    }


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write Parquet tables to `data_dir`. Omitted tables are empty, and missing trailing columns are null."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_table(spark, rows, {"doc_id": "bigint", "text": "string"})


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))


def assert_conflicting_columns_preserved(
    result: DataFrame, *replaced_columns: str
) -> None:
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    rows = result.select(
        [
            name
            for name in CONFLICTING_COLUMN_NAMES
            if name.lower() not in replaced_columns
        ]
    ).collect()
    assert {value for row in rows for value in row} == {"mine"}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
