"""Count violations of data-quality rules. All checks on a table share one scan and one shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

WHOLE_ROW = "*"


@dataclass(frozen=True)
class Check:
    """A row-level data-quality rule: `is_violated` is true for each row that fails it."""

    name: str
    column: str
    is_violated: Column


def count_violations(
    df: DataFrame,
    checks: Sequence[Check],
    key: Sequence[str],
    duplicate_check: str,
    empty_check: str | None = None,
) -> DataFrame:
    """Return one row of `check_name`, `column_name` and `violations` per check, including zero counts.

    Two checks are table-level. `duplicate_check` names the check that counts rows beyond the first for each `key`.
    `empty_check`, if given, names a check whose count is 1 for an empty table.
    """
    per_key_df = df.groupBy(*key).agg(
        count("*").alias("copies"),
        *[
            count_if(check.is_violated).alias(f"check_{i}")
            for i, check in enumerate(checks)
        ],
    )
    counts = [
        (check.name, check.column, F.sum(f"check_{i}"))
        for i, check in enumerate(checks)
    ]
    counts.append((duplicate_check, WHOLE_ROW, F.sum(col("copies") - 1)))
    if empty_check:
        counts.append((empty_check, WHOLE_ROW, (count("*") == 0).cast("bigint")))
    return _aggregate_checks(per_key_df, counts, ["violations"])


def count_raw_and_clean_violations(
    df: DataFrame, checks: Sequence[Check], is_valid: Column, duplicate_check: str
) -> DataFrame:
    """Count each check's `raw_violations` in `df` and `clean_violations` in the deduplicated rows matching `is_valid`."""
    distinct_df = df.groupBy(df.columns).agg(count("*").alias("copies"))
    row_count = col("copies")
    counts = [
        (
            check.name,
            check.column,
            F.sum(when(check.is_violated, row_count)),
            count_if(check.is_violated & is_valid),
        )
        for check in checks
    ]
    counts.append(
        (duplicate_check, WHOLE_ROW, F.sum(row_count - 1), lit(0).cast("bigint"))
    )
    return _aggregate_checks(
        distinct_df, counts, ["raw_violations", "clean_violations"]
    )


def _aggregate_checks(
    df: DataFrame, counts: Sequence[tuple], count_names: Sequence[str]
) -> DataFrame:
    """Evaluate all checks in a single aggregation and return one row per check."""
    results = [
        struct(
            lit(check).alias("check_name"),
            lit(column).alias("column_name"),
            *[
                coalesce(total, lit(0)).alias(name)
                for name, total in zip(count_names, totals)
            ],
        )
        for check, column, *totals in counts
    ]
    return df.agg(array(results).alias("results")).select(inline("results"))
