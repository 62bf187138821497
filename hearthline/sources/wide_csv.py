"""Read wide index CSVs that are too large for a single download. Spark's CSV reader splits them across tasks."""

import logging
import re
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hearthline import schemas
from hearthline.catalog import INDEX_COLUMN_MAPPING, START_DATE
from hearthline.functions.parsing import number
from hearthline.session import create_small_table
from hearthline.sources.downloads import SourceUnavailableError
from hearthline.sources.index import PERIOD_COLUMN_PATTERN, cast_region_attribute

log = logging.getLogger(__name__)


def read_first_available(
    spark: SparkSession, paths: Sequence[str], since: date = START_DATE
) -> DataFrame:
    """Read and unpivot the first of `paths` that exists and has a valid header. Raise if there is none."""
    for path in paths:
        try:
            return unpivot_months(
                spark.read.csv(path, header=True, escape='"', enforceSchema=False),
                since,
            )
        except (AnalysisException, ValueError) as error:
            log.warning("skipping %s: %s", path, error)
    raise SourceUnavailableError(f"no readable index file among {', '.join(paths)}")


def unpivot_months(wide_df: DataFrame, since: date = START_DATE) -> DataFrame:
    """Unpivot to one index row per input row and month. Month columns before `since` are pruned without being read."""
    schemas.require_columns(wide_df, ["RegionName"], "the wide index")
    dates_by_column = {
        name: date.fromisoformat(name)
        for name in wide_df.columns
        if re.match(PERIOD_COLUMN_PATTERN, name)
    }
    if not dates_by_column:
        raise schemas.SchemaError("the wide index has no month columns")
    month_cols = [
        col(name).cast("string").alias(obs_date.isoformat())
        for name, obs_date in dates_by_column.items()
        if obs_date >= since
    ]
    if not month_cols:
        return create_small_table(wide_df.sparkSession, [], schemas.INDEX)
    attribute_cols = [
        cast_region_attribute(
            (col(source_name) if source_name in wide_df.columns else lit(None)).cast(
                "string"
            ),
            target_name,
        )
        for source_name, target_name in INDEX_COLUMN_MAPPING.items()
    ]
    long_df = wide_df.select(*attribute_cols, *month_cols).unpivot(
        list(INDEX_COLUMN_MAPPING.values()), None, "obs_date", "zhvi"
    )
    return long_df.withColumns(
        {"obs_date": col("obs_date").cast("date"), "zhvi": number(col("zhvi"))}
    )
