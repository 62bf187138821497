"""Parse downloaded text into typed values using built-in Spark expressions.

Spark's casts are more lenient than the source formats (they accept '1d' and 'NaN' as numbers and '2020-1' as a date),
so the format is validated before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)

from hearthline.functions.numeric import is_finite

_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_INTEGER_PART_PATTERN = r"\A\s*+([+-]?\d++)(?:\.\d*+)?\s*+\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"

_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_CSV_CELL_PATTERN = rf'((?:"{_QUOTED_TEXT_PATTERN}")?[^,]*+),'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def number(text: Column) -> Column:
    """Parse a finite decimal or scientific literal as a double, ignoring padding; null for '.', 'NaN', '1,250', etc."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & is_finite(value), value)


def whole_number(text: Column) -> Column:
    """Parse a `number` and truncate it to a bigint. Plain decimals skip the cast to double to avoid precision loss."""
    integer_part = substring_index(text, ".", 1).try_cast("bigint")
    return when(text.rlike(_INTEGER_PART_PATTERN), integer_part).otherwise(
        number(text).try_cast("bigint")
    )


def iso_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format; return null for anything else."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def required_iso_date(text: Column) -> Column:
    """Parse like `iso_date`, but fail the job on an invalid date. Nulls pass through."""
    parse_error = raise_error(concat(lit("not a yyyy-MM-dd date: "), text))
    return when(text.isNotNull(), coalesce(iso_date(text), parse_error))


def csv_cells(line: Column) -> Column:
    """Split a CSV record with any number of columns into cells, unescaping standard double quoting."""

    def unquote(cell: Column) -> Column:
        inner = regexp_replace(cell, rf'\A"({_QUOTED_TEXT_PATTERN})"', "$1")
        return when(
            cell.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(cell)

    cells = regexp_extract_all(concat(line, lit(",")), lit(_CSV_CELL_PATTERN), 1)
    return when(line.contains('"'), transform(cells, unquote)).otherwise(
        split(line, ",")
    )


def parse_json_strict(text: Column, schema: str) -> Column:
    """Parse `text` as a single JSON value; null if it is truncated, does not match `schema` or has trailing content.

    By default, `from_json` returns partial results and ignores anything after the first value. Wrapping the
    text as the first element of a two-element array detects both problems in a single parse.
    """

    def extract_value(parsed: Column) -> Column:
        items = parsed["items"]
        return when(
            parsed["error"].isNull() & (size(items) == 2) & get(items, 1).isNull(),
            get(items, 0),
        )

    wrapped_json = concat(lit('{"items":['), text, lit(",null]}"))
    parsed = from_json(
        wrapped_json, f"items array<{schema}>, error string", _STRICT_JSON_OPTIONS
    )
    return transform(array(parsed), extract_value)[0]
