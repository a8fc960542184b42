"""Strict CSV parsing with column expressions.

Spark's CSV reader silently repairs bad quoting, drops blank lines and does not report why a record
failed, but the loaders must account for every line. Each line is therefore validated against a
single regex for its layout before it is passed to `from_csv`. The few lines that do not match go
through further checks to classify the error.

A field is either unquoted (no quote or comma) or fully quoted with inner quotes doubled. An
unquoted empty field and any field equal to `\\N` are null. Whitespace is not trimmed.
"""

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework import schemas
from spokework.frames import select_without_pushdown

NULL_MARKER = r"\N"

# `from_csv` treats this character as a record terminator and leaks the remainder into the next row.
# It is therefore replaced with a line feed, which no line contains, while the line is split.
RECORD_END = "\uffff"

# Use that character for `charToEscapeQuoteEscaping` so that NUL, the default, is not an escape.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": RECORD_END,
    "nullValue": NULL_MARKER,
}

# Possessive quantifiers keep matching linear and free of recursion on very long lines.
_ANY_FIELD = r'(?:(?:"[^"]*+")++|[^",]*+)'
_INTEGER = "-?[0-9]++"
_NUMBER = _INTEGER + r"(?:\.[0-9]++)?"
_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"
_ISO_TIME = _ISO_DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_US_TIME = "[0-9]{1,2}/[0-9]{1,2}/" + _YEAR + " [0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?"


class FieldType(NamedTuple):
    """Validation and conversion rules for a CSV field type.

    Attributes:
        form: The regex that a non-null field must match; None for free text.
        convert: Converts well-formed text to a typed value; null if out of range, like February 30.
        failure: The rejection reason for a line whose field fails either step.
    """

    form: str | None
    convert: Callable[[Column], Column]
    failure: str | None


def parse_rounded_int(text: Column) -> Column:
    """Parse text as a 32-bit int, rounding half away from zero; null if invalid or on overflow."""
    return text.try_cast("decimal(10,0)").try_cast("int")


def _parse_timestamp(text: Column) -> Column:
    year_first = F.regexp_replace(text, r"\A([0-9]+)/([0-9]+)/([0-9]+)", "$3-$1-$2")
    return (
        F.when(text.contains("/"), year_first)
        .otherwise(text)
        .try_cast(schemas.TIMESTAMP_NTZ)
    )


def _parse_finite_double(text: Column) -> Column:
    value = text.try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def _validate_int_text(text: Column) -> Column:
    return F.when(text.isin("", "NULL") | parse_rounded_int(text).isNotNull(), text)


TEXT = FieldType(
    None, lambda text: F.replace(text, F.lit("\n"), F.lit(RECORD_END)), None
)
TIME = FieldType(f"{_ISO_TIME}|{_US_TIME}", _parse_timestamp, "time")
DATE = FieldType(_ISO_DATE, lambda text: text.try_cast(schemas.DATE), "time")
DOUBLE = FieldType(_NUMBER, _parse_finite_double, "number")
LONG = FieldType(_INTEGER, lambda text: text.try_cast(schemas.LONG), "number")
COORDINATE = FieldType(
    _NUMBER, lambda text: text.try_cast(schemas.COORDINATE), "number"
)
# Kept as text, but must be 'NULL', empty or a number that `parse_rounded_int` accepts.
INT_TEXT = FieldType(f"{_NUMBER}|NULL|", _validate_int_text, "number")


def parse_records(
    lines_df: DataFrame,
    field_types: Mapping[str, FieldType],
    layouts: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Parse `line_text` into typed columns and add a rejection `reason`, null for valid lines.

    `reason` is the first applicable error among 'quoting', 'field_count', 'time' and 'number'.

    Args:
        lines_df: A DataFrame with a `line_text` column. All input columns are preserved.
        field_types: The type of each field. Without `layouts`, this also sets the field order.
        layouts: The field order for each value of a `layout` column, so that files with different
            layouts are parsed in one pass. Fields missing from a layout are null.
    """
    line = F.col("line_text")
    format_error = F.col("_flaw")
    layout_errors = []
    split_cols = {}
    source_cols = {name: [] for name in field_types}
    for layout, names in (layouts or {"only": list(field_types)}).items():
        has_layout = F.col("layout") == layout if layouts else F.lit(True)
        layout_errors.append(
            F.when(
                has_layout,
                _detect_format_error(line, [field_types[name] for name in names]),
            )
        )
        is_splittable = has_layout & (
            format_error.isNull() | (format_error == "number")
        )
        split_cols[f"_{layout}"] = F.when(is_splittable, _split_fields(line, names))
        for name in names:
            source_cols[name].append(F.col(f"_{layout}")[name])

    raw_values = {name: F.coalesce(*cols) for name, cols in source_cols.items()}
    typed_df = (
        lines_df.withColumn("_flaw", F.coalesce(*layout_errors))
        .withColumns(split_cols)
        .withColumns(
            {
                name: field_type.convert(raw_values[name])
                for name, field_type in field_types.items()
            }
        )
    )

    def detect_range_error(failure: str) -> Column:
        names = (
            name
            for name, field_type in field_types.items()
            if field_type.failure == failure
        )
        failed_casts = (
            raw_values[name].isNotNull() & F.col(name).isNull() for name in names
        )
        return F.when(reduce(or_, failed_casts, F.lit(False)), failure)

    reason = F.coalesce(
        detect_range_error("time"), format_error, detect_range_error("number")
    )
    output_cols = {name: F.col(name) for name in field_types} | {"reason": reason}
    return select_without_pushdown(typed_df, lines_df.columns, output_cols)


def matches_any_layout(
    line: Column,
    field_types: Mapping[str, FieldType],
    layouts: Mapping[str, Sequence[str]],
) -> Column:
    """Check whether a line matches the regex of any layout, without checking value ranges."""
    layout_types = ([field_types[name] for name in names] for names in layouts.values())
    return reduce(
        or_,
        (
            line.rlike(_build_line_pattern(types, ("time", "number")))
            for types in layout_types
        ),
    )


def _detect_format_error(line: Column, field_types: Sequence[FieldType]) -> Column:
    """Classify a line's format error without converting its fields; null if it is well-formed."""
    return (
        F.when(line.rlike(_build_line_pattern(field_types, ("time", "number"))), None)
        .when(line.rlike(_build_line_pattern(field_types, ("time",))), "number")
        .when(line.rlike(_build_line_pattern(field_types, ())), "time")
        .when(line.rlike(rf"\A{_ANY_FIELD}(?:,{_ANY_FIELD})*+\z"), "field_count")
        .otherwise("quoting")
    )


def _build_line_pattern(
    field_types: Sequence[FieldType], checks: Collection[str]
) -> str:
    def build_field_pattern(field_type: FieldType) -> str:
        if field_type.failure not in checks:
            return _ANY_FIELD
        value_pattern = f"(?:{field_type.form}|{re.escape(NULL_MARKER)})"
        return f'(?:{value_pattern}|"{value_pattern}"|)'

    return r"\A" + ",".join(map(build_field_pattern, field_types)) + r"\z"


def _split_fields(line: Column, field_names: Sequence[str]) -> Column:
    string_schema = ", ".join(f"{name} string" for name in field_names)
    masked_line = F.replace(line, F.lit(RECORD_END), F.lit("\n"))
    return F.from_csv(masked_line, string_schema, _CSV_OPTIONS)
