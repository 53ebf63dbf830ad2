"""Column expressions that extract fields from raw text lines. Whitespace is never trimmed."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    regexp_replace,
    rtrim,
    split,
    substring_index,
    when,
)

# An id is an optional sign followed by ASCII digits.
ID_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_id(text: Column) -> Column:
    """Parse ``text`` as a 64-bit id, or return null if invalid. A plain cast would also accept padding."""
    return when(text.rlike(ID_PATTERN), text.try_cast("bigint"))


def strip_quotes(field: Column) -> Column:
    """Remove the enclosing double quotes if both are present."""
    return regexp_replace(field, r'\A"(.*)"\z', "$1")


def first_field(line: Column, separator: str = ",") -> Column:
    """Return the text before the first separator, or the whole line if there is none."""
    return substring_index(line, separator, 1)


def second_field(line: Column, separator: str = ",") -> Column:
    """Return the second field, or null if the line has no separator."""
    first_two = substring_index(line, separator, 2)
    return when(line.contains(separator), substring_index(first_two, separator, -1))


def strip_trailing_separators(line: Column, separator: str = ",") -> Column:
    """Remove trailing empty fields from the line."""
    # Trimming decodes the whole line, so skip it for the many lines with no trailing separator.
    return when(
        line.endswith(separator), rtrim(line, lit(_validate_separator(separator)))
    ).otherwise(line)


def last_field(line: Column, separator: str = ",") -> Column:
    """Return the last non-empty field, ``''`` for an empty line, or null for a line of only separators."""
    field = substring_index(strip_trailing_separators(line, separator), separator, -1)
    return when(~line.endswith(separator) | (field != ""), field)


def tokens(line: Column, separator: str = ",") -> Column:
    """Split the line into an array of non-empty fields."""
    return array_remove(split(line, re.escape(_validate_separator(separator))), "")


def _validate_separator(separator: str) -> str:
    if len(separator) != 1:
        raise ValueError(f"The separator must be one character, not {separator!r}")
    return separator
