"""Normalization of user-supplied currency codes. Stored codes are never altered."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxstrata.defaults import DEFAULT_BASE, DEFAULT_TARGETS

_OUTER_WHITE_SPACE = r"(?U)^\s+|\s+$"
_COMMA = r"(?U)\s*,\s*"


def null_if_empty(text: Column) -> Column:
    """Return `text`, or null if it is empty."""
    return F.when(text != "", text)


def upper_case(code: Column) -> Column:
    """Uppercase `code`. The ASCII fast path skips the Unicode tables, which take seconds to load."""
    is_ascii = F.octet_length(code) == F.length(code)
    ascii_upper = F.translate(code, string.ascii_lowercase, string.ascii_uppercase)
    return F.when(is_ascii, ascii_upper).otherwise(F.upper(code))


def code_list(text: Column) -> Column:
    """Parse a comma-separated list into sorted, distinct, uppercase codes, dropping blanks."""
    raw_codes = F.split(F.regexp_replace(text, _OUTER_WHITE_SPACE, ""), _COMMA)
    codes = F.transform(raw_codes, upper_case)
    return F.sort_array(F.array_distinct(F.array_remove(codes, "")))


def coalesce_default_targets(codes: Column) -> Column:
    """Return `codes`, or the default targets if it is null. An empty array stays empty."""
    return F.coalesce(codes, F.lit(sorted(DEFAULT_TARGETS)))


def coalesce_empty_codes(codes: Column) -> Column:
    """Return `codes`, or an empty array if it is null."""
    return F.coalesce(codes, F.array().cast("array<string>"))


def normalize_base_currency(code: Column) -> Column:
    """Uppercase a base currency code, falling back to the default if it is null or empty."""
    return F.coalesce(upper_case(null_if_empty(code)), F.lit(DEFAULT_BASE))
