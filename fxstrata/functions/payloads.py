"""Parsing of untrusted JSON: snapshots, feed response bodies and their rate values.

Rate values stay VARIANT until they are validated, so one bad value does not invalidate the others
and `true` can be distinguished from `"true"`.
"""

import math
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field type for JSON that must be a string: only strings cast to binary, anything casts to string.
JSON_TEXT = "binary"

LEADING_NUMBER = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"

# Random sentinel, so a payload cannot forge it.
END_MARKER = secrets.token_hex(12)


def parse_document(text: Column) -> Column:
    """Parse `text` for use with `extract`; return null unless it is exactly one JSON value.

    Spark's parser stops after the first complete value. To detect trailing content, the text is
    parsed as the first element of an array and accepted only if the second is `END_MARKER`.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARKER}"]')))

    def has_end_marker(wrapper: Column) -> Column:
        return F.try_variant_get(wrapper, "$[1]", "string") == END_MARKER

    return F.get(F.filter(F.array(parsed), has_end_marker), 0)


def extract(document: Column, data_type: str, path: str = "") -> Column:
    """Cast a parsed document, or its value at `path`, to `data_type`; null on schema mismatch."""
    return F.try_variant_get(document, f"$[0]{path}", data_type)


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a single-row generator so downstream filters do not recompute it."""
    return F.explode(F.array(value))


def rate_entries(raw_json: Column) -> Column:
    """Extract a snapshot's `rates` as a map of code to raw value; null if missing or not an object."""
    return extract(parse_document(raw_json), "map<string, variant>", ".rates")


def json_number(value: Column) -> Column:
    """Cast a JSON number of any sign to double. Other JSON types fail the cast and yield null."""
    return F.to_json(value).try_cast("double")


def parse_rate(value: Column) -> Column:
    """Coerce a raw rate to double: a number as is, `true` as 1, or a string's numeric prefix."""
    numeric_prefix = F.regexp_extract(
        value.try_cast(JSON_TEXT).cast("string"), LEADING_NUMBER, 1
    )
    return F.coalesce(
        json_number(value),
        F.when(F.to_json(value) == "true", 1.0),
        numeric_prefix.try_cast("double"),
    )


def is_valid_rate(rate: Column) -> Column:
    """Return true if `rate` is positive and finite, which rejects double overflow."""
    return (rate > 0) & (rate < math.inf)


def valid_rates(entries: Column) -> Column:
    """Parse raw entries into a map of code to rate, dropping invalid rates."""
    parsed_rates = F.transform_values(entries, lambda _, value: parse_rate(value))
    return coalesce_empty_rates(
        F.map_filter(parsed_rates, lambda _, rate: is_valid_rate(rate))
    )


def coalesce_empty_rates(rates: Column) -> Column:
    """Return `rates`, or an empty map if it is null."""
    return F.coalesce(rates, F.create_map().cast("map<string, double>"))


def snapshot_rates(raw_json: Column) -> Column:
    """Return the valid rates of a snapshot document, or an empty map if it is malformed."""
    return valid_rates(rate_entries(raw_json))


def sorted_entries(rates: Column) -> Column:
    """Convert a rate map to an array of (key, value), sorted by currency code."""
    return F.sort_array(F.map_entries(rates))


def rates_fingerprint(rates: Column) -> Column:
    """Return an order-independent 64-bit hash of a rate map, to shuffle in place of the map."""
    return F.xxhash64(sorted_entries(rates))


def rate_differences(old: Column, new: Column) -> Column:
    """Return (target_currency, old_rate, new_rate) for each code where two rate maps differ."""
    comparisons = F.map_zip_with(
        old,
        new,
        lambda code, old_rate, new_rate: F.struct(
            code.alias("target_currency"),
            old_rate.alias("old_rate"),
            new_rate.alias("new_rate"),
        ),
    )
    return F.filter(
        F.map_values(comparisons),
        lambda entry: ~entry.old_rate.eqNullSafe(entry.new_rate),
    )


def snapshot_json(date: Column, base: Column, entries: Column) -> Column:
    """Build the Bronze JSON document for one date and base. Null and invalid rates are kept."""
    return F.to_json(
        F.struct(
            F.lit(1.0).alias("amount"),
            base.alias("base"),
            date.cast("string").alias("date"),
            entries.alias("rates"),
        )
    )
