"""Column expressions that find, sort and redact text spans.

A span is a struct of `start`, `rank`, `end`, `kind`, `by_rule` and `score`, in that order, so that
spans sort by start and then by the rank of their kind. Offsets are zero-based code point positions,
and `end` is exclusive. All expressions are evaluated per row and require no shuffle.
"""

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how `func` references it."""
    return F.get(F.transform(F.array(value), lambda bound: func(bound)), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array with an associative `combine` in O(n log n)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_at_stride(current: Column, idx: Column) -> Column:
            previous = F.get(acc, idx - stride)
            return F.when(idx >= stride, combine(previous, current)).otherwise(current)

        return F.transform(acc, combine_at_stride)

    def scan(array: Column) -> Column:
        levels = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        strides = F.transform(levels, lambda level: F.pow(F.lit(2), level).cast("int"))
        return F.aggregate(strides, array, scan_step)

    return bind(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of `pattern`, which must not match an empty string.

    Each match has `start`, `end` and `value`, plus `before` and `after` context that stops at the
    adjacent matches. Spark does not expose match offsets, so they are computed as a cumulative sum
    of gap and match lengths.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def make_match(end: Column, idx: Column) -> Column:
            return F.struct(
                (end - F.length(F.get(values, idx))).alias("start"),
                end.alias("end"),
                F.get(values, idx).alias("value"),
                F.substring(F.get(gaps, idx), -CONTEXT_CHARS, CONTEXT_CHARS).alias(
                    "before"
                ),
                F.substring(F.get(gaps, idx + 1), 1, CONTEXT_CHARS).alias("after"),
            )

        lengths = F.transform(
            values, lambda value, idx: F.length(F.get(gaps, idx)) + F.length(value)
        )
        return F.transform(prefix_scan(lengths, operator.add), make_match)

    def matches_or_empty(values: Column) -> Column:
        matches = bind(F.split(text, pattern), lambda gaps: build_matches(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), matches_or_empty)


def make_span(
    match: Column, rank: int, kind: str, by_rule: Column, score: Column
) -> Column:
    return F.struct(
        match["start"].alias("start"),
        F.lit(rank).alias("rank"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        by_rule.alias("by_rule"),
        score.cast("double").alias("score"),
    )


def sort_and_prune_spans(*span_lists: Column) -> Column:
    """Concatenate and sort spans, dropping any covered by earlier spans unless `by_rule` is set."""

    def prune(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, idx: span["by_rule"]
            | (span["end"] > _previous_max_end(max_ends, idx)),
        )

    return _with_running_max_end(F.sort_array(F.concat(*span_lists)), prune)


def redact(docs: DataFrame, spans: Column, marker: str) -> DataFrame:
    """Replace the sorted `spans` in `text` with `marker`, merging overlapping spans.

    If an `n_chars` column exists, it is recomputed for the rows that change.
    """
    redacted = _redact_text(F.col("text"), spans, marker)
    with_redacted = docs.select(F.struct("*").alias("row"), redacted.alias("new"))
    row, new_text = F.col("row"), F.col("new")
    length = F.when(new_text != row["text"], F.length(new_text)).otherwise(
        row["n_chars"]
    )
    updates = {"text": new_text, "n_chars": length}
    return with_redacted.select(
        *(updates.get(name, row[name]).alias(name) for name in docs.columns)
    )


def _redact_text(text: Column, spans: Column, marker: str) -> Column:
    def replace_spans(sorted_spans: Column, max_ends: Column, utf32: Column) -> Column:
        def build_segment(span: Column, idx: Column) -> Column:
            prev_end = _previous_max_end(max_ends, idx)
            prefix = _slice_utf32(utf32, prev_end, span["start"])
            return F.when(span["start"] >= prev_end, F.concat(prefix, F.lit(marker)))

        suffix = _slice_utf32(utf32, _previous_max_end(max_ends, F.size(max_ends)))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def redact_if_needed(sorted_spans: Column, max_ends: Column) -> Column:
        redacted = bind(
            F.encode(text, "UTF-32"),
            lambda utf32: replace_spans(sorted_spans, max_ends, utf32),
        )
        return F.when(F.size(sorted_spans) > 0, redacted).otherwise(text)

    return _with_running_max_end(spans, redact_if_needed)


def _slice_utf32(utf32: Column, start: Column, end: Column | None = None) -> Column:
    """Decode code points [`start`, `end`) from UTF-32 bytes. `end` defaults to the end of the text.

    Slicing a string scans from its first character every time, whereas a fixed-width encoding
    allows random access. The decoder strips one leading byte order mark, so an extra is prepended.
    """
    chunk = F.substr(utf32, 4 * start + 1, None if end is None else 4 * (end - start))
    return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(parts, ",")


def _with_running_max_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Return `func(spans, max_ends)`, where `max_ends` is the running maximum of the span ends."""

    def apply_func(bound_spans: Column) -> Column:
        return bind(
            prefix_scan(bound_spans["end"], F.greatest),
            lambda max_ends: func(bound_spans, max_ends),
        )

    return bind(spans, apply_func)


def _previous_max_end(max_ends: Column, idx: Column) -> Column:
    return F.coalesce(F.get(max_ends, idx - 1), F.lit(0))
