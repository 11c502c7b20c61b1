"""Benchmark decontamination using a prefix-filtered set similarity join, with SQL functions only.

Each benchmark item is split into sliding windows, each a set of positional word shingles. A
passage containing a fraction `containment` of a window's `n` shingles must contain one of any
`n - ceil(containment * n) + 1` of them. Only that many, the rarest in the corpus, are joined.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxstrata.llm.grams import find_ngram_matches, explode_ngrams, extract_words
from fxstrata.llm.rows import text_or_empty, exclude_documents
from fxstrata.sources.scratch import run_with_scratch_cleanup, materialize


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Find where each document's `text` matches a window of a `benchmark` item (`item_id`, `text`).

    A window is `window_words` consecutive words, or the entire item if it is shorter. The
    default `containment` requires an exact word-for-word match.

    Returns one row per input row: `doc_id`, `n_words`, the sorted matched word positions in
    `hit_words`, the sorted `item_ids`, a `contaminated` flag, and the `document` key.

    Null or empty text in either table never matches. Texts are never truncated. Rows with a null
    or duplicate `doc_id` are evaluated independently. Duplicate items count once, and an item
    with a null id still matches but is omitted from `item_ids`. Other columns are ignored.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")

    def compute_contamination() -> DataFrame:
        item_windows = materialize(_build_benchmark_windows(benchmark, window_words))
        shingles = explode_ngrams(
            item_windows.select("words").distinct(), shingle_words
        )
        shingles = materialize(
            shingles.withColumn("needed", _min_shared_shingles(containment))
        )
        matches = find_ngram_matches(
            docs,
            shingles,
            before=max(window_words - shingle_words, 0),
            after=window_words - 1,
        )
        prefixes = materialize(_select_prefix_shingles(shingles, matches.places))
        occurrences = _verified(
            _filter_within_bounds(matches.places.join(prefixes, "gram"))
        )
        return _aggregate_by_document(
            matches.documents, occurrences.join(item_windows, "words")
        )

    return run_with_scratch_cleanup(docs.sparkSession, compute_contamination)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, preserving all columns."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, **options).filter("contaminated")
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    return (
        benchmark.select("item_id", extract_words(text_or_empty()).alias("words"))
        .withColumn("start", F.explode(starts))
        .select(
            "item_id", F.slice("words", F.col("start"), window_words).alias("words")
        )
        .distinct()
    )


def _shingle_count() -> Column:
    return F.size("words") - F.col("width") + 1


def _min_shared_shingles(containment: float) -> Column:
    return F.ceil(_shingle_count() * F.lit(containment).cast("decimal(10, 9)"))


def _select_prefix_shingles(shingles: DataFrame, matches: DataFrame) -> DataFrame:
    """Select each window's prefix shingles, ranked by ascending corpus frequency."""
    counts = matches.groupBy("gram").agg(F.count("*").alias("seen"))
    frequency_window = Window.partitionBy("words").orderBy(
        F.asc_nulls_first("seen"), "gram", "offset"
    )
    return (
        shingles.join(counts, "gram", "left")
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(
            (F.col("rank") <= _shingle_count() - F.col("needed") + 1)
            & F.isnotnull("seen")
        )
        .select("gram", "offset", "words", "width", "needed")
    )


def _filter_within_bounds(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose window, aligned on the matched shingle, fits within the document."""
    start = F.col("position") - F.col("offset")
    return candidates.withColumn("start", start).filter(
        F.col("start").between(0, F.col("n_words") - F.size("words"))
    )


def _verified(candidates: DataFrame) -> DataFrame:
    """Verify each candidate window against its aligned passage, comparing words, not hashes."""

    def shingle_matches_at(offset: Column) -> Column:
        context_offset = F.col("start") - F.col("context_start") + offset
        return F.slice("context", context_offset, F.col("width")) == F.slice(
            "words", offset, F.col("width")
        )

    match_count = F.size(
        F.filter(F.sequence(F.lit(1), _shingle_count()), shingle_matches_at)
    )
    passage = F.struct("start", (F.col("start") + F.size("words") - 1).alias("last"))
    return candidates.filter(
        F.when(F.col("start") >= 0, match_count) >= F.col("needed")
    ).select("document", "words", passage.alias("passage"))


def _aggregate_by_document(documents: DataFrame, occurrences: DataFrame) -> DataFrame:
    matched_positions = F.transform(
        F.collect_set("passage"), lambda span: F.sequence(span["start"], span["last"])
    )
    matches_by_document = occurrences.groupBy("document").agg(
        F.sort_array(F.array_distinct(F.flatten(matched_positions))).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return documents.join(matches_by_document, "document", "left").select(
        "document.doc_id",
        F.col("n_words").cast("long"),
        F.coalesce("hit_words", F.array()).alias("hit_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.isnotnull("hit_words").alias("contaminated"),
        "document",
    )
