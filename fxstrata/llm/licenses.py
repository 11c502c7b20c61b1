"""License detection by diagonal voting, using only Spark SQL functions.

An n-gram found at `position` in a document and at `offset` in a template votes for the
diagonal `position - offset`. A verbatim copy puts all its votes on one diagonal; each inserted or
deleted word shifts subsequent votes to an adjacent diagonal. Nearby diagonals are therefore merged
into bands, and each band is verified word by word.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxstrata.llm.grams import find_ngram_matches, explode_ngrams, extract_words
from fxstrata.llm.license_templates import TEMPLATES, Template

_TEMPLATE_COLUMNS = ["template", "label", "min_score", "length", "width"]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = 3,
    max_drift: int = 8,
) -> DataFrame:
    """Detect license names and notices in each row's `text`.

    Returns one row per input row: `doc_id`, `n_words`, the sorted distinct `labels`, the highest
    `score`, and sorted `spans`, each with `first_word`, `end_word` (exclusive), `template` (an
    index into `templates`), `label` and `score`. The score is the number of words matched in order
    divided by the template length or span length, whichever is greater. Up to `max_drift` words
    may be inserted or deleted at any one position.

    A null or empty text has no words, no spans and score 0. Texts are not truncated. Rows with a
    null or duplicate `doc_id` are each evaluated on their own text. Other columns are ignored.
    """
    ngrams = explode_ngrams(_templates_to_df(docs.sparkSession, templates), gram_words)
    matches = find_ngram_matches(docs, ngrams, before=0, after=gram_words - 1)
    spans = _verified(
        _merge_nearby_diagonals(
            _count_diagonal_votes(matches.places, ngrams), max_drift
        )
    )
    spans_by_document = spans.groupBy("document").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
    return (
        matches.documents.join(spans_by_document, "document", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .select(
            "document.doc_id",
            F.col("n_words").cast("long"),
            F.sort_array(F.array_distinct("spans.label")).alias("labels"),
            F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
            "spans",
        )
    )


def _templates_to_df(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    if not templates:
        raise ValueError("at least one template is needed")
    rows = (
        F.struct(
            F.lit(index).alias("template"),
            F.lit(template.label).alias("label"),
            F.lit(float(template.min_score)).alias("min_score"),
            F.lit(template.text).alias("text"),
        )
        for index, template in enumerate(templates)
    )
    df = spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))
    return df.withColumn("words", extract_words(F.col("text"))).withColumn(
        "length", F.size("words")
    )


def _count_diagonal_votes(matches: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Collect the `votes` per diagonal. Templates are literals, so the broadcast size is bounded."""
    expected_words = F.slice("words", F.col("offset") + 1, F.col("width")).alias(
        "wording"
    )
    template_ngrams = ngrams.select(
        *_TEMPLATE_COLUMNS, "gram", "offset", expected_words
    )
    is_exact_match = F.slice("context", 1, F.col("width")) == F.col("wording")
    return (
        matches.join(F.broadcast(template_ngrams), "gram")
        .groupBy(
            "document",
            *_TEMPLATE_COLUMNS,
            (F.col("position") - F.col("offset")).alias("diagonal")
        )
        .agg(
            F.collect_set(
                F.struct("position", "offset", is_exact_match.alias("true"))
            ).alias("votes")
        )
    )


def _merge_nearby_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge the votes of nearby diagonals into bands.

    The allowed gap is the number of template words that may go unmatched, capped at `max_drift`.
    """
    window = Window.partitionBy("document", "template").orderBy("diagonal")
    allowed_drift = F.least(
        F.ceil((1 - F.col("min_score")) * F.col("length")), F.lit(max_drift)
    )
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > allowed_drift
    return (
        diagonals.withColumn("apart", is_new_band)
        .withColumn("band", F.count_if("apart").over(window))
        .groupBy("document", *_TEMPLATE_COLUMNS, "band")
        .agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))
    )


def _verified(bands: DataFrame) -> DataFrame:
    """Score each band by its in-order word matches and return the spans that reach `min_score`."""

    def make_state(
        first_word: Column, end_word: Column, template_end: Column, n_matched: Column
    ) -> Column:
        return F.struct(
            first_word.alias("first_word"),
            end_word.alias("end_word"),
            template_end.alias("template_end"),
            n_matched.alias("matched"),
        )

    def extend_alignment(acc: Column, vote: Column) -> Column:
        end_word = vote["position"] + F.col("width")
        template_end = vote["offset"] + F.col("width")
        n_new_words = F.least(
            "width", end_word - acc["end_word"], template_end - acc["template_end"]
        )
        first_word = F.when(acc["matched"] > 0, acc["first_word"]).otherwise(
            vote["position"]
        )
        next_state = make_state(
            first_word, end_word, template_end, acc["matched"] + n_new_words
        )
        return F.when(vote["true"] & (n_new_words > 0), next_state).otherwise(acc)

    alignment = F.aggregate("votes", make_state(*[F.lit(0)] * 4), extend_alignment)
    max_length = F.greatest("length", F.col("walk.end_word") - F.col("walk.first_word"))
    span = F.struct("walk.first_word", "walk.end_word", "template", "label", "score")
    return (
        bands.withColumn("walk", alignment)
        .withColumn("score", F.col("walk.matched") / max_length)
        .filter("score >= min_score")
        .select("document", span.alias("span"))
    )
