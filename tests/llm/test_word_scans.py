"""Tests for license scanning and benchmark decontamination."""

import random
import re

from fxstrata.llm.decontamination import drop_contaminated, find_contamination
from fxstrata.llm.license_templates import CORE_NAMES, NOTICES
from fxstrata.llm.licenses import scan_licenses
from tests.llm.corpus import (
    collect_by_id,
    documents,
    random_text,
    with_conflicting_columns,
    random_words,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def words_in(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_phrase_offsets(phrase: list, text: list) -> list[int]:
    return [
        offset
        for offset in range(len(text))
        if text[offset : offset + len(phrase)] == phrase
    ]


def test_license_name_scan_matches_brute_force(spark):
    rng = random.Random(1)
    parts = ["MIT ", "mit-", "License,", "license\n", "Apache_", "General Public "]
    parts += ["É", "MİT ", "x"]
    texts = [
        None,
        "",
        *("".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(300)),
    ]
    result = scan_licenses(
        with_conflicting_columns(documents(spark, texts)), CORE_NAMES
    )
    for row, text in zip(collect_by_id(result), texts, strict=True):
        expected_matches = sorted(
            (offset, name.label)
            for name in CORE_NAMES
            for offset in find_phrase_offsets(words_in(name.text), words_in(text))
        )
        assert [(span.first_word, span.label) for span in row.spans] == expected_matches
        assert (row.n_words, row.score) == (
            len(words_in(text)),
            1.0 if expected_matches else 0.0,
        )


def test_notice_matching_tolerates_insertions_and_deletions(spark):
    notice = NOTICES[0].text.split()
    edited = [*notice[:12], "three", "more", "words", *notice[12:30], *notice[32:]]
    rows = [
        (0, f"{random_text(1, 200_000)} {NOTICES[0].text}"),
        (1, " ".join(edited)),
        (2, " ".join(notice[:15])),
        (3, " ".join(notice[25:] + notice[:25])),
        (4, "Licensed under CC BY-NC 4.0."),
        (4, "Licensed under CC BY-NC 4.0."),
        (None, "All rights reserved"),
    ]
    exact_row, edited_row, *other_rows = collect_by_id(
        scan_licenses(documents(spark, rows))
    )
    word_count = len(words_in(NOTICES[0].text))
    assert [span[:2] for span in exact_row.spans] == [(200_000, 200_000 + word_count)]
    assert (edited_row.labels, edited_row.score) == (
        ["mit"],
        (word_count - 2) / (word_count + 1),
    )
    assert [row.labels for row in other_rows] == [
        [],
        [],
        ["cc-by-nc"],
        ["cc-by-nc"],
        ["reserved"],
    ]


def test_contamination_matches_brute_force(spark):
    rng = random.Random(2)

    def generate_text(word_count: int) -> str:
        return "".join(rng.choices(["a ", "A, ", "é\n", "b!"], k=word_count))

    items = [
        None,
        "",
        "?",
        "lone",
        *map(generate_text, [4, 5, 7, 9, 10, 11, 25, 60, 60]),
    ]
    texts = [
        None,
        "",
        "Lone",
        *(generate_text(rng.randint(1, 150)) for _ in range(200)),
        *items,
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)) * 2, BENCHMARK_SCHEMA)
    result = find_contamination(
        with_conflicting_columns(documents(spark, texts)),
        with_conflicting_columns(benchmark),
    )

    windows = [
        (item_id, words[offset : offset + 10])
        for item_id, words in enumerate(map(words_in, items))
        for offset in range(max(len(words) - 9, 1) if words else 0)
    ]
    for row, words in zip(collect_by_id(result), map(words_in, texts), strict=True):
        matches = [
            (item_id, offset, len(window))
            for item_id, window in windows
            for offset in find_phrase_offsets(window, words)
        ]
        assert row.hit_words == sorted(
            {offset + i for _, offset, size in matches for i in range(size)}
        )
        assert row.item_ids == sorted({item_id for item_id, _, _ in matches})
        assert (row.n_words, row.contaminated) == (len(words), bool(matches))


def test_partial_containment_allows_one_changed_word(spark):
    item = random_words(3, 20)
    texts = [
        " ".join([*item[:9], *["x"] * num_changed, *item[9 + num_changed :]])
        for num_changed in (1, 4)
    ]
    benchmark = spark.createDataFrame([(1, " ".join(item))], BENCHMARK_SCHEMA)
    result = find_contamination(
        documents(spark, texts),
        benchmark,
        window_words=20,
        shingle_words=2,
        containment=0.8,
    )
    assert [row.contaminated for row in collect_by_id(result)] == [True, False]


def test_drop_contaminated_handles_edge_cases_without_broadcast(spark, configure):
    configure("spark.fxstrata.broadcastKeys", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    item = random_text(4, 12)
    rows = [
        (1, f"{random_text(5, 100_000)} {item}"),
        (2, item),
        (2, "clean"),
        (3, None),
        (None, item),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows + [(None, "clean")] * 2))
    clean_df = drop_contaminated(
        docs_df, spark.createDataFrame([(None, item)], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert collect_by_id(clean_df.select("doc_id", "text")) == [
        (2, "clean"),
        (3, None),
        *[(None, "clean")] * 2,
    ]


def test_empty_inputs(spark):
    empty_docs_df = documents(spark, [])
    empty_benchmark_df = spark.createDataFrame([], BENCHMARK_SCHEMA)
    assert scan_licenses(empty_docs_df).collect() == []
    assert find_contamination(empty_docs_df, empty_benchmark_df).collect() == []
    assert drop_contaminated(documents(spark, ["a b"]), empty_benchmark_df).count() == 1
