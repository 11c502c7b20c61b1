"""Tests for secret and PII scanning and redaction. All credentials, names and numbers are fake."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxstrata.llm import pii, secrets
from tests.llm.corpus import (
    collect_by_id,
    documents,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)
from tests.llm.plain_rules import PII_RULES, SECRET_RULES, find_rule_spans


def assert_rule_spans(result, texts: list, rules: dict) -> None:
    seen_kinds = set()
    for row, text in zip(collect_by_id(result), texts, strict=True):
        expected = find_rule_spans(text, rules)
        assert [span[:4] for span in row.spans if span.by_rule] == expected
        seen_kinds |= {kind for *_, kind in expected}
    assert seen_kinds == rules.keys()


def make_random_texts(fragments: list[str]) -> list[str | None]:
    rng = random.Random(1)
    return [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)),
    ]


def get_non_rule_span_texts(result, texts: list[str]) -> list[list[str]]:
    return [
        [text[span.start : span.end] for span in row.spans if not span.by_rule]
        for row, text in zip(collect_by_id(result), texts, strict=True)
    ]


def test_secret_rules_match_reference_regexes(spark):
    fragments = ["Token", "api_key", "toKen", "=", ": ", '"', " ", "😀"]
    texts = make_random_texts(fragments + ["AKIA", "Q7ZP2M9X", "0af3c91e7b"])
    result = secrets.scan_secrets(with_conflicting_columns(documents(spark, texts)))
    assert_rule_spans(result, texts, SECRET_RULES)
    assert not re.search("Exchange|EvalPython|Arrow", get_executed_plan(result))


@pytest.mark.parametrize("characters", secrets.CHARACTER_CLASSES)
def test_incremental_entropy_matches_per_window_recomputation(spark, characters):
    rng, window = random.Random(2), characters.window
    values = [
        "".join(
            rng.choices(characters.alphabet[: rng.randint(1, 66)], k=window + extra)
        )
        for extra in range(60)
    ]

    def compute_entropy(substring: str) -> float:
        return -sum(
            n / window * math.log2(n / window) for n in Counter(substring).values()
        )

    entropy_col = secrets.peak_entropy(F.col("text"), characters)
    peaks = documents(spark, values).select("doc_id", entropy_col)
    expected = [
        max(
            compute_entropy(value[i : i + window])
            for i in range(len(value) - window + 1)
        )
        for value in values
    ]
    assert [peak for _, peak in collect_by_id(peaks)] == pytest.approx(
        expected, abs=1e-9
    )


def test_entropy_scan_detects_unknown_keys_and_ignores_benign_strings(spark):
    keys = [
        "q8Zk2LmXv9Rt4WbN7cYp1HsJ6dFg",
        "a" * 60 + "q8Zk2LmXv9Rt4WbN7cYp1HsJ",
        "9233A8ECF7C5B09FE5949719B6B82BC4",
        "JBSWY3DPEHPK7XQ2MZ5T",
    ]
    non_secrets = [
        "AbstractSingletonProxyFactoryBean",
        "/usr/local/share/quick_brown_fox/v2",
        "3f2b8c1e-9d4a-4e67-b05c-7a1d2e9f6c83",
        "EXAMPLEq8Zk2LmXv9Rt4WbN7cYp1HsJ",
        "31415926535897932384626433832795",
        "Donaudampfschifffahrtsgesellschaft",
    ]
    texts = [f"é {value} end" for value in keys + non_secrets]
    result = secrets.scan_secrets(documents(spark, texts))
    assert get_non_rule_span_texts(result, texts) == [[key] for key in keys] + [
        []
    ] * len(non_secrets)


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    filler = random_text(3, 200_000)
    token = 'token = "' + "0af3c91e7b" * 4
    rows = [
        (1, f'é {token}" {filler} secret:hunter22'),
        (2, "clean"),
        (2, "clean"),
        (None, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = secrets.redact_secrets(docs)
    redacted = f'é [SECRET]" {filler} [SECRET]'
    assert result.dtypes == docs.dtypes
    assert collect_by_id(result)[1:] == collect_by_id(docs)[1:]
    assert collect_by_id(result.select("doc_id", "text", "n_chars"))[0] == (
        1,
        redacted,
        len(redacted),
    )


def test_redaction_preserves_characters_between_secrets(spark):
    gaps = ["\ufeff", "\ufeff\ufeff😀", "\ufffe\x00", " é\U0010ffff", "\n"]
    texts = ["token=hunter22".join(gaps), "token=hunter22", ""]
    result = secrets.redact_secrets(documents(spark, texts), marker="•")
    assert [row.text for row in collect_by_id(result)] == ["•".join(gaps), "•", ""]


def test_redacts_every_secret_in_long_document(spark):
    line_suffix = f" é {random_text(5, 20)}\n"
    docs = documents(spark, [f"token=hunter22{line_suffix}" * 40_000])
    assert (
        secrets.redact_secrets(docs).first().text == f"[SECRET]{line_suffix}" * 40_000
    )


def test_pii_rules_match_reference_regexes(spark):
    fragments = [
        "a",
        "_",
        "@",
        ".",
        ".",
        "b.c",
        "-",
        " ",
        "+1",
        "(0)",
        "255",
        "256",
        "007",
        "😀",
    ]
    texts = make_random_texts(fragments + ["4111111111111111", "1.2.3", "555 0100"])
    assert_rule_spans(
        pii.scan_pii(with_conflicting_columns(documents(spark, texts))),
        texts,
        PII_RULES,
    )


def test_expectation_maximisation_recovers_reliabilities_and_outperforms_majority_vote():
    rng = np.random.default_rng(3)
    is_pii = rng.random(40_000) < 0.5
    true_labels = np.where(is_pii, 1, -1)[:, None]
    reliabilities = np.array([0.95, 0.8, 0.65, 0.6])
    votes = np.where(rng.random((40_000, 4)) < reliabilities, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    noisy_feature = is_pii ^ (rng.random(40_000) < 0.35)
    rows = np.column_stack([votes, np.ones(40_000), noisy_feature])

    patterns, counts = np.unique(rows[:30_000], axis=0, return_counts=True)
    model = pii.fit_em(patterns[:, :4], patterns[:, 4:], counts)
    assert model.reliabilities == pytest.approx(reliabilities, abs=0.02)
    assert model.weights[1] == pytest.approx(2 * math.log(0.65 / 0.35), abs=0.15)

    vote_weights = [math.log(p / (1 - p)) for p in model.reliabilities]
    model_correct = (rows[30_000:] @ [*vote_weights, *model.weights] > 0) == is_pii[
        30_000:
    ]
    majority_correct = (votes[30_000:].sum(axis=1) > 0) == is_pii[30_000:]
    assert model_correct.mean() > majority_correct.mean() + 0.05


def test_classifier_adds_spans_supported_by_labeling_functions(spark):
    expected = {
        "Dear Maria Quillfeather, hello": ["Maria Quillfeather"],
        "call me at (415) 555-0134 today": ["(415) 555-0134"],
        "SSN: 219-09-9999": ["219-09-9999"],
        "she lives at 12 Invented Oak Street now": ["12 Invented Oak Street"],
        "serial A219-09-9999-B": [],
        "The Golden Gate and Der Der Der": [],
        "call +1 (415) 555-0134": [],
        "card 4111111111111112": [],
    }
    texts = list(expected)
    assert get_non_rule_span_texts(
        pii.scan_pii(documents(spark, texts)), texts
    ) == list(expected.values())


def test_long_repetitive_text_avoids_stack_overflow_and_quadratic_time(spark):
    long_email = "a@b" + ".c" * 50_000
    rows = [(1, "7" * 200_000), (2, "x" * 200_000), (3, long_email), (3, long_email)]
    rows.append((None, "a@b.c " * 5000))
    result = pii.redact_pii(documents(spark, rows))
    expected = ["7" * 200_000, "x" * 200_000, "[PII]", "[PII]", "[PII] " * 5000]
    assert [row.text for row in collect_by_id(result)] == expected


def test_handles_empty_input(spark):
    assert secrets.scan_secrets(documents(spark, [])).collect() == []
    assert pii.scan_pii(documents(spark, [])).collect() == []
