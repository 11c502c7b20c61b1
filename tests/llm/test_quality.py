import random
from unittest import mock

import numpy as np

from fxstrata.llm import quality
from fxstrata.llm.quality import CoTraining
from fxstrata.llm.queries import table
from fxstrata.session import BROADCAST_KEYS
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    random_text,
    with_conflicting_columns,
    random_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels_with_calibrated_scores(spark, data_root):
    docs, labels = (
        table(spark, f"{data_root}/sf0.1", name) for name in ("documents", "labels")
    )
    scored = CoTraining(max_labelled=1500).score(docs, labels.filter("doc_id % 2 = 0"))
    held_out = scored.join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()
    assert np.mean([row.kept for row in held_out if row.quality]) > 0.99
    assert np.mean([row.kept for row in held_out if not row.quality]) < 0.05
    assert abs(np.mean([row.score - row.quality for row in held_out])) < 0.01


def test_content_model_learns_unlabeled_spam_pattern_from_metadata_pseudo_labels(spark):
    rng = random.Random(1)

    def make_row(doc_id: int, source: str, transform) -> tuple:
        return (
            doc_id,
            " ".join(map(transform, random_words(doc_id, rng.randint(40, 200)))),
            "en",
            source,
            None,
        )

    def corrupt_with_digits(word: str) -> str:
        return "".join(
            str(ord(char) % 10) if i % 2 else char for i, char in enumerate(word)
        )

    rows = [make_row(i, "news", str) for i in range(300)]
    rows += [make_row(i, "farm", str.upper) for i in range(300, 400)]
    rows += [make_row(i, "farm", corrupt_with_digits) for i in range(400, 600)]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2)
    labels = spark.createDataFrame(
        [(i, int(i < 300)) for i in range(200, 400)], LABELS_SCHEMA
    )

    def count_content_rejections(num_rounds: int) -> int:
        scored = CoTraining(exchanges=num_rounds).score(docs, labels)
        return scored.filter("doc_id >= 400 AND content_score < 0.5").count()

    assert count_content_rejections(0) < 100
    assert count_content_rejections(2) == 200


def test_handles_edge_case_rows_and_labels(spark):
    rows = [(i, random_text(i, 5 + 20 * i)) for i in range(40)]
    rows += [
        (i, random_text(i, 20 * i - 795).replace(" ", "$$$ ")) for i in range(40, 80)
    ]
    labels = [(doc_id, int(doc_id < 40)) for doc_id, _ in rows] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    rows += [
        (80, None),
        (81, " \n"),
        (82, random_text(82, 200_000)),
        rows[5],
        (None, random_text(83, 90)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    accepted = CoTraining().drop_rejected(
        docs, with_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    assert accepted.columns == docs.columns
    assert [row.doc_id for row in collect_by_id(accepted)] == [
        *sorted([*range(40), 5, 82]),
        None,
    ]


def test_handles_empty_labels_and_empty_input(spark):
    empty_labels = spark.createDataFrame([], LABELS_SCHEMA)
    scored = CoTraining().score(
        documents(spark, ["text", None]).drop("lang", "source"), empty_labels
    )
    assert [row[:3] for row in collect_by_id(scored)] == [
        (0, 0.5, True),
        (1, 0.0, False),
    ]
    assert CoTraining().score(documents(spark, []), empty_labels).collect() == []


def test_labels_above_broadcast_limit_are_not_rejoined_each_round(
    spark, configure, capsys
):
    # The symbols between words are synthetic noise that simulates low-quality text.
    texts = [
        random_text(i, 30 + i).replace(" ", "$$$ " if i % 2 else " ")
        for i in range(120)
    ]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)], LABELS_SCHEMA)
    classifier = CoTraining(exchanges=1, pseudo_labels=5)
    expected = classifier.score(docs, labels).drop("document")

    configure(BROADCAST_KEYS.key, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    with mock.patch.object(
        quality, "_with_log_odds", wraps=quality._with_log_odds
    ) as scoring_spy:
        assert_same_rows(classifier.score(docs, labels).drop("document"), expected)
    for call in scoring_spy.call_args_list:
        call.args[0].explain()
    plans = capsys.readouterr().out
    assert "FileScan" in plans and "Join" not in plans and "Exchange" not in plans
