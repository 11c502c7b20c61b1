import hashlib
import re
from functools import partial

import duckdb
import pyarrow.parquet as pq
import pytest

from fxstrata.llm import queries, sql
from tests.compare import assert_same_rows
from tests.llm.corpus import collect_by_id, documents
from tests.llm.plain_rules import PII_RULES, SECRET_RULES, find_rule_spans

LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.document_groups, sql.DOCUMENT_GROUPS),
        (queries.vector_groups, sql.VECTOR_GROUPS),
        (queries.contamination_report, sql.CONTAMINATION_REPORT),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_report_matches_reference_sql(spark, data_root, query, statement):
    dataset_dir = data_root / "sf0.01"
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{dataset_dir}/{name}.parquet'")
        expected = conn.sql(statement).to_arrow_table()
    result = query(spark, str(dataset_dir))
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def spans_by_hand(rules: dict, text: str) -> dict:
    spans = find_rule_spans(text, rules)
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = {f"n_{name}": sum(kind == name for *_, kind in spans) for name in rules}
    return counts | {"base_sha256": sha256(serialized_spans)}


def licenses_by_hand(text: str) -> dict:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    labels_by_position = {
        pos: label
        for name, label in LICENSE_NAMES.items()
        for pos in range(len(words))
        if words[pos : pos + name.count(" ") + 1] == name.split()
    }
    return {
        "n_words": len(words),
        "n_base": len(labels_by_position),
        "first_word": min(labels_by_position, default=None),
        "last_word": max(labels_by_position, default=None),
        "base_labels": ",".join(sorted(set(labels_by_position.values()))),
    }


@pytest.mark.parametrize(
    "query, by_hand",
    [
        pytest.param(queries.license_report, licenses_by_hand, id="licenses"),
        pytest.param(
            queries.secret_report, partial(spans_by_hand, SECRET_RULES), id="secrets"
        ),
        pytest.param(queries.pii_report, partial(spans_by_hand, PII_RULES), id="pii"),
    ],
)
def test_report_matches_python_reference_for_every_document(
    spark, data_root, query, by_hand
):
    dataset_dir = data_root / "sf0.01"
    docs = (
        pq.read_table(dataset_dir / "documents.parquet").sort_by("doc_id").to_pylist()
    )
    expected = [{"doc_id": doc["doc_id"]} | by_hand(doc["text"] or "") for doc in docs]
    result = query(spark, str(dataset_dir)).select(*expected[0])
    assert [row.asDict() for row in collect_by_id(result)] == expected


def test_reports_return_expected_values_for_single_document(spark, tmp_path):
    # The email address and password are synthetic test data.
    text = "é a@b.org MIT License, BSD license, Apache License passwd=hunter22"
    documents(spark, [text]).write.parquet(f"{tmp_path}/documents.parquet")

    def get_report_row(query) -> tuple:
        return tuple(query(spark, str(tmp_path)).first())

    assert get_report_row(queries.license_report) == (
        0,
        12,
        2,
        4,
        8,
        "apache,mit",
        "apache,bsd,mit",
        1.0,
    )
    assert get_report_row(queries.pii_report) == (
        0,
        1,
        0,
        0,
        0,
        sha256("email:2:9"),
        "email:2:9",
    )
    assert get_report_row(queries.secret_report) == (
        0,
        1,
        0,
        0,
        sha256("assign:51:66"),
        "assign:51:66",
    )
    assert get_report_row(queries.token_digests)[3] == sha256(text)
    assert get_report_row(queries.token_budget)[1] == len(text) + 1
