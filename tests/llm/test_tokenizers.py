import base64
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fxstrata.llm import byte_bpe, merging
from fxstrata.llm.batches import to_bytes_and_offsets, to_binary_array
from fxstrata.llm.merging import MERGED_SENTINEL, PairTable, PieceCache, merge_pairs
from fxstrata.llm.pretokenize import codepoint_classes, piece_offsets
from fxstrata.llm.queries import BYTE_RANKS, PIECE_MODEL, resolve_vocabulary_path
from fxstrata.llm.token_counts import count_tokens, load_validated_vocabulary
from tests.llm.corpus import (
    collect_by_id,
    documents,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = "'''stredvmlS  \n\t\r  \x1c\x85a1٣½!.é中😀́▁\x00﻿�"
CLASSES = codepoint_classes()


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    codepoints = [
        cp for cp in range(0, sys.maxunicode + 1, 7) if not 0xD800 <= cp < 0xE000
    ]
    return [
        None,
        "",
        " ",
        "<|endoftext|> <s> </s> <unk> <0x41>",
        "x" + " " * 70 + "y",
        "a" * 30_000,
        random_text(2, 400_000),
        "".join(f"a{chr(cp)}1" for cp in codepoints),
        *(
            "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randint(1, 40)))
            for _ in range(2000)
        ),
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=12), min_size=1, max_size=4))
def test_pretokenization_matches_reference_regex(texts):
    data, offsets = to_bytes_and_offsets(pa.array(texts))
    pieces = to_binary_array(data, piece_offsets(data, offsets, CLASSES)).to_pylist()
    assert pieces == [
        piece.encode() for text in texts for piece in regex.findall(PATTERN, text)
    ]


def test_equal_ranks_merge_leftmost_first():
    assert merge_pairs("aaa", {"aa": 0}) == ["aa", "a"]
    assert merge_pairs("abc", {"ab": 1, "bc": 0}) == ["a", "bc"]
    assert merge_pairs("", {}) == []


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=4), st.integers(0, 5), min_size=1
    ),
    st.lists(st.text("aabbcz!", min_size=1, max_size=14), max_size=8),
)
def test_batched_merge_matches_per_piece_merge(ranks, pieces):
    data, offsets = to_bytes_and_offsets(pa.array(pieces, pa.string()))
    starts = np.flatnonzero(PairTable(ranks).merge(data, offsets) != MERGED_SENTINEL)
    tokens = to_binary_array(data, np.append(starts, len(data))).to_pylist()
    assert tokens == [
        token.encode() for piece in pieces for token in merge_pairs(piece, ranks)
    ]


def test_cache_avoids_recomputation_and_stays_correct_when_full(monkeypatch):
    monkeypatch.setattr(merging, "REMEMBERED_PIECES", 2)
    cache = PieceCache(pa.int64())
    computed_pieces = []

    def compute_lengths(pieces: pa.Array) -> pa.Array:
        computed_pieces.extend(pieces.to_pylist())
        return pa.array(map(len, pieces.to_pylist()), pa.int64())

    for batch in (
        [b"a", b"x" * 99, b"bb"],
        [],
        [b"ccc", b"y" * 70, b"bb"],
        [b"a", b"ccc"],
    ):
        results = cache.results(
            pa.array(batch, pa.large_binary()), compute_lengths, len
        )
        assert results.to_pylist() == [len(piece) for piece in batch]
    assert computed_pieces == [b"a", b"bb", b"ccc", b"ccc"]


def test_token_unreachable_by_merges_requires_exact_piece_match(spark, tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    lines = (
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    (tmp_path / "ranks").write_bytes(b"\n".join(lines))
    encoded = byte_bpe.encode(
        documents(spark, ["abc", "abcd"]), str(tmp_path / "ranks")
    )
    assert [row.token_ids for row in collect_by_id(encoded)] == [[256], list(b"abcd")]


def test_batch_of_null_and_empty_texts_has_no_tokens(spark):
    docs = documents(spark, [None, ""])
    encoded = byte_bpe.round_trip(docs, resolve_vocabulary_path(BYTE_RANKS))
    assert collect_by_id(encoded) == [(0, [], [], b""), (1, [], [], b"")]
    token_counts = count_tokens(docs, resolve_vocabulary_path(PIECE_MODEL))
    assert collect_by_id(token_counts) == [(0, 0, 0, False), (1, 0, 0, False)]


@pytest.mark.parametrize("name", [BYTE_RANKS, "byte_bpe_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    with open(resolve_vocabulary_path(name), "rb") as vocab_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_file)
        }
    reference = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = make_edge_case_texts()
    result = byte_bpe.round_trip(
        with_conflicting_columns(documents(spark, texts)), resolve_vocabulary_path(name)
    )
    for row, text in zip(collect_by_id(result), texts, strict=True):
        assert row.token_ids == reference.encode_ordinary(text or "")
        assert row.decoded == (text or "").encode()
        lengths = [len(token) for token in reference.decode_tokens_bytes(row.token_ids)]
        assert row.token_offsets == (np.cumsum(lengths) - lengths).tolist()
    assert "Exchange" not in get_executed_plan(result)


def test_decodes_stored_token_ids_and_preserves_edge_case_rows(spark):
    ranks_path = resolve_vocabulary_path(BYTE_RANKS)
    encoded = byte_bpe.encode(
        documents(spark, [(1, "ça va"), (1, "ça va"), (None, "x")]), ranks_path
    )
    stored = encoded.drop("token_offsets").union(spark.sql("SELECT 2, NULL"))
    decoded = collect_by_id(byte_bpe.decode(stored, ranks_path))
    assert decoded == [
        (1, "ça va".encode()),
        (1, "ça va".encode()),
        (2, b""),
        (None, b"x"),
    ]
    assert byte_bpe.encode(documents(spark, []), ranks_path).collect() == []


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic test data with a deliberately invalid UTF-8 byte.
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").alias("text")
    )
    (row,) = byte_bpe.round_trip(docs, resolve_vocabulary_path(BYTE_RANKS)).collect()
    assert row.decoded == "a�b".encode()


def test_token_counts_match_sentencepiece(spark):
    model_path = resolve_vocabulary_path(PIECE_MODEL)
    reference = sentencepiece.SentencePieceProcessor(model_file=model_path)
    texts = make_edge_case_texts() + [
        reference.id_to_piece(token_id) for token_id in range(0, 32_000, 5)
    ]
    result = count_tokens(
        with_conflicting_columns(documents(spark, texts)), model_path, limit=6
    )
    counts = [len(reference.encode(text or "")) for text in texts]
    expected = [
        (i, len((text or "").encode()), count, count > 6)
        for i, (text, count) in enumerate(zip(texts, counts))
    ]
    assert collect_by_id(result) == expected
    assert "Exchange" not in get_executed_plan(result)


def test_count_tokens_handles_edge_case_rows_and_empty_input(spark):
    model_path = resolve_vocabulary_path(PIECE_MODEL)
    token_counts = count_tokens(
        documents(spark, [(1, "the"), (1, "the"), (None, "the")]), model_path
    )
    assert collect_by_id(token_counts) == [
        (1, 3, 1, False),
        (1, 3, 1, False),
        (None, 3, 1, False),
    ]
    assert count_tokens(documents(spark, []), model_path).collect() == []


def test_whole_token_lookup_excludes_special_tokens():
    whole_tokens = set(
        load_validated_vocabulary(
            resolve_vocabulary_path(PIECE_MODEL)
        ).whole.to_pylist()
    )
    assert b" the" in whole_tokens
    assert not whole_tokens & {b"<s>", b"<unk>", b"<0x41>"}
