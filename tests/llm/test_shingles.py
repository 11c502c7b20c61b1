from collections import Counter

from fxstrata.llm import shingles
from fxstrata.llm.rows import select_keyed_texts, get_shuffle_partitions
from tests.llm.corpus import collect_by_id, documents, get_executed_plan, random_words


def test_counts_are_correct_with_multiple_shards_per_task(spark, monkeypatch):
    monkeypatch.setattr(shingles, "SHARD_TEXT_BYTES", 40)
    monkeypatch.setattr(shingles, "SHARD_TASKS", 1)
    word_lists = [random_words(i, 30 + i) + random_words(i % 7, i) for i in range(60)]
    shingle_sets = [set(zip(words, words[1:], words[2:])) for words in word_lists]
    doc_freq = Counter(
        shingle for shingle_set in shingle_sets for shingle in shingle_set
    )

    keyed_texts = select_keyed_texts(
        documents(spark, [" ".join(words) for words in word_lists])
    )
    counts = shingles.count_shared_shingles(keyed_texts, shingle_words=3)

    assert collect_by_id(
        counts.select("document.doc_id", "n_shingles", "n_shared")
    ) == [
        (i, len(shingle_set), sum(doc_freq[shingle] > 1 for shingle in shingle_set))
        for i, shingle_set in enumerate(shingle_sets)
    ]
    plan_lines = get_executed_plan(counts).splitlines()
    (shard_exchange,) = (
        line for line in plan_lines if "Exchange" in line and "shard" in line
    )
    assert f", {get_shuffle_partitions(keyed_texts)})" in shard_exchange
