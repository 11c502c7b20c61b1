import random
from fractions import Fraction
from itertools import combinations

import pytest

from fxstrata.llm.jaccard import JaccardJoin
from tests.llm.corpus import (
    collect_by_id,
    documents,
    random_text,
    with_conflicting_columns,
    random_words,
)


def make_shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def find_similar_pairs(
    sets: list[set], threshold: float
) -> dict[tuple[int, int], float]:
    similarities = {
        (b, a): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] & sets[b]
    }
    min_similarity = Fraction(str(threshold))
    return {
        pair: float(value)
        for pair, value in similarities.items()
        if value >= min_similarity
    }


def reference_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_near_duplicate_texts(seed: int) -> list[str | None]:
    """Generate texts that differ by small edits, so many pairs are near a similarity threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(12):
        variants = [random_words(seed * 100 + cluster_id, rng.choice([8, 25, 60, 140]))]
        for edit_index in range(rng.choice([2, 10, 40])):
            variant = list(rng.choice(variants))
            pos = rng.choice([0, len(variant), rng.randrange(len(variant))])
            variant[pos : pos + rng.randint(0, 2)] = random_words(
                edit_index, rng.randint(1, 3)
            )
            variants.append(variant)
        texts += map(" ".join, variants)
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(80)]
    texts += [
        None,
        None,
        "",
        " \n",
        "One\tTWO ",
        "one two",
        "É",
        "é",
        "a b",
        *texts[:5],
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width, threshold", [(4, 0.85), (5, 0.8), (1, 0.5)])
def test_groups_match_brute_force(spark, width, threshold):
    texts = make_near_duplicate_texts(width)
    shingle_sets = [make_shingles(text, width) for text in texts]
    labels = reference_components(
        len(texts), find_similar_pairs(shingle_sets, threshold)
    )
    groups = JaccardJoin(width, threshold, cell_rows=4).groups(documents(spark, texts))
    assert collect_by_id(groups.drop("document")) == list(
        zip(range(len(texts)), map(len, shingle_sets), labels)
    )


def test_pairs_include_all_edges_between_distinct_shingle_sets(spark):
    texts = make_near_duplicate_texts(7)
    shingle_sets = [make_shingles(text, 4) for text in texts]
    expected = {
        (a, b): similarity
        for (a, b), similarity in find_similar_pairs(shingle_sets, 0.85).items()
        if shingle_sets.index(shingle_sets[b]) == b
        and shingle_sets.index(shingle_sets[a]) in (a, b)
    }
    pairs = JaccardJoin(4, 0.85, cell_rows=4).pairs(documents(spark, texts)).collect()
    assert sorted(pairs) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )


def test_handles_edge_case_rows_ties_and_long_texts(spark, configure):
    configure("spark.fxstrata.broadcastKeys", 0)
    long_text = random_text(1, 300_000)
    base_words = [f"w{i}" for i in range(24)]
    rows = [
        (1, long_text),
        (2, long_text + " more"),
        (3, " ".join(base_words)),
        (4, " ".join(base_words[:20])),
        (5, " ".join(base_words[5:])),
        (6, "twice the same row"),
        (6, "twice the same row"),
        (6, "the same id with another text"),
        (7, None),
        (8, ""),
        (None, "twice the same row"),
        (None, "without an id"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = JaccardJoin().drop_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row.doc_id for row in collect_by_id(deduplicated)] == [
        1,
        3,
        5,
        6,
        6,
        7,
        8,
        None,
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    words = random_words(3, 120)
    texts = [
        " ".join([*words[: i % 120], f"x{i}", *words[i % 120 :]]) for i in range(1500)
    ]
    candidate_counts = []
    original_verify = JaccardJoin._verified

    def verify_spy(join, candidates, profiles):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates, profiles)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    groups = JaccardJoin().groups(documents(spark, texts))
    assert groups.groupBy("component_id").count().collect() == [(0, 1500)]
    assert sum(candidate_counts) <= 5 * len(texts)


def test_handles_empty_input(spark):
    assert JaccardJoin().drop_duplicates(documents(spark, [])).collect() == []
