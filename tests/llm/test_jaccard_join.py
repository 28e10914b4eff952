import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.count_tree import CountTree
from tallyhouse.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
    link_counts,
    similar_pairs,
    similarity_components,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    mutate_text,
    prose,
    words,
)


def shingle_set(text):
    tokens = words(text, lower=True)
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def reference_edges(texts):
    shingle_sets = [shingle_set(text) for text in texts]
    for (src, a), (dst, b) in combinations(enumerate(shingle_sets), 2):
        if a and 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b)):
            overlap = len(a & b)
            if 100 * overlap >= 75 * (len(a) + len(b) - overlap):
                yield src, dst, overlap / len(a | b)


def reference_components(texts):
    labels = list(range(len(texts)))
    for src, dst, _ in reference_edges(texts):
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_set(text)), labels[doc_id])
        for doc_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    original = prose(rng, 150)
    passage = prose(rng, 60)
    long_text = prose(rng, 60_000)
    chain = [prose(rng, 100)]
    for _ in range(12):
        chain.append(mutate_text(rng, chain[-1], 2))
    unique_words = [f"w{i}" for i in range(105)]
    corpus = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        *[original] * 20,
        *(mutate_text(rng, original, rng.randint(1, 7)) for _ in range(120)),
        *(f"{passage} {prose(rng, rng.randint(0, 40))}" for _ in range(80)),
        *(" ".join(unique_words[:length]) for length in (7, 8, 79, 105)),
        long_text,
        mutate_text(rng, long_text.upper(), 1500),
        mutate_text(rng, long_text, 1500),
    ]
    return rng.sample(corpus, len(corpus))


def test_count_tree_returns_exactly_the_points_whose_bound_meets_threshold():
    rng = np.random.default_rng(9)
    points = rng.poisson(rng.uniform(0.5, 6, (700, 1)), (700, 16))
    sizes = points.sum(axis=1) + rng.integers(0, 3, 700)
    tree = CountTree(points, sizes)
    for point, size in zip(points[:100], sizes):
        bounds = np.minimum(points, point).sum(axis=1)
        expected = np.flatnonzero(100 * bounds >= 65 * (size + sizes - bounds))
        assert sorted(tree.candidates(point, size, 65)) == expected.tolist()


@pytest.mark.parametrize("tile_shingles", [1 << 20, 1500])
def test_components_match_brute_force(spark, texts, tile_shingles):
    actual_df = similarity_components(
        make_documents_df(spark, texts), SimilarityConfig(tile_shingles=tile_shingles)
    )
    assert collect_by_doc_id(actual_df) == reference_components(texts)


def test_finds_all_edges_between_equivalence_classes(spark, texts):
    edges_df, members_df = similar_pairs(
        make_documents_df(spark, texts), SimilarityConfig(tile_shingles=10_000)
    )
    expected = list(reference_edges(texts))
    class_ids = {
        dst: src for src, dst, similarity in reversed(expected) if similarity == 1
    }
    assert dict(members_df.collect()) == class_ids
    inter_class_edges = [
        edge
        for edge in expected
        if edge[0] not in class_ids and edge[1] not in class_ids
    ]
    assert sorted(edges_df.collect()) == inter_class_edges
    assert 0.75 in {similarity for *_, similarity in inter_class_edges}


def test_link_counts_match_brute_force(spark, texts):
    edges = list(reference_edges(texts))
    class_ids = {
        dst: src for src, dst, similarity in reversed(edges) if similarity == 1
    }
    degrees = Counter(doc_id for *endpoints, _ in edges for doc_id in endpoints)
    ((max_degree_id, _),) = degrees.most_common(1)
    ids = range(len(texts))
    documents_df = make_documents_df(
        spark, texts + [texts[max_degree_id]] * 2, ids=[*ids, max_degree_id, None]
    )
    actual_df = link_counts(documents_df).select("doc_id", "class_id", "n_links")
    assert collect_by_doc_id(actual_df) == [
        (doc_id, class_ids.get(doc_id, doc_id), degrees[doc_id]) for doc_id in ids
    ]


def test_link_counts_handles_empty_input(spark):
    assert link_counts(make_documents_df(spark, [])).count() == 0


def test_deduplication_keeps_one_row_per_component(spark):
    text = prose(random.Random(10), 100)
    texts = [text, text, f"{text} more", text, None, "", "alone"]
    documents_df = make_documents_df(spark, texts, ids=[2, 2, 3, None, 4, 5, 6])
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    assert [row.doc_id for row in collect_by_doc_id(deduped_df)] == [2, 4, 5, 6, None]


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_sample_components_match_brute_force(spark, sample_dir):
    texts = [
        row.text
        for row in collect_by_doc_id(read_table(spark, sample_dir, "documents"))
    ]
    assert collect_by_doc_id(
        jaccard_components(spark, sample_dir)
    ) == reference_components(texts)
