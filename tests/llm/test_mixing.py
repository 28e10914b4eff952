import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from tallyhouse.llm.mixing import (
    MixConfig,
    apportion,
    apportioned_mix,
    mix_documents,
    plan_mix,
)
from tests.builders import make_df
from tests.comparing import collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, prose, words


def compute_reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, targets, remaining = (
        dict(zip(sources, cycle((5, 2, 1)))),
        {},
        1.5 * sum(sizes.values()),
    )
    while True:
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining -= targets[source]
            del weights[source]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    texts = [
        *(prose(rng, rng.randint(1, 400)) for _ in range(300)),
        *EDGE_CASE_TEXTS,
        "tiny",
        None,
    ]
    source_names = ["hot", "hot", "hot", None, "", "Z", "é", "￿", "😀"]
    return texts, [
        *(rng.choice(source_names) for _ in texts[2:]),
        "one word",
        "no words",
    ]


def test_apportion_allocates_seats_by_highest_quotient(spark):
    votes = {
        "a": 530.0,
        "b": 240.5,
        "c": 240.5,
        "d": 22.9,
        "e": 0.6,
        "f": 0.45,
        "g": 0.0,
    }
    quotients = sorted(
        (-source_votes / (2 * seat + 1), source)
        for source, source_votes in votes.items()
        for seat in range(math.ceil(source_votes))
    )
    total_seats = round(sum(votes.values()))
    rows = apportion(
        make_df(spark, "source string, votes double", list(votes.items())), 37
    ).collect()
    assert len(rows) == 37 * len(votes)
    for source, shard, seats in rows:
        assert seats == [
            name for _, name in quotients[: total_seats * (shard + 1) // 37]
        ].count(source)


def test_source_word_counts_approximate_targets_in_every_shard(spark, corpus):
    texts, sources = corpus
    rows = plan_mix(
        make_documents_df(spark, texts, sources=sources), keep=["doc_id", "source"]
    ).collect()
    sizes = Counter()
    sampled_words = Counter()
    shard_words = Counter()
    for row in rows:
        assert (
            row.size == len(words(texts[row.doc_id])) and 0 <= row.taken <= 2 * row.size
        )
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        for piece in row.pieces:
            shard_words[row.source, piece.shard] += piece.words
    targets = compute_reference_targets(sizes)
    block_size = sum(targets.values()) / len(targets) // 1000
    assert len(rows) == len(texts)
    assert all(row.source_size == sizes[row.source] for row in rows)
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert dict(sampled_words) == pytest.approx(targets, abs=2 * block_size)
    assert (sampled_words["one word"], sampled_words["no words"]) == (2, 0)
    assert all(
        abs(n - targets[source] / 8) < 3 * block_size
        for (source, _), n in shard_words.items()
    )


def test_mixed_documents_match_planned_word_counts(spark, corpus):
    texts, sources = corpus
    documents_df = make_documents_df(spark, texts, sources=sources)
    mixed_df = mix_documents(documents_df)
    copies_by_id = defaultdict(list)
    assert mixed_df.dtypes == documents_df.dtypes
    for row in mixed_df.collect():
        copies_by_id[row.doc_id].append(row.text)
        assert not Counter(words(row.text)) - Counter(words(texts[row.doc_id]))
    for row in plan_mix(documents_df.repartition(5)).collect():
        assert sum(len(words(text)) for text in copies_by_id[row.doc_id]) == row.taken
    partial_counts = Counter(
        sources[i]
        for i, copies in copies_by_id.items()
        for text in copies
        if text != texts[i]
    )
    assert max(partial_counts.values()) <= 2


def test_different_seeds_sample_different_words(spark):
    documents_df = make_documents_df(
        spark, ["a b c"] * 40, ids=[None, None, 1, 1, *range(2, 38)]
    )
    first, second = (
        collect_sorted(plan_mix(documents_df, MixConfig(seed=seed)).drop("pieces"))
        for seed in (0, 1)
    )
    assert first != second
    assert len(first) == 40 and sum(row[-1] for row in first) == 180


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_samples_nothing_from_corpus_without_words(spark, texts):
    assert [
        row.taken for row in plan_mix(make_documents_df(spark, texts)).collect()
    ] == [0] * len(texts)


def test_mix_config_requires_positive_weights():
    with pytest.raises(ValueError):
        MixConfig(weights=(1, 0))


def test_mix_upsamples_sample_corpus_by_50_percent(spark, sample_dir):
    rows = apportioned_mix(spark, sample_dir).collect()
    corpus_words = sum(row.size for row in rows)
    assert sum(row.taken for row in rows) == pytest.approx(1.5 * corpus_words, rel=1e-3)
