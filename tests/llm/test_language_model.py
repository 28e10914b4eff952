import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import branches
from tallyhouse.llm.language_model import (
    fit_suffix_tree,
    score_texts,
    suffix_tree_scores,
)
from tallyhouse.storage.scratch import stage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    collect_by_doc_id,
    make_documents_df,
    prose,
    words,
)
from tests.test_large_loads import get_shuffle_write_bytes

END = None
WEIGHTS = (0.0, 0.1, 0.25, 0.5, 0.75, 0.95)


def histories(text, depth):
    tokens = [*words(text, lower=True), END]
    padded = [END] * depth + tokens
    return [(tuple(padded[i : i + depth]), token) for i, token in enumerate(tokens)]


class ReferenceTree:
    """A dictionary-based reference implementation of the suffix tree model."""

    def __init__(self, texts, depth=3, min_count=20, min_divergence=0.01):
        self.depth, self.follows = depth, {(): Counter()}
        for history, token in (
            pair for text in texts for pair in histories(text, depth)
        ):
            for start in range(depth + 1):
                self.follows.setdefault(history[start:], Counter())[token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.follows.items()
        }
        self.root_total = self.totals[()] + len(self.follows[()]) + 1
        self.states = {}
        for context, total in self.totals.items():
            if context and total >= min_count:
                suffix = context[1:]
                weight = self.best_weight(context)
                context_loglik = self.left_out(context, context, weight)
                suffix_loglik = self.left_out(context, suffix, self.best_weight(suffix))
                if weight and context_loglik - suffix_loglik >= min_divergence * total:
                    self.states[context] = weight

    def best_weight(self, context):
        return max(WEIGHTS, key=lambda weight: self.left_out(context, context, weight))

    def left_out(self, context, predictor, weight):
        return sum(
            count
            * math.log(
                weight
                * (self.follows[predictor][token] - 1)
                / (self.totals[predictor] - 1)
                + (1 - weight) * self.follows[()][token] / (self.root_total - 1)
            )
            for token, count in self.follows[context].items()
        )

    def scores(self, text):
        rows = []
        for history, token in histories(text, self.depth):
            base_prob = smoothed_prob = (self.follows[()][token] + 1) / self.root_total
            suffixes = (history[start:] for start in range(self.depth))
            if state := next(
                (suffix for suffix in suffixes if suffix in self.states), None
            ):
                state_prob = self.follows[state][token] / self.totals[state]
                smoothed_prob += self.states[state] * (state_prob - base_prob)
            rows.append(
                (
                    1,
                    token in self.follows[()],
                    math.log10(base_prob),
                    math.log10(smoothed_prob),
                )
            )
        return np.sum(rows, axis=0)


def test_scores_match_reference_tree(spark):
    rng = random.Random(1)
    phrases = ["red fox runs", "old fox sleeps", "big red fox bites"]
    texts = [
        " ".join(f"{prose(rng, 3)} {rng.choice(phrases)}" for _ in range(12))
        for _ in range(60)
    ]
    train_texts = [*texts[:50], *EDGE_CASE_TEXTS, texts[0]]
    reference = ReferenceTree(train_texts)
    assert {("fox",), ("red", "fox"), ("big", "red", "fox")} <= set(reference.states)
    assert ("ka", "old") not in reference.states

    model = fit_suffix_tree(make_documents_df(spark, train_texts))
    assert model.train_tokens == reference.totals[()]
    assert np.count_nonzero(model.weights) == len(reference.states)
    eval_texts = [
        *texts[45:],
        *EDGE_CASE_TEXTS,
        "never seen before",
        "old fox sleeps " * 100_000,
    ]
    for row, text in zip(
        collect_by_doc_id(score_texts(model, make_documents_df(spark, eval_texts))),
        eval_texts,
        strict=True,
    ):
        assert row[1:] == pytest.approx(reference.scores(text), rel=1e-9)


@pytest.mark.parametrize("blocks_per_pass", [1000, 3])
def test_contexts_become_states_regardless_of_relative_frequency(
    spark, monkeypatch, blocks_per_pass
):
    monkeypatch.setattr(branches, "_BLOCKS_PER_PASS", blocks_per_pass)
    rng = random.Random(2)
    phrases = [
        "red fox runs",
        "old fox sleeps",
        "big red fox bites",
        "shy grey owl hoots",
    ]
    texts = [f"{prose(rng, 60)} {phrase} {prose(rng, 3)}" for phrase in phrases * 20]
    train_texts = [*texts, *EDGE_CASE_TEXTS, *["too seldom said"] * 19, "ha " * 700_000]
    reference = ReferenceTree(train_texts)
    rare_contexts = {("owl",), ("old", "fox"), ("big", "red", "fox")}
    assert (
        rare_contexts <= set(reference.states) and ("seldom",) not in reference.states
    )
    assert all(
        reference.totals[context] < reference.totals[()] / 30_000
        for context in rare_contexts
    )

    model = fit_suffix_tree(make_documents_df(spark, train_texts))
    eval_texts = [
        *texts[:9],
        *EDGE_CASE_TEXTS,
        "too seldom said",
        "big red fox hoots",
        "owl unseen " * 999,
    ]
    for row, text in zip(
        collect_by_doc_id(score_texts(model, make_documents_df(spark, eval_texts))),
        eval_texts,
        strict=True,
    ):
        assert row[1:] == pytest.approx(reference.scores(text), rel=1e-9)
    assert (
        model.count_states() == len(reference.states) > np.count_nonzero(model.weights)
    )


@pytest.mark.parametrize(
    "depth, trunk_share", [(0, 1e-4), (1, 0.01), (6, 0.004), (3, 1.0)]
)
def test_matches_reference_tree_across_depths_and_trunk_sizes(
    spark, monkeypatch, depth, trunk_share
):
    monkeypatch.setattr(branches, "_BLOCKS_PER_PASS", 1)
    rng = random.Random(3)
    phrases = ["red fox", "one two three four five six", "no two three four five seven"]
    texts = [
        f"{prose(rng, 40)} {rng.choice(phrases)} {prose(rng, 2)}" for _ in range(150)
    ]
    train_texts = [*texts[:130], "", None]
    eval_texts = [*texts[120:], *EDGE_CASE_TEXTS]
    reference = ReferenceTree(train_texts, depth, min_count=5)

    model = fit_suffix_tree(
        make_documents_df(spark, train_texts), depth, trunk_share, min_count=5
    )
    assert model.count_states() == len(reference.states)
    assert model.vocabulary_size == len(reference.follows[()])
    for row, text in zip(
        collect_by_doc_id(score_texts(model, make_documents_df(spark, eval_texts))),
        eval_texts,
        strict=True,
    ):
        assert row[1:] == pytest.approx(reference.scores(text), rel=1e-9)


def test_fitting_and_scoring_shuffle_few_bytes_per_token(spark):
    rng, models = random.Random(4), []
    texts = [" ".join(rng.choices(VOCABULARY, k=999)) for _ in range(300)]
    corpus_df = stage(make_documents_df(spark, texts))
    num_tokens = 300_000
    fit_bytes = get_shuffle_write_bytes(
        spark, lambda: models.append(fit_suffix_tree(corpus_df, 3, 0.01))
    )
    score_bytes = get_shuffle_write_bytes(
        spark, lambda: score_texts(models[0], corpus_df).collect()
    )
    assert max(fit_bytes, score_bytes) / num_tokens < 16


def test_scoring_preserves_passthrough_columns(spark):
    corpus_df = make_documents_df(spark, EDGE_CASE_TEXTS).selectExpr(
        "*",
        "array(doc_id, null) AS tokens",
        "struct(timestamp_seconds(doc_id) AS t) AS seen",
    )
    model = fit_suffix_tree(corpus_df)
    passthrough_cols = ["doc_id", "text", "kept", "tokens", "seen"]
    rows = collect_by_doc_id(
        score_texts(model, corpus_df, [*passthrough_cols, "score"])
    )
    assert [row[:5] for row in rows] == list(
        map(tuple, collect_by_doc_id(corpus_df.select(passthrough_cols)))
    )
    assert [row.n_tokens for row in rows] == [
        len(words(text)) + 1 for text in EDGE_CASE_TEXTS
    ]
    assert sorted(score_texts(model, corpus_df, []).collect()) == sorted(
        row[5:] for row in rows
    )


def test_preserves_null_and_duplicate_ids_and_empty_model_scores_zero(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_suffix_tree(empty_df)
    rows = collect_by_doc_id(
        score_texts(
            model, make_documents_df(spark, ["a b", "a b", None], ids=[4, 4, None])
        )
    )
    assert list(map(tuple, rows)) == [
        (4, 3, 0, 0, 0),
        (4, 3, 0, 0, 0),
        (None, 1, 0, 0, 0),
    ]
    assert score_texts(model, empty_df).count() == 0


def test_contexts_improve_scores_on_held_out_documents(spark, sample_dir):
    rows = suffix_tree_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(r.n_known for r in rows if not r.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
