"""Tests for toxicity scoring and filtering. All insults are synthetic test data."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.dictionaries import DictionaryPair, train_pairs
from tallyhouse.llm.toxicity import (
    compression_toxicity,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    prose,
)

INSULTS = ["Grobnak", "snivelwit", "mudlark!", "quaggle"]
LABELS_SCHEMA = "doc_id long, toxic int"


def insulting(draw, length):
    tokens = prose(draw, length).split(" ") + draw.sample(
        INSULTS * 100, max(length // 50, 3)
    )
    return " ".join(draw.sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def training(spark):
    """Return documents and labels: every fifth text is toxic, and the first has many near-duplicates."""
    rng = random.Random(15)
    texts = [
        (prose if n % 5 else insulting)(rng, rng.randint(20, 400)) for n in range(200)
    ]
    texts += [f"{texts[0]} blameless bystanders {n}" for n in range(40)]
    labels = [(n, int(n % 5 == 0 or n >= 200)) for n in range(240)]
    edge_case_labels = [(None, 1), (1, None), (5, 0), (240, 0), (241, 1), (999, 1)]
    return make_documents_df(spark, texts + EDGE_CASE_TEXTS), make_df(
        spark, LABELS_SCHEMA, labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_non_toxic_dictionary_prevents_substring_false_positives():
    windows = [b" mudlark ", b" mudlarking ", b" kettle "]
    counts = pd.DataFrame({"toxic": [30, 0, 70], "ordinary": [0, 50, 900]}, windows)
    savings, margin = DictionaryPair.train(counts).savings(windows)
    assert np.sign(savings).tolist() == [1, 1, 0]
    assert np.sign(margin).tolist() == [1, -1, 0]


def test_spark_dictionary_training_matches_in_memory_training(spark):
    rng = random.Random(20)
    windows = sorted(
        {b" %x " % rng.getrandbits(rng.randint(8, 40)) for _ in range(60_000)}
    )
    rows = [
        (window, *rng.choice([(9, 0), (7, 1), (1, 0), (0, 300)]), 0)
        for window in windows
    ]
    table = pd.DataFrame(rows, columns=["window", "toxic", "ordinary", "none"])
    column_pairs = [("toxic", "ordinary"), ("none", "ordinary")]
    counts = table.set_index("window")
    expected = [
        DictionaryPair.train(counts),
        DictionaryPair.train(counts.assign(toxic=0)),
    ]
    assert train_pairs(spark.createDataFrame(table), column_pairs) == expected


def test_learns_rare_toxic_word_among_many_more_frequent_words(spark):
    rng = random.Random(21)
    frequent_words = [f"w{i}" for i in range(101_000)]
    clean_texts = [
        " ".join(rng.sample(frequent_words, len(frequent_words))) for _ in range(4)
    ]
    toxic_texts = [f"{i} snivelwit" for i in range(3)]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id >= 4)) for doc_id in range(7)]
    )
    model = fit_toxicity(make_documents_df(spark, clean_texts + toxic_texts), labels_df)
    assert b" snivelwit " in model.dictionaries.toxic


def test_classifies_unseen_documents_using_full_text(spark, model):
    rng = random.Random(16)
    clean_texts = [
        *(prose(rng, length) for length in (5, 80, 200_000)),
        "blameless bystanders " * 9,
    ]
    toxic_texts = [
        *(insulting(rng, length) for length in (5, 80)),
        clean_texts[1] * 9 + insulting(rng, 900),
    ]
    documents_df = make_documents_df(
        spark, [*clean_texts, *EDGE_CASE_TEXTS, *toxic_texts]
    )
    filtered_df = drop_toxic(model, documents_df)
    assert filtered_df.dtypes == documents_df.dtypes
    assert [row.text for row in collect_by_doc_id(filtered_df)] == [
        *clean_texts,
        *EDGE_CASE_TEXTS,
    ]


def test_score_depends_only_on_text(spark, model):
    documents_df = make_documents_df(
        spark, ["a quaggle"] * 3 + [None, ""], ids=[1, 1, None, 2, 3]
    )
    first_score, duplicate_score, null_text_score, empty_text_score, null_id_score = (
        row.score for row in collect_by_doc_id(score_toxicity(model, documents_df))
    )
    assert (
        1
        > first_score
        == duplicate_score
        == null_id_score
        > null_text_score
        == empty_text_score
        > 0
    )
    assert score_toxicity(model, make_documents_df(spark, [])).count() == 0


def test_supports_multiword_windows_and_limited_sample_size(spark, training):
    model = fit_toxicity(*training, sample_size=180, window_words=3)
    rng = random.Random(17)
    documents_df = make_documents_df(
        spark, [prose(rng, 100), insulting(rng, 100), None]
    )
    assert [
        row.doc_id for row in collect_by_doc_id(drop_toxic(model, documents_df))
    ] == [0, 2]


def test_model_fitted_without_labels_keeps_all_documents(spark, training):
    df, _ = training
    assert (
        drop_toxic(fit_toxicity(df, make_df(spark, LABELS_SCHEMA, [])), df).count()
        == df.count()
    )


def test_predictions_match_held_out_labels(spark, sample_dir):
    scores_df = compression_toxicity(spark, sample_dir)
    rows = scores_df.join(read_table(spark, sample_dir, "labels"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert np.mean([row.predicted for row in rows if row.held_out and row.toxic]) > 0.85
    assert (
        np.mean([row.predicted for row in rows if row.held_out and not row.toxic])
        < 0.03
    )
