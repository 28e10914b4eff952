import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import in_fold, sample_labelled_documents, read_table
from tallyhouse.llm.quality import (
    fit_log_ratios,
    evaluate_quality,
    likelihood_ratio_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    prose,
    words,
)


def compute_reference_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def test_statistics_match_reference_implementation(spark):
    rng = random.Random(3)
    distinct_words = [f"w{i}" for i in range(80)]
    texts = [
        *EDGE_CASE_TEXTS,
        *["a b", "c a b c", "a", "b", "c"] * 8,
        "same\n \n \nsame\nsame \nSame\nsame\r\n#*$%&|<>+",
        " ".join(distinct_words[:49]),
        " ".join(distinct_words[:50]),
        " ".join(distinct_words[:75] + distinct_words[:25]),
        " ".join(distinct_words[:74] + distinct_words[:25]),
        prose(rng, 300_000),
        *("".join(rng.choices("ab é\n|", k=rng.randint(0, 300))) for _ in range(60)),
    ]
    rows = collect_by_doc_id(
        evaluate_quality(make_documents_df(spark, texts), np.zeros(16))
    )
    assert [row[1:7] for row in rows] == [
        compute_reference_statistics(text) for text in texts
    ]
    assert all(row.kept != row.base_failed for row in rows)


def test_rejects_noise_absent_from_trusted_corpus_at_any_length(spark):
    rng = random.Random(4)
    clean_texts = [prose(rng, 300) for _ in range(150)]
    menu_texts = [prose(rng, length).replace(" ", " | ") for length in (60, 300, 3000)]
    numeric_texts = [
        " ".join(str(rng.randrange(10**6)) for _ in range(200)) for _ in range(3)
    ]
    raw_df = make_documents_df(spark, clean_texts + menu_texts + numeric_texts)
    log_ratios = fit_log_ratios(make_documents_df(spark, clean_texts[:75]), raw_df)
    assert [
        row.kept for row in collect_by_doc_id(evaluate_quality(raw_df, log_ratios))
    ] == [True] * 150 + [False] * 6


def test_empty_trusted_corpus_yields_zero_log_ratios(spark):
    empty_df = make_documents_df(spark, [])
    edge_cases_df = make_documents_df(spark, ["a b", "a b", None], ids=[1, 1, None])
    log_ratios = fit_log_ratios(empty_df, edge_cases_df)
    assert log_ratios == pytest.approx(0, abs=1e-9)
    assert [
        row.doc_id
        for row in collect_by_doc_id(evaluate_quality(edge_cases_df, log_ratios))
    ] == [1, 1, None]
    assert evaluate_quality(empty_df, fit_log_ratios(empty_df, empty_df)).count() == 0


def test_predictions_match_held_out_labels(spark, sample_dir):
    documents_df = read_table(spark, sample_dir, "documents")
    labels_df = read_table(spark, sample_dir, "labels").withColumn(
        "label", F.col("quality")
    )
    trusted_df = sample_labelled_documents(
        documents_df, labels_df.filter("label = 1").filter(in_fold(0, 2)), 1000
    )
    predictions_df = evaluate_quality(
        documents_df, fit_log_ratios(trusted_df, documents_df)
    ).filter("n_words >= 50")
    rows = predictions_df.join(labels_df.filter(in_fold(1, 2)), "doc_id").collect()
    assert np.mean([row.kept for row in rows if row.label == 1]) > 0.98
    assert np.mean([row.kept for row in rows if row.label == 0]) < 0.25
    assert likelihood_ratio_quality(spark, sample_dir).count() == documents_df.count()
