"""Score toxicity by comparing how well two Zstandard dictionaries compress a text's word windows.

Abuse is often a few words in a long text, so each window is compressed independently. Thresholds on
the two compressed lengths assign the windows to toxicity grades, and a logistic regression maps a
text's per-grade counts to a probability. The regression is calibrated on out-of-fold features,
computed with dictionaries that were not trained on the document.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    to_binary,
    to_lists,
)
from tallyhouse.llm.corpus import (
    in_fold,
    sample_labelled_documents,
    map_texts,
    read_table,
)
from tallyhouse.llm.dictionaries import DictionaryPair, train_pairs
from tallyhouse.llm.texts import TextBatch
from tallyhouse.operators.sequences import top_per_group
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.storage.scratch import releasing_shuffles, scratch_scope, stage

THRESHOLD = 0.3
_FOLDS = 4
# Only distinct windows are compressed, and larger batches benefit more from deduplication.
_BATCH_BYTES = 8 << 20
# Maximum size of a window used for dictionary training.
_MAX_WINDOW_BYTES = 256
# A window that compresses to at most this many bytes is a single dictionary match.
_MATCH_BYTES = 3
_NUM_GRADES = 3
_FEATURES_SCHEMA = pa.schema({"features": pa.list_(pa.float64())})
_SCORES_SCHEMA = pa.schema({"score": pa.float64()})


class ToxicityModel(NamedTuple):
    """Compression dictionaries and the logistic regression weights for their features."""

    dictionaries: DictionaryPair
    window_words: int
    weights: np.ndarray


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 16_000,
    window_words: int = 1,
) -> ToxicityModel:
    """Fit a toxicity model on at most ``sample_size`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` columns. Nulls are ignored, and the highest label per id
    is used. Exact and near duplicates count once, so that a heavily duplicated toxic text does not
    make all of its words look toxic. ``window_words`` is the number of words per window; increase
    it to detect toxic phrases rather than single words. With no labels, the model classifies
    nothing as toxic.
    """
    spark = documents.sparkSession
    labels = labels.select("doc_id", F.col("toxic").alias("label"))
    with scratch_scope(spark), releasing_shuffles(spark):
        sample = stage(
            _drop_near_duplicates(
                sample_labelled_documents(documents, labels, sample_size)
            )
        )
        *out_of_fold_dictionaries, dictionaries = _build_dictionaries(
            sample, window_words
        )
        fold_features = [
            _compute_fold_features(
                sample.where(F.col("fold") == fold), dictionary_pair, window_words
            )
            for fold, dictionary_pair in enumerate(out_of_fold_dictionaries)
        ]
        rows = sorted(union_by_name(*fold_features).collect())
    features = np.array([row.features for row in rows]).reshape(-1, 2 * _NUM_GRADES + 2)
    weights = _fit_logistic(features, np.array([row.label > 0 for row in rows]))
    return ToxicityModel(dictionaries, window_words, weights)


def score_toxicity(
    model: ToxicityModel, documents: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return a ``score`` from 0 to 1 for the full text of every input row, regardless of doc_id.

    The score depends only on the text. Null or empty text is scored as having no flagged windows.
    """

    def score_batch(texts: TextBatch) -> list[np.ndarray]:
        features = _extract_features(texts, model.dictionaries, model.window_words)
        return [_sigmoid((features * model.weights).sum(axis=1))]

    return map_texts(documents, score_batch, _SCORES_SCHEMA, keep, _BATCH_BYTES)


def drop_toxic(
    model: ToxicityModel, documents: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold, preserving all columns."""
    metadata = F.struct("*").withField("text", F.lit(""))
    scored = score_toxicity(
        model, documents.select("text", metadata.alias("row")), ["row", "text"]
    )
    non_toxic = scored.where(F.col("score") < threshold)
    return non_toxic.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _extract_windows(
    texts: TextBatch, window_words: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct windows, each window's index into them, and per-text window offsets.

    Words in a window are separated and surrounded by single spaces, with ASCII punctuation removed
    and ASCII letters lowercased.
    """
    texts = texts.lowercased()
    word_mask = texts.is_letter() | texts.is_digit()
    starts, ends, offsets = texts.runs(word_mask)
    windows = to_binary(texts.data[word_mask], lengths_to_offsets(ends - starts))
    if window_words > 1:
        counts = -(-np.diff(offsets) // window_words)
        window_starts = np.repeat(offsets[:-1], counts) + window_words * concat_ranges(
            np.zeros_like(counts), counts
        )
        windows = pc.binary_join(
            to_lists(windows, np.append(window_starts, len(windows))), b" "
        )
        offsets = lengths_to_offsets(counts)
    encoded = windows.dictionary_encode()
    padded = pc.binary_join_element_wise(b"", encoded.dictionary, b"", b" ")
    return padded, encoded.indices.to_numpy(), offsets


def _extract_features(
    texts: TextBatch, dictionaries: DictionaryPair, window_words: int
) -> np.ndarray:
    """Return per-text features: an intercept, log length, and log hit count and rate per grade."""
    distinct, codes, offsets = _extract_windows(texts, window_words)
    bytes_saved, margin = dictionaries.savings(distinct.to_numpy(zero_copy_only=False))
    is_single_match = (
        pc.binary_length(distinct).to_numpy() - bytes_saved <= _MATCH_BYTES
    )
    grade_masks = [
        (margin > 0) & is_single_match,
        margin > 0,
        (bytes_saved > 0) & (margin >= 0),
    ]

    flagged_indices = np.flatnonzero(grade_masks[-1][codes])
    text_indices = np.searchsorted(offsets, flagged_indices, side="right") - 1
    pairs = np.unique(text_indices << 32 | codes[flagged_indices])
    pair_offsets = np.searchsorted(pairs >> 32, np.arange(len(offsets)))
    smoothed_lengths = np.diff(offsets) + 50
    columns = [np.ones(len(smoothed_lengths)), np.log(smoothed_lengths / 300)]
    for mask in grade_masks:
        distinct_hits = row_sums(mask[pairs & 0xFFFFFFFF], pair_offsets)
        total_hits = np.bincount(
            text_indices, mask[codes[flagged_indices]], len(smoothed_lengths)
        )
        # Cap the hits so that repeating one borderline word does not make a text toxic.
        hits = np.minimum(total_hits, 2 * distinct_hits**2)
        columns += [
            np.log(np.maximum(hits, 1)),
            np.log1p(200 * hits / smoothed_lengths),
        ]
    return np.column_stack(columns)


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Deduplicate within each label by doc_id and by min and max shingle hash, then assign folds.

    Near duplicates almost always share at least one of the two hashes.
    """

    def get_min_max_hashes(texts: TextBatch) -> list[np.ndarray]:
        hashes, offsets = texts.shingles(3)
        padded = np.append(hashes.view(np.int64), 0)
        has_shingles = np.diff(offsets) > 0
        return [
            padded[offsets[:-1]] * has_shingles,
            padded[offsets[1:] - 1] * has_shingles,
        ]

    schema = pa.schema({"lowest": pa.int64(), "highest": pa.int64()})
    rows = map_texts(sample, get_min_max_hashes, schema, sample.columns)
    for key in ("doc_id", *schema.names):
        order = ["doc_id", F.xxhash64("text")]
        rows = top_per_group(rows, 1, keys=[key, "label"], order=order).drop("position")
    return rows.select(
        "label", "text", F.pmod(F.xxhash64("lowest"), F.lit(_FOLDS)).alias("fold")
    )


def _build_dictionaries(sample: DataFrame, window_words: int) -> list[DictionaryPair]:
    """Train one dictionary pair per held-out fold, followed by one on the full sample."""

    def get_distinct_windows(texts: TextBatch) -> list[pa.Array]:
        distinct, codes, offsets = _extract_windows(texts, window_words)
        pairs = pd.unique(row_indices(offsets) << 32 | codes)
        offsets = np.searchsorted(pairs >> 32, np.arange(len(offsets)))
        return [to_lists(distinct.take(pairs & 0xFFFFFFFF), offsets)]

    schema = pa.schema({"windows": pa.list_(pa.binary())})
    class_predicates = {"toxic": "label > 0", "ordinary": "label <= 0"}
    columns = [(f"toxic_{fold}", f"ordinary_{fold}") for fold in range(_FOLDS + 1)]
    count_exprs = [
        F.expr(f"count_if(fold != {fold} AND {predicate}) AS {class_name}_{fold}")
        for fold in range(_FOLDS + 1)
        for class_name, predicate in class_predicates.items()
    ]
    counts = (
        map_texts(sample, get_distinct_windows, schema, ["label", "fold"])
        .select("label", "fold", F.explode("windows").alias("window"))
        .where(F.octet_length("window") <= _MAX_WINDOW_BYTES)
        .groupBy("window")
        .agg(*count_exprs)
    )
    return train_pairs(stage(counts), columns)


def _compute_fold_features(
    fold: DataFrame, dictionaries: DictionaryPair, window_words: int
) -> DataFrame:
    """Return a fold's labels and features, using dictionaries trained on the other folds."""

    def featurize_batch(texts: TextBatch) -> list[list]:
        return [_extract_features(texts, dictionaries, window_words).tolist()]

    return map_texts(fold, featurize_batch, _FEATURES_SCHEMA, ["label"], _BATCH_BYTES)


def _fit_logistic(
    features: np.ndarray, is_toxic: np.ndarray, l2_penalty: float = 0.5
) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps, regularized towards a prior.

    The prior assumes that toxic text is rare and that flagged windows indicate toxicity.
    """
    prior = np.array([-3.0, 0.0, *[0.5] * (2 * _NUM_GRADES)])
    weights = prior
    for _ in range(100):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (is_toxic - predicted) - l2_penalty * (weights - prior)
        variances = predicted * (1 - predicted)
        hessian = (features.T * variances) @ features + l2_penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = weights + step / max(np.linalg.norm(step), 1)
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def compression_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels of three quarters of the documents, then score all documents."""
    held_out = in_fold(2, 4)
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scores = score_toxicity(model, documents, keep=("doc_id", "held_out"))
    return scores.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
