"""Keep documents whose n-grams are about as likely in trusted text as in the raw corpus.

Both corpora are modelled as multinomials over hashed unigrams and bigrams (Xie et al., "Data
Selection for Language Models via Importance Resampling", 2023). Low-quality text occurs only in the
raw corpus, so its n-grams have negative log-likelihood ratios. Each task aggregates its counts into
a fixed-length vector, so no text is shuffled.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.concurrency import run_concurrently
from tallyhouse.llm.arrays import combine_hashes, row_indices, row_sums
from tallyhouse.llm.corpus import (
    sample_labelled_documents,
    map_texts,
    read_table,
    scan_texts,
)
from tallyhouse.llm.texts import TextBatch

_SYMBOLS = b"#*$%&|<>"
_COUNTS_SCHEMA = pa.schema({"bucket": pa.int64(), "count": pa.int64()})
_STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_QUALITY_SCHEMA = pa.schema(
    dict.fromkeys(_STATISTIC_COLUMNS, pa.int64())
    | {"base_failed": pa.bool_(), "kept": pa.bool_(), "log_ratio": pa.float64()}
)


def fit_log_ratios(
    trusted_df: DataFrame,
    raw_df: DataFrame,
    num_buckets: int = 16_384,
    prior_count: float = 30.0,
) -> np.ndarray:
    """Return the natural log of each bucket's trusted-to-raw probability ratio.

    The full text of every row is counted, including duplicates. The trusted model is smoothed
    towards the raw model with ``prior_count`` pseudocounts per bucket, so a small trusted sample
    gives log ratios near 0 rather than noise. With no trusted text, all log ratios are 0.
    """
    trusted_counts, raw_counts = run_concurrently(
        raw_df.sparkSession,
        lambda: _count_ngrams(trusted_df, num_buckets),
        lambda: _count_ngrams(raw_df, num_buckets),
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    ratios = (trusted_counts + prior_count) / (
        trusted_counts.sum() * raw_probs + prior_count
    )
    return np.log(ratios / (ratios @ raw_probs))


def evaluate_quality(
    documents: DataFrame,
    log_ratios: np.ndarray,
    min_log_ratio: float = -0.15,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Evaluate the full text of each input row independently, regardless of doc_id.

    ``base_failed`` flags texts with fewer than ``min_words`` words, including null and empty ones,
    or with more than ``max_repeat_percent`` percent of their words in repeated trigrams.
    ``log_ratio`` is the mean over a text's n-grams, or 0 if it has none. ``kept`` is true if the
    text passes the base checks and that mean is at least ``min_log_ratio``. The result also counts
    code points in words, characters in ``#*$%&|<>``, and non-blank lines that duplicate an earlier
    line.
    """

    def evaluate_batch(texts: TextBatch) -> list[np.ndarray]:
        statistics = _compute_text_statistics(texts)
        n_words, *_, n_repeat_words = statistics
        failed = (n_words < min_words) | (
            100 * n_repeat_words > max_repeat_percent * n_words
        )
        unigrams, bigrams, offsets = _ngram_buckets(texts, len(log_ratios))
        total = row_sums(log_ratios[unigrams] + log_ratios[bigrams], offsets)
        mean = total / np.maximum(2 * np.diff(offsets), 1)
        return [*statistics, failed, ~failed & (mean >= min_log_ratio), mean]

    return map_texts(documents, evaluate_batch, _QUALITY_SCHEMA, keep)


def _count_ngrams(documents: DataFrame, num_buckets: int) -> np.ndarray:
    def count_partition(batches: Iterable[TextBatch]) -> Iterator[list[np.ndarray]]:
        counts = np.zeros(num_buckets, np.int64)
        for texts in batches:
            for ngrams in _ngram_buckets(texts, num_buckets)[:2]:
                counts += np.bincount(ngrams, minlength=num_buckets)
        yield [np.flatnonzero(counts), counts[counts > 0]]

    totals = (
        scan_texts(documents, count_partition, _COUNTS_SCHEMA)
        .groupBy("bucket")
        .sum("count")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), num_buckets)


def _ngram_buckets(
    texts: TextBatch, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the buckets of the unigram and bigram ending at each token, and per-text offsets.

    A token is a run of letters, digits or ASCII punctuation. All digits are normalized to one value.
    """
    is_digit = texts.is_digit()
    char_classes = (
        texts.in_word().view(np.uint8) + is_digit + texts.is_letter() * np.uint8(2)
    )
    starts, ends, offsets = texts.runs(char_classes)
    tokens = texts._replace(data=texts.data * ~is_digit).fingerprints(starts, ends)
    previous = np.append(np.uint64(0), tokens)
    previous[offsets] = 0
    ngram_hashes = (tokens, combine_hashes(previous[:-1], tokens))
    return (
        *((hashes >> 32).view(np.int64) * num_buckets >> 32 for hashes in ngram_hashes),
        offsets,
    )


def _compute_text_statistics(texts: TextBatch) -> list[np.ndarray]:
    """Compute the per-text statistics listed in ``_STATISTIC_COLUMNS``."""
    in_word = texts.in_word()
    words = texts.runs(in_word)
    is_code_point_start = texts.data & np.uint8(0xC0) != 0x80
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([texts.data == symbol for symbol in _SYMBOLS])
    )

    lines = texts.runs(texts.data != ord("\n"))
    has_word = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    line_keys = combine_hashes(
        texts.fingerprints(lines.starts, lines.ends), row_indices(lines.offsets)
    )

    text_indices = row_indices(words.offsets)
    hashes = combine_hashes(texts.fingerprints(words.starts, words.ends), text_indices)
    # A trigram that crosses a text boundary hashes both text indices, so it is never a duplicate.
    is_repeated = pd.Index(
        combine_hashes(combine_hashes(hashes[:-2], hashes[1:-1]), hashes[2:])
    ).duplicated(keep=False)
    in_repeated_trigram = np.zeros(len(hashes), bool)
    for offset in range(3):
        in_repeated_trigram[offset : offset + len(is_repeated)] |= is_repeated

    return [
        np.diff(words.offsets),
        row_sums(in_word & is_code_point_start, texts.offsets),
        np.diff(np.searchsorted(symbol_positions, texts.offsets)),
        row_sums(has_word & pd.Index(line_keys).duplicated(), lines.offsets),
        row_sums(in_repeated_trigram, words.offsets),
    ]


def likelihood_ratio_quality(
    spark: SparkSession, data_dir: str, max_trusted: int = 100_000
) -> DataFrame:
    """Evaluate all documents against a sample of up to ``max_trusted`` labelled as high quality."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    trusted_df = sample_labelled_documents(
        documents, labels.where("label = 1"), max_trusted
    )
    return evaluate_quality(documents, fit_log_ratios(trusted_df, documents))
