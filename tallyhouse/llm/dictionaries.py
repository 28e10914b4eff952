"""Train a pair of Zstandard dictionaries, one for toxic and one for ordinary text.

Zstandard's built-in trainer selects frequent segments, which are the same in both classes. These
dictionaries use discriminative segments instead: the toxic one holds segments characteristic of
toxic documents, and the ordinary one holds ordinary windows that resemble them (hard negatives).
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.sequences import top_per_group

DICTIONARY_BYTES = 32 << 10
# Shorter matches occur by chance. Window prefixes, starting at this length, are also segments.
_MIN_MATCH = 6
_OPENINGS = range(_MIN_MATCH, _MIN_MATCH + 3)
# Minimum log-likelihood ratio, in nats, for a segment to count as toxic. It compares the hypothesis
# that the segment is concentrated in toxic text (by _TYPICAL_SHARE) with class independence.
_MIN_EVIDENCE = 7.0
_TYPICAL_SHARE = 0.85
# Zstandard leaves a short input uncompressed unless compression saves several bytes. This suffix
# forces compression, so every match is reflected in the output length.
_TAIL = bytes(32)
_SEPARATOR = b"\x01"
_PADDING = _SEPARATOR * 16


class DictionaryPair(NamedTuple):
    """The raw content of both dictionaries."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(cls, counts: pd.DataFrame) -> Self:
        """Train on ``toxic`` and ``ordinary`` document frequencies, indexed by window."""
        pos_weight, neg_weight = _evidence_weights(
            counts.toxic.sum(), counts.ordinary.sum()
        )
        scores = counts.toxic * pos_weight + counts.ordinary * neg_weight

        prefixes = (
            pd.Index([text[:size] for text in counts.index]) for size in _OPENINGS
        )
        # Sum integer counts before weighting, so rounding errors cannot break ties between segments.
        sums = (counts.groupby(prefix, sort=False).sum() for prefix in prefixes)
        prefix_scores = (
            total.toxic * pos_weight + total.ordinary * neg_weight for total in sums
        )
        segment_scores = pd.concat([scores, *prefix_scores])
        toxic = _build_dictionary(segment_scores[segment_scores >= _MIN_EVIDENCE])

        negatives = counts.ordinary[(scores < 0) & (counts.ordinary > 1)]
        return cls(
            toxic,
            _build_dictionary(
                negatives[_compression_savings(toxic, negatives.index) > 0]
            ),
        )

    def savings(self, windows: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the toxic dictionary's bytes saved per window and margin over the ordinary one."""
        windows = np.asarray(windows, object)
        saved = _compression_savings(self.toxic, windows)
        margin = np.zeros_like(saved)
        matched = np.flatnonzero(saved > 0)
        margin[matched] = saved[matched] - _compression_savings(
            self.ordinary, windows[matched]
        )
        # Subtract the baseline, since a repetitive window compresses with any dictionary.
        saved[matched] -= _compression_savings(_PADDING, windows[matched])
        return saved, margin


def train_pairs(
    counts: DataFrame, columns: Sequence[tuple[str, str]]
) -> list[DictionaryPair]:
    """Run the distributed equivalent of ``DictionaryPair.train``, given one row per ``window``.

    Each entry in ``columns`` names the toxic and ordinary count columns for one pair. Windows are
    scored on the executors, and only as many segments as could fit in a dictionary are collected.
    """
    count_cols = dict.fromkeys(name for col_pair in columns for name in col_pair)
    sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in count_cols]
    totals = counts.agg(*sum_exprs).first()
    scores = []
    negative_counts = []
    for toxic, ordinary in columns:
        pos_weight, neg_weight = _evidence_weights(totals[toxic], totals[ordinary])
        scores.append(F.col(toxic) * pos_weight + F.col(ordinary) * neg_weight)
        negative_counts.append(
            F.when((scores[-1] < 0) & (F.col(ordinary) > 1), F.col(ordinary))
        )

    segments = F.array(
        "window", *(F.substring("window", 1, size) for size in _OPENINGS)
    )
    toxic_segments = (
        counts.select("*", F.posexplode(segments).alias("cut", "segment"))
        .groupBy("cut", "segment")
        .agg(*sum_exprs)
        .select("segment", F.posexplode(F.array(*scores)).alias("pair", "rank"))
        .where(F.col("rank") >= _MIN_EVIDENCE)
        .groupBy("pair", "segment")
        .agg(F.min("rank").alias("rank"))
    )
    toxic_dicts = _build_dictionaries(toxic_segments, len(columns))

    def filter_hard_negatives(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair, content in enumerate(toxic_dicts):
                rows = batch.filter(batch["pair"].to_numpy() == pair)
                yield rows.filter(
                    _compression_savings(content, rows["segment"].to_pylist()) > 0
                )

    ranks = F.posexplode(F.array(*negative_counts)).alias("pair", "rank")
    candidates = counts.select(F.col("window").alias("segment"), ranks).dropna()
    hard_negatives = candidates.mapInArrow(filter_hard_negatives, candidates.schema)
    return list(
        map(
            DictionaryPair,
            toxic_dicts,
            _build_dictionaries(hard_negatives, len(columns)),
        )
    )


def _evidence_weights(toxic_total: int, ordinary_total: int) -> tuple[float, float]:
    """Return the log-likelihood ratios that a toxic and an ordinary document add to a segment."""
    toxic_prior = (toxic_total + 1) / (toxic_total + ordinary_total + 2)
    expected_share = toxic_prior + _TYPICAL_SHARE * (1 - toxic_prior)
    return math.log(expected_share / toxic_prior), math.log(1 - _TYPICAL_SHARE)


def _build_dictionaries(ranked: DataFrame, num_pairs: int) -> list[bytes]:
    """Run ``_build_dictionary`` per pair. A segment and its separator take at least two bytes."""
    order = [F.desc("rank"), F.desc("segment")]
    top_segments = top_per_group(
        ranked, DICTIONARY_BYTES // 2 + 1, keys=["pair"], order=order
    )
    table = top_segments.toArrow().to_pandas().set_index("segment")
    return [
        _build_dictionary(table[table["pair"] == pair]["rank"])
        for pair in range(num_pairs)
    ]


def _build_dictionary(scores: pd.Series) -> bytes:
    """Concatenate the top-scoring segments that fit, best last, where matches are cheapest."""
    sorted_segments = dict.fromkeys(
        scores.sort_index().sort_values(kind="stable").index
    )
    return _PADDING + _SEPARATOR.join(sorted_segments)[-DICTIONARY_BYTES:] + _PADDING


def _compression_savings(content: bytes, windows: Iterable[bytes]) -> np.ndarray:
    """Return the bytes saved per window, relative to a frame that stores it as literals."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=17,
        hash_log=16,
        chain_log=16,
        search_log=6,
        min_match=_MIN_MATCH,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    overhead = len(compress(b" " + _TAIL)) - 1
    return overhead + np.array(
        [len(text) - len(compress(text + _TAIL)) for text in windows], np.int64
    )
