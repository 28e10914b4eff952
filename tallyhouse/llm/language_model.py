"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The tree's states are variable-length contexts. A context is a candidate if it meets a minimum
count, and a state if its next-word distribution diverges from that of its shorter suffix. The tree
therefore grows with the corpus, so only its trunk (the most frequent contexts) is broadcast. The
trunk's next-word counts and the ``branches``, which hold all other states, stay in distributed
tables and are looked up per block of documents.

A text is tokenized into words, with A to Z lowercased, followed by one end token. Words are
identified by 64-bit fingerprints and then encoded as ``vocabulary`` IDs.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tallyhouse.llm import follower_counts
from tallyhouse.llm.arrays import combine_hashes, row_sums
from tallyhouse.llm.blocks import BLOCK, BLOCK_BYTES, Blocks
from tallyhouse.llm.branches import PASS, BranchPartitioner
from tallyhouse.llm.contexts import ROOT, WEIGHTS, Contexts
from tallyhouse.llm.corpus import (
    passthrough_columns,
    extended_schema,
    in_fold,
    read_table,
    split_batches,
    valid_text,
)
from tallyhouse.llm.follower_counts import FollowerCounts
from tallyhouse.llm.packing import CODEC, to_single_row, iter_row_tables
from tallyhouse.llm.texts import TextBatch
from tallyhouse.llm.vocabulary import (
    PACKED_TOKENS_SCHEMA,
    Vocabulary,
    count_words,
    pack_tokens,
)
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.storage.scratch import releasing_shuffles, stage, staged_briefly

# Each block stores its passthrough columns alongside its tokens, as an Arrow IPC stream.
_PACKED_SCHEMA = PACKED_TOKENS_SCHEMA.append(pa.field("kept", pa.binary()))
_CANDIDATES_SCHEMA = pa.schema(
    dict.fromkeys(["depth", "context", "suffix", "word", "count"], pa.int64())
)
_SCORES_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted tree whose states are the trunk contexts with positive weight, plus ``states``."""

    contexts: Contexts
    totals: np.ndarray
    weights: np.ndarray
    words: DataFrame
    followers: DataFrame
    branches: BranchPartitioner
    states: DataFrame

    @property
    def train_tokens(self) -> int:
        """The total number of training tokens."""
        return int(self.totals[ROOT])

    @property
    def vocabulary_size(self) -> int:
        """The number of distinct training tokens."""
        return self.contexts.vocabulary.size

    def count_states(self) -> int:
        """Count the states in the trunk and all branches."""
        num_branch_states = self.states.agg(F.sum("size")).first()[0] or 0
        return int(np.count_nonzero(self.weights)) + num_branch_states


def fit_suffix_tree(
    documents: DataFrame,
    max_depth: int = 3,
    trunk_share: float = 1e-4,
    min_count: int = 20,
    min_divergence: float = 0.01,
) -> SuffixTreeModel:
    """Fit a tree on the full ``text`` of every row, including duplicates. Null counts as empty.

    A context of up to ``max_depth`` words becomes a state if it precedes at least ``min_count``
    tokens and its next-word distribution diverges from its suffix's by at least ``min_divergence``
    nats. Divergences and smoothing weights use leave-one-out estimates, because raw frequencies
    would overfit rare contexts.

    Contexts that precede at least ``trunk_share`` of all tokens are broadcast. This only affects
    where a state is stored, not which contexts become states.
    """
    buckets = Blocks.of(documents).count
    with releasing_shuffles(documents.sparkSession), ExitStack() as fit_stack:
        with ExitStack() as count_stack:
            with _packed_blocks(documents.select(valid_text()), [], buckets) as packed:
                vocabulary, words = count_words(packed, buckets)
                blocks = vocabulary.spell(words, packed.drop("kept"))
                blocks = count_stack.enter_context(staged_briefly(blocks, CODEC))
            contexts = _build_trunk(
                blocks, vocabulary, max_depth, trunk_share, min_count
            )
            followers = stage(_count_followers(blocks, contexts), compression=CODEC)
            branches = BranchPartitioner.of(contexts, buckets, trunk_share)
            pass_dfs = (
                branches.grow(blocks, pass_id, min_count)
                for pass_id in range(branches.passes)
            )
            branch_dfs = [
                fit_stack.enter_context(staged_briefly(df, CODEC)) for df in pass_dfs
            ]

        totals = follower_counts.context_totals(contexts, followers)
        totals[ROOT] = vocabulary.total
        context_likelihoods, suffix_likelihoods = _trunk_likelihoods(
            followers, contexts, totals
        )
        best_idx = context_likelihoods.argmax(axis=1)
        states = branches.states(
            union_by_name(*branch_dfs), followers, totals, best_idx, min_divergence
        )
        states = stage(states, [PASS], CODEC)

    gain = (
        context_likelihoods.max(axis=1)
        - suffix_likelihoods[np.arange(len(best_idx)), best_idx[contexts.parents]]
    )
    is_state = (totals >= min_count) & (gain >= min_divergence * totals)
    weights = np.where(is_state, np.take(WEIGHTS, best_idx), 0)
    weights[ROOT] = 0
    return SuffixTreeModel(
        contexts, totals, weights, words, followers, branches, states
    )


def score_texts(
    model: SuffixTreeModel, documents: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each input row, regardless of doc_id. A null or empty text has only the end token.

    ``score`` is the text's log10 probability, with each token predicted from the longest suffix of
    its history that is a state. ``base_score`` uses only the root (unigram) counts, with add-one
    smoothing and one extra entry for all out-of-vocabulary words. ``n_known`` counts the tokens
    seen in training. A model fitted on no data scores every text 0.
    """
    contexts = model.contexts
    totals = model.totals
    weights = model.weights
    branches = model.branches
    root_total = model.train_tokens + model.vocabulary_size + 1
    vocabulary = contexts.vocabulary
    keep = passthrough_columns(keep, _SCORES_SCHEMA.names)
    extra_columns = passthrough_columns(keep, ["doc_id", "text"])
    input_df = documents.select(
        F.col("doc_id").cast("long"), valid_text(), *extra_columns
    )
    schema = extended_schema(input_df, keep, _SCORES_SCHEMA)
    longest_state = np.arange(len(weights))
    for _ in range(contexts.max_depth):
        is_state = weights[longest_state] > 0
        longest_state = np.where(
            is_state, longest_state, contexts.parents[longest_state]
        )

    def match_trunk_states(
        tokens: np.ndarray, context_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        positions = np.flatnonzero((longest_state != ROOT)[context_ids])
        states = longest_state[context_ids[positions]]
        return (
            positions,
            states,
            *pd.factorize(contexts.pair(states, tokens[positions])),
        )

    def get_lookup_keys(block: pa.Table) -> np.ndarray:
        tokens, offsets = vocabulary.read(block)
        context_ids, _ = contexts.stems(contexts.histories(tokens, offsets))
        return match_trunk_states(tokens, context_ids)[-1]

    def score_block(block: pa.Table, lookups: pa.Table) -> pa.Table:
        tokens, offsets = vocabulary.read(block)
        histories = contexts.histories(tokens, offsets)
        context_ids, extensions = contexts.stems(histories)
        base_probs = (vocabulary.count_of(tokens) + 1) / root_total
        smoothed_probs = base_probs.copy()

        def interpolate(
            positions: np.ndarray, weight: np.ndarray, state_probs: np.ndarray
        ) -> None:
            root_probs = base_probs[positions]
            smoothed_probs[positions] = root_probs + weight * (state_probs - root_probs)

        positions, states, key_indices, keys = match_trunk_states(tokens, context_ids)
        counts = follower_counts.answered(
            contexts, keys, lookups.filter(lookups[PASS].is_null())
        )
        interpolate(positions, weights[states], counts[key_indices] / totals[states])
        branch_lookups = lookups.filter(lookups[PASS].is_valid())
        interpolate(
            *branches.answered(
                tokens, histories, context_ids, extensions, branch_lookups
            )
        )
        terms = tokens < vocabulary.size, np.log10(base_probs), np.log10(smoothed_probs)
        passthrough = pa.ipc.open_stream(block["kept"][0].as_py()).read_all()
        columns = [
            *passthrough.columns,
            np.diff(offsets),
            *(row_sums(term, offsets) for term in terms),
        ]
        return pa.table(columns, schema=to_arrow_schema(schema))

    with releasing_shuffles(documents.sparkSession):
        with _packed_blocks(input_df, keep, vocabulary.buckets) as packed:
            blocks = stage(vocabulary.spell(model.words, packed), compression=CODEC)
        token_blocks = blocks.drop("kept")
        trunk_df = follower_counts.look_up(
            contexts, model.followers, token_blocks, get_lookup_keys
        )
        lookup_dfs = [stage(trunk_df, compression=CODEC)]
        for pass_id in range(branches.passes):
            branch_df = stage(
                branches.look_up(model.states, token_blocks, pass_id), compression=CODEC
            )
            lookup_dfs.append(branch_df.withColumn(PASS, F.lit(pass_id)))
    cogrouped = blocks.groupBy(BLOCK).cogroup(union_by_name(*lookup_dfs).groupBy(BLOCK))
    return cogrouped.applyInArrow(score_block, schema)


@contextmanager
def _packed_blocks(
    rows: DataFrame, keep: list[str], buckets: int
) -> Iterator[DataFrame]:
    """Pack rows into blocks with unique IDs, without a shuffle, and stage them until exit."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BLOCK_BYTES):
            passthrough = batch.select(keep)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, passthrough.schema) as stream:
                stream.write_batch(passthrough)
            columns = pack_tokens(TextBatch.of(batch["text"]), buckets)
            columns.append(to_single_row(np.frombuffer(sink.getvalue(), np.uint8)))
            yield pa.record_batch(columns, schema=_PACKED_SCHEMA)

    packed = rows.mapInArrow(pack_batches, from_arrow_schema(_PACKED_SCHEMA))
    with staged_briefly(
        packed.withColumn(BLOCK, F.monotonically_increasing_id()), CODEC
    ) as staged:
        yield staged


def _build_trunk(
    blocks: DataFrame,
    vocabulary: Vocabulary,
    max_depth: int,
    min_share: float,
    min_count: int,
) -> Contexts:
    """Select up to ``2 / min_share`` contexts per depth, including all with ``min_share`` support.

    Each block emits only contexts that precede at least ``min_share / 2`` of its tokens. The
    omitted counts thus total less than half the global threshold, so a frequent context still
    reaches the other half. A context is never more frequent than its words, so contexts containing
    a word below ``min_count`` are pruned.
    """
    half_support = min_share / 2 * vocabulary.total
    common_cutoff = vocabulary.reaching(max(half_support, min_count))
    rare_cutoff = vocabulary.reaching(min_count)
    root = Contexts(
        pd.Index([-1]),
        *np.zeros((2, 1), int),
        max_depth,
        vocabulary,
        common_cutoff,
        rare_cutoff,
    )

    def find_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, offsets in map(vocabulary.read, iter_row_tables(batches)):
            positions = np.arange(len(tokens))
            codes = np.full(len(tokens), ROOT)
            fingerprints = np.ones(1, np.int64)
            for depth, lagged_tokens in enumerate(
                root.histories(tokens, offsets)[:-1], start=1
            ):
                selected = np.flatnonzero(lagged_tokens[positions] < common_cutoff)
                positions = positions[selected]
                codes, unique_keys = pd.factorize(
                    root.pair(codes[selected], lagged_tokens[positions])
                )
                suffixes, words = root.split(unique_keys)
                suffixes, counts = fingerprints[suffixes], np.bincount(codes)
                fingerprints = combine_hashes(suffixes, words).view(np.int64)
                is_frequent = counts >= min_share / 2 * len(tokens)
                columns = [
                    column[is_frequent]
                    for column in (fingerprints, suffixes, words, counts)
                ]
                yield pa.record_batch(
                    [np.full_like(columns[0], depth), *columns],
                    schema=_CANDIDATES_SCHEMA,
                )
                selected = np.flatnonzero(is_frequent[codes])
                positions = positions[selected]
                codes = codes[selected]

    candidates = blocks.mapInArrow(
        find_candidates, from_arrow_schema(_CANDIDATES_SCHEMA)
    )
    candidate_counts = candidates.groupBy(*_CANDIDATES_SCHEMA.names[:-1]).agg(
        F.sum("count").alias("count")
    )
    rows = sorted(
        candidate_counts.where(F.col("count") >= half_support).drop("count").collect()
    )
    depths, fingerprints, suffixes, words = np.array([(0, 1, 1, -1), *rows]).T.copy()
    parents = pd.Index(fingerprints).get_indexer(suffixes)
    return root._replace(
        keys=pd.Index(root.pair(parents, words)), parents=parents, depths=depths
    )


def _count_followers(blocks: DataFrame, contexts: Contexts) -> DataFrame:
    def iter_pair_keys(tokens: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        context_ids, _ = contexts.stems(contexts.histories(tokens, offsets))
        while len(non_root := np.flatnonzero(context_ids != ROOT)):
            tokens = tokens[non_root]
            context_ids = context_ids[non_root]
            yield contexts.pair(context_ids, tokens)
            context_ids = contexts.parents[context_ids]

    def count_pairs(block: pa.Table) -> FollowerCounts:
        return FollowerCounts.counted(iter_pair_keys(*contexts.vocabulary.read(block)))

    return follower_counts.aggregate_pair_counts(contexts, blocks, count_pairs)


def _trunk_likelihoods(
    followers: DataFrame, contexts: Contexts, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return next-word likelihoods per context and weight, from its own and its suffix's counts."""

    def iter_likelihoods(pairs: FollowerCounts) -> Iterator[np.ndarray]:
        context_ids, words = contexts.split(pairs.keys)
        suffixes = contexts.parents[context_ids]
        suffix_counts = contexts.vocabulary.count_of(words)
        likelihood_fn = contexts.left_out(pairs.counts, suffix_counts)
        non_root = np.flatnonzero(suffixes != ROOT)
        suffix_counts[non_root] = pairs.count_of(
            contexts.pair(suffixes[non_root], words[non_root])
        )
        yield from likelihood_fn(pairs.counts, totals[context_ids], WEIGHTS)
        yield from likelihood_fn(suffix_counts, totals[suffixes], WEIGHTS)

    sums = follower_counts.context_sums(
        contexts, followers, iter_likelihoods, 2 * len(WEIGHTS)
    )
    return sums[:, : len(WEIGHTS)], sums[:, len(WEIGHTS) :]


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a suffix tree on six of seven folds and score all documents."""
    documents = read_table(spark, data_dir, "documents")
    documents = documents.select("doc_id", "text", in_fold(2, 7).alias("held_out"))
    model = fit_suffix_tree(documents.where(~F.col("held_out")))
    scores = score_texts(model, documents, keep=("doc_id", "held_out"))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
