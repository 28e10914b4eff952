"""Match tokens to their preceding contexts and score how well a context predicts the next word."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from tallyhouse.llm.vocabulary import Vocabulary

ROOT = 0
# Candidate interpolation weights for a state's frequencies. The root distribution gets 1 - weight.
WEIGHTS = (0.0, 0.1, 0.25, 0.5, 0.75, 0.95)


class Contexts(NamedTuple):
    """The trunk's contexts with their suffixes and lengths, indexed by id (0 is the empty context).

    A context's key is the ``pair`` of its suffix and its first word. The trunk holds only word ids
    below ``common``. Words with ids of ``rare`` or above are too infrequent to appear in any state.
    """

    keys: pd.Index
    parents: np.ndarray
    depths: np.ndarray
    max_depth: int
    vocabulary: Vocabulary
    common: int
    rare: int

    def pair(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Pack each context id and word id into a composite key."""
        return contexts << self.vocabulary.bits | words

    def split(self, pair_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unpack composite keys into context ids and word ids."""
        return (
            pair_keys >> self.vocabulary.bits,
            pair_keys & (1 << self.vocabulary.bits) - 1,
        )

    def histories(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a matrix whose row ``i`` holds the tokens lagged by ``i + 1`` positions.

        Rare words share one id, and texts are left-padded with the end-of-text token. A final
        sentinel row of rare words terminates every history.
        """
        histories = np.full((self.max_depth + 1, len(tokens)), self.rare, tokens.dtype)
        previous_row = np.minimum(tokens, self.rare)
        end_token = previous_row[-1]
        for row in histories[:-1]:
            row[1:] = previous_row[:-1]
            row[offsets[:-1]] = end_token
            previous_row = row
        return histories

    def stems(self, histories: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each history's longest matching trunk context and the word preceding it."""
        stems = np.full(histories.shape[1], ROOT)
        preceding_words = histories[0].copy()
        positions = np.flatnonzero(preceding_words < self.common)
        keys = self.pair(np.int64(ROOT), preceding_words[positions])
        for row in histories[1:]:
            context_ids = self.keys.get_indexer(keys)
            active = np.flatnonzero(context_ids >= 0)
            positions = positions[active]
            context_ids = context_ids[active]
            words = row[positions]
            stems[positions], preceding_words[positions] = context_ids, words
            active = np.flatnonzero(words < self.common)
            positions = positions[active]
            keys = self.pair(context_ids[active], words[active])
        return stems, preceding_words

    def left_out(self, pair_counts: np.ndarray, unigram_counts: np.ndarray) -> Callable:
        """Return a function that computes leave-one-out log-likelihoods of (context, word) pairs.

        It yields one array per interpolation weight, for contexts that are followed by the word
        ``observed_counts`` times out of ``totals``.
        """
        base_probs = unigram_counts / (self.vocabulary.total + self.vocabulary.size)

        def log_likelihoods(
            observed_counts: np.ndarray, totals: np.ndarray, weights: Iterable
        ) -> Iterator:
            delta = (observed_counts - 1) / np.maximum(totals - 1, 1) - base_probs
            return (
                pair_counts * np.log(base_probs + weight * delta) for weight in weights
            )

        return log_likelihoods
