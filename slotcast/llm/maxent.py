"""A hashed maximum-entropy language model with a class-factored softmax.

Words are binned by frequency into 16 classes of 16 subclasses, and

    P(word | history) = P(class | history) * P(subclass | class, history) * P(word | subclass).

The first two factors are softmaxes over hashed context features: the previous word, the previous bigram, and two
skip-gram features for the words two and three positions back. The last factor is the word's add-one smoothed relative
frequency within its subclass. With all weights zero this reduces to the add-one unigram model, so the weights capture
only the effect of context.
(Goodman, "Classes for Fast Maximum Entropy Training", 2001; Mikolov et al., "Strategies for Training Large Scale
Neural Network Language Models", 2011.)
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from slotcast.llm.arrays import hash_pairs, odd_constants, ranges
from slotcast.llm.words import TokenizedTexts

FANOUT = 16

_END, _BEFORE_START = odd_constants(2, stream=5)
_FEATURE_SALTS = odd_constants(4, stream=6)[:, None]
_BATCH_TOKENS = 4096
# The per-feature learning rate is _STEP / (_DAMPING + feature count). Damping limits updates to rare features, and
# the decay lets frequent ones converge.
_STEP, _DAMPING = 3.0, 50.0


class Tokens:
    """Hashes of lowercased words, with an end token after each text. Text i starts at ``offsets[i]``."""

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(pc.ascii_lower(texts))
        self.hashes = np.insert(words.hashes, words.first[1:], _END)
        self.offsets = words.first + np.arange(len(words.first))

    def features(self, bits: int) -> np.ndarray:
        """Return the hashed context features of each token, with one row per feature type."""
        positions = ranges(0, np.diff(self.offsets))
        prev1, prev2, prev3 = (
            np.where(positions >= lag, np.roll(self.hashes, lag), _BEFORE_START)
            for lag in (1, 2, 3)
        )
        return (
            np.stack([prev1, hash_pairs(prev2, prev1), prev2, prev3]) * _FEATURE_SALTS
            >> 64 - bits
        ).view(np.int64)


class MaxEntModel:
    """Model weights, plus the counts and subclasses of the most frequent words. All other words share one subclass."""

    def __init__(
        self, hashes: np.ndarray, counts: np.ndarray, total_mass: int, bits: int
    ):
        order = np.lexsort((hashes, -counts))
        self.words = pd.Index(hashes[order])
        self.counts = counts[order]
        self.bits = bits
        # Out-of-vocabulary lookups return -1, which indexes the extra entry at the end.
        self.subclass = np.append(
            _frequency_bins(self.counts + 1, FANOUT**2 - 1), FANOUT**2 - 1
        ).astype(np.uint8)
        masses = np.append(self.counts + 1, total_mass - (self.counts + 1).sum())
        probs = np.maximum(
            np.bincount(self.subclass, masses, FANOUT**2) / total_mass, 1e-30
        ).reshape(FANOUT, FANOUT)
        # Row 0 holds the log priors over classes, and row 1 + c those over the subclasses of class c.
        class_probs = probs.sum(axis=1)
        self.prior = np.log(
            np.vstack([class_probs, probs / class_probs[:, None]])
        ).astype(np.float32)
        # A feature's weights for all outputs of a softmax are contiguous and fit in one cache line.
        self.weights = np.zeros((1 << bits, FANOUT), np.float32)

    def context_gain(self, tokens: Tokens, vocab_idx: np.ndarray) -> np.ndarray:
        """Return log10(model probability / unigram probability) per token. ``vocab_idx`` indexes into ``words``."""
        gain = np.zeros(len(vocab_idx))
        for batch, softmax_idx, features, targets in self._decisions(tokens, vocab_idx):
            probs = self._chances(self.weights, softmax_idx, features)
            gain[batch] += (
                np.log(probs[np.arange(len(targets)), targets])
                - self.prior[softmax_idx, targets]
            )
        return gain / np.log(10)

    def descend(
        self, weights: np.ndarray, feature_counts: np.ndarray, tokens: Tokens
    ) -> None:
        """Run mini-batch gradient descent, updating ``weights`` (a working copy) and ``feature_counts`` in place."""
        for _, softmax_idx, features, targets in self._decisions(
            tokens, self.words.get_indexer(tokens.hashes)
        ):
            error = -self._chances(weights, softmax_idx, features)
            error[np.arange(len(targets)), targets] += 1
            np.add.at(feature_counts, features.ravel(), 1)
            learning_rates = (_STEP / (_DAMPING + feature_counts[features])).astype(
                np.float32
            )
            weight_idx = features[:, :, None] * FANOUT + np.arange(FANOUT)
            np.add.at(
                weights.reshape(-1),
                weight_idx.ravel(),
                (learning_rates[:, :, None] * error).ravel(),
            )

    def _decisions(self, tokens: Tokens, vocab_idx: np.ndarray) -> Iterator[tuple]:
        """Yield ``(token slice, softmax indices, feature rows, targets)`` for both softmax levels of each batch."""
        features = tokens.features(self.bits)
        classes, subclasses = np.divmod(
            self.subclass[vocab_idx].astype(np.int64), FANOUT
        )
        for start in range(0, len(vocab_idx), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            class_ids = classes[batch]
            for softmax_idx, targets in (
                (np.zeros_like(class_ids), class_ids),
                (class_ids + 1, subclasses[batch]),
            ):
                yield batch, softmax_idx, (features[:, batch] + softmax_idx) & (
                    (1 << self.bits) - 1
                ), targets

    def _chances(
        self, weights: np.ndarray, softmax_idx: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        scores = weights.take(features, axis=0).sum(axis=0)
        np.clip(scores, -20, 20, out=scores)
        scores += self.prior.take(softmax_idx, axis=0)
        np.exp(scores, out=scores)
        return scores / np.einsum("ij->i", scores)[:, None]


def _frequency_bins(masses: np.ndarray, num_bins: int) -> np.ndarray:
    """Assign words, sorted by descending frequency, to bins that each take an equal share of the remaining mass.

    Very frequent words get their own bin.
    """
    cum_mass = np.concatenate(([0], np.cumsum(masses)))
    bin_ids = np.zeros(len(masses), np.int64)
    start = 0
    for bin_id in range(num_bins):
        end = np.searchsorted(
            cum_mass,
            cum_mass[start] + (cum_mass[-1] - cum_mass[start]) / (num_bins - bin_id),
        )
        bin_ids[start:end], start = bin_id, end
    return bin_ids
