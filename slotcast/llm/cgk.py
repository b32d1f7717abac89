"""CGK embedding of word sequences, bit-sampling LSH keys, and exact edit distance.

A random walk scans a sequence from left to right. Each step emits the current word, then advances or stays based on a
pseudorandom bit derived from the step and the word. Walks over two sequences diverge at an edit, drift randomly, and
remain aligned once they resynchronize, so a small edit distance maps to a small Hamming distance.
(Chakraborty, Goldenberg and Koucký, 2016; Zhang and Zhang, "EmbedJoin", 2017.)
"""

from collections.abc import Sequence

import numpy as np

from slotcast.llm.arrays import mix64, odd_constants

TABLES_PER_WALK = 8
SAMPLES_PER_KEY = 3
_RECALL_TRIALS = 500


def embed(sequences: np.ndarray, walks: int, padding: int) -> np.ndarray:
    """Return the CGK embeddings of each row of word hashes, with shape ``(steps, walks, rows)``.

    A walk advances every other step on average, so the number of steps is twice the sequence length. Further steps
    would mostly emit padding.
    """
    num_rows, seq_len = sequences.shape
    padded = np.pad(sequences, ((0, 0), (0, seq_len)), constant_values=padding).ravel()
    multipliers = odd_constants(walks * 2 * seq_len, stream=2).reshape(walks, -1, 1)
    embeddings = np.empty((2 * seq_len, walks, num_rows), np.uint64)
    positions = np.tile(np.arange(num_rows) * 2 * seq_len, (walks, 1))
    for step, words in enumerate(embeddings):
        padded.take(positions, out=words, mode="clip")
        positions += (words * multipliers[:, step]).view(np.int64) < 0
    return embeddings


def compute_lsh_keys(sequences: np.ndarray, walks: int, padding: int) -> np.ndarray:
    """Compute one LSH key per hash table and row by sampling a few fixed steps of a walk.

    The tables for fewer walks are a prefix of those for more walks. The index and query sides use different padding
    values so that padding never causes a key collision.
    """
    embeddings = embed(sequences, walks, padding)
    num_tables = walks * TABLES_PER_WALK
    sampled_steps = (odd_constants(num_tables * SAMPLES_PER_KEY, stream=3) >> 1) % len(
        embeddings
    )
    weights = odd_constants(num_tables * SAMPLES_PER_KEY, stream=4).reshape(
        num_tables, -1, 1
    )
    walk_idx = np.arange(num_tables)[:, None] // TABLES_PER_WALK
    return (embeddings[sampled_steps.reshape(num_tables, -1), walk_idx] * weights).sum(
        axis=1
    )


def estimate_walks_for_recall(seq_len: int, edits: int, recall: float) -> int:
    """Estimate the walks needed for a sequence and a randomly edited copy to share a key at the target ``recall``."""
    rng = np.random.default_rng([seq_len, edits])
    originals = mix64(
        rng.integers(1 << 62, size=(_RECALL_TRIALS, seq_len + 2 * edits)).view(
            np.uint64
        )
    )
    edited = np.array(
        [
            _apply_random_edits(words.tolist(), seq_len, edits, rng)
            for words in originals
        ],
        np.uint64,
    )
    walks = 1
    while True:
        collisions = compute_lsh_keys(
            originals[:, :seq_len], walks, 0
        ) == compute_lsh_keys(edited, walks, 1)
        if collisions.any(axis=0).mean() >= recall:
            return walks
        walks += 1 + walks // 3


def _apply_random_edits(
    words: list[int], seq_len: int, edits: int, rng: np.random.Generator
) -> list[int]:
    """Randomly edit the first ``seq_len`` words, keeping that length. The rest supply insertions and trailing words."""
    edited = words[:seq_len]
    extra_words = words[seq_len:]
    for num_deleted, num_inserted in rng.choice(
        [(1, 1), (1, 0), (0, 1)], edits
    ).tolist():
        position = rng.integers(len(edited))
        edited[position : position + num_deleted] = [extra_words.pop()] * num_inserted
    return (edited + extra_words)[:seq_len]


def find_closest_match(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int, int]:
    """Return ``(distance, start, end)`` for the first span of ``text`` with minimum edit distance to ``pattern``."""
    distance, end = _find_best_match_end(pattern, text)
    return distance, end - _find_best_match_end(pattern[::-1], text[:end][::-1])[1], end


def _find_best_match_end(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the best match, using Myers' bit-vector algorithm (1999).

    The bit vectors encode the positive and negative vertical deltas in one column of the edit distance matrix.
    """
    word_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        match = word_masks.get(word, 0) | vert_neg
        diag_zero = ((match & vert_pos) + vert_pos ^ vert_pos | match) & full_mask
        horiz_pos = vert_neg | full_mask ^ (diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1
        if distance < best[0]:
            best = (distance, end)
    return best
