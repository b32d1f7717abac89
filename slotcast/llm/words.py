"""Vectorized tokenization of text batches, representing words as offsets into one byte buffer and as 64-bit hashes."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slotcast.llm.arrays import (
    GOLDEN_GAMMA,
    to_contiguous,
    hash_pairs,
    list_sums,
    mix64,
    sizes_to_offsets,
    ranges,
    reduce_sliding_windows,
    to_binary,
)

# Pad each text with eight spaces so words never span texts and an 8-byte read at any offset in a word stays in bounds.
_PADDING = b" " * 8
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def not_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, tab, LF, VT, FF or CR)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def is_ascii_alphanumeric(data: np.ndarray) -> np.ndarray:
    lowercased = data | 0x20
    return (lowercased >= ord("a")) & (lowercased <= ord("z")) | (data >= ord("0")) & (
        data <= ord("9")
    )


class TokenizedTexts:
    """Texts split into words: maximal runs of bytes matching ``is_word_byte``, indexed across the whole batch.

    Text ``i`` has word indices ``first[i]:first[i + 1]``, and word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_blank,
    ):
        padded = pc.binary_join_element_wise(
            to_contiguous(texts).cast(pa.binary()).fill_null(b""), b"", _PADDING
        )
        offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
        self.data = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
        self.text_starts = offsets[:-1]
        self.text_ends = offsets[1:] - len(_PADDING)
        word_boundaries = np.flatnonzero(
            np.diff(is_word_byte(self.data), prepend=False)
        )
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed over all of its bytes."""
        u64_view = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix64(
            (u64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            + sizes.view(np.uint64) * GOLDEN_GAMMA
        )

        long_words = np.flatnonzero(sizes > 8)
        block_counts = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, block_counts)
        offsets = 8 * ranges(1, block_counts)
        blocks = (
            u64_view[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - offsets, 8)]
        )
        hashes[long_words] += list_sums(
            hash_pairs(offsets.view(np.uint64), mix64(blocks)),
            sizes_to_offsets(block_counts),
        )
        return hashes

    def run_hashes(self, width: int) -> np.ndarray:
        """Hash the n-gram of ``width`` words starting at each word. Only those at ``windows(width)`` lie in one text."""
        return reduce_sliding_windows(self.hashes, width, hash_pairs)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of ``width`` words within a single text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), ranges(
            self.first[:-1], counts
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, word_indices, "right") - 1

    def excerpts(self, start_words: np.ndarray, end_words: np.ndarray) -> pa.Array:
        """Return the text of each word span, from ``start_words`` (inclusive) to ``end_words`` (exclusive)."""
        starts = self.starts[start_words]
        sizes = self.ends[end_words - 1] - starts
        data = b"".join(
            self.data[start : start + size].data
            for start, size in zip(starts.tolist(), sizes.tolist())
        )
        return to_binary(data, sizes_to_offsets(sizes)).view(pa.string())
