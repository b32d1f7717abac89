"""Shingling, MinHash LSH half-keys, and exact Jaccard similarity verification."""

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slotcast.llm.arrays import (
    from_lists,
    hash_pairs,
    list_sums,
    mix64,
    odd_constants,
    sizes_to_offsets,
    ranges,
    to_lists,
)
from slotcast.llm.tasks import Columns
from slotcast.llm.words import TokenizedTexts


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Documents match if their shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is ``shingle_words`` consecutive ASCII-lowercased words, stored as a 64-bit hash. A shorter text yields
    one shingle, and a text with no words yields none.

    A half-key is a hash of ``half_size`` minhashes, and each pair of half-keys forms the key of one LSH table, so m
    half-keys produce m(m-1)/2 tables. At 85%, 48 minhashes give 120 tables, where independent bands would need 720.
    The number of half-keys is chosen so that the false negative rate at the threshold is at most ``miss``.
    (Andoni and Indyk, 2006; Christiani, "Fast Locality-Sensitive Hashing Frameworks", 2019.)
    """

    percent: int = 80
    shingle_words: int = 5
    half_size: int = 3
    miss: float = 1e-5

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and 0 < self.miss < 1
            and self.shingle_words > 0
            and self.half_size > 0
        ):
            raise ValueError(f"Not a usable similarity: {self}")

    @property
    def half_keys(self) -> int:
        p_match = (self.percent / 100) ** self.half_size
        return next(
            m
            for m in count(2)
            if (1 - p_match) ** m + m * p_match * (1 - p_match) ** (m - 1) <= self.miss
        )

    def reached(self, intersection_size, size, other_size):
        """Return whether the Jaccard similarity meets the threshold. Accepts arrays or Spark columns."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )

    def shingles(self, chunk: pa.RecordBatch) -> Columns:
        values, offsets = self._sets(chunk["text"])
        return {"shingles": to_lists(values.view(np.int64), offsets)}

    def sketch(self, chunk: pa.RecordBatch) -> Columns:
        """Compute the size, 128-bit fingerprint and half-keys of each shingle set."""
        values, offsets = self._sets(chunk["text"])
        sizes = np.diff(offsets)
        values32 = values.astype(np.uint32)
        starts = offsets[:-1][sizes > 0]
        num_half_keys = self.half_keys
        permutations = odd_constants(num_half_keys * self.half_size).astype(np.uint32)
        minhashes = np.zeros((len(sizes), len(permutations)), np.uint64)
        minhashes[sizes > 0] = np.stack(
            [np.minimum.reduceat(values32 * perm, starts) for perm in permutations],
            axis=1,
        )
        half_keys = odd_constants(num_half_keys, stream=1)
        for minhash_group in np.split(minhashes, self.half_size, axis=1):
            half_keys = hash_pairs(half_keys, minhash_group)
        return {
            "n_shingles": sizes,
            "print_a": list_sums(values, offsets),
            "print_b": list_sums(mix64(values), offsets),
            "halves": to_lists(
                half_keys.ravel().view(np.int64),
                np.arange(len(sizes) + 1) * num_half_keys,
            ),
        }

    def link_blocks(self, probes: pa.Table, targets: pa.Table) -> Columns:
        """Return edges that connect the labels of similar probes and targets sharing an LSH bucket.

        The edges form a spanning forest rather than listing every matching pair.
        """
        values, offsets = from_lists(targets["shingles"])
        probe_values, probe_offsets = from_lists(probes["shingles"])
        unique_shingles, codes = np.unique(
            np.concatenate([values, probe_values]), return_inverse=True
        )
        sizes = np.diff(offsets)
        in_probe = np.zeros(len(unique_shingles), bool)
        target_half_keys = (
            from_lists(targets["halves"])[0].reshape(len(targets), -1).T.copy()
        )
        probe_half_keys = from_lists(probes["halves"])[0].reshape(len(probes), -1, 1)
        labels = np.concatenate(
            [targets["label"].to_numpy(), probes["label"].to_numpy()]
        )
        target_labels, probe_labels = np.split(labels, [len(targets)])

        edges = {"a": [], "b": []}
        for probe_idx, (start, end) in enumerate(pairwise(probe_offsets + len(values))):
            label = int(probe_labels[probe_idx])
            size = end - start
            shares_bucket = (target_half_keys == probe_half_keys[probe_idx]).sum(
                axis=0
            ) >= 2
            passes_size_filter = self.reached(np.minimum(sizes, size), sizes, size)
            candidates = np.flatnonzero(
                shares_bucket & passes_size_filter & (target_labels != label)
            )
            in_probe[codes[start:end]] = True
            overlap = list_sums(
                in_probe[codes[ranges(offsets[candidates], sizes[candidates])]],
                sizes_to_offsets(sizes[candidates]),
            )
            in_probe[codes[start:end]] = False
            matched_labels = np.unique(
                target_labels[
                    candidates[self.reached(overlap, sizes[candidates], size)]
                ]
            )
            labels[np.isin(labels, matched_labels)] = label
            edges["a"] += [label] * len(matched_labels)
            edges["b"] += matched_labels.tolist()
        return edges

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's deduplicated shingle hashes as a flat array with offsets."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        sizes = np.maximum(
            words.counts - self.shingle_words + 1, np.minimum(words.counts, 1)
        )
        offsets = sizes_to_offsets(sizes)
        widths = np.minimum(words.counts, self.shingle_words)
        values = np.empty(offsets[-1], np.uint64)
        for width in np.unique(widths[widths > 0]).tolist():
            ngram_hashes = words.run_hashes(width)
            for i in np.flatnonzero(widths == width).tolist():
                values[offsets[i] : offsets[i + 1]] = np.sort(
                    ngram_hashes[words.first[i] :][: sizes[i]]
                )
        is_first_occurrence = values != np.roll(values, 1)
        is_first_occurrence[offsets[:-1][sizes > 0]] = True
        return values[is_first_occurrence], sizes_to_offsets(
            list_sums(is_first_occurrence, offsets)
        )
