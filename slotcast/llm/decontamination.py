"""Detect benchmark contamination in documents, allowing for word substitutions, insertions and deletions.

Texts are compared as word sequences, ignoring case and punctuation. In scripts written without spaces, each character
counts as a word. An item-sized sliding window starts at every word of every document. Windows are CGK-embedded and
looked up by bit-sampling LSH keys, and each candidate is verified by exact edit distance against the full item.

A prefilter skips windows that share too few bigrams with the items to be within the edit distance threshold. It
introduces no false negatives, since one edit affects at most two bigrams.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64

from slotcast.llm import cgk
from slotcast.llm.arrays import (
    GOLDEN_GAMMA,
    list_sums,
    odd_constants,
    sizes_to_offsets,
    ranges,
)
from slotcast.llm.documents import (
    KEY_SCHEMA,
    document_key,
    select_keyed_texts,
    with_findings,
)
from slotcast.llm.tasks import CHUNK_BYTES, Columns, map_chunks, broadcast_object
from slotcast.llm.words import TokenizedTexts, is_ascii_alphanumeric
from slotcast.operators.joins import broadcast_if_small
from slotcast.session import materialize

logger = logging.getLogger(__name__)

BLOCK_BYTES = 2 << 20

# Window sizes in words, spaced about 20% apart. Longer items are indexed as multiple segments.
_SEGMENT_SIZES = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 14, 17, 20, 24, 29, 35, 42, 50, 60)
_EMBEDDING_BATCH_WORDS = 1 << 20
_ITEM_PADDING, _WINDOW_PADDING = 0, 1
_LEAK_SCHEMA = f"{KEY_SCHEMA}, edits int, item_id long, start int, end int"

_UNSPACED_SCRIPTS = (
    "Han",
    "Hiragana",
    "Katakana",
    "Bopomofo",
    "Yi",
    "Thai",
    "Lao",
    "Khmer",
    "Myanmar",
    "Tibetan",
    "Tai_Le",
    "New_Tai_Lue",
    "Tai_Tham",
    "Tai_Viet",
    "Javanese",
    "Balinese",
)
_UNSPACED_CHARACTER = (
    "[" + "".join(rf"\p{{{script}}}" for script in _UNSPACED_SCRIPTS) + r"ー]\p{M}*"
)
_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\P{P}]|[^\x00-\x7f\P{Z}]|\x{200b}"


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy matching thresholds. An n-word item matches a passage within ``n * edit_percent // 100`` word edits.

    ``recall`` is the target recall at that edit distance; closer matches have higher recall. Items with both fewer
    than ``min_words`` words and fewer than ``min_chars`` word characters are skipped, because they occur in ordinary
    text by chance. The search logs a warning about them, and ``skipped_items`` lists them.
    """

    edit_percent: int = 20
    recall: float = 0.99
    min_words: int = 5
    min_chars: int = 20

    def __post_init__(self):
        if not (
            0 <= self.edit_percent <= 30
            and 0 < self.recall < 1
            and self.min_words > 0
            and self.min_chars > 0
        ):
            raise ValueError(f"Not a usable tolerance: {self}")

    def edits(self, num_words: int) -> int:
        return num_words * self.edit_percent // 100


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the best match for each benchmark item found in each document.

    The output columns are ``key``, ``edits``, ``item_id``, and the word offsets ``start`` and ``end`` (exclusive).

    ``items`` must have an integer ``item_id`` and a ``text``. Items are deduplicated by text, keeping the smallest id,
    then indexed and broadcast in blocks of about ``block_bytes``. The documents are scanned once per block.
    """
    unique_items = (
        items.where(col("text").isNotNull())
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
    )
    unique_items = materialize(unique_items, "items")
    num_blocks = math.ceil(
        (unique_items.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )
    leak_dfs = []
    for block in range(num_blocks):
        index = _BenchmarkIndex(
            unique_items.where(pmod(xxhash64("text"), num_blocks) == block).toArrow(),
            tolerance,
        )
        if index.skipped:
            logger.warning(
                "%d items are too short to be searched for; skipped_items lists them",
                index.skipped,
            )
        search_fn = partial(_search_chunk, broadcast_object(docs.sparkSession, index))
        leak_dfs.append(
            map_chunks(
                select_keyed_texts(docs), search_fn, _LEAK_SCHEMA, 2 * CHUNK_BYTES
            )
        )
    return reduce(DataFrame.union, leak_dfs)


def flag_contaminated(
    docs: DataFrame, items: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of ``find_leaks`` matches, sorted by edit distance."""
    leaks = find_leaks(docs, items, tolerance)
    return with_findings(
        docs,
        leaks,
        lambda doc_leaks: {"contaminated": F.size(doc_leaks) > 0, "leaks": doc_leaks},
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop documents that contain a benchmark item. A document is kept if it has no words or ``items`` is empty."""
    contaminated_keys = materialize(
        find_leaks(docs, items, tolerance).select("key").distinct(), "leaked"
    )
    return docs.join(
        broadcast_if_small(contaminated_keys),
        document_key(docs) == contaminated_keys["key"],
        "anti",
    )


def skipped_items(
    items: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return the ``item_id`` and ``text`` of items whose text is missing or too short to search for."""

    def filter_short_items(chunk: pa.RecordBatch) -> Columns:
        return chunk.filter(
            _is_too_short(_tokenize_normalized(chunk["text"]), tolerance)
        ).to_pydict()

    return map_chunks(
        items.select("item_id", "text"), filter_short_items, "item_id long, text string"
    )


def _is_too_short(words: TokenizedTexts, tolerance: MatchTolerance) -> np.ndarray:
    char_offsets = sizes_to_offsets(words.data & 0xC0 != 0x80)
    char_counts = list_sums(
        char_offsets[words.ends] - char_offsets[words.starts], words.first
    )
    return (words.counts < tolerance.min_words) & (char_counts < tolerance.min_chars)


def _tokenize_normalized(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    # ß uppercases to SS, so both spellings must normalize to the same token.
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    spaced = pc.replace_substring_regex(casefolded, _NON_ASCII_SEPARATOR, " ")
    spaced = pc.replace_substring_regex(spaced, _UNSPACED_CHARACTER, r" \0 ")
    return TokenizedTexts(
        spaced, lambda data: is_ascii_alphanumeric(data) | (data >= 0x80)
    )


class _LshTables:
    """LSH tables for item segments of a single size."""

    def __init__(
        self, size: int, segments: list[tuple[int, int, int, np.ndarray]], recall: float
    ):
        items, offsets, edits, sequences = zip(*segments)
        self.size = size
        self.items = np.array(items)
        self.offsets = np.array(offsets)
        self.least_pairs = size - 1 - 2 * max(edits)
        self.walks = cgk.estimate_walks_for_recall(size, max(edits), recall)
        self.at_once = max(1, _EMBEDDING_BATCH_WORDS // (2 * size * self.walks))
        batches = np.split(
            np.stack(sequences), range(self.at_once, len(segments), self.at_once)
        )
        keys = np.hstack(
            [
                cgk.compute_lsh_keys(batch, self.walks, _ITEM_PADDING)
                for batch in batches
            ]
        ).ravel()
        order = np.argsort(keys)
        unique_keys, self.first, self.count = np.unique(
            keys[order], return_index=True, return_counts=True
        )
        self.keys = pd.Index(unique_keys)
        self.parts = (order % len(segments)).astype(np.int32)

    def look_up(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of (window, segment) pairs that share an LSH key. Duplicate windows are embedded once."""
        _, unique, inverse = np.unique(
            windows @ odd_constants(self.size), return_index=True, return_inverse=True
        )
        buckets = self.keys.get_indexer(
            cgk.compute_lsh_keys(windows[unique], self.walks, _WINDOW_PADDING).ravel()
        )
        hits = np.flatnonzero(buckets >= 0)
        starts = self.first[buckets[hits]]
        counts = self.count[buckets[hits]]
        pairs = np.unique(
            np.repeat(hits % len(unique), counts) * len(self.items)
            + self.parts[ranges(starts, counts)]
        )
        match_counts = np.bincount(pairs // len(self.items), minlength=len(unique))
        segment_idx = pairs[
            ranges(sizes_to_offsets(match_counts)[inverse], match_counts[inverse])
        ] % len(self.items)
        return np.repeat(np.arange(len(windows)), match_counts[inverse]), segment_idx


class _BenchmarkIndex:
    """Bigram prefilter and LSH tables for one block of benchmark items."""

    def __init__(self, items: pa.Table, tolerance: MatchTolerance):
        self.tolerance = tolerance
        self.ids = items["item_id"].to_pylist()
        self.words = []
        too_short = []
        if len(items):
            words = _tokenize_normalized(items["text"])
            too_short = _is_too_short(words, tolerance).tolist()
            self.words = [
                words.hashes[start:end] for start, end in pairwise(words.first)
            ]
        self.skipped = sum(too_short)

        # Bit i of a slot is set if a segment of size _SEGMENT_SIZES[i] contains a bigram that hashes to that slot.
        self.slot_bits = (16 * sum(map(len, self.words)) + 1).bit_length()
        self.pairs = np.zeros(1 << self.slot_bits, np.uint32)
        segments_by_size = defaultdict(list)
        for item_idx, hashes in enumerate(self.words):
            if not too_short[item_idx]:
                min_segments = math.ceil(len(hashes) / _SEGMENT_SIZES[-1])
                size = max(
                    size
                    for size in _SEGMENT_SIZES
                    if size * min_segments <= len(hashes)
                )
                # By the pigeonhole principle, one of the non-overlapping segments has at most this many edits.
                max_edits = tolerance.edits(len(hashes)) // (len(hashes) // size)
                for offset in {*range(0, len(hashes) - size, size), len(hashes) - size}:
                    segments_by_size[size].append(
                        (item_idx, offset, max_edits, hashes[offset : offset + size])
                    )
                self.pairs[self._slots(hashes)] |= 1 << _SEGMENT_SIZES.index(size)
        self.tables = [
            _LshTables(size, segments, tolerance.recall)
            for size, segments in segments_by_size.items()
        ]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (
            (hashes[:-1] * GOLDEN_GAMMA + hashes[1:]) >> (64 - self.slot_bits)
        ).view(np.int64)

    def candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(text index, item index, start word, end word)`` for each candidate span found by LSH lookup."""
        bigram_masks = np.append(
            self.pairs[self._slots(words.hashes)],
            np.zeros(_SEGMENT_SIZES[-1], np.uint32),
        )
        num_words = len(words.hashes)
        for lsh in self.tables:
            size = lsh.size
            cum_hits = sizes_to_offsets(
                bigram_masks & (1 << _SEGMENT_SIZES.index(size)) != 0
            )
            starts = np.flatnonzero(
                cum_hits[size - 1 : size - 1 + num_words] - cum_hits[:num_words]
                >= lsh.least_pairs
            )
            ends = np.minimum(starts + size, words.first[words.text_of(starts) + 1])
            passes_prefilter = cum_hits[ends - 1] - cum_hits[starts] >= lsh.least_pairs
            starts = starts[passes_prefilter]
            ends = ends[passes_prefilter]
            for batch_start in range(0, len(starts), lsh.at_once):
                indices = starts[
                    batch_start : batch_start + lsh.at_once, None
                ] + np.arange(size)
                valid = indices < ends[batch_start : batch_start + lsh.at_once, None]
                window, segment = lsh.look_up(
                    np.where(
                        valid, words.hashes.take(indices, mode="clip"), _WINDOW_PADDING
                    )
                )
                start = indices[window, 0]
                matches = np.column_stack(
                    [
                        words.text_of(start),
                        lsh.items[segment],
                        start - lsh.offsets[segment],
                    ]
                )
                for text_idx, item_idx, item_start in matches.tolist():
                    margin = size + self.tolerance.edits(len(self.words[item_idx]))
                    yield text_idx, item_idx, item_start - margin, item_start + len(
                        self.words[item_idx]
                    ) + margin


def _search_chunk(shared: Broadcast, chunk: pa.RecordBatch) -> Columns:
    index = shared.value
    words = _tokenize_normalized(chunk["text"])
    merged_spans: list[list[int]] = []
    for text_idx, item_idx, start, end in sorted(index.candidates(words)):
        if (
            merged_spans
            and merged_spans[-1][:2] == [text_idx, item_idx]
            and start <= merged_spans[-1][3]
        ):
            merged_spans[-1][3] = end
        else:
            merged_spans.append([text_idx, item_idx, start, end])

    best_matches: dict[tuple[int, int], tuple[int, int, int]] = {}
    for text_idx, item_idx, start, end in merged_spans:
        text_start = int(words.first[text_idx])
        start, end, pattern = (
            max(start, text_start),
            min(end, words.first[text_idx + 1]),
            index.words[item_idx].tolist(),
        )
        edits, *span = cgk.find_closest_match(pattern, words.hashes[start:end].tolist())
        if edits <= index.tolerance.edits(len(pattern)):
            match = (edits, *(start - text_start + offset for offset in span))
            best_matches[text_idx, item_idx] = min(
                match, best_matches.get((text_idx, item_idx), match)
            )

    edits, start, end = np.array(list(best_matches.values()), np.int64).reshape(-1, 3).T
    text_indices = np.array([text_idx for text_idx, _ in best_matches], np.int64)
    item_ids = [index.ids[item_idx] for _, item_idx in best_matches]
    return {
        "key": chunk["key"].take(text_indices),
        "edits": edits,
        "item_id": item_ids,
        "start": start,
        "end": end,
    }
