"""Remove passages that already occur in an earlier document, using sharded Aho-Corasick automata.

1. Partition. Each sliding window of words has an anchor, the minimum hash of its shorter n-grams, and each repeated
   anchor maps to a bucket (``home``). Identical windows share a bucket, as do most adjacent ones. Documents are split
   into stretches: spans of consecutive windows in one bucket. Windows with a unique anchor can't match and are skipped.
2. Verify. Within each shard of buckets, windows shared by different documents are found, and those that always occur
   together are merged into passages. Every occurrence of such a window then lies in an occurrence of its whole passage.
3. Locate. Each shard's passages are compiled into an automaton, which scans all text assigned to that shard.

Words and windows are compared by 64-bit hashes, and only within a shard.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    lag,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from slotcast.llm.arrays import (
    list_sums,
    sizes_to_offsets,
    reduce_sliding_windows,
    to_binary,
)
from slotcast.llm.documents import KEY_SCHEMA, select_keyed_texts, with_findings
from slotcast.llm.hot_keys import salted_join
from slotcast.llm.tasks import (
    Columns,
    map_chunks,
    map_cogroups,
    map_groups,
    map_batches_to_struct,
)
from slotcast.llm.words import TokenizedTexts
from slotcast.operators.joins import broadcast_if_small
from slotcast.session import materialize

# A bucket id is derived from a range of this many consecutive windows in one text, which bounds its anchor count.
_WINDOWS_PER_BUCKET = 256


@dataclass(frozen=True)
class TaskSizeLimits:
    """Limits on bytes of text per unit of work. They bound task memory and do not affect the result."""

    home: int = 1 << 20
    automaton: int = 2 << 20
    stream: int = 8 << 20


def remove_repeats(
    docs: DataFrame, window: int = 50, limits: TaskSizeLimits = TaskSizeLimits()
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs in a document with a smaller id.

    Adds ``n_words`` and ``n_removed``, counted on the input. Words are removed with their trailing whitespace; all
    other text is unchanged, and null text stays null. Repeats within one id are kept. Rows with a null id are never
    modified and never cause removals from other rows.
    """
    occurrences = locate_repeats(docs, window, limits)
    spans = occurrences.where(col("key.doc_id") > col("first_doc")).select(
        "key", "start", "end"
    )

    def build_output_columns(doc_spans: Column) -> dict[str, Column]:
        result = map_batches_to_struct(
            _remove_spans,
            "text string, n_words long, n_removed long",
            text=docs["text"],
            spans=doc_spans,
        )
        return {name: result[name] for name in ("text", "n_words", "n_removed")}

    return with_findings(docs, spans, build_output_columns)


def locate_repeats(
    docs: DataFrame, window: int = 50, limits: TaskSizeLimits = TaskSizeLimits()
) -> DataFrame:
    """Return ``key``, ``start``, ``end`` and ``first_doc`` for each occurrence of a passage shared across documents.

    Positions are zero-based word offsets, and ``end`` is exclusive. Occurrences can overlap, and adjacent ones with
    the same ``first_doc`` may be merged.
    """
    stretches = _assign_spans_to_buckets(
        select_keyed_texts(docs).withColumn("offset", lit(0)), window, limits
    )
    distinct_bytes = _sum_distinct_bytes(stretches).agg(F.sum("bytes")).first()[0] or 1
    stretches = stretches.withColumn(
        "shard", pmod("home", lit(math.ceil(distinct_bytes / limits.automaton)))
    )

    id_bounds = F.min("key.doc_id").alias("first_doc"), F.max("key.doc_id").alias(
        "last_doc"
    )
    deduped = (
        stretches.groupBy("shard", "text")
        .agg(*id_bounds)
        .where(col("first_doc").isNotNull())
    )
    passages = map_groups(
        deduped,
        ["shard"],
        partial(_verify_repeated_passages, window),
        "shard long, text string, first_doc long",
    )

    # A widely quoted passage skews its shard. Split large shards into parts and replicate the automaton to each.
    part_counts = stretches.groupBy("shard").agg(
        ceil(F.sum("bytes") / limits.stream).alias("parts")
    )
    part_counts = broadcast_if_small(materialize(part_counts, "streams"))
    all_parts = explode(sequence(lit(0), col("parts") - 1))
    part_id = pmod(xxhash64("key"), "parts")
    return map_cogroups(
        passages.join(part_counts, "shard").select(
            "shard", all_parts.alias("part"), "text", "first_doc"
        ),
        stretches.join(part_counts, "shard").select(
            "shard", part_id.alias("part"), "key", "offset", "text"
        ),
        ["shard", "part"],
        _locate_passages,
        f"{KEY_SCHEMA}, start int, end int, first_doc long",
    )


def _assign_spans_to_buckets(
    texts: DataFrame, window: int, limits: TaskSizeLimits
) -> DataFrame:
    """Assign text spans to buckets. Buckets skewed by a phrase that occurs in many contexts are re-bucketed with
    whole windows as anchors, which drops the contexts that occur once and spreads out the rest.
    """
    stretches = _stretches(texts, window, anchor_words=(window + 1) // 2)
    hot_buckets = materialize(
        _sum_distinct_bytes(stretches).where(col("bytes") > limits.home).select("home"),
        "crowded",
    )
    if hot_buckets.isEmpty():
        return stretches
    hot_buckets = broadcast_if_small(hot_buckets)
    rebucketed = _stretches(
        stretches.join(hot_buckets, "home", "semi"), window, anchor_words=window
    )
    return stretches.join(hot_buckets, "home", "anti").unionByName(rebucketed)


def _sum_distinct_bytes(stretches: DataFrame) -> DataFrame:
    return (
        stretches.select("home", "digest", "bytes")
        .distinct()
        .groupBy("home")
        .agg(F.sum("bytes").alias("bytes"))
    )


def _stretches(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Extract maximal runs of windows that share a bucket. Each text starts at word ``offset`` of document ``key``."""
    segments = texts.select(
        "key", "offset", "text", xxhash64("key", "offset").alias("piece")
    )
    find_anchors = partial(_find_anchor_spans, window, anchor_words)
    anchors = map_chunks(
        segments.select("piece", "text"),
        find_anchors,
        "piece long, anchor long, start int, windows int",
    )
    anchors = materialize(anchors, "anchors")

    bucket_id = xxhash64("piece", floor(col("start") / _WINDOWS_PER_BUCKET))
    buckets = anchors.groupBy("anchor").agg(
        F.min(bucket_id).alias("home"), F.max(bucket_id).alias("elsewhere")
    )
    bucketed = salted_join(
        anchors, buckets.where(col("home") != col("elsewhere")), ["anchor"]
    )
    bucketed = bucketed.select(
        "piece", "home", "start", (col("start") + col("windows")).alias("end")
    ).distinct()

    window_spec = Window.partitionBy("piece").orderBy("start")
    continues_run = (lag("end").over(window_spec) == col("start")) & (
        lag("home").over(window_spec) == col("home")
    )
    runs = (
        bucketed.withColumn("opens", when(continues_run, 0).otherwise(1))
        .withColumn("run", F.sum("opens").over(window_spec))
        .groupBy("piece", "run", "home")
        .agg(F.min("start").alias("start"), (F.max("end") + (window - 1)).alias("end"))
        .select(col("piece").alias("key"), "start", "end", "home")
    )
    with_spans = with_findings(
        segments, runs, lambda spans: {"spans": spans}, segments["piece"]
    ).where(size("spans") > 0)
    excerpts = map_chunks(
        with_spans,
        _extract_excerpts,
        f"{KEY_SCHEMA}, offset int, home long, text string",
    ).distinct()
    return materialize(
        excerpts.withColumns(
            {"digest": xxhash64("text"), "bytes": octet_length("text")}
        ),
        "stretches",
    )


def _find_anchor_spans(
    window: int, anchor_words: int, chunk: pa.RecordBatch
) -> Columns:
    """Return one row per run of consecutive windows with the same anchor."""
    words = TokenizedTexts(chunk["text"])
    text_idx, word_idx = words.windows(window)
    anchors = reduce_sliding_windows(
        words.run_hashes(anchor_words), window - anchor_words + 1, np.minimum
    )[word_idx]
    run_starts = np.flatnonzero(
        (np.diff(text_idx, prepend=-1) != 0) | (anchors != np.roll(anchors, 1))
    )
    return {
        "piece": chunk["piece"].take(text_idx[run_starts]),
        "anchor": anchors[run_starts],
        "start": word_idx[run_starts] - words.first[text_idx[run_starts]],
        "windows": np.diff(run_starts, append=len(word_idx)),
    }


def _word_spans(
    words: TokenizedTexts, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and the start and end word indices of each span."""
    text_idx = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
    flat = spans.flatten()
    start, end = (
        np.minimum(flat.field(name).to_numpy(), words.counts[text_idx])
        for name in ("start", "end")
    )
    return text_idx, words.first[text_idx] + start, words.first[text_idx] + end


def _extract_excerpts(chunk: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(chunk["text"])
    text_idx, start, end = _word_spans(words, chunk["spans"])
    # If two texts collide on the 64-bit ``piece`` hash, each also gets the other's spans, which may be out of bounds.
    is_valid = start < end
    text_idx = text_idx[is_valid]
    start = start[is_valid]
    end = end[is_valid]
    return {
        "key": chunk["key"].take(text_idx),
        "offset": chunk["offset"].to_numpy()[text_idx] + start - words.first[text_idx],
        "home": chunk["spans"].flatten().field("home").filter(is_valid),
        "text": words.excerpts(start, end),
    }


def _verify_repeated_passages(window: int, stretches: pa.Table) -> Columns:
    words = TokenizedTexts(stretches["text"])
    text_idx, word_idx = words.windows(window)
    occurrences = pd.DataFrame(
        {
            name: stretches[name].to_numpy()[text_idx]
            for name in ("first_doc", "last_doc")
        }
    )
    window_ids = pd.factorize(words.run_hashes(window)[word_idx])[0]
    occurrences["next"] = np.where(
        np.diff(text_idx, append=-1) == 0, np.roll(window_ids, -1), -1
    )
    by_window = occurrences.groupby(window_ids)
    minima = by_window.min()
    maxima = by_window.max()
    counts = np.bincount(window_ids)

    first_doc = minima["first_doc"].to_numpy()
    next_ids = minima["next"].to_numpy()
    merges_with_next = (
        (next_ids >= 0)
        & (next_ids == maxima["next"].to_numpy())
        & (counts == counts[next_ids])
    )
    last_idx = np.flatnonzero(~merges_with_next[window_ids])
    first_idx = np.concatenate(([0], last_idx + 1))[:-1]
    unique_ids, unique_idx = np.unique(window_ids[first_idx], return_index=True)
    shared_idx = unique_idx[
        first_doc[unique_ids] < maxima["last_doc"].to_numpy()[unique_ids]
    ]
    return {
        "shard": np.full(len(shared_idx), stretches["shard"][0].as_py()),
        "text": words.excerpts(
            word_idx[first_idx[shared_idx]], word_idx[last_idx[shared_idx]] + window
        ),
        "first_doc": first_doc[window_ids[first_idx[shared_idx]]],
    }


def _locate_passages(passages: pa.Table, stretches: pa.Table) -> Columns:
    patterns = TokenizedTexts(passages["text"])
    targets = TokenizedTexts(stretches["text"])
    vocabulary = pd.Index(pd.unique(patterns.hashes))

    def encode_texts(words: TokenizedTexts) -> list[str]:
        """Encode each word as one character, which keeps the automaton small and its matches on word boundaries."""
        code_points = (vocabulary.get_indexer(words.hashes) + 2).astype("<u4")
        chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
        return [chars[start:end] for start, end in pairwise(words.first.tolist())]

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for pattern_idx, chars in enumerate(encode_texts(patterns)):
        automaton.add_word(chars, pattern_idx)
    automaton.make_automaton()
    hits = [
        (text_idx, *hit)
        for text_idx, chars in enumerate(encode_texts(targets))
        for hit in automaton.iter(chars)
    ]
    text_idx, last_word, passage_idx = np.array(hits, np.int64).reshape(-1, 3).T
    end = stretches["offset"].to_numpy()[text_idx] + last_word + 1
    start = end - patterns.counts[passage_idx]
    first_doc = passages["first_doc"].to_numpy()[passage_idx]

    # Merge consecutive hits, since almost every window is a separate passage in a large near-duplicate cluster.
    is_run_start = (
        (np.diff(text_idx, prepend=-1) != 0)
        | (first_doc != np.roll(first_doc, 1))
        | (start > np.roll(end, 1))
    )
    return {
        "key": stretches["key"].take(text_idx[is_run_start]),
        "start": start[is_run_start],
        "end": end[np.roll(is_run_start, -1)],
        "first_doc": first_doc[is_run_start],
    }


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(chunk["text"])
    _, start, end = _word_spans(words, chunk["spans"])
    n_words = len(words.starts)
    is_removed = (
        np.cumsum(
            np.bincount(start, minlength=n_words + 1)
            - np.bincount(end, minlength=n_words + 1)
        )[:n_words]
        > 0
    )

    word_idx = np.flatnonzero(is_removed)
    next_start = np.append(words.starts, len(words.data))[word_idx + 1]
    deltas = np.zeros(len(words.data), np.int8)
    deltas[words.text_starts] += 1
    deltas[words.text_ends] -= 1
    deltas[words.starts[word_idx]] -= 1
    deltas[np.minimum(next_start, words.text_ends[words.text_of(word_idx)])] += 1
    keep_mask = np.cumsum(deltas, dtype=np.int8).view(bool)
    texts = to_binary(
        words.data[keep_mask],
        sizes_to_offsets(
            list_sums(keep_mask, np.append(words.text_starts, len(keep_mask)))
        ),
    )
    return {
        "text": pc.if_else(chunk["text"].is_valid(), texts.view(pa.string()), None),
        "n_words": words.counts,
        "n_removed": list_sums(is_removed, words.first),
    }
