"""Train the maximum-entropy language model on a corpus, and score texts with it.

The full word counts stay in a DataFrame. Only the model is broadcast: a bounded number of weights, and the counts of a
fixed number of the most frequent words. Counts for the remaining words are looked up with a join.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from slotcast.llm.arrays import list_sums, sizes_to_offsets, to_binary, to_lists
from slotcast.llm.documents import unique_column_name
from slotcast.llm.maxent import FANOUT, MaxEntModel, Tokens
from slotcast.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    iter_chunks,
    map_chunks,
    map_batches_to_struct,
    broadcast_object,
)
from slotcast.session import materialize

# The driver and every task hold a few copies of the weights, and each task emits an update of half their size.
WEIGHT_BYTES = 32 << 20

_MIN_HASH_BITS = 17
# A token has four features in each of two softmaxes.
_ROWS_PER_TOKEN = 8
# Updates are quantized to int16 multiples of this step and shuffled in blocks. Integer sums are order-independent.
_QUANTIZATION_STEP = 1 / 1024
_WEIGHT_BLOCKS = 1024
_UPDATE_SCHEMA = "block int, tokens long, change binary"
_SCORE_SCHEMA = (
    "n_tokens long, n_frequent long, log_counts double, gain double, rare array<long>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model and its corpus statistics.

    ``counts`` holds the ``count`` of each ``token`` hash, ``tokens`` is the total token count, and ``types`` is the
    vocabulary size.
    """

    model: MaxEntModel
    counts: DataFrame
    tokens: int
    types: int


def train(
    docs: DataFrame,
    hash_bits: int | None = None,
    frequent_words: int = 1 << 19,
    phases: int = 2,
    weight_bytes: int = WEIGHT_BYTES,
) -> LanguageModel:
    """Train for one epoch on ``text``. A null text yields only an end token, and empty input gives a uniform model.

    The texts are split into ``phases`` shards. In each phase, every task runs gradient descent on its partition from
    the broadcast weights, and the updates are averaged in a shuffle (iterative parameter mixing; McDonald, Hall and
    Mann, 2010). The weights therefore depend on the partitioning; the counts don't.

    Features are hashed into ``2 ** hash_bits`` weight rows. By default, the row count is derived from the token count
    and capped by ``weight_bytes``. Beyond that cap, more features mean more hash collisions.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    partial_counts = map_chunks(
        texts, _count_tokens, "token long, count long", 4 * CHUNK_BYTES
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        "word-counts",
    )

    # There are fewer than sqrt(2 * num_tokens) distinct counts, so the unpartitioned window stays small.
    histogram = counts.groupBy("count").agg(count("*").alias("types"))
    histogram = histogram.withColumn(
        "rank", F.sum("types").over(Window.orderBy(desc("count")))
    )
    count_cutoff = F.max(when(col("rank") > frequent_words, col("count")))
    totals = histogram.agg(
        F.sum(col("count") * col("types")), F.sum("types"), count_cutoff
    ).first()
    num_tokens, vocab_size, count_cutoff = (value or 0 for value in totals)
    frequent_hashes, frequent_counts = map(
        np.asarray, counts.filter(col("count") > count_cutoff).toArrow().columns
    )
    hash_bits = hash_bits or _choose_hash_bits(num_tokens, weight_bytes)
    model = MaxEntModel(
        frequent_hashes.view(np.uint64),
        frequent_counts,
        num_tokens + vocab_size + 1,
        hash_bits,
    )

    for phase in range(phases):
        broadcast_model = broadcast_object(spark, model)
        shard = texts.filter(pmod(xxhash64("text"), phases) == phase)
        updates = shard.mapInArrow(
            partial(_run_gradient_descent, broadcast_model), _UPDATE_SCHEMA
        )
        means = (
            updates.repartition("block")
            .mapInArrow(_average_weight_updates, "block int, change binary")
            .collect()
        )
        broadcast_model.destroy()
        model = copy.deepcopy(model)
        for block, delta in means:
            model.weights.reshape(_WEIGHT_BLOCKS, -1)[block] += np.frombuffer(
                delta, np.float32
            )
    return LanguageModel(model, counts, num_tokens, vocab_size)


def score(docs: DataFrame, lm: LanguageModel) -> DataFrame:
    """Score each document, replacing ``text`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``n_tokens`` counts the words plus one end token, and ``n_known`` those seen in training. ``base_score`` and
    ``score`` are the log10 probabilities of the text under the add-one unigram model and the full model, respectively.
    """
    row_id_col = unique_column_name(docs, "row")
    stats_col = unique_column_name(docs, "own")
    score_fn = partial(_score_chunk, broadcast_object(docs.sparkSession, lm.model))
    scored = docs.withColumn(
        stats_col, map_batches_to_struct(score_fn, _SCORE_SCHEMA, text=docs["text"])
    ).drop("text")
    scored = materialize(
        scored.withColumn(row_id_col, monotonically_increasing_id()), "scores"
    )

    rare_df = scored.select(
        row_id_col, explode(scored[stats_col]["rare"]).alias("token")
    ).join(lm.counts, "token")
    log_count = log10(col("count") + 1).cast("decimal(18, 15)")
    rare_stats_col = unique_column_name(scored, "looked_up")
    rare_stats = struct(
        count("*").alias("known"), F.sum(log_count).cast("double").alias("log_counts")
    )
    joined = scored.join(
        rare_df.groupBy(row_id_col).agg(rare_stats.alias(rare_stats_col)),
        row_id_col,
        "left",
    )

    n_known_rare, log_counts = (
        coalesce(joined[rare_stats_col][name], lit(0))
        for name in ("known", "log_counts")
    )
    n_tokens = joined[stats_col]["n_tokens"]
    base_score = (
        joined[stats_col]["log_counts"]
        + log_counts
        - n_tokens * math.log10(lm.tokens + lm.types + 1)
    )
    output_cols = {
        "n_tokens": n_tokens,
        "n_known": joined[stats_col]["n_frequent"] + n_known_rare,
        "base_score": base_score,
        "score": base_score + joined[stats_col]["gain"],
    }
    return joined.withColumns(output_cols).drop(row_id_col, stats_col, rare_stats_col)


def _choose_hash_bits(num_tokens: int, weight_bytes: int) -> int:
    max_rows = weight_bytes // (FANOUT * np.dtype(np.float32).itemsize)
    if max_rows < _WEIGHT_BLOCKS:
        raise ValueError(
            f"{weight_bytes} bytes hold fewer than {_WEIGHT_BLOCKS} rows of weights"
        )
    return min(
        max((_ROWS_PER_TOKEN * num_tokens).bit_length(), _MIN_HASH_BITS),
        max_rows.bit_length() - 1,
    )


def _count_tokens(chunk: pa.RecordBatch) -> Columns:
    return dict(
        zip(
            ("token", "count"),
            np.unique(Tokens(chunk["text"]).hashes, return_counts=True),
        )
    )


def _run_gradient_descent(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model, num_tokens = shared.value, 0
    # Use ``astype`` rather than ``copy`` to replace the unpickled dtype object, which makes ``np.add.at`` 10x slower.
    weights = model.weights.astype(np.float32)
    feature_counts = np.zeros(len(model.weights), np.int64)
    for chunk in iter_chunks(batches):
        tokens = Tokens(chunk["text"])
        model.descend(weights, feature_counts, tokens)
        num_tokens += len(tokens.hashes)
    if num_tokens:
        delta = (
            np.rint((weights - model.weights) / _QUANTIZATION_STEP)
            .clip(-32767, 32767)
            .astype(np.int16)
        )
        blocks = to_binary(
            delta.tobytes(),
            np.arange(_WEIGHT_BLOCKS + 1) * (delta.nbytes // _WEIGHT_BLOCKS),
        )
        block_ids = np.arange(_WEIGHT_BLOCKS, dtype=np.int32)
        yield pa.record_batch(
            {
                "block": block_ids,
                "tokens": [num_tokens] * _WEIGHT_BLOCKS,
                "change": blocks,
            }
        )


def _average_weight_updates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Average the updates for each block, weighted by token count. Only running sums are kept in memory."""
    sums, token_totals = {}, {}
    for batch in batches:
        for block, num_tokens, delta in zip(
            batch["block"].to_pylist(), batch["tokens"].to_pylist(), batch["change"]
        ):
            sums[block] = (
                sums.get(block, 0)
                + np.frombuffer(delta.as_buffer(), np.int16).astype(np.int64)
                * num_tokens
            )
            token_totals[block] = token_totals.get(block, 0) + num_tokens
    means = [
        (sums[block] * (_QUANTIZATION_STEP / token_totals[block]))
        .astype(np.float32)
        .tobytes()
        for block in sums
    ]
    yield pa.record_batch(
        {
            "block": pa.array(list(sums), pa.int32()),
            "change": pa.array(means, pa.binary()),
        }
    )


def _score_chunk(shared: Broadcast, chunk: pa.RecordBatch) -> Columns:
    model = shared.value
    tokens = Tokens(chunk["text"])
    vocab_idx = model.words.get_indexer(tokens.hashes)
    is_frequent = vocab_idx >= 0
    n_frequent = list_sums(is_frequent, tokens.offsets)
    n_tokens = np.diff(tokens.offsets)
    return {
        "n_tokens": n_tokens,
        "n_frequent": n_frequent,
        "log_counts": list_sums(
            np.log10(model.counts[vocab_idx[is_frequent]] + 1.0),
            sizes_to_offsets(n_frequent),
        ),
        "gain": list_sums(model.context_gain(tokens, vocab_idx), tokens.offsets),
        "rare": to_lists(
            tokens.hashes[~is_frequent].view(np.int64),
            sizes_to_offsets(n_tokens - n_frequent),
        ),
    }
