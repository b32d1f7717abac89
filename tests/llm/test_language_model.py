import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from slotcast.llm import language_model
from slotcast.llm.maxent import Tokens
from slotcast.llm.queries import language_scores
from tests.llm import corpus

CYCLE_WORDS = corpus.make_random_words(40, 1)


def tokenize(text: str | None) -> list[str | None]:
    return [*corpus.tokenize_lowercase(text), None]


def assert_unigram_metrics(row: dict, text: str | None, counts: Counter):
    tokens = tokenize(text)
    smoothed_total = counts.total() + len(counts) + 1
    assert (row["n_tokens"], row["n_known"]) == (
        len(tokens),
        sum(token in counts for token in tokens),
    )
    assert row["base_score"] == pytest.approx(
        sum(math.log10((counts[t] + 1) / smoothed_total) for t in tokens), rel=1e-10
    )
    assert -math.inf < row["score"] <= 0


@pytest.fixture(scope="module")
def cyclic(spark):
    """Train a model on texts that interleave a fixed word sequence with random words."""
    rng = random.Random(0)
    texts = [
        " ".join(f"{word} n{rng.randrange(2000)}" for word in CYCLE_WORDS)
        for _ in range(300)
    ]
    return language_model.train(corpus.documents(spark, enumerate(texts)))


def test_skip_gram_features_capture_word_order_unlike_unigrams(spark, cyclic):
    texts = [
        " ".join(f"{word} unseen{pos}" for pos, word in enumerate(words))
        for words in (CYCLE_WORDS, CYCLE_WORDS[::-1])
    ]
    scored_df = language_model.score(corpus.documents(spark, enumerate(texts)), cyclic)
    forward_row, reversed_row = corpus.records(scored_df.orderBy("doc_id"))
    assert forward_row["base_score"] == pytest.approx(reversed_row["base_score"])
    assert forward_row["score"] > reversed_row["score"] + 20


def test_next_token_probabilities_sum_to_one(cyclic):
    model = cyclic.model
    smoothed_total = cyclic.tokens + cyclic.types + 1
    next_token_ids = np.append(np.arange(len(model.words)), -1)
    tokens = Tokens(pa.array([f"{CYCLE_WORDS[0]} n1"] * len(next_token_ids)))
    token_ids = model.words.get_indexer(tokens.hashes)
    token_ids[2::3] = next_token_ids
    probabilities = (
        np.append(model.counts + 1, 1)
        / smoothed_total
        * 10 ** model.context_gain(tokens, token_ids)[2::3]
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-4)


def test_counts_are_exact_for_edge_cases_and_non_broadcast_words(spark):
    train_docs = corpus.make_edge_case_documents() + [(1, "The the THE É é")]
    lm = language_model.train(corpus.documents(spark, train_docs), frequent_words=3)
    assert len(lm.model.words) <= 3
    docs_df = corpus.documents(
        spark, train_docs + [(2, "never seen, the end")]
    ).withColumn("copy", col("text"))
    rows = corpus.records(language_model.score(docs_df, lm))
    counts = Counter(token for _, text in train_docs for token in tokenize(text))
    assert len(rows) == len(train_docs) + 1 and corpus.extra_columns_preserved(rows)
    for row in rows:
        assert_unigram_metrics(row, row["copy"], counts)


def test_weight_table_grows_with_corpus_up_to_memory_limit(spark, cyclic):
    docs_df = corpus.documents(
        spark,
        [(seed, " ".join(corpus.make_random_words(1000, seed))) for seed in range(50)],
    )
    assert (
        len(language_model.train(docs_df).model.weights)
        > len(cyclic.model.weights)
        >= 8 * cyclic.tokens
    )
    assert (
        language_model.train(docs_df, weight_bytes=3 << 20).model.weights.nbytes
        == 2 << 20
    )


def test_empty_training_corpus_leaves_all_tokens_unknown(spark):
    lm = language_model.train(corpus.documents(spark, []))
    (row,) = corpus.records(
        language_model.score(corpus.documents(spark, [(1, "two words")]), lm)
    )
    assert_unigram_metrics(row, "two words", Counter())
    assert language_model.score(corpus.documents(spark, []), lm).count() == 0


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, corpus_dir):
    texts = dict(corpus.stored(corpus_dir, "documents", "doc_id", "text"))
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokenize(texts[doc_id])
    )
    rows = corpus.records(language_scores(spark, corpus_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    assert {row["train_tokens"] for row in rows} == {counts.total()}
    for row in rows:
        assert row["held_out"] == (row["doc_id"] in held_out)
        assert_unigram_metrics(row, texts[row["doc_id"]], counts)
    assert sum(
        row["score"] > row["base_score"] for row in rows if row["held_out"]
    ) > 0.9 * len(held_out)
