from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from slotcast.llm.minhash import SimilarityConfig
from slotcast.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from slotcast.llm.queries import near_duplicate_groups
from tests.llm import corpus
from tests.support import bag


def shingles(text: str | None) -> set[tuple]:
    words = corpus.tokenize_lowercase(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_near_duplicates(
    docs: list[tuple], threshold_percent: int
) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in docs]
    inverted_index = defaultdict(list)
    for row_index, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(row_index)
    group_ids = list(range(len(docs)))
    for (a, b), overlap in Counter(
        pair
        for row_indices in inverted_index.values()
        for pair in combinations(row_indices, 2)
    ).items():
        if (
            100 * overlap
            >= threshold_percent
            * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and group_ids[a] != group_ids[b]
        ):
            group_ids = [
                group_ids[a] if group_id == group_ids[b] else group_id
                for group_id in group_ids
            ]
    doc_ids_by_group = defaultdict(set)
    for (doc_id, _), group_id in zip(docs, group_ids):
        doc_ids_by_group[group_id] |= {doc_id} - {None}
    min_doc_ids = [
        min(doc_ids_by_group[group_id], default=None) for group_id in group_ids
    ]
    return [
        (doc_id, len(shingle_set), min_doc_id, doc_id == min_doc_id)
        for (doc_id, _), shingle_set, min_doc_id in zip(docs, shingle_sets, min_doc_ids)
    ]


def make_near_duplicate_edge_cases() -> list[tuple]:
    """Build near-threshold variants of an absent original, a transitive chain, shared boilerplate, and boundary pairs."""
    variants = [
        corpus.apply_random_edits(corpus.make_random_words(110, 1), 1 + seed % 3, seed)
        for seed in range(120)
    ]
    chain = [
        corpus.make_random_words(400, 2)[start : start + 104]
        for start in range(0, 280, 7)
    ]
    boilerplate = [
        corpus.make_random_words(60, 3)
        + corpus.make_random_words(3 + seed % 12, 100 + seed)
        for seed in range(60)
    ]
    boundary_pairs = [
        corpus.make_random_words(104, 4),
        corpus.make_random_words(89, 4),
        corpus.make_random_words(104, 5),
        corpus.make_random_words(88, 5),
    ]
    texts = [
        " ".join(words)
        for words in variants
        + chain
        + boilerplate
        + boundary_pairs
        + [corpus.make_random_words(30, 6)] * 50
    ]
    return [(index * 37 % 1009, text) for index, text in enumerate(texts)]


def test_groups_match_brute_force_with_small_blocks(spark):
    docs = make_near_duplicate_edge_cases() + corpus.make_edge_case_documents()
    groups_df = group_near_duplicates(
        corpus.documents(spark, docs), SimilarityConfig(85), block_shingles=4000
    )
    assert bag(groups_df) == bag(brute_force_near_duplicates(docs, 85))


def test_groups_match_brute_force_with_salted_hot_keys(spark, tiny_parts):
    docs = make_near_duplicate_edge_cases()
    assert bag(
        group_near_duplicates(corpus.documents(spark, docs), SimilarityConfig(85))
    ) == bag(brute_force_near_duplicates(docs, 85))


def test_query_matches_brute_force_on_sample_corpus(spark, corpus_dir):
    expected = brute_force_near_duplicates(
        corpus.stored(corpus_dir, "documents", "doc_id", "text"), 85
    )
    assert bag(near_duplicate_groups(spark, corpus_dir)) == bag(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    docs = corpus.make_edge_case_documents()
    deduplicated_rows = corpus.records(
        drop_near_duplicates(corpus.documents(spark, docs))
    )
    expected = {
        row
        for row, assignment in zip(docs, brute_force_near_duplicates(docs, 80))
        if assignment[3]
    }
    assert bag((row["doc_id"], row["text"]) for row in deduplicated_rows) == bag(
        expected
    )
    assert corpus.extra_columns_preserved(deduplicated_rows)


def test_half_key_pairs_find_threshold_matches_with_few_minhashes():
    config = SimilarityConfig(85)
    assert config.half_keys * config.half_size == 48
    texts = [
        " ".join(corpus.make_random_words(count, seed))
        for seed in range(500)
        for count in (104, 89)
    ]
    half_keys = config.sketch(pa.record_batch({"text": texts}))["halves"].to_pylist()
    match_counts = [
        len(set(left) & set(right))
        for left, right in zip(half_keys[0::2], half_keys[1::2])
    ]
    assert min(match_counts) >= 2
    assert sum(match_counts) / len(match_counts) == pytest.approx(
        16 * 0.85**3, rel=0.03
    )


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(0)
