import hashlib
import random

import pytest

from slotcast.llm.passages import TaskSizeLimits, remove_repeats
from slotcast.llm.queries import repeated_passages
from tests.llm import corpus
from tests.support import bag


def brute_force_deduplicate_passages(docs: list[tuple], width: int) -> list[tuple]:
    """Return each document's ID, word count, removed word count, and retained words."""

    def iter_windows(words: list[str]):
        return enumerate(
            " ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        )

    min_doc_id_by_window, result = {}, []
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in docs if doc_id is not None
    ):
        for _, window in iter_windows(corpus.words_of(text)):
            min_doc_id_by_window.setdefault(window, doc_id)
    for doc_id, text in docs:
        words = corpus.words_of(text)
        starts = [
            start
            for start, window in iter_windows(words)
            if doc_id is not None and min_doc_id_by_window[window] < doc_id
        ]
        removed_positions = {
            pos for start in starts for pos in range(start, start + width)
        }
        result.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                [w for pos, w in enumerate(words) if pos not in removed_positions],
            )
        )
    return result


def outcome(rows: list[dict]) -> list[tuple]:
    return [
        (row["doc_id"], row["n_words"], row["n_removed"], corpus.words_of(row["text"]))
        for row in rows
    ]


def test_removes_duplicate_passages_and_handles_edge_cases(spark):
    passage = corpus.make_random_words(50, 1)
    long_doc = corpus.make_random_words(70_000, 2)
    texts = [
        corpus.make_random_words(seed % 9, seed)
        + passage
        + corpus.make_random_words(seed % 7, -seed)
        for seed in range(100, 140)
    ]
    texts += [
        passage[:49] + ["end"],
        passage * 3,
        corpus.make_random_words(80, 3) * 2,
        ["again"] * 51,
        long_doc,
        long_doc[5:],
    ]
    texts += [
        corpus.apply_random_edits(corpus.make_random_words(700, 4), 6, seed)
        for seed in range(20)
    ]
    docs = [
        (index * 7 % 101, " ".join(words)) for index, words in enumerate(texts)
    ] + corpus.make_edge_case_documents()
    docs.append((500, "  Head\tline\n" + "\n".join(passage) + "\n\nTail  end\n"))

    rows = corpus.records(remove_repeats(corpus.documents(spark, docs)))
    assert bag(outcome(rows)) == bag(brute_force_deduplicate_passages(docs, 50))
    assert corpus.extra_columns_preserved(rows)
    assert all(
        (row["doc_id"], row["text"]) in docs for row in rows if not row["n_removed"]
    )
    assert [row["text"] for row in rows if row["doc_id"] == 500] == [
        "  Head\tline\nTail  end\n"
    ]


@pytest.mark.parametrize("width, letters", [(1, 400), (7, 3)])
def test_removes_overlapping_repeats_with_small_task_size_limits(spark, width, letters):
    rng = random.Random(width)
    docs = [
        (
            doc_id,
            " ".join(f"w{rng.randrange(letters)}" for _ in range(rng.randrange(120))),
        )
        for doc_id in range(40)
    ]
    deduplicated_df = remove_repeats(
        corpus.documents(spark, docs),
        width,
        TaskSizeLimits(home=300, automaton=2000, stream=1000),
    )
    assert bag(outcome(corpus.records(deduplicated_df))) == bag(
        brute_force_deduplicate_passages(docs, width)
    )


def test_deduplicates_passage_shared_by_all_documents_with_salted_joins(
    spark, tiny_parts
):
    docs = [
        (
            doc_id,
            " ".join(
                corpus.make_random_words(doc_id % 9, doc_id)
                + corpus.make_random_words(70, 99)
            ),
        )
        for doc_id in range(40)
    ]
    deduplicated_df = remove_repeats(corpus.documents(spark, docs))
    assert bag(outcome(corpus.records(deduplicated_df))) == bag(
        brute_force_deduplicate_passages(docs, 50)
    )


def test_handles_empty_input(spark):
    assert corpus.records(remove_repeats(corpus.documents(spark, []))) == []


def test_query_matches_brute_force_on_sample_corpus(spark, corpus_dir):
    rows = brute_force_deduplicate_passages(
        corpus.stored(corpus_dir, "documents", "doc_id", "text"), 50
    )
    expected = [
        (*id_and_counts, hashlib.sha256(" ".join(retained_words).encode()).hexdigest())
        for *id_and_counts, retained_words in rows
    ]
    assert bag(repeated_passages(spark, corpus_dir)) == bag(expected)
