import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from slotcast.llm import cgk, decontamination
from slotcast.llm.arrays import odd_constants
from slotcast.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from slotcast.llm.queries import benchmark_leaks
from tests.llm import corpus
from tests.support import bag, rows_of

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=25)


def edit_distance(pattern: list, text: list, anywhere: bool = True) -> int:
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for pos, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[pos] + (pattern_word != text_word),
                    prev_row[pos + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def make_items_df(spark, rows):
    return corpus.documents(spark, rows, "item_id long, text string")


@given(SEQUENCES, SEQUENCES)
def test_closest_match_agrees_with_reference_edit_distance(pattern, text):
    edits, start, end = cgk.find_closest_match(pattern, text)
    assert (
        edits
        == edit_distance(pattern, text)
        == edit_distance(pattern, text[start:end], anywhere=False)
    )


def test_shifted_sequences_embed_with_small_hamming_distance():
    words = odd_constants(121)
    embeddings = cgk.embed(
        np.stack([words[:60], words[1:61], words[61:]]), walks=64, padding=0
    )
    assert np.median((embeddings[:, :, 0] != embeddings[:, :, 1]).mean(axis=0)) < 0.15
    assert (embeddings[:, :, 0] != embeddings[:, :, 2]).mean() > 0.9


def test_meets_target_recall_at_max_edit_distance(spark):
    items = [corpus.make_random_words(size, size) for size in (*range(5, 65), 130, 400)]
    docs = {}
    for doc_id in range(620):
        item = items[doc_id % len(items)]
        passage = corpus.apply_random_edits(item, len(item) // 5, doc_id)
        prefix = corpus.make_random_words(doc_id % 4 * 5, 1000 + doc_id)
        suffix = corpus.make_random_words(doc_id % 3 * 5, 2000 + doc_id)
        docs[doc_id] = prefix + passage + suffix
    items_df = make_items_df(
        spark, [(item_id, " ".join(words)) for item_id, words in enumerate(items)]
    )
    docs_df = corpus.documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in docs.items()]
    )

    leaks = corpus.records(find_leaks(docs_df, items_df, block_bytes=15_000))
    assert (
        len({leak["key"]["doc_id"] for leak in leaks}) == len(leaks) >= 0.99 * len(docs)
    )
    for leak in leaks:
        item, words = items[leak["item_id"]], docs[leak["key"]["doc_id"]]
        assert (
            leak["edits"]
            == edit_distance(item, words[leak["start"] : leak["end"]], anywhere=False)
            <= len(item) // 5
        )


def test_ignores_case_and_punctuation_and_does_not_flag_edge_cases(spark):
    item = corpus.make_random_words(30, 1)
    contaminated = [
        (1, "Look: " + ",\n".join(item).upper() + "!"),
        *((doc_id, " ".join(item)) for doc_id in (2, 2, None)),
    ]
    over_edit_limit = " ".join(
        "other" if pos % 4 == 1 else word for pos, word in enumerate(item)
    )
    clean = [
        (2, "Another text under the same id."),
        (3, over_edit_limit),
        (4, " ".join(item[:15])),
        (5, " ".join(item[15:])),
    ]
    docs_df = corpus.documents(
        spark, contaminated + clean + corpus.make_edge_case_documents()
    )
    items_df = make_items_df(
        spark,
        [(7, " ".join(item)), (8, " ".join(item)), (9, None), (None, ""), (10, "one")],
    )

    rows = corpus.records(flag_contaminated(docs_df, items_df))
    assert bag(
        (row["doc_id"], row["text"]) for row in rows if row["contaminated"]
    ) == bag(contaminated)
    assert [row["leaks"] for row in rows if row["doc_id"] == 1] == [
        [{"edits": 0, "item_id": 7, "start": 1, "end": 31}]
    ]
    assert corpus.extra_columns_preserved(rows)
    assert bag(drop_contaminated(docs_df, items_df).select("doc_id", "text")) == bag(
        clean + corpus.make_edge_case_documents()
    )


def test_finds_items_without_spaces_or_with_few_long_words(spark):
    # All items and documents are synthetic test data.
    chinese = "小明有三个苹果，他又买了五个，请问现在一共有多少个"
    thai = "แมวสีดำนอนหลับอยู่บนหลังคาบ้านกี่ตัว"
    few_words = "Define mitochondrial phosphorylation"
    single_word = "Donaudampfschifffahrtsgesellschaft"
    texts = [
        f"题目如下{chinese}答案是八个",
        f"คำถาม{thai}ตอบ",
        f"Task: “{few_words}”.",
        single_word,
        "题目" + chinese.replace("三", "四").replace("，", ""),
        chinese[:10] + " Define mitochondrial",
    ]
    items_df = make_items_df(spark, enumerate([chinese, thai, few_words, single_word]))
    leaks_df = find_leaks(corpus.documents(spark, enumerate(texts)), items_df).select(
        "key.doc_id", "item_id", "edits"
    )
    assert bag(leaks_df) == bag([(0, 0, 0), (1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 0, 1)])


def test_skipped_items_are_reported(spark, caplog):
    short_items = [(1, "yes"), (2, "中文"), (3, "é" * 19), (4, None)]
    items_df = make_items_df(spark, [*short_items, (5, "é" * 20), (6, "a b c d e")])
    assert find_leaks(corpus.documents(spark, short_items), items_df).count() == 0
    assert "3 items are too short" in caplog.text
    assert bag(decontamination.skipped_items(items_df)) == bag(short_items)
    assert (
        find_leaks(
            corpus.documents(spark, short_items),
            items_df,
            decontamination.MatchTolerance(min_words=1),
        ).count()
        == 3
    )


def test_handles_empty_input(spark):
    text = " ".join(corpus.make_random_words(20, 1))
    assert (
        drop_contaminated(
            corpus.documents(spark, [(1, text), (2, None)]), make_items_df(spark, [])
        ).count()
        == 2
    )
    assert (
        flag_contaminated(
            corpus.documents(spark, []), make_items_df(spark, [(1, text)])
        ).count()
        == 0
    )


def test_query_finds_all_exact_matches_and_respects_edit_limit(spark, corpus_dir):
    def load_words_by_id(table: str, id_column: str) -> dict:
        rows = corpus.stored(corpus_dir, table, id_column, "text")
        return {
            key: re.findall(r"[^\W_]+", (text or "").casefold()) for key, text in rows
        }

    docs = load_words_by_id("documents", "doc_id")
    items = load_words_by_id("benchmark", "item_id")
    exact_match_pattern = re.compile(
        "|".join(f" {' '.join(words)} " for words in items.values())
    )
    rows = rows_of(benchmark_leaks(spark, corpus_dir))
    assert sorted(row[0] for row in rows) == sorted(docs) and any(
        row[1] for row in rows
    )
    for doc_id, contaminated, _, item_id, edits in rows:
        assert (edits == 0) == bool(
            exact_match_pattern.search(f" {' '.join(docs[doc_id])} ")
        )
        assert (
            not contaminated
            or edits
            == edit_distance(items[item_id], docs[doc_id])
            <= len(items[item_id]) // 5
        )
