import random
import re
from collections import Counter

from pyspark.sql.functions import col, isnull, raise_error

from slotcast.llm import quality
from slotcast.llm.queries import quality_verdicts
from tests.llm import corpus
from tests.support import bag, plan_of, rows_of

GOOD_WORDS = corpus.make_random_words(60, 1)
# Synthetic low-quality texts, one per rule.
LOW_QUALITY_TEXTS = {
    "few_words": " ".join(GOOD_WORDS[:9]),
    "repeated_phrases": " ".join(GOOD_WORDS + GOOD_WORDS[:10]),
    "many_symbols": " | ".join(GOOD_WORDS),
    "shouting": " ".join(GOOD_WORDS).upper(),
    "mostly_digits": " ".join(map(str, range(1000, 1060))),
    "repeated_lines": "\nread more here\n".join(GOOD_WORDS),
    "odd_word_length": " ".join(word * 5 for word in GOOD_WORDS),
}


def expected_quality_metrics(text: str | None) -> tuple:
    words = corpus.words_of(text)
    lines = [line for line in (text or "").split("\n") if corpus.words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        pos
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for pos in range(start, start + 5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_steps(rules) -> list[quality.CascadeStep]:
    return [quality.CascadeStep(rule, 1.0, 0.0) for rule in rules]


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "<\n", "\r\n"], [5, 3, 1, 1], k=size))
        for size in range(150)
    ]
    texts = (
        repetitive_texts
        + [text for _, text in corpus.make_edge_case_documents()]
        + list(LOW_QUALITY_TEXTS.values())
    )
    metrics_df = corpus.documents(spark, enumerate(texts)).select(
        "doc_id", quality.measures(col("text")).alias("own")
    )
    assert bag(metrics_df.select("doc_id", "own.*")) == bag(
        (doc_id, *expected_quality_metrics(text)) for doc_id, text in enumerate(texts)
    )


def test_each_rule_rejects_its_low_quality_example(spark):
    docs_df = corpus.documents(
        spark,
        [*LOW_QUALITY_TEXTS.items(), (None, " ".join(GOOD_WORDS))],
        "rule string, text string",
    )
    for expected, actual in rows_of(
        docs_df.select(
            "rule", quality.first_rejection(docs_df["text"], make_steps(quality.RULES))
        )
    ):
        assert actual == expected


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = quality.Rule("trap", lambda text: raise_error(text).isNull())
    cascade = make_steps([quality.RULES[0], raising_rule])
    docs_df = corpus.documents(spark, [(1, "short")])
    assert rows_of(
        docs_df.select(quality.first_rejection(docs_df["text"], cascade))
    ) == [("few_words",)]


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = [quality.Rule(name, isnull) for name in ("costly", "twin", "cheap", "rare")]
    outcomes = [
        ([True, True, True, False], 50),
        ([True, False, False, False], 10),
        ([False, False, False, True], 5),
    ]
    steps = quality.order_rules(
        rules, [10.0, 1.1, 1.0, 2.0], [*outcomes, ([False] * 4, 35)]
    )
    assert [step.rule.name for step in steps] == ["cheap", "rare", "costly", "twin"]
    assert [step.rejection for step in steps[:2]] == [0.5, 0.1]


def test_planned_cascade_drops_low_quality_texts_without_python_udfs(spark):
    edge_case_docs = corpus.make_edge_case_documents()
    filtered_df = quality.drop_low_quality(
        corpus.documents(
            spark, edge_case_docs + list(enumerate(LOW_QUALITY_TEXTS.values()))
        )
    )
    rows = corpus.records(filtered_df)
    expected = [
        row for row in edge_case_docs if len(set(corpus.words_of(row[1]))) >= 10
    ]
    assert bag((row["doc_id"], row["text"]) for row in rows) == bag(expected)
    assert corpus.extra_columns_preserved(rows) and not re.search(
        "Python|Pandas|Arrow", plan_of(filtered_df)
    )


def test_query_returns_exact_counts_and_agrees_with_labels(spark, corpus_dir):
    rows_by_doc_id = {
        doc_id: values
        for doc_id, *values in rows_of(quality_verdicts(spark, corpus_dir))
    }
    for doc_id, text in corpus.stored(corpus_dir, "documents", "doc_id", "text"):
        *counts, base_failed, passed = rows_by_doc_id[doc_id]
        assert tuple(counts) == expected_quality_metrics(text)
        assert base_failed == (
            counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
        ) and not (base_failed and passed)
    labels = corpus.stored(corpus_dir, "labels", "doc_id", "quality")
    assert sum(
        rows_by_doc_id[doc_id][-1] == bool(label) for doc_id, label in labels
    ) > 0.93 * len(labels)
