"""Filter out low-quality texts with a cascade of rules, most cost-effective first. All rules run in the JVM.

Evaluation short-circuits at the first rule that rejects a text. The rule order is planned on a sample and affects
only run time, never which texts are kept.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from slotcast.functions.evaluation import let
from slotcast.session import cached

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "[#*$%&|<>]+"
_REPEAT_NGRAM_SIZE = 5


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def count_characters(text: Column, pattern: str) -> Column:
    """Count the code points matched by a regex pattern."""
    return (length(text) - length(regexp_replace(text, pattern, ""))).cast("long")


def _array_size(values: Column) -> Column:
    return size(values).cast("long")


def _total_length(strings: Column) -> Column:
    return length(concat_ws("", strings)).cast("long")


def _lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by 5-grams that occur more than once in the text, compared by 64-bit hash."""

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(ngrams, i - 1)["hash"], get(ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(_REPEAT_NGRAM_SIZE)),
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = sort_array(
            transform(
                hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
            )
        )
        return when(
            size(array_distinct(hashes)) < size(hashes),
            let(let(ngrams, find_duplicate_starts), count_covered_words),
        )

    starts = sequence(lit(0), size(words) - _REPEAT_NGRAM_SIZE)
    hashes = transform(
        starts,
        lambda i: xxhash64(
            *(get(words, i + offset) for offset in range(_REPEAT_NGRAM_SIZE))
        ),
    )
    return coalesce(
        when(size(words) > _REPEAT_NGRAM_SIZE, let(hashes, count_from_hashes)), lit(0)
    ).cast("long")


def measures(text: Column) -> Column:
    """Compute ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (0 for null text)."""
    text = coalesce(text, lit(""))
    return let(
        split_words(text),
        lambda words: struct(
            _array_size(words).alias("n_words"),
            _total_length(words).alias("word_chars"),
            count_characters(text, _SYMBOLS).alias("n_symbols"),
            let(
                _lines(text),
                lambda lines: _array_size(lines) - _array_size(array_distinct(lines)),
            ).alias("n_dup_lines"),
            count_repeated_words(words).alias("n_repeat_words"),
        ),
    )


def is_too_short(n_words: Column) -> Column:
    return n_words < 10


def is_too_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    return 100 * n_repeat_words > 20 * n_words


def _has_few_words(text: Column) -> Column:
    return is_too_short(_array_size(split_words(text)))


def _has_repeated_phrases(text: Column) -> Column:
    return let(
        split_words(text),
        lambda words: is_too_repetitive(
            count_repeated_words(words), _array_size(words)
        ),
    )


def _has_excess_symbols(text: Column) -> Column:
    return 100 * count_characters(text, _SYMBOLS) > 3 * length(text).cast("long")


def _has_excess_uppercase(text: Column) -> Column:
    return 100 * count_characters(text, r"\p{Lu}+") > 30 * length(text).cast("long")


def _is_mostly_digits(text: Column) -> Column:
    return 2 * count_characters(text, "[0-9]+") > length(text)


def _has_repeated_lines(text: Column) -> Column:
    return let(
        _lines(text),
        lambda lines: 100 * _total_length(array_distinct(lines))
        < 70 * _total_length(lines),
    )


def _has_abnormal_word_length(text: Column) -> Column:
    return let(
        split_words(text),
        lambda words: ~try_divide(_total_length(words), _array_size(words)).between(
            2, 20
        ),
    )


@dataclass(frozen=True)
class Rule:
    """A quality rule. ``rejects`` builds a predicate on non-null text; a null result does not reject the text."""

    name: str
    rejects: Callable[[Column], Column]


BASE_RULES = (
    Rule("few_words", _has_few_words),
    Rule("repeated_phrases", _has_repeated_phrases),
)
STYLE_RULES = (
    Rule("many_symbols", _has_excess_symbols),
    Rule("shouting", _has_excess_uppercase),
    Rule("mostly_digits", _is_mostly_digits),
    Rule("repeated_lines", _has_repeated_lines),
    Rule("odd_word_length", _has_abnormal_word_length),
)
RULES = BASE_RULES + STYLE_RULES


@dataclass(frozen=True)
class CascadeStep:
    """A rule, its run time on the sample, and its rejection rate among texts that passed the earlier steps."""

    rule: Rule
    seconds: float
    rejection: float


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2000
) -> list[CascadeStep]:
    """Profile each rule on about ``sample_rows`` random texts, then order the rules with ``order_rules``."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    text = col("text")
    sample = docs.select(coalesce(text, lit("")).alias("text")).sample(fraction, seed=0)

    with cached(sample.repartition(4)) as sample:

        def time_expression(expr: Column) -> float:
            start_time = time.perf_counter()
            sample.select(expr).write.format("noop").mode("overwrite").save()
            return time.perf_counter() - start_time

        # This first pass also fills the cache and warms up every rule.
        verdicts = array(*(coalesce(rule.rejects(text), lit(False)) for rule in rules))
        outcomes = sample.groupBy(verdicts.alias("verdicts")).count().collect()
        baseline = min(time_expression(octet_length(text)) for _ in range(2))
        costs = [
            max(time_expression(rule.rejects(text)) - baseline, 1e-3) for rule in rules
        ]
    return order_rules(rules, costs, outcomes)


def order_rules(
    rules: Sequence[Rule],
    costs: Sequence[float],
    outcomes: Sequence[tuple[list[bool], int]],
) -> list[CascadeStep]:
    """Greedily order rules by remaining texts rejected per second, breaking ties by lower cost.

    ``outcomes`` holds the number of texts for each combination of verdicts, so overlapping rules aren't double-counted.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        reject_counts = {
            i: sum(count for verdicts, count in outcomes if verdicts[i])
            for i in remaining
        }
        best = max(remaining, key=lambda i: (reject_counts[i] / costs[i], -costs[i]))
        steps.append(
            CascadeStep(
                rules[best],
                costs[best],
                reject_counts[best] / max(1, sum(count for _, count in outcomes)),
            )
        )
        remaining.remove(best)
        outcomes = [
            (verdicts, count) for verdicts, count in outcomes if not verdicts[best]
        ]
    return steps


def first_rejection(text: Column, cascade: Sequence[CascadeStep]) -> Column:
    """Return the name of the first rule that rejects the text, or null. Later rules aren't evaluated."""
    text = coalesce(text, lit(""))
    case_expr = when(lit(False), lit(""))
    for step in cascade:
        case_expr = case_expr.when(step.rule.rejects(text), step.rule.name)
    return case_expr


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass every rule. The default rules drop null and empty texts for having too few words."""
    return docs.filter(
        first_rejection(docs["text"], plan_cascade(docs, rules)).isNull()
    )
