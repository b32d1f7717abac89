import random
import re
from collections import Counter
from itertools import combinations, product

import pytest

from slotcast.llm.queries import SITE_RULES, url_verdicts
from slotcast.llm.urls import classify_urls, mine_rules
from tests.llm import corpus
from tests.support import bag, plan_of, rows_of


def reference_blocklist_match(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    domains = [
        ".".join(host.split(".")[start:]) for start in range(host.count(".") + 1)
    ]
    matching_rules = [
        rule
        for rule in SITE_RULES
        for domain in domains
        if (domain + path).startswith(rule)
    ]
    return host, path, max(matching_rules, key=len, default=None)


def make_synthetic_labels(count: int, seed: int) -> list[tuple[str, str]]:
    """Generate (url, verdict) pairs, blocking only URLs that contain both "cheap" and "pills"."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        site = rng.choice(["cheap", "news", "home", "wiki"])
        topic = rng.choice(["pills", "books", "cars", "art"])
        url = f"https://{site}.example.org/{topic}/{rng.randrange(999)}"
        rows.append((url, "block" if (site, topic) == ("cheap", "pills") else "allow"))
    return rows


def make_labelled_df(spark, rows):
    return corpus.documents(spark, rows, "url string, verdict string")


@pytest.fixture(scope="module")
def rules(spark):
    ignored_rows = [
        ("https://cheap.example.org/pills/1", None),
        ("https://cheap.example.org/pills/1", "maybe"),
    ]
    return mine_rules(
        make_labelled_df(spark, make_synthetic_labels(400, 0) + ignored_rows),
        min_confidence=0.9,
    )


def test_mined_rules_match_brute_force(rules):
    counts = Counter()
    for url, verdict in make_synthetic_labels(400, 0):
        site, topic = re.match(r"https://(\w+)\.example\.org/(\w+)", url).groups()
        tokens = sorted(
            [f"host:{site}", "host:example", "host:org", f"path:{topic}", "path:0"]
        )
        counts.update(
            (subset, verdict)
            for size in range(1, 6)
            for subset in combinations(tokens, size)
        )
    confidences = {
        (items, v): n / (counts[items, "allow"] + counts[items, "block"])
        for (items, v), n in counts.items()
    }
    expected = [
        (items, verdict, confidence)
        for (items, verdict), confidence in confidences.items()
        if counts[items, verdict] >= 10 and confidence >= 0.9
        if all(
            confidences.get((subset, verdict), 0) < confidence
            for subset in combinations(items, len(items) - 1)
        )
    ]
    assert bag(rules.select("tokens", "verdict", "confidence")) == bag(expected)
    assert (("host:cheap", "path:pills"), "block", 1.0) in expected


def test_classifies_held_out_urls_without_python_udfs(spark, rules):
    held_out = make_synthetic_labels(200, 1)
    classified_df = classify_urls(make_labelled_df(spark, held_out), rules)
    assert bag(classified_df.select("url", "verdict")) == bag(held_out)
    assert not re.search("Python|Pandas|Arrow", plan_of(classified_df))


def test_skewed_token_sets_do_not_change_verdicts(spark, rules, tiny_parts):
    held_out = make_synthetic_labels(200, 1) + [(None, "allow")] * 9
    rows = corpus.records(classify_urls(make_labelled_df(spark, held_out), rules))
    assert bag((row["url"], row["verdict"]) for row in rows) == bag(held_out)
    assert corpus.extra_columns_preserved(rows)


def test_site_rules_take_precedence_and_edge_case_urls_are_classified(spark, rules):
    verdicts = {
        None: "allow",
        "": "allow",
        "example.net/de/": "allow",
        "http://example.net": "allow",
        "http://example.net?/en/": "allow",
        "HTTP://A.Example.NET/en/x?to=http://b.net/": "allow",
        "http://example.net/EN/": "block",
        "http://badexample.net/en/": "block",
        "http://net/#x": "block",
        "http://internet/": "allow",
        "http://É.example.com/de/\nx": "block",
        "https://cheap.example.org/fr/pills": "allow",
        "https://cheap.example.org/"
        + "/".join(corpus.make_random_words(5000, 0))
        + "/pills": "block",
    }
    pages = [(url, None) for url in verdicts] * 2
    rows = corpus.records(
        classify_urls(make_labelled_df(spark, pages), rules, SITE_RULES)
    )
    actual = [
        (row["url"], row["host"], row["path"], row["rule"], row["verdict"])
        for row in rows
    ]
    assert bag(actual) == bag(
        (url, *reference_blocklist_match(url), verdicts[url]) for url, _ in pages
    )
    assert corpus.extra_columns_preserved(rows)


def test_frequent_url_with_many_tokens_yields_few_rules(spark):
    frequent_rows = [
        ("http://example.org/" + "/".join(corpus.make_random_words(200, 0)), "block")
    ] * 50
    assert (
        0
        < mine_rules(
            make_labelled_df(spark, frequent_rows + make_synthetic_labels(100, 2))
        ).count()
        < 100
    )


def make_url(words) -> str:
    return "http:///" + "/".join(words)


def test_rules_and_verdicts_for_frequent_long_urls_match_brute_force(spark):
    # Synthetic data: random paths plus a frequent nine-token path whose tokens x, y and z only occur together.
    rng = random.Random(3)
    paths = [rng.sample("abcdefgh", rng.randint(1, 8)) for _ in range(300)]
    rows = [
        (path, "block" if len({*path} & {*"abc"}) + rng.random() > 2.6 else "allow")
        for path in paths
    ]
    rows += (
        [("abcdefxyz", "block")] * 100
        + [("abcdefxyz", "allow")] * 5
        + [("agxyz", "allow")] * 20
    )
    counts = Counter()
    for path, verdict in rows:
        tokens = sorted(f"path:{word}" for word in path)
        counts.update(
            (subset, verdict)
            for size in range(1, 10)
            for subset in combinations(tokens, size)
        )
    confidences = {
        (items, v): n / (counts[items, "allow"] + counts[items, "block"])
        for (items, v), n in counts.items()
    }
    expected = [
        (confidence, counts[items, verdict] / len(rows), verdict, items)
        for (items, verdict), confidence in confidences.items()
        if counts[items, verdict] >= 10 and confidence >= 0.7
        if all(
            confidences.get((subset, verdict), 0) < confidence
            for subset in combinations(items, len(items) - 1)
        )
    ]
    rules_df = mine_rules(
        make_labelled_df(spark, [(make_url(path), verdict) for path, verdict in rows])
    )

    pages = [*paths, "abcdefxyz", "y", "gz", "bxy", "q"]
    verdicts = []
    for path in pages:
        matching_rules = (
            rule for rule in expected if {*rule[3]} <= {f"path:{word}" for word in path}
        )
        confidence, _, verdict, items = max(
            matching_rules, default=(None, None, "allow", ())
        )
        verdicts.append((make_url(path), verdict, " ".join(items) or None, confidence))
    classified_df = classify_urls(
        make_labelled_df(spark, [(make_url(path), None) for path in pages]), rules_df
    )
    assert bag(
        classified_df.select("url", "verdict", "mined_rule", "confidence")
    ) == bag(verdicts)
    actual = rows_of(
        rules_df.select("confidence", "support", "verdict", "alternatives")
    )
    assert bag(
        (*rule, tuple(sorted(items)))
        for *rule, alternatives in actual
        for items in product(*alternatives)
    ) == bag(expected)


def test_frequent_url_keeps_all_rules_when_tokens_also_occur_separately(spark):
    words = ["".join(letters) for letters in product("abcdefgh", "vwxyz")]
    rows = (
        [(make_url(words), "block")] * 50
        + [(make_url(words), "allow")]
        + [(make_url([word]), "allow") for word in words]
    )
    tokens = [f"path:{word}" for word in words]
    expected = [((token,), 50 / 52) for token in tokens] + [
        (pair, 50 / 51) for pair in combinations(tokens, 2)
    ]
    assert bag(
        mine_rules(make_labelled_df(spark, rows)).select("tokens", "confidence")
    ) == bag(expected)


def test_handles_empty_labels_and_empty_pages(spark):
    empty_rules_df = mine_rules(make_labelled_df(spark, []))
    assert rows_of(
        classify_urls(
            make_labelled_df(spark, [("http://a.org/", None)]), empty_rules_df
        ).select("verdict")
    ) == [("allow",)]
    assert (
        classify_urls(make_labelled_df(spark, []), empty_rules_df, SITE_RULES).count()
        == 0
    )


def test_url_verdicts_query_matches_reference_on_sample(spark, corpus_dir):
    rows = rows_of(url_verdicts(spark, corpus_dir))
    pages = corpus.stored(corpus_dir, "pages", "page_id", "url")
    assert bag(row[:4] for row in rows) == bag(
        (page_id, *reference_blocklist_match(url)) for page_id, url in pages
    )
    assert all(
        verdict == SITE_RULES[rule] if rule else verdict in ("allow", "block")
        for *_, rule, verdict, _, _ in rows
    )
