"""Classify URLs in the JVM using a short site list, falling back to association rules mined from labelled URLs."""

import math
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    forall,
    greatest,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from slotcast.functions.evaluation import let
from slotcast.llm.documents import unique_column_name
from slotcast.llm.hot_keys import salted_join
from slotcast.operators.joins import broadcast_if_small
from slotcast.session import materialize, create_small_dataframe

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = (
    "tokens array<string>, alternatives array<array<string>>, index_token string, verdict string, "
    "confidence double, support double"
)

_OPPOSITE_VERDICT = {ALLOW: BLOCK, BLOCK: ALLOW}
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group_index), lit(""))


def extract_host(url: Column) -> Column:
    """Return the text from the first ``://`` to the next ``/``, ``?`` or ``#``, ASCII-lowercased; empty if absent."""
    return translate(_part(url, 1), _UPPER, _UPPER.lower())


def extract_path(url: Column) -> Column:
    """Return the URL path, excluding the query string and fragment."""
    return _part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return the distinct host, path and query tokens, such as ``host:pills``. Numbers are normalised to ``0``."""

    def tokenize(prefix: str, group_index: int) -> Column:
        text = regexp_replace(lower(_part(url, group_index)), "[0-9]+", "0")
        return transform(
            regexp_extract_all(text, lit(r"\p{L}+|0"), 0),
            lambda x: concat(lit(prefix), x),
        )

    return sort_array(
        array_distinct(
            concat(tokenize("host:", 1), tokenize("path:", 2), tokenize("query:", 3))
        )
    )


def match_site_rule(host: Column, path: Column, sites: Mapping[str, str]) -> Column:
    """Return the longest matching entry in ``sites`` as a struct of ``rule`` and ``verdict``, or null.

    An entry such as ``example.net/en/`` matches that host and its subdomains when the path starts with ``/en/``.
    Ties go to the entry with the longer host.
    """
    null_match = lit(None).cast("struct<rule: string, verdict: string>")
    case_expr = when(lit(False), null_match)
    for rule in sorted(
        sites, key=lambda rule: (len(rule), len(rule.partition("/")[0])), reverse=True
    ):
        domain, slash, path_prefix = rule.partition("/")
        is_match = concat(lit("."), host).endswith(f".{domain}") & path.startswith(
            slash + path_prefix
        )
        case_expr = case_expr.when(
            is_match, struct(lit(rule).alias("rule"), lit(sites[rule]).alias("verdict"))
        )
    return case_expr


def mine_rules(
    labelled_df: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.7,
    min_count: int = 10,
) -> DataFrame:
    """Mine association rules (token set -> verdict) from all tokens of all labelled rows.

    ``labelled_df`` has ``url`` and ``verdict`` columns; verdicts other than allow or block are ignored. A rule must
    hold for at least a ``min_support`` fraction of the rows and at least ``min_count`` rows, and must reach
    ``min_confidence``. A rule is pruned if removing one of its tokens gives equal or higher confidence.

    Tokens that occur in exactly the same rows are interchangeable, so their rules share a row: ``alternatives`` lists
    the equivalents of each of its ``tokens``, and any choice of one per list has the same support and confidence.
    """
    valid_df = labelled_df.filter(col("verdict").isin(ALLOW, BLOCK))
    counts = (
        count_if(col("verdict") == verdict).alias(verdict)
        for verdict in _OPPOSITE_VERDICT
    )
    examples = (
        valid_df.select(tokenize_url(col("url")).alias("tokens"), "verdict")
        .groupBy("tokens")
        .agg(*counts)
    )
    examples = materialize(
        examples.withColumn("example", monotonically_increasing_id()), "examples"
    )
    allow_count, block_count = (
        count or 0 for count in examples.agg(*_verdict_sums()).first()
    )
    total = allow_count + block_count
    min_rows = max(math.ceil(min_support * total), min_count, 1)
    if total < min_rows:
        return create_small_dataframe(labelled_df.sparkSession, [], RULE_SCHEMA)

    occurrences = examples.select(
        "example", ALLOW, BLOCK, explode("tokens").alias("token")
    )
    items = materialize(_frequent_items(occurrences, min_rows, total), "url-items")
    item_lookup = broadcast_if_small(
        items.select("item", "uses", explode("members").alias("token"))
    )
    rarest_first = sort_array(collect_set(struct("uses", "item")))["item"]
    baskets = (
        occurrences.join(item_lookup, "token")
        .groupBy("example", ALLOW, BLOCK)
        .agg(rarest_first.alias("rest"))
    )

    candidates = reduce(
        DataFrame.union, _grow_patterns(baskets, allow_count, block_count, min_rows)
    )
    rules = candidates.filter(col("confidence") >= min_confidence)
    expanded = rules.withColumn("item", explode("pattern")).join(
        broadcast_if_small(items), "item"
    )
    expanded = expanded.groupBy(rules.columns).agg(
        sort_array(collect_list("members")).alias("alternatives")
    )
    indexed = expanded.select(
        sort_array("pattern").alias("tokens"),
        "alternatives",
        col("pattern")[0].alias("index_token"),
        "verdict",
        "confidence",
        (col("right") / total).alias("support"),
    )
    return materialize(indexed, "url-index")


def _verdict_sums() -> list[Column]:
    return [F.sum(verdict).alias(verdict) for verdict in _OPPOSITE_VERDICT]


def _confidence(verdict: str) -> Column:
    return col(verdict) / (col(ALLOW) + col(BLOCK))


def _frequent_items(occurrences: DataFrame, min_rows: int, total: int) -> DataFrame:
    """Find frequent tokens, merging those with the same examples (compared by two 64-bit hashes) into one ``item``.

    A token present in every row is not discriminative and never appears in a longer rule, so it is not merged.
    """
    signature = array(*(bit_xor(xxhash64(lit(seed), "example")) for seed in range(2)))
    tokens = (
        occurrences.groupBy("token")
        .agg(*_verdict_sums(), signature.alias("examples"))
        .filter(greatest(ALLOW, BLOCK) >= min_rows)
    )
    tokens = tokens.withColumn("uses", col(ALLOW) + col(BLOCK))
    token_groups = tokens.groupBy(
        "examples", "uses", when(col("uses") == total, col("token"))
    )
    items = token_groups.agg(
        F.min("token").alias("item"), sort_array(collect_list("token")).alias("members")
    )
    return items.select("item", "uses", "members")


def _grow_patterns(
    baskets: DataFrame, allow_count: int, block_count: int, min_rows: int
) -> Iterator[DataFrame]:
    """For each length, yield the patterns that meet minimum support and improve on their immediate subpatterns.

    This is FP-growth with the conditional pattern bases in a DataFrame: each pattern is paired with the suffix
    (``rest``) of every basket containing it, and equal suffixes are merged. A pattern is extended only while each
    item excludes a counterexample and counterexamples remain. This pruning is lossless, since an item that excludes
    none can't raise the confidence of a longer pattern either. It avoids enumerating all subsets of a frequent long URL.
    """
    root = [([], allow_count, block_count)]
    frontier = create_small_dataframe(
        baskets.sparkSession, root, f"pattern array<string>, {ALLOW} long, {BLOCK} long"
    )
    candidates = baskets.withColumn("pattern", array().cast("array<string>"))
    while count := frontier.count():
        extendable = candidates.filter(size("rest") > 0).join(
            broadcast_if_small(frontier, count), "pattern", "semi"
        )
        bases = materialize(
            extendable.groupBy("pattern", "rest").agg(*_verdict_sums()), "url-bases"
        )
        candidates = bases.select(
            "*", posexplode("rest").alias("place", "item")
        ).select(
            array_append("pattern", col("item")).alias("pattern"),
            F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
            ALLOW,
            BLOCK,
        )
        frequent = (
            candidates.groupBy("pattern")
            .agg(*_verdict_sums())
            .filter(greatest(ALLOW, BLOCK) >= min_rows)
        )
        scored = _join_subpatterns(frequent, broadcast_if_small(frontier, count))
        scored = materialize(scored.filter(col("right") >= min_rows), "url-patterns")
        yield scored.filter("improves").select(
            "pattern", "verdict", "confidence", "right"
        )
        frontier = scored.filter("grows").select("pattern", ALLOW, BLOCK).distinct()


def _join_subpatterns(patterns: DataFrame, subpatterns: DataFrame) -> DataFrame:
    """Score each pattern whose immediate subpatterns are all in ``subpatterns``, returning one row per verdict."""

    def score_verdict(verdict: str, opposite: str) -> Column:
        return struct(
            lit(verdict).alias("verdict"),
            col(verdict).alias("right"),
            _confidence(verdict).alias("confidence"),
            (
                (size("pattern") == 1)
                | (_confidence(verdict) > F.max(f"share_{verdict}"))
            ).alias("improves"),
            col(opposite).between(1, F.min(f"rows_{opposite}") - 1).alias("grows"),
        )

    subset_stats = subpatterns.select(
        col("pattern").alias("shorter"),
        *(col(verdict).alias(f"rows_{verdict}") for verdict in _OPPOSITE_VERDICT),
        *(
            _confidence(verdict).alias(f"share_{verdict}")
            for verdict in _OPPOSITE_VERDICT
        ),
    )
    subpattern = explode(
        transform("pattern", lambda item: array_remove("pattern", item))
    )
    grouped = (
        patterns.withColumn("shorter", subpattern)
        .join(subset_stats, "shorter")
        .groupBy("pattern", ALLOW, BLOCK)
    )
    scores = array(
        *(score_verdict(*verdicts) for verdicts in _OPPOSITE_VERDICT.items())
    )
    scored = grouped.agg(F.count("*").alias("found"), scores.alias("outcomes"))
    return scored.filter(col("found") == size("pattern")).select(
        "pattern", ALLOW, BLOCK, inline("outcomes")
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, sites: Mapping[str, str] | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` to rows with a ``url``.

    A matching entry in ``sites`` takes precedence and is reported in ``rule``. Otherwise the matching mined rule with
    the highest confidence, then support, applies; ties resolve to block. Unmatched URLs are allowed, as are null URLs
    and those without ``://``, whose host and path are empty.

    Each rule is indexed by its rarest token, so a URL is only tested against rules it shares a token with. Each
    distinct token set is tested once, and a salted join spreads skewed token sets across tasks.
    """
    url = pages["url"]
    token_sets = pages.select(tokenize_url(url).alias("_tokens")).distinct()
    token_groups = rules.select(explode("alternatives").alias("members")).distinct()
    item_lookup = token_groups.select(
        col("members")[0].alias("item"), explode("members").alias("token")
    )
    known_tokens = token_sets.withColumn("token", explode("_tokens")).join(
        broadcast_if_small(item_lookup), "token"
    )
    baskets = known_tokens.groupBy("_tokens").agg(collect_set("item").alias("items"))
    candidates = baskets.withColumn("index_token", explode("items")).join(
        broadcast_if_small(rules), "index_token"
    )
    matches = candidates.filter(
        forall("tokens", lambda token: array_contains("items", token))
    )
    matched_tokens = transform(
        "alternatives", lambda tokens: array_max(array_intersect(tokens, "_tokens"))
    )
    rank_key = struct(
        "confidence", "support", "verdict", sort_array(matched_tokens).alias("tokens")
    )
    best_matches = matches.groupBy("_tokens").agg(F.max(rank_key).alias("_best"))
    tokens_col = unique_column_name(pages, "tokens")
    best_match_col = unique_column_name(pages, "best")
    best_matches = materialize(
        best_matches.toDF(tokens_col, best_match_col), "url-verdicts"
    )
    joined = salted_join(
        pages.withColumn(tokens_col, tokenize_url(url)),
        best_matches,
        [tokens_col],
        "left",
    )

    host = extract_host(url)
    path = extract_path(url)
    mined_rule = col(best_match_col)
    site_rule = let(
        array(host, path),
        lambda parts: match_site_rule(parts[0], parts[1], sites or {}),
    )
    output_columns = {
        "host": host,
        "path": path,
        "rule": site_rule["rule"],
        "verdict": coalesce(site_rule["verdict"], mined_rule["verdict"], lit(ALLOW)),
        "mined_rule": array_join(mined_rule["tokens"], " "),
        "confidence": mined_rule["confidence"],
    }
    return joined.withColumns(output_columns).drop(tokens_col, best_match_col)
