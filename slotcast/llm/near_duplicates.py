"""Group near-duplicate documents using MinHash LSH with tensored banding, without enumerating pairs per bucket.

1. Documents with identical shingle sets are deduplicated into one node, so exact duplicates add no further cost.
2. Each pair of a node's half-keys defines an LSH bucket. Each bucket has a leader.
3. Each node's full shingle set is compared with that of its most frequent leader. This connects nearly all duplicates.
4. A bucket is resolved once all its members are connected. Unresolved buckets are searched exhaustively in blocks of
   bounded size, after pruning nodes that share too few shingles with other groups to reach the threshold.

The groups are therefore the connected components of all similar pairs that share a bucket, regardless of bucket size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from slotcast.llm.documents import document_key, select_keyed_texts, unique_column_name
from slotcast.llm.graph import components, map_to_components
from slotcast.llm.hot_keys import salted_join
from slotcast.llm.minhash import SimilarityConfig
from slotcast.llm.tasks import map_cogroups, map_batches_to_struct
from slotcast.operators.conform import union_batches
from slotcast.operators.joins import broadcast_if_small
from slotcast.session import materialize

_FINGERPRINT_COLUMNS = ["print_a", "print_b"]
_SKETCH_SCHEMA = "n_shingles long, print_a long, print_b long, halves array<long>"

BLOCK_SHINGLES = 500_000
# Fixed per-node overhead, measured in shingles. It also bounds the number of tiny sets in a block.
_NODE_WEIGHT = 100


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true if it equals
    ``doc_id``. Texts without words never match. Rows that share an id are evaluated by their own text, and duplicate
    rows get the same result. Null ids sort last. ``block_shingles`` does not affect the result.
    """
    return _assign_duplicate_groups(docs, similarity, block_shingles).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping exactly one row per group: the one with the smallest id.

    Ties on id are broken by a hash of the text. Texts without words are kept, deduplicated by id and text.
    """
    grouped = materialize(
        _assign_duplicate_groups(docs, similarity, BLOCK_SHINGLES)
        .groupBy("key", "group")
        .count(),
        "groups",
    )
    first_key = min_by("key", struct(col("key.doc_id").isNull(), "key"))
    keep_keys = (
        grouped.filter(col("group").isNotNull())
        .groupBy("group")
        .agg(first_key.alias("key"))
        .select("key")
    )
    drop_keys = materialize(
        grouped.filter(col("group").isNotNull())
        .join(keep_keys, "key", "anti")
        .select("key"),
        "losers",
    )
    duplicate_keys = materialize(
        grouped.filter(col("count") > 1).join(drop_keys, "key", "anti").select("key"),
        "repeated",
    )

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        return docs.join(
            broadcast_if_small(keys), document_key(docs) == keys["key"], how
        )

    if duplicate_keys.isEmpty():
        return filter_by_keys(drop_keys, "anti")
    # Only rows with duplicate keys go through the dropDuplicates shuffle.
    key_col = unique_column_name(docs, "key")
    deduped = (
        filter_by_keys(duplicate_keys, "semi")
        .withColumn(key_col, document_key(docs))
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return filter_by_keys(drop_keys.union(duplicate_keys).toDF("key"), "anti").union(
        deduped
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    texts = select_keyed_texts(docs)
    sketched = texts.select(
        "key",
        map_batches_to_struct(
            similarity.sketch, _SKETCH_SCHEMA, text=col("text")
        ).alias("sketch"),
    )
    sketches = materialize(sketched.select("key", "sketch.*"), "sketches")
    non_empty = sketches.filter(col("n_shingles") > 0)
    nodes = _deduplicate_shingle_sets(non_empty)

    collisions = _count_leader_collisions(nodes)
    shingle_sets = _compute_candidate_shingles(texts, nodes, collisions, similarity)
    labels = components(_verify_leader_edges(collisions, shingle_sets, similarity))
    unresolved = _prune_by_similarity_bound(
        _find_unresolved_sets(collisions, labels, shingle_sets), similarity
    )
    merges = components(_find_edges_by_block(unresolved, similarity, block_shingles))

    labelled = map_to_components(
        nodes.select("node", "first_id", *_FINGERPRINT_COLUMNS), "node", labels
    )
    members = materialize(
        map_to_components(labelled, "node", merges, "group", hubs=True).drop("node"),
        "members",
    )
    component_ids = members.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    grouped = salted_join(
        non_empty.drop("halves"),
        salted_join(members, component_ids, ["group"]),
        _FINGERPRINT_COLUMNS,
    )
    empty = sketches.filter(col("n_shingles") == 0).withColumn(
        "component_id", col("key.doc_id")
    )
    is_kept = col("key.doc_id").eqNullSafe(col("component_id")).alias("kept")
    return union_batches([grouped, empty]).select(
        "key", "n_shingles", "group", "component_id", is_kept
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct shingle set, with a unique id and the key of a representative document."""
    distinct_sets = sketches.groupBy(*_FINGERPRINT_COLUMNS, "n_shingles").agg(
        count("*").alias("copies"),
        F.min("key.doc_id").alias("first_id"),
        F.min("key").alias("key"),
        first("halves").alias("halves"),
    )
    return materialize(
        distinct_sets.withColumn("node", monotonically_increasing_id()), "nodes"
    )


def _count_leader_collisions(nodes: DataFrame) -> DataFrame:
    """Count the buckets in which node ``a`` collides with leader ``b``, the member with the most copies."""
    half_keys = nodes.select("node", "copies", explode("halves").alias("half"))
    # A half-key unique to one node can't form a shared bucket. Dropping these leaves most nodes with no bucket at all.
    shared_keys = half_keys.groupBy("half").count().filter(col("count") > 1)
    candidates = salted_join(half_keys, shared_keys, ["half"], "semi")
    candidates = candidates.groupBy("node", "copies").agg(
        collect_list("half").alias("halves")
    )
    members = (
        materialize(candidates.filter(size("halves") > 1), "half-keys")
        .withColumn("half", explode("halves"))
        .withColumn(
            "other", explode(F.filter("halves", lambda other: other > col("half")))
        )
        .select(
            xxhash64("half", "other").alias("bucket"), col("node").alias("a"), "copies"
        )
    )
    leaders = members.groupBy("bucket").agg(
        max_by("a", struct("copies", "a")).alias("b"), count("*").alias("n")
    )
    leaders = leaders.filter(col("n") > 1).drop("n")
    collisions = salted_join(members, leaders, ["bucket"]).filter(col("a") != col("b"))
    return materialize(collisions.groupBy("a", "b").count(), "meetings")


def _compute_candidate_shingles(
    texts: DataFrame,
    nodes: DataFrame,
    collisions: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compute shingle sets for the nodes that share a bucket with another node."""
    candidate_ids = collisions.select(explode(array("a", "b")).alias("node")).distinct()
    candidates = materialize(
        nodes.join(candidate_ids, "node", "semi").select(
            "key", "node", "n_shingles", "halves"
        ),
        "candidates",
    )
    candidate_texts = texts.join(broadcast_if_small(candidates), "key").dropDuplicates(
        ["node"]
    )
    shingles = map_batches_to_struct(
        similarity.shingles, "shingles array<long>", text=col("text")
    )["shingles"]
    return materialize(
        candidate_texts.select(
            "node", "n_shingles", "halves", shingles.alias("shingles")
        ),
        "sets",
    )


def _verify_leader_edges(
    collisions: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs = collisions.groupBy("a").agg(max_by("b", struct("count", "b")).alias("b"))
    node_sets, leader_sets = (
        shingle_sets.select(col("node").alias(end), col("shingles").alias(f"set_{end}"))
        for end in "ab"
    )
    pairs = salted_join(pairs.join(node_sets, "a"), leader_sets, ["b"])
    sizes = (
        size(shingles).cast("long")
        for shingles in (array_intersect("set_a", "set_b"), "set_a", "set_b")
    )
    return pairs.filter(similarity.reached(*sizes))


def _find_unresolved_sets(
    collisions: DataFrame, labels: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Return sets that may still gain an edge, with their current ``label`` and an ``area`` grouping whole buckets."""
    cross_edges = map_to_components(
        map_to_components(collisions, "b", labels, hubs=True), "a", labels
    ).filter(col("a") != col("b"))
    areas = components(cross_edges.select("a", "b").distinct()).toDF("label", "area")
    labelled = map_to_components(shingle_sets.select("node"), "node", labels, "label")
    node_areas = materialize(salted_join(labelled, areas, ["label"]), "areas")
    return shingle_sets.join(broadcast_if_small(node_areas), "node")


def _prune_by_similarity_bound(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the sets that would reach the threshold if a single node had every shingle they share with other labels.

    Pruned sets typically share only boilerplate, which produces heavily skewed buckets.
    """
    postings = shingle_sets.select(
        "node", "label", "area", explode("shingles").alias("shingle")
    )
    postings = postings.withColumn("shingle", xxhash64("area", "shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg((F.min("label") < F.max("label")).alias("crosses"))
        .filter("crosses")
    )
    counts = (
        salted_join(postings, shared_shingles, ["shingle"], "semi")
        .groupBy("node")
        .count()
    )
    candidates = counts.join(shingle_sets, "node").filter(
        similarity.reached(col("count"), col("n_shingles"), col("count"))
    )
    return shingle_sets.join(
        broadcast_if_small(materialize(candidates.select("node"), "linkable")),
        "node",
        "semi",
    )


def _find_edges_by_block(
    shingle_sets: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Find edges in each area. Its highest-weight component is already connected, so only other nodes are probes."""

    def count_blocks(weight: Column) -> Column:
        return ceil(weight / block_shingles)

    def assign_block(count_col: str) -> Column:
        return pmod(xxhash64("node"), col(count_col))

    def explode_blocks(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    weights = shingle_sets.groupBy("area", "label").agg(
        F.sum(col("n_shingles") + _NODE_WEIGHT).alias("weight")
    )
    areas = weights.groupBy("area").agg(
        max_by("label", "weight").alias("heaviest"),
        count_blocks(F.sum("weight") - F.max("weight")).alias("rows"),
        count_blocks(F.sum("weight")).alias("columns"),
    )
    shingle_sets = shingle_sets.join(
        broadcast_if_small(materialize(areas.filter(col("rows") > 0), "blocks")), "area"
    )
    probe_sets = shingle_sets.filter(col("label") != col("heaviest"))
    probes = probe_sets.withColumns(
        {"row": assign_block("rows"), "column": explode_blocks("columns")}
    )
    targets = shingle_sets.withColumns(
        {"row": explode_blocks("rows"), "column": assign_block("columns")}
    )
    block_keys = ["area", "row", "column"]
    sides = (
        side.select(*block_keys, "label", "halves", "shingles")
        for side in (probes, targets)
    )
    return map_cogroups(*sides, block_keys, similarity.link_blocks, "a long, b long")
