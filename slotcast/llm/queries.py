"""Queries that apply each operator to a full table in a corpus directory.

The directory contains ``documents``, ``pages``, ``labels`` and ``benchmark``, each as ``<name>.parquet``. Queries
treat it as read-only and write only to scratch space.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    crc32,
    get,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
    when,
)

from slotcast.functions.evaluation import evaluate_fields_once
from slotcast.llm import bpe, language_model, quality, sharding, urls, warc
from slotcast.llm.decontamination import flag_contaminated
from slotcast.llm.minhash import SimilarityConfig
from slotcast.llm.near_duplicates import group_near_duplicates
from slotcast.llm.passages import remove_repeats
from slotcast.llm.tasks import limit_arrow_batch_size
from slotcast.llm.warc_format import WarcError
from slotcast.session import scratch_folder
from slotcast.sources.dataset import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}
# Static allow/block rules, keyed by host and path.
SITE_RULES = {
    "net/": urls.BLOCK,
    "example.net/en/": urls.ALLOW,
    "example.com/de/": urls.BLOCK,
    "org/fr/": urls.ALLOW,
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def word_vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the vocabulary with end-of-word markers. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, percent: int = 85
) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    limit_arrow_batch_size(spark)
    return group_near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(percent)
    )


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Write the documents to shards and return each one's location, plus its shard if one more were added."""
    sharded = sharding.write_shards(
        read_corpus(spark, data_dir), scratch_folder(spark, "shards"), num_shards
    )
    content = coalesce("text", lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (octet_length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.compute_shard_id("doc_id", num_shards + 1).alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL. Rules are mined from labelled pages, where toxic or low quality means block."""
    pages = read_corpus(spark, data_dir, "pages")
    labels = read_corpus(spark, data_dir, "labels")
    page_labels = labels.groupBy(col("doc_id").alias("page_id")).agg(
        bool_or((col("toxic") == 1) | (col("quality") == 0)).alias("unwanted")
    )
    verdict = when(col("unwanted"), urls.BLOCK).when(~col("unwanted"), urls.ALLOW)
    rules = urls.mine_rules(
        pages.join(page_labels, "page_id").select("url", verdict.alias("verdict"))
    )
    return urls.classify_urls(pages.select("page_id", "url"), rules, SITE_RULES).drop(
        "url"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Return each document's count of words removed as repeats of earlier documents, and a digest of the rest."""
    limit_arrow_batch_size(spark)
    cleaned = remove_repeats(read_corpus(spark, data_dir), window)
    normalised_text = trim(
        regexp_replace(
            coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items, and closest match."""
    limit_arrow_batch_size(spark)
    flagged = flag_contaminated(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    closest_match = get("leaks", 0)
    return flagged.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        closest_match["item_id"].alias("item_id"),
        closest_match["edits"].alias("edits"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    limit_arrow_batch_size(spark)
    encoded = bpe.encode(
        read_corpus(spark, data_dir),
        word_vocabulary_path(tokenizer_dir),
        decode_again=True,
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, make the archives seekable, and list the indexed records."""
    limit_arrow_batch_size(spark)
    folder = scratch_folder(spark, "warc")
    archives = warc.write_archives(
        read_corpus(spark, data_dir, "pages"), f"{folder}/streams", datetime.now(UTC)
    )
    if (
        failure := warc.normalise_archives(archives, f"{folder}/members")
        .filter(col("error").isNotNull())
        .first()
    ):
        raise WarcError(f"{failure['source']}: {failure['error']}")
    return warc.list_captures(
        warc.read_records(warc.read_index(spark, f"{folder}/members"))
    )


def language_scores(
    spark: SparkSession, data_dir: str, num_folds: int = 7, held_out_fold: int = 2
) -> DataFrame:
    """Score every document with a model trained on all but one fold. Documents with a null id are never held out."""
    limit_arrow_batch_size(spark)
    fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", fold.eqNullSafe(held_out_fold).alias("held_out")
    )
    model = language_model.train(docs.filter(~col("held_out")))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    scored = language_model.score(docs, model)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and verdict. The two base rules reuse the metrics; the rest run as a cascade."""
    docs = read_corpus(spark, data_dir)
    cascade = quality.plan_cascade(docs, quality.STYLE_RULES)
    n_words, text = col("n_words"), col("text")
    base_failed = quality.is_too_short(n_words) | quality.is_too_repetitive(
        col("n_repeat_words"), n_words
    )
    return (
        docs.select("doc_id", text, evaluate_fields_once(quality.measures(text)))
        .withColumn("base_failed", base_failed)
        .withColumn(
            "kept",
            ~col("base_failed") & quality.first_rejection(text, cascade).isNull(),
        )
        .drop("text")
    )
