"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes the session, the previous stage's output and the corpus directory. All stages except the last preserve
the input schema, and all of them accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from slotcast.llm import bpe
from slotcast.llm.decontamination import drop_contaminated
from slotcast.llm.documents import unique_column_name
from slotcast.llm.minhash import SimilarityConfig
from slotcast.llm.near_duplicates import drop_near_duplicates
from slotcast.llm.quality import drop_low_quality
from slotcast.llm.queries import read_corpus, word_vocabulary_path
from slotcast.llm.secret_scan import redact_secrets
from slotcast.llm.tasks import limit_arrow_batch_size
from slotcast.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (at least 80% similar), keeping the smallest id in each group."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, SimilarityConfig(percent=80, shingle_words=5))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with no words are kept."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text changed. No rows are dropped."""
    limit_arrow_batch_size(spark)
    hash_col = unique_column_name(docs, "before")
    redacted = redact_secrets(docs.withColumn(hash_col, xxhash64("text")))
    n_chars = when(col(hash_col) == xxhash64("text"), col("n_chars")).otherwise(
        length("text")
    )
    return redacted.withColumn("n_chars", n_chars).drop(hash_col)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every row. Null text produces no tokens."""
    limit_arrow_batch_size(spark)
    return bpe.encode(docs, word_vocabulary_path())


PIPELINE_STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
