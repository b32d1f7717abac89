import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, nullif, spark_partition_id, when

from slotcast.llm import hot_keys
from slotcast.llm.hot_keys import salted_join
from tests.support import bag


@pytest.fixture
def shuffling(spark):
    """Return a session with broadcast joins and partition coalescing disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, tiny_parts, how):
    join_key = when(col("id") < 30, 1).when(col("id") < 50, col("id") % 7).alias("key")
    edge_case_columns = (
        lit("mine").alias("part"),
        lit(0).alias("a.`b"),
        create_map("id", "id").alias("unhashable"),
    )
    skewed_df = spark.range(60).select(
        join_key, (col("id") % 25).alias("repeats"), *edge_case_columns
    )
    lookup_df = spark.range(8).select(
        nullif(col("id") % 5, lit(0)).alias("key"), col("id").alias("_part")
    )
    salted_df = salted_join(skewed_df, lookup_df, ["key"], how)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert salted_df.dtypes == expected_df.dtypes
    assert bag(salted_df.drop("unhashable")) == bag(expected_df.drop("unhashable"))
    assert salted_join(skewed_df.filter(lit(False)), lookup_df, ["key"], how).isEmpty()


def test_salted_join_spreads_hot_key_across_partitions(shuffling, monkeypatch):
    def get_max_partition_fraction(joined_df) -> float:
        return (
            max(
                row["count"]
                for row in joined_df.groupBy(spark_partition_id()).count().collect()
            )
            / 90_000
        )

    monkeypatch.setattr(hot_keys, "ROWS_PER_PART", 500)
    skewed_df = shuffling.range(90_000).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )
    min_ids_df = skewed_df.groupBy("key").agg(F.min("id").alias("first"))
    assert get_max_partition_fraction(skewed_df.join(min_ids_df, "key")) > 1 / 3
    assert (
        get_max_partition_fraction(salted_join(skewed_df, min_ids_df, ["key"])) < 1 / 12
    )
