import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rpad

from slotcast.llm.tasks import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    limit_arrow_batch_size,
    map_chunks,
    map_cogroups,
    map_batches_to_struct,
)

ROWS, TEXT_BYTES = 1_500, 10_000


@pytest.fixture
def bounded(spark):
    session = spark.newSession()
    limit_arrow_batch_size(session)
    return session


def make_text_df(session, num_rows=ROWS, text_bytes=TEXT_BYTES):
    text = rpad(col("id").cast("string"), text_bytes, "x")
    return session.range(num_rows, numPartitions=1).withColumn("text", text)


def bytes_held(chunk):
    """Return the text buffer size for each row. A chunk is a slice, so it shares the whole batch's buffer."""
    return {"held": [chunk["text"].buffers()[2].size] * len(chunk)}


def test_worker_batch_size_is_bounded(bounded):
    df = make_text_df(bounded)
    struct_result_df = df.select(
        map_batches_to_struct(bytes_held, "held long", text=df["text"])["held"].alias(
            "held"
        )
    )
    for result_df in (struct_result_df, map_chunks(df, bytes_held, "held long")):
        count, max_bytes = result_df.agg(F.count("*"), F.max("held")).first()
        assert count == ROWS
        assert max_bytes <= BATCH_BYTES + TEXT_BYTES


def test_text_exceeding_batch_size_is_not_split(bounded):
    df = make_text_df(bounded, 2, 2 * BATCH_BYTES)
    sizes_df = map_chunks(
        df, lambda chunk: {"size": pc.binary_length(chunk["text"])}, "size long"
    )
    assert [row["size"] for row in sizes_df.collect()] == [2 * BATCH_BYTES] * 2


def test_group_exceeding_batch_size_is_not_split(bounded):
    df = make_text_df(bounded).withColumn("block", col("id") >= 0)
    sizes_df = map_cogroups(
        df, df, ["block"], lambda a, b: {"a": [len(a)], "b": [len(b)]}, "a long, b long"
    )
    assert sizes_df.collect() == [(ROWS, ROWS)]


def test_existing_batch_size_config_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "12345")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "12345"
