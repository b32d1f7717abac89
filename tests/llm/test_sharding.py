import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from slotcast.llm.arrays import odd_constants
from slotcast.llm.queries import document_shards
from slotcast.llm.sharding import (
    jump_hash,
    read_shards,
    find_rows_to_reshard,
    write_shards,
)
from tests.llm import corpus
from tests.support import bag


def reference_shard(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def slots_are_contiguous(rows: list[dict]) -> bool:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    return all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(st.lists(st.integers(0, 2**64 - 1), max_size=20), st.integers(1, 2**31 - 1))
def test_vectorized_jump_hash_matches_scalar_reference(keys, num_shards):
    assert jump_hash(np.array(keys, np.uint64), num_shards).tolist() == [
        reference_shard(key, num_shards) for key in keys
    ]


def test_shards_are_balanced_and_resharding_minimizes_key_movement():
    keys = odd_constants(100_000)
    before = jump_hash(keys, 16)
    after = jump_hash(keys, 20)
    assert np.ptp(np.bincount(before)) < 0.1 * len(keys) / 16
    assert after[before != after].min() == 16
    assert abs((before != after).mean() - 4 / 20) < 0.01


def test_edge_case_and_hot_key_rows_are_written_exactly_once(spark, tmp_path):
    docs = corpus.make_edge_case_documents() + [(7, "hot")] * 200
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 30)
    try:
        sharded_df = write_shards(
            corpus.documents(spark, docs), str(tmp_path / "shards"), 4
        )
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    rows = corpus.records(sharded_df)
    assert bag((row["doc_id"], row["text"]) for row in rows) == bag(docs)
    assert slots_are_contiguous(rows) and corpus.extra_columns_preserved(rows)
    assert len({(row["doc_id"], row["shard"]) for row in rows}) == len(
        {doc_id for doc_id, _ in docs}
    )
    assert bag(read_shards(spark, str(tmp_path / "shards"))) == bag(sharded_df)
    assert {
        row["new_shard"] for row in corpus.records(find_rows_to_reshard(sharded_df, 6))
    } == {4, 5}


def test_empty_input_produces_empty_shards(spark, tmp_path):
    assert (
        write_shards(corpus.documents(spark, []), str(tmp_path / "shards"), 4).count()
        == 0
    )


def test_query_assigns_shards_and_checksums_on_sample_corpus(spark, corpus_dir):
    rows = corpus.records(document_shards(spark, corpus_dir))
    docs = corpus.stored(corpus_dir, "documents", "doc_id", "text")
    contents = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    ]
    assert bag((row["doc_id"], row["size"], row["text_crc32"]) for row in rows) == bag(
        expected
    )
    assert {row["shard"] for row in rows} == set(range(16)) and slots_are_contiguous(
        rows
    )
    assert {
        row["grown_shard"] for row in rows if row["grown_shard"] != row["shard"]
    } == {16}
