import random

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st

from slotcast.llm.graph import components
from slotcast.llm.tasks import iter_chunks, map_batches_to_struct
from slotcast.llm.words import TokenizedTexts
from slotcast.session import create_small_dataframe
from tests.llm.corpus import words_of
from tests.support import rows_of

TEXTS = st.lists(
    st.none() | st.text("aaaaaaabé \n\x00\x1c", max_size=60), min_size=1, max_size=6
)


@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [words_of(text) for text in texts]
    all_words = sum(expected, [])
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(all_words, tokenized.hashes.tolist())))
        == len(set(all_words))
        == len(set(tokenized.hashes.tolist()))
    )


@given(TEXTS, st.integers(1, 7))
def test_windows_do_not_cross_text_boundaries(texts, width):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    ngrams = [
        tuple(words[start : start + width])
        for words in map(words_of, texts)
        for start in range(len(words) - width + 1)
    ]
    _, starts = tokenized.windows(width)
    hashes = tokenized.run_hashes(width)[starts].tolist()
    assert [
        tuple(words_of(text))
        for text in tokenized.excerpts(starts, starts + width).to_pylist()
    ] == ngrams
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


@given(TEXTS)
def test_chunks_contain_each_row_exactly_once(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([batch, batch.slice(0, 0)], limit=20)
    ]
    assert all(chunks) and sum(chunks, []) == texts


def test_two_batch_udfs_can_read_same_column(spark):
    df = create_small_dataframe(spark, [("Text",)], "text string")
    for name, transform in {"lower": pc.utf8_lower, "upper": pc.utf8_upper}.items():
        result = map_batches_to_struct(
            lambda chunk, transform=transform: {"text": transform(chunk["text"])},
            "text string",
            text=df["text"],
        )
        df = df.withColumn(name, result["text"])
    assert rows_of(df) == [("Text", "text", "TEXT")]


def test_connected_components_merge_across_partitions(spark):
    nodes = random.Random(0).sample(range(-500, 500), 300)
    chains = [nodes[:200], nodes[200:298], nodes[298:]]
    edges_df = create_small_dataframe(
        spark,
        [pair for chain in chains for pair in zip(chain, chain[1:])],
        "a long, b long",
    )
    nodes_by_component = {}
    for node, component in rows_of(
        components(edges_df.repartition(2), edges_per_task=200)
    ):
        nodes_by_component.setdefault(component, set()).add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, chains)
    )
