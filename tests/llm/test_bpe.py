import gc
import hashlib
import json
import os
import random
import struct
import weakref
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from slotcast.llm import bpe
from slotcast.llm.queries import token_digests, word_vocabulary_path
from tests.llm import corpus
from tests.support import bag

FRAGMENTS = [
    "a",
    "aa",
    "the",
    "ING",
    "'s",
    "'",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    " ",
    "́",
    "Σ",
    "İ",
    "7",
    "!",
    "</w>",
]
TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>", "<|startoftext|>"])
    | st.text(max_size=4)
).map("".join)


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    return bpe.Tokenizer.from_file(
        vocabulary_path(request.param)
    ), tokenizers.Tokenizer.from_file(vocabulary_path(request.param))


@settings(deadline=None, max_examples=400)
@given(TEXTS)
def test_encode_and_decode_match_tokenizers_library(both, text):
    tokenizer, reference = both
    ids = reference.encode(text, add_special_tokens=False).ids
    encoded = tokenizer.encode(pa.array([text]))
    assert encoded.to_pylist() == [pack_token_ids(ids)]
    assert tokenizer.decode(encoded).to_pylist() == [
        reference.decode(ids, skip_special_tokens=False)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_naive_bpe_on_random_vocabularies(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, [2.0 ** -len(token) for token in tokens], k=2)
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    encoder = bpe.BacktrackingEncoder(["a", "b"], merges)
    for _ in range(100):
        parts = rng.choices("ab", k=rng.randint(1, 40))
        actual = [encoder.spellings[token] for token in encoder.encode("".join(parts))]
        while candidates := [
            (merges.index(pair), pos)
            for pos, pair in enumerate(zip(parts, parts[1:]))
            if pair in merges
        ]:
            pos = min(candidates)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        assert actual == parts


def test_latin_character_encoding_matches_tokenizers_library(both):
    tokenizer, reference = both
    text = " ".join(
        f"{char} A{char}{char}. {char}b," for char in map(chr, range(0x21, 0x250))
    )
    assert tokenizer.encode(pa.array([text])).to_pylist() == [
        pack_token_ids(reference.encode(text, add_special_tokens=False).ids)
    ]


def test_unknown_ids_are_skipped(both):
    tokenizer, reference = both
    assert tokenizer.decode(
        pa.array([pack_token_ids([300, 4_000_000, 400]), None])
    ).to_pylist() == [reference.decode([300, 400]), ""]


@pytest.mark.parametrize(
    "section, option",
    [("model", "ignore_merges"), ("pre_tokenizer", "add_prefix_space")],
)
def test_rejects_unsupported_tokenizer_options(section, option):
    spec = json.loads(
        Path(vocabulary_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    spec[section][option] = True
    with pytest.raises(ValueError):
        bpe.Tokenizer(json.dumps(spec))


def test_edge_case_rows_round_trip_exactly(spark):
    vocab_path = vocabulary_path("byte_bpe_50k.json")
    docs = corpus.make_edge_case_documents()
    rows = corpus.records(
        bpe.decode(bpe.encode(corpus.documents(spark, docs), vocab_path), vocab_path)
    )
    assert bag((row["doc_id"], row["decoded"]) for row in rows) == bag(
        (doc_id, text or "") for doc_id, text in docs
    )
    assert corpus.extra_columns_preserved(rows)
    assert corpus.records(bpe.encode(corpus.documents(spark, []), vocab_path)) == []


def test_query_matches_reference_on_sample_corpus(spark, corpus_dir):
    reference = tokenizers.Tokenizer.from_file(word_vocabulary_path())
    expected = []
    for doc_id, text in corpus.stored(corpus_dir, "documents", "doc_id", "text"):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        outputs = (
            pack_token_ids(ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(output).hexdigest() for output in outputs),
            )
        )
    assert bag(token_digests(spark, corpus_dir)) == bag(expected)


def test_tokenizer_is_freed_after_use_without_cyclic_gc():
    tokenizer = bpe.Tokenizer.from_file(word_vocabulary_path())
    tokenizer.encode(pa.array(["Some unremembered words."]))
    tokenizer_ref = weakref.ref(tokenizer)
    gc.disable()
    try:
        del tokenizer
        assert tokenizer_ref() is None
    finally:
        gc.enable()
