"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A word's encoding is the unique segmentation in which every pair of adjacent tokens, encoded in isolation, yields the
same two tokens. The encoder takes the longest match from an Aho-Corasick automaton, checks it for compatibility with
the previous token, and falls back to shorter matches. Failed positions are never retried, so the running time is
linear in the word length. (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023.)

Vocabularies are byte-level ``tokenizer.json`` files, with or without an end-of-word suffix. The tokenizers library
applies the Unicode normalisation and pre-tokenization defined in the file.
"""

import json
import re
import struct
from collections.abc import Callable
from functools import cached_property, partial
from pathlib import Path
from weakref import WeakMethod

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from slotcast.llm.arrays import sizes_to_offsets, to_binary
from slotcast.llm.tasks import Columns, map_batches_to_struct, broadcast_object

# Cache limits per Python worker: the number of encoded text segments, the maximum size of a cached segment in
# bytes, and the number of token-pair compatibility results.
_REMEMBERED, _REMEMBERED_BYTES = 690_000, 40
_PAIR_CACHE_SIZE = 170_000

# Byte-level vocabularies map these bytes to their own code points, and the rest, in order, to U+0100 and above.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
# Code point offset that turns a word's last character into a distinct end-of-word symbol.
_WORD_END_OFFSET = 0x200
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_PROBE_TEXT = "a Text's  12 words,\n and more. "
_BEFORE_SPACE = re.compile(rb"(?<=[!-~])(?= )")


def encode(
    docs_df: DataFrame, tokenizer_file: str, decode_again: bool = False
) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` (packed little-endian uint32 values) and ``n_tokens``.

    No special tokens are inserted, and there is no padding or truncation. Special tokens that appear literally in the
    text map to their IDs. Null text yields no tokens. ``decode_again`` also adds ``decoded`` in the same pass. The
    tokenizer file is read on the driver.
    """
    shared = broadcast_object(docs_df.sparkSession, Tokenizer.from_file(tokenizer_file))
    schema = "token_ids binary, decoded string" if decode_again else "token_ids binary"
    result = map_batches_to_struct(
        partial(_encode_chunk, shared, decode_again), schema, text=docs_df["text"]
    )
    new_columns = {
        "token_ids": result["token_ids"],
        "n_tokens": (octet_length(result["token_ids"]) / 4).cast("long"),
    }
    return docs_df.withColumns(
        new_columns | ({"decoded": result["decoded"]} if decode_again else {})
    )


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Unknown IDs are skipped, and null decodes to an empty string.

    If the vocabulary defines no decoder, the token strings are joined with spaces.
    """
    shared = broadcast_object(df.sparkSession, Tokenizer.from_file(tokenizer_file))
    result = map_batches_to_struct(
        lambda batch: {"decoded": shared.value.decode(batch["text"])},
        "decoded string",
        text=df["token_ids"],
    )
    return df.withColumn("decoded", result["decoded"])


def _encode_chunk(
    shared: Broadcast, decode_again: bool, chunk: pa.RecordBatch
) -> Columns:
    token_ids = shared.value.encode(chunk["text"])
    return {
        "token_ids": token_ids,
        "decoded": shared.value.decode(token_ids) if decode_again else None,
    }


class _BoundedCache(dict):
    """Memoizing cache that evicts the newest quarter of its entries when full, since frequent keys appear early.

    The owner's method is weakly referenced, as a reference cycle would keep the cache in worker memory long after
    the job has ended.
    """

    def __init__(self, method: Callable, capacity: int):
        super().__init__()
        self.method = WeakMethod(method)
        self.capacity = capacity

    def __missing__(self, key: bytes | int):
        value = self.method()(key)
        if len(self) >= self.capacity:
            for _ in range(self.capacity // 4):
                self.popitem()
        if type(key) is int or len(key) <= _REMEMBERED_BYTES:
            self[key] = value
        return value


class BacktrackingEncoder:
    """BPE encoder for single words. Tokens are indexed by rank: the base alphabet first, then the merges in order."""

    def __init__(self, alphabet: list[str], merges: list[tuple[str, str]]):
        self.spellings = alphabet + [left + right for left, right in merges]
        ranks = {token_text: token for token, token_text in enumerate(self.spellings)}
        if len(ranks) < len(self.spellings):
            raise ValueError("Two merges give the same token.")
        self.letters, self.sizes = len(alphabet), list(map(len, self.spellings))
        self.halves = [None] * len(alphabet) + [
            (ranks[left], ranks[right]) for left, right in merges
        ]
        self.merged = {pair: token for token, pair in enumerate(self.halves) if pair}

        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, (token_text, pair) in enumerate(zip(self.spellings, self.halves)):
            # Skip unreachable tokens: a token whose own text encodes differently can't appear in any encoding.
            halves_reachable = pair and all(
                self.spellings[half] in self.automaton for half in pair
            )
            if not pair or halves_reachable and self.compatible(*pair, token):
                self.automaton.add_word(token_text, token)
        self.automaton.make_automaton()
        self.shorter = list(map(self._longest_prefix, self.spellings))
        # Token-pair compatibility is computed lazily and cached.
        self.fits = _BoundedCache(self._fill_cell, _PAIR_CACHE_SIZE)

    def _fill_cell(self, pair_key: int) -> bool:
        vocab_size = len(self.spellings)
        return self.compatible(*divmod(pair_key, vocab_size), vocab_size)

    def _longest_prefix(self, token_text: str) -> int | None:
        prefixes = (token_text[:end] for end in range(len(token_text) - 1, 0, -1))
        return next(
            (
                self.automaton.get(prefix)
                for prefix in prefixes
                if prefix in self.automaton
            ),
            None,
        )

    def compatible(self, left: int, right: int, rank_limit: int) -> bool:
        """Return True if no merge with a rank below ``rank_limit`` crosses the boundary between two tokens.

        The tokens' merges are undone from the highest rank down. A merge across the boundary takes precedence if its
        rank is lower than that of the merge just undone.
        """
        merge_ranks = self.merged
        halves = self.halves
        alphabet_size = self.letters
        while merge_ranks.get((left, right), rank_limit) >= rank_limit:
            if left > right and left >= alphabet_size:
                rank_limit, left = left, halves[left][1]
            elif right >= alphabet_size:
                # Equal-rank merges apply left to right, so here a boundary merge of the same rank also takes precedence.
                rank_limit, right = right + 1, halves[right][0]
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        token_lengths = self.sizes
        prefix_tokens = self.shorter
        compatibility = self.fits
        vocab_size = len(self.sizes)
        longest_matches = [0] * len(word)
        for last_index, token in self.automaton.iter(word):
            longest_matches[last_index + 1 - token_lengths[token]] = token

        tokens = []
        failed_positions = set()
        start = 0
        token = longest_matches[0]
        while True:
            end = start + token_lengths[token]
            if end not in failed_positions and (
                not tokens or compatibility[tokens[-1] * vocab_size + token]
            ):
                tokens.append(token)
                if end == len(word):
                    return tokens
                start, token = end, longest_matches[end]
            elif prefix_tokens[token] is not None:
                token = prefix_tokens[token]
            else:
                failed_positions.add(start)
                token = tokens.pop()
                start -= token_lengths[token]


class Tokenizer:
    """Byte-level BPE tokenizer. It is pickled as its JSON definition, and each worker builds the tables it needs."""

    def __init__(self, definition: str):
        self._definition = definition
        spec = json.loads(definition)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        self._suffix = model.get("end_of_word_suffix") or ""
        self._decodes_bytes = spec["decoder"] is not None
        if (
            model["type"] != "BPE"
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip", "normalized")
            )
            or not all(
                char + suffix in model["vocab"]
                for char in _CHAR_TO_BYTE
                for suffix in ("", self._suffix)
            )
            or (self._decodes_bytes and spec["decoder"]["type"] != "ByteLevel")
        ):
            raise ValueError("Only plain byte-level BPE vocabularies are supported.")

        self._special = {token["content"]: token["id"] for token in added_tokens}
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._around_special = re.compile(f"({special_pattern or '(?!)'})").split
        empty_vocab_overrides = {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
            "post_processor": None,
        }
        preprocessor = tokenizers.Tokenizer.from_str(
            json.dumps(spec | empty_vocab_overrides)
        )
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split_words = preprocessor.pre_tokenizer.pre_tokenize_str
        # Split text into segments at guaranteed word boundaries, so repeated segments hit the cache.
        self._stretches = (
            _BEFORE_SPACE.split if self._words(" \t\n\v\f\r") else bytes.split
        )
        segmented_words = [
            word
            for segment in self._stretches(_PROBE_TEXT.encode())
            for word in self._words(segment.decode())
        ]
        if segmented_words != self._words(_PROBE_TEXT) or segmented_words[0] != "a":
            raise ValueError(
                "The vocabulary's words must not depend on where in a text they stand."
            )
        self._letters = self._plain_letters()
        self._plain_word = re.compile(
            f"([{''.join(map(chr, self._letters))}]+)([.,:;!?]?)"
        ).fullmatch
        self._memory = _BoundedCache(self._encode_stretch, _REMEMBERED)

    @classmethod
    def from_file(cls, path: str) -> "Tokenizer":
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self):
        return type(self), (self._definition,)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token IDs."""
        encode_segment = self._memory.__getitem__
        raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array(
            [
                b"".join(map(encode_segment, self._stretches(text)))
                for text in raw_texts
            ],
            pa.binary(),
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token IDs to text."""
        rows = packed_ids.fill_null(b"").to_pylist()
        ids = np.frombuffer(b"".join(rows), "<u4")
        in_vocab = ids < len(self._offset_table)
        offsets = sizes_to_offsets(in_vocab)[
            sizes_to_offsets(np.array([len(row) // 4 for row in rows]))
        ]
        tokens = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), self._offset_table.take(ids[in_vocab])
        )
        if self._decodes_bytes:
            return pa.array(
                [
                    raw.decode(errors="replace")
                    for raw in pc.binary_join(tokens, b"").to_pylist()
                ]
            )
        return pc.binary_join(tokens, b" ").view(pa.string())

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self._split_words(self._normalize(text))]

    def _plain_letters(self) -> dict[int, str]:
        """Build a translation table to vocabulary symbols for Latin letters that don't split a word once normalised."""
        words_by_letter = {
            letter: self._words(f"a{letter}a") for letter in _LATIN_LETTERS
        }
        return {
            ord(letter): words[0][1:-1]
            for letter, words in words_by_letter.items()
            if len(words) == 1
        }

    def _encode_stretch(self, segment: bytes) -> bytes:
        text, ids = segment.decode(errors="replace"), []
        # Fast path: most segments are one Latin-script word plus at most one punctuation mark, and need only the
        # translation table.
        if (word_match := self._plain_word(text)) and len(
            self._around_special(text)
        ) == 1:
            if word_match[2]:
                return self._memory[segment[:-1]] + self._memory[segment[-1:]]
            return self._encode_word(text.translate(self._letters))
        for part in self._around_special(text):
            if part in self._special:
                ids.append(struct.pack("<I", self._special[part]))
            else:
                ids += map(self._encode_word, self._words(part))
        return b"".join(ids)

    def _encode_word(self, word: str) -> bytes:
        encoder, get_packed_id = self._encoder
        return b"".join(
            map(
                get_packed_id,
                encoder.encode(_mark_word_end(word) if self._suffix else word),
            )
        )

    @cached_property
    def _encoder(self) -> tuple[BacktrackingEncoder, Callable[[int], bytes]]:
        """The word encoder and a lookup from token rank to packed vocabulary ID."""

        def to_internal_token(token_text: str) -> str:
            stem = token_text.removesuffix(self._suffix)
            return _mark_word_end(stem) if stem and stem != token_text else token_text

        model = json.loads(self._definition)["model"]
        vocab = {
            to_internal_token(token_text): token_id
            for token_text, token_id in model["vocab"].items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (to_internal_token(left), to_internal_token(right)) for left, right in pairs
        ]
        encoder = BacktrackingEncoder(
            [symbol for symbol in vocab if len(symbol) == 1], merges
        )
        return (
            encoder,
            [
                struct.pack("<I", vocab[token]) for token in encoder.spellings
            ].__getitem__,
        )

    @cached_property
    def _offset_table(self) -> pa.Array:
        """Arrow binary array of each token's bytes, indexed by token ID."""
        vocab = json.loads(self._definition)["model"]["vocab"] | self._special
        token_bytes = [b""] * (max(vocab.values()) + 1)
        for token_text, token_id in vocab.items():
            is_byte_level = self._decodes_bytes and all(
                char in _CHAR_TO_BYTE for char in token_text
            )
            token_bytes[token_id] = (
                bytes(map(_CHAR_TO_BYTE.get, token_text))
                if is_byte_level
                else token_text.encode()
            )
        return to_binary(
            b"".join(token_bytes),
            sizes_to_offsets(np.array(list(map(len, token_bytes)))),
        )


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _WORD_END_OFFSET)
