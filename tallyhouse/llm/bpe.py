"""Byte-pair encoding (BPE) and decoding of text, configured by a `tokenizer.json` file.

Each task reads its partition in batches of a few megabytes, deduplicates the words in a batch and
applies the merges to all of them at once (see `pair_index`). Token ids match those of the
`tokenizers` library, which is used here only for Unicode handling.
"""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import lengths_to_bounds
from tallyhouse.llm.corpus import (
    BATCH_BYTES,
    TEXT,
    make_batch_udf,
    configure_arrow_batch_size,
    make_text_udf,
)
from tallyhouse.llm.pair_index import Merges, PairIndex
from tallyhouse.llm.texts import Bytes, iter_slices, is_whitespace, release_memory

# Word patterns for byte-level tokenizers: one keeps the leading space, the other drops whitespace.
_SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
# Outside these fully assigned ranges Unicode is still adding characters, so libraries may disagree.
_UNSAFE_CHARACTER_PATTERN = r"[^\x{0}-\x{36F}\x{3A3}-\x{52F}]"
_WORD_LIST_TYPE = pa.list_(pa.large_binary())
_CHUNK_BYTES_PER_BATCH = 2**17
"""Limits the number of words held as Python objects at once."""


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add an `ids` column with the token ids of each text, empty for an empty or null text.

    No tokens are added, and there is no truncation or padding. Special tokens that appear in the
    text map to their ids. All rows are preserved, including duplicates, and empty input gives empty
    output. Other columns pass through, but an existing `ids` column is replaced.
    """
    configure_arrow_batch_size(docs.sparkSession)
    encode_udf = make_text_udf(tokenizer.encode, "array<int>", BATCH_BYTES)
    return docs.withColumn("ids", encode_udf(F.expr(TEXT)))


def decode_ids(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode the `ids` column into a `decoded` text column, including special tokens.

    Unknown and null ids are skipped, and a null list decodes to an empty string. If the tokenizer
    has no decoder, tokens are joined with spaces. Lists are never truncated. All rows are
    preserved, including duplicates, and empty input gives empty output. Other columns pass through,
    but an existing `decoded` column is replaced.
    """
    configure_arrow_batch_size(df.sparkSession)
    decode_udf = make_batch_udf(tokenizer.decode, "binary")
    return df.withColumn("decoded", F.make_valid_utf8(decode_udf("ids").cast("string")))


class Tokenizer:
    """A byte-level BPE tokenizer, loaded once and serialized with the tasks that use it."""

    def __init__(self, config: dict) -> None:
        model = config["model"]
        added_tokens = config["added_tokens"]
        self._word = regex.compile(_get_word_pattern(config))
        no_vocab_config = {
            **config,
            "model": {**model, "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        hf_tokenizer = tokenizers.Tokenizer.from_str(json.dumps(no_vocab_config))
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer

        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = list(map(re.escape, longest_first))
        excluded_lead_bytes = _WHITESPACE_LEAD_BYTES + bytes(
            token.encode()[0] for token in self._special_ids
        )
        self._is_word_opener = ~np.isin(np.arange(256), list(excluded_lead_bytes))

        vocabulary = model["vocab"]
        alphabet = _byte_alphabet()
        word_suffix = model.get("end_of_word_suffix") or ""
        self._byte_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [vocabulary[char + word_suffix] for char in alphabet]
        )
        vocab_size = max([*vocabulary.values(), *self._special_ids.values()]) + 1
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merge_rules = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs
        ]
        self._merges = Merges(
            np.array(merge_rules, np.int32).reshape(-1, 3), vocab_size
        )

        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes: list[bytes | None] = [None] * (vocab_size + 1)
        for token, token_id in (vocabulary | self._special_ids).items():
            as_bytes = config["decoder"] and token not in self._special_ids
            id_to_bytes[token_id] = (
                token.translate(char_to_byte).encode("latin1") if as_bytes else token
            )
        self._spellings = pa.array(id_to_bytes, pa.binary())
        self._separator = b"" if config["decoder"] else b" "

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Tokenizer:
        """Load a tokenizer file from `folder`, which defaults to `$TOKENIZER_DIR`."""
        return cls(
            json.loads(Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())
        )

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null."""
        chunks, chunk_offsets = self._chunks(Bytes(texts))
        release_memory()
        distinct_chunks = chunks.dictionary.cast(pa.large_string())
        word_batches = map(
            self._words, iter_slices(distinct_chunks, _CHUNK_BYTES_PER_BATCH)
        )
        chunk_words = pa.chunked_array(word_batches, _WORD_LIST_TYPE).combine_chunks()
        words = chunk_words.flatten().dictionary_encode()
        release_memory()
        ids_per_word = self._encode_words(words.dictionary)
        release_memory()
        ids_per_chunk = _joined(
            ids_per_word, words.indices, chunk_words.offsets.to_numpy()
        )
        return _joined(ids_per_chunk, chunks.indices, chunk_offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._spellings.take(
            np.where(flat_ids < 0, unknown_id, np.minimum(flat_ids, unknown_id))
        )
        offsets = lengths_to_bounds(ids.value_lengths().fill_null(0).to_numpy())
        offsets -= np.flatnonzero(tokens.is_null()).searchsorted(offsets)
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens.drop_null())
        return pc.binary_join(token_lists, self._separator)

    def _chunks(self, content: Bytes) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into independently encodable chunks; return them with per-text offsets.

        Splitting at the last whitespace before a word is safe because no word extends back past it.
        """
        space_indices = np.flatnonzero(is_whitespace(content.data[:-1]))
        is_boundary = np.zeros(len(content.data) + 1, dtype=bool)
        is_boundary[space_indices] = self._is_word_opener[
            content.data[space_indices + 1]
        ]
        is_boundary[content.bounds - 1] = False
        is_boundary[content.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        return content.split_at(
            boundaries
        ).dictionary_encode(), boundaries.searchsorted(content.bounds)

    def _words(self, chunks: pa.Array) -> pa.ListArray:
        """Pre-tokenize each chunk into words and special tokens."""
        raw_texts = texts = chunks.to_numpy(zero_copy_only=False)
        if self._normalizer is not None:
            texts = map(self._normalizer.normalize_str, raw_texts)
        chunk_words = list(map(tuple, map(self._word.findall, texts)))
        fallback_pattern = "|".join([_UNSAFE_CHARACTER_PATTERN, *self._specials])
        for chunk_index in np.flatnonzero(
            pc.match_substring_regex(chunks, fallback_pattern)
        ):
            chunk_words[chunk_index] = self._careful_words(raw_texts[chunk_index])
        return pa.array(chunk_words, _WORD_LIST_TYPE)

    def _careful_words(self, chunk: str) -> list[str | bytes]:
        """Split on special tokens, then pre-tokenize the rest with the `tokenizers` library.

        Special tokens are prefixed with 0xFF, a byte that never occurs in valid UTF-8.
        """
        parts = (
            re.split(f"({'|'.join(self._specials)})", chunk)
            if self._specials
            else [chunk]
        )
        words: list[str | bytes] = []
        for part in parts:
            if part in self._special_ids:
                words.append(b"\xff" + part.encode())
            else:
                text = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                words += [
                    text[slice(*span)]
                    for _, span in self._splitter.pre_tokenize_str(text)
                ]
        return words

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        content = Bytes(words)
        word_break = self._merges.word_break
        ids = self._byte_ids[content.data]
        last_byte_indices = content.bounds[1:] - 1
        ids[last_byte_indices] = self._last_byte_ids[content.data[last_byte_indices]]
        symbols = np.insert(ids, content.bounds, word_break)
        keep_mask = np.ones(len(symbols), dtype=bool)
        for word_index in np.flatnonzero(content.data[content.bounds[:-1]] == 0xFF):
            start, end = content.bounds[word_index : word_index + 2] + word_index + 1
            symbols[start] = self._special_ids[words[word_index].as_py()[1:].decode()]
            keep_mask[start + 1 : end] = False

        merged = PairIndex(symbols[keep_mask], self._merges).merged()
        break_indices = np.flatnonzero(merged == word_break)
        offsets = (break_indices - np.arange(len(break_indices))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, merged[merged != word_break])


def _joined(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Gather `lists` at `indices` and concatenate each group delimited by `offsets`."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(offsets), gathered.values)


def _byte_alphabet() -> list[str]:
    """Map bytes to characters: printable Latin-1 maps to itself, the rest to U+0100 onwards."""
    substitutes = map(chr, range(0x100, 0x200))
    latin1_chars = map(chr, range(0x100))
    return [
        c if c.isprintable() and c != " " else next(substitutes) for c in latin1_chars
    ]


def _get_word_pattern(config: dict) -> str:
    """Return the tokenizer's word regex. Raise ValueError if it uses an unsupported feature."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *split_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    bare_word_split = dict(
        type="Split",
        pattern={"Regex": _BARE_WORD_PATTERN},
        behavior="Removed",
        invert=True,
    )
    collapse_whitespace = dict(type="Replace", pattern={"Regex": r"\s+"}, content=" ")
    allowed_normalizers = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        *([collapse_whitespace] if split_steps else []),
    ]
    normalizer = config["normalizer"] or {"normalizers": []}
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    supported = {
        "model": model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "pre-tokenizer": last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and split_steps
        == ([] if last_step.get("use_regex", True) else [bare_word_split]),
        "normalizer": all(
            s in allowed_normalizers
            for s in normalizer.get("normalizers", [normalizer])
        ),
        "decoder": not config["decoder"] or config["decoder"]["type"] == "ByteLevel",
        "added tokens": not any(
            token[f] for token in config["added_tokens"] for f in flags
        ),
    }
    if unsupported := [
        component for component, is_supported in supported.items() if not is_supported
    ]:
        raise ValueError(f"unsupported in this tokenizer: {', '.join(unsupported)}")
    return _BARE_WORD_PATTERN if split_steps else _SPACE_PREFIXED_WORD_PATTERN
