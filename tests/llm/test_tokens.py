"""Test encoding against the `tokenizers` library and packing by round trip. Texts are synthetic."""

import json
import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.bpe import Tokenizer, decode_ids, encode_texts
from tallyhouse.llm.packing import (
    HarmonicPacker,
    pack_documents,
    build_padded_sequences,
)
from tallyhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.support import make_documents, generate_text, with_conflicting_columns
from tests.support import rows

FRAGMENTS = (
    *"   \n\n\t\r\v\f\x1c\x85\xa0 　\0'.!<|>0179aaaesAZÉßİΣſ́«語😀",
    *(
        "'s",
        "'LL",
        "the",
        "ΟΔΟΣ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ),
)


@cache
def both(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    return Tokenizer.load(name), tokenizers.Tokenizer.from_file(str(path))


def reference_token_ids(name, texts):
    return [
        encoding.ids
        for encoding in both(name)[1].encode_batch(texts, add_special_tokens=False)
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_encode_and_decode_match_reference_tokenizer(name):
    rng = random.Random(6)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(4000)]
    code_points = [*range(0x3000), *rng.sample(range(0xE000, 0x20000), 3000)]
    texts += [f"a{chr(code_point)}1 {chr(code_point)}." for code_point in code_points]
    texts += ["a" * length for length in range(40)] + [
        "ab" * 20_000,
        "!" * 999,
        " " * 99 + "x",
    ]
    tokenizer, reference = both(name)
    ids = tokenizer.encode(pa.array(texts))
    expected = reference_token_ids(name, texts)
    assert ids.to_pylist() == expected
    decoded = [text.decode() for text in tokenizer.decode(ids).to_pylist()]
    assert decoded == reference.decode_batch(expected, skip_special_tokens=False)
    assert tokenizer.encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_byte_level_round_trip_is_lossless(spark):
    texts = [None, "", " Héllo\n\n😀 <|endoftext|>", generate_text("long", 200_000)]
    docs = with_conflicting_columns(
        make_documents(spark, [*enumerate(texts), (2, texts[2]), (None, "x")])
    )
    tokenizer, _ = both(BYTE_TOKENIZER)
    result_df = decode_ids(encode_texts(docs, tokenizer), tokenizer)
    assert rows(result_df, "decoded = coalesce(text, '')") == [(True,)] * 6
    assert (
        decode_ids(
            encode_texts(make_documents(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    tokenizer, reference = both(BYTE_TOKENIZER)
    truncated_ids = reference_token_ids(BYTE_TOKENIZER, ["a😀"])[0][:-1]
    malformed_ids = [None, [-1, 64, None, 10**6], truncated_ids]
    ids_df = make_documents(spark, enumerate(malformed_ids), "n int, ids array<int>")
    assert rows(decode_ids(ids_df, tokenizer), "n", "decoded") == list(
        enumerate(["", "a", reference.decode(truncated_ids)])
    )


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(Path(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER).read_bytes())
    with pytest.raises(ValueError, match="pre-tokenizer, normalizer"):
        Tokenizer(config | {"pre_tokenizer": None, "normalizer": {"type": "Strip"}})
    config["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="later merge"):
        Tokenizer(config)


def test_sequence_of_size_class_k_holds_k_documents():
    packer = HarmonicPacker(capacity=12, classes=5, max_padding=1)
    sequences = packer.sequences([7, 5, 4, 6, 4, 4, 12, 5, 1])
    lengths = [[piece.length for piece in sequence] for sequence in sequences]
    assert lengths == [[7], [12], [5, 6], [4, 4, 4], [5, 1]]


@settings(deadline=None)
@given(st.lists(st.integers(1, 3000), max_size=200), st.sampled_from([1, 7, 1024]))
def test_packs_every_token_once_with_bounded_padding(lengths, capacity):
    sequences = list(HarmonicPacker(capacity).sequences(lengths))
    packed_lengths = [0] * len(lengths)
    for doc, start, length in sorted(
        piece for sequence in sequences for piece in sequence
    ):
        assert start == packed_lengths[doc] and length > 0
        packed_lengths[doc] += length
    assert packed_lengths == lengths
    sizes = [sum(piece.length for piece in sequence) for sequence in sequences]
    assert max(sizes, default=0) <= capacity
    assert capacity < 1024 or min(sizes[:-1], default=capacity) >= 0.97 * capacity


def test_packing_is_lossless_and_independent_of_partitioning(spark):
    docs = [(n, generate_text(n, 3 * n)) for n in range(60)] + [
        (70, None),
        (71, generate_text("long", 20_000)),
    ]
    docs += [(72, "twice"), (72, "twice"), (None, "no id")]
    df, (tokenizer, _) = with_conflicting_columns(make_documents(spark, docs)), both(
        BYTE_TOKENIZER
    )
    options = {
        "packer": HarmonicPacker(capacity=100),
        "end_id": 7,
        "shard_bytes": 40_000,
    }
    pieces = pack_documents(df, tokenizer, **options)
    assert rows(pieces) == rows(pack_documents(df.repartition(5), tokenizer, **options))

    sequences = {
        row.sequence_id: row for row in build_padded_sequences(pieces, 100, 9).collect()
    }
    for row in sequences.values():
        padding = [] if row.n_tokens.bit_count() == 1 else [9] * (100 - row.n_tokens)
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == padding
    packed_tokens = Counter()
    for piece in pieces.collect():
        ids = np.frombuffer(
            sequences[piece.sequence_id].ids, "<u4", piece.length, 4 * piece.offset
        )
        packed_tokens.update(
            (piece.doc_id, *token) for token in enumerate(ids.tolist(), piece.start)
        )
    encoded = zip(
        docs, reference_token_ids(BYTE_TOKENIZER, [text or "" for _, text in docs])
    )
    assert packed_tokens == Counter(
        (d[0], *token) for d, ids in encoded for token in enumerate([*ids, 7])
    )
    assert (
        build_padded_sequences(
            pack_documents(make_documents(spark, []), tokenizer)
        ).collect()
        == []
    )


def test_duplicate_rows_exceeding_shard_size_are_fully_packed_across_shards(spark):
    text, (tokenizer, _) = generate_text("flood", 40), both(BYTE_TOKENIZER)
    docs = [(1, text)] * 1001 + [(None, None)] * 999 + [(2, text)]
    pieces = pack_documents(make_documents(spark, docs), tokenizer, shard_bytes=20_000)
    token_count = len(reference_token_ids(BYTE_TOKENIZER, [text])[0]) + 1
    totals = dict(pieces.groupBy("doc_id").sum("length").collect())
    assert totals == {1: 1001 * token_count, 2: token_count, None: 999}
    docs_per_shard = Counter(
        rows(pieces.filter("doc_id = 1 AND start = 0"), "sequence_id >> 32")
    )
    assert max(docs_per_shard.values()) * len(text.encode()) <= 20_000


def test_packing_query_packs_reference_ids_without_gaps(spark, sample):
    doc_ids, texts = zip(*rows(queries.read_table(spark, sample), "doc_id", "text"))
    encoded = (
        np.array([*ids, 0], "<u4")
        for ids in reference_token_ids(BYTE_TOKENIZER, list(texts))
    )
    ids_by_doc = dict(zip(doc_ids, encoded))
    seq_lengths = defaultdict(int)
    for piece in sorted(
        queries.packed_pieces(spark, sample).collect(), key=lambda p: p.offset
    ):
        ids = ids_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        assert (piece.doc_tokens, piece.offset) == (
            len(ids),
            seq_lengths[piece.sequence_id],
        )
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) == 1024
    assert (
        sum(seq_lengths.values())
        == sum(map(len, ids_by_doc.values()))
        >= 0.995 * 1024 * len(seq_lengths)
    )


def test_round_trip_query_digests_match_reference_tokenizer(spark, sample):
    doc_ids, texts = zip(*rows(queries.read_table(spark, sample), "doc_id", "text"))
    encoded = reference_token_ids(WORD_TOKENIZER, list(texts))
    decoded = both(WORD_TOKENIZER)[1].decode_batch(encoded, skip_special_tokens=False)
    assert rows(queries.token_round_trip(spark, sample)) == [
        (
            n,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for n, ids, text in zip(doc_ids, encoded, decoded)
    ]
