"""Pack tokenised documents into training sequences using harmonic bin packing.

A piece larger than 1/(k+1) and at most 1/k of the capacity is in size class k, and a sequence of
that class holds exactly k pieces (Lee and Lee, "A simple on-line bin-packing algorithm", 1985).
This only requires counting pieces, so each shard of documents is packed independently.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.bpe import Tokenizer
from tallyhouse.llm.corpus import (
    MB,
    ROW_BYTES,
    TEXT,
    configure_arrow_batch_size,
    collapse_duplicate_rows,
)
from tallyhouse.operators.frames import aggregate, extend, project

_PIECES_SCHEMA = """doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    ids binary"""


class Piece(NamedTuple):
    doc: int
    start: int
    length: int


@dataclass(frozen=True)
class HarmonicPacker:
    capacity: int = 1024
    classes: int = 12
    """Number of size classes. The last also holds all shorter pieces and just concatenates them."""
    max_padding: float = 0.02
    """Maximum fraction of its slot that a piece may leave empty. Higher values mean fewer splits."""

    def __post_init__(self) -> None:
        if min(self.capacity, self.classes) < 1 or self.max_padding < 0:
            raise ValueError(
                "capacity and classes must be positive, and padding not negative"
            )

    def sequences(self, lengths: Iterable[int]) -> Iterator[tuple[Piece, ...]]:
        """Yield the pieces of each packed sequence, given the document lengths.

        Leftover pieces that cannot fill a sequence of their class are concatenated with small ones.
        """
        pieces_by_class: dict[int, list[Piece]] = defaultdict(list)
        for doc_index, length in enumerate(lengths):
            for piece in self._pieces(doc_index, length):
                pieces_by_class[
                    min(self.capacity // piece.length, self.classes)
                ].append(piece)
        small_pieces = pieces_by_class.pop(self.classes, [])
        leftover_pieces: list[Piece] = []
        for size_class, pieces in sorted(pieces_by_class.items()):
            num_packed = len(pieces) - len(pieces) % size_class
            yield from batched(pieces[:num_packed], size_class)
            leftover_pieces += pieces[num_packed:]
        yield from self._end_to_end(leftover_pieces + small_pieces)

    def _pieces(self, doc_index: int, length: int) -> Iterator[Piece]:
        """Split off full slots until the remainder nearly fills a slot of its class or is small."""
        start = 0
        while remaining := length - start:
            size_class = self.capacity // remaining
            fills_slot = size_class and remaining >= (1 - self.max_padding) * (
                self.capacity // size_class
            )
            piece_length = (
                remaining
                if fills_slot or size_class >= self.classes
                else self.capacity // (size_class + 1)
            )
            yield Piece(doc_index, start, piece_length)
            start += piece_length

    def _end_to_end(self, pieces: list[Piece]) -> Iterator[tuple[Piece, ...]]:
        sequence, free_capacity = [], self.capacity
        for doc_index, start, length in pieces:
            while piece_length := min(length, free_capacity):
                sequence.append(Piece(doc_index, start, piece_length))
                start = start + piece_length
                length = length - piece_length
                free_capacity = free_capacity - piece_length
                if not free_capacity:
                    yield tuple(sequence)
                    sequence, free_capacity = [], self.capacity
        if sequence:
            yield tuple(sequence)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    packer: HarmonicPacker = HarmonicPacker(),
    end_id: int = 0,
    shard_bytes: int = 12 * MB,
) -> DataFrame:
    """Tokenise each text, append `end_id`, and assign every token to exactly one sequence.

    Returns one row per piece: `doc_id`, `start` and `length` in the document, `doc_tokens`,
    `sequence_id`, `offset` in the sequence, and the token `ids` as little-endian 32-bit integers.
    Documents are sharded by hash and packed in id order, so the result depends only on the rows
    and task retries produce the same sequences. Sequence ids are unique but not consecutive.

    Empty or null text encodes to just `end_id`. Every row is packed, even with a null or duplicate
    id. Long texts span as many sequences as needed. Other columns are ignored, and empty input
    returns no rows.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = project(docs, doc_id="bigint(doc_id)", text=TEXT)
    texts, num_shards = collapse_duplicate_rows(texts, shard_bytes)

    def pack(shard: pa.Table) -> pa.Table:
        sort_order = pc.sort_indices(
            shard, [("doc_id", "ascending"), ("text", "ascending")]
        ).to_numpy()
        sorted_shard = shard.take(
            sort_order.repeat(shard["copies"].to_numpy()[sort_order])
        )
        return _pack_shard(sorted_shard, tokenizer, packer, end_id)

    return (
        _assign_shards(texts, num_shards, shard_bytes)
        .groupBy("shard")
        .applyInArrow(pack, _PIECES_SCHEMA)
    )


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into sequences with `sequence_id`, `n_tokens`, piece `offsets` and `ids`.

    Each sequence is padded to `capacity` unless its length is a power of two. Input rows are not
    deduplicated. Empty input returns no rows, and other columns are ignored.
    """
    sorted_pieces = "sort_array(collect_list(struct(offset, ids)))"
    sequences = aggregate(
        pieces, ["sequence_id"], n_tokens="sum(length)", pieces=sorted_pieces
    )
    concatenated_ids = "aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids))"
    num_bytes = f"int(4 * if(bit_count(n_tokens) = 1, n_tokens, greatest(n_tokens, {capacity})))"
    padded_ids = f"rpad({concatenated_ids}, {num_bytes}, X'{pad_id.to_bytes(4, 'little').hex()}')"
    return project(
        sequences, "sequence_id", "n_tokens", offsets="pieces.offset", ids=padded_ids
    )


def _assign_shards(texts: DataFrame, num_shards: int, shard_bytes: int) -> DataFrame:
    """Assign each row a `shard`, splitting `copies` that exceed one across consecutive shards."""
    texts_with_parts = extend(
        texts, parts=f"least(copies, ceil(copies * {ROW_BYTES} / {shard_bytes}))"
    )
    return project(
        project(texts_with_parts, "*", part="explode(sequence(0L, parts - 1))"),
        *("doc_id", "text"),
        copies="(copies + part) div parts",
        shard=f"(pmod(row, {num_shards}) + part) % {num_shards}",
    )


def _pack_shard(
    shard: pa.Table, tokenizer: Tokenizer, packer: HarmonicPacker, end_id: int
) -> pa.Table:
    encoded = tokenizer.encode(shard["text"])
    doc_ends = encoded.offsets.to_numpy()[1:]
    token_ids = np.insert(encoded.values.to_numpy().astype("<u4"), doc_ends, end_id)
    doc_tokens = np.diff(doc_ends, prepend=0).astype(np.int64) + 1

    placements = []
    for sequence_index, sequence in enumerate(packer.sequences(doc_tokens.tolist())):
        offset = 0
        for piece in sequence:
            placements.append((*piece, sequence_index, offset))
            offset += piece.length
    # In document order the pieces are contiguous in `token_ids`, allowing a zero-copy Arrow array.
    doc_index, start, length, sequence_index, offset = np.array(sorted(placements)).T
    byte_offsets = np.append(0, 4 * np.cumsum(length)).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(doc_index),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_index],
            "sequence_id": shard["shard"][0].as_py() << 32 | sequence_index,
            "offset": offset,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_index), buffers),
        }
    )
