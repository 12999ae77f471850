"""Flat byte and word array views of a text batch, for vectorized processing without Python loops."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import lengths_to_bounds, mix, concat_ranges, find_runs


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def release_memory() -> None:
    """Release unused memory pooled by Arrow and NumPy, as neither can reuse the other's pool."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: spaces, tabs, line breaks and form feeds."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Bytes:
    """UTF-8 buffer of non-null texts, where text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        texts = whole(texts.cast(pa.large_binary()))
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]

    def hashes(self) -> np.ndarray:
        return self.data

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        data = self.data.tobytes()
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def split_at(self, offsets: np.ndarray) -> pa.Array:
        """Return zero-copy slices between consecutive `offsets`, which must be ascending."""
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words:
    """Texts tokenized on ASCII whitespace, where text `i` has words `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        self.bytes = Bytes(texts)
        in_word = ~is_whitespace(self.bytes.data)
        continues_word = np.zeros(len(in_word) + 1, dtype=bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.bytes.bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.bytes.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        padded = np.append(self.bytes.data, np.zeros(8, np.uint8))
        blocks = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            unused_bits = (64 - 8 * np.minimum(remaining, 8)).astype(np.uint64)
            return mix(mix(blocks[starts] << unused_bits) + remaining.astype(np.uint64))

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        num_tail_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, num_tail_blocks)
        offsets = 8 * concat_ranges(np.ones_like(num_tail_blocks), num_tail_blocks)
        tail_hashes = hash_blocks(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_bounds(num_tail_blocks)[:-1]
        )
        return hashes

    def names(self) -> np.ndarray:
        """Dictionary-encode the words as 1-based token IDs, valid only within this batch."""
        offsets = np.append(0, np.column_stack([self.starts, self.ends]))
        words = self.bytes.split_at(offsets).take(np.arange(1, len(offsets) - 1, 2))
        return words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words in each range, joined by single spaces."""
        raw_excerpts = self.bytes.excerpts(self.starts[starts], self.ends[ends - 1])
        return [b" ".join(excerpt.split()) for excerpt in raw_excerpts]


def iter_slices(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of roughly `target_bytes` each, without splitting any text."""
    for start, count in zip(*find_runs(Bytes(texts).bounds[:-1] // target_bytes)):
        yield texts.slice(start, count)
