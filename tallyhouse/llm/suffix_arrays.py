"""Byte-level exact substring deduplication across documents, using suffix arrays.

Spark partitions candidate text into shards so that equal substrings are always co-located (see
`repeats`). Each shard sorts its suffixes (see `difference_cover`), which makes duplicates adjacent,
and then compares the prefixes of neighbouring suffixes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import run_minima
from tallyhouse.llm.corpus import MB, TEXT_BYTES, make_batch_udf
from tallyhouse.llm.difference_cover import suffix_array
from tallyhouse.llm.repeats import TaskLimits, kept_parts, with_repeated_spans
from tallyhouse.llm.texts import Bytes

_WHITESPACE_BYTES = frozenset(b" \t\n\v\f\r")


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, sizes: TaskLimits = TaskLimits()
) -> DataFrame:
    """Remove substrings of `min_bytes` UTF-8 bytes found in a document with a smaller `doc_id`.

    Adds `removed`, the maximal `{start, end}` byte spans; `kept_bytes`, the remaining bytes; and
    `kept_text`, the words that overlap no span, with their whitespace. Words are delimited by ASCII
    whitespace and are never split or concatenated. Matches are computed on the original input, may
    overlap, and never cross document boundaries.

    Texts shorter than `min_bytes`, null texts (treated as empty) and rows with a null id are left
    intact. A document is not deduplicated against itself or other rows with the same id. Long texts
    are searched in full, which takes tens of bytes of task memory per input byte.
    All rows are preserved, including duplicates, and empty input gives empty output. Existing
    columns are preserved unless an added column has the same name.
    """
    docs_with_spans = with_repeated_spans(
        docs, Bytes, min_bytes, repeated_suffixes, sizes
    )
    udf_args = (F.expr(TEXT_BYTES), "removed")
    return docs_with_spans.withColumns(
        {
            "kept_bytes": make_batch_udf(_remove_byte_spans, "binary")(*udf_args),
            "kept_text": make_batch_udf(_remove_overlapping_words_batch, "string")(
                *udf_args
            ),
        }
    )


def repeated_suffixes(stretches: Bytes, doc_ids: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of suffixes whose first `length` bytes also occur in an earlier document."""
    data = stretches.data
    segment_lengths = np.diff(stretches.bounds)
    is_long_enough = (
        np.repeat(stretches.bounds[1:], segment_lengths) - np.arange(len(data))
        >= length
    )
    suffixes = suffix_array(data.astype(np.int64) + 1)
    suffixes = suffixes[is_long_enough[suffixes]]

    prefixes = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
    is_new_prefix = np.ones(len(suffixes), dtype=bool)
    batch_size = MB // length + 1
    for offset in range(0, len(suffixes), batch_size):
        batch = prefixes[suffixes[offset : offset + batch_size + 1]]
        is_new_prefix[offset + 1 : offset + batch_size + 1] = batch[1:] != batch[:-1]

    suffix_doc_ids = np.repeat(doc_ids, segment_lengths)[suffixes]
    is_repeated = np.zeros(len(data), dtype=bool)
    is_repeated[suffixes] = suffix_doc_ids > run_minima(
        suffix_doc_ids, np.flatnonzero(is_new_prefix)
    )
    return is_repeated


def _remove_byte_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    parts_per_text = map(kept_parts, texts.to_pylist(), removed.to_pylist())
    return pa.array([b"".join(parts) for parts in parts_per_text], pa.binary())


def _remove_overlapping_words_batch(texts: pa.Array, removed: pa.Array) -> pa.Array:
    return pa.array(
        map(_remove_overlapping_words, texts.to_pylist(), removed.to_pylist()),
        pa.string(),
    )


def _remove_overlapping_words(text: bytes, removed: list[dict[str, int]]) -> str:
    def is_within_word(position: int) -> bool:
        return 0 < position < len(text) and _WHITESPACE_BYTES.isdisjoint(
            text[position - 1 : position + 1]
        )

    output = bytearray()
    bounds = [
        0,
        *(offset for span in removed for offset in (span["start"], span["end"])),
        len(text),
    ]
    for start, end in zip(bounds[::2], bounds[1::2]):
        while start < end and is_within_word(start):
            start += 1
        while start < end and is_within_word(end):
            end -= 1
        if start < end:
            needs_separator = output and _WHITESPACE_BYTES.isdisjoint(
                [output[-1], text[start]]
            )
            output += b" " + text[start:end] if needs_separator else text[start:end]
    return output.decode(errors="ignore")
