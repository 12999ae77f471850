"""Passage-level deduplication across documents, using relative Lempel-Ziv parsing.

A text is parsed into *factors*, each a copy of a word sequence in a reference (Kuruppu, Puglisi and
Zobel, 2010). Here the reference is all earlier documents. Spark splits it into blocks and shuffles
each text segment to the shard that holds every block it could match (see `repeats`).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.corpus import MB, TEXT_BYTES, make_batch_udf, make_text_udf
from tallyhouse.llm.difference_cover import suffix_array
from tallyhouse.llm.repeats import TaskLimits, kept_parts, with_repeated_spans
from tallyhouse.llm.texts import Words


class Factor(NamedTuple):
    """A match in which the `length` words at offset `start` equal those at offset `source`."""

    start: int
    source: int
    length: int


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    sizes: TaskLimits = TaskLimits(shard_bytes=2 * MB),
) -> DataFrame:
    """Remove every run of `min_words` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly. Adds `n_words`; `removed`, the maximal
    `{start, end}` spans as word offsets; and `kept_text`, the text without those words and their
    trailing whitespace. Passages are matched against the original input and may overlap.

    Shorter texts, null texts (treated as empty) and rows with a null id are left intact. A document
    is never matched against itself or another row with the same id. Long texts are parsed whole,
    which takes tens of bytes of task memory per byte of text.

    All rows are preserved, including duplicates, and empty input returns no rows. Other columns
    pass through, unless an output column has the same name.
    """
    with_spans = with_repeated_spans(docs, Words, min_words, factored_windows, sizes)
    text = F.expr(TEXT_BYTES)
    return with_spans.withColumns(
        {
            "n_words": make_text_udf(_count_words, "long")(text),
            "kept_text": make_batch_udf(_remove_word_spans, "string")(text, "removed"),
        }
    )


def factored_windows(blocks: Words, doc_ids: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions that start a `length`-word window within a single factor."""
    reference = ReferenceIndex(blocks.names(), blocks.bounds, doc_ids, length)
    is_repeated = np.zeros(blocks.bounds[-1], dtype=bool)
    for factor in reference.parse():
        is_repeated[factor.start : factor.start + factor.length - length + 1] = True
    return is_repeated


class ReferenceIndex:
    """A suffix array index over blocks of words, each from a single document.

    Among suffixes from earlier documents, the longest common prefix is with the nearest one on
    either side in suffix array order, so finding the longest factor takes only two comparisons.
    """

    def __init__(
        self,
        words: np.ndarray,
        bounds: np.ndarray,
        doc_ids: np.ndarray,
        min_length: int,
    ) -> None:
        blocks = np.arange(len(doc_ids))
        # A unique sentinel after each block stops matches from crossing block boundaries.
        self._words = np.insert(words, bounds[1:], words.max() + 1 + blocks)
        self._block = np.repeat(blocks, np.diff(bounds) + 1)
        self._ends = bounds[1:] + blocks + 1
        self._min_length = min_length

        suffixes = suffix_array(self._words)
        self._sources = np.empty((2, len(suffixes)), dtype=np.int64)
        for sources, order in zip(self._sources, (suffixes, suffixes[::-1])):
            sources[order] = np.append(order, -1)[
                _previous_smaller(doc_ids[self._block[order]])
            ]
        # Hashes are only a prefilter to skip literals; every factor is verified word by word.
        padded = np.append(arrays.mix(self._words), np.zeros(min_length - 1, np.uint64))
        hashes = arrays.window_hashes(padded, min_length)
        is_candidate = (self._sources >= 0) & (hashes[self._sources] == hashes)
        self._hits = np.flatnonzero(is_candidate.any(axis=0))

    def parse(self) -> Iterator[Factor]:
        """Greedily factorize each block against blocks of earlier documents, skipping literals.

        Resuming at the end of a factor would miss a passage that starts inside the factor and
        extends past it, so the windows that span each factor boundary are checked first.
        """
        hit_index = 0
        while hit_index < len(self._hits):
            start = self._hits[hit_index]
            length, source = max(
                (self._agreement(start, s), s) for s in self._sources[:, start]
            )
            if length >= self._min_length:
                yield Factor(
                    start - self._block[start], source - self._block[source], length
                )
            hit_index = max(
                hit_index + 1,
                self._hits.searchsorted(start + length - self._min_length + 1),
            )

    def _agreement(self, start: int, source: int) -> int:
        """Return the common prefix length of two suffixes in words, or 0 if there is no source."""
        if source < 0:
            return 0
        max_length = min(self._ends[self._block[pos]] - pos for pos in (start, source))
        return (
            self._words[start : start + max_length]
            != self._words[source : source + max_length]
        ).argmax()


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest preceding smaller value for each position, or -1 if none."""
    previous = np.arange(-1, len(values) - 1)
    pending = np.arange(1, len(values))
    while len(pending):
        pending = pending[values[previous[pending]] >= values[pending]]
        previous[pending] = previous[previous[pending]]
        pending = pending[previous[pending] >= 0]
    return previous


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(np.diff(Words(texts).bounds))


def _remove_word_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    cleaned = texts.to_pylist()
    for row, spans in enumerate(removed.to_pylist()):
        if spans:
            offsets = np.append(
                Words(pa.array([cleaned[row]])).starts, len(cleaned[row])
            )
            byte_spans = [
                {key: offsets[word_index] for key, word_index in span.items()}
                for span in spans
            ]
            cleaned[row] = b"".join(kept_parts(cleaned[row], byte_spans))
    return pa.array([text.decode(errors="replace") for text in cleaned], pa.string())
