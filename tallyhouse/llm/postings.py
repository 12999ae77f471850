"""A task-local inverted index shard: posting lists, term-pair maxima and MaxScore search over both.

Documents have 0-based indices within a shard. A term's posting list holds the ascending indices of
the documents that contain it, each with an impact: the term's contribution to that document's score
per unit of weight. The empty term, which never occurs in text, is reserved: its list stores the
document ids, and its `df` (document frequency) is the number of documents with at least one term.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import lengths_to_bounds, concat_ranges, find_runs
from tallyhouse.llm.texts import Bytes, Words

DOC_IDS_TERM = ""
MAX_DOCUMENTS = 2**16

_NUMBER = np.dtype("<u2")
_IMPACT = np.dtype("<i4")
_ID = np.dtype("<i8")
_PROBES_PER_BATCH = 2**19
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        n if n > 0x7F else ord(chr(n).lower() if chr(n).isalnum() else " ")
        for n in range(256)
    ],
    np.uint8,
)


class BM25Scorer(NamedTuple):
    """Parameters for integer BM25, which keeps scores independent of summation order."""

    saturation: int = 12
    """k1 in tenths."""
    length_share: int = 25
    """b in hundredths."""


class JointMaxima(NamedTuple):
    """Maximum impacts over the documents containing both terms of a pair, or 0 if there are none."""

    first: int
    second: int
    sum: int


def extract_terms(texts: pa.Array) -> Words:
    """Tokenise into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A to Z."""
    normalised = Bytes(texts)
    normalised.data = _BYTE_NORMALIZATION_TABLE[normalised.data]
    return Words(normalised.split_at(normalised.bounds))


def shard_lists(
    doc_ids: np.ndarray,
    texts: pa.Array,
    documents: int,
    length: int,
    scoring: BM25Scorer,
) -> dict[str, pa.Array]:
    """Build posting lists for `texts` as columns `term`, `df`, `max_impact`, `docs` and `impacts`.

    `documents` and `length` are the document count and total term count of the whole corpus.
    """
    words = extract_terms(texts)
    doc_lengths = np.diff(words.bounds)
    split_offsets = np.append(0, np.column_stack([words.starts, words.ends]))
    terms = (
        words.bytes.split_at(split_offsets)
        .take(np.arange(1, len(split_offsets) - 1, 2))
        .dictionary_encode()
    )
    posting_keys = terms.indices.to_numpy().astype(np.int64) * MAX_DOCUMENTS
    posting_keys, tf = np.unique(
        posting_keys + np.repeat(np.arange(len(doc_lengths)), doc_lengths),
        return_counts=True,
    )
    term_indices, doc_indices = np.divmod(posting_keys, MAX_DOCUMENTS)

    b_percent = scoring.length_share
    length_norms = np.array(
        [
            100 - b_percent + b_percent * n * documents // length
            for n in doc_lengths.tolist()
        ]
    )
    impacts = 10**9 * tf // (1000 * tf + scoring.saturation * length_norms[doc_indices])
    starts, doc_freqs = find_runs(term_indices)
    packed_ids = pa.array([doc_ids.astype(_ID).tobytes()])
    return {
        "term": pa.concat_arrays(
            [terms.dictionary.cast(pa.string()), pa.array([DOC_IDS_TERM])]
        ),
        "df": pa.array(np.append(doc_freqs, np.count_nonzero(doc_lengths)), pa.int32()),
        "max_impact": pa.array(
            np.append(np.maximum.reduceat(impacts, starts), 0), pa.int32()
        ),
        "docs": pa.concat_arrays(
            [_to_binary_array(doc_indices.astype(_NUMBER), doc_freqs), packed_ids]
        ),
        "impacts": _to_binary_array(impacts.astype(_IMPACT), np.append(doc_freqs, 0)),
    }


def _to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = (lengths_to_bounds(lengths) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


class Shard:
    """A subset of a shard's posting lists, including `DOC_IDS_TERM`, with optional pair maxima."""

    def __init__(
        self,
        posting_lists: pa.Table,
        pair_maxima: dict[tuple[str, str], JointMaxima] | None = None,
    ) -> None:
        is_doc_ids_row = pc.equal(posting_lists["term"], DOC_IDS_TERM)
        self.doc_ids = np.frombuffer(
            posting_lists["docs"].filter(is_doc_ids_row)[0].as_py(), _ID
        )
        posting_lists = posting_lists.filter(pc.invert(is_doc_ids_row))
        self._number = {
            term: term_index
            for term_index, term in enumerate(posting_lists["term"].to_pylist())
        }
        self._maxima = posting_lists["max_impact"].to_pylist()
        self._bounds = lengths_to_bounds(posting_lists["df"].to_numpy())
        self._docs = np.frombuffer(Bytes(posting_lists["docs"]).data.tobytes(), _NUMBER)
        self._impacts = np.frombuffer(
            Bytes(posting_lists["impacts"]).data.tobytes(), _IMPACT
        )
        self._pairs = pair_maxima or {}
        self.postings_read = 0
        """Total number of postings scanned or probed by all searches so far."""

    def joint_maxima(
        self, pairs: Sequence[tuple[str, str]]
    ) -> dict[tuple[str, str], JointMaxima]:
        """Intersect posting lists to get the maxima of each pair with both terms in this shard."""
        pairs = [
            pair
            for pair in pairs
            if pair[0] in self._number and pair[1] in self._number
        ]
        term_indices = np.array(
            [[self._number[term] for term in pair] for pair in pairs], np.int64
        )
        term_indices = term_indices.reshape(-1, 2)
        doc_freqs = np.diff(self._bounds)
        is_swapped = doc_freqs[term_indices[:, 1]] < doc_freqs[term_indices[:, 0]]
        shorter, longer = np.where(is_swapped, term_indices.T[::-1], term_indices.T)
        posting_keys = (
            np.repeat(np.arange(len(doc_freqs)) * MAX_DOCUMENTS, doc_freqs) + self._docs
        )
        maxima = np.zeros((3, len(pairs)), _IMPACT)
        for batch_start, batch_size in zip(
            *find_runs(np.cumsum(doc_freqs[shorter]) // _PROBES_PER_BATCH)
        ):
            batch_terms = shorter[batch_start : batch_start + batch_size]
            pair_indices = np.repeat(
                np.arange(batch_start, batch_start + batch_size), doc_freqs[batch_terms]
            )
            shorter_positions = concat_ranges(
                self._bounds[batch_terms], doc_freqs[batch_terms]
            )
            probe_keys = (
                longer[pair_indices] * MAX_DOCUMENTS + self._docs[shorter_positions]
            )
            longer_positions = np.minimum(
                posting_keys.searchsorted(probe_keys), len(posting_keys) - 1
            )
            matches = np.flatnonzero(posting_keys[longer_positions] == probe_keys)
            shorter_impacts = self._impacts[shorter_positions[matches]]
            longer_impacts = self._impacts[longer_positions[matches]]
            for max_impacts, impacts in zip(
                maxima,
                (shorter_impacts, longer_impacts, shorter_impacts + longer_impacts),
            ):
                np.maximum.at(max_impacts, pair_indices[matches], impacts)
        maxima[:2] = np.where(is_swapped, maxima[1::-1], maxima[:2])
        return dict(zip(pairs, map(JointMaxima._make, maxima.T.tolist())))

    def best(
        self, terms: Sequence[str], weights: Sequence[int], count: int, floor: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores of documents reaching `floor`, including the top `count` and ties.

        The highest-weighted terms must come first. Their posting lists are scanned in full while
        an unseen document could still reach the score threshold, which rises during the scan. The
        remaining lists are only probed for candidates that can still reach it.
        """
        query_terms = [
            (term, weight)
            for term, weight in zip(terms, weights)
            if term in self._number
        ]
        upper_bounds = self._reach(query_terms)
        scores = np.zeros(len(self.doc_ids), np.int64)
        num_essential = 0
        while upper_bounds[num_essential] >= floor:
            docs, impacts, weight = self._list(*query_terms[num_essential])
            scores[docs] = updated_scores = scores[docs] + impacts * weight
            if len(docs) >= count:
                floor = max(floor, np.partition(updated_scores, -count)[-count])
            self.postings_read += len(docs)
            num_essential += 1

        candidates = np.flatnonzero(
            scores >= floor - upper_bounds[num_essential]
        ).astype(_NUMBER)
        scores = scores[candidates]
        for i in range(num_essential, len(query_terms)):
            if not len(candidates):
                break
            docs, impacts, weight = self._list(*query_terms[i])
            positions = docs[:-1].searchsorted(candidates)
            scores += (docs[positions] == candidates) * impacts[positions] * weight
            self.postings_read += len(candidates)
            is_competitive = scores >= floor - upper_bounds[i + 1]
            candidates = candidates[is_competitive]
            scores = scores[is_competitive]
        return self.doc_ids[candidates], scores

    def _list(self, term: str, weight: int) -> tuple[np.ndarray, np.ndarray, np.int64]:
        term_index = self._number[term]
        span = slice(self._bounds[term_index], self._bounds[term_index + 1])
        return self._docs[span], self._impacts[span], np.int64(weight)

    def _reach(self, query_terms: Sequence[tuple[str, int]]) -> list[int]:
        """Compute a score upper bound for each suffix of the terms, using the tightest pairing."""
        term_bounds = [
            weight * self._maxima[self._number[term]] for term, weight in query_terms
        ]
        upper_bounds = [0] * (len(query_terms) + 1)
        for i in reversed(range(len(query_terms))):
            upper_bounds[i] = term_bounds[i] + upper_bounds[i + 1]
            if i + 1 < len(query_terms):
                (first_term, first_weight), (second_term, second_weight) = sorted(
                    query_terms[i : i + 2]
                )
                if maxima := self._pairs.get((first_term, second_term)):
                    bound_reduction = min(first_weight, second_weight) * (
                        maxima.first + maxima.second - maxima.sum
                    )
                    joint_bound = (
                        first_weight * maxima.first
                        + second_weight * maxima.second
                        - bound_reduction
                    )
                    paired_suffix_bound = (
                        max(joint_bound, *term_bounds[i : i + 2]) + upper_bounds[i + 2]
                    )
                    upper_bounds[i] = min(upper_bounds[i], paired_suffix_bound)
        return upper_bounds
