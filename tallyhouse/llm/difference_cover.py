"""Per-shard suffix array construction with DC3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.arrays import is_run_start


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of positive 64-bit `symbols`, in lexicographic order.

    Positions 1 and 2 modulo 3 form a difference cover: for any two suffixes, a common shift of at
    most two symbols puts both in the cover. Once these sample suffixes are ranked, a single merge
    therefore places all the others.
    """
    if len(symbols) < 2:
        return np.arange(len(symbols))
    padded = np.append(symbols, [0, 0, 0])
    return _merge_suffixes(
        padded, _sort_sample_suffixes(padded, len(symbols)), len(symbols)
    )


def _sort_sample_suffixes(padded: np.ndarray, count: int) -> np.ndarray:
    """Sort the sample suffixes by their first three symbols, recursing to break ties."""
    # A trailing all-zero sentinel triple stops first-half suffixes from running into the second half.
    sample = np.append(np.arange(1, count + 1, 3), np.arange(2, count, 3))
    ranks = _rank_triples(
        _sort_keys(_sort_keys(padded[:-2], padded[1:-1]), padded[2:])[sample]
    )
    order = suffix_array(ranks) if ranks.max() < len(ranks) else np.argsort(ranks)
    return sample[order[1:] if count % 3 == 1 else order]


def _rank_triples(triples: np.ndarray) -> np.ndarray:
    """Return the 1-based dense rank of each triple."""
    order = np.argsort(triples)
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(is_run_start(triples[order]))
    return ranks


def _merge_suffixes(
    padded: np.ndarray, sorted_sample: np.ndarray, count: int
) -> np.ndarray:
    """Sort the non-sample suffixes and merge them into `sorted_sample`.

    Each insertion index is the number of smaller sample suffixes at positions 1 and 2 modulo 3.
    """
    ranks = np.zeros(len(padded), dtype=np.int64)
    ranks[sorted_sample] = np.arange(1, len(sorted_sample) + 1)
    is_mod1 = sorted_sample % 3 == 1

    keys = _sort_keys(padded[:-1], ranks[1:])
    non_sample = 3 * np.argsort(keys[:count:3])
    insert_indices = np.searchsorted(
        keys[sorted_sample.compress(is_mod1)], keys[non_sample]
    )
    keys = _sort_keys(padded[:-2], padded[1:-1])
    keys = _sort_keys(keys, ranks[2:])
    insert_indices += np.searchsorted(
        keys[sorted_sample.compress(~is_mod1)], keys[non_sample]
    )
    return np.insert(sorted_sample, insert_indices, non_sample)


def _sort_keys(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Pack `(major, minor)` pairs into integer keys with the same sort order."""
    radix = int(minor.max()) + 1
    if (int(major.max()) + 1) * radix >= 2**63:
        major = np.unique(major, return_inverse=True)[1]
    return major * radix + minor
