"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tallyhouse.llm import arrays
from tallyhouse.llm.corpus import make_text_udf
from tallyhouse.llm.texts import Words

# Characters counted as punctuation. Anything else but letters, digits and whitespace is a symbol.
_PROSE_PUNCTUATION = ".,;:!?'\"()-–—…‘’“”«»¿¡、。，"
_CHARACTER_SHARES = (
    "small_letter_share",
    "capital_share",
    "digit_share",
    "space_share",
    "punctuation_share",
    "symbol_share",
)
STATISTICS = (
    *_CHARACTER_SHARES,
    "word_count",
    "mean_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "words_per_line",
    "repeated_line_share",
)


def text_statistics(text: Column) -> Column:
    """Return a struct of `STATISTICS` for a non-null text column. All are 0 for empty text."""
    return make_text_udf(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )(text)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    strings = texts.to_pylist()
    stats = _character_shares(strings) | _word_statistics(Words(texts))
    lines_per_text = [
        [line for line in text.splitlines() if line.strip()] for text in strings
    ]
    line_counts = np.array([len(lines) for lines in lines_per_text])
    duplicate_counts = line_counts - [len(set(lines)) for lines in lines_per_text]
    stats["words_per_line"] = _safe_ratio(stats["word_count"], line_counts)
    stats["repeated_line_share"] = _safe_ratio(duplicate_counts, line_counts)
    return pa.StructArray.from_arrays([stats[name] for name in STATISTICS], STATISTICS)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _classify_character(character: str) -> int:
    """Return the class index into `_CHARACTER_SHARES`. Caseless letters count as lowercase."""
    category = unicodedata.category(character)
    return [
        category[0] in "LM" and category != "Lu",
        category == "Lu",
        category[0] == "N",
        character.isspace(),
        character in _PROSE_PUNCTUATION,
        True,
    ].index(True)


def _character_shares(strings: list[str]) -> dict[str, np.ndarray]:
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    char_classes = np.bincount(code_points)
    observed = np.flatnonzero(char_classes)
    char_classes[observed] = [
        _classify_character(chr(code_point)) for code_point in observed
    ]
    lengths = np.array([len(text) for text in strings])
    num_classes = len(_CHARACTER_SHARES)
    bins = (
        np.repeat(np.arange(len(strings)) * num_classes, lengths)
        + char_classes[code_points]
    )
    counts = np.bincount(bins, minlength=len(strings) * num_classes).reshape(
        -1, num_classes
    )
    return {
        name: _safe_ratio(count, lengths)
        for name, count in zip(_CHARACTER_SHARES, counts.T)
    }


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    counts = np.diff(words.bounds)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    word_to_text = np.repeat(np.arange(len(counts)), counts)

    def mean_per_word(
        text_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return _safe_ratio(np.bincount(text_idx, weights, len(counts)), counts)

    def count_by_text(
        text_idx: np.ndarray, item_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and frequency of each distinct (text, item) pair."""
        keys = np.sort(text_idx << 40 | (item_hashes >> 24).astype(np.int64))
        run_starts, frequencies = arrays.find_runs(keys)
        return keys[run_starts] >> 40, frequencies

    distinct_word_to_text, frequencies = count_by_text(word_to_text, hashes)
    max_frequencies = np.zeros_like(counts)
    np.maximum.at(max_frequencies, distinct_word_to_text, frequencies)
    starts = arrays.window_starts(words.bounds, 3)
    trigram_to_text, trigram_counts = count_by_text(
        word_to_text[starts], arrays.window_hashes(hashes, 3)[starts]
    )
    return {
        "word_count": counts.astype(np.float64),
        "mean_word_length": mean_per_word(word_to_text, lengths),
        "short_word_share": mean_per_word(word_to_text, lengths <= 3),
        "distinct_word_share": mean_per_word(distinct_word_to_text),
        "top_word_share": _safe_ratio(max_frequencies, counts),
        "doubled_word_share": mean_per_word(
            word_to_text, ~arrays.is_run_start(word_to_text, hashes)
        ),
        "repeated_trigram_share": mean_per_word(trigram_to_text, trigram_counts - 1),
    }
