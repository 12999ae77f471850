"""Compression-based language identification: pick the language that compresses a text best.

Each language's model is a plain text sample, which Zstandard uses as a raw-content dictionary.
No tokenizer or feature extraction is needed, so the method works for any script.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    BATCH_BYTES,
    TEXT,
    configure_arrow_batch_size,
    stored,
    make_text_udf,
)
from tallyhouse.operators.frames import aggregate, extend, project
from tallyhouse.operators.joins import lookup
from tallyhouse.session import temporary_folder

UNDETERMINED = "und"

_CHARACTERS_PER_SLOT = 32
_MIN_TEXTS = 32
_CHUNK_BYTES = 1024
"""Texts are compressed in chunks, since matches within a long text would outweigh the dictionary."""
_MIN_CHUNK_BYTES = 256
"""Shorter chunks are padded, since Zstandard leaves tiny inputs uncompressed with any dictionary."""
_COMPRESSION_LEVEL = 6
_LETTER_PATTERN = regex.compile(r"\p{L}")
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_DIGITS_AND_PUNCTUATION = (string.digits + string.punctuation).encode()


def train_language_dictionaries(
    docs: DataFrame, sample_characters: int = 2**17, max_languages: int = 256
) -> dict[str, bytes]:
    """Build a compression dictionary for each `lang` from up to `sample_characters` of its texts.

    Texts are sampled in hash order, so row order and duplicates do not affect the result. Texts
    long enough to dominate a dictionary come last, and the final text is truncated to fit. Rows
    with a null or `und` language, or without any letters, are ignored. Raises `ValueError` if there
    are more than `max_languages` languages.
    """
    texts = project(docs, "lang", text=TEXT, hash=f"xxhash64({TEXT})")
    valid_texts = texts.filter(rf"lang != '{UNDETERMINED}' AND text RLIKE r'\p{{L}}'")
    # Keep one text per hash slot, so that no window partition holds a whole language.
    slot_expr = f"pmod(hash, {sample_characters // _CHARACTERS_PER_SLOT + 1}) AS slot"
    candidates = aggregate(
        valid_texts,
        ["lang", slot_expr],
        hash="min(hash)",
        size="min_by(length(text), hash)",
    )
    window_spec = (
        f"PARTITION BY lang ORDER BY size > {sample_characters // _MIN_TEXTS}, hash"
    )
    with_budget = extend(
        candidates, room=f"{sample_characters} + size - sum(size) OVER ({window_spec})"
    )
    with temporary_folder(docs.sparkSession, "languages") as folder:
        sample_keys = stored(
            with_budget.filter("room > 0").select("lang", "hash", "room"), folder
        )
        if sample_keys.select("lang").distinct().count() > max_languages:
            raise ValueError(f"column lang has more than {max_languages} values")
        matched_texts = lookup(texts, sample_keys, ["lang", "hash"], "inner")
        sample = project(
            matched_texts, "lang", "room", text="left(text, int(room))"
        ).distinct()
        concat_expr = (
            "array_join(sort_array(collect_list(struct(room, text))).text, ' ')"
        )
        rows = aggregate(sample, ["lang"], content=concat_expr).collect()
    return {lang: _normalize_text(content) for lang, content in sorted(rows)}


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add `lang_pred` (the language that compresses the whole text best), `score` and `rejected`.

    `score` is the margin, from 0 to 1: the fraction of bytes saved relative to the runner-up, which
    may be the no-dictionary baseline. A text is `rejected` if its score is below `min_margin`. Ties
    are broken by language name. Null texts and texts without letters are labelled `und`, scored 0
    and rejected, as is every text if `dictionaries` is empty. Texts of any length are compressed in
    1 KB chunks. Chunks under 256 bytes are padded, which reduces the margins of short texts.

    All rows are preserved, including duplicates, and empty input returns no rows. Other columns
    pass through, unless an output column has the same name.
    """
    configure_arrow_batch_size(docs.sparkSession)
    dictionaries = dict(sorted(dictionaries.items()))
    classify_udf = make_text_udf(
        lambda texts: _classify(texts, dictionaries),
        "lang string, margin double",
        BATCH_BYTES,
    )
    return extend(
        docs.withColumn("lang_pred", classify_udf(F.expr(TEXT))),
        lang_pred="lang_pred.lang",
        score="lang_pred.margin",
        rejected=f"lang_pred.lang = '{UNDETERMINED}' OR lang_pred.margin < {min_margin!r}D",
    )


def _classify(texts: pa.Array, dictionaries: Mapping[str, bytes]) -> pa.Array:
    strings = texts.to_pylist()
    languages = np.full(len(strings), UNDETERMINED, dtype=object)
    margins = np.zeros(len(strings))
    valid_rows = [
        row for row, text in enumerate(strings) if _LETTER_PATTERN.search(text)
    ]
    if valid_rows and dictionaries:
        chunked_texts = [_chunks(_normalize_text(strings[row])) for row in valid_rows]
        sizes = np.array(
            [
                _compressed_sizes(chunked_texts, content)
                for content in (*dictionaries.values(), b"")
            ]
        )
        best_lang_ids = sizes[:-1].argmin(axis=0)
        text_ids = np.arange(len(valid_rows))
        best_sizes = sizes[best_lang_ids, text_ids]
        sizes[best_lang_ids, text_ids] = sizes.max()
        languages[valid_rows] = np.array(list(dictionaries), dtype=object)[
            best_lang_ids
        ]
        margins[valid_rows] = np.maximum(1 - best_sizes / sizes.min(axis=0), 0)
    columns = [pa.array(languages, pa.string()), margins]
    return pa.StructArray.from_arrays(columns, ["lang", "margin"])


def _normalize_text(text: str) -> bytes:
    """Normalize case and whitespace and drop digits and punctuation, as none indicate a language."""
    return (
        f" {text} ".lower()
        .encode()
        .translate(_WHITESPACE_TO_SPACE, _DIGITS_AND_PUNCTUATION)
    )


def _chunks(data: bytes) -> list[bytes]:
    starts = range(0, len(data), _CHUNK_BYTES)
    return [
        data[start : start + _CHUNK_BYTES].ljust(_MIN_CHUNK_BYTES, b"\0")
        for start in starts
    ]


def _compressed_sizes(chunked_texts: list[list[bytes]], content: bytes) -> list[int]:
    """Return the compressed size of each text, using `content` as the dictionary."""
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=2**17,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return [sum(len(compress(chunk)) for chunk in chunks) for chunks in chunked_texts]
