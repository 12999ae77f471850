"""Document fingerprints built as Merkle trees of sections, paragraphs and sentences.

Equal root hashes mean equal texts. When the roots differ, a comparison traverses only the differing
subtrees, down to the edited sentences. It needs only the two fingerprints, not the original texts.

A paragraph is a line plus its trailing whitespace. Sections use content-defined chunking: they end
at a blank line or at a paragraph whose hash marks a boundary, so an insertion does not shift later
sections. Long sentences are chunked the same way, using word hashes, into leaves of bounded size.
A node is serialised as the header `hash:length` followed by its children, each prefixed with the
separator for its level. Lengths and offsets are in code points. Non-root hashes are 64-bit and are
meant to detect accidental changes, not deliberate tampering.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest, xxh3_64_intdigest

from tallyhouse.llm.corpus import (
    make_batch_udf,
    configure_arrow_batch_size,
    make_text_udf,
)

_SECTIONS = "|"
_PARAGRAPHS = ";"
_SENTENCES = ","
_NOTHING = " "
_PARAGRAPH_PATTERN = re.compile(r"[^\n]+\s*|\s+")
_SENTENCE_PATTERN = re.compile(r"[^.!?。]+[.!?。]*\s*|[.!?。]+\s*")
_SECTION_BOUNDARY_DIGITS = "01"
"""A paragraph whose hash starts with one of these digits ends its section (1 in 8 on average)."""
_LEAF_SPLIT_THRESHOLD = 160
_WORD_OR_CHARACTER_PATTERN = re.compile(r"\S{1,32}+\s{1,32}|.", re.DOTALL)
_WORDS_PER_LEAF = 8

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_COMPARISON_TYPE = pa.struct(
    {"likeness": pa.float64(), "removed": _SPANS_TYPE, "added": _SPANS_TYPE}
)
_SPANS_DDL = "array<struct<start: long, end: long>>"

Node = tuple[str, int, str]
"""A node being built: `hash:length` header, text length and serialised subtree."""
PositionedNode = tuple[str, int, int, str]
"""A parsed node: `hash:length` header, start and end in the document, and serialised children."""


def with_fingerprints(docs: DataFrame, /, **texts: str) -> DataFrame:
    """Add the Merkle tree of `text` as `fingerprint`, or one tree per `name=column` argument.

    A fingerprint depends only on the full text, regardless of length. Null text is treated as empty.
    All rows are preserved, including duplicates, and empty input returns no rows. Existing columns
    are kept unless an added column has the same name.
    """
    configure_arrow_batch_size(docs.sparkSession)
    fingerprint_udf = make_text_udf(_fingerprint_batch, "string")
    return docs.withColumns(
        {
            name: fingerprint_udf(F.coalesce(F.make_valid_utf8(column), F.lit("")))
            for name, column in (texts or {"fingerprint": "text"}).items()
        }
    )


def root_hash(fingerprint: Column) -> Column:
    """Extract the 64-digit hex root hash, for use as a grouping or join key for identical texts."""
    return F.substring_index(fingerprint, ":", 1)


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Return the diff of two fingerprints as a struct, or null if either is null.

    `removed` and `added` hold the `{start, end}` spans of sentences found only in the old or only
    in the new text. `likeness` is the fraction of both texts outside those spans, and is 1 for two
    empty texts. Text that has only moved counts as unchanged.
    """
    data_type = f"likeness double, removed {_SPANS_DDL}, added {_SPANS_DDL}"
    return make_batch_udf(_compare_batch, data_type)(old, new)


def tree_of(text: str) -> str:
    sections: list[Node] = []
    paragraphs: list[Node] = []
    for paragraph in _PARAGRAPH_PATTERN.findall(text):
        leaves = _SENTENCE_PATTERN.findall(paragraph)
        if max(map(len, leaves)) > _LEAF_SPLIT_THRESHOLD:
            leaves = [
                leaf for sentence in leaves for leaf in _split_into_leaves(sentence)
            ]
        leaf_headers = _SENTENCES.join(
            [f"{xxh3_64_hexdigest(leaf)}:{len(leaf)}" for leaf in leaves]
        )
        header = f"{xxh3_64_hexdigest(leaf_headers)}:{len(paragraph)}"
        paragraphs.append(
            (header, len(paragraph), f"{header}{_SENTENCES}{leaf_headers}")
        )
        if header[0] in _SECTION_BOUNDARY_DIGITS or paragraph.count("\n") > 1:
            sections.append(_build_parent(paragraphs, _PARAGRAPHS, xxh3_64_hexdigest))
            paragraphs = []
    if paragraphs:
        sections.append(_build_parent(paragraphs, _PARAGRAPHS, xxh3_64_hexdigest))
    return _build_parent(sections, _SECTIONS, lambda data: sha256(data).hexdigest())[2]


def _split_into_leaves(sentence: str) -> list[str]:
    """Chunk a long sentence by hashing word pairs, or character pairs where there are no spaces."""
    if len(sentence) <= _LEAF_SPLIT_THRESHOLD:
        return [sentence]
    leaves = [""]
    for prev_word, word in pairwise(
        ["", *_WORD_OR_CHARACTER_PATTERN.findall(sentence)]
    ):
        leaves[-1] += word
        if (
            len(leaves[-1]) >= _LEAF_SPLIT_THRESHOLD
            or xxh3_64_intdigest(prev_word + word) % _WORDS_PER_LEAF == 0
        ):
            leaves.append("")
    return leaves if leaves[-1] else leaves[:-1]


def diff_trees(old: str, new: str) -> dict:
    """Diff two trees level by level, pruning the subtrees they have in common."""
    left = _parse_positioned_nodes([old], 0, _SECTIONS)
    right = _parse_positioned_nodes([new], 0, _SECTIONS)
    total_length = left[0][2] + right[0][2]
    for separators in (
        (_SECTIONS, _PARAGRAPHS),
        (_PARAGRAPHS, _SENTENCES),
        (_SENTENCES, _NOTHING),
    ):
        left, right = _find_unmatched_nodes(left, right), _find_unmatched_nodes(
            right, left
        )
        left = _expand_children(left, *separators)
        right = _expand_children(right, *separators)
    removed = _leaves_to_spans(_find_unmatched_nodes(left, right))
    added = _leaves_to_spans(_find_unmatched_nodes(right, left))
    changed_length = sum(span["end"] - span["start"] for span in removed + added)
    return {
        "likeness": 1 - changed_length / max(total_length, 1),
        "removed": removed,
        "added": added,
    }


def _build_parent(
    children: list[Node], separator: str, hash_fn: Callable[[bytes], str]
) -> Node:
    length = sum(child[1] for child in children)
    header = (
        f"{hash_fn(separator.join(child[0] for child in children).encode())}:{length}"
    )
    return header, length, separator.join([header, *(child[2] for child in children)])


def _expand_children(
    nodes: list[PositionedNode], separator: str, next_separator: str
) -> list[PositionedNode]:
    child_nodes = []
    for _, start, _, children in nodes:
        if children:
            child_nodes += _parse_positioned_nodes(
                children.split(separator), start, next_separator
            )
    return child_nodes


def _parse_positioned_nodes(
    subtrees: list[str], start: int, separator: str
) -> list[PositionedNode]:
    nodes = []
    for subtree in subtrees:
        header, _, children = subtree.partition(separator)
        end = start + int(header.partition(":")[2])
        nodes.append((header, start, end, children))
        start = end
    return nodes


def _find_unmatched_nodes(
    nodes: list[PositionedNode], other_nodes: list[PositionedNode]
) -> list[PositionedNode]:
    """Return the nodes with no match in `other_nodes`, each of which can match at most once."""
    remaining_counts = Counter([other[0] for other in other_nodes])
    unmatched = []
    for node in nodes:
        if remaining_counts.get(node[0]):
            remaining_counts[node[0]] -= 1
        else:
            unmatched.append(node)
    return unmatched


def _leaves_to_spans(leaves: list[PositionedNode]) -> list[dict[str, int]]:
    spans: list[dict[str, int]] = []
    for _, start, end, _ in leaves:
        if spans and spans[-1]["end"] == start:
            spans[-1]["end"] = end
        else:
            spans.append({"start": start, "end": end})
    return spans


def _fingerprint_batch(texts: pa.Array) -> pa.Array:
    return pa.array([tree_of(text) for text in texts.to_pylist()], pa.string())


def _compare_batch(old: pa.Array, new: pa.Array) -> pa.Array:
    pairs = zip(old.to_pylist(), new.to_pylist())
    return pa.array(
        [diff_trees(*pair) if all(pair) else None for pair in pairs], _COMPARISON_TYPE
    )
