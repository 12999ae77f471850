"""Sharded detection of text that is duplicated from an earlier document.

A *window* is a fixed number of consecutive symbols (bytes or words). An index of all windows would
not fit on one machine, and shuffling it would move many times the corpus size. Instead, all equal
windows are co-located first, and a matcher then processes each shard independently:

1. A window's *anchor* is the minimum hash of its n-grams (winnowing: Schleimer, Wilkerson and
   Aiken, 2003). Equal windows have equal anchors, and adjacent windows usually do. Each block of
   documents emits its distinct anchors.
2. An anchor found in multiple documents is assigned a *cell*, a partition key derived from the
   page (range of positions) where it first occurs. All copies of a passage are therefore routed
   to the original's cell as long contiguous *segments*.
3. Cells are hash-partitioned into shards, where the matcher flags windows with an earlier copy.
4. A *skewed* anchor (flagged `crowded`) is too frequent for one shard and is salted across several
   cells. The first occurrences of its windows in each cell are then compared across shards.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.corpus import (
    MB,
    TEXT_BYTES,
    compute_num_groups,
    configure_arrow_batch_size,
    stored,
    collapse_duplicate_rows,
)
from tallyhouse.llm.texts import Bytes, Words, release_memory
from tallyhouse.operators.frames import extend, project
from tallyhouse.session import create_scratch_folder, temporary_folder

Symbols = Bytes | Words
Matcher = Callable[[Symbols, np.ndarray, int], np.ndarray]
"""Takes segments in document order, their `doc_id`s and the window length. Returns a per-symbol
mask that is true if the window starting there also occurs in a segment with a smaller `doc_id`."""

_OCCURRENCE_DTYPE = np.dtype(
    [
        ("anchor", "u8"),
        ("block", "u4"),
        ("doc_id", "i8"),
        ("position", "u4"),
        ("load", "u4"),
        ("shared", "?"),
    ]
)
_ROUTE_DTYPE = np.dtype([("anchor", "u8"), ("cell", "u4"), ("salts", "u4")])
_MATCH_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("row", "i8"),
        ("start", "i8"),
        ("end", "i8"),
        ("open_digest", "S16"),
    ]
)
_PACKED_RECORDS_SCHEMA = "group long, records binary"
_SEGMENTS_SCHEMA = (
    "doc_id long, row long, start long, cell long, crowded boolean, text binary"
)
_SPANS_SCHEMA = "doc_id long, row long, removed array<struct<start: long, end: long>>"

_SHORTEST_PAGE, _LONGEST_PAGE = 128, 2048
_WINDOWS_PER_PASS = 2**15
"""Small enough for each pass to fit in the CPU cache."""


@dataclass(frozen=True)
class TaskLimits:
    """Per-task data size limits. These do not affect the results."""

    block_bytes: int = 8 * MB
    shard_bytes: int = MB // 2
    cell_symbols: int = 2**17


def with_repeated_spans(
    docs: DataFrame,
    symbol_type: type[Symbols],
    length: int,
    matcher: Matcher,
    limits: TaskLimits,
) -> DataFrame:
    """Add `removed`: the sorted, maximal `{start, end}` spans covered by repeated windows.

    A window is repeated if it also occurs in a document with a smaller `doc_id`. Rows with the same
    id are not deduplicated against each other, and rows with a null id are excluded from matching.
    """
    if length < 1:
        raise ValueError("a window needs at least one symbol")
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    texts = project(
        docs.filter("doc_id IS NOT NULL"), doc_id="bigint(doc_id)", text=TEXT_BYTES
    )
    with temporary_folder(spark, "stretches") as folder:
        segments = stored(
            _find_candidate_segments(texts, symbol_type, length, limits), folder
        )
        spans = _find_repeated_spans(segments, symbol_type, length, matcher, limits)
        stored_spans = stored(spans, create_scratch_folder(spark, "spans"))

    docs = docs.drop("removed")
    row_key = F.xxhash64(
        docs["doc_id"].cast("long"), F.coalesce(docs["text"], F.lit(""))
    )
    join_condition = (docs["doc_id"] == stored_spans["doc_id"]) & (
        row_key == stored_spans["row"]
    )
    # Spans grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting texts.
    joined_df = docs.join(stored_spans.hint("shuffle_hash"), join_condition, "left")
    return joined_df.select(
        docs["*"], F.coalesce(stored_spans["removed"], F.array()).alias("removed")
    )


def kept_parts(text: bytes, removed: list[dict[str, int]]) -> list[bytes]:
    """Return the slices of `text` before, between and after the sorted `removed` byte spans."""
    starts = [0, *(span["end"] for span in removed)]
    ends = [*(span["start"] for span in removed), len(text)]
    return [text[start:end] for start, end in zip(starts, ends)]


def _find_candidate_segments(
    texts: DataFrame, symbol_type: type[Symbols], length: int, limits: TaskLimits
) -> DataFrame:
    """Find all windows whose anchor occurs in another document, merged into segments per cell."""
    texts, min_groups = collapse_duplicate_rows(texts, limits.block_bytes)
    num_groups = max(min_groups, texts.sparkSession.sparkContext.defaultParallelism)

    def emit_anchors(block: pa.Table) -> pa.Table:
        return _Block(block, symbol_type, length, num_groups).sightings()

    def assign_cells(packed: pa.Table) -> pa.Table:
        return _route_anchors(
            _unpack_records(packed, _OCCURRENCE_DTYPE), limits.cell_symbols
        )

    def extract_segments(block: pa.Table, packed: pa.Table) -> pa.Table:
        return _Block(block, symbol_type, length, num_groups).stretches(
            _unpack_records(packed, _ROUTE_DTYPE)
        )

    blocks = extend(texts.drop("copies"), block=f"pmod(row, {num_groups})").groupBy(
        "block"
    )
    routes = (
        blocks.applyInArrow(emit_anchors, _PACKED_RECORDS_SCHEMA)
        .groupBy("group")
        .applyInArrow(assign_cells, _PACKED_RECORDS_SCHEMA)
    )
    return blocks.cogroup(routes.groupBy("group")).applyInArrow(
        extract_segments, _SEGMENTS_SCHEMA
    )


def _find_repeated_spans(
    segments: DataFrame,
    symbol_type: type[Symbols],
    length: int,
    matcher: Matcher,
    limits: TaskLimits,
) -> DataFrame:
    """Return the `removed` spans for each document that contains repeated windows."""
    num_shards = compute_num_groups(segments, "length(text)", limits.shard_bytes)

    def match_shard(shard: pa.Table) -> pa.Table:
        return _find_shard_matches(
            shard.sort_by("doc_id"), symbol_type, length, matcher, num_shards
        )

    def resolve_pending(packed: pa.Table) -> pa.Table:
        spans = _resolve_pending_matches(_unpack_records(packed, _MATCH_DTYPE))
        return _pack_records(spans, spans["row"] % num_shards)

    def merge(packed: pa.Table) -> pa.Table:
        return _merge_spans(_unpack_records(packed, _MATCH_DTYPE))

    by_shard = extend(segments, shard=f"pmod(xxhash64(cell), {num_shards})").groupBy(
        "shard"
    )
    by_digest = by_shard.applyInArrow(match_shard, _PACKED_RECORDS_SCHEMA).groupBy(
        "group"
    )
    return (
        by_digest.applyInArrow(resolve_pending, _PACKED_RECORDS_SCHEMA)
        .groupBy("group")
        .applyInArrow(merge, _SPANS_SCHEMA)
    )


class _Block:
    """A batch of documents, split into runs of consecutive windows with the same anchor.

    Run `i` belongs to document `doc[i]` and covers the block's symbols `starts[i]:ends[i]`.
    """

    def __init__(
        self, rows: pa.Table, symbol_type: type[Symbols], length: int, groups: int
    ) -> None:
        release_memory()
        # Sort so that positions are deterministic across task retries, even when rows share an id.
        self.rows = rows.sort_by([("doc_id", "ascending"), ("row", "ascending")])
        self.length = length
        self.doc_ids = self.rows["doc_id"].to_numpy()
        self.symbols = symbol_type(self.rows["text"])
        hashes = self.symbols.hashes()
        bounds = self.symbols.bounds
        # Shorter n-grams give fewer anchor changes, but more matches between unrelated texts.
        ngram_size = (3 * length + 4) // 5
        run_batches = []
        for offset in range(0, len(hashes) + 1, _WINDOWS_PER_PASS):
            chunk = hashes[offset : offset + _WINDOWS_PER_PASS + length - 1]
            min_hashes = arrays.window_minima(
                arrays.window_hashes(chunk, ngram_size), length - ngram_size + 1
            )
            is_start = arrays.is_run_start(min_hashes)
            is_start[
                bounds[slice(*bounds.searchsorted([offset, offset + len(min_hashes)]))]
                - offset
            ] = True
            run_starts = np.flatnonzero(is_start)
            run_batches.append((run_starts + offset, min_hashes[run_starts]))
        starts, anchors = map(np.concatenate, zip(*run_batches))
        doc_idx = arrays.owners(bounds, starts)
        ends = np.minimum(
            np.append(starts, len(hashes))[1:] + length - 1, bounds[doc_idx + 1]
        )
        has_window = ends - starts >= length
        self.doc = doc_idx[has_window]
        self.starts = starts[has_window]
        self.ends = ends[has_window]
        # The upper 32 bits identify the anchor's shuffle group.
        self.anchors = arrays.mix(anchors[has_window]) % np.uint64(groups << 32)

    def sightings(self) -> pa.Table:
        """Return each distinct anchor's first occurrence and text volume, in window lengths.

        Positions are cumulative across rows with the same id, so each row gets its own pages.
        """
        order = np.argsort(self.anchors)
        anchor_starts, _ = arrays.find_runs(self.anchors[order])
        first = np.minimum.reduceat(order, anchor_starts)
        last = np.maximum.reduceat(order, anchor_starts)
        doc_idx = self.doc[first]
        occurrences = np.empty(len(anchor_starts), _OCCURRENCE_DTYPE)
        occurrences["anchor"] = self.anchors[first]
        occurrences["block"] = self.rows["block"][0].as_py()
        occurrences["doc_id"] = self.doc_ids[doc_idx]
        id_starts = self.symbols.bounds[self.doc_ids.searchsorted(self.doc_ids)]
        occurrences["position"] = (
            self.starts[first] - id_starts[doc_idx]
        ) // _SHORTEST_PAGE
        occurrences["load"] = (
            np.add.reduceat((self.ends - self.starts)[order], anchor_starts)
            // self.length
        )
        occurrences["shared"] = occurrences["doc_id"] != self.doc_ids[self.doc[last]]
        return _pack_records(occurrences, occurrences["anchor"] >> 32)

    def stretches(self, routes: np.ndarray) -> pa.Table:
        """Return routed runs as segments, merging contiguous runs per document and cell."""
        route_idx = arrays.lookup_indices(routes["anchor"], self.anchors)
        run_idx = np.flatnonzero(route_idx >= 0)
        routes = routes.take(route_idx[run_idx])
        row_keys = self.rows["row"].to_numpy()
        salt_key = (
            row_keys[self.doc[run_idx]] + self.starts[run_idx] // _WINDOWS_PER_PASS
        )
        salt = arrays.mix(salt_key) % routes["salts"]
        cell = (salt << 32 | routes["cell"]).astype(np.int64)
        order = np.argsort(cell, kind="stable")
        run_idx = run_idx[order]
        cell = cell[order]
        is_skewed = routes["salts"][order] > 1

        doc_idx = self.doc[run_idx]
        starts = self.starts[run_idx]
        ends = self.ends[run_idx]
        is_segment_start = arrays.is_run_start(cell, doc_idx, is_skewed)
        is_segment_start[1:] |= starts[1:] > ends[:-1]
        first_runs = np.flatnonzero(is_segment_start)
        doc_idx = doc_idx[first_runs]
        starts = starts[first_runs]
        ends = np.maximum.reduceat(ends, first_runs)
        return pa.table(
            {
                "doc_id": self.doc_ids[doc_idx],
                "row": row_keys[doc_idx],
                "start": starts - self.symbols.bounds[doc_idx],
                "cell": cell[first_runs],
                "crowded": is_skewed[first_runs],
                "text": pa.array(self.symbols.excerpts(starts, ends), pa.binary()),
            }
        )


def _route_anchors(occurrences: np.ndarray, cell_symbols: int) -> pa.Table:
    """Assign a cell to each anchor found in multiple documents and return the routes per block.

    More frequent anchors get shorter pages, and are salted if the shortest page is still too large.
    """
    order = np.argsort(occurrences["anchor"])
    _, block_counts = arrays.find_runs(occurrences["anchor"][order])
    occurrences = occurrences.take(
        order[np.repeat(block_counts > 1, block_counts) | occurrences["shared"][order]]
    )
    anchor_starts, block_counts = arrays.find_runs(occurrences["anchor"])
    min_doc_id = np.minimum.reduceat(occurrences["doc_id"], anchor_starts)
    is_first = occurrences["doc_id"] == np.repeat(min_doc_id, block_counts)
    location = occurrences["block"].astype(np.uint64) << 32 | occurrences["position"]
    block, position = np.divmod(
        np.maximum.reduceat(location * is_first, anchor_starts), 2**32
    )

    load = np.add.reduceat(occurrences["load"], anchor_starts, dtype=np.float64)
    estimated_copies = (2 ** np.ceil(np.log2(load))).astype(np.uint64)
    page_length = np.clip(
        cell_symbols // estimated_copies, _SHORTEST_PAGE, _LONGEST_PAGE
    )
    page = position * _SHORTEST_PAGE // page_length
    source_hash = arrays.mix(arrays.mix(min_doc_id) + block)
    cell = arrays.mix(arrays.mix(source_hash + page_length) + page)
    routes = np.empty(len(occurrences), _ROUTE_DTYPE)
    routes["anchor"] = occurrences["anchor"]
    routes["cell"] = np.repeat(cell >> 32, block_counts)
    routes["salts"] = np.repeat(
        np.maximum(estimated_copies * page_length // cell_symbols, 1), block_counts
    )
    return _pack_records(routes, occurrences["block"])


def _find_shard_matches(
    shard: pa.Table,
    symbol_type: type[Symbols],
    length: int,
    matcher: Matcher,
    groups: int,
) -> pa.Table:
    """Return the shard's matched spans and the skewed-anchor windows to check across shards."""
    symbols = symbol_type(shard["text"])
    doc_ids = shard["doc_id"].to_numpy()
    bounds = symbols.bounds
    is_repeated = matcher(symbols, doc_ids, length)

    repeated = np.flatnonzero(is_repeated)
    symbol_to_segment = np.repeat(np.arange(len(doc_ids)), np.diff(bounds))
    run_starts, run_lengths = arrays.find_runs(
        repeated - np.arange(len(repeated)), symbol_to_segment[repeated]
    )
    skewed_idx = np.flatnonzero(shard["crowded"].to_numpy())
    pending = arrays.concat_ranges(
        bounds[skewed_idx], np.diff(bounds)[skewed_idx] - length + 1
    )
    pending = pending[~is_repeated[pending]]
    windows = symbols.excerpts(pending, pending + length)
    digests = np.array(
        [blake2b(window, digest_size=16).digest() for window in windows], "S16"
    )

    starts = np.append(repeated[run_starts], pending)
    segment_idx = symbol_to_segment[starts]
    matches = np.zeros(len(starts), _MATCH_DTYPE)
    matches["doc_id"], matches["row"] = (
        doc_ids[segment_idx],
        shard["row"].to_numpy()[segment_idx],
    )
    matches["start"] = (
        shard["start"].to_numpy()[segment_idx] + starts - bounds[segment_idx]
    )
    matches["end"] = (
        matches["start"] + np.append(run_lengths, np.ones_like(pending)) + length - 1
    )
    matches["open_digest"][len(run_starts) :] = digests
    resolved_groups = np.full(len(run_starts), shard["shard"][0].as_py())
    return _pack_records(
        matches, np.append(resolved_groups, digests.view(np.int64)[::2] % groups)
    )


def _resolve_pending_matches(matches: np.ndarray) -> np.ndarray:
    """Keep confirmed spans, plus pending windows that match an earlier document across shards."""
    matches = matches.take(np.argsort(matches["open_digest"]))
    min_doc_id = arrays.run_minima(
        matches["doc_id"], arrays.find_runs(matches["open_digest"])[0]
    )
    return matches[(matches["open_digest"] == b"") | (matches["doc_id"] > min_doc_id)]


def _merge_spans(spans: np.ndarray) -> pa.Table:
    """Merge overlapping or adjacent spans and return one list of spans per document."""
    spans = spans.take(np.lexsort((spans["start"], spans["row"], spans["doc_id"])))
    is_doc_start = arrays.is_run_start(spans["doc_id"], spans["row"])
    doc_offsets = np.cumsum(is_doc_start) << 32
    running_max_end = np.maximum.accumulate(spans["end"] + doc_offsets)
    run_starts = np.flatnonzero(
        spans["start"] + doc_offsets > np.append(0, running_max_end[:-1])
    )
    ends = np.maximum.reduceat(spans["end"], run_starts)
    merged = pa.StructArray.from_arrays(
        [spans["start"][run_starts], ends], ["start", "end"]
    )
    bounds = np.append(
        np.flatnonzero(is_doc_start[run_starts]), len(run_starts)
    ).astype(np.int32)
    key_columns = {name: spans[name][is_doc_start] for name in ("doc_id", "row")}
    return pa.table(
        {**key_columns, "removed": pa.ListArray.from_arrays(bounds, merged)}
    )


def _pack_records(records: np.ndarray, groups: np.ndarray) -> pa.Table:
    """Serialise records into one row per group, which is far cheaper to shuffle than one each.

    Bytes are transposed (all first bytes, then all second bytes, and so on) to improve compression.
    """
    order = np.argsort(groups, kind="stable")
    starts, counts = arrays.find_runs(groups[order])
    record_bytes = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    payloads = [
        record_bytes[start : start + count].T.tobytes()
        for start, count in zip(starts, counts)
    ]
    group_ids = groups[order[starts]].astype(np.int64)
    return pa.table({"group": group_ids, "records": pa.array(payloads, pa.binary())})


def _unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    byte_planes = [
        np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1)
        for payload in [b"", *packed["records"].to_pylist()]
    ]
    return (
        np.ascontiguousarray(np.concatenate(byte_planes, axis=1).T).ravel().view(dtype)
    )
