"""Jaccard similarity self-join on word n-grams, using MinHash LSH banding.

1. Exact duplicates are counted and collapsed, so a text with millions of copies costs one row.
2. Texts are shuffled by the band hashes of their signatures. Texts in a bucket are candidates.
   A common passage can fill a bucket with otherwise dissimilar texts, so texts in oversized buckets
   are re-bucketed by their rarest n-grams, unless nearly all of their n-grams are frequent.
3. Candidate pairs are never materialized. Candidates with the same bucket leader are grouped into a
   *block*, and large blocks are split. Two blocks that share any bucket form a *tile*.
4. Each tile compares the full n-gram sets of its two blocks by matrix multiplication. For each text
   it emits only a link count and one edge that keeps its component connected.
5. The tile count is quadratic in group size, so a group that exceeds one block is first compared
   with its *consensus*, the n-grams found in a majority of a small sample. Texts close enough to it
   are provably all linked. They form the *core*, whose link counts are aggregated without tiles.

Each pair belongs to at most one core or tile, so it is counted once even if it shares many bands.
"""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.corpus import (
    MB,
    TEXT_BYTES,
    configure_arrow_batch_size,
    stored,
    make_text_udf,
)
from tallyhouse.llm.rare_members import compute_blocking_keys
from tallyhouse.llm.texts import Words
from tallyhouse.operators.frames import aggregate, extend, project
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.session import create_scratch_folder, temporary_folder

BLOCK_BYTES = 4 * MB
_CELLS_PER_PRODUCT = 4 * MB
_CONSENSUS_SAMPLE_SIZE = 7
"""Texts sampled per consensus. A poor sample shrinks the core but does not affect correctness."""
_NUM_SALTS = 1024
"""Maximum number of tasks that one group's rows are spread over in a salted join."""


class Banding(NamedTuple):
    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 320
    ) -> Banding:
        """Choose the longest bands that reach `recall`, to minimize false-positive candidates."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with the given similarity share a band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def similarity_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    ngram: int = 5,
    recall: float = 0.9999,
    block_texts: int = 1024,
) -> DataFrame:
    """Link and cluster documents whose word n-gram Jaccard similarity is at least `threshold`.

    Returns one row per document: `doc_id`; `n_links`, the number of other documents it is linked
    to, including exact duplicates; and `class_id`, the smallest id in its connected component.
    There are no false positives. A pair exactly at the threshold is found with probability
    `recall`, and more similar pairs almost certainly.

    Words are split on ASCII whitespace. A text with fewer than `ngram` words forms a single n-gram;
    a null text or one without words has no links. Rows with a null id are dropped. Rows with the
    same id are deduplicated, keeping the text with the smallest SHA-256. Other columns are ignored,
    and empty input returns no rows. Long texts are compared on all their n-grams; blocks are sized
    in bytes, so their tiles hold fewer texts.
    """
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    banding = Banding.for_recall(threshold, recall)

    def find_core(partition: pa.Table) -> pa.Table:
        return find_core_members(partition, ngram, threshold)

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, ngram, threshold)

    texts = project(
        docs.filter("doc_id IS NOT NULL"), doc_id="bigint(doc_id)", text=TEXT_BYTES
    )
    texts = extend(texts, digest="unhex(sha2(text, 256))")
    with temporary_folder(spark, "jaccard") as folder:
        signatures = stored(_compute_signatures(texts, ngram, banding), folder)
        nodes = stored(_deduplicate_texts(signatures), folder)
        buckets = stored(_find_shared_bands(nodes), folder)
        skewed_nodes = (
            buckets.filter(f"texts > {block_texts}").select("node").distinct()
        )
        ngram_sets = _ngram_sets(
            stored(_with_node_metadata(skewed_nodes, nodes), folder), texts, ngram
        )
        blocking_keys = compute_blocking_keys(
            stored(ngram_sets, folder), _to_fraction(threshold), block_texts
        )
        candidates = stored(
            _split_oversized_buckets(
                buckets, stored(blocking_keys, folder), nodes, block_texts
            ),
            folder,
        )
        followers = aggregate(candidates, ["node", "size"], leader="min(leader)")
        split_groups = stored(
            _with_node_metadata(_route_split_groups(followers, block_texts), nodes),
            folder,
        )
        cores = stored(
            _with_text(split_groups, texts, "node", "votes")
            .selectExpr(
                "node", "leader", "copies", "votes", "text", "explode(parts) AS part"
            )
            .groupBy("leader", "part")
            .applyInArrow(find_core, "node long, leader long, copies long"),
            folder,
        )
        tiles = _with_node_metadata(
            _assign_tiles(candidates, _assign_blocks(followers, cores, block_texts)),
            nodes,
        )
        links = (
            _with_text(tiles, texts, "node")
            .selectExpr("node", "block", "copies", "text", "inline(tiles)")
            .groupBy("low", "high")
            .applyInArrow(verify_tile, "node long, root long, links long")
            .unionByName(_build_core_links(cores))
        )
        classes = _assign_classes(signatures, nodes, stored(links, folder))
        return stored(classes, create_scratch_folder(spark, "classes"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each cluster found by `similarity_classes`."""
    canonical_ids = (
        similarity_classes(docs, **options).filter("doc_id = class_id").select("doc_id")
    )
    canonical_docs = docs.join(
        canonical_ids, docs["doc_id"] == canonical_ids["doc_id"], "semi"
    )
    deduplicated = aggregate(
        canonical_docs, ["doc_id"], row=f"min_by(struct(*), sha2({TEXT_BYTES}, 256))"
    )
    return deduplicated.select("row.*")


def band_hashes(texts: pa.Array, ngram: int, banding: Banding) -> pa.Array:
    """Hash each band of every text's MinHash signature. Texts without words get an empty list."""
    hashes, counts = _ngram_hashes(texts, ngram)
    odd_hashes = (hashes >> 32).astype(np.uint32) | 1
    text_starts = arrays.lengths_to_bounds(counts)[:-1][counts > 0]
    # Multiplying by an odd number permutes the odd 32-bit numbers.
    factors = (arrays.mix(np.arange(math.prod(banding))) >> 32).astype(np.uint32) | 1
    signature = np.stack(
        [np.minimum.reduceat(odd_hashes * factor, text_starts) for factor in factors],
        -1,
    )

    bands = arrays.mix(np.arange(banding.bands))
    for row in range(banding.rows):
        bands = arrays.mix(bands + signature[:, row :: banding.rows])
    bounds = arrays.lengths_to_bounds((counts > 0) * banding.bands).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, bands.ravel().view(np.int64))


def _ngram_hashes(texts: pa.Array, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every n-gram and the n-gram count per text."""
    words = Words(texts)
    hashes, starts, counts = _ngram_layout(words, words.hashes(), ngram)
    return arrays.mix(arrays.window_hashes(hashes, ngram)[starts]), counts


def _ngram_layout(
    words: Words, values: np.ndarray, ngram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `values` with short texts padded, the n-gram offsets and the n-gram count per text."""
    lengths = np.diff(words.bounds)
    counts = np.where(lengths > 0, np.maximum(lengths - ngram + 1, 1), 0)
    bounds = arrays.lengths_to_bounds(np.maximum(lengths, ngram))
    padded = np.zeros(bounds[-1], dtype=values.dtype)
    padded[arrays.concat_ranges(bounds[:-1], lengths)] = values
    return padded, arrays.concat_ranges(bounds[:-1], counts), counts


def _compute_signatures(texts: DataFrame, ngram: int, banding: Banding) -> DataFrame:
    """Return the `digest`, `size` and `bands` of each document's text."""
    bands_udf = make_text_udf(
        lambda batch: band_hashes(batch, ngram, banding), "array<long>"
    )
    with_bands = texts.withColumn("bands", bands_udf("text"))
    signatures = project(
        with_bands, "doc_id", text="struct(digest, length(text) AS size, bands)"
    )
    return aggregate(signatures, ["doc_id"], text="min(text)").selectExpr(
        "doc_id", "text.*"
    )


def _deduplicate_texts(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct text that has words, with its smallest `doc_id` as `node`."""
    return aggregate(
        signatures.filter("size(bands) > 0"),
        ["digest", "size", "bands"],
        node="min(doc_id)",
        copies="count(*)",
        salts=f"collect_set({_salt('doc_id')})",
    )


def _salt(id_column: str) -> str:
    return f"int(pmod(xxhash64({id_column}, 'salt'), {_NUM_SALTS}))"


def _salted_left_join(
    df: DataFrame, id_column: str, groups: DataFrame, join_key: str
) -> DataFrame:
    """Left join on a salted key, replicating each row of `groups` once per value in its `salts`."""
    salted_groups = project(groups, "* EXCEPT (salts)", salt="explode(salts)")
    return lookup(
        extend(df, salt=_salt(id_column)), salted_groups, [join_key, "salt"]
    ).drop("salt")


def with_group_totals(nodes: DataFrame, key: str, **totals: str) -> DataFrame:
    """Add the per-`key` aggregates in `totals` to each `node`, salting the join to avoid skew."""
    groups = aggregate(nodes, [key], **totals, salts=f"collect_set({_salt('node')})")
    return _salted_left_join(nodes, "node", groups, key)


def _with_node_metadata(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add each node's `copies` and the join keys for its text, `doc_id` and `digest`."""
    return lookup(
        df, project(nodes, "node", "copies", "digest", doc_id="node"), "node", "inner"
    )


def _with_text(df: DataFrame, texts: DataFrame, *dedup_keys: str) -> DataFrame:
    """Join in `text` and deduplicate on `dedup_keys`, so duplicate rows do not inflate tiles."""
    return lookup(texts, df, ["doc_id", "digest"], "inner").dropDuplicates(
        list(dedup_keys)
    )


def _find_shared_bands(nodes: DataFrame) -> DataFrame:
    """Return each node's shared bands, with the bucket's size (`texts`) and `leader`."""
    node_bands = project(nodes, "node", "size", band="explode(bands)")
    buckets = aggregate(
        node_bands, ["band"], leader="min(xxhash64(node))", texts="count(*)"
    )
    return lookup(node_bands, buckets.filter("texts > 1"), "band", "inner")


def _ngram_sets(nodes: DataFrame, texts: DataFrame, ngram: int) -> DataFrame:
    """Return the distinct n-gram hashes of each `node` as `members`."""

    def hash_ngrams(batch: pa.Array) -> pa.Array:
        hashes, counts = _ngram_hashes(batch, ngram)
        return pa.ListArray.from_arrays(
            arrays.lengths_to_bounds(counts), hashes.view(np.int64)
        )

    members = F.array_distinct(make_text_udf(hash_ngrams, "array<long>")("text"))
    return _with_text(nodes, texts, "node").select("node", members.alias("members"))


def _split_oversized_buckets(
    buckets: DataFrame, blocking_keys: DataFrame, nodes: DataFrame, limit: int
) -> DataFrame:
    """Re-bucket texts in buckets larger than `limit` by their rare n-gram blocking keys.

    Texts flagged `mostly_frequent` keep their original buckets.
    """
    mostly_frequent = blocking_keys.filter("mostly_frequent").select("node")
    oversized = lookup(
        buckets.filter(f"texts > {limit}"), mostly_frequent, "node", "semi"
    )
    rare_keys = project(blocking_keys.filter("size(rare) > 0"), "node", bands="rare")
    rare_buckets = _find_shared_bands(
        lookup(nodes.select("node", "size"), rare_keys, "node", "inner")
    )
    return (
        buckets.filter(f"texts <= {limit}")
        .union(oversized)
        .union(rare_buckets)
        .drop("texts")
    )


def _partition_followers(followers: DataFrame, block_texts: int) -> DataFrame:
    """Hash-partition each leader's group to fit blocks, adding `parts` (count) and `part` (id)."""
    num_parts_expr = (
        f"ceil(greatest(count(*) / {block_texts}, sum(size) / {BLOCK_BYTES}))"
    )
    with_num_parts = with_group_totals(followers, "leader", parts=num_parts_expr)
    return extend(with_num_parts, part="pmod(xxhash64(leader, node), parts)")


def _route_split_groups(followers: DataFrame, block_texts: int) -> DataFrame:
    """List the target partitions (`parts`) of each text in a split group.

    Every text goes to its own partition. The consensus sample (`votes`) is replicated to all.
    """
    split_groups = _partition_followers(followers, block_texts).filter("parts > 1")
    sample_bucket_expr = f"pmod(xxhash64(node), {_CONSENSUS_SAMPLE_SIZE}) AS seat"
    sample = aggregate(
        split_groups, ["leader", "parts", sample_bucket_expr], node="min(node)"
    )
    return project(
        split_groups, "node", "leader", votes="false", parts="array(part)"
    ).union(
        project(sample, "node", "leader", votes="true", parts="sequence(0L, parts - 1)")
    )


def find_core_members(partition: pa.Table, ngram: int, threshold: float) -> pa.Table:
    """Return the texts in a partition that belong to their group's fully linked core.

    The intersection of two texts is at least the consensus minus the n-grams missing from either,
    and their union is at most the consensus plus the extra n-grams of either. A core text uses at
    most half of the slack that the threshold allows, so any two core texts meet the threshold.
    All partitions of a group receive the same sample and therefore compute the same consensus.
    """
    node_ids = partition["node"].to_numpy()
    is_sample_row = partition["votes"].to_numpy()
    nodes, rows = np.unique(node_ids, return_index=True)
    is_sampled = np.isin(nodes, node_ids[is_sample_row])
    is_member = np.isin(nodes, node_ids[~is_sample_row])
    ngram_ids, text_ids = _distinct_ngrams(Words(partition["text"].take(rows)), ngram)
    in_consensus = 2 * np.bincount(ngram_ids, is_sampled[text_ids]) > is_sampled.sum()

    consensus_size = in_consensus.sum()
    num_missing = consensus_size - np.bincount(
        text_ids[in_consensus[ngram_ids]], minlength=len(nodes)
    )
    num_extra = np.bincount(text_ids[~in_consensus[ngram_ids]], minlength=len(nodes))
    is_close = _meets_threshold(
        consensus_size - 2 * num_missing, consensus_size + 2 * num_extra, threshold
    )
    return partition.select(["node", "leader", "copies"]).take(
        rows[is_member & is_close]
    )


def _build_core_links(cores: DataFrame) -> DataFrame:
    """Link each core text to the documents of all other texts in its core."""
    with_totals = with_group_totals(
        cores, "leader", root="min(node)", total="sum(copies)"
    )
    return project(with_totals, "node", "root", links="total - copies")


def _assign_blocks(
    followers: DataFrame, cores: DataFrame, block_texts: int
) -> DataFrame:
    """Assign each node a `block`. A core gets its own `leader`, so its blocks hold no other text."""
    flagged = lookup(followers, project(cores, "node", in_core="true"), "node")
    partitioned = _partition_followers(
        extend(flagged, leader="xxhash64(leader, in_core)"), block_texts
    )
    return project(
        partitioned, "node", "leader", "in_core", block="xxhash64(leader, part)"
    )


def _assign_tiles(candidates: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the `block` and `tiles` (block pairs) of each `node` that needs to be compared."""
    node_blocks = lookup(candidates.select("node", "band"), blocks, "node", "inner")
    band_blocks = project(
        node_blocks, "band", other_leader="leader", other="block"
    ).distinct()
    # Join a band's leaders before their blocks, so a core text skips its whole core in one step.
    band_leaders = band_blocks.drop("other").distinct()
    needs_comparison = "(in_core IS NULL OR leader != other_leader)"
    leader_pairs = lookup(
        node_blocks, band_leaders, "band", "inner", where=needs_comparison
    )
    block_pairs = lookup(leader_pairs, band_blocks, ["band", "other_leader"], "inner")
    tile_expr = "struct(least(block, other) AS low, greatest(block, other) AS high)"
    distinct_pairs = block_pairs.select("node", "block", "other").distinct()
    return aggregate(
        distinct_pairs, ["node", "block"], tiles=f"collect_list({tile_expr})"
    )


def _to_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(10**6)


def _meets_threshold(
    intersection: np.ndarray, union: np.ndarray, threshold: float
) -> np.ndarray:
    """Check `intersection / union >= threshold` in integer arithmetic to avoid rounding errors."""
    ratio = _to_fraction(threshold)
    return intersection * ratio.denominator >= union * ratio.numerator


def _find_tile_links(tile: pa.Table, ngram: int, threshold: float) -> pa.Table:
    """Return each linked text in a tile with its link count and its component's smallest node."""
    nodes, rows = np.unique(tile["node"].to_numpy(), return_index=True)
    block = tile["block"].to_numpy()[rows]
    copies = tile["copies"].to_numpy()[rows]
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )
    sizes, intersection = _count_overlaps(
        Words(tile["text"].take(rows)), ngram, left, right
    )

    union = sizes[left, None] + sizes[right] - intersection
    adjacency = np.zeros((len(nodes), len(nodes)), dtype=bool)
    adjacency[np.ix_(left, right)] = _meets_threshold(intersection, union, threshold)
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    link_counts = adjacency @ copies
    linked = np.flatnonzero(link_counts)
    roots = np.full(len(nodes), -1)
    for node in linked:
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return pa.table(
        {
            "node": nodes[linked],
            "root": nodes[roots[linked]],
            "links": link_counts[linked],
        }
    )


def _distinct_ngrams(words: Words, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (n-gram id, text index) pairs as two parallel arrays."""
    word_ids, starts, counts = _ngram_layout(words, words.names(), ngram)
    ngram_ids = word_ids[starts]
    for offset in range(1, ngram):
        extended_ids = pa.array(
            ngram_ids * (len(word_ids) + 1) + word_ids[starts + offset]
        )
        ngram_ids = extended_ids.dictionary_encode().indices.to_numpy().astype(np.int64)
    num_texts = len(counts)
    pair_keys = np.sort(ngram_ids * num_texts + np.repeat(np.arange(num_texts), counts))
    return np.divmod(pair_keys[arrays.is_run_start(pair_keys)], num_texts)


def _count_overlaps(
    words: Words, ngram: int, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram count and each left/right pair's intersection size."""
    ngram_ids, text_ids = _distinct_ngrams(words, ngram)
    num_texts = len(words.bounds) - 1
    sizes = np.bincount(text_ids, minlength=num_texts)

    _, doc_freqs = arrays.find_runs(ngram_ids)
    text_ids = text_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    bounds = arrays.lengths_to_bounds(doc_freqs)
    chunk_size = _CELLS_PER_PRODUCT // num_texts
    intersection = np.zeros((len(left), len(right)), dtype=np.int64)
    for start in range(0, len(doc_freqs), chunk_size):
        chunk = doc_freqs[start : start + chunk_size]
        incidence = np.zeros((num_texts, len(chunk)), dtype=np.float32)
        incidence[
            text_ids[bounds[start] : bounds[start + len(chunk)]],
            np.arange(len(chunk)).repeat(chunk),
        ] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
    return sizes, intersection


def _assign_classes(
    signatures: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    components = connected_components(project(links, a="node", b="root"))
    linked = lookup(
        aggregate(links, ["node"], links="sum(links)"), components, "node", "inner"
    )
    texts = lookup(
        nodes, with_group_totals(linked, "component", class_id="min(node)"), "node"
    )
    return project(
        _salted_left_join(
            signatures.select("doc_id", "digest"), "doc_id", texts, "digest"
        ),
        "doc_id",
        class_id="coalesce(class_id, node, doc_id)",
        n_links="coalesce(copies - 1, 0) + coalesce(links, 0)",
    )
