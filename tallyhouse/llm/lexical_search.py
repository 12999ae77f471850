"""Exact BM25 search using MaxScore pruning with term-pair upper bounds.

The index is partitioned by document into shards of a few megabytes, so it is built without a
shuffle and even a very common term's posting list fits in a task. A search fetches only the posting
lists of its query terms.

MaxScore skips a document when the upper bound on its remaining terms cannot put it in the top k.
Summing per-term maxima gives a loose bound, because rare terms seldom co-occur. So for term pairs
from a query log, the index also stores the maximum impacts over the intersection of their posting
lists. A query combines the bounds of the indexed pairs it contains (see `postings`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count as counting

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal
from tallyhouse.llm.arrays import find_runs
from tallyhouse.llm.corpus import (
    MB,
    TEXT,
    compute_num_groups,
    configure_arrow_batch_size,
    stored,
    make_text_udf,
)
from tallyhouse.llm.postings import (
    DOC_IDS_TERM,
    MAX_DOCUMENTS,
    JointMaxima,
    BM25Scorer,
    Shard,
    shard_lists,
    extract_terms,
)
from tallyhouse.llm.texts import Bytes, release_memory
from tallyhouse.operators.frames import aggregate, extend, project
from tallyhouse.operators.joins import lookup
from tallyhouse.session import create_scratch_folder

_POSTINGS_SCHEMA = (
    "shard long, term string, df int, max_impact int, docs binary, impacts binary"
)
_PAIRS_SCHEMA = "shard long, term string, partner string, joint array<int>"
_HITS_SCHEMA = "query string, doc_id long, score long"
_TERMS_EXPR = (
    r"regexp_extract_all(text, r'[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+', 0)"
)
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_POSTING_LIST_BYTES = "6L * df + 128"


@dataclass(frozen=True)
class TaskLimits:
    """Limits on how much data a task holds at once. They do not affect results."""

    shard_bytes: int = 8 * MB
    group_bytes: int = 16 * MB
    """Bytes of posting lists that a task searches, keeping a running top k across shards."""
    block_terms: int = 50_000
    """Number of terms in a block of queries that are searched together."""


@dataclass(frozen=True)
class InvertedIndex:
    """Posting lists and term-pair bounds, stored as Parquet in a folder shared by all executors."""

    spark: SparkSession
    folder: str

    @property
    def lists(self) -> DataFrame:
        return self.spark.read.schema(_POSTINGS_SCHEMA).parquet(f"{self.folder}/lists")

    @property
    def pairs(self) -> DataFrame:
        return self.spark.read.schema(_PAIRS_SCHEMA).parquet(f"{self.folder}/pairs")


def build_index(
    docs: DataFrame,
    query_log: DataFrame,
    folder: str | None = None,
    scoring: BM25Scorer = BM25Scorer(),
    sizes: TaskLimits = TaskLimits(),
) -> InvertedIndex:
    """Build an inverted index of the `text` column in a new `folder` (scratch space by default).

    A term is a run of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased.
    `query_log` holds the `text` of typical queries. Terms that are adjacent when a query is sorted
    by weight are indexed as pairs. Pairs are only an optimization: any query can be searched, and
    results do not depend on the log.

    Null texts have no terms, and rows with a null `doc_id` are dropped. Every other row is indexed
    as a document, including duplicates. Each text is loaded whole by one task, regardless of
    length. Empty input produces an empty index, and other columns are ignored. `docs` is read twice.
    """
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    index = InvertedIndex(spark, folder or create_scratch_folder(spark, "index"))
    texts = project(
        docs.filter("doc_id IS NOT NULL"), doc_id="bigint(doc_id)", text=TEXT
    )
    term_count_udf = make_text_udf(
        lambda batch: pa.array(np.diff(extract_terms(batch).bounds)), "long"
    )
    doc_lengths = texts.select(term_count_udf("text").alias("n"))
    num_docs, total_length = doc_lengths.selectExpr(
        "count_if(n > 0)", "greatest(sum(n), 1)"
    ).first()
    invert = partial(
        shard_lists, documents=num_docs, length=total_length, scoring=scoring
    )
    lists = texts.mapInArrow(
        partial(_build_shards, invert, sizes.shard_bytes), _POSTINGS_SCHEMA
    )
    lists.write.parquet(f"{index.folder}/lists", compression="zstd")

    weighted_log = _weight_queries(index, query_log, sizes)
    pairs = _apply_to_shard_groups(
        _select_posting_lists(index, weighted_log),
        weighted_log,
        sizes,
        _pair_maxima,
        _PAIRS_SCHEMA,
    )
    pairs.distinct().write.parquet(f"{index.folder}/pairs", compression="zstd")
    return index


def search(
    index: InvertedIndex,
    queries: DataFrame,
    count: int = 20,
    sizes: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return the top `count` documents (`rank`, `doc_id`, `score`) per query (`item_id`, `text`).

    The score sums impact times weight over the query's terms, including repeats, where the weight
    is `floor(1000 ln((2N + 2) / (2df + 1)))`. Ranks start at 1, and ties are broken by `doc_id`.
    Only positive scores are returned, so null, empty and out-of-vocabulary queries have no hits.
    Every query row gets its own ranking, including duplicates and rows with a null id; identical
    texts are searched once. Queries are never truncated, empty input returns no rows, and other
    columns are ignored.
    """
    if count < 1:
        raise ValueError("a search must ask for at least one document")
    configure_arrow_batch_size(index.spark)
    weighted_queries = _weight_queries(index, queries, sizes)
    adjacent_pairs_expr = (
        "transform(terms, (term, i) -> sort_array(array(term, get(terms, i + 1))))"
    )
    query_pairs = project(
        weighted_queries, "block", pair=f"explode({adjacent_pairs_expr})"
    )
    pair_keys = project(
        query_pairs, "block", term="pair[0]", partner="pair[1]"
    ).distinct()
    pairs = lookup(index.pairs, pair_keys, ["term", "partner"], "inner")
    lists = _select_posting_lists(index, weighted_queries).unionByName(
        pairs, allowMissingColumns=True
    )
    hits = _apply_to_shard_groups(
        lists,
        weighted_queries,
        sizes,
        partial(_search_group_top_k, count=count),
        _HITS_SCHEMA,
    )

    rank_expr = "row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id)"
    top_hits = extend(hits, rank=rank_expr).filter(f"rank <= {count:d}")
    items = project(queries, "item_id", query=f"sha2({TEXT}, 256)")
    return lookup(items, top_hits, "query", "inner").select(
        "item_id", "rank", "doc_id", "score"
    )


def _build_shards(
    invert: Callable[..., dict], size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split batches into shards and yield each shard's posting lists.

    Assigning shard ids within a task is safe because its output files are committed atomically.
    """
    shard_ids = counting(TaskContext.get().partitionId() << 32)
    for batch in batches:
        byte_buckets = Bytes(batch["text"]).bounds[:-1] // size
        for start, num_rows in zip(
            *find_runs(byte_buckets, np.arange(len(batch)) // MAX_DOCUMENTS)
        ):
            shard_docs = batch.slice(start, num_rows)
            lists = invert(shard_docs["doc_id"].to_numpy(), shard_docs["text"])
            yield pa.record_batch(
                {"shard": np.full(len(lists["df"]), next(shard_ids)), **lists}
            )
        release_memory()


def _weight_queries(
    index: InvertedIndex, queries: DataFrame, sizes: TaskLimits
) -> DataFrame:
    """Return each distinct query's positive-IDF `terms` and `weights`, by descending weight."""
    texts = project(queries, text=TEXT).distinct()
    tokens = project(texts, query="sha2(text, 256)", term=f"explode({_TERMS_EXPR})")
    lowercase_expr = (
        f"translate(term, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}') AS term"
    )
    folder = create_scratch_folder(index.spark, "queries")
    terms = stored(
        aggregate(tokens, ["query", lowercase_expr], repeats="count(*)"), folder
    )

    doc_id_lists = index.lists.filter(f"term = {literal(DOC_IDS_TERM)}")
    num_docs = doc_id_lists.selectExpr("coalesce(sum(df), 0)").first()[0]
    idf = aggregate(
        lookup(index.lists, terms.select("term").distinct(), "term", "semi"),
        ["term"],
        rarity=f"floor(1000 * ln({2 * num_docs + 2}D / (2 * sum(df) + 1)))",
    )
    scoring_terms = lookup(terms, idf.filter("rarity > 0"), "term", "inner")
    sorted_terms_expr = (
        "sort_array(collect_list(struct(rarity * repeats AS weight, term)), false)"
    )
    weighted_queries = project(
        aggregate(scoring_terms, ["query"], listed=sorted_terms_expr),
        "query",
        block=f"pmod(xxhash64(query), {compute_num_groups(terms, '1', sizes.block_terms)})",
        terms="listed.term",
        weights="listed.weight",
    )
    return stored(weighted_queries, folder)


def _select_posting_lists(
    index: InvertedIndex, weighted_queries: DataFrame
) -> DataFrame:
    """Return the posting lists required by each `block` of queries."""
    required_terms = project(
        weighted_queries,
        "block",
        term=f"explode(array_append(terms, {literal(DOC_IDS_TERM)}))",
    )
    return lookup(index.lists, required_terms.distinct(), "term", "inner")


def _apply_to_shard_groups(
    lists: DataFrame,
    weighted_queries: DataFrame,
    sizes: TaskLimits,
    function: Callable,
    schema: str,
) -> DataFrame:
    """Hash each block's shards into groups and apply `function` to their lists and queries."""
    block_sizes = aggregate(lists, ["block"], size=f"sum({_POSTING_LIST_BYTES})")
    num_groups = compute_num_groups(
        block_sizes.selectExpr("max(size) AS size"), "size", sizes.group_bytes
    )
    partitioned_lists = extend(lists, group=f"pmod(xxhash64(shard), {num_groups})")
    replicated_queries = extend(
        weighted_queries,
        block="block",
        group=f"explode(sequence(0L, {num_groups - 1}L))",
    )

    def process_group(lists: pa.Table, queries: pa.Table) -> pa.Table:
        result = function(lists, queries)
        release_memory()
        return result

    # An explicit partition count stops Spark from coalescing by size, a poor proxy for cost here.
    num_partitions = max(
        num_groups, int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    left, right = (
        df.repartition(num_partitions, "block", "group").groupBy("block", "group")
        for df in (partitioned_lists, replicated_queries)
    )
    return left.cogroup(right).applyInArrow(process_group, schema)


def _iter_shards(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    order = np.argsort(shard_ids := rows["shard"].to_numpy())
    for start, length in zip(*find_runs(shard_ids[order])):
        yield int(shard_ids[order[start]]), rows.take(order[start : start + length])


def _pair_maxima(lists: pa.Table, queries: pa.Table) -> pa.Table:
    query_terms = queries["terms"].to_pylist()
    pairs = sorted(
        {tuple(sorted(pair)) for terms in query_terms for pair in zip(terms, terms[1:])}
    )
    records = [
        (shard_id, *pair, list(maxima))
        for shard_id, shard_rows in _iter_shards(lists)
        for pair, maxima in Shard(shard_rows).joint_maxima(pairs).items()
    ]
    fields = {
        "shard": "int64",
        "term": "string",
        "partner": "string",
        "joint": pa.list_(pa.int32()),
    }
    return pa.Table.from_struct_array(pa.array(records, pa.struct(fields)))


def _search_group_top_k(rows: pa.Table, queries: pa.Table, count: int) -> pa.Table:
    query_rows = queries.to_pylist()
    top_hits = {query["query"]: (np.zeros(0, np.int64),) * 2 for query in query_rows}
    for _, shard_rows in _iter_shards(rows):
        is_posting_list = pc.is_null(shard_rows["partner"])
        pairs = (
            shard_rows.filter(pc.invert(is_posting_list))
            .select(["term", "partner", "joint"])
            .to_pydict()
        )
        joint_maxima = {
            (term, partner): JointMaxima(*m)
            for term, partner, m in zip(*pairs.values())
        }
        shard = Shard(shard_rows.filter(is_posting_list), joint_maxima)
        for query in query_rows:
            ids, scores = top_hits[query["query"]]
            min_score = scores[-1] if len(scores) == count else 1
            new_ids, new_scores = shard.best(
                query["terms"], query["weights"], count, min_score
            )
            ids = np.append(ids, new_ids)
            scores = np.append(scores, new_scores)
            top_indices = np.lexsort((ids, -scores))[:count]
            top_hits[query["query"]] = ids[top_indices], scores[top_indices]
    records = [(query, *hit) for query, hits in top_hits.items() for hit in zip(*hits)]
    fields = {"query": "string", "doc_id": "int64", "score": "int64"}
    return pa.Table.from_struct_array(pa.array(records, pa.struct(fields)))
