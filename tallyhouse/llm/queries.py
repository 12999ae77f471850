"""Queries that run each operator on a corpus folder and report ids, counts and digests.

The folder contains the Parquet tables `documents` (doc_id, text, lang, source), `labels` (doc_id,
quality, toxic), `embeddings` (vec_id, embedding) and `benchmark` (item_id, text). Classifiers
exclude a deterministic holdout set from training and flag it as `held_out`, so that their accuracy
can be evaluated.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.arrays import lengths_to_bounds
from tallyhouse.llm.bpe import Tokenizer, decode_ids, encode_texts
from tallyhouse.llm.corpus import TEXT_BYTES, make_batch_udf
from tallyhouse.llm.jaccard import similarity_classes
from tallyhouse.llm.languages import identify_languages, train_language_dictionaries
from tallyhouse.llm.lempel_ziv import remove_repeated_passages
from tallyhouse.llm.lexical_search import build_index, search
from tallyhouse.llm.mixing import plan_mix
from tallyhouse.llm.neighbours import nearest_neighbours
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import score_quality, train_quality_rules
from tallyhouse.llm.suffix_arrays import remove_repeated_bytes
from tallyhouse.llm.toxicity import SEED_WORDS, score_toxicity, train_toxicity_chain
from tallyhouse.operators.frames import passthrough_columns, extend, project
from tallyhouse.operators.ordered import with_row_index

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

_LABEL_HOLDOUT_FILTER = "crc32(binary(string(doc_id))) % 4 = 2"
_LANGUAGE_HOLDOUT_FILTER = "crc32(binary(string(doc_id))) % 5 = 0"
_REMOVED_COUNT_EXPR = (
    "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
)


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 50-word passages that also occur in an earlier document."""
    normalised_text_expr = (
        r"trim(regexp_replace(kept_text, r'[\x09-\x0D ]{2,}|[\x09-\x0D]', ' '))"
    )
    return project(
        remove_repeated_passages(read_table(spark, folder)),
        *("doc_id", "n_words"),
        n_removed=_REMOVED_COUNT_EXPR,
        kept_sha256=f"sha2({normalised_text_expr}, 256)",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained on 75% of the labels."""
    docs = read_table(spark, folder)
    labels = read_table(spark, folder, "labels")
    model = train_quality_rules(docs, labels.filter(f"NOT {_LABEL_HOLDOUT_FILTER}"))
    scored_df = extend(score_quality(docs, model), held_out=_LABEL_HOLDOUT_FILTER)
    return scored_df.select("doc_id", "held_out", "score", "predicted")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in 50-byte substrings that also occur in an earlier document."""
    return project(
        remove_repeated_bytes(read_table(spark, folder)),
        "doc_id",
        n_bytes=f"bigint(length({TEXT_BYTES}))",
        n_removed=_REMOVED_COUNT_EXPR,
        n_spans="bigint(size(removed))",
        kept_sha256="sha2(kept_bytes, 256)",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count at a word 5-gram Jaccard threshold of 0.8."""
    return similarity_classes(read_table(spark, folder))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one with `vec_id % 20 = 0`."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 20 = 0"), embeddings)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return each chunk's position."""
    return project(
        pack_documents(read_table(spark, folder), Tokenizer.load(BYTE_TOKENIZER)),
        *("doc_id", "start", "length"),
        ids_crc32="crc32(ids)",
        **passthrough_columns("doc_tokens", "sequence_id", "offset"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a classifier chain: insult, contempt, overall label."""
    docs = read_table(spark, folder)
    labels = read_table(spark, folder, "labels")
    train_labels = labels.filter(f"NOT {_LABEL_HOLDOUT_FILTER}")
    chain = train_toxicity_chain(docs, train_labels, seed_words=SEED_WORDS)
    return project(
        extend(score_toxicity(docs, chain), held_out=_LABEL_HOLDOUT_FILTER),
        *("doc_id", "held_out", "score", "predicted"),
        **{f"{category}_score": f"probabilities.{category}" for category in SEED_WORDS},
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with dictionaries trained on 80% of the documents."""
    docs = extend(read_table(spark, folder), held_out=_LANGUAGE_HOLDOUT_FILTER)
    predictions = identify_languages(
        docs, train_language_dictionaries(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    tokenizer = Tokenizer.load(WORD_TOKENIZER)
    decoded_df = decode_ids(
        encode_texts(read_table(spark, folder), tokenizer), tokenizer
    )
    hashed_df = project(
        decoded_df, "doc_id", "ids", decoded_sha256="sha2(decoded, 256)"
    )
    return project(
        hashed_df.withColumn(
            "ids_sha256", make_batch_udf(_id_digests, "string")("ids")
        ),
        "doc_id",
        n_tokens="bigint(size(ids))",
        **passthrough_columns("ids_sha256", "decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled per document, with source weights cycling 1, 2, 3 in name order."""
    docs = read_table(spark, folder)
    sources = project(docs, "source", is_unnamed="source IS NULL").distinct()
    indexed_sources = with_row_index(sources, ["is_unnamed", "source"], "place")
    plan = plan_mix(docs, project(indexed_sources, "source", weight="place % 3 + 1"))
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25."""
    items = read_table(spark, folder, "benchmark")
    return search(build_index(read_table(spark, folder), query_log=items), items)


def _id_digests(ids: pa.Array) -> pa.Array:
    values = ids.flatten().to_numpy().astype("<u4")
    bounds = pairwise(lengths_to_bounds(ids.value_lengths().to_numpy()))
    return pa.array(
        [sha256(values[start:end]).hexdigest() for start, end in bounds], pa.string()
    )
