"""Compare both substring deduplication operators with a brute-force search on synthetic texts."""

import random
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import arrays, expected_sql, queries, repeats
from tallyhouse.llm.corpus import collapse_duplicate_rows
from tallyhouse.llm.difference_cover import suffix_array
from tallyhouse.llm.lempel_ziv import Factor, ReferenceIndex, remove_repeated_passages
from tallyhouse.llm.repeats import TaskLimits
from tallyhouse.llm.suffix_arrays import remove_repeated_bytes
from tallyhouse.llm.texts import Bytes, Words
from tests.llm.support import (
    assert_matches_sql,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

TINY_SIZES = TaskLimits(block_bytes=20_000, shard_bytes=10_000, cell_symbols=512)
"""Limits low enough that a passage with only a few copies becomes a hot key."""


def compute_duplicate_masks(docs, split, length):
    """Return a mask per row marking symbols in windows that also occur under a smaller doc ID."""
    min_id_by_window, masks = {}, []
    for doc_id, text in sorted(
        (row for row in docs if row[0] is not None), key=lambda row: row[0]
    ):
        symbols = split(text or "")
        for start in range(len(symbols) - length + 1):
            min_id_by_window.setdefault(symbols[start : start + length], doc_id)
    for doc_id, text in docs:
        symbols = split(text or "")
        masks.append(np.zeros(len(symbols), dtype=bool))
        for start in range(len(symbols) - length + 1):
            if (
                doc_id is not None
                and min_id_by_window[symbols[start : start + length]] < doc_id
            ):
                masks[-1][start : start + length] = True
    return masks


def mask_to_spans(mask):
    runs = (
        list(run)
        for is_set, run in groupby(range(len(mask)), mask.__getitem__)
        if is_set
    )
    return [(run[0], run[-1] + 1) for run in runs]


def words_of(text):
    return tuple(text.encode().split())


def make_edge_case_corpus():
    rng = random.Random(1)
    passage = generate_text("shared", 70)
    long_text = generate_text("long", 30_000)
    texts = [
        None,
        "",
        " \t\n",
        "short",
        "a" * 700,
        "a" * 300 + "b",
        "ab " * 200,
        "ab " * 90,
    ]
    texts += [
        "\0" * 60,
        "\0" * 70 + "x",
        "é" * 40 + "à",
        "è" + "é" * 40 + "á",
        "😀" * 30,
    ]
    texts += [
        long_text,
        long_text[90_000:] + " end",
        passage.replace(" ", " \t\r\n"),
        passage * 2,
    ]
    texts += [
        f"{generate_text(n, rng.randint(0, 9))} {passage} {generate_text(n % 7, 40)}"
        for n in range(60)
    ]
    texts += [" ".join(rng.choices(["x", "y"], [30, 1], k=150)) for _ in range(20)]
    texts += [
        generate_text("halves", 120)[:400],
        generate_text("halves", 120)[400:],
        generate_text("halves", 120),
    ]
    docs = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    duplicate = generate_text("twice", 80)
    docs += [
        (600, duplicate),
        (600, duplicate),
        (600, duplicate + " more"),
        (2**62, duplicate),
        (None, duplicate),
    ]
    return docs


@pytest.mark.parametrize(
    "sizes", [TaskLimits(), TINY_SIZES], ids=["one shard", "salted shards"]
)
@pytest.mark.parametrize(
    "operator, split",
    [(remove_repeated_bytes, str.encode), (remove_repeated_passages, words_of)],
    ids=["bytes", "words"],
)
def test_removes_exactly_the_duplicate_windows(spark, operator, split, sizes):
    docs = make_edge_case_corpus()
    masks = dict(zip(docs, compute_duplicate_masks(docs, split, 50)))
    actual = operator(
        with_conflicting_columns(make_documents(spark, docs)), 50, sizes
    ).collect()
    assert len(actual) == len(docs)
    for row in actual:
        symbols, mask = split(row.text or ""), masks[row.doc_id, row.text]
        expected = [
            symbol for symbol, is_duplicate in zip(symbols, mask) if not is_duplicate
        ]
        assert row.removed == mask_to_spans(mask)
        assert (
            list(row.kept_bytes if split is str.encode else split(row.kept_text))
            == expected
        )
        assert row["row"] == row["a.b"] == "mine"


def test_removal_preserves_word_boundaries(spark):
    texts = [
        "one two three four",
        "gone two three fourth\tend",
        "a two three b",
        "c  d",
    ]
    deduped_df = remove_repeated_bytes(make_documents(spark, enumerate(texts)), 8)
    assert rows(deduped_df, "doc_id", "kept_text") == [
        *enumerate([texts[0], "\tend", "a b", "c  d"])
    ]


def test_kept_text_drops_partial_words_and_preserves_whitespace(spark):
    deduped_df = remove_repeated_bytes(
        make_documents(spark, [(1, "àbcdé"), (2, "Ġbcdè!")]), 4
    )
    assert rows(deduped_df, "kept_text", "hex(kept_bytes)")[0] == ("", "C4A821")
    whitespace_df = make_documents(spark, [(1, "b c"), (2, " a\n\nb  c d\te ")])
    assert rows(remove_repeated_passages(whitespace_df, 2), "n_words", "kept_text") == [
        (2, "b c"),
        (5, " a\n\nd\te "),
    ]


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents(spark, [])).collect() == []


def test_hot_passage_is_distributed_across_cells(spark):
    duplicates_df = spark.range(3000).selectExpr(
        "id AS doc_id", f"binary('{generate_text(0, 12)}') AS text"
    )
    segments_df = repeats._find_candidate_segments(
        duplicates_df, Bytes, 50, TaskLimits(cell_symbols=2**14)
    )
    assert (
        max(count for _, count in segments_df.groupBy("cell").count().collect()) < 300
    )


def test_texts_with_skewed_doc_id_are_distributed_across_cells(spark):
    text = "binary(sha2(string(id div 2), 512)) AS text"
    pairs_df = spark.range(4000).selectExpr("id % 2 * id AS doc_id", text)
    segments_df = repeats._find_candidate_segments(pairs_df, Bytes, 50, TaskLimits())
    assert (
        max(count for _, count in segments_df.groupBy("cell").count().collect()) < 100
    )


def test_duplicate_rows_exceeding_block_size_are_searched_once_and_all_trimmed(spark):
    passage = generate_text("flood", 60)
    docs = [(1, passage), *[(2, f"{passage} own")] * 200, (3, "x"), (3, "x")]
    collapsed_df, _ = collapse_duplicate_rows(
        make_documents(spark, docs), TINY_SIZES.block_bytes
    )
    assert rows(collapsed_df, "doc_id", "copies") == [(1, 1), (2, 200), (3, 1), (3, 1)]
    deduped_df = remove_repeated_bytes(make_documents(spark, docs), 50, TINY_SIZES)
    assert rows(deduped_df, "doc_id", "kept_text") == [
        docs[0],
        *[(2, " own")] * 200,
        *docs[-2:],
    ]


def test_byte_query_matches_brute_force_search(spark, sample):
    docs = rows(queries.read_table(spark, sample), "doc_id", "text")
    expected = []
    for (doc_id, text), mask in zip(
        docs, compute_duplicate_masks(docs, str.encode, 50)
    ):
        digest = sha256(np.frombuffer(text.encode(), np.uint8)[~mask]).hexdigest()
        expected.append(
            (doc_id, len(mask), mask.sum(), len(mask_to_spans(mask)), digest)
        )
    assert rows(queries.repeated_bytes(spark, sample)) == expected


def test_passage_query_matches_sql(spark, sample):
    result_df = queries.repeated_passages(spark, sample)
    assert_matches_sql(result_df, expected_sql.REPEATED_PASSAGES, sample)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([1, 1, 2, 2**40]), max_size=90))
def test_suffix_array_sorts_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, dtype=np.int64)).tolist() == expected


@pytest.mark.parametrize(
    "collide", [False, True], ids=["good hash", "all hashes equal"]
)
def test_factors_are_longest_matches_and_include_overlapping_passages(
    monkeypatch, collide
):
    if collide:
        monkeypatch.setattr(arrays, "mix", np.zeros_like)
    words = np.array([1, 2, 3] + [1, 2, 3, 4] + [3, 4, 5] + [1, 2, 3, 4, 5, 6])
    reference = ReferenceIndex(
        words, np.array([0, 3, 7, 10, 16]), np.arange(4), min_length=3
    )
    assert list(reference.parse()) == [
        Factor(3, 0, 3),
        Factor(10, 3, 4),
        Factor(12, 7, 3),
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("aaaaaaab\0é \n\v\x1c\xa0", max_size=40), min_size=1, max_size=6)
)
def test_word_counts_ids_and_hashes_agree_with_reference_split(texts):
    words = Words(pa.array(["skipped", *texts]).slice(1))
    expected = [word for text in texts for word in words_of(text)]
    assert np.diff(words.bounds).tolist() == [len(words_of(text)) for text in texts]
    for codes in (words.names(), words.hashes()):
        assert (
            len(set(codes))
            == len(set(zip(codes, expected, strict=True)))
            == len(set(expected))
        )
