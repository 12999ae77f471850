"""Test that Merkle fingerprints detect equality and locate edits. All texts are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.merkle import (
    compare_fingerprints,
    diff_trees,
    root_hash,
    tree_of,
    with_fingerprints,
)
from tests.llm.support import make_documents, generate_text, with_conflicting_columns
from tests.support import rows

TEXT_STRATEGY = st.text("ab.!。 \n\r|;,:😀", max_size=12)


def changed(old_text, new_text):
    diff = diff_trees(tree_of(old_text), tree_of(new_text))
    sides = ((old_text, diff["removed"]), (new_text, diff["added"]))
    return [
        [text[span["start"] : span["end"]] for span in spans] for text, spans in sides
    ]


@settings(deadline=None, max_examples=300)
@given(TEXT_STRATEGY, TEXT_STRATEGY)
def test_root_hashes_match_iff_texts_are_equal(left, right):
    assert (tree_of(left)[:64] == tree_of(right)[:64]) == (left == right)
    forward_diff, reverse_diff = (
        diff_trees(*map(tree_of, pair)) for pair in ((left, right), (right, left))
    )
    assert 0 <= forward_diff["likeness"] == reverse_diff["likeness"] <= 1
    assert changed(left, "") == [[left] if left else [], []]


def test_diff_locates_edited_sentence_in_long_text():
    prefix = generate_text(1, 50_000) + ". "
    suffix = generate_text(2, 50_000)
    old_text = f"{prefix}Ancien 😀. {suffix}"
    new_text = f"Inserted first.\n{prefix}New words! {suffix}"
    assert changed(old_text, new_text) == [
        ["Ancien 😀. "],
        ["Inserted first.\n", "New words! "],
    ]
    sections = [set(tree_of(text).split("|")[1:]) for text in (old_text, new_text)]
    assert len(sections[0]) > 100 and len(sections[0] - sections[1]) <= 4


@pytest.mark.parametrize("space", [" ", ""], ids=["spaced", "unspaced"])
def test_diff_stays_local_in_text_without_punctuation(space):
    words = [word.strip(".,") for word in generate_text(3, 1000).split()]
    old_text, new_text = (
        space.join([*words[:500], word, *words[500:]]) for word in ("old", "longer")
    )
    assert diff_trees(tree_of(old_text), tree_of(new_text))["likeness"] > 0.95
    assert changed(old_text, "") == [[old_text], []]


def test_leaf_length_is_capped_without_natural_chunk_boundaries():
    for text in ("a" * 5000, "word " * 1000, " " * 5000):
        assert (
            max(int(leaf.partition(":")[2]) for leaf in tree_of(text).split(",")[1:])
            < 256
        )


def test_diff_ignores_reordering_and_counts_repeats():
    assert changed("A.\nB.\n", "B.\nA.\n") == [[], []]
    assert changed("A. A. A. ", "A. ") == [["A. A. "], []]


def test_columns_are_fingerprinted_and_compared(spark):
    pairs = [
        (1, None, ""),
        (2, "One. Two.", "One. Six."),
        (2, "One. Two.", "One. Six."),
    ]
    docs_df = make_documents(
        spark, [*pairs, (None, "x", "y")], "doc_id long, text string, new string"
    )
    fingerprinted_df = with_fingerprints(
        with_fingerprints(with_conflicting_columns(docs_df)), other="new"
    )
    old_tree = F.col("fingerprint")
    new_tree = F.col("other")
    result_df = fingerprinted_df.select(
        "doc_id",
        root_hash(old_tree) == root_hash(new_tree),
        compare_fingerprints(old_tree, new_tree)["likeness"],
    )
    assert rows(result_df) == [
        (None, False, 0),
        (1, True, 1),
        *[(2, False, pytest.approx(5 / 9))] * 2,
    ]
    assert set(
        rows(
            fingerprinted_df.select(
                compare_fingerprints(old_tree, F.lit(None).cast("string"))
            )
        )
    ) == {(None,)}
    assert with_fingerprints(make_documents(spark, [])).collect() == []
