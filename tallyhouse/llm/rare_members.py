"""Prefix filtering for set similarity joins, with no false negatives.

A set shares at least a fixed fraction of its members with any similar set. With members sorted by
ascending frequency, two similar sets must therefore have a common member in their prefixes
(Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning", 2006).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from tallyhouse.operators.frames import aggregate, project
from tallyhouse.operators.joins import lookup


def compute_blocking_keys(
    sets: DataFrame, threshold: Fraction, max_frequency: int
) -> DataFrame:
    """Compute similarity-join blocking keys for each `node` from its distinct `members`.

    A member is frequent if it occurs in more than `max_frequency` sets. Two sets with a Jaccard
    similarity of at least `threshold` share a member of their `rare` lists or are both
    `mostly_frequent`. Sets whose total overlap with all other sets is too small to reach the
    threshold are filtered out.
    """
    min_overlap = f"(bigint(size(members)) * {threshold.numerator} - 1) div {threshold.denominator} + 1"
    exploded_df = project(
        project(sets, "*", needed=min_overlap),
        "node",
        "needed",
        member="explode(members)",
    )
    member_counts = aggregate(exploded_df, ["member"], holders="count(*)")
    overlap_df = aggregate(
        lookup(exploded_df, member_counts.filter("holders > 1"), "member", "inner"),
        ["node", "needed"],
        shared="count(*)",
        rare=f"collect_list(if(holders <= {max_frequency}, struct(holders, member), NULL))",
    )
    return project(
        overlap_df.filter("shared >= needed"),
        "node",
        rare="slice(sort_array(rare).member, 1, int(shared - needed + 1))",
        mostly_frequent="shared - size(rare) >= needed",
    )
