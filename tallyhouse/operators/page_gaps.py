"""Detect missing pages in paginated listings from the pages that were received.

A listing is the set of pages sharing a `tenant` and `fetched_at`. Each page identifies itself and
the next page by number or opaque token, and every listing must have a first page. A gap starts at
any page that is expected but missing. Gaps are found by aggregating on the page identifier, so
duplicate pages count once and no task holds a whole listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.frames import aggregate, project

LISTING_KEY = ["tenant", "fetched_at"]


def detect_page_gaps(pages: DataFrame) -> DataFrame:
    """Summarize pagination gaps in the `pages` of a `PageScan`, with one row per listing.

    `page_count` and `record_count` cover the received pages. Each entry in `gaps` holds the
    `page_number` or `token` to resume fetching from; both are null for a first page requested
    without a token. Listings paginated by number also report `missing_pages`.
    """
    has_next_page = "page_number < total_pages OR next_token IS NOT NULL"
    # Each page references itself, the first page and the next page.
    page_refs_sql = f"""stack(3,
        true, page_number, token, record_count, false,
        true, if(page_number IS NULL, NULL, 1), NULL, NULL, true,
        {has_next_page}, try_add(page_number, 1), next_token, NULL, true
    ) AS (applies, page_number, token, records, is_wanted)"""
    page_refs = pages.selectExpr(
        *LISTING_KEY, "greatest(page_number, total_pages) AS last", page_refs_sql
    )
    distinct_pages = aggregate(
        page_refs.filter("applies"),
        [*LISTING_KEY, "page_number", "token"],
        **{name: f"max({name})" for name in ("records", "is_wanted", "last")},
    )
    listings = aggregate(
        distinct_pages,
        LISTING_KEY,
        page_count="count(records)",
        record_count="sum(records)",
        gaps="sort_array(collect_list(struct(page_number, token)) FILTER (WHERE records IS NULL))",
        resumes="sort_array(collect_list(if(is_wanted OR page_number < 1, NULL, page_number)))",
        last="max(last)",
    )
    missing_range_sql = "sequence(gap.page_number, coalesce(get(resumes, n) - 1, last))"
    return project(
        listings,
        *(*LISTING_KEY, "page_count", "record_count"),
        missing_pages=f"if(last IS NULL, NULL, flatten(transform(gaps, (gap, n) -> {missing_range_sql})))",
        gap_count="bigint(size(gaps))",
        is_whole="size(gaps) = 0",
        gaps="gaps",
    )
