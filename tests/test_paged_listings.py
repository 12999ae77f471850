"""Tests for pagination gap detection and its effect on soft deletes. All pages are synthetic."""

from itertools import count, groupby, product

from tallyhouse.operators.page_gaps import detect_page_gaps
from tallyhouse.plans.loads.shop_lists import pos_sources_load
from tallyhouse.plans.paged_listings import guarded_removals, listing_page_gaps
from tallyhouse.sources.feeds import SOURCE_RECORDS
from tests.support import data_files, job_options, rows
from tests.test_page_files import write

PAGE_SCHEMA = """tenant string, fetched_at int, record_count int, page_number int, total_pages int,
    token string, next_token string"""
_file_counter = count(1)


def make_listing_records(day, first_seq, ids, **values):
    values["fetched_at"] = f"2025-03-{day:02}T00:00:00"
    return [
        {"seq": seq, "id": record_id, **values}
        for seq, record_id in enumerate(ids, first_seq)
    ]


def write_source_page(folder, shop_id, day, page_number, total_pages, ids):
    records = make_listing_records(
        day, 10_000 * day + 100 * shop_id + 10 * page_number, ids
    )
    body = {"data": records, "page_number": page_number, "total_pages": total_pages}
    body["fetched_at"] = f"2025-03-{day:02}T00:00:00"
    write(
        folder, f"pos_source_records/shop_id={shop_id}/{next(_file_counter)}.json", body
    )


def write_account_page(folder, team, day, ids, token=None, following=None, **values):
    paging = {
        "cursors": {"after": following or "end"},
        "next": following and "https://a.test",
    }
    records = make_listing_records(
        day, 10_000 * day + 100 * ord(team) % 1000 + 10 * bool(token), ids, **values
    )
    body = {"request_token": token, "data": records, "paging": paging}
    write(folder, f"fb_account_records/team={team}/{next(_file_counter)}.json", body)


def test_detects_all_gap_patterns_for_page_number_and_token_pagination(spark):
    pages, expected = [], []
    masks = (
        mask for size in range(1, 7) for mask in product([False, True], repeat=size)
    )
    for listing_id, mask in enumerate(filter(any, masks)):
        total, received = len(mask), [
            n for n, is_received in enumerate(mask, 1) if is_received
        ]
        for n in received + received[:1]:
            tokens = (f"t{n}" if n > 1 else None, f"t{n + 1}" if n < total else None)
            pages += [("numbers", listing_id, 3, n, total, None, None)]
            pages += [("tokens", listing_id, 3, None, None, *tokens)]
        missing = [n for n in range(1, total + 1) if n not in received]
        gap_starts = [n for n in missing if n - 1 not in missing]
        assert len(gap_starts) == sum(
            not is_received for is_received, _ in groupby(mask)
        )
        counts = (listing_id, len(received), 3 * len(received))
        number_gaps = [(n, None) for n in gap_starts]
        token_gaps = [(None, f"t{n}" if n > 1 else None) for n in gap_starts]
        expected += [
            ("numbers", *counts, missing, len(gap_starts), not gap_starts, number_gaps)
        ]
        expected += [
            ("tokens", *counts, None, len(gap_starts), not gap_starts, token_gaps)
        ]
    result_df = detect_page_gaps(spark.createDataFrame(pages, PAGE_SCHEMA))
    assert rows(result_df) == sorted(expected, key=lambda row: row[:2])


def test_gaps_are_quarantined_with_resume_page_or_token(spark, tmp_path, warehouse):
    landing = tmp_path / "pages"
    write_source_page(landing, 1, 1, 1, 4, "ab")
    write_source_page(landing, 1, 1, 3, 4, "c")
    write_source_page(landing, 2, 1, 1, 1, "")
    write(
        landing,
        "pos_source_records/shop_id=1/cut.json",
        '{"page_number":2,"total_pages":4,"da',
    )
    write(
        landing,
        "pos_source_records/shop_id=1/error.json",
        {"page_number": 4, "error": {}},
    )
    write_account_page(landing, "A", 1, "x", following="lost")
    items = [
        {
            "seq": 1,
            "fetched_at": "2025-03-01T00:00:00",
            "record_id": "r",
            "fields": "{cut",
        }
    ]
    last_page = {"items": items, "has_more": False, "page_token": "unused"}
    write(
        landing,
        "work_sheets/sheet=users/1.json",
        {"request_token": "second", "data": last_page},
    )

    summary_df = listing_page_gaps(spark, str(landing), **job_options(warehouse))
    assert rows(summary_df, "tenant", "record_count", "missing_pages", "gap_count") == [
        ("1", 3, [2, 4], 2),
        ("2", 0, [], 0),
        ("A", 1, None, 1),
        ("users", 1, None, 1),
    ]
    gaps_df = spark.read.parquet(f"{warehouse}/quarantine/*_gaps/*")
    assert rows(gaps_df, "tenant", "page_number", "token") == [
        ("1", 2, None),
        ("1", 4, None),
        ("A", None, "lost"),
        ("users", None, None),
    ]


def test_source_is_soft_deleted_only_by_complete_listing(spark, tmp_path, warehouse):
    landing = tmp_path / "pages"

    def run_and_get_deleted():
        result_df = guarded_removals(spark, str(landing), **job_options(warehouse))
        return rows(
            result_df.filter("mark = -1"), "id", "day(last_seen)", "day(removed_at)"
        )

    write_source_page(landing, 1, 1, 1, 1, ["a", "b.0", "c"])
    write_source_page(landing, 2, 1, 1, 1, "z")
    write_source_page(landing, 1, 2, 1, 2, "a")
    assert run_and_get_deleted() == []
    gaps_path = f"{warehouse}/quarantine/pos_source_records_gaps"
    assert rows(spark.read.parquet(gaps_path), "tenant", "page_number") == [("1", 2)]
    write_source_page(landing, 1, 3, 1, 1, "a")
    assert run_and_get_deleted() == [("b", 1, 3), ("c", 1, 3)]
    write_source_page(landing, 1, 2, 2, 2, "b")
    write_source_page(landing, 1, 2, 1, 2, "a")
    assert (
        run_and_get_deleted() == [("b", 2, 3), ("c", 1, 2)]
        and spark.read.parquet(gaps_path).isEmpty()
    )
    files_before = data_files(warehouse)
    assert len(run_and_get_deleted()) == 2 and data_files(warehouse) == files_before
    write_source_page(landing, 1, 4, 2, 2, "c")
    write_source_page(landing, 2, 4, 1, 1, "")
    assert run_and_get_deleted() == [("b", 2, 3), ("z", 1, 4)]


def test_shared_account_is_soft_deleted_only_when_all_teams_confirm(
    spark, tmp_path, warehouse
):
    landing = tmp_path / "pages"

    def run_and_get_shared_account():
        account_df = guarded_removals(
            spark, str(landing), **job_options(warehouse)
        ).filter("id = 's'")
        return rows(account_df, "name", "day(removed_at)", "mark")

    write_account_page(landing, "B", 1, "s", name="by B", account_status=2)
    assert run_and_get_shared_account() == [("by B", None, 2)]
    write_account_page(landing, "A", 1, "s", account_status=1)
    write_account_page(landing, "A", 2, "a")
    write_account_page(landing, "B", 2, "b", following="more")
    assert run_and_get_shared_account() == [(None, None, 1)]
    write_account_page(landing, "B", 2, "c", token="more")
    assert run_and_get_shared_account() == [(None, 2, -1)]
    assert spark.read.parquet(f"{warehouse}/raw/fb_ad_accounts").count() == 5


def test_guarded_and_standard_loads_can_share_a_table(
    spark, landing, tmp_path, warehouse
):
    landing.add(SOURCE_RECORDS, [{"id": "old"}], shop_id="1")
    pos_sources_load(spark, landing.path, **job_options(warehouse))
    write_source_page(tmp_path / "pages", 1, 20, 1, 1, ["new"])
    guarded_df = guarded_removals(spark, f"{tmp_path}/pages", **job_options(warehouse))
    assert rows(guarded_df, "id", "mark") == [("new", 0), ("old", -1)]
    reloaded_df = pos_sources_load(spark, landing.path, **job_options(warehouse))
    assert rows(reloaded_df.filter("shop_id = '1'"), "id", "updated_flag") == [
        ("new", 0),
        ("old", -1),
    ]
