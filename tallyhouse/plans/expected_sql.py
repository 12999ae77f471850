"""Expected results of work lists, replays and the sample query, as DuckDB SQL over landed feeds."""

import re
from collections.abc import Callable

from tallyhouse.functions.duckdb_sql import (
    TODAY,
    day,
    convert_columns,
    json_object,
    to_local_date,
    merged,
    null_safe_join_condition,
    time,
    with_ctes,
)
from tallyhouse.plans.loads import expected_sql as golden

ACTIVE_ACCOUNTS = f"""
    SELECT 'facebook' AS network, id AS account_id, team, NULL::BIGINT AS mcc_id
    FROM ({golden.SOCIAL_ACCOUNTS}) WHERE account_status IN (1, 3)
    UNION ALL
    SELECT 'google', id::VARCHAR, team, mcc_id FROM ({golden.SEARCH_ACCOUNTS})
    WHERE status = 'ENABLED' AND is_manager = 0 AND team != 'Team M0'"""

ADS_TO_FETCH = with_ctes(
    f"""
    SELECT a.team, ad_id
    FROM insights ANTI JOIN ads USING (ad_id) LEFT JOIN accounts a ON a.id = account_id
    UNION SELECT team, ad_id FROM insights WHERE date >= {TODAY}""",
    insights=golden.SOCIAL_INSIGHTS,
    ads=golden.ADS,
    accounts=golden.SOCIAL_ACCOUNTS,
)

CREATIVES_TO_FETCH = with_ctes(
    f"""
    SELECT a.team, creative_id
    FROM ads ANTI JOIN creatives USING (creative_id) LEFT JOIN accounts a ON a.id = account_id
    UNION
    SELECT i.team, creative_id FROM insights i JOIN ads USING (ad_id)
    WHERE date >= {TODAY} AND creative_id IS NOT NULL""",
    insights=golden.SOCIAL_INSIGHTS,
    ads=golden.ADS,
    creatives=golden.CREATIVES,
    accounts=golden.SOCIAL_ACCOUNTS,
)

SPENDING_TODAY = with_ctes(
    """
    SELECT 'adset' AS kind, team, adset_id AS object_id FROM spending
    UNION SELECT 'campaign', team, campaign_id FROM spending""",
    spending=f"FROM ({golden.SOCIAL_INSIGHTS}) WHERE date >= {TODAY}",
)

ORDERS_BY_REGION = f"""
    SELECT region, delivery_status, count(DISTINCT (shop_id, order_id)) AS order_count,
        count(DISTINCT shop_id) AS shop_count
    FROM ({golden.ORDERS}) LEFT JOIN ({golden.SHOPS}) USING (shop_id)
    WHERE {to_local_date("inserted_at")} BETWEEN DATE '2025-02-20' AND {TODAY}
    GROUP BY ALL"""

_UPDATED_AT = time("r.updated_at")


def _polled_at_sql(end: str) -> str:
    end = f"TIMESTAMP '{end} 15:00:00'"
    return f"""CASE WHEN fetched_at <= {end}
        AND {_UPDATED_AT} BETWEEN {end} - INTERVAL '1 day 5 minutes' AND {end} THEN {end} END"""


_LAST_POLL = f"greatest({', '.join(map(_polled_at_sql, ['2025-03-17', '2025-03-18', '2025-03-19']))})"
_ORDER_KEY = "shop_id, order_id"
POLLED_ORDERS = f"""
    SELECT o.shop_id, o.order_id, status, updated_at, cod, marketer_id, p_utm_source, sent_time,
        receive_time, tags_id, last_run
    FROM ({golden.orders_sql(f"fetched_at <= '2025-03-16 15:00:00' OR {_LAST_POLL} IS NOT NULL")}) o
    JOIN (
        SELECT nullif(shop_id, 'None') AS shop_id, nullif(id, 'None') AS order_id,
            max({_LAST_POLL}) AS last_run
        FROM pos_order_records r GROUP BY 1, 2) polled ON {null_safe_join_condition("o", "polled", _ORDER_KEY)}"""

_IS_ON_TIME = f"fetched_at <= {_UPDATED_AT} + INTERVAL 25 MINUTE"
_IN_BACKFILL_WINDOW = (
    f"{_UPDATED_AT} BETWEEN '2025-03-16 14:55:00' AND '2025-03-19 15:00:00'"
)
_COMPARED_COLUMNS = "shop_id, order_id, status, updated_at, cod, marketer_id, tags_id"
_IS_STORED = null_safe_join_condition("r", "stored", _ORDER_KEY)
BACKFILLED_ORDERS = with_ctes(
    f"""
    SELECT *, 'inserted' AS outcome FROM repaired r ANTI JOIN stored ON {_IS_STORED}
    UNION ALL SELECT *, 'unchanged' FROM (FROM repaired INTERSECT FROM stored)
    UNION ALL SELECT *, 'changed'
    FROM (FROM repaired EXCEPT FROM stored) r SEMI JOIN stored ON {_IS_STORED}""",
    stored=f"SELECT {_COMPARED_COLUMNS} FROM ({golden.orders_sql(_IS_ON_TIME)})",
    repaired=f"SELECT {_COMPARED_COLUMNS} FROM ({golden.orders_sql(f'{_IS_ON_TIME} OR {_IN_BACKFILL_WINDOW}')})",
)


def _refreshed_insights_sql(
    build_query: Callable[[str], str],
    network: str,
    cutoff: str,
    date_filter: str,
    columns: str,
) -> str:
    is_stored = f"fetched_at < TIMESTAMP '{cutoff}'"
    in_batch = f"NOT {is_stored} AND {date_filter} AND account_id IN (FROM active)"
    return with_ctes(
        f"""
    SELECT {columns}, CASE WHEN was_stored IS NULL THEN 'inserted'
                         WHEN is_taken THEN 'matched' ELSE 'kept' END AS outcome
    FROM (
        SELECT r.*, previous_spend, was_stored, is_taken FROM refreshed r
        LEFT JOIN stored ON {null_safe_join_condition("r", "stored", "ad_id, date")}
        LEFT JOIN taken ON {null_safe_join_condition("r", "taken", "ad_id, date")})""",
        active=f"SELECT account_id FROM ({ACTIVE_ACCOUNTS}) WHERE network = '{network}'",
        stored=f"""SELECT ad_id, date, spend AS previous_spend, true AS was_stored
            FROM ({build_query(is_stored)})""",
        taken=f"SELECT ad_id, date, true AS is_taken FROM ({build_query(in_batch)})",
        refreshed=build_query(f"{is_stored} OR {in_batch}"),
    )


_SOCIAL_COLUMNS = "ad_id, date, account_id, spend, impressions, clicks, reach, link_click, previous_spend"
_SEARCH_COLUMNS = "ad_id, date, account_id, utm_source, spend, clicks, conversions"
_NOON = "2025-03-19 05:00:00"
_MIDNIGHT = "2025-03-18 17:00:00"
_IS_TODAY = f"date = {TODAY}"
_LAST_DAYS = f"date BETWEEN {TODAY} - 3 AND {TODAY} - 1"
REFRESHED_SOCIAL = _refreshed_insights_sql(
    golden.social_insights, "facebook", _NOON, _IS_TODAY, _SOCIAL_COLUMNS
)
RESTATED_SOCIAL = _refreshed_insights_sql(
    golden.social_insights, "facebook", _MIDNIGHT, _LAST_DAYS, _SOCIAL_COLUMNS
)
REFRESHED_SEARCH = _refreshed_insights_sql(
    golden.search_insights, "google", _NOON, _IS_TODAY, _SEARCH_COLUMNS
)

RAW_ORDERS = merged(
    f"""
    SELECT seq, shop_id, id, status::VARCHAR AS status, cod, inserted_at, note, bill_full_name,
        {convert_columns(lambda name: f"to_json({name})::VARCHAR", "partner marketer tags histories")}
    FROM pos_order_records""",
    "shop_id, id",
)

_TRACKED_COLUMNS = "status cod note tags_id"
_WITHOUT_PLACEHOLDERS = convert_columns(
    lambda name: f"nullif({name}, 'None')", "shop_id order_id note"
)
_HAS_CHANGED = " OR ".join(
    f"{name} IS NOT NULL AND {name} IS DISTINCT FROM lag({name} IGNORE NULLS) OVER versions"
    for name in _TRACKED_COLUMNS.split()
)
ORDER_CHANGES = f"""
    SELECT shop_id, order_id, {convert_columns(lambda name: f"arg_max({name}, seq)", _TRACKED_COLUMNS)},
        count(*) FILTER (is_stamped) - 1 AS change_count,
        arg_max(fetched_at, seq) FILTER (is_stamped) AS etl_timestamp
    FROM (
        SELECT *, row_number() OVER versions = 1 OR {_HAS_CHANGED} AS is_stamped
        FROM (SELECT DISTINCT * REPLACE ({_WITHOUT_PLACEHOLDERS})
              FROM ({golden.order_versions_sql(extra="fetched_at")}))
        WINDOW versions AS (PARTITION BY shop_id, order_id ORDER BY seq))
    GROUP BY shop_id, order_id"""

ACCOUNT_SNAPSHOT = merged(
    """
    SELECT seq, id, team, name, currency, balance, account_status, fetched_at
    FROM fb_account_records QUALIFY fetched_at = max(fetched_at) OVER ()""",
    "id, team",
)

_IN_FIRST_RUN = "fetched_at < TIMESTAMP '2025-03-18 17:00:00'"


def _detail_refresh_ctes(kind: str, worklist_sql: str) -> dict[str, str]:
    """Build the CTEs that refresh one object kind, given its work list of teams and ids."""
    records_sql = golden.lookup_details_sql(kind)
    first_run_sql = f"FROM ({records_sql}) WHERE {_IN_FIRST_RUN}"
    return {
        f"stored_{kind}": merged(first_run_sql, "object_id"),
        f"asked_{kind}": f"""SELECT DISTINCT * FROM ({worklist_sql}) w(team, object_id)
            WHERE team IS NOT NULL AND object_id IS NOT NULL""",
        f"answers_{kind}": f"""FROM ({records_sql}) SEMI JOIN asked_{kind} USING (team, object_id)
            WHERE NOT {_IN_FIRST_RUN}""",
        f"new_{kind}": merged(
            f"{first_run_sql} UNION ALL BY NAME FROM answers_{kind}", "object_id"
        ),
        f"outcome_{kind}": f"""
            SELECT '{kind}' AS kind, a.team, object_id, CASE
                WHEN (a.team, object_id) NOT IN (SELECT (team, object_id) FROM answers_{kind})
                    THEN 'unanswered'
                WHEN object_id IN (SELECT object_id FROM stored_{kind}) THEN 'matched'
                ELSE 'inserted' END AS outcome, name, status, account_id
            FROM asked_{kind} a LEFT JOIN new_{kind} USING (object_id)""",
    }


REFRESHED_DETAILS = with_ctes(
    " UNION ALL ".join(
        f"FROM outcome_{kind}" for kind in ("campaign", "adset", "ad", "creative")
    ),
    insights=golden.SOCIAL_INSIGHTS,
    accounts=golden.SOCIAL_ACCOUNTS,
    spending=f"FROM insights WHERE date >= {TODAY}",
    **_detail_refresh_ctes("campaign", "SELECT team, campaign_id FROM spending"),
    **_detail_refresh_ctes("adset", "SELECT team, adset_id FROM spending"),
    **_detail_refresh_ctes(
        "ad",
        """SELECT team, ad_id FROM spending UNION SELECT a.team, ad_id
        FROM insights ANTI JOIN stored_ad ON ad_id = object_id
        JOIN accounts a ON id = account_id""",
    ),
    **_detail_refresh_ctes(
        "creative",
        """SELECT s.team, creative FROM spending s JOIN new_ad ON ad_id = object_id
        UNION SELECT a.team, creative
        FROM new_ad n ANTI JOIN stored_creative c ON n.creative = c.object_id
        JOIN accounts a ON id = account_id""",
    ),
)


def _failed_responses_sql(feed: str, where: str = "true") -> str:
    return f"{feed} WHERE {where} AND coalesce(json_exists({json_object('body')}, '$.error'), true)"


def _failed_lookups_sql(kind: str) -> str:
    return _failed_responses_sql("fb_lookup_responses", f"kind = '{kind}'")


_INVALID_SOCIAL_INSIGHTS = (
    f"fb_insight_records WHERE ad_id IS NULL OR {day('date_start')} IS NULL"
)
_INVALID_SEARCH_INSIGHTS = f"""gg_insight_records
    WHERE ad_group_ad.ad.id IS NULL OR {day("segments.date")} IS NULL"""
_INVALID_SEARCH_ACCOUNTS = "gg_account_records WHERE customer_client.id IS NULL"

# Per load: its expected result, its key and, optionally, the input rows that it quarantines.
_LOADS = {
    "pos_orders": (golden.ORDERS, _ORDER_KEY),
    "pos_sources": (golden.SOURCES, "shop_id, id"),
    "pos_tags": (
        golden.TAGS,
        "shop_id, tag_id, group_id",
        _failed_responses_sql("pos_tag_responses"),
    ),
    "fb_insights": (golden.SOCIAL_INSIGHTS, "ad_id, date", _INVALID_SOCIAL_INSIGHTS),
    "fb_accounts": (
        golden.SOCIAL_ACCOUNTS,
        "id",
        "fb_account_records WHERE id IS NULL",
    ),
    "fb_pages": (
        golden.PAGES,
        "team, page_id",
        _failed_responses_sql("fb_page_responses"),
    ),
    "gg_insights": (golden.SEARCH_INSIGHTS, "ad_id, date", _INVALID_SEARCH_INSIGHTS),
    "gg_accounts": (golden.SEARCH_ACCOUNTS, "id", _INVALID_SEARCH_ACCOUNTS),
    "fb_campaigns": (golden.CAMPAIGNS, "campaign_id", _failed_lookups_sql("campaign")),
    "fb_adsets": (golden.ADSETS, "adset_id", _failed_lookups_sql("adset")),
    "fb_ads": (golden.ADS, "ad_id", _failed_lookups_sql("ad")),
    "fb_creatives": (golden.CREATIVES, "creative_id", _failed_lookups_sql("creative")),
    "exchange_rates": (golden.RATES, "record_id"),
    "shops": (golden.SHOPS, "record_id"),
    "team_regions": (golden.TEAM_REGIONS, "region, team"),
    "departments": (golden.DEPARTMENTS, "record_id"),
    "team_targets": (golden.TEAM_TARGETS, "team, date"),
    "employee_targets": (golden.EMPLOYEE_TARGETS, "employee, date"),
    "self_targets": (golden.SELF_TARGETS, "record_id"),
    "marketers": (golden.MARKETERS, "record_id"),
    "source_owners": (golden.SOURCE_OWNERS, "record_id"),
    "utm_links": (golden.UTM_LINKS, "utm_source"),
    "users": (golden.USERS, "user_id"),
    "expense_approvals": (golden.EXPENSE_APPROVALS, "request_no, assignee"),
    "topup_approvals": (golden.TOPUP_APPROVALS, "request_no"),
    "manual_spend": (golden.MANUAL_SPEND, "record_id"),
}


def _two_run_counts_sql(
    name: str, result_sql: str, key: str, invalid_rows: str = "work_sheets WHERE false"
) -> str:
    feed = re.search(r"FROM (\w+_(?:records|responses|sheets))\b", result_sql)[1]
    quarantine_count_sql = (
        f"SELECT count(DISTINCT seq) FROM (FROM {invalid_rows}) WHERE"
    )
    is_stored = f"EXISTS (FROM run_1 WHERE {null_safe_join_condition('run_1', 'differing', key)})"
    return with_ctes(
        f"""
    SELECT 1 AS run_no, '{name}_load' AS job, count(*) AS row_count, count(*) AS inserted,
        0::BIGINT AS changed, ({quarantine_count_sql} {_IN_FIRST_RUN}) AS quarantined
    FROM run_1
    UNION ALL
    SELECT 2, '{name}_load', (SELECT count(*) FROM run_2), count(*) FILTER (NOT is_stored),
        count(*) FILTER (is_stored), ({quarantine_count_sql} NOT {_IN_FIRST_RUN})
    FROM (SELECT {is_stored} AS is_stored FROM (FROM run_2 EXCEPT FROM run_1) differing)""",
        first_batch=f"FROM {feed} WHERE {_IN_FIRST_RUN}",
        run_1=result_sql.replace(f"FROM {feed}", "FROM first_batch"),
        run_2=result_sql,
    )


LOAD_COUNTS = " UNION ALL ".join(
    f"FROM ({_two_run_counts_sql(n, *load)})" for n, load in _LOADS.items()
)
