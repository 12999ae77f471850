"""DuckDB reference queries that compute each report's expected output from the landed feeds."""

from tallyhouse.functions.duckdb_sql import (
    TODAY,
    to_local_date,
    ms_time,
    period_start,
    with_ctes,
)
from tallyhouse.plans.loads import expected_sql as golden
from tallyhouse.plans.loads.expected_sql import cell, sheet_rows_sql

ORDER_SALES = with_ctes(
    """
    SELECT DISTINCT o.shop_id, order_id, date, region, marketer_id,
        coalesce(order_currency, s.currency) AS currency, exchange_rate_to_vnd AS rate,
        (cod + transfer_money) * rate
            / if(coalesce(order_currency, s.currency) IN ('USD', 'KHR'), 100, 1)
            + fee_marketplace AS sales,
        if(status IN (0, 6, 7), 0, 1) AS closed
    FROM dated o
    LEFT JOIN shops s USING (shop_id)
    LEFT JOIN rates r ON r.currency = coalesce(order_currency, s.currency)
        AND from_at <= date AND date < until_at
    WHERE date IS NOT NULL AND NOT list_contains(tags_id, 64)""",
    dated=f"SELECT *, {to_local_date('inserted_at')} AS date FROM ({golden.ORDERS})",
    shops=golden.SHOPS,
    rates=golden.RATES,
)

ORDER_SOURCES = with_ctes(
    """
    SELECT shop_id, order_id, order_sources AS source_id, 'order_sources' AS route
    FROM placed WHERE account IS NULL
    UNION ALL
    SELECT shop_id, order_id, id, 'alias' FROM placed JOIN aliases USING (account)
    UNION ALL
    SELECT o.shop_id, order_id, coalesce(s.id, account), if(s.id IS NULL, 'account', 'custom_id')
    FROM placed o
    LEFT JOIN sources s ON s.shop_id = o.shop_id AND custom_id = account AND s.id IS NOT NULL
    WHERE account NOT IN (SELECT account FROM aliases)""",
    placed=golden.ORDERS,
    sources=golden.SOURCES,
    aliases="FROM (VALUES ('mkp_1001', '3000000003'), ('mkp_1002', '3000000008')) a(account, id)",
)

ORDER_TEAM_CANDIDATES = with_ctes(
    f"""
    SELECT order_id, date, region, source_id, coalesce(l.team, w.team, m.team) AS team,
        CASE WHEN l.team IS NOT NULL THEN 'utm' WHEN w.team IS NOT NULL THEN 'owner'
             WHEN m.team IS NOT NULL THEN 'marketer' END AS route,
        sales, closed, w.team AS owner_team, m.team AS marketer_team
    FROM (
        SELECT DISTINCT order_id, date, region, v.marketer_id, sales, closed, source_id,
            order_sources, order_sources_name, p_utm_source
        FROM valued v JOIN resolved USING (shop_id, order_id) JOIN stored USING (shop_id, order_id))
    LEFT JOIN links l ON utm_source = p_utm_source
    LEFT JOIN owners w ON w.order_source_id = source_id
        AND {to_local_date("from_at")} <= date AND date < {to_local_date("until_at")}
    LEFT JOIN marketers m USING (marketer_id)""",
    valued=ORDER_SALES,
    resolved=ORDER_SOURCES,
    stored=golden.ORDERS,
    links=golden.UTM_LINKS,
    owners=golden.SOURCE_OWNERS,
    marketers=golden.MARKETERS,
)
ORDER_TEAMS = (
    f"SELECT * EXCLUDE (owner_team, marketer_team) FROM ({ORDER_TEAM_CANDIDATES})"
)

SOCIAL_SPEND_IN_VND = with_ctes(
    """
    SELECT ad_id, a.team, date, spend * exchange_rate_to_vnd AS spend
    FROM insights
    LEFT JOIN accounts a ON a.id = account_id
    LEFT JOIN rates r ON r.currency = a.currency AND from_at <= date AND date < until_at""",
    insights=golden.SOCIAL_INSIGHTS,
    accounts=golden.SOCIAL_ACCOUNTS,
    rates=golden.RATES,
)

DAILY_SPEND = with_ctes(
    """
    SELECT 'facebook' AS network, team, date, sum(spend) AS spend FROM social GROUP BY ALL
    UNION ALL
    SELECT 'google', team, date, sum(spend)
    FROM searches LEFT JOIN clients ON id::VARCHAR = account_id GROUP BY ALL
    UNION ALL
    SELECT 'tiktok', team, date::DATE, sum(spend) FROM entered WHERE date IS NOT NULL GROUP BY ALL
    """,
    social=SOCIAL_SPEND_IN_VND,
    searches=golden.SEARCH_INSIGHTS,
    clients=golden.SEARCH_ACCOUNTS,
    entered=golden.MANUAL_SPEND,
)

_REPORT_METRICS = """total_sales, closed_rate, coalesce(f.spend, 0) + coalesce(g.spend, 0) AS ad_spend,
    if(coalesce(total_sales, 0) = 0, 1, ad_spend / total_sales) AS ad_cost_ratio"""
_SALES_METRICS = (
    "sum(sales * closed) AS total_sales, sum(closed) / count(*) AS closed_rate"
)
_REGIONAL_SPEND = f"FROM ({DAILY_SPEND}) LEFT JOIN ({golden.TEAM_REGIONS}) USING (team)"


def _network_spend_sql(network: str, grain: str) -> str:
    return f"""(SELECT {grain}, sum(spend) AS spend FROM regional
        WHERE network = '{network}' GROUP BY ALL)"""


def _spend_report_sql(grain: str, order_columns: str) -> str:
    return with_ctes(
        f"""
    SELECT {grain}, {_REPORT_METRICS}
    FROM {_network_spend_sql("facebook", grain)} f
    LEFT JOIN {_network_spend_sql("google", grain)} g USING ({grain})
    LEFT JOIN (SELECT {grain}, {_SALES_METRICS} FROM counted GROUP BY ALL) USING ({grain})
    WHERE date >= {TODAY} - 7""",
        regional=_REGIONAL_SPEND,
        counted=f"SELECT DISTINCT {order_columns} FROM ({ORDER_SALES})",
    )


OVERVIEW = _spend_report_sql("date", "order_id, sales, date, closed")
BY_MARKET = _spend_report_sql(
    "region, date", "order_id, sales, date, closed, marketer_id, region"
)
BY_TEAM = with_ctes(
    f"""
    SELECT region, date, team, {_REPORT_METRICS}
    FROM (SELECT * REPLACE (coalesce(total_sales, 0) AS total_sales) FROM selling)
    LEFT JOIN {_network_spend_sql("facebook", "region, date, team")} f USING (region, date, team)
    LEFT JOIN {_network_spend_sql("google", "region, date, team")} g USING (region, date, team)
    WHERE date >= {TODAY} - 7 AND closed_rate > 0""",
    regional=_REGIONAL_SPEND,
    selling=f"SELECT region, date, team, {_SALES_METRICS} FROM ({ORDER_TEAMS}) GROUP BY ALL",
)

REPORT_CHANGES = f"""
    SELECT sheet, action, record_id, region, team, epoch_ms(date) AS date_ms,
        total_sales, closed_rate, ad_spend, ad_cost_ratio
    FROM (
        SELECT DISTINCT sheet, 'delete' AS action, record_id FROM setup_sheets
        WHERE sheet IN ('report_overview', 'report_market', 'report_team')
        UNION ALL BY NAME SELECT 'report_overview' AS sheet, 'create' AS action, * FROM ({OVERVIEW})
        UNION ALL BY NAME SELECT 'report_market' AS sheet, 'create' AS action, * FROM ({BY_MARKET})
        UNION ALL BY NAME SELECT 'report_team' AS sheet, 'create' AS action, * FROM ({BY_TEAM}))"""

FUNDING_PERIODS = with_ctes(
    f"""
    SELECT team, account_name, 'Facebook' AS channel, epoch_ms(start) AS period_start_ms,
        epoch_ms(start - 3) AS spend_start_ms, epoch_ms(start - 1) AS spend_end_ms,
        sum(spend) AS spend, if(isodow(start) = 5, 3, 2) AS period_days
    FROM (SELECT DISTINCT team, account_name, {period_start("date")} AS start FROM taken)
    JOIN taken USING (team, account_name)
    WHERE date BETWEEN start - 3 AND start - 1
    GROUP BY team, account_name, start""",
    taken=f"""
    SELECT a.team, a.name AS account_name, date, spend
    FROM ({golden.SOCIAL_INSIGHTS}) JOIN ({golden.SOCIAL_ACCOUNTS}) a ON a.id = account_id
    WHERE date >= {TODAY} - 14""",
)


def _current_rows_sql(feed: str, sheet: str) -> str:
    return f"""(FROM {sheet_rows_sql(feed, sheet)} WHERE cells IS NOT NULL
        QUALIFY seq = max(seq) OVER (PARTITION BY record_id))"""


_ACCESS_LOST = "'Mất quyền truy cập'"
ACCOUNT_CHANGES = with_ctes(
    f"""
    SELECT changes.*, leader_id FROM (
        SELECT if(record_id IS NULL, 'create', 'update') AS action, record_id,
            coalesce(s.id, a.id) AS account_id, coalesce(s.team, a.team) AS team,
            if(action = 'create', name, NULL) AS account_name,
            if(action = 'create', label, shown) AS status,
            CASE WHEN action = 'create' OR label IS NULL AND shown = {_ACCESS_LOST} THEN NULL
                 ELSE coalesce(label, {_ACCESS_LOST}) END AS new_status,
            CASE WHEN action = 'create' THEN NULL WHEN new_status IS NULL THEN false
                 ELSE shown IS DISTINCT FROM new_status END AS status_changed,
            user_tasks, balance
        FROM sheet_rows s FULL JOIN accounts a
            ON s.id IS NOT DISTINCT FROM a.id AND s.team IS NOT DISTINCT FROM a.team) changes
    LEFT JOIN leaders USING (team)""",
    accounts=f"SELECT *, coalesce(status_name, {_ACCESS_LOST}) AS label FROM ({golden.SOCIAL_ACCOUNTS})",
    sheet_rows=f"""
    SELECT record_id, {cell("ID TKQC")} AS id, {cell("Team")} AS team,
        {cell("Trạng thái TKQC")} AS shown
    FROM {_current_rows_sql("work_sheets", "account_status")}""",
    leaders=f"""
    SELECT {cell("Team")} AS team, {cell("Leader", "[0].id")} AS leader_id
    FROM {_current_rows_sql("setup_sheets", "team_leaders")}
    QUALIFY seq = min(seq) OVER (PARTITION BY team)""",
)

SOURCE_CATALOG = with_ctes(
    """
    SELECT s.shop_id,
        concat_ws(' - ', p.name, if(s.id = '210000000000000', 'Main page', s.name)) AS display_name,
        s.id AS source_id, s.parent_id, s.link_source_id, p.name AS source_type,
        if(s.updated_flag = 0, 'Bình thường', 'Đã gỡ khởi POS') AS status
    FROM sources s LEFT JOIN sources p ON p.shop_id = s.shop_id AND p.id = s.parent_id
    UNION ALL
    SELECT DISTINCT '7100001', NULL, actor_id, '-1', NULL, 'Facebook',
        'Page đã tiêu tiền nhưng chưa link vào POS'
    FROM creatives WHERE actor_id NOT IN (SELECT id FROM sources)""",
    sources=golden.SOURCES,
    creatives=golden.CREATIVES,
)

_ADVERTISED_PAGES = f"""
    SELECT a.team, a.name AS ad_account, campaign_name, adset_name, i.ad_name, ad_id,
        actor_id AS page_id
    FROM ({golden.SOCIAL_INSIGHTS}) i
    LEFT JOIN ({golden.SOCIAL_ACCOUNTS}) a ON a.id = i.account_id
    LEFT JOIN ({golden.ADS}) USING (ad_id)
    LEFT JOIN ({golden.CREATIVES}) USING (creative_id)"""

_UNDECLARED = with_ctes(
    f"""
    SELECT DISTINCT * FROM (
        SELECT *, CASE
            WHEN NOT EXISTS (FROM sources WHERE id = page_id AND updated_flag = 0)
                THEN 'Page chưa tích hợp vào POS'
            WHEN NOT EXISTS (FROM owners WHERE order_source_id = page_id
                    AND {TODAY} BETWEEN from_at + INTERVAL 7 HOUR AND until_at + INTERVAL 7 HOUR)
                THEN 'Page chưa khai báo nhân sự phụ trách' END AS reason
        FROM advertised WHERE page_id != '220000000000000')
    WHERE reason IS NOT NULL""",
    advertised=_ADVERTISED_PAGES,
    sources=golden.SOURCES,
    owners=golden.SOURCE_OWNERS,
)


def _handled_today_sql(sheet: str, column: str) -> str:
    return f"""SELECT {cell(column)} AS {column} FROM {_current_rows_sql("work_sheets", sheet)}
        WHERE {cell("Trạng thái")} = 'Đã xử lý'
            AND {to_local_date(ms_time(cell("Ngày tạo")))} >= {TODAY}"""


UNDECLARED_ADS = f"""
    SELECT * FROM ({_UNDECLARED}) ANTI JOIN ({_handled_today_sql("ad_findings", "ad_id")}) USING (ad_id)"""

QUEUED_PAGES = f"""
    SELECT DISTINCT team, page_id, reason, 'Chờ xử lý' AS status FROM ({_UNDECLARED})
    ANTI JOIN (
        {_handled_today_sql("page_queue", "page_id")}
        UNION SELECT id FROM ({golden.SOURCES})
        UNION SELECT order_source_id FROM ({golden.SOURCE_OWNERS})) USING (page_id)"""

UNLINKED_PAGES = f"""
    SELECT DISTINCT team, page_id FROM ({_ADVERTISED_PAGES}) ANTI JOIN ({golden.PAGES}) USING (page_id)"""

RESIGNED_OWNERS = f"""
    SELECT order_source_id AS source_id, order_source_name AS source_name, team,
        mkt_employee_id AS owner_id
    FROM ({golden.SOURCE_OWNERS}) JOIN ({golden.USERS}) ON user_id = mkt_employee_id
    WHERE status = 'Resigned' AND from_at < until_at AND {to_local_date("until_at")} >= {TODAY}"""
