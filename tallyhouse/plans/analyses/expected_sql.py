"""Expected results of each exact analysis, as DuckDB SQL over the landed feeds."""

from tallyhouse.functions.duckdb_sql import (
    day,
    json_object,
    to_local_date,
    normalize_name,
    number,
    period_start,
    null_safe_join_condition,
    time,
    with_ctes,
    whole,
)
from tallyhouse.plans.loads import expected_sql as golden
from tallyhouse.plans.reports import expected_sql as reports


def _response_outcomes_sql(feed: str, records_expr: str) -> str:
    return f"""
    SELECT '{feed}' AS source_table, seq,
        CASE WHEN j IS NULL THEN 'unreadable' WHEN json_exists(j, '$.error') THEN 'error'
             WHEN found = 0 THEN 'empty' ELSE 'ok' END AS verdict,
        if(verdict = 'ok', found, 0)::INT AS record_count
    FROM (
        SELECT *, len([r FOR r IN {records_expr} IF json_extract_string(r, '$.id') IS NOT NULL]) found
        FROM (SELECT seq, {json_object("body")} AS j FROM {feed}))"""


_DATA_ARRAY = "json_extract(j, '$.data[*]')"
RESPONSE_OUTCOMES = " UNION ALL ".join(
    [
        _response_outcomes_sql("pos_tag_responses", _DATA_ARRAY),
        _response_outcomes_sql("fb_lookup_responses", "json_extract(j, '$.*')"),
        _response_outcomes_sql(
            "fb_page_responses", f"if((j->>'data') IS NULL, [j], {_DATA_ARRAY})"
        ),
    ]
)

_NUMBER_FIELDS = (
    "cod transfer_money fee_marketplace total_price total_discount partner_fee"
)
_PARSED_FIELDS = {
    **{name: number(name) for name in [*_NUMBER_FIELDS.split(), "money_to_collect"]},
    **{name: time(name) for name in ["inserted_at", "updated_at"]},
}
UNPARSEABLE_ORDER_VALUES = with_ctes(
    " UNION ALL ".join(f"""
    SELECT shop_id, '{name}' AS field_name, count(*) AS record_count,
        count(*) - count({name}) AS null_count, count({name}) - count({parse_expr}) unreadable_count,
        arg_min({name}, seq) FILTER ({parse_expr} IS NULL) AS first_unreadable
    FROM records GROUP BY shop_id""" for name, parse_expr in _PARSED_FIELDS.items()),
    records="SELECT DISTINCT ON (seq) * FROM pos_order_records",
)

PERIOD_CONFLICTS = with_ctes(
    """
    SELECT dimension, record_id, subject, 'invalid' AS issue,
        from_at AS issue_from, until_at AS issue_until
    FROM (FROM periods EXCEPT FROM valid)
    UNION ALL
    SELECT dimension, record_id, subject, 'overlap', from_at, least(covered, until_at)
    FROM ordered WHERE from_at < covered
    UNION ALL
    SELECT dimension, record_id, subject, 'gap', covered, from_at
    FROM ordered WHERE from_at > covered""",
    periods=f"""
    SELECT 'rate' AS dimension, record_id, currency AS subject, from_at, until_at
    FROM ({golden.RATES})
    UNION ALL
    SELECT 'owner', record_id, order_source_id, from_at, until_at FROM ({golden.SOURCE_OWNERS})""",
    valid="FROM periods WHERE subject IS NOT NULL AND from_at < until_at",
    ordered="""
    SELECT a.*, max(b.until_at) AS covered FROM valid a JOIN valid b USING (dimension, subject)
    WHERE (b.from_at, b.until_at, b.record_id) < (a.from_at, a.until_at, a.record_id)
    GROUP BY ALL""",
)

RESTATEMENT_DRIFT = with_ctes(
    """
    SELECT reports[-1].account_id AS account_id, count(*) AS ad_days,
        count(*) FILTER (reports[1].spend != reports[-1].spend) AS restated_ad_days,
        sum(reports[1].spend) AS first_spend, sum(reports[-1].spend) AS last_spend,
        max(reports[-1].lag) FILTER (reports[1].spend != reports[-1].spend)::INT AS max_lag_days
    FROM (
        SELECT list(r ORDER BY seq) AS reports FROM fetched r
        WHERE spend > 0 AND lag > 0 GROUP BY ad_id, date)
    GROUP BY ALL""",
    fetched=f"""
    SELECT seq, ad_id, account_id, {day("date_start")} AS date, {number("spend")} AS spend,
        {to_local_date("fetched_at")} - date AS lag
    FROM fb_insight_records""",
)

TOPUP_MATCHES = f"""
    SELECT request_no, account_name, if(count(name) = 1, max(id), NULL) AS account_id,
        count(name)::INT AS match_count, coalesce(bool_or(name = account_name), false) AS is_exact
    FROM ({golden.TOPUP_APPROVALS})
    LEFT JOIN ({golden.SOCIAL_ACCOUNTS}) ON {normalize_name("name")} = {normalize_name("account_name")}
    GROUP BY request_no, account_name"""

FUNDING_BALANCE = with_ctes(
    """
    SELECT *, sum(topup) OVER so_far AS topup_to_date, sum(spend) OVER so_far AS spend_to_date
    FROM (
        SELECT account_id, period_start, coalesce(topup, 0) AS topup, coalesce(spend, 0) AS spend
        FROM paid FULL JOIN spent USING (account_id, period_start))
    WINDOW so_far AS (PARTITION BY account_id ORDER BY period_start)""",
    paid=f"""
    SELECT account_id, {period_start(to_local_date("date"))} AS period_start, sum(amount) AS topup
    FROM ({golden.TOPUP_APPROVALS}) t JOIN ({TOPUP_MATCHES}) USING (request_no)
    JOIN ({golden.SOCIAL_ACCOUNTS}) a ON a.id = account_id AND a.currency = t.currency
    WHERE status = 'Approved' AND date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL""",
    spent=f"""
    SELECT account_id, {period_start("date")} AS period_start, sum(spend) AS spend
    FROM ({golden.SOCIAL_INSIGHTS}) GROUP BY ALL""",
)

TEAM_ATTAINMENT = with_ctes(
    """
    SELECT *, sales / nullif(kpi_sales, 0) AS sales_attainment,
        ad_spend / nullif(kpi_expense, 0) AS budget_use,
        sum(sales) OVER (PARTITION BY team, last_day(date) ORDER BY date) AS month_to_date_sales
    FROM (
        SELECT *,
            (SELECT coalesce(sum(sales * closed), 0) FROM attributed a
             WHERE a.team = t.team AND a.date = t.date) AS sales,
            (SELECT coalesce(sum(spend), 0) FROM spent s
             WHERE s.team = t.team AND s.date = t.date) AS ad_spend
        FROM targets t)""",
    targets=f"""
    SELECT team, {to_local_date("t.date")} AS date, sum(kpi_sales)::BIGINT AS kpi_sales,
        sum(kpi_expense)::BIGINT AS kpi_expense
    FROM ({golden.TEAM_TARGETS}) t WHERE team IS NOT NULL AND t.date IS NOT NULL GROUP BY 1, 2""",
    attributed=reports.ORDER_TEAMS,
    spent=reports.DAILY_SPEND,
)

EMPLOYEE_ATTAINMENT = with_ctes(
    """
    SELECT t.*, count(DISTINCT (shop_id, order_id)) FILTER (closed = 1) AS closed_orders,
        coalesce(sum(s.sales), 0) AS sales,
        coalesce(sum(s.sales), 0) / nullif(kpi_sales, 0) AS attainment
    FROM targets t LEFT JOIN sold s ON email = employee AND s.date = t.date AND closed = 1
    WHERE employee IS NOT NULL AND t.date IS NOT NULL
    GROUP BY employee, t.date, kpi_sales, self_kpi_sales""",
    targets=f"""
    SELECT employee, {to_local_date("t.date")} AS date, sum(kpi_sales)::BIGINT AS kpi_sales,
        sum(self_kpi_sales) AS self_kpi_sales
    FROM (
        FROM ({golden.EMPLOYEE_TARGETS}) UNION ALL BY NAME
        SELECT email AS employee, date, kpi_sales AS self_kpi_sales FROM ({golden.SELF_TARGETS})) t
    GROUP BY 1, 2""",
    sold=f"""
    FROM ({reports.ORDER_SALES})
    JOIN (SELECT DISTINCT marketer_id, email FROM ({golden.MARKETERS})) USING (marketer_id)""",
)

LINK_PERFORMANCE = with_ctes(
    """
    SELECT *, if(sales = 0, 1, (fb_spend + gg_spend) / sales) AS ad_cost_ratio FROM (
        SELECT utm_source, team, coalesce(COLUMNS(* EXCLUDE (utm_source, team)), 0)
        FROM tracked LEFT JOIN on_social USING (utm_source) LEFT JOIN on_search USING (utm_source)
        LEFT JOIN sold USING (utm_source))""",
    tracked=f"SELECT utm_source, team FROM ({golden.UTM_LINKS})",
    on_social=f"""
    SELECT utm_source, sum(spend) AS fb_spend FROM ({reports.SOCIAL_SPEND_IN_VND})
    JOIN ({golden.ADS}) USING (ad_id) JOIN ({golden.LINKED_CREATIVES}) USING (creative_id)
    GROUP BY ALL""",
    on_search=f"""
    SELECT utm_source, sum(spend) AS gg_spend FROM ({golden.SEARCH_INSIGHTS}) GROUP BY ALL""",
    sold=f"""
    SELECT p_utm_source AS utm_source, count(DISTINCT (shop_id, order_id)) AS order_count,
        count(DISTINCT (shop_id, order_id)) FILTER (closed = 1) AS closed_orders,
        sum(sales * closed) AS sales
    FROM ({reports.ORDER_SALES}) JOIN ({golden.ORDERS}) USING (shop_id, order_id) GROUP BY ALL""",
)

CAMPAIGN_TOTALS = f"""
    SELECT CASE grouping(campaign_id, adset_id)
            WHEN 0 THEN 'adset' WHEN 1 THEN 'campaign' ELSE 'account' END AS level,
        account_id, campaign_id, adset_id, count(DISTINCT ad_id) AS ad_count,
        sum(i.spend) AS spend, sum(i.impressions) AS impressions, sum(i.clicks) AS clicks,
        sum(i.messaging_first_reply) AS messaging_first_reply,
        sum(i.clicks) / nullif(sum(i.impressions), 0) AS ctr,
        sum(i.spend) / nullif(sum(i.messaging_first_reply), 0) AS cost_per_reply,
        sum(video_p100_watched) / nullif(sum(video_play), 0) AS video_completion
    FROM ({golden.SOCIAL_INSIGHTS}) i GROUP BY account_id, ROLLUP (campaign_id, adset_id)"""

BUDGET_PACING = f"""
    SELECT adset_id, date, spend,
        sum(spend) OVER (PARTITION BY adset_id ORDER BY date) AS spend_to_date,
        daily_budget, lifetime_budget,
        if(daily_budget > 0, spend / daily_budget, NULL) AS daily_use,
        if(lifetime_budget > 0, spend_to_date / lifetime_budget, NULL) AS lifetime_use
    FROM (
        SELECT adset_id, date, sum(spend) AS spend FROM ({golden.SOCIAL_INSIGHTS})
        WHERE adset_id IS NOT NULL GROUP BY ALL)
    LEFT JOIN ({golden.ADSETS}) USING (adset_id)"""

CARRIER_FUNNEL = f"""
    SELECT partner_name, date_trunc('week', {to_local_date("sent_time")})::DATE AS week_start,
        count(*) AS sent, count(receive_time) AS received, count(returned_time) AS returned,
        count(partial_return_time) AS partly_returned, count(collect_money_time) AS collected,
        avg((returned_time IS NOT NULL OR partial_return_time IS NOT NULL)::INT) AS return_rate,
        avg(epoch(receive_time - sent_time) / 3600) FILTER (receive_time >= sent_time)
            AS mean_delivery_hours
    FROM ({golden.ORDERS}) WHERE sent_time IS NOT NULL AND NOT list_contains(tags_id, 64)
    GROUP BY ALL"""

RETURN_REASONS = f"""
    SELECT shop_id,
        row_number() OVER (PARTITION BY shop_id ORDER BY count(*) DESC,
            returned_reason NULLS FIRST, returned_reason_detail NULLS FIRST)::INT AS reason_rank,
        returned_reason, returned_reason_detail, count(*) AS order_count,
        count(*) / sum(count(*)) OVER (PARTITION BY shop_id) AS share
    FROM ({golden.ORDERS}) WHERE status IN (4, 5, 15) AND NOT list_contains(tags_id, 64)
    GROUP BY shop_id, returned_reason, returned_reason_detail QUALIFY reason_rank <= 3"""

STATUS_TRANSITIONS = with_ctes(
    """
    SELECT shop_id, old_status, new_status, count(*) AS transition_count,
        count(DISTINCT id) AS order_count, avg(wait) AS mean_wait_hours, max(wait) AS max_wait_hours
    FROM (
        SELECT *, epoch(moment - lag(moment) OVER history) / 3600 AS wait
        FROM entries WHERE new_status IS NOT NULL AND moment IS NOT NULL
        WINDOW history AS (PARTITION BY shop_id, id ORDER BY moment, position))
    GROUP BY ALL""",
    entries=f"""
    SELECT shop_id, id, position, h.status.old AS old_status, h.status.new AS new_status,
        {time("h.updated_at")} AS moment
    FROM (SELECT shop_id, id, arg_max(histories, seq) AS kept FROM pos_order_records GROUP BY ALL),
        unnest(kept) WITH ORDINALITY listed(h, position)""",
)

TAG_GROUPS = f"""
    SELECT shop_id, group_id, count(DISTINCT row(order_id)) AS order_count,
        count(DISTINCT tag_id) AS tag_count,
        1 - count(DISTINCT row(order_id)) FILTER (status IN (0, 6, 7)) / order_count AS closed_rate
    FROM (SELECT shop_id, order_id, status, unnest(tags_id) AS tag_id FROM ({golden.ORDERS}))
    LEFT JOIN ({golden.TAGS}) USING (shop_id, tag_id)
    GROUP BY shop_id, group_id"""

ROOT_CHANNELS = with_ctes(
    """
    WITH RECURSIVE descent AS (
        SELECT shop_id, id, id AS root_id, name AS root_name, 0 AS depth
        FROM sources s ANTI JOIN sources p ON p.shop_id = s.shop_id AND p.id = s.parent_id
        UNION ALL
        SELECT s.shop_id, s.id, root_id, root_name, depth + 1
        FROM descent d JOIN sources s ON s.shop_id = d.shop_id AND s.parent_id = d.id)
    SELECT s.shop_id, s.id AS source_id, root_id, root_name, depth, depth IS NULL AS in_loop
    FROM sources s LEFT JOIN descent d
        ON d.shop_id IS NOT DISTINCT FROM s.shop_id AND d.id IS NOT DISTINCT FROM s.id""",
    sources=golden.SOURCES,
)

_CUSTOMER = json_object("arg_max(nullif(customer, 'None'), seq)")
BUYER_GROUPS = with_ctes(
    """
    WITH RECURSIVE reach AS (
        SELECT mark, min(first_seq) AS origin FROM marks GROUP BY mark
        UNION SELECT b, origin FROM reach JOIN ties ON a = mark)
    SELECT shop_id, order_id, buyer_seq, count(*) OVER (PARTITION BY buyer_seq) AS buyer_orders,
        first_seq != buyer_seq AS is_repeat
    FROM (
        SELECT shop_id, order_id, first_seq, coalesce(min(origin), first_seq) AS buyer_seq
        FROM named LEFT JOIN marks USING (first_seq) LEFT JOIN reach USING (mark)
        GROUP BY shop_id, order_id, first_seq)""",
    named=f"""
    SELECT shop_id, id AS order_id, min(seq) AS first_seq,
        regexp_replace(arg_max(nullif(bill_phone_number, 'None'), seq), '[^0-9]', '', 'g') AS phone,
        json_extract_string({_CUSTOMER}, '$.id') AS customer_id
    FROM pos_order_records GROUP BY ALL""",
    marks="""
    SELECT first_seq, 'p' || phone AS mark FROM named WHERE trim(phone, '0') != ''
    UNION ALL SELECT first_seq, 'c' || customer_id FROM named WHERE customer_id != ''""",
    ties="SELECT DISTINCT x.mark AS a, y.mark AS b FROM marks x JOIN marks y USING (first_seq)",
)

UNCONVERTED_AMOUNTS = with_ctes(
    f"""
    SELECT kind, date, currency,
        if(currency IS NULL, 'no currency', if(has_rate, 'missing amount', 'no rate')) AS reason,
        count(*) AS row_count, sum(amount) AS amount
    FROM (
        SELECT 'sales' AS kind, date, currency, rate IS NOT NULL AS has_rate,
            list_sum([cod, transfer_money]) AS amount
        FROM ({reports.ORDER_SALES}) v
        JOIN ({golden.ORDERS}) o ON {null_safe_join_condition("v", "o", "shop_id, order_id")}
        WHERE closed = 1 WINDOW own AS (PARTITION BY v.shop_id, v.order_id)
        QUALIFY count(sales) OVER own = 0
            AND row_number() OVER (own ORDER BY has_rate DESC, currency DESC NULLS LAST) = 1
        UNION ALL
        SELECT 'spend', date, currency, has_rate, amount FROM priced
        WHERE amount IS NULL OR NOT has_rate)
    GROUP BY ALL""",
    ad_days=f"""
    SELECT account_id, date, spend AS amount FROM ({golden.SOCIAL_INSIGHTS})
    UNION ALL
    SELECT arg_max(account_id, seq), {day("date_start")} AS date, NULL FROM fb_insight_records
    WHERE date IS NOT NULL GROUP BY ad_id, date HAVING count({number("spend")}) = 0""",
    priced=f"""
    SELECT date, a.currency, amount, EXISTS (
        FROM ({golden.RATES}) r WHERE r.currency = a.currency
            AND from_at <= date AND date < until_at AND exchange_rate_to_vnd IS NOT NULL) has_rate
    FROM ad_days LEFT JOIN ({golden.SOCIAL_ACCOUNTS}) a ON a.id = account_id""",
)

VERSION_LATENESS = f"""
    SELECT shop_id, count(*) AS versions, count(*) FILTER (minutes <= 25) AS in_time_for_poll,
        count(*) FILTER (minutes <= 4325) - in_time_for_poll AS in_time_for_backfill,
        count(*) FILTER (minutes > 4325) AS too_late, count(*) - count(minutes) AS undated,
        max(minutes) / 60 AS max_delay_hours
    FROM (
        SELECT shop_id, epoch(min(fetched_at) - {time("updated_at")}) / 60 AS minutes
        FROM pos_order_records GROUP BY shop_id, id, updated_at)
    GROUP BY shop_id"""

ATTRIBUTION_CONFLICTS = f"""
    SELECT team, route, rival_team, rival_route, count(*) AS order_count, sum(sales) AS sales
    FROM (
        SELECT order_id, date, region, team, route, rival_team, rival_route, max(sales) AS sales
        FROM (
            SELECT *, unnest([owner_team, marketer_team]) AS rival_team,
                unnest(['owner', 'marketer']) AS rival_route
            FROM ({reports.ORDER_TEAM_CANDIDATES}))
        WHERE closed = 1 AND rival_team != team GROUP BY ALL)
    GROUP BY ALL"""

MONTHLY_EXPENSES = f"""
    SELECT team, date_trunc('month', {to_local_date("date")})::DATE AS month, currency,
        count(*) AS request_count, count(*) - count(amount) AS without_amount, sum(amount) AS amount
    FROM (
        SELECT * FROM ({golden.EXPENSE_APPROVALS}) WHERE status = 'Approved'
        QUALIFY 1 = row_number() OVER (
            PARTITION BY request_no, if(request_no IS NULL, record_id, NULL)
            ORDER BY date DESC NULLS LAST, record_id DESC NULLS LAST, assignee NULLS LAST))
    GROUP BY ALL"""

WEEKLY_DEMAND = f"""
    SELECT *,
        rank() OVER (PARTITION BY shop_id, week_start ORDER BY units_sold DESC)::INT AS units_rank
    FROM (
        SELECT shop_id, date_trunc('week', {to_local_date("inserted_at")})::DATE AS week_start,
            line->>'sku' AS sku, min(line->>'name') AS product_name,
            count(DISTINCT row(order_id)) AS order_count,
            count(DISTINCT row(order_id)) FILTER (closed) AS closed_orders,
            count(DISTINCT row(order_id)) FILTER (returned) AS returned_orders,
            coalesce(sum({whole("(line->>'quantity')")}) FILTER (closed), 0)::BIGINT AS units_sold
        FROM (
            SELECT *, coalesce(status NOT IN (0, 6, 7), true) AS closed,
                returned_time IS NOT NULL OR partial_return_time IS NOT NULL AS returned,
                unnest(json_extract(TRY_CAST(product AS JSON), '$[*]')) AS line
            FROM ({golden.ORDERS}) WHERE inserted_at IS NOT NULL AND NOT list_contains(tags_id, 64))
        WHERE json_type(line) = 'OBJECT' GROUP BY ALL)"""

COHORT_RETENTION = with_ctes(
    """
    SELECT cohort_week, week_no, first_value(active_buyers) OVER so_far AS cohort_buyers,
        active_buyers, order_count, sales, active_buyers / cohort_buyers AS retention,
        sum(sales) OVER so_far / cohort_buyers AS sales_per_buyer_to_date
    FROM (
        SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_no,
            count(DISTINCT buyer_seq) AS active_buyers, count(*) AS order_count, sum(paid) AS sales
        FROM (SELECT *, min(week) OVER (PARTITION BY buyer_seq) AS cohort_week FROM purchases)
        GROUP BY ALL)
    WINDOW so_far AS (PARTITION BY cohort_week ORDER BY week_no)""",
    purchases=f"""
    SELECT v.shop_id, v.order_id, buyer_seq, date_trunc('week', date)::DATE AS week,
        coalesce(max(sales), 0) AS paid
    FROM ({reports.ORDER_SALES}) v
    JOIN ({BUYER_GROUPS}) b ON {null_safe_join_condition("v", "b", "shop_id, order_id")}
    WHERE closed = 1 GROUP BY ALL""",
)


def _unmatched_values_sql(job: str, column: str, reference_sql: str) -> str:
    return f"""
    SELECT '{job}' AS job, '{column}' AS column_name, value, row_count, min(known) AS loose_match
    FROM (SELECT {column} AS value, count(*) AS row_count FROM {job} GROUP BY ALL)
    LEFT JOIN (SELECT {reference_sql}) p(known) ON {normalize_name("known")} = {normalize_name("value")}
    WHERE value IS NOT NULL GROUP BY value, row_count HAVING count(*) FILTER (known = value) = 0"""


_TEAM_JOBS = ("fb_accounts", "gg_accounts", "marketers", "source_owners", "utm_links")
UNMATCHED_VALUES = with_ctes(
    " UNION ALL ".join(
        [
            _unmatched_values_sql(
                "pos_orders_load", "shop_id", "shop_id FROM shops_load"
            ),
            _unmatched_values_sql(
                "pos_orders_load", "order_currency", "currency FROM rates"
            ),
            _unmatched_values_sql(
                "pos_orders_load", "marketer_id", "marketer_id FROM marketers_load"
            ),
            _unmatched_values_sql(
                "pos_orders_load", "p_utm_source", "utm_source FROM utm_links_load"
            ),
            _unmatched_values_sql(
                "fb_insights_load", "account_id", "id FROM fb_accounts_load"
            ),
            _unmatched_values_sql(
                "gg_insights_load", "account_id", "id::VARCHAR FROM gg_accounts_load"
            ),
            _unmatched_values_sql(
                "fb_accounts_load", "currency", "currency FROM rates"
            ),
            _unmatched_values_sql("shops_load", "currency", "currency FROM rates"),
            *(
                _unmatched_values_sql(f"{job}_load", "team", "team FROM regions")
                for job in _TEAM_JOBS
            ),
        ]
    ),
    pos_orders_load=golden.ORDERS,
    fb_insights_load=golden.SOCIAL_INSIGHTS,
    gg_insights_load=golden.SEARCH_INSIGHTS,
    fb_accounts_load=golden.SOCIAL_ACCOUNTS,
    gg_accounts_load=golden.SEARCH_ACCOUNTS,
    shops_load=golden.SHOPS,
    marketers_load=golden.MARKETERS,
    source_owners_load=golden.SOURCE_OWNERS,
    utm_links_load=golden.UTM_LINKS,
    rates=golden.RATES,
    regions=golden.TEAM_REGIONS,
)

OWNER_LEDGER = with_ctes(
    f"""
    SELECT source_id, date, mkt_employee, product, closed_orders, sales, ad_spend
    FROM (
        SELECT source_id, date, count(is_order) AS closed_orders, coalesce(sum(sales), 0) AS sales,
            coalesce(sum(spend), 0) AS ad_spend
        FROM (FROM sold UNION ALL BY NAME FROM on_social UNION ALL BY NAME FROM on_search)
        GROUP BY ALL)
    LEFT JOIN ({golden.SOURCE_OWNERS}) ON order_source_id = source_id
        AND {to_local_date("from_at")} <= date AND date < {to_local_date("until_at")}
    QUALIFY row_number() OVER (
        PARTITION BY source_id, date ORDER BY from_at DESC, record_id DESC NULLS LAST) = 1""",
    tracked=f"""
    SELECT utm_source, coalesce(order_source_id, '-404') AS linked FROM ({golden.UTM_LINKS})""",
    sold=f"""
    SELECT coalesce(linked, min(source_id), '-403') AS source_id, date, max(sales) AS sales,
        true AS is_order
    FROM ({reports.ORDER_SALES}) LEFT JOIN ({golden.ORDERS}) USING (shop_id, order_id)
    LEFT JOIN ({reports.ORDER_SOURCES}) USING (shop_id, order_id)
    LEFT JOIN tracked ON utm_source = p_utm_source
    WHERE closed = 1 GROUP BY shop_id, order_id, date, linked""",
    on_social=f"""
    SELECT date, spend, coalesce(linked, CASE
        WHEN actor_id IN (SELECT id FROM ({golden.SOURCES})) THEN actor_id
        WHEN actor_id IS NOT NULL THEN '-405' END) AS source_id
    FROM ({reports.SOCIAL_SPEND_IN_VND}) LEFT JOIN ({golden.ADS}) USING (ad_id)
    LEFT JOIN ({golden.LINKED_CREATIVES}) USING (creative_id)
    LEFT JOIN tracked USING (utm_source)""",
    on_search=f"""
    SELECT date, spend, linked AS source_id
    FROM ({golden.SEARCH_INSIGHTS}) LEFT JOIN tracked USING (utm_source)""",
)
