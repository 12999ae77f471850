"""DuckDB SQL that computes the expected output of each load from the landed feeds."""

from collections.abc import Callable

from tallyhouse.functions.duckdb_sql import (
    day,
    convert_columns,
    json_object,
    to_local_date,
    normalize_name,
    merged,
    ms_time,
    number,
    time,
    with_ctes,
    extract_utm_param,
    whole,
)


def _milestone_time_sql(condition: str) -> str:
    return time(f"[h.updated_at FOR h IN histories IF {condition}][1]")


def order_versions_sql(where: str = "true", extra: str = "") -> str:
    return f"""
    SELECT seq, shop_id, id AS order_id, status, status_name AS delivery_status, items AS product,
        order_currency, account, order_sources, order_sources_name, p_utm_source, pke_mkter, note,
        bill_full_name, bill_phone_number, warehouse_id, assigning_seller_id, assigning_care_id,
        partner_account, to_json(partner)::VARCHAR AS partner, to_json(tags)::VARCHAR AS tags,
        status_history,
        {convert_columns(time, "inserted_at updated_at time_assign_seller time_assign_care")},
        {convert_columns(number, "cod transfer_money fee_marketplace total_price")},
        {convert_columns(number, "total_price_after_sub_discount total_discount")},
        {convert_columns(number, "partner_fee money_to_collect")},
        r.partner.extend_code, r.partner.partner_name,
        {time("r.partner.first_delivery_at")} AS first_delivery_at,
        warehouse_info.name AS warehouse_name, r.shipping_address.province_id,
        r.shipping_address.full_address AS shipping_address,
        {_milestone_time_sql("h.status.new = 2")} AS sent_time,
        {_milestone_time_sql("h.status.old = 2 AND h.status.new = 3")} AS receive_time,
        {_milestone_time_sql("h.status.old = 4 AND h.status.new = 5")} AS returned_time,
        {_milestone_time_sql("h.status.old = 4 AND h.status.new = 15")} AS partial_return_time,
        {_milestone_time_sql("h.status.old = 3 AND h.status.new = 16")} AS collect_money_time,
        coalesce([t.id FOR t IN r.tags IF t.id IS NOT NULL], []) AS tags_id,
        string_split(returned_reason_name, '/')[1] AS returned_reason,
        string_split(returned_reason_name, '/')[2] AS returned_reason_detail,
        marketer.fb_id AS marketer_id, marketer.email AS marketer_email,
        marketer.name AS marketer_name, {extra}
    FROM pos_order_records r WHERE {where}"""


def orders_sql(where: str = "true", extra: str = "") -> str:
    return merged(order_versions_sql(where, extra), "shop_id, order_id")


ORDERS = orders_sql()


def _strip(text: str) -> str:
    return rf"regexp_replace({text}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


def _clean_id(text: str) -> str:
    return _strip(f"split_part({text}, '.', 1)")


SOURCES = with_ctes(
    f"""
    SELECT s.*, CASE WHEN EXISTS (
            FROM cleaned c WHERE c.fetched_at = (SELECT max(fetched_at) FROM cleaned)
                AND nullif(c.shop_id, 'None') IS NOT DISTINCT FROM s.shop_id
                AND nullif(c.id, 'None') IS NOT DISTINCT FROM s.id
        ) THEN 0 ELSE -1 END AS updated_flag
    FROM ({merged("SELECT * EXCLUDE (fetched_at) FROM cleaned", "shop_id, id")}) s
    UNION ALL BY NAME
    SELECT '*' AS shop_id, id, name, 0 AS updated_flag FROM (VALUES
        ('-403', 'Đơn hàng không có nguồn đơn'),
        ('-404', 'Đã có dòng trên bảng UTM nhưng chưa chọn nguồn đơn'),
        ('-405', 'Page chạy quảng cáo chưa được link vào POS')) placeholders(id, name)""",
    cleaned=f"""
    SELECT seq, fetched_at, {convert_columns(_strip, "shop_id")}, {convert_columns(_clean_id, "id")},
        {convert_columns(_strip, "name custom_id")}, {convert_columns(_clean_id, "link_source_id parent_id")},
        {convert_columns(_strip, "project_id")},
        {convert_columns(lambda text: time(_strip(text)), "inserted_at updated_at")}
    FROM pos_source_records""",
)


def _records(feed: str, candidates: str) -> str:
    """Build SQL that unnests the candidates in `body` into JSON objects `r`, with landing order."""
    return f"""
    SELECT * EXCLUDE (seq), [seq, position] AS seq
    FROM (SELECT * REPLACE ({json_object("body")} AS body) FROM {feed}),
        unnest({candidates}) WITH ORDINALITY found(r, position)
    WHERE json_type(r) = 'OBJECT'"""


TAGS = merged(
    f"""
    SELECT list_append(seq, coalesce(n, 0)) AS seq, shop_id,
        {whole("(r->>'id')")} AS tag_id, {whole("(g->>'id')")} AS group_id,
        nullif(r->>'name', 'nan') AS tag_name, nullif(g->>'name', 'nan') AS group_name
    FROM (
        SELECT *, unnest(listed) AS g, generate_subscripts(listed, 1) AS n
        FROM (
            SELECT *, coalesce(nullif(json_extract(r, '$.groups[*]'), []), [NULL]) AS listed
            FROM ({_records("pos_tag_responses", "json_extract(body, '$.data[*]')")})))""",
    "shop_id, tag_id, group_id",
)

SEARCH_ACCOUNTS = merged(
    f"""
    SELECT seq, c.id, c.descriptive_name AS name, c.currency_code AS currency, c.time_zone,
        c.manager::INT AS is_manager, c.test_account::INT AS is_test_account, c.status, c.level,
        c.client_customer, team, {whole("replace(mcc_id, '-', '')")} AS mcc_id
    FROM (SELECT *, customer_client AS c FROM gg_account_records) WHERE c.id IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY fetched_at, c.id)""",
    "id",
)


def search_insights(where: str = "true") -> str:
    return merged(
        f"""
    SELECT seq, ad.id AS ad_id, {day("segments.date")} AS date, account_id,
        campaign.id AS campaign_id, campaign.name AS campaign_name,
        ad_group.id AS adset_id, ad_group.name AS adset_name, ad.name AS ad_name,
        ad.type AS ad_type, ad.final_urls[1] AS final_urls,
        {extract_utm_param("ad.final_urls[1]", "utm_source")} AS utm_source,
        metrics.cost_micros / 1e6 AS spend, metrics.clicks, metrics.conversions,
        {convert_columns(lambda name: f"metrics.{name} / 1e6", "average_cpm average_cpe average_cpc")},
        metrics.average_time_on_site
    FROM (SELECT *, ad_group_ad.ad FROM gg_insight_records)
    WHERE ad_id IS NOT NULL AND date IS NOT NULL AND ({where})""",
        "ad_id, date",
    )


SEARCH_INSIGHTS = search_insights()


def _action_value(kind: str, actions: str = "actions") -> str:
    return number(f"[a.value FOR a IN r.{actions} IF a.action_type = '{kind}'][-1]")


def _video_metric(name: str) -> str:
    return _action_value("video_view", f"{name}_actions")


def social_insights(where: str = "true") -> str:
    return merged(
        f"""
    SELECT seq, ad_id, {day("date_start")} AS date, account_id, team, campaign_id, campaign_name,
        adset_id, adset_name, ad_name, objective, optimization_goal,
        {convert_columns(number, "spend reach clicks impressions unique_clicks frequency")},
        {convert_columns(_action_value, "page_engagement landing_page_view")}, {_action_value("like")} AS page_like,
        {convert_columns(_action_value, "post_reaction link_click")},
        {_action_value("post")} AS post_share, {_action_value("comment")} AS post_comment,
        {_action_value("onsite_conversion.messaging_first_reply")} AS messaging_first_reply,
        {_action_value("onsite_conversion.total_messaging_connection")} AS total_messaging_connection,
        {_action_value("offsite_conversion.fb_pixel_complete_registration")}
            AS fb_pixel_complete_registration,
        {_action_value("link_click", "website_ctr")} AS website_ctr,
        {convert_columns(_video_metric, "video_play video_avg_time_watched video_p25_watched video_p50_watched")},
        {convert_columns(_video_metric, "video_p75_watched video_p95_watched video_p100_watched")}
    FROM fb_insight_records r WHERE {number("r.spend")} > 0 AND date IS NOT NULL AND ({where})""",
        "ad_id, date",
    )


SOCIAL_INSIGHTS = social_insights()

SOCIAL_ACCOUNTS = with_ctes(
    """
    SELECT id, team, name, currency, balance, account_status,
        MAP {1: 'ACTIVE', 2: 'DISABLED', 3: 'UNSETTLED', 7: 'PENDING_RISK_REVIEW',
             8: 'PENDING_SETTLEMENT', 9: 'IN_GRACE_PERIOD', 100: 'PENDING_CLOSURE', 101: 'CLOSED',
             201: 'ANY_ACTIVE', 202: 'ANY_CLOSED'}[account_status] AS status_name,
        disable_reason, timezone, user_tasks
    FROM (
        SELECT a.*, if(is_listed, listed_status, -1) AS account_status
        FROM listed a LEFT JOIN latest ON a.id IS NOT DISTINCT FROM latest.id)""",
    listed=merged(
        """
    SELECT seq, id, team, name, currency, balance, account_status AS listed_status, disable_reason,
        timezone_offset_hours_utc AS timezone, user_tasks
    FROM fb_account_records QUALIFY seq = min(seq) OVER (PARTITION BY fetched_at, id)""",
        "id",
    ),
    latest="""
    SELECT DISTINCT nullif(id, 'None') AS id, true AS is_listed
    FROM fb_account_records QUALIFY fetched_at = max(fetched_at) OVER ()""",
)

_PAGE_CANDIDATES = (
    "if((body->>'data') IS NULL, [body], json_extract(body, '$.data[*]'))"
)
PAGES = with_ctes(
    "SELECT * REPLACE (has_access_token IS NOT NULL AS has_access_token) FROM reached",
    reached=merged(
        f"""
    SELECT seq, team, r->>'id' AS page_id, r->>'name' AS page_name, r->>'category' AS category,
        nullif((r->'tasks')::VARCHAR, 'null') AS user_tasks,
        nullif((r->>'access_token') IS NOT NULL, false) AS has_access_token
    FROM ({_records("fb_page_responses", _PAGE_CANDIDATES)}) WHERE page_id IS NOT NULL""",
        "team, page_id",
    ),
)


def _json_field(name: str) -> str:
    return f"(r->>'{name}')"


def _ensure_prefix(text: str, start: str, prefix: str) -> str:
    return f"if(starts_with({text}, '{start}'), {text}, '{prefix}' || {text})"


def _lookup_records_sql(kind: str, columns: str) -> str:
    return f"""
    SELECT seq, r->>'id' AS {kind}_id, r->>'name' AS {kind}_name, team, {columns}
    FROM ({_records("fb_lookup_responses", "json_extract(body, '$.*')")})
    WHERE kind = '{kind}' AND {kind}_id IS NOT NULL AND NOT json_exists(body, '$.error')"""


def _timestamp_columns(kind: str) -> str:
    return f"""{time(_json_field("created_time"))} AS created_time_utc,
        {time(_json_field("updated_time"))} AS {kind}_last_updated_time_utc"""


_ACCOUNT_ID_COLUMN = (
    f"{_ensure_prefix(_json_field('account_id'), 'act_', 'act_')} AS account_id"
)
_BUDGET_COLUMNS = convert_columns(
    lambda name: number(_json_field(name)),
    "daily_budget lifetime_budget budget_remaining",
)
_UTM_COLUMNS = convert_columns(
    lambda name: extract_utm_param("link", name),
    "utm_source utm_medium utm_campaign utm_term",
)

_CAMPAIGN_COLUMNS = f"{_ACCOUNT_ID_COLUMN}, {convert_columns(_json_field, 'objective status')}, {_BUDGET_COLUMNS}, {_timestamp_columns('campaign')}"
CAMPAIGNS = merged(_lookup_records_sql("campaign", _CAMPAIGN_COLUMNS), "campaign_id")

_ADSET_COLUMNS = f"{_ACCOUNT_ID_COLUMN}, {convert_columns(_json_field, 'campaign_id optimization_goal status')}, {_BUDGET_COLUMNS}"
ADSETS = merged(
    _lookup_records_sql("adset", f"{_ADSET_COLUMNS}, {_timestamp_columns('adset')}"),
    "adset_id",
)

_AD_COLUMNS = f"""r->>'status' AS status, {_ACCOUNT_ID_COLUMN}, {convert_columns(_json_field, "campaign_id adset_id")},
    r->>'$.creative.id' AS creative_id, {_timestamp_columns("ad")}"""
ADS = merged(_lookup_records_sql("ad", _AD_COLUMNS), "ad_id")

_CREATIVE_COLUMNS = f"""{_ACCOUNT_ID_COLUMN}, {convert_columns(_json_field, "status actor_id call_to_action_type object_story_id")},
    {json_object(_json_field("object_story_spec"))} AS story,
    json_extract({json_object(_json_field("asset_feed_spec"))}, '$.link_urls[*]') AS feed,
    if(len(json_keys(story, '$.link_data')) > 0,
       story->>'$.link_data.call_to_action.value.link',
       story->>'$.video_data.call_to_action.value.link') AS story_link,
    if(story_link != '', story_link, feed[1]->>'website_url') AS link,
    CASE WHEN story_link != '' THEN 'object_story_spec'
         WHEN len(feed) > 0 THEN 'asset_feed_spec' END AS object_type"""
CREATIVES = merged(
    f"""SELECT * EXCLUDE (story, feed, story_link), {_UTM_COLUMNS}
    FROM ({_lookup_records_sql("creative", _CREATIVE_COLUMNS)})""",
    "creative_id",
)

POSTS_TO_FETCH = with_ctes(
    """
    SELECT creative_id, object_story_id, actor_id AS page_id FROM creatives
    WHERE object_story_id IS NOT NULL AND link IS NULL
        AND creative_id IN (SELECT creative_id FROM ads JOIN insights USING (ad_id))
        AND actor_id IN (SELECT page_id FROM reachable WHERE has_access_token)""",
    creatives=CREATIVES,
    ads=ADS,
    insights=SOCIAL_INSIGHTS,
    reachable=PAGES,
)

_LINK_COLUMNS = "link object_type utm_source utm_medium utm_campaign utm_term"
LINKED_CREATIVES = with_ctes(
    f"""
    SELECT creative_id, creative_name, actor_id,
        {convert_columns(lambda name: f"coalesce(nullif(p.{name}, 'None'), c.{name})", _LINK_COLUMNS)}
    FROM stored c LEFT JOIN (
        SELECT creative_id, link, 'page_post' AS object_type, {_UTM_COLUMNS}
        FROM wanted JOIN posts ON id = object_story_id) p USING (creative_id)""",
    stored=CREATIVES,
    wanted=POSTS_TO_FETCH,
    posts=r"""
    SELECT id, coalesce(nullif(call_to_action.value.link, ''),
                        regexp_extract_all(message, 'https?://[^\s\pZ\v\x85]+')[-1]) AS link
    FROM fb_post_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1""",
)


def cell(name: str, inside: str = "") -> str:
    return f"""(cells->>'$."{name}"{inside}')"""


def sheet_rows_sql(feed: str, sheet: str, recent_only: bool = False) -> str:
    rows = f"(SELECT *, {json_object('fields')} AS cells FROM {feed} WHERE sheet = '{sheet}')"
    cutoff = f"{to_local_date('fetched_at')} - INTERVAL 7 DAY - INTERVAL 7 HOUR"
    recent_rows = (
        f"(FROM {rows} WHERE {ms_time(cell('Last Modified Date'))} > {cutoff})"
    )
    return recent_rows if recent_only else rows


def _unnest_cell(name: str) -> str:
    return f"""unnest(coalesce(nullif(json_extract(cells, '$."{name}"[*]'), []), [NULL]))"""


_TEAM_COLUMN = f"{cell('Team')} AS team"
_DATE_COLUMN = f"{ms_time(cell('Ngày'))} AS date"
_PERIOD_COLUMNS = (
    f"{ms_time(cell('Từ ngày'))} AS from_at, {ms_time(cell('Đến ngày'))} AS until_at"
)
_TARGET_COLUMNS = f"""{whole(cell("KPI Doanh số"))} AS kpi_sales,
    {whole(cell("KPI Ngân sách Ads"))} AS kpi_expense"""

RATES = merged(
    f"""
    SELECT seq, record_id, {cell("Tiền tệ")} AS currency,
        {number(cell("Tỉ giá VND"))} AS exchange_rate_to_vnd, {_PERIOD_COLUMNS}
    FROM {sheet_rows_sql("setup_sheets", "exchange_rates")}""",
    "record_id",
)
SHOPS = merged(
    f"""
    SELECT seq, record_id, {cell("Shop id")} AS shop_id, {cell("Tên Shop")} AS shop_name,
        {cell("Region")} AS region, {cell("Tiền tệ")} AS currency,
        {whole(cell("Múi giờ"))} AS timezone
    FROM {sheet_rows_sql("setup_sheets", "shops")}""",
    "record_id",
)
TEAM_REGIONS = merged(
    f"""
    SELECT seq, {cell("Region")} AS region, {_unnest_cell("Các Team phụ trách")}->>'$' AS team,
        record_id
    FROM {sheet_rows_sql("setup_sheets", "shops")}""",
    "region, team",
)
DEPARTMENTS = merged(
    f"""
    SELECT seq, record_id, {convert_columns(cell, "department_name")},
        {cell("leader_email", "[0].text")} AS leader
    FROM {sheet_rows_sql("setup_sheets", "departments")}""",
    "record_id",
)
TEAM_TARGETS = merged(
    f"""
    SELECT seq, {_TEAM_COLUMN}, {_DATE_COLUMN}, {_TARGET_COLUMNS}, record_id
    FROM {sheet_rows_sql("setup_sheets", "team_targets", recent_only=True)}""",
    "team, date",
)
EMPLOYEE_TARGETS = merged(
    f"""
    SELECT seq, {cell("Nhân sự", "[0].email")} AS employee, {_DATE_COLUMN}, {_TEAM_COLUMN}, {_TARGET_COLUMNS}, record_id
    FROM {sheet_rows_sql("work_sheets", "employee_targets", recent_only=True)}""",
    "employee, date",
)
SELF_TARGETS = merged(
    f"""
    SELECT seq, record_id, {_DATE_COLUMN}, {cell("Nhân sự", "[0].name")} AS employee_name,
        {cell("enterprise_email", "[0].text")} AS email, {number(cell("KPI Ngày"))} AS kpi_sales,
        {_TEAM_COLUMN}
    FROM {sheet_rows_sql("work_sheets", "self_targets")} WHERE kpi_sales IS NOT NULL""",
    "record_id",
)
MARKETERS = merged(
    f"""
    SELECT seq, record_id, {convert_columns(cell, "marketer_id")},
        {cell("Nhân viên", "[0].name")} AS employee_name, {_TEAM_COLUMN},
        {cell("email", "[0].text")} AS email
    FROM {sheet_rows_sql("work_sheets", "marketers")}""",
    "record_id",
)
SOURCE_OWNERS = merged(
    f"""
    SELECT seq, record_id, {cell("ID Nguồn đơn hàng")} AS order_source_id,
        {cell("Tên nguồn đơn hàng (*)", "[0].text")} AS order_source_name,
        {cell("employee_email", "[0].text")} AS mkt_employee,
        {cell("Nhân sự Marketing", "[0].id")} AS mkt_employee_id, {_PERIOD_COLUMNS}, {_TEAM_COLUMN},
        {cell("Sản phẩm")} AS product
    FROM {sheet_rows_sql("work_sheets", "source_owners", recent_only=True)}""",
    "record_id",
)
UTM_LINKS = merged(
    f"""
    SELECT seq, record_id AS utm_source, {cell("Nhóm quảng cáo")} AS form_subinfo,
        {cell("Form Content")} AS form, {cell("Kênh")} AS channel,
        {cell("Landing Page URL", ".link")} AS ldp_url,
        {cell("Nguồn đơn hàng", "[0].text")} AS order_source_name,
        {cell("ID Nguồn đơn hàng", "[0].text")} AS order_source_id,
        {cell("Người tạo", ".id")} AS mkt_employee_id, {cell("Sản phẩm")} AS product, {_TEAM_COLUMN}
    FROM {sheet_rows_sql("work_sheets", "utm_links", recent_only=True)}""",
    "utm_source",
)
USERS = merged(
    rf"""
    SELECT seq, {convert_columns(cell, "user_id employee_name enterprise_email")},
        {cell("department", "[0].text")} AS department,
        {convert_columns(cell, "status mobile job_title gender")},
        regexp_replace({cell("user", "[0].avatar_url")},
                       'image_size=\d+x\d+', 'image_size=500x500', 'g') AS avatar_url,
        record_id
    FROM {sheet_rows_sql("work_sheets", "users")}""",
    "user_id",
)
EXPENSE_APPROVALS = merged(
    f"""
    SELECT seq, {cell("Request No.", ".text")} AS request_no,
        {_unnest_cell("Chi phí tính cho (những) ai?")}->>'email' AS assignee,
        {ms_time(cell("Submitted at"))} AS date, {cell("Status")} AS status,
        {_ensure_prefix(cell("Chi phí cho team nào?", "[0]"), "Team", "Team ")} AS team,
        {cell("Người đề nghị", "[0].email")} AS requester, {number(cell("Số tiền"))} AS amount,
        {cell("Số tiền-Currency")} AS currency, {cell("Loại chi phí")} AS expense_group_1,
        {cell("Chi phí cụ thể")} AS expense_group_2,
        {cell("Nội dung đề nghị thanh toán")} AS description, record_id
    FROM {sheet_rows_sql("work_sheets", "expense_approvals")}""",
    "request_no, assignee",
)
TOPUP_APPROVALS = merged(
    f"""
    SELECT seq, {cell("Request No.", ".text")} AS request_no, {cell("Status")} AS status,
        {cell("Approval steps")} AS approval_process,
        {_ensure_prefix(cell("Team Marketing"), "Team", "Team ")} AS team,
        {cell("Kênh chạy")} AS channel, {cell("Loại tiền tệ")} AS currency,
        {ms_time(cell("Ngày nạp"))} AS date, {cell("Requester", "[0].email")} AS requester,
        {cell("Tên TK chạy Ads")} AS account_name, {number(cell("Số tiền thực nạp"))} AS amount,
        record_id
    FROM {sheet_rows_sql("work_sheets", "topup_approvals")}""",
    "request_no",
)
MANUAL_SPEND = merged(
    f"""
    SELECT seq, record_id, {ms_time(cell("Ngày"))} + INTERVAL 7 HOUR AS date, {_TEAM_COLUMN},
        {number(cell("Chi phí"))} AS spend,
        {cell("Nhân sự", "[0].id")} AS employee_id, {cell("Nhân sự", "[0].email")} employee_email,
        {cell("Người tạo", ".id")} AS creator_id, {cell("Người tạo", ".email")} AS creator_email
    FROM {sheet_rows_sql("work_sheets", "manual_spend")}""",
    "record_id",
)
SPEND_ENTRIES = merged(
    f"""
    SELECT seq, record_id,
        TIMESTAMP '1899-12-30' + to_seconds(round({number(cell("Serial day"))} * 86400)) serial_at,
        {whole(cell("Chi phí"))} AS spend_whole, {cell("Nhân sự", "[0].id")} AS employee_id,
        {cell("Nhân sự", "[1].email")} AS second_email,
        [struct_pack(id := {cell("Người tạo", ".id")})] AS creator, NULL::VARCHAR AS remark
    FROM {sheet_rows_sql("work_sheets", "manual_spend")}""",
    "record_id",
)


def _merge_by_normalized_key_sql(
    name: str, source: str, label: str, date: str, amount: str, key: str
) -> str:
    return f"""
    SELECT '{name}' AS table_name, arg_min(label, seq) AS label, arg_max(day, seq) AS date,
        arg_max(amount, seq) AS amount, arg_max(nullif(record_id, 'None'), seq) AS record_id
    FROM (
        SELECT seq, record_id, nullif({cell(label)}, 'None') AS label, {ms_time(cell(date))} AS day,
            {number(cell(amount))} AS amount, {normalize_name("label")} AS loose_label
        FROM {source})
    GROUP BY {key}"""


_GOAL_CELLS = ("Team", "Ngày", "KPI Doanh số")
_TOPUP_CELLS = ("Tên TK chạy Ads", "Ngày nạp", "Số tiền thực nạp")
_GOALS = sheet_rows_sql("setup_sheets", "team_targets")
_TOPUPS = sheet_rows_sql("work_sheets", "topup_approvals")
GOALS_AND_TOPUPS = f"""
    {_merge_by_normalized_key_sql("team_goals", _GOALS, *_GOAL_CELLS, key="loose_label, day")}
    UNION ALL {_merge_by_normalized_key_sql("account_topups", _TOPUPS, *_TOPUP_CELLS, key="loose_label")}"""


def _topup_version_sql(
    version: int, parse_amount: Callable[[str], str], key: str
) -> str:
    label, date, amount = map(cell, _TOPUP_CELLS)
    return f"""
    SELECT {version} AS version, arg_min(label, seq) AS label, arg_max(day, seq) AS date,
        arg_max(amount, seq)::DOUBLE AS amount, arg_max(status, seq) AS status,
        arg_max(nullif(record_id, 'None'), seq) AS record_id
    FROM (
        SELECT seq, record_id, nullif({label}, 'None') AS label, {ms_time(date)} AS day,
            {parse_amount(amount)} AS amount, {normalize_name("label")} AS loose_label,
            if({version} > 1, nullif({cell("Status")}, 'None'), NULL) AS status
        FROM {_TOPUPS})
    GROUP BY {key}"""


TOPUP_VERSIONS = " UNION ALL ".join(
    _topup_version_sql(version, whole if version < 3 else number, key)
    for version, key in enumerate(
        ["label"] * 3 + ["loose_label", "loose_label, day"], start=1
    )
)


def lookup_details_sql(kind: str) -> str:
    """Build SQL that selects the lookup records of `kind`, using a schema common to all kinds."""
    columns = f"fetched_at, {_ACCOUNT_ID_COLUMN}, r->>'status' AS status, r->>'$.creative.id' AS creative"
    return f"""
    SELECT seq, fetched_at, team, {kind}_id AS object_id, {kind}_name AS name, status, account_id,
        creative
    FROM ({_lookup_records_sql(kind, columns)})"""
