import json
import random
from datetime import date, datetime
from decimal import Decimal
from urllib.parse import parse_qs

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.functions import nested, numbers, text, times, urls
from tallyhouse.functions.sql import code_to_label, literal, is_in
from tallyhouse.operators.frames import (
    stringify_columns,
    with_json_object,
    nullify_placeholders,
)


def make_values_df(spark, values):
    literals = ", ".join(map(literal, values))
    return spark.sql(f"SELECT posexplode(array({literals})) AS (n, x)")


def assert_expression_results(spark, expression, expected_by_input):
    actual = (
        make_values_df(spark, expected_by_input).selectExpr("x", expression).collect()
    )
    assert dict(map(tuple, actual)) == expected_by_input


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text(alphabet="'\"\\$%_{}`u0an\n đ😀:"), min_size=1))
def test_string_literals_round_trip(spark, texts):
    texts = [*texts, "${env:HOME}"]
    assert [row.x for row in make_values_df(spark, texts).collect()] == texts


def test_is_in_and_code_to_label_accept_empty_collections(spark):
    assert_expression_results(spark, is_in("x", []), {"a": False, None: None})
    assert_expression_results(spark, code_to_label("x", {}), {"a": None})
    assert_expression_results(
        spark, code_to_label("x", {1: "one"}), {1: "one", 2: None, None: None}
    )


def test_numbers_are_parsed_strictly(spark, either_ansi_mode):
    valid = {"12": 12.0, " -1.5e2 ": -150.0, "+.5": 0.5}
    invalid = ["", "None", "NaN", "Infinity", "1d", "0x1p3", "1.200.000", "1,5"]
    invalid += ["1\n", "١", None]
    assert_expression_results(
        spark, numbers.number("x"), valid | dict.fromkeys(invalid)
    )


def test_integer_parsing_rounds_half_away_from_zero_and_keeps_precision(
    spark, either_ansi_mode
):
    cases = {
        "2.5": 3,
        "-2.5": -3,
        "2.49": 2,
        "1e3": 1000,
        "9007199254740993": 9007199254740993,
    }
    assert_expression_results(
        spark, numbers.whole_number("x"), cases | dict.fromkeys(["1e30", "1e999", "x"])
    )


def test_cost_ratio_is_one_without_sales(spark, either_ansi_mode):
    assert_expression_results(
        spark, numbers.cost_ratio("5d", "x"), {20.0: 0.25, 0.0: 1.0, None: 1.0}
    )


def test_timestamps_are_converted_to_utc(spark, either_ansi_mode):
    new_york_dst_gap = datetime(2025, 3, 9, 2, 30)
    time_strings = [
        "02:30:00",
        "02:30:00Z ",
        "09:30:00+0700",
        "09:30:00+07:00",
        "00:00:00-02:30",
    ]
    cases = {f"2025-03-09T{time_str}": new_york_dst_gap for time_str in time_strings}
    cases["2025-03-09T02:30:00.25"] = new_york_dst_gap.replace(microsecond=250_000)
    invalid = [
        "2025-03-09",
        "2025-03-09 02:30:00",
        "2025-02-30T00:00:00",
        "unknown",
        None,
    ]
    assert_expression_results(
        spark, times.iso_time("x"), cases | dict.fromkeys(invalid)
    )


def test_date_parsing_requires_complete_valid_iso_dates(spark, either_ansi_mode):
    invalid = ["2025-2-1", "2025-02-29", "0000-00-00", "2025", "2025-02-01T00:00:00"]
    valid = {" 2024-02-29": date(2024, 2, 29)}
    assert_expression_results(
        spark, times.parse_iso_date("x"), valid | dict.fromkeys(invalid)
    )


def test_string_range_filters_handle_utc_offsets_and_whitespace(spark):
    start = datetime(2025, 3, 9)
    end = datetime(2025, 3, 9, 23)
    inside = [
        "2025-03-08T20:00:00-0400",
        "2025-03-10T06:00:00+07:00",
        " 2025-03-09T00:00:00",
    ]
    outside = ["2025-03-08T23:59:59", "2025-03-09T23:00:01", "2025-03-09T06:59:59+0700"]
    expected = dict.fromkeys(inside, True) | dict.fromkeys(outside, False)
    assert_expression_results(spark, times.iso_time_between("x", start, end), expected)
    days = {" 2025-03-09": True, "2025-03-09 ": True, "2025-03-10": False}
    assert_expression_results(
        spark, times.iso_date_between("x", start.date(), end.date()), days
    )


def test_parses_epoch_ms_and_serial_sheet_timestamps(spark, either_ansi_mode):
    open_end = datetime(2038, 1, 1)
    noon = datetime(2024, 1, 1, 12)
    invalid = dict.fromkeys(["-1e300", "soon", None])
    assert_expression_results(
        spark,
        times.ms_time("x"),
        {"1704110400000": noon, "4.07e12": open_end} | invalid,
    )
    assert_expression_results(
        spark, times.serial_time("x"), {"45292.5": noon, "45292.499999": noon} | invalid
    )


def test_local_date_changes_at_local_midnight(spark):
    before = datetime(2024, 1, 1, 16, 59, 59)
    after = datetime(2024, 1, 1, 17)
    assert_expression_results(
        spark,
        times.to_local_date("x", 7),
        {before: date(2024, 1, 1), after: date(2024, 1, 2)},
    )
    assert_expression_results(
        spark, times.start_of_day("x", 7), {date(2024, 1, 2): after}
    )


def test_durations_ignore_daylight_saving_time(spark):
    start = literal(datetime(2025, 3, 9, 1))
    assert_expression_results(
        spark, times.hours_between(start, "x"), {datetime(2025, 3, 9, 5, 30): 4.5}
    )


def test_funding_periods_start_on_monday_wednesday_and_friday(spark):
    starts = dict(enumerate([1, 1, 3, 3, 5, 5, 5, 8], start=1))
    days = {date(2024, 1, day): date(2024, 1, start) for day, start in starts.items()}
    assert_expression_results(spark, times.funding_period_start("x"), days)
    lengths = {date(2024, 1, 3): 2, date(2024, 1, 4): None, date(2024, 1, 5): 3}
    assert_expression_results(spark, times.funding_period_days("x"), lengths)


def test_text_cleaning(spark):
    teams = {"M1": "Team M1", "TeamX": "TeamX", None: None}
    assert_expression_results(spark, text.ensure_prefix("x", "Team", " "), teams)
    assert_expression_results(
        spark, text.stripped("x"), {"\t a b\u00a0\n": "a b", "  ": ""}
    )
    assert_expression_results(
        spark, text.without_fraction("x"), {"123.0": "123", "-4": "-4"}
    )
    assert_expression_results(
        spark, text.split_part("x", "/", 1), {"a/b/c": "b", "a": None, "a/": ""}
    )
    assert_expression_results(
        spark,
        text.phone_digits("x"),
        {"(090) 12-3": "090123", "000 000": None, "n/a": None},
    )


def test_extract_query_param_matches_parse_qs(spark):
    rng = random.Random(1)
    parts = [
        "utm_source=",
        "xutm_source=",
        "&",
        "&",
        "=",
        "?",
        "#",
        "+",
        " ",
        "%",
        "%2",
        "%26",
    ]
    parts += ["%C4%91", "%E1%BA", "{{ad.name}}", "a", "đ"]
    links = {"https://a.test/?" + "".join(rng.choices(parts, k=9)) for _ in range(1500)}
    links.add("https://a.test/?utm_source=&utm_source=b+c&utm_source=d")

    def expected(link):
        return parse_qs(link.partition("#")[0].partition("?")[2]).get(
            "utm_source", [None]
        )[0]

    assert sum(expected(link) is not None for link in links) > 50
    assert_expression_results(
        spark,
        urls.extract_query_param("x", "utm_source"),
        {link: expected(link) for link in links},
    )


def test_extract_last_url_stops_at_any_whitespace(spark):
    cases = {
        "see http://a.test or https://b.test/x.": "https://b.test/x.",
        "https://a.test\u00a0now": "https://a.test",
        "HTTP://a.test and http:// alone": None,
    }
    assert_expression_results(spark, urls.extract_last_url("x"), cases)


def test_json_parsing_rejects_malformed_and_non_object_input(spark):
    # Synthetic, intentionally malformed JSON.
    malformed = [
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1},{"a":2}',
        '{"a":[tru],"b":1}',
        '{"a":',
        "{'a':1}",
    ]
    non_objects = ['[{"a":1}]', '"{\\"a\\":1}"', "null", "", '{"a":NaN}', None]
    cases = {' {"a": 7} ': "7", '{"a":{"b":1,"b":1}}': '{"b":1,"b":1}'}
    cases |= dict.fromkeys(malformed + non_objects)
    parsed = with_json_object(
        make_values_df(spark, cases).selectExpr("x", "x body"), "body", "members"
    )
    assert dict(parsed.selectExpr("x", "members['a']").collect()) == cases
    assert parsed.filter("members IS NOT NULL OR body IS NOT NULL").count() == 2
    assert_expression_results(spark, nested.text_at(nested.valid_json("x"), "a"), cases)


def test_json_accessors_distinguish_value_types(spark):
    values = ['"1"', "1", "1.5", "true", "null", "[]", "{}", '"{}"', '"[]"']
    documents = {f'{{"a":{value},"in":[{value}]}}': value for value in values}

    def expect(expression, expected_fn):
        assert_expression_results(
            spark,
            expression,
            {doc: expected_fn(value) for doc, value in documents.items()},
        )

    expect(nested.json_at("x", "a"), lambda value: None if value == "null" else value)
    expect(
        nested.text_at("x", "in", 0), lambda v: None if v == "null" else v.strip('"')
    )
    expect(nested.texts_at("x", "a"), lambda value: [] if value == "[]" else None)
    expect(
        nested.objects_at("x", "in"), lambda value: [value if value == "{}" else None]
    )
    expect(
        nested.members_are_strings("x"), lambda value: [value.startswith('"'), False]
    )
    assert_expression_results(
        spark, nested.json_string("x"), {'["\n]': '"[\\"\\n]"', "": '""'}
    )


def test_stringify_preserves_nulls_and_placeholders_become_null(spark):
    values = spark.sql(
        "SELECT 1 n, int(NULL) m, array(struct(string(NULL) id), NULL) list"
    )
    assert tuple(stringify_columns(values).first()) == ("1", None, '[{"id":null},null]')
    dirty = spark.sql("SELECT 'None' a, 'none' b, '' c, array('None') d")
    assert tuple(nullify_placeholders(dirty).first()) == (None, "none", "", ["None"])


def test_json_numbers_preserve_precision_at_any_depth(spark):
    rng = random.Random(3)
    literals = ["120210000000000123.0", "1e30", "-2.50E-3", "0.0", "10e-1", "1E+400"]
    literals.append("9" * 60 + ".5")
    for _ in range(200):
        fraction = rng.choice(["", f".{rng.randrange(10**20):020}"])
        literals.append(
            f"{rng.randint(-(10**22), 10**22)}{fraction}e{rng.randint(-50, 50)}"
        )
    expected = {}
    for number in literals:
        integer, _, fraction = f"{Decimal(number):f}".partition(".")
        body = (
            f'{{"s": "\\" 1.50 {number}", "n": {number}, "o": {{"l": [7, {number}]}}}}'
        )
        expected[body] = [
            f'" 1.50 {number}',
            *[f"{integer}.{fraction.rstrip('0') or 0}"] * 3,
            number,
        ]
    inner = f"{nested.json_to_map('x')}['o']"
    expressions = (
        *(nested.text_at("x", name) for name in "sn"),
        f"{nested.json_to_map('x')}['n']",
        nested.text_at(inner, "l", 1),
        nested.json_at(inner, "l", 1),
    )
    assert_expression_results(spark, f"array({', '.join(expressions)})", expected)


def test_float_escaping_keeps_malformed_json_invalid_and_handles_large_values(spark):
    malformed = [
        "{1.5: 2}",
        '{"a": 01.5}',
        '{"a": 1.}',
        '{"a": 1e}',
        '{"a": -.5}',
        '{"a": 1.5.5}',
    ]
    large_json = json.dumps({"text": 'é\\"' * 100_000, "list": list(range(50_000))})
    large_json = large_json.replace("}", ', "a": 1e99999}')
    parsed = with_json_object(
        make_values_df(spark, [*malformed, large_json]), "x", "members"
    ).orderBy("n")
    actual = [
        tuple(row)
        for row in parsed.selectExpr("members IS NULL", "members['a']").collect()
    ]
    assert actual == [(True, None)] * len(malformed) + [(False, "1e99999")]


def test_only_json_with_float_literals_is_tokenized(spark, monkeypatch):
    with_floats = ["1.5", "[1.5]", "[1e5,2]", '{"a": -2.5E+3\n}', '{"a":1e-2 ,"b":1}']
    assert_expression_results(
        spark,
        nested.has_escaped_floats(nested.escape_floats("x")),
        dict.fromkeys(with_floats, True),
    )
    monkeypatch.setattr(nested, "_SAFE_TOKENS", "(a pattern that fails once it is used")
    without_floats = [
        '{"at": "03:00:00.000000", "cod": "1.50", "n": [1, 20], "e": true}',
        "",
        None,
    ]
    assert_expression_results(
        spark, nested.escape_floats("x"), {body: body for body in without_floats}
    )
