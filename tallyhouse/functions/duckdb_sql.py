"""DuckDB SQL helpers used by the `expected_sql` modules to define each job's expected output.

The reference SQL reads the landed feeds as views and uses the sample company's settings. It is
written for readability and shares no logic with the jobs, so the tests can compare the two.
"""

from collections.abc import Callable

TODAY = "DATE '2025-03-19'"


def with_ctes(statement: str, **ctes: str) -> str:
    """Wrap a statement in a WITH clause that defines the given materialized CTEs."""
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED ({query})" for name, query in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM ({statement})"


def merged(source_query: str, key_columns: str) -> str:
    """Merge records into one row per key, taking each column's last non-null value by `seq`."""
    values = "COLUMNS(* EXCLUDE (seq))"
    return f"""
        SELECT {key_columns}, arg_max(COLUMNS(* EXCLUDE ({key_columns}, seq)), seq)
        FROM (SELECT seq, CASE WHEN {values}::VARCHAR != 'None' THEN {values} END FROM ({source_query}))
        GROUP BY {key_columns}"""


def null_safe_join_condition(left: str, right: str, join_keys: str) -> str:
    """Build a null-safe join condition on the comma-separated columns in `join_keys`."""
    return " AND ".join(
        f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in join_keys.split(", ")
    )


def convert_columns(convert: Callable[[str], str], columns: str) -> str:
    """Apply `convert` to each of the space-separated `columns`, preserving their names."""
    return ", ".join(f"{convert(name)} AS {name}" for name in columns.split())


def _if_matches(text: str, pattern: str, value: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *{pattern} *') THEN {value} END"


def number(text: str) -> str:
    return _if_matches(
        text, r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", f"TRY_CAST({text} AS DOUBLE)"
    )


def whole(text: str) -> str:
    exact_integer = _if_matches(text, r"[+-]?\d+", f"TRY_CAST({text} AS BIGINT)")
    return f"coalesce({exact_integer}, TRY_CAST(round({number(text)}) AS BIGINT))"


def day(text: str) -> str:
    return _if_matches(text, r"\d{4}-\d\d-\d\d", f"TRY_CAST({text} AS DATE)")


def time(text: str) -> str:
    timestamp_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    sign, hours, minutes = (
        rf"regexp_extract({text}, 'T.*([+-])(\d\d):?(\d\d)', {group})"
        for group in (1, 2, 3)
    )
    offset = f"TRY_CAST({sign} || '1' AS INT) * (TRY_CAST({hours} AS INT) * 60"
    offset += f" + TRY_CAST({minutes} AS INT))"
    local_timestamp = (
        f"TRY_CAST(regexp_extract({text}, '{timestamp_pattern}') AS TIMESTAMP)"
    )
    utc_timestamp = f"{local_timestamp} - to_minutes(coalesce({offset}, 0))"
    return _if_matches(text, timestamp_pattern + r"(Z|[+-]\d\d:?\d\d)?", utc_timestamp)


def ms_time(text: str) -> str:
    timestamp = f"make_timestamp(TRY_CAST({number(text)} * 1000 AS BIGINT))"
    return f"CASE WHEN {number(text)} > 2145916800000 THEN TIMESTAMP '2038-01-01' ELSE {timestamp} END"


def to_local_date(timestamp: str) -> str:
    return f"({timestamp} + INTERVAL 7 HOUR)::DATE"


def period_start(date: str) -> str:
    """Return the latest Monday, Wednesday or Friday on or before `date`."""
    return f"({date} - [0, 1, 0, 1, 0, 1, 2][isodow({date})])"


def normalize_name(name: str) -> str:
    return f"rtrim(lower(strip_accents({name})), ' ')"


def json_object(text: str) -> str:
    """Parse a string as JSON, returning null unless it is an object."""
    value = f"TRY_CAST({text} AS JSON)"
    return f"CASE WHEN json_type({value}) = 'OBJECT' THEN {value} END"


def extract_utm_param(url: str, name: str) -> str:
    query = f"regexp_extract(split_part({url}, '#', 1), '(?s)[?](.*)', 1)"
    pair = f"[p FOR p IN string_split({query}, '&') IF p GLOB '{name}=?*'][1]"
    value = f"replace(substr({pair}, {len(name) + 2}), '+', ' ')"
    escaped = rf"regexp_replace(replace({value}, '%', '%25'), '%25([0-9A-Fa-f]{{2}})', '%\1', 'g')"
    return f"url_decode({escaped})"
