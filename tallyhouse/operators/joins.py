"""Lookup joins that tolerate skewed join keys.

None of these joins forces a broadcast. Spark broadcasts the lookup table if its measured size
allows. Otherwise it shuffles both sides, and adaptive query execution (AQE) splits skewed
partitions across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyhouse.functions.sql import quoted
from tallyhouse.operators.frames import project

_BIN_DAYS = 32
_FIRST_BIN = date(2000, 1, 1)
_LAST_BIN = date(2038, 1, 1)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    where: str = "true",
) -> DataFrame:
    """Run an inner, left, semi or anti join on same-named columns, preserving column order.

    `where` is an additional join condition that may reference columns from both sides.
    """
    join_keys = [key] if isinstance(key, str) else key
    key_aliases = {f"_key_{name}": quoted(name) for name in join_keys}
    # AQE handles skew only if the join itself shuffles both sides. A table just grouped by the
    # join key would skip its shuffle, so wrap the key in a no-op expression to force one.
    lookup_df = project(
        table,
        "*",
        **{alias: f"greatest({name}, {name})" for alias, name in key_aliases.items()},
    )
    equality_op = "<=>" if nulls_match else "="
    conditions = [
        f"{name} {equality_op} {quoted(alias)}" for alias, name in key_aliases.items()
    ]
    return rows.join(
        lookup_df.drop(*join_keys), F.expr(" AND ".join([*conditions, where])), how
    ).drop(*key_aliases)


def point_in_time_join(
    rows: DataFrame,
    periods: DataFrame,
    key: str,
    event_time: str,
    horizon: date = _LAST_BIN,
) -> DataFrame:
    """Left-join each row to the periods with the same `key` and `from_at <= event_time < until_at`.

    Unmatched rows get nulls, and rows in overlapping periods appear once per match. Periods are
    exploded into the roughly monthly bins they cover. Joining on key and bin compares each row with
    only one month of periods, regardless of the length of the key's history.

    All times after `horizon` share one bin. This does not affect the result, but with many
    open-ended periods, setting it to today avoids exploding them into years of future bins.
    """
    is_numeric = isinstance(periods.schema["from_at"].dataType, NumericType)
    min_day, max_day = ((day - date(1970, 1, 1)).days for day in (_FIRST_BIN, horizon))

    def to_bin_expr(time_expr: str) -> str:
        day = f"bigint({time_expr})" if is_numeric else f"unix_date(date({time_expr}))"
        return f"least(greatest({day}, {min_day}), {max_day}) div {_BIN_DAYS}"

    bins_sql = f"explode(sequence({to_bin_expr('from_at')}, {to_bin_expr('until_at')}))"
    binned_periods = project(periods.filter("from_at < until_at"), "*", _bin=bins_sql)
    binned_rows = project(rows, "*", _bin=to_bin_expr(event_time))
    range_condition = f"from_at <= {event_time} AND {event_time} < until_at"
    return lookup(
        binned_rows, binned_periods, [key, "_bin"], where=range_condition
    ).drop("from_at", "until_at", "_bin")
