"""Date and time expressions. All timestamps are `timestamp_ntz` in UTC unless stated otherwise."""

from datetime import date, datetime, timedelta

from tallyhouse.functions.numbers import number
from tallyhouse.functions.sql import code_to_label, literal

_DATE_REGEX = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_REGEX = r"T\d\d:\d\d:\d\d(?:\.\d+)?"
DATE_PATTERN = rf"^ *{_DATE_REGEX} *\z"
UTC_TIME_PATTERN = rf"^ *{_DATE_REGEX}{_TIME_REGEX}Z? *\z"
OFFSET_TIME_PATTERN = rf"^ *{_DATE_REGEX}{_TIME_REGEX}[+-]\d\d:?\d\d *\z"

MS_PER_DAY = 86_400_000
EARLIEST_MS = -62_135_596_800_000  # 0001-01-01
LATEST_MS = 2_145_916_800_000  # 2038-01-01, the sentinel for an open-ended range
SERIAL_DATE_EPOCH = "TIMESTAMP_NTZ'1899-12-30 00:00:00'"
SERIAL_DATE_RANGE = (-693_593, 2_958_465)  # years 1 to 9999

# Ad accounts are topped up on Monday, Wednesday and Friday. Maps weekday to number of days funded.
FUNDING_PERIOD_DAYS = {0: 2, 2: 2, 4: 3}


def _from_epoch_micros(micros: str) -> str:
    return f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ'1970-01-01 00:00:00')"


def parse_iso_date(text: str) -> str:
    """Parse `YYYY-MM-DD` as a date; null if invalid."""
    return f"if({text} RLIKE {literal(DATE_PATTERN)}, try_cast({text} AS date), NULL)"


def iso_time(text: str) -> str:
    """Parse `YYYY-MM-DDThh:mm:ss`, with optional fraction and offset, to UTC; null if invalid."""
    # A cast to timestamp_ntz would drop an offset instead of applying it.
    utc_timestamp = _from_epoch_micros(f"unix_micros(try_cast({text} AS timestamp))")
    return (
        f"CASE WHEN {text} RLIKE {literal(UTC_TIME_PATTERN)} THEN try_cast({text} AS timestamp_ntz)"
        f" WHEN {text} RLIKE {literal(OFFSET_TIME_PATTERN)} THEN {utc_timestamp} END"
    )


def iso_date_between(text: str, start_date: date, end_date: date) -> str:
    """Build an inclusive range filter for date strings."""
    exact_filter = (
        f"{parse_iso_date(text)} BETWEEN {literal(start_date)} AND {literal(end_date)}"
    )
    return f"({_date_prefix_pushdown_filter(text, start_date, end_date)} AND {exact_filter})"


def iso_time_between(text: str, start: datetime, end: datetime) -> str:
    """Build an inclusive range filter for timestamp strings.

    The pushdown range is padded because a UTC offset can shift the date by one day.
    """
    exact_filter = f"{iso_time(text)} BETWEEN {literal(start)} AND {literal(end)}"
    start_date = start.date() - timedelta(days=1)
    end_date = end.date() + timedelta(days=1)
    return f"({_date_prefix_pushdown_filter(text, start_date, end_date)} AND {exact_filter})"


def on_or_after_pushdown_filter(text: str, local_date: date) -> str:
    """Build a coarse pushdown filter keeping all date or timestamp strings from `local_date` on."""
    return f"({text} >= '{local_date - timedelta(days=2)}' OR startswith({text}, ' '))"


def _date_prefix_pushdown_filter(text: str, start_date: date, end_date: date) -> str:
    """Compare unparsed strings so the filter is pushed down to Parquet and can skip old files."""
    in_range = f"{text} >= '{start_date}' AND {text} < '{end_date + timedelta(days=1)}'"
    return f"({in_range} OR startswith({text}, ' '))"


def ms_time(text: str) -> str:
    """Parse epoch milliseconds as a timestamp, capped at 2038-01-01; null if invalid."""
    micros = f"bigint(rint(least(try_cast({text} AS double), {LATEST_MS}) * 1000))"
    return f"if({number(text)} >= {EARLIEST_MS}, {_from_epoch_micros(micros)}, NULL)"


def serial_time(text: str) -> str:
    """Parse a spreadsheet serial date as a timestamp, to the nearest second; null if invalid."""
    min_serial, max_serial = SERIAL_DATE_RANGE
    seconds = f"bigint(round(try_cast({text} AS double) * 86400))"
    timestamp = f"timestampadd(SECOND, {seconds}, {SERIAL_DATE_EPOCH})"
    return (
        f"if({number(text)} BETWEEN {min_serial} AND {max_serial}, {timestamp}, NULL)"
    )


def to_local_time(timestamp: str, utc_offset_hours: int) -> str:
    return f"({timestamp} + INTERVAL {utc_offset_hours:d} HOURS)"


def to_local_date(timestamp: str, utc_offset_hours: int) -> str:
    return f"date({to_local_time(timestamp, utc_offset_hours)})"


def start_of_day(day: str, utc_offset_hours: int = 0) -> str:
    """Return the UTC timestamp of local midnight on `day` for the given UTC offset."""
    midnight = f"cast({day} AS timestamp_ntz)"
    return to_local_time(midnight, -utc_offset_hours) if utc_offset_hours else midnight


def epoch_ms(day: str, utc_offset_hours: int = 0) -> str:
    """Convert a date to epoch milliseconds at local midnight, the date format sheets expect."""
    return f"(unix_date({day}) * {MS_PER_DAY}L - ({utc_offset_hours * MS_PER_DAY // 24:d}))"


def hours_between(start: str, end: str) -> str:
    # Avoid timestampdiff, which converts both timestamps using the session time zone.
    return f"(double(cast({end} - {start} AS decimal(18, 6))) / 3600)"


def week_start(day: str) -> str:
    """Return the Monday on or before `day`."""
    return f"date_sub({day}, weekday({day}))"


def funding_period_start(day: str) -> str:
    """Return the start date of the funding period containing `day`."""
    day_offsets = (
        str(n) for length in FUNDING_PERIOD_DAYS.values() for n in range(length)
    )
    return f"date_sub({day}, get(array({', '.join(day_offsets)}), weekday({day})))"


def funding_period_days(start_date: str) -> str:
    """Return the length in days of the funding period starting on `start_date`, or null if none."""
    return code_to_label(f"weekday({start_date})", FUNDING_PERIOD_DAYS)
