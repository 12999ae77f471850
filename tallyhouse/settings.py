"""The business rules that jobs take as parameters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta


@dataclass(frozen=True)
class Settings:
    """Company-specific configuration and the run date. Reports never read the system clock."""

    today: date
    """The run date in the local time zone."""
    utc_offset_hours: int = 7

    excluded_tag: int = 64
    """Orders with this tag are excluded from reports."""
    unclosed_statuses: Sequence[int] = (0, 6, 7)
    """Order statuses that do not count toward sales: new, cancelled and removed."""
    minor_unit_currencies: Sequence[str] = ("USD", "KHR")
    """Currencies that the point-of-sale system stores in minor units (hundredths)."""

    report_days: int = 7
    """Number of days before today that the daily reports cover."""
    overview_counts_spend_once: bool = False
    """If false, the overview counts a team's spend once per region, like the market report."""
    funding_report_days: int = 14
    lookback_days: int = 3
    """Number of days of prior spend used to size a funding period's top-up."""
    restatement_days: int = 3
    sheet_change_days: int = 7
    """Sheets with a modification timestamp load only rows changed within this many days."""

    source_aliases: Mapping[str, str] = field(default_factory=dict)
    """Maps order accounts to fixed order source ids."""
    source_display_names: Mapping[str, str] = field(default_factory=dict)
    """Display name overrides for order sources in the catalog."""
    exempt_pages: Sequence[str] = ()
    """Pages that may be advertised without being an order source."""
    excluded_search_teams: Sequence[str] = ()
    """Teams whose search-ad accounts are not fetched."""
    main_shop_id: str | None = None
    """The catalog's default shop for pages that match no shop."""

    file_rows: int = 50_000
    """Target rows per file in a table's largest partition; determines the bucket count."""
    cohort_rows: int = 5_000
    """Minimum number of keys per partition for tables that are not partitioned by date."""
    task_values: int = 10_000_000
    """Approximate maximum values (rows * columns) per upsert task; determines the task count."""

    def days_ago(self, days: int) -> date:
        return self.today - timedelta(days=days)

    def utc_time(self, day: date, hour: int = 0) -> datetime:
        """Convert a local `day` and `hour` to a UTC datetime."""
        return datetime.combine(day, time()) + timedelta(
            hours=hour - self.utc_offset_hours
        )


SAMPLE_SETTINGS = Settings(
    today=date(2025, 3, 19),
    source_aliases={"mkp_1001": "3000000003", "mkp_1002": "3000000008"},
    source_display_names={"210000000000000": "Main page"},
    exempt_pages=("220000000000000",),
    excluded_search_teams=("Team M0",),
    main_shop_id="7100001",
)
"""Settings for a fictional seller with a fixed run date; the default for trial runs."""
