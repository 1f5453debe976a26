"""Business settings for a report run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta
from typing import Any

from branchwise.functions.aging import AgeBuckets

# The source system's built-in status codes for return headers and lines.
STANDARD_STATUSES = {
    702: "Open",
    974: "Shipped",
    975: "Vouched",
    976: "Canceled",
    977: "Held",
}


@dataclass(frozen=True)
class Settings:
    """Run configuration that does not come from the input tables.

    Branch codes, site names and price rules are data: see ``address_book`` and ``price_rules``.

    Attributes:
        as_of: Timezone-naive reference time for all ages. Reports never read the system clock.
        age_edges: Boundaries of the aging buckets, in days.
        stuck_after_days: Age at which a shipped but unfinished transfer counts as stuck.
        report_years: Columns of the yearly pivot tables; ``None`` infers the years from the data.
        history_start: Start date for trends and backfills.
        return_statuses: Labels for supplier return status codes. A line is included only if both
            its own status and its header's status are mapped.
        finished_statuses: Terminal statuses, in which a return line needs no further action.
        excluded_items: Items that are never priced.
        withheld_sites: Sites whose stock is costed but not priced.
        default_cost_share: Cost as a fraction of the offer price when no price rule matches.
        minimum_margin: Minimum margin required to sell stock that is not on the offer list.
        idle_after_days: Days without a quote after which stock counts as idle.
        strict_order_dates: Whether an unparseable order date fails the sales run. An unparseable
            date in a quote is always an error.
        file_format: Output format of the weekly jobs: ``parquet``, or ``csv`` for spreadsheets.
    """

    as_of: datetime
    age_edges: tuple[int, ...] = (0, 30, 60, 90, 180)
    stuck_after_days: int = 7
    report_years: tuple[int, ...] | None = None
    history_start: date = date(2021, 1, 1)
    return_statuses: Mapping[int, str] = field(default_factory=STANDARD_STATUSES.copy)
    finished_statuses: tuple[int, ...] = (974, 975, 976)
    excluded_items: tuple[str, ...] = ()
    withheld_sites: tuple[str, ...] = ()
    default_cost_share: float = 0.9
    minimum_margin: float = 10.0
    idle_after_days: int = 180
    strict_order_dates: bool = False
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError(
                "as_of is a wall-clock time like those in the extracts: omit the zone"
            )

    @classmethod
    def from_json(cls, as_of: datetime, values: Mapping[str, Any]) -> Settings:
        """Build settings from a parsed JSON object whose keys are attribute names."""
        kwargs = {
            name: tuple(v) if isinstance(v, list) else v for name, v in values.items()
        }
        if "history_start" in kwargs:
            kwargs["history_start"] = date.fromisoformat(kwargs["history_start"])
        if "return_statuses" in kwargs:
            kwargs["return_statuses"] = {
                int(k): v for k, v in kwargs["return_statuses"].items()
            }
        return cls(as_of, **kwargs)

    @property
    def age_buckets(self) -> AgeBuckets:
        return AgeBuckets(self.age_edges)

    @property
    def training_cutoff(self) -> datetime:
        """Start of the as-of year. Models train on earlier data and predict from this time on."""
        return datetime(self.as_of.year, 1, 1)

    def last_week(self) -> Settings:
        """Return the settings for the previous weekly run."""
        return replace(self, as_of=self.as_of - timedelta(weeks=1))


# Sample company settings, used by queries called without explicit settings. The CLI starts
# from the class defaults instead, so it applies no exclusions unless configured to.
DEFAULT_SETTINGS = Settings(
    as_of=datetime(2025, 6, 25, 12),
    report_years=(2021, 2022, 2023, 2024, 2025),
    excluded_items=("QXA-W7730",),
    withheld_sites=("NURROWEN",),
)
