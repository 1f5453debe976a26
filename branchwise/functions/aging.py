"""Document age calculations and aging buckets."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_age_days(timestamp: Column, as_of: datetime) -> Column:
    """Return the age in calendar days: 23:00 yesterday is one day old at 01:00."""
    return F.datediff(F.lit(as_of.date()), timestamp.cast("date"))


def elapsed_age_days(timestamp: Column, as_of: datetime) -> Column:
    """Return the age in 24-hour periods, floored: 23:00 yesterday is zero days old at 01:00."""
    # Shift the day boundary to just after the as-of time so that this becomes a date difference.
    shift = as_of - datetime.combine(as_of.date(), time.min) + timedelta.resolution
    shifted = timestamp - F.expr(
        f"INTERVAL {shift // timedelta.resolution} MICROSECONDS"
    )
    return calendar_age_days(shifted, as_of) - 1


@dataclass(frozen=True)
class AgeBuckets:
    """Age ranges with exclusive lower and inclusive upper bounds; the last has no upper bound."""

    edges: tuple[int, ...]

    def __post_init__(self) -> None:
        if not self.edges or any(low >= high for low, high in pairwise(self.edges)):
            raise ValueError(
                f"age edges must be given in rising order, got {self.edges}"
            )

    @property
    def labels(self) -> list[str]:
        """Bucket labels in ascending age order, such as ``0-30`` and ``180+``."""
        return [f"{low}-{high}" for low, high in pairwise(self.edges)] + [
            f"{self.edges[-1]}+"
        ]

    def covers(self, age: Column) -> Column:
        """Return whether ``age`` falls in any bucket."""
        return age > self.edges[0]

    def label(self, age: Column) -> Column:
        """Return the bucket label for ``age``, or null if it is out of range."""
        (edge, name), *lower_buckets = reversed(list(zip(self.edges, self.labels)))
        bucket = F.when(age > edge, name)
        for edge, name in lower_buckets:
            bucket = bucket.when(age > edge, name)
        return bucket

    def position(self, label: Column) -> Column:
        """Return a sort key for bucket labels; lexicographic order would put ``180+`` second."""
        return F.array_position(F.lit(self.labels), label)
