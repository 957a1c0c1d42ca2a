"""Day and hour buckets. Reports group by the compact bucket index and add labels after aggregating."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
# Four-hour dayparts in dashboard order; the first starts at 04:00.
DAYPARTS = ("Early Morning", "Morning", "Afternoon", "Evening", "Night", "Late Night")


def _label_at(labels: Sequence[str], index: Column) -> Column:
    # element_at on a literal array is treated as non-nullable, so it would return a label even for a null index.
    return F.try_element_at(F.lit(list(labels)), index)


@dataclass(frozen=True)
class AgingBuckets:
    """Buckets for days since a send: one for pre-send events, one per upper bound in `last_days`, one open-ended."""

    before_label: str
    last_days: tuple[int, ...]
    unknown_is_before: bool

    @property
    def labels(self) -> list[str]:
        """The names in order, such as "Pre-Campaign", "D0-D1", "D2-D7", ... "D90+"."""
        first_days = (0, *(day + 1 for day in self.last_days))
        ranges = [
            f"D{first}-D{last}" for first, last in zip(first_days, self.last_days)
        ]
        return [self.before_label, *ranges, f"D{self.last_days[-1]}+"]

    def order(self, days: Column) -> Column:
        """Return the 0-based bucket index. Nulls go to the first bucket if `unknown_is_before`, otherwise the last."""
        bucket = F.when(F.coalesce(days < 0, F.lit(self.unknown_is_before)), 0)
        for index, last_day in enumerate(self.last_days, start=1):
            bucket = bucket.when(days <= last_day, index)
        return bucket.otherwise(len(self.last_days) + 1)

    def label(self, order: Column) -> Column:
        return _label_at(self.labels, order + 1)


CAMPAIGN_AGING = AgingBuckets(
    "Pre-Campaign", (1, 7, 15, 30, 45, 60, 75, 90), unknown_is_before=False
)
MONTHLY_AGING = AgingBuckets("Old Campaign", (1, 7, 15, 30), unknown_is_before=True)


def daypart_order(hour: Column) -> Column:
    """Return the 1-based daypart index of an hour. A null hour maps to Late Night."""
    return F.when(hour >= 4, (hour / 4).cast("int")).otherwise(len(DAYPARTS))


def daypart_label(order: Column) -> Column:
    return _label_at(DAYPARTS, order)


def weekday_name(day_number: Column) -> Column:
    return _label_at(WEEKDAYS, day_number)


def hour_label(hour: Column) -> Column:
    """Format an hour in 12-hour notation: "12 AM", "1 AM", ... "11 PM"."""
    return F.concat(
        ((hour + 11) % 12 + 1).cast("string"), F.when(hour < 12, " AM").otherwise(" PM")
    )
