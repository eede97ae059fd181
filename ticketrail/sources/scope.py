"""Store and date filters that define a job's scope."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def _build_range_condition(
    column: Column, lower_bound: object, upper_bound: object
) -> Column:
    condition = F.lit(True)
    if lower_bound is not None:
        condition &= column >= lower_bound
    if upper_bound is not None:
        condition &= column <= upper_bound
    return condition


@dataclass(frozen=True)
class Dates:
    """Business dates from `first` to `last` inclusive, excluding those in `skip`. Both bounds are optional."""

    first: date | None = None
    last: date | None = None
    skip: tuple[date, ...] = ()

    def condition(self) -> Column:
        """Return a predicate matching rows whose `business_date` is in scope."""
        column = F.col("business_date")
        in_range = _build_range_condition(column, self.first, self.last)
        return in_range & ~column.isin(*self.skip) if self.skip else in_range


@dataclass(frozen=True)
class Stores:
    """Store keys from `first` to `last` inclusive, restricted to those in `only` if set. Both bounds are optional."""

    first: int | None = None
    last: int | None = None
    only: tuple[int, ...] | None = None

    def condition(self) -> Column:
        """Return a predicate matching rows whose `store_key` is in scope."""
        column = F.col("store_key")
        in_range = _build_range_condition(column, self.first, self.last)
        return (
            in_range if self.only is None else in_range & column.isin(list(self.only))
        )

    def __contains__(self, key: int) -> bool:
        in_range = (self.first is None or self.first <= key) and (
            self.last is None or key <= self.last
        )
        return in_range and (self.only is None or key in self.only)


ALL_DATES = Dates()
ALL_STORES = Stores()
