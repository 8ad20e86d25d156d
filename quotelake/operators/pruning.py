"""Prune a scan to the dates that another DataFrame needs.

A join on the date does not skip files by itself. A literal list or range of dates does: it prunes
partitions and, using file statistics, row groups.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quotelake.functions.dates import month_start
from quotelake.functions.quoting import is_in_list
from quotelake.operators.frames import create_local_dataframe
from quotelake.storage import materialize

MAX_LISTED_DAYS = 2_000

_EPOCH = date(1970, 1, 1)
_VALID_EPOCH_DAYS = range((date.min - _EPOCH).days, (date.max - _EPOCH).days + 1)


@dataclass(frozen=True)
class DateFilter:
    """A filter on either an explicit set of dates (`listed`) or an inclusive range of literals (`bounds`)."""

    listed: frozenset[date] = frozenset()
    bounds: tuple[Column, Column] | None = None

    @classmethod
    def of(cls, df: DataFrame, column: str = "trade_date") -> DateFilter:
        """Build a filter from a column's distinct dates.

        Falls back to a min/max range if there are too many, or if any is outside Python's date range.
        """
        days_df = df.select(F.unix_date(column).alias("day")).dropna().distinct()
        epoch_days = [
            row.day for row in days_df.orderBy("day").take(MAX_LISTED_DAYS + 1)
        ]
        if len(epoch_days) <= MAX_LISTED_DAYS and all(
            day in _VALID_EPOCH_DAYS for day in epoch_days
        ):
            return cls(frozenset(_EPOCH + timedelta(day) for day in epoch_days))
        return cls.between(epoch_days[0], days_df.agg(F.max("day")).first()[0])

    @classmethod
    def between(cls, start: int, end: int) -> DateFilter:
        """Build an inclusive range filter from `start` to `end`, given as days since the Unix epoch."""
        return cls(
            bounds=(
                F.date_from_unix_date(F.lit(start)),
                F.date_from_unix_date(F.lit(end)),
            )
        )

    def month_starts(self) -> DateFilter:
        """Return a filter with each date truncated to the first day of its month."""
        bounds = self.bounds and tuple(map(month_start, self.bounds))
        return DateFilter(frozenset(day.replace(day=1) for day in self.listed), bounds)

    def include(self, column: str = "trade_date") -> Column:
        """Return a predicate that is true where `column` matches this filter."""
        return (
            F.col(column).between(*self.bounds)
            if self.bounds
            else is_in_list(column, self.listed)
        )


def prune_by_dates(df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Filter `df` to the trade dates in `dates_df`. The range fallback may keep other dates too."""
    return df.filter(DateFilter.of(dates_df).include())


def materialize_with_days(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize `df` and collect its distinct trade dates in one pass. The calendar bounds their number."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, F.collect_set(F.unix_date("trade_date")).alias("days"))
    )
    days_df = create_local_dataframe(
        df.sparkSession, ([day] for day in observation.get["days"]), "day int"
    ).coalesce(1)
    return materialized, days_df.select(
        F.date_from_unix_date("day").alias("trade_date")
    )
