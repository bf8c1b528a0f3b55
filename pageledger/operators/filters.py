"""Day ranges and dimension filters over the page-view fact table."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageledger.config import MAX_RANGE_DAYS, check_dimension
from pageledger.functions.text import clamp_text

Pair = tuple[str, str | None]

# Named ranges of the dashboard, as (days back to the start, days back to the end).
PRESETS: dict[str, tuple[int, int]] = {
    "today": (0, 0),
    "yesterday": (1, 1),
    "last7": (6, 0),
    "last28": (27, 0),
}


@dataclass(frozen=True)
class DayRange:
    start: date
    end: date

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1


def resolve_range(
    today: date,
    start: date | None = None,
    end: date | None = None,
    preset: str | None = None,
    max_days: int | None = MAX_RANGE_DAYS,
) -> DayRange:
    """Inclusive day range of a report.

    A preset wins over explicit bounds. Otherwise a missing end is today, a
    missing start is six days before the end, a start after the end collapses
    to the end, and a range longer than ``max_days`` keeps its last days.
    """
    if preset is not None:
        back_start, back_end = PRESETS[preset]
        return DayRange(today - timedelta(days=back_start), today - timedelta(days=back_end))
    end = end or today
    start = start or end - timedelta(days=6)
    if start > end:
        start = end
    if max_days is not None and (end - start).days + 1 > max_days:
        start = end - timedelta(days=max_days - 1)
    return DayRange(start, end)


def scan_range(pv: DataFrame, day_range: DayRange) -> DataFrame:
    """Rows whose day lies in the range; a partition filter on day-partitioned tables."""
    return pv.where(F.col("day").between(F.lit(day_range.start), F.lit(day_range.end)))


def _equals(dimension: str, value: str | None) -> Column:
    check_dimension(dimension)
    if value is None:
        return F.col(dimension).isNull()
    return F.col(dimension) == F.lit(clamp_text(value))


def include_filter(pv: DataFrame, pairs: Iterable[Pair]) -> DataFrame:
    """Keep rows equal on every (dimension, value) pair.

    Values compare exactly after the 512-unit cut; NULL equals no text, so the
    labels '(direct)' and '(unknown)' match nothing. A value of None selects
    the NULL bucket. Two values of one dimension keep no rows.
    """
    conds = [_equals(d, v) for d, v in pairs]
    return pv.where(reduce(lambda a, b: a & b, conds)) if conds else pv


def exclude_filter(pv: DataFrame, pairs: Iterable[Pair]) -> DataFrame:
    """Remove rows equal to any (dimension, value) pair, keeping NULLs of that dimension."""
    conds = []
    for dimension, value in pairs:
        check_dimension(dimension)
        if value is None:
            conds.append(F.col(dimension).isNotNull())
        else:
            conds.append(~F.col(dimension).eqNullSafe(F.lit(clamp_text(value))))
    return pv.where(reduce(lambda a, b: a & b, conds)) if conds else pv


def narrow(
    pv: DataFrame,
    day_range: DayRange,
    include: Iterable[Pair] = (),
    exclude: Iterable[Pair] = (),
) -> DataFrame:
    """Range scan, then include and exclude filters: the common front of every report."""
    return exclude_filter(include_filter(scan_range(pv, day_range), include), exclude)
