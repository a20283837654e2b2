"""Date helpers shared by the loaders and metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_end(year: Column | str, month: Column | str) -> Column:
    """Last day of the month given by numeric year and month; NULL when either
    is NULL or out of range (guarded so ``make_date`` never raises)."""
    y, m = _col(year), _col(month)
    ok = y.between(1, 9999) & m.between(1, 12)
    return F.when(ok, F.last_day(F.make_date(y.cast("int"), m.cast("int"), F.lit(1))))


def month_end_of_text(yyyy_mm: Column | str) -> Column:
    """Month end of a 'yyyy-MM' text, NULL when it does not parse."""
    return F.last_day(F.try_to_date(F.concat(_col(yyyy_mm), F.lit("-01")), "yyyy-MM-dd"))


def months_between_ends(later: Column | str, earlier: Column | str) -> Column:
    """Whole months from the month of ``earlier`` to the month of ``later``."""
    lat, ear = _col(later), _col(earlier)
    return (
        (F.year(lat) - F.year(ear)) * 12 + (F.month(lat) - F.month(ear))
    ).cast("bigint")


def previous_month_end(run_date: Column | str) -> Column:
    """Last day of the month before ``run_date``."""
    return F.last_day(F.add_months(F.trunc(_col(run_date), "month"), -1))
