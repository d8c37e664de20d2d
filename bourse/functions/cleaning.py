"""Value cleaning at the feed boundary: NaN, infinities, dates and run stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bourse.schemas import RUN_HOUR

_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True for a number that is neither NULL, NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(_INF)) & (c != F.lit(-_INF))


def finite_or_null(c) -> Column:
    """The value itself when finite, else NULL (NaN and infinities become NULL)."""
    c = _col(c)
    return F.when(is_finite(c), c)


def not_nan(c) -> Column:
    """NULL for NaN, the value otherwise (infinities kept)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def whole_volume(c) -> Column:
    """A float share count as a whole number, truncated toward zero; NULL for NULL, NaN or overflow."""
    c = _col(c)
    return F.when(~F.isnan(c), c).try_cast("long")


def iso_date(c) -> Column:
    """An ISO ``yyyy-mm-dd`` text as a DATE; NULL when empty, NULL or not a valid date."""
    c = _col(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def run_time(run_date) -> Column:
    """The scheduled run instant of a run date (its date at 19:00:00, no time zone)."""
    return _col(run_date).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(RUN_HOUR))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
