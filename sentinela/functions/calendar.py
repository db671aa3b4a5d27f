"""Calendar helpers on zone-free timestamps (``timestamp_ntz``).

None of these depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentinela import rules

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"


def hour_start(t: Column) -> Column:
    """The timestamp cut to the start of its hour, still zone-free."""
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def hour_number(t: Column) -> Column:
    """Whole hours since 1970-01-01 00:00 of a wall-clock timestamp."""
    return F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(t)


def iso_text(t: Column) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss`` text of a timestamp."""
    return F.date_format(t, ISO_SECONDS)


def month_abbreviation(month: Column) -> Column:
    """Portuguese three-letter month name of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(x) for x in rules.MONTH_ABBREVIATIONS]), month)


def weekday_abbreviation(d: Column) -> Column:
    """Portuguese three-letter weekday name of a date (Sunday 'Dom')."""
    return F.element_at(F.array(*[F.lit(x) for x in rules.WEEKDAY_ABBREVIATIONS]), F.dayofweek(d))


def birth_date(text: Column) -> Column:
    """Birth date from ``yyyy-MM-dd``, else ``dd/MM/yyyy``, else ``MM/dd/yyyy``."""
    return F.coalesce(
        F.try_to_date(text, "yyyy-MM-dd"),
        F.try_to_date(text, "dd/MM/yyyy"),
        F.try_to_date(text, "MM/dd/yyyy"),
    )


def age_in_years_approx(birth: Column, as_of: Column) -> Column:
    """Whole years as floor(days / 365.25)."""
    return F.floor(F.datediff(as_of, birth) / F.lit(365.25)).cast("int")


def age_at(birth: Column, t: Column) -> Column:
    """Year difference, minus one when the event precedes the birthday."""
    before = (F.month(t) < F.month(birth)) | (
        (F.month(t) == F.month(birth)) & (F.dayofmonth(t) < F.dayofmonth(birth))
    )
    return (F.year(t) - F.year(birth) - F.when(before, 1).otherwise(0)).cast("int")
