"""Dates: release-date text and UTC days of fetch times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The store writes release dates as '1 Feb, 2021': a day of one or two digits, an English
# month abbreviation, a comma and a four-digit year. Nothing else is a date.
RELEASE_DATE_FORM = r"^[0-9]{1,2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec), [0-9]{4}$"
RELEASE_DATE_PATTERN = "d MMM, yyyy"


def parse_release_date(text: Column) -> Column:
    """'1 Feb, 2021' to a date; other forms, impossible dates and NULL give NULL."""
    return F.when(
        text.rlike(RELEASE_DATE_FORM), F.try_to_date(text, RELEASE_DATE_PATTERN)
    )


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
