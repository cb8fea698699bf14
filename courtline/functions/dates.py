"""Date parsing for the two formats the feeds use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# 'APR 14, 2024'; the month abbreviation may be in any case.
MONTH_NAME_DATE = r"^[A-Za-z]{3} [0-9]{2}, [0-9]{4}$"


def parse_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` to DATE; NULL when the text is not a valid date in that form."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def parse_month_name_date(text: Column) -> Column:
    """``MMM dd, yyyy`` (month in any case) to DATE; NULL otherwise."""
    return F.when(text.rlike(MONTH_NAME_DATE), F.try_to_date(text, "MMM dd, yyyy"))


def parse_feed_date(text: Column) -> Column:
    """Either feed format to DATE; NULL when neither parses."""
    return F.coalesce(parse_iso_date(text), parse_month_name_date(text))
