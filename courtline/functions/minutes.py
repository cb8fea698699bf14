"""Box-score minutes: ``'16:19'`` to 16.32 as a column expression.

The parser runs JVM-side on whole columns (no Python UDF).  A value is
malformed when it is neither empty, a plain decimal number, nor ``M:S`` with
both parts integers; a malformed value rejects its whole game.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with an optional sign and surrounding white space.
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
# An integer with an optional sign and surrounding white space.
PLAIN_INTEGER = r"^\s*[+-]?[0-9]+\s*$"

# The usual form: up to three digits of minutes and two of seconds.
USUAL = r"^[0-9]{1,3}:[0-9]{1,2}\z"

_WIDE = "decimal(20,6)"


def _minutes_and_seconds(text: Column) -> Column:
    parts = F.split(text, ":", -1)
    mins = F.get(parts, 0)
    secs = F.get(parts, 1)
    ok = (
        (F.size(parts) == 2)
        & mins.rlike(PLAIN_INTEGER)
        & secs.rlike(PLAIN_INTEGER)
    )
    value = F.trim(mins).try_cast(_WIDE) + F.trim(secs).try_cast(_WIDE) / F.lit(60)
    return F.when(ok, value)


def _usual_minutes(text: Column) -> Column:
    """Minutes of text in the usual form, in whole numbers: a third or two thirds of a hundredth never tie."""
    seconds = F.substring_index(text, ":", 1).cast("int") * 60 + F.substring_index(text, ":", -1).cast("int")
    hundredths = F.floor((seconds * 10 + 3) / 6)
    return (hundredths.cast("decimal(6,0)") * F.lit(Decimal("0.01"))).cast("decimal(6,2)")


def parse_minutes(text: Column) -> Column:
    """Decimal minutes, DECIMAL(6,2); NULL for NULL, empty or malformed text."""
    plain = F.when(text.rlike(PLAIN_NUMBER), F.trim(text).try_cast(_WIDE))
    raw = F.when(text.contains(":"), _minutes_and_seconds(text)).otherwise(plain)
    return F.when(text.rlike(USUAL), _usual_minutes(text)).otherwise(F.round(raw, 2).try_cast("decimal(6,2)"))


def minutes_malformed(text: Column) -> Column:
    """True when non-empty text does not parse (or does not fit DECIMAL(6,2))."""
    return (
        text.isNotNull()
        & (text != F.lit(""))
        & ~text.rlike(USUAL)
        & parse_minutes(text).isNull()
    )
