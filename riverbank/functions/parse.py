"""Column expressions that read the bank's text exports.

Every parser returns NULL for text it cannot read, so a bad value never drops
or fails a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first date with optional leading zeros, e.g. 3/7/2025/ or 03/07/2025.
DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}/?\z"
# Day-first date and time, e.g. 3/7/2025/ 9:05:00, in four groups; any other text matches too, but fills none.
TIMESTAMP_PATTERN = r"(?s)^(?:(\d{1,2})/(\d{1,2})/(\d{4})/? (\d{1,2}:\d{1,2}:\d{1,2})|.*)\z"
# A plain decimal number with an optional sign.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _year_first(s: Column) -> Column:
    """`d/M/yyyy` text, with or without a last '/', as `yyyy-M-d`. Casts read that form many times
    faster than a date pattern is matched, and ledgers hold one such text per row."""
    day, month, year = [F.substring_index(F.substring_index(s, "/", n), "/", -1) for n in (1, 2, 3)]
    return F.concat_ws("-", year, month, day)


def day_first_date(c) -> Column:
    """`d/M/yyyy/` text to DATE: trim spaces, allow one trailing '/', and read
    day/month/four-digit year. Impossible dates and other text give NULL."""
    s = F.trim(_col(c))
    return F.when(s.rlike(DATE_PATTERN), _year_first(s).try_cast("date"))


def day_first_timestamp(c) -> Column:
    """`d/M/yyyy/ H:mm:ss` text to TIMESTAMP_NTZ: trim spaces, allow one '/' after the year, and
    read day/month/year hour:minute:second. Date-only, ISO, impossible and
    blank text give NULL. The session time zone (and its daylight-saving
    gaps) never changes a value. One replacement checks and rearranges the text, so that it is
    searched once."""
    return F.regexp_replace(F.trim(_col(c)), TIMESTAMP_PATTERN, "$3-$2-$1 $4").try_cast("timestamp_ntz")


def eu_number(c) -> Column:
    """`1.234,56` text to DOUBLE: drop every '.', turn ',' into '.', and keep
    the result only if it is a plain signed decimal. So `12.5` reads as 125."""
    s = F.replace(F.replace(_col(c), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def plain_number(c) -> Column:
    """Text holding a decimal number, surrounding spaces allowed, to DOUBLE."""
    s = F.trim(_col(c))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
