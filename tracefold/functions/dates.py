"""Date texts of log messages and occurrence keys.

Producers print ``yyyy-MM-dd hh:mm:ss,SSS``: a 12-hour clock with no AM/PM
mark, so 09:30 and 21:30 print alike and hours 0 and 12 both print ``12``.
Reading such a text back follows the lenient rules of ``java.text`` parsing:
leading digit groups are read, trailing text is ignored, hour 12 reads as 0,
fields that overflow roll over (hour 13 is 1 PM, 30 February is 2 March) and a
short fraction is a count of milliseconds (``,5`` is 5 ms).

The lenient reader is column arithmetic, not a date parser: it extracts the
seven digit groups with one anchored regex and adds them up as microseconds
from the first day of the year. Field widths are bounded so that no key can
overflow a column and fail a job; a key whose fields are wider than the bounds
reads as null.

All texts are in UTC. Formatting goes through ``date_format``, which uses the
session time zone, so sessions that format or parse must run in UTC (see
:func:`tracefold.session.use_utc`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date pattern of the original producer: 12-hour clock, no AM/PM mark.
PRODUCER_PATTERN_12H = "yyyy-MM-dd hh:mm:ss,SSS"
# Unambiguous variant with true hours.
PATTERN_24H = "yyyy-MM-dd HH:mm:ss,SSS"

# year-month-day hour:minute:second,millis at the start of the text.
_LENIENT_FIELDS = r"^(\d{1,4})-(\d{1,4})-(\d{1,4}) (\d{1,6}):(\d{1,8}):(\d{1,8}),(\d{1,9})"
_STRICT_24H = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}$"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_MILLI = 1_000


def format_12h(ts: Column) -> Column:
    """Producer date text of a timestamp (12-hour clock, no AM/PM)."""
    return F.date_format(ts, PRODUCER_PATTERN_12H)


def format_24h(ts: Column) -> Column:
    """Date text with a 24-hour clock."""
    return F.date_format(ts, PATTERN_24H)


def evaluated_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parse_lenient_12h(text: Column) -> Column:
    """Timestamp read leniently from a 12-hour date text; null when it does not parse.

    One anchored regex extracts the leading date (empty when the text does
    not start with one) and one split yields its seven digit groups.
    """
    return evaluated_once(F.split(F.regexp_extract(text, _LENIENT_FIELDS, 0), r"[^0-9]+"), _time_of_fields)


def _time_of_fields(parts: Column) -> Column:
    """Timestamp of seven digit groups; null for any other number of them."""

    def field(i: int) -> Column:
        return F.get(parts, i).cast("bigint")

    year, month, day = field(0), field(1), field(2)
    hour = field(3)
    hour = F.when(hour == 12, F.lit(0).cast("bigint")).otherwise(hour)
    first_of_year = F.make_date(year.cast("int"), F.lit(1), F.lit(1))
    date = F.date_add(F.add_months(first_of_year, (month - 1).cast("int")), (day - 1).cast("int"))
    micros = (
        F.unix_date(date).cast("bigint") * _MICROS_PER_DAY
        + hour * _MICROS_PER_HOUR
        + field(4) * _MICROS_PER_MINUTE
        + field(5) * _MICROS_PER_SECOND
        + field(6) * _MICROS_PER_MILLI
    )
    return F.when(F.size(parts) == 7, F.timestamp_micros(micros))


def parse_strict_24h(text: Column) -> Column:
    """Timestamp of an exact ``yyyy-MM-dd HH:mm:ss,SSS`` text; null for anything else."""
    return F.when(
        F.regexp_like(text, F.lit(_STRICT_24H)),
        F.try_to_timestamp(text, F.lit(PATTERN_24H)),
    )
