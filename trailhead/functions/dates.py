"""Wall-clock date parsing for the text dates found in exports.

Exports carry dates as text in several layouts. Each supported layout is
recognised by a regular expression over the whole text and its parts are
rewritten into one canonical text that a single ``try_cast`` to
``timestamp_ntz`` reads. That keeps parsing independent of the session time
zone (no daylight-saving shifts), gives null for impossible dates such as
``2/30/2023`` instead of raising, and stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English month abbreviations, in calendar order (matched case-insensitively).
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


@dataclass(frozen=True)
class DateLayout:
    """One accepted text layout of a date.

    ``regex`` must match the whole text; ``canonical`` rewrites a match into
    ``y-M-d H:m:s`` text (a ``regexp_replace`` template over the regex's
    groups), which one strict cast then reads. ``month_name`` layouts start
    with a three-letter month, looked up in :data:`MONTH_ABBREVIATIONS`.
    Layouts without a time part give midnight.
    """

    name: str
    regex: str
    canonical: str
    has_time: bool = False
    month_name: bool = False


ISO_DATETIME = DateLayout("yyyy-MM-dd HH:mm:ss", r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2})\z", "$1 $2", has_time=True)
ISO_T_DATETIME = DateLayout("yyyy-MM-ddTHH:mm:ss", r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})\z", "$1 $2", has_time=True)
US_DATETIME = DateLayout("M/d/yyyy H:mm", r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z", "$3-$1-$2 $4:$5:00", has_time=True)
US_DATE = DateLayout("M/d/yyyy", r"^(\d{1,2})/(\d{1,2})/(\d{4})\z", "$3-$1-$2 00:00:00")
COMPACT_DATE = DateLayout("yyyyMMdd", r"^(\d{4})(\d{2})(\d{2})\z", "$1-$2-$3 00:00:00")
MONTH_NAME_DATE = DateLayout("MMM d yyyy", r"^([A-Za-z]{3}) (\d{1,2}) (\d{4})\z", "$3-{month}-$2 00:00:00", month_name=True)
ISO_MINUTE = DateLayout("yyyy-MM-dd HH:mm", r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2})\z", "$1 $2:00", has_time=True)
MONTH_NAME_DAY2 = DateLayout("MMM dd yyyy", r"^([A-Za-z]{3}) (\d{2}) (\d{4})\z", "$3-{month}-$2 00:00:00", month_name=True)

# The layouts of activity export dates, tried in this order.
ACTIVITY_LAYOUTS = (ISO_DATETIME, ISO_T_DATETIME, US_DATETIME, US_DATE, COMPACT_DATE, MONTH_NAME_DATE)


def _month_number(c: Column) -> Column:
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.array_position(months, F.lower(F.substring(c, 1, 3))).cast("string")


def _canonical(c: Column, layout: DateLayout) -> Column:
    if layout.canonical == "$1 $2" and layout.regex.startswith(r"^(\d{4}-\d{2}-\d{2})") and layout.regex.endswith(r"(\d{2}:\d{2}:\d{2})\z"):
        return c  # already ISO; the cast reads both separators
    if layout.month_name:
        before, after = layout.canonical.split("{month}")
        return F.concat(F.regexp_replace(c, layout.regex, before), _month_number(c), F.regexp_replace(c, layout.regex, after))
    return F.regexp_replace(c, layout.regex, layout.canonical)


def layout_index(c: Column, layouts=ACTIVITY_LAYOUTS) -> Column:
    """Position in ``layouts`` of the first layout the whole text matches, or null."""
    expr = None
    for i, layout in enumerate(layouts):
        expr = F.when(c.rlike(layout.regex), F.lit(i)) if expr is None else expr.when(c.rlike(layout.regex), F.lit(i))
    return expr


def parse_wall_clock(c: Column | str, layouts=ACTIVITY_LAYOUTS) -> Column:
    """Wall-clock timestamp (no time zone) of a text date in any of ``layouts``.

    The whole text must match a layout; anything else (junk, impossible
    dates such as ``2/30/2023``, surrounding spaces) gives null. The text is
    rewritten to one canonical form and cast once, so the result does not
    depend on the session time zone and never raises.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = None
    for layout in layouts:
        canon = _canonical(c, layout)
        text = F.when(c.rlike(layout.regex), canon) if text is None else text.when(c.rlike(layout.regex), canon)
    return text.try_cast("timestamp_ntz")


def with_wall_clock(df: DataFrame, source: str, target: str, layouts=ACTIVITY_LAYOUTS) -> DataFrame:
    """``df`` with ``target`` = :func:`parse_wall_clock` of text column ``source``.

    The time comes out of a generator that gives one row for each. Spark doesn't push filters through
    one, so each text is parsed once, however many later conditions are on its time.
    """
    return df.select(*[F.col(f"`{c}`") for c in df.columns], F.stack(F.lit(1), parse_wall_clock(F.col(source), layouts)).alias(target))


def has_time_part(c: Column | str, layouts=ACTIVITY_LAYOUTS) -> Column:
    """True when the first layout the text matches carries a clock time."""
    c = F.col(c) if isinstance(c, str) else c
    timed = [i for i, layout in enumerate(layouts) if layout.has_time]
    return F.coalesce(layout_index(c, layouts).isin(timed), F.lit(False))


# ISO date-time with an optional fraction and an optional UTC offset.
ISO_OFFSET_REGEX = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|[+-]\d{2}(:?\d{2})?)?\z"


def wall_clock_timestamp(c: Column | str) -> Column:
    """Local clock time of an ISO date-time, dropping any UTC offset.

    ``2023-11-20T15:00:00-05:00`` gives 2023-11-20 15:00; text without an
    offset is read as is; anything else is null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(ISO_OFFSET_REGEX), F.regexp_replace(c, ISO_OFFSET_REGEX, "$1 $2")).try_cast("timestamp_ntz")


def embedded_day(c: Column | str, start: int = 5, length: int = 11) -> Column:
    """Day read from characters ``start``..``start+length-1`` as ``MMM dd yyyy``.

    Referral sheets write dates like ``Thu Sep 15 2022 10:00:00 GMT-0400 (...)``;
    characters 5-15 hold ``Sep 15 2022``.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.to_date(parse_wall_clock(F.substring(c, start, length), (MONTH_NAME_DAY2,)))


def day_key(ts: Column) -> Column:
    """Day as ``yyyyMMdd`` text."""
    return F.date_format(ts, "yyyyMMdd")
