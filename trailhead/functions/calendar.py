"""Academic calendars: term codes of a date and of an enrollment term key.

Term codes are two-digit texts: ``10`` winter, ``30`` summer and ``40`` fall.
A term key is the year followed by the code, e.g. ``202340``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Codes of the three-term calendar, by month: Jan-Apr winter, May-Aug summer, Sep-Dec fall.
THREE_TERM_CODES = ("10", "10", "10", "10", "30", "30", "30", "30", "40", "40", "40", "40")
# Codes of the half-year calendar used for referral terms: Jan-Jun 10, Jul-Dec 40.
HALF_YEAR_CODES = ("10", "10", "10", "10", "10", "10", "40", "40", "40", "40", "40", "40")
# Usable term codes of enrollment rows.
TERM_CODES = ("10", "30", "40")
# Whole-value aliases of enrollment sub-term codes.
SUBTERM_ALIASES = {"35": "40", "25": "30"}
# Order of terms within a year.
TERM_ORDER = {"10": 0, "30": 1, "40": 2}


def term_code(month: Column, codes=THREE_TERM_CODES) -> Column:
    """Term code of a month number (1-12) under a 12-entry calendar."""
    return F.element_at(F.array(*[F.lit(c) for c in codes]), month.cast("int"))


def term_key(ts: Column, codes=THREE_TERM_CODES) -> Column:
    """Year followed by the term code, e.g. ``202240``."""
    return F.concat(F.year(ts).cast("string"), term_code(F.month(ts), codes))


def recode(c: Column, mapping: dict[str, str]) -> Column:
    """Replace whole values found in ``mapping``; other values pass through."""
    if not mapping:
        return c
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def split_term_key(key: Column, aliases=SUBTERM_ALIASES) -> tuple[Column, Column, Column]:
    """(Year, raw code, normalized code) of an enrollment term key."""
    year = F.substring(key, 1, 4)
    raw = F.substring(key, -2, 2)
    return year, raw, recode(raw, aliases)


def term_index(year: Column, code: Column) -> Column:
    """Consecutive number of a term: three per year, so offsets are term counts. Null if ``year`` is no number."""
    order = F.create_map(*[F.lit(x) for kv in TERM_ORDER.items() for x in kv])
    return year.try_cast("int") * 3 + F.try_element_at(order, code)


def eligible_terms(first_year: int, as_of_year: int, codes=("40", "10"), exclude=("202210",)) -> list[str]:
    """Term keys from ``first_year`` to ``as_of_year`` for each code, minus ``exclude``."""
    keys = [f"{y}{c}" for y in range(first_year, as_of_year + 1) for c in codes]
    return [k for k in keys if k not in set(exclude)]
