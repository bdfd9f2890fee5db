"""Code tables and classifiers: states, districts, locals and membership statuses."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.functions._col import col_of
from rosterflow.functions.text import first_digits, strip_leading_zeros, strip_ws, word

# Upper-case state, district and territory names and their two-letter codes,
# as the employer roster spells them.
STATE_CODES = {
    "ALASKA": "AK", "ALABAMA": "AL", "ARKANSAS": "AR", "ARIZONA": "AZ", "CALIFORNIA": "CA", "COLORADO": "CO",
    "CONNECTICUT": "CT", "DISTRICT OF COLUMBIA": "DC", "DELAWARE": "DE", "FLORIDA": "FL", "GEORGIA": "GA",
    "HAWAII": "HI", "IOWA": "IA", "IDAHO": "ID", "ILLINOIS": "IL", "INDIANA": "IN", "KANSAS": "KS",
    "KENTUCKY": "KY", "LOUISIANA": "LA", "MASSACHUSETTS": "MA", "MARYLAND": "MD", "MAINE": "ME",
    "MICHIGAN": "MI", "MINNESOTA": "MN", "MISSOURI": "MO", "MISSISSIPPI": "MS", "MONTANA": "MT",
    "NORTH CAROLINA": "NC", "NORTH DAKOTA": "ND", "NEBRASKA": "NE", "NEW HAMPSHIRE": "NH", "NEW JERSEY": "NJ",
    "NEW MEXICO": "NM", "NEVADA": "NV", "NEW YORK": "NY", "OHIO": "OH", "OKLAHOMA": "OK", "OREGON": "OR",
    "PENNSYLVANIA": "PA", "PUERTO RICO": "PR", "RHODE ISLAND": "RI", "SOUTH CAROLINA": "SC",
    "SOUTH DAKOTA": "SD", "TENNESSEE": "TN", "TEXAS": "TX", "UTAH": "UT", "VIRGINIA": "VA", "VERMONT": "VT",
    "WASHINGTON": "WA", "WISCONSIN": "WI", "WEST VIRGINIA": "WV", "WYOMING": "WY", "US VIRGIN ISLANDS": "VI",
}

# District of a union local, by the local's first digit; local 13000 is an
# exception that belongs to D2-13.
LOCAL_DISTRICT_EXCEPTIONS = {"13000": "D2-13"}
LOCAL_DISTRICT_BY_FIRST_DIGIT = {"1": "D1", "2": "D2-13", "3": "D3", "4": "D4", "6": "D6", "7": "D7", "9": "D9"}

# Membership processing units whose statuses are sent to the CRM:
# '000' || n || '01' for n = 51 .. 74.
LISTED_UNITS = [f"000{n}01" for n in range(51, 75)]

# Member classes by status prefix, checked in this order (case-insensitive).
MEMBER_CLASS_PREFIXES = [("agency fee payer", "AFP"), ("non member", "Non-Member"), ("member", "Member")]


def _literal_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def state_code(c) -> Column:
    """Two-letter code of an upper-case state name; NULL when unknown."""
    return F.try_element_at(_literal_map(STATE_CODES), col_of(c))


def local_district(c, otherwise=None) -> Column:
    """District of a local code: ``13000`` -> ``D2-13``, else by first digit."""
    v = col_of(c)
    out = F.try_element_at(_literal_map(LOCAL_DISTRICT_BY_FIRST_DIGIT), F.substring(v, 1, 1))
    if otherwise is not None:
        out = F.coalesce(out, F.lit(otherwise))
    for code, district in LOCAL_DISTRICT_EXCEPTIONS.items():
        out = F.when(v == code, F.lit(district)).otherwise(out)
    return out


def union_of(pstext) -> Column:
    """Union name: the first space-separated word of a ``<UNION> L<local> <region>`` text."""
    return word(pstext, 0)


def roster_local(pstext) -> Column:
    """Roster local: first digit run of the second word, zeros kept; NULL if none."""
    return first_digits(word(pstext, 1))


def dues_local(text) -> Column:
    """Dues local: first digit run anywhere, leading zeros removed; ``''`` for all zeros, NULL for none."""
    return strip_leading_zeros(first_digits(text))


def is_active_status(statusname) -> Column:
    """Status contains ``- active -`` or ``on leave``, ignoring case."""
    s = F.lower(col_of(statusname))
    return s.contains("- active -") | s.contains("on leave")


def status_head(statusname) -> Column:
    """Text before the first ``-`` (all of it when there is none), stripped."""
    return strip_ws(F.substring_index(col_of(statusname), "-", 1))


def member_class(statusname) -> Column:
    """``AFP``, ``Non-Member`` or ``Member`` for an active or on-leave status, else NULL."""
    s = F.lower(col_of(statusname))
    out = F.lit(None).cast("string")
    for prefix, label in reversed(MEMBER_CLASS_PREFIXES):
        out = F.when(s.startswith(prefix), F.lit(label)).otherwise(out)
    return F.when(is_active_status(statusname), out)


def prefix_id(c, prefix: str) -> Column:
    """Prefix an id, e.g. ``EMP-`` or ``custom_id_1:EMP-``."""
    return F.concat(F.lit(prefix), col_of(c))


def strip_prefix(c, n: int) -> Column:
    """Drop a fixed-width prefix of n characters."""
    return F.substr(col_of(c), F.lit(n + 1))
