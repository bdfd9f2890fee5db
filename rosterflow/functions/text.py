"""Text cleaning expressions for names, addresses and free-text answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.functions._col import col_of

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Words of an address that are written otherwise than proper case has them.
COMPASS_WORDS = ["Ne", "Nw", "Se", "Sw"]
CARRIER = "AT&T"


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space (``str.strip`` semantics).

    ``trim`` only removes ASCII spaces, so a regular expression is used."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def proper_case(c) -> Column:
    """Lower-case every A-Z letter that follows a non-space character.

    Nothing is upper-cased, so this is not ``initcap``: ``mcDONALD`` becomes
    ``mcdonald`` and ``CAÑON`` becomes ``CaÑon``. The text is split after each
    white-space character; each piece keeps its first character and has A-Z
    lower-cased in the rest."""
    pieces = F.split(col_of(c), r"(?U)(?<=\s)")
    cased = F.transform(
        pieces,
        lambda p: F.concat(F.substring(p, 1, 1), F.translate(F.substr(p, F.lit(2)), ASCII_UPPER, ASCII_LOWER)),
    )
    return F.array_join(cased, "")


def address_case(c) -> Column:
    """Address form of a street or city.

    After :func:`proper_case`, compass words beside other words are in capitals
    however they were keyed (``7996 Sw Ridge Ave`` -> ``7996 SW Ridge Ave``; a lone
    ``NE`` -> ``Ne``), as are the carrier AT&T and a leading PO Box or P.O. Box."""
    words = F.split(proper_case(c), " ")
    fixed = F.transform(
        words, lambda w: F.when((F.size(words) > 1) & w.isin(COMPASS_WORDS), F.upper(w)).when(w == CARRIER.capitalize(), CARRIER).otherwise(w))
    return F.regexp_replace(F.regexp_replace(F.array_join(fixed, " "), "^Po Box", "PO Box"), r"^P\.o\. Box", "P.O. Box")


def title_case(c) -> Column:
    """Python ``str.title``: a capital after every character that is not a cased
    letter, lower case after letters (``O'BRIEN-SMITH`` -> ``O'Brien-Smith``).

    The text is split after each non-letter and every piece goes through
    ``initcap``; plain ``initcap`` would give ``O'brien-smith``."""
    pieces = F.split(col_of(c), r"(?<=[^\p{Lu}\p{Ll}\p{Lt}])")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def split_last_space(c) -> tuple[Column, Column]:
    """Split at the last space into (before, after).

    Without a space the whole text is ``before`` and ``after`` is NULL. Roster
    names read (first, last); dues names read (last, first)."""
    v = col_of(c)
    has_space = F.instr(v, " ") > 0
    before = F.when(has_space, F.regexp_replace(v, r" [^ ]*$", "")).otherwise(v)
    after = F.when(has_space, F.substring_index(v, " ", -1))
    return before, after


def word(c, n: int) -> Column:
    """The n-th (0-based) space-separated word, NULL when there are fewer."""
    return F.get(F.split(col_of(c), " "), n)


def first_digits(c) -> Column:
    """First run of digits, zeros kept; NULL when there is none."""
    return F.regexp_substr(col_of(c), F.lit(r"[0-9]+"))


def strip_leading_zeros(c) -> Column:
    """Remove leading zeros; ``000`` gives ``''``."""
    return F.regexp_replace(col_of(c), r"^0+", "")


def site_label(street, city, state) -> Column:
    """``street, city, ST``; NULL when any part is NULL (``concat``, not ``concat_ws``)."""
    return F.concat(col_of(street), F.lit(", "), col_of(city), F.lit(", "), col_of(state))


def pad_zip(c) -> Column:
    """Five-digit ZIP text from a whole number, optionally written with ``.0``.

    ``501`` and ``501.0`` give ``00501``; longer numbers are unchanged; NULL,
    hyphenated or other text gives NULL (see :func:`is_whole_number`)."""
    v = col_of(c)
    digits = F.regexp_extract(v, r"^([0-9]+)(\.0)?\z", 1)
    number = F.regexp_replace(digits, r"^0+(?=.)", "")
    padded = F.when(F.length(number) < 5, F.lpad(number, 5, "0")).otherwise(number)
    return F.when(is_whole_number(v), padded)


def is_whole_number(c) -> Column:
    """True for digits optionally followed by ``.0``; false for NULL and other text."""
    return F.coalesce(col_of(c).rlike(r"^[0-9]+(\.0)?\z"), F.lit(False))


def strip_tags(c) -> Column:
    """Remove every ``<...>`` tag; entities such as ``&amp;`` stay."""
    return F.regexp_replace(col_of(c), r"<[^>]+>", "")


def escape_html(c) -> Column:
    """HTML-escape text: ``&`` first, then ``<``, ``>``, ``"`` and ``'``."""
    out = col_of(c)
    for raw, entity in [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")]:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def blank_to_null(c) -> Column:
    """NULL for NULL or text that is empty after stripping white space."""
    v = col_of(c)
    return F.when(strip_ws(v) != "", v)


def safe_file_name(c) -> Column:
    """Replace path separators so a value can be used inside a file name."""
    return F.translate(col_of(c), "/\\", "--")
