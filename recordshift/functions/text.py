"""Text expressions used when names, titles and keys move between schemas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space at the ends of a value: the same set as
# Python's str.isspace (ASCII controls 9-13 and 28-31, space, next line, no-break
# space, ogham space, the U+2000 block spaces, line and paragraph separators,
# narrow no-break, medium mathematical and ideographic space).
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_title(c: Column | str) -> Column:
    """A title ending in '.' loses every '.'; others are unchanged ('Ph.D.' -> 'PhD')."""
    c = _col(c)
    return F.when(c.endswith("."), F.replace(c, F.lit("."), F.lit(""))).otherwise(c)


def strip_text(c: Column | str) -> Column:
    """NULL becomes '' and outer Unicode white space is removed."""
    c = _col(c)
    pattern = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
    return F.regexp_replace(F.coalesce(c, F.lit("")), pattern, "")


def cleaned_title(c: Column | str) -> Column:
    """Title cleaning in its fixed order: the dot rule first, then stripping."""
    return strip_text(clean_title(c))


def normalize_key(c: Column | str) -> Column:
    """Upper-cased, with outer spaces trimmed: the key for matching type names."""
    return F.trim(F.upper(_col(c)))


def name_key(c: Column | str) -> Column:
    """Lower-cased, trailing spaces removed: the key for merging company names."""
    return F.lower(F.rtrim(_col(c)))


def contact_names(first: Column | str, middle: Column | str, last: Column | str) -> tuple[Column, Column]:
    """(first_name, display_name) for contacts.

    NULL parts count as ''; parts are joined with single spaces and only outer
    spaces are trimmed, so a missing middle name leaves two inner spaces.
    """
    f, m, l = (F.coalesce(_col(x), F.lit("")) for x in (first, middle, last))
    first_name = F.trim(F.concat(f, F.lit(" "), m))
    display = F.trim(F.concat(f, F.lit(" "), m, F.lit(" "), l))
    return first_name, display


def patient_names(first: Column | str, middle: Column | str, last: Column | str) -> tuple[Column, Column]:
    """(first_name, display_name) for patients.

    ``first_name`` is first + ' ' + middle (NULL middle as '') with outer spaces
    trimmed; the display name appends ' ' + last. A NULL first name nulls both,
    a NULL last name nulls the display name.
    """
    given = F.trim(F.concat(_col(first), F.lit(" "), F.coalesce(_col(middle), F.lit(""))))
    return given, F.concat(given, F.lit(" "), _col(last))


def label(a: Column | str, b: Column | str) -> Column:
    """'a - b'; NULL when either side is NULL."""
    return F.concat(_col(a), F.lit(" - "), _col(b))
