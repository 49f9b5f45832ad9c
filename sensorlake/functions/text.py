"""Text normalisation used by the name lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by `strip_whitespace`: every character Python's str.strip() removes,
# i.e. ASCII whitespace, the information separators, NEL, no-break space and the Unicode
# space separators.
_WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs and no-break spaces included)."""
    return F.regexp_replace(_c(col), rf"^{_WHITESPACE_CLASS}+|{_WHITESPACE_CLASS}+$", "")


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other whitespace stay."""
    return F.trim(_c(col))


def lookup_key(col: Column | str) -> Column:
    """Name-lookup key: lower-cased, deliberately not trimmed."""
    return F.lower(_c(col))


def title_case_name(col: Column | str) -> Column:
    """Fallback common name: '_' becomes a space, then each space-separated word is
    upper-cased on its first character and lower-cased on the rest."""
    return F.initcap(F.replace(_c(col), F.lit("_"), F.lit(" ")))


def contains_ignore_case(col: Column | str, term: str) -> Column:
    """Case-insensitive substring test; NULL fields never match."""
    c = _c(col)
    return F.coalesce(F.lower(c).contains(term.lower()), F.lit(False))


def contains_in_any(columns: list[str], term: str) -> Column:
    """Whether `term` is a part of any of the columns, ignoring case."""
    found = F.lit(False)
    for c in columns:
        found = found | contains_ignore_case(c, term)
    return found
