"""Text expressions with the service's own notion of blanks and lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the web forms' trimming treats it: tab, line feed, vertical
# tab, form feed, carriage return, space, no-break space, ogham space mark,
# the en quad..hair space block, line and paragraph separators, narrow
# no-break space, medium mathematical space, ideographic space and the byte
# order mark.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r \\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029"
    "\\u202F\\u205F\\u3000\\uFEFF]"
)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_all(c: str | Column) -> Column:
    """Strip leading and trailing white space of every kind (NULL stays NULL)."""
    return F.regexp_replace(col_(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def is_blank(c: str | Column) -> Column:
    """NULL, empty, or white space only; never NULL itself."""
    return F.coalesce(trim_all(c) == F.lit(""), F.lit(True))


def is_empty(c: str | Column) -> Column:
    """NULL or exactly ''; never NULL itself."""
    return F.coalesce(col_(c) == F.lit(""), F.lit(True))


def utf16_length(c: str | Column) -> Column:
    """Length in UTF-16 code units, as browsers and form validators count."""
    return (F.octet_length(F.encode(col_(c), "UTF-16BE")) / F.lit(2)).cast("int")


def full_match(c: str | Column, char_class: str) -> Column:
    """True when every character of a non-empty text is in ``char_class``."""
    return col_(c).rlike(f"^{char_class}+\\z")


def nonempty_or(c: str | Column, default) -> Column:
    """The value, or ``default`` when it is NULL or ''."""
    return F.coalesce(F.nullif(col_(c), F.lit("")), F.lit(default))
