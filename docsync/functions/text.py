"""Text cleaning expressions, all evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it (Unicode-aware).
_EDGE_WS = r"(?U)^\s+|\s+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, tabs and new lines included."""
    return F.regexp_replace(col, _EDGE_WS, "")


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing space characters only (tabs stay)."""
    return F.trim(col)


def leading_int(col: Column) -> Column:
    """Read text as an integer the way MySQL casts text: leading spaces, an
    optional sign and the leading digits; no digits (or NULL) gives 0."""
    digits = F.regexp_extract(col, r"^ *([+-]?[0-9]+)", 1)
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))


def split_clean(col: Column, sep: str) -> Column:
    """Split ``col`` on the literal ``sep``, strip each piece, drop empty ones.

    NULL gives an empty array; order and repeats are kept.
    """
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    pieces = F.split(F.coalesce(col, F.lit("")), pattern)
    return F.filter(F.transform(pieces, strip_ws), lambda p: p != "")


def positive_ids(col: Column) -> Column:
    """Pieces of a comma list that read as base-10 integers above zero."""
    pieces = F.transform(F.split(F.coalesce(col, F.lit("")), ","), strip_ws)
    ints = F.transform(
        F.filter(pieces, lambda p: p.rlike(r"^[+-]?[0-9]+$")),
        lambda p: p.try_cast("bigint"),
    )
    return F.filter(ints, lambda v: v.isNotNull() & (v > 0))


def title_head(col: Column) -> Column:
    """Split once on '+' and take the first part that is not blank, stripped."""
    parts = F.split(col, r"\+", 2)
    kept = F.filter(F.transform(parts, strip_ws), lambda p: p != "")
    return F.get(kept, 0)


# References to numbers above the last code point, 1114111 or 10FFFF.
_NO_CHARACTER = (r"&(?=#0*(?:[1-9][0-9]{7,}|[2-9][0-9]{6}|1[2-9][0-9]{5}|11[2-9][0-9]{4}|111[5-9][0-9]{3}"
                 r"|1114[2-9][0-9]{2}|11141[2-9][0-9]|111411[2-9]);"
                 r"|#[xX]0*(?:[1-9a-fA-F][0-9a-fA-F]{6,}|[2-9a-fA-F][0-9a-fA-F]{5}|1[1-9a-fA-F][0-9a-fA-F]{4});)")


def html_unescape(col: Column) -> Column:
    """Decode HTML 4 entities once (named, '&apos;', decimal and hex forms).

    NULL becomes ''.  The JVM decoder does not know '&apos;', so it is first
    rewritten to its numeric form.  A number that is no character stays as
    written; the decoder would give up on the whole text.  Text without '&' is
    left alone.
    """
    text = F.coalesce(col, F.lit(""))
    prepared = F.replace(F.regexp_replace(text, _NO_CHARACTER, "&amp;"), F.lit("&apos;"), F.lit("&#39;"))
    decoded = F.call_function(
        "try_reflect",
        F.lit("org.apache.commons.text.StringEscapeUtils"),
        F.lit("unescapeHtml4"),
        prepared,
    )
    return F.when(text.contains("&"), F.coalesce(decoded, text)).otherwise(text)


def starts_with_ndd(col: Column) -> Column:
    """True when the text starts with exactly 'NDD ' (upper case, one space)."""
    return F.coalesce(F.substring(col, 1, 4) == F.lit("NDD "), F.lit(False))
