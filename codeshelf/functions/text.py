"""Text and path expressions, all built from Spark SQL functions so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes (str.isspace): ASCII whitespace, the four
# information separators, NEL, no-break space and the Unicode space separators.
PY_WHITESPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)

# The missing-value tokens pandas' text readers turn into NaN by default (pandas 2.x).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

BOM = "\ufeff"


def col_(c: Column | str) -> Column:
    """A Column for a column name, or the Column itself."""
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, as Python's str.strip() does."""
    pattern = f"^{PY_WHITESPACE_CLASS}+|{PY_WHITESPACE_CLASS}+$"
    return F.regexp_replace(col_(c), pattern, "")


def drop_bom(c: Column | str) -> Column:
    """Remove one byte-order mark opening the text."""
    return F.regexp_replace(col_(c), "^\ufeff", "")


def drop_trailing_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return left by CRLF line ends."""
    c = col_(c)
    return F.when(c.contains("\r"), F.regexp_replace(c, "\r$", "")).otherwise(c)


def base_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(col_(path), "/", -1)


def stem(name: Column | str) -> Column:
    """File name without its last extension (a leading dot does not start an extension)."""
    return F.regexp_replace(col_(name), "(?<=.)\\.[^.]*$", "")


def null_missing(c: Column | str, tokens: list[str] | None = None) -> Column:
    """Null out missing-value tokens (exact match, no trimming)."""
    c = col_(c)
    return F.when(~c.isin(tokens if tokens is not None else MISSING_TOKENS), c)


def header_name(c: Column | str) -> Column:
    """Snake-case column name for a sheet header: strip, lower-case, keep letters, digits,
    whitespace and '_', then turn whitespace runs into '_'."""
    s = F.lower(strip_ws(c))
    s = F.regexp_replace(s, "[^\\p{L}\\p{N}\\s_]", "")
    return F.regexp_replace(s, "\\s+", "_")


def word_tokens(c: Column | str) -> Column:
    """Distinct lower-cased tokens of a text, split on runs of characters that are not
    Unicode letters or digits."""
    parts = F.split(F.lower(col_(c)), "[^\\p{L}\\p{N}]+")
    return F.array_distinct(F.filter(parts, lambda t: t != ""))


def collapse_ws(c: Column | str) -> Column:
    """Strip and collapse internal whitespace runs to one space."""
    return F.regexp_replace(strip_ws(c), f"{PY_WHITESPACE_CLASS}+", " ")
