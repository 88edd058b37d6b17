"""Link expressions: URL resolution, release-link filters and archive naming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from codeshelf.functions.text import col_

# Wrapper that routes licensed downloads through an acceptance page; removing it leaves the
# file's own address.
LICENSE_WRAPPER = "/license/ama?file="

# Markers after which a release archive's URL names the local file.
ZIP_MARKER = "/files/zip/"
DOWNLOADS_MARKER = "/icd10/downloads"

# Anchor text of a code-set release link, matched from its start: digits, a space,
# "ICD-10" and at least one more character on the same line.
RELEASE_TEXT_PATTERN = "\\p{Nd}+ ICD-10[^\\n]+"


def is_absolute(href: Column) -> Column:
    """True for hrefs that carry a URL scheme."""
    return href.rlike("^[A-Za-z][A-Za-z0-9+.-]*://")


def resolve_url(href: Column | str, base: str) -> Column:
    """Absolute hrefs unchanged; otherwise ``base + href`` with each run of '/' or '/./'
    made one '/'."""
    href = col_(href)
    relative = F.concat(F.lit(base), F.regexp_replace(href, "/(\\.?/)+", "/"))
    return F.when(is_absolute(href), href).otherwise(relative)


def unwrap(url: Column | str) -> Column:
    """Remove the license wrapper from a download URL."""
    return F.replace(col_(url), F.lit(LICENSE_WRAPPER), F.lit(""))


def last_segment(url: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(col_(url), "/", -1)


def release_year_token(href: Column | str) -> Column:
    """The href's last '/'-segment up to its first '-'."""
    return F.substring_index(last_segment(href), "-", 1)


def is_release_link(text: Column | str, href: Column | str, after: str = "2024") -> Column:
    """Anchor text names a code-set release and the release token is greater than
    ``after``, comparing strings."""
    return col_(text).rlike("^" + RELEASE_TEXT_PATTERN) & (release_year_token(href) > F.lit(after))


def _tail_after(url: Column, marker: str) -> Column:
    return F.replace(F.substring_index(url, marker, -1), F.lit("/"), F.lit("-"))


def release_archive_name(slug: Column | str, url: Column | str) -> Column:
    """``<slug>_<tail>``: the tail follows the last '/files/zip/' in the URL, else the last
    '/icd10/downloads', with '/' turned into '-'; null when neither occurs."""
    slug, url = col_(slug), col_(url)
    tail = (
        F.when(url.contains(ZIP_MARKER), _tail_after(url, ZIP_MARKER))
        .when(url.contains(DOWNLOADS_MARKER), _tail_after(url, DOWNLOADS_MARKER))
    )
    return F.when(tail.isNotNull(), F.concat(slug, F.lit("_"), tail))


def family_archive_name(prefix: str, url: Column | str) -> Column:
    """Local name of an index-page archive: the family prefix plus the URL's last segment."""
    return F.concat(F.lit(prefix), last_segment(url))


def ends_with_any(href: Column | str, suffixes: list[str]) -> Column:
    """True when the href ends with one of the suffixes (case-sensitive)."""
    href = col_(href)
    out = F.lit(False)
    for s in suffixes:
        out = out | href.endswith(s)
    return out
