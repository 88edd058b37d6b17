"""Download manifest from fetched site pages.

The site lists code-set releases on an index page that links to one page per release;
service codes, unit limits and pair edits link their archives straight from their index
pages. Following a release link becomes an equi-join from the index anchors back to the
fetched pages, so the whole manifest is one Spark plan over the pages table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codeshelf.operators.links import (
    DOWNLOADS_MARKER,
    LICENSE_WRAPPER,
    ZIP_MARKER,
    ends_with_any,
    family_archive_name,
    is_release_link,
    last_segment,
    release_archive_name,
    resolve_url,
    unwrap,
)
from codeshelf.session import freeze
from codeshelf.sources.pages import extract_links

MANIFEST_COLUMNS = ["family", "page_url", "url", "archive_name"]
MANIFEST_SCHEMA = ", ".join(f"{c} string" for c in MANIFEST_COLUMNS)


@dataclass(frozen=True)
class Site:
    """Where the site keeps its index pages."""

    base: str = "https://www.codes-portal.example"
    icd_index: str = "/coding/icd-10-code-sets"
    hcpcs_index: str = "/coding/hcpcs/quarterly-updates"
    mue_index: str = "/coding/ncci/unit-limit-archive"
    ptp_index: str = "/coding/ncci/pair-edits"
    release_after: str = "2024"
    # Archive suffixes and local-name prefixes of the families linked from index pages.
    family_suffixes: dict = field(
        default_factory=lambda: {"hcpcs": [".zip", ".zip-0"], "mue": [".zip"], "ptp": [".zip"]}
    )
    family_prefixes: dict = field(
        default_factory=lambda: {"hcpcs": "hcpcs_", "mue": "ncci_", "ptp": "ptp_"}
    )

    def index_url(self, family: str) -> str:
        return self.base + getattr(self, f"{family}_index")


def release_links(links: DataFrame, site: Site = Site()) -> DataFrame:
    """Anchors of the code-set index page(s) that name a release newer than the cutoff."""
    return links.filter(
        (F.col("page_url") == site.index_url("icd"))
        & is_release_link(F.col("anchor_text"), F.col("href"), site.release_after)
    )


def ranked_release_links(links: DataFrame, site: Site = Site()) -> DataFrame:
    """Distinct release hrefs with ``rank`` 1 for the greatest href (string order).

    The ranking is one small global sort: release links number a few per year."""
    hrefs = release_links(links, site).select("href").distinct()
    return hrefs.withColumn("rank", F.row_number().over(Window.orderBy(F.col("href").desc())))


def release_pages(links: DataFrame, site: Site = Site()) -> DataFrame:
    """``(release_url, slug)`` of the release pages that the links lead to."""
    return release_links(links, site).select(F.concat(F.lit(site.base), F.col("href")).alias("release_url"), last_segment("href").alias("slug")).distinct()


def icd_archives(links: DataFrame, site: Site = Site(), index_links: DataFrame | None = None) -> DataFrame:
    """Archive links on the release pages reached from the index page, whose own links are
    ``index_links`` if they aren't among ``links``."""
    releases = release_pages(links if index_links is None else index_links, site)
    anchors = links.filter(F.col("href").endswith(".zip")).select("page_url", "href")
    joined = anchors.join(releases, anchors["page_url"] == releases["release_url"])
    url = resolve_url(F.col("href"), site.base)
    return joined.select(
        F.lit("icd").alias("family"),
        "page_url",
        url.alias("url"),
        release_archive_name(F.col("slug"), url).alias("archive_name"),
    )


def family_archives(links: DataFrame, family: str, site: Site = Site()) -> DataFrame:
    """Archive links on one family's index page, resolved and named."""
    anchors = links.filter(
        (F.col("page_url") == site.index_url(family))
        & ends_with_any(F.col("href"), site.family_suffixes[family])
    )
    url = resolve_url(F.col("href"), site.base)
    if family == "ptp":
        url = unwrap(url)
    return anchors.select(
        F.lit(family).alias("family"),
        "page_url",
        url.alias("url"),
        family_archive_name(site.family_prefixes[family], url).alias("archive_name"),
    )


def manifest_from_links(links: DataFrame, site: Site = Site()) -> DataFrame:
    """``(family, page_url, url, archive_name)``, one row per distinct entry."""
    parts = [icd_archives(links, site)] + [
        family_archives(links, fam, site) for fam in ("hcpcs", "mue", "ptp")
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def manifest_links(links: DataFrame, site: Site = Site()) -> DataFrame:
    """The links that lead to archives or releases."""
    return links.filter(ends_with_any(F.col("href"), [".zip", ".zip-0"]) | (F.col("page_url") == site.index_url("icd")))


def later_manifest(new: DataFrame, earlier: DataFrame, site: Site = Site()) -> DataFrame:
    """What ``new`` links add to the manifest of ``earlier`` ones; rows of it may come again."""
    added = manifest_from_links(new, site)
    return added.unionByName(icd_archives(new, site, earlier)).unionByName(icd_archives(earlier, site, new)).distinct()


def build_manifest(pages: DataFrame, site: Site = Site()) -> DataFrame:
    """Download manifest from a table of fetched pages (``page_id, url, html``). Each page is parsed
    once, and only the links that a manifest can use are kept."""
    return manifest_from_links(freeze(manifest_links(extract_links(pages), site)), site)


def named_archive_links(links: DataFrame, site: Site = Site()) -> DataFrame:
    """Every archive anchor on every page, resolved and named both ways:
    ``(page_url, href, url, name_release, name_family)``."""
    anchors = links.filter(ends_with_any(F.col("href"), [".zip", ".zip-0"]))
    url = unwrap(resolve_url(F.col("href"), site.base))
    return anchors.select(
        "page_url",
        "href",
        url.alias("url"),
        release_archive_name(last_segment("page_url"), url).alias("name_release"),
        last_segment(url).alias("name_family"),
    ).distinct()


def link_resolution(links: DataFrame, site: Site = Site()) -> DataFrame:
    """Classify each archive-looking anchor (``.zip`` or ``.zip-0`` in any case). Every link on a
    family's index page gets a name; elsewhere the resolved URL must hold a marker."""
    href = F.col("href")
    lowered = F.lower(href)
    anchors = links.filter(lowered.endswith(".zip") | lowered.endswith(".zip-0"))
    url = F.concat(F.lit(site.base), F.regexp_replace(href, "/(\\.?/)+", "/"))
    family_page = F.col("page_url").isin([site.index_url(f) for f in site.family_prefixes])
    status = (
        F.when(~(href.endswith(".zip") | href.endswith(".zip-0")), F.lit("wrong_case"))
        .when(href.rlike("^https?://"), F.lit("absolute"))
        .when(href.contains(LICENSE_WRAPPER), F.lit("wrapped"))
        .when(~(url.contains(ZIP_MARKER) | url.contains(DOWNLOADS_MARKER)) & ~F.coalesce(family_page, F.lit(False)), F.lit("unnamed"))
        .otherwise(F.lit("ok"))
    )
    return anchors.select("page_url", "href", status.alias("status")).distinct()


def latest_fetches(pages: DataFrame) -> DataFrame:
    """One row per URL: its latest fetch, the number of fetches, and whether the latest
    content differs from the fetch before it (null with a single fetch).

    Pages are reduced to digests first, and only the two latest fetches of a URL travel through the
    shuffle (map-side group limit)."""
    order = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    digest = F.coalesce(F.sha2("html", 256), F.lit("")).alias("digest")
    last_two = pages.select("url", "page_id", "fetched_at", digest).withColumn("rn", F.row_number().over(order)).filter("rn <= 2")
    latest = last_two.groupBy("url").agg(
        F.min_by("page_id", "rn").alias("page_id"),
        F.min_by("fetched_at", "rn").alias("fetched_at"),
        F.when(F.count("*") > 1, F.min("digest") != F.max("digest")).alias("changed"),
    )
    counts = pages.groupBy("url").agg(F.count("*").alias("fetches"))
    return latest.join(counts, latest["url"].eqNullSafe(counts["url"])).select(latest["url"], "page_id", "fetched_at", "fetches", "changed")


def pending_downloads(manifest: DataFrame, archives: DataFrame) -> DataFrame:
    """Manifest archives whose name matches no downloaded archive's base name."""
    have = archives.select(last_segment("path").alias("archive_name"))
    todo = manifest.filter(F.col("archive_name").isNotNull()).join(have, "archive_name", "left_anti")
    return todo.groupBy("archive_name").agg(
        F.min("url").alias("url"), F.min_by("family", "url").alias("family")
    )
