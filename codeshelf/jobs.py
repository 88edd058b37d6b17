"""Named jobs, one function per job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as Parquet (``web_pages``,
``zip_archives``, ``release_lines``, ``workbook_files``). Loader jobs write into a fresh
table folder below the session's warehouse and return the table after the run. Report jobs
first bring the code tables they need up to date with ``data_dir`` (see ``loaded_tables``).
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeshelf.functions import rules
from codeshelf.functions.text import base_name, null_missing
from codeshelf.operators.parse import parse_code_lists, parse_poa_lists, parse_ptp_lines
from codeshelf.operators.workbook_frames import MUE_RENAMES, decimal_value, project_layouts
from codeshelf.plans import (
    checks,
    claims,
    delivery,
    descriptions,
    hierarchy,
    limits,
    manifest,
    matching,
    pair_edits,
    quarantine,
    releases,
    reports,
    staging,
    successors,
    summaries,
)
from codeshelf.streaming import jobs as streams
from codeshelf.plans.loaders import (
    decode_pending_workbooks,
    load_dataset,
    load_service_codes_in_order,
    pending_files,
    read_code_table,
    release_files,
    release_metadata,
    workbook_listing,
)
from codeshelf.operators.tables import read_table
from codeshelf.session import cut_lineage, freeze, new_location, run_concurrently
from codeshelf.sources.archives import expand_archive_rows, members, unreadable
from codeshelf.sources.pages import extract_links
from codeshelf.sources.staged import list_files, under_root
from codeshelf.sources.workbooks import decode_workbooks


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _source(spark, data_dir, dataset):
    table = "workbook_files" if dataset in rules.WORKBOOK_DATASETS else "release_lines"
    return read_input(spark, data_dir, table)


# ------------------------------------------------------------------ loaders


def load_into(spark, data_dir, dataset, table=None, load_date=None) -> str:
    """Load one dataset from ``data_dir`` into ``table`` (a fresh folder by default)."""
    table = table or new_location(spark, dataset)
    load_dataset(spark, dataset, _source(spark, data_dir, dataset), table, load_date)
    return table


def _load_job(dataset):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return read_code_table(spark, dataset, load_into(spark, data_dir, dataset))

    job.__name__ = f"load_{dataset}"
    job.__doc__ = f"Load the {dataset} table from the staged files and return it whole."
    return job


load_icd10cm = _load_job(rules.ICD10CM)
load_poa_exempt = _load_job(rules.POA)
load_icd10pcs = _load_job(rules.ICD10PCS)
load_hcpcs = _load_job(rules.HCPCS)
load_ncci_mue = _load_job(rules.MUE)
load_ncci_ptp = _load_job(rules.PTP)


def loaded_tables(spark: SparkSession, data_dir: str, datasets=None) -> dict[str, DataFrame]:
    """The code tables with everything staged in ``data_dir``.

    They are kept below the folder that the setting ``codeshelf.tables.dir`` names, where each
    call loads only files that are new, or are loaded afresh if it is not set."""
    kept = spark.conf.get("codeshelf.tables.dir", None)
    paths = {d: f"{kept}/{d}" if kept else new_location(spark, d) for d in datasets or rules.DATASETS}
    run_concurrently({d: (lambda d=d: load_into(spark, data_dir, d, paths[d])) for d in paths})
    return {d: read_code_table(spark, d, path) for d, path in paths.items()}


def loaded_table(spark, data_dir, dataset) -> DataFrame:
    """One of ``loaded_tables``."""
    return loaded_tables(spark, data_dir, [dataset])[dataset]


# ------------------------------------------------------------ links and pages


def extract_page_links(spark, data_dir):
    """Every anchor with an href on every fetched page, in document order."""
    return extract_links(read_input(spark, data_dir, "web_pages"))


def build_download_manifest(spark, data_dir):
    """Archives to download, with resolved URL and local archive name."""
    return manifest.build_manifest(read_input(spark, data_dir, "web_pages"))


def filter_release_links(spark, data_dir):
    """Code-set release pages linked from the index page, newest first."""
    return manifest.ranked_release_links(extract_page_links(spark, data_dir))


def name_archive_links(spark, data_dir):
    """Every archive link resolved and named for release and family downloads."""
    return manifest.named_archive_links(extract_page_links(spark, data_dir))


def link_resolution_report(spark, data_dir):
    """How each archive-looking link on the site resolves."""
    return manifest.link_resolution(extract_page_links(spark, data_dir))


def latest_page_fetches(spark, data_dir):
    """Latest fetch of each page URL and whether its content changed."""
    return manifest.latest_fetches(read_input(spark, data_dir, "web_pages"))


def pending_downloads(spark, data_dir):
    """Manifest archives not yet in the download folder."""
    return manifest.pending_downloads(
        build_download_manifest(spark, data_dir), read_input(spark, data_dir, "zip_archives")
    )


# ------------------------------------------------------------------ archives


def route_archives(spark, data_dir):
    """Datasets each downloaded archive routes to."""
    return staging.route_archives(read_input(spark, data_dir, "zip_archives"))


def _stage(spark, data_dir):
    staged = staging.stage_archives(read_input(spark, data_dir, "zip_archives"))
    staging.report_unreadable(staged.unreadable, new_location(spark, "unreadable_archives"))
    return staged


def stage_archives(spark, data_dir):
    """Route and expand archives; members are written to a staging table partitioned by
    dataset, which is returned."""
    staged = _stage(spark, data_dir)
    area = new_location(spark, "staged_members")
    staged.members.write.partitionBy("dataset").parquet(area)
    return spark.read.schema(staged.members.schema).parquet(area).select(*staging.STAGED_COLUMNS)


def expand_archives(spark, data_dir):
    """Every file member of every readable archive, without routing; unreadable archives
    are written to a report table."""
    expanded = cut_lineage(expand_archive_rows(read_input(spark, data_dir, "zip_archives")))
    staging.report_unreadable(unreadable(expanded), new_location(spark, "unreadable_archives"))
    return members(expanded).select("archive_name", "member_path", "content")


def archive_member_inventory(spark, data_dir):
    """Members of every archive with sizes and whether some loader would take them."""
    expanded = expand_archive_rows(read_input(spark, data_dir, "zip_archives"), with_content=False)
    good = members(expanded).select(
        "archive_name", "member_path", "size", rules.taken_by_any(base_name("member_path")).alias("taken")
    )
    bad = expanded.filter(F.col("error").isNotNull() & F.col("member_path").isNull()).select(
        "archive_name", F.lit(None).cast("string").alias("member_path"),
        F.lit(None).cast("long").alias("size"), F.lit(None).cast("boolean").alias("taken"),
    )
    return good.unionByName(bad)


def unloaded_archive_members(spark, data_dir):
    """Routed members whose dataset's loader would never load them."""
    return staging.unloaded_members(staging.list_members(read_input(spark, data_dir, "zip_archives")))


def trace_archive_delivery(spark, data_dir):
    """Where each published or downloaded archive got stuck on its way to loadable rows."""
    wanted = manifest.build_manifest(read_input(spark, data_dir, "site_pages"))
    return delivery.trace_archives(wanted, read_input(spark, data_dir, "zip_archives"))


def refresh_code_tables(spark: SparkSession, data_dir: str, tables: dict[str, str] | None = None,
                        load_date: _dt.date | None = None) -> DataFrame:
    """Stage all archives, then run the six loaders over the archive members and the staged
    files together. Returns one row per loaded table and source file. The members of archives seen
    before are kept in a hidden folder beside the first table, so only new archives are opened."""
    archives = read_input(spark, data_dir, "zip_archives")
    lines = read_input(spark, data_dir, "release_lines").select("path", "line_no", "line")
    books = read_input(spark, data_dir, "workbook_files").select("path", "content")
    tables = tables or {d: new_location(spark, d) for d in rules.DATASETS}

    # Names decide what is read: a staged file stands before an archive member of the same path,
    # and members are unpacked only if their loader hasn't loaded them yet.
    staged = list_files(lines).select("path").union(books.select("path"))
    listed = staging.keep_listing(archives, f"{tables[rules.ICD10CM]}/_archives")
    staging.report_unreadable(unreadable(listed))
    placed = freeze(staging.place_members(listed).join(staged, "path", "left_anti"))
    listing = staged.union(placed.select("path")).distinct().withColumn("src_file_name", base_name("path"))
    pending = [pending_files(spark, release_files(d, listing), tables[d]).select("path") for d in rules.DATASETS]
    wanted = freeze(placed.join(reduce(DataFrame.union, pending), "path", "left_semi"))
    member_lines, member_books = staging.member_sources(archives, wanted)

    def load(dataset):
        source = books.union(member_books) if dataset in rules.WORKBOOK_DATASETS else lines.union(member_lines)
        return load_dataset(spark, dataset, source, tables[dataset], load_date)

    run_concurrently({d: (lambda d=d: load(d)) for d in rules.DATASETS})
    loaded = {d: read_code_table(spark, d, tables[d]) for d in rules.DATASETS}
    return reports.loaded_files_ledger(loaded)


# ------------------------------------------------------------------ parsing


def parse_code_lists_job(spark, data_dir):
    """Code-list lines split into code and description, for every code-list file."""
    lines = read_input(spark, data_dir, "release_lines")
    roots = (rules.STAGING_ROOTS[rules.ICD10CM], rules.STAGING_ROOTS[rules.ICD10PCS])
    name = base_name("path")
    chosen = lines.filter(
        (F.col("path").startswith(roots[0]) | F.col("path").startswith(roots[1]))
        & (name.startswith("icd10cm_codes") | name.startswith("icd10pcs_codes"))
    )
    return parse_code_lists(chosen)


def parse_poa_lists_job(spark, data_dir):
    """POA exemption lines split into code and description by tab position."""
    lines = under_root(read_input(spark, data_dir, "release_lines"), rules.STAGING_ROOTS[rules.POA])
    return parse_poa_lists(lines.filter(rules.takes(rules.POA, base_name("path"))))


def parse_ptp_lines_job(spark, data_dir):
    """Pair-edit lines parsed into seven text fields after the preamble."""
    lines = under_root(read_input(spark, data_dir, "release_lines"), rules.STAGING_ROOTS[rules.PTP])
    return parse_ptp_lines(lines.filter(rules.takes(rules.PTP, base_name("path"))))


def decode_workbook_rows(spark, data_dir):
    """First sheet of every workbook as rows of cell text."""
    decoded = decode_workbooks(read_input(spark, data_dir, "workbook_files"))
    broken = F.raise_error(F.concat(F.lit("unreadable workbook "), F.col("path"), F.lit(": "), F.col("error")))
    return decoded.select("path", F.when(F.col("error").isNull(), F.col("row_no")).otherwise(broken.cast("int")).alias("row_no"), "cells")


def _taken_workbooks(spark, data_dir):
    """Decoded rows of every workbook the two workbook loaders take, and their listing
    ``(path, dataset, src_file_name, src_file_date, tag)``."""
    books = read_input(spark, data_dir, "workbook_files")
    frames = []
    listings = []
    for dataset in rules.WORKBOOK_DATASETS:
        scoped = books.filter(F.col("path").startswith(rules.STAGING_ROOTS[dataset]))
        files = freeze(release_files(dataset, workbook_listing(scoped)))
        listings.append(files.withColumn("dataset", F.lit(dataset)))
        frames.append(decode_pending_workbooks(dataset, scoped, files))
    decoded = frames[0].unionByName(frames[1])
    listing = listings[0].unionByName(listings[1])
    return decoded, listing


def normalize_workbook_headers(spark, data_dir):
    """Each raw workbook header with its loader column name and whether it is dropped."""
    decoded, listing = _taken_workbooks(spark, data_dir)
    return checks.header_inventory(decoded, listing.select("path", "dataset"))


def parse_hcpcs_dates(spark, data_dir):
    """The four service-code date cells of every row, parsed, with unparseable ones flagged."""
    decoded, listing = _taken_workbooks(spark, data_dir)
    hcpcs_paths = listing.filter(F.col("dataset") == rules.HCPCS).select("path")
    return checks.hcpcs_date_cells(decoded.join(hcpcs_paths, "path", "left_semi"))


def coerce_mue_values(spark, data_dir):
    """Unit-limit cells of every unit-limit workbook as numbers, non-numeric text null."""
    decoded, listing = _taken_workbooks(spark, data_dir)
    mue_paths = listing.filter(F.col("dataset") == rules.MUE).select("path")
    frame = project_layouts(decoded.join(mue_paths, "path", "left_semi"), MUE_RENAMES)
    code = F.col("hcpcs_cpt_code") if "hcpcs_cpt_code" in frame.columns else F.lit(None).cast("string")
    raw = F.col("mue_values") if "mue_values" in frame.columns else F.lit(None).cast("string")
    return frame.select(
        "path", "row_no", null_missing(code).alias("hcpcs_cpt_code"), raw.alias("raw"),
        decimal_value(null_missing(raw)).alias("value"),
    )


def workbook_layouts(spark, data_dir):
    """Distinct header layouts of the workbooks the loaders take."""
    decoded, listing = _taken_workbooks(spark, data_dir)
    return checks.workbook_layouts(decoded, listing.select("path", "dataset", "src_file_date"))


def file_release_dates(spark, data_dir):
    """Dataset, release date and tag of every staged file a loader's name rule takes."""
    lines = read_input(spark, data_dir, "release_lines")
    books = read_input(spark, data_dir, "workbook_files")
    paths = list_files(lines).select("path").unionByName(books.select("path")).distinct()
    paths = paths.withColumn("src_file_name", base_name("path")).withColumn(
        "dataset", rules.dataset_of_path("path")
    ).filter(F.col("dataset").isNotNull())
    frames = []
    for dataset in rules.DATASETS:
        mine = paths.filter(F.col("dataset") == dataset).select("path", "src_file_name")
        dated = release_metadata(dataset, mine)
        frames.append(dated.select("path", F.lit(dataset).alias("dataset"), "src_file_date", "tag"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def same_name_conflicts(spark, data_dir):
    """Base names staged at several paths, the path the loaders take, and content equality."""
    return checks.same_name_conflicts(
        read_input(spark, data_dir, "release_lines"), read_input(spark, data_dir, "workbook_files")
    )


def validate_staged_files(spark, data_dir):
    """Files and lines a text loader would reject or mangle, written to a findings table."""
    findings = new_location(spark, "staged_file_findings")
    checks.validate_staged_files(read_input(spark, data_dir, "release_lines")).write.parquet(findings)
    return spark.read.parquet(findings)


# --------------------------------------------------------------- table reports


def loaded_files_ledger(spark, data_dir):
    """Source files in each loaded table with row counts and release date."""
    return reports.loaded_files_ledger(loaded_tables(spark, data_dir))


def codes_per_release(spark, data_dir):
    """Rows, distinct codes and files per table and release."""
    return reports.codes_per_release(loaded_tables(spark, data_dir, [d for d in rules.DATASETS if d != rules.PTP]))


def approx_distinct_codes(spark, data_dir):
    """Estimated distinct codes per table and release, cheap at any size."""
    return reports.approx_distinct_codes(loaded_tables(spark, data_dir, [d for d in rules.DATASETS if d != rules.PTP]))


def duplicate_rows_by_file(spark, data_dir):
    """Repeated rows per loaded source file."""
    return reports.duplicate_rows_by_file(loaded_tables(spark, data_dir))


def release_coverage_gaps(spark, data_dir):
    """Expected release periods with no loaded file."""
    return reports.release_coverage_gaps(loaded_tables(spark, data_dir))


def code_format_violations(spark, data_dir):
    """Loaded codes that break their code system's shape."""
    return reports.code_format_violations(loaded_tables(spark, data_dir))


def description_change_log(spark, data_dir):
    """Codes whose description changed across releases."""
    return reports.description_change_log(
        loaded_tables(spark, data_dir, [rules.ICD10CM, rules.ICD10PCS, rules.HCPCS])
    )


def publish_release_snapshots(spark, data_dir):
    """Write every release of every table to its own folder; count what was written."""
    tables = loaded_tables(spark, data_dir)
    out = new_location(spark, "snapshots")
    paths = reports.publish_release_snapshots(tables, out)
    written = {name: spark.read.parquet(p) for name, p in paths.items()}
    return reports.snapshot_counts(written)


# ------------------------------------------------------------ release analytics




def _diff(spark, data_dir, dataset, code_col="code", desc_col="description"):
    return releases.code_release_diff(loaded_table(spark, data_dir, dataset), code_col, desc_col)


def icd10cm_release_diff(spark, data_dir):
    """Diagnosis codes added, deleted or re-described between consecutive releases."""
    return _diff(spark, data_dir, rules.ICD10CM)


def icd10pcs_release_diff(spark, data_dir):
    """Procedure codes added, deleted or re-described between consecutive releases."""
    return _diff(spark, data_dir, rules.ICD10PCS)


def hcpcs_release_diff(spark, data_dir):
    """Service codes added, removed or re-described between consecutive releases."""
    return _diff(spark, data_dir, rules.HCPCS, "hcpc", "long_description")


def poa_exempt_release_diff(spark, data_dir):
    """Codes entering or leaving the POA exemption list between consecutive releases."""
    poa = loaded_table(spark, data_dir, rules.POA).filter(F.col("code").isNotNull())
    return releases.membership_diff(poa, ["code"]).select("src_file_date", "prior_date", "code", "change")


def hcpcs_code_history(spark, data_dir):
    """Validity intervals of each service code's description."""
    return releases.version_history(loaded_table(spark, data_dir, rules.HCPCS), "hcpc", "long_description")


def hcpcs_active_on_date(spark, data_dir, as_of: _dt.date = _dt.date(2025, 7, 1)):
    """Service codes in force on ``as_of`` per the latest release published by then."""
    from pyspark.sql import Window

    hcpcs = loaded_table(spark, data_dir, rules.HCPCS)
    release = F.broadcast(releases.latest_release_on(hcpcs, as_of))
    rows = hcpcs.join(release, hcpcs["src_file_date"] == release["release"], "left_semi")
    day = F.lit(as_of).cast("date")
    live = rows.filter(
        F.col("hcpc").isNotNull()
        & (F.col("act_eff_dt").isNull() | (F.col("act_eff_dt") <= day))
        & (F.col("term_dt").isNull() | (F.col("term_dt") > day))
    )
    w = Window.partitionBy("hcpc").orderBy(F.col("src_file_name").desc(), F.col("long_description").asc_nulls_last())
    return live.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") == 1).select(
        "hcpc", "long_description", "act_eff_dt", "term_dt", "src_file_date"
    )


def hcpcs_column_changes(spark, data_dir):
    """Service-code fields (prices, coverage, BETOS, dates, ...) whose value changed for a
    code between consecutive releases; descriptions are covered by the release diff."""
    hcpcs = loaded_table(spark, data_dir, rules.HCPCS)
    changes = releases.column_changes(hcpcs, "hcpc", ignore=["long_description", "short_description"])
    return changes.withColumnRenamed("code", "hcpc")


def icd10cm_orphan_codes(spark, data_dir):
    """Diagnosis codes whose three-character category is missing from their release."""
    return hierarchy.orphan_codes(loaded_table(spark, data_dir, rules.ICD10CM))


def hcpcs_terminations(spark, data_dir):
    """Service codes carrying a termination date, per release, with days until it."""
    hcpcs = loaded_table(spark, data_dir, rules.HCPCS)
    return hcpcs.filter(F.col("hcpc").isNotNull() & F.col("term_dt").isNotNull()).groupBy(
        "src_file_date", "hcpc"
    ).agg(F.min("term_dt").alias("term_dt")).select(
        "src_file_date", "hcpc", "term_dt",
        F.datediff("term_dt", "src_file_date").cast("int").alias("days"),
    )


def icd10cm_code_parents(spark, data_dir):
    """Nearest ancestor, depth and root of every diagnosis code per release."""
    return hierarchy.code_parents(loaded_table(spark, data_dir, rules.ICD10CM))


def icd10cm_category_counts(spark, data_dir):
    """Diagnosis codes and billable codes per release and category."""
    return hierarchy.category_counts(loaded_table(spark, data_dir, rules.ICD10CM))


def icd10pcs_section_counts(spark, data_dir):
    """Procedure codes per release, section and body system."""
    return hierarchy.section_counts(loaded_table(spark, data_dir, rules.ICD10PCS))


def poa_codes_missing_from_icd10cm(spark, data_dir):
    """POA-exempt codes that are not diagnosis codes of the same release."""
    t = loaded_tables(spark, data_dir, [rules.POA, rules.ICD10CM])
    return hierarchy.poa_missing_from_icd10cm(t[rules.POA], t[rules.ICD10CM])


def ptp_codes_missing_from_hcpcs(spark, data_dir):
    """Pair-edit codes absent from the service-code release in force."""
    t = loaded_tables(spark, data_dir, [rules.PTP, rules.HCPCS])
    return hierarchy.codes_missing_from_hcpcs(hierarchy.ptp_codes(t[rules.PTP]), t[rules.HCPCS])


def mue_codes_missing_from_hcpcs(spark, data_dir):
    """Unit-limit codes absent from the service-code release in force."""
    t = loaded_tables(spark, data_dir, [rules.MUE, rules.HCPCS])
    codes = t[rules.MUE].select("service_type", "src_file_date", F.col("hcpcs_cpt_code").alias("code"))
    return hierarchy.codes_missing_from_hcpcs(codes, t[rules.HCPCS], ["service_type"])


def ptp_edits_on_terminated_codes(spark, data_dir):
    """Pair edits on codes already terminated when the edit file was released."""
    t = loaded_tables(spark, data_dir, [rules.PTP, rules.HCPCS])
    return hierarchy.edits_on_terminated_codes(t[rules.PTP], t[rules.HCPCS])


def ptp_active_on_date(spark, data_dir, as_of: _dt.date = _dt.date(2025, 1, 1)):
    """Pair edits in force on ``as_of`` from the latest release published by then."""
    return pair_edits.active_on(loaded_table(spark, data_dir, rules.PTP), as_of)


def ptp_edit_history(spark, data_dir):
    """First and last appearance, releases and modifier changes per code pair."""
    return pair_edits.edit_history(loaded_table(spark, data_dir, rules.PTP))


def ptp_mutual_pairs(spark, data_dir):
    """Code pairs edited in both directions within one file."""
    return pair_edits.mutual_pairs(loaded_table(spark, data_dir, rules.PTP))


def ptp_modifier_conflicts(spark, data_dir):
    """Pairs repeated in a file with differing modifier or effective date."""
    return pair_edits.modifier_conflicts(loaded_table(spark, data_dir, rules.PTP))


def ptp_release_diff(spark, data_dir):
    """Pair edits added or dropped between consecutive releases per category."""
    return pair_edits.release_diff(loaded_table(spark, data_dir, rules.PTP))


def ptp_top_column1_codes(spark, data_dir, k: int = 10):
    """Column-1 codes with the most edits per release."""
    return pair_edits.top_column1_codes(loaded_table(spark, data_dir, rules.PTP), k)


def approx_ptp_heavy_hitters(spark, data_dir, share: float = 0.01):
    """Column-1 codes holding at least ``share`` of all pair-edit rows."""
    return pair_edits.heavy_hitters(loaded_table(spark, data_dir, rules.PTP), share)


def ptp_pair_components(spark, data_dir):
    """Connected components of codes linked by edits per release and category."""
    return pair_edits.pair_components(loaded_table(spark, data_dir, rules.PTP))


def mue_service_summary(spark, data_dir):
    """Per unit-limit release and service type: codes and limit statistics."""
    return limits.service_summary(loaded_table(spark, data_dir, rules.MUE))


def approx_mue_quantiles(spark, data_dir):
    """Approximate quartiles and 99th percentile of limits per service type."""
    return limits.limit_quantiles(loaded_table(spark, data_dir, rules.MUE))


def mue_limit_changes(spark, data_dir):
    """Unit limits that changed between consecutive releases."""
    return limits.limit_changes(loaded_table(spark, data_dir, rules.MUE))


def mue_limit_as_of(spark, data_dir):
    """Limits of both codes of every pair edit, as of the edit file's date."""
    t = loaded_tables(spark, data_dir, [rules.PTP, rules.MUE])
    return limits.limits_as_of(t[rules.PTP], t[rules.MUE])


def quarterly_table(spark, data_dir, dataset) -> DataFrame:
    """A code table loaded from the files that successive quarters (for diagnosis codes, years)
    published over the same codes."""
    source = "quarterly_workbooks" if dataset in rules.WORKBOOK_DATASETS else "quarterly_edit_lines"
    source = "yearly_code_lines" if dataset == rules.ICD10CM else source
    table = new_location(spark, dataset)
    load_dataset(spark, dataset, read_input(spark, data_dir, source), table)
    return read_code_table(spark, dataset, table)


def ptp_deletions_by_release(spark, data_dir):
    """Pair edits per quarter of their deletion date, and those newly deleted in each release."""
    return pair_edits.deletions_by_release(quarterly_table(spark, data_dir, rules.PTP))


def mue_limits_for_hcpcs_release(spark, data_dir):
    """Unit limits with the description of their code in the service-code release in force."""
    return limits.limits_with_descriptions(quarterly_table(spark, data_dir, rules.MUE), quarterly_table(spark, data_dir, rules.HCPCS))


def build_code_dictionary(spark, data_dir):
    """Every diagnosis, procedure and service code with its current description and limits."""
    t = loaded_tables(spark, data_dir, [rules.ICD10CM, rules.ICD10PCS, rules.POA])
    t |= {d: quarterly_table(spark, data_dir, d) for d in rules.WORKBOOK_DATASETS}
    return descriptions.code_dictionary(t[rules.ICD10CM], t[rules.ICD10PCS], t[rules.POA], t[rules.HCPCS], t[rules.MUE])


def near_duplicate_descriptions(spark, data_dir):
    """Pairs of diagnosis codes of one release with nearly equal descriptions."""
    return descriptions.near_duplicates(loaded_table(spark, data_dir, rules.ICD10CM))


def deleted_to_added_crosswalk(spark, data_dir):
    """Most similar added code for each deleted diagnosis code."""
    return descriptions.crosswalk(icd10cm_release_diff(spark, data_dir))


def description_token_index(spark, data_dir):
    """Inverted index from description words to codes across tables and releases."""
    t = loaded_tables(spark, data_dir, [rules.ICD10CM, rules.ICD10PCS, rules.POA, rules.HCPCS])
    return descriptions.token_index({
        rules.ICD10CM: (t[rules.ICD10CM], "code", "description"),
        rules.ICD10PCS: (t[rules.ICD10PCS], "code", "description"),
        rules.POA: (t[rules.POA], "code", "description"),
        rules.HCPCS: (t[rules.HCPCS], "hcpc", "long_description"),
    })


def upsert_current_icd10cm(spark, data_dir):
    """Current diagnosis-code table after merging every release in date order."""
    cm = loaded_table(spark, data_dir, rules.ICD10CM)
    return releases.upsert_current(spark, cm, new_location(spark, "icd10cm_current"))


def evolve_table_schema(spark, data_dir):
    """Load the service-code workbooks one file per write in release order, widening the
    table as new columns appear; report non-null counts per file and column."""
    table = new_location(spark, "hcpcs_evolving")
    load_service_codes_in_order(spark, read_input(spark, data_dir, "workbook_files"), table)
    loaded = read_table(spark, table, evolving=True)
    cols = loaded.columns
    stacked = loaded.select(
        "src_file_name",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).isNotNull().cast("long").alias("v")) for c in cols
        ])).alias("cell"),
    )
    return stacked.groupBy("src_file_name", F.col("cell.column_name").alias("column_name")).agg(
        F.sum("cell.v").alias("non_null")
    )


# ------------------------------------------------------------------- claims


def current_code_for_retired(spark, data_dir):
    """For every deleted diagnosis code, the code that stands for it in the latest list."""
    return successors.current_codes(quarterly_table(spark, data_dir, rules.ICD10CM))


def recode_claim_diagnoses(spark, data_dir):
    """Bring the diagnosis of every claim line up to the latest code list. Recoded lines are written to
    one table, and those whose diagnosis is unlisted or retired to another; both are returned."""
    codes = quarterly_table(spark, data_dir, rules.ICD10CM)
    judged = freeze(successors.recode_diagnoses(read_input(spark, data_dir, "claim_lines"), codes, successors.current_codes(codes)))
    usable = F.col("status").isin("current", "replaced")
    written = {new_location(spark, "recoded_claims"): usable, new_location(spark, "claims_set_aside"): ~usable}
    for path, chosen in written.items():
        judged.filter(chosen).write.parquet(path)
    return spark.read.schema(judged.schema).parquet(*written)


def claims_on_inactive_codes(spark, data_dir):
    """Claim lines whose service code was not valid on the day of service."""
    return claims.inactive_codes(read_input(spark, data_dir, "claim_lines"), quarterly_table(spark, data_dir, rules.HCPCS))


def replay_claims_on_releases(spark, data_dir):
    """Code pairs billed in the year before a pair-edit release that the release newly forbids or frees."""
    return claims.replayed_edits(read_input(spark, data_dir, "claim_lines"), quarterly_table(spark, data_dir, rules.PTP))


def best_billable_lines(spark, data_dir):
    """Of each claim, the codes with the most units that no pair edit forbids together."""
    return claims.billable_codes(read_input(spark, data_dir, "claim_lines"), quarterly_table(spark, data_dir, rules.PTP))


def codes_billed_together(spark, data_dir):
    """Sets of service codes often billed together that no pair edit covers."""
    return claims.codes_billed_together(read_input(spark, data_dir, "claim_lines"), quarterly_table(spark, data_dir, rules.PTP))


def nearest_valid_code(spark, data_dir):
    """Valid service codes one character away from unknown codes on claims and pair edits."""
    lines = read_input(spark, data_dir, "claim_lines")
    return matching.nearest_codes(lines, quarterly_table(spark, data_dir, rules.PTP), quarterly_table(spark, data_dir, rules.HCPCS))


def search_code_descriptions(spark, data_dir):
    """The ten long descriptions that answer each short description of the latest release best."""
    hcpcs = quarterly_table(spark, data_dir, rules.HCPCS)
    latest = hcpcs.agg(F.max("src_file_date").alias("src_file_date"))  # one row
    current = hcpcs.join(F.broadcast(latest), "src_file_date")
    documents = current.filter("hcpc IS NOT NULL").groupBy(F.col("hcpc").alias("id")).agg(F.min("long_description").alias("text"))
    found = matching.search_descriptions(current.select(F.col("short_description").alias("search")), documents)
    return found.withColumnRenamed("id", "hcpc")


# ------------------------------------------------------- reports from summaries


def incremental_release_counts(sources: dict[str, DataFrame], store: str) -> DataFrame:
    """Rows and distinct codes per release of the given ``sources`` (by dataset), kept up to date: only
    files without a summary in ``store`` are read."""
    for dataset, source in sources.items():
        summaries.summarise_new_files(dataset, source, store, summaries.code_sketch(dataset))
    first = next(iter(sources.values()))
    return summaries.release_counts(summaries.read_summaries(first.sparkSession, store))


def unit_limit_drift(spark, data_dir):
    """How far unit limits moved between consecutive releases, from one summary per workbook."""
    books, store = read_input(spark, data_dir, "quarterly_workbooks"), new_location(spark, "limit_summaries")
    sketch = F.kll_sketch_agg_double("mue_values", summaries.KLL_SIZE)
    summaries.summarise_new_files(rules.MUE, books, store, sketch, F.col("mue_values").isNotNull())
    return summaries.limit_drift(summaries.read_summaries(spark, store))


def match_renamed_columns(spark, data_dir):
    """Columns of differently laid out workbooks that hold the same data, whatever their names."""
    books, groups = read_input(spark, data_dir, "quarterly_workbooks"), []
    for dataset in rules.WORKBOOK_DATASETS:
        scoped = books.filter(F.col("path").startswith(rules.STAGING_ROOTS[dataset]))
        files = freeze(release_files(dataset, workbook_listing(scoped)))
        frame = project_layouts(decode_pending_workbooks(dataset, scoped, files))
        names = [c for c in frame.columns if c not in ("path", "row_no")]
        cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), null_missing(c).alias("value")) for c in names]))
        listing = files.select("path", F.coalesce("tag", F.lit(dataset)).alias("group"))
        groups.append(frame.join(listing, "path").select("group", cells).filter("value IS NOT NULL"))
    return matching.matching_columns(reduce(DataFrame.union, groups))


# ------------------------------------------------------------------ streams


def _text_ledger(spark, tables):
    return reports.loaded_files_ledger({d: read_code_table(spark, d, p) for d, p in tables.items()})


def stream_staged_files(spark, data_dir):
    """Load staged text files as a stream into the four text tables; report what loaded."""
    tables = {d: new_location(spark, d) for d in rules.TEXT_DATASETS}
    streams.stream_staged_files(spark, data_dir, tables, streams.stream_checkpoint(spark, "staged_files"), files_per_batch=None)
    return _text_ledger(spark, tables)


def stream_page_links(spark, data_dir):
    """Maintain the download manifest as fetched pages stream in."""
    store = new_location(spark, "manifest_stream")
    path = streams.stream_page_links(spark, data_dir, store, streams.stream_checkpoint(spark, "page_links"), files_per_batch=None)
    return spark.read.schema(manifest.MANIFEST_SCHEMA).parquet(path).select(*manifest.MANIFEST_COLUMNS)


def stream_archive_arrivals(spark, data_dir):
    """Route and expand archives as they arrive, each archive once."""
    store = new_location(spark, "archive_stream")
    members_path, _ = streams.stream_archive_arrivals(
        spark, data_dir, store, streams.stream_checkpoint(spark, "archive_arrivals"), files_per_batch=None
    )
    return spark.read.schema(staging.STAGED_SCHEMA).parquet(members_path).select(*staging.STAGED_COLUMNS)


def late_release_alerts(spark, data_dir):
    """One alert per quarterly release whose archive was missing when it fell due."""
    store = new_location(spark, "late_releases")
    path = streams.stream_late_releases(spark, data_dir, store, streams.stream_checkpoint(spark, "late_releases"), files_per_batch=None)
    return spark.read.schema("dataset string, due_date date").parquet(path).select("dataset", "due_date")


def quarantine_bad_ptp_rows(spark, data_dir):
    """Load pair edits, setting malformed lines aside; return the quarantined lines."""
    table, bad = new_location(spark, rules.PTP), new_location(spark, "ncci_ptp_quarantine")
    quarantine.load_ptp_with_quarantine(spark, read_input(spark, data_dir, "release_lines"), table, bad)
    return quarantine.read_quarantine(spark, bad)
