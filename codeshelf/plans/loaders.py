"""The six incremental loaders.

Every loader follows one plan:

1. list the staged files below the dataset's root (a distinct projection of paths),
2. keep those its name rule takes, the greatest path per base name,
3. derive each file's release date and tag from its name or folder,
4. drop files already loaded (an anti-join with the table's completed-file ledger),
5. fix that pending list once so the write cannot change it,
6. parse the pending files' lines or workbooks on the executors in one distributed plan,
7. replace the table rows of exactly those files, then record them as completed.

A rerun with nothing new lists, compares and stops without parsing or writing. A run that
stopped after writing only part of its files leaves those files out of the ledger, so the
next run reloads them whole.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from dataclasses import dataclass
from typing import Callable, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codeshelf.functions import rules
from codeshelf.functions.dates import (
    embedded_date,
    fiscal_year_end,
    month_token_start,
    quarter_folder_start,
    short_fiscal_year_end,
)
from codeshelf.functions.text import base_name, null_missing, stem
from codeshelf.functions.dates import cell_date
from codeshelf.operators.parse import PTP_FIELDS, parse_code_lists, parse_poa_lists, parse_ptp_lines
from codeshelf.operators.tables import (
    FILE_COLUMN,
    PROVENANCE,
    empty_source_files,
    read_table,
    replace_source_files,
    table_exists,
    write_by_source_file,
)
from codeshelf.operators.workbook_frames import (
    HCPCS_DATE_COLUMNS,
    HCPCS_DROPPED,
    MUE_RENAMES,
    decimal_value,
    layouts,
    project_layouts,
)
from codeshelf.session import checkpoint_dir, cut_lineage, freeze
from codeshelf.sources.staged import list_files, latest_per_name, under_root
from codeshelf.sources.workbooks import decode_workbooks

_PROVENANCE_FIELDS = [
    T.StructField("src_file_date", T.DateType()),
    T.StructField("src_file_name", T.StringType()),
    T.StructField("load_date", T.DateType()),
]

CODE_SCHEMA = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("description", T.StringType())]
    + _PROVENANCE_FIELDS
)

PTP_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in PTP_FIELDS]
    + [T.StructField("ptp_category", T.StringType())]
    + _PROVENANCE_FIELDS
)

# Known service-code columns, in sheet order; date columns are typed.
HCPCS_COLUMNS = [
    "hcpc", "seqnum", "recid", "long_description", "short_description", "price1", "price2",
    "mult_pi", "cim1", "mcm1", "statute", "labcert1", "xref1", "cov", "asc_grp", "asc_dt",
    "procnote", "betos", "tos1", "anest_bu", "add_dt", "act_eff_dt", "term_dt", "action_cd",
    "rbcs_cat",
]
HCPCS_SCHEMA = T.StructType(
    [
        T.StructField(n, T.DateType() if n in HCPCS_DATE_COLUMNS else T.StringType())
        for n in HCPCS_COLUMNS
    ]
    + _PROVENANCE_FIELDS
)

MUE_SCHEMA = T.StructType(
    [
        T.StructField("hcpcs_cpt_code", T.StringType()),
        T.StructField("mue_values", T.DoubleType()),
        T.StructField("mue_adjudication_indicator", T.StringType()),
        T.StructField("mue_rationale", T.StringType()),
        T.StructField("service_type", T.StringType()),
    ]
    + _PROVENANCE_FIELDS
)

SCHEMAS = {
    rules.ICD10CM: CODE_SCHEMA,
    rules.POA: CODE_SCHEMA,
    rules.ICD10PCS: CODE_SCHEMA,
    rules.HCPCS: HCPCS_SCHEMA,
    rules.MUE: MUE_SCHEMA,
    rules.PTP: PTP_SCHEMA,
}
EVOLVING = {rules.HCPCS, rules.MUE}

# Rows above the header row in the named service-code workbooks; all others have none.
HCPCS_HEADER_OFFSETS = {
    "HCPC2020_APRIL_ANWEB_w_disclaimer_v5.xlsx": 10,
    "HCPC2021_APR_CONTR_ANWEB.xlsx": 9,
    "HCPC2020_OCT_ANWEB.xlsx": 10,
}
# Unit-limit workbooks carry one banner row above the header.
MUE_HEADER_OFFSET = 1

LEDGER_FOLDER = "_loaded"

# Tasks that decode workbooks; more workbooks share them.
MOST_DECODING_TASKS = 1000

# Files that an error message names; it also says how many there are.
NAMED_IN_ERRORS = 20


class LoadResult(NamedTuple):
    """What one loader run loaded: the fixed listing of its files and their number."""

    files: DataFrame
    count: int

    def names(self) -> list[str]:
        """Base names of the loaded files (collects the listing; it is one row per file)."""
        return sorted(r[FILE_COLUMN] for r in self.files.select(FILE_COLUMN).collect())


def _ledger_path(table: str) -> str:
    return f"{table}/{LEDGER_FOLDER}"


def _first_folder(path, root: str):
    rest = F.substring(path, len(root) + 1, 2147483647)
    return F.substring_index(rest, "/", 1)


def release_metadata(dataset: str, files: DataFrame, root: str | None = None) -> DataFrame:
    """Release date and tag of each listed file ``(path, src_file_name)``:
    ``(path, src_file_name, src_file_date, tag)``; undecodable dates are null."""
    root = root or rules.STAGING_ROOTS[dataset]
    name = F.col("src_file_name")
    tag = F.lit(None).cast("string")
    if dataset in (rules.ICD10CM, rules.ICD10PCS):
        date = fiscal_year_end(stem(name))
    elif dataset == rules.POA:
        date = short_fiscal_year_end(stem(name))
    elif dataset == rules.HCPCS:
        date = month_token_start(name)
    elif dataset == rules.MUE:
        date = embedded_date(stem(name))
        tag = F.get(F.split(stem(name), "_"), 2)
    elif dataset == rules.PTP:
        date = quarter_folder_start(_first_folder(F.col("path"), root))
        tag = F.when(name.startswith("ccipra"), F.lit("practitioner")).otherwise(F.lit("hospital"))
    else:
        raise ValueError(f"unknown dataset {dataset}")
    return files.select("path", "src_file_name", date.alias("src_file_date"), tag.alias("tag"))


def release_files(dataset: str, files: DataFrame, root: str | None = None) -> DataFrame:
    """Files a loader takes, one per base name (the greatest path), with release metadata:
    ``(path, src_file_name, src_file_date, tag)``."""
    root = root or rules.STAGING_ROOTS[dataset]
    taken = files.filter(
        F.col("path").startswith(root) & rules.takes(dataset, F.col("src_file_name"))
    )
    return release_metadata(dataset, latest_per_name(taken), root)


_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField(FILE_COLUMN, T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("src_file_date", T.DateType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("loaded", T.BooleanType()),
        T.StructField("run", T.LongType()),
    ]
)


def _record(table: str, files: DataFrame, load_date, loaded: bool = True) -> None:
    """Add one small file to the ledger: what this run loaded, or no longer holds."""
    entries = files.select(
        FILE_COLUMN, "path", "src_file_date", F.lit(load_date).cast("date").alias("load_date"),
        F.lit(loaded).alias("loaded"), F.lit(time.time_ns()).alias("run"),
    )
    entries.coalesce(1).write.mode("append").parquet(_ledger_path(table))


def completed_files(spark: SparkSession, table: str) -> DataFrame:
    """``(src_file_name, done_path, run)`` of the files fully loaded into ``table``.

    Only the ledger is read. It is written after the data, so a file of which a stopped run
    wrote a part isn't in it, while a file without data rows is."""
    if not table_exists(spark, _ledger_path(table)):
        return spark.createDataFrame([], f"{FILE_COLUMN} string, done_path string, run long")
    ledger = spark.read.schema(_LEDGER_SCHEMA).parquet(_ledger_path(table))
    latest = ledger.groupBy(FILE_COLUMN).agg(F.max_by(F.struct("loaded", "path"), "run").alias("last"), F.max("run").alias("run"))
    return latest.filter("last.loaded").select(FILE_COLUMN, F.col("last.path").alias("done_path"), "run")


def pending_files(
    spark: SparkSession,
    files: DataFrame,
    table: str,
    force: bool = False,
    names: list[str] | None = None,
    replace_lesser_paths: bool = False,
) -> DataFrame:
    """Release files not yet completed in ``table`` (all of them with ``force``),
    optionally limited to the base names in ``names``. With ``replace_lesser_paths`` a
    loaded name is taken again when it now comes from a greater path."""
    if names is not None:
        files = files.filter(F.col(FILE_COLUMN).isin(list(names)))
    if force:
        return files
    if replace_lesser_paths:
        done = completed_files(spark, table).drop("run")
        return files.join(done, FILE_COLUMN, "left").filter(
            F.col("done_path").isNull() | (F.col("done_path") < F.col("path"))
        ).drop("done_path")
    return files.join(completed_files(spark, table), FILE_COLUMN, "left_anti")


def _raise_on_bad_dates(pending: DataFrame, dataset: str) -> None:
    undated = pending.filter(F.col("src_file_date").isNull())
    bad = [r["path"] for r in undated.select("path").orderBy("path").limit(NAMED_IN_ERRORS).collect()]
    if bad:
        raise ValueError(f"{dataset}: cannot derive a release date from {undated.count()} file(s): {', '.join(bad)}")


def _clear_vanished(spark, dataset, table, files_fixed, names, force, load_date) -> None:
    """With ``force``, names the caller lists that have no staged file any more lose their rows.

    Without a list nothing is cleared, as the source may hold only some of the table's files."""
    if not force or names is None or not table_exists(spark, table):
        return
    staged = {r[FILE_COLUMN] for r in files_fixed.filter(F.col(FILE_COLUMN).isin(names)).select(FILE_COLUMN).collect()}
    gone = sorted(set(names) - staged)
    if gone:
        empty_source_files(spark, table, gone, SCHEMAS[dataset])
        listed = spark.createDataFrame([(n, None, None) for n in gone], f"{FILE_COLUMN} string, path string, src_file_date date")
        _record(table, listed, load_date, loaded=False)


def _meta(pending: DataFrame) -> DataFrame:
    return pending.select("path", "src_file_name", "src_file_date", "tag")


def load_frame(dataset: str, source: DataFrame, files: DataFrame, load_date) -> DataFrame:
    """The rows that the dataset's loader writes for the (fixed) ``files``."""
    frame = workbook_load_frame if dataset in rules.WORKBOOK_DATASETS else text_load_frame
    return frame(dataset, source, files, load_date)


def load_pending(dataset: str, source: DataFrame, pending: DataFrame, table: str, load_date: _dt.date) -> LoadResult:
    """Parse the (fixed) ``pending`` files, replace their rows in ``table`` and record them."""
    count = pending.count()
    if count:
        _raise_on_bad_dates(pending, dataset)
        replace_source_files(load_frame(dataset, source, pending, load_date), pending, table, SCHEMAS[dataset])
        _record(table, pending, load_date)
    return LoadResult(pending, count)


# ---------------------------------------------------------------- text datasets


def _shape_code_list(parsed: DataFrame) -> DataFrame:
    return parsed.select("code", "description", "src_file_date", "src_file_name")


def _shape_poa(parsed: DataFrame) -> DataFrame:
    bad = F.raise_error(
        F.concat(
            F.lit("icd10cm_poa_exempt: line with fewer than 3 tab fields in "),
            F.col("path"), F.lit(" at line "), F.col("line_no").cast("string"),
        )
    )
    return parsed.select(
        F.when(F.col("valid"), F.col("code")).otherwise(bad.cast("string")).alias("code"),
        "description", "src_file_date", "src_file_name",
    )


def _shape_ptp(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        *PTP_FIELDS, F.col("tag").alias("ptp_category"), "src_file_date", "src_file_name"
    )


@dataclass(frozen=True)
class TextSpec:
    """How a text dataset is parsed and shaped into table rows."""

    parse: Callable[..., DataFrame]
    shape: Callable[[DataFrame], DataFrame]


TEXT_SPECS = {
    rules.ICD10CM: TextSpec(parse_code_lists, _shape_code_list),
    rules.POA: TextSpec(parse_poa_lists, _shape_poa),
    rules.ICD10PCS: TextSpec(parse_code_lists, _shape_code_list),
    rules.PTP: TextSpec(parse_ptp_lines, _shape_ptp),
}


def text_load_frame(dataset: str, lines: DataFrame, pending: DataFrame, load_date) -> DataFrame:
    """The rows a text loader writes for the given (fixed) pending files."""
    spec = TEXT_SPECS[dataset]
    chosen = lines.join(pending.select("path"), "path", "left_semi")
    out = spec.shape(spec.parse(chosen).join(_meta(pending), "path")).withColumn("load_date", F.lit(load_date).cast("date"))
    return out.select(*[f.name for f in SCHEMAS[dataset].fields])


def load_text_dataset(
    spark: SparkSession,
    dataset: str,
    lines: DataFrame,
    table: str,
    load_date: _dt.date | None = None,
    root: str | None = None,
    force: bool = False,
    names: list[str] | None = None,
    replace_lesser_paths: bool = False,
) -> LoadResult:
    """Incrementally load a text dataset (icd10cm, icd10cm_poa_exempt, icd10pcs, ncci_ptp)
    from staged line rows into the table at ``table``."""
    load_date = load_date or _dt.date.today()
    root = root or rules.STAGING_ROOTS[dataset]
    scoped = under_root(lines, root)
    files = release_files(dataset, list_files(scoped), root)
    files_fixed = freeze(files)
    _clear_vanished(spark, dataset, table, files_fixed, names, force, load_date)
    pending = freeze(pending_files(spark, files_fixed, table, force, names, replace_lesser_paths))
    return load_pending(dataset, scoped, pending, table, load_date)


# ------------------------------------------------------------ workbook datasets


def rows_above_header(dataset: str):
    """How many rows the workbook ``src_file_name`` has above its header."""
    name = F.col("src_file_name")
    if dataset == rules.HCPCS:
        out = F.lit(0)
        for file_name, rows in HCPCS_HEADER_OFFSETS.items():
            out = F.when(name == file_name, F.lit(rows)).otherwise(out)
        return out
    return F.lit(MUE_HEADER_OFFSET)


def decode_pending_workbooks(dataset: str, workbooks: DataFrame, pending: DataFrame) -> DataFrame:
    """Decoded rows of the pending workbooks (checkpointed, as they are read twice); fails
    naming any workbook that cannot be read."""
    listing = pending.select("path", rows_above_header(dataset).alias("skip_rows"))
    books = workbooks.select("path", "content").join(listing, "path")
    # Workbooks are small to read but slow to decode, so they are dealt out by number, not size.
    books = books.repartition(min(max(pending.count(), 1), MOST_DECODING_TASKS), "path")
    decoded = cut_lineage(decode_workbooks(books))
    unread = decoded.filter(F.col("error").isNotNull()).select("path", "error")
    broken = unread.orderBy("path").limit(NAMED_IN_ERRORS).collect()
    if broken:
        detail = "; ".join(f"{r['path']}: {r['error']}" for r in broken)
        raise ValueError(f"{dataset}: {unread.count()} unreadable workbook(s): {detail}")
    return decoded


def _shape_hcpcs(frame: DataFrame) -> DataFrame:
    data_cols = [c for c in frame.columns if c not in ("path", "row_no", "src_file_name", "src_file_date", "tag")]
    exprs = {}
    for c in data_cols:
        value = null_missing(F.col(c))
        if c in HCPCS_DATE_COLUMNS:
            parsed = cell_date(value)
            bad = F.raise_error(
                F.concat(
                    F.lit(f"hcpcs: cell {c} = '"), value, F.lit("' is not a date in "),
                    F.col("src_file_name"), F.lit(" row "), F.col("row_no").cast("string"),
                )
            )
            value = F.when(value.isNull() | parsed.isNotNull(), parsed).otherwise(bad.cast("date"))
        exprs[c] = value
    kept = [c for c in data_cols if c not in HCPCS_DROPPED]
    ordered = [c for c in HCPCS_COLUMNS if c in kept] + [c for c in kept if c not in HCPCS_COLUMNS]
    missing_dates = [
        F.lit(None).cast("date").alias(c) for c in HCPCS_DATE_COLUMNS if c not in kept
    ]
    return frame.select(
        *[exprs[c].alias(c) for c in ordered], *missing_dates, "src_file_date", "src_file_name"
    )


def _shape_mue(frame: DataFrame) -> DataFrame:
    data_cols = [c for c in frame.columns if c not in ("path", "row_no", "src_file_name", "src_file_date", "tag")]
    exprs = []
    for c in data_cols:
        value = null_missing(F.col(c))
        if c == "mue_values":
            value = decimal_value(value)
        exprs.append(value.alias(c))
    if "mue_values" not in data_cols:
        exprs.append(F.lit(None).cast("double").alias("mue_values"))
    if "hcpcs_cpt_code" not in data_cols:
        exprs.append(F.lit(None).cast("string").alias("hcpcs_cpt_code"))
    return frame.select(*exprs, F.col("tag").alias("service_type"), "src_file_date", "src_file_name")


def _order_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    known = [f.name for f in schema.fields if f.name in df.columns and f.name not in ("src_file_date", "src_file_name", "load_date")]
    extra = [c for c in df.columns if c not in known and c not in ("src_file_date", "src_file_name", "load_date")]
    return df.select(*known, *extra, "src_file_date", "load_date", "src_file_name")


def workbook_load_frame(dataset: str, workbooks: DataFrame, pending: DataFrame, load_date) -> DataFrame:
    """The rows a workbook loader writes for the given (fixed) pending files."""
    return _decoded_load_frame(dataset, decode_pending_workbooks(dataset, workbooks, pending), pending, load_date)


def _decoded_load_frame(dataset: str, decoded: DataFrame, pending: DataFrame, load_date) -> DataFrame:
    frame = project_layouts(decoded, MUE_RENAMES if dataset == rules.MUE else None)
    frame = frame.join(_meta(pending), "path")
    shaped = _shape_hcpcs(frame) if dataset == rules.HCPCS else _shape_mue(frame)
    shaped = shaped.withColumn("load_date", F.lit(load_date).cast("date"))
    return _order_columns(shaped, SCHEMAS[dataset])


def workbook_listing(workbooks: DataFrame) -> DataFrame:
    """Distinct workbook paths with their base names."""
    return workbooks.select("path").distinct().withColumn("src_file_name", base_name("path"))


def load_workbook_dataset(
    spark: SparkSession,
    dataset: str,
    workbooks: DataFrame,
    table: str,
    load_date: _dt.date | None = None,
    root: str | None = None,
    force: bool = False,
    names: list[str] | None = None,
) -> LoadResult:
    """Incrementally load a workbook dataset (hcpcs, ncci_mue) from ``(path, content)``
    rows into the table at ``table``."""
    load_date = load_date or _dt.date.today()
    root = root or rules.STAGING_ROOTS[dataset]
    scoped = workbooks.filter(F.col("path").startswith(root))
    files = release_files(dataset, workbook_listing(scoped), root)
    files_fixed = freeze(files)
    _clear_vanished(spark, dataset, table, files_fixed, names, force, load_date)
    pending = freeze(pending_files(spark, files_fixed, table, force, names))
    return load_pending(dataset, scoped, pending, table, load_date)


def load_service_codes_in_order(spark: SparkSession, workbooks: DataFrame, table: str, load_date: _dt.date | None = None) -> None:
    """Load service-code workbooks into the new table ``table`` in order of release, one file per write.

    Each write holds only its file's columns, so that the table widens when a column first appears.
    All workbooks are decoded together before, which leaves one small job for each."""
    load_date = load_date or _dt.date.today()
    scoped = workbooks.filter(F.col("path").startswith(rules.STAGING_ROOTS[rules.HCPCS]))
    files = freeze(release_files(rules.HCPCS, workbook_listing(scoped)))
    _raise_on_bad_dates(files, rules.HCPCS)
    decoded = decode_pending_workbooks(rules.HCPCS, scoped, files)
    rows = _decoded_load_frame(rules.HCPCS, decoded, files, load_date)
    waiting = f"{checkpoint_dir(spark)}/waiting/{uuid.uuid4().hex}"
    rows.repartition(FILE_COLUMN).write.partitionBy(FILE_COLUMN).parquet(waiting)
    waiting_rows = spark.read.schema(rows.schema).parquet(waiting)
    headers = files.join(layouts(decoded), "path", "left").select(FILE_COLUMN, "names", "src_file_date")
    for file in headers.orderBy("src_file_date", FILE_COLUMN).collect():
        own = {*(file["names"] or []), *HCPCS_DATE_COLUMNS, *PROVENANCE}
        chosen = waiting_rows.filter(F.col(FILE_COLUMN) == file[FILE_COLUMN])
        write_by_source_file(chosen.select([c for c in rows.columns if c in own]), table)
    _record(table, files, load_date)


def load_dataset(
    spark: SparkSession,
    dataset: str,
    source: DataFrame,
    table: str,
    load_date: _dt.date | None = None,
    root: str | None = None,
    force: bool = False,
    names: list[str] | None = None,
) -> LoadResult:
    """Load any of the six datasets; ``source`` is line rows for text datasets and
    ``(path, content)`` rows for workbook datasets."""
    if dataset in rules.WORKBOOK_DATASETS:
        return load_workbook_dataset(spark, dataset, source, table, load_date, root, force, names)
    return load_text_dataset(spark, dataset, source, table, load_date, root, force, names)


def read_code_table(spark: SparkSession, dataset: str, table: str) -> DataFrame:
    """A loaded code table with its columns in the loader's order."""
    df = read_table(spark, table, SCHEMAS[dataset], evolving=dataset in EVOLVING)
    schema = SCHEMAS[dataset]
    known = [f.name for f in schema.fields]
    for f in schema.fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    head = [n for n in known if n not in ("src_file_date", "src_file_name", "load_date")]
    extra = [c for c in df.columns if c not in known]
    return df.select(*head, *extra, "src_file_date", "src_file_name", "load_date")
