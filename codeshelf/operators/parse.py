"""Parsers for the three staged text layouts. All run as JVM expressions over line rows.

* Code lists: fixed width, characters 1-8 are the code, the rest the description.
* POA exemption lists: one header line, then tab-separated ``order, code, description``.
* Pair-edit files: six preamble lines, then seven tab-separated, quote-aware fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeshelf.functions.text import drop_bom, drop_trailing_cr, null_missing, strip_ws
from codeshelf.session import freeze
from codeshelf.sources.staged import preamble_end

PTP_FIELDS = [
    "procedure_1",
    "procedure_2",
    "in_existence_prior_to_1996",
    "effective_date",
    "deletion_date",
    "modifier_allowed",
    "ptp_edit_rationale",
]
PTP_PREAMBLE_LINES = 6
PTP_CSV_OPTIONS = {"sep": "\t", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "malformed"}


def _with_first_line(lines: DataFrame, k: int) -> DataFrame:
    # One row per file, so nearly always broadcast; the lines then stay where they are.
    return lines.join(freeze(preamble_end(lines, k)), "path")


def parse_code_lists(lines: DataFrame) -> DataFrame:
    """``(path, line_no, code, description)`` for every line of fixed-width code lists.

    A byte-order mark opening a file's first line is dropped; both fields are stripped of
    Unicode whitespace; blank lines give two empty strings.
    """
    rows = _with_first_line(lines, 1)
    text = F.when(F.col("line_no") == F.col("first_no"), drop_bom("line")).otherwise(F.col("line"))
    return rows.select(
        "path",
        "line_no",
        strip_ws(F.substring(text, 1, 8)).alias("code"),
        strip_ws(F.substring(text, 9, 2147483647)).alias("description"),
    )


def parse_poa_lists(lines: DataFrame) -> DataFrame:
    """``(path, line_no, code, description, valid)`` for POA exemption lists.

    The first line of each file is a header and is skipped. Fields are split on tabs with no
    quote handling and are neither trimmed nor unquoted; one trailing carriage return is
    removed. Lines with fewer than three fields have ``valid = false`` and null fields.
    """
    rows = _with_first_line(lines, 1).filter(F.col("line_no") > F.col("skip_through"))
    fields = F.split(drop_trailing_cr("line"), "\t", -1)
    valid = F.size(fields) >= 3
    return rows.select(
        "path",
        "line_no",
        F.when(valid, F.get(fields, 1)).alias("code"),
        F.when(valid, F.get(fields, 2)).alias("description"),
        valid.alias("valid"),
    )


def ptp_record(line: Column) -> Column:
    """Struct of the seven text fields of a pair-edit line, honouring double quotes, and
    ``malformed``, which is null exactly when the line has seven fields."""
    schema = ", ".join(f"{name} string" for name in [*PTP_FIELDS, "malformed"])
    return F.from_csv(drop_trailing_cr(line), schema, PTP_CSV_OPTIONS)


def parse_ptp_records(lines: DataFrame) -> DataFrame:
    """``(path, line_no, line, seven_fields, <seven fields>)`` for pair-edit files.

    The six lowest-numbered lines of each file are its preamble. Empty lines are dropped;
    each remaining line is one record of tab-separated fields with double-quote quoting.
    Missing fields, empty fields and missing-value tokens become null; nothing is trimmed.
    """
    rows = _with_first_line(lines, PTP_PREAMBLE_LINES)
    rows = rows.filter((F.col("line_no") > F.col("skip_through")) & (drop_trailing_cr("line") != ""))
    # Without quotes, which few lines have, the fields are what lies between tabs. That is much faster to
    # find. (A line that begins with a zero character is a comment to the CSV reader.)
    text = drop_trailing_cr("line")
    quoted = F.when(text.contains('"') | text.startswith("\0"), ptp_record(F.col("line")))
    parsed = rows.select("path", "line_no", "line", F.split(text, "\t", -1).alias("fields"), quoted.alias("record"))
    plain = F.col("record").isNull()
    return parsed.select(
        "path",
        "line_no",
        "line",
        F.when(plain, F.size("fields") == len(PTP_FIELDS)).otherwise(F.col("record.malformed").isNull()).alias("seven_fields"),
        *[
            null_missing(F.when(plain, F.get("fields", F.lit(i))).otherwise(F.col(f"record.{name}"))).alias(name)
            for i, name in enumerate(PTP_FIELDS)
        ],
    )


def parse_ptp_lines(lines: DataFrame) -> DataFrame:
    """``(path, line_no, <seven fields>)`` of ``parse_ptp_records``."""
    return parse_ptp_records(lines).drop("line", "seven_fields")
