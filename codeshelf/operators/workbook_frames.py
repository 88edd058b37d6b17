"""Turn decoded workbook rows into named columns.

Each workbook's header row is normalized to snake case. Only the header rows are collected
(one per distinct layout). All files are projected to the union of their columns, so a column
missing from a file reads null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeshelf.functions.text import header_name

# Header renames applied by the unit-limit loader after normalization: the code column and
# the three per-service limit columns.
MUE_RENAMES = {
    "hcpcscpt_code": "hcpcs_cpt_code",
    "practitioner_services_mue_values": "mue_values",
    "outpatient_hospital_services_mue_values": "mue_values",
    "dme_supplier_services_mue_values": "mue_values",
}

# Service-code columns the loader drops.
HCPCS_DROPPED = [
    "price3", "price4", "cim3", "labcert5", "labcert6", "labcert7", "labcert8",
    "xref3", "xref4", "xref5", "opps", "opps_pi", "opps_dt", "tos5",
]

# The four service-code date columns, after normalization.
HCPCS_DATE_COLUMNS = ["asc_dt", "add_dt", "act_eff_dt", "term_dt"]


def header_rows(decoded: DataFrame) -> DataFrame:
    """``(path, raw array<string>, names array<string>)`` for each decoded header row."""
    return decoded.filter(F.col("header")).select(
        "path",
        F.col("cells").alias("raw"),
        F.transform("cells", lambda c: header_name(c)).alias("names"),
    )


def non_empty(cells: str = "cells"):
    """True for decoded rows with at least one non-null cell."""
    return F.exists(F.col(cells), lambda c: c.isNotNull())


def _renamed(names, renames: dict[str, str]):
    out = names
    if renames:
        lookup = F.create_map(*[F.lit(x) for kv in renames.items() for x in kv])
        out = F.transform(out, lambda n: F.coalesce(F.try_element_at(lookup, n), n))
    return out


def _layout_key(names) -> F.Column:
    """One string per ordered header list (blank headers kept as a marker)."""
    return F.concat_ws("\u0001", F.transform(names, lambda n: F.coalesce(n, F.lit("\u0000"))))


def layouts(decoded: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """``(path, names, layout)``: each workbook's normalized, renamed header and its key."""
    heads = header_rows(decoded).select("path", _renamed(F.col("names"), renames or {}).alias("names"))
    return heads.withColumn("layout", _layout_key(F.col("names")))


def project_layouts(decoded: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Data rows as ``(path, row_no, <one string column per header>)``.

    Only the distinct header layouts reach the Spark driver (one workbook naming each, for
    messages). Each workbook's header becomes a list of cell positions, one per column of the
    result, so all layouts are projected in one pass. Blank header cells drop their column; a
    name repeated within one header fails the run naming a workbook that uses it."""
    heads = layouts(decoded, renames)
    distinct = heads.groupBy("layout").agg(F.first("names").alias("names"), F.min("path").alias("example")).orderBy("example").collect()
    columns: dict[str, None] = {}
    for row in distinct:
        names = [n for n in row["names"] or [] if n]
        for name in names:
            if names.count(name) > 1:
                raise ValueError(f"column {name!r} appears twice in the header of {row['example']}")
        columns |= dict.fromkeys(names)
    places = F.array(*[F.array_position("names", F.lit(c)).cast("int") - 1 for c in columns]).cast("array<int>")
    data = decoded.filter(~F.col("header") & non_empty()).join(heads.select("path", places.alias("places")), "path")
    cells = [F.get("cells", F.get("places", F.lit(n))).alias(c) for n, c in enumerate(columns)]
    return data.select("path", "row_no", *cells)


def decimal_value(c) -> F.Column:
    """A decimal number (optionally signed) after trimming spaces, as double; else null."""
    t = F.trim(c)
    return F.when(t.rlike("^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"), t.cast("double"))
