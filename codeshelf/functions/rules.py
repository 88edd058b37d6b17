"""Dataset names, staging roots and the file-name rules that decide what each loader reads.

The rules are Column predicates over a file's base name, so they run inside Spark plans
over file listings of any size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from codeshelf.functions.text import col_

ICD10CM = "icd10cm"
POA = "icd10cm_poa_exempt"
ICD10PCS = "icd10pcs"
HCPCS = "hcpcs"
MUE = "ncci_mue"
PTP = "ncci_ptp"

DATASETS = [ICD10CM, POA, ICD10PCS, HCPCS, MUE, PTP]
TEXT_DATASETS = [ICD10CM, POA, ICD10PCS, PTP]
WORKBOOK_DATASETS = [HCPCS, MUE]

# Staging folder of each dataset; loaders read the files below it.
STAGING_ROOTS = {
    ICD10CM: "/landing/icd10cm/",
    POA: "/landing/icd10cm_poa/",
    ICD10PCS: "/landing/icd10pcs/",
    HCPCS: "/landing/hcpcs/",
    MUE: "/landing/ncci/",
    PTP: "/landing/ptp/",
}

# Folder the downloaded archives are kept in (flat).
ARCHIVE_ROOT = "/landing/zipfiles/"

# Lower-cased name fragments that mark service-code workbooks the loader skips.
HCPCS_SKIPPED_FRAGMENTS = ["_changes", "_corrections", "_trans"]


def icd10cm_name(name: Column) -> Column:
    """Diagnosis code lists: 'icd10cm_codes' prefix, addenda excluded."""
    return name.startswith("icd10cm_codes") & ~name.contains("_addenda_")


def poa_name(name: Column) -> Column:
    """POA exemption lists: 'POAexemptCodes' prefix and '.txt' in the name."""
    return name.startswith("POAexemptCodes") & name.contains(".txt")


def icd10pcs_name(name: Column) -> Column:
    """Procedure code lists: 'icd10pcs_codes' prefix, addenda included."""
    return name.startswith("icd10pcs_codes")


def hcpcs_name(name: Column) -> Column:
    """Service-code workbooks 'HCPC*.xls*' that are not change, correction or transaction books."""
    lowered = F.lower(name)
    keep = name.rlike("^HCPC.*\\.xls")
    for fragment in HCPCS_SKIPPED_FRAGMENTS:
        keep = keep & ~lowered.contains(fragment)
    return keep


def mue_name(name: Column) -> Column:
    """Unit-limit workbooks: any '.xlsx' file."""
    return name.rlike("\\.xlsx$")


def ptp_name(name: Column) -> Column:
    """Pair-edit files 'cci*.txt', the extension in any case."""
    return name.rlike("^cci.*\\.[Tt][Xx][Tt]$")


NAME_RULES = {
    ICD10CM: icd10cm_name,
    POA: poa_name,
    ICD10PCS: icd10pcs_name,
    HCPCS: hcpcs_name,
    MUE: mue_name,
    PTP: ptp_name,
}


def takes(dataset: str, name: Column | str) -> Column:
    """True when the dataset's loader takes a file with this base name."""
    return NAME_RULES[dataset](col_(name))


def taken_by_any(name: Column | str) -> Column:
    """True when some dataset's name rule takes the base name."""
    name = col_(name)
    out = F.lit(False)
    for dataset in DATASETS:
        out = out | takes(dataset, name)
    return out


def dataset_of_path(path: Column | str, roots: dict[str, str] | None = None) -> Column:
    """Dataset whose staging root holds the path and whose name rule takes its base name;
    null when none does."""
    roots = roots or STAGING_ROOTS
    path = col_(path)
    name = F.substring_index(path, "/", -1)
    out = None
    for dataset in DATASETS:
        hit = path.startswith(roots[dataset]) & takes(dataset, name)
        out = F.when(hit, F.lit(dataset)) if out is None else out.when(hit, F.lit(dataset))
    return out


@dataclass(frozen=True)
class RouteRule:
    """An archive goes to ``dataset`` when its name matches ``pattern`` from its start
    and, if given, does not contain ``unless``."""

    dataset: str
    pattern: str
    unless: str | None = None


# Archive routing rules, each tested independently; one archive can match several.
ROUTE_RULES = [
    RouteRule(ICD10CM, "^\\d+-icd-10-cm.+descriptions.+"),
    RouteRule(ICD10CM, "^\\d+-icd-10-cm.+codes.zip", unless="-poa-"),
    RouteRule(ICD10PCS, "^\\d+-icd-10-pcs.+codes.+"),
    RouteRule(HCPCS, "^hcpcs.+"),
    RouteRule(MUE, "^ncci.+"),
    RouteRule(POA, "^\\d+-icd-10-cm.+poa-exempt"),
    RouteRule(PTP, "^ptp.+"),
]


def route_matches(name: Column | str, rules: list[RouteRule] | None = None) -> Column:
    """Array of the distinct datasets an archive name routes to, in rule order."""
    name = col_(name)
    hits = []
    for rule in rules or ROUTE_RULES:
        cond = name.rlike(rule.pattern)
        if rule.unless:
            cond = cond & ~name.contains(rule.unless)
        hits.append(F.when(cond, F.lit(rule.dataset)))
    return F.array_distinct(F.array_compact(F.array(*hits)))
