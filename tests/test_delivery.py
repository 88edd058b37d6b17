"""Archives followed to loadable rows, over made-up archives with every kind of defect."""

import io
import warnings
import zipfile

from staged_rows import xlsx

from codeshelf.plans import delivery


def archive(*members):
    out = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(out, "w") as z:
        warnings.simplefilter("ignore")  # a name may come twice
        for name, content in members:
            z.writestr(name, content)
    return out.getvalue()


def damaged(*members):
    """An archive whose first member fails its checksum."""
    content = archive(*members)
    return content.replace(members[0][1], members[0][1][::-1], 1)


MUE = "x/MCR_MUE_PractitionerServices_Eff_01-01-2024.xlsx"
LIMITS = [(1, ["made-up banner"]), (2, ["HCPCS/CPT Code", "Practitioner Services MUE Values"]), (3, ["A1", 2]), (4, ["A2", "*"]), (6, ["A2", "*"])]
CODES = [(1, ["HCPC", "ADD DT"]), (2, ["A1", "20240101"]), (3, ["A2", None])]
PAIRS = "\n".join(["preamble"] * 6 + ["A\tB\t\t20240101\t*\t1\tmade up", "", "A\tC"])

ARCHIVES = {
    "2024-icd-10-cm_codes.zip": (
        archive(("icd10cm_codes_2024.txt", "A00 one\n\nA00 one\n"), ("d/icd10cm_codes_2024.txt", "A01 two"), ("icd10cm_codes_new.txt", "no year"), ("readme.txt", "no")),
        "loadable", 3, 4,
    ),
    "2024-icd-10-cm_codes_2.zip": (archive(("icd10cm_codes_2024.txt", b"\xff\xfe")), "unrouted", 0, 0),
    "2025-icd-10-cm_codes.zip": (archive(("icd10cm_codes_2025.txt", b"\xff\xfe"), ("icd10cm_codes_2025.txt", "A00 one")), "loadable", 2, 1),
    "2026-icd-10-cm_codes.zip": (damaged(("icd10cm_codes_2026.txt", b"A00 one"), ("icd10cm_codes_b2026.txt", b"A00 two")), "loadable", 2, 1),
    "2024-icd-10-cm_poa-exempt.zip": (archive(("POAexemptCodes24.txt", "h\n1\tA\tx\n2\tB\ty\n"), ("b/POAexemptCodes24.txt", "h\n1\tA\tx\n2 B\n")), "loadable", 2, 2),
    "ptp_a-b-2024q1-c.zip": (archive(("ccipra.txt", PAIRS), ("2023q1/cciopp.TXT", PAIRS)), "loadable", 2, 4),
    "ptp_a-b.zip": (archive(("2024q1/ccipra.txt", PAIRS)), "loadable", 1, 0),
    "ncci_1.zip": (archive((MUE, xlsx(LIMITS)), ("MCR_MUE_DME.xlsx", xlsx(LIMITS)), (MUE[2:], b"no workbook")), "loadable", 3, 3),
    "ncci_2.zip": (archive((MUE, xlsx([LIMITS[0], (2, ["HCPCS/CPT Code", "HCPCS CPT Code"]), *LIMITS[2:]]))), "loadable", 1, 0),
    "hcpcs_1.zip": (
        archive(("HCPC2024_JAN_ANWEB.xlsx", xlsx(CODES)), ("HCPC2024_APR_ANWEB.xlsx", xlsx([*CODES, (4, ["A3", "soon"])])), ("HCPC2024_JAN_changes.xlsx", xlsx(CODES))),
        "loadable", 2, 2,
    ),
    "hcpcs_2.zip": (archive(("readme.txt", "no")), "unloadable", 0, 0),
    "hcpcs_3.zip": (archive(), "unloadable", 0, 0),
    "hcpcs_4.zip": (b"not a zip", "unreadable", 0, 0),
    "other.zip": (b"not a zip", "unrouted", 0, 0),
}


def test_every_archive_is_traced_to_where_it_got_stuck(spark):
    rows = [(f"/z/{name}", content) for name, (content, *_) in ARCHIVES.items()] + [("/a/hcpcs_1.zip", b"an older download")]
    found = spark.createDataFrame(rows, "path string, content binary")
    manifest = spark.createDataFrame([("hcpcs_1.zip",), ("hcpcs_1.zip",), ("hcpcs_4.zip",), ("hcpcs_9.zip",), (None,)], "archive_name string")
    want = {name: (name in ("hcpcs_1.zip", "hcpcs_4.zip"), *rest) for name, (_, *rest) in ARCHIVES.items()} | {"hcpcs_9.zip": (True, "missing", 0, 0)}
    got = delivery.trace_archives(manifest, found).collect()
    assert {r.archive_name: tuple(r)[1:] for r in got} == want
    assert len(got) == len(want)
    nothing = delivery.trace_archives(manifest.limit(0), found.limit(0))
    assert nothing.count() == 0
