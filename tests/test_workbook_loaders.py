import datetime as dt
import uuid

import pytest

from codeshelf.functions import rules
from codeshelf.plans.loaders import load_dataset, read_code_table
from staged_rows import xlsx

DAY = dt.date(2026, 1, 2)
HEAD = ["HCPC", "LONG DESCRIPTION", "PRICE3", "ASC_DT", "ADD DT", "ACT EFF DT", "TERM DT"]


def books(spark, files):
    return spark.createDataFrame([(p, b) for p, b in files.items()], "path string, content binary")


def test_hcpcs_dates_offsets_drops_and_widening(spark, scratch):
    old = xlsx(
        [(2, ["made-up banner"])] + [(11, HEAD), (12, ["A0001", "One", "9", "20240229", 20240229, 45351, "N/A"])],
        date_cells={(12, 5)},
    )
    new = xlsx([(1, HEAD + ["RBCS CAT"]), (2, ["00100", "Two", None, None, None, None, "20250101", "P1A"]), (3, [])])
    table = f"{scratch}/tables/hcpcs-{uuid.uuid4().hex[:8]}"
    load_dataset(spark, rules.HCPCS, books(spark, {
        "/landing/hcpcs/2020/HCPC2020_OCT_ANWEB.xlsx": old,
        "/landing/hcpcs/2025/HCPC2025_JAN_ANWEB.xlsx": new,
        "/landing/hcpcs/2025/HCPC2025_JAN_Changes.xlsx": new,
    }), table, DAY)
    rows = {r["hcpc"]: r for r in read_code_table(spark, rules.HCPCS, table).collect()}
    assert set(rows) == {"A0001", "00100"}
    a = rows["A0001"]
    assert (a["asc_dt"], a["add_dt"], a["act_eff_dt"], a["term_dt"]) == (dt.date(2024, 2, 29),) * 3 + (None,)
    assert a["rbcs_cat"] is None and a["src_file_date"] == dt.date(2020, 10, 1)
    b = rows["00100"]
    assert b["term_dt"] == dt.date(2025, 1, 1) and b["rbcs_cat"] == "P1A"
    assert "price3" not in read_code_table(spark, rules.HCPCS, table).columns


def test_hcpcs_bad_date_fails_naming_file(spark, scratch):
    bad = xlsx([(1, HEAD), (2, ["A0001", "One", None, "soon", None, None, None])])
    with pytest.raises(Exception, match="HCPC2025_APR_ANWEB.xlsx"):
        load_dataset(spark, rules.HCPCS, books(spark, {"/landing/hcpcs/HCPC2025_APR_ANWEB.xlsx": bad}),
                     f"{scratch}/tables/bad-{uuid.uuid4().hex[:8]}", DAY)


def test_mue_layouts_union_with_numeric_limits(spark, scratch):
    def book(limit_header, rows):
        return xlsx([(1, ["made-up banner"]), (2, ["HCPCS/CPT Code", limit_header, "MUE Adjudication Indicator", "MUE Rationale"])]
                    + [(i + 3, r) for i, r in enumerate(rows)])
    files = {
        "/landing/ncci/MCR_MUE_PractitionerServices_Eff_04-01-2025.xlsx":
            book("Practitioner Services MUE Values", [["00100", 2, "1", "r"], ["0213T", "*", "1", "r"]]),
        "/landing/ncci/MCR_MUE_OutpatientHospitalServices_Eff_10-01-2024.xlsx":
            book("Outpatient Hospital Services MUE Values", [["A1", 1.5, "2", "r"], ["A2", "2d", "2", "r"]]),
        "/landing/ncci/x/MCR_MUE_DMESupplierServices_Eff_2025-07-01v2.xlsx":
            book("DME Supplier Services MUE Values", [["E1", 0, "3", "r"], ["E2", " 3 ", "3", "r"]]),
    }
    table = f"{scratch}/tables/mue-{uuid.uuid4().hex[:8]}"
    load_dataset(spark, rules.MUE, books(spark, files), table, DAY)
    df = read_code_table(spark, rules.MUE, table)
    assert df.columns[:5] == ["hcpcs_cpt_code", "mue_values", "mue_adjudication_indicator", "mue_rationale", "service_type"]
    got = {r["hcpcs_cpt_code"]: (r["mue_values"], r["service_type"], r["src_file_date"]) for r in df.collect()}
    assert got == {
        "00100": (2.0, "PractitionerServices", dt.date(2025, 4, 1)),
        "0213T": (None, "PractitionerServices", dt.date(2025, 4, 1)),
        "A1": (1.5, "OutpatientHospitalServices", dt.date(2024, 10, 1)),
        "A2": (None, "OutpatientHospitalServices", dt.date(2024, 10, 1)),
        "E1": (0.0, "DMESupplierServices", dt.date(2025, 7, 1)),
        "E2": (3.0, "DMESupplierServices", dt.date(2025, 7, 1)),
    }


def test_workbooks_of_one_small_file_are_decoded_by_several_tasks(spark):
    from codeshelf.plans.loaders import decode_pending_workbooks, release_files, workbook_listing

    made_up = xlsx([(1, ["HCPC"]), (2, ["A0001"])])
    source = books(spark, {f"/landing/hcpcs/{y}/HCPC{y}_JAN_ANWEB.xlsx": made_up for y in range(2010, 2022)}).coalesce(1)
    decoded = decode_pending_workbooks(rules.HCPCS, source, release_files(rules.HCPCS, workbook_listing(source)))
    assert decoded.rdd.getNumPartitions() == 12
    assert decoded.select("path").distinct().count() == 12
