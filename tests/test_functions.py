import datetime as dt

from pyspark.sql import functions as F

from codeshelf.functions import dates, rules, text


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_strip_matches_python(spark):
    samples = ["  A000  ", "\tB01\r", "\xa0C ", "\x1cD\x1f", "", "  ", "x y"]
    got = [one(spark, text.strip_ws("v"), s) for s in samples]
    assert got == [s.strip() for s in samples]


def test_stem_and_base_name(spark):
    assert one(spark, text.stem("v"), "icd10cm_codes_2025.txt") == "icd10cm_codes_2025"
    assert one(spark, text.stem("v"), "hcpcs_jan.zip-0") == "hcpcs_jan"
    assert one(spark, text.stem("v"), "noext") == "noext"
    assert one(spark, text.base_name("v"), "/a/b c/d.txt") == "d.txt"


def test_missing_tokens(spark):
    assert one(spark, text.null_missing("v"), "NA") is None
    assert one(spark, text.null_missing("v"), "") is None
    assert one(spark, text.null_missing("v"), "*") == "*"
    assert one(spark, text.null_missing("v"), " NA") == " NA"


def test_header_name(spark):
    assert one(spark, text.header_name("v"), " HCPCS/CPT Code ") == "hcpcscpt_code"
    assert one(spark, text.header_name("v"), "ACT EFF DT") == "act_eff_dt"
    assert one(spark, text.header_name("v"), "Practitioner Services MUE Values") == "practitioner_services_mue_values"


def test_release_dates(spark):
    assert one(spark, dates.fiscal_year_end("v"), "icd10cm_codes_2025") == dt.date(2025, 9, 30)
    assert one(spark, dates.fiscal_year_end("v"), "icd10cm_codes_final") is None
    assert one(spark, dates.short_fiscal_year_end("v"), "POAexemptCodesFY25") == dt.date(2025, 9, 30)
    assert one(spark, dates.month_token_start("v"), "HCPC2020_APRIL_ANWEB_w_disclaimer_v5.xlsx") == dt.date(2020, 4, 1)
    assert one(spark, dates.month_token_start("v"), "HCPC2025_Jan_ANWEB.xlsx") is None
    assert one(spark, dates.embedded_date("v"), "MCR_MUE_PractitionerServices_Eff_04-01-2025") == dt.date(2025, 4, 1)
    assert one(spark, dates.embedded_date("v"), "MCR_MUE_DMESupplierServices_Eff_2025-07-01v2") == dt.date(2025, 7, 1)
    assert one(spark, dates.quarter_folder_start("v"), "2025q2") == dt.date(2025, 3, 1)
    assert one(spark, dates.quarter_folder_start("v"), "2025q4") == dt.date(2025, 9, 1)
    assert one(spark, dates.quarter_folder_start("v"), "2025q5") is None
    assert one(spark, dates.cell_date("v"), "20240229") == dt.date(2024, 2, 29)
    assert one(spark, dates.cell_date("v"), "2024-02-29") == dt.date(2024, 2, 29)
    assert one(spark, dates.cell_date("v"), "soon") is None


def test_name_rules(spark):
    cases = {
        (rules.ICD10CM, "icd10cm_codes_2025.txt"): True,
        (rules.ICD10CM, "icd10cm_codes_addenda_2025.txt"): False,
        (rules.POA, "POAexemptCodesFY25.txt"): True,
        (rules.POA, "POAexemptCodesFY25.xlsx"): False,
        (rules.HCPCS, "HCPC2025_JAN_ANWEB.xlsx"): True,
        (rules.HCPCS, "HCPC2025_JAN_Changes.xlsx"): False,
        (rules.HCPCS, "HCPC2025_JAN_Transactions.xlsx"): False,
        (rules.MUE, "MCR_MUE_X_Eff_04-01-2025.xlsx"): True,
        (rules.PTP, "ccipra-v1-f1.TXT"): True,
        (rules.PTP, "cciPRA-v4-f1.txt"): True,
        (rules.PTP, "README.txt"): False,
    }
    for (dataset, name), want in cases.items():
        assert one(spark, rules.takes(dataset, F.col("v")), name) is want, (dataset, name)


def test_routing(spark):
    df = spark.createDataFrame(
        [(n,) for n in [
            "2025-icd-10-cm_code-descriptions.zip", "2025-icd-10-cm_-codes.zip",
            "2025-icd-10-cm_2025-poa-exempt-codes.zip", "2025-icd-10-cm_poa-exempt-codes.zip",
            "2025-icd-10-pcs_codes-file.zip", "hcpcs_jan.zip-0", "ncci_mue.zip",
            "ptp_medicare-ncci-2025q2-edits.zip", "old_hcpcs_jan.zip",
        ]],
        "v string",
    )
    got = {r["v"]: r["r"] for r in df.select("v", rules.route_matches("v").alias("r")).collect()}
    assert got["2025-icd-10-cm_code-descriptions.zip"] == ["icd10cm"]
    assert got["2025-icd-10-cm_-codes.zip"] == ["icd10cm"]
    assert got["2025-icd-10-cm_2025-poa-exempt-codes.zip"] == ["icd10cm_poa_exempt"]
    assert sorted(got["2025-icd-10-cm_poa-exempt-codes.zip"]) == ["icd10cm", "icd10cm_poa_exempt"]
    assert got["2025-icd-10-pcs_codes-file.zip"] == ["icd10pcs"]
    assert got["hcpcs_jan.zip-0"] == ["hcpcs"]
    assert got["ncci_mue.zip"] == ["ncci_mue"]
    assert got["ptp_medicare-ncci-2025q2-edits.zip"] == ["ncci_ptp"]
    assert got["old_hcpcs_jan.zip"] == []
