"""Description text analytics: near-duplicates, deleted-to-added crosswalk, token index."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from codeshelf.functions.text import word_tokens
from codeshelf.operators.similarity import most_similar, similar_pairs


def near_duplicates(cm: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Pairs of distinct codes of one release whose description token sets have Jaccard
    similarity of at least ``threshold`` (exact; the greatest over a code's descriptions)."""
    records = cm.filter(F.col("code").isNotNull() & (F.col("code") != "")).select(
        F.col("src_file_date").alias("g"), "code", "description"
    ).distinct()
    keyed = records.select("g", F.struct("code", "description").alias("id"), word_tokens("description").alias("tokens"))
    pairs = similar_pairs(keyed, None, threshold)
    pairs = pairs.select(
        F.col("g").alias("src_file_date"),
        F.col("id_a.code").alias("ca"), F.col("id_b.code").alias("cb"), "sim",
    ).filter(F.col("ca") != F.col("cb"))
    return pairs.select(
        "src_file_date",
        F.least("ca", "cb").alias("code_a"), F.greatest("ca", "cb").alias("code_b"), "sim",
    ).groupBy("src_file_date", "code_a", "code_b").agg(F.max("sim").alias("sim"))


def crosswalk(diff: DataFrame, threshold: float = 0.5) -> DataFrame:
    """For each code deleted in a release, the added code of that release whose description
    is most similar (Jaccard of token sets, ties to the least code), if at least
    ``threshold``."""
    deleted = diff.filter(F.col("change") == "deleted").select(
        F.col("src_file_date").alias("g"), F.col("code").alias("id"), word_tokens("old_description").alias("tokens")
    )
    added = diff.filter(F.col("change") == "added").select(
        F.col("src_file_date").alias("g"), F.col("code").alias("id"), word_tokens("new_description").alias("tokens")
    )
    best = most_similar(deleted, added, threshold)
    return best.select(
        F.col("g").alias("src_file_date"), F.col("id_a").alias("deleted_code"), F.col("id_b").alias("added_code"), "sim"
    )


@pandas_udf(StringType())
def nfkc(text: pd.Series) -> pd.Series:
    """Unicode NFKC normalization (Arrow-batched)."""
    return text.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s))


def token_index(tables: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Inverted index ``(token, table_name, code, releases)``: for each description token,
    table and code, the number of distinct releases whose description of the code holds it.

    ``tables`` maps a table name to ``(frame, code column, description column)``. Text is
    NFKC-normalized (only descriptions with non-ASCII characters go through Python),
    lower-cased and split into maximal runs of letters or digits."""
    frames = []
    for name, (df, code_col, desc_col) in tables.items():
        frames.append(
            df.filter(F.col(code_col).isNotNull() & F.col(desc_col).isNotNull()).select(
                F.lit(name).alias("table_name"), F.col(code_col).alias("code"),
                "src_file_date", F.col(desc_col).alias("description"),
            )
        )
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    rows = rows.distinct()
    ascii_only = F.col("description").rlike("^[\\x00-\\x7F]*$")
    plain = rows.filter(ascii_only)
    other = rows.filter(~ascii_only).withColumn("description", nfkc("description"))
    normalized = plain.unionByName(other)
    tokens = normalized.select(
        "table_name", "code", "src_file_date", F.explode(word_tokens("description")).alias("token")
    ).distinct()
    return tokens.groupBy("token", "table_name", "code").agg(F.count(F.lit(1)).alias("releases"))


def _current_codes(df: DataFrame, system: str, code: str, description: str) -> DataFrame:
    """Each code's first and last release, and its least non-empty description in the last."""
    rows = df.filter((F.col(code).isNotNull()) & (F.col(code) != ""))
    text = F.when(F.col(description) != "", F.col(description))
    per_release = rows.groupBy(F.col(code).alias("code"), "src_file_date").agg(F.min(text).alias("description"))
    codes = per_release.groupBy("code").agg(
        F.max_by("description", "src_file_date").alias("description"),
        F.min("src_file_date").alias("first_date"), F.max("src_file_date").alias("last_date"),
    )
    latest = df.agg(F.max("src_file_date").alias("latest"))  # one row
    listed = codes.join(F.broadcast(latest)).withColumn("listed", F.col("last_date") == F.col("latest")).drop("latest")
    return listed.select(F.lit(system).alias("code_system"), "code", "description", "first_date", "last_date", "listed")


def code_dictionary(icd10cm: DataFrame, icd10pcs: DataFrame, poa: DataFrame, hcpcs: DataFrame, mue: DataFrame) -> DataFrame:
    """One row per code system and code: description, first and last release, whether the latest
    release lists it, POA exemption (diagnoses) and current unit limits (services)."""
    exempt = poa.join(F.broadcast(poa.agg(F.max("src_file_date").alias("src_file_date"))), "src_file_date", "left_semi")
    exempt = exempt.select(F.trim("code").alias("code")).distinct().withColumn("exempt", F.lit(True))
    diagnoses = _current_codes(icd10cm, "icd10cm", "code", "description").join(exempt, "code", "left")
    diagnoses = diagnoses.withColumn("poa_exempt", F.coalesce("exempt", F.lit(False))).drop("exempt")

    latest = mue.groupBy("service_type").agg(F.max("src_file_date").alias("src_file_date"))
    current = mue.join(F.broadcast(latest), ["service_type", "src_file_date"], "left_semi")
    services = {"practitioner_limit": "PractitionerServices", "outpatient_limit": "OutpatientHospitalServices", "dme_limit": "DMESupplierServices"}
    limits = current.groupBy(F.col("hcpcs_cpt_code").alias("code")).agg(
        *[F.max(F.when(F.col("service_type") == s, F.col("mue_values"))).alias(c) for c, s in services.items()]
    )
    billed = _current_codes(hcpcs, "hcpcs", "hcpc", "long_description").join(limits, "code", "left")
    out = diagnoses.unionByName(_current_codes(icd10pcs, "icd10pcs", "code", "description"), allowMissingColumns=True)
    return out.unionByName(billed, allowMissingColumns=True).select(
        "code_system", "code", "description", "first_date", "last_date", "listed", "poa_exempt", *services
    )
