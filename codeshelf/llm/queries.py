"""The operators of this package applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns one row per document, page, piece or finding,
with nothing left out. ``data_dir`` holds Parquet tables ``documents`` (``doc_id, text, lang``),
``labels`` (``doc_id, quality``), ``pages`` (``page_id, url, html``) and ``benchmark`` (``item_id,
text``). Tokenizer files are found through the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeshelf.llm import collocations, decontaminate, exact_dedup, language, packing, quality, secret_scan, simhash, tokens, url_templates, warc
from codeshelf.llm.url_templates import Rule

# The site rules of the crawl: the longest that fits a URL decides.
URL_RULES = [
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
]
LEAST_QUALITY = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of 4,096 tokens as possible, one row per piece."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokens.tokenizer_json())


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which copy of its text stays."""
    return exact_dedup.exact_copies(_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2,048 tokens."""
    docs = _table(spark, data_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.count_tokens(F.col("text"), tokens.tokenizer_json()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, radius=3)


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.Neighbours | None:
    """Learn quality from the labels outside the held-out quarter."""
    return quality.fit_neighbours(docs, quality.training_labels(_table(spark, data_dir, "labels")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, and whether its label was held out from learning."""
    docs = _table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id",
        (quality.remainder(F.col("doc_id"), 4) == 2).alias("held_out"),
        quality.quality_score(F.col("text"), quality_model(spark, docs, data_dir)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule or template."""
    return url_templates.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_scan.find_secrets(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, and whether it was held out from learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = quality.remainder(F.col("doc_id"), 5) == 0
    model = language.fit_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predicted_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records read back from the archives."""
    pages = _table(spark, data_dir, "pages")
    records = warc.read_archives(warc.write_archives(pages), pages.schema["page_id"].dataType.simpleString())
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items contained in documents, one row per document and item."""
    return decontaminate.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
