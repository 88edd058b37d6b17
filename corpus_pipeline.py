"""Turn raw documents into packed training sequences.

Low-quality documents go first, then exact copies, near-duplicates and documents that contain
benchmark items; what is left is packed. Each stage works on all that the stage before kept. Its
result is written to the shared checkpoint folder and read again, so a lost executor never
repeats an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeshelf.llm import decontaminate, exact_dedup, packing, quality, queries, simhash, tokens
from codeshelf.session import checkpoint_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score reaches the threshold."""
    model = queries.quality_model(spark, docs, sf_dir)
    # Without labels nothing can be rejected.
    return docs if model is None else docs.filter(quality.quality_score(F.col("text"), model) >= queries.LEAST_QUALITY)


def keep_one_of_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts keep the document with the smallest id."""
    return exact_dedup.drop_exact_copies(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def keep_free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that contain no benchmark item."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4,096 tokens, one row per piece."""
    return packing.pack_documents(docs, tokens.tokenizer_json())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_one_of_exact_copies),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_free_of_benchmarks),
    ("best-fit packing", pack_sequences),
]


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``. Each stage's result is written, and
    deleted once the next one is."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{n}")
        if n:
            _delete(spark, f"{folder}/{n - 1}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{n}")
    return docs
