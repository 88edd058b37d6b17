"""Leave out rows that an operator has rejected, with all columns of the others kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_rejected(docs: DataFrame, content: Column, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` and ``content`` are in ``rejected``, which has
    these two columns. Of rows that agree in both, one stays. Null ids equal each other."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id_text")
    rows = docs.select(F.struct("*").alias("row"), key, content.alias("content"))
    rest = rows.join(rejected.select(key, "content"), ["id_text", "content"], "left_anti")
    # The join has dealt the rows by these keys, so the window needs no further shuffle.
    numbered = rest.withColumn("copy", F.row_number().over(Window.partitionBy("id_text", "content").orderBy("content")))
    return numbered.filter("copy = 1").select("row.*")
