"""Joins that stay even when a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeshelf.session import freeze

# Rows of one key that a single task should meet at most.
ROWS_PER_TASK = 1_000_000


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], spread_by: list[str], how: str = "left", rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Join ``rows`` with ``table``, which has one row per value of ``keys``.

    Keys with more than ``rows_per_task`` rows are counted out first. Their rows are dealt to as many
    tasks as they need by their ``spread_by`` columns, and each of these gets the key's table row."""
    # At most one such key per rows_per_task rows.
    hot = freeze(rows.groupBy(*keys).count().filter(F.col("count") > rows_per_task).dropna().select(*keys, F.ceil(F.col("count") / rows_per_task).cast("int").alias("parts")))
    if hot.isEmpty():
        return rows.join(table, keys, how)
    parts = F.coalesce("parts", F.lit(1))
    dealt = rows.join(hot, keys, "left").withColumn("part", F.pmod(F.xxhash64(*spread_by), parts).cast("int")).drop("parts")
    copies = table.join(hot, keys, "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    return dealt.join(copies, [*keys, "part"], how).drop("part")
