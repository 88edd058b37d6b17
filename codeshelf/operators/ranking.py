"""The first rows of each group, whatever its size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_rows(rows: DataFrame, groups: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in the given order, numbered from 1 in column ``rank``.

    Each group is ranked in as many slices as there are shuffle partitions, and what these leave is
    ranked again, so that no task meets a whole group. ``order`` should leave no ties."""
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64(*[c for c in rows.columns if c not in groups]), F.lit(slices)))
    for keys in ([*groups, "slice"], groups):
        sliced = sliced.withColumn(rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col(rank) <= k)
    return sliced.drop("slice")
