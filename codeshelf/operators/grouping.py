"""Grouping of tables with about as many groups as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows that one task should group at most.
ROWS_PER_TASK = 500_000


def dealt(rows: DataFrame, keys: list[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` in as many partitions as they need, so that a task's groups fit its memory at any size.

    Each value of ``keys`` is in one partition, where it can be grouped without another shuffle. Where
    hardly any rows share a group, counting them before the shuffle would only hold them all in memory."""
    return rows.repartition(max(-(-rows.count() // rows_per_task), 1), *keys)
