"""How a dimension table meets the many rows of a log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_FOR_EVERY_TASK = 50_000


def dimension(table: DataFrame, rows: int) -> DataFrame:
    """``table``, with at most ``rows`` rows, marked so that a join does not sort the log's rows.

    A small table goes to every task. A larger one is dealt by key and hashed, so a task's memory
    depends on its share of the dimension and not on how many log rows it meets.
    """
    return F.broadcast(table) if rows <= ROWS_FOR_EVERY_TASK else table.hint("shuffle_hash")
