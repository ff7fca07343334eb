"""Join helpers: broadcast a side only when it is small, and join large ones in parts of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may have to be broadcast after an explicit check.
BROADCAST_MAX_ROWS = 2_000_000
# Rows of a large table that one task sorts or groups at a time.
TASK_ROWS = 1_000_000
# Rows of a lookup table up to which the planner chooses the join.
LOOKUP_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The check counts a side that is usually a selective filter over a pushed-down scan, such
    as one day of receipts; each task counts its own rows.
    Beyond the bound the join is left to the planner (sort-merge, with a runtime bloom
    filter pruning the other side).
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def task_parts(large: DataFrame) -> int:
    """Into how many parts to deal joins and groupings of ``large``, at about ``TASK_ROWS`` rows each.

    Spark sizes its tasks by compressed bytes, and ids compress so well that one task would sort
    many millions of rows.
    """
    return max(1, -(-large.count() // TASK_ROWS))


def dealt(df: DataFrame, parts: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` into ``parts`` tasks; as it is if one part is enough.

    Joins and groupings by these keys need no further shuffle when all sides are dealt alike. No
    value of the keys may hold a large share of the rows: it would land in one task.
    """
    return df.repartition(parts, *keys) if parts > 1 else df


def lookup(df: DataFrame) -> DataFrame:
    """``df`` as the side of a join that is held in memory, part by part, while the other streams past.

    The other side is not sorted, so a value on a tenth of its rows costs no memory. Spark
    broadcasts a table of up to ``LOOKUP_ROWS`` rows if it can.
    """
    return df if df.count() <= LOOKUP_ROWS else df.hint("shuffle_hash")
