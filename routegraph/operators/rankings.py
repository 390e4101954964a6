"""Top-k and ordered listings.

Every ordering ends with the station key (or line) ascending, so ties break
the same way on every run.  ``orderBy(...).limit(k)`` plans as a
distributed top-k (``TakeOrderedAndProject``): each task keeps its k best
rows and only those reach the final merge.  Numbering the k survivors with
a window is then a window over k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows in ``order``, numbered 1..k in ``rank``."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def tail_k(df: DataFrame, order: list[Column], reverse: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The last k rows of ``order``, numbered 1..k in that same order.

    ``reverse`` is ``order`` with every direction flipped; the k rows are
    found as a top-k of the reversed order.
    """
    last = df.orderBy(*reverse).limit(k)
    return last.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
