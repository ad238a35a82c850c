"""Per-group ranking: top-1 with or without ties, and top-k.

Written as a rank filter over a window so that Catalyst plans a
``WindowGroupLimit``: each map task first keeps only its own leading rows per
group, and only those cross the shuffle.  A hot group therefore never moves
its whole membership to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK_COLUMN = "rank"


def _window(group_cols: Sequence[str], order_cols: Sequence[Column | str]):
    return Window.partitionBy(*group_cols).orderBy(*order_cols)


def top_with_ties(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Rows ranked first in their group; every row tied for first is kept."""
    r = F.rank().over(_window(group_cols, order_cols))
    return df.withColumn("_rank", r).where(F.col("_rank") == 1).drop("_rank")


def top_one(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Exactly one row per group: the first in ``order_cols`` order.

    ``order_cols`` must break every tie (end with a unique column) for the
    choice to be deterministic.
    """
    r = F.row_number().over(_window(group_cols, order_cols))
    return df.withColumn("_rank", r).where(F.col("_rank") == 1).drop("_rank")


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int,
    rank_col: str = RANK_COLUMN,
) -> DataFrame:
    """Up to ``k`` rows per group numbered 1..k in ``order_cols`` order."""
    r = F.row_number().over(_window(group_cols, order_cols))
    return df.withColumn(rank_col, r).where(F.col(rank_col) <= k)
