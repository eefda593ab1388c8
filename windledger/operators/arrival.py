"""The order in which rows arrived: ``src_seq`` rises with it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1000


def seq_at(rows: DataFrame, positions: Sequence[int], order_col: str = "src_seq") -> list[int | None]:
    """The exact ``order_col`` of the rows at these positions, counted from 1; None for position 0.

    Counts by ranges of values narrow the search, a thousandfold with each pass, so only
    a thousand counts for each position reach the driver and nothing is sorted.
    """
    low, high = rows.agg(F.min(order_col), F.max(order_col)).first()
    wanted = {p: (0, p) for p in positions if p > 0}  # the range a row lies in, and its position there
    size = 1
    while low is not None and low + size <= high:
        size *= _BUCKETS
    while size > 1 and wanted:
        parents = sorted({at for at, _ in wanted.values()})
        size //= _BUCKETS
        within = rows.select(F.expr(f"({order_col} - {low}) div {size}").alias("range"))
        counts: dict[int, list[tuple[int, int]]] = {}
        for at, n in sorted(
            map(tuple, within.where(F.expr(f"range div {_BUCKETS}").isin(parents)).groupBy("range").count().collect())
        ):
            counts.setdefault(at // _BUCKETS, []).append((at, n))
        for position, (parent, rest) in wanted.items():
            for at, n in counts[parent]:
                if rest <= n:
                    wanted[position] = at, rest
                    break
                rest -= n
    return [low + wanted[p][0] if p > 0 else None for p in positions]


def split_by_arrival(rows: DataFrame, share: float) -> tuple[DataFrame, DataFrame]:
    """The ``share`` of ``rows``, rounded down, that arrived first, and the rest."""
    through = seq_at(rows, [int(rows.count() * share + 1e-9)])[0]
    early = F.lit(False) if through is None else F.col("src_seq") <= through
    return rows.where(early), rows.where(~early)
