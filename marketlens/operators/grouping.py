"""Grouping helpers shared by operators that accept grouping keys ``by``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Keys = Sequence[str]


def keys(by: Keys | str | None) -> list[str]:
    if by is None:
        return []
    if isinstance(by, str):
        return [by]
    return list(by)


def grouped_agg(df: DataFrame, by: Keys, *aggs: Column) -> DataFrame:
    """``groupBy(by).agg`` or, without keys, a global aggregate (one row even when empty)."""
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def join_on_keys(left: DataFrame, right: DataFrame, on: Keys, how: str = "left") -> DataFrame:
    """Equi-join on ``on`` where null keys match null keys, keeping one copy of each key.

    Grouping keys such as a customer state may be null (their own group), so joins on
    them must treat nulls as equal.
    """
    on = list(on)
    if not on:
        # Without keys both sides are single-row results.
        return combine_single_rows(left, right)
    lk = {k: f"__l_{k}" for k in on}
    rk = {k: f"__r_{k}" for k in on}
    l2 = left.withColumnsRenamed(lk)
    r2 = right.withColumnsRenamed(rk)
    cond = None
    for k in on:
        c = F.col(lk[k]).eqNullSafe(F.col(rk[k]))
        cond = c if cond is None else cond & c
    joined = l2.join(r2, cond, how)
    if how in ("left", "inner", "left_semi", "left_anti"):
        merged = {k: F.col(lk[k]) for k in on}
    elif how == "right":
        merged = {k: F.col(rk[k]) for k in on}
    else:
        merged = {k: F.coalesce(F.col(lk[k]), F.col(rk[k])) for k in on}
    if how in ("left_semi", "left_anti"):
        return joined.withColumnsRenamed({v: k for k, v in lk.items()})
    rest = [c for c in joined.columns if c not in lk.values() and c not in rk.values()]
    return joined.select(*[merged[k].alias(k) for k in on], *rest)


def combine_single_rows(*parts: DataFrame) -> DataFrame:
    """One row holding the columns of several results that have at most one row each
    (whole-marketplace aggregates). The parts are stacked and collapsed by one global
    aggregate, so no join is planned; a part without a row leaves its columns null."""
    types = {}
    for part in parts:
        for f in part.schema.fields:
            types.setdefault(f.name, f.dataType)
    names = list(types)
    widened = [
        part.select(*[F.col(c) if c in part.columns else F.lit(None).cast(types[c]).alias(c) for c in names])
        for part in parts
    ]
    stacked = reduce(DataFrame.unionByName, widened)
    if not names:
        return stacked.agg(F.count(F.lit(1)).alias("_rows")).select()
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in names])


def top_n(df: DataFrame, by: Keys, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per group in ``order``, numbered from 1 in ``rank_col``.

    The filter on ``row_number`` becomes a per-partition group limit before the shuffle,
    so only ``n`` rows per group and partition move.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
