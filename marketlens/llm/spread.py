"""A join whose frequent keys don't meet in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with over one in so many rows is frequent; there are fewer such keys than this.
FREQUENT = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, apart: str, total: int) -> DataFrame:
    """`rows` with the columns that `groups` has for their `key` (text), null where it has none.

    `groups` has one row per key and in `n` how many of the `total` rows share it. Frequent keys
    are fewer than FREQUENT, so they are broadcast, and their rows are dealt by `apart`, a column
    that tells them apart. All others are joined by a shuffle.
    """
    names = [c for c in groups.columns if c not in (key, "n")]
    frequent = F.col("n") * FREQUENT > total
    few = groups.where(frequent).select(F.col(key).alias("_few"), F.struct(*names).alias("_found"))
    many = groups.where(~frequent).select(F.col(key).alias("_many"), F.struct(*names).alias("_other"))
    met = rows.join(F.broadcast(few), F.col(key) == F.col("_few"), "left")
    dealt = F.when(F.col("_few").isNull(), F.col(key)).otherwise(F.concat_ws("/", key, apart))
    joined = met.withColumn("_dealt", dealt).join(many, F.col("_dealt") == F.col("_many"), "left")
    found = F.coalesce("_found", "_other")
    return joined.select(*rows.columns, *(found[c].alias(c) for c in names))
