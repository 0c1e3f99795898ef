"""A stored order table, kept current from monthly exports of changed orders.

Rows lie in one folder per purchase month. An export rewrites the months whose rows it changes,
into new folders, and then a small table of versions tells where each month lies. Until that is
written readers see the state before, so a job that dies half-way leaves the table as it was.
Replaced folders stay for readers that began earlier.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.columns import month_start
from marketlens.operators.delivery import is_delivered, is_late
from marketlens.operators.grouping import join_on_keys
from marketlens.sources.schemas import STORED
from marketlens.sources.sinks import materialize_by

ROW = T.StructType([*STORED["market_orders"].fields, T.StructField("export_month", T.DateType())])
VERSION = "version int, month date, folder string"
PURCHASE_MONTH = "purchase_month"


class OrderStore:
    """Orders by id, each as the newest export that held it gave it. One writer at a time."""

    def __init__(self, spark: SparkSession, folder: str, new: bool = False) -> None:
        """Opens the store in ``folder``; a ``new`` one starts without orders."""
        self._spark, self._folder = spark, folder.rstrip("/")
        self._version, self._months = 0, {}
        if not new:
            versions = spark.read.schema(VERSION).parquet(f"{self._folder}/versions/*")
            newest = versions.where(F.col("version") == versions.agg(F.max("version")).first()[0])
            for self._version, month, place in newest.collect():  # one row per calendar month
                self._months[month] = place

    def rows(self, months: set[dt.date | None] | None = None) -> DataFrame:
        """The stored orders, of all purchase months or of some, with ``export_month``: the
        month of the export that each row is from."""
        places = [place for month, place in self._months.items() if months is None or month in months]
        if not places:
            return self._spark.createDataFrame([], ROW)
        return self._spark.read.schema(ROW).parquet(*places)

    def apply(self, export: DataFrame, month: dt.date) -> set[dt.date | None]:
        """Takes over the orders of one month's export, but for those that a newer export, or
        this one before, has given already. Returns the purchase months that were rewritten."""
        given = export.dropDuplicates(["order_id"]).withColumn("export_month", F.lit(month)).select(ROW.names)
        known = self.rows().select(
            "order_id", F.col("export_month").alias("_seen"), month_start("order_purchase_timestamp").alias("_month")
        )
        joined = given.join(known, "order_id", "left")
        changes = joined.where(F.col("_seen").isNull() | (F.col("_seen") < F.col("export_month"))).persist()
        try:
            now = month_start("order_purchase_timestamp").alias(PURCHASE_MONTH)
            moves = changes.select(now, "_month", F.col("_seen").isNotNull()).distinct().collect()
            if not moves:
                return set()
            # An order leaves its old month when its purchase time becomes known or is corrected.
            touched = {new for new, _, _ in moves} | {old for _, old, stored in moves if stored}
            changed = changes.select(ROW.names)
            others = self.rows(touched).join(changed.select("order_id"), "order_id", "left_anti").select(ROW.names)
            written = materialize_by(
                others.union(changed).select("*", now), f"{self._folder}/rows/{uuid.uuid4().hex}", PURCHASE_MONTH
            )
        finally:
            changes.unpersist()
        self._commit(touched, {posixpath.dirname(file) for file in written.inputFiles()})
        return touched

    def _commit(self, touched: set[dt.date | None], places: set[str]) -> None:
        months = {month: place for month, place in self._months.items() if month not in touched}
        for place in places:
            value = place.rsplit(f"{PURCHASE_MONTH}=", 1)[1]
            months[None if value.startswith("__") else dt.date.fromisoformat(value)] = place
        version = self._version + 1
        state = self._spark.createDataFrame([(version, *item) for item in months.items()], VERSION)
        state.coalesce(1).write.mode("errorifexists").parquet(f"{self._folder}/versions/{version:06}")
        self._version, self._months = version, months


def load_exports(store: OrderStore, exports: DataFrame) -> dict[dt.date, set[dt.date | None]]:
    """Applies exports, told apart by ``export_month``, oldest first. Returns the purchase months
    that each one rewrote."""
    months = sorted(row[0] for row in exports.select("export_month").distinct().collect())
    return {month: store.apply(exports.where(F.col("export_month") == month), month) for month in months}


def load_summary(stored: DataFrame, exports: DataFrame) -> DataFrame:
    """Per purchase month of the stored orders: orders, delivered and late ones, how many
    exports held any of them, and the month of the newest that did."""
    orders = stored.withColumn("month", month_start("order_purchase_timestamp"))
    counts = orders.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(is_delivered()).alias("delivered_orders"),
        F.count_if(is_delivered() & is_late()).alias("late_orders"),
    )
    held = exports.select("order_id", "export_month").join(orders.select("order_id", "month"), "order_id")
    sources = held.groupBy("month").agg(
        F.count_distinct("export_month").alias("exports"), F.max("export_month").alias("last_export")
    )
    return join_on_keys(counts, sources, ["month"])
