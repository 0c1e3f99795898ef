"""Shared inputs of the queries: tables bound to their schemas and common derivations.

Inside one query (a function wrapped with :func:`query`) every table is scanned through
one DataFrame and every shared derivation is built once, so the plan repeats identical
subtrees that Spark can reuse, and building the plan does not list files again.
"""

from __future__ import annotations

import contextvars
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import categories, customers, demand, revenue
from marketlens.sources.tables import read_table

_SCOPE: contextvars.ContextVar[dict | None] = contextvars.ContextVar("marketlens_inputs", default=None)


def query(fn: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Run a query function with its own input cache (nested queries share the outer one)."""

    @functools.wraps(fn)
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        if _SCOPE.get() is not None:
            return fn(spark, data_dir)
        token = _SCOPE.set({})
        try:
            return fn(spark, data_dir)
        finally:
            _SCOPE.reset(token)

    return run


def _cached(key: tuple, build: Callable[[], DataFrame]) -> DataFrame:
    scope = _SCOPE.get()
    if scope is None:
        return build()
    if key not in scope:
        scope[key] = build()
    return scope[key]


def shared(spark: SparkSession, data_dir: str, label: str, build: Callable[[], DataFrame]) -> DataFrame:
    """``build()`` once per query for ``(data_dir, label)``, for derived tables that several
    parts of one query use (such as a stored intermediate table)."""
    return _cached((data_dir, label), build)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A required or optional table; optional ones read as empty when absent."""
    return _cached((data_dir, name), lambda: read_table(spark, data_dir, name, optional=True))


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "market_orders")


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "order_payments")


def order_revenue(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    return revenue.order_revenue(orders(spark, data_dir), payments(spark, data_dir), keep)


def orders_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows with the customer's state (null for unknown customers)."""
    return _cached(
        (data_dir, "orders_with_state"),
        lambda: customers.with_customer(orders(spark, data_dir), table(spark, data_dir, "customers")),
    )


def order_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cached(
        (data_dir, "order_states"),
        lambda: customers.order_states(orders(spark, data_dir), table(spark, data_dir, "customers")),
    )


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cached(
        (data_dir, "category_sales"),
        lambda: categories.category_sales(
            table(spark, data_dir, "order_items"),
            table(spark, data_dir, "products"),
            table(spark, data_dir, "category_translation"),
        ),
    )


def order_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cached((data_dir, "order_months"), lambda: demand.order_months(orders(spark, data_dir)))
