"""Scanning marketplace tables by logical name.

Tables are read from ``<data_dir>/<name>.parquet`` (the default) or from the public
dataset's CSV files. Columns are bound by header name to the declared schema: an absent
column becomes a typed null, extra columns are ignored, and nothing is inferred.
"""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.columns import col_of
from marketlens.sources.schemas import REQUIRED, STORED, TABLE_NAMES, TYPED_OVERRIDES, check_name, typed_schema

# File names of the public CSV release of the marketplace dataset, per logical table.
CSV_FILES = {
    "market_orders": "olist_orders_dataset.csv",
    "order_items": "olist_order_items_dataset.csv",
    "products": "olist_products_dataset.csv",
    "sellers": "olist_sellers_dataset.csv",
    "customers": "olist_customers_dataset.csv",
    "order_reviews": "olist_order_reviews_dataset.csv",
    "order_payments": "olist_order_payments_dataset.csv",
    "geolocation": "olist_geolocation_dataset.csv",
    "category_translation": "product_category_name_translation.csv",
    "advice_replies": "advice_replies.csv",
}

# Text tokens that pandas' CSV reader treats as missing by default.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

_TS_TEXT = r"\A\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"

# Without these columns a table has no meaning; others may be absent.
_NEEDED = {
    "market_orders": ("order_id", "order_purchase_timestamp"),
    "order_payments": ("order_id", "payment_value"),
    "order_items": ("order_id", "product_id"),
    "order_reviews": ("order_id", "review_score"),
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    check_name(name)
    if fmt == "parquet":
        return f"{data_dir.rstrip('/')}/{name}.parquet"
    if fmt == "csv":
        return f"{data_dir.rstrip('/')}/{CSV_FILES[name]}"
    raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'csv'")


def parse_timestamp_text(text: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DD' as a timestamp; any other text is null."""
    col = col_of(text)
    return F.when(col.rlike(_TS_TEXT), col.try_cast("timestamp_ntz"))


def convert_column(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """``col`` stored as ``source`` converted to ``target``; values that do not parse are null."""
    if source == target:
        return col
    if isinstance(source, T.StringType):
        if isinstance(target, T.TimestampNTZType):
            return parse_timestamp_text(col)
        if isinstance(target, (T.IntegerType, T.LongType)):
            # '225.0' is a valid integer in the source files; go through double.
            return col.try_cast("double").try_cast(target)
    return col.try_cast(target)


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, converting types; absent ones are null."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(convert_column(F.col(field.name), present[field.name], field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether any cell of a CSV file holds a line break: its line then has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def _read_csv(spark: SparkSession, path: str, missing: Sequence[str]) -> DataFrame:
    # A file whose cells hold line breaks can't be split across tasks; any other can.
    raw = (
        spark.read.option("header", True)
        .option("multiLine", has_line_breaks(spark, path))
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("inferSchema", False)
        .csv(path)
    )
    # Every CSV column arrives as text: turn the missing-value tokens into nulls.
    tokens = F.array(*[F.lit(t) for t in ["", *missing]])
    return raw.select(
        *[F.when(~F.array_contains(tokens, F.col(c)), F.col(c)).alias(c) for c in raw.columns]
    )


_SCHEMAS: dict[tuple, T.StructType] = {}


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table. Spark runs a job to find a stored schema, so it is kept for the
    session and looked up again only after the table has changed."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    try:
        changed = place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).getModificationTime()
    except Py4JJavaError:  # absent, or a pattern: Spark tells which
        return spark.read.parquet(path)
    key = (spark.sparkContext.applicationId, path, changed)
    if key not in _SCHEMAS:
        _SCHEMAS[key] = spark.read.parquet(path).schema
    return spark.read.schema(_SCHEMAS[key]).parquet(path)


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    fmt: str | None = None,
    optional: bool = False,
    typed: bool = False,
    missing: Sequence[str] = MISSING_TOKENS,
    needed: Sequence[str] = (),
) -> DataFrame:
    """Load one table bound to its stored schema (with ``typed``, to the typed one).

    The folder may hold Parquet tables, typed copies written by ingestion or the CSV release;
    ``fmt`` insists on one format, and ``missing`` lists the CSV texts that stand for a missing
    cell beside the empty one. A missing file raises ``FileNotFoundError`` naming the table,
    unless ``optional`` is set: then an empty table with the declared schema is returned, so
    dependent results come out empty. A table without its key columns or one of ``needed``
    raises ``ValueError``.
    """
    check_name(name)
    schema = typed_schema(name) if typed else STORED[name]
    raw = read_stored(spark, data_dir, name, fmt, missing)
    if raw is None:
        if optional and name not in REQUIRED:
            return spark.createDataFrame([], schema)
        raise FileNotFoundError(f"table {name!r} not found in {data_dir}")
    if absent := [c for c in dict.fromkeys([*_NEEDED.get(name, ()), *needed]) if c not in raw.columns]:
        raise ValueError(f"table {name!r} in {data_dir} lacks {', '.join(absent)}")
    return bind_by_name(raw, schema)


def csv_scan(spark: SparkSession, data_dir: str, name: str, optional: bool = False) -> DataFrame:
    """A table from the public CSV release, bound by header name to its stored schema."""
    return read_table(spark, data_dir, name, fmt="csv", optional=optional)


def optional_scan(spark: SparkSession, data_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """A table that may be absent: an empty table with its declared schema when missing."""
    return read_table(spark, data_dir, name, fmt, optional=True)


def read_stored(
    spark: SparkSession, data_dir: str, name: str, fmt: str | None = None, missing: Sequence[str] = MISSING_TOKENS
) -> DataFrame | None:
    """A table exactly as stored (its own columns, no binding), or None when absent."""
    for kind in [fmt] if fmt else ["parquet", "csv"]:
        path = table_path(data_dir, name, kind)
        try:
            return _read_csv(spark, path, missing) if kind == "csv" else _read_parquet(spark, path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
    return None


def type_table(df: DataFrame, name: str) -> DataFrame:
    """Apply the typed schema: exact money and parsed review dates."""
    overrides = TYPED_OVERRIDES.get(name, {})
    if not overrides:
        return df
    return bind_by_name(df, typed_schema(name))


def load_all_tables(
    spark: SparkSession,
    data_dir: str,
    names: list[str] | tuple[str, ...] = TABLE_NAMES,
    fmt: str | None = None,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Lazy DataFrames for several tables. Orders and payments must exist; the others
    read as empty when absent, unless ``strict`` requires every table."""
    return {n: read_table(spark, data_dir, n, fmt, optional=not strict and n not in REQUIRED) for n in names}
