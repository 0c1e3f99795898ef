"""Geolocation samples: exact de-duplication, one centroid per zip prefix, and distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

GEO_COLUMNS = (
    "geolocation_zip_code_prefix",
    "geolocation_lat",
    "geolocation_lng",
    "geolocation_city",
    "geolocation_state",
)


def geolocation_dedup(geolocation: DataFrame) -> DataFrame:
    """One row per distinct sample (all five columns equal), with the rows folded into it."""
    return geolocation.groupBy(*GEO_COLUMNS).agg(F.count(F.lit(1)).alias("samples"))


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean coordinate of the distinct samples of each zip prefix, its most frequent state
    (ties to the smallest) and its number of distinct city spellings."""
    distinct = geolocation.select(*GEO_COLUMNS).distinct()
    return distinct.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.avg("geolocation_lat").alias("lat"),
        F.avg("geolocation_lng").alias("lng"),
        F.count(F.lit(1)).alias("samples"),
        F.mode("geolocation_state", True).alias("state"),
        F.count_distinct("geolocation_city").alias("cities"),
    )


def great_circle_km(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Kilometres between two coordinates in degrees along a sphere (haversine formula);
    null when a coordinate is."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = F.sin((b - a) / 2) ** 2 + F.cos(a) * F.cos(b) * F.sin(F.radians(other_lng - lng) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def located(rows: DataFrame, zip_column: str, centroids: DataFrame, prefix: str) -> DataFrame:
    """``rows`` with ``<prefix>_lat`` and ``<prefix>_lng``, the :func:`zip_centroids` coordinate
    of ``zip_column``; null where the prefix has no sample."""
    places = centroids.select(
        F.col("zip_code_prefix").alias(f"_{prefix}_zip"), F.col("lat").alias(f"{prefix}_lat"), F.col("lng").alias(f"{prefix}_lng")
    )
    return rows.join(places, rows[zip_column] == places[f"_{prefix}_zip"], "left").drop(f"_{prefix}_zip")
