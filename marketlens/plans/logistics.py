"""Where deliveries go wrong, and which are about to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens import settings
from marketlens.operators import customers, delivery, drivers, geo
from marketlens.plans import inputs
from marketlens.plans.marketplace import DELIVERY_FACTS_CTE


def _located_orders(spark: SparkSession, data_dir: str, centroids: DataFrame) -> DataFrame:
    """One row per order id with its buyer's state and coordinate."""
    buyers = geo.located(inputs.table(spark, data_dir, "customers"), "customer_zip_code_prefix", centroids, "buyer")
    # Ids are made distinct last, so that the rows lie by order id for what is joined next.
    return customers.with_customer(
        inputs.orders(spark, data_dir), buyers, ["customer_state", "buyer_lat", "buyer_lng"]
    ).dropDuplicates(["order_id"])


def _located_items(spark: SparkSession, data_dir: str, centroids: DataFrame) -> DataFrame:
    """Every item with its seller's coordinate."""
    sellers = geo.located(inputs.table(spark, data_dir, "sellers"), "seller_zip_code_prefix", centroids, "seller")
    places = sellers.select("seller_id", "seller_lat", "seller_lng")
    return inputs.table(spark, data_dir, "order_items").join(places, "seller_id", "left")


@inputs.query
def delivery_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight cost, delivery time and lateness by the distance between seller and buyer."""
    centroids = geo.zip_centroids(inputs.table(spark, data_dir, "geolocation"))
    return delivery.delivery_by_distance(
        _located_items(spark, data_dir, centroids), _located_orders(spark, data_dir, centroids)
    )


DELIVERY_BY_DISTANCE_SQL = f"""
WITH {DELIVERY_FACTS_CTE},
f1 AS (SELECT DISTINCT order_id, delivery_days, is_late FROM facts),
places AS (
  SELECT geolocation_zip_code_prefix AS zip, AVG(geolocation_lat) AS lat, AVG(geolocation_lng) AS lng
  FROM (SELECT DISTINCT * FROM geolocation) GROUP BY 1
),
buyers AS (
  SELECT DISTINCT o.order_id, p.lat, p.lng
  FROM market_orders o JOIN customers c ON o.customer_id = c.customer_id
  JOIN places p ON p.zip = c.customer_zip_code_prefix
),
bands AS (
  SELECT i.*,
         CAST(floor(2 * 6371 * asin(sqrt(
           power(sin(radians(b.lat - p.lat) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(b.lat)) * power(sin(radians(b.lng - p.lng) / 2), 2)
         )) / 100) * 100 AS INTEGER) AS distance_km
  FROM order_items i LEFT JOIN sellers s ON i.seller_id = s.seller_id
  LEFT JOIN places p ON p.zip = s.seller_zip_code_prefix LEFT JOIN buyers b ON b.order_id = i.order_id
),
freight AS (
  SELECT distance_km, COUNT(*) AS items, AVG(freight_value) AS avg_freight,
         CASE WHEN SUM(price) <> 0 THEN COALESCE(SUM(freight_value), 0) / SUM(price) END AS freight_share
  FROM bands GROUP BY distance_km
),
arrived AS (
  SELECT distance_km, COUNT(*) AS delivered_orders, AVG(delivery_days) AS avg_delivery_days,
         AVG(CASE WHEN is_late THEN 1.0 ELSE 0.0 END) AS late_share
  FROM (SELECT DISTINCT distance_km, order_id FROM bands) JOIN f1 USING (order_id) GROUP BY distance_km
)
SELECT f.distance_km, items, avg_freight, freight_share, COALESCE(delivered_orders, 0) AS delivered_orders,
       avg_delivery_days, late_share
FROM freight f LEFT JOIN arrived a ON f.distance_km IS NOT DISTINCT FROM a.distance_km
"""


@inputs.query
def late_delivery_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each seller's late deliveries come from late handover or slow transport."""
    orders = inputs.orders(spark, data_dir).dropDuplicates(["order_id"])
    return delivery.late_delivery_causes(inputs.table(spark, data_dir, "order_items"), orders)


LATE_DELIVERY_CAUSES_SQL = """
WITH o AS (
  SELECT DISTINCT ON (order_id) order_id, order_purchase_timestamp AS bought, order_delivered_carrier_date AS handover,
         order_delivered_customer_date AS arrived, order_estimated_delivery_date AS promised
  FROM market_orders WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
),
l AS (SELECT seller_id, order_id, MAX(shipping_limit_date) AS due FROM order_items GROUP BY 1, 2),
r AS (
  SELECT seller_id, COALESCE(arrived > promised, false) AS late,
         handover IS NOT NULL AND handover <= arrived AS known,
         greatest(epoch(handover) - epoch(due), 0) AS delay, epoch(arrived) - epoch(promised) AS over,
         (epoch(handover) - epoch(bought)) / 86400 AS h, (epoch(arrived) - epoch(handover)) / 86400 AS t
  FROM l JOIN o USING (order_id)
)
SELECT seller_id, COUNT(*) FILTER (WHERE late) AS late_orders,
       COUNT(*) FILTER (WHERE late AND known AND delay > 0 AND delay >= over) AS by_seller,
       COUNT(*) FILTER (WHERE late AND known AND delay = 0) AS by_transport,
       COUNT(*) FILTER (WHERE late AND known AND delay > 0 AND delay < over) AS by_both,
       COUNT(*) FILTER (WHERE late AND NOT known) AS by_unknown,
       median(h) FILTER (WHERE known) AS median_handover_days, median(t) FILTER (WHERE known) AS median_transport_days
FROM r GROUP BY seller_id
"""


@inputs.query
def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of late delivery for every order after the training months, learned from
    deliveries that were due and done by then."""
    since = settings.TRAIN_END + dt.timedelta(days=1)
    centroids = geo.zip_centroids(inputs.table(spark, data_dir, "geolocation"))
    weights = inputs.table(spark, data_dir, "products").select("product_id", "product_weight_g")
    items = _located_items(spark, data_dir, centroids).join(weights, "product_id", "left")
    facts = drivers.purchase_facts(_located_orders(spark, data_dir, centroids), items)
    return drivers.late_delivery_risk(facts, since)
