"""Cohorts and joint purchases of the tea shop's buyers, worked out by hand."""

import datetime as dt

from marketlens.plans import buyers
from tests.conftest import write_tables
from tests.fixtures import tea_shop


def test_cohorts(spark, tmp_path):
    found = buyers.buyer_retention(spark, write_tables(spark, str(tmp_path), tea_shop())).collect()
    march, july = dt.date(2018, 3, 1), dt.date(2018, 7, 1)
    # n-1 and n-2 start in March, n-1 returns in May without paying, n-3 starts in July.
    assert sorted((*r[:5], float(r.revenue)) for r in found) == [
        (march, 0, 2, 2, 1.0, 117.75), (march, 1, 2, 0, 0.0, 0.0), (march, 2, 2, 1, 0.5, 0.0), (march, 3, 2, 0, 0.0, 0.0),
        (march, 4, 2, 0, 0.0, 0.0), (july, 0, 1, 1, 1.0, 18.0),
    ]


def test_every_buyer_is_in_one_cohort(spark, data_root):
    found = buyers.buyer_retention(spark, f"{data_root}/odd").where("months_since = 0").collect()
    people = spark.read.parquet(f"{data_root}/odd/customers.parquet").join(
        spark.read.parquet(f"{data_root}/odd/market_orders.parquet").where("order_purchase_timestamp IS NOT NULL"), "customer_id"
    )
    assert sum(r.cohort_size for r in found) == people.select("customer_unique_id").distinct().count()
    assert all(r.buyers == r.cohort_size for r in found)


def test_categories_across_orders(spark, tmp_path):
    tables = tea_shop()
    tables["order_items"].append(("t-13", 1, "gone", "m-1", None, 5.0, 0.0))  # not in the catalogue
    found = buyers.categories_bought_together(spark, write_tables(spark, str(tmp_path), tables)).collect()
    # n-1 buys teas, cups and the unknown thing in two orders, n-2 teas, n-3 cups.
    assert sorted(tuple(r) for r in found) == [
        ("teas", "unknown", 1, 2, 1, 1.5), ("teas", "xicaras", 1, 2, 2, 0.75), ("unknown", "xicaras", 1, 1, 2, 1.5)
    ]
