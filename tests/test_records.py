"""Order records and the data audit, on a small made-up shop."""

import glob
from decimal import Decimal

from marketlens.operators import audit
from marketlens.plans import records
from marketlens.sources.sinks import OUTPUT_CONF
from tests.conftest import write_tables
from tests.fixtures import tea_shop, ts

RECORD = (
    "struct<order_id:string,order_status:string,order_purchase_timestamp:timestamp_ntz,customer_unique_id:string,"
    "customer_state:string,delivery_days:double,is_late:boolean,items:array<struct<order_item_id:int,product_id:string,"
    "category:string,seller_id:string,seller_state:string,price:decimal(38,2),freight_value:decimal(38,2)>>,"
    "payments:array<struct<payment_sequential:int,payment_type:string,payment_installments:int,"
    "payment_value:decimal(38,2)>>,reviews:array<struct<review_id:string,review_score:int,"
    "review_comment_title:string,review_comment_message:string>>>"
)


def test_order_records(spark, scratch):
    tables = tea_shop()
    # Copies of rows in several tables, an order that nothing else names, and an item of no order.
    for name in ("market_orders", "order_items", "order_payments", "order_reviews"):
        tables[name].append(tables[name][0])
    tables["market_orders"].append(("t-15", "b-9", "created", None, None, None, None, ts("2018-08-01 00:00")))
    tables["order_items"].append(("t-99", 1, "k-tea", "m-1", ts("2018-07-02 00:00"), 1.0, 1.0))
    data = write_tables(spark, f"{scratch}/data", tables)
    spark.conf.set(OUTPUT_CONF, f"{scratch}/out")
    try:
        found = records.order_records(spark, data)
    finally:
        spark.conf.unset(OUTPUT_CONF)
    assert found.schema.simpleString() == RECORD
    rows = {r.order_id: r for r in found.collect()}
    assert sorted(rows) == ["t-11", "t-12", "t-13", "t-14", "t-15"] and found.count() == 5
    first = rows["t-11"]
    assert (first.customer_unique_id, first.customer_state, first.delivery_days, first.is_late) == ("n-1", "BA", 3.5, False)
    assert [tuple(i) for i in first["items"]] == [
        (1, "k-tea", "teas", "m-1", "BA", Decimal("20.00"), Decimal("5.50")),
        (2, "k-cup", "xicaras", "m-1", "BA", Decimal("10.00"), Decimal("7.00")),
    ]
    assert [tuple(p) for p in first.payments] == [(1, "voucher", 1, Decimal("12.50")), (2, "debit_card", 1, Decimal("30.00"))]
    assert [tuple(r) for r in first.reviews] == [("v-1", 4, None, None)]
    assert rows["t-12"].is_late and rows["t-13"].delivery_days is None and rows["t-13"].is_late is None
    assert rows["t-14"]["items"][0].freight_value is None
    assert tuple(rows["t-15"])[3:] == (None, None, None, None, [], [], [])
    months = {path.rsplit("=")[-1] for path in glob.glob(f"{scratch}/out/order_records/*/purchase_month=*")}
    assert months == {"2018-03-01", "2018-05-01", "2018-07-01", "__HIVE_DEFAULT_PARTITION__"}


def test_broken_rows_are_set_aside(spark, scratch):
    tables = tea_shop()
    # Delivered before the purchase, of an unknown buyer, with a status that denies the delivery.
    odd = ("t-16", "b-9", "canceled", ts("2018-07-05 00:00"), None, None, ts("2018-07-01 00:00"), ts("2018-07-09 00:00"))
    tables["market_orders"] += [odd, odd]
    tables["order_reviews"].append(("v-4", "t-98", 1, None, None, "18/01/2018", "2018-01-19"))
    tables["products"].append(("k-mat", None, None, None, None, None, None, None, None))
    data = write_tables(spark, f"{scratch}/data", tables)
    spark.conf.set(OUTPUT_CONF, f"{scratch}/out")
    try:
        found = records.data_quality_audit(spark, data).collect()
    finally:
        spark.conf.unset(OUTPUT_CONF)
    bad = {(r.table_name, r.rule): r.bad_rows for r in found}
    assert len(bad) == len(found) == 9 + sum(len(audit.rules_of(name)) for name in tables)
    assert {rule: n for rule, n in bad.items() if n} == {
        ("market_orders", "repeated"): 1, ("market_orders", "no_customer"): 2,
        ("market_orders", "early_delivery"): 2, ("market_orders", "delivery_status"): 2,
        ("order_reviews", "no_order"): 1, ("order_reviews", "bad_date"): 1,
        ("products", "no_translation"): 1, ("customers", "no_location"): 2,
    }
    assert {r.table_name: r.rows for r in found}["market_orders"] == 6
    kept = spark.read.parquet(*glob.glob(f"{scratch}/out/broken_rows/*/market_orders.parquet")).collect()
    assert [tuple(r) for r in kept] == [("market_orders", *odd, ["no_customer", "early_delivery", "delivery_status"])] * 2


def test_audit_of_empty_tables(spark, scratch):
    data = write_tables(spark, scratch, {name: [] for name in tea_shop()})
    found = records.data_quality_audit(spark, data).collect()
    assert len(found) == 21 and {(r.rows, r.bad_rows) for r in found} == {(0, 0)}
    assert records.order_records(spark, data).count() == 0
