"""Scanning tables by name: CSV parsing, schema binding, absent tables and ingestion."""

import pytest

from marketlens.plans import marketplace
from marketlens.sources.schemas import STORED
from marketlens.sources.tables import load_all_tables, read_table
from tests.conftest import write_tables
from tests.fixtures import tea_shop


def test_csv_quoted_newline_missing_tokens_and_zip(spark, scratch):
    # Made-up review and customer files in the public dataset's CSV layout.
    with open(f"{scratch}/olist_order_reviews_dataset.csv", "w") as f:
        f.write('review_id,order_id,review_score,review_comment_title,review_comment_message,'
                'review_creation_date,review_answer_timestamp\n')
        f.write('r1,o1,5.0,NA,"first line\nsecond ""quoted"" line",2018-01-02,2018-01-03 10:00:00\n')
        f.write('r2,o2,,,,18/01/2018,NA\n')
    with open(f"{scratch}/olist_customers_dataset.csv", "w") as f:
        f.write("customer_state,customer_id,customer_zip_code_prefix,extra\nSP,c1,01001,x\n")
    rv = read_table(spark, scratch, "order_reviews", fmt="csv").orderBy("review_id").collect()
    assert len(rv) == 2
    assert rv[0].review_comment_message == 'first line\nsecond "quoted" line'
    assert rv[0].review_comment_title is None and rv[0].review_score == 5
    assert rv[1].review_score is None
    cust = read_table(spark, scratch, "customers", fmt="csv").first()
    assert (cust.customer_id, cust.customer_zip_code_prefix, cust.customer_state, cust.customer_city) == (
        "c1", "01001", "SP", None)


def test_unknown_and_missing_tables(spark, scratch):
    with pytest.raises(KeyError, match="valid names"):
        read_table(spark, scratch, "nope")
    with pytest.raises(FileNotFoundError, match="market_orders"):
        read_table(spark, scratch, "market_orders", optional=True)
    empty = read_table(spark, scratch, "order_reviews", optional=True)
    assert empty.count() == 0 and empty.schema == STORED["order_reviews"]


def test_load_all_tables_strict(spark, scratch):
    tables = tea_shop()
    del tables["geolocation"]
    write_tables(spark, scratch, tables)
    loaded = load_all_tables(spark, scratch)
    assert loaded["geolocation"].count() == 0 and loaded["market_orders"].count() == 4
    with pytest.raises(FileNotFoundError, match="geolocation"):
        load_all_tables(spark, scratch, strict=True)


def test_table_without_its_key_fails(spark, scratch):
    src = write_tables(spark, scratch, tea_shop())
    orders = spark.read.parquet(f"{src}/market_orders.parquet").drop("order_id")
    orders.write.parquet(f"{scratch}/other/market_orders.parquet")
    with pytest.raises(ValueError, match="market_orders.*order_id"):
        marketplace.business_overview(spark, f"{scratch}/other")


def test_schemas_are_looked_up_once(spark, scratch):
    src = write_tables(spark, scratch, tea_shop())
    first = read_table(spark, src, "customers").schema
    spark.sparkContext.setJobGroup("second look", "")
    assert read_table(spark, src, "customers").schema == first
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("second look") == []
    spark.sparkContext.setJobGroup("", "")
