"""Web archives that hold every payload once. All pages are made up."""

import gzip
import hashlib
import os

import pytest

from marketlens.llm import archives, queries
from tests.compare import assert_same_rows, duckdb_tables, rows_of_spark, rows_of_sql

FIELDS = "n long, page_id long, url string, html string, digest string"
LONG, OTHER = "é" * 700, "<p>" + "x\r\n\r\nWARC/1.1\r\n" * 200


def round_trip(pages, folder, **options):
    index = archives.index_archives(archives.write_archives(pages, folder, **options), folder)
    found = archives.resolve_revisits(index)
    assert found.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return sorted((tuple(r) for r in found.collect()), key=str)


def expected(rows, least=archives.LEAST_BYTES):
    found = []
    for _, page, _, html, _ in rows:
        data = (html or "").encode()
        same = [p for _, p, _, h, _ in rows if (h or "") == (html or "") and p is not None]
        revisit = len(data) >= least and same and max(same) != page
        found.append((page, len(data), hashlib.sha1(data).hexdigest(), *(("revisit", max(same)) if revisit else ("response", None))))
    return sorted(found, key=str)


ROWS = [
    (1, 10, "http://a.example/", LONG, "x"),
    (1, 11, "http://b.example/é\n?q=1 2", LONG, None),
    (1, 12, None, LONG, None),
    (1, 12, None, LONG, None),  # a repeated row
    (2, None, "http://c.example/", LONG, None),
    (2, None, None, OTHER, None),
    (3, 13, "", OTHER, None),
    (4, 14, "http://d.example/", None, None),
    (4, 15, "http://d.example/", "", None),
    (5, 16, "http://e.example/", "short", None),
    (5, 17, "http://e.example/", "short", None),
]


@pytest.mark.parametrize("least", [archives.LEAST_BYTES, 1, 10**6])
def test_odd_pages_come_back(spark, scratch, least):
    pages = spark.createDataFrame(ROWS, FIELDS).repartition(3)
    assert round_trip(pages, scratch, least=least) == expected(ROWS, least)


def test_no_pages(spark, scratch):
    assert round_trip(spark.createDataFrame([], FIELDS), scratch) == []


def test_large_group_and_many_archives(spark, scratch, monkeypatch):
    """A third of all pages are alike, so their group is spread; others form small groups."""
    monkeypatch.setattr(archives, "ARCHIVE_BYTES", 5000)
    rows = [(0, i, f"http://a.example/{i}", LONG if i % 3 == 0 else OTHER + str(i // 4), None) for i in range(3000)]
    assert round_trip(spark.createDataFrame(rows, FIELDS), scratch) == expected(rows)
    stored = [f for f in os.listdir(scratch) if f.endswith(".warc.gz")]
    text = b"".join(gzip.open(f"{scratch}/{f}").read() for f in stored)
    assert len(stored) > 8 and text.count(LONG.encode()) == 1


def test_damaged_payload_is_an_error(spark, scratch):
    names = archives.write_archives(spark.createDataFrame(ROWS[-1:], FIELDS), scratch)
    path = f"{scratch}/{names.first().archive}"
    data = gzip.open(path).read().replace(b"short", b"shirt")
    with open(path, "wb") as out:
        out.write(gzip.compress(data))
    with pytest.raises(Exception, match="damaged payload"):
        archives.index_archives(names, scratch)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_sql(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    con = duckdb_tables(data)
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{data}/pages.parquet')")
    assert_same_rows(rows_of_spark(queries.archived_pages(spark, data)), rows_of_sql(con, queries.ARCHIVED_PAGES_SQL))
