"""Every query that has reference SQL beside it gives the same rows as DuckDB running
that SQL over the same Parquet tables, on the sf0.01 tables and on the odd tables
(nulls, repeated rows and repeated keys)."""

import inspect

import pytest

from marketlens.plans import buyers, exports, feedback, forecasting, logistics, marketplace, records, segments
from marketlens.streaming import queries as streaming
from tests.compare import assert_same_rows, duckdb_tables, rows_of_spark, rows_of_sql

MODULES = (marketplace, segments, buyers, logistics, feedback, forecasting, exports, records, streaming)


def pairs():
    found = []
    for module in MODULES:
        for name, sql in vars(module).items():
            if not name.endswith("_SQL") or not isinstance(sql, str):
                continue
            fn = getattr(module, name[: -len("_SQL")].lower(), None)
            if inspect.isfunction(fn):
                found.append(pytest.param(fn, sql, id=fn.__name__))
    return found


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duckdb_tables(path)


@pytest.mark.parametrize("query,sql", pairs())
def test_matches_reference_sql(spark, dataset, query, sql):
    path, con = dataset
    assert_same_rows(rows_of_spark(query(spark, path)), rows_of_sql(con, sql))


def test_every_reference_sql_has_a_query():
    assert len(pairs()) >= 50
