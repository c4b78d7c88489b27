"""Compare each query with its reference SQL, where one exists, on the sample tables."""

from importlib import import_module

import pytest

from barmill.catalog import PACKAGES, get_package_queries
from tests.support import assert_same_table


def _cases():
    for package in PACKAGES:
        queries = get_package_queries(package)
        statements = vars(import_module(f"barmill.{package}.sql"))
        for name, query in queries.items():
            if sql := statements.get(f"{name.upper()}_SQL"):
                yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(_cases()))
def test_query_matches_reference_sql(spark, duck, data_dir, query, sql):
    expected = duck.sql(sql).to_arrow_table()
    assert_same_table(query(spark, data_dir).toArrow(), expected)
