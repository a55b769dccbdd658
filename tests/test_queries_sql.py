"""Every report compared with SQL stating what it returns, run by DuckDB
over the same tables (smallest scale and the table copy with nulls,
repeats and repeated keys)."""

import os

import pytest

from emporia.plans import baskets, customers, fulfilment, history, logins, payments, primitives, quality, reviews, sales
from oracle import assert_same_rows, duckdb_frame, rows_of, spark_rows

MODULES = (logins, sales, payments, reviews, quality, history, baskets, primitives, customers, fulfilment)


def cases():
    out = []
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[: -len("_SQL")].lower()
                runner = getattr(module, f"run_{query}", None)
                if runner is not None:
                    out.append(pytest.param(runner, getattr(module, name), id=query))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("runner,sql", cases())
def test_query_matches_sql(spark, data_dir, folder, runner, sql):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(spark_rows(runner(spark, path)), rows_of(duckdb_frame(path, sql)))
