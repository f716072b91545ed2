"""Every query with a SQL statement of its result must agree with DuckDB."""

import pytest

from oracle import compare, discover, duckdb_frame

CASES = discover()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,name", CASES, ids=[n for _, n in CASES])
def test_query_matches_sql(spark, data_root, mod, name, dataset):
    base = f"{data_root}/{dataset}"
    got = getattr(mod, name)(spark, base).toPandas()
    want = duckdb_frame(base, getattr(mod, name.upper() + "_SQL"))
    compare(got, want)
