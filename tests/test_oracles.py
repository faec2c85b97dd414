"""Each job with a reference SQL statement returns the same rows as DuckDB."""

import pytest

from paddock import jobs
from paddock.plans import reference_sql, reference_sql_names
from tests.oracle import assert_same, duckdb_result

# Queries whose row order is part of the result.
ORDERED = {"pit_stop_by_finish", "preview_top_n", "global_sort", "results_sorted_export"}
# Queries where only some columns have a defined order.
PARTLY_ORDERED = {"pit_stop_by_finish_literal": "position_order"}


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, dataset):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    job = getattr(jobs, name)
    got = job(spark, base).toPandas()
    want = duckdb_result(base, reference_sql(name))
    assert_same(got, want, ordered=name in ORDERED)
    if name in PARTLY_ORDERED:
        col = PARTLY_ORDERED[name]
        texts = [str(v) for v in got[col].tolist()]
        assert texts == sorted(texts)
