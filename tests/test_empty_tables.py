"""Every job runs on an archive whose tables have no rows."""

import pytest

from paddock import jobs
from paddock.__main__ import job_names
from paddock.sources.schemas import TABLES

# Rows that these jobs return for each table or result, however empty it is.
ROWS = {"duplicate_row_audit": len(TABLES), "race_report_export": 6}


@pytest.fixture(scope="module")
def empty_archive(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize("name", job_names())
def test_no_rows(spark, empty_archive, name):
    assert getattr(jobs, name)(spark, empty_archive).count() == ROWS.get(name, 0)
