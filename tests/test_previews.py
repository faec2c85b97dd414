"""Repeatable previews and the stored lap table."""

import os

import pytest

from paddock import jobs
from paddock.__main__ import main
from paddock.plans.previews import PREVIEWED, preview, result_previews
from paddock.sources.schemas import REPORT_TABLES
from paddock.sources.tables import read_tables
from paddock.sources.versions import versions
from tests.golden import tables as golden_tables


@pytest.fixture
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_same_rows_however_the_input_is_dealt(spark, base):
    tables = read_tables(spark, base, *REPORT_TABLES)
    dealt = {name: df.repartition(7, df.columns[-1]) for name, df in tables.items()}
    runs = [sorted(map(tuple, result_previews(t).collect()), key=lambda r: r[:2]) for t in (tables, dealt)]
    assert runs[0] == runs[1] and {r[0] for r in runs[0]} == set(PREVIEWED)


def test_first_rows(spark, base):
    drivers = read_tables(spark, base, "drivers")
    rows = sorted(drivers["drivers"].collect(), key=lambda r: r.driver_id)[:5]
    got = preview(drivers, "drivers", 5).orderBy("place").collect()
    assert [(r.place, r.race_id, r.driver_id, r.cells[5]) for r in got] == [(i, None, r.driver_id, r.surname) for i, r in enumerate(rows, 1)]
    by_finish = preview(golden_tables(spark), "pit_stop_by_finish").orderBy("place").collect()
    assert [(r.race_id, r.driver_id) for r in by_finish] == [(10, 1), (10, 2), (10, 3), (20, 1), (20, 2)]


def test_preview_from_the_command_line(spark, base, capsys):
    assert main(["preview", "races", base, "--rows", "3"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()[-3:]
    ids = sorted(r.race_id for r in read_tables(spark, base, "races")["races"].collect())
    assert [int(line.split("\t")[0]) for line in lines] == ids[:3]


def test_lap_table_is_replaced_and_read_by_season(spark, base, scratch):
    path = f"{scratch}/laps"
    first = jobs.lap_analysis_table(spark, base, path)
    n = first.count()
    assert jobs.lap_analysis_table(spark, base, path).count() == n and versions(spark, path) == [1, 2]
    year = first.selectExpr("max(year)").first()[0]
    season = first.where(f"year = {year}")
    plan = season._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    read = {r[0] for r in season.selectExpr("element_at(split(input_file_name(), '/'), -2)").distinct().collect()}
    assert read == {f"year={year}"}
