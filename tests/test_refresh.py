"""The stored report equals one built from all rows at once, however they are delivered."""

import os

import pytest
from pyspark.sql import functions as F

from paddock.plans import refresh
from paddock.plans.exports import REPORT_OUTPUTS, build_report
from paddock.sources.schemas import REPORT_TABLES
from paddock.sources.tables import read_tables


@pytest.fixture
def tables(spark):
    return read_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), *REPORT_TABLES)


def _rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def _part(tables, wanted):
    return {name: tables[name].where(wanted) for name in refresh.DELIVERED}


def test_deliveries_add_up(spark, scratch, tables, monkeypatch):
    path = f"{scratch}/report"
    take = lambda delivery: {(r.output, r.race_id): (r.rows_before, r.rows_after) for r in refresh.refresh_report(spark, path, delivery, tables["drivers"], tables["races"]).collect()}
    assert refresh.stored_report(spark, path, "age_extremes") is None
    first = take(_part(tables, "race_id % 3 > 0"))
    assert first and all(before == 0 < after for before, after in first.values())

    # A refresh that stops half-way leaves the stored report as it was, and can be run again.
    stored = _rows(refresh.stored_report(spark, path, "avg_pit_stop"))
    monkeypatch.setattr(refresh, "build_report", lambda tables: {"avg_pit_stop": build_report(tables)["avg_pit_stop"], "stopped": None})
    with pytest.raises(AttributeError):
        take(_part(tables, "race_id % 3 = 0"))
    assert _rows(refresh.stored_report(spark, path, "avg_pit_stop")) == stored
    monkeypatch.setattr(refresh, "build_report", build_report)
    second = take(_part(tables, "race_id % 3 = 0"))
    assert second and not {race for _, race in second} & {race for _, race in first}

    whole = build_report(tables)
    for name in REPORT_OUTPUTS:
        assert _rows(refresh.stored_report(spark, path, name)) == _rows(whole[name]), name
    assert take(_part(tables, "race_id < 200")) == {}


def test_only_changed_races_are_replaced(spark, scratch, tables):
    path = f"{scratch}/report"
    refresh.refresh_report(spark, path, _part(tables, "true"), tables["drivers"], tables["races"]).collect()
    race = tables["results"].agg(F.max("race_id")).first()[0]
    amended = tables["results"].where(F.col("race_id") == race).withColumn("position_order", 1000 - F.col("position_order")).withColumn("published_at", F.expr("published_at + INTERVAL 900 DAYS"))
    delivery = {**_part(tables, "race_id < 150"), "results": amended}
    changed = refresh.refresh_report(spark, path, delivery, tables["drivers"], tables["races"]).collect()
    assert {(r.output, r.race_id) for r in changed} == {(name, race) for name in ("pit_stop_by_finish", "with_driver_codes")}
    now = {**tables, "results": tables["results"].unionByName(amended)}
    for name in REPORT_OUTPUTS:
        assert _rows(refresh.stored_report(spark, path, name)) == _rows(build_report(now)[name]), name
