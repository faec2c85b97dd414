"""Properties that hold for any input: uniqueness, bounds, running counts,
and independence from partitioning."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.plans import common, report
from paddock.sources.tables import read_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(spark, request):
    base = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return read_tables(spark, base, "results", "pit_stops", "drivers", "races", "driver_standings")


def test_one_row_per_result(t):
    rows = report.pit_stop_by_finish(t["results"], t["pit_stops"])
    assert rows.count() == rows.select("result_id").distinct().count()


def test_extremes_are_entrants(t):
    ext = report.age_extremes(t["results"], t["drivers"], t["races"])
    cars = common.current_results(t["results"]).select("race_id", "driver_id").distinct()
    for side in ("oldest", "youngest"):
        named = ext.select("race_id", F.col(f"{side}_driver_id").alias("driver_id"))
        assert named.join(cars, ["race_id", "driver_id"], "left_anti").count() == 0
    assert ext.where(F.col("oldest_age") < F.col("youngest_age")).count() == 0


def test_wins_plus_losses_is_starts(t):
    rec = report.win_loss_record(t["results"], t["races"])
    w = Window.partitionBy("driver_id").orderBy("race_date", "race_id").rowsBetween(Window.unboundedPreceding, 0)
    counted = rec.join(t["races"].select("race_id", "race_date"), "race_id").withColumn("_n", F.count(F.lit(1)).over(w))
    assert counted.where(F.col("wins") + F.col("losses") != F.col("_n")).count() == 0


def test_mean_between_min_and_max(t):
    from paddock.functions.times import duration_seconds

    stops = t["pit_stops"].distinct().withColumn("_s", duration_seconds(F.col("duration")))
    bounds = stops.groupBy("driver_id", "race_id").agg(F.min("_s").alias("lo"), F.max("_s").alias("hi"))
    means = report.avg_pit_stop(t["pit_stops"]).join(bounds, ["driver_id", "race_id"])
    bad = means.where((F.col("avg_duration") < F.col("lo") - 1e-9) | (F.col("avg_duration") > F.col("hi") + 1e-9))
    assert bad.count() == 0


@pytest.mark.parametrize("analysis", ["age_extremes", "win_extremes", "win_extremes_literal", "avg_pit_stop"])
def test_partitioning_does_not_change_results(t, analysis):
    def run(tables):
        if analysis == "age_extremes":
            return report.age_extremes(tables["results"], tables["drivers"], tables["races"])
        if analysis == "avg_pit_stop":
            return report.avg_pit_stop(tables["pit_stops"])
        return report.win_extremes(tables["driver_standings"], tables["drivers"], literal=analysis.endswith("literal"))

    shuffled = {k: v.repartition(7, F.rand(3)) for k, v in t.items()}
    assert sorted(run(t).collect()) == sorted(run(shuffled).collect())
