"""Generic operators on small made-up frames."""

from pyspark.sql import functions as F

from paddock.operators import core


def test_pair_extremes_first_and_all(spark):
    df = spark.createDataFrame(
        [(1, 5.0, 10), (1, 5.0, 11), (1, 1.0, 12), (1, 1.0, 13), (2, None, 20), (2, 3.0, 21)],
        "g int, m double, id int",
    )
    first = core.pair_extremes(df, ["g"], "m", ["id"], tie_breakers=["id"])
    assert sorted(tuple(r) for r in first.collect()) == [(1, 5.0, 10, 1.0, 12), (2, 3.0, 21, 3.0, 21)]
    every = core.pair_extremes(df, ["g"], "m", ["id"], ties="all")
    assert every.where("g = 1").count() == 4


def test_pair_extremes_on_dates_and_strings(spark):
    import datetime as dt

    df = spark.createDataFrame([(1, dt.date(2000, 1, 1), 3), (1, dt.date(1990, 1, 1), 4)], "g int, d date, id int")
    r = core.pair_extremes(df, ["g"], "d", ["id"]).first()
    assert (r.max_d, r.max_id, r.min_d, r.min_id) == (dt.date(2000, 1, 1), 3, dt.date(1990, 1, 1), 4)


def test_top_per_group_ties(spark):
    df = spark.createDataFrame([(1, 9, "a"), (1, 9, "b"), (1, 3, "c"), (2, 1, "d")], "g int, v int, k string")
    one = core.top_per_group(df, ["g"], [F.col("v").desc(), "k"])
    assert sorted(r.k for r in one.collect()) == ["a", "d"]
    tied = core.top_per_group(df, ["g"], [F.col("v").desc()], ties=True)
    assert sorted(r.k for r in tied.collect()) == ["a", "b", "d"]


def test_preview_and_numbering(spark):
    df = spark.range(100).withColumn("v", F.col("id") % 7)
    top = core.preview_top_n(df, [F.col("v").desc(), "id"], 5).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    assert [r.id for r in top] == [6, 13, 20, 27, 34]
    numbered = core.row_number_in_group(df, ["v"], ["id"]).where("v = 0").orderBy("id").collect()
    assert [r.row_number for r in numbered][:3] == [1, 2, 3]


def test_group_mean_and_min_max(spark):
    df = spark.createDataFrame([(1, 2.0), (1, None), (1, 4.0), (2, None)], "g int, x double")
    means = {r.g: r.avg_x for r in core.group_mean(df, ["g"], "x").collect()}
    assert means == {1: 3.0, 2: None}
    mm = {r.g: (r.max_x, r.min_x) for r in core.group_min_max(df, ["g"], "x").collect()}
    assert mm == {1: (4.0, 2.0), 2: (None, None)}


def test_prefix_and_value_join(spark):
    df = spark.createDataFrame([(1, "a")], "id int, name string")
    assert core.prefix_columns(df, "top_", ["id"]).columns == ["top_id", "name"]
    agg = spark.createDataFrame([(7, 1)], "race int, best int")
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")], "v int, who string")
    assert core.join_on_value(agg, rows, "best", "v").count() == 2
