"""Ingest quarantine, keyed merges, duplicate names, samples and estimates,
checked against brute-force answers computed in pandas."""

import os
import unicodedata

import numpy as np
import pandas as pd
import pytest

from paddock import jobs
from paddock.plans import common, quality
from paddock.sources.schemas import REPORT_TABLES
from paddock.sources.tables import read_table


def _base(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _pdf(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def _duration_ok(v):
    import re

    if v is None:
        return "missing"
    t = v.strip()
    if t in ("", "\\N"):
        return "missing"
    if re.fullmatch(r"[0-9]+(\.[0-9]{1,3})?", t) or re.fullmatch(r"[0-9]+:[0-9]{2}(\.[0-9]{1,3})?", t):
        return "ok"
    return "malformed"


def _expected_ingest(base):
    races = set(_pdf(base, "races").race_id.dropna())
    drivers = set(_pdf(base, "drivers").driver_id.dropna())
    out = {}
    for name in REPORT_TABLES:
        df = _pdf(base, name).astype(object).where(lambda d: d.notna(), None)
        seen = set()
        counts = {}
        for row in df.itertuples(index=False, name=None):
            rec = dict(zip(df.columns, row))
            if row in seen:
                reason = "repeat"
            elif name in ("pit_stops", "results", "driver_standings") and rec["race_id"] not in races:
                reason = "unknown_race"
            elif name in ("pit_stops", "results", "driver_standings") and rec["driver_id"] not in drivers:
                reason = "unknown_driver"
            elif name == "pit_stops" and _duration_ok(rec["duration"]) == "malformed":
                reason = "bad_value"
            else:
                reason = "accepted"
            seen.add(row)
            counts[reason] = counts.get(reason, 0) + 1
        for k, v in counts.items():
            out[(name, k)] = v
    return out


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_raw_table_ingest(spark, scratch, dataset):
    base = _base(dataset)
    got = {(r.table_name, r.outcome): r.rows for r in jobs.raw_table_ingest(spark, base, os.path.join(scratch, "ingest")).collect()}
    assert got == _expected_ingest(base)
    again = {(r.table_name, r.outcome): r.rows for r in jobs.raw_table_ingest(spark, base, os.path.join(scratch, "ingest")).collect()}
    assert again == got


def test_results_merge_is_order_free_and_idempotent(spark):
    res = read_table(spark, _base("odd"), "results")
    early, late = res.where("published_at < '2005-01-01'"), res.where("published_at >= '2005-01-01'")
    a = quality.merge_latest(quality.merge_latest(None, early, "result_id", "published_at"), late, "result_id", "published_at")
    b = quality.merge_latest(quality.merge_latest(None, late, "result_id", "published_at"), early, "result_id", "published_at")
    twice = quality.merge_latest(a, late, "result_id", "published_at")
    want = common.current_results(res)
    for df in (a, b, twice):
        assert sorted(df.collect()) == sorted(want.select(*res.columns).collect())


def test_standings_merge_quarantines_unknown_drivers(spark):
    base = _base("odd")
    st, drv = read_table(spark, base, "driver_standings"), read_table(spark, base, "drivers")
    table, quarantine = quality.merge_standings(None, st, drv)
    again, _ = quality.merge_standings(table, st, drv)
    assert sorted(again.collect()) == sorted(table.collect())
    known = set(_pdf(base, "drivers").driver_id)
    pdf = _pdf(base, "driver_standings")
    assert table.count() == pdf[pdf.driver_id.isin(known)].standing_id.nunique()
    assert quarantine.where(~quarantine.driver_id.isin(list(known))).count() == quarantine.count() > 0


def _fold(s):
    s = " ".join(s.split()).lower()
    s = s.replace("ø", "o").replace("ł", "l")
    return "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))


@pytest.mark.parametrize("dataset", ["odd", "sf0.1"])
def test_driver_name_duplicates(spark, dataset):
    base = _base(dataset)
    d = _pdf(base, "drivers")
    d = d[d.dob.notna()]
    keyed = [(r.driver_id, r.dob, _fold(r.forename), _fold(r.surname)) for r in d.itertuples()]
    want = sorted((a[0], b[0]) for a in keyed for b in keyed if a[0] < b[0] and a[1:] == b[1:])
    got = sorted((r.driver_id_a, r.driver_id_b) for r in jobs.driver_name_duplicates(spark, base).collect())
    assert got == want


def test_driver_name_duplicates_made_up(spark):
    import datetime as dt

    from paddock.sources.schemas import DRIVERS

    day = dt.date(1970, 1, 1)
    # Made-up registrations: 1/2/3 are one person, 4 differs by birth date.
    rows = [
        (1, "a", None, None, "José", "Łopez", day, None),
        (2, "b", None, None, " jose ", "lopez", day, None),
        (3, "c", None, None, "JOSÉ", "ŁOPEZ  ", day, None),
        (4, "d", None, None, "José", "Łopez", dt.date(1971, 1, 1), None),
        (5, "e", None, None, "Ana", "Søren", None, None),
    ]
    got = sorted(
        (r.driver_id_a, r.driver_id_b, r.surname_key)
        for r in quality.driver_name_duplicates(spark.createDataFrame(rows, DRIVERS)).collect()
    )
    assert got == [(1, 2, "lopez"), (1, 3, "lopez"), (2, 3, "lopez")]


def test_sampled_laps_is_repeatable_and_near_one_percent(spark):
    base = _base("sf0.01")
    a = jobs.sampled_laps(spark, base)
    b = jobs.sampled_laps(spark, base).repartition(3)
    assert sorted(a.collect()) == sorted(b.collect())
    laps = common.laps(read_table(spark, base, "lap_times"))
    n = laps.groupBy("race_id").count().toPandas().set_index("race_id")["count"]
    k = a.groupBy("race_id").count().toPandas().set_index("race_id")["count"].reindex(n.index, fill_value=0)
    assert (abs(k - n / 100) <= 3 * np.sqrt(n / 100) + 3).all()
    full = {tuple(r) for r in laps.select("race_id", "driver_id", "lap", "position", "lap_ms").collect()}
    assert {tuple(r) for r in a.collect()} <= full


def test_approximate_aggregates_are_within_bounds(spark):
    base = _base("sf0.01")
    est = jobs.approx_distinct_drivers_per_season(spark, base).toPandas().set_index("year").drivers_est
    res, races = _pdf(base, "results"), _pdf(base, "races")
    exact = res.merge(races[["race_id", "year"]], on="race_id").groupby("year").driver_id.nunique()
    assert set(est.index) == set(exact.index)
    assert (abs(est - exact.reindex(est.index)) <= 0.05 * exact.reindex(est.index)).all()
    q = jobs.approx_lap_time_quantiles(spark, base).toPandas()
    laps = common.laps(read_table(spark, base, "lap_times")).where("lap_ms IS NOT NULL").join(
        read_table(spark, base, "races").select("race_id", "circuit_id"), "race_id"
    ).select("circuit_id", "lap_ms").toPandas()
    for row in q.itertuples():
        vals = np.sort(laps[laps.circuit_id == row.circuit_id].lap_ms.to_numpy())
        n = len(vals)
        assert row.laps == n
        for p, v in ((0.5, row.p50_ms), (0.9, row.p90_ms)):
            lo, hi = np.searchsorted(vals, v, "left") + 1, np.searchsorted(vals, v, "right")
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_upsert_jobs_rerun_on_same_table(spark, scratch):
    base = _base("odd")
    path = os.path.join(scratch, "current")
    first = sorted(jobs.results_latest_upsert(spark, base, path).collect())
    second = sorted(jobs.results_latest_upsert(spark, base, path).collect())
    assert first == second
    assert len(first) == _pdf(base, "results").result_id.nunique()
    assert sorted(os.listdir(path)) == ["v000001", "v000002"]
    st_path = os.path.join(scratch, "standings")
    a = sorted(jobs.standings_merge(spark, base, st_path).collect())
    b = sorted(jobs.standings_merge(spark, base, st_path).collect())
    assert a == b
