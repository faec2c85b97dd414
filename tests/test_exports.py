"""CSV round trips, the report export and its restart, sorted export."""

import datetime as dt
import glob
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from paddock.plans import exports
from paddock.session import rename_path
from paddock.sources.csv import read_csv_text, read_csv_typed, write_csv
from paddock.sources.schemas import DRIVERS, REPORT_TABLES
from paddock.sources.tables import read_tables


def test_round_trip_keeps_every_value(spark, scratch):
    # Awkward made-up names: padding, quotes, commas, line breaks, Unicode.
    rows = [
        (1, "a", None, None, "  Ana ", 'O"Hara, Jr.', dt.date(2000, 2, 29), ""),
        (2, "b", 7, "\\N", "Bo\nline", "Väyrä", None, None),
        (3, "c", 0, "", "", "de la Cruz", dt.date(1950, 1, 1), "日本"),
    ]
    df = spark.createDataFrame(rows, DRIVERS)
    path = os.path.join(scratch, "drivers")
    write_csv(df, path)
    back = read_csv_typed(spark, path, DRIVERS)
    assert sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(Exception):
        write_csv(df, path)
    write_csv(df, path, overwrite=True)


def test_scan_matches_by_header_name(spark, scratch):
    path = os.path.join(scratch, "csv")
    os.makedirs(path)
    pd.DataFrame({"extra": ["x"], "b": ["2"], "a": ["1"]}).to_csv(os.path.join(path, "part-0.csv"), index=False)
    got = read_csv_text(spark, path, ["a", "b"]).collect()
    assert [tuple(r) for r in got] == [("1", "2")]


def test_report_export_and_restart(spark, scratch):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    tables = read_tables(spark, base, *REPORT_TABLES)
    out = os.path.join(scratch, "report")
    counts = {r.output: r.rows for r in exports.export_report(spark, tables, out).collect()}
    built = exports.build_report(tables)
    assert counts == {name: df.count() for name, df in built.items()}
    # A second run keeps the complete folders and writes nothing twice.
    again = {r.output: r.rows for r in exports.export_report(spark, tables, out).collect()}
    assert again == counts
    assert sorted(os.listdir(out)) == sorted(exports.REPORT_OUTPUTS)
    # Other input is never answered with the rows of an earlier export.
    with pytest.raises(FileExistsError):
        exports.export_report(spark, read_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), *REPORT_TABLES), out)
    # A folder that is not a complete export is refused.
    os.remove(os.path.join(out, "age_extremes", "_SUCCESS"))
    with pytest.raises(FileExistsError):
        exports.export_report(spark, tables, out)
    schema = built["age_range_by_race"].schema
    back = read_csv_typed(spark, os.path.join(out, "age_range_by_race"), schema)
    assert sorted(back.collect()) == sorted(built["age_range_by_race"].collect())


def test_stopped_overwrite_never_mixes_results(spark, scratch, monkeypatch):
    first, second = (read_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], name), *REPORT_TABLES) for name in ("sf0.001", "odd"))
    out = os.path.join(scratch, "report")
    exports.export_report(spark, first, out)
    write, written = exports.write_csv, []

    def stops_after_two(df, path, **options):
        if len(written) == 2:
            raise InterruptedError
        written.append(path)
        write(df, path, **options)

    monkeypatch.setattr(exports, "write_csv", stops_after_two)
    with pytest.raises(InterruptedError):
        exports.export_report(spark, second, out, overwrite=True)
    monkeypatch.setattr(exports, "write_csv", write)
    for tables in (first, second):
        with pytest.raises(FileExistsError):
            exports.export_report(spark, tables, out)
    counts = {r.output: r.rows for r in exports.export_report(spark, second, out, overwrite=True).collect()}
    assert counts == {name: df.count() for name, df in exports.build_report(second).items()}
    assert {r.output: r.rows for r in exports.export_report(spark, second, out).collect()} == counts


def test_sorted_export_file_order(spark, scratch):
    from paddock.sources.tables import read_table

    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = os.path.join(scratch, "sorted")
    exports.export_sorted_results(spark, read_table(spark, base, "results"), read_table(spark, base, "races"), out)
    frames = [pq.read_table(f).to_pandas() for f in sorted(glob.glob(os.path.join(out, "part-*")))]
    rows = pd.concat(frames)
    key = list(zip(rows.race_date.isna(), rows.race_date.fillna(dt.date.max), rows.race_id, rows.position_order, rows.result_id))
    assert key == sorted(key)
    assert len(rows) == rows.result_id.nunique()


def test_files_with_other_column_orders_match_by_name(spark, scratch):
    folder = os.path.join(scratch, "mixed")
    os.makedirs(folder)
    for name, text in {"1.csv": "a,b\n1,2\n", "2.csv": "b,a\n2,1\n", "3.csv": "a\n1\n"}.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    rows = sorted((r.a, r.b or "") for r in read_csv_text(spark, folder, ["a", "b"]).collect())
    assert rows == [("1", ""), ("1", "2"), ("1", "2")]


def test_a_folder_is_never_moved_into_another(spark, scratch):
    for name in ("new", "old"):
        os.makedirs(os.path.join(scratch, name))
    with pytest.raises(FileExistsError):
        rename_path(spark, os.path.join(scratch, "new"), os.path.join(scratch, "old"))
    assert os.listdir(os.path.join(scratch, "old")) == []


def test_one_column_of_nulls_is_refused(spark, scratch):
    with pytest.raises(ValueError):
        write_csv(spark.createDataFrame([("a",), (None,)], "x string"), os.path.join(scratch, "one"))
