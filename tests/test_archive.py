"""The report from CSV files with the public archive's headers. The rows are made up for the test."""

import os

import pytest

from paddock.__main__ import main
from paddock.sources.archive import read_archive_table

FILES = {
    "drivers": 'driverId,driverRef,number,code,forename,surname,dob,nationality,url\n1,ann,\\N,\\N,Ann,Arbor,1990-01-02,Dutch,u\n2,bo,7,BOB,Bo,"Bell, Jr",1980-05-06,Irish,u\n',
    "races": "raceId,year,round,circuitId,name,date,time,url\n5,2020,1,3,Some Race,2020-03-01,\\N,u\n",
    "results": (
        "resultId,raceId,driverId,constructorId,number,grid,position,positionText,positionOrder,points,laps,time,milliseconds,"
        "fastestLap,rank,fastestLapTime,fastestLapSpeed,statusId\n"
        "1,5,1,9,4,1,1,1,1,25,50,1:30:00.1,5400100,3,1,1:20.000,200,1\n2,5,2,9,7,2,\\N,R,2,0,10,\\N,\\N,\\N,\\N,\\N,\\N,4\n"
    ),
    "pit_stops": "raceId,driverId,stop,lap,time,duration,milliseconds\n5,1,1,10,14:00:00,20.5,20500\n5,1,2,20,14:20:00,21.5,21500\n5,2,1,5,13:50:00,1:00.000,60000\n",
    "driver_standings": "driverStandingsId,raceId,driverId,points,position,positionText,wins\n1,5,1,25,1,1,1\n2,5,2,0,2,2,0\n",
}


def _archive(scratch):
    for table, text in FILES.items():
        with open(os.path.join(scratch, f"{table}.csv"), "w") as file:
            file.write(text)
    return scratch


def test_columns_get_our_names_and_types(spark, scratch):
    folder = _archive(scratch)
    drivers = {r.driver_id: r for r in read_archive_table(spark, folder, "drivers").collect()}
    assert drivers[1].number is None and drivers[1].dob.isoformat() == "1990-01-02"
    assert drivers[2].number == 7 and drivers[2].surname == "Bell, Jr"
    results = {r.result_id: r for r in read_archive_table(spark, folder, "results").collect()}
    assert (results[1].car_number, results[1].finish_time, results[1].position_order) == (4, "1:30:00.1", 1)
    assert results[2].position is None and results[2].published_at is None


def test_report_from_archive_files(spark, scratch, capsys):
    folder = _archive(scratch)
    out = os.path.join(scratch, "report")
    assert main(["report", folder, out, "--csv"]) == 0
    counts = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines()[-6:])
    assert counts == {
        "avg_pit_stop": "2", "pit_stop_by_finish": "2", "with_driver_codes": "2",
        "age_extremes": "1", "win_extremes": "1", "age_range_by_race": "1",
    }
    means = spark.read.option("header", True).csv(os.path.join(out, "avg_pit_stop")).collect()
    assert {(r.driver_id, float(r.avg_duration)) for r in means} == {("1", 21.0), ("2", 60.0)}


def test_our_own_names_in_camel_case(spark, scratch):
    headers = {"races": ("date,time", "raceDate,raceTime"), "driver_standings": ("driverStandingsId", "standingId")}
    for table, (public, ours) in headers.items():
        with open(os.path.join(scratch, f"{table}.csv"), "w") as file:
            file.write(FILES[table].replace(public, ours))
    (race,) = read_archive_table(spark, scratch, "races").collect()
    assert (race.race_date.isoformat(), race.series) == ("2020-03-01", None)
    assert {r.standing_id for r in read_archive_table(spark, scratch, "driver_standings").collect()} == {1, 2}


def test_missing_column_is_an_error(spark, scratch):
    with open(os.path.join(scratch, "races.csv"), "w") as file:
        file.write("raceId,year\n1,2020\n")
    with pytest.raises(ValueError, match="round"):
        read_archive_table(spark, scratch, "races")
