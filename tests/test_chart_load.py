"""Daily chart loads on made-up lines: late lines, copies, stops and repeated loads."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.plans import chart_load

JANUARY = lambda day, hour=0: dt.datetime(2022, 1, day, hour)
# Line number, region, chart day, title, plays and arrival.
LINES = [
    (1, "Global", 1, "A", 10, 1), (2, "Global", 1, "B", None, 1), (3, "global", 1, "C", None, 1),
    (4, "Global", 2, "A", 5, 2), (5, "Global", 1, "D", 10, 3), (6, "Global", 1, "E", 11, 4), (7, "Oslo", 3, "B", 7, 4),
    (-(2**63), "Oslo", 3, "F", 7, 5), (8, "Oslo", 3, "G", 9, None),
]


def write_inputs(spark, folder, lines):
    entries = [(c0, region, JANUARY(day), 1, title, None, plays, 1, 1) for c0, region, day, title, plays, _ in lines]
    schema = "_c0 long, region string, chart_date timestamp_ntz, position int, track_name string, artist_names string, streams long, peak_rank int, weeks_on_chart int"
    charts = spark.createDataFrame(entries + entries[:2], schema)
    arrivals = spark.createDataFrame([(line[0], JANUARY(line[5], 9)) for line in lines if line[5]], "_c0 long, arrived_at timestamp_ntz")
    charts.coalesce(1).write.parquet(f"{folder}/chart_entries.parquet")
    arrivals.coalesce(1).write.parquet(f"{folder}/chart_arrivals.parquet")
    con = duckdb.connect()
    for name in ("chart_entries", "chart_arrivals"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    return charts, arrivals, sorted(con.execute(chart_load.VERSIONS_SQL).fetchall())


def versions(spark, root):
    return sorted(map(tuple, chart_load.chart_versions(spark, root).collect()))


def files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(f"{root}/versions") for f in names if f.startswith("part")}


def test_versions_equal_a_reload_of_everything(spark, scratch_dir):
    charts, arrivals, expected = write_inputs(spark, scratch_dir, LINES)
    root = f"{scratch_dir}/load"
    chart_load.receive_lines(charts, arrivals, root)
    assert len(chart_load.load_waiting_days(spark, root)) == 5
    found = versions(spark, root)
    assert found == expected
    last = [v for v in found if v[:2] == ("Global", JANUARY(1))][-1]
    assert last[3:] == (3, 1, 4, 31, "E")


def test_receiving_lines_computes_them_once(spark, scratch_dir):
    charts, arrivals, _ = write_inputs(spark, scratch_dir, LINES)
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(title):
        computed.add(1)
        return title

    charts = charts.withColumn("track_name", counted.asNondeterministic()("track_name"))
    chart_load.receive_lines(charts, arrivals, f"{scratch_dir}/load")
    assert computed.value == charts.count() == len(LINES) + 2


def test_a_stopped_load_goes_on_and_repeated_loads_change_nothing(spark, scratch_dir, monkeypatch):
    charts, arrivals, expected = write_inputs(spark, scratch_dir, LINES)
    root = f"{scratch_dir}/load"
    chart_load.receive_lines(charts, arrivals, root)
    log = chart_load._folder

    def stop_before_the_log_entry(spark_, path):
        if path.endswith("log/2022-01-03"):
            raise RuntimeError("stopped")
        return log(spark_, path)

    monkeypatch.setattr(chart_load, "_folder", stop_before_the_log_entry)
    with pytest.raises(RuntimeError):
        chart_load.load_waiting_days(spark, root)
    monkeypatch.setattr(chart_load, "_folder", log)
    assert versions(spark, root) == [v for v in expected if v[2] < dt.date(2022, 1, 3)]
    before = files(root)
    assert chart_load.load_waiting_days(spark, root) == [dt.date(2022, 1, day) for day in (3, 4, 5)]
    assert versions(spark, root) == expected
    # Files of earlier days stay as they were, those of the unfinished day are replaced.
    assert {f for f, time in before.items() if files(root).get(f) != time} == {f for f in before if "load_day=2022-01-03" in f}
    assert chart_load.load_waiting_days(spark, root) == []
    entries = spark.read.parquet(f"{root}/entries")
    chart_load.load_day(spark, root, dt.date(2022, 1, 3), chart_load.charts_by_day(entries), entries.drop("load_day").schema)
    assert versions(spark, root) == expected
