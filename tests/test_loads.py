"""Incremental loads from small made-up files: repeats change nothing, new files add their own."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest

from tidecast.plans import loads
from tidecast.sinks import writers

KEYS = "id,item_id,dept_id,cat_id,store_id,state_id"


def write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    opened = gzip.open(path, "wt") if path.endswith(".gz") else open(path, "w")
    with opened as file:
        file.write(text)
    return path


def modified(folder: str) -> dict[str, float]:
    return {os.path.join(base, name): os.stat(os.path.join(base, name)).st_mtime_ns
            for base, _, names in os.walk(folder) for name in names if name.startswith("part-")}


def rows(table) -> list[tuple]:
    return sorted(map(tuple, table.collect()), key=repr)


def test_panel_gains_only_new_days(spark, scratch_dir):
    calendar = write(f"{scratch_dir}/calendar.csv", "Year,month,date,wm_yr_wk,d\n" + "".join(
        f"2024,{day.month},{day},1,d_{i}\n" for i in range(1, 7)
        for day in [dt.date(2024, 1, 28) + dt.timedelta(days=i)]))
    early = write(f"{scratch_dir}/early.csv", f"{KEYS},d_1,d_2,d_3,d_4\n"
                                              "a,i,d,c,s,CA,1,,3,4\nb,j,d,c,s,CA,5,6,7,8\n")
    later = write(f"{scratch_dir}/later.csv", f"d_6,d_5,d_4,d_3,d_2,d_1,d_99,{KEYS}\n"
                                              "9,8,4,3,,1,0,a,i,d,c,s,CA\n,7,8,7,6,5,0,b,j,d,c,s,CA\n")
    path = f"{scratch_dir}/panel"
    found = loads.extend_panel_from_csv(spark, early, later, calendar, path)
    # d_1 to d_3 lie in January; d_99 has no date.
    assert rows(found) == [(2024, 1, 6, 2, 22, False), (2024, 2, 6, 2, 36, True)]
    loads.curate_csv(spark, later, calendar, f"{scratch_dir}/alone")
    columns = spark.read.parquet(path).columns
    assert rows(spark.read.parquet(path)) == rows(spark.read.parquet(f"{scratch_dir}/alone").select(columns))
    before = modified(path)
    assert loads.extend_panel(spark, later, calendar, path) == [] and modified(path) == before


def test_exports_are_loaded_once(spark, scratch_dir):
    landing, table = f"{scratch_dir}/landed files", f"{scratch_dir}/table"
    write(f"{landing}/a+b/one.gz", "2024-01-01,3,\\N,\\N,2.5\n2024-01-01,3,\\N,\\N,-\n"
                                   "2024-01-04,n/a,1,1.5,\nnever,1,1,1,1\n")
    write(f"{landing}/two.gz", "n/a,1,1,1,1\n")
    first = rows(loads.load_export_files(spark, landing, table))
    assert first == [
        ("a+b/one.gz", 4, 1, 2, dt.date(2024, 1, 1), dt.date(2024, 1, 4), 2, 1, 1),
        ("two.gz", 1, 1, 0, None, None, 0, 0, 0)]
    typed = rows(loads.loaded_exports(spark, table))
    assert typed == [("a+b/one.gz", dt.date(2024, 1, 1), 3, None, None, 2.5),
                     ("a+b/one.gz", dt.date(2024, 1, 4), None, 1.0, 1.5, None)]
    assert loads.load_exports(spark, landing, table) == 0
    write(f"{landing}/empty.gz", "")
    write(f"{landing}/c/three.gz", "2024-02-01,1,1,1,1\n")
    # What a load that broke off before its files were recorded has left behind.
    lost = f"{table}/rows/load=lost"
    spark.read.parquet(f"{table}/rows").drop("load").write.parquet(lost)
    assert loads.load_exports(spark, landing, table) == 2
    assert rows(loads.loaded_exports(spark, table)) == sorted(
        typed + [("c/three.gz", dt.date(2024, 2, 1), 1, 1.0, 1.0, 1.0)], key=repr)
    report = {row["file"]: row["rows_read"] for row in loads.export_report(spark, table).collect()}
    assert report == {"a+b/one.gz": 4, "two.gz": 1, "empty.gz": 0, "c/three.gz": 1}


def test_predictions_are_scored_once(spark, scratch_dir):
    day = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(4)]
    published, record = f"{scratch_dir}/predictions", f"{scratch_dir}/scored"

    def publish(run: str, values: list[float]) -> None:
        writers.write_run_predictions(spark.createDataFrame(
            [(run, "a", d, v) for d, v in zip(day, values)],
            "run string, id string, date date, pred double"), published)

    def arrive(values: list) -> dict:
        actuals = spark.createDataFrame([("a", d, v) for d, v in zip(day, values)],
                                        "id string, date date, sales bigint")
        loads.score_new_predictions(spark, published, actuals, record)
        return {r["run"]: tuple(r)[2:] for r in
                loads.prediction_scores(spark, published, record).collect()}

    publish("one", [1.0, 2.5, 3.0])
    assert arrive([None]) == {"one": (3, 0, 0, 3, None, None)}
    assert arrive([2, None]) == {"one": (3, 1, 0, 2, 1.0, 1.0)}
    found = arrive([2, 2, None])
    assert found == {"one": (3, 1, 1, 1, 0.75, pytest.approx((1.25 / 2) ** 0.5))}
    files = modified(record)
    assert arrive([2, 2, None]) == found
    assert spark.read.parquet(record).count() == 2 and set(files) <= set(modified(record))
    publish("two", [2.0])
    assert arrive([2, 2]) == found | {"two": (1, 0, 1, 0, 0.0, 0.0)}
