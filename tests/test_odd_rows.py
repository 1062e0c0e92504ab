"""Missing keys, blank errors and parts without a type, in small made-up tables."""

from __future__ import annotations

import datetime as dt

from tidecast.operators import runs
from tidecast.sources.shipments import shipments_panel
from tidecast.streaming.pos_stream import uncounted

RUN = ("run_id string, experiment_id string, run_name string, series_id string, status string, "
       "start_time timestamp, end_time timestamp, params array<struct<key string, value string>>, "
       "features array<string>, horizon_days int, rmse double, artifact_uri string, error string")
START = dt.datetime(2024, 1, 1)


def run(name: str, params: list, error: str | None):
    return (name, "e", "LGBM_s_rich", "s", "FAILED", START, START, params, ["lag_7"], 28, None, "", error)


def test_missing_parameters_are_null(spark):
    table = spark.createDataFrame([
        run("none", [], None), run("some", [("n_estimators", "5"), ("n_estimators", "7")], None)], RUN)
    found = {r["run_id"]: (r["n_estimators"], r["learning_rate"], r["n_features"])
             for r in runs.run_params(table).collect()}
    assert found == {"none": (None, None, 1), "some": (7, None, 1)}


def test_blank_errors_have_no_reason(spark):
    table = spark.createDataFrame([run("a", [], ""), run("b", [], " \n "), run("c", [], None),
                                   run("d", [], "trace\nValueError: 12 rows of s\n")], RUN)
    found = {r["reason"]: r["runs"] for r in runs.failed_run_errors(table).collect()}
    assert found == {None: 3, "ValueError: 0 row<series> of <series>": 1}


def test_shipments_count_every_dated_line(spark):
    lines = spark.createDataFrame(
        [(1, 1, 5.0, "2024-01-01"), (2, 1, 7.0, "2024-01-03"), (3, 1, None, "2024-01-02"),
         (4, 1, 9.0, None)],
        "l_partkey int, l_suppkey int, l_quantity double, l_shipdate string")
    parts = spark.createDataFrame([(1, None), (2, ""), (3, "tin"), (4, "undated")], "p_partkey int, p_type string")
    suppliers = spark.createDataFrame([(1, 1)], "s_suppkey int, s_nationkey int")
    nations = spark.createDataFrame([(1, 2)], "n_nationkey int, n_regionkey int")
    found = {(r["id"], r["date"].day): r["sales"] for r in
             shipments_panel(lines, parts, suppliers, nations).collect()}
    assert found == {("_2", 1): 5, ("_2", 2): 0, ("_2", 3): 7,
                     ("tin_2", 1): 0, ("tin_2", 2): 0, ("tin_2", 3): 0}


def test_only_days_of_the_batch_are_read_from_the_ledger(spark, scratch_dir):
    day = [dt.date(2024, 1, i) for i in range(1, 4)]
    ledger = scratch_dir + "/ledger"
    spark.createDataFrame([(1, day[0], 0), (2, day[1], 0), (3, day[2], 1)],
                          "line_id int, recorded date, batch int").write.partitionBy(
        "recorded", "batch").parquet(ledger)
    batch = spark.createDataFrame([(2, day[1]), (4, day[1]), (3, day[2])], "line_id int, recorded date")
    new = uncounted(batch, ledger, 1)
    assert {r["line_id"] for r in new.collect()} == {3, 4}     # batch 1 is being replayed
    scans = [line for line in new._jdf.queryExecution().toString().splitlines()
             if "PartitionFilters: [" in line]
    assert scans and all("recorded" in line.split("PartitionFilters: [")[1].split("PushedFilters")[0]
                         and "2024-01-02" in line for line in scans)
