"""Analytics over the log of model-training runs.

The log is delivered at least once: rows sharing a ``run_id`` are copies of one run,
so every report starts from one row per ``run_id``. A run belongs to a preset when
its name is ``LGBM_<series id>_<preset>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.operators.ordering import exact_median, with_global_position
from tidecast.spec import PRESET_ORDER

RUN_PREFIX = "LGBM_"

INT_PARAMS = ("n_estimators", "max_depth", "random_state", "horizon_days")
DOUBLE_PARAMS = ("learning_rate", "subsample", "colsample_bytree")


def distinct_runs(runs: DataFrame) -> DataFrame:
    return runs.dropDuplicates(["run_id"])


def preset_of(run_name: Column, series_id: Column) -> Column:
    """Text after ``LGBM_<series id>_``; NULL when the name lacks that prefix."""
    prefix = F.concat(F.lit(RUN_PREFIX), series_id, F.lit("_"))
    return F.when(run_name.startswith(prefix),
                  F.substr(run_name, F.length(prefix) + 1))


def _latest(value: Column) -> Column:
    """``value`` of the run with the latest start, ties by larger run_id."""
    return F.max_by(value, F.struct(F.col("start_time"), F.col("run_id")))


def finished(runs: DataFrame) -> DataFrame:
    return runs.where((F.col("status") == "FINISHED") & F.col("rmse").isNotNull())


def run_history_leaderboard(runs: DataFrame) -> DataFrame:
    """Per series: best finished RMSE and its run, run and failure counts, rank."""
    r = distinct_runs(runs)
    ok = (F.col("status") == "FINISHED") & F.col("rmse").isNotNull()
    best_key = F.struct(F.col("rmse"), F.col("start_time"), F.col("run_id"))
    per = r.groupBy("series_id").agg(
        F.min(F.when(ok, F.col("rmse"))).alias("best_rmse"),
        F.min_by(F.col("run_id"), F.when(ok, best_key)).alias("best_run_id"),
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct(F.when(F.col("status") == "FAILED", F.col("run_id"))).alias("failed"))
    ranked = with_global_position(
        per, [F.col("best_rmse").asc_nulls_last(), F.col("series_id").asc_nulls_last()], "rank")
    return ranked.select("series_id", "best_rmse", "best_run_id", "runs", "failed",
                         F.col("rank").cast("int").alias("rank"))


def latest_run_per_series(runs: DataFrame) -> DataFrame:
    """Most recent run per (series, preset) with the number of distinct runs of the pair."""
    r = distinct_runs(runs).withColumn("preset", preset_of(F.col("run_name"), F.col("series_id")))
    latest = F.struct("run_id", "status", "start_time", "end_time", "rmse")
    return (r.groupBy("series_id", "preset")
            .agg(_latest(latest).alias("latest"), F.count_distinct("run_id").alias("runs"))
            .select("series_id", "preset", "latest.*", "runs"))


def param_value(key: str) -> Column:
    """Last value of ``key`` in the run's params list (keys compared exactly)."""
    hits = F.filter(F.col("params"), lambda p: p["key"] == F.lit(key))
    return F.try_element_at(hits, F.lit(-1))["value"]


def run_params(runs: DataFrame) -> DataFrame:
    """One row per run with its parameters as typed columns; unparsable values are NULL."""
    r = distinct_runs(runs)
    cols = [F.col("run_id")]
    for k in ("learning_rate", "n_estimators", "max_depth", "subsample", "colsample_bytree",
              "random_state", "horizon_days"):
        typ = "double" if k in DOUBLE_PARAMS else "int"
        cols.append(F.expr(f"try_cast(trim(v_{k}) AS {typ})").alias(k))
    staged = r.select("run_id", "features",
                      *[param_value(k).alias(f"v_{k}") for k in (*DOUBLE_PARAMS, *INT_PARAMS)])
    return staged.select(*cols, F.size("features").cast("int").alias("n_features"),
                         F.col("features").alias("feature_list"))


def rmse_distribution(runs: DataFrame) -> DataFrame:
    """Count, min, exact median, mean and max RMSE of finished runs per preset."""
    r = finished(distinct_runs(runs)).withColumn(
        "preset", preset_of(F.col("run_name"), F.col("series_id")))
    stats = r.groupBy("preset").agg(
        F.count(F.lit(1)).alias("runs"), F.min("rmse").alias("min_rmse"),
        F.avg("rmse").alias("mean_rmse"), F.max("rmse").alias("max_rmse"))
    median = exact_median(r, ["preset"], "rmse", "run_id", "median_rmse").toDF(
        "_preset", "median_rmse")
    return (stats.join(median, F.col("preset").eqNullSafe(F.col("_preset")))
            .select("preset", "runs", "min_rmse", "median_rmse", "mean_rmse", "max_rmse"))


def approx_rmse_quantiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """RMSE deciles per experiment from a bounded-memory quantile sketch.

    ``percentile_approx`` keeps a summary of at most about ``accuracy`` entries per
    group (rank error below 1/accuracy of the count), merged map-side.
    """
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    r = finished(distinct_runs(runs))
    per = r.groupBy("experiment_id").agg(
        F.percentile_approx("rmse", qs, accuracy).alias("vals"),
        F.count(F.lit(1)).alias("runs"))
    qarr = F.array(*[F.lit(q) for q in qs])
    return per.select("experiment_id", F.inline(F.arrays_zip(qarr.alias("q"),
                                                             F.col("vals").alias("rmse_q"))),
                      "runs").select("experiment_id", "q", "rmse_q", "runs")


def run_durations(runs: DataFrame) -> DataFrame:
    """Training throughput per preset from runs that have ended."""
    r = (distinct_runs(runs).where(F.col("end_time").isNotNull())
         .withColumn("preset", preset_of(F.col("run_name"), F.col("series_id")))
         .withColumn("seconds", (F.unix_micros("end_time") - F.unix_micros("start_time")) / 1e6))
    median = exact_median(r, ["preset"], "seconds", "run_id", "median_seconds").toDF(
        "_preset", "median_seconds")
    per = r.groupBy("preset").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("seconds").alias("total_seconds"),
        ((F.max(F.unix_micros("end_time")) - F.min(F.unix_micros("start_time"))) / 1e6)
        .alias("span_seconds"),
        F.count_distinct("series_id").alias("n_series"))
    per = per.join(median, F.col("preset").eqNullSafe(F.col("_preset"))).drop("_preset")
    return per.select("preset", "runs", "median_seconds", "total_seconds", "span_seconds",
                      F.when(F.col("span_seconds") != 0,
                             F.col("n_series") / F.col("span_seconds")).alias("series_per_second"))


def failure_reason(error: Column, series_id: Column) -> Column:
    """Last non-empty line of the error, trimmed, series id masked, digit runs as 0."""
    lines = F.split(error, r"\r?\n")
    kept = F.filter(lines, lambda ln: F.regexp_replace(ln, r"^\s+|\s+$", "") != F.lit(""))
    last = F.regexp_replace(F.try_element_at(kept, F.lit(-1)), r"^\s+|\s+$", "")
    masked = F.when(series_id.isNull() | (series_id == ""), last).otherwise(
        F.replace(last, series_id, F.lit("<series>")))
    return F.regexp_replace(masked, "[0-9]+", "0")


def failed_run_errors(runs: DataFrame) -> DataFrame:
    """Failed runs grouped by the normalized last line of their error text."""
    r = distinct_runs(runs).where(F.col("status") == "FAILED")
    return (r.select(failure_reason(F.col("error"), F.col("series_id")).alias("reason"),
                     "run_id", "series_id", "start_time")
            .groupBy("reason")
            .agg(F.count_distinct("run_id").alias("runs"),
                 F.count_distinct("series_id").alias("series"),
                 F.min("start_time").alias("first_seen")))


def series_run_coverage(series: DataFrame, leaderboard: DataFrame) -> DataFrame:
    """Per store: series, series with a finished run, and their mean best RMSE."""
    lb = leaderboard.select(F.col("series_id").alias("id"), "best_rmse")
    joined = series.select("id", "store_id").distinct().join(lb, "id", "left")
    return joined.groupBy("store_id").agg(
        F.count_distinct("id").alias("series"),
        F.count_distinct(F.when(F.col("best_rmse").isNotNull(), F.col("id"))).alias("modelled"),
        F.avg("best_rmse").alias("mean_best_rmse"))


def preset_runs(runs: DataFrame, presets=PRESET_ORDER) -> DataFrame:
    """Runs tagged with the preset whose ``_<preset>`` suffix ends their name."""
    r = distinct_runs(runs)
    names = F.array(*[F.lit(p) for p in presets])
    tagged = r.select("*", F.explode(names).alias("preset"))
    return tagged.where(F.col("run_name").endswith(F.concat(F.lit("_"), F.col("preset"))))


def pending_series(series_ids: DataFrame, runs: DataFrame, presets=PRESET_ORDER) -> DataFrame:
    """(id, preset) pairs without a finished run, with earlier attempts and last status."""
    pr = preset_runs(runs, presets)
    done = pr.where(F.col("status") == "FINISHED").select(
        F.col("series_id").alias("id"), "preset").distinct()
    tried = (pr.where(F.col("status") != "FINISHED")
             .groupBy(F.col("series_id").alias("id"), "preset")
             .agg(F.count_distinct("run_id").alias("attempts"),
                  _latest(F.col("status")).alias("last_status")))
    names = F.array(*[F.lit(p) for p in presets])
    wanted = series_ids.select("id").distinct().select("id", F.explode(names).alias("preset"))
    open_pairs = wanted.join(done, ["id", "preset"], "left_anti")
    return (open_pairs.join(tried, ["id", "preset"], "left")
            .select("id", "preset", F.coalesce("attempts", F.lit(0)).alias("attempts"),
                    "last_status"))
