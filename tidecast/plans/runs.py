"""Jobs over the training-run log, alone or joined back to the panel's series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators import reshape, runs
from tidecast.plans import panel as panel_sql
from tidecast.plans.panel import load_panel
from tidecast.session import output_dir
from tidecast.sinks import writers
from tidecast.sources.tables import read_table


def load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracked_runs")


def panel_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct series of the curated panel with their store."""
    return reshape.dated(load_panel(spark, data_dir)).select("id", "store_id").distinct()


def run_history_leaderboard(spark: SparkSession, data_dir: str,
                            report_dir: str | None = None) -> DataFrame:
    """Series ranked by best finished run; also written as a sorted CSV report."""
    lb = runs.run_history_leaderboard(load_runs(spark, data_dir))
    writers.write_ranking(lb, report_dir or output_dir(spark, "run_history_leaderboard"),
                         ["rank"])
    return lb.orderBy("rank")


def latest_run_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.latest_run_per_series(load_runs(spark, data_dir))


def run_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_params(load_runs(spark, data_dir))


def rmse_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.rmse_distribution(load_runs(spark, data_dir))


def approx_rmse_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.approx_rmse_quantiles(load_runs(spark, data_dir))


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_durations(load_runs(spark, data_dir))


def failed_run_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.failed_run_errors(load_runs(spark, data_dir))


def series_run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    lb = runs.run_history_leaderboard(load_runs(spark, data_dir))
    return runs.series_run_coverage(panel_series(spark, data_dir), lb)


def pending_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.pending_series(panel_series(spark, data_dir), load_runs(spark, data_dir))


# --- DuckDB statements of what the run-log jobs return --------------------------------

RUNS_CTE = """
runs AS (SELECT DISTINCT ON (run_id) * FROM tracked_runs ORDER BY run_id),
named AS (
  SELECT *, CASE WHEN starts_with(run_name, 'LGBM_' || series_id || '_')
                 THEN substr(run_name, length('LGBM_' || series_id || '_') + 1) END AS preset
  FROM runs
)
"""

LEADERBOARD_CTE = RUNS_CTE + """,
per_series AS (
  SELECT series_id,
         min(rmse) FILTER (WHERE status = 'FINISHED' AND rmse IS NOT NULL) AS best_rmse,
         arg_min(run_id, struct_pack(r := rmse, s := start_time, i := run_id))
           FILTER (WHERE status = 'FINISHED' AND rmse IS NOT NULL) AS best_run_id,
         count(DISTINCT run_id) AS runs,
         count(DISTINCT run_id) FILTER (WHERE status = 'FAILED') AS failed
  FROM runs GROUP BY series_id
),
board AS (
  SELECT *, CAST(row_number() OVER (ORDER BY best_rmse NULLS LAST, series_id NULLS LAST)
                 AS INTEGER) AS rank
  FROM per_series
)
"""

RUN_HISTORY_LEADERBOARD_SQL = "WITH " + LEADERBOARD_CTE + "SELECT * FROM board"

LATEST_RUN_PER_SERIES_SQL = "WITH " + RUNS_CTE + """,
latest AS (
  SELECT series_id, preset,
         arg_max(struct_pack(run_id := run_id, status := status, start_time := start_time,
                             end_time := end_time, rmse := rmse),
                 struct_pack(s := start_time, i := run_id)) AS r,
         count(DISTINCT run_id) AS runs
  FROM named GROUP BY series_id, preset
)
SELECT series_id, preset, r.run_id, r.status, r.start_time, r.end_time, r.rmse, runs FROM latest
"""

RMSE_DISTRIBUTION_SQL = "WITH " + RUNS_CTE + """
SELECT preset, count(*) AS runs, min(rmse) AS min_rmse, median(rmse) AS median_rmse,
       avg(rmse) AS mean_rmse, max(rmse) AS max_rmse
FROM named WHERE status = 'FINISHED' AND rmse IS NOT NULL GROUP BY preset
"""

RUN_DURATIONS_SQL = "WITH " + RUNS_CTE + """,
timed AS (
  SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS seconds
  FROM named WHERE end_time IS NOT NULL
),
per AS (
  SELECT preset, count(*) AS runs, median(seconds) AS median_seconds,
         sum(seconds) AS total_seconds,
         (max(epoch_us(end_time)) - min(epoch_us(start_time))) / 1e6 AS span_seconds,
         count(DISTINCT series_id) AS n_series
  FROM timed GROUP BY preset
)
SELECT preset, runs, median_seconds, total_seconds, span_seconds,
       CASE WHEN span_seconds <> 0 THEN n_series / span_seconds END AS series_per_second
FROM per
"""

FAILED_RUN_ERRORS_SQL = "WITH " + RUNS_CTE + r""",
failed AS (
  SELECT run_id, series_id, start_time,
         regexp_replace(list_filter(string_split_regex(error, '\r?\n'),
                                    lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g') <> '')[-1],
                        '^\s+|\s+$', '', 'g') AS last_line
  FROM runs WHERE status = 'FAILED'
)
SELECT regexp_replace(CASE WHEN series_id IS NULL OR series_id = '' THEN last_line
                           ELSE replace(last_line, series_id, '<series>') END,
                      '[0-9]+', '0', 'g') AS reason,
       count(DISTINCT run_id) AS runs, count(DISTINCT series_id) AS series,
       min(start_time) AS first_seen
FROM failed GROUP BY 1
"""

RUN_PARAMS_SQL = "WITH " + RUNS_CTE + """
SELECT run_id,
  TRY_CAST(trim(list_filter(params, lambda p: p.key = 'learning_rate')[-1].value) AS DOUBLE)
    AS learning_rate,
  TRY_CAST(trim(list_filter(params, lambda p: p.key = 'n_estimators')[-1].value) AS INTEGER)
    AS n_estimators,
  TRY_CAST(trim(list_filter(params, lambda p: p.key = 'max_depth')[-1].value) AS INTEGER)
    AS max_depth,
  TRY_CAST(trim(list_filter(params, lambda p: p.key = 'subsample')[-1].value) AS DOUBLE)
    AS subsample,
  TRY_CAST(trim(list_filter(params, lambda p: p.key = 'colsample_bytree')[-1].value) AS DOUBLE)
    AS colsample_bytree,
  TRY_CAST(trim(list_filter(params, lambda p: p.key = 'random_state')[-1].value) AS INTEGER)
    AS random_state,
  TRY_CAST(trim(list_filter(params, lambda p: p.key = 'horizon_days')[-1].value) AS INTEGER)
    AS horizon_days,
  CAST(len(features) AS INTEGER) AS n_features, features AS feature_list
FROM runs
"""

SERIES_RUN_COVERAGE_SQL = "WITH " + panel_sql.PANEL_CTE + "," + LEADERBOARD_CTE + """,
ids AS (SELECT DISTINCT id, store_id FROM dated)
SELECT store_id, count(DISTINCT id) AS series,
       count(DISTINCT id) FILTER (WHERE best_rmse IS NOT NULL) AS modelled,
       avg(best_rmse) AS mean_best_rmse
FROM ids LEFT JOIN board ON board.series_id = ids.id
GROUP BY store_id
"""

PENDING_SERIES_SQL = "WITH " + panel_sql.PANEL_CTE + "," + RUNS_CTE + """,
presets AS (SELECT unnest(['lags_only', 'lags_means', 'rich', 'trend', 'momentum']) AS preset),
tagged AS (
  SELECT r.*, p.preset AS tag FROM runs r JOIN presets p ON ends_with(r.run_name, '_' || p.preset)
),
wanted AS (SELECT i.id, p.preset FROM (SELECT DISTINCT id FROM dated) i, presets p),
done AS (SELECT DISTINCT series_id, tag FROM tagged WHERE status = 'FINISHED'),
tried AS (
  SELECT series_id, tag, count(DISTINCT run_id) AS attempts,
         arg_max(status, struct_pack(s := start_time, i := run_id)) AS last_status
  FROM tagged WHERE status <> 'FINISHED' GROUP BY series_id, tag
)
SELECT w.id, w.preset, coalesce(t.attempts, 0) AS attempts, t.last_status
FROM wanted w
LEFT JOIN tried t ON t.series_id = w.id AND t.tag = w.preset
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.series_id = w.id AND d.tag = w.preset)
"""
