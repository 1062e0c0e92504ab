"""tidecast: forecasting and evaluating large collections of daily time series on Spark.

The package turns wide daily sales files into a long panel, derives lag, rolling,
price and calendar features with window functions, backtests baseline forecasters
over rolling-origin folds, trains tree and linear models per series in parallel,
and publishes predictions, metrics, leaderboards and run records as tables.

Layout:

- ``sources``   readers and parsers for the raw inputs (wide sales, calendar,
                point-of-sale feed, price export, run log, headed CSV).
- ``functions`` Column builders: error metrics, calendar parts, guarded windows.
- ``operators`` DataFrame -> DataFrame transforms: reshaping, selection,
                features, splits, baseline forecasts, run-log analytics.
- ``models``    per-series and pooled learners driven by Spark grouping.
- ``sinks``     writers for curated Parquet, reports, predictions, run records.
- ``streaming`` incremental jobs over the point-of-sale feed.
- ``plans``     end-to-end jobs taking ``(spark, data_dir)``.
"""

from tidecast.spec import SeriesSpec, FoldSpec

__all__ = ["SeriesSpec", "FoldSpec"]
