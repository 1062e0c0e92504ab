"""Frozen descriptions of a series panel and of a backtest."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SeriesSpec:
    """Which columns identify a series, hold its date and hold its target.

    ``id_cols=()`` treats the whole table as one series (for example a daily total).
    """

    id_cols: tuple[str, ...] = ("id",)
    date_col: str = "date"
    target_col: str = "sales"

    def with_ids(self, *id_cols: str) -> "SeriesSpec":
        return SeriesSpec(tuple(id_cols), self.date_col, self.target_col)


@dataclass(frozen=True)
class FoldSpec:
    """Rolling-origin backtest settings.

    Fold ``f`` in ``1..n_splits`` trains on the first ``N - (n_splits - f + 1) * horizon``
    distinct dates of a series and tests on the next ``horizon``. ``min_train_size`` is
    recorded for reporting; it only drops folds when ``enforce_min_train`` is set.
    """

    n_splits: int = 4
    horizon: int = 28
    min_train_size: int = 180
    enforce_min_train: bool = False


PANEL_KEYS = ("id", "item_id", "dept_id", "cat_id", "store_id", "state_id")

# Baseline forecasters scored by the backtests, in report order.
BASELINE_MODELS = ("naive", "moving_avg_7", "seasonal_naive_7")


@dataclass(frozen=True)
class TreePreset:
    """Settings of one boosted-tree training preset."""

    name: str
    features: tuple[str, ...]
    n_trees: int
    learning_rate: float = 0.05
    num_leaves: int = 31
    max_depth: int = -1
    colsample: float = 0.9
    subsample: float = 1.0
    min_leaf: int = 20
    seed: int = 42
    required: tuple[str, ...] = ("lag_7", "roll_7")
    params: dict = field(default_factory=dict, compare=False)


LAG_FEATURES = ("lag_7", "lag_14", "lag_28")
MEAN_FEATURES = ("roll_7", "roll_28", "roll_56")
CALENDAR_FEATURES = (
    "snap", "is_event", "is_weekend", "dow", "dom", "week", "quarter",
    "is_month_start", "is_month_end",
)
TREND_EXTRA = ("roll_std_28", "cum_sales")
MOMENTUM_EXTRA = (
    "lag7_over_roll28", "lag14_over_roll28", "lag28_over_roll28",
    "mom_7_28", "mom_14_28", "mom_28_28", "z_7_28",
)

RICH_FEATURES = LAG_FEATURES + MEAN_FEATURES + CALENDAR_FEATURES
TREND_FEATURES = RICH_FEATURES + TREND_EXTRA
MOMENTUM_FEATURES = TREND_FEATURES + MOMENTUM_EXTRA

# Nested feature sets compared by the ablation, with their tree counts.
PRESETS = {
    "lags_only": TreePreset("lags_only", LAG_FEATURES, 600),
    "lags_means": TreePreset("lags_means", LAG_FEATURES + MEAN_FEATURES, 600),
    "rich": TreePreset("rich", RICH_FEATURES, 800),
    "trend": TreePreset("trend", TREND_FEATURES, 900),
    "momentum": TreePreset("momentum", MOMENTUM_FEATURES, 1000),
}
PRESET_ORDER = ("lags_only", "lags_means", "rich", "trend", "momentum")
