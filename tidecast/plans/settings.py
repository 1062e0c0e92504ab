"""Job settings: column names and backtest folds, from a mapping or a YAML file.

The layout mirrors a small configuration file::

    data:
      raw_path: s3a://bucket/sales.csv
      date_col: date
      target_col: sales
      id_cols: [store_id, item_id]
    cv:
      n_splits: 4
      horizon: 28
      min_train_size: 180
"""

from __future__ import annotations

from dataclasses import dataclass, field

from tidecast.spec import FoldSpec


@dataclass(frozen=True)
class BacktestSettings:
    date_col: str = "date"
    target_col: str = "sales"
    id_cols: tuple[str, ...] = ()
    folds: FoldSpec = field(default_factory=FoldSpec)
    raw_path: str | None = None

    @classmethod
    def from_mapping(cls, cfg: dict) -> "BacktestSettings":
        data = cfg.get("data", {}) or {}
        cv = cfg.get("cv", {}) or {}
        return cls(
            raw_path=data.get("raw_path"),
            date_col=data.get("date_col", "date"),
            target_col=data.get("target_col", "sales"),
            id_cols=tuple(data.get("id_cols") or ()),
            folds=FoldSpec(n_splits=int(cv.get("n_splits", 4)),
                           horizon=int(cv.get("horizon", 28)),
                           min_train_size=int(cv.get("min_train_size", 180))),
        )

    @classmethod
    def from_yaml(cls, path: str) -> "BacktestSettings":
        import yaml
        with open(path) as fh:
            return cls.from_mapping(yaml.safe_load(fh) or {})
