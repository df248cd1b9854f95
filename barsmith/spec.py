"""Feature settings shared by training, scoring and forecasting.

A model is only meaningful when it is scored with the same feature definitions
it was trained with, so one immutable spec drives all three stages and is
saved beside every model.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

LAG_MODES = ("level", "change")
MISSING_POLICIES = ("zero", "drop", "keep")
NUMERIC_TYPES = ("double", "float")


@dataclass(frozen=True)
class FeatureSpec:
    """What the feature columns mean.

    windows: trailing row counts of the close moving averages.
    lags: row offsets of the lag features.
    lag_mode: "level" (the earlier close) or "change" (close minus it).
    missing: "zero" fills NULL/NaN prices with 0, "drop" removes such rows,
        "keep" leaves them (NaN treated as NULL by the serving path).
    numeric: "double" prices and BIGINT volume, or "float" (32-bit) values.
    """

    windows: tuple[int, ...] = (5, 10, 20)
    lags: tuple[int, ...] = (1, 2, 3, 5, 7, 14)
    lag_mode: str = "level"
    missing: str = "zero"
    numeric: str = "double"

    def __post_init__(self) -> None:
        if self.lag_mode not in LAG_MODES:
            raise ValueError(f"lag_mode must be one of {LAG_MODES}, got {self.lag_mode!r}")
        if self.missing not in MISSING_POLICIES:
            raise ValueError(f"missing must be one of {MISSING_POLICIES}, got {self.missing!r}")
        if self.numeric not in NUMERIC_TYPES:
            raise ValueError(f"numeric must be one of {NUMERIC_TYPES}, got {self.numeric!r}")
        if not self.windows or min(self.windows) < 1:
            raise ValueError("windows must be positive row counts")
        if not self.lags or min(self.lags) < 1:
            raise ValueError("lags must be positive row offsets")
        object.__setattr__(self, "windows", tuple(int(w) for w in self.windows))
        object.__setattr__(self, "lags", tuple(int(k) for k in self.lags))

    @staticmethod
    def average_column(window: int) -> str:
        return f"{window}_day_moving_avg"

    @staticmethod
    def lag_column(lag: int) -> str:
        return f"lag_{lag}"

    @property
    def average_columns(self) -> list[str]:
        return [self.average_column(w) for w in self.windows]

    @property
    def lag_columns(self) -> list[str]:
        return [self.lag_column(k) for k in self.lags]

    @property
    def feature_columns(self) -> list[str]:
        """Model input columns in their fixed order."""
        return ["high", "low", "open", "volume", "day_of_week", "month",
                *self.average_columns, *self.lag_columns]

    @property
    def max_lookback(self) -> int:
        """Rows of history a feature row depends on, the current row excluded."""
        return max(max(self.windows) - 1, max(self.lags))

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "FeatureSpec":
        raw = json.loads(text)
        raw["windows"] = tuple(raw["windows"])
        raw["lags"] = tuple(raw["lags"])
        return cls(**raw)


TRAINING = FeatureSpec()
SERVING = FeatureSpec(lag_mode="change", missing="keep")
