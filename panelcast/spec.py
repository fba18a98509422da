"""Descriptions of a table of series and of the features built on it."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Window, WindowSpec

from panelcast.functions.calendar import MONTHLY, Step

# Catalog labels of the four indicators, and the columns that hold them in wide tables.
INDICATORS = {
    "CPI": "cpi",
    "Policy_Rate": "policy_rate",
    "Oil_Price": "oil_price",
    "FX_Rate": "fx_rate",
}
LEVELS = tuple(INDICATORS.values())
PRICE_INDEX_LABEL = "CPI"

MODEL_NAMES = ("sarima", "trees")
HORIZON = 12
TRAIN_FRACTION = 0.8
ALPHA = 0.05
MIN_VALUES_TO_TEST = 11
MIN_ROWS_TO_MODEL = 36


def validate_settings(horizon: int = HORIZON, **fractions: float) -> None:
    """Refuse a horizon below 1, and any of the ``fractions`` not strictly between 0 and 1."""
    if horizon < 1:
        raise ValueError(f"The horizon must be at least 1, not {horizon}")
    for name, value in fractions.items():
        if not 0 < value < 1:
            raise ValueError(f"The {name} must lie between 0 and 1, not be {value}")


@dataclass(frozen=True)
class Panel:
    """Many series in one table: ``keys`` tell them apart and ``time`` advances by ``step``.

    Operators that take a panel expect one row per series and time. The calendar therefore bounds
    the length of a series, however many raw rows were reduced to make it.
    """

    keys: tuple[str, ...] = ("area_id",)
    time: str = "month_start"
    step: Step = MONTHLY

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError(
                "A panel needs a key column; give a single series a constant one"
            )

    def by(self, time: str) -> Self:
        """The same series, ordered by another column."""
        return replace(self, time=time)

    def in_order(self) -> WindowSpec:
        """Each series from its oldest row to its newest."""
        return Window.partitionBy(*self.keys).orderBy(self.time)

    def so_far(self) -> WindowSpec:
        """The current row and all earlier ones."""
        return self.in_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def whole(self) -> WindowSpec:
        """All rows of the series. It is ordered so that it shares one pass with the others."""
        return self.in_order().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )


AREA_MONTHS = Panel()
AREA_DATES = AREA_MONTHS.by("obs_date")


@dataclass(frozen=True)
class FeatureSpec:
    """What is forecast, which outside series help, and how far back the features look."""

    panel: Panel = AREA_MONTHS
    target: str = "inflation"
    regressors: tuple[str, ...] = ("policy_rate", "oil_change", "fx_change")
    lags: tuple[int, ...] = (1, 2, 3, 12)
    windows: tuple[int, ...] = (3, 6, 12)
    regressor_lags: tuple[int, ...] = (1, 2, 3)

    def __post_init__(self) -> None:
        if any(lag < 1 for lag in self.lags + self.regressor_lags):
            raise ValueError(
                "Lags must be at least 1, or a feature would see its own period"
            )
        if any(window < 2 for window in self.windows):
            raise ValueError("Windows must span at least 2 periods to have a deviation")

    @property
    def measures(self) -> tuple[str, ...]:
        """The target and the regressors."""
        return (self.target, *self.regressors)

    @property
    def memory(self) -> int:
        """How many earlier rows the features of one row need."""
        return max(self.lags + self.windows + self.regressor_lags)

    @property
    def target_inputs(self) -> list[str]:
        """Features made from earlier values of the target."""
        rolling = [
            f"{kind}_{window}" for kind in ("mean", "std") for window in self.windows
        ]
        return [f"lag_{lag}" for lag in self.lags] + rolling

    def regressor_inputs(self, regressor: str) -> list[str]:
        """Features made from earlier values of one regressor."""
        return [f"{regressor}_lag_{lag}" for lag in self.regressor_lags]

    @property
    def calendar_inputs(self) -> list[str]:
        """Features that place a row in the seasonal cycle."""
        return [f"{self.panel.step.name}_sin", f"{self.panel.step.name}_cos"]

    @property
    def inputs(self) -> list[str]:
        """Every model input. Regressors of a row's own period are unknown ahead, so stay out."""
        lagged = [
            lag for name in self.regressors for lag in self.regressor_inputs(name)
        ]
        return self.target_inputs + lagged + self.calendar_inputs


INFLATION = FeatureSpec()
