"""Time series frequencies, with periods indexed by integers so that time grids are plain ranges."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    cos,
    expr,
    hour,
    lit,
    make_dt_interval,
    month,
    sin,
    unix_date,
    year,
)


class Step(ABC):
    """The frequency of a regular time series, with ``season`` periods per seasonal cycle."""

    name: str
    season: int

    @abstractmethod
    def index(self, time: Column) -> Column:
        """Return the index of the period that contains ``time``."""

    @abstractmethod
    def start(self, index: Column) -> Column:
        """Return the start time of the period with the given index."""

    @abstractmethod
    def phase(self, time: Column) -> Column:
        """Return the conventional position of ``time`` in the seasonal cycle, e.g. hour of day."""

    def next_index(self, time: Column) -> Column:
        """Return the index of the first period that starts at or after ``time``."""
        index = self.index(time)
        return index + (self.start(index) < time).cast("int")

    def shift(self, time: Column, periods: Column | int) -> Column:
        """Truncate ``time`` to the start of its period and shift it forward by ``periods``."""
        return self.start(self.index(time) + periods)

    def cycle(self, time: Column) -> tuple[Column, Column]:
        """Encode the phase as sine and cosine, so the end of a cycle is adjacent to its start."""
        angle = self.phase(time) * (2 * math.pi) / self.season
        return sin(angle), cos(angle)


class Monthly(Step):
    """Calendar months stored as dates; January has phase 1."""

    name = "month"
    season = 12

    def index(self, time: Column) -> Column:
        return (year(time) - 1970) * 12 + month(time) - 1

    def start(self, index: Column) -> Column:
        return add_months(expr("DATE '1970-01-01'"), index)

    def phase(self, time: Column) -> Column:
        return month(time)


class Hourly(Step):
    """Timezone-naive hours, unaffected by daylight saving time; midnight has phase 0."""

    name = "hour"
    season = 24

    def index(self, time: Column) -> Column:
        return unix_date(time.cast("date")) * 24 + hour(time)

    def start(self, index: Column) -> Column:
        return expr("TIMESTAMP_NTZ '1970-01-01'") + make_dt_interval(lit(0), index)

    def phase(self, time: Column) -> Column:
        return hour(time)


MONTHLY = Monthly()
HOURLY = Hourly()
