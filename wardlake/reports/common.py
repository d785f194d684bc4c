"""Settings and column expressions shared across reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from wardlake.functions.time import DAY

UNKNOWN_DEPARTMENT = "Unknown"
MAX_LOOKBACK_DAYS = 30
MAX_PANEL_ROWS = 500


def department_label(department: Column | str = "department") -> Column:
    """Return the ``department`` display column, replacing nulls with ``UNKNOWN_DEPARTMENT``."""
    return coalesce(department, lit(UNKNOWN_DEPARTMENT)).alias("department")


@dataclass(frozen=True)
class PanelLimits:
    """Limits a dashboard panel to the latest ``limit`` groups in a lookback window of ``days``."""

    as_of: datetime
    days: int = 7
    limit: int = 100

    def __post_init__(self) -> None:
        for name, max_value in (("days", MAX_LOOKBACK_DAYS), ("limit", MAX_PANEL_ROWS)):
            value = getattr(self, name)
            if (
                isinstance(value, bool)
                or not isinstance(value, int)
                or not 1 <= value <= max_value
            ):
                raise ValueError(
                    f"{name} must be a whole number from 1 to {max_value}, not {value!r}"
                )

    def covers(self, ts_col: str) -> Column:
        """Return the lookback filter. Timestamps after ``as_of`` pass due to device clock skew."""
        return col(ts_col) >= self.as_of - self.days * DAY
