"""Indicator windows, screening thresholds and the run date."""

import os
from dataclasses import dataclass
from datetime import date

RUN_DATE_ENV_VAR = "CLOSEWATCH_RUN_DATE"


def get_default_run_date() -> date:
    """Return the run date set in the environment (e.g. by a scheduler), or today if unset."""
    override = os.environ.get(RUN_DATE_ENV_VAR)
    return date.fromisoformat(override) if override else date.today()


@dataclass(frozen=True)
class Windows:
    """Window sizes, in bars, for the RSI and the two moving averages."""

    rsi: int = 7
    short: int = 5
    long: int = 10

    def __post_init__(self) -> None:
        if self.rsi < 1 or not 1 <= self.short < self.long:
            raise ValueError(f"windows must be positive, with short below long: {self}")

    @property
    def short_column(self) -> str:
        return f"sma_{self.short}"

    @property
    def long_column(self) -> str:
        return f"sma_{self.long}"

    @property
    def columns(self) -> tuple[str, str, str]:
        """Names of the three indicator columns, in schema order."""
        return self.short_column, self.long_column, "rsi"

    @property
    def table(self) -> str:
        """Name of the indicator table. Each window configuration has its own table."""
        suffix = "" if self == Windows() else f"_{self.rsi}_{self.short}_{self.long}"
        return f"indicator_history{suffix}"

    @property
    def lookback_bars(self) -> int:
        """Bars needed for the latest indicators. The RSI's first delta needs one extra close."""
        return max(self.rsi + 1, self.long)

    @property
    def lookback_days(self) -> int:
        """Days from the start to the end of the longest window, if every day were a trading day."""
        return max(self.rsi, self.long) - 1


@dataclass(frozen=True)
class Thresholds:
    """RSI thresholds for the oversold, undervalued and overbought zones."""

    oversold: float = 30
    undervalued: float = 40
    overbought: float = 70

    def __post_init__(self) -> None:
        if not 0 <= self.oversold <= self.undervalued <= self.overbought <= 100:
            raise ValueError(f"thresholds must ascend within 0 to 100: {self}")


DEFAULT_WINDOWS = Windows()
DEFAULT_THRESHOLDS = Thresholds()
