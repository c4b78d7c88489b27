"""Report settings: input column mapping, output column names and the percent change rule."""

from dataclasses import dataclass
from typing import Literal

from barmill import schema
from barmill.errors import SettingsError


@dataclass(frozen=True)
class BarRoles:
    """Input column mapping for the report.

    ``price`` supplies the opening price, and also the closing price unless ``close_price`` is set.
    A bar is dropped if any mapped or ``required`` column is null or NaN.
    """

    instrument: str = "isin"
    date: str = "trade_date"
    time: str = "trade_time"
    price: str = "start_price"
    low: str = "min_price"
    high: str = "max_price"
    volume: str = "traded_volume"
    close_price: str | None = None
    required: tuple[str, ...] = schema.BAR_COLUMNS


@dataclass(frozen=True)
class ReportNames:
    """Output column names for the report, in order."""

    instrument: str = "isin"
    date: str = "trade_date"
    opening: str = schema.OPENING
    closing: str = schema.CLOSING
    low: str = schema.LOW
    high: str = schema.HIGH
    volume: str = schema.VOLUME
    change: str = schema.CHANGE


@dataclass(frozen=True)
class ChangeRule:
    """Price basis for the percent change from the instrument's previous row.

    A change from a price of zero yields signed infinity, or null if ``null_on_zero`` is set.
    """

    basis: Literal["opening", "closing"] = "opening"
    null_on_zero: bool = False

    def __post_init__(self) -> None:
        if self.basis not in ("opening", "closing"):
            raise SettingsError(
                f"the change basis is opening or closing, not {self.basis!r}"
            )
