"""Text formatting for the daily digest."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from closewatch.functions.signals import TRADE_ZONES, TRENDS
from closewatch.settings import Thresholds, Windows

# Digest sections, in display order.
SECTIONS = (*TRADE_ZONES, *TRENDS)
EMPTY_SECTION = "None"


def format_report_date(report_date: date) -> Column:
    """Format a date as `January 05, 2024`, in English regardless of the system locale."""
    return F.expr(f"date_format(DATE '{report_date.isoformat()}', 'MMMM dd, yyyy')")


def subject(run_date: date) -> Column:
    return F.concat(F.lit("Assets to watch for "), format_report_date(run_date))


def opening_line(run_date: date) -> Column:
    return F.concat(F.lit("Signals as of "), format_report_date(run_date))


def section_headings(windows: Windows, thresholds: Thresholds) -> dict[str, str]:
    """Return each section's heading, including its screening rule."""
    short = f"{windows.short}-bar average"
    long = f"{windows.long}-bar average"
    return {
        "oversold": f"Oversold, consider buying (RSI below {thresholds.oversold:g}):",
        "overbought": f"Overbought, consider selling (RSI above {thresholds.overbought:g}):",
        "bullish": f"Bullish ({short} above {long}):",
        "bearish": f"Bearish ({short} below {long}):",
    }


def entry_separator(section: str) -> str:
    """Return the separator used between a section's entries."""
    return ", " if section in TRENDS else "\n"


def format_one_decimal(column: str) -> Column:
    """Format a double to one decimal place, rounding its exact binary value half to even.

    `format_string` would round the shortest decimal representation, and print 28.15 as 28.2.
    """
    return F.expr(
        f"replace(format_number(double({column}), '0.0'), '\N{INFINITY}', 'inf')"
    )


def zone_entry() -> Column:
    """Format an asset's entry in an RSI zone section: `- TICKER: RSI 28.1`."""
    return F.concat(
        F.lit("- "), "yahoo_ticker", F.lit(": RSI "), format_one_decimal("rsi")
    )
