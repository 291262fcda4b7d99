"""Exponential moving averages (EMA) and Wilder's RSI, the recursive forms used by charting tools.

Each is a recurrence `y[i] = decay * y[i-1] + input[i]`, which unrolls to a running sum:
`y[i] = decay^i * sum(input[j] / decay^j)`. That quotient would overflow on a long series, so the
sum restarts every `_CHUNK_SIZE` bars and the final values of earlier chunks are carried forward.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from closewatch.operators.series import DATE_ASC_WINDOW
from closewatch.schemas import BAR_KEY
from closewatch.settings import DEFAULT_WINDOWS, Windows

# The smallest nonzero decay factor is 1/3, and 3^512 is well within the range of a double.
_CHUNK_SIZE = 512

# Both windows need the rows in the same order, so they share one sort.
_CHUNK_WINDOW = (
    "(PARTITION BY asset_id, _stretch ORDER BY bar_date ROWS UNBOUNDED PRECEDING)"
)
_CUMULATIVE_WINDOW = (
    "(PARTITION BY asset_id ORDER BY _stretch, bar_date ROWS UNBOUNDED PRECEDING)"
)


def _with_recurrences(
    bars: DataFrame, recurrences: Mapping[str, tuple[float, str]]
) -> DataFrame:
    """Add the chunk index `_stretch` and a column per `name: (decay, input)`. Requires `bar_no`."""
    weight_exprs = []
    chunk_exprs = []
    result_exprs = []
    for name, (decay, input_expr) in recurrences.items():
        if decay == 0:
            chunk_exprs.append(f"{input_expr} AS {name}")
            result_exprs.append(name)
            continue
        weight = f"{name}_weight"
        merge_lambda = (
            f"(total, last_bar) -> total * {decay**_CHUNK_SIZE!r}D + last_bar.{name}"
        )
        weight_exprs.append(
            f"pow({decay!r}D, (bar_no - 1) % {_CHUNK_SIZE} + 1) AS {weight}"
        )
        chunk_exprs.append(
            f"{weight} * sum(({input_expr}) / {weight}) OVER {_CHUNK_WINDOW} AS {name}"
        )
        result_exprs.append(
            f"{name} + {weight} * aggregate(_ends, 0D, {merge_lambda}) AS {name}"
        )
    chunk_end = (
        f"if(bar_no % {_CHUNK_SIZE} = 0, struct({', '.join(recurrences)}), NULL)"
    )
    return (
        bars.selectExpr(
            "*", f"int((bar_no - 1) DIV {_CHUNK_SIZE}) AS _stretch", *weight_exprs
        )
        .selectExpr("*", *chunk_exprs)
        .selectExpr(
            "*",
            f"slice(collect_list({chunk_end}) OVER {_CUMULATIVE_WINDOW}, 1, _stretch) AS _ends",
        )
        .selectExpr(*bars.columns, "_stretch", *result_exprs)
    )


def _ema_recurrence(period: int) -> tuple[float, str]:
    """Return `(decay, input)` for an EMA seeded with the first close, alpha = 2 / (period + 1)."""
    alpha = 2 / (period + 1)
    return 1 - alpha, f"if(bar_no = 1, 1D, {alpha!r}D) * double(close_price)"


def _wilder_recurrence(change_expr: str, period: int) -> tuple[float, str]:
    """Return `(decay, input)` for Wilder's smoothing, with alpha = 1 / period.

    The average is seeded with the simple mean of the first `period` price changes.
    """
    decay = (period - 1) / period
    # Scale up the initial changes to cancel their decay, so the seed is an unweighted mean.
    seed_weight = (
        f"if(bar_no BETWEEN 2 AND {period}, pow({decay!r}D, bar_no - {period + 1}), 1D)"
    )
    return decay, f"{seed_weight} * {change_expr} / {period}"


def compute_smoothed_indicators(
    closes: DataFrame, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute `ema_<short>`, `ema_<long>` and `smoothed_rsi` per bar from all history up to it."""
    delta = f"double(close_price - lag(close_price) OVER {DATE_ASC_WINDOW})"
    price_changes = closes.selectExpr(
        "*", f"row_number() OVER {DATE_ASC_WINDOW} AS bar_no", f"{delta} AS delta"
    )
    ema_recurrences = {
        f"ema_{period}": _ema_recurrence(period)
        for period in (windows.short, windows.long)
    }
    rsi_recurrences = {
        "mean_gain": _wilder_recurrence("greatest(delta, 0D)", windows.rsi),
        "mean_loss": _wilder_recurrence("greatest(-delta, 0D)", windows.rsi),
    }
    # An unchanged close decays both means equally and leaves the RSI unchanged. Forward-filling
    # keeps it correct even when the price stays flat long enough for both means to underflow.
    needs_update = (
        f"bar_no = {windows.rsi + 1} OR (bar_no > {windows.rsi} AND delta <> 0)"
    )
    rsi = (
        f"if({needs_update}, 100 * try_divide(mean_gain, mean_gain + mean_loss), NULL)"
    )
    return _with_recurrences(
        price_changes, {**ema_recurrences, **rsi_recurrences}
    ).selectExpr(
        *BAR_KEY,
        *ema_recurrences,
        f"last({rsi}) IGNORE NULLS OVER {_CUMULATIVE_WINDOW} AS smoothed_rsi",
    )
