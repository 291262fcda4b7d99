"""Registry of all named queries, used by the CLI."""

from inspect import isfunction

from closewatch.plans import indicators, loads, prices, research, signals, trades

QUERIES = {
    name: function
    for module in (signals, indicators, prices, loads, trades, research)
    for name, function in vars(module).items()
    if isfunction(function) and function.__module__ == module.__name__
}
